"""The tables that the analysis of one panel shares, each built at most once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import categories as CT
from cartlens.operators import features as FT
from cartlens.operators import household as H
from cartlens.operators import model as MD
from cartlens.operators import model_checks as MC
from cartlens.operators import risk as RK
from cartlens.operators import segments as SG
from cartlens.operators.materialize import fan_out
from cartlens.params import DEFAULT_PARAMS, PanelParams
from cartlens.session import scratch_path
from cartlens.sinks import stored
from cartlens.sources import purchases as P
from cartlens.sources import survey as SV
from cartlens.tables import PanelTables


class PanelRun:
    """The shared inputs of one query call, each built at most once per call.

    A query that needs, say, both revenue at risk and the survey segments builds the
    household table and its deciles once and reads them from the checkpoint for both.
    Line scans are not kept: each consumer re-reads only the columns it needs, with the
    validity filters pushed into the scan.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, params: PanelParams = DEFAULT_PARAMS):
        self.spark = spark
        self.params = params
        self.tables_dir = tables_dir
        self.tables = PanelTables(spark, tables_dir)
        self.scaling_path: str | None = None  # where to keep the scaling table, if it is to be found again

    def lines(self) -> DataFrame:
        return P.canonical_lines(P.valid_lines(self.tables.purchases()))

    def dated_rows(self) -> DataFrame:
        """Raw rows with their parsed date, whatever their price and quantity."""
        return P.classify(self.tables.purchases())

    @cached_property
    def value(self) -> DataFrame:
        return fan_out(H.household_value(self.lines(), self.params))

    @cached_property
    def deciles(self) -> DataFrame:
        return fan_out(H.household_deciles(self.value, self.params))

    @cached_property
    def demographics(self) -> DataFrame:
        attrs = SV.survey_attributes(self.tables.respondents())
        return fan_out(SG.household_demographics(self.deciles, attrs))

    @cached_property
    def segmented(self) -> DataFrame:
        return fan_out(SG.with_segment_columns(self.demographics))

    def overindex(self) -> DataFrame:
        return SG.overindex_points(SG.segment_members(self.segmented, self.params), self.segmented, self.params)

    def features(self) -> DataFrame:
        return FT.household_features(self.lines(), self.value, self.params)

    def derived(self) -> DataFrame:
        lines = self.lines()
        feats = FT.household_features(lines, self.value, self.params)
        slopes = FT.aov_slope(FT.monthly_line_value(lines, self.params), self.value)
        return FT.derived_features(feats, slopes, self.params)

    def outcome(self) -> DataFrame:
        return FT.dropoff_outcome(self.dated_rows(), self.value, self.params)

    @cached_property
    def modeling(self) -> DataFrame:
        return fan_out(FT.modeling_table(self.derived(), self.outcome()))

    @cached_property
    def scaled(self) -> DataFrame:
        # the caps, means and stds are kept as a table so new households can be scored alike
        table = stored(MD.scaling_table(self.modeling), self.scaling_path or scratch_path(self.spark, "scaling_table"))
        scaling = [r.asDict() for r in table.collect()]  # one row per model feature
        scaled = fan_out(MD.apply_scaling(self.modeling, scaling))
        MD.assert_bounded(scaled)
        return scaled

    @cached_property
    def beta(self):
        return MD.fit_logistic(self.scaled, inverse_regularisation=self.params.inverse_regularisation)

    @cached_property
    def scores(self) -> DataFrame:
        return fan_out(MD.score(self.scaled, self.beta))

    @cached_property
    def rar(self) -> DataFrame:
        # the model table carries the trailing-year value the expected quarter is taken from
        return fan_out(RK.revenue_at_risk(self.scores, self.modeling, self.deciles))

    @cached_property
    def risk_members(self) -> DataFrame:
        return fan_out(RK.risk_members(self.rar, self.segmented, self.params))

    @cached_property
    def segment_risk(self) -> DataFrame:
        return RK.segment_risk(self.risk_members, self.rar, self.params)

    def coefficient_intervals(self) -> DataFrame:
        """The fitted coefficients with household-resampled 95% intervals and sign checks."""
        rows = MC.resampled_rows(self.scaled, self.params.n_replicates, self.params.seed)
        boot = MC.fit_resamples(rows, self.params.n_replicates, self.beta, inverse_regularisation=self.params.inverse_regularisation)
        return self.spark.createDataFrame(MC.coefficient_intervals(self.beta, boot), MC.COEFFICIENT_INTERVALS_SCHEMA)

    @cached_property
    def category_lines(self) -> DataFrame:
        return CT.categorised_lines(self.lines(), self.tables.category_map(), self.params)
