"""The whole analysis as a chain of stored tables.

Every step writes its table below one base path, under the name of the query that gives the
same result on its own, and later steps read that table: purchases are parsed once, and a
household is scored with the coefficients that were stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.dates import parse_strict
from cartlens.operators import categories as CT
from cartlens.operators import concentration as C
from cartlens.operators import household as H
from cartlens.operators import model as MD
from cartlens.operators import risk as RK
from cartlens.operators import segments as SG
from cartlens.operators.materialize import fan_out
from cartlens.params import DEFAULT_PARAMS, PanelParams
from cartlens.plans.panel import PanelRun
from cartlens.sinks import stored, write_extract
from cartlens.sources import purchases as P

MANIFEST_SCHEMA = "table_name string, layer bigint, n_rows bigint, n_columns bigint, column_names string"


class _StoredPanel(PanelRun):
    """A panel whose tables are read back from where earlier steps stored them."""

    def __init__(self, spark: SparkSession, tables_dir: str, base: str, params: PanelParams):
        super().__init__(spark, tables_dir, params)
        self.base = base.rstrip("/")
        self.scaling_path = f"{self.base}/scaling_table"
        self.manifest: list[tuple] = []

    def keep(self, layer: int, name: str, df: DataFrame) -> DataFrame:
        table = stored(df, f"{self.base}/{name}")
        self._note(layer, name, table, table.count())
        return table

    def extract(self, name: str, df: DataFrame) -> None:
        self._note(4, name, df, write_extract(df, f"{self.base}/{name}"))

    def _note(self, layer: int, name: str, df: DataFrame, rows: int) -> None:
        self.manifest.append((name, layer, rows, len(df.columns), ", ".join(df.columns)))

    def lines(self) -> DataFrame:
        return P.canonical_lines(self.spark.read.parquet(f"{self.base}/purchases_ingest"))

    def dated_rows(self) -> DataFrame:
        rejected = self.spark.read.parquet(f"{self.base}/rejected_lines").where("reason <> 'bad_date'")
        dated = rejected.select("household_id", parse_strict(F.col("order_date")).alias("_parsed_date"))
        return self.lines().select("household_id", F.col("order_date").alias("_parsed_date")).unionByName(dated)


def run_all_layers(spark: SparkSession, tables_dir: str, base: str, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Store the 22 tables of the analysis below ``base``, replacing an earlier run, and return
    name, layer, rows and columns of each.  The dashboard extracts are single CSV files with a
    header.  Fails before any work when an input table is missing."""
    run = _StoredPanel(spark, tables_dir, base, params)
    run.tables.require("purchases", "respondents", "category_map")

    raw = run.tables.purchases()
    run.keep(0, "purchases_ingest", P.valid_lines(raw))
    run.keep(0, "rejected_lines", P.rejected_lines(raw))

    run.value = run.keep(1, "household_value", H.household_value(run.lines(), params))
    run.deciles = run.keep(1, "household_deciles", H.household_deciles(run.value, params))
    contribution = run.keep(1, "decile_contribution", H.decile_contribution(run.deciles))
    run.keep(1, "driver_split", C.driver_split(run.deciles, params))
    overindex = run.keep(1, "overindex_ci", SG.overindex_ci(run.overindex(), params))

    derived = run.keep(2, "derived_features", run.derived())
    outcome = run.keep(2, "dropoff_outcome", run.outcome())
    run.derived, run.outcome = lambda: derived, lambda: outcome
    coefficients = run.keep(2, "propensity_fit", MD.coefficient_frame(spark, run.beta))
    run.beta = MD.coefficients_from_frame(coefficients)
    run.keep(2, "coefficient_intervals", run.coefficient_intervals())
    run.rar = run.keep(2, "revenue_at_risk", run.rar)
    run.keep(2, "segment_risk_ci", RK.segment_risk_ci(run.risk_members, run.segment_risk, params))

    rollup = fan_out(CT.year_rollup(run.category_lines))
    growth = run.keep(3, "category_scale_growth", CT.scale_growth(CT.year_pivot(rollup, params), rollup, params))
    buyers = fan_out(CT.category_buyers(run.category_lines))
    run.keep(3, "category_layer_crosswalk", CT.layer_crosswalk(buyers, run.rar, run.rar.count(), params))
    run.keep(3, "cohort_gateway", CT.cohort_gateway(CT.gateway_cells(buyers, run.value, params)))

    run.extract("lorenz_extract", C.lorenz_extract(fan_out(C.lorenz_points(run.value)), run.value.count()))
    run.extract("decile_extract", C.decile_extract(contribution))
    run.extract("overindex_extract", SG.overindex_extract(overindex))
    run.extract("risk_decile_extract", RK.risk_decile_extract(RK.decile_risk(run.rar)))
    run.extract("risk_segment_extract", RK.risk_segment_extract(run.segment_risk))
    run.extract("allocation_extract", CT.allocation_extract(CT.quadrant(growth, params), growth))
    return spark.createDataFrame(run.manifest, MANIFEST_SCHEMA)
