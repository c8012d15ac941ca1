"""The value layer built in dependency order, each step written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import features as FT
from cartlens.operators import household as H
from cartlens.params import DEFAULT_PARAMS, PanelParams
from cartlens.sinks import stored
from cartlens.sources import purchases as P

LAYER_STEPS = ("household_value", "household_deciles", "decile_contribution", "household_features", "dropoff_outcome")


def build_value_layer(raw: DataFrame, out_dir: str, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Write household value, deciles, decile contribution, as-of features and the outcome
    below ``out_dir`` (replacing an earlier run); each step reads the table written before
    it, so a lost executor late in the chain re-reads a table instead of re-running the
    scan.  Returns rows written per step."""
    spark: SparkSession = raw.sparkSession
    out = out_dir.rstrip("/")
    lines = P.canonical_lines(P.valid_lines(raw))
    value = stored(H.household_value(lines, params), f"{out}/household_value")
    deciles = stored(H.household_deciles(value, params), f"{out}/household_deciles")
    contribution = stored(H.decile_contribution(deciles), f"{out}/decile_contribution")
    features = stored(FT.household_features(lines, value, params), f"{out}/household_features")
    outcome = stored(FT.dropoff_outcome(P.classify(raw), value, params), f"{out}/dropoff_outcome")
    tables = [value, deciles, contribution, features, outcome]
    rows = [(name, i + 1, t.count()) for i, (name, t) in enumerate(zip(LAYER_STEPS, tables))]
    return spark.createDataFrame(rows, "step string, step_order bigint, n_rows bigint")
