"""Dashboard extracts: six small tidy tables written as single CSV files with headers.

The extracts are computed only from stored layer tables (household value and deciles,
over-index points, revenue at risk, segment risk, category scale and growth, Lorenz
points), so a dashboard refresh never rescans the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import categories as CT
from cartlens.operators import concentration as C
from cartlens.operators import household as H
from cartlens.operators import risk as RK
from cartlens.operators import segments as SG
from cartlens.params import DEFAULT_PARAMS, PanelParams
from cartlens.sinks import write_extract

DASHBOARD_INPUTS = (
    "household_deciles",
    "overindex_points",
    "revenue_at_risk",
    "segment_risk",
    "category_scale_growth",
    "lorenz_points",
)


def write_extracts(spark: SparkSession, tables: dict[str, str], out_dir: str, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Read the stored tables named in ``tables`` (name -> path), write the six extracts
    below ``out_dir`` and return rows written per extract."""
    missing = [n for n in DASHBOARD_INPUTS if n not in tables]
    if missing:
        raise ValueError(f"stored tables missing for the dashboard: {missing}")
    t = {n: spark.read.parquet(p) for n, p in tables.items()}
    deciles, rar, sg = t["household_deciles"], t["revenue_at_risk"], t["category_scale_growth"]
    extracts = {
        "lorenz_extract": C.lorenz_extract(t["lorenz_points"], deciles.count()),
        "decile_extract": C.decile_extract(H.decile_contribution(deciles)),
        "overindex_extract": SG.overindex_extract(SG.overindex_ci(t["overindex_points"], params)),
        "risk_decile_extract": RK.risk_decile_extract(RK.decile_risk(rar)),
        "risk_segment_extract": RK.risk_segment_extract(t["segment_risk"]),
        "allocation_extract": CT.allocation_extract(CT.quadrant(sg, params), sg),
    }
    out = out_dir.rstrip("/")
    rows = [(name, write_extract(df, f"{out}/{name}")) for name, df in extracts.items()]
    return spark.createDataFrame(rows, "extract string, n_rows bigint")
