"""Run audits: date-format probes, reproducible samples, input manifests, reconciliation
of totals across layers, algebraic identities, metric bands and a cross-implementation
comparison.

Each audit is one or a few aggregates over the inputs or over already-built tables; the
only driver-side work is assembling a handful of summary numbers into a report.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow.fs import FileSystem, LocalFileSystem

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.dates import CANDIDATE_FORMS, DateForm, parse_strict
from cartlens.functions.money import from_units, to_units
from cartlens.functions.numeric import safe_div

# ---------------------------------------------------------------- date formats


def date_format_probe(raw: DataFrame, column: str = "order_date", forms: tuple[DateForm, ...] = CANDIDATE_FORMS) -> DataFrame:
    """Rows parsed by each candidate form, with the parsed date range: one pass over the table."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, form in enumerate(forms):
        d = parse_strict(F.col(column), form)
        aggs += [F.count(d).alias(f"p{i}"), F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}")]
    a = raw.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("idx"),
                    F.lit(form.name).alias("format"),
                    F.col(f"p{i}").alias("n_parsed"),
                    F.col(f"lo{i}").alias("min_date"),
                    F.col(f"hi{i}").alias("max_date"),
                )
                for i, form in enumerate(forms)
            ]
        )
    )
    long = a.select("n_rows", rows.alias("r"))
    return long.select(
        F.col("r.format").alias("format"),
        F.col("n_rows").cast("long"),
        F.col("r.n_parsed").cast("long").alias("n_parsed"),
        safe_div(F.col("r.n_parsed"), F.col("n_rows")).alias("parse_rate"),
        F.col("r.min_date").alias("min_date"),
        F.col("r.max_date").alias("max_date"),
        F.col("r.idx").alias("_idx"),
    )


def best_date_format(probe: DataFrame, min_rate: float = 0.95) -> DataFrame:
    """The first candidate (in list order) parsing at least ``min_rate``; no row if none."""
    ok = probe.filter(F.col("parse_rate") >= F.lit(min_rate))
    # the probe has one row per candidate form, so a window over all of it is a window over
    # a handful of rows; it keeps the raw table to a single read
    first = F.min("_idx").over(Window.partitionBy(F.lit(0)))
    return ok.withColumn("_first", first).filter(F.col("_idx") == F.col("_first")).select(
        "format", "parse_rate", "min_date", "max_date"
    )


# ---------------------------------------------------------------- sample


def deterministic_sample(raw: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) input rows, chosen by a keyed hash of the whole row.

    The hash of a row depends only on its content and the seed, so the choice does not
    depend on partitioning; identical rows share a hash and are interchangeable.  The
    top-n is taken per partition first and merged, so at most n rows per task move."""
    cols = raw.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    ordered = raw.withColumn("_k", key).orderBy("_k", *[F.col(c).asc_nulls_first() for c in cols])
    return ordered.limit(n).drop("_k")


# ---------------------------------------------------------------- manifests


def _type_name(dt: T.DataType) -> str:
    name = dt.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def input_table_manifest(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and schema text of each input table."""
    parts = []
    for name, df in tables.items():
        schema = ", ".join(f"{f.name} {_type_name(f.dataType)}" for f in df.schema.fields)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("n_rows").cast("long"),
                F.lit(len(df.columns)).cast("long").alias("n_columns"),
                F.lit(schema).alias("schema"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_manifest(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Per input file: table, path, size in bytes, modification time, rows and a content
    checksum (sum of 64-bit row hashes, order-independent, computed by the tasks that read
    the file; the file bytes themselves are never loaded whole)."""
    parts = []
    for name, path in tables.items():
        meta = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(path)
            .select(F.col("path").alias("file_path"), F.col("length").alias("size_bytes"), "modificationTime")
        )
        df = spark.read.parquet(path)
        per = (
            df.select(
                F.col("_metadata.file_path").alias("file_path"),
                F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)").alias("_h"),
            )
            .groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("_h").alias("_s"))
        )
        parts.append(
            meta.join(per, "file_path", "left").select(
                F.lit(name).alias("table_name"),
                "file_path",
                F.col("size_bytes").cast("long"),
                F.col("modificationTime").alias("modified_at"),
                F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                F.sha2(F.coalesce(F.col("_s"), F.lit(0)).cast("string"), 256).alias("content_checksum"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Bytes of a file that are held at a time.
CHUNK = 8 << 20


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for table, path in zip(batch["table_name"], batch["path"], strict=True):
            local = path.removeprefix("file:") if path.startswith("file:/") else None
            files, inside = (LocalFileSystem(), "/" + local.lstrip("/")) if local else FileSystem.from_uri(path)
            digest, size, breaks, last = hashlib.sha256(), 0, 0, b"\n"
            with files.open_input_stream(inside, compression=None) as stream:
                while chunk := stream.read(CHUNK):
                    digest.update(chunk)
                    size, breaks, last = size + len(chunk), breaks + chunk.count(b"\n"), chunk[-1:]
            rows.append((table, path.rpartition("/")[2], size, digest.hexdigest(), breaks + (last != b"\n")))
        yield pd.DataFrame(rows, columns=["table_name", "file_name", "size_bytes", "sha256", "n_lines"])


def file_digests(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Per file of each table (name to path): its size, the SHA-256 digest of its bytes, and its
    lines, a last one without a line feed included.

    A file is read as a stream in one task, a few megabytes at a time, and files are dealt over
    the tasks.  Files whose names start with ``_`` or ``.`` are left out.  The executors must
    reach the files by a path that Arrow can open (local, HDFS, S3 or GCS)."""
    listed = []
    for name, path in tables.items():
        root = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
        while files.hasNext():  # the reader for binary files would leave out empty ones
            file = files.next().getPath()
            if not file.getName().startswith(("_", ".")):
                listed.append((name, file.toString()))
    schema = "table_name string, file_name string, size_bytes long, sha256 string, n_lines long"
    named = spark.createDataFrame(listed, "table_name string, path string")
    return named.repartition("path").mapInPandas(_digests, schema)


# ---------------------------------------------------------------- reconciliation and identities


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def reconcile_totals(rollup: DataFrame, contribution: DataFrame, value: DataFrame, drisk: DataFrame, rar: DataFrame) -> DataFrame:
    """Totals of one quantity computed along different paths must agree within a dollar."""
    spark = rollup.sparkSession
    roll = rollup.agg(from_units(F.sum(to_units(F.col("total_gmv"))))).first()[0] or 0.0
    hh = value.agg(from_units(F.sum(to_units(F.col("total_gmv"))))).first()[0] or 0.0
    dec = contribution.agg(from_units(F.sum(to_units(F.col("decile_gmv"))))).first()[0] or 0.0
    rd = drisk.agg(F.sum("rar_total")).first()[0] or 0.0
    rh = rar.agg(F.sum("dollar_at_risk")).first()[0] or 0.0
    rows = [
        ("rollup_vs_household", roll, hh),
        ("deciles_vs_household", dec, hh),
        ("rar_deciles_vs_households", rd, rh),
    ]
    return _report(
        spark,
        [(n, float(a), float(b), float(a - b), bool(abs(a - b) < 1.0)) for n, a, b in rows],
        "check_name string, left_total double, right_total double, difference double, ok boolean",
    )


def identity_checks(driver: DataFrame, contribution: DataFrame, dormancy: DataFrame, prevalence: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Frequency × basket = value for both groups, log shares and decile shares add to one,
    and the dormancy parts add to the whole drop-off count."""
    spark = driver.sparkSession
    d = {r["metric"]: r for r in driver.collect()}  # three rows
    freq, basket, value = d["line_items_per_user"], d["dollars_per_line_item"], d["gmv_per_user"]

    def product_error(group: str) -> float | None:
        parts = [freq[group], basket[group], value[group]]
        return None if None in parts else abs(parts[0] * parts[1] - parts[2])

    # a panel whose groups do not differ in value has no log shares to add up
    shares = [freq["log_share"], basket["log_share"]]
    share_error = 0.0 if shares == [None, None] else float("inf") if None in shares else abs(sum(shares) - 1.0)
    checks = [
        ("driver_product", product_error("top_decile_value")),
        ("driver_product_bottom", product_error("bottom50_value")),
        ("driver_log_shares", share_error),
        ("decile_shares", abs((contribution.agg(F.sum("pct_of_total_gmv")).first()[0] or 0.0) - 1.0)),
        (
            "dormancy_parts",
            float(abs((dormancy.agg(F.sum("n_dropoff")).first()[0] or 0) - (prevalence.first()["n_dropoff"] or 0))),
        ),
    ]
    rows = [(n, None, None) if e is None else (n, float(e), bool(e <= tol)) for n, e in checks]
    return _report(spark, rows, "check_name string, error double, ok boolean")


@dataclass(frozen=True)
class ExpectedFact:
    """A documented figure of a delivery and the range it may lie in."""

    fact: str
    expected: float
    low: float
    high: float
    open_ends: bool = False  # whether the ends themselves are outside


DOCUMENTED_DELIVERY = (
    ExpectedFact("purchase_rows", 1_050_000, 1_040_000, 1_060_000),
    ExpectedFact("households", 2_846, 2_796, 2_896),
    ExpectedFact("respondents", 5_027, 5_027, 5_027),
    ExpectedFact("total_gmv", 25_000_000, 20_000_000, 30_000_000, open_ends=True),
)


def delivery_check(purchases: DataFrame, respondents: DataFrame, facts: tuple[ExpectedFact, ...] = DOCUMENTED_DELIVERY) -> DataFrame:
    """Rows, households, respondents and total value of a delivery as it came, against the
    documented figures: actual, deviation as a share of the expected figure, and ok.

    Repeated rows count, and prices and quantities of any sign; a row without one of them adds
    no value.  Purchases are reduced per household first, so the count of households needs no
    second pass."""
    units = to_units(F.col("unit_price") * F.col("quantity"))
    per = purchases.groupBy("household_id").agg(F.count("*").alias("n"), F.sum(units).alias("u"))
    row = per.agg(F.sum("n").alias("n"), F.count("household_id").alias("h"), from_units(F.sum("u")).alias("v")).first()
    actual = {
        "purchase_rows": row["n"] or 0, "households": row["h"], "respondents": respondents.count(), "total_gmv": row["v"] or 0.0
    }
    rows = []
    for f in facts:
        x = float(actual[f.fact])
        ok = f.low < x < f.high if f.open_ends else f.low <= x <= f.high
        rows.append((f.fact, x, float(f.expected), float(f.low), float(f.high), abs(x - f.expected) / f.expected, ok))
    schema = "fact string, actual double, expected double, low double, high double, deviation double, ok boolean"
    return _report(purchases.sparkSession, rows, schema)


@dataclass(frozen=True)
class Band:
    metric: str
    lower: float
    upper: float


# plausible ranges of the headline metrics of a household purchase panel
DEFAULT_BANDS = (
    Band("gini", 0.30, 0.85),
    Band("top_decile_share", 0.20, 0.70),
    Band("dropoff_prevalence", 0.02, 0.60),
    Band("auc", 0.70, 0.99),
    Band("brier_skill_gain", 0.10, 1.00),
    Band("frequency_log_share", 0.50, 1.00),
    Band("valid_line_share", 0.95, 1.00),
)


def expectation_checks(metrics: dict[str, float | None], bands=DEFAULT_BANDS, spark: SparkSession | None = None) -> DataFrame:
    """One row per metric: value, its configured band and whether it lies inside."""
    rows = []
    for b in bands:
        v = metrics.get(b.metric)
        rows.append((b.metric, None if v is None else float(v), b.lower, b.upper, v is not None and b.lower <= v <= b.upper))
    return spark.createDataFrame(rows, "metric string, value double, lower double, upper double, passes boolean")


# ---------------------------------------------------------------- cross-implementation check

HOUSEHOLD_VALUE_SPARK_SQL = """
select household_id,
  sum(line_value) as total_gmv,
  sum(case when order_date < date'{cutoff}' then line_value else 0 end) as pre_cutoff_gmv,
  count(*) as n_line_items,
  min(order_date) as first_purchase_date,
  max(order_date) as last_purchase_date,
  sum(line_value) / count(*) as avg_order_value
from {lines}
where order_date < date'{cap}'
group by household_id
"""


def compare_tables(left: DataFrame, right: DataFrame, key: list[str], rtol: float = 1e-9, atol: float = 1e-6) -> DataFrame:
    """Per column of ``left``: rows compared, rows missing on either side, mismatches and
    the largest absolute difference.  Integers, dates and strings must be equal; doubles
    within ``atol + rtol * |right|``.  A full outer join on the key, then one aggregate."""
    cols = [c for c in left.columns if c not in key]
    types = dict(left.dtypes)
    lsel = left.select(*key, *[F.col(c).alias(f"l_{c}") for c in cols], F.lit(True).alias("_l"))
    rsel = right.select(*key, *[F.col(c).alias(f"r_{c}") for c in cols], F.lit(True).alias("_r"))
    j = lsel.join(rsel, key, "full_outer")
    both = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    aggs = [
        F.count_if(both).alias("n_both"),
        F.count_if(F.col("_r").isNull()).alias("only_left"),
        F.count_if(F.col("_l").isNull()).alias("only_right"),
    ]
    for c in cols:
        lc, rc = F.col(f"l_{c}"), F.col(f"r_{c}")
        if types[c] in ("double", "float"):
            bad = ~(
                (lc.isNull() & rc.isNull())
                | F.coalesce(F.abs(lc - rc) <= F.lit(atol) + F.lit(rtol) * F.abs(rc), F.lit(False))
            )
            aggs.append(F.max(F.when(both, F.abs(lc - rc))).alias(f"d_{c}"))
        else:
            bad = ~lc.eqNullSafe(rc)
            aggs.append(F.lit(None).cast("double").alias(f"d_{c}"))
        aggs.append(F.count_if(both & bad).alias(f"m_{c}"))
    a = j.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(types[c]).alias("column_type"),
                    F.col(f"m_{c}").alias("n_mismatch"),
                    F.col(f"d_{c}").alias("max_abs_diff"),
                )
                for c in cols
            ]
        )
    )
    out = a.select("n_both", "only_left", "only_right", rows.alias("r"))
    return out.select(
        F.col("r.column_name").alias("column_name"),
        F.col("r.column_type").alias("column_type"),
        F.col("n_both").cast("long").alias("n_compared"),
        F.col("only_left").cast("long").alias("n_only_left"),
        F.col("only_right").cast("long").alias("n_only_right"),
        F.col("r.n_mismatch").cast("long").alias("n_mismatch"),
        F.col("r.max_abs_diff").alias("max_abs_diff"),
        ((F.col("r.n_mismatch") == 0) & (F.col("only_left") == 0) & (F.col("only_right") == 0)).alias("ok"),
    )
