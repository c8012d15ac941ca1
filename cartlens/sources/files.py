"""The files a panel is delivered in: purchases and survey as CSV, the category map as JSON.

The CSV form loses nothing: a missing value is an empty field, an empty text a quoted one,
quotes are doubled, and commas, line breaks and edge spaces survive inside quotes.  As a
quoted text may hold line breaks, one file is read by one task: deliver large tables as
many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.params import DEFAULT_PARAMS, PanelParams
from cartlens.sinks import write_table
from cartlens.sources.purchases import LINE_COLUMNS, PURCHASES_SCHEMA, rejected_lines, valid_lines
from cartlens.sources.survey import RESPONDENTS_SCHEMA, survey_attributes
from cartlens.sources.taxonomy import map_lookup

CSV_FORM = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
#: What the reader puts in an empty field before it becomes NULL; no text holds it.
_MISSING = "\ufdd0missing\ufdd0"


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV table with explicit types.  Fails when the header names other columns."""
    form = {**CSV_FORM, "multiLine": True, "nullValue": _MISSING, "emptyValue": "", "enforceSchema": False}
    return spark.read.schema(schema).options(**form).csv(path)


def read_category_json(spark: SparkSession, path: str) -> DataFrame:
    """(raw_category, super_category) from one JSON object with a member ``raw_to_super``."""
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", "raw_to_super map<string,string>", {"mode": "FAILFAST"}).alias("map"))
    return parsed.select(F.explode("map.raw_to_super").alias("raw_category", "super_category"))


def ingest_files(
    spark: SparkSession,
    purchases_csv: str,
    survey_csv: str,
    category_json: str,
    out_dir: str,
    params: PanelParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Valid purchase lines with ``super_category``, as often as they occur.

    A label that the map lacks, or a missing one, goes to the unknown category; case and
    spaces count.  Stores the tables ``survey`` (one row per respondent) and ``rejected_lines``
    (with the first rule that each fails) below ``out_dir``.
    """
    raw = read_csv_table(spark, purchases_csv, PURCHASES_SCHEMA)
    survey = read_csv_table(spark, survey_csv, RESPONDENTS_SCHEMA)
    write_table(survey_attributes(survey), f"{out_dir}/survey")
    write_table(rejected_lines(raw), f"{out_dir}/rejected_lines")
    lookup = map_lookup(read_category_json(spark, category_json))
    lines = valid_lines(raw).join(lookup, F.col("category") == F.col("raw_category"), "left")
    return lines.select(*LINE_COLUMNS, F.coalesce("super_category", F.lit(params.unknown_category)).alias("super_category"))
