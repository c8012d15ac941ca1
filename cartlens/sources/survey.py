"""Survey respondents: explicit all-string read, unique-key guard, short attribute names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESPONDENT_COLUMNS = [
    "response_id",
    "q_demos_age",
    "q_demos_hispanic",
    "q_demos_race",
    "q_demos_education",
    "q_demos_income",
    "q_demos_gender",
    "q_demos_state",
    "q_shop_accounts",
    "q_shop_hh_size",
    "q_shop_freq",
    "q_life_changes",
]
RESPONDENTS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RESPONDENT_COLUMNS])

# survey answer column -> short attribute name used by the segment tables
ATTRIBUTE_NAMES = {
    "q_demos_age": "age",
    "q_demos_income": "income",
    "q_demos_gender": "gender",
    "q_demos_education": "education",
    "q_demos_state": "state",
    "q_shop_freq": "order_freq",
    "q_shop_hh_size": "hh_size",
    "q_demos_race": "race_multi",
}
ATTRIBUTES = list(ATTRIBUTE_NAMES.values())


class RepeatedKeyError(ValueError):
    pass


def read_respondents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESPONDENTS_SCHEMA).parquet(path)


def assert_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail when ``key`` repeats; stops at the first repeated value found."""
    dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise RepeatedKeyError(f"{what}: key {key} repeats, e.g. {dup[0][key]!r}")


def survey_attributes(respondents: DataFrame, check_unique: bool = True) -> DataFrame:
    """One row per respondent: ``household_id`` and the eight short-named answers."""
    if check_unique:
        assert_unique(respondents, "response_id", "respondents")
    return respondents.select(
        F.col("response_id").alias("household_id"),
        *[F.col(src).alias(dst) for src, dst in ATTRIBUTE_NAMES.items()],
    )


SURVEY_INGEST_SQL = """
select response_id as household_id, q_demos_age as age, q_demos_income as income,
  q_demos_gender as gender, q_demos_education as education, q_demos_state as state,
  q_shop_freq as order_freq, q_shop_hh_size as hh_size, q_demos_race as race_multi
from respondents
"""
