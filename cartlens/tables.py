"""Input tables of a run, read with explicit schemas from one folder of Parquet tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources import purchases as P


@dataclass
class PanelTables:
    spark: SparkSession
    tables_dir: str

    def path(self, name: str) -> str:
        base = self.tables_dir.rstrip("/")
        single = f"{base}/{name}.parquet"
        return single if not os.path.isdir(base) or os.path.exists(single) else f"{base}/{name}"

    def require(self, *names: str) -> None:
        """Fail before any work when an input table cannot be read."""
        for n in names:
            try:
                self.spark.read.parquet(self.path(n)).schema
            except Exception as e:
                raise FileNotFoundError(f"input table {n!r} not found under {self.tables_dir}") from e

    def purchases(self) -> DataFrame:
        return P.read_purchases(self.spark, self.path("purchases"))

    def respondents(self) -> DataFrame:
        from cartlens.sources.survey import read_respondents

        return read_respondents(self.spark, self.path("respondents"))

    def category_map(self) -> DataFrame:
        from cartlens.sources.taxonomy import read_category_map

        return read_category_map(self.spark, self.path("category_map"))

    def category_rules(self) -> DataFrame:
        from cartlens.sources.taxonomy import read_category_rules

        return read_category_rules(self.spark, self.path("category_rules"))

    def order_lines(self) -> DataFrame:
        return P.read_order_lines(self.spark, self.path("order_lines"))
