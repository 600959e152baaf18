"""The cleaned inputs every job starts from, read from one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscore.operators.pairs import distinct_query_pairs, usable_judged_pairs
from pairscore.operators.products import product_text
from pairscore.sources.tables import (
    read_judged_pairs,
    read_product_attributes,
    read_product_descriptions,
    read_query_pairs,
    table_format,
)


class Inputs:
    """Typed, cleaned views of the four tables in ``data_dir``.

    A table is read from ``<table>.parquet`` or, if there is only that, from the headed
    ``<table>.csv``; ``fmt`` names one format for all.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def _format(self, name: str) -> str:
        return self.fmt or table_format(self.spark, self.data_dir, name)

    def judged_raw(self) -> DataFrame:
        return read_judged_pairs(self.spark, self.data_dir, self._format("judged_pairs"))

    def query_raw(self) -> DataFrame:
        return read_query_pairs(self.spark, self.data_dir, self._format("query_pairs"))

    def attributes(self) -> DataFrame:
        return read_product_attributes(self.spark, self.data_dir, self._format("product_attributes"))

    def descriptions(self) -> DataFrame:
        return read_product_descriptions(self.spark, self.data_dir, self._format("product_descriptions"))

    def judged(self) -> DataFrame:
        """Usable judged pairs: one row per id with a parsed ``relevance``."""
        return usable_judged_pairs(self.judged_raw())

    def queries(self) -> DataFrame:
        """Distinct query pairs (re-delivered copies collapsed)."""
        return distinct_query_pairs(self.query_raw())

    def products(self) -> DataFrame:
        """One row per product: ``product_attributes`` text and chosen ``product_description``."""
        return product_text(self.attributes(), self.descriptions())
