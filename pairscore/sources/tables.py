"""Typed readers for the four input tables.

Every reader binds columns by name against an explicit schema, so a file with
reordered or extra columns is read correctly and a missing column becomes null
instead of silently shifting the others.  Parquet is the default format; CSV
with a header is accepted too (standard double-quote escaping, so a field such
as ``"12"" blade, steel"`` stays one field).  Set ``spark.pairscore.csv.multiLine`` to
false if no CSV field holds a line break: large files are then split over many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

JUDGED_PAIRS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_uid", T.LongType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("search_term", T.StringType()),
    T.StructField("relevance", T.StringType()),
])

QUERY_PAIRS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_uid", T.LongType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("search_term", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

PRODUCT_ATTRIBUTES_SCHEMA = T.StructType([
    T.StructField("product_uid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

PRODUCT_DESCRIPTIONS_SCHEMA = T.StructType([
    T.StructField("product_uid", T.LongType()),
    T.StructField("product_description", T.StringType()),
])

#: Session setting: whether fields of CSV files may hold line breaks (true unless set).
MULTI_LINE_SETTING = "spark.pairscore.csv.multiLine"

SCHEMAS = {
    "judged_pairs": JUDGED_PAIRS_SCHEMA,
    "query_pairs": QUERY_PAIRS_SCHEMA,
    "product_attributes": PRODUCT_ATTRIBUTES_SCHEMA,
    "product_descriptions": PRODUCT_DESCRIPTIONS_SCHEMA,
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.<fmt>``)."""
    return os.path.join(data_dir, f"{name}.{fmt}")


def table_format(spark: SparkSession, data_dir: str, name: str) -> str:
    """``csv`` if the folder holds only a CSV copy of the table, else ``parquet``."""
    def there(fmt: str) -> bool:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name, fmt))
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    return "csv" if not there("parquet") and there("csv") else "parquet"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read one input table with its explicit schema, binding columns by name."""
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        # An empty field is null and a quoted empty one is empty text, which Spark tells
        # apart only if null has a mark of its own.
        opts = {"header": "true", "escape": '"', "mode": "FAILFAST",
                "multiLine": spark.conf.get(MULTI_LINE_SETTING, "true"),
                "nullValue": "\u0000", "emptyValue": ""}
        opts.update(options or {})
        # CSV headers are bound by name: read as strings, then select and cast by name.
        raw = spark.read.options(**opts).csv(path)
        present = set(raw.columns)
        from pyspark.sql import functions as F

        cols = [
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
        return raw.select(*cols)
    raise ValueError(f"unsupported format: {fmt}")


def read_judged_pairs(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(data_dir, "judged_pairs", fmt), "judged_pairs", fmt)


def read_query_pairs(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(data_dir, "query_pairs", fmt), "query_pairs", fmt)


def read_product_attributes(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(data_dir, "product_attributes", fmt),
                      "product_attributes", fmt)


def read_product_descriptions(spark: SparkSession, data_dir: str,
                              fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(data_dir, "product_descriptions", fmt),
                      "product_descriptions", fmt)
