"""Intermediate tables in shared storage, and numbering rows within large groups."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: White space as the operators count words: space and the characters 9 to 13.
SPACES = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Rows sent to a Python worker at a time.  Whole texts are held there and by Spark, each
#: several times over, so Spark's usual 10,000 take hundreds of megabytes.
ROWS_AT_A_TIME = 2_500


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def scratch_root(spark: SparkSession) -> str:
    """The folder for intermediate tables: ``spark.checkpoint.dir`` of the session.

    Only a session that runs in one process may leave it unset; it then gets a
    temporary folder.  On a cluster such a folder would exist on one machine
    only, so a missing setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tables-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Have queries send at most ``ROWS_AT_A_TIME`` rows at a time to Python workers."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(key)
    if not 0 < int(usual) <= ROWS_AT_A_TIME:
        spark.conf.set(key, str(ROWS_AT_A_TIME))
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in shared storage and read back.

    What is written survives lost executors and is not computed again, however
    often it is read.
    """
    return ScratchTable(df, name).rows


class ScratchTable:
    """A table in shared storage that can be removed once nothing reads it any more."""

    def __init__(self, df: DataFrame, name: str):
        self.spark = df.sparkSession
        self.path = os.path.join(scratch_root(self.spark), f"{name}-{uuid.uuid4().hex}")
        with small_batches(self.spark):
            df.write.parquet(self.path)
        self.rows = self.spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def running_start(rows: DataFrame, group: list[str], order: str, size: str, start: str,
                  ties: tuple[str, ...] = (), parts: int = 256) -> DataFrame:
    """Add ``start``: the sum of ``size`` over the rows before this one in its group.

    ``order`` is a well-mixed 64-bit hash.  Its leading bits cut every group into
    ``parts`` pieces that are summed apart, so a group holding most of the rows
    is spread over many tasks; only one row per piece is summed across a group.
    ``ties`` settle the order of equal hashes.  The columns in ``group`` must not
    be null.  ``rows`` is read twice: pass a written table.
    """
    bits = max(parts - 1, 0).bit_length()
    piece = F.shiftrightunsigned(order, 64 - bits) if bits else F.lit(0).cast("long")
    rows = rows.withColumn("_piece", piece)
    before = Window.partitionBy(*group).orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*group, "_piece").agg(F.sum(size).alias("_sum"))
               .select(*group, "_piece",
                       F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(*group, "_piece").orderBy(order, *ties).rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
            .join(offsets, [*group, "_piece"])
            .withColumn(start, (F.col("_offset") + F.col("_within")).cast("long"))
            .drop("_piece", "_within", "_offset"))


def parts_for(rows: int, rows_per_part: int = 100_000) -> int:
    """How many pieces to cut a group into so that none holds much over ``rows_per_part`` rows."""
    return 1 << max(0, (max(rows, 1) - 1) // rows_per_part).bit_length()
