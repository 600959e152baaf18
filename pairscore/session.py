"""Session helpers: a recommended configuration and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: The folders of the tables that ``cut_lineage`` has written, by table.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

RECOMMENDED_CONF = {
    # Adaptive execution re-plans joins and partition counts from runtime sizes
    # and splits skewed join partitions (one product can own a large share of
    # all query pairs).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "pairscore",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, ``master`` stays ``None`` so the launcher decides.  The web UI
    is disabled; jobs are observed through ``explain()`` and event logs.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Returns ``None`` when the session has none configured; callers then fall back
    to caching, which survives executor loss by recomputing from lineage.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
    return value or None


def scratch_path(spark: SparkSession, name: str) -> str | None:
    """A fresh folder below the shared checkpoint folder, for intermediate tables."""
    root = checkpoint_root(spark)
    if root is None:
        return None
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def reuse(df: DataFrame) -> DataFrame:
    """Keep ``df`` for several readers in the same job (memory, spilling to disk).

    Lost blocks are recomputed from lineage, so executor loss costs time, not
    results.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


def cut_lineage(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used for tables that many passes read (model training input, the static side
    of a stream): the written copy survives executor loss without recomputing the
    plan behind it.  Without a configured folder the table is kept with ``reuse``.
    """
    path = scratch_path(df.sparkSession, name)
    if path is None:
        return reuse(df)
    df.write.parquet(path)
    table = df.sparkSession.read.parquet(path)
    _WRITTEN[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the copy that ``cut_lineage`` wrote of ``table``, once nothing reads it any more.

    Any other table is left as it is.
    """
    path = _WRITTEN.pop(table, None)
    if path is not None:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have each query delete its shuffle files at its end, so that many rounds don't fill the disk.

    Only for steps that write their results: without a checkpoint folder, tables are cached
    and may need those files again, so nothing changes then.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    usual = spark.conf.get(key, None)
    if checkpoint_root(spark) is not None:
        spark.conf.set(key, "true")
    try:
        yield
    finally:
        if usual is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, usual)
