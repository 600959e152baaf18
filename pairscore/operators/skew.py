"""Skew-resistant equi-joins for keys that can own a large share of the rows.

A single popular product can take a tenth (or more) of all query pairs.  A plain
sort-merge join on ``product_uid`` would send all of that product's pairs to one
task.  ``salted_left_join`` finds the heavy keys with a cheap pre-aggregated
count, spreads each heavy key's rows over several salt values (a deterministic
hash of the row's own id, so a retried task sees the same salts), and replicates
only the heavy keys' rows on the other side.  Light keys keep salt 0 and join as
usual.

Size bounds: a key is heavy when it holds more than ``1/P`` of the rows, where P
is the shuffle-partition count, so there are at most P heavy keys, and each is
split into ``ceil(share * P)`` pieces, so the replicated side grows by at most
``2 * P`` rows.  That proven bound is what makes broadcasting the heavy-key table
safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def heavy_keys(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Keys holding more than 1/``partitions`` of ``df``'s rows, with their salt count.

    At most ``partitions`` rows: a proven bound, so the result may be broadcast.
    """
    parts = partitions or _partitions(df)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.select(F.sum("_rows")).scalar()
    # The share is computed once so the total is one scalar subquery.
    shares = counts.select(key, (F.col("_rows") * F.lit(parts) / total).alias("_share"))
    return shares.where(F.col("_share") > 1).select(
        key, F.ceil("_share").cast("int").alias("_salts"))


def salted_left_join(left: DataFrame, right: DataFrame, key: str, salt_from: str,
                     partitions: int | None = None, how: str = "left",
                     also: tuple[str, ...] = (), counted: DataFrame | None = None,
                     found: list[Row] | None = None) -> DataFrame:
    """``left JOIN right USING (key)`` (left outer by default), heavy keys of ``left`` spread.

    ``salt_from`` names a column of ``left`` whose hash picks the salt of each row.
    Every row of ``right`` with a heavy key is replicated once per salt, so
    ``right`` should hold few rows per key (product text, or a product's buckets).
    ``also`` names further columns to join on.  Heavy keys are found in ``counted``
    (``left`` by default), which may be a smaller table with the same shares; repeated
    joins pass them as ``found``, the collected rows of ``heavy_keys``.
    """
    # The heavy-key table has at most P rows, so it is computed once, brought to
    # the driver and broadcast as a literal table to both sides.
    if found is None:
        found = heavy_keys(left if counted is None else counted, key, partitions).collect()
    schema = T.StructType([left.schema[key], T.StructField("_salts", T.IntegerType())])
    heavy = F.broadcast(left.sparkSession.createDataFrame(
        [(r[key], r["_salts"]) for r in found], schema))
    salted_left = (
        left.join(heavy, key, "left")
        .withColumn("_salt", F.when(F.col("_salts").isNotNull(),
                                    F.pmod(F.xxhash64(F.col(salt_from)), F.col("_salts")))
                    .otherwise(F.lit(0)).cast("long"))
        .drop("_salts")
    )
    salted_right = (
        right.join(heavy, key, "left")
        .withColumn("_salt", F.explode(
            F.when(F.col("_salts").isNotNull(),
                   F.sequence(F.lit(0), F.col("_salts") - 1).cast("array<long>"))
            .otherwise(F.array(F.lit(0).cast("long")))))
        .drop("_salts")
    )
    return salted_left.join(salted_right, [key, *also, "_salt"], how).drop("_salt")
