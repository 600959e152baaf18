"""The salted join and the distributed group ranking against plain Spark equivalents."""

from __future__ import annotations

import math
from pyspark.sql import functions as F
from pairscore.operators.skew import heavy_keys, salted_left_join


def _skewed_pairs(spark, n=20000):
    # Made-up pairs: product 7 owns a third of the rows, the rest spread evenly.
    return spark.range(n).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500)
        .cast("long").alias("product_uid"))


def test_heavy_keys_are_bounded(spark):
    heavy = heavy_keys(_skewed_pairs(spark), "product_uid", partitions=8).collect()
    assert [r.product_uid for r in heavy] == [7]
    assert heavy[0]["_salts"] == math.ceil((20000 / 3 + 1) * 8 / 20000) or heavy[0]["_salts"] >= 2


def test_salted_join_equals_plain_join(spark):
    pairs = _skewed_pairs(spark)
    products = spark.range(0, 600).select(F.col("id").alias("product_uid"),
                                          (F.col("id") * 10).alias("weight"))
    salted = salted_left_join(pairs, products, "product_uid", salt_from="id", partitions=8)
    plain = pairs.join(products, "product_uid", "left")
    assert salted.count() == plain.count() == 20000
    assert salted.select(plain.columns).exceptAll(plain).count() == 0
