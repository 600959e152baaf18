"""Statistics over the feature table and the term tables.

Per-feature statistics unpivot the twelve feature columns into
``(feature, value)`` rows and aggregate by feature, so one pass with partial
aggregation computes all twelve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.operators.features import FEATURE_COLUMNS


def long_features(features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``*keep, feature, value``: one row per pair and feature."""
    entries = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"))
        for name in FEATURE_COLUMNS
    ])
    return features.select(*keep, F.inline(entries))


def feature_summary(features: DataFrame) -> DataFrame:
    """``feature, count, mean, stddev, min, max`` (sample standard deviation)."""
    return long_features(features).groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"))


def feature_label_correlation(features: DataFrame) -> DataFrame:
    """``feature, correlation``: Pearson correlation with relevance; null when constant."""
    stats = long_features(features, keep=("relevance",)).groupBy("feature").agg(
        F.corr("value", "relevance").alias("correlation"),
        F.stddev_pop("value").alias("_sx"), F.stddev_pop("relevance").alias("_sy"))
    return stats.select(
        "feature",
        F.when((F.col("_sx") > 0) & (F.col("_sy") > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("correlation"))))
        .alias("correlation"))


def feature_means(features: DataFrame, name: str) -> DataFrame:
    return long_features(features).groupBy("feature").agg(F.avg("value").alias(name))


def feature_drift(judged_features: DataFrame, query_features: DataFrame) -> DataFrame:
    """``feature, judged_mean, query_mean, difference``."""
    return feature_means(judged_features, "judged_mean").join(
        feature_means(query_features, "query_mean"), "feature").withColumn(
        "difference", F.col("query_mean") - F.col("judged_mean"))


def approx_feature_quantiles(features: DataFrame,
                             probabilities=(0.1, 0.25, 0.5, 0.75, 0.9),
                             accuracy: int = 10000) -> DataFrame:
    """``feature, probability, value`` from one pass of Greenwald-Khanna sketches.

    ``percentile_approx`` returns a value that occurs in the data whose rank is
    within ``n / accuracy`` of the requested rank; sketches merge across
    partitions, so nothing is sorted globally.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    per_feature = long_features(features).groupBy("feature").agg(
        F.percentile_approx("value", probs, accuracy).alias("_values"))
    return per_feature.select(
        "feature",
        F.inline(F.arrays_zip(probs.alias("probability"), F.col("_values").alias("value"))))


def hits_by_grade(hits: DataFrame, judged: DataFrame) -> DataFrame:
    """``relevance, pairs, mean_title/description/attributes_hits`` per grade value."""
    joined = hits.join(judged.select("id", "relevance"), "id")
    return joined.groupBy("relevance").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("title_hits").alias("mean_title_hits"),
        F.avg("description_hits").alias("mean_description_hits"),
        F.avg("attributes_hits").alias("mean_attributes_hits"))
