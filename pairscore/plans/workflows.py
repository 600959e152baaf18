"""End-to-end workflows: score and write, and merge new predictions into old ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscore.operators import models
from pairscore.operators.features import relevance_features
from pairscore.operators.tfidf import TermTables
from pairscore.plans import feature_jobs, model_jobs
from pairscore.plans.inputs import Inputs
from pairscore.session import cut_lineage
from pairscore.sources.sinks import write_predictions


def predict_and_write(spark: SparkSession, data_dir: str, output: str,
                      quarantine: str | None = None, shared_idf: bool = False) -> DataFrame:
    """Train on all usable judged pairs, score every query pair, replace ``output``.

    When ``quarantine`` is given, the judged pairs whose grade is unusable are
    written there (Parquet, replaced) with their raw value and reason.
    """
    if quarantine:
        feature_jobs.quarantined_labels(spark, data_dir).write.mode("overwrite").parquet(quarantine)
    scores = (model_jobs.predict_relevance_shared_idf if shared_idf
              else model_jobs.predict_relevance)(spark, data_dir)
    write_predictions(scores, output)
    return scores


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier prediction table with a prediction added for every pair it lacks.

    Only pairs without an earlier prediction are scored, with the judged pairs' IDF, so
    their scores do not depend on which pairs are new.
    """
    existing = spark.read.parquet(f"{data_dir}/earlier_predictions.parquet")
    inputs = Inputs(spark, data_dir)
    new = inputs.queries().join(existing.select("id"), "id", "left_anti")
    judged = feature_jobs.judged_tables(spark, data_dir)
    model = models.fit(models.gradient_boosted_trees(), cut_lineage(
        relevance_features(judged, keep=("relevance",))))
    features = relevance_features(TermTables(new, inputs.products(), judged.own_idf))
    return merge_predictions(existing, models.predict(model, features))


def merge_predictions(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """``id, prediction``: every earlier prediction unchanged, plus fresh ids only.

    A left-anti join keyed by id adds the pairs the table has not seen; both sides
    are shuffled on id, so the merge never gathers a table in one place.
    """
    earlier = existing.select("id", "prediction")
    new = fresh.select("id", "prediction").join(earlier.select("id"), "id", "left_anti")
    return earlier.unionByName(new)
