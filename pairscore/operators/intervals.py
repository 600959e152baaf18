"""Ranges around predicted relevance that hold the true grade with a stated probability.

The model's errors on pairs it was not trained on say how wide a range must be (split
conformal prediction); this needs no assumption on how errors are distributed.  A small
tree fitted on the training errors makes ranges wider where the model tends to be wrong.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.operators import models
from pairscore.operators.ranking import rank_within_groups
from pairscore.session import cut_lineage

#: Share of the judged pairs that set the ranges; as many again stay unseen, to test them.
CALIBRATION_SHARE = (1 - models.TRAIN_FRACTION) / 2


def is_calibration(id_col: Column | str = "id") -> Column:
    """Whether a validation pair helps to set the ranges, from its id and the seed."""
    return models.unit_hash(id_col) < F.lit(models.TRAIN_FRACTION + CALIBRATION_SHARE)


def calibrated_factor(errors: DataFrame, coverage: float) -> float | None:
    """The factor that makes ranges hold a new pair's grade with probability ``coverage``.

    ``errors`` has ``id`` and ``error``, in units of the expected error.  None if there
    are too few rows to promise that.
    """
    n = errors.count()
    place = math.ceil((n + 1) * coverage - 1e-9)
    if place > n:
        return None
    ranked = rank_within_groups(errors.withColumn("_all", F.lit(0)), "_all", [F.col("error"), F.col("id")])
    return ranked.where(F.col("rank") == place).first()["error"]


def prediction_intervals(judged: DataFrame, queries: DataFrame, coverage: float = 0.9) -> DataFrame:
    """``source, id, relevance, prediction, lower, upper`` for unseen judged and query pairs.

    Both tables have ``id`` and ``features``, ``judged`` also ``relevance``.  Source
    ``judged`` lists the pairs that neither the model nor the ranges were fitted on.
    ``lower`` and ``upper`` are null if too few pairs are left to set the ranges.
    """
    judged = cut_lineage(judged.select("id", "relevance", "features"), "judged-features")
    train, validation = models.split(judged)
    model = models.fit(models.gradient_boosted_trees(), train)

    missed = F.abs(F.col("relevance") - F.col("prediction"))
    errors = cut_lineage(models.predict(model, train, keep=("relevance",)).select(
        "id", missed.alias("error")), "training-errors")
    usual = errors.agg(F.avg("error")).first()[0]
    expected = models.fit(models.decision_tree().setPredictionCol("expected"), errors.join(
        train.select("id", "features"), "id").withColumnRenamed("error", "relevance"))

    def scored(pairs: DataFrame) -> DataFrame:
        frame = models.scoring_frame(pairs, keep=("source", "relevance"))
        # Halfway to the usual error, so that no range shrinks to nothing.
        return expected.transform(model.transform(frame)).select(
            "source", "id", "relevance", "prediction",
            ((F.col("expected") + F.lit(usual)) / 2).alias("width")).withColumn(
            "width", F.greatest("width", F.lit(1e-9)))

    held_out = cut_lineage(scored(validation.withColumn("source", F.lit("judged"))), "held-out-scores")
    factor = calibrated_factor(held_out.where(is_calibration()).select(
        "id", (missed / F.col("width")).alias("error")), coverage)
    rows = held_out.where(~is_calibration()).unionByName(scored(queries.select(
        F.lit("query").alias("source"), "id", F.lit(None).cast("double").alias("relevance"), "features")))
    reach = F.lit(factor).cast("double") * F.col("width")
    return rows.select("source", "id", "relevance", "prediction",
                       (F.col("prediction") - reach).alias("lower"), (F.col("prediction") + reach).alias("upper"))
