"""Prediction intervals: coverage on unseen pairs, widths, and too few pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairscore.operators.intervals import calibrated_factor, is_calibration, prediction_intervals

SCHEMA = "id long, relevance double, features array<double>"


def _made_up_pairs(spark, n):
    """Grades that follow the first feature, with noise that grows with the second."""
    rng = np.random.default_rng(8)
    x = rng.random((n, 3))
    y = 1 + 2 * x[:, 0] + rng.normal(0, 0.05 + 0.5 * x[:, 1])
    return spark.createDataFrame([(i, float(y[i]), x[i].tolist()) for i in range(n)], SCHEMA)


def test_ranges_hold_nine_of_ten_unseen_grades(spark):
    pairs = _made_up_pairs(spark, 12000)
    rows = prediction_intervals(pairs, pairs.limit(5).drop("relevance")).join(
        pairs.select("id", F.col("features")[1].alias("noise")), "id").toPandas()
    unseen = rows[rows.source == "judged"]
    assert (rows.source == "query").sum() == 5 and rows[rows.source == "query"].relevance.isna().all()
    held = ((unseen.lower <= unseen.relevance) & (unseen.relevance <= unseen.upper)).mean()
    assert abs(held - 0.9) <= 0.01 + 1.3 / math.sqrt(len(unseen))
    width = unseen.upper - unseen.lower
    assert width[unseen.noise > 0.8].mean() > 1.5 * width[unseen.noise < 0.2].mean()
    # The same ranges around the mean grade would be wider.
    others = pairs.where(is_calibration()).toPandas().relevance
    assert width.mean() < 2 * (others - others.mean()).abs().quantile(0.9)


@pytest.mark.parametrize("n, place", [(8, None), (9, 9), (19, 18), (100, 91)])
def test_factor_is_the_right_order_statistic(spark, n, place):
    errors = spark.range(n).select("id", (F.lit(float(n)) - F.col("id")).alias("error"))
    assert calibrated_factor(errors, 0.9) == place
