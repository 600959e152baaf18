"""Boosted trees that learn the order of a search's products instead of each pair's grade.

Two pairs of one search with different grades form a comparison.  Each tree is fitted to the
direction in which scores must move so that more comparisons come out right.

A search with n pairs has up to n * n comparisons, but they are never listed.  What a pair gains
from all its comparisons is a sum of logistic functions of score differences.  Scores are bounded,
so a polynomial stands for the logistic function, and the sum follows from a few power sums per
search and grade.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairscore.operators import models
from pairscore.operators.ranking import ndcg_by_group
from pairscore.operators.skew import heavy_keys, salted_left_join
from pairscore.session import cut_lineage

TREES = 20
STEP = 0.1
#: Degree of the polynomial; up to a score range of 2 it is within 1e-6 of the logistic function.
DEGREE = 23


def odd_logistic(reach: float, degree: int = DEGREE) -> np.ndarray:
    """Coefficients c of ``1 / (1 + exp(-x)) - 1/2 = sum(c[m] * (x / reach) ** m)``, |x| <= reach."""
    fitted = np.polynomial.Chebyshev.interpolate(lambda y: 0.5 * np.tanh(reach * y / 2), degree)
    coefficients = fitted.convert(kind=np.polynomial.Polynomial).coef
    coefficients[::2] = 0.0  # the function is odd
    return coefficients


def _logistic_sum(coefficients: np.ndarray) -> str:
    """SQL for the polynomial of ``other - _unit``, summed over the others by their power sums."""
    terms = []
    for r in range(len(coefficients)):  # binomial theorem, and Horner's rule in -_unit
        factor = "0D"
        for m in range(len(coefficients) - 1, r - 1, -1):
            factor = f"({factor} * -_unit + {float(coefficients[m]) * math.comb(m, r)!r}D)"
        terms.append(f"_others[{r}] * {factor}")
    return " + ".join(terms)


def comparison_counts(pairs: DataFrame) -> DataFrame:
    """``search_key, relevance, lower, higher``: pairs of the search with lower and higher grades.

    ``comparisons`` is their number in the whole search; searches without any are left out.
    """
    grades = pairs.groupBy("search_key", "relevance").agg(F.count(F.lit(1)).alias("_pairs"))
    search = Window.partitionBy("search_key")
    below = search.orderBy("relevance").rowsBetween(Window.unboundedPreceding, -1)
    counted = grades.withColumn("lower", F.coalesce(F.sum("_pairs").over(below), F.lit(0))).withColumn(
        "higher", F.sum("_pairs").over(search) - F.col("lower") - F.col("_pairs")).withColumn(
        "comparisons", F.sum(F.col("_pairs") * F.col("lower")).over(search))
    return counted.where("comparisons > 0").drop("_pairs")


def gains(scored: DataFrame, reach: float, found: list | None = None) -> DataFrame:
    """``scored`` with ``gain``: how far a pair should rise or, if negative, fall.

    It is the mean, over the pair's comparisons, of how wrong each one is (0 to 1), counted
    upwards where the pair has the higher grade.  ``scored`` has ``id, search_key, relevance,
    lower, higher, score``, and scores differ by at most ``reach``.
    """
    unit = F.col("score") / reach
    powers = [F.sum(F.pow(unit, F.lit(r))).alias(f"_{r}") for r in range(DEGREE + 1)]
    by_grade = scored.groupBy("search_key", "relevance").agg(*powers)
    search = Window.partitionBy("search_key")
    # Comparisons are with the pairs of all other grades of the search.
    others = by_grade.select("search_key", "relevance", F.array(*[
        F.sum(f"_{r}").over(search) - F.col(f"_{r}") for r in range(DEGREE + 1)]).alias("_others"))
    joined = salted_left_join(scored, others, "search_key", "id", also=("relevance",), found=found)

    total = (F.col("lower") - F.col("higher")) / 2 + F.expr(_logistic_sum(odd_logistic(reach)))
    # Rounded, so that the order in which sums were added cannot change a tree.
    return joined.withColumn("_unit", unit).withColumn(
        "gain", F.round(total / (F.col("lower") + F.col("higher")), 9)).drop("_others", "_unit")


def fit_order(train: DataFrame, trees: int = TREES, step: float = STEP) -> list:
    """The trees, in order; none if no search has pairs with different grades.

    ``train`` has ``id, search_key, relevance, features``.  Every search counts the same,
    however many comparisons it has.
    """
    counts = cut_lineage(comparison_counts(train), "comparisons")
    found = heavy_keys(train, "search_key").collect()
    compared = salted_left_join(train, counts, "search_key", "id", how="inner", also=("relevance",),
                                found=found)
    weight = (F.col("lower") + F.col("higher")) / F.col("comparisons")
    scored = models.scoring_frame(
        compared.withColumn("weight", weight),
        keep=("search_key", "relevance", "lower", "higher", "weight")).withColumn("score", F.lit(0.0))
    if counts.isEmpty():
        return []
    fitted = []
    for _ in range(trees):
        # A leaf's mean gain is between -1 and 1, which bounds all scores.
        rows = cut_lineage(gains(scored, 2 * step * trees, found), "order-gains")
        tree = models.decision_tree().setLabelCol("gain").setWeightCol("weight").setPredictionCol("rise")
        fitted.append(tree.fit(rows.select("id", "gain", "weight", "features").repartition(
            models.FIT_PARTITIONS, "id").sortWithinPartitions("id")))
        scored = fitted[-1].transform(rows).withColumn(
            "score", F.col("score") + step * F.col("rise")).drop("rise", "gain")
    return fitted


def order_scores(fitted: list, pairs: DataFrame, keep: tuple[str, ...] = (), step: float = STEP) -> DataFrame:
    """``id, *keep, score``; within a search, a higher score means a better product."""
    scored = models.scoring_frame(pairs, keep).withColumn("score", F.lit(0.0))
    for tree in fitted:
        scored = tree.transform(scored).withColumn(
            "score", F.col("score") + step * F.col("rise")).drop("rise")
    return scored.select("id", *keep, "score")


def mean_ndcg(scored: DataFrame) -> float | None:
    """Mean NDCG over the searches with two or more pairs; grades count from 1."""
    graded = scored.withColumn("gain", F.col("relevance") - F.lit(1.0))
    return ndcg_by_group(graded, "search_key", score="score", gain="gain", tie="id", min_items=2).agg(
        F.avg("ndcg")).first()[0]
