"""Boosted trees that learn order: gradients against listed comparisons, and the order learnt."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from pairscore.operators import rank_trees

SCHEMA = "id long, search_key string, relevance double, features array<double>"


def test_polynomial_is_close_to_the_logistic_function():
    x = np.linspace(-4, 4, 1001)
    near = np.polynomial.Polynomial(rank_trees.odd_logistic(4.0))(x / 4)
    assert np.abs(near - (1 / (1 + np.exp(-x)) - 0.5)).max() < 1e-6


def _gains(rows):
    """Mean push on each pair, from every comparison in turn."""
    pushes = {}
    for i, key, grade, score in rows:
        mine = [(1 if grade > g else -1) / (1 + math.exp((score - s) * (1 if grade > g else -1)))
                for _, k, g, s in rows if k == key and g != grade]
        pushes[i] = sum(mine) / len(mine) if mine else None
    return pushes


def test_gains_equal_listed_comparisons(spark):
    rng = np.random.default_rng(1)
    # Made-up scores; one search holds half of all pairs, one has no comparison.
    rows = [(i, "hot" if i % 2 else f"k{i % 9}", float(rng.integers(1, 4)), float(rng.uniform(-2, 2)))
            for i in range(120)] + [(500, "alone", 2.0, 1.0), (501, "alone", 2.0, -1.0)]
    pairs = spark.createDataFrame(rows, "id long, search_key string, relevance double, score double")
    counted = pairs.join(rank_trees.comparison_counts(pairs), ["search_key", "relevance"])
    found = {r.id: r.gain for r in rank_trees.gains(counted, 4.0).collect()}
    expected = {i: g for i, g in _gains(rows).items() if g is not None}
    assert set(found) == set(expected)
    assert all(abs(found[i] - expected[i]) < 2e-6 for i in found)


def _made_up_pairs(spark, n=600):
    """Grades follow the first feature within a search; searches differ in their level."""
    rng = np.random.default_rng(5)
    x = rng.random((n, 2)).round(2)
    level = rng.integers(0, 2, 40)
    return spark.createDataFrame(
        [(i, f"k{i % 40}", 1.0 + int(level[i % 40]) + int(x[i, 0] > 0.5), x[i].tolist()) for i in range(n)], SCHEMA)


def test_learns_order_whatever_the_grades_are_called(spark):
    pairs = _made_up_pairs(spark)
    trees = rank_trees.fit_order(pairs, trees=3)
    scores = rank_trees.order_scores(trees, pairs, ("search_key", "relevance")).toPandas()
    both = scores.merge(scores, on="search_key")
    both = both[both.relevance_x > both.relevance_y]
    assert (both.score_x > both.score_y).mean() > 0.95
    loss = np.log1p(np.exp(both.score_y - both.score_x)).groupby(both.search_key).mean().mean()
    assert loss < math.log(2)
    renamed = pairs.withColumn("relevance", F.pow("relevance", F.lit(3.0)) + 7)
    again = rank_trees.order_scores(rank_trees.fit_order(renamed, trees=3), pairs).toPandas()
    assert dict(zip(again.id, again.score)) == dict(zip(scores.id, scores.score))


def test_no_comparisons_give_equal_scores(spark):
    pairs = _made_up_pairs(spark, 20).withColumn("relevance", F.lit(2.0))
    assert rank_trees.fit_order(pairs) == []
    assert {r.score for r in rank_trees.order_scores([], pairs).collect()} == {0.0}
