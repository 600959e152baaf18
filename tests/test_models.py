"""Split repeatability, model quality against the mean predictor, naive Bayes grades."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairscore.operators import models
from pairscore.plans import model_jobs


def test_split_depends_only_on_id(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "id")
    first = ids.select("id", models.split_part("id").alias("part"))
    shuffled = ids.repartition(7).orderBy(F.rand(3)).select(
        "id", models.split_part("id").alias("part"))
    assert first.exceptAll(shuffled).count() == 0
    share = first.where(F.col("part") == "train").count() / 20000
    assert abs(share - 0.7) <= 3 / np.sqrt(20000)


def test_folds_are_balanced(spark):
    n = 9000
    folds = spark.range(0, n).select(models.fold_of("id").alias("f")).groupBy("f").count().collect()
    assert sorted(r.f for r in folds) == [0, 1, 2]
    assert all(abs(r["count"] - n / 3) <= 3 * np.sqrt(n) for r in folds)


@pytest.fixture(scope="module")
def features(spark, sf001):
    return model_jobs.judged_features(spark, sf001)


def test_comparison_lists_each_model_with_its_own_error(features):
    rows = {r.model: r for r in models.compare_models(features).collect()}
    assert sorted(rows) == sorted(models.REGRESSORS)
    train, validation = (part.toPandas() for part in models.split(features))
    for name, row in rows.items():
        assert (row.train_rows, row.validation_rows) == (len(train), len(validation)) and row.seconds > 0
        scored = models.train_and_predict_validation(features, models.REGRESSORS[name]()).toPandas()
        error = np.sqrt(np.mean((scored.prediction - scored.relevance) ** 2))
        assert len(scored) == len(validation) and row.rmse == pytest.approx(error, abs=1e-9)
    # Least squares worked out by NumPy alone.
    x, x_new = (np.column_stack([np.ones(len(t)), np.stack(t.features)]) for t in (train, validation))
    ours = x_new @ np.linalg.lstsq(x, train.relevance, rcond=None)[0]
    assert rows["linear_regression"].rmse == pytest.approx(
        np.sqrt(np.mean((ours - validation.relevance) ** 2)), abs=1e-4)


def _mean_baseline(features):
    train, validation = models.split(features)
    mean = train.agg(F.avg("relevance")).first()[0]
    return validation.agg(F.sqrt(F.avg(F.pow(F.col("relevance") - mean, 2)))).first()[0]


@pytest.mark.parametrize("make", [models.linear_regression, models.decision_tree,
                                  models.random_forest, models.gradient_boosted_trees])
def test_regressors_beat_the_mean(features, make):
    scored = models.train_and_predict_validation(features, make())
    error = scored.agg(models.rmse()).first()[0]
    assert np.isfinite(error) and error < _mean_baseline(features)


def test_naive_bayes_predicts_whole_grades(features):
    grades = {r.prediction for r in models.naive_bayes_validation(features).collect()}
    assert grades <= {1.0, 2.0, 3.0}


def test_least_squares_matches_numpy(features):
    coefficients = {r.term: r.coefficient for r in models.linear_coefficients(features).collect()}
    rows = features.select("features", "relevance").collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.relevance for r in rows])
    design = np.hstack([np.ones((len(x), 1)), x])
    ours = design @ np.array([coefficients["intercept"]] +
                             [coefficients[name] for name in models.FEATURE_COLUMNS])
    best = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.sum((ours - y) ** 2) <= np.sum((best - y) ** 2) * (1 + 1e-6) + 1e-9


def test_predictions_repeat_across_partitioning(spark, features):
    model = models.fit(models.gradient_boosted_trees(), features)
    again = models.fit(models.gradient_boosted_trees(), features.repartition(5))
    a = models.predict(model, features).withColumnRenamed("prediction", "a")
    b = models.predict(again, features).withColumnRenamed("prediction", "b")
    assert a.join(b, "id").where(F.abs(F.col("a") - F.col("b")) > 1e-9).count() == 0


def test_ranking_and_correlation_laws(spark, sf001):
    from pairscore.plans import report_jobs

    ndcg = [r.ndcg for r in model_jobs.ranking_quality_by_query(spark, sf001).collect()]
    assert all(v is None or 0.0 <= v <= 1.0 + 1e-12 for v in ndcg)
    correlations = report_jobs.feature_label_correlation(spark, sf001).collect()
    assert len(correlations) == 12
    assert all(r.correlation is None or -1.0 <= r.correlation <= 1.0 for r in correlations)


def test_cross_validation_rows_add_up(spark, features):
    rows = {r.fold: r for r in models.cross_validate(features).collect()}
    n = features.count()
    assert sorted(rows) == ["0", "1", "2", "mean"]
    assert sum(rows[k]["rows"] for k in "012") == rows["mean"]["rows"] == n
    assert all(abs(rows[k]["rows"] - n / 3) <= 3 * np.sqrt(n) for k in "012")
    folded = features.withColumn("_fold", models.fold_of("id"))
    for k in range(3):
        mean = folded.where(F.col("_fold") != k).agg(F.avg("relevance")).first()[0]
        baseline = folded.where(F.col("_fold") == k).agg(
            F.sqrt(F.avg(F.pow(F.col("relevance") - mean, 2)))).first()[0]
        assert rows[str(k)].rmse < baseline


@pytest.mark.parametrize("step", [1, 233, 377, 610])
def test_split_share_holds_for_evenly_spaced_ids(spark, step):
    n = 5000
    ids = spark.range(0, n * step, step)
    share = ids.where(models.split_part("id") == "train").count() / n
    assert abs(share - 0.7) <= 3 / np.sqrt(n)


def _made_up_features(spark, rows):
    return spark.createDataFrame(rows, "id long, relevance double, features array<double>")


def test_naive_bayes_without_the_lowest_grade(spark):
    """Grades 2 and 3 only: a prediction is one of them."""
    rows = [(i, 2.0 + i % 2, [5.0 * (i % 2), 5.0 * (1 - i % 2)] + [1.0] * 10) for i in range(200)]
    scored = models.naive_bayes_validation(_made_up_features(spark, rows)).collect()
    assert scored and all(r.prediction == r.relevance for r in scored)


def test_least_squares_with_a_constant_feature(spark):
    rng = np.random.default_rng(5)
    x = rng.random((300, 12))
    x[:, 3] = 1.0
    y = x @ rng.random(12) + rng.normal(0, 0.3, 300)
    rows = [(i, float(y[i]), x[i].tolist()) for i in range(300)]
    found = {r.term: r.coefficient for r in models.linear_coefficients(
        _made_up_features(spark, rows)).collect()}
    ours = found["intercept"] + x @ np.array([found[c] for c in models.FEATURE_COLUMNS])
    design = np.hstack([np.ones((300, 1)), x])
    best = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert ((ours - y) ** 2).sum() <= ((best - y) ** 2).sum() * (1 + 1e-6)
