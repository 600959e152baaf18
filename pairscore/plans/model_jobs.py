"""Jobs that train, compare and apply relevance models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.text import search_key
from pairscore.operators import intervals, models, rank_trees
from pairscore.operators.enrich import enrich_pairs
from pairscore.operators.features import containment_features
from pairscore.operators.ranking import ndcg_by_group
from pairscore.plans import feature_jobs
from pairscore.plans.inputs import Inputs
from pairscore.session import cut_lineage

log = logging.getLogger(__name__)


def judged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of the usable judged pairs, materialised for repeated fits."""
    return cut_lineage(feature_jobs.relevance_features(spark, data_dir))


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, part``: each usable judged pair's side of the 70/30 split."""
    return Inputs(spark, data_dir).judged().select("id", models.split_part("id").alias("part"))


def decision_tree_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regression tree fitted on the training part, scored on the validation part."""
    return models.train_and_predict_validation(judged_features(spark, data_dir),
                                               models.decision_tree())


def random_forest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random forest fitted on the training part, scored on the validation part."""
    return models.train_and_predict_validation(judged_features(spark, data_dir),
                                               models.random_forest())


def boosted_trees_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees fitted on the training part, scored on the validation part."""
    return models.train_and_predict_validation(judged_features(spark, data_dir),
                                               models.gradient_boosted_trees())


def linear_regression_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares fitted on the training part, scored on the validation part."""
    return models.train_and_predict_validation(judged_features(spark, data_dir),
                                               models.linear_regression())


def naive_bayes_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on whole grades, scored on the validation part."""
    return models.naive_bayes_validation(judged_features(spark, data_dir))


def linear_regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, coefficient`` of least squares over all usable judged pairs."""
    return models.linear_coefficients(judged_features(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE and time of the four regressors on one 70/30 split."""
    return models.compare_models(feature_jobs.relevance_features(spark, data_dir))


def boosted_tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of variance reduction per feature in boosted trees fitted on all pairs."""
    return models.feature_importance(judged_features(spark, data_dir))


def cross_validate_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validated RMSE of the boosted trees."""
    return models.cross_validate(feature_jobs.relevance_features(spark, data_dir))


def ranking_quality_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG per search key of the boosted-tree predictions on the validation pairs."""
    scored = boosted_trees_validation(spark, data_dir)
    keys = Inputs(spark, data_dir).judged().select("id", search_key("search_term").alias("search_key"))
    graded = scored.join(keys, "id").withColumn("gain", F.col("relevance") - F.lit(1.0))
    return ndcg_by_group(graded, "search_key", score="prediction", gain="gain", tie="id",
                         min_items=2).select("search_key", "pairs", "ndcg")


def _model_on_all_judged(spark: SparkSession, data_dir: str):
    return models.fit(models.gradient_boosted_trees(), judged_features(spark, data_dir))


def predict_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, prediction`` for every distinct query pair; IDF fitted on the query pairs."""
    model = _model_on_all_judged(spark, data_dir)
    return models.predict(model, feature_jobs.query_pair_features(spark, data_dir))


def predict_relevance_shared_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, prediction`` for every distinct query pair; IDF from the judged pairs."""
    model = _model_on_all_judged(spark, data_dir)
    return models.predict(model, feature_jobs.shared_idf_features(spark, data_dir))


def containment_only_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, prediction`` from boosted trees on the three term-match counts only."""
    inputs = Inputs(spark, data_dir)
    products = inputs.products()
    hits = ["title_hits", "description_hits", "attributes_hits"]

    def counts(pairs: DataFrame, keep=()) -> DataFrame:
        enriched = enrich_pairs(pairs, products)
        table = containment_features(enriched)
        if keep:
            table = table.join(enriched.select("id", *keep), "id")
        return table.withColumn("features", F.array(*[F.col(h).cast("double") for h in hits]))

    train = cut_lineage(counts(inputs.judged(), keep=("relevance",)))
    model = models.fit(models.gradient_boosted_trees(), train)
    return models.predict(model, counts(inputs.queries()))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted relevance with a range that holds the true grade nine times out of ten."""
    return intervals.prediction_intervals(feature_jobs.relevance_features(spark, data_dir),
                                          feature_jobs.shared_idf_features(spark, data_dir))


def learn_to_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, search_key, relevance, score`` of the validation pairs, by trees that learn order.

    Logs the mean NDCG of these scores and that of the boosted trees that learn grades.
    """
    keys = Inputs(spark, data_dir).judged().select("id", search_key("search_term").alias("search_key"))
    features = cut_lineage(feature_jobs.relevance_features(spark, data_dir).select(
        "id", "relevance", "features").join(keys, "id"), "judged-features")
    train, validation = models.split(features)
    keep = ("search_key", "relevance")
    scores = cut_lineage(rank_trees.order_scores(rank_trees.fit_order(train), validation, keep), "order")
    grades = models.predict(models.fit(models.gradient_boosted_trees(), train), validation, keep)
    log.info("mean NDCG on the validation pairs: %s by order, %s by grade", rank_trees.mean_ndcg(scores),
             rank_trees.mean_ndcg(grades.withColumnRenamed("prediction", "score")))
    return scores
