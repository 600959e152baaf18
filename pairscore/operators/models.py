"""Splitting, training, scoring and evaluating relevance models with Spark MLlib.

Models are trained on the twelve features (the ``features`` array column) with
``relevance`` as the label.  Fits run distributed in MLlib; only the fitted
model and a handful of metrics reach the driver.

Repeatability: the train/validation split and the cross-validation folds are a
function of the pair id and the seed only, and the training rows are
hash-partitioned by id into a fixed number of partitions and sorted inside them
before a fit, so tree sampling sees the same rows in the same order however the
input was partitioned.
"""

from __future__ import annotations

import time

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairscore import SEED
from pairscore.operators.features import FEATURE_COLUMNS
from pairscore.session import cut_lineage

TRAIN_FRACTION = 0.7
#: Partitions of a training set.  Tree sampling depends on it, so it is the same at every size;
#: pass more for a training set that 16 tasks cannot hold.
FIT_PARTITIONS = 16


def unit_hash(id_col: Column | str, seed: int = SEED) -> Column:
    """A number in [0, 1) that depends only on the id and the seed."""
    mixed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11)  # 53 bits, exact as a double
    return mixed.cast("double") / F.lit(float(1 << 53))


def split_part(id_col: Column | str = "id", seed: int = SEED,
               train_fraction: float = TRAIN_FRACTION) -> Column:
    """``train`` or ``validation`` for a pair, from its id and the seed."""
    return F.when(unit_hash(id_col, seed) < F.lit(train_fraction), F.lit("train")).otherwise(
        F.lit("validation"))


def fold_of(id_col: Column | str = "id", folds: int = 3, seed: int = SEED) -> Column:
    """Cross-validation fold ``0 .. folds-1`` of a pair, from its id and the seed."""
    return F.floor(unit_hash(id_col, seed) * F.lit(folds)).cast("int")


def training_frame(features: DataFrame, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """``id, label, features`` (a vector), laid out the same way for any input order."""
    return (
        features.select("id", F.col("relevance").alias("label"),
                        array_to_vector("features").alias("features"))
        .repartition(partitions, "id")
        .sortWithinPartitions("id")
    )


def scoring_frame(features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id, *keep, features`` (a vector) for scoring."""
    return features.select("id", *keep, array_to_vector("features").alias("features"))


def linear_regression(iterations: int = 10, tolerance: float = 1e-6):
    """Least squares with intercept and no penalty.

    Features that depend on each other, such as a constant one, are fitted step by
    step; ``iterations`` and ``tolerance`` then say how close to the minimum.
    """
    return LinearRegression(maxIter=iterations, tol=tolerance, regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=True, standardization=True, solver="auto")


def decision_tree():
    """One regression tree on variance, depth <= 5, 32 bins."""
    return DecisionTreeRegressor(maxDepth=5, maxBins=32, impurity="variance", seed=SEED)


def random_forest():
    """20 bootstrapped regression trees, depth <= 5, 32 bins, a third of features per split."""
    return RandomForestRegressor(numTrees=20, maxDepth=5, maxBins=32,
                                 featureSubsetStrategy="onethird", impurity="variance",
                                 subsamplingRate=1.0, bootstrap=True, seed=SEED)


def gradient_boosted_trees():
    """Boosted regression trees: squared loss, 20 trees, step 0.1, depth <= 5, 32 bins."""
    return GBTRegressor(maxIter=20, stepSize=0.1, maxDepth=5, maxBins=32, lossType="squared",
                        subsamplingRate=1.0, seed=SEED)


REGRESSORS = {
    "random_forest": random_forest,
    "linear_regression": linear_regression,
    "decision_tree": decision_tree,
    "gradient_boosted_trees": gradient_boosted_trees,
}


def fit(estimator, features: DataFrame):
    """Fit ``estimator`` on ``id, relevance, features`` rows."""
    return estimator.fit(training_frame(features))


def predict(model, features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id, *keep, prediction``: the model's raw output, neither clipped nor rounded."""
    return model.transform(scoring_frame(features, keep)).select("id", *keep, "prediction")


def rmse(label: str = "relevance", prediction: str = "prediction") -> Column:
    """Aggregate: square root of the mean squared error."""
    return F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))


def split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training part, validation part) of a feature table."""
    part = split_part("id")
    return features.where(part == "train"), features.where(part == "validation")


def train_and_predict_validation(features: DataFrame, estimator) -> DataFrame:
    """Fit on the training part, return ``id, relevance, prediction`` on the validation part."""
    train, validation = split(features)
    model = fit(estimator, train)
    return predict(model, validation, keep=("relevance",))


# ---- naive Bayes on whole grades ------------------------------------------------------

def whole_grade(relevance: Column | str) -> Column:
    """Relevance rounded half up to the nearest whole grade, kept within 1..3."""
    r = F.col(relevance) if isinstance(relevance, str) else relevance
    return F.least(F.lit(3.0), F.greatest(F.lit(1.0), F.floor(r + F.lit(0.5))))


def naive_bayes_validation(features: DataFrame) -> DataFrame:
    """Multinomial naive Bayes on whole grades; predictions mapped back to grades 1..3.

    Classes are numbered over the grades that occur in training, in order.  Features
    are non-negative.
    """
    train, validation = split(features)
    grade = whole_grade("relevance")
    grades = sorted(r[0] for r in train.select(grade).distinct().collect())  # three at most
    known = F.array(*map(F.lit, grades))
    labelled = training_frame(train).withColumn(
        "label", (F.array_position(known, whole_grade("label")) - 1).cast("double"))
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(labelled)
    scored = model.transform(scoring_frame(validation, keep=("relevance",)))
    return scored.select("id", "relevance", F.element_at(
        known, (F.col("prediction") + 1).cast("int")).alias("prediction"))


# ---- reports ---------------------------------------------------------------------------

def compare_models(features: DataFrame) -> DataFrame:
    """``model, rmse, seconds, train_rows, validation_rows`` for the four regressors.

    The feature table is materialised once and shared by the four fits.  Each
    model is timed over its fit and its evaluation; no winner is picked.
    """
    spark = features.sparkSession
    cached = cut_lineage(features)
    train, validation = split(cached)
    sizes = cached.groupBy(split_part("id").alias("part")).count().collect()
    rows_by_part = {r["part"]: r["count"] for r in sizes}
    results = []
    for name, make in REGRESSORS.items():
        started = time.perf_counter()
        model = fit(make(), train)
        error = predict(model, validation, keep=("relevance",)).agg(rmse()).first()[0]
        results.append((name, float(error) if error is not None else None,
                        time.perf_counter() - started,
                        rows_by_part.get("train", 0), rows_by_part.get("validation", 0)))
    schema = T.StructType([
        T.StructField("model", T.StringType()), T.StructField("rmse", T.DoubleType()),
        T.StructField("seconds", T.DoubleType()), T.StructField("train_rows", T.LongType()),
        T.StructField("validation_rows", T.LongType()),
    ])
    return spark.createDataFrame(results, schema)


def linear_coefficients(features: DataFrame) -> DataFrame:
    """``term, coefficient``: least squares with intercept over all rows."""
    model = fit(linear_regression(1000, 1e-12), features)
    rows = [("intercept", float(model.intercept))] + [
        (name, float(value)) for name, value in zip(FEATURE_COLUMNS, model.coefficients.toArray())]
    return features.sparkSession.createDataFrame(rows, "term string, coefficient double")


def feature_importance(features: DataFrame) -> DataFrame:
    """``feature, importance``: each feature's share of the boosted trees' variance reduction."""
    model = fit(gradient_boosted_trees(), features)
    values = model.featureImportances.toArray()
    rows = [(name, float(values[i]) if i < len(values) else 0.0)
            for i, name in enumerate(FEATURE_COLUMNS)]
    return features.sparkSession.createDataFrame(rows, "feature string, importance double")


def cross_validate(features: DataFrame, estimator_factory=gradient_boosted_trees,
                   folds: int = 3) -> DataFrame:
    """``fold, rows, rmse`` per fold plus a ``mean`` row (mean rmse, total rows)."""
    cached = cut_lineage(features.withColumn("_fold", fold_of("id", folds)))
    results = []
    for k in range(folds):
        model = fit(estimator_factory(), cached.where(F.col("_fold") != k))
        held_out = cached.where(F.col("_fold") == k)
        row = predict(model, held_out, keep=("relevance",)).agg(
            F.count(F.lit(1)).alias("rows"), rmse().alias("rmse")).first()
        results.append((str(k), int(row["rows"]), float(row["rmse"])))
    total = sum(r[1] for r in results)
    mean = sum(r[2] for r in results) / len(results)
    results.append(("mean", total, mean))
    return features.sparkSession.createDataFrame(results, "fold string, rows bigint, rmse double")

