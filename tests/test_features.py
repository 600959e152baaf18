"""The twelve features on the hand-sized golden catalogue, plus laws on real tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import golden
from pairscore import NUM_BUCKETS
from pairscore.functions.hashing import bucket_of
from pairscore.operators.features import (
    FEATURE_COLUMNS,
    pairs_with_sums,
    relevance_features,
    similarity_sums,
)
from pairscore.operators.pairs import usable_judged_pairs
from pairscore.operators.products import product_text
from pairscore.operators.tfidf import TermTables, dense_weights
from pairscore.plans import feature_jobs
from pairscore.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def golden_tables(spark):
    judged = spark.createDataFrame(golden.PAIRS, SCHEMAS["judged_pairs"])
    attributes = spark.createDataFrame(golden.ATTRIBUTES, SCHEMAS["product_attributes"])
    descriptions = spark.createDataFrame(golden.DESCRIPTIONS, SCHEMAS["product_descriptions"])
    return TermTables(usable_judged_pairs(judged), product_text(attributes, descriptions))


def test_buckets(spark):
    df = spark.createDataFrame([("",), ("wood",), ("drill",), ("angl",), ("deck",)], "t string")
    assert [r.b for r in df.select(bucket_of("t").alias("b")).collect()] == [
        13372, 4375, 16335, 17462, 59]


def test_golden_features(golden_tables):
    rows = relevance_features(golden_tables).orderBy("id").collect()
    assert [r.id for r in rows] == [1, 2, 3, 4, 5]
    for row in rows:
        got = [row[c] for c in FEATURE_COLUMNS]
        assert got == pytest.approx(list(golden.FEATURES[row.id]), abs=1e-6), row.id
        assert row.features == pytest.approx(got)


def test_golden_idf_counts_pairs_not_products(golden_tables):
    idf = {(r.field, r.bucket): (r.doc_freq, r.idf) for r in golden_tables.own_idf.table.collect()}
    # "bracket" is in product 100's description, shown by pairs 1 and 2: it counts twice.
    doc_freq, weight = idf[("description", 16312)]
    assert doc_freq == 2 and weight == pytest.approx(math.log(6 / 3))
    # The empty token of the missing description of product 102 counts for pairs 4 and 5.
    assert idf[("description", 13372)][0] == 2


def test_sums_match_dense_numpy(golden_tables):
    weights = golden_tables.weights_per_pair().collect()
    dense = {}
    for r in weights:
        dense.setdefault((r.id, r.field), np.zeros(NUM_BUCKETS))[r.bucket] = r.weight
    zero = np.zeros(NUM_BUCKETS)
    for r in similarity_sums(golden_tables).collect():
        q = dense.get((r.id, "search_term"), zero)
        d = dense.get((r.id, r.field), zero)
        assert (r.dot, r.qq, r.dd) == pytest.approx((q @ d, q @ q, d @ d), abs=1e-9)


def test_dense_export_width(spark, golden_tables):
    dense = dense_weights(golden_tables.weights_per_pair(), ["id", "field"]).collect()
    assert all(len(r.weights) == NUM_BUCKETS for r in dense)


def test_dense_export_puts_each_weight_in_its_bucket(spark):
    rows = [("a", 0, 1.5), ("a", 3, 2.5), ("b", 4, 0.5), ("c", 2, 1.0), ("c", 1, 3.0)]
    sparse = spark.createDataFrame(rows, "id string, bucket int, weight double")
    assert {r.id: r.weights for r in dense_weights(sparse, ["id"], 5).collect()} == {
        "a": [1.5, 0, 0, 2.5, 0], "b": [0, 0, 0, 0, 0.5], "c": [0, 3.0, 1.0, 0, 0]}


@pytest.fixture(scope="module")
def real_features(spark, sf001):
    return feature_jobs.relevance_features(spark, sf001).cache()


def test_one_row_per_usable_pair(spark, sf001, real_features):
    usable = feature_jobs.load_judged_pairs(spark, sf001)
    assert real_features.count() == usable.count() == real_features.select("id").distinct().count()


def test_preview_is_the_start_of_the_feature_table(spark, sf001, real_features):
    preview = feature_jobs.preview_features(spark, sf001)
    want = real_features.drop("features").orderBy("id").limit(20)
    assert preview.columns == want.columns
    assert [tuple(r) for r in preview.collect()] == [tuple(r) for r in want.collect()]


def test_feature_laws(real_features):
    sims = [c for c in FEATURE_COLUMNS if not c.endswith("_hits")]
    bad = real_features.where(
        F.exists(F.array(*[F.col(c) for c in sims]), lambda v: (v < 0) | (v > 1))).count()
    assert bad == 0
    assert real_features.where(F.col("title_hits") < 0).count() == 0


def test_features_do_not_depend_on_partitioning(spark, sf001, real_features):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = feature_jobs.relevance_features(spark, sf001)
        diff = real_features.select("id", "features").exceptAll(again.select("id", "features"))
        assert diff.count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_shared_idf_features_are_batch_independent(spark, sf001):
    full = feature_jobs.shared_idf_features(spark, sf001)
    ids = [r.id for r in full.select("id").orderBy("id").limit(50).collect()]
    from pairscore.operators.features import features_for
    from pairscore.plans.inputs import Inputs

    inputs = Inputs(spark, sf001)
    products = inputs.products()
    fitted = TermTables(inputs.judged(), products).own_idf
    part = inputs.queries().where(F.col("id").isin(ids)).select(
        "id", "product_uid", "product_title", "search_term")
    alone = features_for(part, products, fitted).select("id", "features")
    together = full.where(F.col("id").isin(ids)).select("id", "features")
    a = {r.id: r.features for r in alone.collect()}
    b = {r.id: r.features for r in together.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == pytest.approx(b[key], abs=1e-12)


def test_plan_has_no_python_or_cartesian_step(real_features):
    plan = real_features._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_repeated_ids_are_rejected(spark):
    # Made-up pairs where one id arrives with two different rows.
    rows = [(1, 10, "Drill", "drill", 2.0), (1, 11, "Saw", "saw", 1.0)]
    pairs = spark.createDataFrame(rows, "id long, product_uid long, product_title string, "
                                        "search_term string, relevance double")
    products = spark.createDataFrame([], "product_uid long, product_attributes string, "
                                         "product_description string")
    with pytest.raises(ValueError):
        TermTables(pairs, products)


def test_pairs_leave_product_text_behind_when_terms_are_matched(golden_tables):
    """Text joined to pairs would be moved again, once for each pair, to meet the sums."""
    columns = set(pairs_with_sums(golden_tables).columns)
    assert {"title_hits", "description_hits", "attributes_hits", "qq"} <= columns
    assert not columns & {"product_title", "search_term", "product_description", "product_attributes"}
