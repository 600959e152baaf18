"""Term counts: every word gets its stem, and the words of a text are counted where they are."""

from __future__ import annotations

from pyspark.sql import functions as F

from pairscore.functions.stem import stem
from pairscore.operators import tfidf
from pairscore.operators.terms import stem_vocabulary, stemmed_counts
from pairscore.operators.tfidf import TermTables, with_product_terms

WORDS = ["running", "skies", "'99", "'tis", "bm-87837", "5.5in.", "dogs'", "dog's'", "running ", "cafés",
         "plié", "yay", "by", "screws,", "x-ing", "", "happily!", "flies's"]


def test_every_word_gets_its_stem(spark):
    words = spark.createDataFrame([(w,) for w in WORDS], "token string")
    expected = {r.token: r.stem for r in words.select("token", stem("token").alias("stem")).collect()}
    texts = words.select(F.lit("title").alias("field"), F.col("token").alias("text"))
    found = {r.token: r.stem for r in stem_vocabulary(texts).collect()}
    assert found == {w: expected[w] for w in found} and len(found) >= len(WORDS) - 1


def test_words_are_not_moved_to_meet_their_stems(spark):
    texts = spark.createDataFrame([(1, "title", "two running dogs run"), (2, "title", "dogs")],
                                  "id long, field string, text string")
    counts = stemmed_counts(texts, ["id"])
    assert {(r.id, r.stem): r["count"] for r in counts.collect()} == {
        (1, "two"): 1, (1, "run"): 2, (1, "dog"): 1, (2, "dog"): 1}
    assert "hashpartitioning(token" not in counts._jdf.queryExecution().executedPlan().toString()


def test_terms_of_products_counted_beforehand_are_the_same(spark):
    pairs = spark.createDataFrame([(1, 7, "a drill", "drills"), (2, 8, None, "saw"), (3, 9, "saw", "")],
                                  "id long, product_uid long, product_title string, search_term string")
    products = spark.createDataFrame([(7, "red red", "drilling holes"), (8, None, "saws"), (6, "x", "y")],
                                     "product_uid long, product_attributes string, product_description string")
    at_once = TermTables(pairs, products).product_counts  # product 9 has no text
    before = TermTables(pairs, with_product_terms(products)).product_counts.select(at_once.columns)
    assert sorted(before.collect()) == sorted(at_once.collect()) and before.count() == 7


def test_products_are_dealt_to_more_parts_than_shuffles_have(spark, monkeypatch):
    """A task holds the terms of its products, so parts must grow with their number."""
    monkeypatch.setattr(tfidf, "PRODUCTS_PER_PART", 10)
    pairs = spark.range(400).selectExpr(
        "id", "id AS product_uid", "'drill' AS product_title", "'drill bits' AS search_term")
    products = spark.range(400).selectExpr(
        "id AS product_uid", "'steel' AS product_attributes", "concat('part ', id) AS product_description")
    tables = TermTables(pairs, products)
    assert tables.batch_products.rdd.getNumPartitions() > 30
    assert tables.batch_products.count() == 400
    tables.release()
