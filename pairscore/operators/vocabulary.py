"""Reports over stems and hash buckets: term statistics, vocabulary, collisions, IDF shift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.functions.hashing import bucket_of
from pairscore.operators.terms import FIELD_NAMES, PAIR_FIELDS
from pairscore.operators.tfidf import FittedIdf, TermTables


def term_relevance_stats(tables: TermTables) -> DataFrame:
    """``stem, pairs, mean_relevance`` over search-term stems of judged pairs."""
    stems = tables.pair_stems.where(F.col("field") == "search_term").select("id", "stem").distinct()
    graded = stems.join(tables.pairs.select("id", "relevance"), "id")
    return graded.groupBy("stem").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("relevance").alias("mean_relevance"))


def field_vocabulary(tables: TermTables) -> DataFrame:
    """``field, distinct_stems, total_terms, empty_pairs`` for each of the four fields.

    Product fields count a product's terms once per pair that shows it.
    """
    n = tables.n_pairs
    pair_fields = [name for name, _ in PAIR_FIELDS]
    pair_side = tables.pair_stems.groupBy("field").agg(
        F.count_distinct("stem").alias("distinct_stems"),
        F.sum("count").alias("total_terms"),
        F.count_distinct("id").alias("_with_terms"))
    product_side = tables.product_stems.groupBy("field").agg(
        F.count_distinct("stem").alias("distinct_stems"),
        F.sum(F.col("count") * F.col("n_pairs")).alias("total_terms"))
    product_with_terms = tables.product_stems.select("field", "product_uid", "n_pairs").distinct() \
        .groupBy("field").agg(F.sum("n_pairs").alias("_with_terms"))
    product_side = product_side.join(product_with_terms, "field")
    fields = tables.pairs.sparkSession.createDataFrame([(f,) for f in FIELD_NAMES], "field string")
    stats = pair_side.where(F.col("field").isin(pair_fields)).unionByName(product_side)
    return fields.join(stats, "field", "left").select(
        "field",
        F.coalesce(F.col("distinct_stems"), F.lit(0)).cast("long").alias("distinct_stems"),
        F.coalesce(F.col("total_terms"), F.lit(0)).cast("long").alias("total_terms"),
        (n - F.coalesce(F.col("_with_terms"), F.lit(0))).cast("long").alias("empty_pairs"))


def bucket_collisions(stems: DataFrame) -> DataFrame:
    """``bucket, stems, n_stems`` for buckets holding two or more distinct stems."""
    distinct = stems.select("stem").distinct().withColumn("bucket", bucket_of("stem"))
    return distinct.groupBy("bucket").agg(
        F.array_sort(F.collect_list("stem")).alias("stems"),
        F.count(F.lit(1)).cast("int").alias("n_stems"),
    ).where(F.col("n_stems") >= 2)


def idf_shift(judged: FittedIdf, queries: FittedIdf) -> DataFrame:
    """``field, bucket, judged_idf, query_idf, difference``; absent buckets weigh ln(N+1)."""
    a = judged.table.select("field", "bucket", F.col("idf").alias("_j"))
    b = queries.table.select("field", "bucket", F.col("idf").alias("_q"))
    joined = a.join(b, ["field", "bucket"], "full_outer")
    return joined.select(
        "field", "bucket",
        F.coalesce(F.col("_j"), judged.unseen()).alias("judged_idf"),
        F.coalesce(F.col("_q"), queries.unseen()).alias("query_idf"),
    ).withColumn("difference", F.col("query_idf") - F.col("judged_idf"))
