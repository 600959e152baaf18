"""Hashed term frequencies, IDF fitting and TF-IDF weights, kept sparse as rows.

A vector is a set of ``(key, field, bucket, value)`` rows, never a dense array.

Document frequencies are counted over pairs, per field (a product shown in k
pairs counts k times), but product text is analysed once per product: each
product's bucket rows carry its pair count, and the document frequency of a
product field is the sum of those counts.  All four fields are fitted in one
aggregate.  The IDF table has at most ``4 * NUM_BUCKETS`` rows whatever the data
size, so it is broadcast to weight the counts without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore import NUM_BUCKETS
from pairscore.functions.hashing import bucket_of
from pairscore.operators.skew import salted_left_join
from pairscore.session import cut_lineage, reuse
from pairscore.operators.terms import (
    PAIR_FIELDS,
    PRODUCT_FIELDS,
    hashed_counts,
    stemmed_counts,
    unpivot_fields,
)


EXACT_SUM_TYPE = "decimal(38,18)"
#: Column of a products table that holds the terms counted by ``with_product_terms``.
PRODUCT_TERMS = "product_terms"
#: About so many products have their text analysed in one task.
PRODUCTS_PER_PART = 2000


def exact_sum(value: Column) -> Column:
    """Sum of doubles that does not depend on the order rows arrive in.

    Each term is rounded once to 18 decimals and added as a decimal, which is
    exact and associative, so the result is the same for any partitioning.
    """
    return F.sum(value.cast(EXACT_SUM_TYPE)).cast("double")


def idf_value(n: Column, doc_freq: Column) -> Column:
    """``ln((N + 1) / (doc_freq + 1))``."""
    return F.log((n + F.lit(1.0)) / (doc_freq + F.lit(1.0)))


def require_unique_ids(pairs: DataFrame) -> None:
    """Fail when an id occurs twice: sparse vectors are keyed by id and would merge.

    Pairs that were de-duplicated on id are already partitioned by it, so this
    group-by needs no shuffle.
    """
    repeated = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    found = repeated.limit(1).collect()
    if found:
        raise ValueError(f"pair id {found[0]['id']} occurs {found[0]['_n']} times")


def _terms_of_no_text() -> Column:
    """The terms of a product without text: the empty word, once in each field."""
    return F.array(*[F.struct(F.lit(name).alias("field"), bucket_of(F.lit("")).alias("bucket"),
                              F.lit(1).cast("long").alias("count")) for name, _ in PRODUCT_FIELDS])


def product_parts(spark: SparkSession, products: int) -> int:
    """Into how many parts so many products are dealt to have their text analysed.

    A task counts all terms of its products at once, so there are more parts for more
    products, whatever the number of shuffle partitions.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(products / PRODUCTS_PER_PART))


def with_product_terms(products: DataFrame) -> DataFrame:
    """``products`` with the counted terms of their text, for many ``TermTables`` over them.

    Each batch of pairs then looks its products' terms up instead of analysing text again.
    Products are dealt out once; their terms are counted, gathered and joined where they are.
    """
    products = products.repartition(
        product_parts(products.sparkSession, products.count()), "product_uid")
    terms = hashed_counts(unpivot_fields(products, ["product_uid"], PRODUCT_FIELDS), ["product_uid"])
    return products.join(terms.groupBy("product_uid").agg(
        F.collect_list(F.struct("field", "bucket", "count")).alias(PRODUCT_TERMS)), "product_uid", "left")


@dataclass
class FittedIdf:
    """An IDF table ``field, bucket, doc_freq, idf`` fitted on ``n`` pairs."""

    table: DataFrame
    n: Column

    def unseen(self) -> Column:
        """The weight of a bucket that never occurred in the fitted pairs: ``ln(N + 1)``."""
        return F.log(self.n + F.lit(1.0))


class TermTables:
    """The sparse term tables of one batch of pairs.

    ``pairs`` holds one row per id with ``id, product_uid, product_title,
    search_term``; ``products`` one row per product with ``product_attributes`` and
    ``product_description``.  When ``fitted`` is given, its IDF weights the batch
    (so a pair's weights do not depend on the other pairs of the batch); otherwise
    IDF is fitted on the batch itself.
    """

    def __init__(self, pairs: DataFrame, products: DataFrame, fitted: FittedIdf | None = None,
                 num_buckets: int = NUM_BUCKETS, check_unique: bool = True):
        # The batch is read by several branches (counts, IDF, enrichment); it is
        # materialised once so the de-duplicating shuffle and the tokenizing of
        # product text run once per batch.
        self._kept: list[DataFrame] = []
        self.pairs = self._keep(pairs)
        self.products = products
        self.fitted = fitted
        self.num_buckets = num_buckets
        if check_unique:
            require_unique_ids(self.pairs)

    def _keep(self, df: DataFrame) -> DataFrame:
        self._kept.append(reuse(df))
        return self._kept[-1]

    def release(self) -> None:
        """Free the tables kept for reuse, once the batch's results are written."""
        while self._kept:
            self._kept.pop().unpersist()

    # ---- inputs at their natural grain -------------------------------------------
    @cached_property
    def batch_products(self) -> DataFrame:
        """``product_uid, n_pairs, product_attributes, product_description`` for the batch."""
        shown = self.pairs.agg(F.approx_count_distinct("product_uid")).first()[0]
        parts = product_parts(self.pairs.sparkSession, shown)
        counts = self.pairs.groupBy("product_uid").agg(F.count(F.lit(1)).alias("n_pairs"))
        return self._keep(counts.repartition(parts, "product_uid").join(
            self.products.repartition(parts, "product_uid"), "product_uid", "left"))

    @cached_property
    def n_pairs(self) -> Column:
        """Number of pairs in the batch."""
        return F.lit(self.pairs.count())

    # ---- stems and counts --------------------------------------------------------
    def _pair_texts(self) -> DataFrame:
        return unpivot_fields(self.pairs, ["id", "product_uid"], PAIR_FIELDS)

    def _product_texts(self) -> DataFrame:
        return unpivot_fields(self.batch_products, ["product_uid", "n_pairs"], PRODUCT_FIELDS)

    @cached_property
    def pair_stems(self) -> DataFrame:
        """``id, product_uid, field, stem, bucket, count`` for search_term and title."""
        return stemmed_counts(self._pair_texts(), ["id", "product_uid"])

    @cached_property
    def product_stems(self) -> DataFrame:
        """``product_uid, n_pairs, field, stem, bucket, count`` for description and attributes."""
        return stemmed_counts(self._product_texts(), ["product_uid", "n_pairs"])

    @cached_property
    def pair_counts(self) -> DataFrame:
        """``id, product_uid, field, bucket, count`` for search_term and title."""
        return self._keep(hashed_counts(self._pair_texts(), ["id", "product_uid"]))

    @cached_property
    def product_counts(self) -> DataFrame:
        """``product_uid, n_pairs, field, bucket, count`` for description and attributes."""
        if PRODUCT_TERMS in self.products.columns:
            return self._keep(self.batch_products.select("product_uid", "n_pairs", F.inline(
                F.coalesce(PRODUCT_TERMS, _terms_of_no_text()))))
        return self._keep(hashed_counts(self._product_texts(), ["product_uid", "n_pairs"]))

    def counts_per_pair(self) -> DataFrame:
        """``id, field, bucket, count`` for all four fields of every pair.

        Product fields are expanded to each pair of the product; this output grows
        with pairs times product vocabulary, so features never use it.
        """
        product_side = salted_left_join(
            self.pairs.select("id", "product_uid"), self.product_counts.drop("n_pairs"),
            "product_uid", salt_from="id", how="inner")
        return self.pair_counts.select("id", "field", "bucket", "count").unionByName(
            product_side.select("id", "field", "bucket", "count"))

    # ---- IDF --------------------------------------------------------------------
    @cached_property
    def own_idf(self) -> FittedIdf:
        """IDF fitted on this batch: ``field, bucket, doc_freq, idf``."""
        pair_df = self.pair_counts.groupBy("field", "bucket").agg(
            F.count(F.lit(1)).alias("doc_freq"))
        product_df = self.product_counts.groupBy("field", "bucket").agg(
            F.sum("n_pairs").alias("doc_freq"))
        n = self.n_pairs
        table = pair_df.unionByName(product_df).withColumn(
            "idf", idf_value(n, F.col("doc_freq")))
        # Every weight is read from this small table, so it is made once.
        return FittedIdf(cut_lineage(table, "idf"), n)

    @property
    def idf(self) -> FittedIdf:
        return self.fitted if self.fitted is not None else self.own_idf

    def _weigh(self, counts: DataFrame) -> DataFrame:
        fitted = self.idf
        idf = F.broadcast(fitted.table.select("field", "bucket", "idf"))
        return counts.join(idf, ["field", "bucket"], "left").withColumn(
            "weight", F.col("count") * F.coalesce(F.col("idf"), fitted.unseen())
        ).drop("idf")

    @cached_property
    def pair_weights(self) -> DataFrame:
        """``id, product_uid, field, bucket, count, weight`` for search_term and title."""
        return self._weigh(self.pair_counts)

    @cached_property
    def product_weights(self) -> DataFrame:
        """``product_uid, n_pairs, field, bucket, count, weight`` for description, attributes."""
        return self._weigh(self.product_counts)

    def weights_per_pair(self) -> DataFrame:
        """``id, field, bucket, weight`` for all four fields of every pair."""
        product_side = salted_left_join(
            self.pairs.select("id", "product_uid"),
            self.product_weights.select("product_uid", "field", "bucket", "weight"),
            "product_uid", salt_from="id", how="inner")
        return self.pair_weights.select("id", "field", "bucket", "weight").unionByName(
            product_side.select("id", "field", "bucket", "weight"))

    # ---- sparse sums ------------------------------------------------------------
    @cached_property
    def product_norms(self) -> DataFrame:
        """``product_uid, description_dd, attributes_dd``: squared norms of product vectors."""
        return self.product_weights.groupBy("product_uid").agg(
            *[exact_sum(F.when(F.col("field") == name, F.col("weight") * F.col("weight"))
                        .otherwise(F.lit(0.0))).alias(f"{name}_dd")
              for name, _ in PRODUCT_FIELDS])

    @cached_property
    def pair_sums(self) -> DataFrame:
        """``id, qq, title_dd, title_dot, description_dot, attributes_dot`` per pair with terms.

        All contributions are unioned and summed in one aggregate keyed by id.
        Pairs with no query and no title terms have no row; read missing sums as 0.
        """
        w = self.pair_weights
        query = w.where(F.col("field") == "search_term").select(
            "id", "product_uid", "bucket", F.col("weight").alias("qw"))
        title = w.where(F.col("field") == "title").select(
            "id", "bucket", F.col("weight").alias("tw"))
        product = self.product_weights.select(
            "product_uid", "bucket", "field", F.col("weight").alias("pw"))
        zero = F.lit(0.0)
        parts = [
            query.select("id", (F.col("qw") * F.col("qw")).alias("qq"), zero.alias("title_dd"),
                         zero.alias("title_dot"), zero.alias("description_dot"),
                         zero.alias("attributes_dot")),
            title.select("id", zero.alias("qq"), (F.col("tw") * F.col("tw")).alias("title_dd"),
                         zero.alias("title_dot"), zero.alias("description_dot"),
                         zero.alias("attributes_dot")),
            query.join(title, ["id", "bucket"]).select(
                "id", zero.alias("qq"), zero.alias("title_dd"),
                (F.col("qw") * F.col("tw")).alias("title_dot"), zero.alias("description_dot"),
                zero.alias("attributes_dot")),
            salted_left_join(query, product, "product_uid", salt_from="id", how="inner",
                             also=("bucket",), counted=self.pairs).select(
                "id", zero.alias("qq"), zero.alias("title_dd"), zero.alias("title_dot"),
                F.when(F.col("field") == "description", F.col("qw") * F.col("pw"))
                .otherwise(zero).alias("description_dot"),
                F.when(F.col("field") == "attributes", F.col("qw") * F.col("pw"))
                .otherwise(zero).alias("attributes_dot")),
        ]
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        return union.groupBy("id").agg(
            *[exact_sum(F.col(c)).alias(c) for c in
              ("qq", "title_dd", "title_dot", "description_dot", "attributes_dot")])


def dense_weights(weights: DataFrame, keys: list[str], num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """``keys..., weights``: each key's sparse ``bucket, weight`` rows as a full-width array.

    Only for export to tools that need dense input: each row holds
    ``num_buckets`` doubles.
    """
    sparse = weights.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("bucket", "weight"))).alias("_w"))

    def zeros(after: Column, before: Column) -> Column:
        return F.array_repeat(F.lit(0.0), (before - after - 1).cast("int"))

    filled = F.transform("_w", lambda w, i: F.concat(
        zeros(F.coalesce(F.get("_w", i - 1)["bucket"], F.lit(-1)), w["bucket"]),
        F.array(w["weight"])))
    tail = zeros(F.element_at("_w", -1)["bucket"], F.lit(num_buckets))
    return sparse.select(*keys, F.concat(F.flatten(filled), tail).alias("weights"))
