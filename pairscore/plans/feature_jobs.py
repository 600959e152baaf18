"""Jobs that clean, enrich and featurise the pairs.

Every job is a function of ``(spark, data_dir)`` returning a DataFrame; nothing is
collected.  ``data_dir`` holds the four tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore import NUM_BUCKETS
from pairscore.operators import features as feats
from pairscore.operators.enrich import enrich_pairs
from pairscore.operators.pairs import label_quarantine
from pairscore.operators.products import concat_attributes, conflicting_descriptions
from pairscore.operators.terms import (
    FIELD_NAMES,
    remove_stop_word_fields,
    stem_vocabulary,
    tokenize_fields,
    unpivot_fields,
)
from pairscore.operators.tfidf import TermTables, dense_weights
from pairscore.plans.inputs import Inputs

PAIR_COLUMNS = ("id", "product_uid", "product_title", "search_term")


def judged_tables(spark: SparkSession, data_dir: str) -> TermTables:
    """Term tables of the usable judged pairs, IDF fitted on them."""
    inputs = Inputs(spark, data_dir)
    return TermTables(inputs.judged(), inputs.products())


def query_tables(spark: SparkSession, data_dir: str, shared_idf: bool = False) -> TermTables:
    """Term tables of the distinct query pairs.

    With ``shared_idf`` the judged pairs' IDF weights them, so a pair's features do
    not depend on the rest of its batch; otherwise IDF is fitted on the query pairs.
    """
    inputs = Inputs(spark, data_dir)
    products = inputs.products()
    pairs = inputs.queries().select(*PAIR_COLUMNS)
    fitted = TermTables(inputs.judged(), products).own_idf if shared_idf else None
    return TermTables(pairs, products, fitted)


# ---- cleaning -----------------------------------------------------------------------

def load_judged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable judged pairs, one row per id, grade parsed to a double."""
    return Inputs(spark, data_dir).judged()


def quarantined_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judged pairs whose grade is unusable, with the raw value and the reason."""
    return label_quarantine(Inputs(spark, data_dir).judged_raw())


def load_query_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The query feed with re-delivered copies collapsed, all five columns."""
    return Inputs(spark, data_dir).queries()


def attribute_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product: its attribute values sorted and space-joined."""
    return concat_attributes(Inputs(spark, data_dir).attributes())


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with several description rows, and the text the features use."""
    return conflicting_descriptions(Inputs(spark, data_dir).descriptions())


def enriched_judged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable judged pairs with their product's attribute text and description."""
    inputs = Inputs(spark, data_dir)
    return enrich_pairs(inputs.judged(), inputs.products())


# ---- text to terms ------------------------------------------------------------------

def field_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, field, tokens`` for the four fields of every usable judged pair."""
    return tokenize_fields(enriched_judged_pairs(spark, data_dir))


def field_tokens_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, field, tokens`` with English stop words removed."""
    return remove_stop_word_fields(enriched_judged_pairs(spark, data_dir))


def stems_of_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token, stem`` for every distinct token of judged and query pair text.

    Pair fields come from each pair; product fields once per product that any
    usable judged pair or distinct query pair shows.
    """
    inputs = Inputs(spark, data_dir)
    judged = inputs.judged().select(*PAIR_COLUMNS)
    queries = inputs.queries().select(*PAIR_COLUMNS)
    pairs = judged.unionByName(queries)
    pair_texts = unpivot_fields(pairs, [], (("search_term", "search_term"),
                                             ("title", "product_title")))
    shown = pairs.select("product_uid").distinct()
    product_texts = unpivot_fields(
        shown.join(inputs.products(), "product_uid", "left"), [],
        (("description", "product_description"), ("attributes", "product_attributes")))
    return stem_vocabulary(pair_texts.unionByName(product_texts))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, field, bucket, count`` for every usable judged pair and field."""
    return judged_tables(spark, data_dir).counts_per_pair()


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``field, bucket, doc_freq, idf`` fitted on the usable judged pairs."""
    return judged_tables(spark, data_dir).own_idf.table.select("field", "bucket", "doc_freq", "idf")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, field, bucket, weight`` for every usable judged pair and field."""
    return judged_tables(spark, data_dir).weights_per_pair()


def export_dense_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, field, weights``: each pair's four TF-IDF vectors at full width (20,000)."""
    tables = judged_tables(spark, data_dir)
    dense = dense_weights(tables.weights_per_pair(), ["id", "field"], NUM_BUCKETS)
    every_field = tables.pairs.select(
        "id", F.explode(F.array(*[F.lit(f) for f in FIELD_NAMES])).alias("field"))
    zeros = F.array_repeat(F.lit(0.0), NUM_BUCKETS)
    return every_field.join(dense, ["id", "field"], "left").select(
        "id", "field", F.coalesce(F.col("weights"), zeros).alias("weights"))


# ---- features ----------------------------------------------------------------------

def similarity_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, field, dot, qq, dd`` per usable judged pair and product field."""
    return feats.similarity_sums(judged_tables(spark, data_dir))


def _similarity(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    features = feats.relevance_features(judged_tables(spark, data_dir))
    return features.select("id", *[f"{f}_{kind}" for f in feats.SIMILARITY_FIELDS])


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of the query to title, description and attributes."""
    return _similarity(spark, data_dir, "cosine")


def euclidean_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One over one plus the Euclidean distance of the query to each field."""
    return _similarity(spark, data_dir, "euclidean")


def tanimoto_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted Tanimoto similarity of the query to each field."""
    return _similarity(spark, data_dir, "tanimoto")


def term_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw query terms found in the raw title, description and attribute text."""
    return feats.containment_features(enriched_judged_pairs(spark, data_dir))


def relevance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve features and the grade of every usable judged pair."""
    return feats.relevance_features(judged_tables(spark, data_dir), keep=("relevance",))


def query_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve features of every distinct query pair, IDF fitted on the query pairs."""
    return feats.relevance_features(query_tables(spark, data_dir))


def shared_idf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve features of every distinct query pair, IDF from the judged pairs."""
    return feats.relevance_features(query_tables(spark, data_dir, shared_idf=True))


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty feature rows of the usable judged pairs with the smallest ids.

    IDF is fitted on all pairs; only the twenty are featurised.
    """
    inputs = Inputs(spark, data_dir)
    judged, products = inputs.judged(), inputs.products()
    fitted = TermTables(judged, products).own_idf
    first = TermTables(judged.orderBy("id").limit(20), products, fitted)
    return feats.relevance_features(first, keep=("relevance",)).drop("features").orderBy("id")
