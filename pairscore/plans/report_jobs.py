"""Data-quality, statistics, vocabulary and approximate-summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.text import search_key, tokenize
from pairscore.operators import bursts, phrases, quality, stats, vocabulary
from pairscore.operators.duplicates import exact_duplicate_descriptions as group_exact_duplicates
from pairscore.operators.duplicates import near_duplicate_pairs
from pairscore.operators.features import containment_features
from pairscore.operators.enrich import enrich_pairs
from pairscore.operators.products import chosen_descriptions
from pairscore.operators.related import related_searches as find_related_searches
from pairscore.operators.spelling import correct_search_terms as correct_terms
from pairscore.operators.terms import stemmed_counts, unpivot_fields
from pairscore.plans import feature_jobs
from pairscore.plans.inputs import Inputs


# ---- data quality ------------------------------------------------------------------

def duplicate_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once in either pairs table, with copy counts."""
    inputs = Inputs(spark, data_dir)
    return quality.duplicate_pair_ids(inputs.judged_raw(), inputs.query_raw())


def missing_product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs lacking a title, a description or any attribute value, per source."""
    inputs = Inputs(spark, data_dir)
    return quality.missing_product_text(inputs.judged(), inputs.queries(), inputs.attributes(),
                                        inputs.descriptions())


def orphan_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with attribute rows that no pair mentions."""
    inputs = Inputs(spark, data_dir)
    return quality.orphan_attributes(inputs.attributes(), inputs.judged_raw(), inputs.query_raw())


def attribute_name_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, products and missing values per attribute name."""
    return quality.attribute_name_profile(Inputs(spark, data_dir).attributes())


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable judged pairs per grade value and their share."""
    return quality.label_distribution(Inputs(spark, data_dir).judged())


def product_relevance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade count, mean and range per product."""
    return quality.product_relevance_summary(Inputs(spark, data_dir).judged())


def top_queried_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 products in most distinct query pairs."""
    return quality.top_queried_products(Inputs(spark, data_dir).queries())


def query_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs by number of search-term tokens, per source."""
    inputs = Inputs(spark, data_dir)
    return quality.query_length_profile(inputs.judged(), inputs.queries())


def title_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products shown with more than one distinct title."""
    inputs = Inputs(spark, data_dir)
    return quality.title_consistency(inputs.judged_raw(), inputs.query_raw())


def cold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched products with no usable judged pair."""
    inputs = Inputs(spark, data_dir)
    return quality.cold_products(inputs.queries(), inputs.judged())


def stop_word_only_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose search term is nothing but stop words (or white space)."""
    inputs = Inputs(spark, data_dir)
    return quality.stop_word_only_queries(inputs.judged(), inputs.queries())


# ---- feature statistics ------------------------------------------------------------

def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation and range of each feature."""
    return stats.feature_summary(feature_jobs.relevance_features(spark, data_dir))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each feature with the grade."""
    return stats.feature_label_correlation(feature_jobs.relevance_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature means on judged versus query pairs."""
    return stats.feature_drift(feature_jobs.relevance_features(spark, data_dir),
                               feature_jobs.query_pair_features(spark, data_dir))


def hits_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean term-match counts per grade value."""
    inputs = Inputs(spark, data_dir)
    judged = inputs.judged()
    hits = containment_features(enrich_pairs(judged, inputs.products()))
    return stats.hits_by_grade(hits, judged)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of each feature in one pass."""
    return stats.approx_feature_quantiles(feature_jobs.relevance_features(spark, data_dir))


# ---- vocabulary ---------------------------------------------------------------------

def term_relevance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and mean grade per search-term stem."""
    return vocabulary.term_relevance_stats(feature_jobs.judged_tables(spark, data_dir))


def field_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stems, total terms and empty pairs per field."""
    return vocabulary.field_vocabulary(feature_jobs.judged_tables(spark, data_dir))


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash buckets shared by two or more distinct stems."""
    return vocabulary.bucket_collisions(feature_jobs.stems_of_all_pairs(spark, data_dir))


def idf_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bucket IDF fitted on judged versus query pairs."""
    judged = feature_jobs.judged_tables(spark, data_dir).own_idf
    queries = feature_jobs.query_tables(spark, data_dir).own_idf
    return vocabulary.idf_shift(judged, queries)


# ---- approximate summaries ------------------------------------------------------------

def approx_distinct_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct search keys per UTC day (HyperLogLog++, 1% relative error)."""
    queries = Inputs(spark, data_dir).queries().where(F.col("submitted_at").isNotNull())
    return queries.groupBy(F.to_date("submitted_at").alias("day")).agg(
        F.approx_count_distinct(search_key("search_term"), rsd=0.01).alias("distinct_keys"))


def approx_top_query_stems(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The 50 most frequent search-term stems of the query feed, by pairs containing them.

    Counts are exact: a pre-aggregated group-by over (stem) rows is as cheap as a
    sketch here, and the top-k is taken over one row per stem.
    """
    queries = Inputs(spark, data_dir).queries()
    texts = unpivot_fields(queries, ["id"], (("search_term", "search_term"),))
    stems = stemmed_counts(texts, ["id"]).select("id", "stem").distinct()
    counts = stems.groupBy("stem").agg(F.count(F.lit(1)).alias("pairs"))
    return counts.orderBy(F.col("pairs").desc(), F.col("stem")).limit(k)


def chosen_description_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``product_uid, text``: each described product's chosen text (empty if all null)."""
    chosen = chosen_descriptions(Inputs(spark, data_dir).descriptions())
    return chosen.select("product_uid", F.coalesce(F.col("chosen"), F.lit("")).alias("text"))


def approx_description_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of description length in tokens."""
    lengths = chosen_description_text(spark, data_dir).select(
        F.size(tokenize("text")).alias("tokens"))
    probs = F.array(*[F.lit(p) for p in (0.5, 0.9, 0.99)])
    return lengths.agg(F.percentile_approx("tokens", probs, 10000).alias("_v")).select(
        F.inline(F.arrays_zip(probs.alias("probability"), F.col("_v").alias("tokens"))))


def exact_duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sharing exactly the same non-empty description, grouped."""
    return group_exact_duplicates(chosen_description_text(spark, data_dir))


def near_duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products whose description stem sets have Jaccard similarity >= 0.7.

    An empty description has one stem, the empty one, so such products are alike.
    """
    chosen = chosen_description_text(spark, data_dir)
    texts = chosen.select("product_uid", F.lit("description").alias("field"), "text")
    stem_sets = stemmed_counts(texts, ["product_uid"]).select("product_uid", "stem").distinct()
    return near_duplicate_pairs(stem_sets)


# ---- retrieval ----------------------------------------------------------------------

def rank_products_for_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``search_key, rank, product_uid, score``: each search key's k most similar products.

    A product's document is its attribute text plus its chosen description; IDF
    is fitted over catalogue products.  The empty token is left out on both sides
    (it marks missing text, not a word).  Retrieval is exact (see
    ``operators.retrieval``).
    """
    from pairscore.operators.products import product_text
    from pairscore.operators.retrieval import top_k_by_cosine
    from pairscore.operators.tfidf import idf_value

    inputs = Inputs(spark, data_dir)
    products = product_text(inputs.attributes(), inputs.descriptions())
    texts = unpivot_fields(products, ["product_uid"], (("description", "product_description"),
                                                       ("attributes", "product_attributes")))
    doc_counts = stemmed_counts(texts, ["product_uid"]).where(F.col("stem") != "").groupBy(
        "product_uid", "bucket").agg(F.sum("count").alias("count"))
    n_products = products.select(F.count(F.lit(1))).scalar()
    idf = doc_counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq")).select(
        "bucket", idf_value(n_products, F.col("doc_freq")).alias("idf"))
    documents = doc_counts.join(F.broadcast(idf), "bucket").select(
        F.col("product_uid").alias("doc"), "bucket", (F.col("count") * F.col("idf")).alias("weight"))
    keys = inputs.queries().select(search_key("search_term").alias("search_key")).distinct()
    key_texts = keys.select("search_key", F.lit("search_term").alias("field"),
                            F.col("search_key").alias("text"))
    key_counts = stemmed_counts(key_texts, ["search_key"]).where(F.col("stem") != "").groupBy(
        "search_key", "bucket").agg(F.sum("count").alias("count"))
    unseen = F.log(n_products + F.lit(1.0))
    queries = key_counts.join(F.broadcast(idf), "bucket", "left").select(
        F.col("search_key").alias("query"), "bucket",
        (F.col("count") * F.coalesce(F.col("idf"), unseen)).alias("weight"))
    ranked = top_k_by_cosine(queries, documents, k=k)
    return ranked.select(F.col("query").alias("search_key"), "rank",
                         F.col("doc").alias("product_uid"), "score")


def correct_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search term with typos corrected against the words of product titles."""
    inputs = Inputs(spark, data_dir)
    columns = ["product_uid", "product_title", "search_term"]
    pairs = inputs.judged_raw().select(*columns).unionByName(inputs.query_raw().select(*columns))
    return correct_terms(pairs, pairs)


def product_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words of product text that belong together, with their strength."""
    inputs = Inputs(spark, data_dir)
    columns = ["product_uid", "product_title"]
    titles = inputs.judged_raw().select(*columns).unionByName(inputs.query_raw().select(*columns))
    return phrases.product_phrases(
        phrases.product_texts(titles, inputs.attributes(), inputs.descriptions()))


def search_word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each search word was searched far more than usual."""
    return bursts.search_word_bursts(Inputs(spark, data_dir).queries())


def related_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten searches best connected to each search through the products they share."""
    return find_related_searches(Inputs(spark, data_dir).queries())
