"""From text fields to terms: tokens, stop-word removal, stems and hash buckets.

The four text fields of a pair are ``search_term`` and ``title`` (carried by the
pair itself) and ``description`` and ``attributes`` (carried by its product).
Pair fields are analysed per pair; product fields once per product, whatever the
number of pairs that show it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.functions.hashing import bucket_of
from pairscore.functions.stem import stem
from pairscore.functions.text import (
    is_lowercase_stop_word,
    remove_stop_words,
    token_pieces,
    tokenize,
)
from pairscore.session import cut_lineage

# Field name -> column of the enriched pairs table holding its text.
PAIR_FIELDS = (("search_term", "search_term"), ("title", "product_title"))
PRODUCT_FIELDS = (("description", "product_description"), ("attributes", "product_attributes"))
ALL_FIELDS = PAIR_FIELDS + PRODUCT_FIELDS
FIELD_NAMES = tuple(name for name, _ in ALL_FIELDS)
#: More words than this are too many to send to every task.
MOST_SENT_WORDS = 2_000_000


def unpivot_fields(df: DataFrame, keys: list[str], fields=ALL_FIELDS) -> DataFrame:
    """One row per key and field: ``keys..., field, text`` (null text read as ``""``)."""
    entries = F.array(*[
        F.struct(F.lit(name).alias("field"), F.coalesce(F.col(col), F.lit("")).alias("text"))
        for name, col in fields
    ])
    return df.select(*keys, F.inline(entries))


def tokenize_fields(enriched: DataFrame) -> DataFrame:
    """``id, field, tokens``: each of the four fields split into lower-case tokens."""
    return unpivot_fields(enriched, ["id"]).select("id", "field", tokenize("text").alias("tokens"))


def remove_stop_word_fields(enriched: DataFrame) -> DataFrame:
    """``id, field, tokens`` with English stop words dropped (order and repeats kept)."""
    return tokenize_fields(enriched).select(
        "id", "field", remove_stop_words("tokens").alias("tokens"))


def term_rows(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per non-stop-word token occurrence: ``keys..., field, token``."""
    pieces, blank = token_pieces("text")
    return (
        texts.select(*keys, "field", blank.alias("_blank"), F.explode(pieces).alias("token"))
        .where(~F.col("_blank") & ~is_lowercase_stop_word("token"))
        .drop("_blank")
    )


def changed_stems(tokens: DataFrame) -> DataFrame:
    """``token, stem`` for the distinct tokens of a ``token`` column that are not their own stem.

    A word that ends in a digit or in punctuation is its own stem, unless an apostrophe
    starts or ends it; such words are left out before anything is stemmed.
    """
    last = F.substring("token", -1, 1)
    words = tokens.select("token").where(
        (last >= "a") | (last == "'") | F.col("token").startswith("'")).distinct()
    # Stemming is slow and the words are few: they are dealt out over all tasks.
    parts = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    stems = words.repartition(parts, "token").withColumn("stem", stem("token"))
    # Written before it is filtered, else Spark would stem every occurrence to filter early.
    return cut_lineage(stems, "stems").where("stem <> token")


def stem_rows(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per non-stop-word token occurrence: ``keys..., field, stem``.

    Each distinct word of the whole batch is stemmed once.  The words that stemming changes
    are sent to every task, so the far more numerous occurrences stay where they are.
    """
    tokens = term_rows(texts, keys)
    changed = changed_stems(tokens)
    if changed.count() <= MOST_SENT_WORDS:
        changed = F.broadcast(changed)
    return tokens.join(changed, "token", "left").select(
        *keys, "field", F.coalesce("stem", "token").alias("stem"))


def stemmed_counts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., field, stem, bucket, count``: stems per key and field with their counts."""
    return stem_rows(texts, keys).groupBy(*keys, "field", "stem").agg(
        F.count(F.lit(1)).alias("count")).select(
        *keys, "field", "stem", bucket_of("stem").alias("bucket"), "count")


def hashed_counts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., field, bucket, count``: stems hashed to buckets; collisions add up."""
    return stem_rows(texts, keys).groupBy(*keys, "field", bucket_of("stem").alias("bucket")).agg(
        F.count(F.lit(1)).alias("count"))


def stem_vocabulary(texts: DataFrame) -> DataFrame:
    """``token, stem`` for every distinct non-stop-word token of ``field, text`` rows."""
    tokens = cut_lineage(term_rows(texts, []).select("token").distinct(), "tokens")
    return tokens.join(changed_stems(tokens), "token", "left").select(
        "token", F.coalesce("stem", "token").alias("stem"))
