"""The twelve relevance features of a query-product pair.

For each of title, description and attributes: cosine, Euclidean and Tanimoto
similarity between the search term's TF-IDF vector and the field's, and the
number of raw query terms contained in the raw field text.

Plan shape: the id-keyed sparse sums (one aggregate) are joined to the pairs
enriched with product text and product vector norms (one salted join on
``product_uid``), and everything else is per-row native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.functions.similarity import cosine, euclidean, tanimoto
from pairscore.functions.text import containment_hits
from pairscore.operators.skew import salted_left_join
from pairscore.operators.tfidf import FittedIdf, TermTables

SIMILARITY_FIELDS = ("title", "description", "attributes")
FEATURE_COLUMNS = (
    "title_cosine", "title_euclidean", "title_tanimoto",
    "description_cosine", "description_euclidean", "description_tanimoto",
    "attributes_cosine", "attributes_euclidean", "attributes_tanimoto",
    "title_hits", "description_hits", "attributes_hits",
)
HIT_SOURCES = (("title_hits", "product_title"), ("description_hits", "product_description"),
               ("attributes_hits", "product_attributes"))


def _hits() -> list[Column]:
    """The three term-match counts of a pair with its product's text."""
    return [containment_hits("search_term", text).alias(name) for name, text in HIT_SOURCES]


def pairs_with_sums(tables: TermTables) -> DataFrame:
    """Pairs with their term-match counts and the per-field sums ``<field>_dot``, ``qq``, ``<field>_dd``.

    The product side (text plus vector norms) holds one row per product and is
    joined with heavy products salted; the pair sums are joined on id.  Terms are matched
    in between, so no pair takes its product's text to the second join.
    """
    product_side = tables.batch_products.drop("n_pairs").join(
        tables.product_norms, "product_uid", "left")
    extra = [c for c in tables.pairs.columns
             if c not in ("id", "product_uid", "product_title", "search_term")]
    matched = salted_left_join(tables.pairs, product_side, "product_uid", salt_from="id").select(
        "id", "product_uid", *_hits(), "description_dd", "attributes_dd", *extra)
    joined = matched.join(tables.pair_sums, "id", "left")
    return joined.select(
        "id", "product_uid", *[name for name, _ in HIT_SOURCES],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in
          ("qq", "title_dd", "title_dot", "description_dd", "description_dot",
           "attributes_dd", "attributes_dot")],
        *extra,
    )


def similarity_sums(tables: TermTables) -> DataFrame:
    """``id, field, dot, qq, dd``: three rows per pair (title, description, attributes)."""
    wide = pairs_with_sums(tables)
    entries = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}_dot").alias("dot"), F.col("qq").alias("qq"),
                 F.col(f"{f}_dd").alias("dd"))
        for f in SIMILARITY_FIELDS
    ])
    return wide.select("id", F.inline(entries))


def feature_columns(df: DataFrame) -> list:
    """The twelve feature expressions over a table from ``pairs_with_sums``."""
    cols = []
    for f in SIMILARITY_FIELDS:
        dot, qq, dd = F.col(f"{f}_dot"), F.col("qq"), F.col(f"{f}_dd")
        cols += [cosine(dot, qq, dd).alias(f"{f}_cosine"),
                 euclidean(dot, qq, dd).alias(f"{f}_euclidean"),
                 tanimoto(dot, qq, dd).alias(f"{f}_tanimoto")]
    return cols + [F.col(name) for name, _ in HIT_SOURCES]


def relevance_features(tables: TermTables, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id, *keep, <twelve features>, features``: one row per pair of the batch.

    ``features`` holds the twelve values as doubles, in column order.
    """
    wide = pairs_with_sums(tables)
    scored = wide.select("id", *keep, *feature_columns(wide))
    return scored.withColumn(
        "features", F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]))


def features_for(pairs: DataFrame, products: DataFrame, fitted: FittedIdf | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Convenience: relevance features of ``pairs`` with IDF fitted on them or given."""
    return relevance_features(TermTables(pairs, products, fitted), keep)


def containment_features(enriched: DataFrame) -> DataFrame:
    """``id, title_hits, description_hits, attributes_hits`` over enriched pairs."""
    return enriched.select("id", *_hits())
