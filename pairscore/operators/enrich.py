"""Enrichment: attach each pair's product text (attribute text and description).

The pairs side is joined to one row per product, so a pair never multiplies.  The
join is salted on heavy products (see ``operators.skew``), so one popular product
does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.operators.skew import salted_left_join

TEXT_COLUMNS = ("product_title", "search_term", "product_attributes", "product_description")


def enrich_pairs(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs with ``product_attributes`` and ``product_description``; null text becomes ``""``.

    ``pairs`` must hold one row per id; ``products`` one row per ``product_uid``
    (as built by ``operators.products.product_text``).  Extra pair columns (for
    example ``relevance``) pass through and end up last.
    """
    extra = [c for c in pairs.columns if c not in ("id", "product_uid", "product_title", "search_term")]
    joined = salted_left_join(pairs, products, "product_uid", salt_from="id")
    return joined.select(
        "id", "product_uid",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TEXT_COLUMNS],
        *extra,
    )


ENRICH_PAIRS_SQL = r"""
WITH usable AS (
    SELECT DISTINCT id, product_uid, product_title, search_term,
           CAST(trim(relevance, E' \t\n\r\f\x0B') AS DOUBLE) AS relevance
    FROM judged_pairs
    WHERE regexp_full_match(trim(relevance, E' \t\n\r\f\x0B'),
                            '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
), attrs AS (
    SELECT product_uid,
           coalesce(array_to_string(list_sort(list(value) FILTER (WHERE value IS NOT NULL)), ' '),
                    '') AS product_attributes
    FROM product_attributes GROUP BY product_uid
), descs AS (
    SELECT product_uid,
           arg_min(product_description, (-length(product_description), product_description))
               FILTER (WHERE product_description IS NOT NULL) AS product_description
    FROM product_descriptions GROUP BY product_uid
)
SELECT u.id, u.product_uid,
       coalesce(u.product_title, '') AS product_title,
       coalesce(u.search_term, '') AS search_term,
       coalesce(a.product_attributes, '') AS product_attributes,
       coalesce(d.product_description, '') AS product_description,
       u.relevance
FROM usable u
LEFT JOIN attrs a ON a.product_uid = u.product_uid
LEFT JOIN descs d ON d.product_uid = u.product_uid
"""
