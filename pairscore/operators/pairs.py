"""Cleaning of the two pairs tables: collapse re-delivered copies, parse grades.

Both pairs tables may carry the same id more than once; copies are whole-row
identical, so one row per id is kept.  Collapsing is a single shuffle on ``id``
with map-side pre-aggregation (``dropDuplicates`` keeps the first row seen per
id), and it leaves the result hash-partitioned on ``id`` for later id-keyed
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.functions.grades import grade_problem, parse_grade

JUDGED_COLUMNS = ("id", "product_uid", "product_title", "search_term", "relevance")
QUERY_COLUMNS = ("id", "product_uid", "product_title", "search_term", "submitted_at")


def distinct_ids(df: DataFrame) -> DataFrame:
    """One row per id (copies of an id are identical, so any copy will do)."""
    return df.dropDuplicates(["id"])


def usable_judged_pairs(judged_raw: DataFrame) -> DataFrame:
    """Judged pairs with a parseable grade, one row per id, ``relevance`` as double."""
    return (
        distinct_ids(judged_raw)
        .withColumn("relevance", parse_grade("relevance"))
        .where(F.col("relevance").isNotNull())
        .select(*JUDGED_COLUMNS)
    )


def label_quarantine(judged_raw: DataFrame) -> DataFrame:
    """Judged pairs whose grade cannot be used: id, raw value and reason."""
    return (
        distinct_ids(judged_raw)
        .withColumn("reason", grade_problem("relevance"))
        .where(F.col("reason").isNotNull())
        .select("id", F.col("relevance").alias("raw_relevance"), "reason")
    )


def distinct_query_pairs(query_raw: DataFrame) -> DataFrame:
    """The query feed with re-delivered copies collapsed; nothing else is dropped."""
    return distinct_ids(query_raw).select(*QUERY_COLUMNS)


USABLE_JUDGED_PAIRS_SQL = r"""
SELECT DISTINCT id, product_uid, product_title, search_term,
       CAST(trim(relevance, E' \t\n\r\f\x0B') AS DOUBLE) AS relevance
FROM judged_pairs
WHERE regexp_full_match(trim(relevance, E' \t\n\r\f\x0B'),
                        '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
"""

LABEL_QUARANTINE_SQL = r"""
SELECT DISTINCT id, relevance AS raw_relevance,
       CASE WHEN relevance IS NULL THEN 'null'
            WHEN trim(relevance, E' \t\n\r\f\x0B') = '' THEN 'empty'
            ELSE 'malformed' END AS reason
FROM judged_pairs
WHERE relevance IS NULL
   OR NOT regexp_full_match(trim(relevance, E' \t\n\r\f\x0B'),
                            '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
"""

DISTINCT_QUERY_PAIRS_SQL = """
SELECT DISTINCT id, product_uid, product_title, search_term, submitted_at
FROM query_pairs
"""
