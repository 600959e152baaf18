"""Product-level text: the attribute field and the chosen description.

Both tables are aggregated to one row per ``product_uid`` before anything joins
them, so product text is analysed once per product instead of once per pair.
The output of both aggregates is hash-partitioned on ``product_uid``, which lets the
two product tables join each other without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def concat_attributes(attributes: DataFrame) -> DataFrame:
    """One row per product: its attribute values joined by one space, and their number.

    Values are sorted ascending by code point; repeated rows keep their repeats,
    null values are skipped, empty values are kept (adding extra spaces); names
    play no part.  A product whose values are all null gets the empty string.
    """
    return (
        attributes.groupBy("product_uid")
        .agg(
            F.array_sort(F.collect_list("value")).alias("_values"),
            F.count("value").alias("values"),
        )
        .select("product_uid", F.concat_ws(" ", "_values").alias("text"), "values")
    )


def _longest_first(text_col: str) -> F.Column:
    """Sort key choosing the longest non-null text, ties to the smallest by code point."""
    return F.when(F.col(text_col).isNotNull(),
                  F.struct((-F.length(text_col)).alias("neg_len"), F.col(text_col).alias("text")))


def chosen_descriptions(descriptions: DataFrame) -> DataFrame:
    """One row per product: ``rows``, distinct non-null ``texts`` and the ``chosen`` text.

    The chosen text is the longest non-null one, ties going to the smallest by code
    point; null when every row is null.

    Rows are brought together before they are compared: an aggregate of text sorts its rows,
    and a task that reads a large file would otherwise sort all text in it.
    """
    return (
        descriptions.repartition("product_uid").groupBy("product_uid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("product_description").alias("texts"),
            F.min(_longest_first("product_description")).alias("_best"),
        )
        .select("product_uid", "rows", "texts", F.col("_best.text").alias("chosen"))
    )


def conflicting_descriptions(descriptions: DataFrame) -> DataFrame:
    """Products with two or more description rows, and the text the features use."""
    return chosen_descriptions(descriptions).where(F.col("rows") >= 2)


def product_text(attributes: DataFrame, descriptions: DataFrame) -> DataFrame:
    """One row per product known to either table: attribute text and chosen description.

    Missing text is left null here; callers read it as the empty string.
    """
    attrs = concat_attributes(attributes).select(
        "product_uid", F.col("text").alias("product_attributes"))
    descs = chosen_descriptions(descriptions).select(
        "product_uid", F.col("chosen").alias("product_description"))
    return attrs.join(descs, "product_uid", "full_outer")


CONCAT_ATTRIBUTES_SQL = """
SELECT product_uid,
       coalesce(array_to_string(list_sort(list(value) FILTER (WHERE value IS NOT NULL)), ' '), '')
           AS text,
       count(value) AS values
FROM product_attributes
GROUP BY product_uid
"""

CONFLICTING_DESCRIPTIONS_SQL = """
SELECT product_uid, count(*) AS rows, count(DISTINCT product_description) AS texts,
       arg_min(product_description, (-length(product_description), product_description))
           FILTER (WHERE product_description IS NOT NULL) AS chosen
FROM product_descriptions
GROUP BY product_uid
HAVING count(*) >= 2
"""
