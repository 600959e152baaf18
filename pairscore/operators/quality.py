"""Data-quality reports over the raw and cleaned tables.

Every report is an aggregate with map-side pre-aggregation; none collects a
group's rows into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairscore.functions.text import tokenize
from pairscore.functions.text import remove_stop_words as drop_stop_words


def duplicate_pair_ids(judged_raw: DataFrame, query_raw: DataFrame) -> DataFrame:
    """``source, id, copies, differing`` for ids delivered more than once.

    ``differing`` compares whole rows, nulls equal to nulls: per id, each column's
    smallest and largest value (null read as a marker) must agree.  Both are
    partial aggregates, so no id's copies are gathered into a list.
    """
    def per_table(df: DataFrame, source: str) -> DataFrame:
        cols = [c for c in df.columns if c != "id"]
        checks = []
        for c in cols:
            as_text = F.coalesce(F.col(c).cast("string"), F.lit("\u0000null"))
            checks += [F.min(as_text).alias(f"_min_{c}"), F.max(as_text).alias(f"_max_{c}")]
        grouped = df.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), *checks)
        differing = F.lit(False)
        for c in cols:
            differing = differing | (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
        return grouped.where(F.col("copies") > 1).select(
            F.lit(source).alias("source"), "id", "copies", differing.alias("differing"))
    return per_table(judged_raw, "judged").unionByName(per_table(query_raw, "query"))


def missing_product_text(judged: DataFrame, queries: DataFrame, attributes: DataFrame,
                         descriptions: DataFrame) -> DataFrame:
    """``source, pairs, no_title, no_description, no_attributes, no_text`` per source."""
    has_description = descriptions.where(
        F.col("product_description").isNotNull() & (F.col("product_description") != "")
    ).select("product_uid").distinct().withColumn("_has_description", F.lit(True))
    has_attributes = attributes.where(F.col("value").isNotNull()).select(
        "product_uid").distinct().withColumn("_has_attributes", F.lit(True))
    pairs = judged.select(F.lit("judged").alias("source"), "product_uid", "product_title") \
        .unionByName(queries.select(F.lit("query").alias("source"), "product_uid", "product_title"))
    # Product-level flags are joined per product after counting pairs per product,
    # so the join touches one row per (source, product) rather than per pair.
    per_product = pairs.groupBy("source", "product_uid").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.when(F.col("product_title").isNull() | (F.col("product_title") == ""), 1)
              .otherwise(0)).alias("no_title_pairs"),
        F.sum(F.when(F.col("product_title").isNull() | (F.col("product_title") == ""), 0)
              .otherwise(1)).alias("titled_pairs"),
    )
    flagged = per_product.join(has_description, "product_uid", "left").join(
        has_attributes, "product_uid", "left")
    no_desc = F.col("_has_description").isNull()
    no_attr = F.col("_has_attributes").isNull()
    return flagged.groupBy("source").agg(
        F.sum("pairs").alias("pairs"),
        F.sum("no_title_pairs").alias("no_title"),
        F.sum(F.when(no_desc, F.col("pairs")).otherwise(0)).alias("no_description"),
        F.sum(F.when(no_attr, F.col("pairs")).otherwise(0)).alias("no_attributes"),
        F.sum(F.when(no_desc & no_attr, F.col("no_title_pairs")).otherwise(0)).alias("no_text"),
    )


def orphan_attributes(attributes: DataFrame, judged_raw: DataFrame,
                      query_raw: DataFrame) -> DataFrame:
    """``product_uid, rows`` for attribute products that appear in no pair at all."""
    shown = judged_raw.select("product_uid").unionByName(
        query_raw.select("product_uid")).distinct()
    counts = attributes.groupBy("product_uid").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(shown, "product_uid", "left_anti")


def attribute_name_profile(attributes: DataFrame) -> DataFrame:
    """``name, rows, products, null_values, empty_values`` per attribute name."""
    blank = F.col("value").isNotNull() & (F.regexp_replace("value", r"^\s+|\s+$", "") == "")
    return attributes.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_uid").alias("products"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("null_values"),
        F.sum(F.when(blank, 1).otherwise(0)).cast("long").alias("empty_values"),
    )


def label_distribution(judged: DataFrame) -> DataFrame:
    """``relevance, pairs, share`` per parsed grade value."""
    counts = judged.groupBy("relevance").agg(F.count(F.lit(1)).alias("pairs"))
    total = judged.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("pairs") / total)


def product_relevance_summary(judged: DataFrame) -> DataFrame:
    """``product_uid, pairs, mean/min/max_relevance`` per product."""
    return judged.groupBy("product_uid").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("relevance").alias("mean_relevance"),
        F.min("relevance").alias("min_relevance"),
        F.max("relevance").alias("max_relevance"),
    )


def top_queried_products(queries: DataFrame, k: int = 100) -> DataFrame:
    """``rank, product_uid, pairs``: the k products in most distinct query pairs.

    Counting is a pre-aggregated group-by; the top-k runs over one row per
    product (Spark plans ``orderBy().limit()`` as a per-partition top-k merge).
    """
    counts = queries.groupBy("product_uid").agg(F.count(F.lit(1)).alias("pairs"))
    top = counts.orderBy(F.col("pairs").desc(), F.col("product_uid").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("pairs").desc(), F.col("product_uid"))))
    return ranked.select(F.col("rank").cast("int"), "product_uid", "pairs")


def query_length_profile(judged: DataFrame, queries: DataFrame) -> DataFrame:
    """``source, tokens, pairs``: pairs by number of search-term tokens."""
    def lengths(df: DataFrame, source: str) -> DataFrame:
        n = F.size(tokenize(F.coalesce(F.col("search_term"), F.lit("")))).cast("int")
        return df.select(F.lit(source).alias("source"), n.alias("tokens"))
    return lengths(judged, "judged").unionByName(lengths(queries, "query")).groupBy(
        "source", "tokens").agg(F.count(F.lit(1)).alias("pairs"))


def title_consistency(judged_raw: DataFrame, query_raw: DataFrame) -> DataFrame:
    """``product_uid, titles`` for products shown with two or more distinct titles.

    Titles are de-duplicated per product first, so the collected list is the
    product's distinct titles only.
    """
    titles = judged_raw.select("product_uid", "product_title").unionByName(
        query_raw.select("product_uid", "product_title")).where(
        F.col("product_title").isNotNull()).distinct()
    return titles.groupBy("product_uid").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("product_title")).alias("titles")
    ).where(F.col("_n") >= 2).select("product_uid", "titles")


def cold_products(queries: DataFrame, judged: DataFrame) -> DataFrame:
    """``product_uid, pairs`` for searched products without any usable judged pair."""
    counts = queries.groupBy("product_uid").agg(F.count(F.lit(1)).alias("pairs"))
    return counts.join(judged.select("product_uid").distinct(), "product_uid", "left_anti")


def stop_word_only_queries(judged: DataFrame, queries: DataFrame) -> DataFrame:
    """``source, id, search_term`` for pairs whose search term has no non-stop-word token."""
    def listed(df: DataFrame, source: str) -> DataFrame:
        tokens = drop_stop_words(tokenize(F.coalesce(F.col("search_term"), F.lit(""))))
        return df.where(F.size(tokens) == 0).select(
            F.lit(source).alias("source"), "id", "search_term")
    return listed(judged, "judged").unionByName(listed(queries, "query"))


_USABLE = r"""
    SELECT DISTINCT id, product_uid, product_title, search_term,
           CAST(trim(relevance, E' \t\n\r\f\x0B') AS DOUBLE) AS relevance
    FROM judged_pairs
    WHERE regexp_full_match(trim(relevance, E' \t\n\r\f\x0B'),
                            '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
"""

DUPLICATE_PAIR_IDS_SQL = """
SELECT 'judged' AS source, id, count(*) AS copies,
       count(DISTINCT struct_pack(a := product_uid, b := product_title, c := search_term,
                                  d := relevance)) > 1 AS differing
FROM judged_pairs GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'query' AS source, id, count(*) AS copies,
       count(DISTINCT struct_pack(a := product_uid, b := product_title, c := search_term,
                                  d := submitted_at)) > 1 AS differing
FROM query_pairs GROUP BY id HAVING count(*) > 1
"""

MISSING_PRODUCT_TEXT_SQL = f"""
WITH usable AS ({_USABLE}),
q AS (SELECT DISTINCT id, product_uid, product_title FROM query_pairs),
p AS (SELECT 'judged' AS source, product_uid, product_title FROM usable
      UNION ALL SELECT 'query' AS source, product_uid, product_title FROM q),
d AS (SELECT DISTINCT product_uid AS d_uid FROM product_descriptions
      WHERE product_description IS NOT NULL AND product_description <> ''),
a AS (SELECT DISTINCT product_uid AS a_uid FROM product_attributes WHERE value IS NOT NULL)
SELECT source, count(*) AS pairs,
       count(*) FILTER (WHERE product_title IS NULL OR product_title = '') AS no_title,
       count(*) FILTER (WHERE d_uid IS NULL) AS no_description,
       count(*) FILTER (WHERE a_uid IS NULL) AS no_attributes,
       count(*) FILTER (WHERE (product_title IS NULL OR product_title = '')
                        AND d_uid IS NULL AND a_uid IS NULL) AS no_text
FROM p LEFT JOIN d ON d.d_uid = p.product_uid LEFT JOIN a ON a.a_uid = p.product_uid
GROUP BY source
"""

ORPHAN_ATTRIBUTES_SQL = """
SELECT product_uid, count(*) AS rows
FROM product_attributes
WHERE product_uid NOT IN (SELECT product_uid FROM judged_pairs
                          UNION SELECT product_uid FROM query_pairs)
GROUP BY product_uid
"""

ATTRIBUTE_NAME_PROFILE_SQL = r"""
SELECT name, count(*) AS rows, count(DISTINCT product_uid) AS products,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL
                        AND trim(value, E' \t\n\r\f\x0B') = '') AS empty_values
FROM product_attributes
GROUP BY name
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH usable AS ({_USABLE})
SELECT relevance, count(*) AS pairs, count(*) / sum(count(*)) OVER () AS share
FROM usable GROUP BY relevance
"""

PRODUCT_RELEVANCE_SUMMARY_SQL = f"""
WITH usable AS ({_USABLE})
SELECT product_uid, count(*) AS pairs, avg(relevance) AS mean_relevance,
       min(relevance) AS min_relevance, max(relevance) AS max_relevance
FROM usable GROUP BY product_uid
"""

TOP_QUERIED_PRODUCTS_SQL = """
WITH c AS (
    SELECT product_uid, count(*) AS pairs
    FROM (SELECT DISTINCT id, product_uid FROM query_pairs) GROUP BY product_uid
)
SELECT CAST(row_number() OVER (ORDER BY pairs DESC, product_uid) AS INTEGER) AS rank,
       product_uid, pairs
FROM c ORDER BY pairs DESC, product_uid LIMIT 100
"""

TITLE_CONSISTENCY_SQL = """
SELECT product_uid, list_sort(list(DISTINCT product_title)) AS titles
FROM (SELECT product_uid, product_title FROM judged_pairs
      UNION ALL SELECT product_uid, product_title FROM query_pairs)
WHERE product_title IS NOT NULL
GROUP BY product_uid
HAVING count(DISTINCT product_title) >= 2
"""

COLD_PRODUCTS_SQL = f"""
WITH usable AS ({_USABLE})
SELECT product_uid, count(DISTINCT id) AS pairs
FROM query_pairs
WHERE product_uid NOT IN (SELECT product_uid FROM usable)
GROUP BY product_uid
"""
