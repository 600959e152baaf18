"""Fixed phrases of product text: neighbouring words that occur together more than by chance.

Word pairs are counted first, and everything else is worked out from these counts: how
often a word starts or ends a pair is a sum over the distinct pairs, not over the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.functions.text import ENGLISH_STOP_WORDS, is_lowercase_stop_word, tokenize
from pairscore.operators.products import chosen_descriptions
from pairscore.session import cut_lineage

#: Chi-squared with one degree of freedom exceeds this by chance in one of 1,000 cases.
LEAST_SCORE = 10.83


def product_texts(titles: DataFrame, attributes: DataFrame, descriptions: DataFrame) -> DataFrame:
    """``text``: each product's distinct titles and attribute values, and its description.

    ``titles`` has ``product_uid`` and ``product_title``.  Null texts are left out; texts
    that several products share are kept once for each.
    """
    shown = titles.where("product_title IS NOT NULL").select("product_uid", "product_title").distinct()
    values = attributes.where("value IS NOT NULL").select("product_uid", "value").distinct()
    chosen = chosen_descriptions(descriptions).where("chosen IS NOT NULL")
    return (shown.select(F.col("product_title").alias("text"))
            .unionAll(values.select("value")).unionAll(chosen.select("chosen")))


def neighbour_counts(texts: DataFrame) -> DataFrame:
    """``word, next_word, uses``: how often two words that are no stop words stand side by side."""
    words = texts.select(F.filter(tokenize("text"), lambda word: word != "").alias("words"))
    n = F.size("words")
    neighbours = words.where(n > 1).select(F.inline(F.arrays_zip(
        F.slice("words", 1, n - 1).alias("word"), F.slice("words", F.lit(2), n - 1).alias("next_word"))))
    content = ~is_lowercase_stop_word("word") & ~is_lowercase_stop_word("next_word")
    return neighbours.where(content).groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("uses"))


def _cell(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def product_phrases(texts: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``word, next_word, uses, score`` for neighbours that attract each other.

    ``score`` is the log-likelihood ratio of the table "starts with ``word``" by "ends
    with ``next_word``" against independence.  No text gives no rows.
    """
    counts = cut_lineage(neighbour_counts(texts), "neighbour-counts")
    starts = counts.groupBy("word").agg(F.sum("uses").cast("double").alias("w"))
    ends = counts.groupBy("next_word").agg(F.sum("uses").cast("double").alias("v"))
    total = counts.select(F.sum("uses").cast("double")).scalar()
    table = (counts.join(starts, "word").join(ends, "next_word")
             .withColumn("n", total).withColumn("both", F.col("uses").cast("double")))
    both, w, v, n = (F.col(c) for c in ("both", "w", "v", "n"))
    score = 2 * (_cell(both, w * v / n) + _cell(w - both, w * (n - v) / n)
                 + _cell(v - both, (n - w) * v / n) + _cell(n - w - v + both, (n - w) * (n - v) / n))
    return (table.where(both > w * v / n).select("word", "next_word", "uses", score.alias("score"))
            .where(F.col("score") >= least_score))


_STOP_WORDS_SQL = ", ".join("'" + word.replace("'", "''") + "'" for word in ENGLISH_STOP_WORDS)

PRODUCT_PHRASES_SQL = rf"""
WITH texts AS (
    SELECT product_uid, product_title AS text
    FROM (SELECT product_uid, product_title FROM judged_pairs
          UNION SELECT product_uid, product_title FROM query_pairs)
    UNION ALL SELECT DISTINCT product_uid, value FROM product_attributes
    UNION ALL SELECT product_uid, arg_min(product_description,
                                          (-length(product_description), product_description))
                  FILTER (WHERE product_description IS NOT NULL)
              FROM product_descriptions GROUP BY product_uid
), words AS (
    SELECT list_filter(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]'), lambda x: x <> '') AS words
    FROM texts WHERE text IS NOT NULL
), neighbours AS (
    SELECT unnest(words[:-2]) AS word, unnest(words[2:]) AS next_word FROM words WHERE len(words) > 1
), counts AS (
    SELECT word, next_word, count(*) AS uses FROM neighbours
    WHERE word NOT IN ({_STOP_WORDS_SQL}) AND next_word NOT IN ({_STOP_WORDS_SQL})
    GROUP BY ALL
), cells AS (
    SELECT *, CAST(sum(uses) OVER (PARTITION BY word) AS DOUBLE) AS w,
           CAST(sum(uses) OVER (PARTITION BY next_word) AS DOUBLE) AS v,
           CAST(sum(uses) OVER () AS DOUBLE) AS n
    FROM counts
), scored AS (
    SELECT word, next_word, uses, 2 * list_sum(list_transform(
        [[uses, w * v / n], [w - uses, w * (n - v) / n], [v - uses, (n - w) * v / n],
         [n - w - v + uses, (n - w) * (n - v) / n]],
        lambda c: CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] / c[2]) ELSE 0 END)) AS score
    FROM cells WHERE uses > w * v / n
)
SELECT word, next_word, uses, score FROM scored WHERE score >= 10.83
"""
