"""Correct misspelt words of search terms against the words of product titles.

A typo hides matching products from every feature that compares words.  Comparing each
search word with each title word would not scale, so all words are filed under what is
left of them when one character is removed, and under themselves: words that are one
edit apart always meet there, and few others do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.functions.stem import with_stem
from pairscore.functions.text import is_lowercase_stop_word, tokenize
from pairscore.session import cut_lineage

#: Shorter words have too many neighbours to be corrected with any confidence.
SHORTEST = 4


def _words(text: str) -> F.Column:
    return F.filter(tokenize(text), lambda word: word != "")


def title_words(titles: DataFrame) -> DataFrame:
    """``word, products``: in how many products' titles every title word occurs."""
    shown = titles.where("product_title IS NOT NULL").select("product_uid", "product_title").distinct()
    words = shown.select("product_uid", F.explode(_words("product_title")).alias("word")).distinct()
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("products"))


def misspelt_words(words: DataFrame, known: DataFrame) -> DataFrame:
    """Those of ``words`` that look like typos: no ``known`` word has the same stem.

    Stop words, short words and words with digits are never taken for typos.
    """
    doubtful = words.where((F.length("word") >= SHORTEST) & ~F.col("word").rlike("[0-9]")
                           & ~is_lowercase_stop_word("word")).select("word").distinct()
    new = doubtful.join(known, "word", "left_anti")
    stems = with_stem(known.select("word"), "word", "stem").select("stem").distinct()
    return with_stem(new, "word", "stem").join(stems, "stem", "left_anti").select("word")


def _shortened(words: DataFrame, prefix: str) -> DataFrame:
    """Every word as it is (``at`` 0), and without each of its characters."""
    at = F.col("at")
    rest = F.when(at == 0, F.col("word")).otherwise(
        F.concat(F.substring("word", F.lit(1), at - 1), F.substring("word", at + 1, F.length("word"))))
    gone = F.when(at == 0, "").otherwise(F.substring("word", at, F.lit(1)))
    return words.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("word")))).select(
        rest.alias("rest"), *[c.alias(f"{prefix}_{n}") for c, n in (
            (F.col("word"), "word"), (at, "at"), (gone, "gone"))],
        *[c for c in words.columns if c != "word"])


def corrections(misspelt: DataFrame, known: DataFrame) -> DataFrame:
    """``word, correction``: the ``known`` word one edit away that most products show.

    An edit inserts, deletes or replaces a character or swaps two neighbours; of equally
    common words the first by code point is taken.  Words without one are not listed.
    """
    wrong = _shortened(misspelt, "wrong")
    right = _shortened(known.where(F.length("word") >= SHORTEST - 1), "right")
    # Removed at the same place: replaced, and at no place in one of them: inserted or
    # deleted.  The same character removed at neighbouring places: swapped.
    apart = F.abs(F.col("wrong_at") - F.col("right_at"))
    one_edit = ((F.col("wrong_at") == 0) | (F.col("right_at") == 0) | (apart == 0)
                | ((apart == 1) & (F.col("wrong_gone") == F.col("right_gone"))))
    best = F.min(F.struct((-F.col("products")).alias("rank"), F.col("right_word").alias("word")))
    return (wrong.join(right, "rest").where(one_edit).groupBy("wrong_word").agg(best.alias("best"))
            .select(F.col("wrong_word").alias("word"), F.col("best.word").alias("correction")))


def correct_search_terms(searches: DataFrame, titles: DataFrame) -> DataFrame:
    """``search_term, corrected, changes`` for every distinct search term that is not null.

    ``searches`` has ``search_term``; ``titles`` has ``product_uid`` and ``product_title``.
    ``corrected`` joins the term's lower-case words by single spaces, misspelt ones
    replaced where a correction is known; ``changes`` counts those, repeats included.
    """
    terms = searches.where("search_term IS NOT NULL").select("search_term").distinct()
    words = cut_lineage(terms.select("search_term", F.posexplode_outer(_words("search_term"))
                                     .alias("place", "word")), "search-words")
    known = cut_lineage(title_words(titles), "title-words")
    misspelt = cut_lineage(misspelt_words(words.select("word").distinct(), known), "misspelt-words")
    better = words.join(corrections(misspelt, known), "word", "left")
    in_order = F.array_sort(F.collect_list(F.struct("place", F.coalesce("correction", "word").alias("word"))))
    return better.groupBy("search_term").agg(
        F.array_join(F.transform(in_order, lambda w: w["word"]), " ").alias("corrected"),
        F.count("correction").cast("int").alias("changes"))
