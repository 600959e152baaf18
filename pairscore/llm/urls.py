"""URL filtering: host and path rules, and a word model for what no rule covers.

Host names run words together.  They are split by a unigram Viterbi search over the
words of the pages themselves, and a multinomial naive Bayes model, trained on the
URLs that the rules decide, scores the words of host and path.
"""

from __future__ import annotations

import math
import string

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairscore.llm.tables import read_table, written

#: Host and path of each rule, and its verdict.
RULES = {
    "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
    "net/es/": "block", "net/fr/": "block",
}
LONGEST_WORD = 20


def url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without a ``://``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       string.ascii_uppercase, string.ascii_lowercase)
    return pages.select("page_id", "url", host.alias("host"),
                        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def matching_rule(rules: dict[str, str]):
    """The longest rule whose host is the url's or a parent of it and whose path starts the url's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith(
            "path", F.lit(slash + path))
        found = F.when(fits, rule).otherwise(found)
    return found


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """How often each word of up to 20 letters occurs in a column, markup left out."""
    plain = F.regexp_replace(column, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    return (texts.select(F.explode(F.split(F.lower(plain), r"[^\p{L}]+")).alias("word"))
            .where(F.length("word").between(1, LONGEST_WORD))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _split(names: pd.Series, found: pd.Series, totals: pd.Series) -> pd.Series:
    """The likeliest words of each name, given the known words at each place."""
    def words(name, known, total):
        # An unknown piece counts as one tenth of a word, and less with each letter.
        best = [(0.0, 0)]
        counts = {(p["start"], p["length"]): p["n"] for p in known}
        for end in range(1, len(name) + 1):
            best.append(max(
                (best[start][0] + math.log(counts.get(
                    (start, end - start), 10.0 ** -min(end - start, 250)) / total), start)
                for start in range(max(0, end - LONGEST_WORD), end)))
        pieces, end = [], len(name)
        while end:
            start = best[end][1]
            pieces.append(name[start:end])
            end = start
        return pieces[::-1]

    return pd.Series([words(*row) for row in zip(names, found, totals, strict=True)])


def segment(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``(name, words)`` for each distinct ``name``, split into known words.

    Every piece of a name is looked up by a join, so the word list may be of any size.
    """
    total = F.broadcast(counts.agg(F.greatest(F.sum("n"), F.lit(1)).cast("double").alias("total")))
    names = names.select("name").where("name <> ''").distinct()
    at = (names.select("name", F.explode(F.sequence(F.lit(0), F.length("name") - 1)).alias("start"))
          .withColumn("length", F.explode(F.sequence(
              F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start")))))
          .withColumn("word", F.col("name").substr(F.col("start") + 1, F.col("length"))))
    known = at.join(counts, "word").groupBy(F.col("name").alias("_name")).agg(
        F.collect_list(F.struct("start", "length", "n")).alias("found"))
    return (names.join(known, F.col("name") == F.col("_name"), "left").join(total)  # one row
            .select("name", _split("name", F.coalesce("found", F.array()), "total").alias("words")))


def judge_urls(pages: DataFrame, texts: DataFrame | None = None, column: str = "html",
               rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every page.

    ``rules`` is a short list; the longest fitting rule decides.  Where none fits, the
    word model does: ``block_score`` is the log odds of block against allow, and over 0
    means block.  Words come from ``column`` of ``texts`` (by default the pages).  A null
    url has an empty host and path and is judged by the share of blocked pages alone;
    repeated rows are judged each; an empty table gives an empty result.
    """
    split = written(url_parts(pages).withColumn("rule", matching_rule(rules)), "url-parts")
    counts = written(word_counts(pages if texts is None else texts, column), "word-counts")
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    split = split.withColumn("decided", verdict)

    hosts = split.groupBy("host").agg(F.count(F.lit(1)).alias("_n"))
    labels = hosts.select("host", F.explode(F.split("host", r"[^\p{L}\p{N}]+")).alias("name"))
    host_words = (labels.join(segment(labels, counts), "name")
                  .select("host", F.explode("words").alias("word")))
    urls = split.groupBy("host", "path").agg(
        F.count(F.when(F.col("decided") == "block", 1)).alias("block"),
        F.count(F.when(F.col("decided") == "allow", 1)).alias("allow"))
    urls = written(urls, "distinct-urls")
    # Numbers in a path tell its kind only by their length.
    in_path = F.transform(F.filter(F.split(F.lower("path"), r"[^\p{L}\p{N}]+"), lambda w: w != ""),
                          lambda w: F.concat(F.lit("/"), F.regexp_replace(w, r"\p{N}", "0")))
    path_words = urls.select("host", "path", "block", "allow", F.explode(in_path).alias("word"))

    # A host's words count once per url, so they are counted per host and multiplied.
    host_words = written(host_words.groupBy("host", "word").agg(
        F.count(F.lit(1)).alias("times")), "host-words")
    by_host = urls.groupBy("host").agg(F.sum("block").alias("block"), F.sum("allow").alias("allow"))
    seen = (host_words.join(by_host, "host")
            .select("word", (F.col("block") * F.col("times")).alias("block"),
                    (F.col("allow") * F.col("times")).alias("allow"))
            .unionByName(path_words.select("word", "block", "allow")))
    tokens = written(seen.groupBy("word").agg(
        F.sum("block").alias("block"), F.sum("allow").alias("allow")), "url-words")
    sums = tokens.agg(F.sum("block"), F.sum("allow"), F.count(F.lit(1))).first()
    blocked, allowed, kinds = (x or 0 for x in sums)
    odds = (F.log((F.col("block") + 1) / (blocked + kinds + 1))
            - F.log((F.col("allow") + 1) / (allowed + kinds + 1)))
    weights = written(tokens.select("word", odds.alias("weight")), "word-weights")
    decided = urls.agg(F.sum("block"), F.sum("allow")).first()
    prior = math.log(((decided[0] or 0) + 1) / ((decided[1] or 0) + 1))

    host_score = written(host_words.join(weights, "word").groupBy("host").agg(
        F.sum(F.col("weight") * F.col("times")).alias("_host_score")), "host-scores")
    in_paths = urls.select("path").distinct().select("path", F.explode(in_path).alias("word"))
    path_score = written(in_paths.groupBy("path", "word").agg(
        F.count(F.lit(1)).alias("times")).join(weights, "word").groupBy("path").agg(
        F.sum(F.col("weight") * F.col("times")).alias("_path_score")), "path-scores")
    score = (F.lit(prior) + F.coalesce("_host_score", F.lit(0.0))
             + F.coalesce("_path_score", F.lit(0.0)))
    return (split.join(host_score, "host", "left").join(path_score, "path", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("decided", F.when(score > 0, "block").otherwise("allow"))
                    .alias("verdict"), score.alias("block_score")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the url of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
