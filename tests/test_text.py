"""Tokenizing, stop words, query terms, containment and grade parsing."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer

from pairscore.functions.grades import grade_problem, parse_grade
from pairscore.functions.text import (
    ENGLISH_STOP_WORDS,
    containment_hits,
    query_terms,
    remove_stop_words,
    search_key,
    tokenize,
)

TOKEN_CASES = [
    ("", [""]),
    (" ", []),
    ("a  B", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    ("The Drill, 1/2-in.", ["the", "drill,", "1/2-in."]),
    ("tab\there", ["tab", "here"]),
    ("no break", ["no break"]),
    ("½″ pipe", ["½″", "pipe"]),
]


def test_tokenize_edge_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "text string")
    got = [r.tokens for r in df.select(tokenize("text").alias("tokens")).collect()]
    assert got == [expected for _, expected in TOKEN_CASES]


def test_tokenize_matches_mllib_tokenizer(spark):
    # Made-up strings mixing separators, punctuation and case.
    texts = ["Steel  Angle\tBracket ", "x\x0by", "\nlead", "A,B. c", "trail\r\n", "q"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    ours = [r.tokens for r in df.select(tokenize("text").alias("tokens")).collect()]
    theirs = [r.words for r in Tokenizer(inputCol="text", outputCol="words").transform(df).collect()]
    assert ours == theirs


def test_stop_words_match_spark_default(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    rows = [(["the", "drill", "", "The", "the,", "with", "with", "bit", "don't"],)]
    df = spark.createDataFrame(rows, "tokens array<string>")
    ours = df.select(remove_stop_words("tokens").alias("t")).first().t
    theirs = StopWordsRemover(inputCol="tokens", outputCol="t").transform(df).first().t
    assert ours == theirs == ["drill", "", "the,", "bit"]


CONTAINMENT_CASES = [
    ("", "", 1), (" ", "x", 0), ("a ", "b", 0), (" a", "b", 1), ("a  b", "a", 2),
    ("drill", "Drill", 0), ("in", "paint", 1), ("saw saw", "saw", 2), ("saw", "saw saw saw", 1),
    (None, "x", 1), ("x", None, 0),
]


def test_containment_cases(spark):
    df = spark.createDataFrame([(q, t) for q, t, _ in CONTAINMENT_CASES], "q string, t string")
    got = [r.h for r in df.select(containment_hits("q", "t").alias("h")).collect()]
    assert got == [expected for _, _, expected in CONTAINMENT_CASES]


def test_query_terms_follow_single_space_split(spark):
    cases = {"a b": ["a", "b"], "a  b": ["a", "", "b"], "   ": [], "": [""], " a ": ["", "a"]}
    df = spark.createDataFrame([(k,) for k in cases], "q string")
    got = [r.t for r in df.select(query_terms("q").alias("t")).collect()]
    assert got == list(cases.values())


def test_search_key(spark):
    cases = {"  Cordless   DRILL ": "cordless drill", None: "", "a\tb": "a b", "x": "x"}
    df = spark.createDataFrame([(k,) for k in cases], "q string")
    assert [r.k for r in df.select(search_key("q").alias("k")).collect()] == list(cases.values())


@pytest.mark.parametrize("raw, value, reason", [
    ("2.33", 2.33, None), (" 1.33 ", 1.33, None), ("2.667", 2.667, None), ("3", 3.0, None),
    ("2,67", None, "malformed"), ("n/a", None, "malformed"), ("", None, "empty"),
    ("  ", None, "empty"), (None, None, "null"), ("1e0", 1.0, None), ("-1", -1.0, None),
])
def test_grade_parsing(spark, raw, value, reason):
    row = spark.createDataFrame([(raw,)], "r string").select(
        parse_grade("r").alias("v"), grade_problem("r").alias("why")).first()
    assert row.v == value and row.why == reason
