"""The quality classifier, the quality rules and the URL filter."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np

from pairscore.llm import quality, rules, urls
from pairscore.llm.tables import read_table

from .helpers import documents, pandas_of


def test_held_out_accuracy(spark, sf001):
    found = quality.document_quality(spark, sf001).where("held_out").join(
        read_table(spark, sf001, "labels"), "doc_id").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.97
    poor = found[found["quality"] == 0]
    assert len(poor) and (poor["predicted"] == 0).mean() > 0.9


def test_held_out_labels_do_not_matter(spark, sf001):
    docs, labels = (read_table(spark, sf001, t) for t in ("documents", "labels"))
    turned = labels.withColumn("quality", (1 - labels.quality) * quality.held_out().cast("int")
                               + labels.quality * (~quality.held_out()).cast("int"))
    a, b = (pandas_of(quality.score_quality(docs, table)) for table in (labels, turned))
    assert np.allclose(a["score"], b["score"], atol=1e-9)


def test_quality_of_odd_rows(spark):
    docs = documents(spark)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    for known in (labels, labels.where("quality = 1"), labels.limit(0)):
        found = quality.score_quality(docs, known).toPandas()
        assert len(found) == docs.count() and found["score"].between(0, 1).all()
    assert (found["score"] == 0.5).all()  # nothing learnt
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(s) for s in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_brute_force(spark):
    docs = documents(spark)
    found = {r.doc_id: r for r in rules.judge_quality(docs, least_rows=5).collect()}
    for row in docs.collect():
        got = found[row.doc_id]
        want = _counts(row.text)
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == want
        assert got.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (got.base_failed and got.kept)
    assert rules.judge_quality(docs.limit(0)).count() == 0


def test_rules_keep_good_and_drop_symbols(spark, sf001):
    found = rules.document_quality_rules(spark, sf001).join(
        read_table(spark, sf001, "labels"), "doc_id").where("NOT base_failed").toPandas()
    good, poor = (found[found["quality"] == q]["kept"].mean() for q in (1, 0))
    assert good > 0.98 and poor < 0.1


def test_junk_does_not_raise_its_own_limit(spark):
    # Invented texts: distinct words, some with symbols, and some that repeat themselves.
    def text(i, mark=""):
        return " ".join(f"{mark}w{i}x{k}" for k in range(40))

    rows = [("good", text(i), True) for i in range(300)]
    junk = [("junk", text(i, "#" * (i % 4)), i % 4 == 0) for i in range(400)]
    broken = [("alone", "#a #b #c #d #e " * 9, False)] * 200
    alone = [("alone", text(i), True) for i in range(300)] + [("alone", text(1, "#"), False)]
    for part in (rows + junk, broken + alone):
        docs = spark.createDataFrame([(i, t, "en", s) for i, (s, t, _) in enumerate(part)],
                                     "doc_id long, text string, lang string, source string")
        found = {r.doc_id: r.kept for r in rules.judge_quality(docs).collect()}
        assert [found[i] for i in range(len(part))] == [ok for *_, ok in part]


def test_url_rules(spark):
    # Invented addresses, some of them malformed.
    cases = [
        ("http://www.Example.com/en/x?q#f", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
        ("https://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
        ("https://example.com/de/1", "example.com", "/de/1", "com/", "allow"),
        ("http://telecom/", "telecom", "/", None, None), ("http://a.net", "a.net", "", None, None),
        ("http://a.net/es/ü", "a.net", "/es/ü", "net/es/", "block"), (None, "", "", None, None),
        ("no scheme/en/", "", "", None, None), ("://com/#x", "com", "/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "<p>the word and</p>") for i, c in enumerate(cases)],
                                  "page_id long, url string, html string")
    found = urls.judge_urls(pages).orderBy("page_id").collect()
    for got, (_, host, path, rule, verdict) in zip(found, cases, strict=True):
        assert (got.host, got.path, got.rule) == (host, path, rule)
        assert got.verdict == verdict if verdict else got.verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_repeated_path_words_count_each_time(spark):
    # Invented addresses; a month and a day are the same word to the model.
    cases = ["http://bad.com/05/x", "http://bad.com/07/y", "http://good.com/z", "http://c.org/",
             "http://c.org/05/", "http://c.org/05/12/", "http://d.org/05/12/"]
    pages = spark.createDataFrame([(i, url, "<p>good</p>") for i, url in enumerate(cases)],
                                  "page_id long, url string, html string")
    found = urls.judge_urls(pages, rules={"bad.com/": "block", "good.com/": "allow"})
    score = {r.page_id: r.block_score for r in found.collect()}
    assert score[4] - score[3] > 0.1
    assert np.isclose(score[5] - score[3], 2 * (score[4] - score[3]))


def test_names_are_split_into_known_words(spark):
    counts = spark.createDataFrame([("news", 50), ("paper", 40), ("newspaper", 1), ("the", 90)],
                                   "word string, n long")
    names = spark.createDataFrame([("thenewspaper",), ("zzq",), ("thepaper",)], "name string")
    found = {r.name: r.words for r in urls.segment(names, counts).collect()}
    assert found["thepaper"] == ["the", "paper"] and "".join(found["zzq"]) == "zzq"
    assert found["thenewspaper"][0] == "the"
    assert os.path.basename(urls.__file__) == "urls.py"
