"""Spelling correction against a comparison of all pairs of words."""

from __future__ import annotations

import os
import random

import pytest

from pairscore.functions.stem import with_stem
from pairscore.functions.text import ENGLISH_STOP_WORDS
from pairscore.operators.spelling import correct_search_terms
from pairscore.plans import report_jobs


def _one_edit(a, b):
    """Whether one insertion, deletion, replacement or swap of neighbours makes ``a`` from ``b``."""
    letters = set(b)
    made = {a[:i] + a[i + 1:] for i in range(len(a))}
    made |= {a[:i] + c + a[i + k:] for i in range(len(a) + 1) for k in (0, 1) for c in letters}
    made |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return a != b and b in made


def _expected(spark, terms, titles):
    def words(text):
        return [w for w in text.lower().translate(str.maketrans("\t\n\x0b\f\r", "     ")).split(" ") if w]

    shown = {}
    for product, title in titles:
        for word in words(title or ""):
            shown.setdefault(word, set()).add(product)
    every = sorted({w for t in terms if t is not None for w in words(t)} | set(shown))
    table = spark.createDataFrame([(w,) for w in every], "token string")
    stem = {r.token: r.stem for r in with_stem(table).collect()}
    stems = {stem[w] for w in shown}
    by_length = {}
    for word in shown:
        by_length.setdefault(len(word), []).append(word)

    def better(word):
        if (len(word) < 4 or word in ENGLISH_STOP_WORDS or stem[word] in stems
                or any(c in "0123456789" for c in word)):
            return word
        near = [w for n in (-1, 0, 1) for w in by_length.get(len(word) + n, []) if _one_edit(word, w)]
        return min(near, key=lambda w: (-len(shown[w]), w), default=word)

    found = {}
    for term in {t for t in terms if t is not None}:
        new = [better(w) for w in words(term)]
        found[term] = (" ".join(new), sum(a != b for a, b in zip(words(term), new, strict=True)))
    return found


def test_words_of_few_letters_match_all_pairs(spark):
    rng = random.Random(6)  # invented words, so alike that many are one edit apart

    def text(n):
        return rng.choice([" ", "  ", "\t"]).join(
            "".join(rng.choices("abé𝄞1"[:5 - (rng.random() < .9)], k=rng.randint(2, 7))) for _ in range(n))

    titles = [(i % 40, rng.choice([text(3), None, ""])) for i in range(90)]
    terms = [text(rng.randint(1, 4)) for _ in range(150)] + [None, "", "  ", "The the", "The the"]
    searches = spark.createDataFrame([(t, "x") for t in terms], "search_term string, word string")
    shown = spark.createDataFrame(titles, "product_uid long, product_title string")
    found = correct_search_terms(searches, shown).collect()
    want = _expected(spark, terms, titles)
    assert len(found) == len(want) and {r[0]: (r[1], r[2]) for r in found} == want
    assert sum(changes for _, changes in want.values()) > 20


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_terms_of_the_tables(spark, sf0001, folder):
    data_dir = os.path.join(os.path.dirname(sf0001), folder)
    pairs = [r for name in ("judged_pairs", "query_pairs") for r in spark.read.parquet(
        os.path.join(data_dir, f"{name}.parquet")).select("search_term", "product_uid", "product_title").collect()]
    want = _expected(spark, [r[0] for r in pairs], [r[1:] for r in pairs])
    found = report_jobs.correct_search_terms(spark, data_dir).collect()
    assert len(found) == len(want) and {r[0]: (r[1], r[2]) for r in found} == want
