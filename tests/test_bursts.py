"""Bursts of search words against every choice of hours, and a planted burst."""

from __future__ import annotations

import datetime
import itertools
import math
import random

import pytest

from pairscore.operators.bursts import search_word_bursts
from pairscore.plans import report_jobs

START = datetime.datetime(2026, 1, 5, 7, 30)
SCHEMA = "id long, search_term string, submitted_at timestamp"


def _every_choice(rows, word):
    """The best runs of hours for ``word``, found by trying each set of hours."""
    hours = [int((t - START.replace(minute=0)).total_seconds() // 3600) for _, _, t in rows]
    first, n = min(hours), max(hours) - min(hours) + 1
    with_word = [word in (text or "").split() for _, text, _ in rows]
    p = sum(with_word) / len(rows)
    r, gain = [0] * n, [0.0] * n
    for hour, has in zip(hours, with_word):
        r[hour - first] += has
        gain[hour - first] += has * math.log(2) - math.log(1 + p)

    def runs(chosen):
        return [list(g) for on, g in itertools.groupby(range(n), lambda h: chosen[h]) if on]

    def value(chosen):
        total = sum(gain[h] for h in range(n) if chosen[h]) - math.log(n) * len(runs(chosen))
        return round(total, 9), -sum(chosen)

    best = runs(max(itertools.product([0, 1], repeat=n), key=value))
    begin = START.replace(minute=0) + datetime.timedelta(hours=first)
    return {(word, begin + datetime.timedelta(hours=run[0]), begin + datetime.timedelta(hours=run[-1] + 1),
             sum(r[h] for h in run), round(sum(gain[h] for h in run), 6)) for run in best}


@pytest.mark.parametrize("seed", range(4))
def test_short_feeds_match_every_choice_of_hours(spark, seed):
    rng = random.Random(seed)  # invented searches
    rows = []
    for hour in range(11):
        for _ in range(rng.choice([0, 2, 9, 14])):
            words = [w for w in ("drill", "saw", "lamp") if rng.random() < rng.choice([.05, .2, .9])]
            rows.append((len(rows), " ".join(words + ["box"]),
                         START + datetime.timedelta(hours=hour, minutes=rng.randint(0, 59))))
    table = spark.createDataFrame(rows + [(-1, "saw", None)], SCHEMA)
    found = [(r[0], r[1], r[2], r[3], round(r[4], 6)) for r in search_word_bursts(table).collect()]
    want = set().union(*(_every_choice(rows, w) for w in ("drill", "saw", "lamp", "box")))
    assert len(found) == len(set(found)) and set(found) == want


def test_a_planted_burst_is_found(spark):
    def at(hour):
        return START + datetime.timedelta(hours=hour)

    # Ten words, each searched once an hour.
    words = "hose drill lamp saw rug fan sink tile rope vise".split()
    usual = [(i, words[i // 300], at(i % 300)) for i in range(3000)]
    burst = [(5000 + i, "snow shovels", at(100 + i % 4)) for i in range(60)]
    stray = [(9000, "snow", at(5)), (9001, "snow", at(250))]
    table = spark.createDataFrame(usual + burst + stray, SCHEMA)
    found = {r.stem: r for r in search_word_bursts(table).collect()}
    assert set(found) == {"snow", "shovel"}
    assert found["snow"].burst_start == at(100).replace(minute=0)
    assert found["snow"].burst_end == at(104).replace(minute=0) and found["snow"].pairs == 60


def test_no_searches_and_no_times(spark):
    assert search_word_bursts(spark.createDataFrame([], SCHEMA)).count() == 0
    assert search_word_bursts(spark.createDataFrame([(1, "saw", None)], SCHEMA)).count() == 0


def test_bursts_of_the_feed_are_worth_their_price(spark, sf001):
    rows = report_jobs.search_word_bursts(spark, sf001).collect()
    assert all(r.burst_start < r.burst_end and r.strength > 0 for r in rows)
