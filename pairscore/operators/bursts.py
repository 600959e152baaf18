"""Bursts of search words: spans of hours in which a word was searched far more than usual.

An hour counts for a burst as much as doubled odds of the word explain its searches
better than the usual odds.  A burst starts and ends with an hour that has the word, so
only these hours are listed for each stem; searches without it between two of them
follow from running totals over all hours.  A stem's list is never longer than the span
of the feed in hours, however often the word is searched.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairscore.operators.terms import stemmed_counts, unpivot_fields
from pairscore.session import cut_lineage

#: Sums of gains closer than this are the same sum in another order.
SAME = 1e-9


def best_runs(hours, pairs, searches, before, share: float, fee: float) -> list[dict]:
    """The runs of hours with the greatest sum of gains less ``fee`` a run; ties to fewer hours.

    ``hours`` are those with the word, in order; ``pairs`` counts their searches with it,
    ``searches`` all of theirs, and ``before`` all searches of earlier hours.
    """
    usual = math.log1p(share)

    def better(a, b):
        return a if a[0] > b[0] + SAME or (a[0] > b[0] - SAME and a[1] < b[1]) else b

    # (sum, hours used, earlier runs as a linked list); an open run adds its first index.
    closed, opened = (0.0, 0, None), None
    for i, hour in enumerate(hours):
        gain = pairs[i] * math.log(2) - searches[i] * usual
        new = (closed[0] - fee + gain, closed[1] + 1, closed[2], i)
        if opened is not None:
            between = before[i] - before[i - 1] - searches[i - 1]
            longer = (opened[0] - between * usual + gain, opened[1] + int(hour - hours[i - 1]), *opened[2:])
            new = better(longer, new)
        opened = new
        closed = better((opened[0], opened[1], (opened[2], opened[3], i)), closed)
    runs, left = [], closed[2]
    while left is not None:
        left, first, last = left
        inside = int(sum(pairs[first:last + 1]))
        total = before[last] + searches[last] - before[first]
        runs.append({"first": int(hours[first]), "last": int(hours[last]), "pairs": inside,
                     "strength": float(inside * math.log(2) - total * usual)})
    return runs


RUN = T.StructType([
    T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
    T.StructField("pairs", T.LongType()), T.StructField("strength", T.DoubleType()),
])


@F.pandas_udf(T.ArrayType(RUN))
def _runs(hours: pd.Series, share: pd.Series, fee: pd.Series) -> pd.Series:
    found = []
    for listed, p, cost in zip(hours, share, fee):
        columns = zip(*((h["hour"], h["pairs"], h["searches"], h["before"]) for h in listed))
        found.append(best_runs(*columns, p, cost))
    return pd.Series(found)


def search_word_bursts(searches: DataFrame) -> DataFrame:
    """``stem, burst_start, burst_end, pairs, strength``: one row per burst of a search word.

    ``searches`` has one row per ``id`` with ``search_term`` and ``submitted_at``; rows
    without a time are left out, and late rows count in their own hour.  ``burst_end`` is
    the end of the last hour.
    """
    hour = F.floor(F.unix_timestamp("submitted_at") / 3600)
    timed = cut_lineage(searches.where("submitted_at IS NOT NULL").select(
        "id", "search_term", hour.alias("hour")), "timed-searches")
    hourly = timed.groupBy("hour").agg(F.count(F.lit(1)).alias("searches"))
    # One row per hour of the feed: small enough for one ordered window, and to broadcast.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = hourly.withColumn("before", F.coalesce(F.sum("searches").over(earlier), F.lit(0)))
    size = timed.agg(F.count(F.lit(1)).alias("n"), (F.max("hour") - F.min("hour") + 1).alias("hours")).first()
    fee = math.log(size["hours"] or 1)

    texts = unpivot_fields(timed, ["id", "hour"], (("search_term", "search_term"),))
    uses = (stemmed_counts(texts, ["id", "hour"]).select("id", "hour", "stem").distinct()
            .groupBy("stem", "hour").agg(F.count(F.lit(1)).alias("pairs")))
    listed = uses.join(F.broadcast(hourly), "hour").groupBy("stem").agg(
        F.sum("pairs").alias("_total"),
        F.array_sort(F.collect_list(F.struct("hour", "pairs", "searches", "before"))).alias("_hours"))
    # A search adds at most ln 2, so a rarer word cannot make up for the price of a run.
    likely = listed.where(F.col("_total") * math.log(2) > fee - SAME)
    runs = likely.select("stem", F.inline(_runs(
        "_hours", F.col("_total") / F.lit(float(size["n"] or 1)), F.lit(fee))))
    return runs.select("stem", F.timestamp_seconds(F.col("first") * 3600).alias("burst_start"),
                       F.timestamp_seconds((F.col("last") + 1) * 3600).alias("burst_end"),
                       "pairs", "strength")
