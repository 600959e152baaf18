"""Balanced shards that keep linked documents together.

Documents with the same link key form a group.  Every group that fits in a shard starts
there whole; groups beyond a shard's places move on, still whole, to shards with room.
Only a group that fits nowhere is cut.  Documents of one key are alike to the method, so
it works on the number of documents per key, not on documents.  Documents without links
then fill the free places.
"""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairscore.llm.tables import parts_for, read_table, running_start, written

#: Groups over one part in so many of a shard are placed one by one.
FINE = 20


def fit_groups(sizes: list[int], places: list[int], free: list[int]) -> list[dict[str, int]]:
    """Runs of places for groups, given their sizes in falling order; lowers ``free``.

    A group goes to the fullest shard that holds it whole.  One that fits in none fills
    the emptiest shards, so that it is cut into few runs.
    """
    runs = []
    for group, size in enumerate(sizes, 1):
        first = 0
        while first < size:
            fits = [s for s, n in enumerate(free) if n >= size - first]
            shard = (min if fits else max)(fits or range(len(free)), key=free.__getitem__)
            n = min(size - first, free[shard])
            runs.append({"_group": group, "_first": first, "_run": n, "shard": shard,
                         "_slot": places[shard] - free[shard]})
            free[shard] -= n
            first += n
    return runs


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<long>")


def _shard_at(place: str, free: list[int]) -> Column:
    """The shard of a place, counted over the free places of all shards."""
    return F.size(F.filter(_longs(list(accumulate(free))), lambda end: end <= F.col(place)))


def place_groups(groups: DataFrame, places: list[int], free: list[int], parts: int = 1) -> DataFrame:
    """Runs of places ``(link, _first, n, shard, _slot)`` for groups ``(link, n)``; lowers ``free``.

    Large groups come first, one by one.  The others ask for a shard by the hash of their
    key; those beyond its free places ask again elsewhere until few are left, which are
    then placed one by one too.
    """
    few = FINE * len(places)
    large = max(sum(places) // few, 1)

    def one_by_one(rows: DataFrame) -> DataFrame:
        order = Window.orderBy(F.desc("n"), "link")  # at most ``few`` rows
        rows = written(rows.select("link", "n", F.row_number().over(order).alias("_group")), "large-groups")
        sizes = sorted((r.n for r in rows.select("n").collect()), reverse=True)
        runs = F.from_json(F.lit(json.dumps(fit_groups(sizes, places, free))), (
            "array<struct<_group: int, _first: long, _run: long, shard: int, _slot: long>>"))
        return rows.join(F.broadcast(rows.sparkSession.range(1).select(F.inline(runs))), "_group").select(
            "link", "_first", F.col("_run").alias("n"), "shard", "_slot")

    runs = one_by_one(groups.where(F.col("n") > large))
    waiting, turn = groups.where(F.col("n") <= large), 0
    while waiting.count() > few:
        asked = (waiting.select("link", "n", F.xxhash64(F.lit(turn), "link").alias("_at"))
                 .withColumn("_place", F.pmod("_at", F.lit(sum(free))))
                 .withColumn("shard", _shard_at("_place", free)).drop("_place"))
        asked = written(running_start(written(asked, "asked-places"), ["shard"], "_at", "n", "_start",
                                      ("link",), parts), "groups-in-shards")
        fits = F.col("_start") + F.col("n") <= F.get(_longs(free), F.col("shard"))
        taken = _longs([p - f for p, f in zip(places, free, strict=True)])
        runs = runs.unionByName(asked.where(fits).select(
            "link", F.lit(0).cast("long").alias("_first"), "n", "shard",
            (F.get(taken, F.col("shard")) + F.col("_start")).alias("_slot")))
        waiting, turn = asked.where(~fits), turn + 1
        for row in asked.where(fits).groupBy("shard").agg(F.sum("n").alias("n")).collect():
            free[row.shard] -= row.n
    return runs.unionByName(one_by_one(waiting))


def shard_documents(docs: DataFrame, link: str, shards: int = 24,
                    rows_per_task: int = 100_000, seed: int = 42) -> DataFrame:
    """Give every row of ``docs`` a shard and a place in it.

    ``link`` names a non-null column; rows that share its value are kept together as
    far as the quotas allow.  Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (its
    place in the shard, from 0 without gaps).  Shards differ by at most one row, also
    if one link key holds most of the rows.  ``docs`` needs ``doc_id`` and is read
    several times: pass a written table.  Its own columns ``shard`` and ``slot`` are
    replaced.  An empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    rows = docs.count()
    parts = parts_for(rows, rows_per_task)
    places = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    free = list(places)
    docs = docs.withColumn("_at", F.xxhash64(F.lit(seed), "doc_id", link))
    groups = written(docs.groupBy(F.col(link).alias("link")).agg(F.count(F.lit(1)).alias("n"))
                     .where("n > 1"), "link-groups")
    runs = place_groups(groups, places, free, parts)
    keys = groups.select(F.col("link").alias(link))

    linked = running_start(
        written(docs.join(keys, link), "linked").withColumn("_one", F.lit(1)),
        [link], "_at", "_one", "_rank", ("doc_id",), parts)
    by_key = runs.groupBy(F.col("link").alias("_link")).agg(
        F.collect_list(F.struct("_first", "n", "shard", "_slot")).alias("_runs"))
    run = F.filter("_runs", lambda r: (F.col("_rank") >= r["_first"])
                   & (F.col("_rank") < r["_first"] + r["n"]))
    linked = (linked.join(written(by_key, "runs-by-key"), F.col(link) == F.col("_link"))
              .withColumn("_run", F.get(run, F.lit(0))))
    linked = linked.select(
        *docs.columns, F.col("_run.shard").alias("shard"),
        (F.col("_run._slot") + F.col("_rank") - F.col("_run._first")).alias("slot"))

    rest = written(docs.join(keys, link, "left_anti"), "unlinked")
    numbered = running_start(rest.withColumn("_all", F.lit(0)).withColumn("_one", F.lit(1)),
                             ["_all"], "_at", "_one", "_rank", ("doc_id",), parts)
    # From a place among all free ones to the place in its shard.
    shift = _longs([p - end for p, end in zip(places, accumulate(free), strict=True)])
    filled = numbered.withColumn("shard", _shard_at("_rank", free)).select(
        *docs.columns, "shard", (F.col("_rank") + F.get(shift, F.col("shard"))).alias("slot"))
    return linked.unionByName(filled).drop("_at")


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All documents in 24 shards of equal row counts, equal texts together.

    A null text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    docs = written(read_table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.md5(text).alias("link")), "documents")
    return shard_documents(docs, "link", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
