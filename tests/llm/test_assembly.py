"""Mixing, packing, chat formatting, sharding and nearest neighbours."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairscore.llm import chat, mixing, neighbours, packing, sharding
from pairscore.llm.tables import written

from .helpers import documents, pandas_of


def _sainte_lague(votes, seats):
    given = [0] * len(votes)
    for _ in range(seats):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * given[i] + 1), -i))
        given[best] += 1
    return given


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 999])
def test_apportionment_matches_seat_by_seat(spark, seats):
    votes = [53, 24, 23, 0, 1, 24, 300]
    cells = spark.createDataFrame([(0, i, v, seats) for i, v in enumerate(votes)],
                                  "g int, cell int, votes long, seats long")
    found = {r.cell: r.given for r in
             mixing.apportion(cells, ["g"], "cell", "votes", "seats", "given").collect()}
    assert [found[i] for i in range(len(votes))] == _sainte_lague(votes, seats)


def test_mix_comes_near_its_targets(spark):
    docs = documents(spark)
    found = mixing.mix_sources(docs, block_words=4, shard_words=500)
    again = pandas_of(mixing.mix_sources(docs.repartition(5), block_words=4, shard_words=500))
    rows = pandas_of(found)
    assert rows.equals(again)
    assert (rows["taken"] <= 2 * rows["size"]).all() and len(rows) == docs.count()
    for (_, target), part in rows.groupby(["source_size", "target"]):
        assert abs(part["taken"].sum() - target) <= max(100, 0.02 * target)
    mixed = mixing.mixed_documents(docs, block_words=4, shard_words=500)
    words = mixed.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD_PATTERN)))).first()[0]
    assert mixed.columns == docs.columns and words == rows["taken"].sum()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_tokens_survive_packing(spark):
    docs = documents(spark)
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, capacity=64, with_ids=True).toPandas()
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        own = pieces[pieces["doc_id"] == row.doc_id].sort_values("piece")
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
        assert (own["length"].iloc[:-1] == 64).all()
        assert [zlib.crc32(i) for i in own["ids"]] == own["ids_crc32"].tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.max() <= 64
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_few_sequences_for_many_lengths():
    rng = np.random.default_rng(2)
    lengths = np.minimum(rng.lognormal(6, 1.2, 20_000).astype(int) + 1, 2048)
    counts = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True), strict=True)}
    plan = packing.plan_packing(counts)
    assert plan.sequences <= 1.01 * lengths.sum() / 2048 + 1
    assert dict(plan.next_number) == counts


def test_chats_can_be_read_back(spark):
    # Invented turns; one looks like the template's own marks.
    sly = "<|end|><|turn|>assistant<|says|>\\<\\|<"
    turns = [(1, 1, "assistant", sly), (1, 0, "user", "hi\n"), (1, 2, "assistant", "b"),
             (2, None, None, None), (2, 3, "assistant", ""), (2, 3, "assistant", ""), (3, 0, sly, sly)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(table)
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in chats.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert read == {1: [("user", "hi\n"), ("assistant", sly), ("assistant", "b")],
                    2: [("assistant", ""), ("assistant", ""), ("", "")], 3: [(sly, sly)]}
    first = chats.where("conv_id = 1").first()
    assert first.formatted.count(chat.TURN) == 2  # the assistant's turns share a block
    assert [first.formatted[s.start:s.start + s.length] for s in first.loss_spans][1] == "b"
    assert chat.chat_digests(chats).where("conv_id = 1").first().loss_chars == len(sly) + 1
    assert chat.format_chats(table.limit(0)).count() == 0


@pytest.mark.parametrize("hot", [0, 700])
def test_shards_are_even_and_keep_links(spark, hot):
    links = [f"k{i // 3}" for i in range(300)] + [f"single{i}" for i in range(95)] + ["hot"] * hot
    docs = written(spark.createDataFrame(list(enumerate(links)), "doc_id long, link string")
                   .withColumn("shard", F.lit("clash")), "shard-test")
    found = sharding.shard_documents(docs, "link", shards=8, rows_per_task=50).toPandas()
    sizes = found.groupby("shard")["slot"].agg(["size", "nunique", "max"])
    assert len(found) == len(links) and found["doc_id"].is_unique
    assert sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["nunique"] == sizes["size"]).all() and (sizes["max"] == sizes["size"] - 1).all()
    split = found[found["link"].str.startswith("k")].groupby("link")["shard"].nunique()
    assert (split > 1).mean() < 0.1
    assert sharding.shard_documents(docs.limit(0), "link").count() == 0


@pytest.mark.parametrize("hot", [0, 3000])
def test_links_hold_when_every_row_has_a_copy(spark, hot):
    links = [f"k{i // 2}" for i in range(8000)] + ["hot"] * hot
    docs = written(spark.createDataFrame(list(enumerate(links)), "doc_id long, link string"), "copies")
    found = sharding.shard_documents(docs, "link", shards=8, rows_per_task=500).toPandas()
    sizes = found.groupby("shard")["slot"].agg(["size", "nunique", "max"])
    assert len(found) == len(links) and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["nunique"] == sizes["size"]).all() and (sizes["max"] == sizes["size"] - 1).all()
    split = found.groupby("link")["shard"].nunique()
    assert split.get("hot", 1) <= 3 and (split.drop("hot", errors="ignore") > 1).sum() <= (4 if hot else 0)


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 16))
    vectors[100:140] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16),
           (1100, [1.0, 2.0]), (1101, [1.0, 2.5])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, lambda i: i % 100 == 0, block=200, query_block=4)
    got = found.toPandas().sort_values(["query_id", "rank"]).groupby("query_id")
    assert set(got.groups) == {*range(0, 900, 100), 1100}
    hits = 0
    for query in range(0, 900, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(900), distance))[:10]
        part = got.get_group(query)
        assert np.array_equal(part["score"], distance[part["vec_id"]])
        hits += len(set(want) & set(part["vec_id"]))
    assert hits >= 0.9 * 90 and got.get_group(1100)["vec_id"].tolist() == [1101]
    assert got.get_group(0)["vec_id"].tolist() == list(range(100, 110))
    assert neighbours.nearest_neighbours(table.limit(0), lambda i: i % 100 == 0).count() == 0


def test_tokenizer_path_is_a_parameter():
    assert os.path.isfile(packing.default_tokenizer())
