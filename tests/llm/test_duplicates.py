"""Near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from pairscore.llm import minhash, repeats, simhash
from pairscore.llm.components import connected_components

from .helpers import documents, pandas_of


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_long_chains_and_hubs(spark):
    rng = random.Random(3)
    nodes = list(range(400))
    names = rng.sample(range(10_000), 400)
    links = [(names[i], names[i + 1]) for i in range(150)]  # a chain in mixed order
    links += [(names[399], names[i]) for i in range(200, 300)] + [(names[5], names[5])]
    want = {n: r for n, r in _components(names, links).items() if n != r}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(want) and {r.node: r.parent for r in found} == want
    assert len(nodes) == 400


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [2, 3])
def test_near_duplicates_are_all_linked(spark, distance):
    docs = documents(spark)
    found = pandas_of(simhash.near_duplicates(docs, max_distance=distance))
    prints = {r["doc_id"]: _fingerprint(r["text"]) for r in docs.collect()}
    assert [int(f, 16) for f in found["fingerprint"]] == [prints[i] for i in found["doc_id"]]
    links = [(a, b) for a, b in itertools.combinations(prints, 2)
             if (prints[a] ^ prints[b]).bit_count() <= distance]
    assert dict(zip(found["doc_id"], found["component_id"], strict=True)) == _components(prints, links)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_fingerprints_around_one_value(spark, distance):
    rng = random.Random(distance)
    values = {rng.getrandbits(63) for _ in range(30)}
    for value in list(values):
        for _ in range(4):
            for bit in rng.sample(range(63), rng.randint(1, 5)):
                value ^= 1 << bit
            values.add(value)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.parent for r in connected_components(
        simhash.close_fingerprints(table, distance)).collect()}
    want = _components(values, [(a, b) for a, b in itertools.combinations(values, 2)
                                if (a ^ b).bit_count() <= distance])
    assert {v: found.get(v, v) for v in values} == want


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("block", [3, 1000])
def test_documents_with_alike_sets_are_grouped(spark, block):
    rng = random.Random(4)
    # Invented near copies: a few words of one text changed, so that many pairs are just alike enough.
    first = [f"w{i}" for i in range(150)]
    copies = [(100 + i, " ".join(rng.choice("xyz") + w if rng.random() < .012 else w for w in first))
              for i in range(80)]
    docs = documents(spark).select("doc_id", "text", "size").unionByName(
        spark.createDataFrame([(i, t, "") for i, t in copies] + [(None, copies[0][1], ""), (100, copies[0][1], "")],
                              "doc_id long, text string, size string"))
    sets = {r.doc_id: _shingles(r.text) for r in docs.collect() if r.doc_id is not None}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = _components(sets, links)
    found = minhash.near_duplicates(docs, block=block).collect()
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is None:
            assert r.kept and r.component_id is None
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (
                len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_few_alike_pairs_are_given_up_early():
    rng = random.Random(9)
    least = minhash.least_matches(0.85, 1e-4)
    lost = sum(any(matches < needed for matches, needed in zip(
        itertools.accumulate(sum(rng.random() < 0.85 for _ in range(minhash.BATCH)) for _ in least),
        least, strict=True)) for _ in range(2000))
    assert lost <= 5 and least[-1] > 0.75 * minhash.HASHES


def _left(docs):
    """What is left of each text: byte by byte, in order of id."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            stretch = data[at:at + 100]
            if stretch in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(stretch)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (sum(gone), runs, hashlib.sha256(
            bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest())
    return out


@pytest.mark.parametrize("settings", [{"batches": 1}, {"batches": 6}, {"group_limit": 1}])
def test_repeated_passages_match_brute_force(spark, settings):
    rng = random.Random(8)
    # Random letters with shared and shifted passages, made up for the test.
    passages = ["".join(rng.choice("abcde é") for _ in range(rng.randint(80, 260))) for _ in range(12)]
    made_up = [(100 + i, "".join(rng.choice(passages)[rng.randint(0, 40):] for _ in range(3)))
               for i in range(60)]
    docs = documents(spark).select("doc_id", "text").unionByName(
        spark.createDataFrame(made_up, "doc_id long, text string"))
    want = _left([(r.doc_id, r.text) for r in docs.collect()])
    found = repeats.without_repeats(docs, **settings).select(
        "doc_id", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("sha"))
    assert {r.doc_id: (r.n_removed, r.n_spans, r.sha) for r in found.collect()} == want


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert minhash.near_duplicates(none).count() == 0


def test_rows_without_an_id_are_left_alone(spark):
    docs = spark.createDataFrame([(None, "z" * 300), (1, "z" * 99), (1, "z" * 99)],
                                 "doc_id long, text string")
    cut = repeats.without_repeats(docs).select("doc_id", "repeats.n_removed").collect()
    assert len(cut) == 3 and all(r.n_removed == 0 for r in cut)


@pytest.mark.parametrize("parts", [1, 8])
def test_a_repeated_row_is_no_repeat_of_itself(spark, parts):
    rng = random.Random(3)
    first, second = ("".join(rng.choices("abcdefgh ", k=n)) for n in (400, 300))  # made-up texts
    rows = [(1, first), (1, first), (2, second), (3, second + first[:150]), (5, "new " + second),
            (5, "new " + second), (6, first[:120]), (6, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    cut = repeats.without_repeats(docs).where("doc_id < 6").select("doc_id", "repeats.n_removed")
    assert sorted(map(tuple, cut.collect())) == [(1, 0), (1, 0), (2, 0), (3, 450), (5, 300), (5, 300)]


def test_one_document_of_each_group_stays(spark):
    # Made-up rows: a copy, a repeated row, an id with two texts, and rows without an id.
    rows = [(1, "a b c d"), (2, "a b c d"), (1, "a b c d"), (3, "a b c d"), (3, "quite another text"),
            (None, "a b c d"), (None, "no id here"), (4, None), (5, "")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "a b c d"), (0, "no id here"), (1, "a b c d"), (1, "a b c d"), (3, "a b c d"),
        (3, "quite another text"), (4, "")]
