"""Repair and prefix trie of conversations, and ordered digests, against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from pairscore.llm import repair, turns
from pairscore.llm.prefixes import prefix_trie

SPACES = " \t\n\x0b\x0c\r"


def _chats(spark, seed, n=60):
    """Invented chats with missing, empty, repeated and unfinished turns, and an extra column."""
    rng, rows = random.Random(seed), []
    for chat in range(n):
        chat = None if chat == 7 else chat
        for turn in range(rng.randint(1, 7)):
            row = (chat, None if rng.random() < .1 else turn + (turn > 3),
                   rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""]),
                   rng.choice(["Yes.", "No!", "Why?", "so", "hm \n", "", " \t", None, "ünï. ", "漢字"]), "x")
            rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")


def _ordered(table):
    found = {}
    for r in table.collect():
        found.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, (r.role or "").encode(),
                                                (r.text or "").encode()))
    return {c: [(t if there else None, role.decode(), text.decode()) for there, t, role, text in sorted(rows)]
            for c, rows in found.items()}


def _cheapest(rows):
    """All ways to edit a short conversation, tried one by one, and its faults."""
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.strip(SPACES)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    # Edits so far -> the cheapest result for each role written last.
    ways = {("", ""): (0, [])}
    step = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(ways):
        for _ in range(2):
            for (audit, last), (cost, out) in list(ways.items()):
                for role in set(step[last]) & {"u", "a"}:
                    new = (cost + 2, [*out, ({"u": "user", "a": "assistant"}[role], "")])
                    ways[audit + "I", role] = min(ways.get((audit + "I", role), new), new, key=lambda w: w[0])
        return ways

    for (_, role, text), fault in zip(rows, faults, strict=True):
        after = {}
        for (audit, last), (cost, out) in inserted(ways).items():
            options = [("D", last, 3, out)]
            if fault in ("", "truncated"):
                extra = fault == "truncated"
                if role[:1] and role[0] in step[last]:
                    options.append(("K", role[0], extra, [*out, (role, text)]))
                options += [("R", r[0], 2 + extra, [*out, (r, text)]) for r in ("user", "assistant")
                            if r[0] in step[last]]
            for edit, now, more, result in options:
                key = (audit + edit, now)
                if key not in after or cost + more < after[key][0]:
                    after[key] = (cost + more, result)
        least = {last: min(c for (_, x), (c, _) in after.items() if x == last) for _, last in after}
        ways = {k: w for k, w in after.items() if w[0] == least[k[1]]}
    cost, audit, out = min((cost, audit, out) for (audit, last), (cost, out) in inserted(ways).items()
                           if last in ("", "a"))
    return [faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, audit, out


def test_repairs_are_the_cheapest_and_alphabetically_first(spark):
    chats = _chats(spark, 1)
    report, repaired = repair.repair_conversations(chats)
    found = {r.conv_id: r for r in report.collect()}
    left = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    want = _ordered(chats)
    assert found.keys() == want.keys()
    for chat, rows in want.items():
        counts, cost, audit, out = _cheapest(rows)
        numbers = [t for t, _, _ in rows if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
        r = found[chat]
        assert ([r.blank, r.duplicate, r.truncated], r.cost, r.audit) == (counts, cost, audit)
        assert (r.gaps, r.illegal, left.get(chat, [])) == (gaps, illegal, out)


def test_compressed_sequences_cost_the_same(spark):
    rng = random.Random(5)
    shapes = ["ab" * 700, "a", *{"".join(rng.choices("abfjmnp", k=rng.randint(1, 40))) for _ in range(50)}]
    packed, grammar = repair.compress(spark.createDataFrame([(s,) for s in shapes], "shape string"))
    rows = packed.collect()
    assert grammar.pairs and min(len(r.packed) for r in rows if len(r.shape) > 999) < 700
    plain = repair.Grammar([])
    for r in rows:
        assert grammar.cheapest(r.packed) == plain.cheapest(r.shape)


@pytest.mark.parametrize("block_turns", [1, 3])
def test_prefix_trie_matches_brute_force(spark, block_turns):
    rng, rows = random.Random(2), []
    for chat in range(80):  # invented chats of few different turns, so that many begin alike
        rows += [(chat, turn, rng.choice(["user", None]), rng.choice(["a", "bb", None]), 1)
                 for turn in range(rng.choice([0, 1, 2, 5, 9]))]
        if chat % 4:
            rows += [(chat, None, "system", "the same long beginning", 1)]
    ids = spark.range(80).withColumnRenamed("id", "conv_id")
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    told = {c: tuple((role, text) for _, role, text in r) for c, r in _ordered(table).items()}
    told = {c: told.get(c, ()) for c in range(80)}
    members = {}
    for chat, said in told.items():
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append(chat)
    want = {}
    for path, inside in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in inside if told[c] == path)
        want[min(inside), len(path)] = (
            min(members[path[:-1]]) if path else None, len(inside), len(children), len(leaves), saved,
            hashlib.sha256(ends.encode()).hexdigest())
    found = prefix_trie(table, ids, block_turns).collect()
    assert len(found) == len(want) and {(r[0], r[1]): tuple(r)[2:] for r in found} == want


def test_digests_of_groups_that_cross_tasks(spark, monkeypatch):
    monkeypatch.setattr(turns, "PIECE_BYTES", 50)
    rows = [(k, i, f"text {i % 13}") for k, n in ((1, 3000), (2, 1), (3, 40), (None, 5)) for i in range(n)]
    table = spark.createDataFrame(rows, "k long, at long, said string").repartition(7)
    found = {r.k: r.sha256 for r in turns.joined_digests(table, ["k"], "at", "said", "|").collect()}
    assert found == {k: hashlib.sha256("|".join(s for j, _, s in rows if j == k).encode()).hexdigest()
                     for k in (1, 2, 3, None)}


def test_empty_tables(spark):
    none = _chats(spark, 1).limit(0)
    report, repaired = repair.repair_conversations(none)
    assert report.count() == repaired.count() == prefix_trie(none).count() == 0
