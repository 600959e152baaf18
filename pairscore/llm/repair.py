"""Repair the structure of conversations at the least cost.

A well-formed conversation is an optional system turn and then pairs of user and
assistant turns.  Turns can be kept, given another role, deleted or inserted.  What an
edit costs depends only on a turn's role and fault, so a conversation is a short
sequence of role/fault symbols, and many conversations are the same sequence.

The sequences are compressed by Re-Pair: pairs of symbols that occur often become
symbols of their own.  Each symbol, pairs included, has one transfer matrix: for every
two states of a small automaton, the cheapest edits that lead from one to the other.
A pair's matrix is the min-plus product of its halves' and is computed once for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairscore.llm.tables import SPACES, written
from pairscore.llm.turns import numbered_turns
from pairscore.operators.skew import salted_left_join

ROLES = ["user", "assistant", "system", "other"]
FAULTS = ["none", "blank", "duplicate", "truncated"]
#: One letter for every role and fault: ``SYMBOLS[4 * role + fault]``.
SYMBOLS = "abcdefghijklmnop"
#: Pairs are named by characters of the private use area.
FIRST_PAIR, MOST_PAIRS = 0xE000, 4096

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
#: States by the last role written: none yet, system, user, assistant.
STATES = range(4)
USER, ASSISTANT = 2, 3
#: Where a user, assistant or system turn leads from each state; a conversation may end in ACCEPTED.
STEPS = [{0: USER, 1: USER, ASSISTANT: USER}, {USER: ASSISTANT}, {0: 1}, {}]
ACCEPTED = (0, ASSISTANT)

_PRIME = (1 << 61) - 1


@dataclass(frozen=True, slots=True, eq=False)
class Rope:
    """The initials of edits, as a tree whose parts are shared between ropes."""

    left: Rope | str
    right: Rope | None
    size: int
    digest: int
    power: int

    @staticmethod
    def of(letters: str) -> Rope:
        digest = reduce(lambda h, c: (h * 257 + ord(c)) % _PRIME, letters, 0)
        return Rope(letters, None, len(letters), digest, pow(257, len(letters), _PRIME))

    def __add__(self, other: Rope) -> Rope:
        if not other.size or not self.size:
            return self if self.size else other
        return Rope(self, other, self.size + other.size,
                    (self.digest * other.power + other.digest) % _PRIME,
                    self.power * other.power % _PRIME)

    def __lt__(self, other: Rope) -> bool:
        """Alphabetical order; equal parts are recognised by their digests."""
        ours, theirs = [self], [other]
        while ours and theirs:
            a, b = ours.pop(), theirs.pop()
            if a.size == b.size and a.digest == b.digest:
                continue
            if a.right is None and b.right is None:
                n = min(a.size, b.size)
                if a.left[:n] != b.left[:n]:
                    return a.left < b.left
                ours += [Rope.of(a.left[n:])] * (a.size > n)
                theirs += [Rope.of(b.left[n:])] * (b.size > n)
            elif b.right is None or (a.right is not None and a.size >= b.size):
                ours += [a.right, a.left]
                theirs.append(b)
            else:
                theirs += [b.right, b.left]
                ours.append(a)
        return bool(theirs) and not ours

    def __str__(self) -> str:
        letters, left = [], [self]
        while left:
            rope = left.pop()
            if rope.right is None:
                letters.append(rope.left)
            else:
                left += [rope.right, rope.left]
        return "".join(letters)


#: For each pair of states, the cost and initials of the cheapest edits between them.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest edits of two stretches in a row; of equal costs, the alphabetically first.

    What a stretch's edits spell ends with the edit of its last turn, so of two
    spellings none begins with the other and the order holds whatever follows.
    """
    out: Matrix = {}
    for (start, middle), (cost, edits) in first.items():
        for end in STATES:
            more = second.get((middle, end))
            if more is None:
                continue
            total, best = cost + more[0], out.get((start, end))
            if best is None or total <= best[0]:
                found = (total, edits + more[1])
                if best is None or found < best:
                    out[start, end] = found
    return out


def _inserts() -> Matrix:
    """Up to two inserted turns; more would only come back to the same state."""
    one: Matrix = {(s, s): (0, Rope.of("")) for s in STATES}
    for role in (0, 1):
        one |= {(s, e): (COSTS[INSERT], Rope.of(INSERT)) for s, e in STEPS[role].items()}
    return product(one, one)


INSERTS = _inserts()


def turn_matrix(symbol: str) -> Matrix:
    """Inserted turns and then the edit of one turn."""
    role, fault = divmod(SYMBOLS.index(symbol), len(FAULTS))
    edits: Matrix = {(s, s): (COSTS[DELETE], Rope.of(DELETE)) for s in STATES}
    if FAULTS[fault] in ("none", "truncated"):
        extra = TRUNCATED_COST * (FAULTS[fault] == "truncated")
        for kind, steps in [(REROLE, STEPS[0]), (REROLE, STEPS[1]), (KEEP, STEPS[role])]:
            edits |= {(s, e): (COSTS[kind] + extra, Rope.of(kind)) for s, e in steps.items()}
    return product(INSERTS, edits)


@dataclass
class Grammar:
    """Pairs of symbols that stand for longer stretches, in the order they were found."""

    pairs: list[str]

    @cached_property
    def matrices(self) -> dict[str, Matrix]:
        """The transfer matrix of every symbol, from single turns up."""
        found = {s: turn_matrix(s) for s in SYMBOLS}
        for i, (left, right) in enumerate(self.pairs):
            found[chr(FIRST_PAIR + i)] = product(found[left], found[right])
        return found

    def cheapest(self, packed: str) -> tuple[int, str]:
        """The cost and the initials of the cheapest edits of a compressed conversation."""
        parts = [self.matrices[s] for s in packed]
        while len(parts) > 1:  # by halves, so that ropes stay shallow
            parts = [product(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                     for i in range(0, len(parts), 2)]
        ended = product(parts[0], INSERTS) if parts else INSERTS
        cost, edits = min(ended[0, s] for s in ACCEPTED if (0, s) in ended)
        return cost, str(edits)


def compress(shapes: DataFrame, least_saving: float = 0.05) -> tuple[DataFrame, Grammar]:
    """Add ``packed`` to the distinct sequences ``shape`` and return the grammar behind it.

    Each pass names the most frequent pairs that share no symbol.  It stops when a pass
    would shorten the sequences by less than ``least_saving``, which only concerns the
    work saved: what is not compressed is evaluated symbol by symbol.
    """
    packed, grammar = shapes.select("shape", F.col("shape").alias("packed")), Grammar([])
    while len(grammar.pairs) < MOST_PAIRS:
        pairs = packed.select(F.explode(F.regexp_extract_all(
            "packed", F.lit("(?s)(?=(..))"), F.lit(1))).alias("pair")).groupBy("pair").count()
        total = packed.agg(F.sum(F.length("packed"))).first()[0] or 0
        used, found, saved = set(), [], 0
        for pair, count in pairs.orderBy(F.desc("count"), "pair").limit(256).collect():
            if count > 1 and not used & set(pair) and len(grammar.pairs) + len(found) < MOST_PAIRS:
                used |= set(pair)
                found.append(pair)
                saved += count
        if saved <= least_saving * total:
            break
        value = F.col("packed")
        for i, pair in enumerate(found, len(grammar.pairs)):
            value = F.replace(value, F.lit(pair), F.lit(chr(FIRST_PAIR + i)))
        grammar = Grammar(grammar.pairs + found)
        packed = written(packed.select("shape", value.alias("packed")), "packed-shapes")
    return packed, grammar


def _plan(shape: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The turns that edits leave: the place of each in the conversation, and its new role."""
    out, place, state = [], 0, 0
    for edit in audit:
        role = 0 if state != USER else 1
        if edit == KEEP:
            role = SYMBOLS.index(shape[place]) // len(FAULTS)
        if edit != DELETE:
            out.append((None if edit == INSERT else place, None if edit == KEEP else ROLES[role]))
            state = STEPS[role][state]
        place += edit != INSERT
    return out


def repair_shapes(shapes: DataFrame) -> DataFrame:
    """``shape, cost, audit, left`` for every distinct sequence of role/fault symbols.

    ``audit`` spells the edits; ``left`` has ``(place, role)`` for every turn of the
    repaired conversation, where inserted turns have no place and kept ones no role.
    """
    packed, grammar = compress(shapes)
    kind = pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())]))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shape = batch.column(0).to_pylist()
            found = [grammar.cheapest(p) for p in batch.column(1).to_pylist()]
            left = [[{"place": p, "role": r} for p, r in _plan(s, audit)]
                    for s, (_, audit) in zip(shape, found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c for c, _ in found], pa.int64()),
                 pa.array([a for _, a in found], pa.string()), pa.array(left, kind)],
                ["shape", "cost", "audit", "left"])

    return packed.mapInArrow(
        repair, "shape string, cost long, audit string, left array<struct<place:long,role:string>>")


def turn_symbols(numbered: DataFrame) -> DataFrame:
    """``conv_id, position, symbol``: each turn's role and first fault.

    A turn is blank without a character other than white space, a duplicate if its role
    and text occurred earlier in the conversation, and truncated if it does not end with
    ``.``, ``!`` or ``?``.
    """
    said = F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"))
    words = F.rtrim("text", F.lit(SPACES))
    role = F.substring("role", 1, 1)
    rows = numbered.select(
        "conv_id", "position", said.alias("said"),
        F.when(role == "u", 0).when(role == "a", 1).when(role == "s", 2).otherwise(3).alias("role"),
        F.when(words == "", 1).when(F.right(words, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)
        .alias("fault"))
    first = (rows.groupBy("conv_id", "said").agg(F.min("position").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n")).where("_n > 1")
             .select(F.col("conv_id").alias("_conv"), F.col("said").alias("_said"), "_first"))
    fault = F.when((F.col("fault") != 1) & (F.col("position") > F.col("_first")), 2).otherwise(
        F.col("fault"))
    return rows.join(first, F.col("conv_id").eqNullSafe(F.col("_conv"))
                     & (F.col("said") == F.col("_said")), "left").select(
        "conv_id", "position", F.substring(F.lit(SYMBOLS), 4 * F.col("role") + fault + 1, F.lit(1))
        .alias("symbol"))


def conversation_shapes(symbols: DataFrame, block: int = 4096) -> DataFrame:
    """``conv_id, shape``: each conversation's symbols in order, one letter a turn.

    They are joined in blocks first, so a long conversation is not gathered turn by turn.
    """
    def joined(rows: DataFrame, keys: list[str], order: str, text: str) -> DataFrame:
        parts = F.array_sort(F.collect_list(F.struct(order, text)))
        return rows.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda p: p[text]), "").alias("shape"))

    blocks = symbols.withColumn("block", F.floor(F.col("position") / block))
    return joined(joined(blocks, ["conv_id", "block"], "position", "symbol"), ["conv_id"], "block", "shape")


def _count(fault: str) -> Column:
    """How many symbols of ``shape`` stand for ``fault``."""
    others = "".join(s for i, s in enumerate(SYMBOLS) if FAULTS[i % len(FAULTS)] != fault)
    return F.length(F.translate("shape", others, "")).cast("long").alias(fault)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find and mend faults in the structure of every conversation.

    Returns two tables.  The first has a row per conversation: ``conv_id``; the number of
    ``gaps`` in its turn numbers; how many turns are ``blank``, ``duplicate`` or
    ``truncated``, by the first that applies; how many neighbours are ``illegal``, that
    is not system-user, user-assistant or assistant-user; and ``cost`` and ``audit``, the
    initials of the cheapest edits: Keep, Rerole, Delete, Insert.  Of equally cheap edits
    the alphabetically first are taken.  Blank and duplicate turns are always deleted.

    The second holds the repaired conversations: ``conv_id, place, role, text``.  One of
    which nothing is left has no rows there.

    Null roles and texts are empty; a role counts by its first letter; a null ``turn``
    stands first and has no part in gaps; rows without ``conv_id`` form one conversation;
    other columns are ignored; an empty table gives two empty ones.
    """
    numbered = numbered_turns(turns)
    shapes = written(conversation_shapes(turn_symbols(numbered)), "shapes")
    fixes = written(repair_shapes(shapes.select("shape").distinct()), "repairs")
    repairs = written(salted_left_join(shapes, fixes, "shape", "conv_id"), "repaired-shapes")

    roles = F.translate("shape", SYMBOLS, "".join("uaso"[i // 4] for i in range(16)))
    legal = sum(F.length(roles) - F.length(F.replace(roles, F.lit(p), F.lit(p[0])))
                for p in ("su", "ua", "au"))
    numbers = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = repairs.alias("r").join(
        numbers.alias("n"), F.col("r.conv_id").eqNullSafe(F.col("n.conv_id"))).select(
        "r.conv_id", "gaps", *map(_count, FAULTS[1:]),
        (F.length("shape") - 1 - legal).cast("long").alias("illegal"), "cost", "audit")

    left = repairs.select(F.col("conv_id").alias("_conv"), F.posexplode("left").alias("place", "_turn"))
    repaired = left.join(numbered, F.col("_conv").eqNullSafe(F.col("conv_id"))
                         & (F.col("_turn.place") == F.col("position")), "left").select(
        F.col("_conv").alias("conv_id"), "place", F.coalesce("_turn.role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired
