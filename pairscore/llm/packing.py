"""Pack documents into few fixed-length token sequences by linear grouping.

Texts become token pieces; what is packed is how many pieces there are of each length,
a table no longer than a sequence whatever the corpus.  Large lengths are rounded up
within groups of equal cardinality, so only few sizes have to be combined into full
sequences.  The real pieces then replace the rounded ones, and small pieces go where
they fit best.  The plan says where the pieces of each length go, by their number.
"""

from __future__ import annotations

import itertools
import json
import os
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairscore.llm.tables import parts_for, read_table, running_start, written

#: Pieces of words whose tokens a worker remembers; when full it starts anew.
REMEMBERED = 1_000_000
#: Text that is tokenized at a time, unless a single one is longer.
TEXT_BYTES = 1 << 24
#: Marks at the end of a word that are one piece and no part of the piece before them.
MARKS = ".,;:!?"
#: Characters that normalizing does no more than lower-case: printable ASCII and Latin letters.
PLAIN = [chr(c) for c in (*range(0x21, 0x7F), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100))]


class WordTokens:
    """Token ids of texts, found once for each different word of a batch.

    For tokenizers that lower-case letters, keep a run of them in one piece, drop white
    space and never join what it separates: the ids of a text are then those of its
    words, and the ids of a word those of its pieces.  A word of plain characters is
    cut by the tokenizer's own pattern without calling the tokenizer, which is dearer.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.normalize = self.tokenizer.normalizer.normalize_str
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)").search
        self.pieces: dict[str, bytes] = {}
        steps = json.loads(tokenizer)["pre_tokenizer"]["pretokenizers"]
        self.cut = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.plain = regex.compile(f"[{regex.escape(''.join(PLAIN))}]+").fullmatch
        # The model reads bytes written as characters, as the last step writes them.
        self.as_bytes = str.maketrans({c: "".join(p for p, _ in self.split(c)) for c in PLAIN})

    def piece(self, piece: str) -> bytes:
        """The ids of a piece, as little-endian unsigned 32-bit integers."""
        found = self.pieces.get(piece)
        if found is None:
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            ids = [t.id for t in self.tokenizer.model.tokenize(piece)]
            found = self.pieces[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def word(self, word: str) -> bytes:
        """The ids of a word, in the same form."""
        letters = word.rstrip(MARKS)
        if letters.isalpha() and (letters.isascii() or self.plain(letters)):
            lower = letters.lower()
            found = self.piece(lower if lower.isascii() else lower.translate(self.as_bytes))
            return found if letters == word else found + self.piece(word[len(letters):])
        if self.special(word):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        if self.plain(word):
            return b"".join(self.piece(p.translate(self.as_bytes)) for p in self.cut(word.lower()))
        return b"".join(self.piece(p) for p, _ in self.split(self.normalize(word)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text begins and ends."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        known = words.flatten().dictionary_encode()
        ids = list(map(self.word, known.dictionary.to_numpy(zero_copy_only=False)))
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        which = known.indices.to_numpy()
        # Every word's ids are copied from where they stand among those of the different words.
        ends = np.append(0, np.cumsum(size[which]))
        shift = (np.cumsum(size) - size)[which] - ends[:-1]
        found = flat[np.arange(ends[-1]) + np.repeat(shift, size[which])]
        offsets = words.offsets.to_numpy()
        return found, ends[offsets - offsets[0]]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of rows, ``(start, length)``, that hold about ``TEXT_BYTES``."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = np.flatnonzero(np.diff(sizes // TEXT_BYTES)) + 1
    bounds = [0, *edges.tolist(), len(texts)]
    yield from ((a, b - a) for a, b in itertools.pairwise(bounds) if b > a)


_words: dict[int, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """The token pieces of every document: its ids and ``end_id``, cut only if too long.

    ``tokenizer`` is the path of a ``tokenizers`` file; its content is sent to the
    workers.  Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for,
    ``ids`` as bytes.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    key = hash(tokenizer)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words.get(key) or _words.setdefault(key, WordTokens(model.value))
        for batch in (b.slice(*part) for b in batches for part in _slices(b.column(1))):
            rows, ids = [], []
            found, ends = words.encode(batch.column(1))
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                data = found[ends[i]:ends[i + 1]].tobytes() + end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        ids.append(part)
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
            arrays = [pa.array(c, pa.int32() if n == "piece" else pa.int64())
                      for n, c in zip(names, columns, strict=True)]
            yield pa.RecordBatch.from_arrays(
                arrays + [pa.array(ids, pa.binary())] * with_ids, names + ["ids"] * with_ids)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, schema + ", ids binary" * with_ids)


class Plan:
    """Where pieces go, as runs of equal lengths; its size depends on the capacity alone."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.next_number: dict[int, int] = defaultdict(int)
        self.runs: list[tuple[int, int, int, int]] = []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.free = 0  # bit r is set if some sequence has r places left

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        """The next ``count`` pieces of ``length`` go to as many sequences from ``sequence`` on."""
        self.runs.append((length, self.next_number[length], sequence, offset))
        self.next_number[length] += count

    def leave(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.open[room].append((first, count))
            self.free |= 1 << room

    def best_fit(self, length: int, count: int) -> None:
        """Put each piece where the least room is left over."""
        while count:
            fitting = self.free >> length
            if not fitting:
                new = max(1, count // (self.capacity // length))
                self.leave(self.capacity, self.sequences, new)
                self.sequences += new
                continue
            room = length + (fitting & -fitting).bit_length() - 1
            first, there = self.open[room].pop()
            if not self.open[room]:
                self.free &= ~(1 << room)
            used = min(there, count)
            self.place(length, used, first, self.capacity - room)
            self.leave(room, first + used, there - used)
            self.leave(room - length, first, used)
            count -= used


def _fullest(room: int, sizes: list[int], most: int) -> list[int]:
    """Up to ``most`` of ``sizes``, repeats allowed, that fill ``room`` as far as possible."""
    within = (1 << (room + 1)) - 1
    sums = [1]
    for _ in range(most):
        more = sums[-1]
        for size in sizes:
            more |= (sums[-1] << size) & within
        if more == sums[-1]:
            break
        sums.append(more)
    total, chosen = sums[-1].bit_length() - 1, []
    for layer in reversed(sums[:-1]):
        if layer >> total & 1:
            continue
        size = next(s for s in sizes if s <= total and layer >> (total - s) & 1)
        chosen.append(size)
        total -= size
    return chosen


def plan_packing(counts: dict[int, int], capacity: int = 2048, groups: int = 1024,
                 small: int | None = None) -> Plan:
    """Plan sequences for ``counts`` pieces of each length.

    Lengths over ``small`` (an eighth of the capacity) are large.
    """
    small = capacity // 8 if small is None else small
    plan = Plan(capacity)
    large = sorted((n for n in counts if n > small), reverse=True)
    per_group = -(-sum(counts[n] for n in large) // groups) or 1
    # Rounded size -> runs (length, count) of real pieces, longest first.
    rounded: dict[int, list[list[int]]] = {}
    size, room = 0, 0
    for length in large:
        left = counts[length]
        while left:
            if not room:
                size, room = length, per_group
                rounded.setdefault(size, [])
            used = min(left, room)
            rounded[size].append([length, used])
            left, room = left - used, room - used
    number = {s: sum(n for _, n in runs) for s, runs in rounded.items()}

    while number:
        sizes = sorted(number, reverse=True)
        pattern = [sizes[0], *_fullest(capacity - sizes[0], sizes, capacity // (small + 1))]
        uses = {s: pattern.count(s) for s in pattern}
        if any(number[s] < n for s, n in uses.items()):  # the last few pieces of a size
            pattern, space, left = [], capacity, dict(number)
            for s in sizes:
                while left[s] and s <= space:
                    pattern.append(s)
                    space, left[s] = space - s, left[s] - 1
            uses = {s: pattern.count(s) for s in pattern}
        times = min(number[s] // n for s, n in uses.items())
        for s, n in uses.items():
            number[s] -= n * times
            if not number[s]:
                del number[s]
        # Real pieces take the places; a stretch of sequences has the same lengths throughout.
        while times:
            runs = [rounded[s][0] for s in pattern]
            stretch = min(times, *(run[1] // sum(r is run for r in runs) for run in runs))
            if not stretch:  # a run ends inside one sequence
                stretch, runs = 1, []
                for s in pattern:
                    run = next(r for r in rounded[s] if r[1])
                    run[1] -= 1
                    runs.append([run[0], 0])
            else:
                for run in runs:
                    run[1] -= stretch
            offset = 0
            for run in runs:
                plan.place(run[0], stretch, plan.sequences, offset)
                offset += run[0]
            plan.leave(capacity - offset, plan.sequences, stretch)
            plan.sequences += stretch
            times -= stretch
            for s in uses:
                rounded[s] = [r for r in rounded[s] if r[1]]
    for length in sorted((n for n in counts if n <= small), reverse=True):
        plan.best_fit(length, counts[length])
    return plan


def pack(pieces: DataFrame, capacity: int = 2048, groups: int = 1024,
         rows_per_task: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, which has a ``length``.

    ``pieces`` also needs ``doc_id``, ``piece`` and ``ids_crc32`` and is read several
    times: pass a written table.  Sequences are filled from 0 without gaps.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(
        F.count(F.lit(1)).alias("n")).collect()}  # at most one row per possible length
    plan = plan_packing(counts, capacity, groups)
    runs = np.array(sorted(plan.runs) or [(0, 0, 0, 0)], np.int64)
    shift = 44  # a length and a piece's number in one integer
    where = pieces.sparkSession.sparkContext.broadcast(
        ((runs[:, 0] << shift) + runs[:, 1], runs[:, 1], runs[:, 2], runs[:, 3]))
    columns = pieces.columns
    numbered = running_start(
        pieces.withColumn("_at", F.xxhash64("doc_id", "piece", "ids_crc32"))
        .withColumn("_one", F.lit(1)), ["length"], "_at", "_one", "_number",
        ("doc_id", "piece"), parts_for(sum(counts.values()), rows_per_task))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, first, sequence, offset = where.value
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy()
                              for c in ("length", "_number"))
            run = np.searchsorted(starts, (length << shift) + number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(columns))]
                + [pa.array(sequence[run] + number - first[run]), pa.array(offset[run])],
                [*columns, "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return numbered.select(*columns, "_number").mapInArrow(settle, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, groups: int = 1024,
                   with_ids: bool = False) -> DataFrame:
    """Place the tokens of all documents in sequences of at most ``capacity`` tokens.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and,
    if asked for, its ``ids`` as little-endian unsigned 32-bit integers; the ids of a
    sequence are those of its pieces by ``offset``.
    Null and empty texts are one end token; repeated rows are packed each; other columns
    are ignored; an empty table gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer, capacity, with_ids=with_ids)
    return pack(written(pieces, "token-pieces"), capacity, groups)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
