"""Find and remove long passages that occurred before, over all documents.

A passage counts as repeated if it is at least ``WIDTH`` bytes long.  Indexing every
suffix of the corpus would take many times its size, so the arrays hold a sample of the
suffixes that still meets in every repeated passage: each stretch of ``WIDTH`` bytes is
filed under the suffix that starts with its smallest hashed ``GRAM`` bytes.  Equal stretches
are filed under equal suffixes, wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pairscore.llm.tables import ScratchTable, read_table, written

WIDTH = 100
GRAM = 32
#: Bytes hashed at a time; places within them take the low bits of an ordering key.
PLACE_BITS = 20
CHUNK = 1 << (PLACE_BITS - 1)
#: Texts whose suffixes are held in memory at a time.
ROWS = 2_500

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` bytes of ``data``."""
    whole, have, out, done = _BYTES[data], 1, None, 0
    while True:
        if width & have:
            if out is None:
                out = whole
            else:
                n = min(len(out), len(whole) - done)
                out = out[:n] * np.uint64(pow(_MULTIPLIER, have, 1 << 64)) + whole[done:done + n]
            done += have
        if done == width:
            return out[:max(len(data) - width + 1, 0)]
        whole = whole[:-have] * np.uint64(pow(_MULTIPLIER, have, 1 << 64)) + whole[have:]
        have *= 2


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` keys in a row."""
    have = 1
    while 2 * have <= width:
        keys = np.minimum(keys[:-have], keys[have:])
        have *= 2
    rest = width - have
    return np.minimum(keys[:len(keys) - rest], keys[rest:])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and where each row starts in it."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def sampled_suffixes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The sampled suffixes of some texts that lie one after the other in ``data``.

    Returns arrays of the text's number, the hash of the suffix's first bytes, the hash
    of all bytes filed under it, and the first and last stretch filed under it, by start.
    """
    found = []
    forward, back = _powers(_MULTIPLIER, CHUNK + WIDTH + 1), _powers(_INVERSE, CHUNK + WIDTH + 1)
    for at in range(0, max(len(data) - WIDTH + 1, 0), CHUNK):
        part = data[at:at + CHUNK + WIDTH - 1]
        grams = _mix(rolling_hashes(part, GRAM))
        keys = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(
            len(grams), dtype=np.uint64)
        place = (_lowest(keys, WIDTH - GRAM + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        begin = np.arange(at, at + len(place))
        row = np.searchsorted(starts, begin, "right") - 1
        inside = np.flatnonzero(begin + WIDTH <= starts[row + 1])
        if not len(inside):
            continue
        place, row = place[inside], row[inside]
        edge = np.flatnonzero((np.diff(place) != 0) | (np.diff(row) != 0))
        first, last = np.append(0, edge + 1), np.append(edge, len(inside) - 1)
        low, high, place, row = inside[first], inside[last], place[first], row[first]
        sums = np.append(np.uint64(0), np.cumsum(_BYTES[part] * forward[:len(part)], dtype=np.uint64))
        filed = (sums[high + WIDTH] - sums[low]) * back[low]
        filed = _mix(filed + _mix((place - low).astype(np.uint64) * np.uint64(1000)
                                  + (high - low).astype(np.uint64)))
        found.append((row, grams[place], filed, low + at - starts[row], high + at - starts[row]))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


#: A suffix's place in one number: where its first stretch starts, how many bytes further the
#: last one does, and two marks: repeated within its own batch, and new to the index.
SPAN_BITS, AGAIN, NEW = 7, 2, 1


def _low(place: Column) -> Column:
    return F.shiftright(place, SPAN_BITS + 2).cast("int")


def _high(place: Column) -> Column:
    return _low(place) + F.shiftright(place, 2).bitwiseAND((1 << SPAN_BITS) - 1).cast("int")


class SuffixIndex:
    """A family of sorted suffix tables whose sizes grow geometrically.

    ``add`` scans a batch of later documents against all tables in one sorted merge and
    files what is new in a table of its own; tables of equal size are merged, so there
    are never more than a logarithm of the number of batches.  A table has one row for
    each different sampled suffix, with the first place where it occurs.  Tables that
    were merged are removed, and ``close`` removes the rest.
    """

    ROWS = "gram long, filed long, doc_id long, place long"

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame, ScratchTable]] = []

    def add(self, docs: DataFrame, keep: bool = True) -> DataFrame:
        """Scan ``docs``, whose ids are all larger than those of earlier batches.

        Returns rows with ``repeated`` true where everything filed under a suffix
        occurred before, and false where a part of it may have: another suffix, new or
        old, starts alike.  ``keep=False`` leaves the batch out of the index.
        """
        own = _suffix_rows(docs)
        for _, level, _ in self.levels:
            own = own.unionByName(level)
        alike = Window.partitionBy("gram")
        # Rows of one document that was delivered twice are both first.
        first = F.rank().over(Window.partitionBy("gram", "filed").orderBy("doc_id", "place"))
        new = F.col("place").bitwiseAND(NEW) != 0
        scanned = (own.withColumn("first", (first == 1) & (F.col("place").bitwiseAND(AGAIN) == 0))
                   .withColumn("shared", F.min("filed").over(alike) != F.max("filed").over(alike))
                   .withColumn("kinds", F.sum(F.col("first").cast("long")).over(alike)))
        matched = (new & ~F.col("first")) | (F.col("first") & F.col("shared"))
        scanned = scanned.select("gram", "filed", "doc_id", "place", "first",
                                 F.when(matched, F.col("kinds")).alias("kinds"))
        matches = scanned.where("kinds IS NOT NULL")
        if keep:
            table = ScratchTable(scanned.where(new | F.col("kinds").isNotNull()), "scanned-suffixes")
            matches = table.rows.where("kinds IS NOT NULL")
            level = table.rows.where(new & F.col("first")).select(
                "gram", "filed", "doc_id", F.col("place").bitwiseAND(~(AGAIN | NEW)).alias("place"))
        found = written(matches.select(
            "gram", "doc_id", _low(F.col("place")).alias("low"), _high(F.col("place")).alias("high"),
            "kinds", (~F.col("first")).alias("repeated")), "matched-suffixes")
        if keep:
            self._file(1, level, table)
        return found

    def _file(self, size: int, level: DataFrame, table: ScratchTable) -> None:
        while self.levels and self.levels[-1][0] == size:
            _, other, old = self.levels.pop()
            merged = ScratchTable(other.unionByName(level).repartition("gram").sortWithinPartitions(
                "gram", "filed"), "suffix-level")
            old.remove()
            table.remove()
            size, level, table = 2 * size, merged.rows, merged
        self.levels.append((size, level, table))

    def close(self) -> None:
        for _, _, table in self.levels:
            table.remove()
        self.levels = []


def _suffix_rows(docs: DataFrame) -> DataFrame:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, len(b), ROWS)):
            row, gram, filed, low, high = sampled_suffixes(*text_bytes(batch.column(1)))
            doc_id = batch.column(0).to_numpy()[row]
            # What repeats within the batch is settled here and filed apart, so that many
            # copies of a text do not all meet in one task.
            again = _later_stretches(filed, doc_id, low)
            gram = np.where(again, _mix(filed + np.arange(len(filed), dtype=np.uint64)), gram)
            place = ((low << SPAN_BITS) + high - low) * 4 + AGAIN * again + NEW
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(filed.view(np.int64)), pa.array(doc_id),
                 pa.array(place)], ["gram", "filed", "doc_id", "place"])

    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sample, SuffixIndex.ROWS)


def _later_stretches(stretch: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which stretches, given by hash, occur at an earlier place among the same arrays.

    A place that is listed twice is not earlier than itself.
    """
    order = np.lexsort((at, doc, stretch))
    stretch, doc, at = stretch[order], doc[order], at[order]
    opens = np.append(True, stretch[1:] != stretch[:-1])[:len(order)]
    first = np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
    later = np.zeros(len(order), bool)
    later[order] = (doc != doc[first]) | (at != at[first])
    return later


def _partial_repeats(docs: DataFrame, open_rows: DataFrame, group_limit: int) -> DataFrame:
    """Stretches of ``open_rows`` that occurred before, as ``(doc_id, begin, end)``.

    The bytes filed under suffixes that start alike are brought together and their
    stretches compared.  Where more than ``group_limit`` suffixes start alike, each
    stretch is shuffled by its own hash instead, so no such group meets in one task.
    """
    wanted = open_rows.groupBy("doc_id").agg(F.collect_list(F.struct(
        "gram", "low", "high", (F.col("kinds") > group_limit).alias("many"))).alias("rows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [], [], [], [], []
            for doc_id, text, rows in zip(batch.column(0).to_pylist(), batch.column(1),
                                          batch.column(2).to_pylist(), strict=True):
                data = text.as_buffer()
                for row in rows:
                    if row["high"] + WIDTH > len(data):  # found in another text of the same id
                        continue
                    part = data.slice(row["low"], row["high"] - row["low"] + WIDTH).to_pybytes()
                    for column, value in zip(out, (row["gram"], doc_id, row["low"], part,
                                                   row["many"]), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, (
                    pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.bool_()), strict=True)],
                ["gram", "doc_id", "low", "part", "many"])

    parts = written(
        docs.select(F.col("doc_id").cast("long"), F.encode("text", "UTF-8").alias("text"))
        .join(wanted, "doc_id").mapInArrow(
            cut, "gram long, doc_id long, low int, part binary, many boolean"), "open-suffixes")

    def stretches(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
        data, starts = text_bytes(batch["part"])
        hashes = rolling_hashes(data, WIDTH)
        row = np.repeat(np.arange(len(starts) - 1), np.diff(starts) - WIDTH + 1)
        step = np.arange(len(row)) - np.repeat(
            np.cumsum(np.append(0, np.diff(starts) - WIDTH + 1))[:-1], np.diff(starts) - WIDTH + 1)
        return (hashes[starts[row] + step], batch["doc_id"].to_numpy()[row],
                batch["low"].to_numpy()[row] + step)

    def spans(doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        """Overlapping stretches of one document joined."""
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        edge = np.flatnonzero((np.diff(doc) != 0) | (np.diff(at) > WIDTH)) + 1
        first, last = np.append(0, edge)[:len(doc)], np.append(edge - 1, len(doc) - 1)[:len(doc)]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[first]), pa.array(at[first].astype(np.int32)),
             pa.array((at[last] + WIDTH).astype(np.int32))], ["doc_id", "begin", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def settled(table: pa.Table) -> pa.RecordBatch:
            hashes, doc, at = stretches(table)
            later = _later_stretches(hashes, doc, at)
            return spans(doc[later], at[later])

        for batch in batches:  # sorted by gram; the last group may go on in the next batch
            if not len(batch):
                continue
            gram = batch["gram"].to_numpy()
            begin = int(np.searchsorted(gram, gram[-1]))
            if held and (begin or held[-1]["gram"][-1].as_py() != gram[0]):
                yield settled(pa.Table.from_batches([*held, batch.slice(0, begin)]))
                held, batch = [], batch.slice(begin)
            held.append(batch)
        if held:
            yield settled(pa.Table.from_batches(held))

    schema = "doc_id long, begin int, end int"
    few = parts.where("NOT many").repartition("gram").sortWithinPartitions("gram").mapInArrow(
        compare, schema)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, doc, at = stretches(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(doc), pa.array(at.astype(np.int32))],
                ["stretch", "doc_id", "begin"])

    many = parts.where("many").mapInArrow(each, "stretch long, doc_id long, begin int")
    earliest = many.groupBy("stretch").agg(F.min(F.struct("doc_id", "begin")).alias("first"))
    again = many.join(earliest, "stretch").where(F.struct("doc_id", "begin") != F.col("first"))
    return few.unionByName(again.select("doc_id", "begin", (F.col("begin") + WIDTH).alias("end")))


def repeated_spans(docs: DataFrame, batches: int = 4, group_limit: int = 20_000) -> DataFrame:
    """``(doc_id, spans)``: where documents repeat at least 100 bytes that occurred before.

    "Before" is a smaller ``doc_id``, or an earlier place in the same text.  The
    documents enter the index in ``batches`` in the order of their ids.  ``spans`` are
    structs ``(begin, end)`` in bytes, in no order, and may overlap.
    """
    bounds = [None, *docs.where("doc_id IS NOT NULL").approxQuantile(
        "doc_id", [i / batches for i in range(1, batches)], 0.001), None] if batches > 1 else [None] * 2
    index, found = SuffixIndex(), []
    for i, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
        batch = docs if low is None else docs.where(F.col("doc_id") > low)
        batch = batch if high is None else batch.where(F.col("doc_id") <= high)
        found.append(index.add(batch, keep=i < len(bounds) - 2))
    index.close()
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    whole = rows.where("repeated").select(
        "doc_id", F.col("low").alias("begin"), (F.col("high") + WIDTH).alias("end"))
    open_rows = rows.where("NOT repeated").groupBy("gram", "doc_id", "low", "high").agg(
        F.max("kinds").alias("kinds"))
    return whole.unionByName(_partial_repeats(docs, open_rows, group_limit)).groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "end")).alias("spans"))


_CUT = T.StructType().add("kept", T.BinaryType())
for _name in ("n_bytes", "n_removed", "n_spans"):
    _CUT.add(_name, T.LongType())


@F.arrow_udf(_CUT)
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, spans, strict=True):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        kept, at, count, removed = [], 0, 0, 0
        places = found.values.flatten() if found.is_valid else [pa.array([], pa.int32())] * 2
        begins, ends = (p.to_numpy(zero_copy_only=False) for p in places)
        order = np.argsort(begins, kind="stable")
        last = -1
        for begin, end in zip(begins[order].tolist(), ends[order].tolist(), strict=True):
            end = min(end, len(data))
            if end <= last or begin >= end:
                continue
            if begin > last:
                kept.append(data[at:begin])
                count += 1
                last = begin
            removed += end - last
            at = last = end
        kept.append(data[at:])
        rows.append((b"".join(kept), len(data), removed, count))
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.StructArray.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [pa.binary(), *[pa.int64()] * 3], strict=True)],
        ["kept", "n_bytes", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, batches: int = 4, group_limit: int = 20_000) -> DataFrame:
    """Every row of ``docs`` with a struct ``repeats`` added, which replaces a column of that name.

    It holds ``kept``, the bytes of the text without its repeated passages, and
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of separate cuts.  A byte is
    removed if some 100 bytes around it stand earlier in the input.  Null texts are
    empty; texts under 100 bytes are never cut; a row without ``doc_id`` is compared
    with nothing; rows that share an id count as one document and should hold one text, so
    a repeated row isn't a repeat of itself; an empty table gives an empty result.
    """
    spans = repeated_spans(docs, batches, group_limit).select(
        F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"))
    return (docs.join(spans, F.col("doc_id") == F.col("_doc"), "left")
            .withColumn("repeats", _without(F.encode("text", "UTF-8"), "_spans"))
            .select(*[c for c in docs.columns if c != "repeats"], "repeats"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occurred before."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
        F.sha2("repeats.kept", 256).alias("kept_sha256"))

