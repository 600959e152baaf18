"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Two documents are linked if their sets of word shingles are alike enough.  A signature
holds, for many hash functions, the smallest hash of a set; two sets agree there about as
often as they overlap.  Signatures are cut into bands, and documents that agree on a
whole band are candidates.  A candidate pair's signatures are compared batch by batch,
and it is dropped as soon as it is all but impossible that the sets are alike enough.
What is left is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.components import connected_components
from pairscore.llm.tables import read_table, written
from pairscore.operators.skew import salted_left_join

#: Sets with a similarity of 0.85 share none of the bands in 1 of 26,000 cases.
BANDS, BAND_HASHES = 32, 8
#: Hashes in a signature, and how many are compared before a pair is judged anew.
HASHES, BATCH = 512, 64
#: Signatures keep one byte of each hash, so a band is 8 bytes.
KEPT_VALUES = 256
#: Shingles hashed by all functions at a time.
CHUNK = 4_096
#: Rows that a task compares at a time, besides those of an unfinished group.
ROWS = 4_096

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 32, (HASHES, 1), np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, (HASHES, 1), np.uint32)
_MULTIPLIER = 0x9E3779B97F4A7C15


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of ``width`` words.

    Letters A-Z are lower-cased; a shorter text is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        joined = joined * np.uint64(_MULTIPLIER) + hashes[i:len(words) - width + 1 + i]
    joined = np.sort(_mixed(joined))
    return joined[np.append(True, joined[1:] != joined[:-1])]


def signature(found: np.ndarray, hashes: int = HASHES) -> np.ndarray:
    """One byte of the smallest hash of a set of shingles, by each of the first hash functions."""
    lowest = np.full(hashes, 0xFFFFFFFF, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), CHUNK):
        np.minimum(lowest, (short[at:at + CHUNK] * _FACTORS[:hashes] + _OFFSETS[:hashes]).min(axis=1),
                   out=lowest)
    return (lowest % KEPT_VALUES).astype(np.uint8)


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each batch, how many hashes must have matched by then for a pair to go on.

    With fewer, the chance that the similarity is reached is below ``miss``, if any
    similarity was equally likely before.  Kept bytes also match by chance.
    """
    p = similarity + (1 - similarity) / KEPT_VALUES
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * p**m * (1 - p)**(n + 1 - m)
        least.append(m)
    return least


def sketches(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, same, bands`` of every row.

    ``same`` is equal for equal sets and null for empty ones.  ``bands`` are keys, equal if
    the signatures agree on a whole band.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.arange(BANDS, dtype=np.uint64) * np.uint64(_MULTIPLIER)
        for batch in batches:
            size, same, bands = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), width)
                size.append(len(found))
                same.append(xxhash.xxh128_digest(found.tobytes()) if len(found) else None)
                keys = _mixed(signature(found, BANDS * BAND_HASHES).view(np.uint64) + number)
                bands.append(keys.view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(same, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "same", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, same binary, bands array<long>")


def shingle_sets(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id, signature, shingles``: a signature's bytes, and the whole set as 64-bit hashes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py(), width) for t in batch.column(1)]
            kept = [signature(s).tobytes() for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()),
                 pa.array([s.tobytes() for s in found], pa.binary())], ["doc_id", "signature", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sets, "doc_id long, signature binary, shingles binary")


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def _possible(first: np.ndarray, second: np.ndarray, least: list[int]) -> np.ndarray:
    """Which rows of two arrays of signatures may be alike enough, judged batch by batch."""
    left, matches = np.arange(len(first)), np.zeros(len(first), np.int64)
    for i, needed in enumerate(least):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches[left] += (first[left, part] == second[left, part]).sum(axis=1)
        left = left[matches[left] >= needed]
    return left


def alike_pairs(pairs: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Those of ``pairs``, ``(a, b)``, whose sets share ``percent`` of all their shingles."""
    least = least_matches(percent / 100, miss)

    @F.arrow_udf("boolean")
    def alike(signature: pa.Array, other_signature: pa.Array, shingles: pa.Array,
              other_shingles: pa.Array) -> pa.Array:
        out = np.zeros(len(shingles), bool)
        for i in _possible(_signatures(signature), _signatures(other_signature), least):
            a, b = (np.frombuffer(s[int(i)].as_buffer(), np.uint64) for s in (shingles, other_shingles))
            both = np.sort(np.concatenate([a, b]))
            shared = int((both[1:] == both[:-1]).sum())
            out[i] = 100 * shared >= percent * (len(both) - shared)
        return pa.array(out)

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("signature").alias(f"{name}_signature"),
                           F.col("shingles").alias(f"{name}_shingles"))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(alike("a_signature", "b_signature", "a_shingles", "b_shingles")).select("a", "b"))


def _open_pairs(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int,
                miss: float, block: int) -> DataFrame:
    """Pairs ``(a, b)`` on a common band that are in different groups and may still be alike.

    ``members`` has ``key, band, doc_id, first`` with the smallest document of each band,
    which was compared with all others.  Those outside of its group are compared with the rest, in
    blocks of about ``block`` documents, so a group of many copies is read only once for
    each that may be missing from it.
    """
    labels = groups.select(F.col("node").alias("doc_id"), F.col("parent").alias("label"))
    firsts = groups.select(F.col("node").alias("first"), F.col("parent").alias("first_label"))
    rows = members.join(labels, "doc_id", "left").join(firsts, "first", "left").select(
        "key", "band", "doc_id", F.coalesce("label", "doc_id").alias("label"),
        (F.coalesce("label", "doc_id") != F.coalesce("first_label", "first")).alias("outside"),
        (F.col("doc_id") == F.col("first")).alias("done"))
    rows = written(rows.where("NOT done").drop("done"), "labelled-bands")
    open_keys = rows.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"),
                                        F.max("outside").alias("any")).where("any").drop("any")
    rows = rows.join(open_keys, "key")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    home = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    rows = (rows.withColumn("block", F.explode(F.when(F.col("outside"), every).otherwise(F.array(home))))
            .join(sets.select("doc_id", "signature"), "doc_id")
            .select("key", "block", "band", "doc_id", "label", "outside", "signature")
            .repartition("key", "block").sortWithinPartitions("key", "block"))
    least = least_matches(percent / 100, miss)

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        key, at, doc, label = (table[c].to_numpy() for c in ("key", "block", "doc_id", "label"))
        band, outside, kept = table["band"].to_numpy(), table["outside"].to_numpy(), _signatures(table["signature"])
        bands = kept[:, :BANDS * BAND_HASHES].view(np.uint64)
        for step in range(1, len(key)):  # every row with the one ``step`` rows on
            near = (key[step:] == key[:-step]) & (at[step:] == at[:-step])
            if not near.any():
                break
            i = np.flatnonzero(near & (label[step:] != label[:-step]) & (outside[step:] | outside[:-step]))
            i = i[_possible(kept[i], kept[i + step], least)]
            # A pair that meets on several bands is listed on the first of them.
            i = i[(bands[i] == bands[i + step]).argmax(axis=1) == band[i]]
            if len(i):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(doc[i], doc[i + step])), pa.array(np.maximum(doc[i], doc[i + step]))],
                    ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, len(b), ROWS)):
            # Sorted rows; the last group may go on in the next batch.
            key, at = batch["key"].to_numpy(), batch["block"].to_numpy()
            opens = np.flatnonzero((key != key[-1]) | (at != at[-1]))
            begin = int(opens[-1]) + 1 if len(opens) else 0
            last = (held[-1]["key"][-1].as_py(), held[-1]["block"][-1].as_py()) if held else None
            if held and (begin or last != (key[0], at[0])):
                yield from compared(pa.Table.from_batches([*held, batch.slice(0, begin)]))
                held, batch = [], batch.slice(begin)
            held.append(batch)
        if held:
            yield from compared(pa.Table.from_batches(held))

    return rows.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 85, miss: float = 1e-4,
                    block: int = 1_000) -> DataFrame:
    """Group documents whose sets of word shingles are alike, directly or through others.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row: the size of its set,
    the smallest document id that can be reached over links, and whether that is its own.
    Two documents are linked if their sets share at least ``percent`` of all shingles in
    either.  A pair whose signatures make that less likely than ``miss`` is not looked at
    further.

    Equal sets are one from the start.  On each band, all documents are compared with the
    smallest; only those that this leaves in different groups are compared among themselves.

    Null texts and texts without words have no shingles and are linked with nothing, and so
    are rows without ``doc_id``, which are kept.  Rows that share an id count as one document.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = written(sketches(docs, width), "shingle-sketches")
    distinct = written(rows.where("same IS NOT NULL AND doc_id IS NOT NULL").groupBy("same").agg(
        F.min(F.struct("doc_id", "bands")).alias("first")).select("same", "first.*"), "distinct-sets")
    keys = distinct.select(F.posexplode("bands").alias("band", "key"), "doc_id")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first <> last").drop("last")
    members = written(keys.join(shared, "key"), "shared-bands")
    sets = written(shingle_sets(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), width)
                   .dropDuplicates(["doc_id", "shingles"]), "shingle-sets")
    stars = members.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    links = written(alike_pairs(stars.distinct(), sets, percent, miss), "alike")
    groups = connected_components(links)
    more = written(alike_pairs(_open_pairs(members, groups, sets, percent, miss, block), sets, percent, miss),
                   "also-alike")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    named = distinct.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "same", F.coalesce("parent", "doc_id").alias("_component"))
    named = salted_left_join(rows.drop("bands"), written(named, "set-groups"), "same", "doc_id")
    component = F.coalesce("_component", "doc_id")
    return named.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the whole documents table: 5-word shingles, 85% of them shared."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
