"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Each text gets a 64-bit fingerprint: a majority vote, bit by bit, over the hashes
of its word shingles.  Texts that differ little differ in few bits.  To find all
pairs within a distance without comparing all pairs, every distinct fingerprint
emits each value within half that distance of itself; two fingerprints close
enough always meet in the middle on at least one value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairscore.llm.components import connected_components
from pairscore.llm.tables import read_table, written

SEED = 42
#: Shingles voted on at a time, which bounds the memory a long text takes.
VOTES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    Letters A-Z are lower-cased.  A shingle is ``shingle_words`` consecutive words
    joined by one space, repeats included; a shorter text is one shingle.  A bit
    is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = ends[shingle_words - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(last), VOTES):
        hashes = np.array([digest(joined[a:b - 1], SEED)
                           for a, b in zip(starts[at:at + VOTES], last[at:at + VOTES], strict=False)],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row of ``docs``; a null text has fingerprint 0."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, fingerprint long")


def _masks(distance: int) -> list[int]:
    """All 64-bit values with exactly ``distance`` bits set, as signed integers."""
    found = (sum(1 << b for b in bits) for bits in combinations(range(64), distance))
    return [m - (1 << 64) if m >> 63 else m for m in found]


def close_fingerprints(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_distance`` bits into components.

    Every fingerprint emits its inner ball of radius ``max_distance // 2`` and, for
    an odd distance, the shell one bit further out.  All that meet on a value
    within the inner radius are close to everything else there, so each is linked
    to the smallest of them: the same components as all pairs, in one row per
    member.  Linked pairs are made distinct and their distance is checked.
    """
    inner = [m for d in range(max_distance // 2 + 1) for m in _masks(d)]
    outer = _masks(max_distance // 2 + 1) if max_distance % 2 else []
    balls = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(m).cast("long"))
                               for m in inner + outer])).alias("_at", "value"))
    centre = F.min(F.when(F.col("_at") < len(inner), F.col("fingerprint"))).over(
        Window.partitionBy("value"))
    return (balls.select(centre.alias("a"), F.col("fingerprint").alias("b"))
            .where("a <> b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``(doc_id, fingerprint, component_id)`` for every row: the fingerprint
    as 16 hex digits, and the smallest document id that can be reached over links
    of at most ``max_distance`` differing bits.  Null and empty texts share
    fingerprint zero and are linked like any other.  Repeated rows stay repeated;
    other columns are ignored; an empty table gives an empty result.
    """
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
                       "distinct-fingerprints")
    parents = connected_components(close_fingerprints(distinct.select("fingerprint"), max_distance))
    rooted = written(
        distinct.join(parents, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "doc_id", F.coalesce("parent", "fingerprint").alias("root")),
        "rooted-fingerprints")
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = written(rooted.join(smallest, "root").select("fingerprint", "component_id"),
                     "fingerprint-groups")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table: 3-word shingles, at most 2 bits apart."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with only the smallest document id of each near-duplicate group.

    All rows that carry a kept id stay, and so do rows without an id.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    dropped = groups.groupBy("doc_id").agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("kept")).where("NOT kept")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
