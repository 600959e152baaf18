"""Conversation turns in order, and digests of texts that lie in many rows.

Both sort all rows once by range, so a conversation or group of any length is spread
over tasks; only what crosses the border between two tasks is settled afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pairscore.llm.tables import written

#: Text of one group that a task gathers before it hands it on in pieces.
PIECE_BYTES = 1 << 20
#: The digest of a group without texts.
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, position, turn, role, text``: every turn with its place, from 0.

    Turns stand in the order of ``turn`` (null first), then role and text.  Null roles
    and texts become empty; repeated rows are repeated turns; rows without ``conv_id``
    form one conversation.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ranged = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions(
        "conv_id", "turn", "role", "text").withColumn("_piece", F.spark_partition_id())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, there = None, 0  # the conversation that the last batch ended in, and its rows so far
        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column(0)
            key = np.stack([ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)])
            opens = np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))
            place = np.arange(len(batch))
            place -= np.maximum.accumulate(np.where(opens, place, 0))
            if last == tuple(key[:, 0]):
                place[:np.append(np.flatnonzero(opens[1:]) + 1, len(batch))[0]] += there
            last, there = tuple(key[:, -1]), int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)],
                                             [*batch.schema.names, "_place"])

    schema = T.StructType([*ranged.schema.fields, T.StructField("_place", T.LongType())])
    numbered = written(ranged.mapInArrow(number, schema), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    # No more rows than tasks: only conversations that go on in the next task have an offset.
    offsets = (numbered.groupBy("conv_id", "_piece").agg(F.count(F.lit(1)).alias("_rows"))
               .select(F.col("conv_id").alias("_conv"), F.col("_piece").alias("_of"),
                       F.sum("_rows").over(earlier).alias("_offset")).where("_offset > 0"))
    return (numbered.join(F.broadcast(offsets), F.col("conv_id").eqNullSafe(F.col("_conv"))
                          & (F.col("_piece") == F.col("_of")), "left")
            .select("conv_id", (F.col("_place") + F.coalesce("_offset", F.lit(0))).alias("position"),
                    "turn", "role", "text"))


def joined_digests(rows: DataFrame, keys: list[str], order: str, text: str,
                   separator: str) -> DataFrame:
    """``keys`` and ``sha256``: the digest of each group's texts, in order, with ``separator`` between.

    Groups that one task holds whole are settled there.  Of others, and of groups over
    ``PIECE_BYTES``, the joined pieces go on; a digest can only be computed in order, so
    one task then reads the pieces, but never holds more than one of them.
    """
    key_fields = [T.StructField(k, rows.schema[k].dataType) for k in keys]
    n, between = len(keys), separator.encode()
    schema = T.StructType([*key_fields, T.StructField("_piece", T.IntegerType()),
                           T.StructField("_part", T.LongType()),
                           T.StructField("_text", T.BinaryType()), T.StructField("sha256", T.StringType())])
    ranged = rows.select(*keys, order, F.col(text).cast("binary").alias("_text")).repartitionByRange(
        *keys, order).sortWithinPartitions(*keys, order).select(
        *keys, F.spark_partition_id().alias("_piece"), "_text")

    def table(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [[]] * (n + 4)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

    types = [*[pa.int64()] * n, pa.int32(), pa.int64(), pa.binary(), pa.string()]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, texts, size, part, whole, piece = None, [], 0, 0, False, 0
        for batch in batches:
            found = []
            for *own, piece, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != key:
                    if key is not None:
                        joined = between.join(texts)
                        found.append((*key, None, None, None, hashlib.sha256(joined).hexdigest())
                                     if whole and not part else (*key, piece, part, joined, None))
                    # The first group of a task may have begun in the one before.
                    key, texts, size, part, whole = own, [], 0, 0, key is not None
                elif size > PIECE_BYTES:
                    found.append((*key, piece, part, between.join(texts), None))
                    texts, size, part = [], 0, part + 1
                texts.append(value)
                size += len(value) + len(between)
            yield table(found)
        if key is not None:
            yield table([(*key, piece, part, between.join(texts), None)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            found = []
            for *own, value in zip(*(batch[c].to_pylist() for c in [*keys, "_text"]), strict=True):
                if own != key:
                    if key is not None:
                        found.append((*key, None, None, None, digest.hexdigest()))
                    key, digest = own, hashlib.sha256(value)
                else:
                    digest.update(between + value)
            yield table(found)
        if key is not None:
            yield table([(*key, None, None, None, digest.hexdigest())])

    gathered = written(ranged.mapInArrow(gather, schema), "digests")
    pieces = gathered.where("sha256 IS NULL").repartition(*keys).sortWithinPartitions(
        *keys, "_piece", "_part")
    return gathered.where("sha256 IS NOT NULL").unionByName(
        pieces.mapInArrow(finish, schema)).select(*keys, "sha256")
