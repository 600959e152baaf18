"""Nearest neighbours by collision-counting hashing.

Vectors are projected on random lines and every line keeps its values sorted.  A
query opens a window around its own value on each line and widens all windows step by
step, which has the effect of hashing anew with wider buckets.  Vectors that lie in the
windows of enough lines are compared exactly; the search ends when the nearest found
are closer than what the windows are sure to have caught.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairscore.llm.tables import read_table, written


class ProjectedVectors:
    """The sorted projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int, seed: int):
        self.ids, self.vectors = ids, vectors
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
        values = vectors @ self.axes
        self.order = np.argsort(values, axis=0, kind="stable").astype(np.int32).T.copy()
        self.sorted = np.sort(values, axis=0).T.copy()
        # The first windows catch what is far closer than two vectors usually are.
        self.first_radius = max(float(np.median(np.std(values, axis=0))) / 3, 1e-12)

    def nearest(self, query_id: int, query: np.ndarray, k: int, threshold: float,
                widen: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found, ties to the smaller id."""
        lines, n = self.sorted.shape
        centre = query @ self.axes
        hits, checked = np.zeros(n, np.int32), self.ids == query_id
        low = high = np.array([np.searchsorted(v, c) for v, c in zip(self.sorted, centre, strict=True)])
        found, distances = np.zeros(0, np.int64), np.zeros(0)
        radius = self.first_radius
        while True:
            ends = [(np.searchsorted(v, c - radius), np.searchsorted(v, c + radius, "right"))
                    for v, c in zip(self.sorted, centre, strict=True)]
            new_low, new_high = np.array(ends).T
            fresh = [part for i in range(lines) for part in (
                self.order[i, new_low[i]:low[i]], self.order[i, high[i]:new_high[i]])]
            hits += np.bincount(np.concatenate(fresh), minlength=n).astype(np.int32)
            low, high = new_low, new_high
            candidates = np.flatnonzero((hits >= threshold * lines) & ~checked)
            checked[candidates] = True
            gaps = self.vectors[candidates] - query
            found = np.concatenate([found, candidates])
            distances = np.concatenate([distances, np.sqrt((gaps * gaps).sum(axis=1))])
            best = np.lexsort((self.ids[found], distances))[:k]
            found, distances = found[best], distances[best]
            if checked.all() or (len(found) == k and distances[-1] <= radius):
                return self.ids[found], distances
            radius *= widen


def usable_vectors(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """``(id, vector, dims)`` without null, zero and non-finite vectors."""
    value = F.col(column).cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.where(finite & F.exists(value, lambda x: x != 0))
            .select(F.col(id_column).cast("long").alias("id"), value.alias("vector"),
                    F.size(column).alias("dims")))


def nearest_neighbours(vectors: DataFrame, is_query, id_column: str = "vec_id",
                       column: str = "embedding", k: int = 10, lines: int = 64,
                       threshold: float = 0.55, widen: float = 1.5, block: int = 16_384,
                       query_block: int = 2_048, seed: int = 42) -> DataFrame:
    """The ``k`` nearest vectors of every query, by Euclidean distance.

    ``is_query`` is a condition on the id column; every other vector is a candidate.
    A window of half-width r catches a vector at distance r on 68% of the ``lines``; one
    that is caught on ``threshold`` of them is compared in full.  Vectors and queries are
    dealt to blocks of about ``block`` and ``query_block`` rows, each pair of blocks is
    searched in one task, and the results of a query are merged.

    Returns ``query_id, rank, vec_id, score`` with the exact distance.  Null, zero and
    non-finite vectors take no part; vectors of different length are never compared;
    rows with a query's own id are not its neighbours; other columns are ignored; an
    empty table gives an empty result.
    """
    rows = written(usable_vectors(vectors, id_column, column), "vectors")
    queries = rows.where(is_query(F.col("id")))
    blocks, query_blocks = (max(1, -(-n // size)) for n, size in (
        (rows.count(), block), (queries.count(), query_block)))

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Each row in one block of its own kind, and once for every block of the other."""
        every = F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(
            other, F.explode(every))

    keys = ["dims", "_block", "_query_block"]

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(candidates) and len(asked):
            def read(table):
                flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
                return table["id"].to_numpy(), flat.reshape(len(table), -1)

            index = ProjectedVectors(*read(candidates), lines, seed)
            for query_id, query in zip(*read(asked), strict=True):
                ids, distances = index.nearest(query_id, query, k, threshold, widen)
                out = [*map(np.append, out, (np.full(len(ids), query_id), ids, distances))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out, strict=True)))

    found = (dealt(rows, "_block", blocks, "_query_block", query_blocks).groupBy(*keys)
             .cogroup(dealt(queries, "_query_block", query_blocks, "_block", blocks).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), lambda i: i % 100 == 0)
