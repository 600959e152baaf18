"""Document quality by regularised quadratic discriminant analysis.

Each text is described by a few statistics, transformed so that their distribution
is close to normal.  For either class the mean and a shrunken covariance are fitted
from sums that Spark adds up over all labelled rows; a text's score compares the two
log densities, computed from the covariances' Cholesky factors.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.tables import read_table, written

UPPER = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()
STOPS = b".,;:'\"()-"
SYMBOLS = bytes(sorted(set(string.punctuation.encode()) - set(STOPS)))
#: Added to shares before taking logarithms, so that a share of zero is finite.
LEAST_SHARE = 0.01


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; a null text counts as an empty one.

    The logarithms of: words, characters per word, words per line, and the shares of
    capitals, digits, sentence marks, other symbols, new words, new word pairs and
    immediately repeated words.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n, size = len(words) or 1, len(raw) or 1
    shares = [
        *((len(raw) - len(raw.translate(None, kind))) / size
          for kind in (UPPER, DIGITS, STOPS, SYMBOLS)),
        len(set(words)) / n,
        len(set(zip(words, words[1:], strict=False))) / n,
        sum(map(eq, words, words[1:])) / n,
    ]
    sizes = [len(words), sum(map(len, words)) / n, n / (raw.count(b"\n") + 1)]
    return [*np.log1p(sizes), *np.log(np.array(shares) + LEAST_SHARE)]


N_STATISTICS = len(statistics(""))


@dataclass(frozen=True)
class Discriminant:
    """Fitted classes: prior, mean and inverse Cholesky factor of each covariance."""

    log_priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1, over 0.5 where label 1 is the likelier.

        The difference of the log densities is divided by the number of statistics
        before it is squashed, which keeps far-off texts apart near 0 and 1.
        """
        density = []
        for prior, mean, factor in zip(self.log_priors, self.means, self.factors, strict=True):
            z = (x - mean) @ factor.T
            density.append(prior + np.log(np.diag(factor)).sum() - 0.5 * (z * z).sum(axis=1))
        return 1 / (1 + np.exp(-np.clip((density[1] - density[0]) / x.shape[1], -500, 500)))


def fit(samples: DataFrame, shrink: float = 0.1, ridge: float = 0.01) -> Discriminant:
    """Fit both classes to ``samples`` of ``(statistics array<double>, label 0 or 1)``.

    Only counts, sums and sums of products reach the driver, one set per class.
    ``shrink`` moves each covariance towards the pooled one, ``ridge`` adds to its
    diagonal.  A class without rows takes the pooled mean and covariance, so the
    prior alone decides; without any rows every score is 0.5.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
            x = np.hstack([np.ones((len(x), 1)), x])
            label = batch.column(1).to_numpy(zero_copy_only=False)
            for k in (0, 1):
                sums[k] += x[label == k].T @ x[label == k]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "value"])

    cells = (samples.select("statistics", F.col("label").cast("int"))
             .mapInArrow(moments, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    sums = np.zeros(2 * (N_STATISTICS + 1) ** 2)
    sums[cells["cell"]] = cells["value"]
    sums = sums.reshape(2, N_STATISTICS + 1, N_STATISTICS + 1)
    counts = sums[:, 0, 0]

    def mean_and_scatter(s):
        n = max(s[0, 0], 1)
        mean = s[0, 1:] / n
        return mean, s[1:, 1:] - n * np.outer(mean, mean)

    of_class = [mean_and_scatter(s) for s in sums]
    pooled_mean, spread = mean_and_scatter(sums.sum(axis=0))
    within = sum(s for _, s in of_class) if min(counts) else spread
    pooled = within / max(counts.sum(), 1)
    means, factors = [], []
    for n, (mean, scatter) in zip(counts, of_class, strict=True):
        own = scatter / n if n else pooled
        covariance = (1 - shrink) * own + shrink * pooled + ridge * np.eye(N_STATISTICS)
        means.append(mean if n else pooled_mean)
        factors.append(np.linalg.inv(np.linalg.cholesky(covariance)))
    return Discriminant(np.log((counts + 1) / (counts.sum() + 2)), np.array(means), np.array(factors))


def described(docs: DataFrame) -> DataFrame:
    """``(doc_id, statistics)`` of every row."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, statistics array<double>")


def held_out(doc_id: str = "doc_id"):
    """True for the third of the documents whose labels are never learnt from."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 3 == 1


def training_rows(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics with their label, without held-out documents and unusable labels."""
    known = labels.where("quality IN (0, 1)").where(~held_out()).select(
        F.col("doc_id").cast("long"), F.col("quality").alias("label")).distinct()
    return rows.select("doc_id", "statistics").join(known, "doc_id")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document.

    The model learns from ``labels.quality`` of the documents that are not held out.
    Null and empty texts get a score like any other; repeated rows are scored each; a
    null ``doc_id`` is neither held out nor learnt from; other columns are ignored; an
    empty table gives an empty result.
    """
    rows = written(described(docs), "document-statistics")
    model = fit(training_rows(rows, labels))

    @F.pandas_udf("double")
    def score(found: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(found.to_numpy()))) if len(found) else pd.Series(
            dtype=float)

    return rows.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                       score("statistics").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the quality model rejects.

    The model is fitted on the labelled documents and then applied to each row where
    it lies, so texts are not moved.
    """
    known = labels.select("doc_id").distinct()
    model = fit(training_rows(written(
        described(docs).join(known, "doc_id", "left_semi"), "labelled-statistics"), labels))

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype=bool)
        return pd.Series(model.scores(np.array([statistics(t) for t in texts])) >= 0.5)

    return docs.where(good(F.col("text")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_table(spark, data_dir, "documents"),
                         read_table(spark, data_dir, "labels"))
