"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents of
the same columns; the last returns where their tokens go and, if asked for, the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm import mixing, packing, quality, repeats, simhash
from pairscore.llm.tables import SPACES, read_table, written


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if they have it, brought up to date."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.select(*[length.alias(c) if c == "n_chars" else c for c in docs.columns])


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occurred before, and drop documents of which nothing is left.

    Where a cut splits a character, the rest of that character goes too.
    """
    # The cut comes in a column "repeats"; one of the documents' own must not be taken for it.
    names = [f"_{i}" if c == "repeats" else c for i, c in enumerate(docs.columns)]
    cut = repeats.without_repeats(docs.toDF(*names))
    lost = "\ufffd"  # stands for bytes that are no whole character
    left = F.make_valid_utf8(F.col("repeats.kept").cast("string"))
    left = F.when(F.contains("text", F.lit(lost)), left).otherwise(F.translate(left, lost, ""))
    text = F.when(F.col("repeats.n_removed") > 0, left).otherwise(F.col("text"))
    cut = cut.withColumn("text", text).where(
        (F.col("repeats.n_removed") == 0) | (F.trim("text", F.lit(SPACES)) != ""))
    return _measured(cut.select(*names).toDF(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights; repeated documents are repeated rows."""
    return _measured(mixing.mixed_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str, with_ids: bool = False) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048.

    ``with_ids`` adds ``ids``, little-endian unsigned 32-bit integers: a sequence is the ids
    of its pieces by ``offset``.  They take several times the disk of the documents.
    """
    return packing.pack_documents(docs, packing.default_tokenizer(), with_ids=with_ids)


STAGES = [
    ("quality classifier", reject_poor),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str, with_ids: bool = False) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again.

    ``with_ids`` returns the tokens too, so that the sequences can be built from the result.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return pack(spark, docs, data_dir, with_ids)
