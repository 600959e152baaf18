"""Mix sources to target weights with Sainte-Lague apportionment of token blocks.

The mix is counted in blocks of equal size.  Blocks are seats: first every source
gets its number of blocks by highest quotients, then every shard of the source
gets its part of them in the same way.  Within a shard the documents stand in a
seeded random order and are cut into blocks; the first blocks of that order are
taken, a second time around where the source is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairscore.llm.tables import WORD_PATTERN, parts_for, read_table, written


def apportion(cells: DataFrame, group: list[str], key: str, votes: str, seats: str,
              given: str) -> DataFrame:
    """Add ``given``: whole seats per cell by the Sainte-Lague method.

    Each group's ``seats`` go one by one to the cell with the highest quotient
    ``votes / (2 * given + 1)``; ties go to the smaller ``key``.  Only the last few
    seats of a cell can be in doubt, so the sure ones are computed at once and the
    quotients of the others ranked: about three rows per cell, whatever the seats.
    """
    whole = Window.partitionBy(*group)
    n, total = F.count(F.lit(1)).over(whole), F.sum(votes).over(whole)

    def share(of):
        even = F.when(F.col("_total") > 0, F.col(votes) * of / F.col("_total")).otherwise(F.lit(0.0))
        return F.greatest(F.floor(even + 0.5), F.lit(0)).cast("long")

    cells = (cells.withColumn("_n", n).withColumn("_total", total.cast("double"))
             .withColumn("_sure", share(F.col(seats) - F.col("_n") / 2))
             .withColumn("_most", share(F.col(seats) + F.col("_n") / 2) + 1))
    rest = F.col(seats) - F.sum("_sure").over(whole)
    rank = F.row_number().over(whole.orderBy(F.desc("_quotient"), key))
    won = (cells.withColumn("_rest", rest)
           .where(F.col(votes) > 0)
           .select(*group, key, "_rest", votes,
                   F.explode(F.sequence("_sure", F.col("_most") - 1)).alias("_seat"))
           .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") + 1))
           .withColumn("_rank", rank).where("_rank <= _rest")
           .groupBy(*group, key).agg(F.count(F.lit(1)).alias("_won")))
    return (cells.join(won, [*group, key], "left")
            .withColumn(given, F.col("_sure") + F.coalesce("_won", F.lit(0)))
            .drop("_n", "_total", "_sure", "_most", "_won"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``(source, source_id, source_size, target)`` from the words of each source.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``share`` times all words.  A target stops at ``most`` times its source's size and
    the excess goes to the others by weight.  One row per source, so the sums over
    all sources run in one task.
    """
    numbered = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    tightest = Window.orderBy("_ratio", "source_id")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.col("source_id") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * most
    filled = F.coalesce(F.sum("_cap").over(tightest.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    open_weight = F.sum("_weight").over(tightest.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - filled) / open_weight
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_id", (F.row_number().over(numbered) - 1).cast("long"))
            .withColumn("_weight", weight).withColumn("_cap", cap)
            .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
            .withColumn("_level", level)
            .withColumn("_open", F.max(F.when(F.col("_ratio") > F.col("_level"), F.col("_level")))
                        .over(everything))
            .select("source", "source_id", "source_size",
                    F.when(F.col("_ratio") > F.col("_level"), F.col("_open") * F.col("_weight"))
                    .otherwise(F.col("_cap")).cast("double").alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, block_words: int = 32, shard_words: int = 1_000_000,
                seed: int = 42, whole_rows: bool = False) -> DataFrame:
    """How many words of each document the mix takes.

    Returns per row ``doc_id, size, source_size, target, first_pass, second_pass,
    taken``: the words taken the first and, for repeated sources, the second time
    around, counted from the start of the text; with ``whole_rows`` also ``row``, a
    struct of all columns of ``docs``.  ``shard_words`` bounds the words of
    one shard of a source; ``seed`` and the document id fix the order, so reruns
    agree.  Null and empty texts have size 0 and nothing is taken from them; a null
    source is a source of its own; repeated rows count each; other columns are
    ignored; an empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    columns = [F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"),
               F.xxhash64(F.lit(seed), "doc_id").alias("_at"), F.xxhash64("text").alias("_text")]
    rows = written(docs.select(*columns), "document-sizes")
    targets = written(source_targets(rows, weights, share, most), "source-targets")
    largest = targets.agg(F.max("source_size")).first()[0] or 0
    bits = (parts_for(largest, shard_words) - 1).bit_length()
    shard = F.shiftrightunsigned("_at", 64 - bits) if bits else F.lit(0).cast("long")

    known = F.broadcast(targets) if targets.count() <= 100_000 else targets

    def placed(rows: DataFrame) -> DataFrame:
        return (rows.join(known, rows.source.eqNullSafe(targets.source))
                .select(rows["*"], "source_id", "source_size", "target")
                .withColumn("_shard", shard))

    cells = placed(rows).groupBy("source_id", "_shard").agg(F.sum("size").alias("_words"))

    all_seats = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    quotas = apportion(targets.select("source_id", "target", F.lit(0).alias("_all"),
                                      all_seats.cast("long").alias("_seats")),
                       ["_all"], "source_id", "target", "_seats", "_blocks")
    cells = written(apportion(cells.join(quotas.select("source_id", "_blocks"), "source_id"),
                              ["source_id"], "_shard", "_words", "_blocks", "_quota")
                    .select("source_id", "_shard", "_words",
                            (F.col("_quota") * block_words).alias("_taken")), "shard-quotas")

    before = Window.partitionBy("source_id", "_shard").orderBy("_at", "doc_id", "_text").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0))

    def reach(end):
        return F.least(F.greatest(end - F.col("_start"), F.lit(0)), F.col("size")).cast("long")

    if whole_rows:
        rows = docs.select(*columns, F.struct(*docs.columns).alias("row"))
    return (placed(rows).withColumn("_start", start).join(cells, ["source_id", "_shard"])
            .withColumn("first_pass", reach(F.col("_taken")))
            .withColumn("second_pass", reach(F.col("_taken") - F.col("_words")))
            .select("doc_id", "size", "source_size", "target", "first_pass", "second_pass",
                    (F.col("first_pass") + F.col("second_pass")).alias("taken"),
                    *["row"] * whole_rows))


def mixed_source_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document of the documents table."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: a row of ``docs`` for each pass that takes words of it.

    A document at the edge of its quota is cut after the last word taken; the
    spacing inside the text stays as it is.  Every other column is kept.
    """
    passes = F.filter(F.array("first_pass", "second_pass"), lambda words: words > 0)
    taken = mix_sources(docs, whole_rows=True, **settings).select(
        "row", "size", F.explode(passes).alias("_words"))
    cut = F.array_join(F.slice(F.regexp_extract_all(
        "row.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)),
        F.lit(1), F.col("_words").cast("int")), "")
    text = F.when(F.col("_words") < F.col("size"), cut).otherwise(F.col("row.text"))
    return taken.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c)
                          for c in docs.columns])
