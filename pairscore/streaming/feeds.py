"""Structured Streaming jobs over the query feed.

Every job reads ``query_pairs`` as a file stream in arrival order, drops
re-delivered copies with Spark's stateful de-duplication, and hands each
micro-batch to ``foreachBatch``.  Each micro-batch writes its contribution (a
"delta") to ``<work>/deltas/batch=<id>``, replacing whatever a previous attempt
of the same batch left there.  Because a restarted query replays an
unfinished batch with the same id, input and state, a rerun after a stop never
loses or repeats a pair and never counts it twice.  The final result is a plain
batch aggregate over the deltas.

De-duplication keys on ``id`` alone and has no watermark: a pair counts whenever it
first arrives, however late.  Its state, one row per id seen, is kept in RocksDB on the
executors' disks and in the stream's checkpoint, not in memory.

Each micro-batch commits every part of that state and reads the static tables again, so
a backlog is read in few batches, as many as its size asks for, not in one for each file, and the
state has a few parts for each core, however many partitions other shuffles have.  A
stream's own session plans without adaptive execution; jobs that join or analyse text
write the new pairs of a micro-batch first and go on from there in the caller's session.

State and deltas live below ``work_dir``; by default a fresh folder under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import math
import os
import uuid

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairscore.functions.grades import grade_problem, parse_grade
from pairscore.operators import models
from pairscore.operators.enrich import enrich_pairs
from pairscore.operators.features import containment_features, relevance_features
from pairscore.operators.tfidf import FittedIdf, TermTables, with_product_terms
from pairscore.plans.inputs import Inputs
from pairscore.session import checkpoint_root, cut_lineage, reuse
from pairscore.sources.tables import QUERY_PAIRS_SCHEMA, SCHEMAS, table_path

#: A start of a stream reads the files that wait for it in at most so many micro-batches.
BACKLOG_BATCHES = 4
#: A backlog smaller than this is read in one micro-batch, a larger one in more.
BATCH_BYTES = 128 * 1024 * 1024
#: The state has so many parts for each core, and ``LEAST_STATE_PARTS`` where cores are few.
STATE_PARTS_PER_CORE = 2
LEAST_STATE_PARTS = 24
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def work_folder(spark: SparkSession, name: str, work_dir: str | None = None) -> str:
    """Where a stream keeps its checkpoint and deltas.

    An explicit ``work_dir`` is used as is (so a restarted job resumes); otherwise a
    fresh folder below the session's shared checkpoint folder, which must be set.
    """
    if work_dir:
        return work_dir
    root = checkpoint_root(spark)
    if root is None:
        raise ValueError("set spark.checkpoint.dir to a shared folder, or give a work_dir")
    return os.path.join(root, "pairscore-streams", f"{name}-{uuid.uuid4().hex}")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and the file system it is in."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path)


def _is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def feed(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
         table: str = "query_pairs") -> DataFrame:
    """A pairs table as a stream, ``files_per_batch`` files per micro-batch, in file order.

    ``<data_dir>/<table>.parquet`` is either a folder that arrival files land in, or a
    single file (the whole feed arriving at once).  By default, a batch reads about
    ``BATCH_BYTES``, or more where all present files would take over ``BACKLOG_BATCHES``.
    """
    path = table_path(data_dir, table)
    if files_per_batch is None:
        files = len(spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles())
        folder, fs = _file_system(spark, path)
        wanted = math.ceil(fs.getContentSummary(folder).getLength() / BATCH_BYTES)
        files_per_batch = max(1, math.ceil(files / max(1, min(wanted, BACKLOG_BATCHES))))
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def distinct_feed(spark: SparkSession, data_dir: str, table: str = "query_pairs") -> DataFrame:
    """The feed with re-delivered copies dropped, whenever they arrive."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return feed(spark, data_dir, table=table).dropDuplicates(["id"])


def run_to_end(stream: DataFrame, work: str, write_batch) -> None:
    """Hand all that waits for ``stream`` to ``write_batch(batch, batch_id)``.

    The number of state parts is set for the stream alone, at its first start; a restarted
    stream keeps that of its checkpoint.
    """
    spark, key = stream.sparkSession, "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    parts = max(LEAST_STATE_PARTS, STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", os.path.join(work, "checkpoint"))
              .trigger(availableNow=True))
    spark.conf.set(key, str(min(int(usual), parts)))
    try:
        query = writer.start()  # copies the session's settings
    finally:
        spark.conf.set(key, usual)
    query.awaitTermination()


def arrived_pairs(spark: SparkSession, batch: DataFrame, work: str, batch_id: int) -> DataFrame:
    """The pairs of a micro-batch, written once and read back in the session ``spark``.

    A repeated attempt of the batch replaces them.
    """
    path = os.path.join(work, "arrived", str(batch_id))
    pairs = batch.select("id", "product_uid", "product_title", "search_term")
    pairs.write.mode("overwrite").parquet(path)
    return spark.read.schema(pairs.schema).parquet(path)


def run_with_deltas(stream: DataFrame, work: str, delta_of, after=lambda: None) -> str:
    """Run ``stream`` to completion; each micro-batch writes ``delta_of(batch)``.

    Returns the deltas folder.  ``delta_of`` maps a micro-batch DataFrame and its number to
    the DataFrame to store for it; ``after`` is called when that is written.
    """
    deltas = os.path.join(work, "deltas")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        delta_of(batch, batch_id).write.mode("overwrite").parquet(os.path.join(deltas, f"batch={batch_id}"))
        after()

    run_to_end(stream, work, write_batch)
    return deltas


def read_deltas(spark: SparkSession, deltas: str, schema: str) -> DataFrame:
    """All deltas written so far (empty when the feed had no rows)."""
    try:
        return spark.read.parquet(deltas).drop("batch")
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], schema)
        raise


# ---- jobs ------------------------------------------------------------------------------

def stream_dedup_query_pairs(spark: SparkSession, data_dir: str,
                             work_dir: str | None = None) -> DataFrame:
    """Each distinct query pair written once, as it arrives."""
    work = work_folder(spark, "dedup", work_dir)
    deltas = run_with_deltas(distinct_feed(spark, data_dir), work, lambda batch, _: batch)
    columns = ["id", "product_uid", "product_title", "search_term", "submitted_at"]
    return read_deltas(spark, deltas, QUERY_PAIRS_SCHEMA.simpleString()).select(*columns)


def stream_hourly_volume(spark: SparkSession, data_dir: str,
                         work_dir: str | None = None) -> DataFrame:
    """Distinct pairs and products per UTC hour of submission, late rows included."""
    work = work_folder(spark, "hourly", work_dir)
    timed = distinct_feed(spark, data_dir).where(F.col("submitted_at").isNotNull())

    def delta(batch: DataFrame, _: int) -> DataFrame:
        hour = F.date_trunc("hour", "submitted_at").alias("hour_start")
        return batch.select(hour, "id", "product_uid").groupBy("hour_start", "product_uid").agg(
            F.count(F.lit(1)).alias("pairs"))

    deltas = read_deltas(spark, run_with_deltas(timed, work, delta),
                         "hour_start timestamp, product_uid bigint, pairs bigint")
    return deltas.groupBy("hour_start").agg(
        F.sum("pairs").alias("pairs"), F.count_distinct("product_uid").alias("products"))


def stream_daily_top_products(spark: SparkSession, data_dir: str, k: int = 10,
                              work_dir: str | None = None) -> DataFrame:
    """The k most searched products of each UTC day, ties to the smaller product id."""
    work = work_folder(spark, "daily", work_dir)
    timed = distinct_feed(spark, data_dir).where(F.col("submitted_at").isNotNull())

    def delta(batch: DataFrame, _: int) -> DataFrame:
        return batch.groupBy(F.to_date("submitted_at").alias("day"), "product_uid").agg(
            F.count(F.lit(1)).alias("pairs"))

    deltas = read_deltas(spark, run_with_deltas(timed, work, delta),
                         "day date, product_uid bigint, pairs bigint")
    totals = deltas.groupBy("day", "product_uid").agg(F.sum("pairs").alias("pairs"))
    # One row per (day, product): a day's window holds its products, not its rows.
    ranked = totals.withColumn("rank", F.row_number().over(
        Window.partitionBy("day").orderBy(F.col("pairs").desc(), F.col("product_uid"))))
    return ranked.where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int"), "product_uid", "pairs")


def stream_trending_products(spark: SparkSession, data_dir: str, recent_days: float = 1.0,
                             usual_days: float = 14.0, work_dir: str | None = None) -> DataFrame:
    """``product_uid, recent, usual, excess``: which products are searched more than usual now.

    Both rates are searches a day, from counts that halve every ``recent_days`` or
    ``usual_days``; "now" is the latest search of all products, so a product without new
    searches fades by itself.  A batch adds one row per product and day, with counts
    decayed to the end of that day: late searches count by their own time, and no sum
    depends on which batch a search came in.
    """
    work = work_folder(spark, "trending", work_dir)
    timed = distinct_feed(spark, data_dir).where(F.col("submitted_at").isNotNull())
    day_length = 86_400_000_000  # microseconds
    rates = {"recent": recent_days, "usual": usual_days}

    def faded(days, half_life: float):
        return F.pow(F.lit(2.0), -days / F.lit(float(half_life)))

    def delta(batch: DataFrame, _: int) -> DataFrame:
        at = F.unix_micros("submitted_at")
        day = F.floor(at / day_length)
        age = ((day + 1) * day_length - at) / day_length
        return batch.groupBy("product_uid", day.alias("day")).agg(
            F.max(at).alias("latest"), *[F.sum(faded(age, h)).alias(name) for name, h in rates.items()])

    deltas = read_deltas(spark, run_with_deltas(timed, work, delta), "product_uid bigint, day bigint, "
                         "latest bigint, recent double, usual double")
    now = deltas.select(F.max("latest")).scalar()
    age = (now - (F.col("day") + 1) * day_length) / day_length
    return deltas.groupBy("product_uid").agg(*[
        (F.sum(F.col(name) * faded(age, h)) * F.lit(math.log(2) / h)).alias(name)
        for name, h in rates.items()]).withColumn("excess", F.col("recent") - F.col("usual"))


def stream_containment_features(spark: SparkSession, data_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """Raw term-match counts of each arriving pair against the current product text."""
    work = work_folder(spark, "containment", work_dir)
    inputs = Inputs(spark, data_dir)
    products = cut_lineage(inputs.products())

    def delta(batch: DataFrame, batch_id: int) -> DataFrame:
        enriched = enrich_pairs(arrived_pairs(spark, batch, work, batch_id), products)
        return containment_features(enriched)

    deltas = run_with_deltas(distinct_feed(spark, data_dir), work, delta)
    return read_deltas(spark, deltas, "id bigint, title_hits int, description_hits int, "
                                      "attributes_hits int")


def _analysed_products(inputs: Inputs) -> DataFrame:
    """Product text with its terms, analysed once for all micro-batches."""
    return cut_lineage(with_product_terms(cut_lineage(inputs.products())), "product-terms")


def stream_document_frequencies(spark: SparkSession, data_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """Per-field document frequencies of hashed stems over the query feed."""
    work = work_folder(spark, "doc-freq", work_dir)
    inputs = Inputs(spark, data_dir)
    products = _analysed_products(inputs)

    totals = os.path.join(work, "totals")
    schema = "field string, bucket int, doc_freq bigint"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        """Add the batch to the totals before it; a repeated attempt starts from the same ones."""
        tables = TermTables(arrived_pairs(spark, batch, work, batch_id), products)
        counts = tables.pair_counts.groupBy("field", "bucket").agg(
            F.count(F.lit(1)).alias("doc_freq")).unionByName(
            tables.product_counts.groupBy("field", "bucket").agg(F.sum("n_pairs").alias("doc_freq")))
        if batch_id:
            counts = counts.unionByName(
                spark.read.schema(schema).parquet(os.path.join(totals, str(batch_id - 1))))
        counts.groupBy("field", "bucket").agg(F.sum("doc_freq").alias("doc_freq")).write.mode(
            "overwrite").parquet(os.path.join(totals, str(batch_id)))
        tables.release()

    run_to_end(distinct_feed(spark, data_dir), work, upsert)
    last = _last_batch(spark, totals)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(totals, str(last)))


def _last_batch(spark: SparkSession, folder: str) -> int | None:
    """The largest number that names a folder inside ``folder``."""
    if not _is_folder(spark, folder):
        return None
    path, fs = _file_system(spark, folder)
    return max((int(f.getPath().getName()) for f in fs.listStatus(path)), default=None)


def stream_score_query_pairs(spark: SparkSession, data_dir: str,
                             work_dir: str | None = None) -> DataFrame:
    """Predictions for arriving pairs from boosted trees trained once before the stream.

    Features use the judged pairs' IDF, so a pair's prediction does not depend on
    which pairs arrive in the same micro-batch.
    """
    work = work_folder(spark, "score", work_dir)
    inputs = Inputs(spark, data_dir)
    products = _analysed_products(inputs)
    model, fitted = _scoring_model(inputs, products, work)
    open_tables: list[TermTables] = []

    def delta(batch: DataFrame, batch_id: int) -> DataFrame:
        pairs = arrived_pairs(spark, batch, work, batch_id)
        open_tables.append(TermTables(pairs, products, fitted))
        return models.predict(model, relevance_features(open_tables[-1]))

    deltas = run_with_deltas(distinct_feed(spark, data_dir), work, delta,
                             after=lambda: open_tables.pop().release())
    return read_deltas(spark, deltas, "id bigint, prediction double")


def _scoring_model(inputs: Inputs, products: DataFrame,
                   work: str) -> tuple[GBTRegressionModel, FittedIdf]:
    """The model and IDF weights of a scoring stream, trained at its first start.

    They are saved in the stream's folder, the size of the judged table last, and a
    restarted stream goes on with them.
    """
    spark = inputs.spark
    saved, table, size = (os.path.join(work, name) for name in ("model", "idf", "idf-pairs"))
    if not _exists(spark, os.path.join(size, "_SUCCESS")):
        judged = TermTables(inputs.judged(), products)
        training = cut_lineage(relevance_features(judged, keep=("relevance",)))
        models.fit(models.gradient_boosted_trees(), training).write().overwrite().save(saved)
        judged.own_idf.table.write.mode("overwrite").parquet(table)
        judged.pairs.agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(size)
        judged.release()
    pairs = spark.read.parquet(size).first()["n"]
    return GBTRegressionModel.load(saved), FittedIdf(spark.read.parquet(table), F.lit(pairs))


def stream_label_quarantine(spark: SparkSession, data_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """Grades checked as judged pairs arrive: ``id, product_uid, raw_relevance, relevance, status``.

    ``status`` is ``usable`` or the reason why the grade can't be read.  Usable pairs are
    added to the ``training`` table in the work folder and the others, with raw value and
    reason, to ``quarantine``; a repeated attempt of a batch replaces its own part of both.
    """
    work = work_folder(spark, "labels", work_dir)

    def checked(batch: DataFrame) -> DataFrame:
        return batch.withColumn("raw_relevance", F.col("relevance")).withColumn(
            "status", F.coalesce(grade_problem("relevance"), F.lit("usable"))).withColumn(
            "relevance", parse_grade("relevance"))

    def file_batch(batch: DataFrame, batch_id: int) -> None:
        rows = reuse(checked(batch))  # read for both tables, but taken from the feed once
        usable = F.col("status") == "usable"
        for table, part in (("training", rows.where(usable)), (
                "quarantine", rows.where(~usable).withColumn("reason", F.col("status")))):
            part.write.mode("overwrite").parquet(os.path.join(work, table, f"batch={batch_id}"))
        rows.unpersist()

    run_to_end(distinct_feed(spark, data_dir, "judged_pairs"), work, file_batch)
    columns = ["id", "product_uid", "raw_relevance", "relevance", "status"]
    schema = "id bigint, product_uid bigint, raw_relevance string, relevance double, status string"
    parts = [read_deltas(spark, os.path.join(work, table), schema).select(*columns)
             for table in ("training", "quarantine")]
    return parts[0].unionByName(parts[1])


HOURLY_VOLUME_SQL = """
SELECT CAST(date_trunc('hour', submitted_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS hour_start,
       count(DISTINCT id) AS pairs, count(DISTINCT product_uid) AS products
FROM query_pairs
WHERE submitted_at IS NOT NULL
GROUP BY 1
"""

TRENDING_PRODUCTS_SQL = """
WITH searches AS (
    SELECT DISTINCT id, product_uid, epoch_us(submitted_at) / 86400000000.0 AS day
    FROM query_pairs WHERE submitted_at IS NOT NULL
), ages AS (
    SELECT product_uid, (SELECT max(day) FROM searches) - day AS age FROM searches
)
SELECT product_uid, ln(2) * sum(pow(2, -age)) AS recent, ln(2) / 14 * sum(pow(2, -age / 14)) AS usual,
       ln(2) * sum(pow(2, -age)) - ln(2) / 14 * sum(pow(2, -age / 14)) AS excess
FROM ages GROUP BY product_uid
"""

DAILY_TOP_PRODUCTS_SQL = """
WITH q AS (
    SELECT DISTINCT id, product_uid, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM query_pairs WHERE submitted_at IS NOT NULL
), c AS (
    SELECT day, product_uid, count(*) AS pairs FROM q GROUP BY day, product_uid
), r AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY pairs DESC, product_uid)
                     AS INTEGER) AS rank, product_uid, pairs
    FROM c
)
SELECT day, rank, product_uid, pairs FROM r WHERE rank <= 10
"""
