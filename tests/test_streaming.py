"""Streaming jobs equal their batch counterparts and survive a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pairscore.plans import feature_jobs
from pairscore.streaming import feeds

USUAL_BATCH_BYTES = feeds.BATCH_BYTES


@pytest.fixture(autouse=True)
def several_batches(monkeypatch):
    """The test tables are small: they still arrive in several micro-batches, as large ones do."""
    monkeypatch.setattr(feeds, "BATCH_BYTES", 1)


def test_dedup_then_restart_adds_nothing(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-")
    first = feeds.stream_dedup_query_pairs(spark, sf0001, work_dir=work)
    n = first.count()
    again = feeds.stream_dedup_query_pairs(spark, sf0001, work_dir=work)
    batch = feature_jobs.load_query_pairs(spark, sf0001)
    assert again.count() == n == batch.count() == again.select("id").distinct().count()


def test_streamed_containment_equals_batch(spark, sf0001):
    streamed = feeds.stream_containment_features(spark, sf0001)
    from pairscore.operators.enrich import enrich_pairs
    from pairscore.operators.features import containment_features
    from pairscore.plans.inputs import Inputs

    inputs = Inputs(spark, sf0001)
    batch = containment_features(enrich_pairs(inputs.queries(), inputs.products()))
    assert streamed.exceptAll(batch.select(streamed.columns)).count() == 0
    assert streamed.count() == batch.count()


def test_streamed_document_frequencies_equal_batch(spark, sf0001):
    streamed = feeds.stream_document_frequencies(spark, sf0001)
    batch = feature_jobs.query_tables(spark, sf0001).own_idf.table.select(
        "field", "bucket", "doc_freq")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_streamed_scores_equal_shared_idf_scores(spark, sf0001):
    from pairscore.plans import model_jobs

    streamed = feeds.stream_score_query_pairs(spark, sf0001).withColumnRenamed("prediction", "s")
    batch = model_jobs.predict_relevance_shared_idf(spark, sf0001).withColumnRenamed(
        "prediction", "b")
    joined = streamed.join(batch, "id")
    assert joined.count() == batch.count() == streamed.count()
    assert joined.where(F.abs(F.col("s") - F.col("b")) > 1e-9).count() == 0


@pytest.fixture(scope="module")
def split_feed(spark, sf001):
    """A copy of the sf0.01 tables whose query feed arrives as four files, in row order."""
    folder = tempfile.mkdtemp(prefix="feed-")
    for table in ("judged_pairs", "product_attributes", "product_descriptions"):
        spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).write.parquet(
            os.path.join(folder, f"{table}.parquet"))
    feed_rows = spark.read.parquet(os.path.join(sf001, "query_pairs.parquet")).coalesce(1) \
        .withColumn("_arrival", F.monotonically_increasing_id())
    feed_folder = os.path.join(folder, "query_pairs.parquet")
    feed_rows.repartitionByRange(4, "_arrival").sortWithinPartitions("_arrival").drop(
        "_arrival").write.parquet(feed_folder)
    # A file stream takes files in modification-time order: stamp them in arrival order.
    parts = sorted(n for n in os.listdir(feed_folder) if n.startswith("part-"))
    for position, name in enumerate(parts):
        stamp = 1_700_000_000 + 60 * position
        os.utime(os.path.join(feed_folder, name), (stamp, stamp))
    return folder


def test_multi_batch_dedup_equals_batch(spark, split_feed):
    streamed = feeds.stream_dedup_query_pairs(spark, split_feed)
    batch = feature_jobs.load_query_pairs(spark, split_feed)
    assert streamed.count() == batch.count() == streamed.select("id").distinct().count()
    assert streamed.exceptAll(batch).count() == 0


def test_multi_batch_hourly_volume_equals_batch(spark, split_feed):
    streamed = feeds.stream_hourly_volume(spark, split_feed)
    rows = feature_jobs.load_query_pairs(spark, split_feed).where(F.col("submitted_at").isNotNull())
    batch = rows.groupBy(F.date_trunc("hour", "submitted_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("product_uid").alias("products"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_multi_batch_document_frequencies_equal_batch(spark, split_feed):
    streamed = feeds.stream_document_frequencies(spark, split_feed)
    batch = feature_jobs.query_tables(spark, split_feed).own_idf.table.select(
        "field", "bucket", "doc_freq")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def _feed_in_files(spark, source, order):
    """The tables of ``source`` with the query feed in four files that arrive by ``order``."""
    folder = tempfile.mkdtemp(prefix="late-feed-")
    feed_folder = os.path.join(folder, "query_pairs.parquet")
    spark.read.parquet(os.path.join(source, "query_pairs.parquet")).repartitionByRange(
        4, order).write.parquet(feed_folder)
    for position, name in enumerate(sorted(n for n in os.listdir(feed_folder) if n.startswith("part-"))):
        os.utime(os.path.join(feed_folder, name), (1_700_000_000 + 60 * position,) * 2)
    return folder


def test_pairs_that_arrive_months_late_are_kept(spark, sf001, odd_dir):
    for source in (sf001, odd_dir):
        folder = _feed_in_files(spark, source, F.desc("submitted_at"))
        streamed = feeds.stream_dedup_query_pairs(spark, folder)
        ids = spark.read.parquet(os.path.join(source, "query_pairs.parquet")).select("id").distinct()
        assert streamed.count() == ids.count() == streamed.join(ids, "id").count()


def test_stop_during_a_batch_loses_and_repeats_nothing(spark, split_feed, monkeypatch):
    """The second batch fails after it was counted; the restarted stream ends like the batch job."""
    work = tempfile.mkdtemp(prefix="stopped-")
    release, calls = feeds.TermTables.release, []

    def stop_once(tables):
        release(tables)
        calls.append(tables)
        if len(calls) == 2:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(feeds.TermTables, "release", stop_once)
    with pytest.raises(Exception, match="stopped by the test"):
        feeds.stream_document_frequencies(spark, split_feed, work_dir=work)
    streamed = feeds.stream_document_frequencies(spark, split_feed, work_dir=work)
    batch = feature_jobs.query_tables(spark, split_feed).own_idf.table.select(
        "field", "bucket", "doc_freq")
    assert len(calls) > 4
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_streamed_labels_equal_the_batch_jobs(spark, odd_dir):
    rows = feeds.stream_label_quarantine(spark, odd_dir)
    usable = feature_jobs.load_judged_pairs(spark, odd_dir).select("id", "relevance")
    unusable = feature_jobs.quarantined_labels(spark, odd_dir).withColumnRenamed("reason", "status")
    good = rows.where("status = 'usable'").select("id", "relevance")
    poor = rows.where("status <> 'usable'").select("id", "raw_relevance", "status")
    assert good.count() == usable.count() and good.exceptAll(usable).count() == 0
    assert poor.count() == unusable.count() > 0 and poor.exceptAll(unusable).count() == 0


def test_trends_do_not_depend_on_arrival_and_survive_a_restart(spark, sf001, split_feed):
    work = tempfile.mkdtemp(prefix="stream-")

    def rows(table):
        return {r.product_uid: (r.recent, r.usual, r.excess) for r in table.collect()}

    at_once = rows(feeds.stream_trending_products(spark, sf001))
    in_parts = rows(feeds.stream_trending_products(spark, split_feed, work_dir=work))
    restarted = rows(feeds.stream_trending_products(spark, split_feed, work_dir=work))
    assert set(restarted) == set(in_parts) == set(at_once)
    assert all(restarted[p] == pytest.approx(in_parts[p], abs=1e-9) for p in in_parts)
    assert all(in_parts[p] == pytest.approx(at_once[p], abs=1e-9) for p in at_once)


def _in_many_files(spark, source, table, files):
    """A folder with ``table`` of ``source`` as a backlog of ``files`` files."""
    folder = tempfile.mkdtemp(prefix="backlog-")
    spark.read.parquet(os.path.join(source, f"{table}.parquet")).repartition(files).write.parquet(
        os.path.join(folder, f"{table}.parquet"))
    return folder


def _batches(work):
    return len([n for n in os.listdir(os.path.join(work, "checkpoint", "commits")) if n.isdigit()])


def test_a_backlog_of_label_files_is_read_in_few_batches(spark, sf0001):
    folder, work = _in_many_files(spark, sf0001, "judged_pairs", 30), tempfile.mkdtemp(prefix="stream-")
    rows = feeds.stream_label_quarantine(spark, folder, work_dir=work)
    assert _batches(work) <= feeds.BACKLOG_BATCHES
    assert rows.exceptAll(feeds.stream_label_quarantine(spark, sf0001)).isEmpty()
    assert rows.count() == spark.read.parquet(f"{sf0001}/judged_pairs.parquet").select("id").distinct().count()


@pytest.mark.parametrize("job", [feeds.stream_dedup_query_pairs, feeds.stream_trending_products,
                                 feeds.stream_hourly_volume, feeds.stream_daily_top_products])
def test_a_backlog_of_query_files_is_read_in_few_batches(spark, sf0001, job):
    folder, work = _in_many_files(spark, sf0001, "query_pairs", 30), tempfile.mkdtemp(prefix="stream-")
    rows, at_once = job(spark, folder, work_dir=work), job(spark, sf0001)
    assert _batches(work) <= feeds.BACKLOG_BATCHES
    assert rows.count() == at_once.count()
    key = rows.columns[:2] if job is feeds.stream_daily_top_products else rows.columns[:1]
    assert rows.select(*key).exceptAll(at_once.select(*key)).isEmpty()


@pytest.mark.parametrize("job", [
    "stream_containment_features",
    "stream_dedup_query_pairs",
    "stream_trending_products",
    "stream_hourly_volume",
    "stream_daily_top_products",
])
def test_state_has_few_parts_however_many_partitions_shuffles_have(spark, sf0001, job):
    """Each micro-batch commits every part, so their number must not follow that of shuffles."""
    key, work = "spark.sql.shuffle.partitions", tempfile.mkdtemp()
    usual = spark.conf.get(key)
    spark.conf.set(key, "60")
    try:
        getattr(feeds, job)(spark, sf0001, work_dir=work)
        assert spark.conf.get(key) == "60"
    finally:
        spark.conf.set(key, usual)
    parts = [p for p in os.listdir(os.path.join(work, "checkpoint", "state", "0")) if p.isdigit()]
    assert len(parts) == max(feeds.LEAST_STATE_PARTS,
                             feeds.STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism)


def test_a_small_backlog_is_read_in_one_batch(spark, sf0001, monkeypatch):
    monkeypatch.setattr(feeds, "BATCH_BYTES", USUAL_BATCH_BYTES)
    folder, work = _in_many_files(spark, sf0001, "query_pairs", 30), tempfile.mkdtemp(prefix="stream-")
    rows = feeds.stream_dedup_query_pairs(spark, folder, work_dir=work)
    assert _batches(work) == 1
    assert rows.exceptAll(feeds.stream_dedup_query_pairs(spark, sf0001)).isEmpty()
    assert rows.count() == spark.read.parquet(f"{sf0001}/query_pairs.parquet").select("id").distinct().count()
