"""Cleaning, enrichment and data-quality queries against DuckDB SQL stating their results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest

from pairscore.operators import enrich, models, pairs, phrases, products, quality
from pairscore.operators.products import chosen_descriptions
from pairscore.plans import feature_jobs, model_jobs, report_jobs
from pairscore.streaming import feeds

CASES = {
    "usable judged pairs": (feature_jobs.load_judged_pairs, pairs.USABLE_JUDGED_PAIRS_SQL),
    "label quarantine": (feature_jobs.quarantined_labels, pairs.LABEL_QUARANTINE_SQL),
    "distinct query pairs": (feature_jobs.load_query_pairs, pairs.DISTINCT_QUERY_PAIRS_SQL),
    "attribute text": (feature_jobs.attribute_text, products.CONCAT_ATTRIBUTES_SQL),
    "description conflicts": (feature_jobs.description_conflicts,
                              products.CONFLICTING_DESCRIPTIONS_SQL),
    "enriched pairs": (feature_jobs.enriched_judged_pairs, enrich.ENRICH_PAIRS_SQL),
    "duplicate ids": (report_jobs.duplicate_pair_ids, quality.DUPLICATE_PAIR_IDS_SQL),
    "missing text": (report_jobs.missing_product_text, quality.MISSING_PRODUCT_TEXT_SQL),
    "orphan attributes": (report_jobs.orphan_attributes, quality.ORPHAN_ATTRIBUTES_SQL),
    "attribute names": (report_jobs.attribute_name_profile, quality.ATTRIBUTE_NAME_PROFILE_SQL),
    "label distribution": (report_jobs.label_distribution, quality.LABEL_DISTRIBUTION_SQL),
    "product grades": (report_jobs.product_relevance_summary,
                       quality.PRODUCT_RELEVANCE_SUMMARY_SQL),
    "top products": (report_jobs.top_queried_products, quality.TOP_QUERIED_PRODUCTS_SQL),
    "title consistency": (report_jobs.title_consistency, quality.TITLE_CONSISTENCY_SQL),
    "cold products": (report_jobs.cold_products, quality.COLD_PRODUCTS_SQL),
    "streamed dedup": (feeds.stream_dedup_query_pairs, pairs.DISTINCT_QUERY_PAIRS_SQL),
    "streamed hourly volume": (feeds.stream_hourly_volume, feeds.HOURLY_VOLUME_SQL),
    "streamed daily top": (feeds.stream_daily_top_products, feeds.DAILY_TOP_PRODUCTS_SQL),
    "streamed trends": (feeds.stream_trending_products, feeds.TRENDING_PRODUCTS_SQL),
    "product phrases": (report_jobs.product_phrases, phrases.PRODUCT_PHRASES_SQL),
}

TABLES = ("judged_pairs", "query_pairs", "product_attributes", "product_descriptions")


def _normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, pd.Timestamp):
        value = value.tz_localize(None) if value.tzinfo else value
        return value.to_pydatetime()
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime(value.year, value.month, value.day)
    if value is pd.NaT:
        return None
    return value


def _rows(frame: pd.DataFrame):
    return sorted((tuple(_normal(v) for v in row) for row in frame.itertuples(index=False)),
                  key=repr)


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('"
                    f"{os.path.join(folder, table + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_sql(spark, sf001, name):
    job, sql = CASES[name]
    ours = job(spark, sf001).toPandas()
    theirs = _duck(sf001).execute(sql).df()
    assert list(ours.columns) == list(theirs.columns)
    assert _rows(ours) == _rows(theirs)


@pytest.mark.parametrize("name", ["usable judged pairs", "label quarantine", "attribute text",
                                  "enriched pairs", "duplicate ids", "missing text", "product phrases",
                                  "streamed trends"])
def test_against_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert _rows(job(spark, odd_dir).toPandas()) == _rows(_duck(odd_dir).execute(sql).df())


def test_quarantine_and_usable_partition_ids(spark, sf001):
    usable = feature_jobs.load_judged_pairs(spark, sf001).select("id")
    quarantined = feature_jobs.quarantined_labels(spark, sf001).select("id")
    raw = spark.read.parquet(os.path.join(sf001, "judged_pairs.parquet")).select("id").distinct()
    assert usable.intersect(quarantined).count() == 0
    assert usable.union(quarantined).distinct().count() == raw.count()


def test_descriptions_are_dealt_out_before_they_are_compared(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "abc"), (1, None), (2, None), (3, "b"), (3, "a")],
                                 "product_uid long, product_description string")
    chosen = chosen_descriptions(rows).select("product_uid", "chosen")
    assert sorted(map(tuple, chosen.collect())) == [(1, "abc"), (2, None), (3, "a")]
    # An aggregate below the exchange would sort all text of a file in the task that reads it.
    plan = chosen_descriptions(rows).select("product_uid", "chosen")._jdf.queryExecution().executedPlan()
    before, after = plan.toString().split("Exchange hashpartitioning(product_uid")
    assert "Aggregate" in before and "Aggregate" not in after
