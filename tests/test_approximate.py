"""Error bounds of the approximate queries and recall of the near-duplicate search."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from pairscore.functions.text import search_key
from pairscore.operators.terms import stemmed_counts
from pairscore.plans import feature_jobs, report_jobs


def test_feature_quantiles_within_rank_error(spark, sf001):
    features = feature_jobs.relevance_features(spark, sf001)
    n = features.count()
    got = report_jobs.approx_feature_quantiles(spark, sf001).collect()
    values = {}
    for name in {r.feature for r in got}:
        values[name] = sorted(r[name] for r in features.select(name).collect())
    for row in got:
        ordered = values[row.feature]
        assert row.value in ordered
        low = sum(v < row.value for v in ordered)
        high = sum(v <= row.value for v in ordered)
        target = row.probability * n
        assert low - 0.01 * n <= target <= high + 0.01 * n


def test_distinct_search_keys_within_five_percent(spark, sf001):
    queries = feature_jobs.load_query_pairs(spark, sf001).where(F.col("submitted_at").isNotNull())
    exact = {r.day: r.n for r in queries.groupBy(F.to_date("submitted_at").alias("day")).agg(
        F.count_distinct(search_key("search_term")).alias("n")).collect()}
    for row in report_jobs.approx_distinct_search_terms(spark, sf001).collect():
        assert abs(row.distinct_keys - exact[row.day]) <= max(2, 0.05 * exact[row.day])


def test_near_duplicates_against_all_pairs(spark, odd_dir):
    chosen = report_jobs.chosen_description_text(spark, odd_dir)  # empty descriptions too
    texts = chosen.select("product_uid", F.lit("description").alias("field"), "text")
    sets = {}
    for row in stemmed_counts(texts, ["product_uid"]).select("product_uid", "stem").collect():
        sets.setdefault(row.product_uid, set()).add(row.stem)
    found = {(r.product_a, r.product_b): r.jaccard
             for r in report_jobs.near_duplicate_descriptions(spark, odd_dir).collect()}
    must = set()
    for a, b in itertools.combinations(sorted(sets), 2):
        jaccard = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if jaccard >= 0.9:
            must.add((a, b))
        if (a, b) in found:
            assert abs(found[(a, b)] - jaccard) < 1e-12
    assert must <= set(found)
    assert all(value >= 0.7 for value in found.values())
