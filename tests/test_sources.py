"""CSV reading by column name with standard quoting, and the prediction sink."""

from __future__ import annotations

import os
import tempfile

from pairscore.sources.sinks import write_predictions
from pairscore.sources.tables import MULTI_LINE_SETTING, read_table


def test_csv_quotes_and_column_order(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "pairs.csv")
    # Made-up rows: columns out of order, a quoted comma, doubled quotes, an extra column.
    with open(path, "w", encoding="utf-8") as out:
        out.write('relevance,search_term,id,product_title,product_uid,extra\n')
        out.write('2.5,saw,1,"12"" blade, steel",100,x\n')
        out.write(',"",2,,101,y\n')
    rows = read_table(spark, path, "judged_pairs", fmt="csv").orderBy("id").collect()
    assert rows[0].asDict() == {"id": 1, "product_uid": 100, "product_title": '12" blade, steel',
                                "search_term": "saw", "relevance": "2.5"}
    assert rows[1].id == 2 and rows[1].relevance is None and rows[1].product_title is None


def test_csv_without_line_breaks_is_split_over_tasks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "attributes.csv")
    with open(path, "w", encoding="utf-8") as out:  # made-up attribute rows
        out.write("product_uid,name,value\n")
        out.writelines(f'{i},"Width, {i % 7}","{i}"" wide"\n' for i in range(20000))
    whole = read_table(spark, path, "product_attributes", fmt="csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set(MULTI_LINE_SETTING, "false")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
        parts = read_table(spark, path, "product_attributes", fmt="csv")
        assert parts.rdd.getNumPartitions() > 3
        assert parts.count() == 20000 and parts.exceptAll(whole).count() == 0
    finally:
        spark.conf.unset(MULTI_LINE_SETTING)
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert whole.rdd.getNumPartitions() == 1


def test_prediction_sink_replaces_output(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="sink-"), "predictions")
    first = spark.createDataFrame([(1, 2.5), (2, 1.25)], "id long, prediction double")
    second = spark.createDataFrame([(3, 3.0)], "id long, prediction double")
    write_predictions(first, folder)
    write_predictions(second, folder)
    back = spark.read.schema("id long, prediction double").csv(folder).collect()
    assert [(r.id, r.prediction) for r in back] == [(3, 3.0)]
    lines = []
    for name in sorted(n for n in os.listdir(folder) if n.startswith("part-")):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            lines += [line.strip() for line in f if line.strip()]
    assert lines == ["3,3.0"]


def test_predict_and_write(spark, sf0001):
    from pairscore.plans.workflows import predict_and_write

    root = tempfile.mkdtemp(prefix="job-")
    output, quarantine = os.path.join(root, "predictions"), os.path.join(root, "quarantine")
    predict_and_write(spark, sf0001, output, quarantine=quarantine)
    predicted = spark.read.schema("id long, prediction double").csv(output)
    queries = spark.read.parquet(os.path.join(sf0001, "query_pairs.parquet")).select("id").distinct()
    assert predicted.count() == predicted.select("id").distinct().count() == queries.count()
    assert spark.read.parquet(quarantine).columns == ["id", "raw_relevance", "reason"]


def test_jobs_read_csv_copies_of_the_tables(spark, sf0001):
    """The features, from which everything else follows, are the same from either format."""
    from pairscore.plans import feature_jobs

    folder = tempfile.mkdtemp(prefix="csv-tables-")
    for table in ("judged_pairs", "query_pairs", "product_attributes", "product_descriptions"):
        spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).write.options(
            header="true", escape='"', ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(os.path.join(folder, f"{table}.csv"))
    for job in (feature_jobs.relevance_features, feature_jobs.query_pair_features):
        a, b = job(spark, sf0001), job(spark, folder)
        assert a.count() == b.count() > 0 and a.exceptAll(b).count() == 0
