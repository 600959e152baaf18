"""The corpus pipeline keeps its columns and its clean documents."""

from __future__ import annotations

import os
import re

import corpus_pipeline
import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pairscore.llm.tables import read_table, written

from .helpers import documents


def test_stages_follow_each_other(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns, name
        if name != "source mix":
            assert 0.6 * before < docs.count() <= before
            before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_rows_and_clashing_columns_pass_every_stage(spark, sf0001):
    for docs in (documents(spark), documents(spark).limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, sf0001).count() >= 0


def test_the_result_holds_whole_sequences(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001, with_ids=True).collect()
    sequence = max(r.sequence_id for r in rows if r.offset)
    parts = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in parts])
    assert len(parts) > 1 and [r.offset for r in parts] == [
        sum(r.length for r in parts[:i]) for i in range(len(parts))]
    assert len(ids) <= 2048 and (ids == 0).sum() >= 1
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    told = "".join(map(tokenizer.id_to_token, ids[ids != 0].tolist())).replace("</w>", " ")
    texts = " ".join(r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect())
    known, words = set(re.findall("[a-z]+", texts.lower())), re.findall("[a-z]+", told)
    assert sum(w in known for w in words) > 0.9 * len(words) > 0


def test_a_column_named_like_the_cut_is_kept(spark, sf0001):
    docs = documents(spark).withColumnRenamed("size", "repeats")
    cut = corpus_pipeline.cut_repeats(spark, docs, sf0001)
    assert cut.columns == docs.columns and {r.repeats for r in cut.collect()} == {"x"}


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], ["rows"])

    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    rows = written(spark.range(0, 6000, 1, 1).mapInArrow(sizes, "rows long"), "sizes")
    assert sorted(r["rows"] for r in rows.collect()) == [1000, 2500, 2500]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual
