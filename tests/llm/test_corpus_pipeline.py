"""The whole pipeline on the smallest document table and on odd rows."""

from __future__ import annotations

import corpus_pipeline
from conftest import data_dir
from pyspark.sql import functions as F

from pollpulse.llm.common import table

pytest_plugins = ["corpus_tables"]


def test_every_stage_keeps_clean_documents_and_columns(spark):
    source = data_dir("odd")
    docs = table(spark, source, "documents").withColumn("component_id", F.lit("own"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source).cache()
        assert kept.columns == docs.columns, name
        assert 0.8 * docs.count() < kept.count() <= docs.count(), name
        assert kept.filter("component_id <> 'own'").isEmpty()
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, source).select("doc_id").distinct().count() == docs.count()


def test_odd_rows_and_none(spark, odd_docs, no_docs):
    source = data_dir("odd")
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, source)
        docs.count()


def test_documents_without_labels_are_kept_and_labelled_where_possible(spark):
    rows = [(1, "lorem ipsum dolor", None), (2, "12 -", None), (3, None, None), (4, "ipsum dolor", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    keep = corpus_pipeline.keep_identified
    assert {tuple(r) for r in keep(spark, docs, "").collect()} == {rows[0], rows[3]}
    labelled = docs.union(spark.createDataFrame([(5, "lorem ipsum dolor", "xx")], docs.schema))
    assert {(r["doc_id"], r["lang"]) for r in keep(spark, labelled, "").collect()} == {(1, "xx"), (4, "xx"), (5, "xx")}
