"""The corpus pipeline, stage by stage, on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.conftest import ascii_lower


def test_stages_keep_columns_and_take_effect(spark, docs, texts):
    rows, sizes = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, "").cache()
        assert rows.columns == docs.columns, name
        sizes.append(rows.count())
    languages, copies, near, _ = sizes[1:]
    assert sizes[0] > languages > copies > near
    assert corpus_pipeline.STAGES[-1][1](spark, rows, "").count() == sizes[-1]


def test_pipeline_on_documents(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    kept = {r.doc_id for r in found.collect()}
    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()
    assert 0.5 * len(documents) < len(kept) <= len({ascii_lower(r.text) for r in documents})


def test_stages_take_empty_tables(spark, no_docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "").count() == 0, name


def test_a_repeated_id_costs_no_unrelated_document(spark):
    text = " ".join(f"stone{i}" for i in range(60))
    rows = [(1, text), (2, text + " end"), (2, "A text of its own, which only shares the id."), (3, "Another text " * 9), (3, text + " now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text for r in corpus_pipeline.one_of_near_copies(spark, docs, "").collect()]
    assert len(kept) == 3 and rows[2][1] in kept and rows[3][1] in kept
