"""Stages of the corpus pipeline on repeated ids, clashing columns and no rows."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

#: Made up for the test; sentences long enough to count as passages.
LINE = "this one sentence of more than fifty bytes stands in several of the documents. "


@pytest.fixture
def documents(spark):
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    rows = [(1, LINE + own(1), "a", 0), (2, own(2) + LINE, "b", 1), (3, own(3), None, 2), (3, own(4), "same id", 3), (3, own(4), "same id", 3), (4, None, "null", 4), (5, LINE, "only", 5)]
    schema = "doc_id long, text string, n_removed string, row int"
    return rows, spark.createDataFrame(rows, schema)


def test_repeated_passages_keep_rows_and_columns(spark, documents, small_tables):
    rows, df = documents
    left = corpus_pipeline.cut_repeats(spark, df, small_tables)
    assert left.columns == df.columns
    want = Counter((r[0], (r[1] or "").replace(LINE, "") if r[0] == 2 else r[1] or "", *r[2:]) for r in rows if r[0] != 5)
    assert Counter(map(tuple, left.collect())) == want


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_no_rows_and_repeated_rows(spark, documents, small_tables, name, stage):
    _, df = documents
    df = df.selectExpr("doc_id", "text", "'en' as lang", "n_removed as source", "cast(length(text) as long) as n_chars", "row as class_id")
    left = stage(spark, df, small_tables)
    assert 0 < left.count() <= df.count()
    assert name == "encoding" or left.columns == df.columns
    assert stage(spark, df.limit(0), small_tables).collect() == []


def test_whole_tables(spark, odd_tables):
    rows = corpus_pipeline.run(spark, odd_tables).collect()
    assert len({r.doc_id for r in rows}) == len(rows) > 0
