"""Clean a text corpus for training in stages, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulebook.llm import leaks, near_copies, queries, repeats
from rulebook.llm.staging import saved
from rulebook.sources.tables import read_table


def drop_faulty(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality judgement keeps."""
    kept = queries.judge_by_source(docs, read_table(spark, sf_dir, "labels")).where("keep")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each class of near copies."""
    first = near_copies.near_copy_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of nothing else go."""
    return repeats.without_repeats(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    found = saved(leaks.find_leaks(docs, read_table(spark, sf_dir, "benchmark")), "leaks")
    return leaks.without_leaks(docs, found)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left and check it by decoding: counts and digests per document."""
    return queries.encoded_digests(docs, queries.tokenizer_file())


STAGES = [
    ("quality", drop_faulty),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Rows without an id are left out, since no stage could name them; of rows
    that share an id and are kept, each is kept.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
