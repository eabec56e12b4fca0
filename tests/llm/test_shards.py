"""Shards hold all documents, near equal bytes and whole groups of equal texts."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from rulebook.llm import queries
from rulebook.llm.shards import deal


def check(rows, texts, near=0.02):
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    load, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
        groups[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean, largest = sum(load.values()) / 8, max((len((t or "").encode()) + 1 for _, t in texts), default=0)
    assert all(abs(load[s] - mean) <= near * mean + largest for s in range(8)), load
    return groups


def test_given_tables(spark, any_tables):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{any_tables}/documents.parquet").collect()]
    rows = queries.document_shards(spark, any_tables).collect()
    groups = check(rows, docs)
    assert all(len(s) == 1 for s in groups.values())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in docs)


def test_one_text_fills_a_third(spark):
    texts = [(i, "copied " * 20 if i % 3 == 0 else f"text {i} " * (i % 40)) for i in range(6000)] + [(None, None), (7, "seven"), (7, "seven")]
    df = spark.createDataFrame([(i, t, "s", None, 1) for i, t in texts], "doc_id long, text string, source string, lang string, shard int")
    check(deal(df).collect(), texts)
    assert deal(df.limit(0)).collect() == []


def test_a_text_that_fills_most_of_a_shard_stays_together(spark):
    texts = [(i, "copied text " * 9 if i < 880 else f"text {i:05} " * 9 + "x") for i in range(8000)]
    df = spark.createDataFrame([(i, t, "s", "en") for i, t in texts], "doc_id long, text string, source string, lang string")
    groups = check(deal(df).collect(), texts)
    assert all(len(s) == 1 for s in groups.values())
