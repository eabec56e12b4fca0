"""Removal of repeated passages against a direct search for every window."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from rulebook.llm import repeats


def direct(rows, width):
    """Expected result by holding every window of every document in a table."""
    first: dict[bytes, int] = {}
    texts = [(i, (t or "").encode()) for i, t in rows if i is not None]
    for i, t in texts:
        for s in range(len(t) - width + 1):
            w = t[s : s + width]
            first[w] = min(first.get(w, i), i)
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for s in range(len(t) - width + 1):
            if first[t[s : s + width]] < i:
                gone[s : s + width] = b"\1" * width
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


def check(spark, rows, width=50):
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, block string")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(df, width).collect())
    assert got == direct(rows, width)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 3_000)
    monkeypatch.setattr(repeats, "BLOCKS_PER_GROUP", 3)


def test_edited_copies_in_many_blocks(spark, small_blocks):
    rng = random.Random(5)
    words = ["une", "été", "the", "of", "token", "漢字", "be", "running", "a", "corpus"]
    base = [" ".join(rng.choices(words, k=80)) for _ in range(5)]
    rows = []
    for i in range(60):
        text = list(rng.choice(base) + rng.choice(base))
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = rng.choice("xyzé")
        rows.append((rng.randrange(10**6), "".join(text)[rng.randrange(60) :]))
    check(spark, rows)


def test_periods_ties_and_odd_rows(spark, small_blocks):
    line = "the very same line that several documents of this test share."
    rows = [(5, "ab" * 200), (3, "ab" * 30 + "c" * 100), (9, "c" * 49), (10, "c" * 50), (1, None), (2, ""), (None, line), (7, line), (8, line), (8, line)]
    rows += [(20, line[:49]), (21, line[1:] + "!"), (22, line[:-12] + line), (-4, "x" + line[:50]), (30, "ab" * 6_000)]
    check(spark, rows)
    check(spark, rows, width=21)


def test_given_tables(spark, small_tables):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()]
    check(spark, rows)


def test_whole_characters_and_no_rows(spark):
    shared = "é" * 40
    df = spark.createDataFrame([(1, shared), (2, "ü" + shared[1:]), (3, None)], "doc_id long, text string")
    left = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(df, whole_characters=True).collect()}
    assert left == {1: shared, 2: "", 3: ""} or left[2] in ("ü", "")
    assert repeats.remove_repeats(df.limit(0)).collect() == []


def most_held(run) -> int:
    """Greatest number of bytes that numpy and Python held at once for a call."""
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_of_a_block_and_of_a_comparison():
    rng = np.random.default_rng(3)
    texts = [rng.integers(97, 123, 20_000, np.uint8).tobytes().decode() for _ in range(100)]
    table = pa.table({"doc_id": pa.array(range(100), pa.int64()), "text": texts})
    assert most_held(lambda: repeats.Block(table, 50)) < 25 * 2_000_000
    keys = [np.unique(rng.integers(0, 1 << 62, 20_000).astype(np.uint64)) for _ in range(150)]
    asked = repeats._table([(3, 0, i, k.tobytes(), b"", np.full(len(k), i).tobytes()) for i, k in enumerate(keys)], repeats.ASKED)
    assert most_held(lambda: repeats._compare(asked)) < asked.nbytes / 2


def test_no_workers_beside_those_of_the_blocks(spark, small_tables):
    left = repeats.remove_repeats(spark.read.parquet(f"{small_tables}/documents.parquet"))
    # Rows made from a Python list are unpickled by workers of their own, which then stay in memory.
    assert "ExistingRDD" not in left._jdf.queryExecution().executedPlan().toString()
