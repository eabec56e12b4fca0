"""Vector codes against a direct search of all entries."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from rulebook.llm import queries, vector_codes


def expected(rows: list[tuple], entries: int = 256, rounds: int = 4) -> tuple[list[tuple], str]:
    """``vec_id, code, error, label_error`` of the whole vectors, all distances taken directly."""
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    vectors = np.array([[math.floor(1024 * x) for x in r[1]] for r in rows]).reshape(len(rows), 4, -1)
    first = {}
    for i in sorted((i for i, r in enumerate(rows) if r[0] is not None), key=lambda i: (rows[i][0], list(rows[i][1]))):
        first.setdefault(rows[i][0], vectors[i])
    books = np.array(list(first.values())[:entries]).transpose(1, 0, 2)
    distances = lambda part: ((vectors[:, part, None] - books[part]) ** 2).sum(2)
    for _ in range(rounds):
        for part in range(4):
            nearest = distances(part).argmin(1)
            for entry in set(nearest.tolist()):
                books[part, entry] = vectors[nearest == entry, part].sum(0) // np.count_nonzero(nearest == entry)
    found = [distances(part) for part in range(4)]
    errors = sum(d.min(1) for d in found).tolist()
    by_label = Counter()
    for r, error in zip(rows, errors):
        by_label[r[2]] += error
    codes = ["".join(f"{d[i].argmin():02x}" for d in found) for i in range(len(rows))]
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return [(r[0], c, e, by_label[r[2]]) for r, c, e in zip(rows, codes, errors)], digest


def ordered(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("spread", [2, 40, 3_000_000])
def test_tree_finds_the_lowest_nearest_entry(spread):
    random = np.random.default_rng(spread)
    entries, points = random.integers(-spread, spread, (256, 3)), random.integers(-spread, spread, (2_000, 3))
    number, best = vector_codes.EntryTree(entries).nearest(points)
    distances = ((points[:, None] - entries) ** 2).sum(2)
    assert number.tolist() == distances.argmin(1).tolist()
    assert best.tolist() == distances.min(1).tolist()


def test_odd_vectors(spark):
    random = np.random.default_rng(5)
    rows = [(int(i), [float(x) for x in random.integers(-3, 4, 8) / 2], int(i) % 3 or None) for i in random.permutation(700)]
    rows += rows[:40] + [(3, [9.0] * 8, 1), (None, [0.3] * 8, 2), (-1, None, 1), (-2, [1.0, None] * 4, 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] * 8, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, error long").repartition(4)
    books = vector_codes.learn_codebooks(df)
    coded = vector_codes.encode(df.withColumnRenamed("error", "label"), books, "vec_id", "label")
    want, digest = expected(rows)
    assert ordered((r.vec_id, r.code, r.error, r.group_error) for r in vector_codes.with_group_error(coded, "label").collect()) == ordered(want)
    assert books.digest() == digest


def test_vectors_of_other_lengths_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    short = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, []), (3, [1e30] * 6)], schema)
    coded = vector_codes.encode(short, vector_codes.learn_codebooks(short), "vec_id").collect()
    assert sorted((r.vec_id, r.error) for r in coded) == [(1, 0), (2, 0), (3, 0)]
    for none in (spark.createDataFrame([], schema), spark.createDataFrame([(1, None)], schema)):
        assert vector_codes.encode(none, vector_codes.learn_codebooks(none), "vec_id").collect() == []


def test_whole_tables(spark, any_tables):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{any_tables}/embeddings.parquet").collect()]
    want, digest = expected(rows)
    got = queries.vector_codes_by_label(spark, any_tables).collect()
    assert ordered((r.vec_id, r.code, r.error, r.label_error) for r in got) == ordered(want)
    assert {r.codebooks_sha256 for r in got} == {digest}
