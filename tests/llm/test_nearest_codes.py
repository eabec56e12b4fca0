"""Nearest codes against a comparison with every row."""

from __future__ import annotations

import random

from rulebook.llm import queries
from rulebook.llm.nearest_codes import nearest


def direct(rows, asked, k):
    rows = {(i, c) for i, c in rows if i is not None and c is not None}
    out = {}
    for q, code in asked:
        if code is not None:
            best = sorted(((code ^ c) % 2**64).bit_count() * 2**70 + i for i, c in rows)[:k]
            out[q] = [(b % 2**70, b // 2**70) for b in best]
    return {q: v for q, v in out.items() if v}


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.distance))
    return out


def test_ties_copies_and_odd_rows(spark):
    rng = random.Random(1)
    codes = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    rows = [(i, rng.choice(codes) ^ sum(1 << rng.randrange(63) for _ in range(rng.randrange(3)))) for i in range(400)]
    rows += [(1000 + i, codes[0]) for i in range(200)] + [(None, 5), (2000, None), rows[0]]
    asked = [(1, codes[0]), (2, codes[1]), (3, 0), (4, -1), (5, None)]
    df, q = spark.createDataFrame(rows, "vec_id long, code long"), spark.createDataFrame(asked, "query_id long, code long")
    assert found(nearest(df, q, 5)) == direct(rows, asked, 5)
    assert found(nearest(df.limit(3), q, 5)).keys() == {1, 2, 3, 4}
    assert nearest(df.limit(0), q).collect() == []


def test_given_tables(spark, small_tables):
    rows = []
    for r in spark.read.parquet(f"{small_tables}/embeddings.parquet").collect():
        code = sum((x > 0) << (63 - i) for i, x in enumerate(r.embedding))
        rows.append((r.vec_id, code - 2**64 if code >= 2**63 else code))
    assert found(queries.nearest_embeddings(spark, small_tables)) == direct(rows, [r for r in rows if r[0] % 100 == 0], 10)
