"""Latest-version tables: merges equal a dictionary of newest rows and write little."""

from __future__ import annotations

import random
import tempfile

from rulebook.sinks.tables import current_parts, publish
from rulebook.streaming.merge import current_rows, merge_latest

SCHEMA = "k string, _version int, deleted boolean, v string"


def table(spark, root):
    return {r.k: (r._version, r.v) for r in current_rows(spark, root).collect()}


def test_random_batches_against_a_dictionary(spark):
    rng = random.Random(5)
    root = tempfile.mkdtemp(prefix="merge-") + "/t"
    want = {}
    for batch in range(12):
        rows = []
        for _ in range(rng.choice([0, 1, 1, 2, 9])):
            k, version = rng.choice("abcdefgh"), rng.randrange(30)
            # A version always stands for the same row.
            deleted = (version + ord(k)) % 4 == 0
            rows.append((k, version, deleted, None if deleted else f"{k}{version}"))
        merge_latest(spark.createDataFrame(rows, SCHEMA).coalesce(1), root, "k", batch)
        for k, version, deleted, v in rows:
            if k not in want or version > want[k][0]:
                want[k] = (version, deleted, v)
        assert table(spark, root) == {k: (n, v) for k, (n, gone, v) in want.items() if not gone}


def test_a_small_batch_writes_a_small_part(spark):
    root = tempfile.mkdtemp(prefix="merge-") + "/t"
    start = spark.range(1000).selectExpr("cast(id as string) k", "0 _version", "false deleted", "'old' v")
    publish(start, root)
    for n in range(1, 9):
        merge_latest(spark.createDataFrame([(str(n), n, n == 8, "new")], SCHEMA), root, "k")
    keys, parts = current_parts(spark, root)
    assert keys == ["k"] and parts[0].rows == 1000
    assert sum(p.rows for p in parts[1:]) == 8 and len(parts) <= 5
    got = table(spark, root)
    assert len(got) == 999 and {k for k, (_, v) in got.items() if v == "new"} == {str(n) for n in range(1, 8)}
