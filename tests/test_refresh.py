"""The refreshed corpus, recovered files, and tables published together."""

from __future__ import annotations

import tempfile

import pytest

from rulebook.plans import corpus
from rulebook.sinks.tables import current_folder, publishing

HAN = "规则甲"


def test_a_crash_between_tables_shows_no_mixed_state(spark):
    root = tempfile.mkdtemp(prefix="together-")
    numbers = lambda n: spark.range(n, n + 1)
    with publishing(spark, root) as write:
        write(numbers(1), "a")
        write(numbers(1), "b")
    with pytest.raises(RuntimeError, match="crash"):
        with publishing(spark, root) as write:
            write(numbers(2), "a")
            raise RuntimeError("crash")
    folder = current_folder(spark, root)
    assert [spark.read.parquet(f"{folder}/{name}").first().id for name in "ab"] == [1, 1]
