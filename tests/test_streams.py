"""Streaming jobs: final results equal the batch jobs, and stopped streams resume exactly."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from pathlib import Path
import pandas as pd
import pytest
from helpers import one_rule

from rulebook.plans import corpus, feed, streams
from rulebook.streaming import jobs
from rulebook.streaming.sources import FEED_SCHEMA, read_feed_stream


def same(a, b):
    cols = a.columns
    left = a.select(*cols).exceptAll(b.select(*cols)).count()
    right = b.select(*cols).exceptAll(a.select(*cols)).count()
    return left == 0 and right == 0 and a.count() == b.count()


@pytest.fixture(scope="module")
def parted_tables(spark, small_tables):
    """The smallest table set with every table of the streams as a folder of several files."""
    folder = tempfile.mkdtemp()
    for name in ("scripts", "script_changes", "script_files"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stream_hourly_counts_of_a_table_in_parts(spark, small_tables, parted_tables):
    assert same(streams.stream_change_counts_hourly(spark, parted_tables), streams.stream_change_counts_hourly(spark, small_tables))


def test_stream_dedupe_of_a_table_in_parts(spark, small_tables, parted_tables):
    assert same(streams.stream_dedupe_change_feed(spark, parted_tables), feed.dedupe_change_feed(spark, small_tables))


def test_stream_findings_of_a_table_in_parts(spark, small_tables, parted_tables):
    assert same(streams.stream_findings_per_change(spark, parted_tables), streams.stream_findings_per_change(spark, small_tables))


def test_stream_landed_files_of_a_table_in_parts(spark, small_tables, parted_tables):
    assert same(streams.stream_landed_files(spark, parted_tables), streams.stream_landed_files(spark, small_tables))


def test_stream_dedupe_equals_batch(spark, any_tables):
    assert same(streams.stream_dedupe_change_feed(spark, any_tables), feed.dedupe_change_feed(spark, any_tables))


def test_stream_stats_and_repair_equal_batch(spark, any_tables):
    current = feed.apply_script_changes(spark, any_tables)
    stats = corpus.audit.rule_stats(corpus.extract.parse_scripts(current.select("script_id", "text")))
    expected = current.select("script_id", "updated_at").join(stats, "script_id")
    assert same(streams.stream_rule_stats_latest(spark, any_tables), expected)
    repaired = corpus.repair.repair_rules(corpus.extract.parse_scripts(current.select("script_id", "text")))
    assert same(streams.stream_repair_changes(spark, any_tables), repaired.select("script_id", "repaired_text"))


def test_stream_catalog_equals_batch(spark, any_tables):
    current = feed.apply_script_changes(spark, any_tables).select("script_id", "text")
    catalog = corpus.render.rule_catalog(corpus.render.with_catalog(corpus.repair.repair_rules(corpus.extract.parse_scripts(current))))
    assert same(streams.stream_catalog_changes(spark, any_tables), catalog)


def test_stream_hourly_counts(spark, any_tables):
    c = pd.read_parquet(f"{any_tables}/script_changes.parquet").drop_duplicates("change_id")
    hours = c.changed_at.dt.tz_convert("UTC").dt.floor("h").dt.tz_localize(None)
    expected = sorted((h.to_pydatetime(), op, int(n)) for (h, op), n in c.groupby([hours, c.op]).size().items())
    got = sorted(tuple(r) for r in streams.stream_change_counts_hourly(spark, any_tables).collect())
    assert got == expected


T0 = dt.datetime(2026, 2, 1, 9, 0, 0)


def change(cid, sid, op, text, minutes, late_minutes=0):
    at = T0 + dt.timedelta(minutes=minutes)
    return (cid, sid, op, text, "u1", at, at + dt.timedelta(minutes=1 + late_minutes))


def land(spark, folder, name, rows):
    """Drop one Parquet file of feed rows into the inbound folder, as the feed delivers it."""
    staging = tempfile.mkdtemp(prefix="staging-")
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{staging}/out")
    part = next(Path(f"{staging}/out").glob("part-*.parquet"))
    Path(folder).mkdir(parents=True, exist_ok=True)
    shutil.copyfile(part, f"{folder}/{name}.parquet")


@pytest.mark.parametrize("n_files", [1, 3])
def test_findings_stream_exactly_once(spark, n_files):
    root = tempfile.mkdtemp(prefix="stream-findings-")
    text = one_rule("# 规则代码: AM00004\n# 目标接口传输时间: T+2日", "v_pi_end_date_t1")
    rows = [change(i, f"s{i}", "U", text, i) for i in range(1, 7)]
    per = len(rows) // n_files
    for k in range(n_files):
        land(spark, f"{root}/in", f"p{k}", rows[k * per : (k + 1) * per] + rows[:1])
        jobs.findings_stream(read_feed_stream(spark, f"{root}/in"), f"{root}/out", f"{root}/ck").awaitTermination()
    found = spark.read.parquet(f"{root}/out").collect()
    assert sorted((r.change_id, r.kind) for r in found) == sorted(
        [(i, "code_mismatch") for i in range(1, 7)] + [(i, "param_t1") for i in range(1, 7)]
    )
    assert {r.code for r in found if r.kind == "param_t1"} == {"AM00001"}


def test_a_replaced_table_is_processed_anew(spark, small_tables):
    tables = Path(tempfile.mkdtemp(prefix="growing-tables-"))
    rows = pd.read_parquet(f"{small_tables}/script_changes.parquet")
    shutil.copy(f"{small_tables}/scripts.parquet", tables)
    for n in (10, len(rows)):
        rows.head(n).to_parquet(tables / "script_changes.parquet", coerce_timestamps="us")
        current = feed.apply_script_changes(spark, str(tables)).select("script_id")
        # A second run over the same file adds nothing.
        for _ in range(2):
            assert same(streams.stream_dedupe_change_feed(spark, str(tables)), feed.dedupe_change_feed(spark, str(tables)))
            assert same(streams.stream_repair_changes(spark, str(tables)).select("script_id"), current)
