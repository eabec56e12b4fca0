"""The feed and run-log jobs equal their plain SQL definitions (run by DuckDB)."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
import pytest

from rulebook.plans import feed, feed_sql, streams

CASES = [
    (feed.dedupe_change_feed, feed_sql.DEDUPLICATED_CHANGES),
    (streams.stream_dedupe_change_feed, feed_sql.DEDUPLICATED_CHANGES),
    (feed.compact_change_feed, feed_sql.LAST_CHANGE_PER_SCRIPT),
    (feed.apply_script_changes, feed_sql.CURRENT_SCRIPTS),
    (feed.current_scripts_as_of, feed_sql.SCRIPTS_AS_OF_APRIL_2026),
    (feed.late_change_report, feed_sql.LATE_CHANGES),
    (feed.change_counts_daily, feed_sql.DAILY_CHANGE_COUNTS),
    (streams.stream_change_counts_hourly, feed_sql.HOURLY_CHANGE_COUNTS),
    (feed.most_changed_scripts, feed_sql.MOST_CHANGED_SCRIPTS),
    (feed.author_edit_sessions, feed_sql.AUTHOR_EDIT_SESSIONS),
    (feed.run_log_summary, feed_sql.RUN_LOG_SUMMARY),
]


def plain(v):
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        t = pd.Timestamp(v)
        return (t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t).to_pydatetime()
    if isinstance(v, dt.date):
        return v
    return v


def key(row):
    return tuple((v is None, v if v is not None else "") for v in row)


def sql_rows(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("scripts", "script_changes", "repair_runs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return sorted((tuple(plain(v) for v in r) for r in con.execute(sql).fetchall()), key=key)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, any_tables, job, sql):
    got = sorted((tuple(plain(v) for v in r) for r in job(spark, any_tables).collect()), key=key)
    assert got == sql_rows(any_tables, sql)
