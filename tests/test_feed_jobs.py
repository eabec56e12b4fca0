"""Change-feed, run-log and landed-file jobs checked against plain pandas versions on whole tables."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote_to_bytes
import pandas as pd
import pytest

from rulebook.plans import feed as jobs
from rulebook.plans import incremental

INSTANT = pd.Timestamp("2026-04-01 00:00:00")


def ts(x):
    if x is None or (not isinstance(x, (str, bytes, list)) and pd.isna(x)):
        return None
    t = pd.Timestamp(x)
    if t.tzinfo is not None:
        t = t.tz_convert("UTC").tz_localize(None)
    return t


def clean(v):
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        return ts(v)
    if isinstance(v, float) and pd.isna(v):
        return None
    if v is pd.NaT:
        return None
    return v


def _key(item):
    return tuple((v is None, v if v is not None else "") for v in item)


def srt(items):
    return sorted(items, key=_key)


def got(df):
    return srt(tuple(clean(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(any_tables):
    s = pd.read_parquet(f"{any_tables}/scripts.parquet")
    c = pd.read_parquet(f"{any_tables}/script_changes.parquet")
    f = pd.read_parquet(f"{any_tables}/script_files.parquet")
    r = pd.read_parquet(f"{any_tables}/repair_runs.parquet")
    for df in (s, c, f, r):
        for col in df.columns:
            if str(df[col].dtype).startswith("datetime64"):
                df[col] = df[col].dt.tz_convert("UTC").dt.tz_localize(None)
    c = c.astype(object).where(c.notna(), None)
    s = s.astype(object).where(s.notna(), None)
    return s, c, f, r


def distinct_changes(c):
    return c.drop_duplicates("change_id")


def apply(s, changes):
    cur = {r.script_id: (r.text, ts(r.updated_at)) for r in s.itertuples()}
    for r in changes.sort_values(["changed_at", "change_id"]).itertuples():
        if r.op == "D":
            cur.pop(r.script_id, None)
        else:
            cur[r.script_id] = (r.text, ts(r.changed_at))
    return cur


def test_dedupe_and_compact(spark, any_tables, tables):
    _, c, _, _ = tables
    d = distinct_changes(c)
    cols = ["change_id", "script_id", "op", "text", "author", "changed_at", "received_at"]
    expected = srt(tuple(clean(v) for v in r) for r in d[cols].itertuples(index=False))
    assert got(jobs.dedupe_change_feed(spark, any_tables)) == expected
    last = d.sort_values(["changed_at", "change_id"]).groupby("script_id").tail(1)
    cols2 = ["script_id", "change_id", "op", "text", "author", "changed_at", "received_at"]
    assert got(jobs.compact_change_feed(spark, any_tables)) == srt(tuple(clean(v) for v in r) for r in last[cols2].itertuples(index=False))


def test_apply_and_time_travel(spark, any_tables, tables):
    s, c, _, _ = tables
    d = distinct_changes(c)
    cur = apply(s, d)
    assert got(jobs.apply_script_changes(spark, any_tables)) == srt((k, t, u) for k, (t, u) in cur.items())
    then = apply(s, d[d.changed_at <= INSTANT])
    assert got(jobs.current_scripts_as_of(spark, any_tables)) == srt((k, t, u) for k, (t, u) in then.items())


def test_late_changes(spark, any_tables, tables):
    _, c, _, _ = tables
    d = distinct_changes(c)
    expected = []
    for r in d.itertuples():
        delay = (ts(r.received_at) - ts(r.changed_at)).total_seconds()
        if delay > 3600:
            same = d[d.script_id == r.script_id]
            later = same[(same.changed_at > r.changed_at) | ((same.changed_at == r.changed_at) & (same.change_id > r.change_id))]
            expected.append((r.change_id, r.script_id, int(delay // 1), bool((later.received_at < r.received_at).any())))
    assert got(jobs.late_change_report(spark, any_tables)) == srt(expected)


def test_counts(spark, any_tables, tables):
    _, c, _, _ = tables
    d = distinct_changes(c).copy()
    d["day"] = d.changed_at.map(lambda t: ts(t).date())
    expected = [
        (day, op, len(g), g.script_id.nunique(), g.author.dropna().nunique()) for (day, op), g in d.groupby(["day", "op"])
    ]
    assert got(jobs.change_counts_daily(spark, any_tables)) == srt(expected)

    per = []
    for sid, g in d.groupby("script_id"):
        per.append((-len(g), sid, g.author.dropna().nunique(), int((g.op == "D").sum()), ts(g.changed_at.max())))
    per = sorted(per)[:20]
    expected = [(i, sid, -n, a, dl, last) for i, (n, sid, a, dl, last) in enumerate(per, 1)]
    assert [tuple(clean(v) for v in r) for r in jobs.most_changed_scripts(spark, any_tables).orderBy("rank").collect()] == expected


def test_author_sessions(spark, any_tables, tables):
    _, c, _, _ = tables
    d = distinct_changes(c)
    d = d[d.author.notna()].sort_values(["author", "changed_at", "change_id"])
    expected = []
    for author, g in d.groupby("author"):
        sessions = []
        prev = None
        for r in g.itertuples():
            t = ts(r.changed_at)
            if prev is None or (t - prev) > pd.Timedelta(minutes=30):
                sessions.append([t, t, 0, set()])
            s = sessions[-1]
            s[1] = t
            s[2] += 1
            s[3].add(r.script_id)
            prev = t
        expected += [(author, a, b, n, len(ids)) for a, b, n, ids in sessions]
    assert got(jobs.author_edit_sessions(spark, any_tables)) == srt(expected)


def test_run_log(spark, any_tables, tables):
    _, c, _, r = tables
    ok = r[r.status == "succeeded"].sort_values(["watermark", "run_id"])
    last = ok.iloc[-1]
    failed = int(((r.status == "failed") & (r.started_at > last.started_at)).sum())
    running = int((r.status == "running").sum())
    pending = distinct_changes(c)
    pending = int((pending.received_at.map(ts) > ts(last.watermark)).sum())
    assert got(jobs.run_log_summary(spark, any_tables)) == [(int(last.run_id), ts(last.watermark), failed, running, pending)]


def decode_path(path: str) -> str:
    rel = path[len("file:///landing/") :] if path.startswith("file:///landing/") else path
    return unquote_to_bytes(rel).decode("utf-8")


def test_days_are_utc_in_any_session_time_zone(spark, any_tables):
    before = got(jobs.change_counts_daily(spark, any_tables))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        after = got(jobs.change_counts_daily(spark, any_tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before


def test_touched_scripts_are_chosen_after_their_changes_are_combined(spark, small_tables):
    """Joining single changes by script would gather a busy script's whole history in one task."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        repairs = incremental.touched_repairs(*(read(spark, small_tables) for read in (jobs.read_scripts, jobs.read_changes, jobs.read_runs)))
        plan = repairs._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert plan.count("LeftSemi") == 1
    assert "max_by" in plan[plan.index("LeftSemi") :]
