"""Verdicts on changes against judging each script's changes one after another."""

from __future__ import annotations

import datetime as dt
import random

from rulebook.operators import gate
from rulebook.plans import feed as jobs
from rulebook.sinks.tables import current_folder, job_folder


def judged(scripts: dict, changes: list[dict]) -> set[tuple]:
    """``scripts`` and each change give (rules, findings)."""
    standing, found = {s: n if n[0] else None for s, n in scripts.items()}, set()
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        before = standing.get(c["script_id"])
        if c["op"] == "D":
            accepted, findings, standing[c["script_id"]] = True, None, None
        else:
            findings = c["findings"]
            accepted = c["total"] > 0 and (before is None or findings <= before[1])
            if accepted:
                standing[c["script_id"]] = (c["total"], findings)
        found.add((c["change_id"], c["script_id"], findings, before and before[1], accepted))
    return found


def test_random_changes(spark):
    # Changes made up for the test, many of them at one instant.
    rng = random.Random(4)
    scripts = {f"s{i}": (rng.choice((0, 3)), 0) for i in range(8)}
    scripts = {s: (total, rng.randrange(9) if total else 0) for s, (total, _) in scripts.items()}
    rows = []
    for i in range(2_000):
        op, total = rng.choice("IUUUUUUD"), rng.choice((0, 2, 2, 2))
        total = 0 if op == "D" else total
        at = dt.datetime(2026, 1, rng.randrange(1, 9), rng.randrange(3))
        rows.append({"change_id": i, "script_id": f"s{min(rng.randrange(30), 9)}", "op": op, "changed_at": at, "total": total, "findings": rng.randrange(12) if total else 0})
    changes = spark.createDataFrame(rows, "change_id long, script_id string, op string, changed_at timestamp, total long, findings long")
    corpus = spark.createDataFrame([(s, *n) for s, n in scripts.items()], "script_id string, total long, findings long")
    got = gate.gate_changes(corpus, changes).collect()
    assert len(got) == len(rows)
    assert set(map(tuple, got)) == judged(scripts, rows)


def test_given_tables(spark, any_tables):
    got = jobs.gate_script_changes(spark, any_tables).collect()
    changes = {c.change_id: c.asDict() for c in spark.read.parquet(f"{any_tables}/script_changes.parquet").collect()}
    counts = {r.change_id: r for r in jobs.change_findings(spark.createDataFrame([(i, c["script_id"], c["op"], c["text"]) for i, c in changes.items()], "change_id long, script_id string, op string, text string")).collect()}
    for i, c in changes.items():
        c |= {"total": counts[i].total if i in counts else 0, "findings": counts[i].findings if i in counts else 0}
    scripts = {r.script_id: (r.total, r.code_findings + r.param_findings) for r in jobs.text_summary(jobs.read_scripts(spark, any_tables), "script_id").collect()}
    assert len(got) == len(changes)
    assert set(map(tuple, got)) == judged(scripts, list(changes.values()))
    folder = current_folder(spark, job_folder(spark, "gate_script_changes", any_tables))
    assert spark.read.parquet(f"{folder}/held_back").count() == sum(not r.accepted for r in got) > 0
    last = {}
    for r in sorted(got, key=lambda r: (changes[r.change_id]["changed_at"], r.change_id)):
        if r.accepted:
            last[r.script_id] = changes[r.change_id]
    want = {s for s in {*scripts, *last} if s not in last or last[s]["op"] != "D"}
    rows = {r.script_id: r.text for r in spark.read.parquet(f"{folder}/corpus").collect()}
    assert set(rows) == want and all(rows[s] == c["text"] for s, c in last.items() if c["op"] != "D")
