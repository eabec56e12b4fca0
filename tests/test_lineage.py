"""Tables that rules read, on hand-written SQL; origins of rules against a walk over each script's versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import OPEN, CLOSE, corpus, one_rule

from rulebook.operators import extract, lineage
from rulebook.plans import feed as jobs

# SQL made up for the test, and the tables it reads.
CASES = [
    ("SELECT 1", ""),
    ("select a.x from dw.Accounts a, cust c LEFT JOIN \"Sch\" . \"My Table\" m ON a.id = m.id, last_one", "dw.accounts cust sch.mytable last_one"),
    ("SELECT x, y FROM t WHERE a IN (1, 2) GROUP BY x, y ORDER BY z, w", "t"),
    ("SELECT EXTRACT(YEAR FROM d), trim(both ' ' from n), substring(s FROM 1 FOR 2) FROM t", "t"),
    ("SELECT coalesce((SELECT max(x) FROM u), f(y)) FROM t WHERE EXISTS (SELECT 1 FROM v)", "t u v"),
    ("SELECT * FROM t WHERE a IS DISTINCT FROM b AND c IS NOT DISTINCT FROM d", "t"),
    ("SELECT * FROM (SELECT * FROM a) x, (b JOIN c USING (i, j)), d", "a b c d"),
    ("SELECT * FROM generate_series(1, 2) g(x, y), lateral unnest(z) WITH ORDINALITY AS u(a, b), t", "t"),
    ("WITH a AS (SELECT * FROM t), B (x, y) AS (SELECT * FROM a, s.a) SELECT * FROM b JOIN a ON b.x = a.x, u", "t s.a u"),
    ("WITH RECURSIVE r AS (SELECT 1 UNION ALL SELECT * FROM r JOIN t ON true) SELECT * FROM r", "t"),
    ("SELECT * FROM (WITH w AS (SELECT * FROM a) SELECT * FROM w) x JOIN w ON true", "a w"),
    ("SELECT * FROM t START WITH p IS NULL CONNECT BY PRIOR a = b", "t"),
    ("SELECT 'it''s FROM x', \"FROM\" -- from y\n FROM /* JOIN z */ t", "t"),
    ("SELECT * FROM t WHERE a = 'open FROM x", "t"),
    ("SELECT * FROM t /* open FROM x", "t"),
    ("SELECT a FROM t UNION ALL SELECT b FROM u; SELECT c, d FROM v", "t u v"),
    ("select * from 客户表 k join 账户 on k.a = 账户.a", "客户表 账户"),
    ("DELETE FROM t", "t"),
]
BROKEN = [("FROM", ""), (") ) FROM t x ((", "t"), ("JOIN a FROM b JOIN", "a b"), ("with", ""), ("WITH a", ""), ("SELECT FROM WHERE", ""), ("'", ""), ('FROM "open', "open"), ("from a..b", "a")]


@pytest.mark.parametrize("sql, tables", CASES + BROKEN)
def test_tables_of_one_statement(sql, tables):
    assert lineage.tables_read(sql) == set(tables.split())


def test_long_texts_take_linear_time():
    assert lineage.tables_read("'" * 200_001 + " FROM x") == set()
    assert lineage.tables_read("SELECT * FROM " + ", ".join(f"t{i} a" for i in range(50_000))) == {f"t{i}" for i in range(50_000)}
    assert lineage.tables_read("(" * 100_000 + "SELECT 1 FROM t" + ")" * 100_000) == {"t"}


def test_tables_of_rules(spark):
    text = one_rule("# 工作状态: 1", "/* select * from A, a */") + one_rule("# 工作状态: 0", "select 1") + one_rule("# 工作状态: 0", "UNION ALL select * from b")
    found = lineage.rule_source_tables(extract.parse_scripts(corpus(spark, {"s": text, "none": None}))).collect()
    assert sorted(map(tuple, found)) == [("s", 1, "a", True), ("s", 3, "b", False)]


def walked(scripts, changes, rules_of) -> set[tuple]:
    """Origins by going back from the current version as long as the SQL is there."""
    versions = {s: [(None, None, None, "I", t)] for s, t in scripts}
    for c in sorted({c["change_id"]: c for c in changes}.values(), key=lambda c: (c["changed_at"], c["change_id"])):
        versions.setdefault(c["script_id"], []).append((c["change_id"], c["author"], c["changed_at"], c["op"], c["text"]))
    found = set()
    for script, chain in versions.items():
        if chain[-1][3] == "D":
            continue
        for seq, sql in enumerate(rules_of(chain[-1][4]), 1):
            at = len(chain) - 1
            while at and chain[at - 1][3] != "D" and sql in rules_of(chain[at - 1][4]):
                at -= 1
            found.add((script, seq, *chain[at][:3]))
    return found


def test_origins_equal_a_walk_over_the_versions(spark, any_tables):
    scripts = [(r.script_id, r.text) for r in spark.read.parquet(f"{any_tables}/scripts.parquet").collect()]
    changes = [r.asDict() for r in spark.read.parquet(f"{any_tables}/script_changes.parquet").collect()]
    texts = sorted({t for _, t in scripts if t} | {c["text"] for c in changes if c["text"]})
    parsed = extract.parse_scripts(corpus(spark, {str(i): t for i, t in enumerate(texts)})).select("script_id", "rules.rule_sql", "rules.code").collect()
    rules = {texts[int(r.script_id)]: [q.replace(c, "") if c else q for q, c in zip(r.rule_sql, r.code)] for r in parsed}
    got = jobs.rule_origins(spark, any_tables).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == walked(scripts, changes, lambda text: rules.get(text, []))


def test_dropped_moved_and_renumbered_rules(spark):
    import datetime as dt

    # Versions made up for the test: each rule is (code, SQL).
    script = lambda *rules: "".join(f"{OPEN}\n# 规则代码: {code}\n{CLOSE}\n{sql}\n" for code, sql in rules)
    at = lambda day: dt.datetime(2026, 1, day)
    versions = [
        (1, "U", script(("A1", "x A1"), ("A2", "y")), at(1)),
        (2, "U", script(("B7", "z"), ("B8", "x B8")), at(2)),
        (3, "U", script(("A1", "y"), ("A2", "x A2"), ("A3", "x A3")), at(3)),
    ]
    base = lineage.rule_keys(corpus(spark, {"s": script(("A1", "x A1")), "t": script(("A1", "t"))}))
    schema = "change_id long, script_id string, op string, text string, changed_at timestamp, author string"
    rows = [(i, "s", op, text, when, f"u{i}") for i, op, text, when in versions] + [(9, "t", "D", None, at(1), "u9"), (10, "t", "I", script(("A1", "t")), at(4), None)]
    found = lineage.rule_origins(base, lineage.rule_keys(spark.createDataFrame(rows, schema))).collect()
    assert sorted((r.script_id, r.rule_seq, r.change_id, r.author) for r in found) == [("s", 1, 3, "u3"), ("s", 2, None, None), ("s", 3, None, None), ("t", 1, 10, None)]


def test_history_equals_the_corpus_at_every_instant(spark, any_tables):
    scripts = [(r.script_id, r.text) for r in spark.read.parquet(f"{any_tables}/scripts.parquet").collect()]
    changes = {c.change_id: c for c in spark.read.parquet(f"{any_tables}/script_changes.parquet").collect()}
    texts = sorted({t for _, t in scripts if t} | {c.text for c in changes.values() if c.text})
    parsed = extract.parse_scripts(corpus(spark, {str(i): t for i, t in enumerate(texts)})).select("script_id", "rules.rule_sql", "rules.code", "rules.status").collect()
    rules = {texts[int(r.script_id)]: [(c, s == "1", q) for q, c, s in zip(r.rule_sql, r.code, r.status)] for r in parsed}
    # What stands at each instant of a script, and from it the periods of each position.
    versions = {s: {None: t} for s, t in scripts}
    for c in sorted(changes.values(), key=lambda c: (c.changed_at, c.change_id)):
        versions.setdefault(c.script_id, {})[c.changed_at] = None if c.op == "D" else c.text
    want = set()
    for script, chain in versions.items():
        open_ = {}
        for at, text in chain.items():
            now = dict(enumerate(rules.get(text, []), 1))
            for seq in {*open_, *now}:
                if seq in open_ and open_[seq][1] != now.get(seq):
                    want.add((script, seq, open_[seq][0], at, *open_.pop(seq)[1]))
                if seq in now and seq not in open_:
                    open_[seq] = (at, now[seq])
        want |= {(script, seq, at, None, *rule) for seq, (at, rule) in open_.items()}
    got = jobs.rule_history(spark, any_tables).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == want


def test_codes_and_sql_equal_the_full_parse(spark):
    rng = random.Random(3)
    pieces = [OPEN, CLOSE, OPEN, CLOSE, *["\n"] * 6, " ", "\t", "#", "# 规则代码: A1", "# 规则代码 :B2 ", "# k: v", "# no colon", "x", ":", ";", "/*", "*/", "UNION ALL", "\r\n", "\x85"]
    # Texts made up for the test, most of them no proper scripts.
    texts = ["".join(rng.choices(pieces, k=rng.randrange(50))) for _ in range(3000)]
    texts += [f"{OPEN}\n# 规则代码: A1\n more\n# a {CLOSE}\n {CLOSE} end\nselect 1\n{CLOSE}\n/* UNION ALL x */", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "script_id int, text string").repartition(4)
    want = extract.parse_scripts(df).select("script_id", F.transform("rules", lambda r: F.struct(r["code"].alias("code"), r["rule_sql"].alias("rule_sql"))).alias("rules"))
    found = extract.codes_and_sql(df)
    assert found.columns == ["script_id", "rules"]
    assert sorted(found.collect()) == sorted(want.collect())
