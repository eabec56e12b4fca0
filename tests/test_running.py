"""Running the rules of scripts over small tables made up for the test."""

from __future__ import annotations

from helpers import CLOSE, OPEN, corpus

from rulebook.plans.running import run_rules

PARAMETERS = {"v_pi_end_date_t1": "DATE'2000-01-02'", "v_pi_end_date_t2": "DATE'2000-01-01'"}


def rule(sql: str, status: str = "1", deadline: str = "T+1日24:00前") -> str:
    return f"{OPEN}\n# 规则代码: AM7\n# 工作状态: {status}\n# 目标接口传输时间: {deadline}\n{CLOSE}\n{sql}\n"


def run(spark, tmp_path, *rules: str) -> tuple[list[tuple], list[tuple]]:
    spark.sql("SELECT * FROM VALUES (1, DATE'2000-01-01'), (2, DATE'2000-01-02'), (2, DATE'2000-01-02'), (3, null) AS t(id, day)").createOrReplaceTempView("visits")
    out = run_rules(corpus(spark, {"s": "".join(rules)}), PARAMETERS, str(tmp_path))
    records = sorted((r.rule_code, r.record_key) for r in spark.read.parquet(out["records"]).collect())
    report = sorted((r.rule_seq, r.outcome, r.error) for r in spark.read.parquet(out["report"]).collect())
    return records, report


def test_rules_run_as_repaired(spark, tmp_path):
    by_day = "SELECT id FROM visits WHERE day <= v_pi_end_date_t1"
    records, report = run(
        spark,
        tmp_path,
        rule(by_day),
        rule(f"UNION ALL {by_day} -- all of them", deadline="T+2日24:00前"),
        rule(f"/* {by_day} */", status="0"),
        rule("SELECT id FROM nowhere"),
        rule("SELECT raise_error('while running') FROM visits"),
        rule("DROP VIEW visits"),
        rule("SELECT id, id FROM visits WHERE day IS NULL;"),
    )
    assert records == [("AM00001", 1), ("AM00001", 2), ("AM00002", 1), ("AM00007", 3)]
    assert [outcome for _, outcome, _ in report] == ["run", "run", "inactive", "failed", "failed", "failed", "run"]
    errors = [error for _, outcome, error in report if outcome == "failed"]
    assert "nowhere" in errors[0] and "while running" in errors[1]
    assert spark.table("visits").count() == 4


def test_nothing_to_run(spark, tmp_path):
    assert run(spark, tmp_path, "no rule here") == ([], [])
    assert run(spark, tmp_path, rule("SELECT 1", status="0")) == ([], [(1, "inactive", None)])
