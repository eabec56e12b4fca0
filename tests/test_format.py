"""Golden script and edge cases of the annotated script format."""

from __future__ import annotations

import pytest
from helpers import CLOSE, OPEN, corpus, one_rule, parse_one

from rulebook.operators import audit, extract, render, repair

GOLDEN = (
    "INSERT INTO audit_result\n"
    f"    {OPEN}\n"
    "    # 规则代码: AM00001\n"
    "    # 说明: negative totals\n"
    "        second line\n"
    "    # 工作状态: 1\n"
    "    # 目标接口传输时间: T+1日24:00前\n"
    f"    {CLOSE}\n"
    "    SELECT 'AM00001' FROM orders\n"
    "    WHERE d <= v_pi_end_date_t1\n"
    "\n"
    f"    {OPEN}\n"
    "    # 规则代码: AM00007\n"
    "    # 工作状态: 0\n"
    "    # 目标接口传输时间: T+2日24:00前\n"
    "    # owner: ops\n"
    f"    {CLOSE}\n"
    "    /*UNION ALL\n"
    "    SELECT 'AM00007' FROM lineitem\n"
    "    WHERE d <= v_pi_end_date_t1*/\n"
    "\n"
    f"    {OPEN}\n"
    "    # 规则代码: AM00003\n"
    "    # 工作状态: 1\n"
    f"    {CLOSE}\n"
    "    UNION ALL\n"
    "    SELECT 'AM00003' FROM part WHERE d <= v_pi_end_date_t1;\n"
    "COMMIT;\n"
)

GOLDEN_REPAIRED = (
    GOLDEN.replace("AM00007", "AM00002")
    .replace("FROM lineitem\n    WHERE d <= v_pi_end_date_t1*/", "FROM lineitem\n    WHERE d <= v_pi_end_date_t2*/")
    .replace(";\nCOMMIT;\n", "\n\n    ;\nCOMMIT;")
)


@pytest.fixture(scope="module")
def golden(spark):
    return parse_one(spark, GOLDEN)


def test_golden_envelope(golden):
    assert golden["header"] == "INSERT INTO audit_result\n"
    assert golden["tail"] == "    ;\nCOMMIT;"
    assert golden["n_rules"] == 3


def test_golden_statistics(spark):
    stats = audit.rule_stats(extract.parse_scripts(corpus(spark, {"s": GOLDEN}))).collect()
    assert [(r.total_rules, r.active_rules) for r in stats] == [(3, 2)]


def test_golden_attributes(golden):
    r1, r2, r3 = golden["rules"]
    assert r1["attrs"] == [
        ("规则代码", "AM00001"),
        ("说明", "negative totals\n        second line"),
        ("工作状态", "1"),
        ("目标接口传输时间", "T+1日24:00前"),
    ]
    assert [k for k, _ in r2["attrs"]] == ["规则代码", "工作状态", "目标接口传输时间", "owner"]
    assert r3["attrs"] == [("规则代码", "AM00003"), ("工作状态", "1")]


def test_golden_findings(spark):
    repaired = repair.repair_rules(extract.parse_scripts(corpus(spark, {"s": GOLDEN})))
    codes = [tuple(r) for r in audit.audit_codes(repaired).collect()]
    assert codes == [("s", 2, "code_mismatch", "AM00007", "AM00002")]
    params = [tuple(r) for r in audit.audit_deadlines(repaired).collect()]
    assert params == [("s", 2, "AM00002", "T+2日24:00前")]


def test_golden_repaired_text(golden, spark):
    assert golden["repaired_text"] == GOLDEN_REPAIRED
    again = parse_one(spark, GOLDEN_REPAIRED)
    assert again["repaired_text"] == GOLDEN_REPAIRED


def test_golden_catalog(spark):
    catalogued = render.with_catalog(repair.repair_rules(extract.parse_scripts(corpus(spark, {"s": GOLDEN}))))
    wide = [tuple(r)[1:] for r in render.pivot_catalog(catalogued).orderBy("rule_seq").collect()]
    assert wide == [
        (1, "AM00001", "negative totals\nsecond line", "1", "T+1日24:00前", "SELECT 'AM00001' FROM orders\nWHERE d <= v_pi_end_date_t1"),
        (2, "AM00002", "", "0", "T+2日24:00前", "SELECT 'AM00007' FROM lineitem\nWHERE d <= v_pi_end_date_t1"),
        (3, "AM00003", "", "1", "", "SELECT 'AM00003' FROM part WHERE d <= v_pi_end_date_t1"),
    ]
    long = render.rule_catalog(catalogued)
    assert long.count() == 15
    assert {r.key for r in long.collect()} == {"规则代码", "说明", "工作状态", "目标接口传输时间", "sql"}


def test_crlf_gives_same_results(spark, golden):
    crlf = parse_one(spark, GOLDEN.replace("\n", "\r\n"))
    assert crlf["repaired_text"] == golden["repaired_text"]
    assert [r["attrs"] for r in crlf["rules"]] == [r["attrs"] for r in golden["rules"]]
    lone_cr = parse_one(spark, GOLDEN.replace("\n", "\r"))
    assert lone_cr["repaired_text"] == golden["repaired_text"]


def test_repeated_key_keeps_first_position_last_value(spark):
    r = parse_one(spark, one_rule("# a: 1\n# b: 2\n# a: 3"))["rules"][0]
    assert r["attrs"] == [("a", "3"), ("b", "2")]


def test_colonless_hash_line_keeps_value_open(spark):
    r = parse_one(spark, one_rule("junk\n# a: 1  \n# note\n  more"))["rules"][0]
    assert r["attrs"] == [("a", "1\n  more")]


def test_fullwidth_colon_is_not_a_separator(spark):
    r = parse_one(spark, one_rule("# 目标接口传输时间：T+1日24:00前"))["rules"][0]
    assert r["attrs"] == [("目标接口传输时间：T+1日24", "00前")]


def test_semicolon_in_string_literal_cuts_the_tail(spark):
    row = parse_one(spark, one_rule(body="SELECT ';' FROM t;"))
    assert row["rules"][0]["rule_sql"] == "SELECT '"
    assert row["tail"] == "    ;' FROM t;"


def test_semicolon_in_banner_cuts_the_tail(spark):
    row = parse_one(spark, one_rule("# 规则代码: AM00001\n# a: x;y", "q"))
    r = row["rules"][0]
    assert [k for k, _ in r["attrs"]] == ["规则代码"]
    assert r["rule_sql"] == ""
    assert row["tail"] == f"    ;y\n{CLOSE}\nq"


def test_later_close_lines_join_the_description(spark):
    r = parse_one(spark, one_rule("# a: 1", f"x\n{CLOSE}\ny"))["rules"][0]
    assert r["attrs"] == [("a", "1\n" + CLOSE)]
    assert r["rule_sql"] == "x\ny"


def test_close_line_with_101_signs_does_not_close(spark):
    text = f"{OPEN}\n# a: 1\n={CLOSE}\nx\n"
    r = parse_one(spark, text)["rules"][0]
    assert r["attrs"] == [("a", "1\n=" + CLOSE)]
    assert r["body"] == "    "
    assert r["closed"] is False


@pytest.mark.parametrize(
    "body, expected",
    [
        ("/* a */ SELECT 1 /* b */", "a */ SELECT 1 /* b"),
        ("union all x", "union all x"),
        ("UNION ALL  x", "x"),
        ("/*/", "/*/"),
        ("/**/", ""),
        ("/*UNION ALL\n  SELECT 1*/", "SELECT 1"),
    ],
)
def test_standalone_sql(spark, body, expected):
    assert parse_one(spark, one_rule(body=body))["rules"][0]["rule_sql"] == expected


def test_code_repair_has_no_word_boundaries(spark):
    row = parse_one(spark, one_rule("# 规则代码: AM1\n# 目标接口传输时间:", "AM1 AM12 v_pi_end_date_t10"))
    r = row["rules"][0]
    assert r["new_body"] == "    AM00001 AM000012 v_pi_end_date_t20"
    assert r["new_code"] == "AM00001"


@pytest.mark.parametrize("banner", ["# a: 1", "# 规则代码:", "# 规则代码:   "])
def test_missing_or_empty_code_is_a_finding_and_not_renumbered(spark, banner):
    text = one_rule(banner, "AM00001 x")
    repaired = repair.repair_rules(extract.parse_scripts(corpus(spark, {"s": text})))
    kinds = [r.kind for r in audit.audit_codes(repaired).collect()]
    assert kinds == ["missing_code"]
    row = parse_one(spark, text)
    r = row["rules"][0]
    assert row["repaired_text"] == r["description"] + "\n" + r["body"] + "\n\n"


def test_text_without_rules_passes_through(spark):
    row = parse_one(spark, "SELECT 1;\n")
    assert row["n_rules"] == 0 and row["rules"] == []
    assert row["header"] == "SELECT 1;\n" and row["tail"] is None
    assert row["repaired_text"] == "SELECT 1;\n"


@pytest.mark.parametrize("text", ["", None])
def test_empty_and_null_text(spark, text):
    row = parse_one(spark, text)
    assert row["n_rules"] == 0
    assert row["repaired_text"] == ""
    stats = audit.rule_stats(extract.parse_scripts(corpus(spark, {"s": text}))).collect()
    assert [(r.total_rules, r.active_rules) for r in stats] == [(0, 0)]


def test_byte_order_mark_is_stripped(spark):
    row = parse_one(spark, "﻿" + one_rule())
    assert row["n_rules"] == 1
    assert row["header"] == ""


def test_open_marker_with_more_signs_and_indent_still_opens(spark):
    text = "h\n\t  " + OPEN + "==\n# 规则代码: AM00001\n" + CLOSE + "\nx\n"
    row = parse_one(spark, text)
    assert row["n_rules"] == 1 and row["header"] == "h\n"


def test_open_marker_with_99_signs_does_not_open(spark):
    text = "/*" + "=" * 99 + "\n# a: 1\n"
    assert parse_one(spark, text)["n_rules"] == 0


def test_status_counts_only_exact_one_after_trim(spark):
    rules = "".join(one_rule(f"# 规则代码: AM0000{i}\n# 工作状态: {s}") for i, s in enumerate(["1", " 1", "１", "Y", "0", "1 "], 1))
    stats = audit.rule_stats(extract.parse_scripts(corpus(spark, {"s": rules}))).collect()
    assert [(r.total_rules, r.active_rules) for r in stats] == [(6, 3)]


def test_ideographic_space_is_kept_by_trimming(spark):
    r = parse_one(spark, one_rule("# 规则代码: AM00001\n# 说明: 　note　 "))["rules"][0]
    assert dict(r["attrs"])["说明"] == "　note　"


def test_banner_sql_key_is_overwritten_in_place(spark):
    r = parse_one(spark, one_rule("# 规则代码: AM00001\n# sql: old\n# b: 2", "SELECT 1"))["rules"][0]
    assert r["full_attrs"] == [("规则代码", "AM00001"), ("sql", "SELECT 1"), ("b", "2")]
