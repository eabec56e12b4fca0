"""Physical plans: extraction and repair stay narrow, JVM-side and parse once."""

from __future__ import annotations

from helpers import corpus, one_rule
from pyspark.sql import functions as F

from rulebook.operators import audit, extract, render, repair


def plan_of(df) -> str:
    """The physical plan as EXPLAIN prints it."""
    df.createOrReplaceTempView("plan_under_test")
    return df.sparkSession.sql("EXPLAIN SELECT * FROM plan_under_test").first()[0]


def test_extraction_and_repair_have_no_shuffle_and_no_python(spark):
    scripts = corpus(spark, {f"s{i}": one_rule(f"# 规则代码: AM{i:05d}") for i in range(4)})
    repaired = repair.repair_rules(extract.parse_scripts(scripts))
    for df in (extract.parse_scripts(scripts), repaired, repair.assemble_scripts(repaired), audit.audit_codes(repaired)):
        plan = plan_of(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_filter_on_a_parsed_column_parses_once(spark):
    scripts = corpus(spark, {"s": one_rule()})
    parsed = extract.parse_scripts(scripts)
    filtered = extract.explode_rules(parsed).where(F.col("body") != "x").where(F.col("rule_sql") != "y")
    # The close-marker pattern appears once per copy of the parse; a filter pushed
    # into the parse would add copies.
    marker = "=" * 100 + "*/"
    assert plan_of(filtered).count(marker) == plan_of(extract.explode_rules(parsed)).count(marker) > 0


def test_catalog_is_built_inside_each_script_row(spark):
    scripts = corpus(spark, {"s": one_rule(), "t": one_rule()})
    catalogued = render.with_catalog(repair.repair_rules(extract.parse_scripts(scripts)))
    assert "Exchange" not in plan_of(render.rule_catalog(catalogued))
