"""Small helpers shared by the tests: build a corpus from Python strings and run the parse."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rulebook.operators import extract, render, repair

OPEN = "/*" + "=" * 100
CLOSE = "=" * 100 + "*/"


def corpus(spark: SparkSession, texts: dict[str, str | None]):
    rows = [(k, v) for k, v in texts.items()]
    return spark.createDataFrame(rows, "script_id string, text string")


def one_rule(banner: str = "# 规则代码: AM00001", body: str = "x") -> str:
    """A script holding one rule with the given banner lines and body."""
    return f"{OPEN}\n{banner}\n{CLOSE}\n{body}\n"


def parse_one(spark: SparkSession, text: str | None, fix_deadlines: bool = True) -> dict:
    """Parse, repair and catalog one script; return its row as plain Python values."""
    df = corpus(spark, {"s": text})
    repaired = render.with_catalog(repair.repair_rules(extract.parse_scripts(df), fix_deadlines=fix_deadlines))
    row = repaired.collect()[0].asDict(recursive=True)
    for r in row["rules"]:
        r["attrs"] = [(a["key"], a["value"]) for a in r["attrs"]]
        r["full_attrs"] = [(a["key"], a["value"]) for a in r["full_attrs"]]
    return row
