"""Repairs: sequential rule codes and the deadline date parameter.

Both repairs edit the rule array inside each script's row, so they add no
shuffle to the parse. The code repair gives every rule with a usable code the
expected code of its position and replaces every literal occurrence of the
old code in that rule's description and body (no word boundaries). The
parameter repair then swaps the T+1 date parameter for the T+2 one in the body
of every rule whose deadline is present and not the standard one. Neither
repair changes the rule's standalone SQL or its other attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebook.functions.text import format_code
from rulebook.operators.extract import _extend, explode_rules, with_sql_entry
from rulebook.settings import DEFAULT_FORMAT, ScriptFormat

PARSED_RULE_FIELDS = [
    "rule_seq",
    "block",
    "description",
    "body",
    "closed",
    "colonless_lines",
    "attrs",
    "key_opens",
    "commented",
    "rule_sql",
    "code",
    "status",
    "deadline",
]


def repair_rules(parsed: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT, fix_deadlines: bool = True) -> DataFrame:
    """Add the repair to every rule of a parsed corpus, and the repaired text.

    New rule fields: ``expected_code``, ``code_usable``, ``renumbered``,
    ``new_code``, ``new_description``, ``coded_body`` (body after the code
    repair), ``new_body``, ``param_changed``, ``new_attrs`` (banner attributes
    with the new code) and ``full_attrs`` (``new_attrs`` plus the 'sql'
    entry). New script column: ``repaired_text``.
    """
    fields = [f for f in parsed.schema["rules"].dataType.elementType.fieldNames()]
    rules = F.col("rules")
    rules, fields = _extend(
        rules,
        fields,
        {
            "expected_code": lambda r: format_code(fmt.code_format, r["rule_seq"]),
            "code_usable": lambda r: r["code"].isNotNull() & (F.length(r["code"]) > 0),
        },
    )
    rules, fields = _extend(rules, fields, {"renumbered": lambda r: r["code_usable"] & (r["code"] != r["expected_code"])})
    rules, fields = _extend(
        rules,
        fields,
        {
            "new_code": lambda r: F.when(r["renumbered"], r["expected_code"]).otherwise(r["code"]),
            "new_description": lambda r: F.when(
                r["renumbered"], F.replace(r["description"], r["code"], r["expected_code"])
            ).otherwise(r["description"]),
            "coded_body": lambda r: F.when(r["renumbered"], F.replace(r["body"], r["code"], r["expected_code"])).otherwise(r["body"]),
            "new_attrs": lambda r: F.transform(
                r["attrs"],
                lambda a: F.when(
                    r["renumbered"] & (a["key"] == F.lit(fmt.code_key)),
                    F.struct(a["key"].alias("key"), r["expected_code"].alias("value")),
                ).otherwise(a),
            ),
        },
    )

    def needs_t2(r: Column) -> Column:
        if not fix_deadlines:
            return F.lit(False)
        return r["deadline"].isNotNull() & (r["deadline"] != F.lit(fmt.standard_deadline))

    rules, fields = _extend(
        rules,
        fields,
        {
            "new_body": lambda r: F.when(
                needs_t2(r), F.replace(r["coded_body"], F.lit(fmt.t1_param), F.lit(fmt.t2_param))
            ).otherwise(r["coded_body"]),
            "full_attrs": lambda r: with_sql_entry(r["new_attrs"], r["rule_sql"], fmt),
        },
    )
    rules, fields = _extend(rules, fields, {"param_changed": lambda r: r["new_body"] != r["coded_body"]})
    out = parsed.withColumn("rules", rules)
    pieces = F.transform("rules", lambda r: F.concat(r["new_description"], F.lit("\n"), r["new_body"], F.lit("\n\n")))
    repaired = F.when(F.col("n_rules") == 0, F.col("text")).otherwise(
        F.concat(F.col("header"), F.array_join(pieces, ""), F.coalesce(F.col("tail"), F.lit("")))
    )
    return out.withColumn("repaired_text", repaired)


def renumber_codes(repaired: DataFrame) -> DataFrame:
    """Per rule: the code after renumbering and the renumbered banner and body."""
    return explode_rules(repaired).select(
        "script_id",
        "rule_seq",
        F.col("new_code").alias("code"),
        F.col("new_description").alias("description"),
        F.col("coded_body").alias("body"),
    )


def fix_deadline_params(repaired: DataFrame) -> DataFrame:
    """Per rule: the body after both repairs and whether the parameter changed."""
    return explode_rules(repaired).select("script_id", "rule_seq", F.col("new_body").alias("body"), F.col("param_changed").alias("changed"))


def assemble_scripts(repaired: DataFrame) -> DataFrame:
    """Whole repaired scripts: header, repaired rules in order, tail."""
    return repaired.select("script_id", F.col("repaired_text").alias("text"))


def code_remap_table(repaired: DataFrame) -> DataFrame:
    """Old-to-new code of every rule, to re-key results filed under old codes."""
    return explode_rules(repaired).select(
        "script_id",
        "rule_seq",
        F.col("code").alias("old_code"),
        F.col("new_code"),
        F.col("renumbered").alias("changed"),
    )
