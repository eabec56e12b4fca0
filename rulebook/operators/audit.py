"""Audits: rule statistics and findings.

Per-script statistics are computed from the rule array inside each row, so
they need no shuffle. Findings are per-rule rows produced by ``inline``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebook.functions.text import count_literal
from rulebook.operators.extract import explode_rules
from rulebook.settings import DEFAULT_FORMAT, ScriptFormat


def is_active(status: Column, fmt: ScriptFormat = DEFAULT_FORMAT) -> Column:
    """A rule is active only when its status value is exactly the active value."""
    return F.coalesce(status == F.lit(fmt.active_status), F.lit(False))


def active_count(rules: Column, fmt: ScriptFormat = DEFAULT_FORMAT) -> Column:
    return F.size(F.filter(rules, lambda r: is_active(r["status"], fmt))).cast("bigint")


def rule_stats(parsed: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """All rules and active rules of every script, scripts without rules included."""
    return parsed.select(
        "script_id",
        F.col("n_rules").cast("bigint").alias("total_rules"),
        active_count(F.col("rules"), fmt).alias("active_rules"),
    )


def code_finding_kind(r: Column) -> Column:
    """'missing_code', 'code_mismatch' or null for a repaired rule struct."""
    return F.when(~r["code_usable"], F.lit("missing_code")).when(r["renumbered"], F.lit("code_mismatch"))


def audit_codes(repaired: DataFrame) -> DataFrame:
    """Rules whose code is missing, empty or not the code of their position."""
    rules = explode_rules(repaired)
    kind = F.when(~F.col("code_usable"), F.lit("missing_code")).when(F.col("renumbered"), F.lit("code_mismatch"))
    return (
        rules.select(
            "script_id",
            "rule_seq",
            kind.alias("kind"),
            F.col("code").alias("actual_code"),
            "expected_code",
        )
        .where(F.col("kind").isNotNull())
    )


def audit_deadlines(repaired: DataFrame) -> DataFrame:
    """Rules whose non-standard deadline made the repair switch to the T+2 parameter.

    Reported under the renumbered code; requires the parameter repair on.
    """
    return (
        explode_rules(repaired)
        .where(F.col("param_changed"))
        .select("script_id", "rule_seq", F.col("new_code").alias("rule_code"), "deadline")
    )


def finding_counts(repaired: DataFrame) -> DataFrame:
    """Per script: code findings, missing codes, parameter findings, parameter changes."""
    rules = F.col("rules")
    return repaired.select(
        "script_id",
        F.size(F.filter(rules, lambda r: ~r["code_usable"] | r["renumbered"])).cast("bigint").alias("code_findings"),
        F.size(F.filter(rules, lambda r: ~r["code_usable"])).cast("bigint").alias("missing_codes"),
        F.size(F.filter(rules, lambda r: r["renumbered"])).cast("bigint").alias("code_changes"),
        F.size(F.filter(rules, lambda r: r["param_changed"])).cast("bigint").alias("param_findings"),
    )


def script_summary(repaired: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> dict[str, Column]:
    """Per-script counters as column expressions over a repaired corpus row."""
    rules = F.col("rules")
    return {
        "total_rules": F.col("n_rules").cast("bigint"),
        "active_rules": active_count(rules, fmt),
        "code_findings": F.size(F.filter(rules, lambda r: ~r["code_usable"] | r["renumbered"])).cast("bigint"),
        "missing_codes": F.size(F.filter(rules, lambda r: ~r["code_usable"])).cast("bigint"),
        "code_changes": F.size(F.filter(rules, lambda r: r["renumbered"])).cast("bigint"),
        "param_findings": F.size(F.filter(rules, lambda r: r["param_changed"])).cast("bigint"),
        "text_changed": (F.col("n_rules") > 0) & (F.col("repaired_text") != F.col("text")),
    }


def repair_diff(repaired: DataFrame) -> DataFrame:
    """Per script, what the repair changed."""
    s = script_summary(repaired)
    return repaired.select(
        "script_id",
        s["code_changes"].alias("code_changes"),
        s["missing_codes"].alias("missing_codes"),
        s["param_findings"].alias("param_changes"),
        s["text_changed"].alias("text_changed"),
    )


def status_value_anomalies(parsed: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """Rules whose status is absent or neither exactly the active nor the inactive value."""
    ok = F.col("status").isin(fmt.active_status, fmt.inactive_status)
    return (
        explode_rules(parsed)
        .where(F.col("status").isNull() | ~ok)
        .select("script_id", "rule_seq", "code", "status")
    )


def disabled_body_status_mismatch(parsed: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """Rules whose status disagrees with whether their SQL is commented out."""
    rules = explode_rules(parsed)
    active = is_active(F.col("status"), fmt)
    kind = F.when(active & F.col("commented"), F.lit("active_but_commented")).when(
        ~active & ~F.col("commented") & (F.col("status") == F.lit(fmt.inactive_status)), F.lit("inactive_but_live")
    )
    return rules.select("script_id", "rule_seq", "code", kind.alias("kind")).where(F.col("kind").isNotNull())


def reverse_param_report(parsed: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """Rules with the standard deadline whose body uses the T+2 parameter."""
    return (
        explode_rules(parsed)
        .where((F.col("deadline") == F.lit(fmt.standard_deadline)) & F.col("body").contains(fmt.t2_param))
        .select("script_id", "rule_seq", "code", count_literal(F.col("body"), fmt.t2_param).cast("int").alias("t2_count"))
    )


def duplicate_codes_in_script(parsed: DataFrame) -> DataFrame:
    """Non-empty codes held by two or more rules of one script, before repair.

    Grouping happens inside each script's row (an array aggregate), so even a
    script with a very large number of rules needs no shuffle.
    """
    codes = F.filter(
        F.transform("rules", lambda r: F.struct(r["code"].alias("code"), r["rule_seq"].alias("rule_seq"))),
        lambda x: x["code"].isNotNull() & (F.length(x["code"]) > 0),
    )
    per_code = F.transform(
        F.array_distinct(F.transform(codes, lambda x: x["code"])),
        lambda c: F.struct(
            c.alias("code"),
            F.array_sort(F.transform(F.filter(codes, lambda x: x["code"] == c), lambda x: x["rule_seq"])).alias("rule_seqs"),
        ),
    )
    return (
        parsed.select("script_id", F.inline(per_code))
        .where(F.size("rule_seqs") >= 2)
        .select("script_id", "code", F.size("rule_seqs").cast("bigint").alias("occurrences"), "rule_seqs")
    )


def script_lint(parsed: DataFrame) -> DataFrame:
    """Structural problems of every script that make extraction surprising."""
    rules = F.col("rules")
    raw = F.coalesce(F.col("raw_text"), F.lit(""))
    return parsed.select(
        "script_id",
        raw.startswith("\ufeff").alias("has_bom"),
        (F.instr(raw, "\r") > 0).alias("has_cr"),
        (F.col("n_rules") == 0).alias("no_rules"),
        ((F.col("n_rules") > 0) & F.col("tail").isNull()).alias("no_tail"),
        F.size(F.filter(rules, lambda r: ~r["closed"])).cast("bigint").alias("unclosed_rules"),
        F.aggregate(
            rules,
            F.lit(0).cast("bigint"),
            lambda acc, r: acc + F.size(F.filter(r["attrs"], lambda a: F.instr(a["key"], "\uff1a") > 0)),
        ).alias("fullwidth_keys"),
        F.aggregate(rules, F.lit(0).cast("bigint"), lambda acc, r: acc + r["colonless_lines"]).alias("colonless_hash_lines"),
        F.size(F.filter(rules, lambda r: r["key_opens"] > F.size(r["attrs"]))).cast("bigint").alias("repeated_keys"),
    )


def scripts_without_rules(parsed: DataFrame) -> DataFrame:
    """Scripts with no rule at all: null, empty or without any open marker."""
    kind = F.when(F.col("raw_text").isNull(), F.lit("null")).when(F.col("text") == "", F.lit("empty")).otherwise(F.lit("no_rule_marker"))
    return parsed.where(F.col("n_rules") == 0).select("script_id", kind.alias("kind"), F.length("text").cast("int").alias("chars"))
