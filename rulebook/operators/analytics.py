"""Corpus reports over parsed rules: counts, distributions, duplicates, samples.

Aggregations are written so Spark can combine them on the map side (counts,
sums, min/max, sketches); distinct counts over a hot key are done in two
steps, first per (key, script) and then per key, so no reducer receives all
rows of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulebook.functions.text import word_pattern
from rulebook.operators.audit import is_active, script_summary
from rulebook.operators.extract import _attr, explode_rules
from rulebook.settings import DEFAULT_FORMAT, ScriptFormat


def exact_duplicate_rules(parsed: DataFrame) -> DataFrame:
    """Rule SQL texts held by at least two rules, with rule and script counts."""
    per_script = explode_rules(parsed).groupBy("rule_sql", "script_id").agg(F.count("*").alias("_n"))
    per_sql = per_script.groupBy("rule_sql").agg(
        F.sum("_n").cast("bigint").alias("rules"),
        F.count("*").cast("bigint").alias("scripts"),
        F.min("script_id").alias("first_script"),
    )
    return per_sql.where(F.col("rules") >= 2)


def approx_distinct_rule_sql(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per system: exact rule count and a HyperLogLog estimate of distinct non-empty SQL."""
    rules = explode_rules(parsed, "system")
    return rules.groupBy("system").agg(
        F.count("*").cast("bigint").alias("rules"),
        F.approx_count_distinct(F.when(F.col("rule_sql") != "", F.col("rule_sql")), rsd).cast("bigint").alias("estimate"),
    )


def rule_size_percentiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per system: approximate median, p90 and p99 of rule SQL length; exact maximum.

    All four are null for a system whose scripts hold no rules.
    """
    rules = parsed.select("system", F.explode_outer(F.transform("rules", lambda r: F.length(r["rule_sql"]))).alias("chars"))
    p = F.percentile_approx("chars", [0.5, 0.9, 0.99], accuracy)
    return rules.groupBy("system").agg(p.alias("_p"), F.max("chars").cast("int").alias("max_chars")).select(
        "system",
        F.col("_p")[0].cast("int").alias("p50"),
        F.col("_p")[1].cast("int").alias("p90"),
        F.col("_p")[2].cast("int").alias("p99"),
        "max_chars",
    )


def attribute_value_top_k(attributes: DataFrame, exclude: tuple[str, ...], k: int = 5) -> DataFrame:
    """Per banner key, its ``k`` most frequent values (ties to the smaller value).

    The filter on the row number lets Spark keep only the top rows per key in
    each partition before the final ranking.
    """
    counts = attributes.where(~F.col("key").isin(*exclude)).groupBy("key", "value").agg(F.count("*").cast("bigint").alias("rules"))
    w = Window.partitionBy("key").orderBy(F.col("rules").desc(), F.col("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select("key", "rank", "value", "rules")


def largest_scripts(parsed: DataFrame, top: int = 20, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """The ``top`` scripts with the most rules (ties to the smaller id)."""
    per = parsed.select(
        "script_id",
        F.col("n_rules").cast("bigint").alias("total_rules"),
        F.size(F.filter("rules", lambda r: is_active(r["status"], fmt))).cast("bigint").alias("active_rules"),
        F.length("text").cast("bigint").alias("chars"),
    )
    best = per.orderBy(F.col("total_rules").desc(), "script_id").limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("total_rules").desc(), "script_id"))
    return best.select(rank.cast("int").alias("rank"), "script_id", "total_rules", "active_rules", "chars")


def rules_mentioning_token(parsed: DataFrame, token: str, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """Rules whose SQL names ``token`` as a whole word, case-insensitive."""
    rules = explode_rules(parsed)
    n = F.size(F.regexp_extract_all("rule_sql", F.lit(word_pattern(token)), 0))
    return (
        rules.select("script_id", "rule_seq", "code", is_active(F.col("status"), fmt).alias("active"), n.cast("int").alias("occurrences"))
        .where(F.col("occurrences") > 0)
    )


def active_rules_by_system(parsed: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """Scripts, rules and active rules per business system."""
    per = parsed.select(
        "system", F.col("n_rules").cast("bigint").alias("t"), F.size(F.filter("rules", lambda r: is_active(r["status"], fmt))).alias("a")
    )
    agg = per.groupBy("system").agg(
        F.count("*").cast("bigint").alias("scripts"),
        F.sum("t").cast("bigint").alias("total_rules"),
        F.sum("a").cast("bigint").alias("active_rules"),
    )
    share = F.when(F.col("total_rules") > 0, F.col("active_rules") / F.col("total_rules"))
    return agg.withColumn("active_share", share.cast("double"))


def active_rules_by_department(parsed: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """Rules and active rules per (department, owner) from the rule banners."""
    rules = explode_rules(parsed).select(
        _attr(F.col("attrs"), fmt.department_key).alias("department"),
        _attr(F.col("attrs"), fmt.owner_key).alias("owner"),
        is_active(F.col("status"), fmt).alias("_active"),
    )
    return rules.groupBy("department", "owner").agg(
        F.count("*").cast("bigint").alias("rules"), F.count_if("_active").cast("bigint").alias("active_rules")
    )


def deadline_distribution(parsed: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """Rules per deadline value, and how many still use the T+1 parameter."""
    rules = explode_rules(parsed).select("deadline", F.col("body").contains(fmt.t1_param).alias("_t1"))
    agg = rules.groupBy("deadline").agg(F.count("*").cast("bigint").alias("rules"), F.count_if("_t1").cast("bigint").alias("t1_rules"))
    return agg.select("deadline", F.coalesce(F.col("deadline") == F.lit(fmt.standard_deadline), F.lit(False)).alias("standard"), "rules", "t1_rules")


def attribute_key_inventory(parsed: DataFrame) -> DataFrame:
    """Banner keys across the corpus: rules, scripts, first-rule scripts, empty values.

    Per-script counts are taken inside each script's row first, so the
    shuffle carries one row per (script, key).
    """
    entries = F.flatten(
        F.transform(
            "rules",
            lambda r: F.transform(
                r["attrs"],
                lambda a: F.struct(a["key"].alias("key"), (r["rule_seq"] == 1).alias("first"), (a["value"] == "").alias("empty")),
            ),
        )
    )
    per_key = F.transform(
        F.array_distinct(F.transform(F.col("_e"), lambda e: e["key"])),
        lambda k: F.struct(
            k.alias("key"),
            F.size(F.filter(F.col("_e"), lambda e: e["key"] == k)).alias("rules"),
            F.exists(F.col("_e"), lambda e: (e["key"] == k) & e["first"]).alias("first"),
            F.size(F.filter(F.col("_e"), lambda e: (e["key"] == k) & e["empty"])).alias("empty"),
        ),
    )
    per_script = parsed.select(entries.alias("_e")).select(F.inline(per_key))
    return per_script.groupBy("key").agg(
        F.sum("rules").cast("bigint").alias("rules"),
        F.count("*").cast("bigint").alias("scripts"),
        F.count_if("first").cast("bigint").alias("first_key_scripts"),
        F.sum("empty").cast("bigint").alias("empty_values"),
    )


def corpus_rule_totals(repaired: DataFrame) -> DataFrame:
    """One row: scripts, scripts with rules, rules, active rules and findings."""
    s = script_summary(repaired)
    per = repaired.select(*[v.alias(k) for k, v in s.items() if k != "text_changed"], F.col("n_rules"))
    return per.agg(
        F.count("*").cast("bigint").alias("scripts"),
        F.count_if(F.col("n_rules") > 0).cast("bigint").alias("scripts_with_rules"),
        F.sum("total_rules").cast("bigint").alias("total_rules"),
        F.sum("active_rules").cast("bigint").alias("active_rules"),
        F.sum("code_findings").cast("bigint").alias("code_findings"),
        F.sum("missing_codes").cast("bigint").alias("missing_codes"),
        F.sum("param_findings").cast("bigint").alias("param_findings"),
    )


def corpus_health_by_system(repaired: DataFrame) -> DataFrame:
    """Per system: scripts, unreadable or empty ones, rules, active rules, findings, changes."""
    s = script_summary(repaired)
    per = repaired.select(
        "system",
        F.col("raw_text").isNull().alias("_null"),
        (F.col("n_rules") == 0).alias("_none"),
        *[v.alias(k) for k, v in s.items()],
    )
    return per.groupBy("system").agg(
        F.count("*").cast("bigint").alias("scripts"),
        F.count_if("_null").cast("bigint").alias("null_text"),
        F.count_if("_none").cast("bigint").alias("no_rules"),
        F.sum("total_rules").cast("bigint").alias("total_rules"),
        F.sum("active_rules").cast("bigint").alias("active_rules"),
        F.sum("code_findings").cast("bigint").alias("code_findings"),
        F.sum("missing_codes").cast("bigint").alias("missing_codes"),
        F.sum("param_findings").cast("bigint").alias("param_findings"),
        F.count_if("text_changed").cast("bigint").alias("scripts_changed"),
    )


def sample_rules(parsed: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each rule kept independently with probability ``fraction``.

    The draw is a hash of (seed, script, rule), so it does not depend on
    partitioning or task order: reruns give identical samples.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("script_id"), F.col("rule_seq")), F.lit(scale))
    rules = explode_rules(parsed, "system")
    return rules.where(draw < F.lit(int(fraction * scale))).select("script_id", "rule_seq", "system", "code", "rule_sql")


def status_of(rules: Column) -> Column:
    """Array of the status values of a rule array, in rule order."""
    return F.transform(rules, lambda r: r["status"])


def findings_by_owner(repaired: DataFrame) -> DataFrame:
    """Per script maintainer (scripts.owner, null its own group): what the repair would change.

    scripts, rules, code findings (all and missing codes), parameter findings
    and scripts whose text the repair changes, so fixes can be routed to the
    people who maintain the scripts. Counts are taken inside each script's
    row first, so the shuffle carries one row per script.
    """
    s = script_summary(repaired)
    per = repaired.select("owner", *[v.alias(k) for k, v in s.items()])
    return per.groupBy("owner").agg(
        F.count("*").cast("bigint").alias("scripts"),
        F.sum("total_rules").cast("bigint").alias("total_rules"),
        F.sum("code_findings").cast("bigint").alias("code_findings"),
        F.sum("missing_codes").cast("bigint").alias("missing_codes"),
        F.sum("param_findings").cast("bigint").alias("param_findings"),
        F.count_if("text_changed").cast("bigint").alias("scripts_to_repair"),
    )
