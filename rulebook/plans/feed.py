"""Jobs and reports over the change feed and the repair run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebook.functions.time import utc_day
from rulebook.operators import audit, extract, feed, gate, lineage, repair
from rulebook.plans import incremental
from rulebook.sources.tables import read_table, spread
from rulebook.sinks.tables import job_folder, publish, publishing, work_root

# Instant of the time-travel report.
AS_OF_INSTANT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def read_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "script_changes").select(*feed.FEED_COLUMNS), "change_id")


def read_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "scripts").select("script_id", "text", "updated_at"), "script_id")


def read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "repair_runs")


def dedupe_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated feed and return it; a rerun publishes the same rows."""
    root = job_folder(spark, "deduped_feed", tables_dir)
    return spark.read.parquet(publish(feed.dedupe_feed(read_changes(spark, tables_dir)), root))


def compact_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the compacted feed (last change per script) and return it."""
    root = job_folder(spark, "compacted_feed", tables_dir)
    return spark.read.parquet(publish(feed.compact_feed(read_changes(spark, tables_dir)), root))


def apply_script_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole feed into the corpus table; return the current scripts."""
    root = job_folder(spark, "current_corpus", tables_dir)
    return spark.read.parquet(publish(feed.apply_changes(read_scripts(spark, tables_dir), read_changes(spark, tables_dir)), root))


def current_scripts_as_of(spark: SparkSession, tables_dir: str, instant: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    changes = feed.changes_as_of(read_changes(spark, tables_dir), instant)
    return feed.apply_changes(read_scripts(spark, tables_dir), changes)


def late_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.late_changes(read_changes(spark, tables_dir))


def change_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.change_counts_daily(read_changes(spark, tables_dir))


def most_changed_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.most_changed_scripts(read_changes(spark, tables_dir))


def author_edit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.author_edit_sessions(read_changes(spark, tables_dir))


def run_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.run_log_summary(read_runs(spark, tables_dir), read_changes(spark, tables_dir))


def change_findings(changes: DataFrame) -> DataFrame:
    """Per I or U change: rule statistics and finding counts of its text."""
    upserts = changes.where(F.col("op").isin(*feed.UPSERT_OPS)).select("change_id", "script_id", "text")
    repaired = repair.repair_rules(extract.parse_scripts(upserts))
    s = audit.script_summary(repaired)
    return repaired.select(
        "change_id",
        "script_id",
        s["total_rules"].alias("total"),
        s["active_rules"].alias("active"),
        (s["code_findings"] + s["param_findings"]).alias("findings"),
    )


def author_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes = read_changes(spark, tables_dir)
    per_change = change_findings(feed.dedupe_feed(changes))
    return feed.author_change_summary(changes, per_change)


def _version_stats(df: DataFrame) -> DataFrame:
    """Rule statistics and per-rule statuses of texts (null text counts as empty)."""
    parsed = extract.parse_scripts(df)
    return parsed.select(
        *[c for c in df.columns if c != "text"],
        F.col("n_rules").cast("bigint").alias("total"),
        audit.active_count(F.col("rules")).alias("active"),
        F.transform("rules", lambda r: r["status"]).alias("statuses"),
    )


def _chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version with its predecessor's statistics.

    The per-version statistics are small (counts and one status per rule) and
    are read several times by the chunked window, so they are checkpointed to
    the shared folder once instead of parsing every text again per read.
    """
    work_root(spark)
    scripts = _version_stats(read_scripts(spark, tables_dir).select("script_id", "text")).checkpoint()
    changes = _version_stats(
        feed.dedupe_feed(read_changes(spark, tables_dir)).select("change_id", "script_id", "op", "changed_at", "text")
    ).checkpoint()
    return feed.version_chain(scripts, changes, ["total", "active", "statuses"])


def version_rule_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per I or U change: rule counts before and after, against the previous version."""
    chain = _chain(spark, tables_dir).where(F.col("change_id").isNotNull() & F.col("op").isin(*feed.UPSERT_OPS))
    prev_total = F.when(F.col("has_prev"), F.col("prev_total"))
    prev_active = F.when(F.col("has_prev"), F.col("prev_active"))
    return chain.select(
        "change_id",
        "script_id",
        prev_total.alias("prev_total"),
        prev_active.alias("prev_active"),
        "total",
        "active",
        (F.col("total") - prev_total).alias("delta_total"),
        (F.col("active") - prev_active).alias("delta_active"),
    )


def status_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule status flips between consecutive versions of each script."""
    chain = _chain(spark, tables_dir).where(F.col("change_id").isNotNull() & F.col("op").isin(*feed.UPSERT_OPS) & F.col("has_prev"))
    n = F.least(F.size("statuses"), F.size("prev_statuses"))
    pairs = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.struct(
            i.cast("int").alias("rule_seq"),
            F.element_at("prev_statuses", i).alias("old_status"),
            F.element_at("statuses", i).alias("new_status"),
        ),
    )
    flips = F.filter(F.when(n > 0, pairs).otherwise(F.array()), lambda p: ~p["old_status"].eqNullSafe(p["new_status"]))
    return chain.select("script_id", "change_id", "changed_at", F.inline(flips))


def rule_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every rule standing today, the change and author that brought in its present SQL.

    Each version is parsed once; of its rules only digests are kept.
    """
    work_root(spark)
    scripts = lineage.rule_keys(read_scripts(spark, tables_dir).select("script_id", "text")).checkpoint()
    changes = feed.dedupe_feed(read_changes(spark, tables_dir)).drop("received_at")
    return lineage.rule_origins(scripts, lineage.rule_keys(changes).checkpoint())


def rule_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the past of every rule with its periods, to read an audit result of any day beside the rule of that day."""
    root = job_folder(spark, "rule_history", tables_dir)
    scripts = lineage.standing_rules(read_scripts(spark, tables_dir).select("script_id", "text")).checkpoint()
    # Of several changes to a script at one instant only the last ever stood.
    last = read_changes(spark, tables_dir).groupBy("script_id", "changed_at").agg(F.max_by(F.struct("change_id", "op", "text"), "change_id").alias("c"))
    changes = lineage.standing_rules(last.select("script_id", "changed_at", "c.*")).checkpoint()
    return spark.read.parquet(publish(lineage.rule_history(scripts, changes), root))


def text_summary(df: DataFrame, *keys: str) -> DataFrame:
    """Per row with text: rule counts and finding counts after the full repair."""
    repaired = repair.repair_rules(extract.parse_scripts(df.select(*keys, "text")))
    s = audit.script_summary(repaired)
    return repaired.select(
        *keys,
        s["total_rules"].alias("total"),
        s["active_rules"].alias("active"),
        s["code_findings"].alias("code_findings"),
        s["param_findings"].alias("param_findings"),
    )


STAT_FIELDS = ("scripts", "total", "active", "codes")


def stats_as_of_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rule totals as of each successful run's watermark.

    Each distinct change is parsed once. A change belongs to the first
    watermark that covers its arrival (its bucket). Per script, the winning
    version after each bucket is a running ``max_by`` over the buckets that
    script has (at most one row per run), and the totals per run are the
    corpus totals plus the cumulative per-bucket differences. The feed is
    read once, not once per run.
    """
    runs = read_runs(spark, tables_dir).where(F.col("status") == "succeeded").select("run_id", "watermark")
    # The run log has one row per run, a small table; its watermarks become literals.
    marks = sorted({r["watermark"] for r in runs.select("watermark").collect() if r["watermark"] is not None})
    mark_array = F.array(*[F.lit(m) for m in marks]) if marks else F.array().cast("array<timestamp>")

    changes = feed.dedupe_feed(read_changes(spark, tables_dir)).where(
        F.size(F.filter(mark_array, lambda m: m < F.col("received_at"))) < len(marks)
    )
    summary = text_summary(changes.where(F.col("op").isin(*feed.UPSERT_OPS)), "change_id")
    live = F.col("op") != "D"
    per_change = changes.select(
        "change_id", "script_id", "op", "changed_at", F.size(F.filter(mark_array, lambda m: m < F.col("received_at"))).alias("bucket")
    ).join(summary, "change_id", "left")
    value = F.struct(
        live.cast("bigint").alias("scripts"),
        F.when(live, F.col("total")).otherwise(0).cast("bigint").alias("total"),
        F.when(live, F.col("active")).otherwise(0).cast("bigint").alias("active"),
        F.when(live, F.col("code_findings")).otherwise(0).cast("bigint").alias("codes"),
    )
    version = F.struct("changed_at", "change_id")
    per_bucket = per_change.groupBy("script_id", "bucket").agg(F.max_by(F.struct(version.alias("v"), value.alias("x")), version).alias("w"))

    upto = Window.partitionBy("script_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_bucket.withColumn("best", F.max_by("w", "w.v").over(upto))
    running = running.withColumn("prev", F.lag("best").over(Window.partitionBy("script_id").orderBy("bucket")))

    work_root(spark)
    base = text_summary(read_scripts(spark, tables_dir), "script_id").select(
        "script_id",
        F.struct(
            F.lit(1).cast("bigint").alias("scripts"),
            F.col("total"),
            F.col("active"),
            F.col("code_findings").alias("codes"),
        ).alias("base"),
    ).checkpoint()
    zero = F.struct(*[F.lit(0).cast("bigint").alias(f) for f in STAT_FIELDS])
    before = F.coalesce(F.col("prev.x"), F.col("base"), zero)
    deltas = (
        running.join(base, "script_id", "left")
        .select("bucket", *[(F.col("best.x")[f] - before[f]).alias(f) for f in STAT_FIELDS])
        .groupBy("bucket")
        .agg(*[F.sum(f).alias(f) for f in STAT_FIELDS])
    )
    base_totals = base.agg(*[F.sum(F.col("base")[f]).alias(f) for f in STAT_FIELDS])
    buckets = spark.createDataFrame([(i, m) for i, m in enumerate(marks)], "bucket int, watermark timestamp")
    # One row per distinct watermark of the run log: a bounded table, summed in order in one task.
    cum = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = buckets.join(deltas, "bucket", "left").select(
        "watermark",
        *[
            (F.coalesce(base_totals.select(f).scalar(), F.lit(0)) + F.sum(F.coalesce(f, F.lit(0))).over(cum)).cast("bigint").alias(f)
            for f in STAT_FIELDS
        ],
    )
    return runs.join(totals, "watermark").select(
        "run_id",
        "watermark",
        "scripts",
        F.col("total").alias("total_rules"),
        F.col("active").alias("active_rules"),
        F.col("codes").alias("code_findings"),
    )


def incremental_repair_since_last_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair only scripts touched by changes received after the last good run's watermark.

    Upserts and deletes them in a repaired-scripts table, then appends this
    run's record to the run log; returns the touched scripts.
    """
    root = job_folder(spark, "incremental_repair", tables_dir)
    return incremental.run_incremental_repair(
        read_scripts(spark, tables_dir),
        read_changes(spark, tables_dir),
        read_runs(spark, tables_dir),
        f"{root}/current_scripts",
        f"{root}/run_log",
    )


def repair_runs_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired corpus that each successful run should have published: ``run_id, script_id, repaired_text``.

    A run sees the changes received up to its watermark; without one, only the
    corpus table. Every version of a script that some run sees is repaired once
    per deadline setting and then given to all runs that see it.
    """
    runs = read_runs(spark, tables_dir).where(F.col("status") == "succeeded")
    # The run log has one row per run, a small table; its watermarks become literals.
    marks = sorted(r["watermark"] for r in runs.select("watermark").where("watermark is not null").distinct().collect())
    mark_array = F.array(*[F.lit(m) for m in marks]) if marks else F.array().cast("array<timestamp>")
    runs = runs.select("run_id", "fix_deadlines", F.size(F.filter(mark_array, lambda m: m <= F.col("watermark"))).alias("mark"))

    # A row counts from the first watermark that covers its arrival; the corpus table from the start.
    first = (F.size(F.filter(mark_array, lambda m: m < F.col("received_at"))) + 1).alias("mark")
    order = F.struct(F.lit(1).alias("p"), F.col("changed_at").alias("at"), F.col("change_id").alias("id")).alias("v")
    start = F.struct(F.lit(0).alias("p"), F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("bigint").alias("id")).alias("v")
    base = read_scripts(spark, tables_dir).select("script_id", F.lit(0).alias("mark"), start, F.struct(F.lit("I").alias("op"), "text").alias("x"))
    changes = read_changes(spark, tables_dir).select("script_id", first, order, F.struct("op", "text").alias("x")).where(F.col("mark") <= len(marks))
    newest = base.unionByName(changes).groupBy("script_id", "mark").agg(F.max("v").alias("v"), F.max_by("x", "v").alias("x"))

    # At most one row per script and watermark, so a script's rows stay few however often it changes.
    by_mark = Window.partitionBy("script_id").orderBy("mark")
    standing = newest.select(
        "script_id",
        F.max_by("x", "v").over(by_mark.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("x"),
        F.col("mark").alias("since"),
        F.coalesce(F.lead("mark").over(by_mark) - 1, F.lit(len(marks))).alias("until"),
    )
    work_root(spark)
    versions = standing.where(F.col("x.op") != "D").select("script_id", "since", "until", "x.text").checkpoint()
    parsed = extract.parse_scripts(versions)
    repaired = [
        repair.repair_rules(parsed, fix_deadlines=fix).select("script_id", F.explode(F.sequence("since", "until")).alias("mark"), F.lit(fix).alias("fix_deadlines"), "repaired_text")
        for fix in (True, False)
    ]
    return repaired[0].unionAll(repaired[1]).join(runs, ["mark", "fix_deadlines"]).select("run_id", "script_id", "repaired_text")


def daily_script_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per script and UTC day of changes: its state at the end of that day.

    The day's last change (changed_at, then change_id; redelivered rows once)
    decides: a delete gives deleted true and zeros; otherwise the rule count
    and the code and deadline-parameter findings of that version's text.
    Only the winning version of each (script, day) is parsed; the winner is
    chosen with ``max_by``, combined on the map side, so a script changed very
    often still sends one row per input partition and day.
    """
    changes = feed.dedupe_feed(read_changes(spark, tables_dir)).withColumn("day", utc_day(F.col("changed_at")))
    version = F.struct("changed_at", "change_id")
    last = changes.groupBy("script_id", "day").agg(
        F.count("*").cast("bigint").alias("changes"),
        F.max_by(F.struct("op", "text"), version).alias("_last"),
    )
    live = last.select("script_id", "day", "changes", (F.col("_last.op") == "D").alias("deleted"), F.col("_last.text").alias("text"))
    summary = text_summary(live.withColumn("_key", F.struct("script_id", "day")), "_key", "changes", "deleted")
    dead = F.col("deleted")
    return summary.select(
        F.col("_key.script_id").alias("script_id"),
        F.col("_key.day").alias("day"),
        "changes",
        "deleted",
        F.when(dead, F.lit(0)).otherwise(F.col("total")).cast("bigint").alias("total_rules"),
        F.when(dead, F.lit(0)).otherwise(F.col("code_findings")).cast("bigint").alias("code_findings"),
        F.when(dead, F.lit(0)).otherwise(F.col("param_findings")).cast("bigint").alias("param_findings"),
    )


def gate_script_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Let only changes into the corpus that do not make a script worse.

    Publishes together the verdicts, the corpus made of the accepted changes,
    and the changes held back for review with their findings.
    """
    root = job_folder(spark, "gate_script_changes", tables_dir)
    scripts, changes = read_scripts(spark, tables_dir), feed.dedupe_feed(read_changes(spark, tables_dir))
    counted = lambda df, *keys: text_summary(df, *keys).withColumn("findings", F.col("code_findings") + F.col("param_findings")).checkpoint()
    with publishing(spark, root) as write:
        verdicts = gate.gate_changes(counted(scripts, "script_id"), counted(changes, "script_id", "change_id", "op", "changed_at"))
        verdicts = spark.read.parquet(write(verdicts, "verdicts"))
        write(feed.apply_changes(scripts, changes.join(verdicts.where("accepted"), ["change_id", "script_id"], "left_semi")), "corpus")
        held = verdicts.where("not accepted").select("change_id", "findings", "standing_findings")
        write(changes.join(held, "change_id"), "held_back")
    return verdicts
