"""Incremental repair: only scripts touched since the last successful run.

A run reads the greatest watermark of the runs that succeeded (failed and
running runs never count), repairs the scripts whose changes arrived after
it, merges them into the repaired-scripts table (writing the touched scripts
alone, see :mod:`rulebook.streaming.merge`), and only after that table is committed appends its own run record. A crash
before the record is written leaves the old watermark in place, so the next
run redoes the same work and publishes the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebook.operators import extract, feed, repair
from rulebook.sinks.tables import current_folder, publish
from rulebook.streaming.merge import merge_latest

RUN_LOG_SCHEMA = (
    "run_id bigint, started_at timestamp, finished_at timestamp, status string, fix_deadlines boolean, watermark timestamp"
)


def last_watermark(runs: DataFrame):
    """Column holding the greatest watermark of succeeded runs (a scalar subquery)."""
    return runs.where(F.col("status") == "succeeded").agg(F.max("watermark")).scalar()


def touched_repairs(scripts: DataFrame, changes: DataFrame, runs: DataFrame, fix_deadlines: bool = True) -> DataFrame:
    """Per script touched after the last good watermark: deleted flag and repaired text.

    Only touched scripts are parsed. The latest version is chosen first, which
    combines a script's changes where they are read, so the many changes of
    one script never meet in one task.
    """
    w = last_watermark(runs)
    recent = changes.where(w.isNull() | (F.col("received_at") > w))
    touched = recent.select("script_id").distinct()
    current = feed.apply_changes(scripts, changes).join(touched, "script_id", "left_semi")
    repaired = repair.repair_rules(extract.parse_scripts(current.select("script_id", "text")), fix_deadlines=fix_deadlines)
    texts = repaired.select("script_id", F.col("repaired_text"))
    return touched.join(texts, "script_id", "left").select(
        "script_id", F.col("repaired_text").isNull().alias("deleted"), "repaired_text"
    )


def run_incremental_repair(
    scripts: DataFrame,
    changes: DataFrame,
    runs: DataFrame,
    output_root: str,
    run_log_root: str,
    fix_deadlines: bool = True,
) -> DataFrame:
    """One incremental run: upsert and delete in the output table, then log the run.

    ``runs`` is the run log so far (the given table plus records this job
    appended under ``run_log_root``). The run record, whose watermark is the
    latest arrival in the feed, is appended only after the output table is
    committed. An output folder without a committed table is started from
    the repair of the whole current corpus; later runs replace what earlier ones
    wrote. Returns this run's touched rows.
    """
    spark = scripts.sparkSession
    started = dt.datetime.now(dt.timezone.utc)
    head = changes.agg(F.max("received_at").alias("m")).first()["m"]
    result = spark.read.parquet(publish(touched_repairs(scripts, changes, runs, fix_deadlines), f"{output_root}_touched"))
    merged = result
    if current_folder(spark, output_root) is None:
        # No earlier output to update: start the table from the whole current corpus.
        current = feed.apply_changes(scripts, changes).select("script_id", "text")
        repaired = repair.repair_rules(extract.parse_scripts(current), fix_deadlines=fix_deadlines)
        merged = repaired.select("script_id", F.lit(False).alias("deleted"), "repaired_text")
    merge_latest(merged.withColumn("_version", F.lit(started)), output_root, "script_id")
    next_id = runs.agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1).first()[0]
    record = spark.createDataFrame(
        [(next_id, started, dt.datetime.now(dt.timezone.utc), "succeeded", fix_deadlines, head)], RUN_LOG_SCHEMA
    )
    record.coalesce(1).write.mode("append").parquet(run_log_root)
    return result
