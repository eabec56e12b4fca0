"""Streaming jobs over the change feed and landed files.

All of them run as Structured Streaming queries with a checkpoint folder, so
a stopped job resumes where it left off and every input file is processed
by exactly one committed micro-batch.

* Deduplication and per-change findings append to file sinks, whose commit
  log makes the appends exactly-once; deduplication keeps every change id
  seen in state (no watermark), so a copy delivered however late is dropped.
* Hourly counts keep one count per (hour, op) in state and never drop late
  changes; each batch's updated counts are merged into a counts table.
* Current statistics, current repaired scripts, current catalogs and
  landed-file statistics are latest-version tables (:mod:`rulebook.streaming.merge`): each batch
  picks the newest change per script, computes its result for those scripts
  only, and merges by version, so late or repeated changes never override
  newer ones and deletes stay deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulebook.operators import audit, extract, render, repair
from rulebook.sinks.tables import current_folder, publish
from rulebook.sources.landed import content_status, decode_content, script_id_of_path
from rulebook.functions.text import normalize_text
from rulebook.streaming.merge import current_rows, latest_per_key, merge_latest

UPSERT_OPS = ("I", "U")


def _run(writer) -> StreamingQuery:
    """Process everything available now, in as many batches as the source allows, then stop."""
    return writer.trigger(availableNow=True).start()


def change_version() -> Column:
    """Order of changes of one script: event time, then change id; any change beats the start row."""
    return F.struct(F.lit(1).alias("p"), F.col("changed_at").alias("at"), F.col("change_id").alias("id"))


def start_version() -> Column:
    return F.struct(F.lit(0).alias("p"), F.col("updated_at").alias("at"), F.lit(None).cast("bigint").alias("id"))


def dedupe_stream(changes: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append each change once to the Parquet folder ``out``."""
    deduped = changes.dropDuplicates(["change_id"])
    writer = deduped.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    return _run(writer)


def hourly_counts_stream(changes: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Distinct changes per (UTC hour of changed_at, op), merged into the table at ``root``.

    A count only grows, so it is its own version: replaying a batch or
    merging an older count changes nothing.
    """
    counts = (
        changes.dropDuplicates(["change_id"])
        .groupBy(F.window("changed_at", "1 hour").start.alias("window_start"), "op")
        .agg(F.count("*").alias("changes"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("window_start", "op", "changes", F.col("changes").alias("_version"), F.lit(False).alias("deleted"))
        merge_latest(rows, root, ["window_start", "op"], batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _run(writer)


def findings_stream(changes: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append the code and deadline-parameter findings of every distinct I or U change."""
    upserts = changes.dropDuplicates(["change_id"]).where(F.col("op").isin(*UPSERT_OPS))
    repaired = repair.repair_rules(extract.parse_scripts(upserts.select("change_id", "script_id", "text")))
    rules = extract.explode_rules(repaired, "change_id")
    code_kind = audit.code_finding_kind(F.struct(F.col("code_usable"), F.col("renumbered")))
    found = F.filter(
        F.array(
            F.struct(code_kind.alias("kind"), F.col("code").alias("code")),
            F.struct(F.when(F.col("param_changed"), F.lit("param_t1")).alias("kind"), F.col("new_code").alias("code")),
        ),
        lambda f: f["kind"].isNotNull(),
    )
    findings = rules.select("change_id", "script_id", "rule_seq", F.inline(found))
    writer = findings.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    return _run(writer)


def _latest_changes(batch: DataFrame) -> DataFrame:
    """The newest change per script within one batch (duplicates and older rows dropped)."""
    rows = batch.select(
        "script_id",
        change_version().alias("_version"),
        (F.col("op") == "D").alias("deleted"),
        F.col("changed_at").alias("updated_at"),
        "text",
    )
    return latest_per_key(rows, "script_id")


def _with_stats(df: DataFrame) -> DataFrame:
    parsed = extract.parse_scripts(df)
    live = ~F.col("deleted")
    return parsed.select(
        "script_id",
        "_version",
        "deleted",
        "updated_at",
        F.when(live, F.col("n_rules").cast("bigint")).alias("total_rules"),
        F.when(live, audit.active_count(F.col("rules"))).alias("active_rules"),
    )


def _with_repaired_text(df: DataFrame) -> DataFrame:
    repaired = repair.repair_rules(extract.parse_scripts(df))
    return repaired.select(
        "script_id",
        "_version",
        "deleted",
        "updated_at",
        F.when(~F.col("deleted"), F.col("repaired_text")).alias("repaired_text"),
    )


def _with_catalog(df: DataFrame) -> DataFrame:
    catalogued = render.with_catalog(repair.repair_rules(extract.parse_scripts(df)))
    cells = F.flatten(
        F.transform(
            "rules",
            lambda r: F.transform(
                r["cells"],
                lambda c: F.struct(r["rule_seq"].alias("rule_seq"), c["col_pos"].alias("col_pos"), c["key"].alias("key"), c["value"].alias("value")),
            ),
        )
    )
    return catalogued.select("script_id", "_version", "deleted", "updated_at", F.when(~F.col("deleted"), cells).alias("catalog"))


def _current_scripts_stream(
    scripts: DataFrame,
    changes: DataFrame,
    root: str,
    checkpoint: str,
    compute: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    spark = scripts.sparkSession
    if current_folder(spark, root) is None:
        start = scripts.select(
            "script_id", start_version().alias("_version"), F.lit(False).alias("deleted"), "updated_at", "text"
        )
        publish(compute(start), root, batch_id=-1)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_latest(compute(_latest_changes(batch)), root, "script_id", batch_id)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _run(writer)


def rule_stats_stream(scripts: DataFrame, changes: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep every current script's rule statistics in the table at ``root``."""
    return _current_scripts_stream(scripts, changes, root, checkpoint, _with_stats)


def repair_stream(scripts: DataFrame, changes: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep a repaired copy of every current script in the table at ``root``."""
    return _current_scripts_stream(scripts, changes, root, checkpoint, _with_repaired_text)


def catalog_stream(scripts: DataFrame, changes: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep every current script's long rule catalog in the table at ``root``.

    A script's cells are one nested row, so a new version replaces all of its
    cells at once and a delete removes them.
    """
    return _current_scripts_stream(scripts, changes, root, checkpoint, _with_catalog)


def _landed_stats(df: DataFrame) -> DataFrame:
    content = F.col("_version.content")
    status = content_status(content)
    with_text = df.select(
        "script_id",
        "_version",
        "deleted",
        status.alias("status"),
        F.col("_version.modification_time").alias("updated_at"),
        F.octet_length(content).cast("bigint").alias("length"),
        F.when(status == "ok", normalize_text(decode_content(content))).alias("text"),
    )
    parsed = extract.parse_scripts(with_text)
    ok = F.col("status") == "ok"
    return parsed.select(
        "script_id",
        "_version",
        "deleted",
        "status",
        "updated_at",
        "length",
        F.when(ok, F.col("n_rules").cast("bigint")).alias("total_rules"),
        F.when(ok, audit.active_count(F.col("rules"))).alias("active_rules"),
    )


def landed_files_stream(files: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Per landed script id, keep the newest version's statistics in the table at ``root``.

    A version is (modification_time, content); a row with an older time than
    one already seen for its path never replaces it. Files that cannot be read
    are kept there with their status (see :func:`quarantined_files`).
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            script_id_of_path(F.col("path")).alias("script_id"),
            F.struct("modification_time", "content").alias("_version"),
            F.lit(False).alias("deleted"),
        )
        merge_latest(_landed_stats(latest_per_key(rows, "script_id")), root, "script_id", batch_id)

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _run(writer)


def quarantined_files(spark: SparkSession, root: str) -> DataFrame:
    """The landed files whose newest version cannot be read, with the reason."""
    return current_rows(spark, root).where(F.col("status") != "ok").select(
        "script_id", F.col("updated_at").alias("modification_time"), "length", F.col("status").alias("reason")
    )
