"""The change feed: deduplication, merging into the corpus, time travel, reports.

Feed rows are changes to scripts: ``I`` insert, ``U`` update (both upserts
with the full new text) and ``D`` delete. A change may be delivered twice;
rows with one ``change_id`` are identical. Changes apply in event order
(``changed_at``, then ``change_id``), whatever their arrival order.

Choosing the latest change per script uses ``max_by`` aggregates, which Spark
pre-aggregates on the map side: a script that receives a large share of all
changes sends one row per input partition through the shuffle, not all of
its changes. Ordered per-key reports use the chunked windows of
:mod:`rulebook.functions.windows` for the same reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulebook.functions.time import utc_day
from rulebook.functions.windows import fill_forward_by_chunks, lag_by_chunks, suffix_min_by_chunks

FEED_COLUMNS = ["change_id", "script_id", "op", "text", "author", "changed_at", "received_at"]
UPSERT_OPS = ("I", "U")


def dedupe_feed(changes: DataFrame) -> DataFrame:
    """One row per change: redelivered copies dropped."""
    return changes.select(*FEED_COLUMNS).dropDuplicates(["change_id"])


def _event_order() -> Column:
    return F.struct(F.col("changed_at"), F.col("change_id"))


def last_versions(scripts: DataFrame, changes: DataFrame) -> DataFrame:
    """The deciding version of every script: ``script_id, op, text, updated_at, source``.

    The last change decides, whatever it is; ``D`` means that the script is gone
    since ``updated_at``. ``source`` is 'change', or 'table' without changes.
    Redelivered rows need no separate pass: copies tie and give one winner.
    """
    base = scripts.select(
        "script_id",
        F.struct(F.lit(0).alias("p"), F.col("updated_at").alias("at"), F.lit(None).cast("bigint").alias("id")).alias("_v"),
        F.struct(F.lit("I").alias("op"), F.col("text"), F.col("updated_at"), F.lit("table").alias("source")).alias("_row"),
    )
    feed = changes.select(
        "script_id",
        F.struct(F.lit(1).alias("p"), F.col("changed_at").alias("at"), F.col("change_id").alias("id")).alias("_v"),
        F.struct(F.col("op"), F.col("text"), F.col("changed_at").alias("updated_at"), F.lit("change").alias("source")).alias("_row"),
    )
    return base.unionByName(feed).groupBy("script_id").agg(F.max_by("_row", "_v").alias("_row")).select("script_id", "_row.*")


def apply_changes(scripts: DataFrame, changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The corpus after the feed: the last change of each script decides.

    ``D`` removes the script; ``I`` and ``U`` set its text and ``updated_at``
    to the change's ``changed_at``. Scripts without changes keep their row.
    ``keep`` names further corpus columns to carry for scripts that existed;
    they are null for scripts that exist only through the feed.
    """
    out = last_versions(scripts, changes).where(F.col("op") != "D").select("script_id", "text", "updated_at")
    if keep:
        out = out.join(scripts.select("script_id", *keep), "script_id", "left")
    return out


def changes_as_of(changes: DataFrame, instant: dt.datetime) -> DataFrame:
    """Changes made (event time) up to and including ``instant``."""
    return changes.where(F.col("changed_at") <= F.lit(instant))


def changes_received_by(changes: DataFrame, watermark: Column | dt.datetime) -> DataFrame:
    """Changes the feed had delivered up to and including ``watermark``."""
    return changes.where(F.col("received_at") <= (watermark if isinstance(watermark, Column) else F.lit(watermark)))


def compact_feed(changes: DataFrame) -> DataFrame:
    """Last change per script, whatever its op: a log-compacted snapshot."""
    row = F.struct(*[F.col(c) for c in FEED_COLUMNS if c != "script_id"])
    latest = changes.groupBy("script_id").agg(F.max_by(row, _event_order()).alias("_r"))
    return latest.select("script_id", *[F.col(f"_r.{c}").alias(c) for c in FEED_COLUMNS if c != "script_id"])


def change_counts_daily(changes: DataFrame) -> DataFrame:
    """Distinct changes, scripts and authors per event-time UTC day and op (any session time zone)."""
    d = changes.select("change_id", "script_id", "op", "author", utc_day(F.col("changed_at")).alias("day")).dropDuplicates(["change_id"])
    return d.groupBy("day", "op").agg(
        F.count("*").alias("changes"),
        F.countDistinct("script_id").alias("scripts"),
        F.countDistinct("author").alias("authors"),
    )


def most_changed_scripts(changes: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` scripts with the most distinct changes (ties to the smaller id)."""
    d = changes.select("change_id", "script_id", "op", "author", "changed_at").dropDuplicates(["change_id"])
    per = d.groupBy("script_id").agg(
        F.count("*").alias("changes"),
        F.countDistinct("author").alias("authors"),
        F.count_if(F.col("op") == "D").alias("deletes"),
        F.max("changed_at").alias("last_changed_at"),
    )
    ranked = per.orderBy(F.col("changes").desc(), F.col("script_id")).limit(top)
    # The limit leaves at most ``top`` rows, so numbering them in one task is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("script_id")))
    return ranked.select(rank.cast("int").alias("rank"), "script_id", "changes", "authors", "deletes", "last_changed_at")


def late_changes(changes: DataFrame, lateness: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Changes delivered more than ``lateness`` after they were made.

    ``overtaken`` is true when a later change of the same script (event order)
    was delivered earlier. Computed per (script, day of change) with a carried
    minimum, so a script with a large share of the feed is split over days.
    """
    d = changes.select("change_id", "script_id", "changed_at", "received_at").dropDuplicates(["change_id"])
    d = d.withColumn("_day", F.to_date("changed_at"))
    d = suffix_min_by_chunks(d, "script_id", "_day", ["changed_at", "change_id"], "received_at", "_later_min_received")
    delay_us = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return d.where(delay_us > F.lit(int(lateness.total_seconds() * 1_000_000))).select(
        "change_id",
        "script_id",
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        F.coalesce(F.col("_later_min_received") < F.col("received_at"), F.lit(False)).alias("overtaken"),
    )


def author_edit_sessions(changes: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Editing sessions per author: a gap over ``gap`` between changes starts a new one."""
    d = (
        changes.where(F.col("author").isNotNull())
        .select("change_id", "script_id", "author", "changed_at")
        .dropDuplicates(["change_id"])
        .withColumn("_day", F.to_date("changed_at"))
    )
    order = ["changed_at", "change_id"]
    d = lag_by_chunks(d, "author", "_day", order, ["changed_at"])
    gap_us = int(gap.total_seconds() * 1_000_000)
    starts = F.col("prev_changed_at").isNull() | ((F.unix_micros("changed_at") - F.unix_micros("prev_changed_at")) > F.lit(gap_us))
    d = d.withColumn("_start", F.when(starts, F.col("changed_at")))
    d = fill_forward_by_chunks(d, "author", "_day", order, "_start", "session_start")
    per_script = d.groupBy("author", "session_start", "script_id").agg(
        F.count("*").alias("_n"), F.min("changed_at").alias("_first"), F.max("changed_at").alias("_last")
    )
    return per_script.groupBy("author", "session_start").agg(
        F.max("_last").alias("session_end"),
        F.sum("_n").alias("changes"),
        F.count("*").alias("scripts"),
    )


def author_change_summary(changes: DataFrame, findings_per_change: DataFrame) -> DataFrame:
    """Per author: distinct changes, scripts touched, deletes and findings introduced.

    ``findings_per_change`` has ``change_id`` and ``findings`` for I and U
    changes (one row per change).
    """
    d = changes.select("change_id", "script_id", "op", "author").dropDuplicates(["change_id"])
    d = d.join(findings_per_change.select("change_id", "findings"), "change_id", "left")
    per_script = d.groupBy("author", "script_id").agg(
        F.count("*").alias("_n"),
        F.count_if(F.col("op") == "D").alias("_d"),
        F.sum(F.when(F.col("op").isin(*UPSERT_OPS), F.coalesce("findings", F.lit(0))).otherwise(0)).alias("_f"),
    )
    return per_script.groupBy("author").agg(
        F.sum("_n").cast("bigint").alias("changes"),
        F.count("*").cast("bigint").alias("scripts"),
        F.sum("_d").cast("bigint").alias("deletes"),
        F.sum("_f").cast("bigint").alias("findings"),
    )


def version_chain(scripts: DataFrame, changes: DataFrame, carry: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Every version of every script with the carried columns of its predecessor.

    Versions are the corpus row (if any) then the distinct changes in event
    order; a delete ends the chain, so the version after it has none.
    ``scripts`` and ``changes`` must already hold the ``carry`` columns, and
    those in ``keep``, which stay with their own version.
    ``has_prev`` tells whether a predecessor exists.
    """
    base = scripts.select(
        "script_id",
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit("I").alias("op"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(0).alias("_p"),
        F.make_date(F.lit(1), F.lit(1), F.lit(1)).alias("_day"),
        *carry,
        *keep,
    )
    feed = changes.select(
        "script_id", "change_id", "op", "changed_at", F.lit(1).alias("_p"), F.to_date("changed_at").alias("_day"), *carry, *keep
    )
    versions = base.unionByName(feed)
    chained = lag_by_chunks(versions, "script_id", "_day", ["_p", "changed_at", "change_id"], ["op", *carry])
    return chained.withColumn("has_prev", F.col("prev_op").isNotNull() & (F.col("prev_op") != "D")).drop("_p", "_day")


def last_successful_run(runs: DataFrame) -> DataFrame:
    """The succeeded run with the greatest watermark (ties to the larger run id); at most one row."""
    ok = runs.where(F.col("status") == "succeeded")
    return ok.agg(F.max_by(F.struct("run_id", "watermark", "started_at"), F.struct("watermark", "run_id")).alias("r")).select("r.*")


def run_log_summary(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Committed progress of the repair run log, failures since, and the gap to the feed head.

    Failed and running runs never count as progress. The watermark and start
    of the last good run enter the other aggregates as scalar subqueries.
    """
    last_ok = last_successful_run(runs)
    watermark = last_ok.select("watermark").scalar()
    started = last_ok.select("started_at").scalar()
    run_id = last_ok.select("run_id").scalar()
    counts = runs.agg(
        F.count_if((F.col("status") == "failed") & (F.col("started_at") > started)).alias("failed_since"),
        F.count_if(F.col("status") == "running").alias("running"),
    )
    pending = changes.where(F.col("received_at") > watermark).agg(F.countDistinct("change_id").alias("pending_changes"))
    return counts.select(
        run_id.alias("last_ok_run"),
        watermark.alias("last_ok_watermark"),
        F.col("failed_since").cast("bigint"),
        F.col("running").cast("bigint"),
        pending.select("pending_changes").scalar().alias("pending_changes"),
    )
