"""Streaming jobs over the given tables: the feed and landed listings read as file streams.

Each job reads its table's file from the tables folder as a stream source,
runs until everything available is processed, and returns what its output
table holds then. Outputs and checkpoints live under the session's shared
folder (``spark.checkpoint.dir``), in one lasting folder per job and state of the
table's file: running a job again resumes it, and a replaced file, which a stream would
not read a second time under its old name, is processed from its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebook.plans.feed import read_scripts
from rulebook.sinks.tables import job_folder
from rulebook.sources.tables import file_version
from rulebook.streaming import jobs
from rulebook.streaming.merge import current_rows
from rulebook.streaming.sources import read_feed_stream, read_landed_table_stream, table_pattern, use_rocksdb_state

FEED_FILE = "script_changes.parquet"
FILES_FILE = "script_files.parquet"


def stream_folder(spark: SparkSession, job: str, tables_dir: str, file: str) -> str:
    return job_folder(spark, job, f"{tables_dir}@{file_version(spark, f'{tables_dir.rstrip('/')}/{file}')}")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_stream(spark, table_pattern(tables_dir, FEED_FILE), glob="*")


def _scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_scripts(spark, tables_dir)


def stream_dedupe_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_rocksdb_state(spark)
    root = stream_folder(spark, "stream_dedupe_change_feed", tables_dir, FEED_FILE)
    jobs.dedupe_stream(_feed(spark, tables_dir), f"{root}/feed", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/feed")


def stream_change_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_rocksdb_state(spark)
    root = stream_folder(spark, "stream_change_counts_hourly", tables_dir, FEED_FILE)
    jobs.hourly_counts_stream(_feed(spark, tables_dir), f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return current_rows(spark, f"{root}/counts").select("window_start", "op", "changes")


def stream_findings_per_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_rocksdb_state(spark)
    root = stream_folder(spark, "stream_findings_per_change", tables_dir, FEED_FILE)
    jobs.findings_stream(_feed(spark, tables_dir), f"{root}/findings", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/findings")


def stream_rule_stats_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = stream_folder(spark, "stream_rule_stats_latest", tables_dir, FEED_FILE)
    query = jobs.rule_stats_stream(_scripts(spark, tables_dir), _feed(spark, tables_dir), f"{root}/stats", f"{root}/checkpoint")
    query.awaitTermination()
    return current_rows(spark, f"{root}/stats").select("script_id", "updated_at", "total_rules", "active_rules")


def stream_repair_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = stream_folder(spark, "stream_repair_changes", tables_dir, FEED_FILE)
    query = jobs.repair_stream(_scripts(spark, tables_dir), _feed(spark, tables_dir), f"{root}/repaired", f"{root}/checkpoint")
    query.awaitTermination()
    return current_rows(spark, f"{root}/repaired").select("script_id", "repaired_text")


def stream_catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long rule catalog of every current script, kept up to date from the feed."""
    root = stream_folder(spark, "stream_catalog_changes", tables_dir, FEED_FILE)
    query = jobs.catalog_stream(_scripts(spark, tables_dir), _feed(spark, tables_dir), f"{root}/catalog", f"{root}/checkpoint")
    query.awaitTermination()
    return current_rows(spark, f"{root}/catalog").select("script_id", F.inline("catalog"))


def stream_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = stream_folder(spark, "stream_landed_files", tables_dir, FILES_FILE)
    files = read_landed_table_stream(spark, table_pattern(tables_dir, FILES_FILE), glob="*")
    jobs.landed_files_stream(files, f"{root}/stats", f"{root}/checkpoint").awaitTermination()
    return (
        current_rows(spark, f"{root}/stats")
        .where(F.col("status") == "ok")
        .select("script_id", "updated_at", "total_rules", "active_rules")
    )
