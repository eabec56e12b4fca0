"""Versioned output folders: atomic replacement without deleting anything.

Every write goes to a fresh ``v=<version>`` folder under the table root; when
it has finished, one row naming the version is appended to ``_commits``.
Readers take the newest committed version, so they see either the old or
the new output, never a half-written one, and a rerun replaces the output
by publishing a newer version. A crashed write leaves an uncommitted folder
that no reader looks at.

A table that changes a little at a time can keep its rows in several parts:
a commit then names every folder that belongs to the version, so adding rows
writes those rows alone (see :mod:`rulebook.streaming.merge`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
COMMIT_SCHEMA = (
    "version string, folder string, batch_id bigint, keys array<string>, parts array<struct<folder: string, rows: bigint>>"
)


class Part(NamedTuple):
    """One folder of a table that is kept in several."""

    folder: str
    rows: int


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A session running on a local master without one gets a fresh folder of
    its own; on a cluster the setting is required, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    folder = named or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="rulebook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    # Spark gives the checkpoint folder a name of its own; later calls must find the same one.
    return (named or sc.getCheckpointDir()).rstrip("/")


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The lasting folder of ``job`` over the tables in ``tables_dir``.

    A later run finds the outputs and stream checkpoints of earlier ones there:
    it resumes them, or publishes a newer version in their place.
    """
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/rulebook/{job}/{source}"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the session's shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{work_root(spark)}/rulebook/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    root: str,
    write: Callable[[DataFrameWriter, str], None] | None = None,
    batch_id: int | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it.

    ``write`` receives the writer and the version folder; the default writes
    Parquet. ``batch_id`` records which stream micro-batch produced the
    version (see :func:`committed_batch`). Returns the version folder.
    """
    folder = _version_folder(root)
    writer = df.write.mode("errorifexists")
    if write is None:
        writer.parquet(folder)
    else:
        write(writer, folder)
    _commit(df.sparkSession, root, folder, batch_id)
    return folder


def publish_files(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill the folder of a new version of ``root`` and commit it. Returns the folder."""
    folder = _version_folder(root)
    write(folder)
    _commit(spark, root, folder, None)
    return folder


def publish_part(df: DataFrame, root: str, keys: list[str], before: list[Part], batch_id: int | None = None) -> list[Part]:
    """Write ``df`` as one part and commit the parts ``before`` it and this one as a new version.

    ``keys`` names the columns by which rows of later parts replace earlier
    ones. Returns the parts of the new version.
    """
    spark = df.sparkSession
    folder = _version_folder(root)
    df.write.mode("errorifexists").parquet(folder)
    parts = [*before, Part(folder, spark.read.parquet(folder).count())]
    _commit(spark, root, folder, batch_id, keys, parts)
    return parts


def current_parts(spark: SparkSession, root: str) -> tuple[list[str], list[Part]]:
    """Key columns and parts, oldest first, of the newest committed version; no parts before the first commit.

    A version published whole is one part without key columns.
    """
    commits = _commits(spark, root)
    newest = None if commits is None else commits.agg(F.max_by(F.struct("folder", "keys", "parts"), "version").alias("c")).first()["c"]
    if newest is None:
        return [], []
    if newest["parts"] is None:
        return [], [Part(newest["folder"], spark.read.parquet(newest["folder"]).count())]
    return newest["keys"], [Part(p["folder"], p["rows"]) for p in newest["parts"]]


@contextmanager
def publishing(spark: SparkSession, root: str) -> Iterator[Callable[[DataFrame, str], str]]:
    """Publish several tables as one version of ``root``.

    Gives a function that writes a table under a name and returns its folder.
    All tables appear together when the block ends; if it fails, none does, and
    readers keep the version before.
    """
    folder = _version_folder(root)

    def write(df: DataFrame, name: str) -> str:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return f"{folder}/{name}"

    yield write
    _commit(spark, root, folder, None)


def _version_folder(root: str) -> str:
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    return f"{root.rstrip('/')}/v={version}"


def _commit(
    spark: SparkSession,
    root: str,
    folder: str,
    batch_id: int | None,
    keys: list[str] | None = None,
    parts: list[Part] | None = None,
) -> None:
    version = folder.rsplit("/v=", 1)[1]
    commit = spark.createDataFrame([(version, folder, batch_id, keys, parts)], COMMIT_SCHEMA)
    commit = commit.withColumn("committed_at", F.current_timestamp())
    commit.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{COMMITS}")


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/{COMMITS}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def committed_batch(spark: SparkSession, root: str) -> int | None:
    """Greatest stream micro-batch id committed to the table at ``root``, if any.

    A stream that replays a batch after a failure skips the write when the
    batch was already committed, so every batch lands exactly once.
    """
    commits = _commits(spark, root)
    if commits is None:
        return None
    return commits.agg(F.max("batch_id")).first()[0]


def current_folder(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None before the first commit."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    row = commits.agg(F.max_by("folder", "version").alias("f")).first()
    return None if row is None else row["f"]


def read_current(spark: SparkSession, root: str, read: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    folder = current_folder(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(folder) if read is None else read(folder)
