"""Sinks for repaired scripts and the catalog, in forms people open directly.

* Repaired scripts as one text file per script, named by its escaped id, so it
  survives any characters, and as a Parquet table.
* The rule catalog as CSV with a header, UTF-8, multi-line cells quoted.
* One spreadsheet-style CSV per script whose columns are that script's
  first-rule keys.

Files per script are written and read by the tasks that hold the scripts; the
driver neither moves nor lists them, so their number does not burden it.

All writes are versioned (:mod:`rulebook.sinks.tables`): rewriting replaces
the output atomically and removes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote
from zlib import crc32

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebook.sinks.tables import publish, publish_files, read_current
from rulebook.sources.folders import opened, read_files
from rulebook.sources.tables import spread

#: Folders that the files of a tree are dealt over.
FOLDERS = 256


def file_name(script_id: str | None) -> str:
    """The file of a script below the tree's folder. A bare ``%`` stands for a null id."""
    name = "%" if script_id is None else re.sub(r"[^\w.-]", lambda c: quote(c.group(), safe=""), script_id)
    return f"{crc32(name.encode()) % FOLDERS:02x}/{name}.txt"


def script_id_of(path: str) -> str | None:
    name = path.split("/", 1)[1].removesuffix(".txt")
    return None if name == "%" else unquote(name)


def write_text_files(texts: DataFrame, root: str) -> str:
    """One UTF-8 file for each row of ``script_id`` and a text, which is written as it is."""

    def write(folder: str) -> None:
        opened(folder)[0].create_dir(opened(folder)[1])

        def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            system, top = opened(folder)
            attempt, made = TaskContext.get().taskAttemptId(), set()
            for batch in batches:
                for script_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    path = f"{top}/{file_name(script_id)}"
                    if (parent := path.rsplit("/", 1)[0]) not in made:
                        system.create_dir(parent)
                        made.add(parent)
                    # A file appears whole under its name, so one that an earlier attempt left is complete.
                    if system.get_file_info(path).type == FileType.NotFound:
                        with system.open_output_stream(f"{path}.{attempt}") as file:
                            file.write(text.as_buffer() or b"")
                        system.move(f"{path}.{attempt}", path)
                yield pa.RecordBatch.from_pydict({"files": pa.array([len(batch)], pa.int64())})

        spread(texts, "script_id").mapInArrow(written, "files long").agg(F.sum("files")).first()

    return publish_files(texts.sparkSession, root, write)


def read_text_files(spark: SparkSession, root: str, column: str) -> DataFrame:
    """Read back what :func:`write_text_files` wrote: exact texts per script id."""

    def read(folder: str) -> DataFrame:
        found = read_files(spark, folder, "*.txt")
        return found.select(F.udf(lambda path: script_id_of(path))("path").alias("script_id"), F.col("content").cast("string").alias(column))

    return read_current(spark, root, read)


def write_scripts_as_files(scripts: DataFrame, root: str) -> str:
    """One text file per script."""
    return write_text_files(scripts.select("script_id", "text"), root)


def read_scripts_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Read back what :func:`write_scripts_as_files` wrote: exact texts per script id."""
    return read_text_files(spark, root, "text")


def write_scripts_table(scripts: DataFrame, root: str) -> str:
    return publish(scripts.select("script_id", "text"), root)


def write_catalog_csv(catalog: DataFrame, root: str) -> str:
    """The long catalog as CSV with a header; every cell is quoted."""
    cols = catalog.select("script_id", "rule_seq", "col_pos", "key", "value")
    return publish(
        cols,
        root,
        lambda w, folder: w.option("header", True).option("escape", '"').option("quoteAll", True).option("encoding", "UTF-8").csv(folder),
    )


def read_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read the catalog CSV back with multi-line cells and empty cells as ''."""

    def read(folder: str) -> DataFrame:
        df = (
            spark.read.schema("script_id string, rule_seq int, col_pos int, key string, value string")
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .csv(folder)
        )
        return df.select("script_id", "rule_seq", "col_pos", F.coalesce("key", F.lit("")).alias("key"), F.coalesce("value", F.lit("")).alias("value"))

    return read_current(spark, root, read)


def write_catalog_workbooks(documents: DataFrame, root: str) -> str:
    """One CSV document per script (column ``csv``), each in a file of its own."""
    return write_text_files(documents.select("script_id", "csv"), root)


def read_catalog_workbooks(spark: SparkSession, root: str) -> DataFrame:
    return read_text_files(spark, root, "csv")
