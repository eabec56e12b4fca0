"""Stream sources: the change feed and landed files as Spark file streams.

Every source is a folder that new files land in; Spark's file stream source
lists it, remembers which files each micro-batch took (in the query's
checkpoint) and so hands every file to exactly one batch, also across
restarts. The schema is explicit, so nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from rulebook.sources.landed import LANDED_SCHEMA

FEED_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("script_id", StringType()),
        StructField("op", StringType()),
        StructField("text", StringType()),
        StructField("author", StringType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType()),
    ]
)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider was chosen.

    Deduplication state grows with the number of distinct changes ever seen,
    so it must not live on the JVM heap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` (names matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_pattern(tables_dir: str, file: str) -> str:
    """Where a stream finds the table ``file`` in ``tables_dir``, be it one Parquet file or a folder of them.

    A file stream takes a single file only as the match of a pattern, so the name is given as one.
    """
    return f"{tables_dir.rstrip('/')}/{{{file}}}"


def read_feed_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream: files of change rows landing in ``folder``."""
    return read_table_stream(spark, folder, FEED_SCHEMA, glob, max_files_per_trigger)


def read_landed_table_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed-file listings (path, modification_time, length, content) as a stream."""
    return read_table_stream(spark, folder, LANDED_SCHEMA, glob, max_files_per_trigger)


def read_landed_files_stream(spark: SparkSession, folder: str, glob: str = "*.sql") -> DataFrame:
    """Raw script files dropped into an inbound folder tree, as a stream of their bytes.

    Spark's file stream source reads every path once: a file rewritten in
    place is not read again. New versions of a script must land as new
    files (the table form of the landings, one row per landing, has no such
    limit); the batch reader always sees the current bytes.
    """
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
    )
    return stream.selectExpr("path", "modificationTime AS modification_time", "length", "content")
