"""Reading the input tables.

Parsing a script is CPU-heavy compared with reading its bytes. A large
table is read as many splits, one task each, but a small file (one row
group) arrives as a single partition, and all of its scripts would then be
parsed by one task while the other cores idle. :func:`spread` hash-partitions
such an input by its key over the session's cores; the partitioning also
serves later aggregations on that key without another shuffle. Inputs that
already have enough splits are left alone, so at scale this adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` when it has fewer partitions than the session has cores.

    Choose keys that do not concentrate: a change id rather than the script
    it changes, since one script may receive a large share of all changes.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def file_version(spark: SparkSession, path: str) -> str:
    """Names the present state of the Parquet files at ``path``: it changes when one is added or replaced."""
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return str(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[:])
