"""Keep a table of the latest version per key current from stream micro-batches.

The table itself is the state: every row carries its key, a comparable
``_version`` and a ``deleted`` flag. A batch's rows replace table rows only
when their version is greater, so late rows never override newer ones,
replays change nothing, and deletes stay as tombstones that an older,
late upsert cannot bring back. Batch ids decide nothing, since a stream with a
new checkpoint counts them from 0 again.

A merge writes the batch's rows alone, as a new part of the table, and
readers take the newest row per key over all parts. Parts that have grown
to a similar size are then rewritten as one, so a table of n rows has about
log n parts, and a row is rewritten about log n times however many batches
arrive. Each step commits a version of its own (see
:mod:`rulebook.sinks.tables`); a crash between them costs nothing but a part
more until the next merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebook.sinks.tables import current_parts, publish_part

#: A part is rewritten with the newer ones once it holds at most this many times their rows.
GROWTH = 2


def latest_per_key(df: DataFrame, key: str | list[str], version: str = "_version") -> DataFrame:
    """One row per key: the row with the greatest version.

    ``max_by`` is combined on the map side, so a key with very many rows in
    the input sends one row per input partition through the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version)).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_latest(updates: DataFrame, root: str, key: str | list[str], batch_id: int | None = None) -> None:
    """Merge ``updates`` into the latest-version table at ``root``; merging rows again changes nothing."""
    spark = updates.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    _, parts = current_parts(spark, root)
    parts = publish_part(latest_per_key(updates, keys), root, keys, parts, batch_id)
    first, rows = len(parts) - 1, parts[-1].rows
    while first and parts[first - 1].rows <= GROWTH * rows:
        first -= 1
        rows += parts[first].rows
    if first < len(parts) - 1:
        similar = spark.read.parquet(*[p.folder for p in parts[first:]])
        publish_part(latest_per_key(similar, keys), root, keys, parts[:first], batch_id)


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The live (not deleted) rows of a latest-version table."""
    keys, parts = current_parts(spark, root)
    if not parts:
        raise FileNotFoundError(f"no committed version under {root}")
    rows = spark.read.parquet(*[p.folder for p in parts])
    return (latest_per_key(rows, keys) if len(parts) > 1 else rows).where(~F.col("deleted"))
