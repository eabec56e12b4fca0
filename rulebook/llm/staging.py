"""Shared steps of the corpus operators: intermediate tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebook.sinks.tables import new_run_folder

#: A group is large if it holds at least this part of all rows, so no more than this many are.
LARGE_GROUPS = 1000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    The copy cuts the lineage: what follows reads the files, also after the
    loss of an executor, instead of computing the rows again.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about ``most_bytes`` of text, or one longer row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + (size or 0) > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if start < len(sizes):
            yield batch.slice(start)


def map_slices(df: DataFrame, text: str, of_slice: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a function to text slices in every task; ``of_slice`` builds it once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = of_slice()
        for part in slices(batches, text):
            yield function(part)

    return df.mapInArrow(run, schema)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, row_id: str) -> DataFrame:
    """Add to each row the values of its group, where one group may hold a large part of all rows.

    ``groups`` has a row for each string ``key``, with the number ``n`` of its
    rows, and should be a written table. The values of large groups are sent to
    every task and their rows dealt by ``row_id``, so they do not meet in one task.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    names = [c for c in groups.columns if c not in (key, "n")]
    values = F.struct(*names)
    large = groups.where(F.col("n") * LARGE_GROUPS >= total).select(key, values.alias("_large"))
    dealt = F.when(F.col("_large").isNull(), F.col(key)).otherwise(F.concat(F.lit("row "), F.col(row_id).cast("string")))
    met = rows.join(F.broadcast(large), key, "left").withColumn("_dealt", dealt)
    met = met.join(groups.select(F.col(key).alias("_dealt"), values.alias("_other")), "_dealt", "left")
    found = F.coalesce("_large", "_other")
    return met.select(*rows.columns, *[found[c].alias(c) for c in names])
