"""Ordered per-key computations that stay parallel when one key is hot.

A plain window partitioned by a key sends every row of that key to one task.
When one script or author holds a large share of a feed, that task sorts the
share alone. These helpers cut each key's rows into chunks (a time bucket),
run the window within (key, chunk), and carry what crosses chunk boundaries
through a small table with one row per (key, chunk).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def lag_by_chunks(df: DataFrame, key: str, chunk: str, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the previous row of the key.

    Rows are ordered by ``order`` within a key; ``chunk`` must be monotone in
    that order (for example the day of the first order column).
    """
    w = Window.partitionBy(key, chunk).orderBy(*order)
    within = df.withColumns({f"prev_{c}": F.lag(c).over(w) for c in carry}).withColumn("_first", F.row_number().over(w) == 1)
    last = df.groupBy(key, chunk).agg(F.max_by(F.struct(*[F.col(c) for c in carry]), _order_struct(order)).alias("_last"))
    wc = Window.partitionBy(key).orderBy(chunk)
    bridge = last.select(key, chunk, F.lag("_last").over(wc).alias("_prev_last"))
    out = within.join(bridge, [key, chunk], "left")
    return out.withColumns(
        {f"prev_{c}": F.when(F.col("_first"), F.col("_prev_last")[c]).otherwise(F.col(f"prev_{c}")) for c in carry}
    ).drop("_first", "_prev_last")


def fill_forward_by_chunks(df: DataFrame, key: str, chunk: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """``out`` = the last non-null ``value`` at or before each row of its key."""
    w = Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = df.withColumn(out, F.last(value, ignorenulls=True).over(w))
    latest = F.max(F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))))
    last = df.groupBy(key, chunk).agg(latest["_v"].alias("_lv"))
    wc = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    bridge = last.select(key, chunk, F.last("_lv", ignorenulls=True).over(wc).alias("_carried"))
    return within.join(bridge, [key, chunk], "left").withColumn(out, F.coalesce(F.col(out), F.col("_carried"))).drop("_carried")


def suffix_min_by_chunks(df: DataFrame, key: str, chunk: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """``out`` = the minimum ``value`` over the rows after each row of its key."""
    # Read backwards, so the frame grows row by row instead of being summed up anew for each.
    backwards = [F.col(c).desc() for c in order]
    w = Window.partitionBy(key, chunk).orderBy(*backwards).rowsBetween(Window.unboundedPreceding, -1)
    within = df.withColumn(out, F.min(value).over(w))
    per_chunk = df.groupBy(key, chunk).agg(F.min(value).alias("_m"))
    wc = Window.partitionBy(key).orderBy(F.col(chunk).desc()).rowsBetween(Window.unboundedPreceding, -1)
    bridge = per_chunk.select(key, chunk, F.min("_m").over(wc).alias("_later"))
    joined = within.join(bridge, [key, chunk], "left")
    return joined.withColumn(
        out,
        F.when(F.col(out).isNull(), F.col("_later")).when(F.col("_later").isNull(), F.col(out)).otherwise(F.least(out, "_later")),
    ).drop("_later")
