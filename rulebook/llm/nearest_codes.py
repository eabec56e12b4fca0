"""Exact nearest neighbours among binary codes by several indexes over code segments.

Two codes that differ in few bits differ in fewer still in at least one of
their segments. Each segment has an index. A query first looks up its own
segments, then all values one bit away, then two, and stops when its k-th best
distance is so small that a closer code would already have been met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulebook.llm.staging import saved

BITS = 64
#: Segments of a code, each an index of its own.
SEGMENTS = 4
WIDTH = BITS // SEGMENTS


def sign_code(embedding: Column) -> Column:
    """A 64-bit code of the signs of a vector's first 64 numbers; null for a null vector."""
    bit = lambda code, i: F.shiftleft(code, 1).bitwiseOR(F.coalesce(F.get(embedding, i) > 0, F.lit(False)).cast("long"))
    return F.when(embedding.isNotNull(), F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), bit))


def _segments(code: str) -> Column:
    """``(segment, value)`` for each segment of a code."""
    value = lambda i: F.shiftrightunsigned(code, i * WIDTH).bitwiseAND(F.lit((1 << WIDTH) - 1)).cast("int")
    return F.inline(F.array(*[F.struct(F.lit(i).alias("segment"), value(i).alias("value")) for i in range(SEGMENTS)]))


def _best(found: DataFrame, by: str, k: int, *order: str) -> DataFrame:
    return found.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of each query: ``query_id, rank, vec_id, distance``.

    ``codes`` has ``vec_id`` and ``code``, ``queries`` has ``query_id`` and
    ``code``. Distance counts differing bits; equal distances go by the lesser
    id. Rows with a null id or code take no part, repeated rows count once, and
    a table of fewer than ``k`` rows is returned whole for each query.
    """
    spark = codes.sparkSession
    # Of equal codes only the k least ids can be among the nearest.
    rows = saved(_best(codes.select("vec_id", "code").dropna().distinct(), "code", k, "vec_id").drop("rank"), "codes")
    distinct = rows.groupBy("code").agg(F.min("vec_id").alias("least"), F.count("*").alias("held"))
    index = saved(distinct.select("code", "least", "held", _segments("code")), "code_index")
    needed = min(k, rows.count())
    # All values of a segment by their number of bits, a table of fixed size.
    flips = F.broadcast(spark.range(1 << WIDTH).select(F.col("id").cast("int").alias("flip"), F.bit_count("id").alias("radius")))
    asked = saved(queries.select("query_id", F.col("code").alias("asked")).dropna().distinct(), "asked_codes")
    open_, best, done = asked, None, []
    for radius in range(WIDTH + 1):
        if not needed or open_.isEmpty():
            break
        probes = open_.select("query_id", "asked", _segments("asked")).withColumn("radius", F.lit(radius)).join(flips, "radius")
        probes = probes.select("query_id", "asked", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        met = probes.join(index, ["segment", "value"]).select("query_id", "asked", "code", "least", "held").distinct()
        met = met.withColumn("distance", F.bit_count(F.col("asked").bitwiseXOR(F.col("code"))))
        met = met if best is None else met.union(best.join(open_.select("query_id"), "query_id").select(met.columns)).distinct()
        best = saved(_best(met, "query_id", k, "distance", "least").drop("rank"), "nearest_codes")
        # Every code within this distance agrees with the query in some segment up to the radius.
        covered = SEGMENTS * (radius + 1) - 1
        sure = best.where(F.col("distance") <= covered).groupBy("query_id").agg(F.sum("held").alias("n")).where(F.col("n") >= needed)
        sure = saved(sure.select("query_id"), "answered_queries")
        done.append(best.join(sure, "query_id"))
        open_ = saved(open_.join(sure, "query_id", "left_anti"), "open_queries")
    if not done:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, distance int")
    answers = done[0]
    for more in done[1:]:
        answers = answers.union(more)
    each = answers.select("query_id", "code", "distance").join(rows, "code")
    return _best(each, "query_id", k, "distance", "vec_id").select("query_id", "rank", "vec_id", "distance")
