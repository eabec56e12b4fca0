"""Connected components of a graph given as a table of links.

Each pass points nodes at the least neighbour they know, first across larger
neighbours, then across smaller ones, until every component is a star around
its least node. Long chains shrink by a constant factor per pass, a node with
very many links is only ever joined with its one least neighbour, and no node's
links are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebook.sinks.tables import new_run_folder


def _written(df: DataFrame) -> tuple[DataFrame, tuple]:
    """A copy of the links in the shared folder, and their count and checksum."""
    folder = new_run_folder(df.sparkSession, "components")
    df.write.parquet(folder)
    links = df.sparkSession.read.schema(df.schema).parquet(folder)
    state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return links, tuple(state)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of a link; a component is named by its least node.

    Links may repeat and go either way; those with a null end are ignored. A
    node that is only linked to itself forms a component of its own.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    ends, state = _written(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    alone = ends.where("a = b").select("a", "b")
    stars = ends.where("a > b")
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars, now = _written(small.union(least.select("a", F.col("least").alias("b"))).distinct())
        if now == state:
            break
        state = now
    found = stars.union(stars.select(F.col("b").alias("a"), "b")).union(alone)
    return found.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
