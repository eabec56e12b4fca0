"""Joining values of groups to rows, most of which are in one group."""

from __future__ import annotations

from pyspark.sql import functions as F

from rulebook.llm.staging import join_groups, saved


def test_large_group_is_dealt_over_tasks(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), F.col("id") % 5_000)).alias("key"))
    groups = saved(rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("least")), "groups")
    least = {r.key: r.least for r in groups.collect()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = join_groups(rows, groups, "key", "id").select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.id for r in found) == list(range(30_000))
    assert all(r.least == least[r.key] for r in found)
    tasks = [r.task for r in found if r.key == "hot"]
    assert max(tasks.count(t) for t in set(tasks)) < 2 * len(tasks) / 8


def test_no_rows(spark):
    rows = spark.createDataFrame([], "id long, key string")
    groups = spark.createDataFrame([], "key string, n long, least long")
    assert join_groups(rows, groups, "key", "id").count() == 0
