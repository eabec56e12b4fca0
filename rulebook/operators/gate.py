"""Hold back changes that make a script worse.

A change is accepted if it has no more findings than the version standing, so
what stands always has the fewest findings of all versions with rules since the
script began or was last deleted. The verdict on every change thus follows from
a running minimum, without going through a script's changes one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebook.functions.windows import fill_forward_by_chunks, suffix_min_by_chunks


def gate_changes(scripts: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge every change: ``change_id, script_id, findings, standing_findings, accepted``.

    ``scripts`` has ``script_id, total, findings``, the number of rules and of
    findings of the corpus row; ``changes``, one row per change, has these and
    ``change_id, op, changed_at``. Deletions are accepted, texts without rules
    are held back. Where no version with rules stands, any number of findings
    will do.
    """
    begun = scripts.select("script_id", F.lit(None).cast("long").alias("change_id"), F.lit("I").alias("op"), F.lit(None).cast("timestamp").alias("changed_at"), "total", "findings")
    rows = begun.unionByName(changes.select(begun.columns)).withColumn("deleted", F.lit(None).cast("long"))
    # A deletion ends what stands only after it was judged itself.
    ends = changes.where("op = 'D'").select("script_id", "change_id", "op", "changed_at", F.lit(0).alias("total"), F.lit(None).alias("findings"), F.col("change_id").alias("deleted"))
    rows = rows.unionByName(ends).withColumns(
        {"_at": F.coalesce(F.unix_micros("changed_at"), F.lit(-(1 << 62))), "_id": F.coalesce("change_id", F.lit(0)), "_end": F.col("deleted").isNotNull().cast("int")}
    )
    rows = rows.withColumn("_day", F.expr("_at div 86400000000"))
    rows = fill_forward_by_chunks(rows, "script_id", "_day", ["_at", "_id", "_end"], "deleted", "since").where("deleted is null")
    # The least findings of the rows before: read backwards, those are the rows after.
    life = F.struct("script_id", "since")
    rows = rows.select("*", life.alias("life"), (-F.col("_day")).alias("_back"), (-F.col("_at")).alias("_before"), (-F.col("_id")).alias("_lower"))
    rows = rows.withColumn("standing", F.when((F.col("op") != "D") & (F.col("total") > 0), F.col("findings")))
    judged = suffix_min_by_chunks(rows, "life", "_back", ["_before", "_lower"], "standing", "standing_findings").where("change_id is not null")
    better = (F.col("total") > 0) & (F.col("standing_findings").isNull() | (F.col("findings") <= F.col("standing_findings")))
    return judged.select(
        "change_id",
        "script_id",
        F.when(F.col("op") != "D", F.coalesce("findings", F.lit(0))).cast("bigint").alias("findings"),
        F.col("standing_findings").cast("bigint").alias("standing_findings"),
        ((F.col("op") == "D") | F.coalesce(better, F.lit(False))).alias("accepted"),
    )
