"""The job that brings edited catalog cells back into the scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebook.operators.edits import apply_edits
from rulebook.sinks.tables import publishing


def write_edited_scripts(scripts: DataFrame, edits: DataFrame, root: str) -> dict[str, str]:
    """Publish the edited corpus and the edits that could not be applied as one version of ``root``.

    See :func:`rulebook.operators.edits.apply_edits` for the columns. Returns
    the folders of ``scripts`` (``script_id, text``) and ``unapplied``
    (``script_id, rule_seq, key, value, reason``).
    """
    spark = scripts.sparkSession
    with publishing(spark, root) as write:
        edited = spark.read.parquet(write(apply_edits(scripts, edits), "edited"))
        return {
            "scripts": write(edited.where("known").select("script_id", "text"), "scripts"),
            "unapplied": write(edited.select("script_id", F.inline("unapplied")), "unapplied"),
        }
