"""The job that runs the active rules of audit scripts and keeps the records they find.

Every rule is a query of its own over the tables that the session knows, so
Spark plans and distributes each by itself, and a rule that fails stops no
other. A rule names a found record by the first column of its result.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rulebook.operators.extract import explode_rules, parse_scripts
from rulebook.operators.repair import assemble_scripts, repair_rules
from rulebook.settings import DEFAULT_FORMAT, ScriptFormat
from rulebook.sinks.tables import publishing

RULE = "script_id string, rule_seq int, rule_code string"


def run_rules(
    scripts: DataFrame,
    parameters: Mapping[str, str],
    root: str,
    fmt: ScriptFormat = DEFAULT_FORMAT,
    key_type: str = "bigint",
    at_once: int = 4,
) -> dict[str, str]:
    """Repair ``scripts`` (``script_id, text``), run their active rules and publish what they find.

    ``parameters`` gives the names that the rules' SQL uses for dates and the
    like, each with a SQL expression for its value; they are variables of the
    session while the rules run. ``at_once`` rules run side by side. The SQL of
    the given scripts' active rules passes through the driver, which plans it:
    give the scripts to run, not a whole corpus.

    Returns the folders of three tables that appear together: ``scripts`` as
    repaired; ``records`` (``script_id, rule_seq, rule_code, record_key``), one
    row per rule and record; and ``report`` (``script_id, rule_seq, rule_code,
    outcome, error``), where the outcome of a rule is run, inactive or failed.
    Anything but a query fails, so a rule cannot change a table.
    """
    spark = scripts.sparkSession
    with publishing(spark, root) as write:
        out = {"scripts": write(assemble_scripts(repair_rules(parse_scripts(scripts, fmt), fmt)), "scripts")}
        rules = explode_rules(parse_scripts(spark.read.parquet(out["scripts"]), fmt)).select(
            "script_id", "rule_seq", F.col("code").alias("rule_code"), "rule_sql", F.coalesce(F.col("status") == fmt.active_status, F.lit(False)).alias("active")
        )
        active = rules.where("active").drop("active").orderBy("script_id", "rule_seq").collect()

        def run(numbered: tuple[int, Row]) -> tuple[str | None, str | None]:
            number, rule = numbered
            try:
                return write(_found(spark, rule, key_type), f"found/{number}"), None
            except PySparkException as error:
                return None, str(error)

        for name, value in parameters.items():
            spark.sql(f"DECLARE OR REPLACE VARIABLE {name} = {value}")
        try:
            with ThreadPoolExecutor(at_once) as pool:
                results = list(pool.map(run, enumerate(active)))
        finally:
            for name in parameters:
                spark.sql(f"DROP TEMPORARY VARIABLE IF EXISTS {name}")

        folders = [folder for folder, _ in results if folder]
        schema = f"{RULE}, record_key {key_type}"
        out["records"] = write(spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema), "records")
        ran = [(r.script_id, r.rule_seq, r.rule_code, "failed" if error else "run", error) for r, (_, error) in zip(active, results)]
        idle = rules.where("not active").select("script_id", "rule_seq", "rule_code", F.lit("inactive"), F.lit(None).cast("string"))
        out["report"] = write(spark.createDataFrame(ran, f"{RULE}, outcome string, error string").union(idle), "report")
    return out


def _found(spark: SparkSession, rule: Row, key_type: str) -> DataFrame:
    """The distinct records that a rule's query returns."""
    # In parentheses only a query is valid SQL; the line feed ends a comment in the rule's last line.
    found = spark.sql(f"SELECT * FROM (\n{rule.rule_sql}\n)")
    keys = found.toDF(*[f"c{i}" for i in range(len(found.columns))]).select(F.col("c0").cast(key_type).alias("record_key")).distinct()

    def named(column: str, kind: str) -> Column:
        return F.lit(rule[column]).cast(kind).alias(column)

    return keys.select(named("script_id", "string"), named("rule_seq", "int"), named("rule_code", "string"), "record_key")
