"""Jobs and reports over the script corpus table.

Every function here takes a SparkSession and the folder holding the input
tables (``scripts.parquet`` and friends) and returns a DataFrame. The jobs
that persist results write versioned outputs under the session's shared
folder (``spark.checkpoint.dir``) and return what was written, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebook.operators import analytics, audit, classify, extract, lineage, render, repair, similarity
from rulebook.settings import DEFAULT_FORMAT, ScriptFormat
from rulebook.sinks import files
from rulebook.sources.tables import read_table, spread
from rulebook.sinks.tables import job_folder, publish, work_root

# Token searched by the impact report: an account-number column.
IMPACT_TOKEN = "acct_no"


def read_corpus(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "scripts").select("script_id", "text", *extra), "script_id")


def parsed_corpus(spark: SparkSession, tables_dir: str, *extra: str, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    return extract.parse_scripts(read_corpus(spark, tables_dir, *extra), fmt)


def repaired_corpus(spark: SparkSession, tables_dir: str, *extra: str, fix_deadlines: bool = True) -> DataFrame:
    return repair.repair_rules(parsed_corpus(spark, tables_dir, *extra), fix_deadlines=fix_deadlines)


# Extraction


def script_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.script_envelopes(parsed_corpus(spark, tables_dir))


def split_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.split_rules(parsed_corpus(spark, tables_dir))


def rule_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.rule_sections(parsed_corpus(spark, tables_dir))


def rule_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.rule_attributes(parsed_corpus(spark, tables_dir))


def rule_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.rule_sql(parsed_corpus(spark, tables_dir))


def rules_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the nested rules table and return it as read back."""
    root = job_folder(spark, "rules_table", tables_dir)
    return spark.read.parquet(publish(extract.rules_table(parsed_corpus(spark, tables_dir)), root))


# Audits and repairs


def rule_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.rule_stats(parsed_corpus(spark, tables_dir))


def audit_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_codes(repaired_corpus(spark, tables_dir))


def audit_deadlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_deadlines(repaired_corpus(spark, tables_dir))


def renumber_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.renumber_codes(repaired_corpus(spark, tables_dir))


def fix_deadline_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.fix_deadline_params(repaired_corpus(spark, tables_dir))


def assemble_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.assemble_scripts(repaired_corpus(spark, tables_dir))


def code_remap_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the old-to-new code mapping next to the repaired scripts; return it."""
    root = job_folder(spark, "code_remap", tables_dir)
    repaired = repaired_corpus(spark, tables_dir)
    mapping = publish(repair.code_remap_table(repaired), f"{root}/code_remap")
    files.write_scripts_table(repair.assemble_scripts(repaired), f"{root}/repaired_scripts")
    return spark.read.parquet(mapping)


def rule_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.rule_catalog(render.with_catalog(repaired_corpus(spark, tables_dir)))


def pivot_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.pivot_catalog(render.with_catalog(repaired_corpus(spark, tables_dir)))


def repair_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.repair_diff(repaired_corpus(spark, tables_dir))


# Rule fields the outputs of the repair job are derived from.
REPAIR_OUTPUT_FIELDS = ("rule_seq", "code", "status", "deadline", "expected_code", "code_usable", "renumbered", "new_code", "param_changed", "cells")


def repair_outputs(scripts: DataFrame, write: Callable[[DataFrame, str], str], fix_deadlines: bool = True) -> dict[str, str]:
    """The end-to-end repair of a corpus table, each output given to ``write`` with its name.

    Parses every script once and writes a per-script table holding the
    repaired text and, per rule, only the fields the outputs need; the
    statistics, both finding tables, the repaired scripts and the catalog are
    all derived from that written table, so the parse is not repeated per
    output and the intermediate stays close to the size of the corpus.
    Content never fails the job: malformed scripts become findings or pass
    through. The per-script table keeps further columns of ``scripts``. Returns
    the written folders by output name.
    """
    spark = scripts.sparkSession
    repaired = render.with_catalog(repair.repair_rules(extract.parse_scripts(scripts), fix_deadlines=fix_deadlines))
    lean = repaired.select(
        *[c for c in scripts.columns if c != "text"],
        "n_rules",
        "repaired_text",
        F.transform("rules", lambda r: F.struct(*[r[f].alias(f) for f in REPAIR_OUTPUT_FIELDS])).alias("rules"),
    )
    out = {"rules": write(lean, "rules")}
    rules = spark.read.parquet(out["rules"])
    out["stats"] = write(audit.rule_stats(rules), "stats")
    out["code_findings"] = write(audit.audit_codes(rules), "code_findings")
    if fix_deadlines:
        out["param_findings"] = write(audit.audit_deadlines(rules), "param_findings")
    out["scripts"] = write(repair.assemble_scripts(rules).select("script_id", "text"), "scripts")
    out["catalog"] = write(render.rule_catalog(rules), "catalog")
    return out


def run_repair(scripts: DataFrame, out_root: str, fix_deadlines: bool = True) -> dict[str, str]:
    """Repair a corpus table; every output is a table of its own under ``out_root``. Returns their folders by name."""
    return repair_outputs(scripts, lambda df, name: publish(df, f"{out_root}/{name}"), fix_deadlines)


def _repair_job(spark: SparkSession, tables_dir: str, fix_deadlines: bool) -> DataFrame:
    root = job_folder(spark, "repair_corpus" if fix_deadlines else "repair_corpus_keep_params", tables_dir)
    out = run_repair(read_corpus(spark, tables_dir), root, fix_deadlines)
    return spark.read.parquet(out["scripts"]).select("script_id", F.col("text").alias("repaired_text"))


def repair_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _repair_job(spark, tables_dir, True)


def repair_corpus_keep_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _repair_job(spark, tables_dir, False)


def repair_idempotence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scripts that a second repair pass still changes, with that pass's findings."""
    first = repaired_corpus(spark, tables_dir).select("script_id", F.col("repaired_text").alias("text"))
    second = repair.repair_rules(extract.parse_scripts(first))
    s = audit.script_summary(second)
    return extract.barrier(
        second.select(
            "script_id",
            (F.col("repaired_text") != F.col("text")).alias("_differs"),
            s["code_changes"].alias("second_code_findings"),
            s["param_findings"].alias("second_param_findings"),
        )
    ).where("_differs").drop("_differs")


def repair_to_fixpoint(spark: SparkSession, tables_dir: str, max_passes: int = 10) -> DataFrame:
    """Repeat the repair until a script stops changing (at most ``max_passes`` passes).

    Each pass only touches scripts that have not converged; the state is
    checkpointed between passes so the plan does not grow with the passes.
    """
    work_root(spark)
    state = extract.parse_scripts(read_corpus(spark, tables_dir)).select(
        "script_id", F.col("text").alias("cur"), F.lit(None).cast("int").alias("passes")
    )
    for k in range(1, max_passes + 1):
        todo = state.where(F.col("passes").isNull())
        done = state.where(F.col("passes").isNotNull())
        out = repair.repair_rules(extract.parse_scripts(todo.select("script_id", F.col("cur").alias("text"))))
        stepped = extract.barrier(out.select("script_id", F.col("text").alias("_in"), F.col("repaired_text").alias("cur"))).select(
            "script_id", "cur", F.when(F.col("cur") == F.col("_in"), F.lit(k)).alias("passes")
        )
        state = done.unionByName(stepped).checkpoint()
        if state.where(F.col("passes").isNull()).isEmpty():
            break
    return state.select(
        "script_id",
        F.coalesce("passes", F.lit(max_passes + 1)).cast("int").alias("passes"),
        F.col("passes").isNotNull().alias("converged"),
        F.col("cur").alias("final_text"),
    )


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two frames hold the same rows, repeats included."""
    cols = a.columns
    return a.select(*cols).exceptAll(b.select(*cols)).isEmpty() and b.select(*cols).exceptAll(a.select(*cols)).isEmpty()


def write_repaired_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist repaired scripts as a table and as one file per script; check the files read back.

    The files are written from the committed table, so the corpus is parsed
    once, and the job fails if reading the files back does not give the
    table's exact texts.
    """
    root = job_folder(spark, "repaired_scripts", tables_dir)
    table = spark.read.parquet(files.write_scripts_table(repair.assemble_scripts(repaired_corpus(spark, tables_dir)), f"{root}/table"))
    files.write_scripts_as_files(table, f"{root}/files")
    back = files.read_scripts_from_files(spark, f"{root}/files")
    if not same_rows(back, table):
        raise RuntimeError(f"scripts read back from {root}/files differ from the table written")
    return back


def write_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the catalog as a table and as CSV; check the CSV reads back to the same rows."""
    root = job_folder(spark, "catalog_csv", tables_dir)
    catalog = render.rule_catalog(render.with_catalog(repaired_corpus(spark, tables_dir)))
    table = spark.read.parquet(publish(catalog, f"{root}/table"))
    files.write_catalog_csv(table, f"{root}/csv")
    back = files.read_catalog_csv(spark, f"{root}/csv")
    if not same_rows(back, table):
        raise RuntimeError(f"catalog read back from {root}/csv differs from the table written")
    return back


def catalog_workbook_per_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One CSV workbook per script under its first-rule keys; read the files back."""
    root = job_folder(spark, "catalog_workbooks", tables_dir)
    docs = render.catalog_documents(render.with_catalog(repaired_corpus(spark, tables_dir)))
    files.write_catalog_workbooks(docs, root)
    return files.read_catalog_workbooks(spark, root)


# Reports


def corpus_rule_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.corpus_rule_totals(repaired_corpus(spark, tables_dir))


def corpus_health_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.corpus_health_by_system(repaired_corpus(spark, tables_dir, "system"))


def findings_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.findings_by_owner(repaired_corpus(spark, tables_dir, "owner"))


def active_rules_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.active_rules_by_system(parsed_corpus(spark, tables_dir, "system"))


def active_rules_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.active_rules_by_department(parsed_corpus(spark, tables_dir))


def deadline_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.deadline_distribution(parsed_corpus(spark, tables_dir))


def attribute_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.attribute_key_inventory(parsed_corpus(spark, tables_dir))


def attribute_value_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    attrs = extract.rule_attributes(parsed_corpus(spark, tables_dir))
    return analytics.attribute_value_top_k(attrs, (DEFAULT_FORMAT.code_key, DEFAULT_FORMAT.sql_key))


def duplicate_codes_in_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_codes_in_script(parsed_corpus(spark, tables_dir))


def status_value_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.status_value_anomalies(parsed_corpus(spark, tables_dir))


def disabled_body_status_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.disabled_body_status_mismatch(parsed_corpus(spark, tables_dir))


def reverse_param_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.reverse_param_report(parsed_corpus(spark, tables_dir))


def script_lint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.script_lint(parsed_corpus(spark, tables_dir))


def scripts_without_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.scripts_without_rules(parsed_corpus(spark, tables_dir))


def catalog_dropped_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.catalog_dropped_keys(parsed_corpus(spark, tables_dir))


def exact_duplicate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.exact_duplicate_rules(parsed_corpus(spark, tables_dir))


def approx_distinct_rule_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_rule_sql(parsed_corpus(spark, tables_dir, "system"))


def rule_size_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rule_size_percentiles(parsed_corpus(spark, tables_dir, "system"))


def largest_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.largest_scripts(parsed_corpus(spark, tables_dir))


def rules_mentioning_token(spark: SparkSession, tables_dir: str, token: str = IMPACT_TOKEN) -> DataFrame:
    return analytics.rules_mentioning_token(parsed_corpus(spark, tables_dir), token)


def rule_source_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tables that every rule reads, to find the rules that a late or changed table affects."""
    return lineage.rule_source_tables(parsed_corpus(spark, tables_dir))


def review_sample_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sample_rules(parsed_corpus(spark, tables_dir, "system"))


def near_duplicate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.near_duplicate_rules(parsed_corpus(spark, tables_dir))


def rule_clone_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    work_root(spark)
    return similarity.clone_families(parsed_corpus(spark, tables_dir))


def predict_check_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing check types of the reviewed scripts from what their rules' SQL and notes say."""
    work_root(spark)
    reviewed = read_table(spark, tables_dir, "reviewed_scripts").select("script_id", "text")
    return classify.predict_check_type(extract.parse_scripts(spread(reviewed, "script_id")))
