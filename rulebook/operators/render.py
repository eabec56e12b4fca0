"""The rule catalog: every rule laid out under its script's first-rule keys.

The catalog's columns are the keys of a script's first rule, in order, the
'sql' entry included, after code renumbering (so the code column shows the
new code beside the original SQL). Keys only later rules have are dropped;
a rule lacking a column's key gets ''. Cells are cleaned for display.

The long form is primary because scripts have different keys; the wide form
pivots a fixed key list. Both are computed inside each script's row, so
neither needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebook.functions.text import clean_cell
from rulebook.operators.extract import _extend, explode_rules
from rulebook.settings import DEFAULT_FORMAT, STANDARD_CATALOG_COLUMNS, ScriptFormat


def with_catalog(repaired: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """Add ``catalog_keys`` per script and ``cells`` (cleaned values) per rule."""
    keys = F.when(F.col("n_rules") > 0, F.transform(F.element_at("rules", 1)["full_attrs"], lambda a: a["key"])).otherwise(
        F.array().cast("array<string>")
    )
    df = repaired.withColumn("catalog_keys", keys)
    fields = df.schema["rules"].dataType.elementType.fieldNames()

    def cells(r):
        return F.transform(
            F.col("catalog_keys"),
            lambda k, pos: F.struct(
                pos.cast("int").alias("col_pos"),
                k.alias("key"),
                clean_cell(
                    F.try_element_at(F.filter(r["full_attrs"], lambda a: a["key"] == k), F.lit(1))["value"],
                    k == F.lit(fmt.sql_key),
                ).alias("value"),
            ),
        )

    rules, _ = _extend(F.col("rules"), fields, {"cells": cells})
    return df.withColumn("rules", rules)


def rule_catalog(catalogued: DataFrame) -> DataFrame:
    """Long catalog: one row per rule and catalog column."""
    rules = explode_rules(catalogued).select("script_id", "rule_seq", "cells")
    return rules.select("script_id", "rule_seq", F.inline("cells"))


def pivot_catalog(catalogued: DataFrame, columns: Sequence[tuple[str, str]] = STANDARD_CATALOG_COLUMNS) -> DataFrame:
    """Wide catalog: one column per listed key.

    A column is null when its key is not among the script's catalog columns
    and '' when it is but the rule lacks it.
    """
    rules = explode_rules(catalogued, "catalog_keys").select("script_id", "rule_seq", "catalog_keys", "cells")
    out = [
        F.when(
            F.array_contains("catalog_keys", key),
            F.try_element_at(F.filter("cells", lambda c: c["key"] == F.lit(key)), F.lit(1))["value"],
        ).alias(name)
        for key, name in columns
    ]
    return rules.select("script_id", "rule_seq", *out)


def catalog_dropped_keys(parsed: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """Banner keys some rule of a script holds that its catalog drops."""
    first_keys = F.when(
        F.col("n_rules") > 0,
        F.array_union(F.transform(F.element_at("rules", 1)["attrs"], lambda a: a["key"]), F.array(F.lit(fmt.sql_key))),
    ).otherwise(F.array().cast("array<string>"))
    all_keys = F.flatten(F.transform("rules", lambda r: F.transform(r["attrs"], lambda a: a["key"])))
    dropped = F.filter(all_keys, lambda k: ~F.array_contains(F.col("_first_keys"), k))
    per_key = F.transform(
        F.array_distinct(F.col("_dropped")),
        lambda k: F.struct(k.alias("key"), F.size(F.filter(F.col("_dropped"), lambda x: x == k)).cast("bigint").alias("rules")),
    )
    return (
        parsed.withColumn("_first_keys", first_keys)
        .withColumn("_dropped", dropped)
        .select("script_id", F.inline(per_key))
    )


def catalog_documents(catalogued: DataFrame) -> DataFrame:
    """One CSV document per script: a header of its catalog keys, one line per rule.

    Cells are quoted with '"' doubled inside, so line feeds survive. Built in
    the script's row; each is then written to a file of its own.
    """

    def quote(c):
        return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))

    header = F.array_join(F.transform("catalog_keys", quote), ",")
    lines = F.transform("rules", lambda r: F.array_join(F.transform(r["cells"], lambda c: quote(c["value"])), ","))
    doc = F.concat(header, F.lit("\n"), F.array_join(lines, "\n"))
    return catalogued.where(F.col("n_rules") > 0).select("script_id", doc.alias("csv"))
