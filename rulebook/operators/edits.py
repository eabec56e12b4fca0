"""Write edited catalog cells back into the banners of the scripts.

A cell is named by its script, rule and banner key. The first line that opens
the key in the rule's banner takes the new value; further lines that open it
and the lines that continued its values go, and everything else keeps its
content. A key the banner lacks is added as its last line.

All edits of a script meet its row in one join and are applied inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebook.functions.text import BLANK, BLANK_NO_LF, strip_blank
from rulebook.operators.extract import _extend, barrier, parse_scripts
from rulebook.settings import DEFAULT_FORMAT, ScriptFormat

# A line feed before a line that opens an attribute.
OPENING = r"\n(?=" + BLANK_NO_LF + r"*#[^:\n]*:)"


def edits_by_script(edits: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """``script_id`` and its ``edits``, one per cell: rule, key, value and why it cannot be applied, if so."""
    value = F.regexp_replace(F.coalesce("value", F.lit("")), BLANK + "+", " ")
    cells = (
        edits.select("script_id", "rule_seq", strip_blank(F.col("key")).alias("key"), strip_blank(value).alias("value"))
        .groupBy("script_id", "rule_seq", "key")
        .agg(F.min("value").alias("value"), F.max("value").alias("other"))
    )
    writable = F.coalesce(~F.col("key").rlike("[:\n]") & (F.col("key") != fmt.sql_key), F.lit(False))
    reason = F.when(F.col("value") != F.col("other"), "several values").when(~writable, "not a banner key")
    cell = F.struct("rule_seq", "key", "value", reason.alias("reason"))
    return cells.groupBy("script_id").agg(F.array_sort(F.collect_list(cell)).alias("edits"))


def _cells_of(rule_seq: Column) -> Column:
    """The slice of ``cells``, which is in rule order, that belongs to a rule; ``starts`` says where each rule's begin."""
    start = F.get("starts", rule_seq - 1)
    return F.slice("cells", start + 1, F.get("starts", rule_seq) - start)


def _with_edited_descriptions(df: DataFrame, fmt: ScriptFormat) -> DataFrame:
    """Put the values of ``cells`` into the descriptions of ``rules``."""
    before = F.when(F.size("cells") == 0, F.array().cast("array<int>")).otherwise(
        F.flatten(
            F.transform(
                "cells",
                lambda c, i: F.array_repeat(i, c["rule_seq"] - F.when(i == 0, 0).otherwise(F.get("cells", i - 1)["rule_seq"])),
            )
        )
    )
    last_edited = F.coalesce(F.get("cells", F.size("cells") - 1)["rule_seq"], F.lit(0))
    df = df.withColumn("starts", F.concat(before, F.array_repeat(F.size("cells"), F.col("n_rules") + 1 - last_edited)))

    rules = F.transform("rules", lambda r: F.struct(r["description"].alias("description"), r["body"].alias("body"), _cells_of(r["rule_seq"]).alias("cells")))
    rules, fields = _extend(rules, ["description", "body", "cells"], {"last": lambda r: F.substring_index(r["description"], "\n", -1)})

    def pieces(r: Column) -> Column:
        return F.split(F.substring(r["description"], F.lit(1), F.length(r["description"]) - F.length(r["last"]) - 1), OPENING, -1)

    rules, fields = _extend(rules, fields, {"pieces": pieces})
    rules, fields = _extend(
        rules,
        fields,
        {
            "head": lambda r: F.element_at(r["pieces"], 1),
            "opened": lambda r: F.slice(r["pieces"], F.lit(2), F.size(r["pieces"]) - 1),
        },
        drop=["pieces"],
    )
    rules, fields = _extend(
        rules,
        fields,
        {"keys": lambda r: F.transform(r["opened"], lambda text: strip_blank(F.regexp_extract(text, "^[^#]*#([^:]*):", 1)))},
    )

    def line(cell: Column) -> Column:
        return F.concat(F.lit(fmt.indent + "# "), cell["key"], F.lit(": "), cell["value"])

    def description(r: Column) -> Column:
        def edited(text: Column, i: Column) -> Column:
            cells = F.filter(r["cells"], lambda c: c["key"] == F.get(r["keys"], i))
            new = F.when(F.array_position(r["keys"], F.get(r["keys"], i)) == i + 1, F.transform(cells, line)).otherwise(F.array().cast("array<string>"))
            # Later '#' lines of a piece have no colon: they are notes, not part of the value.
            notes = F.filter(F.split(text, "\n", -1), lambda t, at: (at > 0) & t.rlike("^" + BLANK + "*#"))
            return F.when(F.size(cells) == 0, F.array(text)).otherwise(F.concat(new, notes))

        added = F.transform(F.filter(r["cells"], lambda c: ~F.array_contains(r["keys"], c["key"])), line)
        lines = F.concat(F.array(r["head"]), F.flatten(F.transform(r["opened"], edited)), added, F.array(r["last"]))
        return F.when(F.size(r["cells"]) == 0, r["description"]).otherwise(F.array_join(lines, "\n"))

    rules = F.transform(rules, lambda r: F.struct(description(r).alias("description"), r["body"].alias("body")))
    return df.withColumn("rules", rules)


def apply_edits(scripts: DataFrame, edits: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """Scripts with their edited cells: ``script_id, known, text, unapplied``.

    ``scripts`` has ``script_id, text``; ``edits`` has ``script_id, rule_seq,
    key, value``. A value is written on one line, each run of blanks as one
    space; a null value empties the cell. Codes and parameters are not repaired.

    ``unapplied`` lists the edits left out, each with its ``reason``: several
    different values for one cell, a key that no banner line can open (the
    catalog's SQL column among them), a rule the script lacks, or a banner of
    one line. Edits of scripts that are not in the corpus come as rows of their
    own, which are not ``known`` and have no text.
    """
    given = scripts.select("script_id", "text", F.lit(True).alias("known"))
    joined = given.join(edits_by_script(edits, fmt), "script_id", "full")
    df = parse_scripts(joined, fmt).withColumn("known", F.coalesce("known", F.lit(False)))

    one_line = F.transform("rules", lambda r: F.instr(r["description"], "\n") == 0)
    df = barrier(df.select("script_id", "known", "text", "header", "tail", "n_rules", "rules", "edits", one_line.alias("one_line")))

    def judged(e: Column) -> Column:
        there = F.coalesce(e["rule_seq"].between(1, F.col("n_rules")), F.lit(False))
        reason = (
            F.when(~F.col("known"), "no such script")
            .when(~there, "no such rule")
            .when(e["reason"].isNotNull(), e["reason"])
            .when(F.get("one_line", e["rule_seq"] - 1), "banner of one line")
        )
        return F.struct(e["rule_seq"].cast("int").alias("rule_seq"), e["key"].alias("key"), e["value"].alias("value"), reason.alias("reason"))

    no_edits = F.array().cast("array<struct<rule_seq:int,key:string,value:string,reason:string>>")
    df = df.withColumn("edits", F.coalesce(F.transform("edits", judged), no_edits))
    df = barrier(
        df.select(
            *[c for c in df.columns if c != "edits"],
            F.filter("edits", lambda e: e["reason"].isNull()).alias("cells"),
            F.filter("edits", lambda e: e["reason"].isNotNull()).alias("unapplied"),
        )
    )
    df = _with_edited_descriptions(df, fmt)
    pieces = F.transform("rules", lambda r: F.concat(r["description"], F.lit("\n"), r["body"], F.lit("\n\n")))
    text = F.when(F.col("n_rules") == 0, F.col("text")).otherwise(
        F.concat(F.col("header"), F.array_join(pieces, ""), F.coalesce(F.col("tail"), F.lit("")))
    )
    return df.select("script_id", "known", F.when(F.col("known"), text).alias("text"), "unapplied")
