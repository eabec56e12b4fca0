"""Extraction: annotated scripts to rule, attribute and envelope tables.

A script is parsed inside its own row. :func:`parse_scripts` turns the text
into an array of rule structs with Spark's built-in string, array and
higher-order functions, so extraction is a narrow transformation: no shuffle,
no Python worker, parallel across scripts. Per-rule tables are produced by
``inline`` of that array.

Rules of the format (all matching is exact and case-sensitive; "blank" means
the characters U+0000 to U+0020, the ideographic space is not blank):

* Text is normalized first: null becomes "", one leading U+FEFF is dropped,
  CRLF and lone CR become LF.
* A rule starts at every line whose text after leading blanks starts with the
  open marker. The header is everything before the first such line. The last
  rule is cut at its first ';': the tail is the indent plus the trimmed text
  from that ';' on; without a ';' the tail is null.
* Within a rule, lines up to and including the first close-marker line, and
  every later close-marker line, form the description; the other lines form
  the body. Both are trimmed and indented.
* Banner attributes come from the description without its first and last
  line: a '#' line with an ASCII ':' opens an attribute, a '#' line without
  ':' is ignored, other lines continue the open value. A repeated key keeps
  its first position and its last value.
* The rule's standalone SQL is the trimmed body without an outer ``/* */``
  wrapper and without one leading ``UNION ALL``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebook.functions.text import (
    BLANK,
    BLANK_NO_LF,
    normalize_text,
    quote_regex,
    strip_blank,
)
from rulebook.settings import DEFAULT_FORMAT, ScriptFormat

FieldExprs = dict[str, Callable[[Column], Column]]


def _extend(arr: Column, fields: Sequence[str], new: FieldExprs, drop: Sequence[str] = ()) -> tuple[Column, list[str]]:
    """Add fields to every struct of ``arr``; each new field is computed once.

    Each call is one ``transform``: its result array is materialized per row,
    so fields computed here are read, not recomputed, by later stages.
    """
    keep = [f for f in fields if f not in drop]

    def build(r: Column) -> Column:
        return F.struct(*[r[f].alias(f) for f in keep], *[fn(r).alias(name) for name, fn in new.items()])

    return F.transform(arr, build), keep + list(new)


def barrier(df: DataFrame) -> DataFrame:
    """Stop the optimizer from copying the expressions above into later filters.

    A filter on a generator's output cannot be pushed below the generator, so
    the parse runs once however many predicates later refer to its columns.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _attr(attrs: Column, key: str) -> Column:
    """Value of ``key`` in an ordered attribute array, null when absent."""
    return F.try_element_at(F.filter(attrs, lambda a: a["key"] == F.lit(key)), F.lit(1))["value"]


def _with_blocks(df: DataFrame, fmt: ScriptFormat) -> DataFrame:
    """Add ``header``, ``tail``, ``n_rules`` and ``_blocks``, the text of each rule."""
    open_re = BLANK_NO_LF + "*" + quote_regex(fmt.open_marker)
    indent = F.lit(fmt.indent)

    df = df.withColumn("_parts", F.split(F.concat(F.lit("\n"), F.col("text")), r"\n(?=" + open_re + ")", -1))
    df = df.withColumns(
        {
            "n_rules": (F.size("_parts") - 1).cast("int"),
            "_first": F.element_at("_parts", 1),
            "_last": F.element_at("_parts", -1),
        }
    )
    df = df.withColumn("_semi", F.instr("_last", ";"))
    n = F.col("n_rules")
    header = (
        F.when(n == 0, F.col("text"))
        .when(F.col("_first") == "", F.lit(""))
        .otherwise(F.concat(F.substring("_first", 2, 1 << 30), F.lit("\n")))
    )
    tail = F.when((n > 0) & (F.col("_semi") > 0), F.concat(indent, strip_blank(F.substring("_last", F.col("_semi"), 1 << 30))))
    blocks = F.transform(
        F.slice("_parts", F.lit(2), n),
        lambda b, i: F.when((i == n - 1) & (F.col("_semi") > 0), F.substring(b, F.lit(1), F.col("_semi") - 1)).otherwise(b),
    )
    return df.withColumns({"header": header, "tail": tail, "_blocks": blocks}).drop("_parts", "_first", "_last", "_semi")


def _is_wrapped(body: Column) -> Column:
    return body.startswith("/*") & body.endswith("*/") & (F.length(body) >= 4)


def _unwrapped(body: Column) -> Column:
    return F.when(_is_wrapped(body), strip_blank(F.substring(body, F.lit(3), F.length(body) - 4))).otherwise(body)


def _without_union(sql: Column, fmt: ScriptFormat) -> Column:
    kw = fmt.union_keyword
    return F.when(sql.startswith(kw), strip_blank(F.substring(sql, len(kw) + 1, 1 << 30))).otherwise(sql)


def _parse(df: DataFrame, fmt: ScriptFormat) -> DataFrame:
    close_re = "^" + BLANK + "*" + quote_regex(fmt.close_marker)
    hash_re = "^" + BLANK + "*#"
    indent = F.lit(fmt.indent)
    df = _with_blocks(df, fmt)

    # Stage 1: blocks to lines, and which lines close the banner.
    rules = F.transform("_blocks", lambda b, i: F.struct((i + 1).cast("int").alias("rule_seq"), b.alias("block"), F.split(b, "\n", -1).alias("_lines")))
    fields = ["rule_seq", "block", "_lines"]
    rules, fields = _extend(rules, fields, {"_close": lambda r: F.transform(r["_lines"], lambda line: line.rlike(close_re))})
    rules, fields = _extend(rules, fields, {"_first_close": lambda r: F.array_position(r["_close"], True).cast("int")})

    # Stage 2: description and body.
    def desc(r: Column) -> Column:
        lines = F.filter(
            r["_lines"],
            lambda line, i: (r["_first_close"] == 0) | (i < r["_first_close"]) | F.element_at(r["_close"], i + 1),
        )
        return F.concat(indent, strip_blank(F.array_join(lines, "\n")))

    def body(r: Column) -> Column:
        lines = F.filter(
            r["_lines"],
            lambda line, i: (r["_first_close"] > 0) & (i >= r["_first_close"]) & ~F.element_at(r["_close"], i + 1),
        )
        return F.concat(indent, strip_blank(F.array_join(lines, "\n")))

    rules, fields = _extend(
        rules,
        fields,
        {"description": desc, "body": body, "closed": lambda r: r["_first_close"] > 0},
        drop=["_lines", "_close", "_first_close"],
    )

    # Stage 3: banner lines between the first and the last description line.
    rules, fields = _extend(rules, fields, {"_dlines": lambda r: F.split(r["description"], "\n", -1)})
    rules, fields = _extend(
        rules,
        fields,
        {"_inner": lambda r: F.filter(r["_dlines"], lambda line, i: (i > 0) & (i < F.size(r["_dlines"]) - 1))},
        drop=["_dlines"],
    )

    def colonless(line: Column) -> Column:
        return line.rlike(hash_re) & (F.instr(line, ":") == 0)

    rules, fields = _extend(
        rules,
        fields,
        {
            "colonless_lines": lambda r: F.size(F.filter(r["_inner"], colonless)).cast("int"),
            "_kept": lambda r: F.filter(r["_inner"], lambda line: ~colonless(line)),
        },
        drop=["_inner"],
    )
    piece_split = r"\n(?=" + BLANK_NO_LF + "*#)"
    rules, fields = _extend(
        rules,
        fields,
        {"_pieces": lambda r: F.filter(F.split(F.array_join(r["_kept"], "\n"), piece_split, -1), lambda p: p.rlike(hash_re))},
        drop=["_kept"],
    )

    def key_value(p: Column) -> Column:
        first_line = F.substring_index(p, "\n", 1)
        key = strip_blank(F.regexp_extract(first_line, r"(?s)^[^#]*#([^:]*):", 1))
        first_value = strip_blank(F.regexp_extract(first_line, r"(?s)^[^#]*#[^:]*:(.*)$", 1))
        rest = F.substring(p, F.length(first_line) + 1, 1 << 30)
        return F.struct(key.alias("key"), strip_blank(F.concat(first_value, rest)).alias("value"))

    rules, fields = _extend(rules, fields, {"_kv": lambda r: F.transform(r["_pieces"], key_value)}, drop=["_pieces"])
    rules, fields = _extend(rules, fields, {"_keys": lambda r: F.array_distinct(F.transform(r["_kv"], lambda x: x["key"]))})

    def last_value(r: Column) -> Column:
        return F.transform(
            r["_keys"],
            lambda k: F.struct(k.alias("key"), F.element_at(F.filter(r["_kv"], lambda x: x["key"] == k), -1)["value"].alias("value")),
        )

    rules, fields = _extend(
        rules,
        fields,
        {
            "attrs": last_value,
            "key_opens": lambda r: F.size(r["_kv"]).cast("int"),
        },
        drop=["_kv", "_keys"],
    )

    # Stage 4: standalone SQL and the keys the jobs read.
    rules, fields = _extend(rules, fields, {"_trimmed": lambda r: strip_blank(r["body"])})

    rules, fields = _extend(
        rules,
        fields,
        {"commented": lambda r: _is_wrapped(r["_trimmed"]), "_unwrapped": lambda r: _unwrapped(r["_trimmed"])},
        drop=["_trimmed"],
    )
    rules, fields = _extend(
        rules,
        fields,
        {
            "rule_sql": lambda r: _without_union(r["_unwrapped"], fmt),
            "code": lambda r: _attr(r["attrs"], fmt.code_key),
            "status": lambda r: _attr(r["attrs"], fmt.status_key),
            "deadline": lambda r: _attr(r["attrs"], fmt.deadline_key),
        },
        drop=["_unwrapped"],
    )
    return df.withColumn("rules", rules).drop("_blocks")


def parse_scripts(scripts: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT, text_col: str = "text") -> DataFrame:
    """Parse every script of a corpus table in its own row.

    Works on any frame with a ``script_id`` and a text column, such as the
    corpus table or the change feed. Keeps all input columns; ``raw_text`` is the text as given, ``text`` the
    normalized text. Adds ``header``, ``tail``, ``n_rules`` and ``rules``, an
    array of structs in rule order with ``rule_seq``, ``block``,
    ``description``, ``body``, ``closed``, ``attrs`` (banner keys only),
    ``rule_sql``, ``commented``, ``code``, ``status``, ``deadline`` and the
    lint counters ``colonless_lines`` and ``key_opens``.
    """
    df = scripts.withColumn("raw_text", F.col(text_col)).withColumn("text", normalize_text(F.col(text_col)))
    return barrier(_parse(df, fmt))


def codes_and_sql(scripts: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """Replace ``text`` by ``rules``, the ``code`` and ``rule_sql`` of each rule as :func:`parse_scripts` gives them.

    Blocks are cut at their markers instead of line by line, and of the banner
    only the code is read, which takes about half the time.
    """
    rest = F.lit(1 << 30)
    close_re = BLANK_NO_LF + "*" + quote_regex(fmt.close_marker)
    hash_re = BLANK_NO_LF + "*#"

    def cut(b: Column) -> Column:
        """The block before its first close-marker line, and from the marker on if there is such a line."""
        before = F.substring_index(b, fmt.close_marker, 1)
        starts_line = strip_blank(F.substring_index(before, "\n", -1)) == ""
        # Seldom the marker first stands inside a line.
        lines = F.split(F.concat(F.lit("\n"), b), r"(?<=\n)(?=" + close_re + ")", 2)
        return F.when(~b.contains(fmt.close_marker), F.array(b)).when(starts_line, F.array(before, F.substring(b, F.length(before) + 1, rest))).otherwise(lines)

    df = _with_blocks(scripts.withColumn("text", normalize_text(F.col("text"))), fmt)
    rules, fields = _extend(F.transform("_blocks", lambda b: F.struct(cut(b).alias("_cut"))), ["_cut"], {"_line": lambda r: F.substring_index(F.get(r["_cut"], F.lit(1)), "\n", 1)})
    after = lambda r: F.when(r["_line"].isNull(), "").otherwise(F.substring(r["_cut"][1], F.length(r["_line"]) + 1, rest))
    rules, fields = _extend(rules, fields, {"_after": after})

    # Later close-marker lines belong to the banner too.
    later_re = r"\n" + close_re + r"[^\n]*"
    again = lambda r: r["_after"].contains(fmt.close_marker)
    later = lambda r: F.when(again(r), F.array_join(F.regexp_extract_all(r["_after"], F.lit(later_re), F.lit(0)), "")).otherwise("")
    banner = lambda r: strip_blank(F.concat(r["_cut"][0], F.coalesce(r["_line"], F.lit("")), later(r)))
    body = lambda r: strip_blank(F.when(again(r), F.regexp_replace(r["_after"], later_re, "")).otherwise(r["_after"]))
    rules, fields = _extend(rules, fields, {"_banner": banner, "_trimmed": body}, drop=["_cut", "_line", "_after"])

    # The banner's lines but the first and last, each after a line feed, without '#' lines that lack a colon.
    inner = lambda r: F.regexp_replace(F.regexp_extract(r["_banner"], r"(?s)^[^\n]*(\n.*)\n", 1), r"\n" + hash_re + r"[^\n:]*+(?![^\n])", "")
    entries = lambda r: F.filter(F.split(inner(r), r"\n(?=" + hash_re + ")", -1), lambda p, i: (i > 0) & p.contains(fmt.code_key))
    key = lambda p: F.substring_index(p, ":", 1)
    named = lambda p: strip_blank(F.substring(key(p), F.instr(key(p), "#") + 1, rest)) == fmt.code_key
    rules, fields = _extend(rules, fields, {"_entry": lambda r: F.try_element_at(F.filter(entries(r), named), F.lit(-1)), "_unwrapped": lambda r: _unwrapped(r["_trimmed"])}, drop=["_banner", "_trimmed"])

    def code(r: Column) -> Column:
        first_line = F.substring_index(r["_entry"], "\n", 1)
        value = strip_blank(F.substring(first_line, F.length(key(first_line)) + 2, rest))
        return strip_blank(F.concat(value, F.substring(r["_entry"], F.length(first_line) + 1, rest)))

    rules, _ = _extend(rules, fields, {"code": code, "rule_sql": lambda r: _without_union(r["_unwrapped"], fmt)}, drop=fields)
    return df.select(*[c for c in scripts.columns if c != "text"], rules.alias("rules"))


def explode_rules(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per rule: ``script_id``, the ``keep`` columns and the rule fields."""
    return parsed.select("script_id", *keep, F.inline("rules"))


def script_envelopes(parsed: DataFrame) -> DataFrame:
    """Header, tail and rule count of every script."""
    return parsed.select("script_id", "header", "tail", "n_rules")


def split_rules(parsed: DataFrame) -> DataFrame:
    """Ordered raw rule blocks; scripts without rules give no rows."""
    return explode_rules(parsed).select("script_id", "rule_seq", "block")


def rule_sections(parsed: DataFrame) -> DataFrame:
    """Every rule's trimmed, indented description and body."""
    return explode_rules(parsed).select("script_id", "rule_seq", "description", "body")


def rule_attributes(parsed: DataFrame) -> DataFrame:
    """Long table of banner attributes in first-seen key order."""
    rules = explode_rules(parsed).select("script_id", "rule_seq", "attrs")
    return rules.select(
        "script_id",
        "rule_seq",
        F.posexplode("attrs").alias("attr_pos", "attr"),
    ).select("script_id", "rule_seq", F.col("attr_pos").cast("int"), F.col("attr.key").alias("key"), F.col("attr.value").alias("value"))


def rule_sql(parsed: DataFrame) -> DataFrame:
    """Every rule's standalone SQL."""
    return explode_rules(parsed).select("script_id", "rule_seq", "rule_sql")


def with_sql_entry(attrs: Column, sql: Column, fmt: ScriptFormat = DEFAULT_FORMAT) -> Column:
    """Attributes with the ('sql', rule_sql) entry: last, or in place of a banner 'sql' key."""
    key = F.lit(fmt.sql_key)
    return F.when(
        F.exists(attrs, lambda a: a["key"] == key),
        F.transform(attrs, lambda a: F.when(a["key"] == key, F.struct(key.alias("key"), sql.alias("value"))).otherwise(a)),
    ).otherwise(F.concat(attrs, F.array(F.struct(key.alias("key"), sql.alias("value")))))


def rules_table(parsed: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """One nested row per rule, attributes including the 'sql' entry."""
    rules = explode_rules(parsed)
    return rules.select(
        "script_id",
        "rule_seq",
        "description",
        "body",
        with_sql_entry(F.col("attrs"), F.col("rule_sql"), fmt).alias("attrs"),
        "rule_sql",
    )
