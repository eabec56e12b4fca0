"""Column expressions for exact text handling.

All of these are built-in Spark expressions, so they run inside the JVM and
stay in whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what a classic "trim" strips. Tabs,
# line feeds and control characters go, the ideographic space U+3000 stays.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Regex class of the same characters without the line feed, for patterns that
# must not run across lines.
BLANK_NO_LF = r"[\x00-\x09\x0B-\x20]"
BLANK = r"[\x00-\x20]"


def quote_regex(literal: str) -> str:
    """Java regex that matches ``literal`` exactly."""
    if "\\E" in literal:
        raise ValueError("marker literals may not contain \\E")
    return "\\Q" + literal + "\\E"


def strip_blank(col: Column) -> Column:
    """Strip U+0000..U+0020 from both ends (the ideographic space stays)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def normalize_text(col: Column) -> Column:
    """Null to empty, one leading byte-order mark dropped, CRLF and CR to LF."""
    text = F.coalesce(col, F.lit(""))
    text = F.regexp_replace(text, "^\ufeff", "")
    return F.regexp_replace(text, "\r\n?", "\n")


def count_literal(col: Column, literal: str) -> Column:
    """Non-overlapping occurrences of ``literal`` in ``col``."""
    return F.size(F.split(col, quote_regex(literal), -1)) - 1


def format_code(fmt: str, seq: Column) -> Column:
    """Expected rule code of a position, e.g. AM00001 (never truncates)."""
    return F.format_string(fmt, seq)


def clean_cell(value: Column, is_sql: Column) -> Column:
    """Catalog cell text as a spreadsheet shows it.

    In SQL each line loses exactly four leading space, tab, vertical-tab or
    form-feed characters when it starts with four such; in other values every
    line is trimmed. The whole cell is then trimmed; a missing value is "".
    """
    v = F.coalesce(value, F.lit(""))
    sql_cell = F.regexp_replace(v, r"(?md)^[ \t\x0B\f]{4}", "")
    text_cell = F.regexp_replace(v, r"(?md)^[\x00-\x09\x0B-\x20]+|[\x00-\x09\x0B-\x20]+$", "")
    return strip_blank(F.when(is_sql, sql_cell).otherwise(text_cell))


def word_pattern(token: str) -> str:
    """Case-insensitive whole-word regex: not next to a letter, digit or _."""
    return r"(?iu)(?<![\p{L}\p{Nd}_])" + quote_regex(token) + r"(?![\p{L}\p{Nd}_])"
