"""Where rules come from: the tables their SQL reads, the change that brought the SQL in, and their past."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebook.functions.windows import lag_by_chunks
from rulebook.operators import audit, extract, feed
from rulebook.settings import DEFAULT_FORMAT, ScriptFormat

# Comments and strings come first; one left open runs to the end of the text.
TOKEN = re.compile(
    r"""--[^\n]*+|/\*.*?(?:\*/|\Z)|'(?:[^']++|'')*+(?:'|\Z)   # passed over
    |("(?:[^"]++|"")*+(?:"|\Z)|[^\W\d][\w$\#]*+)              # a name or keyword
    |\d[\w.]*+|\S""",
    re.VERBOSE | re.DOTALL,
)
# Words that end a list of tables at their level.
ENDS = frozenset("where group order having union intersect except minus limit offset fetch window connect start select set values qualify returning".split())
# Words after which a bracket is no function call.
NO_CALL = ENDS | frozenset("from join in exists any all some as on and or not when then else by using distinct with recursive lateral case is between like materialized only over".split())
# Words that can stand between FROM or JOIN and the table.
BEFORE_TABLE = frozenset(("lateral", "only", "table"))
# Words that cannot name a table.
NO_NAME = NO_CALL | frozenset(("inner", "left", "right", "full", "cross", "natural", "outer"))


@dataclass
class Level:
    """One pair of brackets, or the text outside all of them."""

    call: bool = False
    #: A table comes next; a comma leads to another one.
    expected: bool = False
    listing: bool = False
    #: Where a WITH clause stands: None, "name" before a name, "body" before its query.
    defining: str | None = None
    defined: set[str] = field(default_factory=set)
    found: set[str] = field(default_factory=set)


def tables_read(sql: str) -> set[str]:
    """Tables named in FROM and JOIN clauses at any depth, in lower case without quotes and white space.

    Names that a WITH clause defines hold in its own brackets and below. FROM
    in a function call counts only after a SELECT there, and IS DISTINCT FROM
    never does. Broken SQL gives what its FROM and JOIN words lead to.
    """
    tokens = [(m.group(), m.group(1) is not None) for m in TOKEN.finditer(sql) if not m.group().startswith(("--", "/*", "'"))]
    words = [t.lower() if named and t[0] != '"' else t if not named else "" for t, named in tokens]
    levels = [Level()]
    read: set[str] = set()

    def close() -> None:
        level = levels.pop()
        left = {name for name in level.found if name not in level.defined}
        (levels[-1].found if levels else read).update(left)

    i = 0
    while i < len(tokens):
        word, level = words[i], levels[-1]
        before = words[i - 1] if i else ""
        if word == "(":
            called = i > 0 and tokens[i - 1][1] and before not in NO_CALL and level.defining is None and not level.expected
            levels.append(Level(call=called, expected=level.expected, listing=level.expected))
            level.expected = False
        elif word == ")":
            if len(levels) > 1:
                close()
        elif word == ";":
            while levels:
                close()
            levels.append(Level())
        elif word == ",":
            level.expected = level.listing and level.defining is None
            level.defining = level.defining and "name"
        elif word == "with" and before != "start" and defines(words[i + 1 : i + 4]):
            level.defining, level.expected = "name", False
        elif level.defining == "name" and tokens[i][1] and word != "recursive":
            level.defined.add(plain(tokens[i][0]))
            level.defining = "body"
        elif word == "select":
            level.call, level.listing, level.expected, level.defining = False, False, False, None
        elif word == "join" or word == "from" and not level.call and not (before == "distinct" and i > 1 and words[i - 2] in ("is", "not")):
            level.expected, level.listing = True, True
        elif word in ENDS:
            level.listing = level.expected = False
        elif level.expected and tokens[i][1] and word not in BEFORE_TABLE:
            level.expected = False
            if word not in NO_NAME:
                last = i
                while last + 2 < len(tokens) and words[last + 1] == "." and tokens[last + 2][1]:
                    last += 2
                # A bracket right after the name makes it a table function.
                if last + 1 == len(tokens) or words[last + 1] != "(":
                    level.found.add(".".join(plain(t) for t, named in tokens[i : last + 1] if named))
                i = last
        i += 1
    while levels:
        close()
    return read


def defines(following: list[str]) -> bool:
    """Whether the words after WITH name a query; quoted names are empty words."""
    name, then = [*following, ".", "."][following[:1] == ["recursive"] :][:2]
    return name not in ("(", "ordinality", "ties") and then in ("as", "(")


def plain(name: str) -> str:
    """A name in lower case, without double quotes and white space."""
    return "".join(name.replace('"', "").split()).lower()


def rule_source_tables(parsed: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """The tables that every rule's SQL reads: ``script_id, rule_seq, table_name, active``."""

    @F.pandas_udf("array<string>")
    def tables(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sql in batches:
            yield sql.map(lambda text: sorted(tables_read(text)))

    rules = extract.explode_rules(parsed)
    return rules.select("script_id", "rule_seq", F.explode(tables("rule_sql")).alias("table_name"), audit.is_active(F.col("status"), fmt).alias("active"))


def rule_keys(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``keys``, a digest of each rule's SQL without its own code, in rule order."""
    parsed = extract.codes_and_sql(texts)
    code = lambda r: F.coalesce(r["code"], F.lit(""))
    sql = lambda r: F.when(F.length(code(r)) > 0, F.replace(r["rule_sql"], code(r), F.lit(""))).otherwise(r["rule_sql"])
    keys = F.transform("rules", lambda r: F.unhex(F.md5(sql(r))))
    return parsed.select(*[c for c in texts.columns if c != "text"], keys.alias("keys"))


def rule_origins(scripts: DataFrame, changes: DataFrame) -> DataFrame:
    """The change that brought in each standing rule's SQL: ``script_id, rule_seq, change_id, author, changed_at``.

    ``scripts`` has ``script_id`` and ``keys``, ``changes`` the feed's columns
    with ``keys`` in place of the text, one row per change (see
    :func:`rule_keys`). A version brings in the SQL that the version before it
    lacks. Of the versions that bring in a standing rule's SQL the latest began
    the unbroken run that lasts until now. All fields are null if that is the
    corpus row.
    """
    chain = feed.version_chain(scripts.withColumn("author", F.lit(None).cast("string")), changes, ["keys", "author"])
    known = F.when(F.col("has_prev"), F.col("prev_keys")).otherwise(F.array().cast("array<binary>"))
    version = F.struct(F.col("change_id").isNotNull().alias("changed"), "changed_at", "change_id", "author")
    brought = chain.select("script_id", version.alias("version"), F.explode(F.array_except("keys", known)).alias("key"))
    origins = brought.groupBy("script_id", "key").agg(F.max("version").alias("origin"))
    # The last version of a script is combined on the map side, however many it has.
    rows = scripts.select("script_id", F.lit("I").alias("op"), "keys", F.lit(None).alias("changed_at"), F.lit(None).alias("change_id"), F.lit(None).alias("author"))
    rows = rows.unionByName(changes.select("script_id", "op", "keys", "changed_at", "change_id", "author"))
    standing = rows.groupBy("script_id").agg(F.max_by(F.struct("op", "keys"), version).alias("last")).where("last.op != 'D'")
    rules = standing.select("script_id", F.posexplode("last.keys").alias("place", "key"))
    found = rules.join(origins, ["script_id", "key"])
    return found.select("script_id", (F.col("place") + 1).cast("int").alias("rule_seq"), "origin.change_id", "origin.author", "origin.changed_at")


def standing_rules(texts: DataFrame, fmt: ScriptFormat = DEFAULT_FORMAT) -> DataFrame:
    """Replace ``text`` by ``rules``, what an audit depends on, and ``keys``, a digest of each rule, both in rule order."""
    fields = lambda r: F.struct(r["code"].alias("code"), audit.is_active(r["status"], fmt).alias("active"), r["rule_sql"].alias("rule_sql"))
    parsed = extract.parse_scripts(texts, fmt).withColumn("rules", F.transform("rules", fields))
    keys = F.transform("rules", lambda r: F.unhex(F.md5(F.to_json(r))))
    return parsed.select(*[c for c in texts.columns if c != "text"], "rules", keys.alias("keys"))


def rule_history(scripts: DataFrame, changes: DataFrame) -> DataFrame:
    """Every rule's past: ``script_id, rule_seq, valid_from, valid_to, code, active, rule_sql``.

    Both tables are as :func:`standing_rules` returns them, with at most one
    change per script and instant. A row holds from ``valid_from`` on, null for
    the corpus row, until just before ``valid_to``, null if it still does. Rows
    follow each other at one position of a script: a version that leaves the
    position as it was adds none.
    """
    chain = feed.version_chain(scripts, changes, ["keys"], keep=("rules",))
    none = F.array().cast("array<binary>")
    chain = chain.withColumn("before", F.when(F.col("has_prev"), F.coalesce("prev_keys", none)).otherwise(none))
    places = F.sequence(F.lit(0), F.greatest(F.size("keys"), F.size("before")))
    altered = F.filter(places, lambda i: ~F.get("keys", i).eqNullSafe(F.get("before", i)))
    turns = chain.select("script_id", "changed_at", "rules", F.explode(altered).alias("place"))
    turns = turns.select(F.struct("script_id", "place").alias("position"), "changed_at", F.get("rules", F.col("place")).alias("rule"))
    # Read backwards, the row before a turn is the next one, where it ends. The corpus row is the first of all.
    back = F.coalesce(-F.unix_micros("changed_at"), F.lit((1 << 63) - 1))
    turns = turns.withColumn("_back", back).withColumn("_day", F.expr("_back div 86400000000"))
    periods = lag_by_chunks(turns, "position", "_day", ["_back"], ["changed_at"]).where("rule is not null")
    return periods.select(
        "position.script_id", (F.col("position.place") + 1).cast("int").alias("rule_seq"), F.col("changed_at").alias("valid_from"), F.col("prev_changed_at").alias("valid_to"), "rule.*"
    )
