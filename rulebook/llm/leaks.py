"""Find benchmark questions in documents, also when their particulars were changed.

Numbers, units and names of any number of words are replaced by typed placeholders, so a question and
its copy with other particulars become the same template. Windows of template
words are hashed and joined; the windows that agree must lie in one line or in
lines little shifted against each other, and
a particular that the question repeats must be replaced alike throughout, unless
enough words agree as written. Questions too short for a window are searched
for as a whole, word for word.
Sparse probes first find the few documents for which all windows are formed.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulebook.llm.staging import saved

#: Words in a window.
WINDOW = 8
#: Words in a probe, and the distance of the probes in a document: every window holds a whole probe.
PROBE, STRIDE = 5, 4
#: Template words in one line that make a leak; a shorter question must match whole.
ALIGNED_WORDS = 13
#: Words by which parts of a question may be shifted against each other, as by a longer name.
SHIFT = 8
#: Words of the shortest question searched for; fewer stand in ordinary text by chance.
SHORTEST = 4
#: Most benchmark windows that are sent to every task; more are joined by a shuffle.
SENT = 1_000_000

NAME, NUMBER, UNIT, POINT = (chr(0xE001 + i) for i in range(4))
NUMBER_WORDS = (
    "zero|one|two|three|four|five|six|seven|eight|nine|ten|eleven|twelve|thirteen|fourteen|fifteen|sixteen|seventeen|eighteen|nineteen"
    "|twenty|thirty|forty|fifty|sixty|seventy|eighty|ninety|hundred|thousand|million|billion|dozen|half|twice"
)
UNITS = (
    "mm|cm|dm|m|km|inch|inches|feet|foot|ft|yards?|miles?|mg|g|kg|tons?|tonnes?|pounds?|lbs?|ounces?|oz|ml|cl|l|liters?|litres?|gallons?"
    "|seconds?|minutes?|hours?|days?|weeks?|months?|years?|percent|dollars?|euros?|cents?|degrees?|mph|kmh|watts?|volts?"
)


def particulars_marked(text: Column) -> Column:
    """The text with a typed mark in front of each number, unit and name.

    Each pattern begins with the rare character it needs and looks back from there.
    """
    digit = rf"[\p{{N}}{POINT}]"
    text = F.regexp_replace(text, r"[.,](?<=\p{N}[.,])(?=\p{N})", POINT)
    text = F.regexp_replace(text, rf"\p{{N}}(?<![\p{{L}}\p{{N}}{POINT}]\p{{N}}){digit}*", rf" {NUMBER}$0 ")
    text = F.regexp_replace(text, rf"(?i)(?<![\p{{L}}\p{{M}}\p{{N}}])(?:{NUMBER_WORDS})(?![\p{{L}}\p{{M}}\p{{N}}])", f"{NUMBER}$0")
    text = F.regexp_replace(text, rf"({NUMBER}[\p{{L}}\p{{N}}{POINT}]+ {{1,3}})({UNITS})(?![\p{{L}}\p{{N}}])", f"$1{UNIT}$2")
    # A capital starts a name unless it starts a sentence.
    text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll}\p{N},;] \p{Lu})\p{Ll}+", f"{NAME}$0")
    # First and last names make one word.
    return F.regexp_replace(text, rf" {NAME}(?<={NAME}\p{{L}}{{1,40}} {NAME})", POINT)


def _words(marked: Column) -> Column:
    return F.filter(F.split(F.lower(marked), rf"[^\p{{L}}\p{{M}}\p{{N}}{NAME}-{POINT}]+"), lambda w: w != "")


def _template(marked: Column) -> Column:
    return _words(F.regexp_replace(marked, rf"([{NAME}-{UNIT}])[\p{{L}}\p{{N}}{POINT}]+", "$1"))


def probes(texts: DataFrame, key: str, stride: int) -> DataFrame:
    """``key, probe``: hashes of ``PROBE`` template words in a row, starting at every ``stride``-th word."""
    marked = particulars_marked(F.coalesce("text", F.lit("")))
    split = texts.select(key, F.explode(F.array(_template(marked))).alias("words")).where(F.size("words") >= WINDOW)
    at = F.sequence(F.lit(1), F.size("words") - (PROBE - 1), F.lit(stride))
    return split.select(key, F.explode(F.transform(at, lambda i: F.xxhash64(F.slice("words", i, F.lit(PROBE))))).alias("probe"))


def windows(texts: DataFrame, key: str) -> DataFrame:
    """One row per template window: ``key, at, template, written, first, last``.

    ``written`` is a hash of the window as written, ``first`` and ``last`` of its outer words.
    """
    marked = texts.select(key, particulars_marked(F.coalesce("text", F.lit(""))).alias("marked"))
    both = F.struct(_words(F.col("marked")).alias("written"), _template(F.col("marked")).alias("template"))
    # Exploding a single element keeps the optimizer from repeating the split for every use of the words.
    split = marked.select(key, F.explode(F.array(both)).alias("words")).where(F.size("words.template") >= WINDOW)
    at = F.sequence(F.lit(1), F.size("words.template") - (WINDOW - 1))
    rows = F.transform(
        at,
        lambda i: F.struct(
            F.xxhash64(F.slice("words.template", i, F.lit(WINDOW))).alias("template"),
            F.xxhash64(F.slice("words.written", i, F.lit(WINDOW))).alias("written"),
            F.xxhash64(F.get("words.written", i - 1)).alias("first"),
            F.xxhash64(F.get("words.written", i + (WINDOW - 2))).alias("last"),
        ),
    )
    return split.select(key, F.posexplode(rows).alias("at", "w")).select(key, "at", "w.*")


def _plain_words() -> Column:
    return F.filter(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def short_questions(items: DataFrame) -> DataFrame:
    """``item_id, item_words, passage`` of the questions whose template is shorter than a window; ``passage`` is a hash of their words."""
    template = _template(particulars_marked(F.col("text")))
    short = items.where(F.size(template) < WINDOW).select("item_id", _plain_words().alias("words")).where(F.size("words") >= SHORTEST)
    return short.select("item_id", F.size("words").alias("item_words"), F.xxhash64("words").alias("passage")).distinct()


def copied_whole(documents: DataFrame, short: DataFrame, lengths: list[int]) -> DataFrame:
    """Documents that hold one of the ``short`` questions, whose lengths in words are given, word for word."""
    split = documents.select("doc_id", F.explode(F.array(_plain_words())).alias("words"))

    def passages(n: int) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size("words") - n, F.lit(0)))
        return F.transform(at, lambda i: F.struct(i.alias("at"), F.lit(n).alias("item_words"), F.xxhash64(F.slice("words", i + 1, F.lit(n))).alias("passage")))

    rows = split.select("doc_id", F.inline(F.concat(*[passages(n) for n in lengths])))
    held = rows.join(F.broadcast(short) if short.count() <= SENT else short, ["passage", "item_words"])
    held = held.groupBy("doc_id", "item_id", "item_words").agg(F.min("at").alias("at"))
    return held.select("doc_id", "item_id", "at", F.col("item_words").alias("matched_words"), "item_words", F.lit(False).alias("reworded"))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark question: ``doc_id, item_id, at, matched_words, item_words, reworded``.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. There is one row per document and
    question, for the place where most words agree; ``at`` counts template
    words from 0 and ``reworded`` says that particulars differ. Null and empty
    texts match nothing, nor do questions of fewer than four words, which
    ordinary text can hold by chance; those of up to seven must be copied word for
    word. Repeated rows count once.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null").distinct()
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    near = probes(items, "item_id", 1).select("probe").distinct()
    near = F.broadcast(near) if near.count() <= SENT else near
    likely = saved(probes(documents, "doc_id", STRIDE).join(near, "probe", "left_semi").select("doc_id").distinct(), "likely_leaks")
    suspects = documents.alias("d").join(likely.alias("l"), F.expr("d.doc_id <=> l.doc_id"), "left_semi")
    asked = windows(items, "item_id").withColumnsRenamed({"at": "item_at", "written": "item_written", "first": "item_first", "last": "item_last"})
    asked = asked.withColumn("item_words", F.max("item_at").over(Window.partitionBy("item_id")) + WINDOW)
    if asked.count() <= SENT:
        asked = F.broadcast(asked)
    found = windows(suspects, "doc_id").join(asked, "template")
    pair = lambda a, b: F.struct(F.col(a).alias("asked"), F.col(b).alias("found"))
    line = found.groupBy("doc_id", "item_id", "item_words", (F.col("at") - F.col("item_at")).cast("long").alias("start")).agg(
        F.collect_set("item_at").alias("matched"),
        F.collect_set(F.when(F.col("written") == F.col("item_written"), F.col("item_at"))).alias("verbatim"),
        F.collect_set(pair("item_first", "first")).alias("firsts"),
        F.collect_set(pair("item_last", "last")).alias("lasts"),
    )
    shifted = Window.partitionBy("doc_id", "item_id").orderBy("start").rangeBetween(0, SHIFT)
    sets = ["matched", "verbatim", "firsts", "lasts"]
    own = F.struct(F.lit(True).alias("own"), *sets)
    joined = F.struct(F.lit(False).alias("own"), *[F.array_distinct(F.flatten(F.collect_list(c).over(shifted))).alias(c) for c in sets])
    line = line.select("doc_id", "item_id", "item_words", "start", F.array(own, joined).alias("lines"))
    line = line.select("doc_id", "item_id", "item_words", "start", F.inline("lines"))
    swaps = F.array_union("firsts", "lasts")
    alike = F.size(F.array_distinct(F.transform(swaps, lambda s: s["asked"]))) == F.size(swaps)
    line = line.select(
        "doc_id",
        "item_id",
        F.greatest("start", F.lit(0)).cast("int").alias("at"),
        (F.when(alike, F.size("matched")).otherwise(F.size("verbatim")) + WINDOW - 1).alias("matched_words"),
        "item_words",
        "own",
        F.exists(swaps, lambda s: s["asked"] != s["found"]).alias("reworded"),
    )
    leaks = line.where(F.col("matched_words") >= F.least(F.lit(ALIGNED_WORDS), "item_words"))
    best = F.max_by(F.struct("at", "matched_words", "item_words", "reworded"), F.struct("matched_words", "own", -F.col("at")))
    leaks = leaks.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
    short = short_questions(items)
    # Templates of few words come in few lengths, whatever the number of questions.
    lengths = sorted(n for (n,) in short.select("item_words").distinct().collect())
    return leaks.unionByName(copied_whole(documents, short, lengths)) if lengths else leaks


def without_leaks(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question."""
    return documents.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
