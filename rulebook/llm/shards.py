"""Deal documents into shards of near equal bytes that hold similar documents.

The shards are the leaves of a k-d tree over the documents' metadata. Each node
is split along the dimension in which its documents are spread widest, at the
weighted median: where the bytes below fill the shards on one side. The cut is
found from sums over ever finer bins, so no documents are sorted or gathered.

Equal texts stay together. Large groups of them are placed first, and the tree
fills what room they leave; a group too large for one shard is dealt in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulebook.llm.staging import saved

#: Groups above this share of a shard are placed one by one; at most ``shards / LARGE`` exist.
LARGE = 1 / 200
#: Share of a shard by which a cut may miss the median.
MISS = 1 / 1000
#: Bits of a coordinate, of the tie-break behind it, and of the bins of one pass.
COORDINATE, TIE, STEP = 20, 40, 12
#: Documents that are numbered together.
NUMBERED = 50_000
DIMENSIONS = ("size_at", "source_at", "lang_at")


def _cuts(items: DataFrame, nodes: dict[int, tuple[str, float]], miss: float) -> dict[int, int]:
    """For each node, the position along its dimension below which the wanted bytes lie."""
    low, before = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0.0)
    open_, cuts, bits = set(nodes), {}, COORDINATE + TIE
    while open_:
        bits -= STEP
        place = _by_node({n: F.shiftright(F.col(nodes[n][0]) - F.lit(low[n]), bits) for n in open_})
        bins = items.where(F.col("node").isin(*open_)).select("node", place.alias("bin"), "bytes").where(f"bin >= 0 and bin < {1 << STEP}")
        sums = sorted(tuple(r) for r in bins.groupBy("node", "bin").agg(F.sum("bytes")).collect())
        for n in list(open_):
            cuts[n] = low[n]
            for _, at, size in (s for s in sums if s[0] == n):
                start = low[n] + (at << bits)
                if before[n] + size > nodes[n][1]:
                    cuts[n] = start if nodes[n][1] - before[n] <= size / 2 else start + (1 << bits)
                    if size <= miss or not bits:
                        open_.discard(n)
                    low[n] = start
                    break
                before[n] += size
                cuts[n] = start + (1 << bits)
            else:
                open_.discard(n)
    return cuts


def _by_node(values: dict[int, Column]) -> Column:
    chosen = F.lit(None)
    for node, value in values.items():
        chosen = F.when(F.col("node") == node, value).otherwise(chosen)
    return chosen


def _tree(items: DataFrame, room: list[float]) -> DataFrame:
    """Add ``shard`` to the items so that each shard gets the bytes it has room for."""
    target = max(sum(room) / len(room), 1)
    items, spans = items.withColumn("node", F.lit(0)), {0: (0, len(room))}
    while any(b - a > 1 for a, b in spans.values()):
        spread = items.groupBy("node").agg(F.sum("bytes").alias("bytes"), *[F.stddev_pop(F.shiftright(d, TIE)).alias(d) for d in DIMENSIONS])
        nodes = {}
        for r in spread.collect():
            a, b = spans[r["node"]]
            if b - a > 1:
                share = sum(room[a : (a + b) // 2]) / max(sum(room[a:b]), 1)
                nodes[r["node"]] = (max(DIMENSIONS, key=lambda d: r[d]), r["bytes"] * share)
        cuts = _cuts(items, nodes, MISS * target)
        side = _by_node({n: F.when(F.col(nodes[n][0]) < cut, 2 * n + 1).otherwise(2 * n + 2) for n, cut in cuts.items()})
        items = items.withColumn("node", F.coalesce(side, "node"))
        parents, spans = spans, {n: s for n, s in spans.items() if s[1] - s[0] == 1}
        for n, (a, b) in parents.items():
            if b - a > 1:
                spans |= {2 * n + 1: (a, (a + b) // 2), 2 * n + 2: ((a + b) // 2, b)}
    return items.withColumn("shard", _by_node({n: F.lit(a) for n, (a, _) in spans.items()}))


def deal(documents: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document.

    ``size`` is the text's bytes plus one, ``slot`` numbers each shard's
    documents from 0 without gaps. ``documents`` has ``doc_id``, ``text``,
    ``source`` and ``lang``; nulls count as empty. Repeated rows are each dealt.
    Equal texts share a shard unless they are more than a shard takes.
    """
    text = F.coalesce("text", F.lit(""))
    dealt = documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text).alias("digest"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("source", "lang")],
    )
    dealt = saved(dealt, "sized_documents")
    total = dealt.agg(F.sum("size")).first()[0] or 0
    target = max(total / shards, 1)
    groups = dealt.groupBy("digest").agg(F.sum("size").alias("bytes"))
    oversized = [r["digest"] for r in groups.where(F.col("bytes") > target).collect()]
    part = F.when(F.col("digest").isin(*oversized), F.pmod(F.xxhash64("doc_id"), F.lit(int(2 * shards / LARGE)))).otherwise(0) if oversized else F.lit(0)
    dealt = dealt.withColumn("part", part.cast("long"))
    tie = F.shiftrightunsigned(F.xxhash64("digest", "part"), 64 - TIE)
    at = lambda c: F.shiftleft(c.cast("long"), TIE) + tie
    name_at = lambda c: at(F.shiftright(F.crc32(F.min(c).cast("binary")), 32 - COORDINATE))
    items = dealt.groupBy("digest", "part").agg(
        F.sum("size").alias("bytes"),
        at(F.log2(F.min("size")) * ((1 << COORDINATE) / 40)).alias("size_at"),
        name_at("source").alias("source_at"),
        name_at("lang").alias("lang_at"),
    )
    items = saved(items, "text_groups")
    load, placed = [0] * shards, []
    for r in items.where(F.col("bytes") > LARGE * target).orderBy(F.desc("bytes"), "digest", "part").select("digest", "part", "bytes").collect():
        shard = min(range(shards), key=load.__getitem__)
        load[shard] += r["bytes"]
        placed.append((r["digest"], r["part"], shard))
    room = [max(target - n, 0) for n in load]
    light = _tree(items.where(F.col("bytes") <= LARGE * target), room).select("digest", "part", "shard")
    chosen = saved(light.union(items.sparkSession.createDataFrame(placed, "digest string, part long, shard int")), "group_shards")
    rows = dealt.join(chosen, ["digest", "part"]).withColumn("share", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(dealt.count() // NUMBERED + 1)))
    rows = saved(rows.select("doc_id", "size", "text_crc32", "shard", "share"), "dealt_documents")
    counts = rows.groupBy("shard", "share").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "share").orderBy("doc_id", "text_crc32"))
    numbered = rows.withColumn("number", number).join(counts, ["shard", "share"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot"))
