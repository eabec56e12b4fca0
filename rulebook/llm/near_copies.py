"""Group documents that are nearly the same text in nearly the same order.

The words of a text form shingles, labelled with how often they occurred
before. Each sketch takes the labelled shingles with the least hashes and keeps
their order in the text, so texts share a sketch when they agree in content and
order. Documents that share one are candidates; an alignment of their shingles
within a band decides. Verified links are closed to classes.

A bucket of candidates is first compared with its lead, the most connected
document, which joins most copies at a cost that grows with the bucket. Buckets
that still hold several classes are then searched in full: in small ones every two
texts of different classes are compared. Texts of large ones, which often share no
more than a common passage, meet when they share one of their rarest shingles.
Similar texts always do, as they differ in too few shingles to miss each other, so
every two similar texts that share a bucket end in one class.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rulebook.llm.hashing import ODD, mixed
from rulebook.llm.staging import join_groups, map_slices, saved, slices
from rulebook.operators.components import connected_components

#: Words in a shingle, shingles in a sketch, and sketches. Texts at similarity 0.8 miss each other once in 100,000 pairs.
WORDS, PICKED, SKETCHES = 5, 3, 16
SIMILARITY = 0.8
#: Most members of a bucket in which all are compared; those of larger ones must also share a rare shingle.
SMALL = 16
#: Counters of how common a shingle is. Shingles that share one only make the search slower.
COUNTERS = 1 << 20
#: Shingles that a task keeps while it compares texts.
HELD = 1 << 22
SEEDS = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64) * ODD)


def labelled_shingles(text: str) -> np.ndarray:
    """Hashes of the text's word shingles, each with its number among equal ones, in text order."""
    words = text.lower().split()
    ids = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    n = len(ids) - min(WORDS, len(ids)) + 1 if len(ids) else 0
    shingles = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(ids))):
        shingles = shingles * ODD + ids[i : i + n]
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    place = np.arange(n)
    starts = np.where(np.append(True, ranked[1:] != ranked[:-1])[:n], place, 0)
    label = np.empty(n, np.uint64)
    label[order] = place - np.maximum.accumulate(starts)
    return mixed(shingles + label * ODD)


def sketches(labelled: np.ndarray) -> np.ndarray:
    """One key per sketch: the least shingles under its own hash, in text order."""
    n, found = len(labelled), []
    if not n:
        return np.zeros(0, np.int64)
    for seeds in np.array_split(SEEDS, min(SKETCHES, n * SKETCHES // 2_000_000 + 1)):
        hashes = mixed(labelled[None, :] ^ seeds[:, None])
        picked = np.argpartition(hashes, PICKED - 1, axis=1)[:, :PICKED] if n > PICKED else np.tile(np.arange(n), (len(seeds), 1))
        keys = seeds.copy()
        for column in labelled[np.sort(picked, axis=1)].T:
            keys = mixed(keys * ODD + column)
        found.append(keys)
    return np.concatenate(found).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, enough: float = SIMILARITY) -> float:
    """Shingles that an alignment in order matches, as a share of all. Below ``enough`` it is an upper bound."""
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    share = lambda matched: matched / max(len(a) + len(b) - matched, 1)
    if share(len(in_a)) < enough:
        return share(len(in_a))
    # Similar texts differ in length by a bounded share, and no match lies further apart.
    near = np.abs(in_a - in_b) <= (1 - enough) * max(len(a), len(b)) + 1
    line = in_b[near][np.argsort(in_a[near])]
    if np.all(line[1:] > line[:-1]):
        return share(len(line))
    ends: list[int] = []
    for place in line.tolist():
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return share(len(ends))


def _sketched() -> object:
    def of(part: pa.RecordBatch) -> pa.RecordBatch:
        shingles = [labelled_shingles(text) for text in part.column("text").to_pylist()]
        made = [pa.array(map(len, shingles), pa.int64()), pa.array(map(sketches, shingles), pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("digest"), *made], ["doc_id", "digest", "length", "keys"])

    return of


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of a batch whose texts are similar."""
    # A text is in many pairs, so its shingles are kept for a while.
    held: dict[int, np.ndarray] = {}
    size = 0

    def shingles(text: str) -> np.ndarray:
        nonlocal size
        name = xxh64_intdigest(text)
        if name not in held:
            if size > HELD:
                held.clear()
                size = 0
            held[name] = labelled_shingles(text)
            size += len(held[name])
        return held[name]

    for part in slices(batches, "text_a"):
        pairs = zip(*(part.column(c).to_pylist() for c in ("text_a", "text_b")))
        keep = [aligned_similarity(shingles(a), shingles(b)) >= SIMILARITY for a, b in pairs]
        yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _candidates(distinct: DataFrame) -> DataFrame:
    """Buckets of at least two texts: ``key, doc_id, length, rank``. A text ranks by how many others it meets."""
    members = distinct.select("doc_id", "length", F.explode(F.array_distinct("keys")).alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(members.join(sizes, "key"), "sketch_buckets")
    weights = shared.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    rank = F.struct("weight", "doc_id")
    return saved(shared.join(weights, "doc_id").select("key", "doc_id", "length", rank.alias("rank")), "ranked_buckets")


def _led(buckets: DataFrame) -> DataFrame:
    """Members of each bucket with its ``lead``."""
    leads = buckets.groupBy("key").agg(F.max(F.struct("rank", "doc_id", "length")).alias("lead"))
    return buckets.join(leads, "key")


def _lengths_allow(a: str, b: str) -> Column:
    return F.least(a, b) / F.greatest(a, b) >= SIMILARITY


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are similar."""
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    alike = both.select("a", "b", "text_a", "text_b").mapInArrow(_alike, "a long, b long")
    return saved(alike, "near_links")


def _commonness(texts: DataFrame) -> np.ndarray:
    """How many shingles of the texts fall on each counter."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(COUNTERS, np.int64)
        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                np.add.at(held, labelled_shingles(text) % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["counter", "n"])

    sums = texts.select("text").mapInArrow(counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[sums.column("counter").to_numpy()] = sums.column("n").to_numpy()
    return counts


def rarest(labelled: np.ndarray, commonness: np.ndarray) -> np.ndarray:
    """The rarest shingles, rarest first, of which every similar text has one among its own."""
    order = np.lexsort((labelled, commonness[labelled % np.uint64(len(commonness))]))
    return labelled[order[: len(labelled) - ceil(len(labelled) * SIMILARITY - 1e-9) + 1]]


def _sharing_rare(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of members, of different classes, that share a rare shingle early enough to be similar."""
    texts = saved(members.join(texts, "doc_id"), "common_passage_texts")
    shared = texts.sparkSession.sparkContext.broadcast(_commonness(texts))

    def picked() -> object:
        def of(part: pa.RecordBatch) -> pa.RecordBatch:
            found = [rarest(labelled_shingles(text), shared.value).view(np.int64) for text in part.column("text").to_pylist()]
            return pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "length", "class")), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "length", "class", "rare"])

        return of

    rare = saved(map_slices(texts, "text", picked, "doc_id long, length long, class long, rare array<long>"), "rare_shingles")
    met = rare.select("doc_id", "length", "class", F.posexplode("rare").alias("before", "shingle"))
    # Besides the shared shingle only later ones can match, if it is the first that both have.
    reachable = F.least(F.col("a.length") - F.col("a.before"), F.col("b.length") - F.col("b.before"))
    needed = (F.col("a.length") + F.col("b.length")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    return _of_two_classes(met, "shingle", reachable >= needed)


def _of_two_classes(members: DataFrame, key: str, also: Column) -> DataFrame:
    """Distinct pairs that share ``key``, are of different classes and can be similar by their lengths."""
    a, b = members.alias("a"), members.alias("b")
    meet = (F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.class") != F.col("b.class"))
    pairs = a.join(b, meet & _lengths_allow("a.length", "b.length") & also)
    return pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


def near_copy_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every document; a class is named by its least id.

    Texts are linked when at least ``SIMILARITY`` of their five-word shingles
    align, letter case aside; classes are closed over links. Equal texts share
    a class, null counts as empty. Rows with a null id are left out; repeated
    rows are each returned, and rows that share an id share a class.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    digested = texts.select("doc_id", F.md5("text").alias("digest"), "text")
    sketched = saved(map_slices(digested, "text", _sketched, "doc_id long, digest string, length long, keys array<long>"), "sketches")
    # Copies of a text have equal sketches, so they are combined before they are shuffled.
    equal = sketched.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("length", "keys")])
    distinct = saved(equal, "distinct_texts")
    open_ = _candidates(distinct)
    # The ids grow with the corpus, so they are never sent to every task.
    wanted = saved(texts.join(open_.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"), "candidate_texts")
    led = saved(_led(open_), "led_buckets")
    behind = led.where("doc_id != lead.doc_id")
    pairs = behind.where(_lengths_allow("length", "lead.length")).select(F.col("doc_id").alias("a"), F.col("lead.doc_id").alias("b")).distinct()
    links = _verified(pairs, wanted)
    joined = connected_components(links, "a", "b")
    behind = behind.join(joined, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", "length", F.coalesce("component", "doc_id").alias("class"))
    behind = saved(behind, "open_buckets")
    several = behind.groupBy("key").agg(F.count("*").alias("size"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    left = behind.join(several.select("key", "size"), "key")
    large = left.where(F.col("size") > SMALL).select("doc_id", "length", "class").distinct()
    rest = _of_two_classes(left.where(F.col("size") <= SMALL), "key", F.lit(True)).union(_sharing_rare(large, wanted)).distinct()
    rest = saved(rest, "open_pairs")
    links = links.union(_verified(rest, wanted))
    classes = connected_components(links, "a", "b")
    named = distinct.join(classes, F.col("doc_id") == F.col("node"), "left").select("digest", "n", F.coalesce("component", "doc_id").alias("class_id"))
    return join_groups(sketched.select("doc_id", "digest"), saved(named, "text_classes"), "digest", "doc_id").drop("digest")
