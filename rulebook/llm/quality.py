"""Judge documents by their own words and by the record of the site they come from.

Words, word beginnings and layout traits are hashed to entries, a fixed number
of them. Entries are counted over all labelled rows, and a logistic model weighs
the telling ones. Site records are estimated
in two levels: a host's rate of bad documents is drawn towards the rate of all
documents, and a path's rate towards its host's, the more the fewer documents
it has. A document's evidence and its path's rate give the final probability.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebook.llm.staging import saved, slices

#: What is judged: the label columns, and the value that means bad.
FAULTS = {"low_quality": ("quality", 0), "toxic": ("toxic", 1)}
#: Greatest probability of a fault at which a document is kept.
TOLERATED = 0.25
#: About as many labelled documents as the weights are fitted on; all of them are counted.
FITTED = 20_000
#: Entries that traits are hashed to. This bounds all memory that the classifier takes.
ENTRIES = 1 << 21
#: Bits of the table that tells every task which documents can have labels, 8 MB however many labels there are.
LABEL_BITS = 1 << 26
#: Distinct words whose entries a task holds.
HELD = 150_000
WORD = re.compile(r"\w+")


def capitals(text: str) -> int:
    """Tenths of the text's letters that are capitals, rounded down."""
    # Each distinct character is looked at once, which is far faster for long texts.
    counts = np.bincount(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32))
    found = [(chr(c), int(counts[c])) for c in np.flatnonzero(counts)]
    return 10 * sum(n for c, n in found if c.isupper()) // (sum(n for c, n in found if c.isalpha()) or 1)


def word_traits(word: str) -> list[str]:
    """A word and its beginnings (``begin~``)."""
    return [word, *(f"{word[:n]}~" for n in (4, 5, 6) if len(word) > n)]


def layout_traits(text: str, words: list[str], kinds: set[str]) -> list[str]:
    """Coarse traits of a text's layout (``=name>step``)."""
    length = max(len(text), 1)
    layout = {
        "capitals": capitals(text),
        "symbols": int(60 * len(re.findall(r"[^\w\s.,;:'\"()?-]", text)) / length),
        "bars": min(text.count("|") * 100 // length, 5),
        "kinds": 10 * len(kinds) // max(len(words), 1) if len(words) > 20 else 10,
        "length": min(len(words), 64).bit_length(),
    }
    return [f"={name}>{step}" for name, level in layout.items() for step in range(min(level, 12))]


def entry(trait: str) -> int:
    return zlib.crc32(trait.encode()) % ENTRIES


def packed(traits: list[str]) -> bytes:
    """Entries of traits as 32-bit numbers, a few bytes instead of a list."""
    return array("i", map(entry, traits)).tobytes()


class Entries:
    """Entries of texts; those of words met before are held."""

    def __init__(self) -> None:
        self.of_word: dict[str, bytes] = {}

    def __call__(self, text: str) -> np.ndarray:
        """The distinct entries of a text, in ascending order."""
        words = WORD.findall(text.lower())
        kinds = set(words)
        if len(self.of_word) > HELD:
            self.of_word.clear()
        for word in kinds.difference(self.of_word):
            self.of_word[word] = packed(word_traits(word))
        return np.unique(np.frombuffer(packed(layout_traits(text, words, kinds)) + b"".join(map(self.of_word.__getitem__, kinds)), np.int32))


@dataclass(frozen=True)
class Classifier:
    """The telling entries in ascending order, their weights, one column per fault, and the base log-odds."""

    entries: np.ndarray
    weights: np.ndarray
    base: np.ndarray
    trained_on: np.ndarray

    def __contains__(self, trait: str) -> bool:
        return entry(trait) in self.entries

    def evidence(self, found: np.ndarray) -> np.ndarray:
        """Log-odds of each fault, for the entries of a text, beyond those of the training rows as a whole."""
        return self.base + self.weights[_places(self.entries, found)].sum(0) - self.trained_on


def _places(entries: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Places in ``entries`` of those that are found there."""
    place = np.searchsorted(entries, found)
    return place[entries[np.minimum(place, len(entries) - 1)] == found] if len(entries) else place[:0]


def _log_odds(p):
    return np.log(p) - np.log1p(-p)


def _telling(labelled: DataFrame) -> np.ndarray:
    """Entries whose share among bad documents differs surely from that among good ones."""
    names = list(FAULTS)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries_of, counts = Entries(), np.zeros((1 + len(names), ENTRIES), np.int32)
        for part in slices(batches, "text"):
            for text, *marks in zip(*(part.column(c).to_pylist() for c in ("text", *names))):
                found = entries_of(text)
                for held, marked in zip(counts, [1, *marks]):
                    if marked:
                        held[found] += 1
        used = np.flatnonzero(counts[0])
        for some in np.array_split(used, len(used) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *map(pa.array, counts[:, some])], ["entry", "n", *names])

    used = labelled.select("text", *names).mapInArrow(counted, "entry int, n int, " + ", ".join(f"{n} int" for n in names))
    counts = used.groupBy("entry").agg(*[F.sum(c).alias(c) for c in ("n", *names)]).where("n >= 5")
    totals = labelled.agg(F.count("*").alias("n"), *[F.sum(n).alias(n) for n in names]).first()
    tells = F.lit(False)
    for name in names:
        share = (totals[name] or 0) / max(totals["n"], 1)
        if 0 < share < 1:
            tells |= F.abs(F.col(name) - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share)) > 5
    # At most ENTRIES numbers.
    return np.sort(counts.where(tells).select("entry").toArrow().column("entry").to_numpy())


def possibly_labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Leave out most documents without labels where they are read, so that their texts are not moved to a join.

    Each label sets one bit, chosen by a hash of its ``doc_id``. A document with
    labels always stays, another one only if it shares the bit of some label.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(LABEL_BITS)) + 1
    stretch, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    table = labels.groupBy(stretch.alias("_stretch")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substr("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return documents.join(F.broadcast(table), (F.col("_stretch") == stretch) & (F.getbit(byte, (place % 8).cast("int")) == 1), "left_semi")


def train(documents: DataFrame, labels: DataFrame) -> Classifier:
    """Fit the classifier on the labelled documents; rows without text or labels are left out."""
    marks = [(F.col(column) == bad).cast("int").alias(name) for name, (column, bad) in FAULTS.items()]
    marked = labels.select("doc_id", *marks).dropna().dropDuplicates(["doc_id"])
    texts = possibly_labelled(documents.select("doc_id", "text").dropna(), marked)
    # There can be as many labels as documents, so they are not sent to every task.
    labelled = saved(texts.join(marked.hint("merge"), "doc_id"), "labelled_documents")
    entries = _telling(labelled)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries_of = Entries()
        for part in slices(batches, "text"):
            found = [_places(entries, entries_of(text)).astype(np.int32) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), *(part.column(n) for n in FAULTS)], ["found", *FAULTS])

    # Chosen by a hash, so that every task picks its share.
    share = FITTED / max(labelled.count(), 1)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = sample.select("text", *FAULTS).mapInArrow(placed, "found array<int>, " + ", ".join(f"{n} int" for n in FAULTS)).toArrow()
    bad = np.array([rows.column(n).to_numpy() for n in FAULTS], float).T.reshape(-1, len(FAULTS))
    return _fitted(entries, rows.column("found").combine_chunks(), bad)


def _fitted(entries: np.ndarray, found: pa.ListArray, bad: np.ndarray) -> Classifier:
    """Logistic regression by full-batch steps scaled to each entry's past gradients."""
    rates = (bad.sum(0) + 0.01) / (len(bad) + 1)
    col = found.flatten().to_numpy()
    row = np.repeat(np.arange(len(bad), dtype=np.int32), pc.list_value_length(found).to_numpy(zero_copy_only=False))
    weights, past = np.zeros((len(entries) + 1, len(FAULTS))), np.full((len(entries) + 1, len(FAULTS)), 1e-6)
    weights[-1] = _log_odds(rates)
    for _ in range(200 if len(bad) else 0):
        for k in range(len(FAULTS)):
            score = np.bincount(row, weights[col, k], len(bad)) + weights[-1, k]
            off = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - bad[:, k]) / len(bad)
            step = np.append(np.bincount(col, off[row], len(entries)), off.sum()) + 1e-5 * weights[:, k]
            past[:, k] += step**2
            weights[:, k] -= 0.5 * step / np.sqrt(past[:, k])
    return Classifier(entries, weights[:-1], weights[-1], _log_odds(rates))


def with_evidence(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id, host, path`` and the log-odds that the text itself gives for each fault."""
    shared = documents.sparkSession.sparkContext.broadcast(classifier)
    names = ["doc_id", "host", "path", *FAULTS]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries_of = Entries()
        for part in slices(batches, "text"):
            found = np.array([shared.value.evidence(entries_of(text)) for text in part.column("text").to_pylist()]).tolist()
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names[:3]), *(pa.array(c) for c in zip(*found))], names)

    return documents.mapInArrow(judged, "doc_id long, host string, path string, " + ", ".join(f"{n} double" for n in FAULTS))


def _shrunk(groups: DataFrame, prior: Column, bad: str) -> Column:
    """Posterior mean rate of a site: its own mean drawn to ``prior`` by as many documents as the spread between sites tells."""
    rate, n = F.col(f"{bad}_sum") / F.col("n"), F.col("n")
    spread = groups.agg(
        F.sum(n * (rate - prior) ** 2).alias("between"), F.sum(n * prior * (1 - prior)).alias("within"), F.count("*").alias("sites"), F.sum("n").alias("n")
    ).first()
    within = max((spread["within"] or 0) / max(spread["n"] or 1, 1), 1e-6)
    between = ((spread["between"] or 0) - (spread["sites"] or 0) * within) / max(spread["n"] or 1, 1)
    weight = min(max(within / max(between, 1e-9), 1.0), 1e4)
    return (F.col(f"{bad}_sum") + weight * prior) / (n + weight)


def judge(documents: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """Decide on every document: ``doc_id, host, path, p_low_quality, p_toxic, keep``.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``,
    ``quality`` (0 is bad) and ``toxic`` (1 is bad) for some of them. A null
    text counts as empty and a null site as a site of its own. Every row is
    judged, repeated ones too. A document is kept while both probabilities are
    at most ``TOLERATED``. Without labels nothing speaks against any document.
    """
    classifier = train(documents, labels)
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    judged = saved(with_evidence(texts, classifier), "text_evidence")
    base = dict(zip(FAULTS, classifier.trained_on.tolist()))
    chance = lambda log_odds: 1 / (1 + F.exp(-log_odds))
    sums = [F.sum(chance(F.col(name) + base[name])).alias(f"{name}_sum") for name in FAULTS]
    paths = judged.groupBy("host", "path").agg(F.count("*").alias("n"), *sums)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), *[F.sum(f"{name}_sum").alias(f"{name}_sum") for name in FAULTS])
    overall = {name: float(1 / (1 + np.exp(-t))) for name, t in base.items()}
    hosts = saved(hosts.select("host", *[_shrunk(hosts, F.lit(overall[n]), n).alias(f"{n}_host") for n in FAULTS]), "host_rates")
    paths = paths.join(hosts, "host")
    paths = saved(paths.select("host", "path", *[_shrunk(paths, F.col(f"{n}_host"), n).alias(f"{n}_path") for n in FAULTS]), "path_rates")
    site = lambda name: F.log(F.col(f"{name}_path")) - F.log1p(-F.col(f"{name}_path"))
    both = judged.join(paths, ["host", "path"]).withColumns({f"p_{name}": chance(F.col(name) + site(name)) for name in FAULTS})
    return both.select("doc_id", "host", "path", *[f"p_{n}" for n in FAULTS], (F.greatest(*[f"p_{n}" for n in FAULTS]) <= TOLERATED).alias("keep"))
