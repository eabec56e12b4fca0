"""Remove passages that an earlier document already holds, byte for byte.

Suffixes are ordered only as far as the threshold length, most significant
digits first, and a group leaves the sort as soon as it has a single member.
A digit is not a letter but a hash of bytes: first a short *gram*, then the
gram with all bytes that a passage around it can hold, then whole passages.
To begin with, only grams that are the least of some window take part. Equal
windows choose equal grams, so no repeated passage is missed.

Documents stay in blocks of bounded size. A block asks for its keys, grouped
by digit, whether others have them, and gets one or two bits for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulebook.llm.hashing import ODD, mixed
from rulebook.llm.staging import saved

#: Bytes of text in a block, on average.
BLOCK = 2_000_000
#: Blocks for each group of keys that are compared in one task.
BLOCKS_PER_GROUP = 8
GRAM = 20
#: Places of a block, or keys of a group, that are worked on at once, a power of two. Only results are held for all of them.
STRETCH = 1 << 16
LOW = np.uint64(0xFFFFFFFF)
ASKED = "phase int, part long, block long, keys binary, marks binary, docs binary"
TOLD = "phase int, part long, block long, bits binary, more binary"


@cache
def _powers(inverse: bool) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number or its inverse, modulo 2**64: the first ones, and those with exponents that ``STRETCH`` divides."""
    base = pow(0xD1342543DE82EF95, -1 if inverse else 1, 2**64)
    found = []
    for x in (base, pow(base, STRETCH, 2**64)):
        powers = np.full(STRETCH, x, np.uint64)
        powers[0] = 1
        found.append(np.cumprod(powers, dtype=np.uint64))
    return found[0], found[1]


def _stretches(size: int) -> Iterator[slice]:
    return (slice(a, min(a + STRETCH, size)) for a in range(0, size, STRETCH))


def _slid(x: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """The least (or greatest) of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = least(x[:-step], x[step:])
        done += step
    return x


class Block:
    """The texts of a block as one array of bytes, with its windows and chosen grams."""

    def __init__(self, table: pa.Table, width: int):
        table = table.sort_by("doc_id")
        texts = [(t or "").encode() for t in table.column("text").to_pylist()]
        self.table, self.width, self.doc_ids = table, width, table.column("doc_id").to_numpy()
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.size = len(self.bytes)
        if self.size < width:
            self.at = np.zeros(0, np.int64)
            return
        lengths = np.diff(self.ends, prepend=0)
        self.doc = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
        values = mixed(np.arange(1, 257, dtype=np.uint64) * ODD)
        self.sums = np.zeros(self.size + 1, np.uint64)
        first, far = _powers(inverse=False)
        for i, part in enumerate(_stretches(self.size)):
            terms = values[self.bytes[part]] * first[: part.stop - part.start] * far[i]
            np.cumsum(terms, out=terms)
            np.add(terms, self.sums[part.start], out=self.sums[part.start + 1 : part.stop + 1])
        self.whole = self.doc[: self.size - width + 1] == self.doc[width - 1 :]
        self.at = np.concatenate([self._chosen(part.start, part.stop) for part in _stretches(self.size - GRAM + 1)])
        self.gram = self.hashes(self.at, self.at + GRAM)

    def _chosen(self, start: int, end: int) -> np.ndarray:
        """Grams from ``start`` to ``end`` that are the least of a whole window."""
        reach = self.width - GRAM
        low, high = max(start - reach, 0), min(end + reach, self.size - GRAM + 1)
        at = np.arange(low, high)
        rank = (self.hashes(at, at + GRAM) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        least = _slid(rank, reach + 1, np.minimum)
        least[~self.whole[low : high - reach]] = 0
        around = _slid(np.pad(least, (low - start + reach, end - high + reach)), reach + 1, np.maximum)
        return start + np.flatnonzero(rank[start - low : end - low] == around)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start to its end."""
        found = np.empty(len(start), np.uint64)
        first, far = _powers(inverse=True)
        for part in _stretches(len(start)):
            a, b = start[part], end[part]
            found[part] = mixed((self.sums[b] - self.sums[a]) * first[a & (STRETCH - 1)] * far[a // STRETCH])
        return found

    def contexts(self, at: np.ndarray) -> np.ndarray:
        """Hashes of all bytes that a window around each gram can hold, and of the gram's place in them."""
        ends = self.ends[self.doc[at]]
        starts = ends - np.diff(self.ends, prepend=0)[self.doc[at]]
        start = np.maximum(starts, at + GRAM - self.width)
        end = np.minimum(ends, at + self.width)
        return mixed(self.hashes(start, end) + (at - start).astype(np.uint64) * ODD)

    def windows(self, at: np.ndarray) -> np.ndarray:
        """Starts of the whole windows that hold one of the grams at ``at``."""
        change = np.zeros(self.size + 2, np.int32)
        np.add.at(change, np.maximum(at + GRAM - self.width, 0), 1)
        np.add.at(change, at + 1, -1)
        held = np.cumsum(change, out=change)[: self.size - self.width + 1] > 0
        return np.flatnonzero(held & self.whole)


def _firsts(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the least document of each, and the place of every given key among them. ``docs`` ascends."""
    distinct, first, place = np.unique(keys, return_index=True, return_inverse=True)
    return distinct, docs[first], place


class Sort:
    """What a block asks in each phase, given the answers to the phases before."""

    def __init__(self, table: pa.Table, told: pa.Table | None, width: int, parts: int):
        self.block, self.parts = Block(table, width), parts
        self.id = table.column("block")[0].as_py()
        self.told = {}
        for phase, part, _, *bits in zip(*(c.to_pylist() for c in told.columns)) if told is not None else ():
            self.told[phase, part] = bits

    def _answers(self, phase: int, parts: np.ndarray) -> np.ndarray:
        """The bits told for keys that were asked in the order of ``parts``, two columns."""
        found = []
        for part, n in zip(*np.unique(parts, return_counts=True)):
            bits = self.told[phase, int(part)]
            found.append(np.stack([np.unpackbits(np.frombuffer(b or b"", np.uint8), count=n) if b else np.zeros(n, np.uint8) for b in bits], 1))
        return np.concatenate(found).astype(bool) if found else np.zeros((0, 2), bool)

    def _grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shortened gram keys, their group in the upper half, and the place of each gram among them."""
        key = ((self.block.gram & LOW) % np.uint64(self.parts)) << np.uint64(32) | self.block.gram >> np.uint64(32)
        return np.unique(key, return_inverse=True)

    def _repeated(self):
        """Grams that more than one document holds."""
        keys, place = self._grams()
        docs = self.block.doc[self.block.at]
        first, last = np.full(len(keys), len(self.block.ends)), np.full(len(keys), -1)
        np.minimum.at(first, place, docs)
        np.maximum.at(last, place, docs)
        again = self._answers(1, keys >> np.uint64(32))[:, 0] | (first < last)
        return self.block.at[again[place]], self.block.gram[again[place]]

    def _sorted(self, keys: np.ndarray, group: np.ndarray) -> np.ndarray:
        return np.lexsort((keys, group % np.uint64(self.parts)))

    def _contexts(self):
        at, gram = self._repeated()
        docs = self.block.doc_ids[self.block.doc[at]]
        keys, first, place = _firsts(self.block.contexts(at), docs)
        marks = np.zeros(len(keys), np.uint64)
        marks[place] = gram
        return at, docs, keys, first, place, marks, self._sorted(keys, marks)

    def _passages(self):
        """Windows that are repeated for certain, and those that must be compared whole."""
        at, docs, keys, first, place, marks, order = self._contexts()
        bits = np.zeros((len(keys), 2), bool)
        bits[order] = self._answers(2, (marks % np.uint64(self.parts))[order])
        known = bits[place, 0] | (docs > first[place])
        return self.block.windows(at[known]), self.block.windows(at[~known & bits[place, 1]])

    def _compared(self, starts: np.ndarray):
        docs = self.block.doc_ids[self.block.doc[starts]]
        keys, first, place = _firsts(self.block.hashes(starts, starts + self.block.width), docs)
        return docs, keys, first, place, self._sorted(keys, keys)

    def asked(self, phase: int) -> pa.Table:
        rows = []
        if len(self.block.at):
            if phase == 1:
                keys, _ = self._grams()
                group, columns = keys >> np.uint64(32), [(keys & LOW).astype(np.uint32)]
            elif phase == 2:
                _, _, keys, first, _, marks, order = self._contexts()
                group, columns = (marks % np.uint64(self.parts))[order], [keys[order], marks[order], first[order]]
            else:
                _, keys, first, _, order = self._compared(self._passages()[1])
                group, columns = (keys % np.uint64(self.parts))[order], [keys[order], keys[:0], first[order]]
            parts, starts = np.unique(group, return_index=True)
            for part, a, b in zip(parts.tolist(), starts, [*starts[1:], len(group)]):
                rows.append((phase, part, self.id, *([c[a:b].tobytes() for c in columns] + [b"", b""])[:3]))
        return _table(rows, ASKED)

    def kept(self, whole_characters: bool) -> pa.Table:
        """Each document without its repeated passages."""
        block, rows = self.block, []
        change = np.zeros(block.size + 1, np.int32)
        if len(block.at):
            known, open_ = self._passages()
            docs, keys, first, place, order = self._compared(open_)
            bits = np.zeros((len(keys), 2), bool)
            bits[order] = self._answers(3, (keys % np.uint64(self.parts))[order])
            starts = np.union1d(known, open_[bits[place, 0] | (docs > first[place])])
            np.add.at(change, starts, 1)
            np.add.at(change, starts + block.width, -1)
        gone = np.cumsum(change, out=change)[: block.size] > 0
        for doc_id, a, b in zip(block.doc_ids.tolist(), [0, *block.ends[:-1].tolist()], block.ends.tolist()):
            out = gone[a:b]
            left = block.bytes[a:b][~out].tobytes()
            if whole_characters:
                left = left.decode(errors="ignore").encode()
            rows.append((doc_id, b - a, int(out.sum()), int(np.count_nonzero(np.diff(out.astype(np.int8), prepend=0) == 1)), left))
        return _table(rows, KEPT).append_column("row", block.table.column("row"))


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
TYPES = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}


def _table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table([pa.array(c, TYPES[t]) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])


def _compare(table: pa.Table) -> pa.Table:
    """Answer the blocks that asked for keys of one group.

    Phase 1 tells whether another block has the gram; the later ones whether an
    earlier document has the key and, in phase 2, whether the gram has other
    surroundings too.
    """
    phase, part = table.column("phase")[0].as_py(), table.column("part")[0].as_py()
    blocks = table.column("block").to_pylist()
    read = lambda name, kind: [np.frombuffer(b.as_buffer(), kind) for b in table.column(name)]
    keys = read("keys", np.uint32 if phase == 1 else np.uint64)
    told = _met(keys, None if phase == 1 else read("docs", np.int64))
    more = [np.zeros(len(k), bool) for k in keys]
    if phase == 2:
        every = np.concatenate(keys)
        grams, gram = np.unique(np.concatenate(read("marks", np.uint64)), return_inverse=True)
        low, high = np.full(len(grams), np.iinfo(np.uint64).max), np.zeros(len(grams), np.uint64)
        np.minimum.at(low, gram, every)
        np.maximum.at(high, gram, every)
        more = np.split((low < high)[gram], np.cumsum([len(k) for k in keys])[:-1])
    packed = lambda bits: [np.packbits(b).tobytes() for b in bits]
    return _table(list(zip([phase] * len(blocks), [part] * len(blocks), blocks, packed(told), packed(more))), TOLD)


def _met(keys: list[np.ndarray], docs: list[np.ndarray] | None) -> list[np.ndarray]:
    """Whether each block's keys are met in another block or, given ``docs``, in a lesser document.

    The keys of a block are distinct and ascend, so that one range of keys
    after another can be compared over all blocks.
    """
    told = [np.zeros(len(k), bool) for k in keys]
    longest = max(keys, key=len)
    ranges = sum(map(len, keys)) // STRETCH + 1
    cuts = longest[np.arange(1, ranges) * len(longest) // ranges]
    edges = [[0, *np.searchsorted(k, cuts).tolist(), len(k)] for k in keys]
    for i in range(ranges):
        parts = [slice(e[i], e[i + 1]) for e in edges]
        _, place, counts = np.unique(np.concatenate([k[p] for k, p in zip(keys, parts)]), return_inverse=True, return_counts=True)
        if docs is None:
            found = counts[place] > 1
        else:
            held = np.concatenate([d[p] for d, p in zip(docs, parts)])
            first = np.full(len(counts), np.iinfo(np.int64).max)
            np.minimum.at(first, place, held)
            found = first[place] < held
        for t, p, bits in zip(told, parts, np.split(found, np.cumsum([p.stop - p.start for p in parts])[:-1])):
            t[p] = bits
    return told


def _with_answers(blocks: DataFrame, told: DataFrame, step: Callable[[Sort], pa.Table], schema: str | StructType, width: int, parts: int) -> DataFrame:
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        # Every answer belongs to a block that asked, so no block is missing here.
        return step(Sort(left, right, width, parts))

    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(run, schema)


def remove_repeats(documents: DataFrame, width: int = 50, whole_characters: bool = False) -> DataFrame:
    """Each document without the bytes that some earlier document has too.

    A byte goes if it lies in ``width`` bytes in a row that also stand in a
    document with a smaller ``doc_id``. Passages overlap freely, never cross
    documents, and are judged on the texts as given. Returns ``doc_id, n_bytes,
    n_removed, n_spans, kept, row``, where ``row`` is a struct of all columns of
    the document but its text, whatever their names; with ``whole_characters``
    the cut characters at the edges of removed passages are left out of
    ``kept``. A null text counts as empty. Rows with a null id are left out;
    rows that share an id do not count as earlier than each other, and each is
    returned. Keys are compared by 64-bit hashes.
    """
    if width <= GRAM:
        raise ValueError(f"width must be over {GRAM}")
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    texts = documents.select(F.col("doc_id").cast("long"), "text", others.alias("row")).where("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK + 1
    parts = n // BLOCKS_PER_GROUP + 1
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n))).repartition(max(n // 4, 1), "block").persist(StorageLevel.DISK_ONLY)
    # Made from Arrow, it needs no Python workers beside those that hold the blocks.
    answers = texts.sparkSession.createDataFrame(_table([], TOLD), TOLD)
    for phase in (1, 2, 3):
        asked = _with_answers(blocks.drop("row"), answers, lambda s, phase=phase: s.asked(phase), ASKED, width, parts)
        answers = answers.union(saved(asked.groupBy("part").applyInArrow(_compare, TOLD), "repeat_answers"))
    schema = StructType.fromDDL(KEPT).add(texts.schema["row"])
    return _with_answers(blocks, answers, lambda s: s.kept(whole_characters), schema, width, parts)


def without_repeats(documents: DataFrame, width: int = 50) -> DataFrame:
    """The documents without passages that an earlier one holds, in their own columns.

    A document of which nothing but white space is left goes; one that had no
    repeated passage stays as it is, also when it is empty. ``n_chars``, if there
    is such a column, counts the characters left.
    """
    left = remove_repeats(documents, width, whole_characters=True).withColumn("kept", F.col("kept").cast("string"))
    changed = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return left.where("n_removed = 0 or trim(kept) != ''").select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in documents.columns])
