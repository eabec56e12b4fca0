"""Compress vectors to a few bytes by codebooks, with exact nearest entries from a metric tree.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its codebook. The entries of a codebook form a geometric
near-neighbour access tree: a node has split points, every other entry below it
belongs to the nearest of them, and the node stores the least and greatest
distance from each split point to each child's entries. A part's distances to
the split points then rule out whole children, strictly, so that entries at
equal distances are all compared as integers and the lowest number wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rulebook.llm.staging import saved

#: Vector components are stored as multiples of 1 / SCALE.
SCALE = 1024
#: Greatest size of a scaled component, so that squared distances fit 64 bits up to 8,192 components.
MOST = 1 << 24
PARTS = 4
#: Split points of a tree node; smaller groups of entries are compared one by one.
SPLITS = 12
#: Relative slack of distances, far above the rounding of square roots.
SLACK = 1e-9
#: Vectors looked up at once.
ROWS = 4096


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors."""
    if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) ** 2 * 4 * max(points.shape[1], 1) < 1 << 53:
        # All sums are whole numbers that floating point holds exactly.
        p, e = points.astype(float), entries.astype(float)
        return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)).astype(np.int64)
    return np.stack([((points - entry) ** 2).sum(1) for entry in entries], axis=1)


@dataclass
class Node:
    """Split points, and below each of them a child with the others nearest to it."""

    entries: np.ndarray
    children: list[Node | None] = field(default_factory=list)
    #: Least and greatest distance from split point i to the entries of child j.
    near: np.ndarray | None = None
    far: np.ndarray | None = None


class EntryTree:
    """Nearest entries of one codebook."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.root = self._node(np.arange(len(entries)))

    def _node(self, held: np.ndarray) -> Node:
        if len(held) <= SPLITS:
            return Node(held)
        # Split points far from each other: each next one is the entry farthest from those taken.
        apart = squared(self.entries[held], self.entries[held[:1]])[:, 0]
        taken = [0]
        while len(taken) < SPLITS and apart.max() > 0:
            taken.append(int(apart.argmax()))
            apart = np.minimum(apart, squared(self.entries[held], self.entries[held[taken[-1:]]])[:, 0])
        if len(taken) == 1:
            # All equal: only the lowest number can be an answer.
            return Node(held[:1])
        distances = np.sqrt(squared(self.entries[held], self.entries[held[taken]]))
        owner = distances.argmin(1)
        owner[taken] = -1
        node = Node(held[taken], [], np.full((len(taken),) * 2, np.inf), np.full((len(taken),) * 2, -np.inf))
        for j in range(len(taken)):
            below = owner == j
            node.children.append(self._node(held[below]) if below.any() else None)
            if below.any():
                node.near[:, j], node.far[:, j] = distances[below].min(0), distances[below].max(0)
        return node

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each point, the lowest of equally near ones, and the squared distance."""
        number, best = np.full(len(points), len(self.entries)), np.full(len(points), np.iinfo(np.int64).max)

        def visit(node: Node, rows: np.ndarray) -> None:
            distances = squared(points[rows], self.entries[node.entries])
            least = distances.min(1)
            found = np.where(distances == least[:, None], node.entries, len(self.entries)).min(1)
            better = (least < best[rows]) | ((least == best[rows]) & (found < number[rows]))
            best[rows[better]], number[rows[better]] = least[better], found[better]
            if not node.children:
                return
            away = np.sqrt(distances)
            closest = away.argmin(1)
            # The closest child first: what it holds rules out most others.
            for first in (True, False):
                for j, child in enumerate(node.children):
                    if child is None:
                        continue
                    some = np.flatnonzero((closest == j) == first)
                    reach = np.sqrt(best[rows[some]].astype(float))[:, None]
                    slack = SLACK * (away[some] + reach + node.far[:, j])
                    out = (away[some] - node.far[:, j] > reach + slack) | (node.near[:, j] - away[some] > reach + slack)
                    some = some[~out.any(1)]
                    if len(some):
                        visit(child, rows[some])

        if len(points):
            visit(self.root, np.arange(len(points)))
        return number, best


@dataclass(frozen=True)
class Codebooks:
    """The entries of each part as integers, and the length of the vectors they are for."""

    parts: tuple[np.ndarray, ...]
    width: int

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(str(x) for part in self.parts for x in part.ravel().tolist()).encode()).hexdigest()


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector is not null and holds only finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite)


def scaled(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as integers, continued by zeros to ``width``: the floor of each number times SCALE."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    whole = np.zeros((len(vectors), width), np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    whole[np.arange(width) < sizes[:, None]] = np.clip(values, -MOST, MOST)
    return whole


def _nearest(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, ...]]]]:
    """Rows in blocks; for each part its vectors, their entries' numbers and the squared distances."""
    trees = [EntryTree(part) for part in books.parts]
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            block = batch.slice(start, ROWS)
            parts = np.split(scaled(block.column("embedding"), books.width), PARTS, axis=1)
            yield block, [(points, *tree.nearest(points)) for points, tree in zip(parts, trees)]


def first_codebooks(vectors: DataFrame, entries: int) -> Codebooks:
    """The vectors of the ``entries`` least ids, cut into parts."""
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // PARTS) * PARTS
    ids = [r[0] for r in vectors.select("vec_id").dropna().distinct().orderBy("vec_id").limit(entries).collect()]
    first = vectors.where(F.col("vec_id") <= ids[-1]).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id").collect() if ids else []
    whole = scaled(pa.array([r.embedding for r in first], pa.list_(pa.float64())), width)
    return Codebooks(tuple(np.split(whole, PARTS, axis=1)), width)


def moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Replace every entry by the mean of the parts nearest to it, rounded down; unused entries stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(part), part.shape[1] + 1), np.int64) for part in books.parts]
        for _, parts in _nearest(batches, books):
            for held, (points, number, _) in zip(total, parts):
                # The last column counts the parts. Sums of one block are exact as floating-point numbers.
                for i, column in enumerate([*points.T, np.ones(len(points))]):
                    held[:, i] += np.bincount(number, column, len(held)).astype(np.int64)
        for part, held in enumerate(total):
            used = np.flatnonzero(held[:, -1])
            columns = [pa.array(np.full(len(used), part, np.int32)), pa.array(used.astype(np.int32)), pa.array(held[used].tolist(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "sums"])

    each = vectors.select("embedding").mapInArrow(sums, "part int, entry int, sums array<long>").select("part", "entry", F.posexplode("sums").alias("at", "x"))
    # One number per component of the codebooks, however many vectors there are.
    found = {(r.part, r.entry, r.at): int(r.x) for r in each.groupBy("part", "entry", "at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect()}
    parts = tuple(part.copy() for part in books.parts)
    for (part, entry, at), x in found.items():
        count = found[part, entry, parts[part].shape[1]]
        if at < parts[part].shape[1]:
            parts[part][entry, at] = x // count
    return Codebooks(parts, books.width)


def learn_codebooks(embeddings: DataFrame, entries: int = 256, rounds: int = 4) -> Codebooks:
    """Fit the codebooks to all vectors: ``rounds`` times assign every part and move the entries.

    ``embeddings`` has ``vec_id`` and ``embedding``. Vectors that are null or
    hold null or non-finite numbers take no part. A codebook starts as the parts
    of the ``entries`` least ids; fewer vectors give fewer entries, rows with a
    null id give none, and of rows that share an id the least vector counts.
    Shorter vectors count as continued by zeros, and numbers beyond 16,384 as
    that.
    """
    vectors = whole_vectors(embeddings)
    books = first_codebooks(vectors, entries)
    for _ in range(rounds if len(books.parts[0]) else 0):
        books = moved(vectors, books)
    return books


def encode(embeddings: DataFrame, books: Codebooks, *keep: str) -> DataFrame:
    """Codes of all whole vectors: the ``keep`` columns, ``code string``, ``error long``.

    The code has two hex digits per part, the number of its nearest entry;
    ``error`` is the squared distance to the entries. Every row is returned,
    repeated ones too; without any entry there are none.
    """
    vectors = whole_vectors(embeddings).select(*keep, "embedding")
    schema = StructType([*vectors.schema.fields[:-1], StructField("code", StringType()), StructField("error", LongType())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, parts in _nearest(batches, books):
            numbers = np.stack([number for _, number, _ in parts], axis=1).astype(np.uint8).tobytes().hex()
            codes = pa.array([numbers[i : i + 2 * PARTS] for i in range(0, len(numbers), 2 * PARTS)], pa.string())
            error = pa.array(sum(best for *_, best in parts))
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], codes, error], [*keep, "code", "error"])

    return (vectors if len(books.parts[0]) else vectors.limit(0)).mapInArrow(coded, schema)


def with_group_error(coded: DataFrame, group: str) -> DataFrame:
    """Add ``group_error``: the errors of all rows that are equal in ``group``, nulls together."""
    rows = saved(coded, "vector_codes")
    sums = rows.groupBy(F.col(group).alias("of")).agg(F.sum("error").alias("group_error"))
    return rows.join(sums, F.col(group).eqNullSafe(F.col("of"))).drop("of")
