"""Token ids in files that give any token without decoding its neighbours.

Ids are stored as directly addressable codes. The lowest byte of every id lies
in the first level; a bitmap marks the ids that need more, and their next bytes
lie in the second level, and so on. The number of marks before a place, taken
from a small directory of counts, is the place in the next level, so a token, a
document or any other stretch is found by arithmetic alone.

A folder of token files is a Parquet table without compression, one row per
segment of about a million ids. Documents follow each other in ascending order of
their ids, within a segment, from segment to segment and from part to part.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebook.llm.byte_runs import byte_runs, utf8
from rulebook.llm.pretokens import pretokenizer
from rulebook.llm.staging import slices
from rulebook.sinks.tables import new_run_folder

#: Ids in a segment; a longer document has one of its own.
SEGMENT = 1_000_000
#: Marks between two entries of a level's directory.
STEP = 512
#: Bytes of distinct words whose ids a task holds.
HELD = 16 << 20
#: White space that no token of the accepted files reaches across.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A control character that stands between words encoded together, and how many those are.
MARK, TOGETHER = b"\x01", 256

LEVELS = "levels array<struct<bytes: binary, more: binary, counts: binary>>"
SEGMENTS = f"part int, start long, doc_ids array<long>, ends array<long>, {LEVELS}"


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Split ids into levels of bytes, each with the marks of ids that go on and their counts."""
    rest, levels = ids.astype(np.uint32), []
    while True:
        low, rest = (rest & 0xFF).astype(np.uint8), rest >> 8
        goes_on = rest > 0
        before = np.append(0, np.cumsum(np.add.reduceat(goes_on, np.arange(0, len(low), STEP), dtype=np.int64)))[:-1] if len(low) else np.zeros(0)
        levels.append({"bytes": low.tobytes(), "more": np.packbits(goes_on).tobytes(), "counts": before.astype("<u4").tobytes()})
        rest = rest[goes_on]
        if not len(rest):
            return levels


def read_ids(levels: list[dict[str, bytes]], start: int, count: int) -> np.ndarray:
    """The ids at ``start`` to ``start + count``; no other id is looked at."""
    low = np.frombuffer(levels[0]["bytes"], np.uint8, count, start).astype(np.uint32)
    if len(levels) == 1 or not count:
        return low
    # Marks from the last directory entry on: those before the start lead to the place in the next level.
    entry = start // STEP
    first = entry * STEP // 8
    marks = np.unpackbits(np.frombuffer(levels[0]["more"], np.uint8, (start + count + 7) // 8 - first, first)).view(bool)
    skipped = start - entry * STEP
    at = int.from_bytes(levels[0]["counts"][4 * entry : 4 * entry + 4], "little") + int(np.count_nonzero(marks[:skipped]))
    goes_on = marks[skipped : skipped + count]
    low[goes_on] |= read_ids(levels[1:], at, int(np.count_nonzero(goes_on))) << np.uint32(8)
    return low


class WordEncoder:
    """Token ids of whole texts, each distinct word encoded once while it is held.

    The accepted tokenizer files drop white space and let no token reach across
    it, so the ids of a text are those of its words.
    """

    def __init__(self, spec_text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = pretokenizer(spec_text).library
        self.mark_ids = self.library.encode(MARK.decode(), add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        #: The ids of the word at place i are ``ids[starts[i] : starts[i + 1]]``.
        self.places: dict[bytes, int] = {}
        self.starts, self.ids, self.size = np.zeros(1, np.int64), np.zeros(0, np.int32), 0

    def learn(self, words: list[bytes]) -> np.ndarray:
        """Places of distinct words, encoded now if they are new."""
        if self.size > HELD:
            self.forget()
        new = [w for w in words if w not in self.places]
        if new:
            ids, sizes = self.encode_words(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.starts = np.append(self.starts, np.cumsum(sizes) + len(self.ids))
            self.ids = np.append(self.ids, ids)
            self.size += sum(map(len, new))
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words one after another, and how many each has.

        Many words are encoded as one text, which takes far less time than each
        alone. The mark between them tells where a word ends; words that hold it
        themselves are encoded alone, with those around them.
        """
        groups = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        texts = [(b" %b " % MARK).join([*group, b""]).decode() for group in groups]
        ids, sizes = [], []
        for group, text, encoded in zip(groups, texts, self.library.encode_batch_fast(texts, add_special_tokens=False)):
            found = np.array(encoded.ids, np.int32)
            if len(self.mark_ids) == 1 and text.count(MARK.decode()) == len(group):
                marks = found == self.mark_ids[0]
                ids.append(found[~marks])
                sizes.append(np.diff(np.flatnonzero(marks), prepend=-1) - 1)
            else:
                alone = [e.ids for e in self.library.encode_batch_fast([w.decode() for w in group], add_special_tokens=False)]
                ids.append(np.array(sum(alone, []), np.int32))
                sizes.append(np.array([len(found) for found in alone]))
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        data, text_ends = utf8(texts)
        words, _, of_text = byte_runs(data, text_ends, ~SPACES[data])
        places = self.learn(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        starts, sizes = self.starts[places], self.starts[places + 1] - self.starts[places]
        stops = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)]
        return ids, np.bincount(of_text, sizes, len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def word_encoder(spec_text: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept with its held words for the later tasks of a worker."""
    return WordEncoder(spec_text)


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int) -> str:
    """Encode whole texts and write their ids; return the new folder.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Every
    document ends with ``end_id``, also one whose text is null or empty.
    Documents are in ascending order of ``doc_id``, those without one first.
    Repeated ids stay in the order of the input, so that rows sharing an id can
    be dealt over several tasks. The ids equal the tokenizers library's without
    added tokens. No documents give a folder without segments.
    """
    spec = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(spec.value), TaskContext.get().partitionId()
        doc_ids, ids, ends, start = [], [], [], 0

        def segment() -> pa.RecordBatch:
            row = {"part": part, "start": start, "doc_ids": doc_ids, "ends": np.cumsum(ends), "levels": to_levels(np.concatenate(ids))}
            level = pa.struct([(n, pa.binary()) for n in ("bytes", "more", "counts")])
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(level)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds)], list(row))

        for texts in slices(batches, "text"):
            found, sizes = encoder.encode(texts.column("text"))
            found = np.insert(found, np.cumsum(sizes), end_id)
            if ids and sum(map(len, ids)) + len(found) > SEGMENT:
                yield segment()
                start += sum(ends)
                doc_ids, ids, ends = [], [], []
            doc_ids += texts.column("doc_id").to_pylist()
            ids.append(found)
            ends += (sizes + 1).tolist()
        if ids:
            yield segment()

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("place"))
    ordered = texts.repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place")
    folder = new_run_folder(documents.sparkSession, "token_files")
    ordered.select("doc_id", "text").mapInArrow(segments, SEGMENTS).write.option("compression", "none").parquet(folder)
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: ``doc_id long, start long, ids binary``.

    ``start`` is the number of ids before the document. ``ids`` holds its ids as
    little-endian unsigned 32-bit numbers, as a training loader maps them.
    """
    table = spark.read.schema(SEGMENTS).parquet(folder)
    # One number per task of the writing job.
    sizes = table.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n")).orderBy("part").collect()
    before = dict(zip([r.part for r in sizes], np.cumsum([0] + [r.n for r in sizes]).tolist()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stops = np.array(row["ends"])
                starts = np.append(0, stops[:-1])
                for i in range(0, len(stops), 1024):
                    some = slice(i, i + 1024)
                    ids = [read_ids(row["levels"], a, b - a).astype("<u4").tobytes() for a, b in zip(starts[some].tolist(), stops[some].tolist())]
                    columns = [pa.array(row["doc_ids"][some], pa.int64()), pa.array(starts[some] + row["start"] + before[row["part"]]), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return table.mapInArrow(read, "doc_id long, start long, ids binary")
