"""Count the tokens of every document without tokenizing every document.

Most words of a corpus repeat. Each distinct pre-token is cut into pieces once;
documents only contribute how often they use each pre-token, and the join of
the two sums to the documents' token counts. No list of token ids is built.

The words used most often, a table of bounded size, are looked up inside the
scan, so no join key is shared by many documents; the long rest is joined.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebook.llm.pretokens import pretokenizer
from rulebook.llm.staging import saved, slices

#: Most pre-tokens that are looked up inside the scan.
FREQUENT = 200_000
#: Distinct pre-tokens a task holds before it passes their counts on.
HELD = 400_000


def _pretoken_counts(documents: DataFrame, spec) -> DataFrame:
    """Distinct pre-tokens of the corpus with their number of uses."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held = pretokenizer(spec.value), Counter()

        def passed_on() -> Iterator[pa.RecordBatch]:
            items = iter(held.items())
            while part := list(islice(items, 50_000)):
                words, uses = zip(*part)
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(uses, pa.int64())], ["pretoken", "uses"])
            held.clear()

        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                for segment in split.segments(text):
                    if isinstance(segment, list):
                        held.update(segment)
            if len(held) > HELD:
                yield from passed_on()
        yield from passed_on()

    used = documents.select("text").where("text is not null").mapInArrow(count, "pretoken string, uses long")
    return used.groupBy("pretoken").agg(F.sum("uses").alias("uses"))


def _with_pieces(pretokens: DataFrame, spec) -> DataFrame:
    """Add the number of tokens that each pre-token becomes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        library = pretokenizer(spec.value).library
        for batch in batches:
            pieces = [len(e) for e in library.encode_batch_fast(batch.column("pretoken").to_pylist(), add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())], ["pretoken", "uses", "pieces"])

    return pretokens.mapInArrow(cut, "pretoken string, uses long, pieces long")


def _frequent(pretokens: DataFrame, most: int) -> dict[str, int]:
    """Pieces of the pre-tokens used most often, at most ``most`` of them."""
    sizes = {r["size"]: r["n"] for r in pretokens.groupBy(F.floor(F.log2("uses")).alias("size")).agg(F.count("*").alias("n")).collect()}
    held, least = 0, None
    for size in sorted(sizes, reverse=True):
        held += sizes[size]
        if held > most:
            break
        least = size
    if least is None:
        return {}
    rows = pretokens.where(F.floor(F.log2("uses")) >= least).select("pretoken", "pieces").toArrow()
    return dict(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()))


def count_tokens(documents: DataFrame, tokenizer_file: str, frequent: int = FREQUENT) -> DataFrame:
    """Token count of each document: ``doc_id, n_bytes, n_tokens``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. The
    counts equal those of the tokenizers library for the whole text without
    added tokens; special tokens written in a text count as one. A null text
    counts as empty. Repeated rows, and rows with a null or repeated id, are
    each returned.
    """
    spark = documents.sparkSession
    spec = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    pretokens = saved(_with_pieces(_pretoken_counts(documents, spec), spec), "pretokens")
    common = spark.sparkContext.broadcast(_frequent(pretokens, frequent))
    names = ["doc_id", "text_key", "n_bytes", "known", "copies", "pretoken", "uses"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int32()]

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces = pretokenizer(spec.value), common.value.get
        for part in slices(batches, "text"):
            rows: list[tuple] = []
            for doc_id, key, n_bytes, text in zip(*(c.to_pylist() for c in part.columns)):
                known, rare = 0, Counter()
                for segment in split.segments(text):
                    if isinstance(segment, str):
                        known += 1
                        continue
                    found = [pieces(word, 0) for word in segment]
                    known += sum(found)
                    rare.update(word for word, n in zip(segment, found) if not n)
                # A row that no pre-token matches carries what is known of the document.
                rows.append((doc_id, key, n_bytes, known, 1, f" {key}", 0))
                rows.extend((doc_id, key, 0, 0, 0, word, n) for word, n in rare.items())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text", "doc_id").alias("text_key"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    used = texts.mapInArrow(frequencies, "doc_id long, text_key long, n_bytes long, known long, copies int, pretoken string, uses int")
    summed = (
        used.join(pretokens.select("pretoken", "pieces"), "pretoken", "left")
        .groupBy("doc_id", "text_key")
        .agg(
            F.sum("copies").alias("copies"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(F.col("known") + F.coalesce(F.col("uses") * F.col("pieces"), F.lit(0))).alias("n_tokens"),
        )
    )
    each = summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select("doc_id", *[(F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_bytes", "n_tokens")])
