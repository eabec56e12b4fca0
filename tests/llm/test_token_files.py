"""Token files against the tokenizers library, and single ids against the whole list."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rulebook.llm import queries, token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("most", [1, 200, 60_000, 2**32])
def test_any_stretch_is_read_alone(most):
    ids = np.random.default_rng(most).integers(0, most, 5_000)
    levels = token_files.to_levels(ids)
    for start, count in [(0, 5_000), (0, 0), (0, 1), (4_999, 1), (511, 2), (512, 1), (513, 1_700), (5_000, 0)]:
        assert token_files.read_ids(levels, start, count).tolist() == ids[start : start + count].tolist()
    assert token_files.read_ids(token_files.to_levels(ids[:0]), 0, 0).tolist() == []


def expected(rows, end_id=1):
    """Rows of the files by the library; the sort keeps the order of rows that share an id."""
    tokenizer = Tokenizer.from_file(PATH)
    found, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        found.append((doc_id, start, ids))
        start += len(ids)
    return found


def test_odd_documents(spark, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT", 500)
    # Texts made up for the test.
    texts = ["It's 12 o'clock!", None, "", " \n ", "x" * 20_000, "the quick brown " * 3_000, "a<|endoftext|>b", "é É \x1c\x85 漢字 ΑΣ", "same", "same"]
    rows = [(90 - i, t, "start") for i, t in enumerate(texts)] + [(85, "an id held twice", None), (None, "no id", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start string").coalesce(1)
    folder = token_files.write_token_files(df, PATH, 7)
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected([r[:2] for r in rows], 7)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_token_files(spark, token_files.write_token_files(empty, PATH, 1)).collect() == []


def test_whole_tables(spark, any_tables):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{any_tables}/documents.parquet").collect()]
    want = [(i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, at, ids in expected(rows)]
    assert sorted(map(tuple, queries.document_token_files(spark, any_tables).collect())) == want


def test_words_are_encoded_together():
    encoder = token_files.WordEncoder(Path(PATH).read_text(encoding="utf-8"))
    library, asked = encoder.library, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.library = Counting()
    # Words made up for the test; some hold the character that is put between words, or marks that join letters.
    words = [f"word{i}é" for i in range(1_000)] + ["a<|endoftext|>b", "́a", "漢字", "!?"]
    for some, most in ((words, 4), (["\x01", "a\x01b", "!\x01", "plain"], 8)):
        asked.clear()
        ids, sizes = encoder.encode(pa.array([" ".join(some), "", "\n".join(some[:3])]))
        alone = [library.encode(w, add_special_tokens=False).ids for w in some]
        assert ids.tolist() == sum(alone, []) + sum(alone[:3], [])
        assert sizes.tolist() == [sum(map(len, alone)), 0, sum(map(len, alone[:3]))]
        assert len(asked) <= most
