"""Encode and decode documents with a byte-pair vocabulary by forced boundaries.

A merge can only join two neighbouring bytes that stand side by side inside
some token of the vocabulary. Wherever a text has another pair, no token can
cross, so the text is cut there for certain. The fragments between the cuts
are encoded on their own, each distinct one only once as long as it is held in
a bounded table, and their ids are put together again.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rulebook.llm.pretokens import pretokenizer
from rulebook.llm.staging import map_slices

#: Distinct words whose ids a task holds.
HELD = 300_000


def byte_alphabet() -> list[str]:
    """The visible character that stands for each byte: itself, or one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def neighbours(vocabulary: list[str], word_end: str) -> np.ndarray:
    """Whether two bytes stand side by side inside a token: ``[0, x, y]`` within a word, ``[1, x, y]`` at its end."""
    code = {c: i for i, c in enumerate(byte_alphabet())}
    inside: set[tuple[str, str]] = set()
    at_end: set[tuple[str, str]] = set()
    for token in vocabulary:
        inside.update(zip(token, token[1:]))
        if token.endswith(word_end):
            body = token.removesuffix(word_end)
            at_end.update(zip(body[-2:-1], body[-1:]))
    found = np.zeros((2, 256, 256), bool)
    for table, pairs in zip(found, (inside, at_end if word_end else inside)):
        for x, y in pairs:
            table[code[x], code[y]] = True
    return found


class FragmentEncoder:
    """Token ids of words, cut at forced boundaries."""

    def __init__(self, spec_text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        spec = json.loads(spec_text)
        self.joint = neighbours(list(spec["model"]["vocab"]), spec["model"]["end_of_word_suffix"] or "")
        self.alphabet = dict(enumerate(byte_alphabet()))
        plain = spec | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}
        self.last = Tokenizer.from_str(json.dumps(plain))
        plain["model"] = spec["model"] | {"end_of_word_suffix": None}
        self.inner = Tokenizer.from_str(json.dumps(plain))
        self.forget()

    def forget(self) -> None:
        #: Place of each held word; the ids of the word at place i are ``ids[starts[i] : starts[i + 1]]``.
        self.places: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def fragments(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """All words in the byte alphabet, cut where no token can reach across; which fragments end a word."""
        encoded = [word.encode() for word in words]
        ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        raw = b"".join(encoded)
        data = np.frombuffer(raw, np.uint8)
        joint = self.joint[0][data[:-1], data[1:]]
        before = ends[np.diff(ends, prepend=0) > 1] - 2
        joint[before] = self.joint[1][data[before], data[before + 1]]
        joint[ends[:-1] - 1] = False
        cuts = np.concatenate([[0], np.flatnonzero(~joint) + 1, [len(data)]])
        text, places = raw.decode("latin-1").translate(self.alphabet), cuts.tolist()
        return [text[a:b] for a, b in zip(places, places[1:])], np.isin(cuts[1:], ends)

    def learn(self, words: set[str]) -> None:
        """Hold the ids of ``words``."""
        if len(self.places) > HELD:
            self.forget()
        new = list(words.difference(self.places))
        if not new:
            return
        cut, is_last = self.fragments(new)
        inner = list({f for f, last in zip(cut, is_last.tolist()) if not last})
        inner_ids = {f: e.ids for f, e in zip(inner, self.inner.encode_batch_fast(inner, add_special_tokens=False))}
        ends = iter(self.last.encode_batch_fast([f for f, last in zip(cut, is_last.tolist()) if last], add_special_tokens=False))
        found = [next(ends).ids if last else inner_ids[f] for f, last in zip(cut, is_last.tolist())]
        sizes = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))[is_last]
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.starts = np.append(self.starts, sizes + len(self.ids))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32))

    def encoded(self, words: list[str]) -> np.ndarray:
        """Ids of held words, in order."""
        places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        starts, sizes = self.starts[places], self.starts[places + 1] - self.starts[places]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=1)
def fragment_encoder(spec_text: str) -> FragmentEncoder:
    """The encoder of a tokenizer file, kept with its held words for the later tasks of a worker."""
    return FragmentEncoder(spec_text)


@lru_cache(maxsize=1)
def token_texts(spec_text: str) -> pa.Array:
    """Token of each id, special ones too."""
    spec = json.loads(spec_text)
    if spec["decoder"] is not None:
        raise ValueError("the tokenizer file names a decoder")
    tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of each whole text: ``doc_id, token_ids array<int>``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. The
    ids equal the tokenizers library's without added tokens. A null or empty
    text has no ids. Every row is returned, repeated ones too.
    """
    spec = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def of_slice():
        split, encoder = pretokenizer(spec.value), fragment_encoder(spec.value)

        def encoded(part: pa.RecordBatch) -> pa.RecordBatch:
            texts = [split.segments(text) for text in part.column("text").to_pylist()]
            encoder.learn({w for segments in texts for s in segments if isinstance(s, list) for w in s})
            ids, ends = [], [0]
            for segments in texts:
                n = 0
                for s in segments:
                    ids.append(np.array([split.special[s]], np.int32) if isinstance(s, str) else encoder.encoded(s))
                    n += len(ids[-1])
                ends.append(ends[-1] + n)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
            return pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "token_ids"])

        return encoded

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_slices(texts, "text", of_slice, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``: the tokens joined by spaces, special ones kept.

    This is what the tokenizers library returns for a file that names no decoder.
    """
    spec = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    schema = "doc_id long, token_ids array<int>, decoded string"

    def decoded(batches):
        named = token_texts(spec.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = part.column("token_ids")
                ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)))
                words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), named.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(words, " ")], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decoded, schema)
