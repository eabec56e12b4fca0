"""Group spelling variants: words one edit apart, each led to its most frequent form.

Letters are hashed to a few symbols. Two words that differ by one letter
inserted, deleted or replaced have reduced words that are equal or one edit
apart, so each word generates the edits of its reduced word and meets its
near words in a join with the reduced vocabulary. The meetings are verified on
the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebook.llm.byte_runs import byte_runs, utf8
from rulebook.llm.staging import map_slices, saved

#: Symbols that letters are reduced to.
SYMBOLS = 8
ASCII_LETTERS = np.array([chr(c).isascii() and chr(c).isalpha() for c in range(256)])
#: Symbol of each letter, and the odd base of the rolling hash of reduced words.
REDUCED = (np.arange(256, dtype=np.uint64) * np.uint64(2654435761) >> np.uint64(7)) % np.uint64(SYMBOLS) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
UNBASE = np.uint64(pow(BASE, -1, 1 << 64))
#: Keys generated at once.
BLOCK = 1 << 20


def letters_in(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to the letters ``A-Za-zÀ-ÿ``."""
    # U+00C0 to U+00FF are the byte C3 and one more.
    lead = data == 0xC3
    inside = ASCII_LETTERS[data] | lead
    inside[1:] |= lead[:-1]
    return inside


def count_words(documents: DataFrame, least_letters: int = 7) -> DataFrame:
    """Count the words of whole texts: ``word string, n long``.

    Words are maximal runs of ``A-Za-zÀ-ÿ``, of which only A to Z are lowered.
    Words of fewer than ``least_letters`` letters are left out. A null text has
    no words. Repeated rows count each time; columns other than ``text`` are
    ignored.
    """

    def of_slice():
        def counted(part: pa.RecordBatch) -> pa.RecordBatch:
            data, ends = utf8(part.column("text"))
            data = np.where((data >= ord("A")) & (data <= ord("Z")), data + np.uint8(32), data)
            runs, _, _ = byte_runs(data, ends, letters_in(data))
            words = runs.dictionary.cast(pa.binary()).cast(pa.string())
            found = pa.RecordBatch.from_arrays([words, pa.array(np.bincount(runs.indices.to_numpy(), minlength=len(words)))], ["word", "n"])
            return found.filter(pc.greater_equal(pc.utf8_length(words), least_letters))

        return counted

    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    return map_slices(texts, "text", of_slice, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduced_edits(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of reduced words and of their one-symbol edits: ``(row, hash)`` for rows of equally long words.

    The first hashes are those of the reduced words themselves. Deletions and
    replacements by a greater symbol follow: of two reduced words one edit
    apart, the longer or lesser one thus generates the other, exactly once.
    """
    rows = np.arange(len(letters))
    symbols = REDUCED[letters]
    power = np.cumprod(np.append(np.uint64(1), np.full(letters.shape[1], BASE, np.uint64)), dtype=np.uint64)
    terms = symbols * power[:-1]
    upto = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = upto[:, -1]
    yield rows, whole
    step = max(1, BLOCK // len(rows))
    for a in range(0, letters.shape[1], step):
        some = slice(a, a + step)
        # Equal neighbours leave the same word when deleted; the first of them stands for all.
        before = symbols[:, a - 1 : a] if a else np.zeros((len(rows), 1), np.uint64)
        first = symbols[:, some] != np.concatenate([before, symbols[:, some][:, :-1]], axis=1)
        deleted = upto[:, some] - terms[:, some] + (whole[:, None] - upto[:, some]) * UNBASE
        yield np.nonzero(first)[0], deleted[first]
        for symbol in range(2, SYMBOLS + 1):
            lesser = symbols[:, some] < symbol
            replaced = whole[:, None] + (np.uint64(symbol) - symbols[:, some]) * power[:-1][some]
            yield np.nonzero(lesser)[0], replaced[lesser]


def _keys(vocabulary: DataFrame, edits: bool) -> DataFrame:
    """Keys of the reduced words and, if asked for, of their edits: ``id, letters, own, key``.

    ``letters`` has one bit per letter of the word, so most false meetings end
    without a look at the words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            words = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
            sizes = np.array([len(w) for w in words])
            for size in np.unique(sizes).tolist():
                alike = np.flatnonzero(sizes == size)
                for some in np.array_split(alike, -(-len(alike) * size // BLOCK)):
                    if not len(some):
                        continue
                    letters = np.frombuffer(b"".join(words[i] for i in some.tolist()), np.uint8).reshape(-1, size)
                    held = np.bitwise_or.reduce(np.uint64(1) << (letters & 63).astype(np.uint64), axis=1).view(np.int64)
                    for n, (row, key) in enumerate(reduced_edits(letters)):
                        columns = [pa.array(ids[some][row]), pa.array(held[row]), pa.array(np.full(len(row), n == 0)), pa.array(key.view(np.int64))]
                        yield pa.RecordBatch.from_arrays(columns, ["id", "letters", "own", "key"])
                        if not edits:
                            break

    return vocabulary.select("id", "word").mapInArrow(run, "id long, letters long, own boolean, key long")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart, in both orders.

    ``vocabulary`` has distinct ``word`` with ``n`` and ``id``. Returns ``word, n,
    near, near_n``.
    """
    keys = _keys(vocabulary, edits=True)
    reduced = _keys(vocabulary, edits=False).select("key", F.col("id").alias("other"), F.col("letters").alias("other_letters"))
    met = keys.join(reduced, "key").where(
        # Words with one reduced word meet twice, the others once.
        (~F.col("own") | (F.col("id") < F.col("other"))) & (F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2)
    )
    a = vocabulary.select(F.col("id"), "word", "n")
    b = vocabulary.select(F.col("id").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = met.select("id", "other").join(a, "id").join(b, "other").where(F.levenshtein("word", "near", 1) == 1)
    turned = F.struct(*[F.col(a).alias(b) for a, b in (("near", "word"), ("near_n", "n"), ("word", "near"), ("n", "near_n"))])
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), turned)))


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a form has none itself: ``word, root``.

    Every round doubles the steps taken, and a form is ten times as frequent as
    its word, so few rounds are needed at any size.
    """
    links = saved(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        links = saved(links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "word_roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(words: DataFrame, least: int = 2, times: int = 10) -> DataFrame:
    """Lead every word to the form it is a variant of.

    ``words`` has distinct ``word`` and its count ``n``; words with fewer than
    ``least`` occurrences take no part. A word's form is its near word of
    largest count, of equal ones the first in code-point order, if it is at
    least ``times`` as frequent; otherwise null. ``root`` is the last form on
    the way from the word, or the word itself. Returns ``word, form, root, n,
    n_near, form_n``, where ``n_near`` counts the near words.
    """
    vocabulary = saved(words.where(F.col("n") >= least).select("word", "n", F.monotonically_increasing_id().alias("id")), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))
    leads = F.col("near_n") >= times * F.col("n")
    formed = saved(
        vocabulary.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("near")).alias("form"), F.when(leads, F.col("near_n")).alias("form_n")
        ),
        "word_forms",
    )
    found = formed.join(roots(formed.where(F.col("form").isNotNull())), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
