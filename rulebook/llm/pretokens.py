"""Cut texts into pre-tokens exactly as a byte-pair tokenizer file describes.

The file must hold a byte-pair model with word ends whose texts are brought to
NFC and lower case, split by one pattern and written in the byte alphabet.
Other kinds of file are refused.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cached_property, lru_cache

import regex
from tokenizers import Tokenizer

#: Texts with characters outside these ranges are split by the tokenizer library
#: itself, whose character tables can be of another Unicode version than Python's.
SETTLED = ((0x0, 0x52F), (0x2000, 0x206F), (0x3000, 0x30FF), (0x4E00, 0x9FEF), (0xAC00, 0xD7A3))
UNSETTLED = re.compile("[^" + "".join(f"{chr(a)}-{chr(b)}" for a, b in SETTLED) + "]")


class Pretokenizer:
    """``segments(text)`` yields lists of pre-tokens, and special tokens as plain strings."""

    def __init__(self, spec_text: str):
        spec = json.loads(spec_text)
        normalizers = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            normalizers != ["NFC", "Replace", "Lowercase"]
            or [s["type"] for s in splits] != ["Split", "ByteLevel"]
            or not splits[0]["invert"]
            or splits[0]["behavior"] != "Removed"
            or spec["model"]["type"] != "BPE"
            or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
        ):
            raise ValueError("not a lower-casing byte-pair tokenizer file with a split pattern")
        self.find = regex.compile(splits[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.spec_text = spec_text
        # Texts are cut without the vocabulary, which takes most of a tokenizer's memory.
        model = {"type": "BPE", "vocab": {}, "merges": []}
        self.rules = Tokenizer.from_str(json.dumps(spec | {"model": model, "added_tokens": []}))

    @cached_property
    def library(self) -> Tokenizer:
        """The tokenizer with its vocabulary, read when it is first asked for."""
        return Tokenizer.from_str(self.spec_text)

    def words(self, text: str) -> list[str]:
        """Pre-tokens of a text without special tokens."""
        if not text.isascii():
            if UNSETTLED.search(text):
                plain = self.rules.normalizer.normalize_str(text)
                return [plain[a:b] for _, (a, b) in self.rules.pre_tokenizer.pre_tokenize_str(plain)]
            # The library lowers each letter alone, so a capital sigma has one lower form.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.find(text.lower())

    def segments(self, text: str) -> list[list[str] | str]:
        if self.at_special is None or not self.at_special.search(text):
            return [self.words(text)]
        return [part if part in self.special else self.words(part) for part in self.at_special.split(text)]


@lru_cache(maxsize=1)
def pretokenizer(spec_text: str) -> Pretokenizer:
    """The pre-tokenizer of a tokenizer file, kept for the later tasks of a worker."""
    return Pretokenizer(spec_text)
