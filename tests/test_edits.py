"""Edited cells against editing the banner line by line in plain Python."""

from __future__ import annotations

import random
from helpers import CLOSE, OPEN, corpus, one_rule

from rulebook.operators.edits import apply_edits

EDITS = "script_id string, rule_seq int, key string, value string"


def apply_one(spark, text: str, *edits: tuple) -> tuple[str, list[tuple]]:
    row = apply_edits(corpus(spark, {"s": text}), spark.createDataFrame([("s", *e) for e in edits], EDITS)).first()
    return row.text, [tuple(u) for u in row.unapplied]


def test_value_is_replaced_with_its_continuation(spark):
    banner = "# a: 1\n# owner : old\nmore\n# a note\nstill more\n# b: 2\n# owner: again\nand more"
    text, unapplied = apply_one(spark, one_rule(banner), (1, "owner", "x \t\n y "))
    assert text == f"    {OPEN}\n# a: 1\n    # owner: x y\n# a note\n# b: 2\n{CLOSE}\n    x\n\n"
    assert unapplied == []


def test_missing_key_goes_last(spark):
    text, _ = apply_one(spark, one_rule("# a: 1\nmore"), (1, "owner", None), (1, "b", "2"))
    assert text == f"    {OPEN}\n# a: 1\nmore\n    # b: 2\n    # owner: \n{CLOSE}\n    x\n\n"
