"""Near-duplicate rules, clone families and check-type prediction."""

from __future__ import annotations

import itertools
import random
import re
import pandas as pd
import pytest
from helpers import corpus, one_rule

from rulebook.operators import classify, extract


def brute_pairs(sets, threshold=0.8, min_tokens=3):
    sets = [s for s in sets if len(s[2]) >= min_tokens]
    found = set()
    for i, a in enumerate(sets):
        for b in sets[i + 1 :]:
            if a[0] == b[0]:
                continue
            sim = len(a[2] & b[2]) / len(a[2] | b[2])
            if sim >= threshold:
                x, y = sorted([(a[0], a[1]), (b[0], b[1])])
                found.add((x[0], x[1], y[0], y[1], round(sim, 12)))
    return found


@pytest.fixture(scope="module")
def typed_corpus(spark):
    # Made-up rules for the test: each check type has its own SQL pattern.
    patterns = {
        "完整性": "WHERE t.{c} IS NULL",
        "唯一性": "GROUP BY t.{c} HAVING COUNT(*) > 1",
        "及时性": "WHERE t.data_dt > v_pi_end_date_t1 - 30",
        "一致性": "WHERE t.{c} <> s.{c}",
    }
    cols = ["amt", "bal", "rate", "term", "ccy", "org_no"]
    texts = {}
    for i in range(240):
        kind = list(patterns)[i % 4]
        body = f"SELECT t.{cols[i % 6]} FROM tab_{i % 13} t " + patterns[kind].format(c=cols[(i // 4) % 6])
        banner = f"# 规则代码: AM{1:05d}"
        if i % 5 != 4:
            banner += f"\n# 检核类型: {kind}"
        texts[f"s{i:03d}"] = one_rule(banner, body)
    return extract.parse_scripts(corpus(spark, texts)), patterns


def test_check_type_is_learned_when_sql_carries_it(typed_corpus):
    parsed, patterns = typed_corpus
    out = classify.predict_check_type(parsed).collect()
    truth = {f"s{i:03d}": list(patterns)[i % 4] for i in range(240)}
    assert {r.script_id: r.check_type for r in out} == {s: kind if int(s[1:]) % 5 != 4 else None for s, kind in truth.items()}
    assert sum(r.predicted == truth[r.script_id] for r in out) / len(out) >= 0.9


def test_check_types_of_a_few_rules(spark):
    banner = "# 规则代码: AM00001"
    predicted = lambda texts: {r.script_id: (r.check_type, r.predicted) for r in classify.predict_check_type(extract.parse_scripts(corpus(spark, texts))).collect()}
    assert predicted({"a": one_rule(banner), "b": one_rule(banner + "\n# 检核类型:")}) == {"a": (None, None), "b": (None, None)}
    assert predicted({"a": one_rule(banner), "b": one_rule(banner + "\n# 检核类型: 完整性")}) == {"a": (None, "完整性"), "b": ("完整性", "完整性")}
