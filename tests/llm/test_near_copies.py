"""Classes of near copies against a comparison of all pairs."""

from __future__ import annotations

import random

from rulebook.llm.near_copies import aligned_similarity, labelled_shingles, near_copy_classes


def all_pairs(rows):
    """Least id of each document's class, from the alignment of every pair."""
    rows = [(i, t or "") for i, t in rows if i is not None]
    shingles = [labelled_shingles(t) for _, t in rows]
    group = {i: i for i, _ in rows}
    links = [(a, b) for x, (a, s) in enumerate(rows) for y, (b, t) in enumerate(rows[:x]) if s == t or aligned_similarity(shingles[x], shingles[y]) >= 0.8]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def classes(spark, rows):
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, class_id int")
    found = near_copy_classes(df).collect()
    assert len(found) == sum(i is not None for i, _ in rows)
    return {r.doc_id: r.class_id for r in found}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_edited_copies_and_odd_rows(spark):
    rng = random.Random(11)
    rows = []
    for group in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([60, 200, 400]))]
        rows += [(len(rows) + k, edited(rng, base, rng.choice([0, 1, 2, 4, 9]))) for k in range(rng.choice([1, 2, 14]))]
    rows += [(900, None), (901, ""), (902, "   "), (903, "one two"), (904, "One TWO"), (None, "one two"), (904, "One TWO"), (905, "be " * 3000)]
    assert classes(spark, rows) == all_pairs(rows)


def test_pairs_behind_a_common_passage(spark):
    """Pairs are found that mostly share a passage which many texts hold."""
    rng = random.Random(5)
    own = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage, rows = own(150), []
    for pair in range(300):
        words = own(50)
        rows += [(2 * pair, " ".join(passage + words)), (2 * pair + 1, " ".join(passage + words[:32] + own(18)))]
    assert aligned_similarity(*(labelled_shingles(t) for _, t in rows[:2])) >= 0.8
    assert aligned_similarity(*(labelled_shingles(t) for _, t in rows[1:3])) < 0.8
    assert classes(spark, rows) == {i: i - i % 2 for i, _ in rows}


def test_order_matters():
    words = [str(i) for i in range(200)]
    a, moved = labelled_shingles(" ".join(words)), labelled_shingles(" ".join(words[100:] + words[:100]))
    assert aligned_similarity(a, a) == 1 and aligned_similarity(a, moved) < 0.8


def test_given_tables(spark, any_tables):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{any_tables}/documents.parquet").limit(400).collect()]
    assert classes(spark, rows) == all_pairs(rows)


def test_no_documents(spark):
    assert classes(spark, []) == {}
