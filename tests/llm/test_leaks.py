"""Benchmark questions planted in documents are found; others are left alone."""

from __future__ import annotations

from rulebook.llm import leaks

# Questions and documents made up for the tests.
ASKED = "A baker named Tom sells 12 loaves for 3 dollars each and then gives Tom a tip of 12 cents before closing the shop."
PLAIN = "which of the following rivers flows through the largest number of capital cities in europe"


def found(spark, documents, questions):
    docs = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(i, t, 1) for i, t in questions], "item_id long, text string, doc_id int")
    return {(r.doc_id, r.item_id): r for r in leaks.find_leaks(docs, items).collect()}


def test_verbatim_and_changed_particulars(spark):
    changed = ASKED.replace("12", "1,450").replace("Tom", "Anna").replace("3 dollars", "2.5 dollars")
    uneven = ASKED.replace("12 loaves", "9 loaves").replace("12 cents", "8 cents")
    documents = [
        (1, "Intro words here. " + ASKED + " More text follows."),
        (2, "x " * 50 + "\n" + changed),
        (3, uneven),
        (4, "A baker sells bread. Nothing else is shared with the question."),
        (5, PLAIN.upper().replace(" ", ",  ") + " " + PLAIN),
        (6, None),
        (7, ""),
        (5, PLAIN),
        (None, PLAIN),
    ]
    got = found(spark, documents, [(10, ASKED), (11, PLAIN), (12, None), (13, "too short"), (11, PLAIN), (None, PLAIN)])
    assert set(got) == {(1, 10), (2, 10), (5, 11), (None, 11)}
    assert not got[1, 10].reworded and got[2, 10].reworded
    assert got[1, 10].matched_words == got[1, 10].item_words


def test_long_copy_with_one_of_two_equal_numbers_changed(spark):
    copy = ASKED.replace("12 cents", "15 cents")
    got = found(spark, [(1, copy)], [(1, ASKED)])
    assert set(got) == {(1, 1)} and got[1, 1].reworded


def test_names_of_other_lengths(spark):
    # Questions made up for the test.
    inside = "how many apples does the farmer called Anna Smith sell at the market on a sunny day"
    between = "the old farmer sells apples at the market near the river. Anna Smith buys nine of them and eats two on the way home"
    documents = [(1, inside.replace("Anna Smith", "Bob")), (2, between.replace("Anna Smith", "Bob")), (3, inside.replace("Anna Smith", "Anna Maria Smith"))]
    got = found(spark, documents, [(1, inside), (2, between)])
    assert set(got) == {(1, 1), (2, 2), (3, 1)}
    assert got[1, 1].matched_words == got[1, 1].item_words


def test_number_words_and_short_questions(spark):
    # Questions made up for the test.
    cows = "a farmer has seven cows and buys four more cows at the market, so how many cows are there now"
    short = "Who painted the ceiling of this chapel?"
    documents = [
        (1, cows.replace("seven", "nine").replace("four", "12")),
        (2, "Quiz night. who painted the ceiling, of THIS chapel? Nobody knew."),
        (3, "Who painted the ceiling of this church?"),
        (4, "Somebody painted seven cows."),
    ]
    got = found(spark, documents, [(1, cows), (2, short), (3, "seven cows"), (4, "Nobody knew")])
    assert set(got) == {(1, 1), (2, 2)}
    assert got[1, 1].reworded and got[2, 2].at == 2 and got[2, 2].matched_words == 7


def test_part_of_a_question(spark):
    words = PLAIN.split()
    got = found(spark, [(1, " ".join(words[:13])), (2, " ".join(words[:12])), (3, "so " + " ".join(words[2:]) + " end")], [(1, PLAIN)])
    assert set(got) == {(1, 1), (3, 1)}


def test_empty_tables(spark):
    assert found(spark, [], [(1, PLAIN)]) == {}
    assert found(spark, [(1, PLAIN)], []) == {}


def test_given_tables_against_word_search(spark, any_tables):
    """Every document that holds a whole question word for word is found, and no document without shared words."""
    import re

    docs = spark.read.parquet(f"{any_tables}/documents.parquet")
    items = spark.read.parquet(f"{any_tables}/benchmark.parquet")
    bare = lambda t: " ".join(re.findall(r"\w+", (t or "").lower()))
    asked = {i: bare(t) for i, t in items.collect() if len(bare(t).split()) >= 8}
    held = {(r.doc_id, i) for r in docs.collect() for i, t in asked.items() if t in bare(r.text)}
    got = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, items).collect()}
    assert held and held <= got
    texts = {r.doc_id: bare(r.text) for r in docs.collect()}
    for doc_id, item in got - held:
        words = asked[item].split()
        assert any(" ".join(words[k : k + 8]) in texts[doc_id] for k in range(len(words) - 7))
