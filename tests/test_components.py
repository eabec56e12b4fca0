"""Connected components against a simple search."""

from __future__ import annotations

import random

from rulebook.operators.components import connected_components


def expected(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        stack = [start] if start not in found else []
        while stack:
            node = stack.pop()
            if node not in found:
                found[node] = start
                stack.extend(near[node])
    return found


def components(spark, links, kind):
    df = spark.createDataFrame(links, f"x {kind}, y {kind}")
    return {r.node: r.component for r in connected_components(df, "x", "y").collect()}


def test_chain_star_and_random_links(spark):
    rng = random.Random(3)
    order = rng.sample(range(300), 300)
    links = list(zip(order, order[1:])) + [(1000, i) for i in range(1001, 1100)]
    links += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)] + [(5000, 5000)]
    assert components(spark, links, "long") == expected(links)


def test_text_nodes_repeats_and_nulls(spark):
    assert components(spark, [("b", "a"), ("a", "b"), ("c", None), ("d", "b")], "string") == {"a": "a", "b": "a", "d": "a"}
    assert components(spark, [], "string") == {}
