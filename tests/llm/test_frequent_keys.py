"""Joins that deal the rows of frequent keys evenly return what a plain join does."""

from __future__ import annotations

from collections import Counter

import pytest

from pitlane.llm import frequent_keys
from pitlane.llm.components import connected_components


@pytest.mark.parametrize("most", [1, 2, 100])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_equals_a_plain_one(spark, monkeypatch, how, most):
    monkeypatch.setattr(frequent_keys, "FREQUENT_KEYS", most)
    keys = [1] * 50 + [2] * 20 + [3, 4, 4, None, None, 9]
    rows = [(key, n % 7) for n, key in enumerate(keys)]
    counts = {key: n for key, n in Counter(keys).items() if key not in (None, 9)}
    per_key = spark.createDataFrame([(key, f"name {key}", n) for key, n in counts.items()], "key long, name string, n long")
    found = frequent_keys.join_per_key(spark.createDataFrame(rows, "key long, value long"), per_key, "key", how=how).collect()
    expected = [(key, value, f"name {key}" if key in counts else None, counts.get(key)) for key, value in rows if how == "left" or key in counts]
    assert Counter(map(tuple, found)) == Counter(expected)


def test_components_of_a_star_and_a_chain(spark, monkeypatch):
    monkeypatch.setattr(frequent_keys, "FREQUENT_KEYS", 1)
    edges = [(500, k) for k in range(100, 200)] + [(k, k + 1) for k in range(20)] + [(7, 7), (900, 901), (901, 900)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 100 for k in [*range(100, 200), 500]} | {k: 0 for k in range(21)} | {900: 900, 901: 900}
