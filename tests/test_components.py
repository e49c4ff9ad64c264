"""Connected components: long chains, shared values, and repeated or missing links."""

from __future__ import annotations

import pytest

from starledger.operators import components


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    rounds = []
    link = components._link_larger
    monkeypatch.setattr(components, "_link_larger", lambda edges: rounds.append(1) or link(edges))
    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    labels = components.components_of_links(links).collect()
    assert {r.node for r in labels} == set(range(301))
    assert {r.label for r in labels} == {0}
    assert len(rounds) <= 12


def test_shared_values_link_records(spark):
    rows = [("d", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("a", "z"), ("a", "z")]
    labels = components.connected_components(spark.createDataFrame(rows, "node string, group string"))
    assert sorted(map(tuple, labels.collect())) == [("a", "a"), ("b", "b"), ("c", "b"), ("d", "b")]


@pytest.mark.parametrize("rows", [[], [(1, 1), (None, 2)]])
def test_no_links(spark, rows):
    assert components.components_of_links(spark.createDataFrame(rows, "a long, b long")).count() == 0
