"""Tests for connected components, computed in a single task and by graph contraction."""

import random
from collections import defaultdict

import pytest

from ebbline.llm import components
from tests.building import table
from tests.llm import corpus


@pytest.mark.parametrize("links_in_task", [1_000, 10])
def test_components_match_reference_on_chain_star_and_random_graphs(
    spark, monkeypatch, links_in_task
):
    monkeypatch.setattr(components, "MAX_LINKS_IN_TASK", links_in_task)
    randrange = random.Random(1).randrange
    edges = [(n, n + 1) for n in range(99)] + [(150, n) for n in range(100, 200)]
    edges += [(randrange(200, 300), randrange(200, 300)) for _ in range(60)] * 2
    actual = defaultdict(set)
    expected = defaultdict(set)
    for node, component in components.connected_components(
        table(spark, edges, "node long, other long")
    ).collect():
        actual[component].add(node)
    for node, label in enumerate(corpus.reference_connected_components(300, edges)):
        expected[label].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(group) for group in expected.values() if len(group) > 1
    )
    assert all(component in members for component, members in actual.items())
