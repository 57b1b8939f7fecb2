"""Test connected components and audience overlap against set-based reference implementations."""

from itertools import combinations, pairwise
from random import Random

import pytest

from tests.comparing import assert_same_rows
from viewtally.operators import components
from viewtally.operators.overlap import count_shared_members
from viewtally.sources import materialize


def expected_component_roots(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    groups: list[set[int]] = []
    for edge in edges:
        to_merge = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in to_merge] + [
            set(edge).union(*to_merge)
        ]
    return [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]


def test_connected_components_converges_quickly_on_a_long_chain(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        components, "materialize", lambda df: calls.append(df) or materialize(df)
    )
    edges = list(pairwise(Random(1).sample(range(400), 400)))
    actual = components.connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert_same_rows(actual, [(node, 0) for node in range(1, 400)])
    assert len(calls) < 25


@pytest.mark.usefixtures("no_broadcast")
def test_connected_components_handles_hubs_cycles_self_loops_and_nulls(spark):
    rng = Random(2)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(50)]
    edges += [(1500, leaf) for leaf in range(100, 3000)] + [(5000, 5000)] + edges[:5]
    graph = spark.createDataFrame([*edges, (None, 1), (6000, None)], "a int, b int")
    assert_same_rows(
        components.connected_components(graph, "a", "b"),
        expected_component_roots(edges),
    )


@pytest.mark.parametrize("items_per_tile", [4, 1024])
def test_shared_members_are_counted_exactly(spark, configure, items_per_tile):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    rng = Random(4)
    items = [
        "",
        "Z",
        "a",
        "é",
        "\N{REPLACEMENT CHARACTER}",
        "\N{CLAPPER BOARD}",
        *"bcdefgh",
    ]
    pairs = [(str(rng.randrange(90)), rng.choice(items)) for _ in range(200)]
    pairs += [("alone", "unshared"), (None, "a"), (None, "b"), ("1", None)]
    audience = {
        item: {m for m, pair_item in pairs if pair_item == item} - {None}
        for item in items
    }
    expected = [
        (a, b, len(audience[a]), len(audience[b]), len(audience[a] & audience[b]))
        for a, b in combinations(sorted(items), 2)
        if audience[a] & audience[b]
    ]
    memberships = spark.createDataFrame(pairs, "member string, item string")
    assert_same_rows(
        count_shared_members(memberships, "member", "item", items_per_tile), expected
    )
