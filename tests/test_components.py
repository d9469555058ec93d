import random

import pytest

from citelake.operators.components import connected_components
from tests.support import as_mapping, make_df

LINKS_SCHEMA = "a long, b long"


def flood_fill(edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return {node: root for node, root in roots.items() if node != root}


@pytest.mark.parametrize("links_per_task", [100, 1_000_000])
def test_matches_flood_fill_on_chains_hubs_and_small_components(spark, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 150)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 1150))]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(100)
    ]
    components_df = connected_components(
        make_df(spark, LINKS_SCHEMA, edges), links_per_task
    )
    assert as_mapping(components_df, "node", "root") == flood_fill(edges)


def test_ignores_self_loops_duplicate_edges_and_null_endpoints(spark):
    edges_df = make_df(
        spark, LINKS_SCHEMA, [(1, 1), (2, None), (None, None), (4, 3), (3, 4)]
    )
    assert as_mapping(connected_components(edges_df), "node", "root") == {4: 3}


def test_empty_input_returns_no_components(spark):
    assert connected_components(make_df(spark, LINKS_SCHEMA, [])).isEmpty()
