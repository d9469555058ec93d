import random
from collections import Counter
from itertools import combinations

import pytest

from citelake.config import GraphSettings
from citelake.operators.graph import CitationGraph
from citelake.operators.modularity import find_communities
from citelake.queries import graph
from tests import brute_force
from tests.support import as_dicts, as_mapping, make_df, read_rows


def reference_modularity(edges: list[tuple], communities: dict) -> float:
    community_edges = [
        (communities[left], communities[right])
        for left, right in edges
        if left != right
    ]
    volumes = Counter(community for edge in community_edges for community in edge)
    internal_count = sum(left == right for left, right in community_edges)
    return internal_count / len(community_edges) - sum(
        (volume / (2 * len(community_edges))) ** 2 for volume in volumes.values()
    )


def test_recovers_planted_communities_despite_shared_hub(spark):
    rng = random.Random(0)
    edges = [
        (a, b)
        for a, b in combinations(range(180), 2)
        if rng.random() < (0.4 if a % 6 == b % 6 else 0.01)
    ]
    edges += [(node, 999) for node in range(180)] + [(1, 1), edges[0][::-1]]
    assignments, modularity = find_communities(
        make_df(spark, "left long, right long", edges)
    )
    communities = as_mapping(assignments, "node", "community")
    assert modularity == pytest.approx(reference_modularity(edges, communities))
    assert communities == {node: node % 6 for node in range(180)} | {
        999: communities[999]
    }


def test_corpus_communities_have_higher_modularity_than_label_propagation(
    spark, data_dir
):
    ids, edges = brute_force.corpus_edges(
        read_rows(data_dir, "works"), read_rows(data_dir, "citations")
    )
    rows = as_dicts(graph.modularity_communities(spark, data_dir))
    communities = as_mapping(rows, "work_id", "community_id")
    assert sorted(communities) == ids and all(
        communities[label] == label <= work_id for work_id, label in communities.items()
    )
    assert rows[0]["modularity"] == pytest.approx(
        reference_modularity(edges, communities)
    )
    assert rows[0]["modularity"] > reference_modularity(
        edges, brute_force.communities(ids, edges)
    )


@pytest.mark.parametrize(
    "edges, expected", [([("b", "a")], "aac"), ([("a", "a")], "abc")]
)
def test_single_pair_converges_and_isolated_works_form_singleton_communities(
    spark, edges, expected
):
    small_graph = CitationGraph(
        make_df(spark, "works", zip("abc")), make_df(spark, "citations", edges)
    )
    metrics = small_graph.metrics(
        GraphSettings(pagerank_iterations=1, community_resolution=1.0)
    )
    assert as_mapping(metrics, "work_id", "community_id") == dict(zip("abc", expected))
