"""Check that iterative jobs return the same results after losing cached blocks and shuffle output mid-run."""

import pytest

from citelake.operators import graph, lda
from citelake.sources.tables import read_table
from tests import brute_force
from tests.support import as_mapping, make_df, read_rows


def simulate_executor_loss(spark) -> int:
    """Drop all cached blocks and shuffle output, and return the number of persisted RDDs affected."""
    spark_env = spark.sparkContext._jsc.sc().env()
    cached_rdd_ids = list(spark.sparkContext._jsc.getPersistentRDDs())
    for rdd_id in cached_rdd_ids:
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return len(cached_rdd_ids)


def simulate_executor_loss_after(
    spark, monkeypatch, module, function_name: str
) -> list[int]:
    original = getattr(module, function_name)
    evicted_counts = []

    def call_with_executor_loss(*args):
        result = original(*args)
        evicted_counts.append(simulate_executor_loss(spark))
        return result

    monkeypatch.setattr(module, function_name, call_with_executor_loss)
    return evicted_counts


def test_graph_algorithms_recover_from_executor_loss(spark, odd_dir, monkeypatch):
    evicted_counts = simulate_executor_loss_after(
        spark, monkeypatch, graph, "checkpoint"
    )
    citation_graph = graph.CitationGraph(
        read_table(spark, odd_dir, "works"), read_table(spark, odd_dir, "citations")
    )
    influence = citation_graph.influence(iterations=8)
    communities = citation_graph.communities(iterations=7)
    simulate_executor_loss(spark)
    ids, edges = brute_force.corpus_edges(
        read_rows(odd_dir, "works"), read_rows(odd_dir, "citations")
    )
    assert as_mapping(influence, "work_id", "pagerank") == pytest.approx(
        brute_force.pagerank(ids, edges, 8), rel=1e-9
    )
    assert as_mapping(
        communities, "work_id", "community_id"
    ) == brute_force.communities(ids, edges, 7)
    assert len(evicted_counts) == 2 and all(evicted_counts)


def test_lda_fit_recovers_from_executor_loss(spark, monkeypatch):
    rows = [([i % 3, 3 + i % 4], [1.0 + i, 20.0]) for i in range(30)]
    vectors = make_df(spark, "term_indexes array<int>, weights array<float>", rows)
    settings = {"tasks": 3, "num_terms": 7, "num_topics": 2, "iterations": 3, "seed": 1}
    expected = lda.fit(vectors, **settings)
    evicted_counts = simulate_executor_loss_after(
        spark, monkeypatch, lda, "_expected_counts"
    )
    assert lda.fit(vectors, **settings) == pytest.approx(expected)
    assert len(evicted_counts) == 3 and all(evicted_counts)
