"""Tests for recommendations, similar-paper search and citation forecasts."""

import random
from collections import defaultdict
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citelake.config import WalkSettings
from citelake.operators import recommendation, similarity
from citelake.operators.forecasting import forecast_citations
from citelake.operators.graph import CitationGraph
from tests import brute_force
from tests.support import as_dicts, as_mapping, as_tuples, assert_same_rows, make_df
from tests.test_recovery import simulate_executor_loss_after

VECTORS_SCHEMA = "work_id string, term_indexes array<int>, weights array<double>"


def make_hub_graph(
    spark, size: int
) -> tuple[CitationGraph, list[str], list[tuple[str, str]]]:
    """Build a graph where two thirds of the works cite work 0, plus a self-loop, a separate 2-cycle and an isolated work."""
    rng = random.Random(1)
    ids = [*map(str, range(size)), "lone", "left", "right"]
    edges = {(str(i), str(rng.randrange(size))) for i in range(size)} | {
        (str(i), "0") for i in range(size) if i % 3
    }
    edges = sorted(edges | {("1", "1"), ("left", "right"), ("right", "left")})
    return (
        CitationGraph(
            make_df(spark, "works", zip(ids)), make_df(spark, "citations", edges)
        ),
        ids,
        edges,
    )


def test_sampled_scores_are_sparse_and_within_tolerance_after_executor_loss(
    spark, monkeypatch
):
    losses = simulate_executor_loss_after(
        spark, monkeypatch, recommendation, "_advance"
    )
    graph, ids, edges = make_hub_graph(spark, 1500)
    histories = {
        1: ["0"],
        2: ["1", "1", "unknown"],
        3: ["1"],
        4: ids[3:600:3],
        5: ["lone", "left"],
        6: [None],
    }
    histories_df = make_df(
        spark,
        "reading_histories",
        [(request, work) for request, history in histories.items() for work in history],
    )
    coarse_settings = WalkSettings(relative_error=0.9, absolute_error=0.2)
    scores = defaultdict(dict)
    for request, work, score in as_tuples(
        recommendation.personalised_pagerank(
            graph, histories_df, coarse_settings, slice_size=100
        )
    ):
        scores[request][work] = score

    exact = brute_force.personalised_pagerank(ids, edges, histories)
    assert (
        scores.keys() == exact.keys()
        and scores[2] == scores[3]
        and scores[5]["lone"] == 0.5
        and any(losses)
    )
    for request, values in exact.items():
        assert len(scores[request]) < len(ids) / 2 and sum(
            scores[request].values()
        ) == pytest.approx(0.93, abs=0.15)
        assert all(
            abs(scores[request].get(work, 0) - value) <= 0.1 * value + 0.05
            for work, value in values.items()
        )


def test_sampled_scores_are_within_default_tolerance(spark, monkeypatch):
    monkeypatch.setattr(recommendation, "_solve", recommendation._estimate_by_sampling)
    graph, ids, edges = make_hub_graph(spark, 600)
    histories_df = make_df(spark, "reading_histories", [(1, "3"), (1, "left")])
    scores = as_mapping(
        recommendation.personalised_pagerank(graph, histories_df), "work_id", "score"
    )
    exact = brute_force.personalised_pagerank(ids, edges, {1: ["3", "left"]})[1]
    assert all(
        abs(scores.get(work, 0) - value) <= 0.02 * value + 1e-4
        for work, value in exact.items()
    )


def test_bidirectional_estimate_corrects_hub_scores_for_unpushed_residuals(
    spark, monkeypatch
):
    monkeypatch.setattr(
        recommendation,
        "_solve",
        partial(recommendation._estimate_bidirectional, least_push=1e-4),
    )
    graph, ids, edges = make_hub_graph(spark, 1500)
    histories = {
        1: ["0"],
        2: ["3", "3", "unknown"],
        3: ids[3:300:3],
        4: ["lone", "6"],
        5: [None],
    }
    histories_df = make_df(
        spark,
        "reading_histories",
        [(request, work) for request, history in histories.items() for work in history],
    )
    settings = WalkSettings(absolute_error=2e-3)
    rows = as_tuples(
        recommendation.personalised_pagerank(
            graph, histories_df, settings, slice_size=100
        )
    )
    scores = {(request, work): score for request, work, score in rows}

    assert len(scores) == len(rows) and scores[4, "lone"] == 0.5
    for request, values in brute_force.personalised_pagerank(
        ids, edges, histories
    ).items():
        assert all(
            abs(scores.get((request, work), 0) - value) <= 0.02 * value + 2e-3
            for work, value in values.items()
        )


def test_method_selection_avoids_full_traversal_per_request_on_large_graphs(spark):
    vertices_df = spark.range(1_000_000).selectExpr(
        "if(id = 0, 1000000L, 4L) AS citation_count", "5L AS out_degree"
    )
    graph = SimpleNamespace(
        vertices=vertices_df, edge_count=5_000_000, max_degree=1_000_005
    )
    method, _ = recommendation._choose_cheapest_method(graph, 50, WalkSettings())
    assert (
        method.func is recommendation._estimate_bidirectional
        and 1 / method.keywords["least_push"] < 2 * graph.edge_count
    )
    assert (
        recommendation._choose_cheapest_method(graph, 50, WalkSettings(certain=True))[0]
        is recommendation._solve
    )


@pytest.mark.parametrize("error", [0.9, 1e-6])
def test_solver_scores_are_within_absolute_error_after_executor_loss(
    spark, monkeypatch, error
):
    losses = simulate_executor_loss_after(spark, monkeypatch, recommendation, "_relax")
    graph, ids, edges = make_hub_graph(spark, 600)
    histories = {
        -1: ["1", "1", "unknown"],
        -2: ids[3:300:3],
        -3: ["lone", "left"],
        -4: [None],
    }
    histories |= {i: [ids[i]] for i in range(20)}
    histories_df = make_df(
        spark,
        "reading_histories",
        [(request, work) for request, history in histories.items() for work in history],
    )
    settings = WalkSettings(absolute_error=error, certain=True)
    rows = as_tuples(
        recommendation.personalised_pagerank(
            graph, histories_df, settings, slice_size=3
        )
    )
    scores = {(request, work): score for request, work, score in rows}

    exact = brute_force.personalised_pagerank(ids, edges, histories)
    assert (
        len(scores) == len(rows)
        and all(exact[request][work] > 1e-15 for request, work in scores)
        and losses
    )
    assert (
        max(
            abs(scores.get((request, work), 0) - exact[request][work])
            for request in exact
            for work in ids
        )
        <= error
    )


@pytest.mark.parametrize("stop", [0.9, 0.15, 0.005])
def test_chebyshev_steps_converge_for_all_eigenvalues_with_bounded_intermediate_error(
    stop,
):
    step_sizes = recommendation.compute_chebyshev_step_sizes(
        WalkSettings(stop, absolute_error=1e-4), max_degree=10**8
    )
    error_factors = np.abs(
        np.cumprod(1 - np.outer(step_sizes, np.linspace(stop, 2 - stop, 5000)), axis=0)
    )
    assert error_factors[-1].max() <= 1e-8 and error_factors.max() < 10 / stop


def test_hub_adjacency_list_is_split_into_bounded_slices(spark):
    graph, _, edges = make_hub_graph(spark, 3000)
    slices_df, hubs_df = recommendation.build_adjacency_slices(graph, slice_size=100)
    hub_slices = as_dicts(slices_df.filter("work_id = '0'"))
    assert (
        as_mapping(hubs_df, "work_id", "slices") == {"0": len(hub_slices)}
        and max(len(row["targets"]) for row in hub_slices) < 150
    )
    neighbours = set(brute_force.neighbours(edges)["0"]) - {"0"}
    assert sorted(work for row in hub_slices for work in row["targets"]) == sorted(
        neighbours
    )
    assert sum(row["share"] for row in hub_slices) == pytest.approx(1)


def make_clustered_vectors(count: int) -> np.ndarray:
    """Generate 40 clusters with low-weight common terms, high-weight rare terms, many duplicates and a zero vector."""
    rng = np.random.default_rng(0)
    weights = np.zeros((count, 1000))
    for i, row in enumerate(weights[1:]):
        row[rng.choice(128, 10)] = rng.uniform(0.5, 1.5, 10)
        row[200 + i % 40 * 20 + rng.choice(20, 8)] = rng.uniform(2, 6, 8) * (i % 50 > 0)
    weights[3::30] = weights[3]
    return weights


def to_sparse_rows(weights: np.ndarray) -> list[dict]:
    return [
        {
            "work_id": f"{i:05d}",
            "term_indexes": row.nonzero()[0].tolist(),
            "weights": row[row > 0].tolist(),
        }
        for i, row in enumerate(weights)
    ]


def test_nearest_neighbours_match_brute_force_cosine_across_multiple_scans(spark):
    weights = make_clustered_vectors(2000)
    unit_vectors = weights / np.maximum(
        np.linalg.norm(weights, axis=1, keepdims=True), 1e-300
    )
    expected = []
    for query in range(60):
        cosines, shared_terms = unit_vectors @ unit_vectors[query], np.count_nonzero(
            weights * weights[query], axis=1
        )
        top_k = sorted(
            {*shared_terms.nonzero()[0]} - {query},
            key=lambda candidate: (-round(cosines[candidate], 9), candidate),
        )[:7]
        expected += [
            (f"{query:05d}", f"{i:05d}", float(cosines[i]), int(shared_terms[i]), rank)
            for rank, i in enumerate(top_k, 1)
        ]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, to_sparse_rows(weights)[::-1]
    ).repartition(2)
    neighbours_df = similarity.find_nearest_neighbours(
        vectors_df, vectors_df.filter("work_id < '00060'"), 7, weights_per_scan=4000
    )
    assert_same_rows(
        neighbours_df, [dict(zip(neighbours_df.columns, row)) for row in expected]
    )


def test_upper_bound_prunes_most_cosine_computations():
    vectors = pa.RecordBatch.from_pylist(to_sparse_rows(make_clustered_vectors(10_000)))
    top_k = similarity.TopKAccumulator(pa.table(vectors[10:13]), limit=5)
    top_k.consider(vectors)
    assert top_k.scored < 3 * len(vectors) / 10


@pytest.fixture(scope="module")
def growing_corpus(spark):
    """Works and citations where each paper's citation rate is log-normally distributed and decays with age."""
    rng = np.random.default_rng(0)
    years = np.repeat(np.arange(2016, 2026), 600)
    fitness = rng.lognormal(0, 1, len(years))
    edges = set()
    for year in range(2016, 2026):
        weights = fitness * 0.8 ** (year - years) * (years <= year)
        citing = np.repeat(np.flatnonzero(years == year), 5)
        edges |= set(
            zip(
                map(str, citing),
                map(
                    str, rng.choice(len(years), len(citing), p=weights / weights.sum())
                ),
            )
        )
    works = [{"work_id": str(i), "year": year} for i, year in enumerate(years.tolist())]
    return make_df(spark, "works", works), make_df(spark, "citations", sorted(edges))


def test_forecast_beats_both_baselines_without_target_year_leakage(growing_corpus):
    works_df, citations_df = growing_corpus
    backtest = forecast_citations(works_df, citations_df, 2024)
    errors = backtest.errors()
    assert errors["forecast"] < 0.8 * min(errors["last_year"], errors["best_constant"])
    log_actuals = np.log1p(as_tuples(backtest.rows, "actual_citations"))
    assert errors["best_constant"] == pytest.approx(log_actuals.var())

    history_only = forecast_citations(
        works_df.filter("year < 2024").repartition(3), citations_df, 2024
    )
    assert as_tuples(history_only.rows, "work_id", "forecast") == as_tuples(
        backtest.rows, "work_id", "forecast"
    )
    assert (
        set(history_only.errors().values()) == {None}
        and history_only.rows.agg(F.max("actual_citations")).first()[0] == 0
    )


def test_forecast_falls_back_to_last_year_count_without_training_data(spark):
    works_df = make_df(
        spark, "works", [{"work_id": work_id, "year": 2024} for work_id in "ab"]
    )
    forecast = forecast_citations(
        works_df, make_df(spark, "citations", [("a", "b"), ("b", "b")]), 2025
    )
    assert as_mapping(forecast.rows, "work_id", "forecast") == pytest.approx(
        {"a": 0, "b": 2}
    )
