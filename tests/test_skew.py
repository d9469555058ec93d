"""Data skew tests: a hot key holding a third of the rows must never be processed by a single task."""

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from citelake.operators import curation, exploration, graph, indexing, statistics
from citelake.operators.relational import top_k_per_group, with_rank
from citelake.session import run_in_parallel, clone_session
from tests.support import as_tuples, executed_plan

NUM_ROWS = 90_000
SKEWED_KEY_EXPR = "string(IF(id % 3 = 0, 0, id))"


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering AQE size thresholds."""
    return clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        },
    )


def table(session, *columns: str):
    return session.range(NUM_ROWS, numPartitions=8).selectExpr(*columns)


def final_plan(df) -> str:
    df.toArrow()
    return executed_plan(df).split("== Initial Plan ==")[0]


def make_skewed_tables(session):
    works = table(
        session,
        "string(id) AS work_id",
        "'' AS title",
        "2020 AS year",
        "'' AS venue_id",
    )
    return works, table(
        session, "string(id) AS citing_work_id", f"{SKEWED_KEY_EXPR} AS cited_work_id"
    )


def bylines(session):
    return table(
        session,
        "string(id) AS work_id",
        f"{SKEWED_KEY_EXPR} AS author_id",
        "0 AS position",
    )


def test_skew_join_applies_to_highly_cited_work(large):
    works, citations = make_skewed_tables(large)
    references_expr = f"array({SKEWED_KEY_EXPR}) AS referenced_works"
    reference_lists = table(
        large,
        "string(id) AS work_id",
        "'openalex:' || id AS source_id",
        references_expr,
    )
    for result in (
        graph.filter_corpus_edges(works, citations),
        graph.build_dated_graph(works, citations)[1],
        statistics.approx_yearly_overview(works, bylines(large), citations),
        curation.resolve_citations(reference_lists),
    ):
        assert "skew=true" in final_plan(result)


def test_skew_join_applies_to_hot_author_and_community_keys(large):
    authors = table(large, "string(id) AS author_id", "'A' AS name")
    communities = table(
        large, "string(id) AS work_id", f"{SKEWED_KEY_EXPR} AS community_id"
    )
    assert "skew=true" in final_plan(
        indexing.collect_author_names(bylines(large), authors)
    )
    assert "skew=true" in final_plan(exploration.with_community_size(communities))


@pytest.mark.parametrize("undirected", [False, True])
def test_hub_edges_are_spread_across_partitions_for_iteration(spark, undirected):
    works, citations = make_skewed_tables(spark)
    reversed_citations = citations.toDF("cited_work_id", "citing_work_id")
    with graph.CitationGraph(
        works, reversed_citations, graph.Partitioning(100, 6000)
    )._links(undirected) as edges:
        partition_sizes = [
            size
            for _, size in as_tuples(edges.rows.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == NUM_ROWS * (1 + undirected)
    assert max(partition_sizes) < 2 * 6000


def test_placeholder_doi_records_are_partially_deduplicated_before_shuffle(large):
    records = table(
        large,
        "string(id) AS work_id",
        "'x' || id AS source_id",
        "'arxiv' AS source",
        f"{SKEWED_KEY_EXPR} AS doi",
        "'' AS ingested_at",
        "string(-id) AS abstract",
    )
    plan = final_plan(curation.dedup_works(records))
    assert (
        plan.count("row_number(), 1, Partial")
        == plan.count("row_number(), 1, Final")
        == 3
    )


@pytest.mark.parametrize(
    "k, safeguard", [(3, "row_number(), 3, Partial"), (1500, "xxhash64")]
)
def test_top_k_is_exact_with_window_group_limit_or_salting(large, k, safeguard):
    df = table(large, "id", "IF(id % 3 = 0, 'hot', 'rest') AS key")
    top_k = top_k_per_group(
        df, ["key"], ["id"], k, own_limit=when(col("key") == "hot", k).otherwise(1)
    )
    assert safeguard in final_plan(top_k)
    assert f"row_number(), {min(k, 1000)}, Partial" in final_plan(
        top_k
    ), "the shallow group is not trimmed early"
    assert set(as_tuples(top_k)) == {
        (1, "rest", 1),
        *((3 * i, "hot", i + 1) for i in range(k)),
    }


def test_skewed_group_is_ranked_across_multiple_partitions(large):
    no_coalesce_session = clone_session(
        large, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    ranked = with_rank(
        table(no_coalesce_session, "id", "IF(id % 3 = 0, NULL, id) AS key"),
        ["key"],
        [desc("id")],
    )
    rows = as_tuples(ranked, "id", "rank", "group_size")
    assert set(rows) == {
        (i, 1, 1) if i % 3 else (i, (NUM_ROWS - i) // 3, NUM_ROWS // 3)
        for i in range(NUM_ROWS)
    }
    assert (
        max(size for _, size in as_tuples(ranked.groupBy(spark_partition_id()).count()))
        < NUM_ROWS / 5
    )


def test_cloned_session_inherits_config_without_modifying_parent(spark, large):
    cloned = clone_session(large, {"spark.sql.shuffle.partitions": "3"})
    assert cloned.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, large, cloned)
    ] == ["8", "32", "3"]


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
