"""Batch queries over the citation graph: neighborhoods, shortest paths and communities."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    array_union,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    least,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    when,
)

from citelake.functions.arrays import collect_sorted, array_or_empty
from citelake.functions.dates import within_years
from citelake.functions.numbers import safe_ratio
from citelake.operators.graph import CitationGraph
from citelake.operators.rankings import by_influence, with_metrics
from citelake.operators.relational import (
    top_k,
    top_k_per_group,
    union_all,
    with_group_size,
    filter_not_null,
)
from citelake.scratch import StagedTable, stage

_TRAVERSAL_COLUMNS = (
    "request_id",
    "hops",
    "max_nodes",
    "direction",
    "year_from",
    "year_to",
)


def find_reachable_works(
    works: DataFrame, edges: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return all works within ``hops`` of each request's start node, with their ``hop`` and the request's settings.

    Direction ``citing`` follows incoming citations, ``cited`` follows outgoing citations, and
    ``both`` follows either. Apart from the start node, only works within the year range are visited.
    """
    start_nodes = requests.join(works.select("work_id"), "work_id").select(
        *_TRAVERSAL_COLUMNS, "work_id"
    )
    years = works.select("work_id", "year")
    adjacency = _build_bidirectional_edges(edges)
    levels, frontier = [], start_nodes
    for hop in itertools.count():
        staged = StagedTable(
            frontier.withColumn("hop", lit(hop)), "hop", most_hops=F.max("hops")
        )
        levels.append(staged.read(works.sparkSession))
        if (staged.totals["most_hops"] or 0) <= hop:
            return union_all(levels)
        frontier = (
            levels[-1]
            .filter(col("hops") > hop)
            .join(adjacency, "work_id")
            .filter((col("direction") == "both") | (col("direction") == col("towards")))
            .select(*_TRAVERSAL_COLUMNS, col("next_id").alias("work_id"))
            .distinct()
            .join(union_all(levels), ["request_id", "work_id"], "left_anti")
            .join(years, "work_id")
            .filter(within_years(col("year"), col("year_from"), col("year_to")))
            .drop("year")
        )


def neighborhoods(reachable: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the top ``max_nodes`` reachable works per request, ordered by hop count, then influence.

    ``reached`` is the count before the limit is applied, and ``truncated`` flags whether any were dropped.
    """
    max_limit = (
        reachable.filter(col("hop") == 0).agg(F.max("max_nodes")).first()[0] or 0
    )
    scored = with_metrics(reachable, metrics)
    nearest = top_k_per_group(
        scored, ["request_id"], ["hop", *by_influence()], max_limit, col("max_nodes")
    )
    nodes = with_group_size(nearest, reachable, ["request_id"], "reached")
    return stage(
        nodes.withColumn("truncated", col("reached") > col("max_nodes")),
        "neighborhoods",
    )


def get_neighborhood_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges each request traverses between the ``nodes`` selected by :func:`neighborhoods`."""
    count_per_request = count("*").over(Window.partitionBy("request_id")).cast("int")
    is_expanded = col("hop") < col("hops")
    citing = nodes.select(
        "request_id",
        col("work_id").alias("citing_work_id"),
        (is_expanded & col("direction").isin("cited", "both")).alias(
            "followed_forward"
        ),
        count_per_request.alias("total_nodes"),
    )
    cited = nodes.select(
        "request_id",
        col("work_id").alias("cited_work_id"),
        (is_expanded & col("direction").isin("citing", "both")).alias("followed_back"),
    )
    return (
        edges.join(citing, "citing_work_id")
        .join(cited, ["request_id", "cited_work_id"])
        .filter(col("followed_forward") | col("followed_back"))
        .select(
            "request_id",
            "citing_work_id",
            "cited_work_id",
            "total_nodes",
            count_per_request.alias("total_edges"),
        )
    )


def find_citation_paths(
    works: DataFrame, graph: CitationGraph, requests: DataFrame
) -> DataFrame:
    """Find a shortest undirected citation path from each request's ``work_id`` to its ``target_id``.

    ``status`` is ``found``, ``not_found`` (within ``max_depth`` edges) or ``unknown_work``.
    """
    path_requests = requests.filter(col("target_id").isNotNull())
    endpoints = path_requests.selectExpr(
        "request_id",
        "max_depth",
        "stack(2, true, work_id, false, target_id) AS (forward, end_id)",
    )
    known_endpoints = _with_degree(
        endpoints.withColumnRenamed("end_id", "work_id"), graph
    )
    origins = stage(
        known_endpoints.withColumns(
            {"path": array("work_id"), "on_frontier": lit(True)}
        ),
        "origins",
    )
    path_nodes = _bidirectional_bfs(origins, graph).select(
        "request_id", posexplode("path").alias("step", "work_id")
    )
    paths = (
        works.join(path_nodes, "work_id")
        .groupBy("request_id")
        .agg(collect_sorted("step", "work_id", "title", "year").alias("chain"))
    )
    status = (
        when(~col("known_ends").eqNullSafe(2), "unknown_work")
        .when(col("chain").isNull(), "not_found")
        .otherwise("found")
    )
    return (
        path_requests.join(
            origins.groupBy("request_id").agg(count("*").alias("known_ends")),
            "request_id",
            "left",
        )
        .join(paths, "request_id", "left")
        .select(
            "request_id",
            status.alias("status"),
            (array_size("chain") - 1).alias("path_length"),
            col("chain.work_id").alias("path"),
            col("chain.title").alias("titles"),
            col("chain.year").alias("years"),
        )
    )


def build_community_subgraphs(
    metrics: DataFrame, edges: DataFrame, max_nodes: int = 100
) -> DataFrame:
    """Build the induced subgraph of each community's most influential works, with adjacency lists in ``cites``."""
    nodes = stage(
        top_k_per_group(metrics, ["community_id"], by_influence(), max_nodes), "members"
    )
    members = nodes.select("work_id", "community_id")
    internal_edges = edges.join(
        members.toDF("citing_work_id", "community_id"), "citing_work_id"
    ).join(
        members.toDF("cited_work_id", "community_id"),
        ["cited_work_id", "community_id"],
        "left_semi",
    )
    return _with_adjacency_lists(nodes, internal_edges, "community_id")


def build_neighborhood_views(
    works: DataFrame, metrics: DataFrame, citations: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build each request's :func:`neighborhoods` view, with the traversed edges as adjacency lists in ``cites``."""
    nodes = neighborhoods(find_reachable_works(works, citations, requests), metrics)
    view_nodes = nodes.select(
        "request_id",
        *metrics.columns,
        "rank",
        (col("hop") == 0).alias("is_center"),
        "truncated"
    )
    return _build_view(
        "neighborhood", view_nodes, get_neighborhood_edges(nodes, citations)
    )


def build_community_views(
    metrics: DataFrame, citations: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build the induced subgraph of the ``max_nodes`` most influential works in each requested work's community."""
    centers = requests.select("request_id", "work_id", "max_nodes").join(
        metrics, "work_id"
    )
    centers = centers.select(
        "request_id", col("work_id").alias("center_id"), "max_nodes", "community_id"
    )
    staged = StagedTable(centers, "centers", largest=F.max("max_nodes"))
    centers = staged.read(metrics.sparkSession)
    # Rank each community once, up to its largest requested limit, rather than once per request.
    limits = stage(
        centers.groupBy("community_id").agg(F.max("max_nodes").alias("depth")), "depths"
    )
    members = metrics.join(limits, "community_id")
    top_works = top_k_per_group(
        members,
        ["community_id"],
        by_influence(),
        staged.totals["largest"] or 0,
        col("depth"),
    )
    ranked = with_group_size(top_works, members, ["community_id"], "size").join(
        centers, "community_id"
    )
    flags = {
        "is_center": col("work_id") == col("center_id"),
        "truncated": col("size") > col("max_nodes"),
    }
    selected = ranked.filter(col("rank") <= col("max_nodes")).withColumns(flags)
    nodes = stage(
        selected.select("request_id", *metrics.columns, "rank", *flags), "members"
    )
    node_ids = nodes.select("request_id", "work_id")
    edges = citations.join(
        node_ids.toDF("request_id", "citing_work_id"), "citing_work_id"
    ).join(
        node_ids.toDF("request_id", "cited_work_id"),
        ["request_id", "cited_work_id"],
        "left_semi",
    )
    return _build_view("community", nodes, edges)


def with_community_size(communities: DataFrame) -> DataFrame:
    """Add each work's ``community_size``.

    The sizes are staged because Spark's skew join optimization can split a very large community
    across tasks only if neither side of the join comes directly from an aggregation.
    """
    sizes = communities.groupBy("community_id").agg(count("*").alias("community_size"))
    return communities.join(stage(sizes, "sizes"), "community_id").select(
        *communities.columns, "community_size"
    )


def compute_community_stats(metrics: DataFrame, limit: int = 20) -> DataFrame:
    """Return the largest communities with their size and mean PageRank."""
    stats = metrics.groupBy("community_id").agg(
        count("*").alias("paper_count"), avg("pagerank").alias("avg_pagerank")
    )
    largest = top_k(stats, [desc("paper_count"), "community_id"], limit)
    return largest.select("community_id", "rank", "paper_count", "avg_pagerank")


def compute_graph_stats(communities: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row with the graph's node, edge and community counts, average degree and density."""
    node_count = col("nodes")
    edge_count = col("edges")
    counts = communities.agg(
        count("*").alias("nodes"), count_distinct("community_id").alias("communities")
    )
    return counts.withColumn("edges", edges.agg(count("*")).scalar()).select(
        "nodes",
        "edges",
        "communities",
        safe_ratio(2 * edge_count, node_count, 2).alias("avg_degree"),
        safe_ratio(edge_count, node_count * (node_count - 1.0)).alias("density"),
    )


def _build_view(name: str, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return _with_adjacency_lists(nodes, edges, "request_id").withColumn(
        "view", lit(name)
    )


def _with_adjacency_lists(
    nodes: DataFrame, edges: DataFrame, graph_key: str
) -> DataFrame:
    """Add adjacency lists (``cites``) and node and edge totals per ``graph_key``. Subgraph sizes must be bounded."""
    grouped = edges.groupBy(graph_key, col("citing_work_id").alias("work_id"))
    graph_window = Window.partitionBy(graph_key)
    return (
        nodes.join(
            grouped.agg(sort_array(collect_list("cited_work_id")).alias("cites")),
            [graph_key, "work_id"],
            "left",
        )
        .withColumn("cites", array_or_empty("cites"))
        .withColumn("total_nodes", count("*").over(graph_window).cast("int"))
        .withColumn("total_edges", F.sum(size("cites")).over(graph_window).cast("int"))
    )


def _bidirectional_bfs(origins: DataFrame, graph: CitationGraph) -> DataFrame:
    """Run a breadth-first search from both endpoints of each request until the frontiers meet.

    Each iteration expands the frontier with the lower total degree. A side that reaches a highly cited
    work therefore pauses while the other advances, instead of fanning out over a large part of the graph.
    """
    adjacency = _build_bidirectional_edges(graph.edges)
    visited = origins
    found_paths = []
    for depth in itertools.count():
        frontier = visited.filter("on_frontier")
        progress = StagedTable(
            _evaluate_frontiers(frontier, depth),
            "progress",
            searching=count("grow_forward"),
        )
        search_state = progress.read(graph.spark)
        found_paths.append(
            search_state.filter(col("path").isNotNull()).select("request_id", "path")
        )
        if not progress.totals["searching"]:
            return union_all(found_paths)
        active_requests = filter_not_null(search_state, "grow_forward").select(
            "request_id", "grow_forward"
        )
        # A semi-join preserves the frontier's size estimate, so a small one is broadcast and the edges aren't shuffled.
        to_expand = frontier.join(
            active_requests.toDF("request_id", "forward"),
            ["request_id", "forward"],
            "left_semi",
        )
        new_nodes = (
            to_expand.join(adjacency, "work_id")
            .groupBy(
                "request_id", "max_depth", "forward", col("next_id").alias("work_id")
            )
            .agg(F.min("path").alias("path"))
            .join(visited, ["request_id", "forward", "work_id"], "left_anti")
            .withColumns(
                {"path": array_append("path", col("work_id")), "on_frontier": lit(True)}
            )
        )
        stays_on_frontier = col("on_frontier") & (col("forward") != col("grow_forward"))
        prev_visited = (
            visited.join(active_requests, "request_id")
            .withColumn("on_frontier", stays_on_frontier)
            .drop("grow_forward")
        )
        visited = stage(
            union_all([prev_visited, _with_degree(new_nodes, graph)]), "visited"
        )


def _evaluate_frontiers(frontier: DataFrame, depth: int) -> DataFrame:
    """Return each request's ``path`` if its frontiers meet, or else the side to expand if the search can continue."""
    is_forward = col("forward")

    def partial_path(on_side: Column) -> Column:
        return F.min(when(on_side, col("path")))

    def total_degree(on_side: Column) -> Column:
        return F.sum(when(on_side, col("degree")))

    # Both partial paths end at the meeting node, which array_union deduplicates. It returns null if either is missing.
    per_work = (
        frontier.filter(col("max_depth") >= depth)
        .groupBy("request_id", "max_depth", "work_id")
        .agg(
            array_union(
                partial_path(is_forward), reverse(partial_path(~is_forward))
            ).alias("path"),
            total_degree(is_forward).alias("ahead"),
            total_degree(~is_forward).alias("behind"),
        )
    )
    per_request = per_work.groupBy("request_id", "max_depth").agg(
        F.min("path").alias("path"),
        F.sum("ahead").alias("ahead"),
        F.sum("behind").alias("behind"),
    )
    can_expand = (
        col("path").isNull()
        & (col("max_depth") > depth)
        & (least("ahead", "behind") > 0)
    )
    return per_request.select(
        "request_id",
        "path",
        when(can_expand, col("ahead") <= col("behind")).alias("grow_forward"),
    )


def _with_degree(df: DataFrame, graph: CitationGraph) -> DataFrame:
    degree = col("citation_count") + col("out_degree")
    return df.join(graph.vertices.select("work_id", degree.alias("degree")), "work_id")


def _build_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions. ``towards`` says whether ``next_id`` is the citing or the cited work."""
    return edges.selectExpr(
        """stack(2, cited_work_id, citing_work_id, 'citing', citing_work_id, cited_work_id, 'cited')
           AS (work_id, next_id, towards)"""
    )
