"""Citation graph queries: metrics, community detection and traversal."""

from pyspark.sql import DataFrame, SparkSession

from citelake.operators import exploration, graph
from citelake.operators.graph import CitationGraph
from citelake.plans.answers import PublishedCorpus
from citelake.queries.common import (
    publish_scratch_copy,
    read_graph,
    read_works,
    publish_scratch_metrics,
)
from citelake.session import run_in_parallel
from citelake.sources.tables import read_table


def citation_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citation edges within the corpus, with the publication years of the citing and cited works."""
    _, edges = graph.build_dated_graph(
        read_works(spark, data_dir), read_table(spark, data_dir, "citations")
    )
    return edges


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the citations each work receives from within the corpus."""
    return graph.count_citations(
        read_works(spark, data_dir), read_table(spark, data_dir, "citations")
    )


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each work's PageRank using 20 iterations."""
    return read_graph(spark, data_dir).influence().select("work_id", "pagerank")


def pagerank_converged(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Compute each work's PageRank to within a relative ``tolerance`` of its exact value."""
    return (
        read_graph(spark, data_dir)
        .influence(tolerance=tolerance)
        .select("work_id", "pagerank")
    )


def citation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's community ID and community size."""
    return exploration.with_community_size(read_graph(spark, data_dir).communities())


def modularity_communities(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Return each work's modularity-based community and its size. This method is robust to highly cited hubs."""
    return exploration.with_community_size(
        read_graph(spark, data_dir).modular_communities(resolution)
    )


def graph_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analytics job's graph stage and return the resulting metrics table."""
    return read_table(
        spark, publish_scratch_metrics(spark, data_dir).folders.analytics, "metrics"
    )


def graph_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tables and metrics once, then query them for each graph request's neighborhood and community."""
    corpus = PublishedCorpus(
        spark,
        publish_scratch_copy(
            spark, data_dir, ("works", "citations"), with_metrics=True
        ).folders,
    )
    return corpus.explore(read_table(spark, data_dir, "graph_requests"))


def citation_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the works in the citation neighborhood of each graph request's work."""
    nodes = _build_neighborhoods(spark, data_dir, read_graph(spark, data_dir))
    return (
        read_works(spark, data_dir)
        .join(nodes, "work_id")
        .select(
            "request_id",
            "work_id",
            "rank",
            "hop",
            "title",
            "year",
            "pagerank",
            "citation_count",
            "reached",
            "truncated",
        )
    )


def neighborhood_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citation edges to display for each graph request's neighborhood."""
    corpus_graph = read_graph(spark, data_dir)
    return exploration.get_neighborhood_edges(
        _build_neighborhoods(spark, data_dir, corpus_graph), corpus_graph.edges
    )


def citation_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a shortest citation path for each graph request that has a target."""
    requests = read_table(spark, data_dir, "graph_requests")
    return exploration.find_citation_paths(
        read_works(spark, data_dir), read_graph(spark, data_dir), requests
    )


def community_subgraph(
    spark: SparkSession, data_dir: str, max_nodes: int = 100
) -> DataFrame:
    """Return each community's top works by PageRank and the citation edges between them."""
    corpus_graph = read_graph(spark, data_dir)
    members = exploration.build_community_subgraphs(
        corpus_graph.metrics(), corpus_graph.edges, max_nodes
    )
    return (
        read_works(spark, data_dir)
        .join(members, "work_id")
        .select(
            "work_id",
            "community_id",
            "rank",
            "title",
            "year",
            "pagerank",
            "citation_count",
            "cites",
            "total_nodes",
            "total_edges",
        )
    )


def community_stats(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the largest communities with their mean PageRank."""
    return exploration.compute_community_stats(
        read_graph(spark, data_dir).metrics(), limit
    )


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph's node, edge and community counts, average degree and density."""
    corpus_graph = read_graph(spark, data_dir)
    return exploration.compute_graph_stats(
        corpus_graph.communities(), corpus_graph.edges
    )


def _build_neighborhoods(
    spark: SparkSession, data_dir: str, corpus_graph: CitationGraph
) -> DataFrame:
    works = read_works(spark, data_dir)
    requests = read_table(spark, data_dir, "graph_requests")
    reachable, metrics = run_in_parallel(
        spark,
        lambda: exploration.find_reachable_works(works, corpus_graph.edges, requests),
        corpus_graph.influence,
    )
    return exploration.neighborhoods(reachable, metrics)
