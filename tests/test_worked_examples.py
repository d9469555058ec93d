"""Test queries against hand-computed results on a minimal corpus.

Works a, b and c form a citation triangle (a -> b, a -> c, b -> c), and d is an isolated node. Unnormalized
PageRank is 0.15 for a and d, 0.15 + 0.85 * 0.075 for b, and 0.15 + 0.85 * (0.075 + 0.21375) for c. Label
propagation updates the triangle's labels from (a, b, c) to (b, a, a) and then to (a, a, a).
"""

import pytest

from citelake.queries import curation, graph, ingestion, rankings, statistics, trends
from tests.support import QueryResults, assert_same_rows, write_rows

UNNORMALIZED_PAGERANK = (0.15, 0.21375, 0.3954375, 0.15)
A, B, C, D = (4 * score / sum(UNNORMALIZED_PAGERANK) for score in UNNORMALIZED_PAGERANK)
MONDAY, TUESDAY = (
    {"_ingested_at": f"2026-01-0{day}T08:00:00", "_batch_id": "b1"} for day in (5, 6)
)

TABLES = {
    "works": [
        ("a", "arxiv:1v2", "arxiv", "A", None, None, "X", None, 2020),
        ("b", "pmid:7", "pubmed", None, None, None, "X", None, 2020),
        (
            "c",
            "openalex:W1",
            "openalex",
            "C",
            None,
            None,
            "Y",
            None,
            2021,
            " https://doi.org/10.1/C",
        ),
        ("d", "openalex:W2", "openalex", "D", None, None, "X", None, 2021),
    ],
    "citations": [("a", "b"), ("a", "c"), ("b", "c"), ("a", "missing")],
    "authors": [("p", "Pat"), ("q", "Quinn"), ("idle", "Ida")],
    "work_authors": [
        ("a", "p", 0),
        ("d", "p", 0),
        ("d", "p", 1),
        ("c", "q", 0),
        ("c", None, 1),
        ("b", "missing", 0),
    ],
    "graph_requests": [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "missing")],
    "raw_arxiv": [
        {"arxiv_id": "1", "doi": "10.1/X", **MONDAY},
        {"arxiv_id": "", **TUESDAY},
    ],
    "raw_pubmed": [{"pmid": "2", "abstract": " ", **MONDAY}] * 2,
    "raw_openalex": [
        {
            "openalex_id": "W3",
            "doi": "10.1/x",
            "abstract": "T",
            "referenced_works": ["W", "W"],
            **MONDAY,
        }
    ],
}

EXPECTED = {
    ingestion.ingest_summary: (
        "source records errors distinct_ids batches reference_count",
        [
            ("arxiv", 2, 1, 1, 2, 0),
            ("pubmed", 2, 0, 1, 1, 0),
            ("openalex", 1, 0, 1, 1, 2),
            ("total", 5, 1, 3, 4, 2),
        ],
    ),
    curation.quality_report: (
        "metric affected total passed",
        [
            ("missing_abstract", 0, 2, True),
            ("missing_doi", 1, 2, False),
            ("missing_authors", 2, 2, False),
            ("duplicate", 2, 4, False),
        ],
    ),
    rankings.top_papers: ("work_id rank", [("c", 1), ("a", 2), ("d", 3)]),
    rankings.top_authors: (
        "sort_by author_id rank total_pagerank total_citations paper_count",
        [
            ("pagerank", "p", 1, A + 2 * D, 0, 3),
            ("pagerank", "q", 2, C, 2, 1),
            ("citations", "q", 1, C, 2, 1),
            ("citations", "p", 2, A + 2 * D, 0, 3),
        ],
    ),
    rankings.lookup_works: (
        "request_id pagerank landing_url pdf_url",
        [
            (1, A, "https://arxiv.org/abs/1v2", "https://arxiv.org/pdf/1v2.pdf"),
            (2, B, "https://pubmed.ncbi.nlm.nih.gov/7/", None),
            (3, C, "https://doi.org/10.1/c", None),
            (4, D, None, None),
        ],
    ),
    rankings.influence_comparison: (
        "work_id rank avg_pagerank avg_citations total_papers",
        [("c", 1, (B + C) / 2, 1.5, 2), ("b", 2, (B + C) / 2, 1.5, 2)],
    ),
    rankings.cited_papers_by_source: (
        "work_id source rank citation_count",
        [("c", "openalex", 1, 2)],
    ),
    graph.community_subgraph: (
        "work_id community_id rank cites total_nodes total_edges",
        [
            ("c", "a", 1, [], 3, 3),
            ("b", "a", 2, ["c"], 3, 3),
            ("a", "a", 3, ["b", "c"], 3, 3),
            ("d", "d", 1, [], 1, 0),
        ],
    ),
    graph.community_stats: (
        "community_id rank paper_count avg_pagerank",
        [("a", 1, 3, (4 - D) / 3), ("d", 2, 1, D)],
    ),
    graph.graph_stats: (
        "nodes edges communities avg_degree density",
        [(4, 3, 2, 1.5, 0.25)],
    ),
    trends.leading_topics: (
        "criterion topic year rank score topic_share",
        [
            ("avg_share", "X", 2020, 1, 0.75, 1.0),
            ("avg_share", "X", 2021, 1, 0.75, 0.5),
            ("avg_share", "Y", 2021, 2, 0.5, 0.5),
            ("total_papers", "X", 2020, 1, 3.0, 1.0),
            ("total_papers", "X", 2021, 1, 3.0, 0.5),
            ("total_papers", "Y", 2021, 2, 1.0, 0.5),
        ],
    ),
    trends.topic_year_matrix: (
        "topic year paper_count intensity",
        [
            ("X", 2020, 2, 1.0),
            ("X", 2021, 1, 0.5),
            ("Y", 2020, 0, 0.0),
            ("Y", 2021, 1, 0.5),
        ],
    ),
    statistics.corpus_overview: (
        "total_works total_authors total_citations years_covered sources topics",
        [(4, 3, 4, 2, 3, 2)],
    ),
    statistics.source_share: (
        "source rank paper_count percentage",
        [("openalex", 1, 2, 50.0), ("arxiv", 2, 1, 25.0), ("pubmed", 3, 1, 25.0)],
    ),
    statistics.year_source_matrix: (
        "year arxiv pubmed openalex",
        [(2020, 1, 1, 0), (2021, 0, 0, 2)],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in TABLES.items():
        write_rows(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, folder):
    with QueryResults(spark, folder, EXPECTED) as query_results:
        yield query_results


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(results, query):
    columns = EXPECTED[query][0].split()
    expected_rows = EXPECTED[query][1]
    actual_rows = [
        {col_name: row[col_name] for col_name in columns} for row in results.rows(query)
    ]
    assert_same_rows(actual_rows, [dict(zip(columns, row)) for row in expected_rows])


def test_seed_papers_requires_title_and_min_citations_without_padding(spark, folder):
    seeds_df = rankings.seed_papers(spark, folder, size=2, min_citations=1)
    assert_same_rows(
        seeds_df.select("work_id", "rank", "pagerank"),
        [{"work_id": "c", "rank": 1, "pagerank": C}],
    )
