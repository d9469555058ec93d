import pytest

from citelake.config import Folders
from citelake.operators import lda
from citelake.operators.graph import CitationGraph
from citelake.plans.answers import PublishedCorpus
from tests.support import as_tuples, make_df, write_rows


@pytest.fixture
def corpus(spark, tmp_path, monkeypatch) -> PublishedCorpus:
    """A corpus with stale analytics: since the last run, work "new" was added and work "gone" was superseded."""
    write_rows(
        tmp_path / "processed",
        "works",
        [
            (work_id, f"arxiv:{work_id}", "arxiv", work_id)
            for work_id in ("a", "b", "new")
        ],
    )
    write_rows(
        tmp_path / "processed", "citations", [("a", "b"), ("new", "a"), ("gone", "a")]
    )
    write_rows(
        tmp_path / "analytics",
        "metrics",
        [("a", 2.0, "c1", 1), ("b", 1.0, "c1", 5), ("gone", 9.0, "c1", 9)],
    )
    write_rows(tmp_path / "analytics", "topics", [(0, "Graphs"), (1, "Unused")])
    write_rows(
        tmp_path / "analytics",
        "work_topics",
        [("a", None, 0, 0.6), ("b", None, 0, 0.9), ("gone", None, 0, 1.0)],
    )
    for target, attribute in ((CitationGraph, "__init__"), (lda, "fit")):
        monkeypatch.setattr(
            target,
            attribute,
            lambda *_: pytest.fail("an answer computed a metric or a model"),
        )
    return PublishedCorpus(spark, Folders.under(str(tmp_path)))


def test_rankings_use_published_metrics_and_default_to_zero_for_new_works(
    spark, corpus
):
    requests_df = make_df(
        spark,
        "search_requests",
        [{"request_id": 1}, {"request_id": 2, "sort_by": "citations"}],
    )
    assert as_tuples(
        corpus.rank_papers(requests_df),
        "request_id",
        "rank",
        "work_id",
        "pagerank",
        "community_id",
    ) == [
        *[(1, 1, "a", 2.0, "c1"), (1, 2, "b", 1.0, "c1"), (1, 3, "new", 0.0, None)],
        *[(2, 1, "b", 1.0, "c1"), (2, 2, "a", 2.0, "c1"), (2, 3, "new", 0.0, None)],
    ]


def test_views_exclude_unknown_works_and_report_their_requests(spark, corpus, caplog):
    requests_df = make_df(
        spark, "graph_requests", [(1, "a", 1, 5, "both"), (2, "gone", 1, 5, "both")]
    )
    assert as_tuples(
        corpus.explore(requests_df), "view", "rank", "work_id", "community_id", "cites"
    ) == [
        ("community", 1, "a", "c1", ["b"]),
        ("community", 2, "b", "c1", []),
        ("neighborhood", 1, "a", "c1", ["b"]),
        ("neighborhood", 2, "b", "c1", []),
        ("neighborhood", 3, "new", None, ["a"]),
    ]
    assert (
        as_tuples(corpus.unknown(requests_df), "request_id") == [(2,)]
        and "1 requests" in caplog.text
    )


def test_looks_up_work_community_and_topic_by_id(corpus):
    assert as_tuples(corpus.work("b"), "community_id", "landing_url") == [
        ("c1", "https://arxiv.org/abs/b")
    ]
    assert corpus.work("gone").isEmpty()
    assert as_tuples(corpus.community("c1", max_nodes=1), "work_id", "total_nodes") == [
        ("a", 1)
    ]
    assert as_tuples(corpus.topic_catalog(), "label", "paper_count") == [
        ("Graphs", 2),
        ("Unused", 0),
    ]
    assert as_tuples(
        corpus.topic_papers(0, page=2, page_size=1), "work_id", "rank"
    ) == [("a", 2)]


def test_topic_pages_use_published_tables_and_match_catalog_counts(spark, corpus):
    requests = [(1, 0), (2, 0, 2, 1), (3, 0, 3, 1), (4, 1), (5, 2**40), (6, 2**40, 0)]
    pages_df = corpus.topic_pages(make_df(spark, "topic_requests", requests))
    assert as_tuples(
        pages_df, "request_id", "status", "label", "total", "papers.work_id"
    ) == [
        *[
            (1, "ok", "Graphs", 2, ["b", "a"]),
            (2, "ok", "Graphs", 2, ["a"]),
            (3, "ok", "Graphs", 2, []),
        ],
        *[
            (4, "ok", "Unused", 0, []),
            (5, "not_found", None, None, None),
            (6, "invalid", None, None, None),
        ],
    ]
