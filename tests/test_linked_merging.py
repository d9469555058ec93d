"""Tests for merges that use record linkage to deduplicate versions of the same paper."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from citelake.config import Config, Folders, LinkSettings
from citelake.functions.identifiers import bare_doi
from citelake.plans.curation import read_harvest, run_curation, run_merge
from citelake.queries.common import publish_scratch_copy
from citelake.queries.curation import merge_linked_harvest
from citelake.session import run_in_parallel
from citelake.sources.tables import read_raw_tables, read_table
from tests import brute_force
from tests.support import (
    as_dicts,
    as_mapping,
    as_tuples,
    measure_shuffle_bytes,
    write_rows,
)
from tests.test_curation import write_lines
from tests.test_movement import ABSTRACT_BYTES, WORKS, publish_random_works


def make_paper(
    openalex_id: str, title: str, year: int, *references: str, day: int = 5
) -> dict:
    record = {
        "openalex_id": openalex_id,
        "title": title,
        "publication_year": year,
        "referenced_works": references,
    }
    return record | {
        "authors": [{"name": "Ann Lee"}, {"name": openalex_id}],
        "_ingested_at": f"2026-01-0{day}T00:00:00",
    }


def test_merge_is_idempotent_and_matches_full_curation_with_linking(spark, tmp_path):
    config = Config(
        Folders.under(str(tmp_path)),
        sources=("openalex",),
        linking=LinkSettings(in_curation=True),
    )
    graphs_title = "Graphs of many kinds"
    rivers_title = "Rivers of the north"
    stored = [
        make_paper("draft", graphs_title, 2019, "twin"),
        make_paper("preprint", graphs_title, 2020),
        make_paper("mislabelled", rivers_title, 2020),
        make_paper("twin", rivers_title, 2020),
        make_paper("survey", "A survey", 2022, "preprint"),
    ]
    write_lines(tmp_path / "raw", "openalex", *stored)
    assert run_curation(spark, config).tables["work_versions"] == 2
    # The article and the stored draft are two years apart, so they link only through the deduplicated preprint.
    harvest = make_paper("article", graphs_title, 2021, "draft", day=6), make_paper(
        "mislabelled", "On lakes", 2020, "preprint", day=6
    )
    write_lines(tmp_path / "new", "openalex", *harvest)

    def merge():
        return run_merge(
            spark, config, read_harvest(spark, str(tmp_path / "new"), config.sources)
        )

    def read_published_tables() -> dict:
        tables = {
            name: read_table(spark, config.folders.processed, name)
            for name in report.tables
        }
        return {name: as_tuples(df.drop("ingested_at")) for name, df in tables.items()}

    report = merge()
    assert report.changes == {"kept": 1, "updated": 1, "inserted": 2, "displaced": 1}
    merged = read_published_tables()
    source_ids = as_mapping(
        read_table(spark, config.folders.processed, "works"), "work_id", "source_id"
    )
    edges = {
        tuple(source_ids[work_id].removeprefix("openalex:") for work_id in edge)
        for edge in merged["citations"]
    }
    assert edges == {
        ("article", "twin"),
        ("survey", "article"),
        ("mislabelled", "article"),
    }
    for rerun in (merge, lambda: run_curation(spark, config)):
        rerun()
        assert read_published_tables() == merged


def test_merge_links_unlinked_corpus_and_keeps_citations_without_reference_lists(
    spark, tmp_path
):
    shared_fields = {"source": "pubmed", "title": "Graphs of many kinds", "year": 2020}
    blank_name_id = "e3b0c44298fc1c14"
    write_rows(
        tmp_path,
        "works",
        [{"work_id": key, "source_id": key, **shared_fields} for key in "abcde"],
    )
    write_rows(
        tmp_path,
        "work_authors",
        [
            ("a", "ann", 0),
            ("b", "ann", 0),
            ("c", blank_name_id, 0),
            ("d", blank_name_id, 0),
        ],
    )
    write_rows(
        tmp_path,
        "citations",
        [("e", "a"), ("e", "b"), ("c", "b"), ("b", "a"), ("b", "d"), ("gone", "d")],
    )
    for name in (
        "authors",
        "work_references",
        "raw_arxiv",
        "raw_pubmed",
        "raw_openalex",
    ):
        write_rows(tmp_path, name, [])
    actual = as_tuples(
        merge_linked_harvest(spark, str(tmp_path)),
        "work_id",
        "change",
        "versions",
        "citation_count",
    )
    assert actual == [
        ("a", "kept", 2, 2),
        ("c", "kept", 1, 0),
        ("d", "kept", 1, 1),
        ("e", "kept", 1, 0),
    ]


def test_linking_small_harvest_does_not_shuffle_stored_abstracts_or_unrelated_titles(
    spark, tmp_path
):
    config = publish_random_works(
        spark, tmp_path, sources=("openalex",), linking=LinkSettings(in_curation=True)
    )
    write_lines(
        tmp_path / "new",
        "openalex",
        *(
            make_paper(openalex_id, "Graphs of many kinds", 2020)
            for openalex_id in "ab"
        ),
    )
    harvest = read_harvest(spark, str(tmp_path / "new"), config.sources)
    assert (
        measure_shuffle_bytes(spark, lambda: run_merge(spark, config, harvest))
        < 0.7 * WORKS * ABSTRACT_BYTES
    )
    links = read_table(spark, config.folders.processed, "work_links")
    assert as_mapping(links.groupBy("group_size").count(), "group_size", "count") == {
        1: WORKS,
        2: 2,
    }


def test_linked_merge_matches_brute_force_linkage_after_plain_merge(spark, corpus):
    config = publish_scratch_copy(spark, corpus)
    actual, _ = run_in_parallel(
        spark,
        lambda: as_dicts(merge_linked_harvest(spark, corpus)),
        lambda: run_merge(spark, config, read_raw_tables(spark, corpus)),
    )
    works, authors, work_authors, citations = (
        read_table(spark, config.folders.processed, name)
        for name in ("works", "authors", "work_authors", "citations")
    )
    features = {
        work_id: (set(re.findall(r"[^\W_]+", (title or "").lower())), year, doi)
        for work_id, title, year, doi in as_tuples(
            works.select("work_id", "title", "year", bare_doi("doi"))
        )
    }
    works_by_author = defaultdict(set)
    for work_id, name in as_tuples(
        work_authors.join(authors, "author_id"), "work_id", "name"
    ):
        if (
            (name or "").strip(" ")
            and len(features[work_id][0]) >= 4
            and features[work_id][1] is not None
        ):
            works_by_author[name.strip(" ").lower()].add(work_id)

    def are_linked(pair: tuple[str, str]) -> bool:
        (words, year, doi), (other_words, other_year, other_doi) = map(
            features.get, pair
        )
        has_similar_title = 5 * len(words & other_words) >= 4 * len(words | other_words)
        return (
            has_similar_title
            and abs(year - other_year) <= 1
            and not (doi and other_doi)
        )

    links = [
        pair
        for work_ids in works_by_author.values()
        for pair in combinations(work_ids, 2)
        if are_linked(pair)
    ]
    adjacency = brute_force.neighbours(links)
    paper_ids = {
        work_id: min(brute_force.shortest_distances(work_id, adjacency))
        for work_id in features
    }
    edges = {
        (paper_ids[a], paper_ids[b])
        for a, b in as_tuples(citations)
        if a == b or paper_ids[a] != paper_ids[b]
    }
    citation_counts = Counter(cited_id for _, cited_id in edges)
    expected = sorted(
        (paper_id, size, citation_counts[paper_id])
        for paper_id, size in Counter(paper_ids.values()).items()
    )
    assert (
        sorted(
            (paper_ids[row["work_id"]], row["versions"], row["citation_count"])
            for row in actual
        )
        == expected
    )
