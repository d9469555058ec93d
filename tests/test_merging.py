"""Tests that a merge computes the retained works once, regardless of the stored tables' contents."""

import pytest

from citelake import scratch
from citelake.config import Config, Folders
from citelake.operators import curation, merging
from citelake.plans.curation import run_merge
from citelake.sources.tables import read_table
from tests.support import as_tuples, make_df, with_read_counter, write_rows

OUTCOMES_SCHEMA = "work_id string, source_id string, change string"


def work(work_id: str | None, doi: str | None = None, source: str = "pubmed") -> dict:
    return {
        "work_id": work_id,
        "source_id": f"{source}:{work_id}",
        "source": source,
        "doi": doi,
    }


def test_merge_outcomes_scan_stored_works_once(spark):
    stored, rows_read = with_read_counter(
        make_df(spark, "works", [work("a"), work("b")])
    )
    outcomes = merging.compute_merge_outcomes(
        stored, make_df(spark, "works", [work("b"), work("c")])
    )
    assert as_tuples(outcomes, "work_id", "change") == [
        ("a", "kept"),
        ("b", "updated"),
        ("c", "inserted"),
    ]
    assert rows_read.value == 2


def test_merge_outcomes_handle_duplicate_ids_null_ids_and_changed_dois(spark):
    stored = [
        work("twice"),
        work("twice"),
        work(None),
        work("moves", "1"),
        work("moves", "2"),
        work("displaced", "3"),
    ]
    stored += [
        work("loses doi", "4"),
        work("beaten", "5"),
        work("preferred", "6", "openalex"),
    ]
    harvested = [
        work("moves", "3"),
        work("loses doi"),
        work("heir", "4"),
        work("beaten", "6"),
        work(None, "7"),
    ]
    outcomes = merging.compute_merge_outcomes(
        make_df(spark, "works", stored), make_df(spark, "works", harvested * 2)
    )
    assert as_tuples(outcomes, "work_id", "change") == [
        ("heir", "inserted"),
        ("loses doi", "updated"),
        ("moves", "updated"),
        ("preferred", "kept"),
        ("twice", "kept"),
        (None, "inserted"),
        (None, "kept"),
    ]
    assert (
        as_tuples(
            merging.compute_merge_outcomes(
                make_df(spark, "works", []), make_df(spark, "works", [])
            )
        )
        == []
    )


def test_removed_works_are_computed_once_for_all_tables(spark):
    rows_by_table = {
        "works": [work("a"), work("a"), work("gone"), work(None)],
        "work_authors": [
            ("a", "x", 0),
            ("a", "x", 0),
            ("a", None, 1),
            ("gone", "y", 0),
            ("b", "y", 0),
            (None, "y", 0),
        ],
        "work_references": [
            ("a", None),
            ("gone", ["pubmed:a"]),
            ("c", ["pubmed:a"]),
            (None, ["pubmed:a"]),
        ],
        "authors": [{"author_id": "x"}, {"author_id": "y"}],
        "citations": [],
    }
    stored = {name: make_df(spark, name, rows) for name, rows in rows_by_table.items()}
    harvested = curation.normalize_source(
        make_df(spark, "raw_pubmed", [{"pmid": "enters"}, {"pmid": "loses"}]), "pubmed"
    )
    [(new_id,)] = as_tuples(harvested.filter("source_id = 'pmid:enters'"), "work_id")
    outcomes, rows_read = with_read_counter(
        make_df(
            spark,
            OUTCOMES_SCHEMA,
            [("a", "pubmed:a", "kept"), (new_id, "pmid:enters", "inserted")],
        )
    )

    merged = merging.merge_corpus(stored, harvested, outcomes)
    scan_count = rows_read.value / 2
    assert as_tuples(merged["works"], "source_id") == [
        ("pmid:enters",),
        ("pubmed:a",),
        ("pubmed:a",),
    ]
    assert as_tuples(merged["work_authors"]) == [
        ("a", "x", 0),
        ("a", "x", 0),
        ("a", None, 1),
    ]
    assert as_tuples(merged["work_references"]) == [("a", None)]
    assert as_tuples(merged["authors"], "author_id") == [("x",)]
    assert as_tuples(merged["citations"]) == []
    # One scan each for the stored tables, the harvest and the source ID format check.
    assert scan_count <= 3


@pytest.mark.parametrize("source_id", ["pubmed:b", "b"])
def test_merge_stages_outcomes_once_and_runs_no_emptiness_check(
    spark, tmp_path, monkeypatch, source_id
):
    config = Config(Folders.under(str(tmp_path), processed=str(tmp_path)))
    staged = []
    original_stage = scratch.stage

    def stage_spy(df, purpose, **options):
        staged.append(purpose)
        return original_stage(df, purpose, **options)

    monkeypatch.setattr(scratch, "stage", stage_spy)
    monkeypatch.setattr(
        type(spark.range(0)), "isEmpty", lambda df: pytest.fail("searched the outcomes")
    )
    works = [
        work("a"),
        work("a"),
        work("b") | {"source_id": source_id},
        work("c") | {"source_id": None},
    ]
    write_rows(tmp_path, "works", works)
    write_rows(
        tmp_path,
        "work_references",
        [("a", [source_id, source_id, None, ""]), (None, [source_id])],
    )

    report = run_merge(
        spark,
        config,
        {"pubmed": make_df(spark, "raw_pubmed", [{"pmid": "new"}, {"pmid": None}])},
    )
    assert staged.count("outcomes") == 1
    assert report.changes == {"kept": 3, "updated": 0, "inserted": 1, "displaced": 1}
    assert report.outcomes.columns == ["work_id", "change"]
    assert as_tuples(report.outcomes, "change") == [
        ("inserted",),
        ("kept",),
        ("kept",),
        ("kept",),
    ]
    assert as_tuples(read_table(spark, config.folders.processed, "citations")) == [
        ("a", "b")
    ]


def test_merging_empty_harvest_into_empty_corpus_reports_zero_counts(spark, tmp_path):
    write_rows(tmp_path, "works", [])
    config = Config(Folders.under(str(tmp_path), processed=str(tmp_path)))
    report = run_merge(spark, config, {"pubmed": make_df(spark, "raw_pubmed", [])})
    assert report.changes == {"kept": 0, "updated": 0, "inserted": 0, "displaced": 0}
