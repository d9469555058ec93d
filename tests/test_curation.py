import json
from collections import Counter

import pyarrow.parquet as pq

from citelake.config import Config, Folders
from citelake.operators import curation
from citelake.plans.curation import read_harvest, run_curation, run_merge
from citelake.plans.ingestion import run_ingestion
from citelake.queries import curation_sql
from citelake.queries.ingestion import land_raw_tables
from citelake.sources import raw_zone
from citelake.sources.tables import read_raw_tables, read_table, write_table
from tests.support import (
    as_dicts,
    as_mapping,
    as_tuples,
    assert_same_rows,
    make_df,
    run_sql,
)


def records(spark, **rows_by_source):
    return curation.normalize_records(
        {
            source: make_df(
                spark,
                f"raw_{source}",
                [{"_ingested_at": "2026-01-05T00:00:00", **row} for row in rows],
            )
            for source, rows in rows_by_source.items()
        }
    )


def write_lines(raw_dir, source: str, *lines: dict | str) -> None:
    partition_dir = raw_dir / source / "ingest_date=2026-01-05"
    partition_dir.mkdir(parents=True, exist_ok=True)
    serialized_lines = (
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    (partition_dir / "batch.ndjson").write_text("\n".join(serialized_lines))


def test_work_ids_are_stable(spark):
    normalized_df = records(
        spark,
        arxiv=[{"arxiv_id": "2301.00001v1"}],
        pubmed=[{"pmid": "1"}],
        openalex=[{"openalex_id": "W1"}],
    )
    assert as_mapping(normalized_df, "source_id", "work_id") == {
        "arxiv:2301.00001v1": "ed40e1d01d2d670a",
        "pmid:1": "152ca6fca1b590e7",
        "openalex:W1": "04f8a9e68a4b4849",
    }


def test_dedup_prefers_provider_priority_over_recency_and_does_not_match_blank_dois(
    spark,
):
    normalized_df = records(
        spark,
        arxiv=[
            {"arxiv_id": "1", "doi": " 10.1/A", "_ingested_at": "2026-02-01T00:00:00"}
        ],
        openalex=[
            {
                "openalex_id": "W1",
                "doi": "https://doi.example/10.1/a",
                "title": "preferred",
            }
        ],
        pubmed=[
            {"pmid": "1", "doi": "", "title": "first fetch"},
            {
                "pmid": "1",
                "doi": "10.1/new",
                "title": "second fetch",
                "_ingested_at": "2026-01-05T00:00:00.5",
            },
            {"pmid": "2", "doi": "", "title": "other"},
        ],
    )
    titles_by_source_id = as_mapping(
        curation.dedup_works(normalized_df), "source_id", "title"
    )
    assert titles_by_source_id == {
        "openalex:W1": "preferred",
        "pmid:1": "second fetch",
        "pmid:2": "other",
    }


def test_dedup_is_idempotent(spark, odd_dir):
    deduped_df = curation.dedup_works(
        curation.normalize_records(read_raw_tables(spark, odd_dir))
    )
    assert_same_rows(
        curation.dedup_works(deduped_df.repartition(5)), as_dicts(deduped_df)
    )


def test_citations_are_distinct_and_reference_only_known_works(spark):
    references = ["W2", "W2", "openalex:W2", "W1", "W9", "w2", "pmid:1", "1", None]
    normalized_df = records(
        spark,
        openalex=[
            {"openalex_id": "W1", "referenced_works": references},
            {"openalex_id": "W2"},
        ],
        pubmed=[{"pmid": "1"}],
    )
    source_ids = as_mapping(normalized_df, "work_id", "source_id")
    cited_source_ids = sorted(
        source_ids[cited_id]
        for _, cited_id in as_tuples(curation.resolve_citations(normalized_df))
    )
    assert cited_source_ids == ["openalex:W1", "openalex:W2", "pmid:1"]


def test_curation_writes_all_five_tables_and_reports_row_counts(
    spark, odd_dir, tmp_path
):
    config = Config(Folders.under(str(tmp_path)))
    land_raw_tables(spark, odd_dir, config.folders.raw)
    write_table(
        make_df(spark, "works", [{"work_id": "stale", "year": 1700}]),
        config.folders.processed,
        "works",
    )
    report = run_curation(spark, config)
    reference_sql = {
        "works": curation_sql.CURATED_WORKS,
        "authors": curation_sql.AUTHORS,
        "work_authors": curation_sql.WORK_AUTHORS,
        "venues": curation_sql.VENUES,
        "citations": curation_sql.RESOLVED_CITATIONS,
    }
    for name, sql in reference_sql.items():
        expected = run_sql(sql, odd_dir)
        assert_same_rows(read_table(spark, config.folders.processed, name), expected)
        assert report.tables[name] == len(expected) > 0
    assert sum(report.records.values()) == len(
        run_sql(curation_sql.NORMALIZED_RECORDS, odd_dir)
    )
    part_file = next((tmp_path / "processed" / "works").glob("year=2020/*.parquet"))
    assert (
        pq.ParquetFile(part_file).metadata.row_group(0).column(0).compression
        == "SNAPPY"
    )


def test_curation_quarantines_invalid_lines_and_tolerates_missing_sources(
    spark, tmp_path
):
    # The second line is deliberately truncated.
    write_lines(
        tmp_path / "raw", "pubmed", {"pmid": "1"}, '{"pmid": "2', "", {"title": "No id"}
    )
    config = Config(Folders.under(str(tmp_path)))
    report = run_curation(spark, config)
    assert report.records == {"arxiv": 0, "pubmed": 1, "openalex": 0}
    quarantine_df = read_table(spark, config.folders.processed, "quarantine")
    assert as_mapping(quarantine_df, "line", "reason") == {
        '{"pmid": "2': "corrupt",
        '{"title": "No id"}': "no_id",
    }


def test_merge_is_idempotent_and_matches_full_curation(spark, tmp_path):
    def authored_by(*names: str) -> dict:
        return {"authors": [{"name": name} for name in names]}

    config = Config(Folders.under(str(tmp_path)), sources=("pubmed", "openalex"))
    initial_records = [
        {"pmid": "2", "title": "old", **authored_by("Ann", "Bo")},
        {"pmid": "3", "doi": "10.1/x", **authored_by("Cy")},
    ]
    write_lines(tmp_path / "raw", "pubmed", *initial_records)
    write_lines(
        tmp_path / "raw",
        "openalex",
        {"openalex_id": "W1", "referenced_works": ["pmid:3", "W3", "W9"]},
    )
    run_curation(spark, config)
    write_lines(
        tmp_path / "new",
        "pubmed",
        {"pmid": "2", "title": "new", "pub_date": "2020-01-01", **authored_by("Bo")},
    )
    write_lines(
        tmp_path / "new",
        "openalex",
        {
            "openalex_id": "W3",
            "doi": "10.1/X",
            "title": "displaces",
            **authored_by("Di"),
        },
    )

    def merge():
        return run_merge(
            spark, config, read_harvest(spark, str(tmp_path / "new"), config.sources)
        )

    def read_published_tables() -> dict:
        return {
            name: as_tuples(read_table(spark, config.folders.processed, name))
            for name in report.tables
        }

    report = merge()
    assert report.changes == {"kept": 1, "updated": 1, "inserted": 1, "displaced": 1}
    assert list(report.tables.values()) == [3, 2, 2, 0, 1, 1]
    works_df = read_table(spark, config.folders.processed, "works")
    assert as_mapping(works_df, "source_id", "title") == {
        "openalex:W1": None,
        "pmid:2": "new",
        "openalex:W3": "displaces",
    }
    assert (tmp_path / "processed" / "works" / "year=2020").is_dir()
    merged_tables = read_published_tables()
    for rerun in (merge, lambda: run_curation(spark, config)):
        rerun()
        assert read_published_tables() == merged_tables


def test_merge_preserves_existing_raw_records_when_batch_ids_collide(
    spark, data_dir, tmp_path
):
    config = Config(Folders.under(str(tmp_path), harvest=data_dir))
    harvest = read_raw_tables(spark, data_dir)

    def count_raw_lines() -> Counter:
        source_dfs = (
            raw_zone.read_lines(spark, config.folders.raw, source)
            for source in config.sources
        )
        return Counter(
            line for lines_df in source_dfs for line in as_tuples(lines_df, "line")
        )

    run_ingestion(spark, config)
    write_table(make_df(spark, "works", []), config.folders.processed, "works")
    counts_before = count_raw_lines()
    for _ in range(2):
        run_merge(spark, config, harvest)
    counts_after = count_raw_lines()
    assert (
        counts_before <= counts_after
        and counts_after.total()
        == counts_before.total() + sum(df.count() for df in harvest.values())
    )
