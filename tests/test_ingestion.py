import gzip
import json
from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from citelake.config import Config, Folders
from citelake.plans.ingestion import ingest_pages, read_page_log, run_ingestion
from citelake.schemas import SOURCES
from citelake.sources import openalex
from citelake.sources.pages import explode_records, parse_pages
from tests import odd_corpus
from tests.arrivals import read_ingested_ids, page
from tests.support import as_dicts, as_mapping, as_tuples, make_df, write_rows


def ingest_openalex_pages(spark, raw_dir, *pages) -> None:
    ingest_pages(
        make_df(spark, "harvest_pages", pages), str(raw_dir), ["openalex"]
    ).raise_for_failures()


def test_pubmed_parser_keeps_inline_content_and_only_article_level_ids(spark):
    pages = make_df(
        spark,
        "harvest_pages",
        [(1, "pubmed", "b", odd_corpus.START, odd_corpus.BODIES["pubmed"][-1])],
    )
    records = as_dicts(
        explode_records(parse_pages(pages, "pubmed")).orderBy("entry_no")
    )
    assert [(record["entry_no"], record["pmid"]) for record in records[:2]] == [
        (2, "002"),
        (3, "3"),
    ]
    assert [record["pub_date"] for record in records[1:]] == [
        "2021-03-01",
        None,
        None,
        "2020-01-01",
        "2020-13-07",
    ]
    assert records[1]["title"] == "E. coli2 <i>"
    assert records[1]["abstract"] == "A>B: Role of p53 here Done"
    assert (records[1]["doi"], records[1]["pmc_id"], records[1]["keywords"]) == (
        None,
        "PMC1",
        ["one", "two"],
    )


def test_escape_sentinel_character_is_preserved_in_text(spark):
    body = "<feed><entry><id>abs/1</id><title>\ufdd0l &lt; &#xFDD0;e&#64976;</title></entry></feed>"
    parsed = parse_pages(
        make_df(spark, "harvest_pages", [(1, "arxiv", "b", odd_corpus.START, body)]),
        "arxiv",
    )
    assert as_tuples(explode_records(parsed), "title") == [("\ufdd0l < \ufdd0e\ufdd0",)]


def test_invalid_value_nulls_field_without_failing_page(spark):
    # The year deliberately has the wrong type.
    body = json.dumps(
        {
            "results": [
                42,
                {"publication_year": "soon", "id": "W1", "title": "Kept"},
                {"id": "W2"},
            ]
        }
    )
    parsed = parse_pages(
        make_df(spark, "harvest_pages", [(1, "openalex", "b", odd_corpus.START, body)]),
        "openalex",
    )
    actual = as_tuples(
        explode_records(parsed), "entry_no", "openalex_id", "title", "publication_year"
    )
    assert actual == [(1, "W1", "Kept", None), (2, "W2", None, None)]


def test_valid_result_page_is_parsed_only_once(spark, monkeypatch):
    monkeypatch.setattr(
        openalex,
        "is_one_json_value",
        lambda text: raise_error("parsed again").cast("boolean"),
    )
    body = json.dumps(
        {
            "results": [
                None,
                {"id": "W1", "abstract_inverted_index": {"b": [1], "a": [0, 2]}},
            ]
        }
    )
    parsed = parse_pages(
        make_df(spark, "harvest_pages", [(1, "openalex", "b", odd_corpus.START, body)]),
        "openalex",
    )
    assert as_tuples(parsed, "error", "record_count") == [(None, 1)]
    assert as_tuples(
        explode_records(parsed), "entry_no", "openalex_id", "abstract"
    ) == [(1, "W1", "a b a")]


@pytest.mark.parametrize("ids_only", [False, True])
def test_trailing_content_other_than_padding_marks_page_malformed(spark, ids_only):
    results = '{"results": [{"id": "W1"}, {}]}'
    feed = "<feed><entry><id>abs/1</id></entry><entry/></feed>"
    # The suffixes are synthetic, and most of them deliberately corrupt the page.
    cases = {
        "openalex": (
            results,
            ["", " \n"],
            ["x", "]}", ",null", f",{results}", results, '],"more":[1'],
        ),
        "arxiv": (
            feed,
            ["", " " * 500, f"<!--{'é' * 500}-->"],
            ["x", feed, " " * 500 + "x", "<!--"],
        ),
    }
    for source, (body, valid, invalid) in cases.items():
        pages = [
            (i, source, "b", odd_corpus.START, body + suffix)
            for i, suffix in enumerate(valid + invalid)
        ]
        parsed = as_dicts(
            parse_pages(
                make_df(spark, "harvest_pages", pages), source, ids_only
            ).orderBy("page_id")
        )
        outcomes = [(row["error"], row["record_count"]) for row in parsed]
        assert outcomes == [(None, 1)] * len(valid) + [("malformed", 0)] * len(invalid)


def test_raw_zone_stores_gzipped_ndjson_with_metadata_by_source_date_and_batch(
    spark, tmp_path
):
    ingest_openalex_pages(
        spark, tmp_path, page(7, ["W1"], hour=23), page(8, [], batch_id="empty")
    )
    (path,) = (tmp_path / "openalex").glob("*/*/part-*")
    assert path.parent.parent == tmp_path / "openalex" / "ingest_date=2026-01-05"
    record = json.loads(gzip.decompress(path.read_bytes()))
    metadata = {
        "_ingested_at": "2026-01-05T23:00:00",
        "_source": "openalex",
        "_batch_id": "b1",
        "_page_id": 7,
    }
    assert metadata.items() <= record.items()


def test_only_newer_non_empty_fetch_overwrites_batch(spark, tmp_path):
    ingest_openalex_pages(
        spark, tmp_path, page(1, ["W1", "W2"]), page(2, ["W3"]), page(3, ["W4"], day=6)
    )
    assert read_ingested_ids(spark, tmp_path) == ["W3", "W4"]
    ingest_openalex_pages(
        spark, tmp_path, page(4, ["older"], hour=11), page(5, [], hour=13)
    )
    assert read_ingested_ids(spark, tmp_path) == ["W3", "W4"]
    ingest_openalex_pages(
        spark, tmp_path, page(6, ["W5"], hour=13), page(6, ["W5"], hour=13)
    )
    ingest_openalex_pages(spark, tmp_path, page(6, ["W5"], hour=13))
    assert read_ingested_ids(spark, tmp_path) == ["W4", "W5"]


def test_failed_pages_are_listed_with_their_error(spark, tmp_path):
    bodies = [None, '{"results": [', '{"error": "busy"}', '{"results": []}']
    pages = [
        (page_id, "openalex", "b", odd_corpus.START, body)
        for page_id, body in enumerate(bodies)
    ]
    run = ingest_pages(
        make_df(spark, "harvest_pages", pages), str(tmp_path), ["openalex"]
    )
    errors = {0: "no body", 1: "malformed", 2: "not a result page"}
    assert as_mapping(run.failed_pages(), "page_id", "error") == errors
    assert as_mapping(
        read_page_log(spark, str(tmp_path), "openalex"), "page_id", "error"
    ) == {**errors, 3: None}
    assert as_tuples(run.failed_pages().select("ingest_date").distinct()) == [
        (date(2026, 1, 5),)
    ]
    assert read_ingested_ids(spark, tmp_path) == []


def test_source_failure_is_reported_without_blocking_other_sources(spark, tmp_path):
    config = Config(Folders.under(str(tmp_path)))
    write_rows(tmp_path / "harvest", "harvest_pages", odd_corpus.harvest_pages())
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "pubmed").write_text("a file where the source's folder belongs")
    run = run_ingestion(spark, config)
    assert list(run.failures) == ["pubmed"]
    assert set(read_ingested_ids(spark, tmp_path / "raw")) == {"W1", "W2"}
    with pytest.raises(ExceptionGroup, match="pubmed"):
        run.raise_for_failures()


def test_ingests_only_the_requested_source(spark, odd_dir, tmp_path):
    run_ingestion(spark, Config(Folders.under(str(tmp_path), harvest=odd_dir)), "arxiv")
    assert [source for source in SOURCES if (tmp_path / "raw" / source).exists()] == [
        "arxiv"
    ]
