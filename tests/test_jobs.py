import dataclasses
import json
from pathlib import Path
from unittest.mock import Mock

import pytest
import yaml

from citelake.cli import available_queries, main
from citelake.config import (
    Config,
    Folders,
    GraphSettings,
    TopicSettings,
    TrendSettings,
    load_config,
)
from citelake.plans import ingestion
from citelake.plans.analytics import run_analytics
from citelake.plans.rebuild import run_rebuild
from citelake.plans.search import run_indexing
from citelake.queries import graph_sql, jobs, rankings_sql, statistics_sql
from citelake.sources.index_store import IndexStore
from citelake.sources.raw_zone import read_raw_zone
from citelake.sources.tables import load_tables
from tests import brute_force
from tests.support import as_dicts, assert_same_rows, run_sql, write_rows, read_rows

PROFILES_DIR = Path(__file__).parent.parent / "configs"
FAST_TOPIC_SETTINGS = TopicSettings(num_topics=3, iterations=2)
FAST_GRAPH_SETTINGS = GraphSettings(pagerank_iterations=2, community_iterations=1)
STATISTICS_TABLES = {"yearly_stats", "field_stats", "overall_stats"}


def test_rebuild_ignores_but_preserves_previously_ingested_data(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        ingestion, "parse_pages", parse_spy := Mock(wraps=ingestion.parse_pages)
    )
    stale_file = tmp_path / "raw" / "pubmed" / "ingest_date=2020-01-01" / "old.ndjson"
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text('{"pmid": "77", "title": "Stale", "pub_date": "1901-01-01"}')
    write_rows(tmp_path / "analytics" / "metrics", "metrics", [("stale", 9.0)])
    config = Config(
        Folders.under(str(tmp_path), harvest=odd_dir), topics=FAST_TOPIC_SETTINGS
    )
    report = run_rebuild(spark, config)
    assert_same_rows(
        report.years,
        brute_force.indexed_year_distribution(odd_dir, tmp_path / "expected"),
    )
    assert len(report.topic_labels) == 3 and parse_spy.call_count == len(config.sources)
    assert {"77", "3"} <= {
        row["pmid"]
        for row in as_dicts(read_raw_zone(spark, config.folders.raw, "pubmed"))
    }
    assert (
        len(load_tables(spark, config.folders.processed, config.folders.analytics))
        == 15
    )


def test_rebuild_stops_at_first_failed_stage(spark, odd_dir, tmp_path):
    (tmp_path / "processed").write_text("a file where the curated tables belong")
    with pytest.raises(Exception, match="processed"):
        run_rebuild(
            spark,
            Config(
                Folders.under(str(tmp_path), harvest=odd_dir), sources=("openalex",)
            ),
        )
    assert not (tmp_path / "analytics").exists() and not (tmp_path / "indexes").exists()


def test_every_work_gets_metrics_and_every_document_a_topic(spark, data_dir):
    rows = as_dicts(jobs.run_analytics(spark, data_dir))
    metrics = [
        {
            name: row[name]
            for name in ("work_id", "pagerank", "community_id", "citation_count")
        }
        for row in rows
    ]
    assert_same_rows(metrics, run_sql(graph_sql.GRAPH_METRICS, data_dir))
    document_ids = {
        work["work_id"]
        for work in read_rows(data_dir, "works")
        if len(work["abstract"] or "") > 100
    }
    for name in ("topic_id", "topic_score", "label"):
        assert {row["work_id"] for row in rows if row[name] is not None} == document_ids
    assert len({(row["topic_id"], row["label"]) for row in rows}) == len(
        {row["topic_id"] for row in rows}
    )


def test_published_aggregates_match_reference_sql(spark, odd_dir, tmp_path):
    config = Config(
        Folders.under(str(tmp_path), processed=odd_dir),
        topics=TopicSettings(enabled=False),
    )
    written = run_analytics(spark, config)
    tables = load_tables(spark, config.folders.analytics)
    assert (
        written.keys()
        == tables.keys()
        == STATISTICS_TABLES | {"metrics", "top_papers", "top_authors"}
    )
    top_authors_sql = f"SELECT * EXCLUDE (sort_by) FROM ({rankings_sql.TOP_AUTHORS}) WHERE sort_by = 'pagerank'"
    expected_authors = run_sql(top_authors_sql, odd_dir)
    assert_same_rows(tables["top_authors"], expected_authors)
    assert_same_rows(
        tables["yearly_stats"], run_sql(statistics_sql.YEARLY_STATS, odd_dir)
    )
    assert_same_rows(
        tables["field_stats"], run_sql(statistics_sql.FIELD_YEAR_STATS, odd_dir)
    )
    overview_sql = f"SELECT total_works, years_covered, sources FROM ({statistics_sql.CORPUS_OVERVIEW})"
    (overview,) = run_sql(overview_sql, odd_dir)
    edges = run_sql(graph_sql.DATED_EDGES, odd_dir)
    assert_same_rows(
        tables["overall_stats"], [{**overview, "total_citations": len(edges)}]
    )


def test_graph_and_trends_can_be_disabled(spark, odd_dir, tmp_path):
    config = Config(
        Folders.under(str(tmp_path), processed=odd_dir),
        topics=FAST_TOPIC_SETTINGS,
        graph=GraphSettings(enabled=False),
        trends=TrendSettings(enabled=False),
    )
    assert run_analytics(spark, config).keys() == STATISTICS_TABLES | {
        "topics",
        "work_topics",
    }


def test_indexing_is_skipped_with_warning_for_empty_corpus(
    spark, empty_dir, tmp_path, caplog
):
    config = Config(Folders.under(str(tmp_path), processed=empty_dir))
    assert run_indexing(spark, config) == 0
    assert (
        "no titled works" in caplog.text
        and not IndexStore(spark, config.index_folder).exists()
    )


def test_profiles_load_with_defaults_for_omitted_settings():
    small, large = (
        load_config(PROFILES_DIR / name) for name in ("small.yaml", "large.yaml")
    )
    assert small.graph == dataclasses.replace(
        GraphSettings(), pagerank_iterations=10, community_iterations=5
    )
    assert (large.index_folder, large.topics.num_topics) == (
        "hdfs:///lake/indexes/works",
        30,
    )


@pytest.mark.parametrize(
    "setting", ["topics: {num_topic: 3}", "sources: [elsewhere]", "colour: red"]
)
def test_unknown_setting_raises_error(tmp_path, setting):
    (tmp_path / "job.yaml").write_text(f"folders: {{root: lake}}\n{setting}")
    with pytest.raises(ValueError, match="unknown"):
        load_config(tmp_path / "job.yaml")


def test_cli_runs_end_to_end_from_ingestion_to_search(spark, odd_dir, tmp_path, capsys):
    settings = {
        "folders": {"root": str(tmp_path), "harvest": odd_dir},
        "topics": {"enabled": False},
        "graph": dataclasses.asdict(FAST_GRAPH_SETTINGS),
    }
    (tmp_path / "job.yaml").write_text(yaml.safe_dump(settings))
    write_rows(
        tmp_path,
        "search_requests",
        [(1, "dating", None, None, None, None, "year", 1, 10)],
    )
    write_rows(tmp_path / "typing", "search_requests", [(1, "dated")])

    def run_cli(*args: str | Path) -> str:
        assert (
            main([*map(str, args), "--config", str(tmp_path / "job.yaml")], spark) == 0
        )
        return capsys.readouterr().out

    assert "not a result page" in run_cli("ingest")
    assert "openalex" in run_cli("zone")
    work_count = json.loads(run_cli("curate"))["tables"]["works"]
    assert json.loads(run_cli("analyze"))["metrics"] == work_count
    assert 0 < json.loads(run_cli("index"))["documents"] < work_count
    assert "pmid:4" in run_cli(
        "sql", "SELECT source_id FROM works JOIN top_papers USING (work_id)"
    )
    assert "Dated" in run_cli(
        "suggest", tmp_path / "typing" / "search_requests.parquet"
    )
    run_cli(
        "search",
        tmp_path / "search_requests.parquet",
        "--output",
        tmp_path / "answers.parquet",
    )
    assert [response["total"] for response in read_rows(tmp_path, "answers")] == [1]

    (tmp_path / "new" / "pubmed").mkdir(parents=True)
    (tmp_path / "new" / "pubmed" / "a.ndjson").write_text(
        '{"pmid": "99", "title": "Fresh dates"}'
    )
    assert json.loads(run_cli("refresh", tmp_path / "new"))["works"]["inserted"] == 1
    assert "Fresh dates" in run_cli("hits", tmp_path / "search_requests.parquet")
    assert Path(run_cli("unused").strip(), "old", "works").is_dir()


def test_queries_can_be_listed_and_run_with_parameters(
    spark, odd_dir, tmp_path, capsys
):
    assert main(["list"]) == 0
    assert {
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    } == available_queries().keys()
    assert (
        main(
            [
                "query",
                "top_fields",
                odd_dir,
                "limit=1",
                "--output",
                str(tmp_path / "top.parquet"),
            ],
            spark,
        )
        == 0
    )
    assert [row["field"] for row in read_rows(tmp_path, "top")] == ["Tifern plahid"]
    study_arg = "study={arxiv: {subjects: [qa.AX], date_from: 2018-01-01}}"
    assert (
        main(
            [
                "query",
                "select_corpus",
                odd_dir,
                study_arg,
                "--output",
                str(tmp_path / "study.parquet"),
            ],
            spark,
        )
        == 0
    )
    assert {row["source"] for row in read_rows(tmp_path, "study")} == {"arxiv"}


def test_cli_recommends_forecasts_and_learns_from_published_tables(
    spark, odd_dir, tmp_path, capsys
):
    settings = {
        "folders": {"root": str(tmp_path), "processed": odd_dir},
        "topics": {"num_topics": 3, "iterations": 2},
        "graph": {"enabled": False},
        "walks": {"absolute_error": 0.8},
    }
    (tmp_path / "job.yaml").write_text(yaml.safe_dump(settings))

    def run_cli(*args: str | Path) -> str:
        assert (
            main([*map(str, args), "--config", str(tmp_path / "job.yaml")], spark) == 0
        )
        return capsys.readouterr().out

    run_cli("analyze")
    input_tables = {
        "similar": "graph_requests",
        "recommend": "graph_requests",
        "browse": "topic_requests",
    }
    for command, table in (input_tables | {"learn": "work_updates"}).items():
        run_cli(
            command,
            Path(odd_dir, f"{table}.parquet"),
            "--output",
            tmp_path / f"{command}.parquet",
        )
        assert read_rows(tmp_path, command)
    assert json.loads(run_cli("forecast", "2030")) == dict.fromkeys(
        ("forecast", "last_year", "best_constant")
    )

    (tmp_path / "new" / "pubmed").mkdir(parents=True)
    (tmp_path / "new" / "pubmed" / "a.ndjson").write_text('{"pmid": "99"}')
    run_cli("append", tmp_path / "new", "--name", "spring")
    assert read_raw_zone(spark, str(tmp_path / "raw"), "pubmed").count() == 1
