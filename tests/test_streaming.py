from pathlib import Path

from citelake.operators import indexing
from citelake.sources.index_store import IndexStore
from citelake.streaming.activity import read_activity, start_activity
from citelake.streaming.curation import read_current_works, start_dedup
from citelake.streaming.ingestion import read_progress, start_ingestion, start_progress
from citelake.streaming.search import start_index_updates
from tests.arrivals import read_ingested_ids, page, update
from tests.support import as_mapping, as_tuples, make_df


class StreamJob:
    def __init__(self, spark, folder: Path, start, **options):
        self.spark = spark
        self.start = start
        self.options = options
        self.landing, self.output, self.checkpoint = (
            folder / name for name in ("landing", "output", "checkpoint")
        )

    def run(self, **rows_by_table: list) -> None:
        for table, rows in rows_by_table.items():
            make_df(self.spark, table, rows).write.parquet(
                str(self.landing / table), mode="append"
            )
        paths = map(str, (self.landing, self.output, self.checkpoint))
        self.query = self.start(self.spark, *paths, **self.options)
        self.query.awaitTermination()

    def repeat_last_batch(self) -> None:
        """Replay the last micro-batch, simulating a crash between the sink write and the checkpoint commit."""
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        self.run()
        assert (commits_dir / str(last_batch_id)).exists()

    def output_files(self) -> dict:
        return {path: path.stat().st_mtime_ns for path in self.output.rglob("*")}


def record(pmid: str, doi: str, day: int) -> dict:
    return {"pmid": pmid, "doi": doi, "_ingested_at": f"2026-01-{day:02d}T00:00:00"}


def test_ingestion_resumes_without_losing_or_duplicating_records(spark, tmp_path):
    job = StreamJob(spark, tmp_path, start_ingestion, sources=["openalex"])
    job.run(harvest_pages=[page(1, ["W1"])])
    job.run(
        harvest_pages=[
            page(2, ["W2"], batch_id="b2"),
            page(3, ["late and older"], hour=1),
        ]
    )
    job.repeat_last_batch()
    assert read_ingested_ids(spark, job.output) == ["W1", "W2"]
    files_before = job.output_files()
    job.run()
    assert job.output_files() == files_before


def test_progress_is_not_double_counted_on_batch_replay(spark, tmp_path):
    job = StreamJob(spark, tmp_path, start_progress, sources=["openalex"])
    job.run(harvest_pages=[page(1, ["W1", "W2"], batch_id="latest")])
    job.run(harvest_pages=[page(2, ["W3"], hour=1), page(3, [], hour=20)])
    job.repeat_last_batch()
    assert as_tuples(
        read_progress(spark, str(job.output)), "pages", "records", "last_batch_id"
    ) == [(3, 3, "latest")]


def test_dedup_falls_back_to_earlier_record_on_doi_conflict(spark, tmp_path):
    job = StreamJob(spark, tmp_path, start_dedup)

    def read_current_dois() -> dict:
        return as_mapping(
            read_current_works(spark, str(job.output)), "source_id", "doi"
        )

    job.run(
        raw_pubmed=[
            record("1", "old", 2),
            record("1", "new", 3),
            record("2", "other", 2),
        ]
    )
    assert read_current_dois() == {"pmid:1": "new", "pmid:2": "other"}
    preferred_record = {
        "openalex_id": "W1",
        "doi": "NEW",
        "_ingested_at": "2020-01-01T00:00:00",
    }
    job.run(raw_openalex=[preferred_record], raw_pubmed=[record("3", "other", 1)])
    job.repeat_last_batch()
    assert read_current_dois() == {
        "openalex:W1": "NEW",
        "pmid:1": "old",
        "pmid:2": "other",
    }


def test_out_of_order_update_does_not_overwrite_newer_version(spark, tmp_path):
    job = StreamJob(spark, tmp_path, start_index_updates)
    store = IndexStore(spark, str(job.output))
    works = make_df(spark, "works", [{"work_id": "a", "title": "Stored"}])
    store.replace(indexing.build_search_documents(works), stemmed=False)
    job.run(work_updates=[update(1, "a", "Newer", minute=90_000)])
    job.run(work_updates=[update(2, "a", "Older"), update(3, "b", "Late but new")])
    job.repeat_last_batch()
    assert as_mapping(store.open().documents, "work_id", "title") == {
        "a": "Newer",
        "b": "Late but new",
    }
    assert as_mapping(store.open().terms, "term", "doc_freq") == {
        "newer": 1,
        "late": 1,
        "new": 1,
    }


def test_watermark_evicts_state_and_late_updates_are_counted_exactly_once(
    spark, tmp_path
):
    def event(update_id: int, day: int, field: str | None = "A") -> dict:
        return update(update_id, "w", None, minute=day * 24 * 60) | {
            "primary_field": field
        }

    def read_counts() -> list[tuple]:
        return as_tuples(
            read_activity(spark, str(job.output)),
            "last_update_id",
            "primary_field",
            "updates",
        )

    job = StreamJob(spark, tmp_path, start_activity, patience="2 days")
    job.run(
        work_updates=[
            event(1, 0),
            event(1, 0),
            event(2, 0, None),
            event(3, 1),
            event(4, 9),
        ]
    )
    assert read_counts() == [(1, "A", 1), (2, None, 1), (3, "A", 1), (4, "A", 1)]
    assert [
        state["numRowsTotal"] for state in job.query.lastProgress["stateOperators"]
    ] == [1, 1]

    job.run(
        work_updates=[
            event(5, 0, None),
            event(6, 0, ""),
            event(3, 1),
            event(4, 9),
            event(7, 9),
            event(8, 8),
        ]
    )
    assert (
        sum(
            state["numRowsDroppedByWatermark"]
            for state in job.query.recentProgress[0]["stateOperators"]
        )
        == 3
    )
    expected = [
        (1, "A", 1),
        (3, "A", 1),
        (5, None, 2),
        (6, "", 1),
        (7, "A", 2),
        (8, "A", 1),
    ]
    assert read_counts() == expected
    job.repeat_last_batch()
    assert read_counts() == expected
