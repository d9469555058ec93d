import gzip
import shutil
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from citelake import files
from citelake.plans.ingestion import add_harvest
from citelake.schemas import ID_COLUMN, SOURCES
from citelake.sources import commits, raw_zone
from citelake.sources.commits import Commit
from citelake.sources.tables import read_table
from tests.odd_corpus import LINES
from tests.support import (
    as_dicts,
    as_mapping,
    as_tuples,
    assert_same_rows,
    make_df,
    with_read_counter,
)


def pubmed(pmid: str, batch_id: str, day: int = 5) -> dict:
    return {
        "pmid": pmid,
        "_ingested_at": f"2026-01-{day:02d}T10:00:00",
        "_source": "pubmed",
        "_batch_id": batch_id,
    }


def write(spark, zone_dir, records: list[dict], **options) -> None:
    raw_zone.write_raw_zone(
        make_df(spark, "raw_pubmed", records), str(zone_dir), "pubmed", **options
    )


def read_stored_ids(spark, zone_dir) -> list[str]:
    return sorted(
        pmid
        for (pmid,) in as_tuples(
            raw_zone.read_raw_zone(spark, str(zone_dir), "pubmed"), "pmid"
        )
    )


@pytest.mark.parametrize("source", SOURCES)
def test_records_round_trip_unchanged(spark, odd_dir, tmp_path, source):
    records = read_table(spark, odd_dir, f"raw_{source}")
    for _ in range(2):
        raw_zone.write_raw_zone(records, str(tmp_path), source)
    actual = raw_zone.read_raw_zone(spark, str(tmp_path), source).select(
        *records.columns
    )
    assert_same_rows(
        actual, [row for row in as_dicts(records) if row[ID_COLUMN[source]]]
    )


@pytest.mark.parametrize(
    "text",
    ["2026-01-05T23:59:09", "2026-01-05T00:00:00.004200", "1969-12-31T23:00:00.000001"],
)
def test_ingestion_timestamps_are_utc_regardless_of_session_time_zone(spark, text):
    df = raw_zone.add_ingestion_metadata(
        spark.range(1), "pubmed", "b1", datetime.fromisoformat(f"{text}Z")
    )
    assert as_tuples(df, "_ingested_at", "_source", "_batch_id") == [
        (text, "pubmed", "b1")
    ]


def test_overwriting_batch_preserves_other_batches(spark, tmp_path):
    initial = [
        pubmed("1", "a"),
        pubmed("2", "a"),
        pubmed("3", "b"),
        pubmed("4", "a", day=6),
    ]
    raw_zone.write_raw_zone(
        make_df(spark, "raw_pubmed", initial), str(tmp_path), "pubmed"
    )
    raw_zone.write_raw_zone(
        make_df(spark, "raw_pubmed", [pubmed("5", "a")]),
        str(tmp_path),
        "pubmed",
        compress=False,
    )
    assert as_tuples(
        raw_zone.read_raw_zone(spark, str(tmp_path), "pubmed"), "pmid"
    ) == [("3",), ("4",), ("5",)]
    assert len(list(tmp_path.rglob("part-*.json"))) == 1


def test_failed_write_leaves_batch_unchanged(spark, tmp_path):
    raw_zone.write_raw_zone(
        make_df(spark, "raw_pubmed", [pubmed("1", "a")]), str(tmp_path), "pubmed"
    )
    records = make_df(
        spark, "raw_pubmed", [pubmed("2", "a"), pubmed("3", "a")]
    ).repartition(2)
    failing_df = records.selectExpr(
        "* EXCEPT (title)", "IF(pmid = '3', raise_error('lost'), title) AS title"
    )
    with pytest.raises(Exception, match="lost"):
        raw_zone.write_raw_zone(failing_df, str(tmp_path), "pubmed")
    assert as_tuples(
        raw_zone.read_raw_zone(spark, str(tmp_path), "pubmed"), "pmid"
    ) == [("1",)]


def test_reading_file_per_batch_layout_skips_temp_files(spark, tmp_path):
    folder = tmp_path / "pubmed" / "ingest_date=2026-01-05"
    folder.mkdir(parents=True)
    (folder / "a.ndjson.gz").write_bytes(
        gzip.compress("\n".join(line for line, _ in LINES).encode())
    )
    (folder / "b.ndjson").write_text('{"pmid": "plain"}\n')
    (folder / "c.ndjson.tmp").write_text('{"pmid": "unfinished"}\n')
    lines = raw_zone.classify_lines(
        raw_zone.read_lines(spark, str(tmp_path), "pubmed"), "pubmed"
    )
    assert as_mapping(lines, "line", "status") == {
        **dict(LINES),
        '{"pmid": "plain"}': "ok",
    }
    rejected = {
        line: status for line, status in LINES if status in ("corrupt", "no_id")
    }
    assert as_mapping(raw_zone.rejected_lines(lines), "line", "reason") == rejected

    total_bytes = sum(path.stat().st_size for path in folder.iterdir())
    stats = raw_zone.zone_stats(raw_zone.list_data_files(spark, str(tmp_path)))
    assert as_tuples(stats) == [("pubmed", 3, 1, total_bytes, 0.0)]


def test_small_batches_share_one_file_per_date_partition(spark, tmp_path):
    records = [pubmed("1", "a"), pubmed("2", "b"), pubmed("3", "a", day=6)]
    raw_zone.write_raw_zone(
        make_df(spark, "raw_pubmed", records), str(tmp_path), "pubmed"
    )
    stats = raw_zone.zone_stats(raw_zone.list_data_files(spark, str(tmp_path)))
    assert as_tuples(stats, "source", "file_count", "partitions") == [("pubmed", 2, 2)]


def test_overwrite_writes_only_changed_batches(spark, tmp_path):
    records = [pubmed(str(i), f"b{i}") for i in range(3000)]
    write(spark, tmp_path, records)
    [initial_file] = tmp_path.rglob("part-*.json.gz")
    for _ in range(2):
        write(spark, tmp_path, [*records[:0:-1], pubmed("new", "b0")])
    [new_file] = set(tmp_path.rglob("part-*.json.gz")) - {initial_file}
    assert len(gzip.decompress(new_file.read_bytes()).splitlines()) == 1
    assert read_stored_ids(spark, tmp_path) == sorted(
        ["new", *map(str, range(1, 3000))]
    )


@pytest.mark.parametrize(
    "owner, step", [(DataFrameWriter, "json"), (Commit, "write"), (files, "touch")]
)
@pytest.mark.parametrize("is_done", [False, True])
def test_overwrite_is_atomic_when_interrupted_at_any_step(
    spark, tmp_path, monkeypatch, owner, step, is_done
):
    write(
        spark,
        tmp_path,
        [pubmed("old", "a"), pubmed("other", "b"), pubmed("unnamed", None)],
    )
    new_records = [pubmed("new", "a"), pubmed("next day", "a", day=6)]
    original_step = getattr(owner, step)

    def interrupt_step(*args, **kwargs):
        if is_done:
            original_step(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, interrupt_step)
        write(spark, tmp_path, new_records)
    before = ["old", "other", "unnamed"]
    after = ["new", "next day", "other", "unnamed"]
    assert read_stored_ids(spark, tmp_path) == (
        after if (step, is_done) == ("touch", True) else before
    )
    write(spark, tmp_path, new_records)
    assert read_stored_ids(spark, tmp_path) == after


def test_batch_overwrite_is_scoped_to_harvest_even_after_catalog_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_DELTAS", 2)
    for pmid, harvest in [("1", ""), ("2", "dump"), ("3", "dump"), ("2", "dump")]:
        write(spark, tmp_path, [pubmed(pmid, "a")] * 2, harvest=harvest)
    assert read_stored_ids(spark, tmp_path) == ["1", "1", "2", "2"]


def test_unused_folders_can_be_deleted_but_missing_active_folder_raises(
    spark, tmp_path
):
    write(spark, tmp_path, [pubmed("old", "a"), pubmed("kept", "a", day=6)])
    write(spark, tmp_path, [pubmed("new", "a")])
    [(unused_folder,)] = as_tuples(raw_zone.unused_folders(spark, str(tmp_path)))
    shutil.rmtree(unused_folder.removeprefix("file:"))
    assert read_stored_ids(spark, tmp_path) == ["kept", "new"]
    shutil.rmtree(tmp_path / "pubmed" / "ingest_date=2026-01-06")
    with pytest.raises(FileNotFoundError, match="2026-01-06"):
        read_stored_ids(spark, tmp_path)


def test_string_score_is_corrupt_and_nan_score_is_stored_as_null(spark, tmp_path):
    # The score deliberately has the wrong type (string instead of float).
    lines = make_df(
        spark,
        "raw_lines",
        [("a.ndjson", 1, '{"openalex_id":"W1","concepts":[{"score":"NaN"}]}')],
    )
    assert as_tuples(raw_zone.classify_lines(lines, "openalex"), "status") == [
        ("corrupt",)
    ]
    record = {
        "openalex_id": "W1",
        "concepts": [{"score": float("nan")}, {"score": 0.5}, None],
    }
    raw_zone.write_raw_zone(
        make_df(spark, "raw_openalex", [record]), str(tmp_path), "openalex"
    )
    stored = raw_zone.read_raw_zone(spark, str(tmp_path), "openalex")
    assert as_tuples(stored, "concepts.score") == [([None, 0.5, None],)]


def test_add_harvest_scans_input_twice_if_new_and_once_if_duplicate(spark, tmp_path):
    for ids, expected_scans in [("12", 2), ("34", 2), ("43", 1)]:
        records, rows_read = with_read_counter(
            make_df(spark, "raw_pubmed", [pubmed(pmid, "a") for pmid in ids])
        )
        add_harvest(spark, {"pubmed": records}, str(tmp_path))
        assert rows_read.value == expected_scans * len(ids)
    assert read_stored_ids(spark, tmp_path) == ["1", "2", "3", "4"]


def test_catalog_digests_use_input_rows_for_harvests_and_stored_rows_for_batches(
    spark, tmp_path
):
    def compute_digest(rows: list[dict]) -> str:
        records = make_df(spark, "raw_openalex", rows)
        hashes = as_tuples(
            records.selectExpr(
                f"xxhash64(to_json(struct({', '.join(sorted(records.columns))})))"
            )
        )
        return f"{len(hashes)}/{sum(value for (value,) in hashes)}"

    def make_scored_rows(*scores: float | None) -> list[dict]:
        metadata = {"_ingested_at": "2026-01-05T10:00:00", "_batch_id": "a"}
        return [
            {"openalex_id": "W1", "concepts": [None, {"score": score}], **metadata}
            for score in scores
        ]

    undated_rows = [
        {},
        {},
        {"concepts": []},
        {"_ingested_at": "yesterday", "_batch_id": ""},
    ]
    input_rows = [
        *make_scored_rows(float("nan"), float("-inf"), None, 0.5, 0.5),
        *undated_rows,
    ]
    for rows in ([], input_rows, [], input_rows[::-1]):
        add_harvest(
            spark, {"openalex": make_df(spark, "raw_openalex", rows)}, str(tmp_path)
        )
    versions = raw_zone.batch_versions(spark, str(tmp_path), "openalex")
    assert as_tuples(versions, "harvest", "ingest_date", "batch", "digest") == [
        (
            compute_digest(input_rows),
            "2026-01-05",
            "a",
            compute_digest(make_scored_rows(None, None, None, 0.5, 0.5)),
        ),
        (compute_digest(input_rows), "unknown", "", compute_digest(undated_rows)),
    ]
    assert raw_zone.read_lines(spark, str(tmp_path), "openalex").count() == len(
        input_rows
    )


@pytest.mark.parametrize("tasks, file_count", [(2, 2), (6, 1)])
def test_large_write_is_repartitioned_only_to_avoid_small_files(
    spark, tmp_path, monkeypatch, tasks, file_count
):
    monkeypatch.setattr(raw_zone, "_SMALL_DELIVERY", 100)
    records = make_df(
        spark, "raw_pubmed", [pubmed(str(i), f"b{i % 50}") for i in range(3000)]
    )
    raw_zone.write_raw_zone(records.repartition(tasks, "pmid"), str(tmp_path), "pubmed")
    assert len(list(tmp_path.rglob("part-*.json.gz"))) == file_count
