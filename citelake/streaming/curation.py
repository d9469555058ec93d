"""Incremental deduplication of works from a stream of raw records that may be late or duplicated.

The stored table holds the preferred record for every DOI, flagged ``is_kept`` if it is also the
preferred record for its work. The others are retained as fallbacks in case that record's DOI is reassigned
to another paper. The table is the job's only state: a watermark cannot bound it, because a better record
may arrive at any time.

Records are partitioned by work, and a narrow index table maps each DOI to its work. A micro-batch therefore
reads only the stored records that it may change.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from citelake.operators.curation import (
    normalize_records,
    select_preferred_records,
    with_dedup_key,
)
from citelake.schemas import SOURCES
from citelake.scratch import StagedTable, stage
from citelake.session import run_in_parallel
from citelake.sources.commits import Commit, CommitLog, Snapshot
from citelake.streaming.landing import read_landing, start

_RECORDS_SCHEMA = """
    work_id string, source_id string, source string, title string, abstract string,
    authors array<struct<name: string, affiliation: string>>, fields array<string>, primary_field string,
    pub_date date, year int, doi string, venue_name string, referenced_works array<string>,
    ingested_at string, dedup_key string, is_kept boolean"""
_KEY_INDEX_SCHEMA = "dedup_key string, work_id string"
_RECORDS_PER_FOLDER = 100_000


def start_dedup(
    spark: SparkSession,
    landing: str,
    folder: str,
    checkpoint: str,
    sources: Sequence[str] = SOURCES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts incoming ``raw_<source>`` files into the table in ``folder``."""
    records = normalize_records(
        {source: read_landing(spark, landing, f"raw_{source}") for source in sources}
    )
    return start(
        records,
        lambda batch_df: upsert_records(CommitLog(spark, folder), batch_df),
        checkpoint,
        interval,
    )


def read_current_works(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated works. The result matches a batch deduplication of all records processed so far."""
    snapshot = CommitLog(spark, folder).snapshot()
    stored_records = (
        _stored(snapshot) if snapshot else spark.createDataFrame([], _RECORDS_SCHEMA)
    )
    return stored_records.filter("is_kept").drop("dedup_key", "is_kept")


def upsert_records(commit_log: CommitLog, records: DataFrame) -> None:
    """Upsert records, deduplicating only the DOIs and works that they affect. This operation is idempotent."""
    incoming = StagedTable(
        select_preferred_records(with_dedup_key(records), "dedup_key"),
        "arrivals",
        rows=count("*"),
    )
    preferred_records = incoming.read(commit_log.spark)
    snapshot = commit_log.snapshot()
    if snapshot:
        key_index = snapshot.current(
            "holders",
            _KEY_INDEX_SCHEMA,
            "dedup_key",
            wanted=preferred_records.select("dedup_key"),
        )
        matched_work_ids = key_index.join(
            preferred_records, "dedup_key", "left_semi"
        ).select("work_id")
        affected_work_ids = stage(
            matched_work_ids.union(preferred_records.select("work_id")).distinct(),
            "affected",
        )
        existing_records = (
            _stored(snapshot, affected_work_ids)
            .drop("is_kept")
            .join(affected_work_ids, "work_id", "left_semi")
        )
        preferred_records = stage(
            select_preferred_records(
                preferred_records.unionByName(existing_records), "dedup_key"
            ),
            "winners",
        )
    kept_keys = select_preferred_records(preferred_records, "work_id").select(
        "dedup_key", lit(True).alias("is_kept")
    )
    with commit_log.commit(is_base=snapshot is None) as commit:
        _write(
            commit,
            preferred_records.join(kept_keys, "dedup_key", "left").fillna(
                {"is_kept": False}
            ),
            incoming.totals["rows"],
        )
    if to_compact := commit_log.snapshot().due_for_folding():
        with commit_log.commit(folding=to_compact) as commit:
            _write(commit, _stored(to_compact), _stored(to_compact).count())


def _write(commit: Commit, records: DataFrame, row_count: int) -> None:
    num_folders = max(1, math.ceil(row_count / _RECORDS_PER_FOLDER))
    run_in_parallel(
        commit.spark,
        lambda: commit.write("records", records, col("work_id"), num_folders),
        lambda: commit.write(
            "holders",
            records.select("dedup_key", "work_id"),
            col("dedup_key"),
            num_folders,
        ),
    )


def _stored(snapshot: Snapshot, work_ids: DataFrame | None = None) -> DataFrame:
    return snapshot.current(
        "records", _RECORDS_SCHEMA, "dedup_key", "holders", work_ids
    )
