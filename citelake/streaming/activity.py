"""Streaming counts of updates per field and day, handling late and duplicate events with bounded state.

Once the watermark passes a day, Spark evicts that day's deduplication and aggregation state and drops any
late events for it. To catch those, every event is also emitted through a stateless branch, and any
(day, field) cell that received events but no updated count is recomputed from the landing files.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    date_from_unix_date,
    lit,
    unix_date,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from citelake import scratch
from citelake.functions.dates import utc_date, utc_midnight
from citelake.functions.identifiers import bare_doi
from citelake.operators.relational import union_all
from citelake.sources.commits import CommitLog
from citelake.sources.tables import read_table
from citelake.streaming.landing import read_landing, start

log = logging.getLogger(__name__)

_ACTIVITY_SCHEMA = "cell string, day date, primary_field string, updates bigint, with_doi bigint, last_update_id bigint"


def field_activity(updates: DataFrame, patience: str | None = None) -> DataFrame:
    """Count distinct updates per UTC ``day`` of ``sent_at`` and ``primary_field``, for batch or streaming input.

    ``patience`` is the watermark delay, such as "3 days". A stream keeps state only for days within it of the latest day.
    """
    has_doi = bare_doi("doi").isNotNull().alias("has_doi")
    # Truncate event time to the day so that a day's deduplication and aggregation state are evicted together.
    events = updates.select(
        "update_id",
        "primary_field",
        has_doi,
        utc_midnight(utc_date("sent_at")).alias("sent_on"),
    )
    events = events.withWatermark("sent_on", patience) if patience else events
    grouped = events.dropDuplicates(["update_id", "sent_on"]).groupBy(
        window("sent_on", "1 day"), "primary_field"
    )
    counts = grouped.agg(
        count("*").alias("updates"),
        count_if("has_doi").alias("with_doi"),
        F.max("update_id").alias("last_update_id"),
    )
    return counts.select(utc_date("window.start").alias("day"), *counts.columns[1:])


def start_activity(
    spark: SparkSession,
    landing: str,
    folder: str,
    checkpoint: str,
    interval: str | None = None,
    patience: str = "3 days",
) -> StreamingQuery:
    """Start a stream that maintains :func:`field_activity` for all landed ``work_updates`` in ``folder``.

    The watermark delay ``patience`` does not affect the counts. A longer delay needs more state, a shorter one more recomputation.
    """
    commit_log = CommitLog(spark, folder)
    updates = read_landing(spark, landing, "work_updates")

    def write_batch(batch_df: DataFrame) -> None:
        staged = scratch.StagedTable(
            _with_cell_key(batch_df), "activity", rows=count("*")
        )
        if not staged.totals["rows"]:
            return
        counts, event_keys = (
            staged.read(spark).filter(f"updates IS {null_check}")
            for null_check in ("NOT NULL", "NULL")
        )
        cells_to_recount = (
            event_keys.select("cell", "day")
            .distinct()
            .join(counts, "cell", "left_anti")
        )
        with commit_log.commit(is_base=commit_log.snapshot() is None) as commit:
            commit.write(
                "activity",
                union_all([counts, *_recount_cells(cells_to_recount, landing)]),
            )
        if to_compact := commit_log.snapshot().due_for_folding():
            with commit_log.commit(folding=to_compact) as commit:
                commit.write(
                    "activity", to_compact.current("activity", _ACTIVITY_SCHEMA, "cell")
                )

    event_keys = updates.select(utc_date("sent_at").alias("day"), "primary_field")
    return start(
        union_all([field_activity(updates, patience), event_keys]),
        write_batch,
        checkpoint,
        interval,
        "update",
    )


def read_activity(spark: SparkSession, folder: str) -> DataFrame:
    snapshot = CommitLog(spark, folder).snapshot()
    activity = (
        snapshot.current("activity", _ACTIVITY_SCHEMA, "cell")
        if snapshot
        else spark.read.schema(_ACTIVITY_SCHEMA).parquet()
    )
    return activity.drop("cell")


def _recount_cells(cells: DataFrame, landing: str) -> list[DataFrame]:
    """Recompute the cells' counts from the landing files. Predicate pushdown skips Parquet files outside the date range."""
    spark = cells.sparkSession
    epoch_day = unix_date("day")
    staged = scratch.StagedTable(
        cells,
        "late-cells",
        cells=count("day"),
        begin=F.min(epoch_day),
        end=F.max(epoch_day) + 1,
    )
    if not staged.totals["cells"]:
        return []
    log.info(
        "%d daily counts had late or repeated updates and are made anew",
        staged.totals["cells"],
    )
    start_time, end_time = (
        utc_midnight(date_from_unix_date(lit(staged.totals[bound])))
        for bound in ("begin", "end")
    )
    updates = read_table(spark, landing, "work_updates").filter(
        (col("sent_at") >= start_time) & (col("sent_at") < end_time)
    )
    affected_updates = _with_cell_key(
        updates.withColumn("day", utc_date("sent_at"))
    ).join(staged.read(spark), "cell", "left_semi")
    return [_with_cell_key(field_activity(affected_updates))]


def _with_cell_key(df: DataFrame) -> DataFrame:
    """Add ``cell``, a composite key of day and field that distinguishes a null field from an empty one."""
    return df.withColumn("cell", concat_ws("/", unix_date("day"), "primary_field"))
