"""Incremental search index maintenance from a stream of updates that may be late or duplicated."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from citelake.sources.index_store import IndexStore
from citelake.streaming.landing import read_landing, start


def start_index_updates(
    spark: SparkSession,
    landing: str,
    index_folder: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts incoming ``work_updates`` files into an existing index.

    Each document stores its version, so the stream is stateless and handles arbitrarily late updates.
    """
    updates = read_landing(spark, landing, "work_updates")
    return start(updates, IndexStore(spark, index_folder).upsert, checkpoint, interval)
