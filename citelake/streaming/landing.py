"""Parquet landing zone source and the ``foreachBatch`` runner shared by all streaming jobs."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from citelake import files, scratch
from citelake.schemas import TABLES
from citelake.session import run_in_parallel

# Process a backlog in micro-batches of about this size, so that a failure reprocesses only one of them.
_MAX_BYTES_PER_BATCH = 256 * 2**30


def read_landing(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Stream the files that arrive in ``<landing>/<table>``, regardless of file age."""
    folder = files.join(landing, table)
    files.make_folder(spark, folder)
    options = {"maxBytesPerTrigger": _MAX_BYTES_PER_BATCH, "maxFileAge": "36500d"}
    return spark.readStream.schema(TABLES[table]).options(**options).parquet(folder)


def start(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``batch_handler``, which must be idempotent because a batch may be replayed after a crash.

    With a trigger ``interval`` such as "5 minutes" the query keeps running; otherwise it processes the available data and stops.
    """

    def handle_batch(batch_df: DataFrame, _: int) -> None:
        with scratch.scope(batch_df.sparkSession):
            batch_handler(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(handle_batch).start()


def backfill(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    landing: str,
    start_job: Callable[[], StreamingQuery],
    num_chunks: int = 2,
) -> None:
    """Replay stored tables through a streaming job in chunks, restarting the job for each chunk.

    Every row is delivered, but in arbitrary order; the jobs are order-independent.
    """

    def write_chunk(table: str, chunk_index: int) -> None:
        df = tables[table]
        chunk_df = df.filter(
            pmod(xxhash64(*df.columns), lit(num_chunks)) == chunk_index
        )
        chunk_df.write.parquet(files.join(landing, table), mode="append")

    for chunk_index in range(num_chunks):
        run_in_parallel(
            spark, *(partial(write_chunk, table, chunk_index) for table in tables)
        )
        start_job().awaitTermination()
