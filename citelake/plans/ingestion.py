"""Ingestion job: parse provider pages and write their records to the raw zone."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from citelake import files
from citelake.config import Config
from citelake.functions.numbers import total
from citelake.operators.quality import aggregate_with_total
from citelake.operators.relational import union_all
from citelake.scratch import StagedTable, stage
from citelake.session import run_in_parallel
from citelake.sources.pages import explode_records, parse_pages, to_raw_records
from citelake.sources.raw_zone import write_raw_zone
from citelake.sources.tables import read_balanced

log = logging.getLogger(__name__)

_PAGE_LOG_SCHEMA = """
    page_id bigint, source string, batch_id string, fetched_at timestamp, ingest_date date, error string,
    record_count int, reference_count bigint"""


@dataclass(frozen=True)
class IngestionRun:
    """Result of an ingestion run: parsed pages for each successful source and the exception for each failed one."""

    spark: SparkSession
    parsed: dict[str, DataFrame]
    failures: dict[str, Exception]

    def raise_for_failures(self) -> "IngestionRun":
        if self.failures:
            raise ExceptionGroup(
                f"ingestion failed for {', '.join(self.failures)}",
                list(self.failures.values()),
            )
        return self

    def records(self, source: str) -> DataFrame:
        """Return all records extracted for a source, including those from pages superseded by a later fetch."""
        return explode_records(self.parsed[source])

    def failed_pages(self) -> DataFrame:
        failed = self._pages().filter(col("error").isNotNull())
        return failed.select("source", "page_id", "batch_id", "ingest_date", "error")

    def summary(self) -> DataFrame:
        """Count pages, failed pages, batches, records and references, per source and in total."""
        sources = self.spark.range(1).select(
            explode(lit([*self.parsed, *self.failures])).alias("source")
        )
        return aggregate_with_total(
            union_all([self._pages(), sources]),
            pages=count("page_id"),
            errors=count("error"),
            batches=count_if(col("record_count") > 0),
            records=total("record_count"),
            reference_count=total("reference_count"),
        )

    def _pages(self) -> DataFrame:
        empty_log = self.spark.createDataFrame([], _PAGE_LOG_SCHEMA).limit(0)
        return union_all([empty_log, *map(_build_log_entries, self.parsed.values())])


def run_ingestion(
    spark: SparkSession,
    config: Config,
    source: str | None = None,
    also_into: Sequence[str] = (),
) -> IngestionRun:
    """Ingest the ``harvest_pages`` table into the raw zone, for the given source or all enabled sources.

    Pages are parsed only once, even if ``also_into`` lists additional zones to write to.
    """
    pages = read_balanced(spark, config.folders.harvest, "harvest_pages")
    return ingest_pages(
        pages, config.folders.raw, [source] if source else config.sources, also_into
    )


def ingest_pages(
    pages: DataFrame,
    raw_folder: str,
    sources: Sequence[str],
    also_into: Sequence[str] = (),
) -> IngestionRun:
    """Ingest the sources in parallel. A failed source is recorded in the result and doesn't stop the others."""

    def try_ingest(source: str) -> DataFrame | Exception:
        try:
            return land_pages(pages, raw_folder, source, also_into)
        except Exception as error:
            log.exception("could not ingest %s", source)
            return error

    results = dict(
        zip(
            sources,
            run_in_parallel(
                pages.sparkSession, *(partial(try_ingest, source) for source in sources)
            ),
        )
    )
    failures = {
        source: result
        for source, result in results.items()
        if isinstance(result, Exception)
    }
    successes = {
        source: result for source, result in results.items() if source not in failures
    }
    return IngestionRun(pages.sparkSession, successes, failures)


def land_pages(
    pages: DataFrame, raw_folder: str, source: str, also_into: Sequence[str] = ()
) -> DataFrame:
    """Parse a source's pages, write each batch's latest non-empty page to the raw zone, and return the parsed pages.

    Pages are first appended to the zone's page log, which determines each batch's latest page across
    all runs. Late-arriving pages therefore can't overwrite a newer fetch, and reruns are idempotent.
    """
    spark = pages.sparkSession
    agg_exprs = {
        "pages": count("*"),
        "failed": count("error"),
        "first_day": F.min("ingest_date"),
    }
    with_row_ids = parse_pages(pages, source).withColumn(
        "row_no", monotonically_increasing_id()
    )
    staged = StagedTable(with_row_ids, f"{source}-pages", **agg_exprs)
    parsed = staged.read(spark)
    if staged.totals["failed"]:
        log.warning(
            "%d %s pages failed; see the page log", staged.totals["failed"], source
        )
    if staged.totals["pages"]:
        for zone in (raw_folder, *also_into):
            _land_latest_pages(parsed, zone, source, staged.totals["first_day"])
    return parsed.drop("row_no")


def add_harvest(
    spark: SparkSession,
    harvest: Mapping[str, DataFrame],
    raw_folder: str,
    name: str | None = None,
) -> None:
    """Add each provider's records, which must have ingestion metadata, to an existing raw zone.

    A batch overwrites only its previous version under the same ``name``; other data with the same batch ID
    is preserved. Without a name, one is derived from each provider's record content, so redelivering the
    same records is idempotent and different records are appended.
    """

    def write_source(source: str, records: DataFrame) -> None:
        write_raw_zone(records, raw_folder, source, harvest=name or None)

    run_in_parallel(
        spark,
        *(
            partial(write_source, source, records)
            for source, records in harvest.items()
        ),
    )


def read_page_log(spark: SparkSession, raw_folder: str, source: str) -> DataFrame:
    """Read the page log, which has one row per page processing attempt with its record count or error."""
    return spark.read.schema(_PAGE_LOG_SCHEMA).parquet(
        _get_page_log_folder(raw_folder, source)
    )


def _land_latest_pages(
    parsed: DataFrame, raw_folder: str, source: str, first_day: date
) -> None:
    """Append to the page log and write each batch's latest page to the raw zone.

    Superseded and duplicate pages are anti-joined by ID, which avoids shuffling records when there are few of them.
    """
    _build_log_entries(parsed.drop("row_no")).write.parquet(
        _get_page_log_folder(raw_folder, source), mode="append"
    )
    latest_pages = (
        read_page_log(parsed.sparkSession, raw_folder, source)
        .filter((col("ingest_date") >= first_day) & (col("record_count") > 0))
        .groupBy("ingest_date", "batch_id")
        .agg(F.max(struct("fetched_at", "page_id")).alias("latest"))
        .select("batch_id", "latest.*")
    )
    deduped_pages = parsed.groupBy(latest_pages.columns).agg(
        F.min("row_no").alias("row_no")
    )
    rows_to_keep = deduped_pages.join(latest_pages, latest_pages.columns)
    rows_to_drop = stage(
        parsed.select("row_no").join(rows_to_keep, "row_no", "left_anti"),
        "superseded-pages",
    )
    write_raw_zone(
        to_raw_records(parsed.join(rows_to_drop, "row_no", "left_anti")),
        raw_folder,
        source,
    )


def _get_page_log_folder(raw_folder: str, source: str) -> str:
    return files.join(raw_folder, "page_log", source)


def _build_log_entries(parsed: DataFrame) -> DataFrame:
    has_references = (
        "referenced_works" in parsed.schema["records"].dataType.elementType.names
    )
    reference_count = (
        size(flatten("records.referenced_works")) if has_references else lit(0)
    )
    return parsed.withColumn("reference_count", reference_count.cast("bigint")).drop(
        "records"
    )
