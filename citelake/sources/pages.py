"""Parse provider responses, one per row, into raw records. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, size, struct

from citelake.functions.dates import utc_date
from citelake.operators.relational import with_column_computed_once
from citelake.schemas import ID_COLUMN
from citelake.sources import arxiv, openalex, pubmed
from citelake.sources.raw_zone import add_ingestion_metadata

# Each parser module defines how to split a page into entries and extract an entry's id and fields.
_PARSERS = {"arxiv": arxiv, "pubmed": pubmed, "openalex": openalex}


def parse_pages(pages: DataFrame, source: str, ids_only: bool = False) -> DataFrame:
    """Return one row per page of the source, with its ``records``, ``record_count`` and any ``error``.

    A failed page has no records. Entries without an id are dropped, but still count towards ``entry_no``.
    Set ``ids_only`` to skip extracting the other fields when only record counts are needed.
    """
    parser = _PARSERS[source]

    def build_record(entry: Column, entry_no: Column) -> Column:
        fields = {"entry_no": entry_no, ID_COLUMN[source]: parser.record_id(entry)}
        fields |= {} if ids_only else parser.record_fields(entry)
        return struct(*(value.alias(name) for name, value in fields.items()))

    with_entries = parser.split_pages(
        pages.filter(col("source") == source), build_record
    )
    return with_column_computed_once(
        with_entries,
        "records",
        F.filter("entries", lambda r: r[ID_COLUMN[source]].isNotNull()),
    ).select(
        "page_id",
        "source",
        "batch_id",
        "fetched_at",
        utc_date("fetched_at").alias("ingest_date"),
        "error",
        size("records").alias("record_count"),
        "records",
    )


def explode_records(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per record, with the page columns first."""
    # A non-outer generator would make Catalyst add a filter that builds all records a second time.
    exploded = parsed_pages.select(
        "page_id",
        "source",
        "batch_id",
        "fetched_at",
        "ingest_date",
        inline_outer("records"),
    )
    return exploded.filter(col("entry_no").isNotNull())


def to_raw_records(parsed_pages: DataFrame) -> DataFrame:
    """Convert parsed pages to raw zone records with ingestion metadata and provenance columns."""
    records = add_ingestion_metadata(
        explode_records(parsed_pages), col("source"), col("batch_id"), col("fetched_at")
    )
    provenance_renames = {"page_id": "_page_id", "entry_no": "_entry_no"}
    return records.drop(
        "source", "batch_id", "fetched_at", "ingest_date"
    ).withColumnsRenamed(provenance_renames)
