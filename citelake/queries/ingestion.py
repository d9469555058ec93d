"""Queries for ingesting harvested pages and inspecting the raw zone."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    posexplode,
    substring,
    substring_index,
    when,
)

from citelake import scratch
from citelake.functions.identifiers import null_if_empty
from citelake.functions.numbers import total
from citelake.operators import quality, selection
from citelake.operators.relational import union_all
from citelake.operators.selection import SelectionCriteria
from citelake.plans.ingestion import IngestionRun, add_harvest, run_ingestion
from citelake.queries.common import read_works, make_scratch_config
from citelake.schemas import ID_COLUMN, SOURCES
from citelake.session import run_in_parallel
from citelake.sources import openalex, raw_zone
from citelake.sources.pages import parse_pages
from citelake.sources.tables import read_raw_tables, read_balanced, read_table


def ingest_arxiv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the arXiv feed pages into a raw zone and return the parsed records."""
    records = _ingest(spark, data_dir, "arxiv").records("arxiv")
    return _select_record_columns(
        records, "page_id", "entry_no", "batch_id", "ingest_date"
    )


def ingest_pubmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the PubMed article sets into a raw zone and return the parsed records."""
    return _select_record_columns(
        _ingest(spark, data_dir, "pubmed").records("pubmed"), "page_id", "entry_no"
    )


def ingest_openalex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the OpenAlex result pages into a raw zone and return the parsed records with reconstructed abstracts."""
    return _select_record_columns(
        _ingest(spark, data_dir, "openalex").records("openalex"), "page_id", "entry_no"
    )


def ingest_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pages from all sources and return the run summary."""
    return _ingest(spark, data_dir).summary()


def failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the harvested pages that must be refetched, with the error for each."""
    pages = read_balanced(spark, data_dir, "harvest_pages")
    parsed_pages = union_all(
        parse_pages(pages, source, ids_only=True).drop("records") for source in SOURCES
    )
    return parsed_pages.filter(col("error").isNotNull()).select(
        "page_id", "source", "batch_id", "ingest_date", "error"
    )


def reconstruct_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the abstract of each OpenAlex result from its inverted index."""
    pages = openalex.split_pages(
        read_balanced(spark, data_dir, "harvest_pages").filter(
            col("source") == "openalex"
        )
    )
    indexes = pages.select(
        "page_id",
        posexplode("entries.abstract_inverted_index").alias("entry_no", "index"),
    )
    return openalex.reconstruct_abstracts(indexes, "index").drop("index")


def select_corpus(
    spark: SparkSession, data_dir: str, study: Mapping[str, Mapping] | None = None
) -> DataFrame:
    """Filter raw records by the per-source criteria in ``study``. Select all records by default."""
    criteria = {
        source: SelectionCriteria(**opts)
        for source, opts in (study or dict.fromkeys(SOURCES, {})).items()
    }
    return selection.select_corpus(read_raw_tables(spark, data_dir), criteria)


def year_balanced_sample(
    spark: SparkSession, data_dir: str, size: int = 200
) -> DataFrame:
    """Sample works from each source, stratified by year."""
    sample = selection.sample_stratified_by_year(read_works(spark, data_dir), size)
    return sample.select(
        "work_id", "source", "year", "bin_start", "bin_end", "quota", "available"
    )


def write_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw tables to a raw zone, then read them back and return per-batch statistics."""
    zone = scratch.new_folder(spark, "raw")
    land_raw_tables(spark, data_dir, zone)
    return group_raw_zone_by_batch(spark, zone).agg(
        count("*").alias("records"),
        total("author_slots").alias("author_slots"),
        total(length("abstract")).alias("abstract_chars"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )


def append_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pages, append the raw tables to the same zone twice, and count each harvest's records per batch."""
    config = make_scratch_config(spark, harvest=data_dir)
    run_ingestion(spark, config).raise_for_failures()
    for _ in range(2):
        add_harvest(spark, read_raw_tables(spark, data_dir), config.folders.raw)
    # Only records parsed from a page have a _page_id, which distinguishes the two harvests.
    return group_raw_zone_by_batch(spark, config.folders.raw).agg(
        count("_page_id").alias("first_records"),
        count_if(isnull("_page_id")).alias("second_records"),
        count_distinct(null_if_empty(col("record_id"))).alias("distinct_ids"),
    )


def read_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each raw line, with the main record fields populated for valid lines."""
    lines = read_table(spark, data_dir, "raw_lines")

    def parse_source_lines(source: str) -> DataFrame:
        valid_record = when(col("status") == "ok", col("record"))
        return _classify_source_lines(lines, source).select(
            "file_path",
            "line_no",
            "source",
            "status",
            valid_record[ID_COLUMN[source]].alias("record_id"),
            valid_record["title"].alias("title"),
            valid_record["doi"].alias("doi"),
            valid_record["_ingested_at"].alias("ingested_at"),
            array_size(valid_record["authors"]).alias("author_count"),
        )

    return union_all(map(parse_source_lines, SOURCES))


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that are corrupt or missing an ID, with their text and rejection reason."""
    lines = read_table(spark, data_dir, "raw_lines")
    return union_all(
        raw_zone.rejected_lines(_classify_source_lines(lines, source))
        for source in SOURCES
    )


def raw_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw zone's file, partition and line counts and uncompressed size per source."""
    return raw_zone.zone_stats(
        raw_zone.summarize_line_files(read_table(spark, data_dir, "raw_lines"))
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all ingested records, per source and in total."""
    return quality.ingest_summary(read_raw_tables(spark, data_dir))


def land_raw_tables(spark: SparkSession, data_dir: str, zone: str) -> None:
    """Commit each source's raw table to the raw zone."""
    tables = read_raw_tables(spark, data_dir)
    run_in_parallel(
        spark,
        *(
            partial(raw_zone.write_raw_zone, df, zone, source)
            for source, df in tables.items()
        )
    )


def group_raw_zone_by_batch(spark: SparkSession, zone: str) -> GroupedData:
    """Group raw zone records, including those missing an ID, by source, ingest date and batch."""

    def read_source_records(source: str) -> DataFrame:
        lines = raw_zone.classify_lines(
            raw_zone.read_lines(spark, zone, source), source
        )
        return lines.filter(col("status").isin("ok", "no_id")).select(
            "source",
            substring("record._ingested_at", 1, 10).alias("ingest_date"),
            col("record._batch_id").alias("batch_id"),
            col("record")[ID_COLUMN[source]].alias("record_id"),
            array_size("record.authors").alias("author_slots"),
            "record.abstract",
            "record._ingested_at",
            "record._page_id",
        )

    source_dfs = run_in_parallel(
        spark, *(partial(read_source_records, source) for source in SOURCES)
    )
    return union_all(source_dfs).groupBy("source", "ingest_date", "batch_id")


def _ingest(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> IngestionRun:
    return run_ingestion(
        spark, make_scratch_config(spark, harvest=data_dir), source
    ).raise_for_failures()


def _select_record_columns(records: DataFrame, *metadata_columns: str) -> DataFrame:
    record_columns = records.columns[records.columns.index("entry_no") + 1 :]
    return records.select(*metadata_columns, *record_columns)


def _classify_source_lines(lines: DataFrame, source: str) -> DataFrame:
    source_lines = lines.filter(substring_index("file_path", "/", 1) == source)
    return raw_zone.classify_lines(
        source_lines, source, finished=raw_zone.FINISHED_NDJSON_PATTERN
    )
