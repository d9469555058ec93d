"""Curation job: build the works, authors, work_authors, venues and citations tables from the raw zone."""

import logging
from collections.abc import Mapping, Sequence
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from citelake import scratch
from citelake.config import Config
from citelake.functions.dates import format_utc_timestamp
from citelake.functions.identifiers import short_hash
from citelake.operators import curation, linking, merging
from citelake.operators.linked_merging import merge_linked_corpus
from citelake.operators.relational import union_all
from citelake.plans.ingestion import add_harvest
from citelake.schemas import SOURCES
from citelake.session import run_in_parallel
from citelake.sources import raw_zone
from citelake.sources.tables import (
    read_optional_table,
    read_table,
    swap_tables,
    write_tables,
)

log = logging.getLogger(__name__)

_CHANGE_TYPES = ("kept", "updated", "inserted")


@dataclass(frozen=True)
class CurationReport:
    """Valid record counts per source and row counts per written table."""

    records: dict[str, int]
    tables: dict[str, int]


@dataclass(frozen=True)
class MergeReport:
    """Work counts per change type, row counts per written table, and each remaining work's ``change``."""

    changes: dict[str, int]
    tables: dict[str, int]
    outcomes: DataFrame


def run_curation(spark: SparkSession, config: Config) -> CurationReport:
    """Overwrite the five curated tables, the works' reference lists, and the ``quarantine`` table of rejected lines."""
    with scratch.scope(spark):
        records, rejected, record_counts = _read_raw_zone(
            spark, config.folders.raw, config.sources
        )
        deduped = scratch.stage(curation.dedup_works(records), "survivors")
        linking_enabled = config.linking.in_curation
        tables = (
            linking.build_linked_tables(deduped, config.linking)
            if linking_enabled
            else curation.build_curated_tables(deduped)
        )
        tables["quarantine"] = rejected
        report = CurationReport(
            record_counts, write_tables(spark, tables, config.folders.processed)
        )
    log.info("curated %s into %s", report.records, report.tables)
    return report


def run_linking(spark: SparkSession, config: Config) -> dict[str, int]:
    """Overwrite ``work_links``, which maps each work in the raw zone to the canonical work for its paper."""
    with scratch.scope(spark):
        records, _, _ = _read_raw_zone(spark, config.folders.raw, config.sources)
        links = linking.link_works(curation.dedup_works(records), config.linking)
        return write_tables(spark, {"work_links": links}, config.folders.processed)


def read_harvest(
    spark: SparkSession, raw_folder: str, sources: Sequence[str] = SOURCES
) -> dict[str, DataFrame]:
    """Read each source's valid records from a raw zone.

    Records without ingestion metadata get their own batch ID and, to keep reads deterministic, the zone's
    latest file modification time.
    """
    last_modified_at = (
        raw_zone.list_data_files(spark, raw_folder)
        .agg(format_utc_timestamp(F.max("modified_at")))
        .first()[0]
    )
    metadata_cols = {
        "_ingested_at": coalesce("_ingested_at", lit(last_modified_at)),
        "_batch_id": coalesce("_batch_id", short_hash(lit(raw_folder))),
    }
    return {
        source: raw_zone.read_raw_zone(spark, raw_folder, source).withColumns(
            metadata_cols
        )
        for source in sources
    }


def run_merge(
    spark: SparkSession,
    config: Config,
    harvest: Mapping[str, DataFrame],
    harvest_name: str | None = None,
) -> MergeReport:
    """Merge each provider's raw records into the curated tables, without reading the existing raw zone.

    The records are first added to the raw zone by :func:`~citelake.plans.ingestion.add_harvest`, so that a
    later full curation includes them. The tables are then swapped atomically. Merging the same harvest
    again is a no-op. Only ``works`` must already exist; any other missing table is treated as empty.
    With ``linking.in_curation``, works are deduplicated to one per paper, as in a full curation.
    """
    folder = config.folders.processed
    observation = Observation()
    outer_context = copy_context()
    optional_tables = (
        "authors",
        "work_authors",
        "citations",
        "work_references",
        "work_versions",
    )
    existing_tables = {
        name: read_optional_table(spark, folder, name) for name in optional_tables
    }
    existing_tables["works"] = read_table(spark, folder, "works")
    initial_work_count = existing_tables["works"].count()

    def dedup_harvest() -> DataFrame:
        return scratch.stage(
            curation.dedup_works_with_prefilter(curation.normalize_records(harvest)),
            "harvested",
            compact=True,
        )

    def stage_outcomes(outcomes: DataFrame) -> DataFrame:
        """Count the outcomes while staging them in the outer scope, so they outlive the merge's other scratch tables."""
        count_exprs = (
            count_if(col("change") == change).alias(change) for change in _CHANGE_TYPES
        )
        observed = outcomes.observe(
            observation,
            *count_exprs,
            count_if(curation.has_unprefixed_source_id()).alias("unprefixed")
        )
        return outer_context.run(
            scratch.stage_result, spark, "outcomes", lambda: observed
        )

    with scratch.scope(spark):
        write_harvest = partial(
            add_harvest, spark, harvest, config.folders.raw, harvest_name
        )
        incoming, _ = run_in_parallel(spark, dedup_harvest, write_harvest)
        if config.linking.in_curation:
            merged_tables, outcomes = merge_linked_corpus(
                existing_tables, incoming, config.linking
            )
            outcomes = stage_outcomes(outcomes)
        else:
            outcomes = stage_outcomes(
                merging.compute_merge_outcomes(existing_tables["works"], incoming)
            )
            merged_tables = merging.merge_corpus(
                existing_tables, incoming, outcomes, observation.get["unprefixed"]
            )
        row_counts = swap_tables(spark, merged_tables, folder)

    change_counts = {change: observation.get[change] for change in _CHANGE_TYPES}
    change_counts["displaced"] = (
        initial_work_count - change_counts["kept"] - change_counts["updated"]
    )
    log.info("merged %s into %s", change_counts, row_counts)
    return MergeReport(change_counts, row_counts, outcomes.select("work_id", "change"))


def _read_raw_zone(
    spark: SparkSession, folder: str, sources: Sequence[str]
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Return normalised records, rejected lines and record counts, decompressing and parsing the zone only once."""
    is_valid = col("status") == "ok"

    def read_normalized(source: str) -> DataFrame:
        classified = raw_zone.classify_lines(
            raw_zone.read_lines(spark, folder, source), source
        )
        quarantine_cols = (
            when(~is_valid, col(name)).alias(name) for name in ("file_path", "line")
        )
        records = classified.select("record.*", "status", *quarantine_cols)
        return curation.normalize_source(records, source, "status", "file_path", "line")

    count_exprs = {
        source: count_if(is_valid & (col("source") == source)) for source in sources
    }
    source_dfs = run_in_parallel(
        spark, *(partial(read_normalized, source) for source in sources)
    )
    staged = scratch.StagedTable(union_all(source_dfs), "records", **count_exprs)
    lines = staged.read(spark)
    return (
        lines.filter(is_valid).drop("status", "file_path", "line"),
        raw_zone.rejected_lines(lines),
        staged.totals,
    )
