"""Queries that transform raw records into curated tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from citelake import files, scratch
from citelake.config import LinkSettings
from citelake.operators import curation, linking, merging, people, quality
from citelake.operators.relational import union_all
from citelake.plans import curation as jobs
from citelake.queries.common import (
    publish_scratch_copy,
    read_works,
    make_scratch_config,
)
from citelake.queries.ingestion import land_raw_tables
from citelake.schemas import PUBLISHED_TABLES
from citelake.sources.tables import (
    load_tables,
    read_raw_tables,
    read_table,
    swap_tables,
    write_tables,
)


def curate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw tables in a raw zone, run the curation job and return the resulting works table."""
    config = make_scratch_config(spark)
    land_raw_tables(spark, data_dir, config.folders.raw)
    jobs.run_curation(spark, config)
    return read_works(spark, config.folders.processed)


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize records from all sources to a common schema with a stable work ID, without deduplicating."""
    return curation.normalize_records(read_raw_tables(spark, data_dir))


def dedup_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate records by DOI and return the surviving record of each group."""
    groups = curation.duplicate_groups(normalize_records(spark, data_dir))
    return groups.select(
        "dedup_key",
        "work_id",
        "source_id",
        "title",
        "doi",
        "ingested_at",
        "copies",
        "members",
    )


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per duplicate group member, which scales to a DOI shared by millions of records."""
    return curation.duplicate_members(normalize_records(spark, data_dir))


def link_works_without_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each deduplicated work to its canonical version, matching on title, authors and year."""
    return linking.link_works(_read_deduplicated_works(spark, data_dir))


def build_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the authors table from the deduplicated works."""
    return curation.build_authors(_read_deduplicated_works(spark, data_dir))


def build_work_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between deduplicated works and their authors, including author position."""
    return curation.build_work_authors(_read_deduplicated_works(spark, data_dir))


def build_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the venues table from the deduplicated works."""
    return curation.build_venues(_read_deduplicated_works(spark, data_dir))


def resolve_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve references to citation edges between the deduplicated works."""
    references = _read_deduplicated_works(spark, data_dir).select(
        "work_id", "source_id", "referenced_works"
    )
    return curation.resolve_citations(scratch.stage(references, "survivors"))


def linked_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citations between canonical works, so a preprint and its published version are counted together."""
    works = scratch.stage(
        _read_deduplicated_works(spark, data_dir).drop("abstract"), "survivors"
    )
    return linking.build_canonical_citations(works, linking.link_works(works))


def merge_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw tables into the existing works and return each resulting work with its change type."""
    target_dir = scratch.new_folder(spark, "processed")
    existing = read_works(spark, data_dir)
    incoming = scratch.stage(
        curation.build_works(_read_deduplicated_works(spark, data_dir)), "harvested"
    )
    outcomes = scratch.stage(
        merging.compute_merge_outcomes(existing, incoming), "outcomes"
    )
    swap_tables(
        spark, {"works": merging.merge_works(existing, incoming, outcomes)}, target_dir
    )
    merged = read_works(spark, target_dir).join(
        outcomes.select("work_id", "change"), "work_id"
    )
    return merged.select("work_id", "source_id", "source", "title", "doi", "change")


def merge_harvest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw tables into a copy of the corpus and union its authorships, authors, venues and citations."""
    config = publish_scratch_copy(spark, data_dir)
    jobs.run_merge(spark, config, read_raw_tables(spark, data_dir))
    column_renames = {
        "venues": {"name": "venue_name"},
        "citations": {"citing_work_id": "work_id"},
    }

    def read_tagged_table(name: str) -> DataFrame:
        df = read_table(spark, config.folders.processed, name).withColumnsRenamed(
            column_renames.get(name, {})
        )
        return df.withColumn("table_name", lit(name))

    return union_all(
        map(read_tagged_table, ("work_authors", "authors", "venues", "citations"))
    ).select(
        "table_name",
        "work_id",
        "position",
        "author_id",
        "name",
        "affiliation",
        "venue_name",
        "venue_id",
        "cited_work_id",
    )


def merge_linked_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw tables into a copy of the corpus with record linkage enabled, keeping one work per paper.

    Each row has the work's ``change`` type, its number of ``versions`` and their combined ``citation_count``.
    """
    config = replace(
        publish_scratch_copy(spark, data_dir), linking=LinkSettings(in_curation=True)
    )
    outcomes = jobs.run_merge(spark, config, read_raw_tables(spark, data_dir)).outcomes
    links, citations = (
        read_table(spark, config.folders.processed, name)
        for name in ("work_links", "citations")
    )
    counts = citations.groupBy(col("cited_work_id").alias("work_id")).agg(
        count("*").alias("citation_count")
    )
    papers = (
        outcomes.join(links, "work_id")
        .join(counts, "work_id", "left")
        .fillna({"citation_count": 0})
    )
    return papers.select(
        "work_id",
        "source_id",
        "change",
        col("group_size").alias("versions"),
        "citation_count",
    )


def disambiguate_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each authorship of the deduplicated works to a person, using ORCID and affiliation."""
    return people.resolve_people(
        people.explode_credits(
            people.build_works_with_credits(read_raw_tables(spark, data_dir))
        )
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the harvest's missing-value and duplicate rates against their thresholds."""
    return quality.build_quality_report(normalize_records(spark, data_dir))


def publish_and_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the corpus twice to exercise overwriting, then load the tables as views and summarize each one."""
    folder = scratch.new_folder(spark, "published")
    corpus = {
        name: read_table(spark, data_dir, name)
        for name in ("works", "authors", "work_authors", "citations")
    }
    write_tables(spark, corpus, folder)
    write_tables(spark, corpus, folder)

    def summarize_table(name: str) -> DataFrame:
        view = spark.table(name)
        num_partitions = sum(
            entry.startswith("year=")
            for entry in files.list_names(spark, files.join(folder, name))
        )
        return view.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(view.columns)).alias("column_count"),
            lit(num_partitions if name == "works" else None)
            .cast("int")
            .alias("year_partitions"),
        )

    table_names = spark.range(1).select(
        explode(lit(list(PUBLISHED_TABLES))).alias("table_name")
    )
    return table_names.join(
        union_all(map(summarize_table, load_tables(spark, folder))),
        "table_name",
        "left",
    ).select(
        "table_name",
        col("row_count").isNotNull().alias("loaded"),
        "row_count",
        "column_count",
        "year_partitions",
    )


def _read_deduplicated_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.dedup_works(normalize_records(spark, data_dir))
