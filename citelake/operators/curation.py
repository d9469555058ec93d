"""Normalize and deduplicate source records into the works, authors, venues and citations tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    year,
)

from citelake.functions.arrays import head
from citelake.functions.dates import parse_date_prefix
from citelake.functions.identifiers import bare_doi, name_id, short_hash
from citelake.operators.relational import (
    BloomKeyFilter,
    first_per_group,
    union_all,
    filter_not_null,
)
from citelake.schemas import ID_COLUMN
from citelake.scratch import StagedTable

WORK_COLUMNS = (
    "work_id",
    "source_id",
    "source",
    "title",
    "abstract",
    "fields",
    "primary_field",
    "pub_date",
    "year",
    "doi",
    "venue_id",
    "venue_name",
)

# Only this source provides reference lists, so its records take priority during deduplication.
PREFERRED_SOURCE = "openalex"

_ID_PREFIX = {"arxiv": "arxiv:", "pubmed": "pmid:", "openalex": "openalex:"}
_PROVENANCE_COLUMNS = ("_page_id", "_entry_no")


def normalize_records(raw_dfs: Mapping[str, DataFrame], *extra_cols: str) -> DataFrame:
    """Union all sources in the common schema, dropping records without an ID but keeping duplicates."""
    valid_dfs = {
        source: df.filter(col(ID_COLUMN[source]) != "")
        for source, df in raw_dfs.items()
    }
    return union_all(
        normalize_source(df, source, *extra_cols) for source, df in valid_dfs.items()
    )


def normalize_source(raw_df: DataFrame, source: str, *extra_cols: str) -> DataFrame:
    """Map one source's records to the common schema, appending ``extra_cols`` unchanged."""
    source_id = concat(lit(_ID_PREFIX[source]), ID_COLUMN[source])
    source_cols = {
        "arxiv": _arxiv_columns,
        "pubmed": _pubmed_columns,
        "openalex": _openalex_columns,
    }[source]()
    return raw_df.select(
        short_hash(source_id).alias("work_id"),
        source_id.alias("source_id"),
        lit(source).alias("source"),
        "title",
        "abstract",
        source_cols.get("authors", col("authors")).alias("authors"),
        source_cols["fields"].alias("fields"),
        source_cols.get("primary_field", head(source_cols["fields"])).alias(
            "primary_field"
        ),
        source_cols["pub_date"].alias("pub_date"),
        source_cols.get("year", year(source_cols["pub_date"])).alias("year"),
        "doi",
        source_cols["venue_name"].alias("venue_name"),
        source_cols.get("referenced_works", lit(None).cast("array<string>")).alias(
            "referenced_works"
        ),
        col("_ingested_at").alias("ingested_at"),
        *(name for name in _PROVENANCE_COLUMNS if name in raw_df.columns),
        *extra_cols,
    )


def with_dedup_key(records: DataFrame) -> DataFrame:
    """Add ``dedup_key``: the normalized DOI, falling back to ``source_id`` when there is none."""
    return records.withColumn("dedup_key", coalesce(bare_doi("doi"), "source_id"))


def select_preferred_records(records: DataFrame, key: str) -> DataFrame:
    """Return one record per key, prioritizing the preferred source, then recency, then the lowest ``source_id``."""
    order = [
        col("source") != PREFERRED_SOURCE,
        *map(desc, _get_recency_columns(records)),
        "source_id",
    ]
    return first_per_group(records, [key], order)


def dedup_works(records: DataFrame) -> DataFrame:
    """Deduplicate to one record per work, without merging values across records.

    A work whose DOI changed between harvests can be selected once per DOI. That conflict is resolved
    on a narrow ID projection, so the text, author and reference columns are shuffled only once.
    """
    keyed = with_dedup_key(records)
    ids = keyed.select(
        "dedup_key", "work_id", "source_id", "source", *_get_recency_columns(keyed)
    )
    final_keys = select_preferred_records(
        select_preferred_records(ids, "dedup_key"), "work_id"
    ).select("dedup_key")
    return (
        select_preferred_records(keyed, "dedup_key")
        .join(final_keys, "dedup_key", "left_semi")
        .drop("dedup_key")
    )


def dedup_works_with_prefilter(records: DataFrame) -> DataFrame:
    """Run :func:`dedup_works` behind a Bloom filter, so records with a unique DOI and ID can skip the shuffle."""
    keyed = with_dedup_key(records)
    hashes = [xxhash64("dedup_key"), xxhash64("work_id")]
    key_counts = (
        keyed.select(explode(array(*hashes)).alias("key")).groupBy("key").count()
    )
    duplicate_keys = StagedTable(
        key_counts.filter("count > 1").select("key"), "repeated-keys", size=count("*")
    )
    bloom = BloomKeyFilter(
        duplicate_keys.read(records.sparkSession), duplicate_keys.totals["size"]
    )
    flagged = bloom.mark(
        bloom.mark(keyed, hashes[0], "_shares_key"), hashes[1], "_shares_id"
    )
    is_candidate = col("_shares_key") | col("_shares_id")
    candidates, unique = (
        flagged.filter(cond).select(*records.columns)
        for cond in (is_candidate, ~is_candidate)
    )
    return unique.unionByName(dedup_works(candidates))


def duplicate_members(records: DataFrame) -> DataFrame:
    """Count records per ``dedup_key`` and ``source_id`` as ``copies``. Scales to groups of any size."""
    return (
        with_dedup_key(records)
        .groupBy("dedup_key", "source_id")
        .agg(count("*").alias("copies"))
    )


def duplicate_groups(records: DataFrame) -> DataFrame:
    """Return each group's preferred record, with its record count (``copies``) and distinct IDs (``members``).

    Records are pre-aggregated by ID, so only distinct IDs are collected. If a placeholder DOI
    groups too many IDs to fit in one row, use :func:`duplicate_members`.
    """
    groups = (
        duplicate_members(records)
        .groupBy("dedup_key")
        .agg(
            F.sum("copies").alias("copies"),
            sort_array(collect_list("source_id")).alias("members"),
        )
    )
    return select_preferred_records(with_dedup_key(records), "dedup_key").join(
        groups, "dedup_key"
    )


def build_works(deduped: DataFrame) -> DataFrame:
    """Build the works table. ``venue_id`` is derived from the venue name, so no join is needed."""
    return deduped.withColumn("venue_id", name_id("venue_name")).select(*WORK_COLUMNS)


def build_authors(deduped: DataFrame) -> DataFrame:
    """Return one row per author, with the name and affiliation from the lowest ``(work_id, position)``."""
    first_authorship = F.min(
        struct("work_id", "position", "name", "affiliation")
    ).alias("slot")
    authorships = _explode_authors(deduped).filter(col("name").isNotNull())
    return (
        authorships.groupBy("author_id")
        .agg(first_authorship)
        .select("author_id", "slot.name", "slot.affiliation")
    )


def build_work_authors(deduped: DataFrame) -> DataFrame:
    """Return one row per work and author position. Unnamed authors are kept with a null ``author_id``."""
    return _explode_authors(deduped).select("work_id", "position", "author_id")


def build_venues(deduped: DataFrame) -> DataFrame:
    """Return one row per distinct venue name. Names that differ only in case or padding share a ``venue_id``."""
    names = (
        filter_not_null(deduped, "venue_name")
        .select(col("venue_name").alias("name"))
        .distinct()
    )
    return names.withColumn("venue_id", name_id("name"))


def build_reference_lists(deduped: DataFrame) -> DataFrame:
    """Return each work's raw reference list, so unmatched references can be resolved after a later harvest."""
    return filter_not_null(deduped, "referenced_works").select(
        "work_id", "referenced_works"
    )


def has_unprefixed_source_id() -> Column:
    """Check whether ``source_id`` lacks a source prefix. Normalized records always have one."""
    return ~col("source_id").contains(":")


def resolve_citations(
    refs: DataFrame, works: DataFrame | None = None, unprefixed_count: int | None = None
) -> DataFrame:
    """Resolve bare or full reference IDs to distinct citation edges against ``works`` (default: ``refs``).

    References are converted to ``source_id`` values and deduplicated within each row, so a single
    join on one key resolves them all. Pass ``unprefixed_count``, the number of works with an
    unprefixed ID, to avoid scanning ``works`` for them.
    """
    prefix = _ID_PREFIX[PREFERRED_SOURCE]
    as_bare_ids = transform(
        "referenced_works", lambda ref_id: concat(lit(prefix), ref_id)
    )
    as_full_ids = col("referenced_works")
    if works is None or (
        works.filter(has_unprefixed_source_id()).isEmpty()
        if unprefixed_count is None
        else not unprefixed_count
    ):
        # Normalized IDs always have a prefix, so most references cannot match as full IDs.
        as_full_ids = F.filter(as_full_ids, lambda ref_id: ref_id.contains(":"))
    exploded_refs = refs.select(
        col("work_id").alias("citing_work_id"),
        explode(array_union(as_bare_ids, as_full_ids)).alias("source_id"),
    )
    id_lookup = (refs if works is None else works).select(
        "source_id", col("work_id").alias("cited_work_id")
    )
    return exploded_refs.join(id_lookup, "source_id").select(
        "citing_work_id", "cited_work_id"
    )


def build_curated_tables(deduped: DataFrame) -> dict[str, DataFrame]:
    return {
        "works": build_works(deduped),
        "authors": build_authors(deduped),
        "work_authors": build_work_authors(deduped),
        "venues": build_venues(deduped),
        "citations": resolve_citations(deduped),
        "work_references": build_reference_lists(deduped),
    }


def _get_recency_columns(records: DataFrame) -> list[str]:
    return [
        name
        for name in ("ingested_at", *_PROVENANCE_COLUMNS)
        if name in records.columns
    ]


def _explode_authors(deduped: DataFrame) -> DataFrame:
    authorships = deduped.select(
        "work_id", posexplode("authors").alias("position", "author")
    )
    return authorships.select(
        "work_id", "position", "author.*", name_id("author.name").alias("author_id")
    )


def _arxiv_columns() -> dict[str, Column]:
    return {
        "fields": col("categories"),
        "primary_field": col("primary_category"),
        "pub_date": parse_date_prefix("published"),
        "venue_name": col("journal_ref"),
    }


def _pubmed_columns() -> dict[str, Column]:
    return {
        "fields": col("mesh_terms.term"),
        "pub_date": parse_date_prefix("pub_date"),
        "venue_name": col("journal"),
    }


def _openalex_columns() -> dict[str, Column]:
    def normalize_author(author: Column) -> Column:
        normalized = struct(
            author["name"].alias("name"),
            head(author["affiliations"]).alias("affiliation"),
        )
        return when(author.isNotNull(), normalized)

    return {
        "authors": transform("authors", normalize_author),
        "fields": col("concepts.name"),
        "pub_date": parse_date_prefix("publication_date"),
        "year": col("publication_year"),
        "venue_name": col("venue.name"),
        "referenced_works": col("referenced_works"),
    }
