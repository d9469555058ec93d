"""Merge a harvest into a linked corpus, which holds one canonical work per paper.

Non-canonical versions are included in the merge. A new work can therefore link to its paper through any
version, references to a version still resolve, and a version can be promoted back into the corpus if its
canonical work changes or is removed.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    lit,
    struct,
    transform,
    when,
)

from citelake.config import LinkSettings
from citelake.functions.arrays import collect_sorted
from citelake.functions.identifiers import folded, name_id, pack_ids, unpack_ids
from citelake.operators.curation import resolve_citations
from citelake.operators.linking import link_works, get_remapped_works, remap_citations
from citelake.operators.merging import (
    EDGE_COLUMNS,
    filter_citations_between,
    merge_corpus,
    compute_merge_outcomes,
)
from citelake.operators.relational import stage_ids, union_all, with_known_id
from citelake.scratch import stage
from citelake.session import run_in_parallel


def merge_linked_corpus(
    stored: Mapping[str, DataFrame],
    harvested: DataFrame,
    settings: LinkSettings = LinkSettings(),
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the merged tables of :func:`~citelake.operators.linking.build_linked_tables` and the merge outcomes.

    Works are first matched by id and DOI, then all survivors are relinked, so the stored corpus need not
    have been linked before. When selecting a paper's canonical work, harvested works rank as newer than
    stored works, and stored works as newer than non-canonical versions. If few works are removed or remapped,
    the abstracts of the others are not shuffled.
    """
    stored_ids = stored["works"].select("work_id")
    versions = stage(
        stored["work_versions"].join(stored_ids, "work_id", "left_anti"), "versions"
    )
    existing = union_all([stored["works"], versions])
    matched = stage(compute_merge_outcomes(existing, harvested), "matched")
    unchanged_ids, upserted_ids = (
        matched.filter(f"change {op} 'kept'").select("work_id") for op in ("=", "!=")
    )
    retained_works, upserted_works, retained_versions = run_in_parallel(
        harvested.sparkSession,
        partial(with_known_id, stored["works"], unchanged_ids, "work_id"),
        partial(with_known_id, harvested, upserted_ids, "work_id"),
        partial(with_known_id, versions, unchanged_ids, "work_id"),
    )

    retained_with_authors = retained_works.join(
        _collect_author_ids(stored["work_authors"]), "work_id", "left"
    )
    oldest_first = (
        _with_author_ids(retained_versions),
        retained_with_authors,
        _with_author_ids(upserted_works),
    )
    candidates = union_all(
        df.withColumn("age", lit(str(recency)))
        for recency, df in enumerate(oldest_first)
    )
    links = link_works(
        candidates.withColumn("ingested_at", concat_ws(" ", "age", "ingested_at")),
        settings,
    )
    links = stage(links, "work-links")
    id_mapping = get_remapped_works(links)

    canonical = matched.join(id_mapping, "work_id", "left_anti")
    flagged = canonical.join(
        stored_ids.withColumn("was_stored", lit(True)), "work_id", "left"
    )
    change = (
        when(col("was_stored"), col("change")).otherwise("inserted").alias("change")
    )
    outcomes = stage(flagged.select("work_id", "source_id", change), "outcomes")
    records = union_all([upserted_works, retained_versions.drop("kept_work_id")])

    references = union_all(
        [with_known_id(stored["work_references"], unchanged_ids, "work_id"), records]
    )
    unlisted_edges = filter_citations_between(
        _find_citations_without_references(stored, versions, existing),
        _pack_work_ids(unchanged_ids),
        _pack_work_ids(matched),
    )
    citations = resolve_citations(
        _pack_work_ids(references), _pack_work_ids(matched)
    ).unionByName(unlisted_edges)
    demoted_records = _reconstruct_records(
        retained_works.join(id_mapping, "work_id"), stored, id_mapping
    )
    return (
        merge_corpus(stored, records, outcomes)
        | {
            "citations": unpack_ids(
                _remap_packed_citations(citations, id_mapping), *EDGE_COLUMNS
            ),
            "work_links": links,
            "work_versions": union_all(
                [records.join(id_mapping, "work_id"), demoted_records]
            ),
        },
        outcomes,
    )


def _with_author_ids(records: DataFrame) -> DataFrame:
    """Replace author names with ids, which are equal exactly when linking treats the names as equal."""
    ids = transform(
        "authors.name", lambda name: struct(name_id(folded(name)).alias("name"))
    )
    return records.withColumn("authors", ids)


def _collect_author_ids(work_authors: DataFrame) -> DataFrame:
    """Collect each stored work's ``authors`` in the format produced by :func:`_with_author_ids`."""
    named_authors = work_authors.filter(col("author_id") != name_id(lit("")))
    return named_authors.groupBy("work_id").agg(
        collect_set(struct(col("author_id").alias("name"))).alias("authors")
    )


def _find_citations_without_references(
    stored: Mapping[str, DataFrame], versions: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the stored citations that cannot be derived from any reference list.

    All other citations are resolved again, in case relinking splits a paper.
    """
    listed_edges = resolve_citations(
        _pack_work_ids(union_all([stored["work_references"], versions])),
        _pack_work_ids(existing),
    )
    previous_mapping = stage_ids(
        versions.select("work_id", "kept_work_id"), "moved-before"
    )
    return pack_ids(stored["citations"], *EDGE_COLUMNS).join(
        _remap_packed_citations(listed_edges, previous_mapping),
        EDGE_COLUMNS,
        "left_anti",
    )


def _pack_work_ids(works: DataFrame) -> DataFrame:
    """Pack ``work_id`` into a compact join key, since citations pass through several joins."""
    return pack_ids(works, "work_id")


def _remap_packed_citations(citations: DataFrame, id_mapping: DataFrame) -> DataFrame:
    return remap_citations(citations, pack_ids(id_mapping, "work_id", "kept_work_id"))


def _reconstruct_records(
    works: DataFrame, stored: Mapping[str, DataFrame], id_mapping: DataFrame
) -> DataFrame:
    """Rebuild full records for remapped stored works by joining their authors and reference lists back in."""
    authorships = (
        stored["work_authors"]
        .join(id_mapping, "work_id", "left_semi")
        .join(stored["authors"], "author_id", "left")
    )
    sorted_authors = collect_sorted(
        "position", struct("name", "affiliation").alias("author")
    )["author"]
    author_lists = authorships.groupBy("work_id").agg(sorted_authors.alias("authors"))
    references = stored["work_references"].join(id_mapping, "work_id", "left_semi")
    return works.join(author_lists, "work_id", "left").join(
        references, "work_id", "left"
    )
