"""Upsert a deduplicated harvest into the stored corpus, including its authorships and citations."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from citelake.functions.identifiers import pack_ids, unpack_ids
from citelake.operators import curation
from citelake.operators.curation import PREFERRED_SOURCE, with_dedup_key
from citelake.operators.relational import (
    each_with_known_id,
    first_per_group,
    union_all,
    with_known_id,
)
from citelake.session import run_in_parallel

EDGE_COLUMNS = ["citing_work_id", "cited_work_id"]


def compute_merge_outcomes(stored: DataFrame, harvested: DataFrame) -> DataFrame:
    """Determine which works remain after upserting the harvest and deduplicating by DOI across both inputs.

    Returns each surviving ``work_id`` with its ``source_id`` and its ``change``: kept, updated or
    inserted. Only ids are shuffled, and the stored works are read once.
    """
    old, new = (
        with_dedup_key(works).select("work_id", "source_id", "source", "dedup_key")
        for works in (stored, harvested)
    )
    joined = old.alias("old").join(
        new.alias("new"), col("old.work_id") == col("new.work_id"), "left"
    )
    is_updated = col("new.work_id").isNotNull()
    change = col("change")
    existing = joined.select(
        *(
            when(is_updated, col(f"new.{name}"))
            .otherwise(col(f"old.{name}"))
            .alias(name)
            for name in old.columns
        ),
        when(is_updated, "updated").otherwise("kept").alias("change"),
    )
    # A harvested work whose id is already stored appears twice; its update sorts before its insert.
    candidates = union_all([existing, new.withColumn("change", lit("inserted"))])
    order = [
        col("source") != PREFERRED_SOURCE,
        change == "kept",
        "source_id",
        "work_id",
        change == "inserted",
    ]
    return first_per_group(candidates, ["dedup_key"], order).select(
        "work_id", "source_id", "change"
    )


def merge_works(
    stored: DataFrame, harvested: DataFrame, outcomes: DataFrame | None = None
) -> DataFrame:
    """Return the works that survive :func:`compute_merge_outcomes`.

    If few stored works are removed, the rest aren't shuffled. Omit ``outcomes`` if they have already
    been applied to both inputs.
    """
    if outcomes is not None:
        [stored], harvested = _apply_merge_outcomes([stored], harvested, outcomes)
    return stored.unionByName(curation.build_works(harvested))


def merge_corpus(
    stored: Mapping[str, DataFrame],
    harvested: DataFrame,
    outcomes: DataFrame,
    num_unprefixed: int | None = None,
) -> dict[str, DataFrame]:
    """Merge the harvest into the stored corpus and return all curated tables.

    A harvested work fully replaces its stored authorships and outgoing citations. Stored reference lists are
    resolved again, so existing works can cite new ones. Authorships and citations of superseded or unknown
    works are dropped. ``num_unprefixed`` is the number of unprefixed outcomes; see
    :func:`~citelake.operators.curation.resolve_citations`.
    """
    per_work_tables = [
        stored[name] for name in ("works", "work_authors", "work_references")
    ]
    (retained_works, work_authors, references), upserted_works = _apply_merge_outcomes(
        per_work_tables, harvested, outcomes
    )
    works = merge_works(retained_works, upserted_works)
    work_authors = work_authors.unionByName(curation.build_work_authors(upserted_works))
    references = references.unionByName(curation.build_reference_lists(upserted_works))
    new_authors = curation.build_authors(upserted_works).join(
        stored["authors"], "author_id", "left_anti"
    )
    packed_outcomes = pack_ids(outcomes, "work_id")
    retained_edges = filter_citations_between(
        pack_ids(stored["citations"], *EDGE_COLUMNS),
        _filter_kept_outcomes(packed_outcomes),
        packed_outcomes,
    )
    resolved_edges = curation.resolve_citations(
        pack_ids(references, "work_id"), packed_outcomes, num_unprefixed
    )
    return {
        "works": works,
        "authors": with_known_id(
            stored["authors"], work_authors, "author_id"
        ).unionByName(new_authors),
        "work_authors": work_authors,
        "venues": curation.build_venues(works),
        "citations": unpack_ids(
            retained_edges.unionByName(resolved_edges).distinct(), *EDGE_COLUMNS
        ),
        "work_references": references,
    }


def filter_citations_between(
    citations: DataFrame, citing: DataFrame, cited: DataFrame
) -> DataFrame:
    """Keep the citations from a work in ``citing`` to a work in ``cited``."""
    for id_col, works in zip(EDGE_COLUMNS, (citing, cited)):
        citations = citations.join(
            works.select(col("work_id").alias(id_col)), id_col, "left_semi"
        )
    return citations


def _apply_merge_outcomes(
    stored_tables: Sequence[DataFrame], harvested: DataFrame, outcomes: DataFrame
) -> tuple[list[DataFrame], DataFrame]:
    """Return each stored table filtered to the unchanged works, and the harvested works to upsert."""
    retained_tables, upserted_works = run_in_parallel(
        harvested.sparkSession,
        partial(
            each_with_known_id,
            stored_tables,
            _filter_kept_outcomes(outcomes),
            "work_id",
        ),
        partial(_get_upserted_works, harvested, outcomes),
    )
    return retained_tables, upserted_works


def _filter_kept_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(col("change") == "kept")


def _get_upserted_works(harvested: DataFrame, outcomes: DataFrame) -> DataFrame:
    return with_known_id(harvested, outcomes.filter(col("change") != "kept"), "work_id")
