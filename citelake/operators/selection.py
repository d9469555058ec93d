"""Filtering and sampling of bulk data to build a study corpus."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    lit,
    lower,
    struct,
    trim,
    when,
    xxhash64,
)

from citelake.functions.dates import parse_date_prefix
from citelake.operators.relational import top_k_per_group, union_all, with_group_size
from citelake.schemas import ID_COLUMN

_SUBJECT_COLUMN_BY_SOURCE = {
    "arxiv": "categories",
    "pubmed": "mesh_terms.term",
    "openalex": "concepts.id",
}
_DATE_COLUMN_BY_SOURCE = {
    "arxiv": "published",
    "pubmed": "pub_date",
    "openalex": "publication_date",
}


class YearBin(NamedTuple):
    first: int
    last: int
    weight: float


# Year ranges for stratified sampling, each with its fraction of the sample.
YEAR_BINS = (
    YearBin(2015, 2017, 0.15),
    YearBin(2018, 2020, 0.20),
    YearBin(2021, 2022, 0.25),
    YearBin(2023, 2024, 0.40),
)


@dataclass(frozen=True)
class SelectionCriteria:
    """Record filters. Criteria that are set are combined with AND, and the entries of each list with OR.

    ``subjects`` are arXiv categories, PubMed subject headings or OpenAlex concept ids. ``phrases``
    are matched case-insensitively against the title and abstract. ``cited_over`` is an exclusive
    lower bound on the citation count and is only supported for OpenAlex.
    """

    subjects: tuple[str, ...] = ()
    phrases: tuple[str, ...] = ()
    date_from: date | None = None
    date_to: date | None = None
    has_doi: bool = False
    cited_over: int | None = None


def select_records(
    raw_df: DataFrame, source: str, criteria: SelectionCriteria
) -> DataFrame:
    """Filter a source's raw records by the criteria. Null values never match a predicate."""
    publication_date = parse_date_prefix(_DATE_COLUMN_BY_SOURCE[source])
    if criteria.subjects:
        raw_df = raw_df.filter(
            arrays_overlap(
                _SUBJECT_COLUMN_BY_SOURCE[source], lit(list(criteria.subjects))
            )
        )
    if criteria.phrases:
        text_columns = (lower("title"), lower("abstract"))
        phrase_matches = (
            text.contains(phrase.lower())
            for text in text_columns
            for phrase in criteria.phrases
        )
        raw_df = raw_df.filter(reduce(or_, phrase_matches))
    if criteria.date_from:
        raw_df = raw_df.filter(publication_date >= criteria.date_from)
    if criteria.date_to:
        raw_df = raw_df.filter(publication_date <= criteria.date_to)
    if criteria.has_doi:
        raw_df = raw_df.filter(trim("doi") != "")
    if criteria.cited_over is not None:
        raw_df = raw_df.filter(col("cited_by_count") > criteria.cited_over)
    return raw_df


def select_corpus(
    raw_tables: Mapping[str, DataFrame], criteria: Mapping[str, SelectionCriteria]
) -> DataFrame:
    """Return the source, id, title and ingestion time of every record that meets its source's criteria."""
    return union_all(
        select_records(raw_tables[source], source, source_criteria).select(
            lit(source).alias("source"),
            col(ID_COLUMN[source]).alias("record_id"),
            "title",
            col("_ingested_at").alias("ingested_at"),
        )
        for source, source_criteria in criteria.items()
    )


def allocate_bin_quotas(
    size: int,
    start_year: int,
    end_year: int,
    bins: Sequence[YearBin] = YEAR_BINS,
    min_quota: int = 20,
) -> dict[YearBin, int]:
    """Allocate ``size`` by weight across the bins fully contained in the year range.

    If there are none, the whole range is treated as a single bin. Bins are filled oldest first, and
    each gets at least ``min_quota`` until ``size`` is exhausted.
    """
    in_range = sorted(
        year_bin
        for year_bin in bins
        if start_year <= year_bin.first and year_bin.last <= end_year
    )
    weights = {
        year_bin: Fraction(str(year_bin.weight))
        for year_bin in in_range or [YearBin(start_year, end_year, 1)]
    }
    quotas = {}
    for year_bin, weight in weights.items():
        target_quota = max(min_quota, math.floor(size * weight / sum(weights.values())))
        quotas[year_bin] = min(target_quota, size - sum(quotas.values()))
    return quotas


def sample_stratified_by_year(
    works: DataFrame,
    size: int = 200,
    start_year: int = 2015,
    end_year: int = 2024,
    bins: Sequence[YearBin] = YEAR_BINS,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` works per source, stratified by year bin so that recent papers don't dominate.

    Works in each bin are ordered by a seeded hash of their id, so the sample is exact in size,
    uniform, and deterministic regardless of row order or partitioning.
    """
    quotas = allocate_bin_quotas(size, start_year, end_year, bins)
    bin_cases = (
        when(
            col("year").between(bin_.first, bin_.last),
            struct(
                lit(bin_.first).alias("bin_start"),
                lit(bin_.last).alias("bin_end"),
                lit(quota).alias("quota"),
            ),
        )
        for bin_, quota in quotas.items()
    )
    in_range = works.filter(col("year").between(start_year, end_year)).withColumn(
        "bin", coalesce(*bin_cases)
    )
    binned = in_range.filter(col("bin").isNotNull()).select(*works.columns, "bin.*")
    stratum_keys = ["source", "bin_start"]
    hash_order = [xxhash64("work_id", lit(seed)), "work_id"]
    sampled = top_k_per_group(
        binned, stratum_keys, hash_order, max(quotas.values()), own_limit=col("quota")
    )
    return with_group_size(sampled.drop("rank"), binned, stratum_keys, "available")
