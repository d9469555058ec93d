from datetime import date

from citelake.operators.selection import (
    SelectionCriteria,
    YearBin,
    allocate_bin_quotas,
    select_records,
    sample_stratified_by_year,
)
from tests.support import as_tuples, make_df


def test_citation_bound_is_exclusive_and_date_bounds_are_inclusive(spark):
    rows = [
        ("W1", 5, "2020-01-01"),
        ("W2", 6, "2020-01-01"),
        ("W3", 6, "2020-01-02"),
        ("W4", None, "2020-01-01"),
    ]
    raw = make_df(
        spark, "openalex_id string, cited_by_count int, publication_date string", rows
    )
    criteria = SelectionCriteria(
        cited_over=5, date_from=date(2020, 1, 1), date_to=date(2020, 1, 1)
    )
    assert as_tuples(select_records(raw, "openalex", criteria), "openalex_id") == [
        ("W2",)
    ]


def test_quotas_are_rescaled_to_year_range_and_capped_at_sample_size():
    assert list(allocate_bin_quotas(200, 2015, 2024).values()) == [30, 40, 50, 80]
    assert list(allocate_bin_quotas(130, 2019, 2024).values()) == [50, 80]
    assert list(allocate_bin_quotas(50, 2015, 2024).values()) == [20, 20, 10, 0]
    assert allocate_bin_quotas(70, 1990, 1995) == {YearBin(1990, 1995, 1): 70}


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    works = spark.range(8000).selectExpr(
        "string(id) AS work_id", "'arxiv' AS source", "2023 + int(id >= 6000) AS year"
    )
    sample = as_tuples(sample_stratified_by_year(works, 5000), "work_id", "year")
    assert len(sample) == 2000
    assert 440 < sum(year == 2024 for _, year in sample) < 560
    assert (
        as_tuples(
            sample_stratified_by_year(works.repartition(3), 5000), "work_id", "year"
        )
        == sample
    )
    assert (
        as_tuples(sample_stratified_by_year(works, 5000, seed=1), "work_id", "year")
        != sample
    )
