from citelake.operators import quality, statistics
from tests.support import as_tuples, make_df


def test_field_named_other_is_not_merged_into_other_bucket(spark):
    works = make_df(
        spark,
        "primary_field string",
        [("Other",)] * 5 + [("a",)] * 3 + [("b",), ("c",), (None,)],
    )
    assert as_tuples(statistics.compute_field_share(works, slices=2)) == [
        (1, "Other", 5, 50.0),
        (2, "a", 3, 30.0),
        (3, "Other", 2, 20.0),
    ]


def test_missing_rates_round_half_up(spark):
    works = make_df(
        spark, "works", [{"year": None if i == 0 else 2020} for i in range(16)]
    )
    assert as_tuples(quality.compute_missing_rates(works), "missing_year") == [(6.3,)]


def test_corpus_is_balanced_with_up_to_25_percent_in_monitored_year(spark):
    def compute_diagnosis(years: list[int]) -> list[tuple]:
        balance = quality.compute_corpus_balance(
            make_df(spark, "year int, source string", [(year, None) for year in years])
        )
        assert as_tuples(balance.filter("section = 'source'"), "item") == [("unknown",)]
        return as_tuples(
            balance.filter("section = 'diagnosis'"),
            "paper_count",
            "percentage",
            "is_balanced",
        )

    assert compute_diagnosis([2025, 2020, 2020, 2020]) == [(1, 25.0, True)]
    assert compute_diagnosis([2025, 2020, 2020]) == [(1, 33.3, False)]
    assert compute_diagnosis([2025, *range(2026, 2046)]) == [(0, 0.0, True)]
