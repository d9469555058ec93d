import pytest

from citelake.config import TrendSettings
from citelake.operators import trends
from citelake.queries import trends_sql
from citelake.queries.trends import topic_trends
from tests.support import as_mapping, as_tuples, assert_same_rows, make_df, run_sql

TRENDS_SCHEMA = "topic string, year int, paper_count bigint, topic_share double"


def series(topic: str, *shares: float, last_year: int = 2024) -> list[tuple]:
    return [
        (topic, last_year - offset, 10, share)
        for offset, share in enumerate(reversed(shares))
    ]


def test_growth_baseline_skips_missing_years(spark):
    rows = [
        ("a", 2019, 10, 0.1),
        ("a", 2020, 20, 0.2),
        ("a", 2024, 30, 0.3),
        ("a", 2025, 2, 0.9),
    ]
    assert as_mapping(
        trends.compute_topic_growth(make_df(spark, TRENDS_SCHEMA, rows)),
        "year",
        "growth_rate",
    ) == {2020: 1.0, 2024: 1.0}


def test_emerging_topics_excludes_low_growth_stale_and_generic_topics(spark):
    rows = [
        *series("fast", 0.1, 0.3),
        *series("faster", 0.1, 0.4),
        *series("at the threshold", 0.1, 0.13),
        *series("Learning things", 0.1, 0.9),
        *series("gone", 0.1, 0.9, last_year=2023),
    ]
    emerging_df = trends.emerging_topics(make_df(spark, TRENDS_SCHEMA, rows))
    assert as_tuples(emerging_df, "rank", "topic", "fallback") == [
        (1, "faster", False),
        (2, "fast", False),
    ]


def test_emerging_topics_falls_back_to_top_ten_growing_when_none_exceed_threshold(
    spark,
):
    rows = [row for i in range(13) for row in series(f"t{i}", 0.1, 0.1 + i / 100)]
    strict_settings = TrendSettings(emerging_threshold=1.5)
    emerging_df = trends.emerging_topics(
        make_df(spark, TRENDS_SCHEMA, rows), settings=strict_settings, limit=20
    )
    assert set(as_tuples(emerging_df, "topic", "fallback")) == {
        (f"t{i}", True) for i in range(3, 13)
    }


@pytest.mark.parametrize(
    "before, after, percent, direction",
    [
        (20, 23, 15.0, "growing"),
        (20, 22, 10.0, "stable"),
        (20, 18, -10.0, "declining"),
        (16, 15, -6.3, "stable"),
    ],
)
def test_classifies_direction_by_exact_percent_change(
    spark, before, after, percent, direction
):
    counts_df = make_df(
        spark,
        TRENDS_SCHEMA,
        [("a", 2001, 99), ("a", 2010, before), ("a", 2024, after), ("new", 2024, 5)],
    )
    actual = as_tuples(
        trends.classify_trends(counts_df), "topic", "growth_percent", "direction"
    )
    assert actual == [("a", percent, direction), ("new", 0.0, "stable")]


def test_unknown_granularity_raises_value_error(spark):
    with pytest.raises(ValueError, match="granularity"):
        trends.compute_calendar_trends(make_df(spark, "works", []), "week")


def test_filtering_by_topic_and_year_preserves_topic_shares(spark, odd_dir):
    expected_sql = f"SELECT * FROM ({trends_sql.TOPIC_TRENDS}) WHERE topic = 'Tifern plahid' AND year >= 2024"
    assert_same_rows(
        topic_trends(spark, odd_dir, "Tifern plahid", year_from=2024),
        run_sql(expected_sql, odd_dir),
    )
