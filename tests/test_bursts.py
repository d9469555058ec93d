import math
from itertools import groupby, pairwise, product

import numpy as np

from citelake.operators.bursts import detect_topic_bursts
from citelake.queries import trends
from tests.support import as_dicts, as_tuples, assert_same_rows, make_df

COUNTS_SCHEMA = "topic int, year int, paper_count bigint"
YEARS = [2001, 2002, 2003, 2007, 2008, 2009, 2010, 2011]


def reference_bursts(
    topic: int, paper_counts: np.ndarray, totals: np.ndarray
) -> list[tuple]:
    base_rate = paper_counts.sum() / totals.sum()
    log_likelihoods = [
        paper_counts * math.log(p) + (totals - paper_counts) * math.log(1 - p)
        for p in (base_rate, 2 * base_rate / (1 + base_rate))
    ]

    def score_sequence(states: tuple) -> float:
        num_bursts = sum(
            previous < current for previous, current in pairwise((0, *states))
        )
        return sum(
            log_likelihoods[state][i] for i, state in enumerate(states)
        ) - num_bursts * math.log(len(YEARS))

    best_states = max(product((0, 1), repeat=len(YEARS)), key=score_sequence)
    runs = [
        list(run)
        for state, run in groupby(range(len(YEARS)), best_states.__getitem__)
        if state
    ]
    sums = [
        [
            values[run].sum().item()
            for values in (
                paper_counts,
                base_rate * totals,
                log_likelihoods[1] - log_likelihoods[0],
            )
        ]
        for run in runs
    ]
    return [
        (topic, YEARS[run[0]], YEARS[run[-1]], *run_sums, YEARS[run[-1]] == YEARS[-1])
        for run, run_sums in zip(runs, sums)
    ]


def test_bursts_match_brute_force_search_over_state_sequences(spark):
    rng = np.random.default_rng(0)
    paper_counts = rng.poisson(
        rng.choice([1, 8, 40], (60, 1)) * rng.choice([1, 1, 3], (60, len(YEARS)))
    )
    count_rows = [
        (topic, year, int(n))
        for topic, row in enumerate(paper_counts)
        for year, n in zip(YEARS, row)
        if n
    ]
    totals = paper_counts.sum(axis=0)
    expected = [
        burst
        for topic, row in enumerate(paper_counts)
        for burst in reference_bursts(topic, row, totals)
    ]
    bursts_df = detect_topic_bursts(make_df(spark, COUNTS_SCHEMA, count_rows))
    assert len(expected) > len({burst[0] for burst in expected}) > 20
    assert_same_rows(
        bursts_df, [dict(zip(bursts_df.columns, burst)) for burst in expected]
    )


def test_topic_containing_all_papers_has_no_bursts(spark):
    assert (
        as_tuples(
            detect_topic_bursts(
                make_df(spark, COUNTS_SCHEMA, [(1, 2020, 5), (1, 2021, 500)])
            )
        )
        == []
    )


def test_burst_paper_count_exceeds_expected_count(spark, corpus):
    assert all(
        row["paper_count"] > row["expected_count"]
        for row in as_dicts(trends.topic_bursts(spark, corpus))
    )
