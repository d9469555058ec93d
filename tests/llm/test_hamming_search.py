import random

import numpy as np
import pytest

from citelake.llm.hamming_search import MultiIndex, find_nearest_codes, binary_quantize
from citelake.session import clone_session
from tests.llm.brute_force import reference_nearest_neighbors
from tests.llm.texts import with_dirty_records
from tests.support import as_mapping, as_tuples, make_df

ROWS = "vec_id long, code binary"
QUERIES = "query_id long, code binary"


@pytest.mark.parametrize("width", [1, 8, 20])
def test_sharded_search_matches_brute_force_with_ties_and_skew(spark, width):
    rng = random.Random(width)
    rows = {
        i: bytes(width) if i % 3 == 0 else rng.randbytes(width)
        for i in rng.sample(range(9000), 1500)
    }
    queries = {i: rng.randbytes(width) for i in range(20)} | {20: bytes(width)}
    small_batch_session = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}
    )
    input_dfs = make_df(small_batch_session, ROWS, rows.items()), make_df(
        small_batch_session, QUERIES, queries.items()
    )
    assert as_tuples(
        find_nearest_codes(*input_dfs, 7, shard_rows=400)
    ) == reference_nearest_neighbors(rows, queries, 7)


def test_index_verifies_few_candidates_when_neighbors_are_close():
    codes = np.random.default_rng(0).integers(0, 256, (50_000, 8), np.uint8)
    codes[:5] = codes[0] ^ np.tri(5, 8, -1, np.uint8)
    index = MultiIndex(np.arange(len(codes)), codes, k=5)
    ids, distances = index.nearest(codes[0])
    assert ids.tolist() == distances.tolist() == [0, 1, 2, 3, 4]
    assert index.verified < 100


def test_handles_nulls_duplicates_mixed_lengths_and_fewer_than_k_rows(spark):
    rows = {1: b"\xff", 2: b"\xff\x00\x01", 3: b"", 4: None, -5: b"\xff\x00"}
    queries = {1: b"\x0f", 2: None, 3: b""}
    actual = find_nearest_codes(
        with_dirty_records(make_df(spark, ROWS, rows.items())),
        with_dirty_records(make_df(spark, QUERIES, queries.items())),
    )
    assert as_tuples(actual) == reference_nearest_neighbors(rows, queries, 10)


@pytest.mark.parametrize("rows, queries", [([], [(1, b"a")]), ([(1, b"a")], [])])
def test_returns_no_neighbors_when_either_input_is_empty(spark, rows, queries):
    assert find_nearest_codes(
        make_df(spark, ROWS, rows), make_df(spark, QUERIES, queries)
    ).isEmpty()


def test_binary_quantize_sets_bits_only_for_positive_values(spark):
    vectors = [
        (1, [1.0, -1.0, 0.0, None, float("nan"), 2.0]),
        (2, [1.0] * 9),
        (3, []),
        (4, None),
    ]
    codes = make_df(spark, "id long, v array<float>", vectors).withColumn(
        "code", binary_quantize("v")
    )
    assert as_mapping(codes, "id", "code") == {
        1: b"\x84",
        2: b"\xff\x80",
        3: b"",
        4: None,
    }
