import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citelake.llm.substring_dedup import (
    SuffixIndex,
    duplicate_spans,
    remove_duplicate_spans,
)
from tests.llm.texts import (
    with_dirty_records,
    documents,
    make_edge_case_texts,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import as_dicts, as_mapping, as_tuples

SMALL_VOCAB_WORDS = st.lists(st.sampled_from(["a", "b", "ab"]), max_size=40)


def windows(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def covered_positions(
    words: list[str], seen_windows: set[tuple], size: int
) -> set[int]:
    return {
        i + offset
        for i, window in enumerate(windows(words, size))
        if window in seen_windows
        for offset in range(size)
    }


def assert_removal_matches_reference(
    actual: list[dict], texts: dict, size: int
) -> None:
    seen_windows, expected = set(), {}
    for doc_id in sorted(texts):
        words = split(texts[doc_id])
        removed = covered_positions(words, seen_windows, size)
        expected[doc_id] = (
            len(words),
            len(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
        seen_windows.update(windows(words, size))
    assert len(actual) == len(expected)
    assert {
        row["doc_id"]: (row["n_words"], row["n_removed"], split(row["text"]))
        for row in actual
    } == expected


@settings(max_examples=500, deadline=None)
@given(SMALL_VOCAB_WORDS, SMALL_VOCAB_WORDS, st.integers(1, 7))
def test_suffix_index_spans_cover_exactly_the_shared_windows(reference, target, size):
    spans = SuffixIndex(" ".join(reference).encode()).spans(
        " ".join(target).encode(), size
    )
    assert {i for span in spans for i in range(*span)} == covered_positions(
        target, set(windows(reference, size)), size
    )


def test_finds_match_split_into_two_short_factors_by_greedy_parse():
    assert SuffixIndex(b"x a b . a b c d").spans(b"x a b c d", 4) == [(1, 5)]


@pytest.mark.parametrize("size, block_words", [(1, 3), (6, 1), (6, 7), (9, 512)])
def test_dense_overlaps_match_brute_force_for_any_block_size(spark, size, block_words):
    rng = random.Random(size)
    texts = {
        doc_id: generate_text(doc_id, rng.randrange(70), vocabulary=3)
        for doc_id in rng.sample(range(500), 60)
    }
    assert_removal_matches_reference(
        as_dicts(remove_duplicate_spans(documents(spark, texts), size, block_words)),
        texts,
        size,
    )


def test_edge_cases_and_widely_shared_passage_match_brute_force(spark):
    texts = make_edge_case_texts() | {50: generate_text(2, 30_000) + " tail"}
    texts |= {
        i: f"{generate_text(i, i % 30)} {generate_text(0, 49 + i % 9)} {generate_text(-i, 5)}"
        for i in range(100, 400)
    }
    assert_removal_matches_reference(
        as_dicts(remove_duplicate_spans(with_dirty_records(documents(spark, texts)))),
        texts,
        50,
    )


def test_remaining_text_preserves_whitespace_and_spans_reference_source_document(spark):
    docs = documents(
        spark, {1: "a b c  a b c", 2: " Title\n\na\tb c\nend. ", 3: "a b c", 4: None}
    )
    deduped_texts = as_mapping(remove_duplicate_spans(docs, 3), "doc_id", "text")
    assert deduped_texts == {1: "a b c  a b c", 2: " Title\n\nend. ", 3: "", 4: None}
    assert as_tuples(duplicate_spans(docs.filter("doc_id < 3"), 3)) == [(2, 1, 4, 1)]


def test_passthrough_columns_allow_any_name_and_output_columns_take_precedence(spark):
    docs = with_conflicting_columns(documents(spark, {1: "a b c", 2: "a b c d"}))
    deduped_df = remove_duplicate_spans(
        docs, 3, keep=("spans", "n_words", "text", "start", "spans")
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "spans",
        "start",
        "n_words",
        "n_removed",
    ]
    assert as_tuples(deduped_df) == [
        (1, "a b c", "clash", "clash", 3, 0),
        (2, "d", "clash", "clash", 4, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, {})).isEmpty()
