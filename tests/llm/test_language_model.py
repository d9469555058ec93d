import math
from collections import Counter

import pytest
from pyspark.sql import GroupedData

from citelake.llm import language_model
from citelake.llm.language_model import NgramModel, backoff_scores
from tests.llm.texts import (
    ascii_lower,
    with_dirty_records,
    documents,
    make_edge_case_texts,
    generate_text,
    split,
)
from tests.support import as_dicts, as_mapping


def reference_scores(texts: dict, order: int, backoff: float = 0.4) -> dict[int, float]:
    words_by_doc = {
        doc_id: tuple(split(ascii_lower(text))) for doc_id, text in texts.items()
    }
    counts_by_doc = {
        doc_id: Counter(
            words[i : i + n]
            for n in range(order + 1)
            for i in range(len(words) - max(n, 1) + 1)
        )
        for doc_id, words in words_by_doc.items()
    }
    corpus_counts = Counter()
    for counts in counts_by_doc.values():
        corpus_counts.update(counts)

    def score(doc_id: int, ngram: tuple) -> float:
        count, context_count = (
            corpus_counts[key] - counts_by_doc[doc_id][key]
            for key in (ngram, ngram[:-1])
        )
        if not ngram:
            return 1 / max(count, 1)
        return count / context_count if count else backoff * score(doc_id, ngram[1:])

    return {
        doc_id: sum(
            math.log(score(doc_id, words[max(0, end - order) : end]))
            for end in range(1, len(words) + 1)
        )
        for doc_id, words in words_by_doc.items()
    }


def test_score_matches_hand_computed_value(spark):
    first_row, *_ = as_dicts(
        backoff_scores(
            documents(spark, {1: "A b c z", 2: "a b c", 3: "a b d a"})
        ).orderBy("doc_id")
    )
    assert (first_row["n_words"], first_row["n_backoffs"], first_row["n_unseen"]) == (
        4,
        3,
        1,
    )
    assert first_row["perplexity"] ** -4 == pytest.approx(
        3 / 7 * 2 / 3 * 1 / 2 * 0.4**3 / 7
    )


@pytest.mark.parametrize(
    "order, passes, block_bytes", [(1, 1, 1), (3, 2, 300), (5, 1, 10**6)]
)
def test_scores_match_brute_force_regardless_of_partitioning(
    spark, order, passes, block_bytes
):
    texts = {
        i: generate_text(i, i % 40, vocabulary=6)
        + " the" * (i % 40 // 2)
        + f" rare{i // 2}"
        for i in range(120)
    }
    actual = backoff_scores(
        documents(spark, texts), order, passes=passes, block_bytes=block_bytes
    )
    assert as_mapping(actual, "doc_id", "log_score") == pytest.approx(
        reference_scores(texts, order)
    )


def test_word_in_every_block_does_not_skew_group_sizes(spark, monkeypatch):
    group_sizes = []
    original_apply = GroupedData.applyInArrow

    def spy_apply(groups: GroupedData, *args):
        group_sizes.extend(row["count"] for row in groups.count().collect())
        return original_apply(groups, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply)
    monkeypatch.setattr(language_model, "_BLOCKS_PER_LANE", 20)
    texts = {i: f"the {generate_text(i, i % 7, vocabulary=30)}" for i in range(400)}
    actual = backoff_scores(documents(spark, texts), passes=1, block_bytes=1)
    assert as_mapping(actual, "doc_id", "log_score") == pytest.approx(
        reference_scores(texts, 3)
    )
    assert max(group_sizes) <= 2 * 20


def test_fitted_model_scores_another_corpus(spark):
    train_texts = {i: generate_text(i, 30, vocabulary=8) for i in range(100, 140)}
    eval_texts = {
        0: None,
        1: "",
        2: train_texts[100],
        3: "unseen words",
        4: generate_text(4, 60, 12),
        5: generate_text(4, 60, 12),
    }
    model = NgramModel.fit(with_dirty_records(documents(spark, train_texts)))
    assert model.words == 40 * 30 and sum(
        row["count"] for row in as_dicts(model.counts)
    ) == 40 * (30 + 29 + 28)
    expected = {
        i: reference_scores(train_texts | {i: text}, 3)[i]
        for i, text in eval_texts.items()
    }
    assert as_mapping(
        model.score(with_dirty_records(documents(spark, eval_texts))),
        "doc_id",
        "log_score",
    ) == pytest.approx(expected)


def test_edge_case_rows_match_brute_force_and_empty_texts_have_null_perplexity(spark):
    texts = make_edge_case_texts()
    actual = as_dicts(backoff_scores(with_dirty_records(documents(spark, texts))))
    assert as_mapping(actual, "doc_id", "log_score") == pytest.approx(
        reference_scores(texts, 3)
    )
    assert {row["doc_id"] for row in actual if row["perplexity"] is None} == {
        -3,
        -2,
        -1,
    }


@pytest.mark.parametrize("texts", [{}, {1: None}, {1: "all alone"}])
def test_handles_empty_and_single_document_corpora(spark, texts):
    actual = as_mapping(
        backoff_scores(documents(spark, texts), passes=1), "doc_id", "log_score"
    )
    assert actual == pytest.approx(reference_scores(texts, 3))
