import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from citelake.llm import quality_classifier
from citelake.llm.quality_classifier import (
    CoTrainingSettings,
    classify,
    co_train,
    fit_logistic,
)
from citelake.llm.quality_views import VIEWS, extract_features
from citelake.llm.rows import read_input
from citelake.llm.sparse import SparseMatrix, build_sparse_rows
from tests.llm.texts import (
    with_dirty_records,
    documents,
    make_edge_case_texts,
    generate_text,
    split,
)
from tests.support import as_dicts, as_mapping, as_tuples, make_df, read_rows

LABELS_SCHEMA = "doc_id long, quality int"


def fit_dense_logistic_regression(
    features: np.ndarray, targets: np.ndarray, penalty: float
):
    """Fit with Newton's method using the full Hessian and return a function mapping features to log-odds."""
    design = np.c_[features, np.ones(len(features))]
    ridge = np.diag([penalty] * features.shape[1] + [0])
    weights = np.zeros(len(ridge))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * probs * (1 - probs) @ design + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - targets) + ridge @ weights
        )
    return lambda x: x @ weights[:-1] + weights[-1]


def test_sparse_products_match_dense_products():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(40, 2))
    sparse = rng.normal(size=(40, 30)) * (rng.random((40, 30)) < 0.04)
    matrix = SparseMatrix(
        build_sparse_rows(dense, *sparse.nonzero(), sparse[sparse != 0])[5:], width=32
    )
    reference = np.hstack([dense, sparse])[5:]
    weights = rng.normal(size=32)
    factors = rng.normal(size=35)
    assert matrix @ weights == pytest.approx(reference @ weights, abs=1e-5)
    assert factors @ matrix == pytest.approx(factors @ reference, abs=1e-5)


def test_sparse_products_span_blocks_and_chunks_without_copying():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(2000, 2))
    sparse = rng.normal(size=(2000, 1000)) * (rng.random((2000, 1000)) < 0.5)
    rows = build_sparse_rows(dense, *sparse.nonzero(), sparse[sparse != 0])
    reference = np.hstack([dense, sparse]).astype(np.float32)
    weights = rng.normal(size=1002)
    factors = rng.normal(size=2000)
    tracemalloc.start()
    try:
        matrix = SparseMatrix(
            pa.chunked_array([rows[:1], rows[1:1], rows[1:1500], rows[1500:]]),
            width=1002,
        )
        per_row = matrix @ weights
        per_column = factors @ matrix
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert per_row == pytest.approx(np.einsum("ij,j", reference, weights))
    assert per_column == pytest.approx(np.einsum("i,ij", factors, reference))
    assert peak_bytes < rows.nbytes / 3


def test_training_keeps_one_copy_of_labelled_sample_in_memory(spark, monkeypatch):
    def make_text(doc_id: int) -> str:
        return " ".join(
            f"{'ab'[doc_id % 2]}{word}"
            for word in random.Random(doc_id).sample(range(5000), 2000)
        )

    settings = CoTrainingSettings(exchanges=0, word_buckets=1 << 13)
    memory_peaks = []
    docs = documents(spark, {i: make_text(i) for i in range(800)})
    labels = make_df(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(800)])
    features_df = extract_features(
        docs, (), None, settings.word_buckets, settings.category_buckets
    )
    sample_bytes = 8 * features_df.agg(F.sum("n_features")).first()[0]
    arrow_bytes = pa.total_allocated_bytes()

    def fit_and_record_memory(*args, **kwargs):
        model = fit_logistic(*args, **kwargs)
        memory_peaks.append(
            tracemalloc.get_traced_memory()[1]
            + pa.total_allocated_bytes()
            - arrow_bytes
        )
        return model

    monkeypatch.setattr(quality_classifier, "fit_logistic", fit_and_record_memory)
    tracemalloc.start()
    try:
        co_train(features_df, labels, settings)
    finally:
        tracemalloc.stop()
    assert max(memory_peaks) < 2 * sample_bytes


def test_word_features_separate_classes_with_large_vocabulary(spark):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12_000)
    ]
    docs = documents(
        spark, {i: " ".join(rng.sample(words[i % 2 :: 2], 20)) for i in range(2500)}
    )
    labels = make_df(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(2000)])

    def accuracy(settings: CoTrainingSettings) -> float:
        predictions = as_mapping(
            classify(docs, labels, settings=settings), "doc_id", "kept"
        )
        return np.mean([predictions[i] == i % 2 for i in range(2000, 2500)])

    assert (
        accuracy(CoTrainingSettings(exchanges=0))
        > 0.98
        > 0.8
        > accuracy(CoTrainingSettings(exchanges=0, word_buckets=256))
    )


def test_training_samples_respect_max_features(spark):
    docs = documents(
        spark,
        {
            i: generate_text(i, 50) if i % 2 else generate_text(i, 50).upper()
            for i in range(600)
        },
    )
    labels = make_df(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(300)])
    settings = CoTrainingSettings(max_features=8000)
    features_df = extract_features(
        docs, (), None, settings.word_buckets, settings.category_buckets
    )
    min_features = features_df.agg(F.min("n_features")).first()[0]
    assert (
        0
        < sum(co_train(features_df, labels, settings).taught.values())
        <= settings.max_features / min_features
        < 300
    )


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    targets = rng.random(len(features)) < 1 / (1 + np.exp(-(features @ [2, -1] + 0.5)))
    model = fit_logistic(features, targets.astype(float), penalty=0.01)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    labels = read_input(spark, data_dir, "labels").filter("doc_id % 3 > 0")
    scored = {
        row["doc_id"]: row
        for row in as_dicts(classify(read_input(spark, data_dir, "documents"), labels))
    }
    ground_truth = {
        row["doc_id"]: row["quality"]
        for row in read_rows(data_dir, "labels")
        if row["doc_id"] % 3 == 0
    }
    assert (
        np.mean(
            [scored[doc_id]["kept"] == label for doc_id, label in ground_truth.items()]
        )
        >= 0.96
    )
    assert (
        np.mean(
            [
                (scored[doc_id]["quality_score"] - label) ** 2
                for doc_id, label in ground_truth.items()
            ]
        )
        < 0.04
    )


def test_content_view_pseudo_labels_train_metadata_view_on_unlabelled_sources(spark):
    def make_document(doc_id: int, source: str, is_good: bool) -> tuple:
        text = generate_text(doc_id, random.Random(doc_id).randint(30, 60))
        return doc_id, text if is_good else text.upper(), "en", source

    rows = [
        make_document(i, ("known farm", "known press")[i % 2], i % 2)
        for i in range(160)
    ]
    rows += [
        make_document(i, ("new farm", "new press")[i % 2], i % 2)
        for i in range(160, 400)
    ]
    docs = documents(spark, rows)
    labels = make_df(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(160)])

    def metadata_error(exchanges: int) -> float:
        settings = CoTrainingSettings(
            max_labelled=140, exchanges=exchanges, exchange_size=60
        )
        scores = as_mapping(
            classify(docs, labels, title=lit(""), settings=settings),
            "doc_id",
            "metadata_score",
        )
        return np.mean([abs(scores[i] - i % 2) for i in range(160, 400)])

    assert metadata_error(exchanges=2) < 0.1 < 0.4 < metadata_error(exchanges=0)


def test_scores_all_edge_case_rows_and_rejects_blank_documents(spark):
    texts = make_edge_case_texts() | {
        i: generate_text(i, 50) if i % 2 else generate_text(i, 50).upper()
        for i in range(100, 160)
    }
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(i, i % 2) for i in range(100, 160)] + [(101, 0), (0, None), (999, 1)],
    )
    scored = as_dicts(
        classify(
            with_dirty_records(documents(spark, texts)),
            with_dirty_records(labels),
            settings=CoTrainingSettings(exchanges=1),
        )
    )
    scores = as_mapping(scored, "doc_id", "quality_score")
    is_kept = as_mapping(scored, "doc_id", "kept")
    assert all(0 <= score <= 1 for score in scores.values())
    assert is_kept == {
        doc_id: bool(split(text)) and scores[doc_id] >= 0.5
        for doc_id, text in texts.items()
    }
    assert scores[10] == pytest.approx(scores[11]) and is_kept[101] and not is_kept[100]


def test_scores_match_single_process_co_training(spark):
    rng = random.Random(0)
    settings = CoTrainingSettings(
        exchanges=2, exchange_size=10, confidence=0.7, word_buckets=8
    )
    is_good = np.arange(200) % 2 == 1

    def make_text(doc_id: int) -> str:
        words = split(generate_text(doc_id, rng.randint(20, 60)))
        uppercase_rate = rng.uniform(0, 0.5) + 0.4 * ~is_good[doc_id]
        return " ".join(
            word.upper() if rng.random() < uppercase_rate else word for word in words
        )

    docs = documents(spark, {doc_id: make_text(doc_id) for doc_id in range(200)})
    labels = make_df(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(80)])
    rows = as_dicts(
        extract_features(docs, (), None, 8, settings.category_buckets).orderBy("doc_id")
    )
    views = [
        np.array(
            [
                np.bincount(*row[view].values(), settings.width("content"))
                for row in rows
            ]
        )
        for view in VIEWS
    ]
    shuffled_ids = [
        row["doc_id"] for row in as_dicts(labels.orderBy(xxhash64(lit(0), "doc_id")))
    ]
    held_out = [
        i
        for label in (True, False)
        for i in [i for i in shuffled_ids if is_good[i] == label][3::4]
    ]

    def calibrated_log_odds(features: np.ndarray, examples: list[tuple]) -> np.ndarray:
        train_ids, targets = map(list, zip(*examples))
        logits = fit_dense_logistic_regression(
            features[train_ids], np.array(targets, float), settings.penalty
        )(features)[:, None]
        return fit_dense_logistic_regression(
            logits[held_out], np.where(is_good[held_out], 11 / 12, 1 / 12), 1e-3
        )(logits)

    train_sets, unlabelled = [
        [(i, is_good[i]) for i in range(80) if i not in held_out] for _ in VIEWS
    ], set(range(80, 200))
    for _ in range(settings.exchanges):
        log_odds, margin = list(map(calibrated_log_odds, views, train_sets)), np.log(
            0.7 / 0.3
        )
        for teacher, sign in product((0, 1), (1, -1)):
            confident_ids = [
                i
                for i in unlabelled
                if sign * log_odds[teacher][i] >= margin
                and sign * log_odds[1 - teacher][i] > -margin
            ]
            train_sets[1 - teacher] += [
                (i, sign > 0)
                for i in sorted(
                    confident_ids, key=lambda i: -sign * log_odds[teacher][i]
                )[:5]
            ]
        unlabelled -= {i for train_set in train_sets for i, _ in train_set}
    expected = 1 / (1 + np.exp(-sum(map(calibrated_log_odds, views, train_sets))))
    scores = as_mapping(
        classify(docs, labels, categories=(), settings=settings),
        "doc_id",
        "quality_score",
    )
    assert len(unlabelled) <= 100 and scores == pytest.approx(
        dict(enumerate(expected)), abs=1e-5
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 0)], 0.25)]
)
def test_too_few_labels_fall_back_to_prior_and_keep_all_documents(
    spark, caplog, labels, score
):
    scored = as_dicts(
        classify(
            documents(spark, {1: "a", 2: "b"}), make_df(spark, LABELS_SCHEMA, labels)
        )
    )
    assert as_mapping(scored, "doc_id", "quality_score") == pytest.approx(
        {1: score, 2: score}
    )
    assert (
        as_tuples(scored, "kept", "fitted") == [(True, False)] * 2
        and "no quality model" in caplog.text
    )


def test_empty_input_returns_no_scores(spark):
    assert classify(
        documents(spark, {}), make_df(spark, LABELS_SCHEMA, [(1, 1)])
    ).isEmpty()
