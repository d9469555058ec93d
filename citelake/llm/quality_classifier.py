"""Document quality classifier trained with co-training (Blum and Mitchell, 1998).

One logistic regression uses content features and another uses page metadata. In each round, each
model pseudo-labels its most confident unlabelled documents, and the other trains on them. Both are
calibrated on held-out labels (Platt, 1999), and their log-odds are combined to score all documents.

Features are sparse, so a document's cost depends on its distinct words, not on the number of hash buckets.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, row_number, xxhash64

from citelake import scratch
from citelake.llm.quality_views import NUM_DENSE_FEATURES, VIEWS, extract_features
from citelake.llm.sparse import SparseMatrix
from citelake.operators.relational import SortOrder, union_all
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_NEWTON_STEPS = 50
_NEWTON_TOLERANCE = 1e-9
# Conjugate gradient stops once the residual norm falls to this fraction of the gradient norm.
_CG_TOLERANCE = 0.03
_MAX_CG_ITERATIONS = 200


@dataclass(frozen=True)
class CoTrainingSettings:
    """Hyperparameters for co-training.

    Training uses at most ``max_labelled`` labelled documents, sampled by hash; every ``calibration_step``-th
    of each class is held out. In each of the ``exchanges`` rounds, a view pseudo-labels at most
    ``exchange_size`` documents in proportion to the class balance, each with a probability of at least
    ``confidence``. All unlabelled documents are candidates. Very long texts can shrink either sample: the
    labelled sample is capped at ``max_features`` stored features, as are all rounds combined.
    """

    max_labelled: int = 20_000
    calibration_step: int = 4
    exchanges: int = 3
    exchange_size: int = 500
    confidence: float = 0.9
    penalty: float = 0.1
    word_buckets: int = 1 << 18
    category_buckets: int = 1 << 14
    seed: int = 0
    max_features: int = 6_000_000

    def width(self, view: str) -> int:
        return NUM_DENSE_FEATURES + (
            self.word_buckets if view == "content" else self.category_buckets
        )


@dataclass(frozen=True)
class LinearModel:
    """Linear model of the log-odds that a document is good. Predicts only the bias if it has no weights."""

    bias: float
    weights: np.ndarray | None = None

    def __call__(self, rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(rows), self.bias)
        return SparseMatrix(rows, len(self.weights)) @ self.weights + self.bias


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, the prior log-odds, and the number of pseudo-labels each view trained on."""

    views: dict[str, LinearModel]
    prior: float
    taught: dict[str, int]

    def log_odds(self, features_df: DataFrame) -> DataFrame:
        """Replace each view's feature vector with its predicted log-odds."""

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                logits = {view: self.views[view](batch[view]) for view in VIEWS}
                yield pa.record_batch(
                    {
                        name: batch[name]
                        for name in ("doc_id", "has_words", "n_features")
                    }
                    | logits
                )

        schema = "doc_id long, has_words boolean, n_features int, content double, metadata double"
        return features_df.mapInArrow(predict_batches, schema)


def classify(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("source", "lang"),
    title: Column | None = None,
    settings: CoTrainingSettings = CoTrainingSettings(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each document's ``quality_score`` (probability of being good), per-view scores and ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels are ignored, and a
    document with conflicting labels counts as good. If either class has too few labels to calibrate, every
    score is the smoothed fraction of good labels (0.5 with no labels); ``fitted`` is then false, a warning
    is logged, and no document is rejected for its score. A score equal to the threshold passes, but null,
    empty or blank texts are always rejected. Null is treated as a separate category.
    Rows are deduplicated by id, rows with a null id are dropped, and other columns are ignored.
    """
    features_df = extract_features(
        docs, categories, title, settings.word_buckets, settings.category_buckets
    )
    features_df = scratch.stage(features_df, "quality-views")
    model = co_train(features_df, labels, settings)
    is_fitted = all(
        view_model.weights is not None for view_model in model.views.values()
    )
    if not is_fitted:
        logging.getLogger(__name__).warning(
            "too few good or bad labels: no quality model was fitted"
        )
    # Both views' log-odds include the prior, so subtract it once to avoid double counting.
    quality_score = _sigmoid(col("content") + col("metadata") - model.prior)
    return model.log_odds(features_df).select(
        "doc_id",
        quality_score.alias("quality_score"),
        (col("has_words") & (quality_score >= (threshold if is_fitted else 0))).alias(
            "kept"
        ),
        lit(is_fitted).alias("fitted"),
        *(_sigmoid(col(view)).alias(f"{view}_score") for view in VIEWS),
    )


def co_train(
    features_df: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Train on the output of :func:`citelake.llm.quality_views.extract_features`, which is re-read every round."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("quality") > 0).alias("is_good"))
        .dropna()
    )
    doc_labels = scratch.stage(
        doc_labels.join(features_df.select("doc_id", "n_features"), "doc_id"),
        "verdicts",
    )
    seed_set, holdout = _collect_train_holdout(features_df, doc_labels, settings)

    is_good = np.concatenate(
        [split["is_good"].to_numpy() for split in (seed_set, holdout)]
    )
    n_good = int(is_good.sum())
    n_bad = int((~is_good).sum())
    prior = math.log((n_good + 1) / (n_bad + 1))
    if min(n_good, n_bad) < settings.calibration_step:
        return QualityModel(
            dict.fromkeys(VIEWS, LinearModel(prior)), prior, dict.fromkeys(VIEWS, 0)
        )

    def fit_views(train_sets: dict[str, pa.Table]) -> QualityModel:
        view_models = {
            view: _fit_calibrated_model(view, train_sets[view], holdout, settings)
            for view in VIEWS
        }
        return QualityModel(
            view_models,
            prior,
            {view: len(train_sets[view]) - len(seed_set) for view in VIEWS},
        )

    train_sets = dict.fromkeys(VIEWS, seed_set)
    labelled_ids = doc_labels.select("doc_id")
    model = fit_views(train_sets)
    for _ in range(settings.exchanges):
        unlabelled = scratch.stage(
            model.log_odds(features_df).join(labelled_ids, "doc_id", "left_anti"),
            "view-odds",
        )
        pseudo_labels = scratch.stage(
            _select_pseudo_labels(unlabelled, n_good / (n_good + n_bad), settings),
            "pseudo-labels",
        )
        new_examples = (
            features_df.join(broadcast(pseudo_labels), "doc_id")
            .toArrow()
            .sort_by("doc_id")
        )
        if not len(new_examples):
            break
        for view in VIEWS:
            from_other_view = new_examples.filter(pc.field("teacher") != view).select(
                seed_set.column_names
            )
            train_sets[view] = pa.concat_tables(
                [train_sets[view], from_other_view], promote_options="default"
            )
        model = fit_views(train_sets)
        labelled_ids = labelled_ids.union(pseudo_labels.select("doc_id"))
    return model


def fit_logistic(
    features: np.ndarray | SparseMatrix, targets: np.ndarray, penalty: float
) -> LinearModel:
    """Fit an L2-regularized logistic regression using truncated Newton steps with backtracking line search.

    Only Hessian-vector products are needed (Lin et al., 2008), so the Hessian is never materialized.
    """
    l2_penalties = np.append(np.full(features.shape[1], penalty), 1e-9)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return features @ weights[:-1] + weights[-1]

    def transpose_dot(row_values: np.ndarray) -> np.ndarray:
        return np.append(row_values @ features, row_values.sum())

    def loss(weights: np.ndarray) -> float:
        logits = compute_logits(weights)
        return (np.logaddexp(0, logits) - targets * logits).sum() + _dot(
            l2_penalties, weights**2
        ) / 2

    weights = np.zeros(len(l2_penalties))
    for _ in range(_MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(compute_logits(weights) / 2)) / 2
        gradient, curvature = transpose_dot(
            probs - targets
        ) + l2_penalties * weights, probs * (1 - probs)
        step = _conjugate_gradients(
            lambda v: transpose_dot(curvature * compute_logits(v)) + l2_penalties * v,
            gradient,
        )
        if _dot(gradient, step) < _NEWTON_TOLERANCE:
            weights -= step
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return LinearModel(weights[-1], weights[:-1])


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray
) -> np.ndarray:
    """Approximately solve ``A @ x = wanted``, where ``matvec`` multiplies by the positive definite matrix ``A``."""
    solution = np.zeros(len(wanted))
    residual = wanted
    direction = wanted
    sq_norm = initial_sq_norm = _dot(wanted, wanted)
    for _ in range(_MAX_CG_ITERATIONS):
        if sq_norm <= _CG_TOLERANCE**2 * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / _dot(direction, product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_sq_norm = sq_norm
        sq_norm = _dot(residual, residual)
        direction = residual + sq_norm / prev_sq_norm * direction
    return solution


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without ``@``, which wakes BLAS threads that busy-wait between calls."""
    return np.einsum("i,i", left, right)


def _collect_train_holdout(
    features_df: DataFrame, doc_labels: DataFrame, settings: CoTrainingSettings
) -> tuple[pa.Table, pa.Table]:
    """Collect the training and holdout sets, each sorted by its sampling hash.

    Splitting and sorting happen in Spark, so both are zero-copy slices of a single collected table.
    """
    hashed_labels = doc_labels.withColumn("lot", xxhash64(lit(settings.seed), "doc_id"))
    rank_in_class = row_number().over(Window.partitionBy("is_good").orderBy("lot"))
    sample = _take_within_budget(
        hashed_labels, ["lot"], settings.max_labelled, settings.max_features
    ).select(
        "doc_id",
        "is_good",
        "lot",
        (rank_in_class % settings.calibration_step == 0).alias("is_held_out"),
    )
    staged = scratch.stage(features_df.join(broadcast(sample), "doc_id"), "labelled")
    labelled = staged.orderBy("is_held_out", "lot").toArrow()
    n_train = len(labelled) - int(labelled["is_held_out"].to_numpy().sum())
    labelled = labelled.drop_columns(["is_held_out", "lot"])
    return labelled.slice(0, n_train), labelled.slice(n_train)


def _fit_calibrated_model(
    view: str, train_set: pa.Table, holdout: pa.Table, settings: CoTrainingSettings
) -> LinearModel:
    """Fit a view's model and Platt-scale it on the holdout. Smoothed targets keep it finite on separable data."""
    features = SparseMatrix(train_set[view], settings.width(view))
    base_model = fit_logistic(
        features, train_set["is_good"].to_numpy().astype(float), settings.penalty
    )
    is_good = holdout["is_good"].to_numpy()
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    platt = fit_logistic(base_model(holdout[view])[:, None], targets, penalty=1e-3)
    return LinearModel(
        platt.weights[0] * base_model.bias + platt.bias,
        platt.weights[0] * base_model.weights,
    )


def _select_pseudo_labels(
    log_odds_df: DataFrame, good_fraction: float, settings: CoTrainingSettings
) -> DataFrame:
    """Select each view's most confident documents per class, unless the other view confidently disagrees."""
    margin = math.log(settings.confidence / (1 - settings.confidence))
    selections = []
    feature_budget = settings.max_features // (2 * len(VIEWS) * settings.exchanges)
    for teacher, student in (VIEWS, VIEWS[::-1]):
        for is_good, sign, fraction in (
            (True, 1, good_fraction),
            (False, -1, 1 - good_fraction),
        ):
            confident = log_odds_df.filter(
                (sign * col(teacher) >= margin) & (sign * col(student) > -margin)
            )
            top_docs = _take_within_budget(
                confident,
                [-sign * col(teacher), "doc_id"],
                math.ceil(fraction * settings.exchange_size),
                feature_budget,
            )
            selections.append(
                top_docs.select(
                    "doc_id",
                    lit(is_good).alias("is_good"),
                    lit(teacher).alias("teacher"),
                )
            )
    return union_all(selections)


def _take_within_budget(
    rows: DataFrame, order: SortOrder, count: int, max_features: int
) -> DataFrame:
    """Take up to ``count`` rows in sort order, while the running total of features stays within ``max_features``."""
    running_total = F.sum("n_features").over(Window.orderBy(*order))
    return (
        rows.orderBy(*order)
        .limit(count)
        .withColumn("so_far", running_total)
        .filter(col("so_far") <= max_features)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
