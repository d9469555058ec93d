"""Latent Dirichlet allocation by expectation maximisation (Asuncion et al., 2009).

MLlib's EM optimiser has the same objective and priors, but keeps a graph of all document-term pairs
and shuffles it in every iteration. Here the documents are not shuffled between iterations. Each one
maps over them with the broadcast topic matrix, whose size is fixed by the vocabulary, and then
tree-aggregates the per-task counts. There is no per-document state, so a failed task is simply retried.

A fitted model can be updated with new documents by online variational Bayes (Hoffman et al., 2010),
which uses the same map and aggregation steps.

A document is a pair of lists, ``term_indexes`` and ``weights``. The topics are a matrix with a row
per term, in which every column sums to 1.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from citelake.config import TopicSettings
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Dirichlet priors, as pseudo-counts per document (split evenly across topics) and per topic-term pair.
_DOC_CONCENTRATION = 50.0
_TOPIC_CONCENTRATION = 0.1

# A document's mixture has converged once no probability changes by more than this in one iteration.
MIXTURE_TOLERANCE = TopicSettings.mixture_tolerance
# Below this, float32 rounding error could prevent a mixture from converging.
_MIN_TOLERANCE = 1e-5

_CELLS_PER_BLOCK = 16_384
_PARTIAL_SUMS_PER_TASK = 64

Batches = Iterable[pa.RecordBatch]


def fit(
    vectors: DataFrame,
    tasks: int,
    num_terms: int,
    num_topics: int,
    iterations: int,
    seed: int,
    tolerance: float = MIXTURE_TOLERANCE,
) -> np.ndarray:
    """Fit the topic matrix on all ``vectors``, which are cached in ``tasks`` partitions during training."""
    return normalize_weights(
        fit_weights(vectors, tasks, num_terms, num_topics, iterations, seed, tolerance)
    )


def fit_weights(
    vectors: DataFrame,
    tasks: int,
    num_terms: int,
    num_topics: int,
    iterations: int,
    seed: int,
    tolerance: float,
) -> np.ndarray:
    """Like :func:`fit`, but unnormalised: each column sums to the corpus weight attributed to its topic."""
    weights = np.random.default_rng(seed).exponential(size=(num_terms, num_topics))
    blocks = _pack_vectors(vectors, tasks).persist()
    try:
        for _ in range(iterations):
            weights = (
                _expected_counts(blocks, tasks, normalize_weights(weights), tolerance)
                + _TOPIC_CONCENTRATION
            )
    finally:
        blocks.unpersist()
    return weights


def update_topic_weights(
    weights: np.ndarray,
    batch: DataFrame,
    tasks: int,
    batch_fraction: float,
    decay: float,
    tolerance: float,
) -> np.ndarray:
    """Apply one online variational Bayes update to the topics' Dirichlet ``weights``.

    ``batch_fraction`` is the batch's share of all documents seen so far, including the batch. It scales the
    batch counts up to corpus size, and the learning rate is ``batch_fraction ** decay``. A ``decay`` of 1
    weights all documents equally; values closer to 0.5 favour recent ones.
    """
    topics = np.exp(digamma(weights) - digamma(weights.sum(axis=0)))
    counts = _expected_counts(
        _pack_vectors(batch, tasks), tasks, topics, tolerance, variational=True
    )
    learning_rate = batch_fraction**decay
    return (1 - learning_rate) * weights + learning_rate * (
        counts / batch_fraction + _TOPIC_CONCENTRATION
    )


def digamma(values: np.ndarray) -> np.ndarray:
    """Approximate digamma for positive values to nine digits, using six recurrence steps and the asymptotic series."""
    shifted = values + 6
    inv_square = shifted**-2
    tail = inv_square * (
        1 / 12 - inv_square * (1 / 120 - inv_square * (1 / 252 - inv_square / 240))
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        - tail
        - sum(1 / (values + step) for step in range(6))
    )


def normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)


def with_topic_mixtures(
    vectors: DataFrame, topics: np.ndarray, tolerance: float = MIXTURE_TOLERANCE
) -> DataFrame:
    """Add a ``mixture`` column of topic probabilities, which are all zero for a document without terms."""
    broadcast_topics = vectors.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(topics)
    )

    @arrow_udf("array<double>")
    def infer_mixtures(term_indexes: pa.Array, weights: pa.Array) -> pa.Array:
        num_topics = broadcast_topics.value.shape[1]
        mixtures = np.zeros((len(weights), num_topics))
        for doc_indexes, terms, amounts in _blocks(term_indexes, weights):
            mixtures[doc_indexes] = _infer_topic_mixtures(
                broadcast_topics.value.take(terms, axis=0), amounts, tolerance
            )
        return pa.ListArray.from_arrays(
            np.arange(len(weights) + 1) * num_topics, mixtures.ravel()
        )

    return vectors.withColumn("mixture", infer_mixtures("term_indexes", "weights"))


def _pack_vectors(vectors: DataFrame, tasks: int) -> DataFrame:
    repartitioned = vectors.select("term_indexes", "weights").repartition(tasks)
    return repartitioned.mapInArrow(
        _pack_blocks, "width bigint, terms binary, amounts binary"
    )


def _expected_counts(
    blocks: DataFrame,
    tasks: int,
    topics: np.ndarray,
    tolerance: float,
    variational: bool = False,
) -> np.ndarray:
    """Run the E-step, returning how much of each term's corpus weight is attributed to each topic."""
    broadcast_topics = blocks.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(topics, np.float32)
    )

    def compute_partition_counts(batches: Batches) -> Batches:
        counts = np.zeros(broadcast_topics.value.T.shape)
        for terms, amounts in _unpack_blocks(batches):
            likelihoods = broadcast_topics.value.take(terms, axis=0)
            mixtures = _infer_topic_mixtures(
                likelihoods, amounts, tolerance, variational
            )
            ratios = _observed_to_expected_ratio(likelihoods, amounts, mixtures).astype(
                np.float64
            )
            for topic_counts, topic_probs in zip(counts, mixtures.T.astype(np.float64)):
                np.add.at(
                    topic_counts, terms.ravel(), (ratios * topic_probs[:, None]).ravel()
                )
        yield _pack_counts(counts)

    partial_sums = blocks.mapInArrow(compute_partition_counts, "counts binary")
    while tasks > _PARTIAL_SUMS_PER_TASK:
        tasks = math.ceil(tasks / _PARTIAL_SUMS_PER_TASK)
        partial_sums = partial_sums.repartition(tasks).mapInArrow(
            _merge_counts, "counts binary"
        )
    totals = _sum_counts(partial_sums.toArrow().to_batches())
    broadcast_topics.destroy()
    return totals.reshape(topics.T.shape).T * topics


def _infer_topic_mixtures(
    likelihoods: np.ndarray,
    amounts: np.ndarray,
    tolerance: float,
    variational: bool = False,
) -> np.ndarray:
    """Infer each document's topic probabilities from its terms' likelihoods under each topic.

    Convergence is checked per document, so the result doesn't depend on the other documents in the block.
    The ``variational`` form uses each topic's geometric mean under the posterior instead of its mean.
    """
    num_docs, _, num_topics = likelihoods.shape
    mixtures = np.full((num_docs, num_topics), 1 / num_topics, likelihoods.dtype)
    rows, probs, active = np.arange(num_docs), mixtures.copy(), np.ones(num_docs, bool)
    while len(rows):
        gradient = (
            _observed_to_expected_ratio(likelihoods, amounts, probs)[:, None, :]
            @ likelihoods
        )[:, 0]
        weights = probs * gradient + _DOC_CONCENTRATION / num_topics
        weights = np.exp(digamma(weights)) if variational else weights
        delta = (weights / weights.sum(axis=1, keepdims=True) - probs) * active[:, None]
        probs, active = probs + delta, (
            np.abs(delta) > max(tolerance, _MIN_TOLERANCE)
        ).any(axis=1)
        # Dropping converged documents copies the arrays, so it is only worthwhile once they are the majority.
        if 2 * np.count_nonzero(active) < len(rows):
            mixtures[rows] = probs
            state = (rows, probs, likelihoods, amounts, active)
            rows, probs, likelihoods, amounts, active = (
                values[active] for values in state
            )
    return mixtures


def _observed_to_expected_ratio(
    likelihoods: np.ndarray, amounts: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Divide each term's weight in a document by its likelihood under the document's topic mixture."""
    return amounts / (likelihoods @ mixtures[:, :, None])[:, :, 0]


def _blocks(
    term_indexes: pa.Array, weights: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of non-empty documents of similar length as (row indexes, terms, zero-padded weights)."""
    lengths = term_indexes.value_lengths().fill_null(0).to_numpy()
    all_terms = term_indexes.flatten().to_numpy()
    all_weights = weights.flatten().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
    while len(longest_first):
        positions = np.arange(lengths[longest_first[0]])
        doc_indexes, longest_first = np.split(
            longest_first, [max(1, _CELLS_PER_BLOCK // len(positions))]
        )
        mask = positions < lengths[doc_indexes, None]
        flat_indexes = (offsets[doc_indexes, None] + positions) * mask
        yield doc_indexes, all_terms[flat_indexes], all_weights[flat_indexes] * mask


def _pack_blocks(batches: Batches) -> Batches:
    """Serialise blocks to bytes, so each iteration can read them from the cache without conversion."""
    for batch in batches:
        for _, terms, amounts in _blocks(*batch.columns):
            block = {
                "width": terms.shape[1],
                "terms": terms.tobytes(),
                "amounts": amounts.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([block])


def _unpack_blocks(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for width, terms, amounts in zip(*batch.to_pydict().values()):
            indexes = np.frombuffer(terms, np.int32).astype(np.intp)
            yield indexes.reshape(-1, width), np.frombuffer(
                amounts, np.float32
            ).reshape(-1, width)


def _pack_counts(counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"counts": [counts.astype(np.float32).tobytes()]})


def _sum_counts(batches: Batches) -> np.ndarray:
    partial_sums = (
        np.frombuffer(packed.as_buffer(), np.float32)
        for batch in batches
        for packed in batch["counts"]
    )
    return sum(partial_sums, np.zeros(1))


def _merge_counts(batches: Batches) -> Batches:
    yield _pack_counts(_sum_counts(batches))
