"""Exact nearest-neighbour search over abstracts, using the cosine similarity of their TF-IDF vectors.

Query vectors are broadcast in size-limited blocks, so the corpus is not shuffled for the search. Each task
matches rare terms through an inverted index of the block. The most frequent terms would match almost every
query-document pair, so their contribution to the cosine is first upper-bounded by the product of two norms
(Anastasiu and Karypis, 2014). It is computed exactly where the bound reaches a query's current top-k threshold.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, size, xxhash64

from citelake.config import TopicSettings
from citelake.functions.numbers import total
from citelake.operators.features import (
    build_vocabulary,
    compute_tfidf_vectors,
    tokenize_abstracts,
)
from citelake.operators.relational import top_k_per_group, union_all
from citelake.scratch import StagedTable, stage
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Term indexes are assigned by descending frequency, so indexes below this are the most frequent terms.
_MAX_DENSE_TERMS = 128
_PAIRS_PER_BATCH = 1 << 17
_MAX_DOCUMENTS_PER_BATCH = 512
# Round similarities to this many decimals for ranking, so floating-point summation order can't break ties.
_DECIMALS = 9

_NEIGHBOURS_SCHEMA = "query_id string, work_id string, similarity double, rounded double, shared_terms int"


def similar_papers(
    works: DataFrame,
    requests: DataFrame,
    limit: int = 20,
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Return the other works most similar to each request's ``work_id``, among those sharing at least one term.

    A request returns no rows if its work is unknown, has too short an abstract or has no vocabulary terms.
    """
    documents = stage(
        tokenize_abstracts(works.select("work_id", "abstract")), "documents"
    )
    vectors = stage(
        compute_tfidf_vectors(
            documents, build_vocabulary(documents, settings), precise=True
        ),
        "vectors",
    )
    neighbours = find_nearest_neighbours(
        vectors, vectors.join(requests, "work_id", "left_semi"), limit
    )
    queries = requests.select("request_id", col("work_id").alias("query_id"))
    return (
        works.join(neighbours, "work_id")
        .join(queries, "query_id")
        .select(
            "request_id",
            "work_id",
            "rank",
            "similarity",
            "shared_terms",
            "title",
            "year",
        )
    )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, limit: int, weights_per_scan: int = 1 << 20
) -> DataFrame:
    """Return each query's ``limit`` nearest neighbours, excluding itself, with ``query_id``, ``work_id`` and ``rank``.

    Both inputs come from :func:`~citelake.operators.features.compute_tfidf_vectors`. If the queries exceed
    ``weights_per_scan``, they are hash-partitioned across several scans. Each task emits only its local
    top-k per query.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    spark = vectors.sparkSession
    columns = ("work_id", "term_indexes", "weights")
    staged = StagedTable(
        queries.select(*columns),
        "queries",
        weights=total(size("weights") + _MAX_DENSE_TERMS),
    )
    num_scans = max(1, math.ceil(staged.totals["weights"] / weights_per_scan))

    def run_scan(scan_id: int) -> DataFrame:
        query_block = (
            staged.read(spark)
            .filter(pmod(xxhash64("work_id"), lit(num_scans)) == scan_id)
            .toArrow()
        )
        broadcast_queries = spark.sparkContext.broadcast(query_block)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if len(broadcast_queries.value):
                accumulator = TopKAccumulator(broadcast_queries.value, limit)
                for batch in batches:
                    accumulator.consider(batch)
                yield from accumulator.batches()

        candidates = vectors.select(*columns).mapInArrow(
            search_partition, _NEIGHBOURS_SCHEMA
        )
        top_k = stage(
            top_k_per_group(
                candidates, ["query_id"], [desc("rounded"), "work_id"], limit
            ),
            "neighbours",
        )
        broadcast_queries.destroy()
        return top_k.drop("rounded")

    return union_all(map(run_scan, range(num_scans)))


class _UnitVectors:
    """L2-normalised vectors, stored as a dense matrix for common terms and term-sorted sparse arrays for the rest."""

    def __init__(self, vectors: pa.Table | pa.RecordBatch):
        self.ids = vectors["work_id"]
        rows = pc.list_parent_indices(vectors["weights"]).to_numpy()
        terms, weights = (
            pc.list_flatten(vectors[name]).to_numpy()
            for name in ("term_indexes", "weights")
        )
        weights = (
            weights
            / np.maximum(
                np.sqrt(np.bincount(rows, weights**2)), np.finfo(float).tiny
            )[rows]
        )
        common_idx, rare_idx = np.split(
            np.argsort(terms, kind="stable"),
            [np.count_nonzero(terms < _MAX_DENSE_TERMS)],
        )
        self.rows = rows[rare_idx]
        self.terms = terms[rare_idx]
        self.weights = weights[rare_idx]
        self.common, self.has_common = np.zeros((2, len(vectors), _MAX_DENSE_TERMS))
        self.common[rows[common_idx], terms[common_idx]] = weights[common_idx]
        self.has_common[rows[common_idx], terms[common_idx]] = 1
        self.common_norms = np.linalg.norm(self.common, axis=1)


class TopKAccumulator:
    """Tracks the running top-k documents for a block of queries. ``scored`` counts the pairs scored in full."""

    def __init__(self, queries: pa.Table, limit: int):
        self._queries = _UnitVectors(queries)
        self._limit = limit
        self._best: list[pa.Table] = []
        self._floors = np.zeros(len(queries))
        self.scored = 0

    def consider(self, documents: pa.RecordBatch) -> None:
        batch_size = min(
            _MAX_DOCUMENTS_PER_BATCH, math.ceil(_PAIRS_PER_BATCH / len(self._floors))
        )
        for start in range(0, len(documents), batch_size):
            if len(
                candidates := self._contenders(
                    _UnitVectors(documents.slice(start, batch_size))
                )
            ):
                self._admit(candidates)

    def batches(self) -> list[pa.RecordBatch]:
        return [
            batch
            for table in self._best
            for batch in table.drop_columns("query").to_batches()
        ]

    def _contenders(self, documents: _UnitVectors) -> pa.Table:
        queries = self._queries
        thresholds = self._floors - 10.0**-_DECIMALS
        cosines, shared_terms = self._on_rare_terms(documents)
        is_candidate = (
            cosines + np.outer(documents.common_norms, queries.common_norms)
            >= thresholds
        )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        self.scored += len(rows) * len(columns)
        cosines = (
            cosines[np.ix_(rows, columns)]
            + documents.common[rows] @ queries.common[columns].T
        )
        shared_terms = (
            shared_terms[np.ix_(rows, columns)]
            + documents.has_common[rows] @ queries.has_common[columns].T
        )
        pair_idx = row_idx, column_idx = np.nonzero(
            (shared_terms > 0) & (cosines >= thresholds[columns])
        )
        candidates = {
            "query": columns[column_idx],
            "query_id": queries.ids.take(columns[column_idx]),
            "work_id": documents.ids.take(rows[row_idx]),
            "similarity": cosines[pair_idx],
            "rounded": cosines[pair_idx].round(_DECIMALS),
            "shared_terms": shared_terms[pair_idx].astype(np.int32),
        }
        return pa.table(candidates).filter(
            pc.not_equal(candidates["query_id"], candidates["work_id"])
        )

    def _on_rare_terms(self, documents: _UnitVectors) -> list[np.ndarray]:
        """Return the dot product over rare terms and the shared rare term count for each document-query pair."""
        queries = self._queries
        shape = (len(documents.ids), len(self._floors))
        start, end = (
            np.searchsorted(queries.terms, documents.terms, side)
            for side in ("left", "right")
        )
        doc_idx = np.repeat(np.arange(len(start)), end - start)
        query_idx = np.arange(len(doc_idx)) + (end - np.cumsum(end - start))[doc_idx]
        flat_idx, products = (
            documents.rows[doc_idx] * shape[1] + queries.rows[query_idx],
            documents.weights[doc_idx],
        )
        products *= queries.weights[query_idx]
        return [
            np.bincount(flat_idx, weights, math.prod(shape)).reshape(shape)
            for weights in (products, None)
        ]

    def _admit(self, candidates: pa.Table) -> None:
        sort_keys = [
            ("query", "ascending"),
            ("rounded", "descending"),
            ("work_id", "ascending"),
        ]
        ranked = pa.concat_tables([*self._best, candidates]).sort_by(sort_keys)
        query_idx = ranked["query"].to_numpy()
        rank = np.arange(1, len(query_idx) + 1) - np.searchsorted(query_idx, query_idx)
        self._floors[query_idx[rank == self._limit]] = ranked["rounded"].to_numpy()[
            rank == self._limit
        ]
        self._best = [ranked.filter(rank <= self._limit)]
