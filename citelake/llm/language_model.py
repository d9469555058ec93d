"""Leave-one-out stupid-backoff scores (Brants et al., 2007) for every document in a corpus.

The model is fully distributed. Documents are exploded into n-grams, which are hash-partitioned into shards.
Each shard is aggregated into a count table and joined back to its n-grams, and the scores are then
summed per document.

N-grams are pre-aggregated within blocks of documents, so even the most frequent is shuffled only once per
block, and they are shuffled as array columns. Blocks are hashed into lanes (salt buckets) for a two-stage
aggregation, within and then across lanes, so group sizes stay bounded as the corpus grows. N-grams are
identified by 64-bit hashes.

:class:`NgramModel` stores the counts as a flat table, so a model fitted on one corpus can score another.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, exp, inline, lit, pmod, try_divide

from citelake import scratch
from citelake.functions.numbers import total
from citelake.llm.batches import (
    entries,
    hash_ngrams,
    hash_words,
    pack_rows_by_shard,
    find_run_starts,
    assign_shards,
    slices,
    split_words,
)
from citelake.llm.rows import deduplicate_by_key
from citelake.llm.skew import salted_join
from citelake.operators.relational import sum_by, union_all
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NGRAMS_PER_SHARD = 2_000_000
_BLOCKS_PER_LANE = 16_384
_COUNT_TABLE_SCHEMA = "shard int, lane int, known array<long>, totals array<long>"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backoffs long, n_unseen long, log_score double"
)


def backoff_scores(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    passes: int = 3,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Score each document using the n-gram counts of all other documents.

    Words are split on ASCII whitespace, with A-Z lowercased. A word's score is the relative frequency
    of the longest n-gram that ends in it and occurs in another document, multiplied by ``backoff`` for each
    context word dropped. A word that occurs in no other document backs off once more, to a count of 1.

    Returns ``n_words``, ``n_backoffs``, ``n_unseen``, ``log_score`` (the sum of natural logarithms) and
    ``perplexity``. Null or empty text scores 0 and has null perplexity. Duplicate texts with different ids
    contribute to each other's counts. Rows are deduplicated by id, rows with a null id are dropped, and
    other columns are ignored.

    Shards are processed in ``passes`` sequential passes to reduce peak shuffle storage.
    Neither ``passes`` nor ``block_bytes`` affects the scores.
    """
    if order < 1 or passes < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "order and passes must be positive, and backoff above 0 and at most 1"
        )
    spark = docs.sparkSession
    staged = _stage_blocks(docs, block_bytes)
    blocks = staged.read(spark)
    corpus_words = staged.totals["words"]
    num_lanes = max(1, math.ceil(staged.totals["blocks"] / _BLOCKS_PER_LANE))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_shards = passes * max(
        shuffle_partitions,
        math.ceil(corpus_words * order / num_lanes / passes / _NGRAMS_PER_SHARD),
    )

    counts_by_pass = []
    with scratch.releasing_shuffles(spark):
        for shard_start, shard_stop in pairwise(
            range(0, num_shards + 1, num_shards // passes)
        ):
            ngrams = _explode_ngrams(
                blocks, order, num_shards, range(shard_start, shard_stop)
            )
            ngrams = ngrams.withColumn("lane", pmod(F.hash("block"), lit(num_lanes)))
            tables = (
                _build_count_tables(ngrams)
                if num_lanes == 1
                else _build_count_tables_across_lanes(ngrams, num_shards, num_lanes)
            )
            counts_by_pass.append(
                scratch.stage(_join_counts(ngrams, tables), "ngram-counts")
            )

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        documents = _deserialize_block(block["documents"][0])
        other_block_counts = entries(counts.sort_by("shard")["elsewhere"])
        keys, ends_by_size, doc_indices = _extract_ngrams(documents, order)
        other_doc_counts = _leave_one_out_counts(
            keys, doc_indices[np.concatenate(ends_by_size)], other_block_counts
        )
        other_doc_words = corpus_words - np.bincount(doc_indices)[doc_indices]
        return _score_block(
            documents,
            ends_by_size,
            doc_indices,
            other_doc_counts,
            other_doc_words,
            backoff,
        )

    return _score_blocks(blocks, union_all(counts_by_pass), score)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model: ``counts`` holds each hashed ``ngram`` and its ``count``, and ``words`` is the corpus size."""

    counts: DataFrame
    words: int
    order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, block_bytes: int = 2 << 20
    ) -> "NgramModel":
        """Count the n-grams of all documents, preprocessed as in :func:`backoff_scores`."""
        staged = _stage_blocks(docs, block_bytes)
        block_counts = _to_ngram_rows(staged.read(docs.sparkSession), order)
        return cls(
            scratch.stage(sum_by(block_counts.drop("block"), "ngram"), "ngrams"),
            staged.totals["words"],
            order,
        )

    def score(
        self, docs: DataFrame, backoff: float = 0.4, block_bytes: int = 2 << 20
    ) -> DataFrame:
        """Score documents using only this model's counts. Returns the same columns as :func:`backoff_scores`."""
        words = self.words
        order = self.order
        blocks = _stage_blocks(docs, block_bytes).read(docs.sparkSession)

        def score(block: pa.Table, model_counts: pa.Table) -> pa.Table:
            documents = _deserialize_block(block["documents"][0])
            keys, ends_by_size, doc_indices = _extract_ngrams(documents, order)
            counts = (
                model_counts["count"]
                .take(pc.index_in(keys.view(np.int64), model_counts["ngram"]))
                .fill_null(0)
                .to_numpy()
            )
            return _score_block(
                documents,
                ends_by_size,
                doc_indices,
                counts,
                np.full(len(doc_indices), words),
                backoff,
            )

        query_ngrams = scratch.stage(
            _to_ngram_rows(blocks, order).drop("count"), "wanted-ngrams"
        )
        return _score_blocks(
            blocks, salted_join(query_ngrams, self.counts, "ngram"), score
        )


def _score_blocks(blocks: DataFrame, counts: DataFrame, score: Callable) -> DataFrame:
    scores = (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(score, _SCORES_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", exp(try_divide(-col("log_score"), "n_words"))
    )


def _to_ngram_rows(blocks: DataFrame, order: int) -> DataFrame:
    ngram_arrays = _explode_ngrams(blocks, order, 1, range(1))
    return ngram_arrays.select("block", inline(arrays_zip("ngrams", "counts"))).toDF(
        "block", "ngram", "count"
    )


def _stage_blocks(docs: DataFrame, block_bytes: int) -> scratch.StagedTable:
    """Stage whole documents in compressed blocks, each keyed by the id of its first document."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, block_bytes):
            lowercased = pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pc.ascii_lower(batch["text"])}
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink,
                lowercased.schema,
                options=pa.ipc.IpcWriteOptions(compression="zstd"),
            ) as stream:
                stream.write(lowercased)
            n_words = len(split_words(batch["text"])[0])
            documents = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {
                    "block": batch["doc_id"][:1],
                    "n_words": [n_words],
                    "documents": [documents],
                }
            )

    blocks = deduplicate_by_key(docs, "doc_id", "text").mapInArrow(
        serialize_blocks, "block long, n_words long, documents binary"
    )
    return scratch.StagedTable(
        blocks, "text-blocks", words=total("n_words"), blocks=F.count("*")
    )


def _explode_ngrams(
    blocks: DataFrame, order: int, num_shards: int, wanted: range
) -> DataFrame:
    """Return the sorted distinct n-grams and their in-block counts, per block and shard in ``wanted``."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, documents in zip(batch["block"], batch["documents"]):
                keys = _extract_ngrams(_deserialize_block(documents), order)[0]
                shard_ids = assign_shards(keys, num_shards)
                keys, counts = np.unique(
                    keys[(wanted.start <= shard_ids) & (shard_ids < wanted.stop)],
                    return_counts=True,
                )
                rows = pack_rows_by_shard(
                    assign_shards(keys, num_shards),
                    ngrams=keys.view(np.int64),
                    counts=counts.astype(np.int32),
                )
                yield pa.record_batch(
                    {**rows, "block": pa.repeat(block, len(rows["shard"]))}
                )

    return blocks.mapInArrow(
        explode, "shard int, ngrams array<long>, counts array<int>, block long"
    )


def _build_count_tables(ngrams: DataFrame) -> DataFrame:
    """Return, per shard, the sorted n-grams that occur in multiple blocks and their corpus counts.

    Other n-grams are omitted because their corpus count equals their in-block count.
    """

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        keys, totals, blocks_per_ngram = _sum_ngram_counts(shard)
        group_key = {"shard": shard["shard"][:1], "lane": shard["lane"][:1]}
        return pa.table(
            {
                **group_key,
                "known": [keys[blocks_per_ngram > 1]],
                "totals": [totals[blocks_per_ngram > 1]],
            }
        )

    return ngrams.groupBy("shard", "lane").applyInArrow(
        aggregate_shard, _COUNT_TABLE_SCHEMA
    )


def _build_count_tables_across_lanes(
    ngrams: DataFrame, num_shards: int, num_lanes: int
) -> DataFrame:
    """Return each lane's repeated n-grams and their corpus counts, in multiple rows per shard and lane.

    A lane's partial sums for a shard are split into ``num_lanes`` parts, so groups in both aggregation stages
    are shard-sized. Within a group, an n-gram appears at most once per block of the lane in the first stage,
    and at most once per lane in the second.
    """

    def aggregate_lane(shard: pa.Table) -> pa.Table:
        keys, totals, _ = _sum_ngram_counts(shard)
        rows = pack_rows_by_shard(
            assign_shards(keys.view(np.uint64), num_shards * num_lanes),
            ngrams=keys,
            counts=totals,
        )
        part_ids = rows.pop("shard")
        return pa.table(
            {
                "lane": pa.repeat(shard["lane"][0], len(part_ids)),
                "part": part_ids,
                **rows,
            }
        )

    def merge_partial_counts(part: pa.Table) -> pa.Table:
        keys, totals, _ = _sum_ngram_counts(part)
        indices_by_lane = [
            np.searchsorted(keys, lane_ngrams.values.to_numpy())
            for lane_ngrams in part["ngrams"]
        ]
        repeated_indices = [idx[totals[idx] > 1] for idx in indices_by_lane]
        array_columns = {
            "known": [keys[idx] for idx in repeated_indices],
            "totals": [totals[idx] for idx in repeated_indices],
        }
        return pa.table(
            {
                "shard": part["part"].to_numpy() // num_lanes,
                "lane": part["lane"],
                **array_columns,
            }
        )

    schema = "lane int, part int, ngrams array<long>, counts array<long>"
    partial_counts = ngrams.groupBy("shard", "lane").applyInArrow(
        aggregate_lane, schema
    )
    return partial_counts.groupBy("part").applyInArrow(
        merge_partial_counts, _COUNT_TABLE_SCHEMA
    )


def _sum_ngram_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, their summed counts, and the number of rows containing each."""
    keys = entries(rows["ngrams"])
    sort_indices = np.argsort(keys, kind="stable")
    run_starts = find_run_starts(keys[sort_indices])
    totals = np.add.reduceat(
        entries(rows["counts"])[sort_indices], run_starts, dtype=np.int64
    )
    return keys[sort_indices[run_starts]], totals, np.diff(run_starts, append=len(keys))


def _join_counts(ngrams: DataFrame, tables: DataFrame) -> DataFrame:
    """Replace each exploded n-gram with its count in all other blocks."""

    def lookup_counts(shard: pa.Table, count_table: pa.Table) -> pa.Table:
        keys = entries(shard["ngrams"])
        table_keys = entries(count_table["known"])
        sort_indices = np.argsort(table_keys, kind="stable")
        table_keys = table_keys[sort_indices]
        totals = entries(count_table["totals"])[sort_indices]
        positions = np.searchsorted(table_keys, keys)
        matched = np.flatnonzero(positions < len(table_keys))
        matched = matched[table_keys[positions[matched]] == keys[matched]]
        other_block_counts = np.zeros(len(keys), np.int64)
        other_block_counts[matched] = (
            totals[positions[matched]] - entries(shard["counts"])[matched]
        )
        offsets = np.append(0, np.cumsum(pc.list_value_length(shard["ngrams"]))).astype(
            np.int32
        )
        return shard.select(["block", "shard"]).append_column(
            "elsewhere", pa.ListArray.from_arrays(offsets, other_block_counts)
        )

    cogrouped = ngrams.groupBy("shard", "lane").cogroup(tables.groupBy("shard", "lane"))
    return cogrouped.applyInArrow(
        lookup_counts, "block long, shard int, elsewhere array<long>"
    )


def _score_block(
    block: pa.RecordBatch,
    ends_by_size: list[np.ndarray],
    doc_indices: np.ndarray,
    counts: np.ndarray,
    model_words: np.ndarray,
    backoff: float,
) -> pa.Table:
    """Compute the score of each document in a block.

    ``counts`` holds the model's count for each n-gram from :func:`_extract_ngrams`, and ``model_words``
    holds the corpus size to use for each word.
    """
    n_words = np.bincount(doc_indices, minlength=len(block))

    # Every word starts as unseen. Each n-gram ending in it then overwrites its frequency or adds a backoff.
    context_counts = np.maximum(model_words, 1)
    frequency = 1 / context_counts
    backoffs = np.zeros(len(doc_indices))
    seen = np.zeros(len(doc_indices), bool)
    for ends in ends_by_size:
        count, counts = np.split(counts, [len(ends)])
        matched = ends[count > 0]
        frequency[matched], seen[matched] = (
            count[count > 0] / context_counts[matched],
            True,
        )
        backoffs[ends[count == 0]] += 1
        context_counts = np.zeros(len(doc_indices) + 1, np.int64)
        context_counts[ends + 1] = count

    def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(block)).astype(dtype)

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": n_words,
            "n_backoffs": sum_by_document(backoffs, np.int64),
            "n_unseen": sum_by_document(~seen, np.int64),
            "log_score": sum_by_document(
                np.log(frequency) + backoffs * math.log(backoff), np.float64
            ),
        }
    )


def _leave_one_out_counts(
    keys: np.ndarray, doc_indices: np.ndarray, other_block_counts: np.ndarray
) -> np.ndarray:
    """Return the corpus count for each n-gram occurrence in a block, excluding its own document."""
    sort_indices = np.argsort(keys, kind="stable")
    keys = keys[sort_indices]
    doc_indices = doc_indices[sort_indices]
    block_counts = np.diff(find_run_starts(keys), append=len(keys))
    doc_counts = np.diff(find_run_starts(keys, doc_indices), append=len(keys))
    counts = np.empty(len(keys), np.int64)
    counts[sort_indices] = np.repeat(
        other_block_counts + block_counts, block_counts
    ) - np.repeat(doc_counts, doc_counts)
    return counts


def _extract_ngrams(
    block: pa.RecordBatch, order: int
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return all n-gram hashes (shortest first), their last-word indices per size, and each word's document index."""
    all_words, doc_indices = split_words(block["text"])
    hashes = hash_words(all_words)
    keys, starts_by_size = zip(
        *(hash_ngrams(hashes, doc_indices, size) for size in range(1, order + 1))
    )
    return (
        np.concatenate(keys),
        [starts + offset for offset, starts in enumerate(starts_by_size)],
        doc_indices,
    )


def _deserialize_block(documents: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(documents.as_buffer()).read_next_batch()
