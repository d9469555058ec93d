"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing (Norouzi et al., 2012).

Each code is split into ``m`` segments, with one hash table per segment. Step ``t`` of a search probes
table ``t % m`` at radius ``t // m``. Any code not found in steps 0 to ``t`` differs from the query
in more than ``t`` bits, so the search stops as soon as the k-th verified distance is at most ``t``.

Rows are hash-partitioned into shards by id. Each shard is indexed once, all queries are streamed through
its index in batches, and the per-shard results are merged into a global top k.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    conv,
    count,
    explode,
    isnan,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    rpad,
    sequence,
    transform,
    unhex,
    when,
    xxhash64,
)

from citelake import scratch
from citelake.llm.batches import ranges, to_byte_buffer, find_run_starts
from citelake.llm.rows import deduplicate_by_key
from citelake.operators.relational import top_k_per_group
from citelake.session import register_pickle_by_value, task_count

register_pickle_by_value(__name__)

_MIN_SHARD_ROWS = 8192
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, distance long"


def binary_quantize(vector: Column | str) -> Column:
    """Quantize a vector to one bit per dimension, set where the value is positive. Null input returns null."""
    bits = array_join(
        transform(vector, lambda x: when((x > 0) & ~isnan(x), "1").otherwise("0")), ""
    )
    octets = regexp_extract_all(concat(bits, lit("0" * 7)), lit(".{8}"), 0)
    return unhex(
        array_join(
            transform(octets, lambda octet: lpad(conv(octet, 2, 16), 2, "0")), ""
        )
    )


def find_nearest_codes(
    corpus: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 1 << 20
) -> DataFrame:
    """Return the ``k`` nearest corpus rows per query by Hamming ``distance``, with a 1-based ``rank``.

    ``corpus`` has ``vec_id`` and a binary ``code``; ``queries`` has ``query_id`` and ``code``. Ties go to
    the smaller id, and all rows are returned if there are fewer than ``k``. Codes are never truncated;
    shorter ones are zero-padded. In both inputs, rows with a null id or code are dropped, rows are
    deduplicated by id, and other columns are ignored. ``shard_rows`` affects only task size, not the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = corpus.sparkSession
    staged_corpus = _stage_codes(corpus, "vec_id")
    staged_queries = _stage_codes(queries, "query_id")
    width = max(staged_corpus.totals["width"] or 1, staged_queries.totals["width"] or 1)
    num_shards = task_count(
        spark, staged_corpus.totals["size"], _MIN_SHARD_ROWS, shard_rows
    )

    def read_with_shard(table: scratch.StagedTable, shard: Column) -> DataFrame:
        code = rpad("code", width, lit(b"\0"))
        is_query = lit(table is staged_queries)
        return table.read(spark).select(
            shard.alias("shard"), is_query.alias("is_query"), "id", code.alias("code")
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_shard = None
        for (shard, is_query), group in groupby(
            _split_batches_by_shard(batches), itemgetter(0)
        ):
            shard_batches = map(itemgetter(1), group)
            if not is_query:
                corpus_batch = (
                    pa.Table.from_batches(shard_batches)
                    .combine_chunks()
                    .to_batches()[0]
                )
                indexed_shard, index = shard, MultiIndex(
                    corpus_batch["id"].to_numpy(),
                    _to_code_matrix(corpus_batch, width),
                    k,
                )
            elif shard == indexed_shard:
                yield from (
                    _search_batch(
                        index, batch["id"].to_numpy(), _to_code_matrix(batch, width)
                    )
                    for batch in shard_batches
                )

    hash_shard = pmod(xxhash64("id"), lit(num_shards))
    all_shards = explode(sequence(lit(0), lit(num_shards - 1)))
    sharded = (
        read_with_shard(staged_corpus, hash_shard)
        .union(read_with_shard(staged_queries, all_shards))
        .repartition(2 * num_shards, "shard")
    )
    shard_top_k = sharded.sortWithinPartitions("shard", "is_query").mapInArrow(
        search_partition, _NEIGHBOURS_SCHEMA
    )
    return top_k_per_group(shard_top_k, ["query_id"], ["distance", "vec_id"], k)


class MultiIndex:
    """Per-segment hash tables over a byte matrix of codes. ``verified`` counts the distances computed so far."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        # Among duplicate codes, only the k smallest ids can appear in a result.
        order = np.lexsort((ids, *_to_uint64_words(codes).T))
        starts = find_run_starts(*_to_uint64_words(codes[order]).T)
        order = order[ranges(starts, np.minimum(np.diff(starts, append=len(ids)), k))]
        ids, codes = ids[order], codes[order]
        self._ids = ids
        self._words = _to_uint64_words(codes)
        self._k = min(k, len(ids))
        self.verified = 0

        # Segments of about log2(rows) bits give roughly one row per bucket.
        num_bits = 8 * codes.shape[1]
        self._segments = np.array_split(
            np.arange(num_bits), math.ceil(num_bits / len(ids).bit_length())
        )
        self._tables = []
        for segment in self._segments:
            keys = sum(
                (codes[:, bit // 8] >> bit % 8 & 1).astype(np.int64) << i
                for i, bit in enumerate(segment)
            )
            sizes = np.bincount(keys, minlength=1 << len(segment))
            self._tables.append((np.cumsum(sizes) - sizes, sizes, np.argsort(keys)))
        self._flips = cache(_flips)

    def nearest(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the ``k`` nearest codes, sorted by distance and then by id."""
        query = _to_uint64_words(code[None])
        bits = np.unpackbits(code, bitorder="little")
        keys = [
            bits[segment] @ (1 << np.arange(len(segment))) for segment in self._segments
        ]
        seen = np.zeros(len(self._ids), bool)
        ids = distances = np.empty(0, np.int64)
        step, kth_distance = 0, len(bits)
        while step <= kth_distance:
            radius, table_idx = divmod(step, len(self._tables))
            starts, sizes, row_indices = self._tables[table_idx]
            buckets = keys[table_idx] ^ self._flips(
                len(self._segments[table_idx]), radius
            )
            candidates = row_indices[ranges(starts[buckets], sizes[buckets])]
            candidates = candidates[~seen[candidates]]
            seen[candidates] = True
            self.verified += len(candidates)
            candidate_distances = np.bitwise_count(self._words[candidates] ^ query).sum(
                axis=1, dtype=np.int64
            )
            if (in_range := candidate_distances <= kth_distance).any():
                ids = np.append(ids, self._ids[candidates[in_range]])
                distances = np.append(distances, candidate_distances[in_range])
                top_k = np.lexsort((ids, distances))[: self._k]
                ids, distances = ids[top_k], distances[top_k]
                kth_distance = distances[-1] if len(top_k) == self._k else kth_distance
            step += 1
        return ids, distances


def _stage_codes(df: DataFrame, id_col: str) -> scratch.StagedTable:
    codes = (
        deduplicate_by_key(df, id_col, "code")
        .toDF("id", "code")
        .filter(col("code").isNotNull())
    )
    return scratch.StagedTable(
        codes, "codes", size=count("*"), width=F.max(length("code"))
    )


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split batches wherever ``shard`` or ``is_query`` changes, yielding ``((shard, is_query), batch)`` pairs."""
    for batch in batches:
        shards, is_query = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("shard", "is_query")
        )
        for start, end in pairwise([*find_run_starts(shards, is_query), len(batch)]):
            yield (shards[start], is_query[start]), batch[start:end]


def _search_batch(
    index: MultiIndex, query_ids: np.ndarray, codes: np.ndarray
) -> pa.RecordBatch:
    ids, distances = zip(*map(index.nearest, codes))
    repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
    return pa.record_batch(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(ids),
            "distance": np.concatenate(distances),
        }
    )


def _to_code_matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return to_byte_buffer(batch["code"])[0].reshape(-1, width)


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


def _flips(bits: int, radius: int) -> np.ndarray:
    """Return all bit masks of width ``bits`` with exactly ``radius`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == radius)
