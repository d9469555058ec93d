"""Pack tokenised documents into fixed-capacity sequences using first-fit decreasing bin packing.

Only documents longer than a sequence are split. The chunks are hash-partitioned into groups of a few
thousand, and each group is packed independently, using a tournament tree to find the first sequence with
enough space. Groups of that size need only slightly more padding than packing globally would.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    concat,
    lit,
    pmod,
    rpad,
    when,
    xxhash64,
)

from citelake.functions.arrays import collect_sorted
from citelake.llm.batches import from_byte_buffer, ranges
from citelake.llm.rows import repartition_and_group, total_text_bytes, text_or_empty
from citelake.llm.tokenization import ID_BYTES, broadcast_encoder
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SEQUENCES_PER_GROUP = 2**32


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document chunk, with its ``sequence_id`` and its ``offset`` in that sequence.

    ``end_id`` is appended to each document's tokens, so null or empty text yields just that token. A chunk
    covers ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``; ``ids`` holds them as
    little-endian unsigned 32-bit integers. Chunks of equal length are placed in id order. Duplicate rows are
    packed once per occurrence, as multi-epoch mixes require. Rows with a null id are dropped, and
    other columns are ignored. Each group holds about ``group_bytes`` of text.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    docs = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    num_groups = max(1, math.ceil(total_text_bytes(docs) / group_bytes))

    def pack_group(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = np.array(
            first_fit(chunks["length"].to_pylist(), capacity), np.int64
        ).T
        packed = chunks.append_column(
            "sequence_id", [chunks["group"][0].as_py() * _SEQUENCES_PER_GROUP + bins]
        )
        return packed.append_column("offset", [offsets]).drop_columns("group")

    group = pmod(xxhash64(lit(seed), "doc_id", "start", "copy"), lit(num_groups))
    bucketed_chunks = (
        _tokenize_and_chunk(docs, vocabulary, capacity, end_id)
        .withColumn("group", group)
        .drop("copy")
    )
    return repartition_and_group(bucketed_chunks, "group", num_groups).applyInArrow(
        pack_group, f"{_CHUNKS_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: its ``ids``, ``n_tokens`` before padding, and chunk ``doc_ids`` and ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which can be batched without padding.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        collect_sorted("offset", "doc_id", "ids").alias("pieces"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    ids = rpad(
        concatenated_ids,
        (padded_length * ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    chunk_columns = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", "n_tokens", ids.alias("ids"), *chunk_columns)


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each item, in order, to the first bin with enough space, and return each item's bin and offset.

    The bins are the leaves of a tournament tree whose nodes store the maximum free space in their subtree, so each
    item takes one traversal down to find its bin and one back up to update the tree.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    placements = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        placements.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return placements


def _tokenize_and_chunk(
    docs: DataFrame, vocabulary: str | None, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise documents and split them into chunks of at most ``capacity`` tokens.

    ``copy`` numbers the rows that share an id within a task, and acts as a salt to spread them across groups.
    """
    make_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = Counter()

        def next_copy_number(doc_id: int) -> int:
            occurrences[doc_id] += 1
            return occurrences[doc_id]

        for batch, ids, lengths in make_encoder().encode_batches(batches):
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            doc_tokens = lengths + 1
            chunk_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            start = ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
            length = np.minimum(doc_tokens[doc_indices] - start, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": from_byte_buffer(
                        ids.view(np.uint8), np.append(0, np.cumsum(length)) * ID_BYTES
                    ),
                    "copy": np.fromiter(
                        map(next_copy_number, batch["doc_id"].to_pylist()), np.int64
                    )[doc_indices],
                }
            )

    return docs.mapInArrow(chunk_batches, f"{_CHUNKS_SCHEMA}, copy long")
