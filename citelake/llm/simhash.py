"""Near-duplicate detection by SimHash (Charikar, 2002) with bit-sliced comparison.

Fingerprints within a small Hamming distance match on some subset of bit fields (Manku et al., 2007),
so they share a bucket. Within a bucket they are transposed into bit planes: one machine word holds the
same bit of 64 fingerprints, and bitwise adders compute 64 distances at once.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from citelake import scratch
from citelake.llm.batches import ranges, find_run_starts, slices
from citelake.llm.rows import deduplicate_by_key, text_or_empty
from citelake.llm.skew import salted_join
from citelake.operators.components import (
    STAR_SCHEMA,
    connected_components,
    compute_star_edges,
)
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

BITS = LANES = 64
_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_MAX_MASKS = 256
_COMPARISON_BATCH_SIZE = 8192
# Fingerprints in a bucket share some bit fields. This stride reaches the other fields early, for any mask.
_PLANE_PAIRS = (np.arange(BITS) * 27 % BITS).reshape(-1, 2).tolist()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    seed: int = 42,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null, empty and
    blank texts have fingerprint 0 and are clustered like any other. Texts are not truncated. Rows are
    deduplicated by id, rows with a null id are dropped, and other columns are ignored.
    """
    fingerprints_df = scratch.stage(
        fingerprints(docs, shingle_words, seed), "fingerprints"
    )
    return cluster_fingerprints(fingerprints_df, max_distance, tile_rows)


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """Compute each document's SimHash ``fingerprint`` as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only A-Z are lowercased,
    repeated shingles count each time, and a text shorter than a shingle is treated as a single shingle.
    """

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            packed = b"".join(map(compute_simhash, batch["text"].to_pylist()))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": np.frombuffer(packed, "<i8")}
            )

    texts_df = deduplicate_by_key(
        docs, "doc_id", text_or_empty().cast("binary").alias("text")
    )
    return texts_df.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def cluster_fingerprints(
    df: DataFrame, max_distance: int = 4, tile_rows: int = 1024
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``. ``tile_rows`` only affects task sizing."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, values, ids in _rebatch_by_tile(batches):
            for left, right in find_close_pairs(
                values.view(np.uint64), tiles, max_distance
            ):
                yield compute_star_edges(ids[left], ids[right])

    df = df.select("doc_id", "fingerprint")
    distinct_df = df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    staged = scratch.StagedTable(distinct_df, "distinct-fingerprints", size=count("*"))
    distinct_df = staged.read(df.sparkSession)
    tiled_df = _assign_tiles(
        distinct_df,
        bucket_masks(max_distance, staged.totals["size"] / tile_rows),
        tile_rows,
    )
    edges_df = (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, STAR_SCHEMA)
    )
    components_df = distinct_df.join(connected_components(edges_df), "node", "left")
    component_id = coalesce("root", "node").alias("component_id")
    return salted_join(df, components_df, "fingerprint").select(
        "doc_id", "fingerprint", component_id
    )


def bucket_masks(max_distance: int, min_buckets: float) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    The bits are split into fields, and each mask omits ``max_distance`` of them. More fields give more
    and wider masks, so this uses the fewest that let each mask distinguish ``min_buckets`` values, adding
    fields only while the number of masks stays within ``_MAX_MASKS``.
    """
    n_fields = max_distance + 1
    while (
        2 ** (BITS // n_fields * (n_fields - max_distance)) < min_buckets
        and math.comb(n_fields + 1, max_distance) <= _MAX_MASKS
    ):
        n_fields += 1
    field_masks = [
        2**high - 2**low
        for low, high in pairwise(BITS * i // n_fields for i in range(n_fields + 1))
    ]
    return [
        sum(subset) for subset in combinations(field_masks, n_fields - max_distance)
    ]


def find_close_pairs(
    values: np.ndarray, tiles: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of same-tile index pairs within Hamming distance ``radius``. ``tiles`` must be sorted."""
    planes = _to_bit_planes(values)
    rows = np.arange(len(values))
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    # Compare each row with the 64-row blocks that contain the later rows of its tile.
    first_blocks = (rows + 1) // LANES
    block_counts = np.where(
        rows + 1 < tile_ends, (tile_ends - 1) // LANES - first_blocks + 1, 0
    )
    batch_starts = find_run_starts(np.cumsum(block_counts) // _COMPARISON_BATCH_SIZE)
    for batch in np.split(rows, batch_starts[1:]):
        row = np.repeat(batch, block_counts[batch])
        block = ranges(first_blocks[batch], block_counts[batch])
        candidate_lanes = _lane_mask_from(row + 1 - block * LANES) & ~_lane_mask_from(
            tile_ends[row] - block * LANES
        )
        matches, lane_masks = _find_lanes_within_radius(
            planes, values[row], block, candidate_lanes, radius
        )
        match_idx, lane = np.nonzero(
            np.unpackbits(lane_masks.view(np.uint8), bitorder="little").reshape(
                -1, LANES
            )
        )
        yield row[matches[match_idx]], block[matches[match_idx]] * LANES + lane


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the probe-block comparisons that have a lane within ``radius``.

    Word ``d`` of a counter holds binary digit ``d`` of 64 distances. Counters are biased to overflow
    exactly when a distance exceeds the radius, and a block is pruned once all its lanes have overflowed.
    """
    n_digits = max(1, radius.bit_length())
    bias = 2**n_digits - 1 - radius
    counter = [
        np.full(len(lane_masks), _ALL_LANES_MASK * (bias >> digit & 1))
        for digit in range(n_digits)
    ]
    indices = np.arange(len(lane_masks))
    for plane_pair in _PLANE_PAIRS:
        first_diff, second_diff = (
            planes[bit][blocks] ^ -(probes >> bit & 1) for bit in plane_pair
        )
        # A carry-save adder adds both planes to the lowest digit, leaving a single carry to propagate.
        parity = first_diff ^ second_diff
        carry = first_diff & second_diff | parity & counter[0]
        counter[0] ^= parity
        for digit in range(1, n_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            state = (indices, probes, blocks, lane_masks, *counter)
            indices, probes, blocks, lane_masks, *counter = (
                column[active] for column in state
            )
    return indices, lane_masks


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into bit planes: bit ``j`` of ``planes[b, k]`` is bit ``b`` of value ``64 * k + j``."""
    padded = np.pad(values, (0, -len(values) % LANES))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return (
        np.packbits(bits.T.ravel(), bitorder="little").view(np.uint64).reshape(BITS, -1)
    )


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    return _ALL_LANES_MASK << np.clip(start_lane, 0, LANES).astype(np.uint64)


def _assign_tiles(
    distinct_df: DataFrame, masks: list[int], tile_rows: int
) -> DataFrame:
    """Assign fingerprints to tiles. An oversized bucket is split into parts, with one tile per pair of parts."""
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    keys = [
        xxhash64(lit(i), col("fingerprint").bitwiseAND(mask))
        for i, mask in enumerate(signed_masks)
    ]
    bucketed_df = distinct_df.withColumn("bucket", explode(array(*keys)))
    part_counts_df = bucketed_df.groupBy("bucket").agg(
        ceil(count("*") / tile_rows).alias("parts")
    )
    oversized_df = scratch.stage(part_counts_df.filter("parts > 2"), "crowded-buckets")
    part = pmod(xxhash64("fingerprint"), "parts")
    other_parts = array_remove(sequence(lit(0), col("parts") - 1), part)
    tiles = transform(
        other_parts,
        lambda other: xxhash64("bucket", least(part, other), greatest(part, other)),
    )
    tile = explode(coalesce(tiles, array("bucket")))
    return bucketed_df.join(oversized_df, "bucket", "left").select(
        tile.alias("tile"), "fingerprint", "node"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by tile so that no tile is split, yielding each batch's three columns as one array."""
    pending = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        pending = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(
            pending, [np.searchsorted(pending[0], pending[0, -1])]
        )
        yield complete
    yield pending
