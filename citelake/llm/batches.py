"""Vectorized Arrow and NumPy helpers for processing batches of text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 64


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``, not counting each slice's last row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and each word's text index."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their start offsets, followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per word, vectorized over 8-byte chunks. Very long words fall back to xxHash."""
    data, offsets = to_byte_buffer(words)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    pending = np.arange(len(words))
    positions = offsets[:-1]
    remaining = np.diff(offsets)
    hashes = remaining.astype(np.uint64) * _ODD_MULTIPLIER
    for _ in range(_LONG_WORD_BYTES // 8):
        excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        hashes[pending] = _splitmix64_finalize(
            hashes[pending] ^ (uint64_view[positions] << excess_bits)
        )
        incomplete = np.flatnonzero(remaining > 8)
        pending = pending[incomplete]
        positions = positions[incomplete] + 8
        remaining = remaining[incomplete] - 8
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh64_intdigest(
            data[offsets[word_idx] : offsets[word_idx + 1]]
        )
    return hashes


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every n-gram of ``size`` words that lies within a single text."""
    window_size = 1
    while window_size < size:
        step = min(window_size, size - window_size)
        # Mix the step into the hash; otherwise "a b c" would collide with "a b b c".
        hashes = _splitmix64_finalize(
            hashes[:-step] * _ODD_MULTIPLIER + hashes[step:] + step
        )
        window_size += step
    starts = np.flatnonzero(text_indices[: len(hashes)] == text_indices[size - 1 :])
    return hashes[starts], starts


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each hash by splitting the hash space into ``num_shards`` equal ranges."""
    return (((hashes >> 32) * np.uint64(num_shards)) >> 32).astype(np.int32)


def pack_rows_by_shard(
    shard_ids: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack each shard's entries into a single row of list columns, preserving their order.

    Shuffling one packed row is much cheaper than shuffling one row per entry.
    """
    order = np.argsort(shard_ids, kind="stable")
    starts = find_run_starts(shard_ids[order])
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return {"shard": pa.array(shard_ids[order[starts]]), **list_columns}


def entries(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(list_column).to_numpy()


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
