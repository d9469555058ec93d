"""Executor-side operations on shingle sets: size bands, bucket keys, bitmap filters and tile comparison.

A shingle set is a sorted array of distinct 64-bit shingle hashes.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from citelake.llm.batches import (
    hash_ngrams,
    hash_words,
    ranges,
    to_byte_buffer,
    find_run_starts,
    split_words,
)
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_SET_SIZE = 2**31
_MIN_BAND_RATIO = Fraction(9, 8)
# Using 20% more hash ranges than keys lets a set skip its sparsest ranges, where unrelated sets would collide.
_PARTS_PER_KEY = 1.2


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's shingle set. Only A-Z are lowercased, and a text shorter than a shingle is one shingle."""
    words, doc_indices = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words)
    shingles, starts = hash_ngrams(word_hashes, doc_indices, shingle_words)
    word_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    for (word_start, word_end), (shingle_start, shingle_end) in zip(
        pairwise(word_offsets), pairwise(np.searchsorted(starts, word_offsets))
    ):
        if 0 < word_end - word_start < shingle_words:
            yield np.array(
                [xxhash.xxh64_intdigest(word_hashes[word_start:word_end])], np.uint64
            )
        else:
            sorted_shingles = np.sort(shingles[shingle_start:shingle_end])
            yield sorted_shingles[find_run_starts(sorted_shingles)]


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    The width is a power of two, so a bitmap can be XOR-folded to the width of a smaller set's bitmap.
    """
    width = max(64, 1 << len(shingles).bit_length())
    return np.packbits(
        np.bincount((shingles % width).astype(np.intp), minlength=width) & 1
    ).tobytes()


class SizeBands:
    """Ranges of set sizes, wide enough that two similar sets always fall in the same or adjacent bands."""

    def __init__(self, threshold: Fraction):
        self._shared, self._whole = threshold.as_integer_ratio()
        self._tops = [1]
        while self._tops[-1] < _MAX_SET_SIZE:
            self._tops.append(
                math.ceil(self._tops[-1] * max(threshold**-2, _MIN_BAND_RATIO))
            )

    def band_of(self, size: int) -> int:
        return bisect_left(self._tops, size)

    def keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return a set's bucket keys in a band. Two distinct, similar sets share a key in the smaller set's band.

        Each band splits the hash space into ranges (Arasu et al., 2006). Sets that differ in ``d`` shingles differ
        in at most ``d`` ranges, so the most populated range they agree on is among the top ``d + 1`` of both.
        """
        max_size = self._tops[band] if band >= 0 else 0
        max_diff = self._most_differing(min(len(shingles), max_size))
        if not max_diff or len(shingles) * self._shared > max_size * self._whole:
            return np.empty(0, np.int64)
        n_ranges = math.ceil(_PARTS_PER_KEY * (self._most_differing(max_size) + 1))
        lower_bounds = np.arange(n_ranges, dtype=np.uint64) * np.uint64(
            2**64 // n_ranges
        )
        offsets = np.append(np.searchsorted(shingles, lower_bounds), len(shingles))
        top_ranges = np.argsort(offsets[:-1] - offsets[1:], kind="stable")[
            : max_diff + 1
        ]
        prefix_sums = np.append(0, np.cumsum(shingles.view(np.int64)))
        return (
            prefix_sums[offsets[top_ranges + 1]]
            - prefix_sums[offsets[top_ranges]]
            + top_ranges
            + (band << 32)
        )

    def _most_differing(self, smaller_size: int) -> int:
        return smaller_size * (self._whole - self._shared) // self._shared


class Tile:
    """Pairwise comparison of two blocks of sets in a band, or a self-join of one block.

    Members have ``node``, ``n_shingles``, ``bitmap``, ``is_left``, ``is_right`` and, for exact comparisons,
    ``shingles``. Members that aren't ``resident`` belong to the band above and are compared with each other there.
    """

    def __init__(self, members: pa.Table, threshold: Fraction):
        self._shared, self._whole = threshold.as_integer_ratio()
        self._nodes, self._sizes, self._resident, is_left, self._is_right = (
            members[name].to_numpy()
            for name in ("node", "n_shingles", "resident", "is_left", "is_right")
        )
        self._left, self._right = np.flatnonzero(is_left), np.flatnonzero(
            self._is_right
        )
        bitmaps = [
            np.frombuffer(bits, np.uint64) for bits in members["bitmap"].to_pylist()
        ]
        width = min(map(len, bitmaps))
        self._bitmaps = np.array(
            [np.bitwise_xor.reduce(bits.reshape(-1, width)) for bits in bitmaps]
        )
        if "shingles" in members.column_names:
            data, offsets = to_byte_buffer(members["shingles"].combine_chunks())
            self._shingles = data.view(np.uint64)
            self._starts = offsets // 8

    def undecided(self) -> np.ndarray:
        """Return a mask of the members in at least one candidate pair that passes the bitmap filter."""
        is_candidate = np.zeros(len(self._nodes), bool)
        for row in self._left:
            candidates = self._within_bound(row, self._right)
            is_candidate[candidates] = True
            is_candidate[row] |= len(candidates) > 0
        return is_candidate

    def pairs(self) -> np.ndarray:
        """Return all similar pairs as four columns: smaller node, larger node, intersection size and union size."""
        results = [np.empty((4, 0), np.int64)]
        for row in self._left:
            matches, overlaps = self._verified(
                row, self._within_bound(row, self._right)
            )
            endpoints = self._nodes[row], self._nodes[matches]
            union_sizes = self._sizes[row] + self._sizes[matches] - overlaps
            results.append(
                [np.minimum(*endpoints), np.maximum(*endpoints), overlaps, union_sizes]
            )
        return np.hstack(results)

    def spanning_links(self) -> np.ndarray:
        """Return edges, as two columns of nodes, that form the same connected components as :meth:`pairs`.

        Sets that are already in the same component aren't compared.
        """
        labels = np.arange(len(self._nodes))
        for row in self._left:
            candidates = self._within_bound(
                row, self._right[labels[self._right] != labels[row]]
            )
            batch_size = 1
            while len(candidates):
                matches, _ = self._verified(row, candidates[:batch_size])
                labels[np.isin(labels, labels[matches])] = labels[row]
                remaining = candidates[batch_size:]
                batch_size = 4 * batch_size
                candidates = remaining[labels[remaining] != labels[row]]
        return np.array([self._nodes, self._nodes[labels]])[
            :, self._nodes != self._nodes[labels]
        ]

    def _within_bound(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Keep the candidates whose upper bound on overlap with ``row``, from sizes and bitmaps, meets the threshold."""
        if self._is_right[row]:
            candidates = candidates[candidates > row]
        if not self._resident[row]:
            candidates = candidates[self._resident[candidates]]
        size = self._sizes[row]
        sizes = self._sizes[candidates]
        hamming_distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[row]
        ).sum(axis=1, dtype=np.int64)
        max_overlaps = np.minimum(
            (size + sizes - hamming_distances) // 2, np.minimum(size, sizes)
        )
        return candidates[self._is_enough(max_overlaps, size + sizes)]

    def _verified(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates similar to ``row`` and their exact overlaps, by intersecting the sorted arrays."""
        row_shingles = self._shingles[self._starts[row] : self._starts[row + 1]]
        sizes = self._sizes[candidates]
        candidate_shingles = self._shingles[ranges(self._starts[candidates], sizes)]
        is_common = (
            row_shingles.take(
                np.searchsorted(row_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        overlaps = np.add.reduceat(is_common, np.cumsum(sizes) - sizes, dtype=np.int64)
        is_similar = self._is_enough(overlaps, len(row_shingles) + sizes)
        return candidates[is_similar], overlaps[is_similar]

    def _is_enough(self, overlaps: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return self._whole * overlaps >= self._shared * (summed_sizes - overlaps)
