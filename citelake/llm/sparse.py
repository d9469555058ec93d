"""Sparse feature vectors stored in an Arrow column, with the matrix-vector products that a linear model needs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citelake.llm.batches import entries, find_run_starts
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

SPARSE_ROW_SCHEMA = "struct<columns: array<int>, values: array<float>>"

_BLOCK_ENTRIES = 1 << 16


def build_sparse_rows(
    dense: np.ndarray, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> pa.Array:
    """Build one sparse vector per row of ``dense``: its dense features followed by its sparse entries.

    ``rows`` must be sorted ascending. ``columns`` are zero-based and are shifted past the dense features.
    """
    n_rows, width = dense.shape
    starts = np.searchsorted(rows, np.arange(n_rows + 1))
    insert_at = np.repeat(starts[:-1], width)
    offsets = pa.array(starts + width * np.arange(n_rows + 1), pa.int32())
    fields = {
        "columns": np.insert(
            columns + width, insert_at, np.tile(np.arange(width), n_rows)
        ).astype(np.int32),
        "values": np.insert(values, insert_at, dense.ravel()).astype(np.float32),
    }
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, arr) for arr in fields.values()],
        list(fields),
    )


class SparseMatrix:
    """A matrix over a :func:`build_sparse_rows` column that supports ``matrix @ vector`` and ``vector @ matrix``.

    Entries stay in Arrow's buffers and are multiplied one block of rows at a time, which avoids a full copy.
    """

    # Makes NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __init__(self, rows: pa.Array | pa.ChunkedArray, width: int):
        self.shape = (len(rows), width)
        self._blocks = []
        offset = 0
        for block in _iter_row_blocks(rows):
            columns, values = block.flatten()
            row_slice = slice(offset, offset + len(block))
            lengths = pc.list_value_length(columns).to_numpy()
            self._blocks.append(
                (
                    row_slice,
                    entries(columns),
                    entries(values),
                    np.cumsum(lengths) - lengths,
                    lengths,
                )
            )
            offset = row_slice.stop

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        sums = np.empty(self.shape[0])
        for row_slice, columns, values, starts, _ in self._blocks:
            terms = weights.take(columns)
            terms *= values
            sums[row_slice] = np.add.reduceat(terms, starts)
        return sums

    def __rmatmul__(self, row_weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.shape[1])
        for row_slice, columns, values, _, lengths in self._blocks:
            terms = np.repeat(row_weights[row_slice], lengths)
            terms *= values
            np.add.at(sums, columns, terms)
        return sums


def _iter_row_blocks(rows: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``_BLOCK_ENTRIES`` entries, not counting each slice's last row."""
    for chunk in filter(
        len, rows.chunks if isinstance(rows, pa.ChunkedArray) else [rows]
    ):
        lengths = pc.list_value_length(chunk.field("columns")).to_numpy()
        starts = find_run_starts((np.cumsum(lengths) - lengths) // _BLOCK_ENTRIES)
        for start, length in zip(starts, np.diff(starts, append=len(chunk))):
            yield chunk.slice(start, length)
