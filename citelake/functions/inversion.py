"""Build an inverted index from a batch of texts inside a task, using Arrow and NumPy.

The stemmer already requires Python, and vectorized operations build postings several times faster than
Spark's interpreted array functions. Python code runs once per distinct token rather than per occurrence.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citelake.functions.stemming import stem
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_STEM_CACHE_SIZE = 300_000
# Indexing needs roughly 20x the input size in memory, so texts are processed in chunks of about this size.
_CHUNK_BYTES = 3 << 20

Analyzer = Callable[[str], list[str | None]]


def build_analyzer(
    stop_words: frozenset[str] = frozenset(), stemmed: bool = False
) -> Analyzer:
    """Return a function that tokenizes text into terms, with None in place of each stop word.

    Tokens are runs of Unicode letters and digits. They are lowercased after tokenization,
    because lowercasing can introduce combining marks.
    """
    normalize = lru_cache(_STEM_CACHE_SIZE)(stem) if stemmed else str

    def analyze(text: str) -> list[str | None]:
        is_single_token = text.isalnum() if text.isascii() else text.isalpha()
        cleaned = (
            text
            if is_single_token
            else "".join(c if c.isalpha() or c.isdecimal() else " " for c in text)
        )
        return [
            None if token in stop_words else normalize(token)
            for token in map(str.lower, cleaned.split())
        ]

    return analyze


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of at most ``_CHUNK_BYTES``, in row order. An oversized row gets its own chunk."""
    if batch.nbytes <= _CHUNK_BYTES or batch.num_rows == 1:
        yield batch
    else:
        yield from portions(batch.slice(0, batch.num_rows // 2))
        yield from portions(batch.slice(batch.num_rows // 2))


@dataclass(frozen=True)
class InvertedIndex:
    """Postings for a batch of texts, one per (term, text) pair, sorted by term id."""

    terms: pa.Array
    text_lengths: np.ndarray
    term_ids: np.ndarray
    rows: np.ndarray
    positions: pa.ListArray

    def postings(
        self, keys: pa.Array, term_mask: np.ndarray | None = None
    ) -> dict[str, pa.Array]:
        """Return the postings as columns. ``keys`` identifies the texts and ``term_mask`` optionally filters terms."""
        term_ids = self.term_ids
        rows = self.rows
        positions = self.positions
        if term_mask is not None:
            posting_mask = term_mask[term_ids]
            term_ids = term_ids[posting_mask]
            rows = rows[posting_mask]
            positions = positions.filter(posting_mask)
        return {
            "term": self.terms.take(term_ids),
            "key": keys.take(rows),
            "term_freq": positions.value_lengths(),
            "positions": positions,
            "field_length": pa.array(self.text_lengths[rows], pa.int32()),
        }

    def lists(self, work_ids: pa.Array) -> dict[str, pa.Array]:
        """Return one row per term, with its posting list in ``members``."""
        columns = {
            "work_id" if name == "key" else name: column
            for name, column in self.postings(work_ids).items()
        }
        members = pa.record_batch(columns).drop_columns(["term"]).to_struct_array()
        offsets = np.searchsorted(self.term_ids, np.arange(len(self.terms) + 1))
        return {
            "term": self.terms,
            "members": pa.ListArray.from_arrays(offsets, members),
        }

    def with_totals(self, postings: dict[str, pa.Array]) -> dict[str, pa.Array]:
        """Append a null-term totals row with the number of texts that contain any term and their total length."""
        totals = {
            "term_freq": np.count_nonzero(self.text_lengths),
            "field_length": self.text_lengths.sum(),
        }
        return {
            name: pa.concat_arrays([column, pa.array([totals.get(name)], column.type)])
            for name, column in postings.items()
        }

    def counts(self) -> dict[str, pa.Array]:
        """Return each term's document frequency and occurrence count, plus a null-term totals row."""
        doc_freqs = np.bincount(self.term_ids)
        occurrences = np.bincount(self.term_ids, self.positions.value_lengths())
        return {
            "term": pa.concat_arrays([self.terms, pa.nulls(1, pa.string())]),
            "doc_freq": pa.array(
                np.append(doc_freqs, np.count_nonzero(self.text_lengths)), pa.int64()
            ),
            "occurrences": pa.array(
                np.append(occurrences, self.text_lengths.sum()), pa.int64()
            ),
        }


def build_inverted_index(texts: pa.Array, analyze: Analyzer) -> InvertedIndex:
    raw_tokens = pc.ascii_split_whitespace(texts)
    # Trimming punctuation and lowercasing ASCII don't change the terms, but leave fewer distinct tokens to analyze.
    encoded_tokens = pc.ascii_lower(
        pc.ascii_trim(raw_tokens.flatten(), string.punctuation)
    ).dictionary_encode()
    analyzed = pa.array(
        map(analyze, encoded_tokens.dictionary.to_numpy(zero_copy_only=False)),
        pa.list_(pa.string()),
    )
    terms = analyzed.flatten().dictionary_encode()

    # Map the tokens of all texts to term ids in order, using -1 for stop words.
    term_id_lists = pa.ListArray.from_arrays(
        analyzed.offsets, terms.indices.fill_null(-1)
    ).take(encoded_tokens.indices)
    term_ids = term_id_lists.flatten().to_numpy()
    text_starts = term_id_lists.offsets.to_numpy()[raw_tokens.offsets.to_numpy()]

    # A stable sort by term preserves text and position order, so each posting is a contiguous run.
    token_indices = np.flatnonzero(term_ids >= 0)
    token_indices = token_indices[np.argsort(term_ids[token_indices], kind="stable")]
    rows = np.repeat(np.arange(len(texts)), np.diff(text_starts))[token_indices]
    run_starts = np.flatnonzero(
        np.diff(term_ids[token_indices], prepend=-1) | np.diff(rows, prepend=-1)
    )
    positions = pa.ListArray.from_arrays(
        np.append(run_starts, len(token_indices)),
        (token_indices - text_starts[rows]).astype(np.int32),
    )
    return InvertedIndex(
        terms.dictionary,
        np.bincount(rows),
        term_ids[token_indices[run_starts]],
        rows[run_starts],
        positions,
    )
