"""Serialization of postings for the shuffle to the tasks that write them.

Each payload holds one batch's postings for one hash slot range. Document ids are stored once and
referenced by index, so a posting takes only a few bytes.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from citelake.functions.inversion import InvertedIndex
from citelake.functions.payloads import deserialize_arrays, serialize_arrays
from citelake.functions.slots import hash_slots_numpy
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)


def serialize_postings(
    field_indexes: Mapping[str, InvertedIndex], work_ids: pa.Array, slots_per_range: int
) -> dict[int, bytes]:
    """Serialize per-field inverted indexes into one payload per hash slot range, keyed by range id."""
    indexes = field_indexes.values()
    num_docs = len(work_ids)
    keys = (
        f"{field}:{term}"
        for field, index in field_indexes.items()
        for term in index.terms.to_numpy(False)
    )
    range_ids = hash_slots_numpy(keys) // slots_per_range
    field_ids = np.repeat(
        np.arange(len(indexes)), [len(index.terms) for index in indexes]
    )
    terms = pa.concat_arrays([index.terms for index in indexes])
    posting_lists = pa.concat_arrays([*map(_group_postings_by_term, indexes)])
    text_lengths = np.concatenate(
        [
            np.pad(index.text_lengths, (0, num_docs - len(index.text_lengths)))
            for index in indexes
        ]
    )

    def serialize_terms(term_ids: np.ndarray) -> bytes:
        selected_lists = posting_lists.take(term_ids)
        rows, positions = selected_lists.flatten().flatten()
        return serialize_arrays(
            work_ids=work_ids,
            text_lengths=text_lengths,
            field_nos=field_ids[term_ids],
            terms=terms.take(term_ids),
            doc_freqs=selected_lists.value_lengths(),
            row_steps=np.diff(rows.to_numpy(), prepend=0) % num_docs,
            term_freqs=positions.value_lengths(),
            positions=positions.flatten(),
        )

    return {
        int(range_id): serialize_terms(np.flatnonzero(range_ids == range_id))
        for range_id in np.unique(range_ids)
    }


def deserialize_postings(
    payload: pa.BinaryScalar, fields: Sequence[str]
) -> dict[str, pa.Array]:
    """Deserialize a payload into the columns of :meth:`InvertedIndex.lists`, plus each term's ``field``."""
    arrays = deserialize_arrays(payload)
    terms = arrays["terms"]
    field_ids = arrays["field_nos"]
    num_docs = len(arrays["work_ids"])
    term_ids = np.repeat(np.arange(len(terms)), arrays["doc_freqs"])
    # Row indices run consecutively across fields, so each field is offset by the number of documents.
    rows = field_ids[term_ids] * num_docs + np.cumsum(arrays["row_steps"]) % num_docs
    offsets = np.append(0, np.cumsum(arrays["term_freqs"]))
    positions = pa.ListArray.from_arrays(offsets, arrays["positions"].astype(np.int32))
    index = InvertedIndex(terms, arrays["text_lengths"], term_ids, rows, positions)
    work_ids = pa.concat_arrays([arrays["work_ids"]] * len(fields))
    return {"field": pa.array(fields).take(field_ids), **index.lists(work_ids)}


def _group_postings_by_term(found: InvertedIndex) -> pa.ListArray:
    postings = pa.StructArray.from_arrays(
        [pa.array(found.rows), found.positions], ["row", "positions"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(found.term_ids, np.arange(len(found.terms) + 1)), postings
    )
