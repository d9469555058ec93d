"""Substring deduplication: remove passages found in an earlier document, using relative Lempel-Ziv parsing.

Documents are split into overlapping blocks of words, and every block is a reference for the blocks of
later documents. A block is parsed greedily into factors, the longest word sequences that occur in the
reference (Kuruppu et al., 2010). Long factors, and long matches across two factors, are duplicate spans.

Parsing every block against every other would take quadratic time, so a corpus-wide fingerprint index
selects candidate references for each block, such that no other reference could add a span. The spans
themselves come from the parse, which compares the actual words.
"""

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import repeat
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    inline,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from citelake import scratch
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
from citelake.llm.rows import (
    WORD_PATTERN,
    growing,
    repartition_and_group,
    deduplicate_by_key,
    total_text_bytes,
    words,
)
from citelake.llm.skew import SALT_COL, salt_hot_keys
from citelake.operators.relational import with_column_computed_once
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PAIR_COLUMNS = ("doc_id", "block", "reference_id", "reference_block")
_PAIRS_SCHEMA = "doc_id long, block int, reference_id long, reference_block int"
_MIN_SHARDS = 256
_TEXT_BYTES_PER_SHARD = 8 << 20
_UNKNOWN_WORD = "\0"

Span = tuple[int, int]


def remove_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    block_words: int = 512,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Remove the :func:`duplicate_spans` from each document's ``text``, and add ``n_words`` and ``n_removed``.

    Each word is removed with its trailing whitespace, and the rest of the text is unchanged. A null text
    stays null and has zero words. Among identical documents, the one with the smallest id stays intact.
    Texts are not truncated. Rows are deduplicated by id, and rows with a null id are dropped. Columns in
    ``keep`` are passed through unless their name collides with an output column, and all other columns
    are ignored.
    """
    keep = [
        name
        for name in dict.fromkeys(keep)
        if name.lower() not in ("doc_id", "text", "n_words", "n_removed")
    ]
    docs = deduplicate_by_key(
        docs,
        "doc_id",
        "text",
        *(col(name).alias(f"kept_{i}") for i, name in enumerate(keep)),
    )
    spans = _find_duplicate_spans(docs.select("doc_id", "text"), min_words, block_words)
    spans_by_doc_df = spans.groupBy("doc_id").agg(
        collect_set(array("start", "end")).alias("spans")
    )
    joined_df = docs.join(
        growing(scratch.stage(spans_by_doc_df, "duplicate-spans")), "doc_id", "left"
    )
    deduped_df = joined_df.mapInArrow(
        _remove_spans_from_batches,
        StructType([*docs.schema]).add("n_words", "long").add("n_removed", "long"),
    )
    return deduped_df.toDF("doc_id", "text", *keep, "n_words", "n_removed")


def duplicate_spans(
    docs: DataFrame, min_words: int = 50, block_words: int = 512
) -> DataFrame:
    """Return each document's word ranges ``[start, end)`` that also occur in the earlier document ``reference_id``.

    Together the spans cover every sequence of ``min_words`` words that occurs in a document with a smaller id.
    Spans may overlap. Repeats within one document are ignored. ``block_words`` only affects how work is split.
    There are no false positives; a span can be missed only if two windows' 64-bit fingerprints collide.
    """
    return _find_duplicate_spans(
        deduplicate_by_key(docs, "doc_id", "text"), min_words, block_words
    )


class SuffixIndex:
    """A sorted suffix index over a block of words. Each distinct word is encoded as one character."""

    def __init__(self, text: bytes):
        tokens = text.split()
        self._codes = dict(zip(tokens, map(chr, range(1, len(tokens) + 1))))
        encoded = self._encode(tokens)
        self._suffixes = sorted(encoded[start:] for start in range(len(encoded)))

    def spans(self, text: bytes, min_words: int) -> list[Span]:
        """Return the word ranges of ``text`` that are covered by matches of at least ``min_words`` words."""
        # A factor can't contain a word missing from the reference, so skip short segments between such words.
        segments = re.finditer(
            f"[^{_UNKNOWN_WORD}]{{{min_words},}}", self._encode(text.split())
        )
        return _merge_spans(
            (segment.start() + start, segment.start() + end)
            for segment in segments
            for start, end in self._long_matches(segment[0], min_words)
        )

    def _long_matches(self, target: str, min_words: int) -> Iterator[Span]:
        """Parse ``target`` greedily and yield matches of at least ``min_words`` words.

        A factor that starts inside a match extends at least to its end, so a match spans at most two factors.
        """
        prev_start = start = 0
        while start < len(target):
            end = start + self._longest_prefix(target[start:])
            if end - start >= min_words:
                yield start, end
            if min(start - prev_start, end - start) < min_words:
                for window_start in range(
                    max(prev_start, start - min_words) + 1,
                    min(start, end - min_words + 1),
                ):
                    if self._holds(target[window_start : window_start + min_words]):
                        yield window_start, window_start + min_words
            prev_start, start = start, end

    def _longest_prefix(self, target: str) -> int:
        idx = bisect_left(self._suffixes, target)
        return max(
            len(commonprefix([suffix, target]))
            for suffix in self._suffixes[max(idx - 1, 0) : idx + 1]
        )

    def _holds(self, target: str) -> bool:
        idx = bisect_left(self._suffixes, target)
        return idx < len(self._suffixes) and self._suffixes[idx].startswith(target)

    def _encode(self, tokens: list[bytes]) -> str:
        return "".join(map(self._codes.get, tokens, repeat(_UNKNOWN_WORD)))


def _find_duplicate_spans(
    docs: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    if min_words < 1 or block_words < 1:
        raise ValueError("min_words and block_words must be positive")

    def parse_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_index = lru_cache(maxsize=8)(SuffixIndex)
        get_spans = lru_cache(maxsize=64)(
            lambda reference, text: get_index(reference).spans(text, min_words)
        )
        for batch in slices(batches):
            span_rows = []
            for pair in batch.to_pylist():
                offset = pair["block"] * block_words
                for start, end in get_spans(pair["reference"], pair["text"]):
                    span_rows.append(
                        (
                            pair["doc_id"],
                            offset + start,
                            offset + end,
                            pair["reference_id"],
                        )
                    )
            columns = np.array(span_rows, np.int64).reshape(-1, 4).T
            yield pa.record_batch(
                list(columns), ["doc_id", "start", "end", "reference_id"]
            )

    with scratch.releasing_shuffles(docs.sparkSession):
        pairs_df = scratch.stage(
            _find_candidate_block_pairs(docs, min_words, block_words), "block-pairs"
        )
        blocks_df = scratch.stage(
            _extract_block_texts(docs, pairs_df, min_words, block_words), "blocks"
        )
    reference_keys = ["reference_id", "reference_block"]
    pairs_df, references_df = salt_hot_keys(
        pairs_df, blocks_df.toDF(*reference_keys, "reference"), reference_keys
    )
    # A sort-merge join keeps a reference's pairs adjacent, so it is indexed once and identical blocks are parsed once.
    targets_df = blocks_df.join(growing(pairs_df), ["doc_id", "block"])
    text_pairs_df = targets_df.join(
        references_df.hint("merge"), [*reference_keys, SALT_COL]
    )
    return text_pairs_df.mapInArrow(
        parse_block_pairs, "doc_id long, start long, end long, reference_id long"
    )


def _find_candidate_block_pairs(
    docs: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Pair each block with blocks of earlier documents, one for every window that it repeats.

    Within a batch, only the first document containing a window is sent to that window's shard. All the
    batch's documents with that window are paired in a per-batch shard, so common passages don't cause skew.
    """
    n_shards = max(
        _MIN_SHARDS, math.ceil(total_text_bytes(docs) / _TEXT_BYTES_PER_SHARD)
    )

    def shard_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, ids, blocks = _find_window_occurrences(batch, min_words, block_words)
            starts = find_run_starts(keys)
            counts = np.diff(starts, append=len(keys))
            first_ids = np.repeat(ids[starts], counts)
            last_ids = np.repeat(ids[starts + counts - 1], counts)
            first_idx = np.flatnonzero(ids == first_ids)
            shared_idx = np.flatnonzero(first_ids != last_ids)
            batch_shard = assign_shards(
                hash_words(batch["doc_id"][:1].cast(pa.string())), n_shards
            )
            shard = np.concatenate(
                [
                    assign_shards(keys[first_idx], n_shards),
                    batch_shard.repeat(len(shared_idx)),
                ]
            )
            idx = np.concatenate([first_idx, shared_idx])
            yield pa.record_batch(
                pack_rows_by_shard(
                    shard, keys=keys[idx].view("i8"), ids=ids[idx], blocks=blocks[idx]
                )
            )

    windows_df = docs.mapInArrow(
        shard_windows, "shard int, keys array<long>, ids array<long>, blocks array<int>"
    )
    return (
        repartition_and_group(windows_df, "shard", n_shards)
        .applyInArrow(_pair_with_first_occurrences, _PAIRS_SCHEMA)
        .distinct()
    )


def _find_window_occurrences(
    batch: pa.RecordBatch, min_words: int, block_words: int
) -> list[np.ndarray]:
    """Return the distinct (window fingerprint, document id, block) triples, sorted, as three columns."""
    batch = batch.sort_by("doc_id")
    all_words, doc_indices = split_words(batch["text"])
    keys, starts = hash_ngrams(hash_words(all_words), doc_indices, min_words)
    order = np.argsort(keys, kind="stable")
    starts = starts[order]
    doc_offsets = np.searchsorted(doc_indices, np.arange(len(batch)))
    blocks = (starts - doc_offsets[doc_indices[starts]]) // block_words
    columns = (
        keys[order],
        batch["doc_id"].to_numpy()[doc_indices[starts]],
        blocks.astype(np.int32),
    )
    distinct_idx = find_run_starts(*columns)
    return [column[distinct_idx] for column in columns]


def _pair_with_first_occurrences(shard: pa.Table) -> pa.Table:
    keys, ids, blocks = (entries(shard[name]) for name in ("keys", "ids", "blocks"))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    dup_idx = np.flatnonzero(counts[inverse] > 1)
    dup_idx = dup_idx[np.lexsort((blocks[dup_idx], ids[dup_idx], keys[dup_idx]))]
    starts = find_run_starts(keys[dup_idx])
    first_idx = np.repeat(dup_idx[starts], np.diff(starts, append=len(dup_idx)))
    pairs = pa.table(
        [ids[dup_idx], blocks[dup_idx], ids[first_idx], blocks[first_idx]],
        names=_PAIR_COLUMNS,
    )
    return (
        pairs.filter(pa.array(ids[dup_idx] > ids[first_idx]))
        .group_by(_PAIR_COLUMNS, use_threads=False)
        .aggregate([])
    )


def _extract_block_texts(
    docs: DataFrame, pairs_df: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Return the ``text`` of each block in a candidate pair, extended to the end of the block's last window."""
    block_keys_df = pairs_df.select("doc_id", "block").union(
        pairs_df.select("reference_id", "reference_block")
    )
    matched_df = docs.join(
        growing(
            block_keys_df.groupBy("doc_id").agg(collect_set("block").alias("blocks"))
        ),
        "doc_id",
    )

    def extract_block(block: Column) -> Column:
        text = concat_ws(
            " ", F.slice("words", block * block_words + 1, block_words + min_words - 1)
        )
        return struct(block.alias("block"), text.cast("binary").alias("text"))

    return with_column_computed_once(matched_df, "words", words()).select(
        "doc_id", inline(transform("blocks", extract_block))
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        has_spans = batch["spans"].is_valid()
        spans = [
            _merge_spans(doc_spans or ()) for doc_spans in batch["spans"].to_pylist()
        ]
        deduped_texts = list(
            map(
                _remove_spans,
                batch["text"].filter(has_spans).to_pylist(),
                filter(None, spans),
            )
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.column_names if name != "spans"},
                "text": pc.replace_with_mask(
                    batch["text"],
                    has_spans,
                    pa.array(deduped_texts, batch["text"].type),
                ),
                "n_words": np.bincount(
                    split_words(batch["text"])[1], minlength=len(batch)
                ),
                "n_removed": pa.array(
                    [
                        sum(end - start for start, end in doc_spans)
                        for doc_spans in spans
                    ],
                    pa.int64(),
                ),
            }
        )


def _remove_spans(text: str, spans: list[Span]) -> str:
    word_offsets = [match.start() for match in re.finditer(WORD_PATTERN, text)] + [
        len(text)
    ]
    boundaries = [
        0,
        *(word_offsets[word_idx] for span in spans for word_idx in span),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
