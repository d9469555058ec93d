"""Feature extraction for the two co-training views: document content and page metadata."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    length,
    lit,
    log1p,
    octet_length,
    pmod,
    regexp_count,
    replace,
    size,
    sqrt,
    substring_index,
    xxhash64,
)

from citelake.functions.numbers import safe_ratio
from citelake.llm.batches import entries, hash_words, slices, split_words
from citelake.llm.rows import WHITESPACE_CHARS, deduplicate_by_key, text_or_empty
from citelake.llm.sparse import SPARSE_ROW_SCHEMA, build_sparse_rows
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

VIEWS = ("content", "metadata")
# Number of dense features at the start of each view's vector. The hashed features follow them.
NUM_DENSE_FEATURES = 9


def extract_features(
    docs: DataFrame,
    categories: Sequence[str],
    title: Column | None,
    word_buckets: int,
    category_buckets: int,
) -> DataFrame:
    """Return each document's two sparse vectors, their number of entries (``n_features``) and ``has_words``.

    ``content`` holds hashed term frequencies, word shapes and lexical diversity over the full text.
    ``metadata`` holds the hashed ``categories``, the page's size and layout, and character statistics of
    the title, which defaults to the first line.
    """

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            content, n_words = _content_features(batch["text"], word_buckets)
            row_indices = np.repeat(np.arange(len(batch)), len(categories))
            col_indices = entries(batch["categories"])
            page_features = entries(batch["page"]).reshape(
                len(batch), NUM_DENSE_FEATURES
            )
            views = content, build_sparse_rows(
                page_features, row_indices, col_indices, np.ones(len(col_indices))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "has_words": n_words > 0,
                    **dict(zip(VIEWS, views)),
                }
            )

    text = text_or_empty()
    title = substring_index(text, "\n", 1) if title is None else text_or_empty(title)
    bucket_ids = array(
        *(pmod(xxhash64(lit(name), name), lit(category_buckets)) for name in categories)
    )
    input_cols = (
        text.alias("text"),
        _page_features(text, title).alias("page"),
        bucket_ids.cast("array<long>").alias("categories"),
    )
    schema = f"doc_id long, has_words boolean, content {SPARSE_ROW_SCHEMA}, metadata {SPARSE_ROW_SCHEMA}"
    features_df = deduplicate_by_key(docs, "doc_id", *input_cols).mapInArrow(
        vectorize, schema
    )
    return features_df.withColumn(
        "n_features", size("content.columns") + size("metadata.columns")
    )


def _page_features(text: Column, title: Column) -> Column:
    """Build the dense metadata features. Sizes are log-scaled to roughly the same range as the ratios."""
    n_bytes = octet_length(text)
    n_lines = octet_length(text) - octet_length(replace(text, lit("\n"))) + 1
    log_sizes = [
        log1p(value) / 10
        for value in (n_bytes, n_lines, n_bytes / n_lines, length(title))
    ]
    char_classes = (
        r"\p{Lu}",
        r"\p{N}",
        "[.,]",
        f"[{WHITESPACE_CHARS}]",
        rf"[^\p{{L}}\p{{N}}.,{WHITESPACE_CHARS}]",
    )
    return array(
        *log_sizes,
        *(
            sqrt(safe_ratio(regexp_count(title, lit(pattern)), length(title)))
            for pattern in char_classes
        ),
    )


def _content_features(texts: pa.Array, n_buckets: int) -> tuple[pa.Array, np.ndarray]:
    """Return each text's content vector and word count. Frequencies are square-rooted to stabilize variance."""
    tokens, doc_indices = split_words(texts)
    hashes = hash_words(pc.ascii_lower(tokens))
    n_words = np.bincount(doc_indices, minlength=len(texts))
    is_repeat = np.ones(len(doc_indices), bool)
    is_repeat[
        np.unique(hashes + doc_indices.astype(np.uint64), return_index=True)[1]
    ] = False
    stripped = pc.ascii_rtrim(tokens, ".,")
    lengths = pc.utf8_length(tokens).to_numpy()
    predicates = (
        pc.utf8_is_upper,
        pc.utf8_is_title,
        pc.utf8_is_decimal,
        lambda words: pc.invert(pc.utf8_is_alnum(words)),
    )
    shape_masks = [
        predicate(stripped).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    shape_masks += [
        is_repeat,
        lengths == 1,
        lengths <= 3,
        lengths > 15,
        pc.utf8_length(stripped).to_numpy() < lengths,
    ]
    denominators = np.maximum(n_words, 1)
    shape_ratios = np.column_stack(
        [
            np.bincount(doc_indices, mask, len(texts)) / denominators
            for mask in shape_masks
        ]
    )
    flat_indices, counts = np.unique(
        doc_indices * n_buckets + (hashes % n_buckets).astype(np.int64),
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, n_buckets)
    return (
        build_sparse_rows(
            np.sqrt(shape_ratios), rows, columns, np.sqrt(counts / denominators[rows])
        ),
        n_words,
    )
