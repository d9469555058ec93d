import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from citelake.llm.batches import hash_ngrams, hash_words, slices, split_words
from citelake.llm.rows import deduplicate_by_key
from tests.llm.texts import documents, split, with_conflicting_columns
from tests.support import as_tuples

TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from([*"ab\0é  \n\x0b\xa0", "a" * 30])).map("".join),
    max_size=6,
)


@given(TEXTS)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts):
    words, doc_indices = split_words(pa.array([None, *texts], pa.string())[1:])
    ngrams, hashes = [], []
    for size in range(1, 7):
        ngrams += [
            tuple(doc_words[i : i + size])
            for doc_words in map(split, texts)
            for i in range(len(doc_words) - size + 1)
        ]
        hashes += hash_ngrams(hash_words(words), doc_indices, size)[0].tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@given(TEXTS, st.integers(1, 100))
def test_slices_split_batches_on_row_boundaries(texts, max_bytes):
    batches = list(
        slices([pa.record_batch({"text": pa.array(texts, pa.string())})], max_bytes)
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        sum(len(text or "") for text in batch["text"].to_pylist()[:-1]) <= max_bytes
        for batch in batches
    )


def test_deduplicate_keeps_max_row_per_key(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, None, "z"), (1, "b", "de"), (1, "b", "en"), (2, None), (None, "x")],
        )
    )
    assert as_tuples(deduplicate_by_key(docs, "doc_id", "text", "lang")) == [
        (1, "b", "en"),
        (2, None, None),
    ]


def test_deduplicate_casts_null_type_column_to_string(spark):
    docs = documents(spark, {1: "a"}).withColumn("text", lit(None))
    assert deduplicate_by_key(docs, "doc_id", "text").dtypes == [
        ("doc_id", "bigint"),
        ("text", "string"),
    ]
