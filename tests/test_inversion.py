"""Tests that inverted indexes are built in bounded memory."""

import tracemalloc

import pyarrow as pa

from citelake.functions import inversion


def test_analyzer_does_not_cache_words_that_need_no_stemming():
    analyze = inversion.build_analyzer()
    tracemalloc.start()
    for i in range(20_000):
        assert analyze(f"Word{i},") == [f"word{i}"]
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 1_000_000


def test_case_and_surrounding_punctuation_are_normalized_before_analysis():
    calls = []
    analyze = inversion.build_analyzer(frozenset({"the"}), stemmed=True)
    texts = pa.array(["The (Graphs), graphs. -- GRAPHS", None, "x²y AΣ. İ a_b"])
    postings = inversion.build_inverted_index(
        texts, lambda text: calls.append(text) or analyze(text)
    ).postings(pa.array([0, 1, 2]))
    assert [text for text in calls if "graphs" in text.lower()] == ["graphs"]
    positions = dict(
        zip(postings["term"].to_pylist(), postings["positions"].to_pylist())
    )
    assert positions == {
        "graph": [1, 2, 3],
        "x": [0],
        "y": [1],
        "aς": [2],
        "İ".lower(): [3],
        "a": [4],
        "b": [5],
    }


def test_batch_is_split_into_bounded_chunks_without_truncating_texts():
    batch = pa.record_batch(
        {"text": ["word " * 2000] * 1000 + [None, "long " * 1_000_000]}
    )
    chunks = list(inversion.portions(batch))
    assert pa.Table.from_batches(chunks).equals(pa.Table.from_batches([batch]))
    assert all(chunk.nbytes <= 4 << 20 or chunk.num_rows == 1 for chunk in chunks)
