import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citelake.llm import queries
from citelake.llm.jaccard_join import JaccardJoin
from citelake.llm.shingle_sets import SizeBands, bitmap
from tests.llm.brute_force import (
    reference_jaccard_links,
    reference_component_roots,
    reference_shingles,
)
from tests.llm.texts import (
    with_dirty_records,
    documents,
    make_edge_case_texts,
    generate_text,
    split,
)
from tests.support import as_dicts, as_mapping, as_tuples, read_rows


def make_near_duplicate_texts(seed: int) -> dict[int, str]:
    """Generate near-duplicates by replacing, deleting and inserting words, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id, length in enumerate([4, 12, 25, 40, 70, 110, 180, 400]):
        variants = [split(generate_text(cluster_id, length))]
        for _ in range(35):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(3)):
                position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[position : position + rng.randrange(3)] = split(
                    generate_text(rng.random(), rng.randrange(4))
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return dict(enumerate(texts))


def assert_matches_brute_force(
    join: JaccardJoin, texts: dict, shingle_size: int, threshold_percent: int
) -> None:
    shingle_sets = {
        doc_id: reference_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = reference_jaccard_links(shingle_sets, threshold_percent)
    components = as_dicts(join.components())
    assert as_mapping(components, "doc_id", "n_shingles") == {
        doc_id: len(shingles) for doc_id, shingles in shingle_sets.items()
    }
    assert as_mapping(
        components, "doc_id", "component_id"
    ) == reference_component_roots(shingle_sets, edges)

    representatives = reference_component_roots(
        shingle_sets,
        [pair for pair, (overlap, union) in edges.items() if overlap == union],
    )
    assert as_mapping(join.membership(), "doc_id", "representative") == representatives
    expected_pairs = [
        (*pair, *sizes)
        for pair, sizes in edges.items()
        if all(representatives[doc_id] == doc_id for doc_id in pair)
    ]
    assert as_tuples(join.pairs().drop("jaccard")) == sorted(expected_pairs, key=repr)
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    assert as_mapping(join.link_counts(), "doc_id", "n_links") == {
        doc_id: degrees[doc_id] for doc_id in shingle_sets
    }


@pytest.mark.parametrize(
    "size, percent, block_shingles", [(3, 90, 1 << 20), (5, 80, 3000), (1, 50, 6000)]
)
def test_join_matches_brute_force(spark, size, percent, block_shingles):
    texts = make_near_duplicate_texts(size)
    join = JaccardJoin(documents(spark, texts), size, percent / 100, block_shingles)
    assert_matches_brute_force(join, texts, size, percent)


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    texts = make_edge_case_texts() | {
        100: generate_text(9, 12),
        101: generate_text(9, 11).upper(),
        102: generate_text(9, 10),
        103: generate_text(2, 39_000),
    }
    join = JaccardJoin(with_dirty_records(documents(spark, texts)), 3, 0.9)
    assert_matches_brute_force(join, texts, 3, 90)
    assert as_tuples(join.pairs().filter("left_id >= 100")) == [(100, 101, 9, 10, 0.9)]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: None, 3: " "}])
def test_empty_documents_form_singleton_components(spark, texts):
    assert as_tuples(JaccardJoin(documents(spark, texts)).components()) == [
        (i, 0, i) for i in texts
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    texts = {i: f"{generate_text(0, 200)} copy{i}" for i in range(3000)} | {
        -1: f"{generate_text(0, 200)} {generate_text(1, 25)}"
    }
    tile_row_counts = []
    original_compare = JaccardJoin._compare
    original_screened = JaccardJoin._screened

    def spy_on(method):
        return lambda join, tiles, *args: tile_row_counts.append(
            tiles.count()
        ) or method(join, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_compare", spy_on(original_compare))
    monkeypatch.setattr(JaccardJoin, "_screened", spy_on(original_screened))
    components = JaccardJoin(
        documents(spark, texts), 3, 0.9, block_shingles=30_000
    ).components()
    assert as_mapping(components, "doc_id", "component_id") == dict.fromkeys(
        texts, 0
    ) | {-1: -1}
    assert sum(tile_row_counts) < 8 * len(texts)


def test_jaccard_components_query_matches_brute_force(spark, dirty_dir):
    shingle_sets = {
        row["doc_id"]: reference_shingles(row["text"], 3)
        for row in read_rows(dirty_dir, "documents")
    }
    roots = reference_component_roots(
        shingle_sets, reference_jaccard_links(shingle_sets, 90)
    )
    expected = [
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]
    assert as_tuples(queries.jaccard_components(spark, dirty_dir)) == sorted(
        expected, key=repr
    )


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 3000), st.integers(30, 99), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_threshold_share_bucket_and_bitmaps_lower_bound_difference(
    overlap, threshold_percent, split_fraction, seed
):
    n_differing = overlap * (100 - threshold_percent) // threshold_percent
    bands = SizeBands(Fraction(threshold_percent, 100))
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, overlap + n_differing, np.uint64
    )
    n_smaller_only = int(split_fraction * n_differing / 2)
    smaller = np.sort(hashes[: overlap + n_smaller_only])
    larger = np.sort(hashes[n_smaller_only:])
    band = bands.band_of(len(smaller))
    assert bands.band_of(len(larger)) - band in (0, 1)
    assert not n_differing or set(bands.keys(smaller, band)) & set(
        bands.keys(larger, band)
    )
    smaller_bitmap, larger_bitmap = (
        np.frombuffer(bitmap(shingles), np.uint8) for shingles in (smaller, larger)
    )
    assert (
        np.bitwise_count(
            np.bitwise_xor.reduce(larger_bitmap.reshape(-1, len(smaller_bitmap)))
            ^ smaller_bitmap
        ).sum()
        <= n_differing
    )


def test_rejects_invalid_parameters(spark):
    for shingle_words, threshold in [(0, 0.8), (3, 0), (3, 1.1)]:
        with pytest.raises(ValueError):
            JaccardJoin(documents(spark, {}), shingle_words, threshold)
