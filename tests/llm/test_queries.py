"""Check the built-in queries on the stored tables against SQL or brute-force references."""

import zlib

import numpy as np
import pytest

from citelake.llm import queries, queries_sql
from tests.llm.brute_force import (
    reference_simhash_components,
    reference_fingerprint,
    reference_nearest_neighbors,
    reference_pages,
    sequence_lengths,
    token_ids,
)
from tests.support import (
    QueryResults,
    as_mapping,
    as_tuples,
    assert_same_rows,
    run_sql,
    read_rows,
)

SQL_BY_QUERY = {
    queries.quality_verdicts: queries_sql.QUALITY_SIGNALS,
    queries.language_model_scores: queries_sql.BACKOFF_SCORES,
    queries.deduplicated_passages: queries_sql.WORDS_LEFT_BY_SUBSTRING_DEDUP,
}
NON_SQL_QUERIES = (
    queries.quality_scores,
    queries.packed_pieces,
    queries.hamming_neighbors,
    queries.simhash_components,
    queries.temperature_mix,
    queries.archived_pages,
    queries.url_verdicts,
)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with QueryResults(
        spark, data_dir, [*SQL_BY_QUERY, *NON_SQL_QUERIES]
    ) as query_results:
        yield query_results


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return as_mapping(read_rows(data_dir, "documents"), "doc_id", "text")


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in results.rows(query)],
        expected,
    )


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.quality_scores],
    ids=lambda query: query.__name__,
)
def test_quality_filters_keep_good_documents_and_reject_bad_ones(
    results, data_dir, texts, query
):
    rows = {row["doc_id"]: row for row in results.rows(query)}
    assert rows.keys() == texts.keys()
    labels = [
        label
        for label in read_rows(data_dir, "labels")
        if not rows[label["doc_id"]].get("base_failed")
    ]
    bad_keep_rate, good_keep_rate = (
        np.mean([rows[x["doc_id"]]["kept"] for x in labels if x["quality"] == q])
        for q in (0, 1)
    )
    assert good_keep_rate > 0.98 and bad_keep_rate < 0.1


def test_packing_covers_each_token_once_with_little_padding(results, texts):
    pieces = results.rows(queries.packed_pieces)
    tokens_by_doc = {i: [*token_ids(text), 1] for i, text in texts.items()}
    offsets = dict.fromkeys(tokens_by_doc, 0)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        tokens = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            offsets[piece["doc_id"]],
            len(tokens),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(tokens[piece["start"] :][: piece["length"]], "<u4")
        )
        offsets[piece["doc_id"]] += piece["length"]
    assert offsets == {doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()}
    assert np.mean(sequence_lengths(pieces, 2048)) > 0.99 * 2048


def test_hamming_neighbors_have_full_recall(results, data_dir):
    vectors = as_mapping(read_rows(data_dir, "embeddings"), "vec_id", "embedding")
    codes = {
        vec_id: np.packbits(np.array(vector) > 0).tobytes()
        for vec_id, vector in vectors.items()
    }
    query_codes = {vec_id: code for vec_id, code in codes.items() if vec_id % 100 == 0}
    assert as_tuples(
        results.rows(queries.hamming_neighbors)
    ) == reference_nearest_neighbors(codes, query_codes, 10)


def test_simhash_components_match_all_pairs_reference(results, texts):
    actual = results.rows(queries.simhash_components)
    fingerprints = {i: reference_fingerprint(t) for i, t in texts.items()}
    assert as_mapping(actual, "doc_id", "fingerprint") == {
        i: f"{value:016x}" for i, value in fingerprints.items()
    }
    assert as_mapping(actual, "doc_id", "component_id") == reference_simhash_components(
        fingerprints
    )


def test_temperature_mix_matches_corpus_token_count_and_target_entropy(results, texts):
    mix = results.rows(queries.temperature_mix)
    weights = np.array(list({row["source"]: row["weight"] for row in mix}.values()))
    assert -weights @ np.log(weights) / np.log(len(weights)) == pytest.approx(0.999)
    total_tokens = sum(len(token_ids(text)) + 1 for text in texts.values())
    assert sum(row["n_tokens"] for row in mix) == pytest.approx(total_tokens, rel=0.02)


def test_archived_pages_match_source_html(results, data_dir):
    html_by_id = as_mapping(read_rows(data_dir, "pages"), "page_id", "html")
    assert as_tuples(results.rows(queries.archived_pages)) == reference_pages(
        html_by_id
    )


def test_url_rules_match_reference_sql_and_model_classifies_unmatched_urls(
    results, data_dir
):
    rows = results.rows(queries.url_verdicts)
    expected = run_sql(queries_sql.RULED_URLS, data_dir)
    scores = as_mapping(rows, "page_id", "block_score")
    for row in expected:
        row["block_score"] = scores[row["page_id"]]
        row["verdict"] = row["verdict"] or (
            "block" if row["block_score"] > 0.5 else "allow"
        )
    assert_same_rows(rows, expected)
