from citelake.config import Config, Folders
from citelake.operators import indexing, matching, search
from citelake.plans.search import (
    run_search_requests,
    autocomplete_requests,
    run_indexing,
    run_upsert,
)
from citelake.queries import search_sql
from citelake.sources.tables import read_table
from tests.arrivals import update
from tests.support import (
    as_dicts,
    as_mapping,
    as_tuples,
    assert_same_rows,
    make_df,
    run_sql,
)


def titles(spark, *texts: str):
    return make_df(
        spark,
        "works",
        [{"work_id": f"{i:03d}", "title": text} for i, text in enumerate(texts)],
    )


def requests(spark, *texts: str):
    return make_df(spark, "search_requests", list(enumerate(texts)))


def build_test_index(documents):
    return indexing.build_transient_index(
        documents, stemmed=False, texts=indexing.ALL_FIELDS
    )


def test_transposition_counts_as_one_edit_and_short_terms_require_exact_match(spark):
    hits = search.score_hits(
        build_test_index(titles(spark, "graph", "ac")),
        requests(spark, "grpah", "ab"),
        fuzzy=True,
    )
    assert as_tuples(hits, "request_id", "work_id") == [(0, "000")]


def test_fuzzy_expansion_is_limited_to_fifty_closest_terms(spark):
    index = build_test_index(
        titles(spark, *(f"graph{i:02d}" for i in range(60)), "graphs", "zgraphs")
    )
    query_terms = make_df(
        spark, "field string, query_term string", [("title", "graphs")]
    )
    distances = as_mapping(
        search.expand_fuzzy_terms(query_terms, index), "term", "distance"
    )
    assert distances == {
        "graphs": 0,
        "zgraphs": 1,
        **{f"graph{i:02d}": 2 for i in range(48)},
    }


def test_phrase_matching_respects_stop_word_position_gaps(spark):
    documents = titles(
        spark,
        "Theory of the graphs",
        "Theory graphs",
        "Theory in a graph",
        "Theories of the graph",
    )
    queries = requests(spark, "THEORY of the gra", "theory gra", "t")
    for hits in (
        matching.suggest_titles(build_test_index(documents), queries),
        matching.suggest_without_index(documents, queries),
    ):
        assert as_tuples(hits, "request_id", "work_id") == [
            (0, "000"),
            (0, "002"),
            (1, "001"),
        ]


def test_prefix_matches_all_completions_and_filters_out_other_terms(spark):
    shared_prefix_titles = (f"micro{i}" for i in range(500))
    documents = titles(
        spark,
        *shared_prefix_titles,
        "deep micro499",
        "microscopy",
        "microscale",
        "macro mic",
    )
    queries = requests(spark, "deep micr", "microscopy", "microscopx")
    for hits in (
        matching.suggest_titles(build_test_index(documents), queries),
        matching.suggest_without_index(documents, queries),
    ):
        assert as_tuples(hits, "request_id", "suggestion") == [
            (0, "deep micro499"),
            (1, "microscopy"),
        ]
    prefix_keys = make_df(
        spark, "field string, term string", [("title_words", "micros")]
    ).select(indexing.prefix_key())
    filtered_postings = indexing.build_postings(
        documents, False, indexing.SUGGESTION_FIELDS, only=prefix_keys
    )
    assert as_tuples(filtered_postings, "term") == [("microscale",), ("microscopy",)]


def test_suggestions_are_deduplicated_from_top_ten_hits(spark):
    documents = titles(spark, *["Graphs"] * 9, "Graph " + "x" * 200, "Graph too late")
    suggestions = matching.suggest_titles(
        build_test_index(documents), requests(spark, "gra")
    )
    expected = [(1, "000", "Graphs"), (2, "009", "Graph " + "x" * 94)]
    assert as_tuples(suggestions, "rank", "work_id", "suggestion") == expected


def test_autocomplete_on_stemmed_index_matches_unstemmed_prefixes(
    spark, data_dir, tmp_path
):
    config = Config(Folders.under(str(tmp_path), processed=data_dir))
    assert run_indexing(spark, config) and config.index.stemmed
    suggestions = autocomplete_requests(
        spark, config, read_table(spark, data_dir, "search_requests")
    )
    assert_same_rows(suggestions, run_sql(search_sql.TITLE_SUGGESTIONS, data_dir))
    run_upsert(
        spark,
        config,
        make_df(
            spark, "work_updates", [update(1, "new", "Machine learning optimization")]
        ),
    )
    suggestions = autocomplete_requests(
        spark, config, requests(spark, "machine learni", "optimizat", "machines learn")
    )
    assert as_tuples(suggestions, "request_id", "work_id") == [(0, "new"), (1, "new")]


def test_long_texts_are_indexed_without_truncation(spark):
    postings = build_test_index(titles(spark, "word " * 50_000 + "last")).postings
    assert as_tuples(postings.filter("term = 'last'"), "positions", "field_length") == [
        ([50_000], 50_001)
    ]


def test_substring_hits_are_independent_of_scan_count(spark, odd_dir):
    works = read_table(spark, odd_dir, "works")
    search_requests = read_table(spark, odd_dir, "search_requests")
    expected = as_dicts(matching.find_substring_hits(works, search_requests))
    assert_same_rows(
        matching.find_substring_hits(works, search_requests, bytes_per_scan=100),
        expected,
    )


def test_search_falls_back_to_substring_matching_without_index(
    spark, odd_dir, tmp_path
):
    search_requests = read_table(spark, odd_dir, "search_requests")
    responses = as_dicts(
        run_search_requests(
            spark,
            Config(Folders.under(str(tmp_path), processed=odd_dir)),
            search_requests,
        )
    )
    hits = sorted(
        run_sql(search_sql.SUBSTRING_HITS, odd_dir), key=lambda hit: hit["rank"]
    )
    assert len(responses) == search_requests.count() and hits
    for response in responses:
        assert response["work_ids"] == [
            hit["work_id"]
            for hit in hits
            if hit["request_id"] == response["request_id"]
        ]
        assert (
            response["year_facet"]
            == response["source_facet"]
            == response["field_facet"]
            == []
        )


def test_posting_lists_have_one_row_per_term_and_explode_to_original_postings(spark):
    documents = titles(
        spark, *(f"Graphs of graph {i % 3}" for i in range(300)), "", "the"
    ).coalesce(1)
    posting_lists = indexing.build_posting_lists(documents, stemmed=True)
    postings = as_dicts(indexing.build_postings(documents, True, indexing.ALL_FIELDS))
    assert_same_rows(
        posting_lists.selectExpr("field", "term", "inline(members)"), postings
    )
    assert posting_lists.count() == len(
        {(row["field"], row["term"]) for row in postings}
    )
