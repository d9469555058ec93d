"""Check queries that cannot be expressed in SQL against brute-force Python reference implementations."""

import itertools
import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from citelake.queries import (
    curation,
    curation_sql,
    discovery,
    discovery_sql,
    graph,
    ingestion,
    jobs,
    rankings,
    search,
    search_sql,
    statistics,
    streaming,
)
from citelake.schemas import ID_COLUMN, SOURCES
from citelake.sources.tables import read_table
from tests import brute_force
from tests.support import (
    QueryResults,
    as_mapping,
    as_tuples,
    assert_same_rows,
    run_sql,
    read_rows,
)

QUERIES = (
    jobs.full_rebuild,
    ingestion.ingest_arxiv,
    ingestion.ingest_pubmed,
    ingestion.ingest_openalex,
    ingestion.ingest_all_sources,
    ingestion.failed_pages,
    ingestion.read_raw_zone,
    ingestion.quarantined_lines,
    streaming.ingest_resume,
    streaming.stream_ingest_progress,
    ingestion.year_balanced_sample,
    graph.pagerank_converged,
    graph.citation_paths,
    rankings.approx_influence_quantiles,
    statistics.approx_yearly_overview,
    search.build_search_index,
    search.search_stemmed,
    search.search_responses,
    search.search_hits,
    curation.disambiguate_authors,
    rankings.top_people,
    ingestion.append_harvest,
    discovery.recommend_papers,
    discovery.forecast_citations,
)
QUOTAS = {(2015, 2017): 30, (2018, 2020): 40, (2021, 2022): 50, (2023, 2024): 80}


@pytest.fixture(scope="module")
def results(spark, corpus):
    with QueryResults(spark, corpus, QUERIES) as query_results:
        yield query_results


@pytest.mark.parametrize("source", SOURCES)
def test_ingested_records_match_reference_parser(results, corpus, source):
    expected = []
    for page in read_rows(corpus, "harvest_pages"):
        batch = (
            {"batch_id": page["batch_id"], "ingest_date": page["fetched_at"].date()}
            if source == "arxiv"
            else {}
        )
        if page["source"] == source:
            expected += [
                {"page_id": page["page_id"], **batch, **r}
                for r in brute_force.parse_page_records(page) or []
            ]
    assert_same_rows(results.rows(getattr(ingestion, f"ingest_{source}")), expected)


def test_run_summary_counts_pages_errors_and_records(results, corpus):
    counts = {source: Counter() for source in (*SOURCES, "total")}
    for page in read_rows(corpus, "harvest_pages"):
        if page["source"] in SOURCES:
            records = brute_force.parse_page_records(page)
            reference_count = sum(
                len(record.get("referenced_works", [])) for record in records or []
            )
            for source in (page["source"], "total"):
                counts[source].update(
                    pages=1, errors=int(records is None), batches=int(bool(records))
                )
                counts[source].update(
                    records=len(records or []), reference_count=reference_count
                )
    columns = ("pages", "errors", "batches", "records", "reference_count")
    expected = [
        {"source": source, **{name: totals[name] for name in columns}}
        for source, totals in counts.items()
    ]
    assert_same_rows(results.rows(ingestion.ingest_all_sources), expected)


def test_failed_pages_match_reference_parser_rejections(results, corpus):
    pages = [
        page for page in read_rows(corpus, "harvest_pages") if page["source"] in SOURCES
    ]
    errors = as_mapping(results.rows(ingestion.failed_pages), "page_id", "error")
    assert errors.keys() == {
        page["page_id"]
        for page in pages
        if brute_force.parse_page_records(page) is None
    }


def matches_type(value, data_type: dict | str) -> bool:
    if value is None or data_type == "string":
        return True
    if isinstance(data_type, str):
        return (
            type(value)
            in {"integer": (int,), "float": (int, float), "boolean": (bool,)}[data_type]
        )
    if data_type["type"] == "array":
        return isinstance(value, list) and all(
            matches_type(element, data_type["elementType"]) for element in value
        )
    return isinstance(value, dict) and all(
        matches_type(value.get(f["name"]), f["type"]) for f in data_type["fields"]
    )


def classify_line(row: dict, source: str, schema: dict) -> tuple[str, dict]:
    if not row["file_path"].endswith((".ndjson", ".ndjson.gz")):
        return "unfinished", {}
    if not row["line"].strip():
        return "blank", {}
    try:
        record = json.loads(row["line"])
    except ValueError:
        return "corrupt", {}
    if record is None or not matches_type(record, schema):
        return "corrupt", {}
    return ("ok", record) if record.get(ID_COLUMN[source]) else ("no_id", {})


def test_line_statuses_match_reference_parser(spark, results, corpus):
    schemas = {
        source: read_table(spark, corpus, f"raw_{source}").schema.jsonValue()
        for source in SOURCES
    }
    expected, rejected = [], []
    for row in read_rows(corpus, "raw_lines"):
        if (source := row["file_path"].split("/")[0]) in SOURCES:
            status, record = classify_line(row, source, schemas[source])
            if status in ("corrupt", "no_id"):
                raw_fields = {name: row[name] for name in ("file_path", "line")}
                rejected.append({"source": source, "reason": status, **raw_fields})
            expected.append(
                {
                    "file_path": row["file_path"],
                    "line_no": row["line_no"],
                    "source": source,
                    "status": status,
                    "record_id": record.get(ID_COLUMN[source]),
                    "title": record.get("title"),
                    "doi": record.get("doi"),
                    "ingested_at": record.get("_ingested_at"),
                    "author_count": (
                        None
                        if record.get("authors") is None
                        else len(record["authors"])
                    ),
                }
            )
    assert_same_rows(results.rows(ingestion.read_raw_zone), expected)
    assert_same_rows(results.rows(ingestion.quarantined_lines), rejected)


def test_resumed_ingestion_keeps_latest_page_per_batch(results, corpus):
    expected = [
        (
            source,
            day,
            batch_id,
            latest["page_id"],
            len(brute_force.parse_page_records(latest)),
        )
        for (source, day, batch_id), latest in brute_force.latest_pages_by_batch(
            read_rows(corpus, "harvest_pages")
        ).items()
    ]
    assert as_tuples(results.rows(streaming.ingest_resume)) == sorted(
        expected, key=repr
    )


def test_ingest_progress_counts_pages_by_fetch_date(results, corpus):
    daily_stats = defaultdict(
        lambda: {"pages": 0, "errors": 0, "records": 0, "last_batch_id": None}
    )
    for page in sorted(
        read_rows(corpus, "harvest_pages"),
        key=lambda p: (p["fetched_at"], p["page_id"]),
    ):
        if page["source"] in SOURCES:
            records = brute_force.parse_page_records(page)
            stats = daily_stats[page["source"], page["fetched_at"].date()]
            stats["pages"] += 1
            stats["errors"] += records is None
            stats["records"] += len(records or [])
            stats["last_batch_id"] = (
                page["batch_id"] if records else stats["last_batch_id"]
            )
    expected = [
        {"source": source, "day": day, **counts}
        for (source, day), counts in daily_stats.items()
    ]
    assert_same_rows(results.rows(streaming.stream_ingest_progress), expected)


def test_stratified_sample_takes_quota_or_all_available_rows(results, corpus):
    strata = {
        work["work_id"]: (work["source"], bin_start, bin_end)
        for work in read_rows(corpus, "works")
        for bin_start, bin_end in QUOTAS
        if work["year"] and bin_start <= work["year"] <= bin_end
    }
    available = Counter(strata.values())
    sample = {
        row["work_id"]: row for row in results.rows(ingestion.year_balanced_sample)
    }
    assert Counter(strata[work] for work in sample) == {
        key: min(n, QUOTAS[key[1:]]) for key, n in available.items()
    }
    for work, row in sample.items():
        assert (row["source"], row["bin_start"], row["bin_end"]) == strata[work]
        assert (row["quota"], row["available"]) == (
            QUOTAS[strata[work][1:]],
            available[strata[work]],
        )


def read_graph(folder: str) -> tuple[list[str], list[tuple[str, str]]]:
    return brute_force.corpus_edges(
        read_rows(folder, "works"), read_rows(folder, "citations")
    )


def test_converged_pagerank_is_within_tolerance(results, corpus):
    ids, edges = read_graph(corpus)
    actual = as_mapping(results.rows(graph.pagerank_converged), "work_id", "pagerank")
    assert actual == pytest.approx(
        brute_force.pagerank(ids, edges, iterations=250), rel=0.001
    )
    assert sum(actual.values()) == pytest.approx(len(ids))


def test_citation_paths_are_valid_and_match_bfs_distances(results, corpus):
    works = {work["work_id"]: work for work in read_rows(corpus, "works")}
    adjacency = brute_force.neighbours(read_graph(corpus)[1])
    requests = [
        request
        for request in read_rows(corpus, "graph_requests")
        if request["target_id"] is not None
    ]
    responses = sorted(
        results.rows(graph.citation_paths), key=lambda response: response["request_id"]
    )
    assert [response["request_id"] for response in responses] == sorted(
        request["request_id"] for request in requests
    )
    for request, response in zip(
        sorted(requests, key=lambda request: request["request_id"]), responses
    ):
        start, target, path = request["work_id"], request["target_id"], response["path"]
        length = brute_force.shortest_distances(start, adjacency).get(target)
        if not {start, target} <= works.keys():
            assert list(response.values())[1:] == [
                "unknown_work",
                None,
                None,
                None,
                None,
            ]
        elif length is None or length > request["max_depth"]:
            assert list(response.values())[1:] == ["not_found", None, None, None, None]
        else:
            assert (response["status"], response["path_length"], len(path)) == (
                "found",
                length,
                length + 1,
            )
            assert (path[0], path[-1]) == (start, target)
            assert all(dst in adjacency[src] for src, dst in itertools.pairwise(path))
            assert response["titles"] == [works[work]["title"] for work in path]
            assert response["years"] == [works[work]["year"] for work in path]


def test_approx_quantiles_are_within_rank_error(results, corpus):
    ids, edges = read_graph(corpus)
    citations = Counter(cited for _, cited in edges)
    pagerank = brute_force.pagerank(ids, edges)
    exact = {
        "citation_count": sorted(citations.values()),
        "pagerank": sorted(pagerank[work] for work in citations),
    }
    rows = results.rows(rankings.approx_influence_quantiles)
    num_cited = len(citations)
    assert len({(row["metric"], row["percent"]) for row in rows}) == (
        10 if num_cited else 0
    )
    for row in rows:
        values = exact[row["metric"]]
        target_rank = num_cited * row["percent"] / 100
        tolerance = 0.001 * num_cited + 1
        min_rank = bisect_left(values, row["value"] - 1e-9) + 1
        max_rank = bisect_right(values, row["value"] + 1e-9)
        assert row["cited_works"] == num_cited
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_approx_distinct_counts_are_within_tolerance(results, corpus):
    works = {work["work_id"]: work for work in read_rows(corpus, "works")}
    exact = defaultdict(lambda: defaultdict(set), {"all": defaultdict(set)})
    facts = [("paper_count", work_id, work_id) for work_id in works]
    facts += [("venues", work_id, work["venue_id"]) for work_id, work in works.items()]
    facts += [
        ("authors", row["work_id"], row["author_id"])
        for row in read_rows(corpus, "work_authors")
    ]
    facts += [
        ("citing_works", row["cited_work_id"], row["citing_work_id"])
        for row in read_rows(corpus, "citations")
    ]
    for measure, work_id, value in facts:
        if work_id in works and value is not None:
            for period in {"all", str(works[work_id]["year"] or "all")}:
                exact[period][measure].add(value)
    rows = results.rows(statistics.approx_yearly_overview)
    assert sorted(row["period"] for row in rows) == sorted(exact)
    for row in rows:
        assert row["paper_count"] == len(exact[row["period"]]["paper_count"])
        for measure in ("authors", "venues", "citing_works"):
            count = len(exact[row["period"]][measure])
            assert abs(row[measure] - count) <= 0.02 * count


@pytest.fixture(scope="module")
def exhaustive(corpus):
    return brute_force.StemmedSearch(read_rows(corpus, "works"))


def matches_filters(work: dict, request: dict) -> bool:
    year = work["year"]
    year_from = request["year_from"]
    year_to = request["year_to"]
    return (
        (year_from is None or (year is not None and year >= year_from))
        and (year_to is None or (year is not None and year <= year_to))
        and (not request["source"] or work["source"] == request["source"].lower())
        and (not request["field"] or work["primary_field"] == request["field"])
    )


def facet(values: list, size: int) -> list[dict]:
    counts = sorted(
        Counter(str(value) for value in values if value is not None).items(),
        key=lambda c: (-c[1], c[0]),
    )
    return [{"value": value, "hit_count": count} for value, count in counts[:size]]


def test_term_dictionary_counts_every_stem(results, corpus, exhaustive):
    assert_same_rows(results.rows(search.build_search_index), exhaustive.dictionary())


def test_stemmed_search_matches_exhaustive_scoring(results, corpus, exhaustive):
    expected = []
    for request in read_rows(corpus, "search_requests"):
        scores = exhaustive.scores(request["q"], fuzzy=False)
        top_hits = sorted(
            (-round(score, 6), work, score) for work, score in scores.items()
        )[:20]
        expected += [
            {
                "request_id": request["request_id"],
                "work_id": work,
                "rank": rank,
                "score": score,
                "total": len(scores),
            }
            for rank, (_, work, score) in enumerate(top_hits, 1)
        ]
    assert_same_rows(results.rows(search.search_stemmed), expected)


def test_search_responses_match_exhaustive_scoring(results, corpus, exhaustive):
    works = {work["work_id"]: work for work in read_rows(corpus, "works")}
    ids, edges = read_graph(corpus)
    sort_keys = {
        "year": {work_id: work["year"] or -1 for work_id, work in works.items()},
        "citations": Counter(cited for _, cited in edges),
        "pagerank": {
            work: round(value, 6)
            for work, value in brute_force.pagerank(ids, edges).items()
        },
    }
    expected = []
    for request in read_rows(corpus, "search_requests"):
        sort_key, page_size = (
            sort_keys.get(request["sort_by"], Counter()),
            request["page_size"],
        )
        scores = exhaustive.scores(request["q"], fuzzy=True)
        filtered_ids = [
            work for work in scores if matches_filters(works[work], request)
        ]
        hits = sorted(
            (-sort_key[work], -round(scores[work], 6), work) for work in filtered_ids
        )
        offset = (request["page"] - 1) * page_size
        page = [
            work
            for position, (*_, work) in enumerate(hits)
            if offset <= position < offset + page_size
        ]
        expected.append(
            {
                "request_id": request["request_id"],
                "total": len(hits),
                "work_ids": page,
                "scores": [scores[work] for work in page],
                "year_facet": facet([works[work]["year"] for *_, work in hits], 20),
                "source_facet": facet([works[work]["source"] for *_, work in hits], 10),
                "field_facet": facet(
                    [works[work]["primary_field"] for *_, work in hits], 20
                ),
            }
        )
    assert_same_rows(results.rows(search.search_responses), expected)


def test_search_hits_match_responses_joined_with_documents(results, corpus):
    documents = {
        row["work_id"]: row for row in run_sql(search_sql.SEARCH_DOCUMENTS, corpus)
    }
    requests = {row["request_id"]: row for row in read_rows(corpus, "search_requests")}
    columns = "work_id title abstract year source primary_field doi venue_name pagerank citation_count".split()
    expected = []
    for response in results.rows(search.search_responses):
        request = requests[response["request_id"]]
        first_rank = (request["page"] - 1) * request["page_size"] + 1
        for rank, (work_id, score) in enumerate(
            zip(response["work_ids"], response["scores"]), first_rank
        ):
            document = documents[work_id]
            hit = {
                "request_id": request["request_id"],
                "rank": rank,
                "score": score,
                "total": response["total"],
            }
            authors = document["authors"] and document["authors"][:5]
            expected.append(
                {
                    **hit,
                    **{name: document[name] for name in columns},
                    "authors": authors,
                }
            )
    assert_same_rows(results.rows(search.search_hits), expected)


def deduplicated_authorships(corpus: str) -> dict[tuple[str, int], dict]:
    prefixes = {"arxiv": "arxiv", "pubmed": "pmid", "openalex": "openalex"}
    authors_by_record = {
        (f"{prefixes[source]}:{row[ID_COLUMN[source]]}", row["_ingested_at"]): row[
            "authors"
        ]
        or []
        for source in SOURCES
        for row in read_rows(corpus, f"raw_{source}")
    }
    return {
        (work["work_id"], position): author or {}
        for work in run_sql(curation_sql.SURVIVING_RECORDS, corpus)
        for position, author in enumerate(
            authors_by_record[work["source_id"], work["ingested_at"]]
        )
    }


def test_author_disambiguation_matches_connected_components(results, corpus):
    components, orcids, first_by_key = {}, {}, {}
    for authorship, author in deduplicated_authorships(corpus).items():
        values = [
            *map(author.get, ("orcid", "name", "affiliation")),
            *(author.get("affiliations") or []),
        ]
        orcids[authorship], name, *affiliations = (
            (value or "").strip(" ").lower() for value in values
        )
        components[authorship] = {authorship}
        for match_key in filter(
            all,
            [
                (orcids[authorship],),
                *((name, affiliation) for affiliation in affiliations),
            ],
        ):
            merged = (
                components[authorship]
                | components[first_by_key.setdefault(match_key, authorship)]
            )
            components.update(dict.fromkeys(merged, merged))
    expected = run_sql(curation_sql.WORK_AUTHORS, corpus)
    for row in expected:
        component = components[row["work_id"], row["position"]]
        row["person_id"] = "{}:{}".format(*min(component))
        row["paper_count"] = len({work_id for work_id, _ in component})
        row["orcid_count"] = len(
            {orcids[authorship] for authorship in component} - {""}
        )
    assert_same_rows(results.rows(curation.disambiguate_authors), expected)


def test_top_people_are_ranked_by_authorship_totals(results, corpus):
    curated = (
        run_sql(sql, corpus)
        for sql in (curation_sql.CURATED_WORKS, curation_sql.RESOLVED_CITATIONS)
    )
    ids, edges = brute_force.corpus_edges(*curated)
    ranks = brute_force.pagerank(ids, edges)
    citations = Counter(dst for _, dst in edges)
    authorships = deduplicated_authorships(corpus)
    people = {}
    for row in sorted(
        results.rows(curation.disambiguate_authors),
        key=lambda row: (row["work_id"], row["position"]),
    ):
        author = authorships[row["work_id"], row["position"]]
        attributes = {
            name: row[name] for name in ("person_id", "paper_count", "orcid_count")
        }
        affiliations = author.get("affiliations") or [author.get("affiliation")]
        attributes |= {"name": author.get("name"), "affiliation": affiliations[0]}
        person = people.setdefault(row["person_id"], defaultdict(int, attributes))
        person["total_pagerank"] += ranks[row["work_id"]]
        person["total_citations"] += citations[row["work_id"]]
        person["slot_count"] += 1
    expected = []
    for sort_by in ("pagerank", "citations"):
        ordered = sorted(
            people.values(),
            key=lambda p: (-round(p[f"total_{sort_by}"], 6), p["person_id"]),
        )
        expected += [
            {**person, "sort_by": sort_by, "rank": rank}
            for rank, person in enumerate(ordered[:500], 1)
        ]
    assert_same_rows(results.rows(rankings.top_people), expected)


def test_append_harvest_stores_each_harvest_exactly_once(results, corpus):
    batches = defaultdict(lambda: ([], []))
    for (source, day, batch_id), page in brute_force.latest_pages_by_batch(
        read_rows(corpus, "harvest_pages")
    ).items():
        batches[source, str(day), batch_id][0].extend(
            brute_force.parse_page_records(page)
        )
    for source in SOURCES:
        for row in read_rows(corpus, f"raw_{source}"):
            batches[source, row["_ingested_at"][:10], row["_batch_id"]][1].append(row)
    expected = [
        (
            *key,
            len(first),
            len(second),
            len({row[ID_COLUMN[key[0]]] for row in first + second} - {None, ""}),
        )
        for key, (first, second) in batches.items()
    ]
    assert as_tuples(results.rows(ingestion.append_harvest)) == sorted(
        expected, key=repr
    )


def test_recommendations_match_exact_top_k_within_tolerance(results, corpus):
    histories = {
        row["request_id"]: {row["work_id"], row["target_id"]}
        for row in read_rows(corpus, "graph_requests")
    }
    titled_ids = {
        work["work_id"]
        for work in read_rows(corpus, "works")
        if work["title"] is not None
    }
    exact = brute_force.personalised_pagerank(*read_graph(corpus), histories)
    rows = sorted(
        results.rows(discovery.recommend_papers),
        key=lambda row: (-row["score"], row["work_id"]),
    )
    assert {row["request_id"] for row in rows} <= exact.keys()
    for request_id, exact_scores in exact.items():
        top_k, candidates = [
            row for row in rows if row["request_id"] == request_id
        ], titled_ids - histories[request_id]
        scores = as_mapping(top_k, "work_id", "score")
        assert [row["rank"] for row in top_k] == list(range(1, 21))[
            : len(top_k)
        ] and scores.keys() <= candidates
        for work, score in scores.items():
            assert (
                min(score, exact_scores[work]) > 0
                and abs(score - exact_scores[work]) <= 0.02 * exact_scores[work] + 1e-4
            )
        cutoff_score = top_k[-1]["score"] if len(top_k) == 20 else 0
        assert all(
            0.98 * exact_scores[work] - 1e-4 <= cutoff_score
            for work in candidates - scores.keys()
        )


def test_forecasts_are_finite_and_non_negative_and_counts_match_sql(results, corpus):
    rows = results.rows(discovery.forecast_citations)
    assert all(0 <= row.pop("forecast") < float("inf") for row in rows)
    assert_same_rows(rows, run_sql(discovery_sql.CITATIONS_AROUND_2025, corpus))


def test_full_rebuild_matches_reference_pipeline(results, corpus, tmp_path):
    assert_same_rows(
        results.rows(jobs.full_rebuild),
        brute_force.indexed_year_distribution(corpus, tmp_path),
    )
