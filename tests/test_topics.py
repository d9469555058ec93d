import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from citelake.config import TopicSettings
from citelake.functions.wordlists import GENERIC_TERMS
from citelake.operators import features, lda, topics
from citelake.plans import analytics
from citelake.queries import topics as queries
from citelake.queries import topics_sql
from citelake.sources.tables import read_table
from tests.support import (
    as_dicts,
    as_mapping,
    as_tuples,
    assert_same_rows,
    make_df,
    run_sql,
    read_rows,
)

VECTORS_SCHEMA = "id int, term_indexes array<int>, weights array<float>"


@pytest.fixture(scope="module")
def learned(spark, data_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("analytics"))
    analytics.run_topic_stage(read_table(spark, data_dir, "works"), output_dir)
    analytics.run_trend_stage(spark, output_dir)
    return output_dir


def make_synthetic_works(themes: int, per_theme: int, seed: int = 1) -> list[dict]:
    rng = random.Random(seed)

    def sample_word(theme: int) -> str:
        return f"word{rng.choice([theme] * 4 + ['any'])}x{rng.randrange(20)}"

    return [
        {
            "work_id": f"{theme}-{i}",
            "abstract": " ".join(sample_word(theme) for _ in range(40)),
        }
        for theme in range(themes)
        for i in range(per_theme)
    ]


def dense_mixtures(weights: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    num_topics = probabilities.shape[1]

    def infer_mixture(document: np.ndarray) -> np.ndarray:
        previous = np.inf
        mixture = np.full(num_topics, 1 / num_topics)
        while np.abs(mixture - previous).max() > lda.MIXTURE_TOLERANCE:
            counts = (
                dense_counts(document[None], probabilities, mixture[None]).sum(
                    axis=(0, 1)
                )
                + 50 / num_topics
            )
            previous, mixture = mixture, counts / counts.sum()
        return mixture

    return np.array([infer_mixture(document) for document in weights])


def dense_counts(
    weights: np.ndarray, probabilities: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    joint = mixtures[:, None, :] * probabilities[None, :, :]
    return weights[:, :, None] * joint / joint.sum(axis=2, keepdims=True)


def test_only_abstracts_over_100_characters_are_tokenized(spark):
    abstracts = {
        "short": "é" * 100,
        "long": "The Übrel of a_b: do DATA, data!".ljust(101),
        "empty": "鉱" * 101,
        "no": None,
    }
    documents = features.tokenize_abstracts(
        make_df(spark, "work_id string, abstract string", abstracts.items())
    )
    assert as_mapping(documents, "work_id", "tokens") == {
        "long": ["brel", "a_b", "data", "data"],
        "empty": [],
    }


def test_vocabulary_bounds_are_inclusive_and_ties_break_by_term(spark):
    token_lists = [
        ["all", "three", "two", "duo"],
        ["all", "three", "two", "duo"],
        ["all", "three"],
        ["all"],
        ["one"] * 9,
    ]
    documents = make_df(
        spark, "work_id int, tokens array<string>", enumerate(token_lists)
    )
    vocabulary = features.build_vocabulary(
        documents, TopicSettings(min_doc_freq=2, vocabulary_size=2)
    )
    assert as_mapping(vocabulary, "term", "term_index") == {"three": 0, "duo": 1}


@pytest.mark.parametrize("documents, expected", [(0, 5), (150, 7), (199, 9), (200, 20)])
def test_topic_count_is_capped_for_small_corpus(documents, expected):
    assert topics.cap_topic_count(documents, 20) == expected


@pytest.mark.parametrize("tasks", [2, 70])
def test_distributed_fit_matches_dense_reference_regardless_of_partitioning(
    spark, tasks
):
    rng = np.random.default_rng(5)
    weights = rng.integers(1, 30, (90, 12)) * (
        rng.random((90, 12)) < rng.random((90, 1))
    )
    rows = [
        (i, row.nonzero()[0].tolist(), row[row > 0].tolist())
        for i, row in enumerate(weights)
    ]
    vectors = make_df(spark, VECTORS_SCHEMA, rows)
    expected = lda.fit(vectors, tasks, num_terms=12, num_topics=3, iterations=0, seed=1)
    for _ in range(2):
        counts = (
            dense_counts(weights, expected, dense_mixtures(weights, expected)).sum(
                axis=0
            )
            + 0.1
        )
        expected = counts / counts.sum(axis=0)
    fitted = lda.fit(vectors, tasks, num_terms=12, num_topics=3, iterations=2, seed=1)
    assert fitted == pytest.approx(expected, rel=1e-4)

    actual_mixtures = as_mapping(
        lda.with_topic_mixtures(vectors, expected), "id", "mixture"
    )
    expected_mixtures = dense_mixtures(weights, expected) * weights.any(
        axis=1, keepdims=True
    )
    assert np.array([actual_mixtures[i] for i in range(90)]) == pytest.approx(
        expected_mixtures
    )


def test_model_recovers_synthetic_topics_and_round_trips_through_save_and_load(
    spark, tmp_path
):
    works = [
        *make_synthetic_works(3, 40),
        {"work_id": "foreign", "abstract": "мелтор " * 30},
    ]
    fit = topics.fit_topics(
        make_df(spark, "works", works), TopicSettings(num_topics=3, iterations=25)
    )
    assignments = as_mapping(
        fit.work_topics.filter("known_tokens > 0"), "work_id", "topic_id"
    )
    theme_by_topic = {topic: work_id[0] for work_id, topic in assignments.items()}
    assert len(assignments) == 120 and len(theme_by_topic) == 3
    assert all(
        theme_by_topic[topic] == work_id[0] for work_id, topic in assignments.items()
    )
    labels = as_mapping(fit.model.topics(), "topic_id", "label")
    assert all(
        label.startswith(f"Word{theme_by_topic[topic]}")
        for topic, label in labels.items()
    )
    out_of_vocabulary = fit.work_topics.filter("known_tokens = 0")
    assert as_tuples(out_of_vocabulary, "work_id", "topic_id", "mixture") == [
        ("foreign", 0, [0.0] * 3)
    ]

    fit.model.save(str(tmp_path))
    loaded_model = topics.TopicModel.load(spark, str(tmp_path))
    assert_same_rows(loaded_model.assign(fit.documents), as_dicts(fit.work_topics))
    held_out = loaded_model.assign(
        features.tokenize_abstracts(
            make_df(spark, "works", make_synthetic_works(3, 20, seed=2))
        )
    )
    assert [
        theme_by_topic[topic] for _, topic in as_tuples(held_out, "work_id", "topic_id")
    ] == sorted("012" * 20)


def test_tfidf_vectors_match_reference_sql_weights(spark, odd_dir):
    documents = features.tokenize_abstracts(read_table(spark, odd_dir, "works"))
    vocabulary = features.build_vocabulary(documents)
    terms = as_mapping(vocabulary, "term_index", "term")
    actual = {
        (row["work_id"], terms[index]): weight
        for row in as_dicts(features.compute_tfidf_vectors(documents, vocabulary))
        for index, weight in zip(row["term_indexes"], row["weights"])
    }
    expected = {
        (row["work_id"], row["term"]): row["weight"]
        for row in run_sql(topics_sql.TFIDF_WEIGHTS, odd_dir)
    }
    assert expected and actual == pytest.approx(expected)


def test_dominant_topic_ties_break_by_lowest_topic_id(spark):
    dominant = topics.with_dominant_topic(
        make_df(spark, "mixture array<double>", [([0.2, 0.4, 0.4],)])
    )
    assert as_tuples(dominant, "topic_id", "topic_score") == [(1, 0.4)]


def test_labels_skip_generic_and_short_terms_when_possible(spark):
    rows = [
        (0, ["data", "rna", "gene_x", "cell"]),
        (1, ["data", "rna", "model", "study"]),
        (2, []),
    ]
    labelled = topics.label_topics(
        make_df(spark, "topic_id int, terms array<string>, weights array<double>", rows)
    )
    assert as_tuples(labelled, "topic_id", "label", "top_terms") == [
        (0, "Gene_x", ["gene_x", "cell"]),
        (1, "Data", ["data", "rna", "model"]),
        (2, "Unknown Topic", []),
    ]


def test_empty_vocabulary_still_yields_one_row_per_document(spark, tmp_path, caplog):
    works = [{"work_id": "only", "year": 2020, "abstract": "rare words " * 20}]
    analytics.run_topic_stage(make_df(spark, "works", works), str(tmp_path))
    assert "learning 5 topics instead of 20" in caplog.text
    assert as_tuples(read_table(spark, str(tmp_path), "work_topics")) == [
        ("only", 2020, 0, 0.0, [0.0] * 5)
    ]
    topic_descriptions = read_table(spark, str(tmp_path), "topics").drop("paper_count")
    assert as_tuples(topic_descriptions) == [
        (n, "Unknown Topic", [], [], []) for n in range(5)
    ]
    updates = make_df(spark, "work_updates", [{**works[0], "update_id": 1}])
    assert as_tuples(analytics.assign_topics_to_updates(updates, str(tmp_path))) == [
        ("only", 1, 2020, 0, 0, 0.0, [0.0] * 5)
    ]


def test_empty_corpus_has_no_emerging_topics(spark, empty_dir):
    assert as_dicts(queries.learned_emerging_topics(spark, empty_dir)) == []


def test_intra_topic_cosine_similarity_far_exceeds_inter_topic(
    spark, data_dir, learned
):
    assignments = {
        row["work_id"]: row
        for row in as_dicts(read_table(spark, learned, "work_topics"))
    }
    assert assignments.keys() == {
        row["work_id"] for row in run_sql(topics_sql.TOKENS, data_dir)
    }
    vectors = defaultdict(lambda: np.zeros(2000))
    term_indexes = {}
    for row in run_sql(topics_sql.TFIDF_WEIGHTS, data_dir):
        vectors[row["work_id"]][
            term_indexes.setdefault(row["term"], len(term_indexes))
        ] = row["weight"]
    for work_id, row in assignments.items():
        assert len(row["mixture"]) == 20 and sum(row["mixture"]) == pytest.approx(
            float(work_id in vectors)
        )
        assert (row["topic_id"], row["topic_score"]) == (
            np.argmax(row["mixture"]),
            max(row["mixture"]),
        )
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    topic_ids = np.array([assignments[work_id]["topic_id"] for work_id in vectors])
    similarity = unit_vectors @ unit_vectors.T
    same_topic = topic_ids[:, None] == topic_ids[None, :]
    assert (
        similarity[same_topic & ~np.eye(len(topic_ids), dtype=bool)].mean()
        > 5 * similarity[~same_topic].mean()
    )


def test_catalog_describes_every_topic(spark, learned):
    work_topics = read_table(spark, learned, "work_topics")
    catalog = as_dicts(
        topics.topic_catalog(read_table(spark, learned, "topics"), work_topics)
    )
    paper_counts = Counter(topic for (topic,) in as_tuples(work_topics, "topic_id"))
    assert {row["topic_id"]: row["paper_count"] for row in catalog} == {
        topic: paper_counts[topic] for topic in range(20)
    }
    for row in catalog:
        assert len(set(row["terms"])) == len(row["weights"]) == 15
        assert (
            row["weights"] == sorted(row["weights"], reverse=True)
            and 0 < sum(row["weights"]) <= 1
        )
        assert row["top_terms"] == [
            term for term in row["terms"] if len(term) > 3 and term not in GENERIC_TERMS
        ]
        assert row["label"] == row["top_terms"][0].capitalize()


@pytest.mark.parametrize("page", [1, 2])
def test_topic_papers_are_ranked_by_score_and_paginated(spark, data_dir, learned, page):
    work_topics = read_table(spark, learned, "work_topics")
    work_ids_by_topic = defaultdict(list)
    for row in sorted(
        as_dicts(work_topics), key=lambda row: (-row["topic_score"], row["work_id"])
    ):
        work_ids_by_topic[row["topic_id"]].append(row["work_id"])
    expected = {
        (work_id, topic, rank, len(work_ids))
        for topic, work_ids in work_ids_by_topic.items()
        for rank, work_id in enumerate(work_ids, 1)
        if math.ceil(rank / 20) == page
    }
    papers = topics.topic_papers(
        read_table(spark, data_dir, "works"), work_topics, page
    )
    assert as_tuples(papers, "work_id", "topic_id", "rank", "paper_count") == sorted(
        expected, key=repr
    )


def test_topic_details_aggregate_papers_authors_and_years(spark):
    assignments = [
        ("a", 2020, 0, 0.5),
        ("b", 2024, 0, 0.9),
        ("c", 2024, 0, 0.4),
        ("d", None, 0, 0.3),
    ]
    work_authors = [
        ("a", "x", 0),
        ("a", "y", 1),
        ("d", "y", 0),
        ("d", None, 1),
        ("d", "unknown", 2),
    ]
    details = topics.build_topic_details(
        make_df(spark, "topics", [(0, "Used"), (1, "Unused")]),
        make_df(spark, "work_topics", assignments),
        make_df(
            spark,
            "works",
            [{"work_id": work_id, "title": work_id.upper()} for work_id in "abcd"],
        ),
        make_df(spark, "work_authors", work_authors),
        make_df(spark, "authors", [("x", "Xi"), ("y", "Yo")]),
        papers=2,
    )
    columns = (
        "label",
        "paper_count",
        "papers.title",
        "top_authors.name",
        "years",
        "paper_counts",
        "direction",
    )
    assert as_tuples(details, *columns) == [
        ("Unused", 0, [], [], [], [], "stable"),
        ("Used", 4, ["B", "A"], ["Yo", "Xi"], [2024, 2020], [2, 1], "growing"),
    ]


def test_trends_and_emerging_topics_are_consistent_with_assignments(spark, learned):
    counts = Counter(
        as_tuples(
            read_table(spark, learned, "work_topics").dropna(subset="year"),
            "year",
            "topic_id",
        )
    )
    year_totals = Counter(year for year, _ in counts.elements())
    labels = as_mapping(read_table(spark, learned, "topics"), "topic_id", "label")
    expected = [
        (year, topic, labels[topic], n, year_totals[year], n / year_totals[year])
        for (year, topic), n in counts.items()
    ]
    assert as_tuples(read_table(spark, learned, "topic_trends")) == sorted(
        expected, key=repr
    )

    latest_year, growth_rates = max(year_totals), {}
    for topic, label in labels.items():
        baseline_years = sorted(
            year for year in year_totals if year < latest_year and counts[year, topic]
        )[-2:]
        has_min_support = (
            baseline_years
            and counts[latest_year, topic] >= 3
            and np.mean([counts[year, topic] for year in baseline_years]) >= 5
        )
        if has_min_support and label.lower() not in GENERIC_TERMS:
            baseline = np.mean(
                [counts[year, topic] / year_totals[year] for year in baseline_years]
            )
            growth_rates[topic] = (
                counts[latest_year, topic] / year_totals[latest_year] / baseline - 1
            )
    threshold = 0.3 if max(growth_rates.values()) > 0.3 else 0
    emerging = as_mapping(
        read_table(spark, learned, "emerging_topics"), "topic_id", "growth_rate"
    )
    assert emerging == pytest.approx(
        {topic: rate for topic, rate in growth_rates.items() if rate > threshold}
    )


def test_updates_are_assigned_topics_from_saved_model(spark, data_dir, learned):
    sorted_updates = sorted(
        read_rows(data_dir, "work_updates"),
        key=lambda row: (row["sent_at"], row["update_id"]),
    )
    latest_updates = make_df(
        spark, "work_updates", {row["work_id"]: row for row in sorted_updates}.values()
    )
    vocabulary = {row["term"] for row in run_sql(topics_sql.VOCABULARY, data_dir)}
    expected = [
        (
            row["work_id"],
            row["update_id"],
            sum(token in vocabulary for token in row["tokens"]),
        )
        for row in as_dicts(features.tokenize_abstracts(latest_updates))
    ]
    assignments = analytics.assign_topics_to_updates(
        read_table(spark, data_dir, "work_updates"), learned
    )
    assert as_tuples(assignments, "work_id", "update_id", "known_tokens") == sorted(
        expected, key=repr
    )

    noop_updates = read_table(spark, data_dir, "works").selectExpr(
        "*", "1L AS update_id", "now() AS sent_at"
    )
    reassigned = analytics.assign_topics_to_updates(noop_updates, learned).drop(
        "update_id", "known_tokens"
    )
    assert_same_rows(reassigned, as_dicts(read_table(spark, learned, "work_topics")))


def test_coherence_matches_brute_force_cooccurrence_counts(spark):
    rng = random.Random(2)
    token_lists = [
        ["always", "ever", *rng.choices("abcdef", k=rng.randrange(6))]
        for _ in range(50)
    ]
    token_lists += [["always", "ever", "apart"]]
    terms_by_topic = {
        0: ["a", "b", "c", "apart"],
        1: ["always", "ever"],
        2: ["c", "f", "a"],
        3: ["b"],
        4: [],
    }
    topics_df = make_df(
        spark, "topic_id int, terms array<string>, label string", terms_by_topic.items()
    )
    scores = topics.compute_topic_coherence(
        topics_df,
        make_df(spark, "work_id int, tokens array<string>", enumerate(token_lists)),
    )
    for row in as_dicts(scores):
        npmi, umass = [], []
        for pair in itertools.combinations(terms_by_topic.pop(row["topic_id"]), 2):
            freq_a, freq_b, joint_freq = (
                sum(set(terms) <= set(tokens) for tokens in token_lists)
                for terms in (pair[:1], pair[1:], pair)
            )
            boundary_npmi = {0: -1, len(token_lists): 1}.get(joint_freq)
            npmi.append(
                boundary_npmi
                or math.log(joint_freq * len(token_lists) / freq_a / freq_b)
                / math.log(len(token_lists) / joint_freq)
            )
            umass.append(math.log((joint_freq + 1) / freq_a))
        assert (row["npmi"], row["umass"]) == (
            pytest.approx((np.mean(npmi), np.mean(umass))) if npmi else (None, None)
        )
    assert not terms_by_topic
