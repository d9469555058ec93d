"""Tests for incremental refresh of a published corpus and online updates to a saved topic model."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull, lit

from citelake.config import Config, Folders, GraphSettings, TopicSettings
from citelake.functions.identifiers import short_hash
from citelake.operators import lda
from citelake.operators.features import tokenize_abstracts
from citelake.operators.topics import TopicModel
from citelake.plans import analytics, refresh
from citelake.plans.search import run_indexing
from citelake.queries import curation_sql, jobs
from citelake.sources.index_store import IndexStore
from citelake.sources.tables import read_table, write_tables
from tests.arrivals import update
from tests.support import as_dicts, as_mapping, as_tuples, make_df, run_sql, read_rows
from tests.test_topics import dense_counts, make_synthetic_works

TOPIC_SETTINGS = TopicSettings(num_topics=2, iterations=8, min_doc_freq=3)
TOPIC_TABLES = ("topics", "work_topics", "topic_trends", "emerging_topics")


def test_interrupted_refresh_produces_expected_output_on_retry(
    spark, tmp_path, monkeypatch
):
    config = Config(
        Folders.under(str(tmp_path)),
        topics=TOPIC_SETTINGS,
        graph=GraphSettings(True, 1, community_iterations=1),
    )
    texts = {
        work["work_id"]: work["abstract"]
        for work in make_synthetic_works(themes=2, per_theme=15)
    }
    rows = [
        {"source_id": f"pmid:{name}", "title": name, "doi": name, "abstract": text}
        for name, text in texts.items()
    ]
    works = make_df(spark, "works", rows).withColumns(
        {"work_id": short_hash("source_id"), "year": lit(2020)}
    )
    ids = as_mapping(works, "title", "work_id")
    links = {
        "citations": [(ids["0-1"], ids["0-0"]), (ids["0-4"], ids["0-0"])],
        "authors": [],
        "work_authors": [],
    }
    tables = {"works": works.fillna({"source": "pubmed"})} | {
        name: make_df(spark, name, links[name]) for name in links
    }
    write_tables(spark, tables, config.folders.processed)
    analytics.run_analytics(spark, config)
    run_indexing(spark, config)

    def read_published(name: str):
        return read_table(spark, config.folders.analytics, name)

    before = as_dicts(read_published("work_topics"))
    labels = as_tuples(read_published("topics").drop("paper_count"))
    topic_a, topic_b = (
        as_mapping(before, "work_id", "topic_id")[ids[name]] for name in ("0-0", "1-0")
    )
    # Work 0-1 changes topic and year, 0-2 loses its title and abstract, and 0-3 is superseded by a work with its DOI.
    updated = [
        {
            "pmid": "0-1",
            "title": "moved",
            "abstract": texts["1-1"],
            "pub_date": "2021-01-01",
        },
        {"pmid": "0-2"},
    ]
    new_work = {
        "openalex_id": "W1",
        "doi": "0-3",
        "title": "new",
        "abstract": texts["1-2"],
    }
    new_work["referenced_works"] = ["pmid:1-0"]
    harvest = {
        "pubmed": make_df(spark, "raw_pubmed", updated),
        "openalex": make_df(spark, "raw_openalex", [new_work]),
    }

    monkeypatch.setattr(
        lda, "fit_weights", lambda *_: pytest.fail("a refresh fitted a model")
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "run_index_refresh", lambda *_: 1 / 0)
        refresh.run_refresh(spark, config, harvest)
    after_first_run = [as_tuples(read_published(name)) for name in TOPIC_TABLES]
    assert refresh.run_refresh(spark, config, harvest).documents == 29
    assert [as_tuples(read_published(name)) for name in TOPIC_TABLES] == after_first_run

    after = as_dicts(read_published("work_topics"))
    assert {row["work_id"] for row in before if row not in after} == {
        ids["0-1"],
        ids["0-2"],
        ids["0-3"],
    }
    assert as_tuples(read_published("topics").drop("paper_count")) == labels
    assert as_mapping(read_published("topics"), "topic_id", "paper_count") == {
        topic_a: 12,
        topic_b: 17,
    }
    trends = as_tuples(
        read_published("topic_trends"),
        "year",
        "topic_id",
        "paper_count",
        "total_papers",
    )
    assert set(trends) == {
        (2020, topic_a, 12, 27),
        (2020, topic_b, 15, 27),
        (2021, topic_b, 1, 1),
    }

    index = IndexStore(spark, config.index_folder).open()
    citation_counts = dict.fromkeys(
        ids.keys() - {"0-1", "0-2", "0-3"} | {"moved", "new"}, 0
    ) | {"0-0": 1, "1-0": 1}
    assert as_mapping(index.documents, "title", "citation_count") == citation_counts
    ranks = {
        title: (1 if count else 0.15) * 30 / (2 + 28 * 0.15)
        for title, count in citation_counts.items()
    }
    assert as_mapping(index.documents, "title", "pagerank") == pytest.approx(ranks)
    assert index.postings.filter(col("work_id").isin(ids["0-2"], ids["0-3"])).isEmpty()


def test_refreshed_topics_cover_exactly_the_merged_documents(spark, dirty_dir):
    stored = {work["work_id"]: work for work in read_rows(dirty_dir, "works")}
    harvested = {
        work["work_id"]: work for work in run_sql(curation_sql.CURATED_WORKS, dirty_dir)
    }

    def has_usable_abstract(work: dict | None) -> bool:
        return bool(work) and len(work["abstract"] or "") > 100

    expected = [
        (work_id, change, work["year"], has_usable_abstract(stored.get(work_id)))
        for work_id, change in as_tuples(
            run_sql(curation_sql.MERGED_WORKS, dirty_dir), "work_id", "change"
        )
        if has_usable_abstract(work := harvested.get(work_id) or stored[work_id])
    ]
    rows = as_dicts(
        jobs.refresh_topics(spark, dirty_dir).withColumn(
            "had_topic", isnotnull("previous_topic_id")
        )
    )
    assert as_tuples(rows, "work_id", "change", "year", "had_topic") == expected
    assert all(
        row["topic_id"] == row["previous_topic_id"]
        for row in rows
        if row["change"] == "kept"
    )
    grouping_keys = {
        "topic_size": ["topic_id"],
        "total_papers": ["year"],
        "paper_count": ["year", "topic_id"],
    }
    for name, keys in grouping_keys.items():
        counts = Counter(as_tuples(rows, *keys))
        assert {*as_tuples(rows, *keys, name)} == {
            (*key, None if None in key else n) for key, n in counts.items()
        }


def test_online_lda_updates_match_dense_reference(spark):
    def digamma(values: np.ndarray) -> np.ndarray:
        return np.vectorize(
            lambda x: (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999))
            / (0.00002 * x)
        )(values)

    def infer_posterior(document: np.ndarray, topics: np.ndarray) -> np.ndarray:
        doc_topics = np.full(3, 1 / 3)
        for _ in range(60):
            doc_topics = np.exp(
                digamma(
                    50 / 3
                    + dense_counts(document[None], topics, doc_topics[None]).sum(
                        axis=(0, 1)
                    )
                )
            )
        return doc_topics

    rng = np.random.default_rng(0)
    terms = [f"term{i}" for i in range(12)]
    counts = rng.poisson(2, (40, 12))
    idf = rng.uniform(1, 3, 12)
    expected = rng.gamma(0.3, 200, (12, 3)) + 0.1
    vocabulary = make_df(
        spark, "vocabulary", [(term, i, 1, 1, idf[i]) for i, term in enumerate(terms)]
    )
    tokens = [(str(i), np.repeat(terms, row).tolist()) for i, row in enumerate(counts)]
    documents = make_df(
        spark, "work_id string, tokens array<string>", [*tokens, ("unknown", ["other"])]
    )
    model = TopicModel(vocabulary, expected, documents=100, tolerance=0).updated(
        documents, decay=0.6, batch_size=20
    )

    num_docs = 100
    batch_ids = np.array([zlib.crc32(work_id.encode()) % 2 for work_id, _ in tokens])
    for batch in (counts[batch_ids == batch_id] * idf for batch_id in range(2)):
        num_docs += len(batch)
        topics, step_size = (
            np.exp(digamma(expected) - digamma(expected.sum(axis=0))),
            (len(batch) / num_docs) ** 0.6,
        )
        doc_topics = np.array([infer_posterior(document, topics) for document in batch])
        batch_estimate = 0.1 + num_docs / len(batch) * dense_counts(
            batch, topics, doc_topics
        ).sum(axis=0)
        expected = (1 - step_size) * expected + step_size * batch_estimate
    assert model.documents == 140 and model.weights == pytest.approx(expected, rel=1e-3)


def test_model_update_tracks_topic_drift_and_is_idempotent(spark, tmp_path):
    folder = str(tmp_path)
    works = make_df(spark, "works", make_synthetic_works(themes=2, per_theme=30))
    analytics.run_topic_stage(works, folder, TopicSettings(num_topics=2, iterations=25))
    assignments = as_mapping(
        read_table(spark, folder, "work_topics"), "work_id", "topic_id"
    )
    abstracts = [
        work["abstract"] + " word1x7" * 15 * int(work["work_id"][0])
        for work in make_synthetic_works(2, 20, seed=2)
    ]
    rows = [
        update(i, f"new{i}", None) | {"abstract": text}
        for i, text in enumerate(abstracts)
    ]
    updates = make_df(spark, "work_updates", rows * 2)

    stable, drifted = sorted(
        as_dicts(analytics.run_model_update(updates, folder)),
        key=lambda topic: topic["drift"],
    )
    assert (
        drifted["topic_id"],
        drifted["suggested_label"],
        drifted["new_documents"],
    ) == (assignments["1-0"], "Word1x7", 40)
    assert drifted["drift"] > 2 * stable["drift"] and all(
        t["nearest_topic_id"] == t["topic_id"] for t in (stable, drifted)
    )
    assert (
        as_mapping(read_table(spark, folder, "topics"), "topic_id", "terms")[
            drifted["topic_id"]
        ]
        == drifted["terms"]
    )
    model = TopicModel.load(spark, analytics.get_model_folder(folder))
    assert (
        as_mapping(model.assign(tokenize_abstracts(works)), "work_id", "topic_id")
        == assignments
    )
    assert (
        as_tuples(analytics.run_model_update(updates, folder), "drift", "new_documents")
        == [(0.0, 0)] * 2
    )
