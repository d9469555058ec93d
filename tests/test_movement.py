"""Tests that merging, ranking and indexing keep shuffle volume low without changing their results."""

import random

import pytest
from pyspark.sql.functions import col, count_if

from citelake.config import Config, Folders
from citelake.functions.identifiers import pack_ids, unpack_ids
from citelake.operators import curation, indexing, relational
from citelake.operators.graph import CitationGraph, Partitioning
from citelake.plans.curation import run_merge
from citelake.plans.search import run_index_refresh, run_indexing
from citelake.sources import index_store
from citelake.sources.tables import read_raw_tables, read_table, write_tables
from tests import brute_force
from tests.support import (
    as_dicts,
    as_mapping,
    as_tuples,
    assert_same_rows,
    make_df,
    measure_shuffle_bytes,
)

WORKS, ABSTRACT_BYTES = 10_000, 1000


def publish_random_works(spark, root_dir, **settings) -> Config:
    """Publish synthetic works and return the config. Abstracts use random words so that they compress poorly."""
    rng = random.Random(1)
    config = Config(Folders.under(str(root_dir)), **settings)
    words = [rng.randbytes(2).hex() for _ in range(2000)]

    def make_work(i: int) -> dict:
        title, abstract = (
            " ".join(rng.choices(words, k=size)) for size in (8, ABSTRACT_BYTES // 5)
        )
        ids = {"work_id": f"{i:016x}", "source_id": f"pmid:{i}", "source": "pubmed"}
        return ids | {"title": title, "abstract": abstract, "year": 2020}

    work_authors = [(f"{i:016x}", f"{i % 500:016x}", 0) for i in range(WORKS)]
    tables = {
        "works": map(make_work, range(WORKS)),
        "authors": [],
        "work_authors": work_authors,
    }
    dfs = {
        name: make_df(spark, name, rows).coalesce(2) for name, rows in tables.items()
    }
    write_tables(spark, dfs, config.folders.processed)
    return config


def test_small_harvest_does_not_shuffle_stored_texts(spark, tmp_path):
    config = publish_random_works(spark, tmp_path)
    text_bytes = WORKS * ABSTRACT_BYTES
    harvest = {
        "pubmed": make_df(spark, "raw_pubmed", [{"pmid": "new", "title": "Rivers"}])
    }
    assert (
        measure_shuffle_bytes(spark, lambda: run_indexing(spark, config))
        < 2 * text_bytes
    )
    assert (
        measure_shuffle_bytes(spark, lambda: run_merge(spark, config, harvest))
        < text_bytes / 2
    )
    assert (
        measure_shuffle_bytes(spark, lambda: run_index_refresh(spark, config))
        < text_bytes / 2
    )
    index = index_store.IndexStore(spark, config.index_folder).open()
    assert (
        index.documents.count()
        == read_table(spark, config.folders.processed, "works").count()
        == WORKS + 1
    )
    assert as_tuples(index.terms.filter("term = 'river'"), "doc_freq") == [(1,)]


def test_graph_iterations_shuffle_few_bytes_per_edge(spark):
    rng, metrics = random.Random(2), []
    ids = sorted(rng.randbytes(8).hex() for _ in range(2000))
    edges = sorted({(rng.choice(ids), rng.choice(ids[:1500])) for _ in range(30_000)})
    graph = CitationGraph(
        make_df(spark, "work_id string", zip(ids)), make_df(spark, "citations", edges)
    )
    assert measure_shuffle_bytes(
        spark, lambda: metrics.extend(as_dicts(graph.metrics()))
    ) < 180 * len(edges)
    assert as_mapping(metrics, "work_id", "pagerank") == pytest.approx(
        brute_force.pagerank(ids, edges), rel=1e-9
    )
    assert as_mapping(metrics, "work_id", "community_id") == brute_force.communities(
        ids, edges
    )


def test_hub_exceeding_block_size_is_split(spark):
    ids = sorted(map(str, range(200)))
    edges = [(work_id, "7") for work_id in ids] + [("7", "8")]
    works = make_df(spark, "work_id string", zip(ids))
    citations = make_df(spark, "citations", edges)
    graph = CitationGraph(works, citations, Partitioning(links_per_block=50))
    assert graph._blocks is None
    assert as_mapping(graph.influence(3), "work_id", "pagerank") == pytest.approx(
        brute_force.pagerank(ids, edges, 3)
    )
    assert as_mapping(
        graph.communities(3), "work_id", "community_id"
    ) == brute_force.communities(ids, edges, 3)


def test_term_lookup_returns_postings_from_every_shard(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(index_store, "_MAX_DOCUMENTS_PER_SHARD", 200)
    monkeypatch.setattr(index_store, "_MIN_FOLDERS_PER_FULL_SHARD", 2)
    rows = [
        {
            "work_id": str(n),
            "title": f"Graph {n % 7}",
            "abstract": "é the word " * n or None,
        }
        for n in range(600)
    ]
    documents = indexing.build_search_documents(make_df(spark, "works", rows))
    store = index_store.IndexStore(spark, str(tmp_path))
    store.replace(documents, stemmed=True, texts=documents.repartition(6, "work_id"))
    assert_same_rows(
        store.open().postings,
        as_dicts(indexing.build_postings(documents, stemmed=True)),
    )
    postings = store.open().look_up(
        "postings", make_df(spark, "field string, term string", [("title", "graph")])
    )
    assert (
        len(postings.inputFiles()),
        postings.filter("field = 'title' AND term = 'graph'").count(),
    ) == (3, 600)


def test_id_packing_round_trips_without_collisions(spark):
    ids = [
        None,
        "",
        "0123456789abcdef",
        "0123456789ABCDEF",
        "0" * 16,
        "\0" * 8,
        "abcdefgh",
        "6162636465666768",
        "é",
    ]
    packed = pack_ids(make_df(spark, "id string", zip(ids)), "id").distinct()
    assert as_tuples(unpack_ids(packed, "id")) == sorted(zip(ids), key=repr)


@pytest.mark.parametrize("most_broadcast", [1, 1000])
def test_id_filter_and_dedup_results_do_not_depend_on_broadcast_threshold(
    spark, odd_dir, monkeypatch, most_broadcast
):
    monkeypatch.setattr(relational, "_MAX_BROADCAST_ROWS", most_broadcast)
    df, known_ids = (
        make_df(spark, "id string", zip(ids))
        for ids in ([*"aabcde", None], [*"abbz", None])
    )
    assert as_tuples(relational.with_known_id(df, known_ids, "id")) == [
        ("a",),
        ("a",),
        ("b",),
    ]
    records = curation.normalize_records(read_raw_tables(spark, odd_dir))
    assert_same_rows(
        curation.dedup_works_with_prefilter(records),
        as_dicts(curation.dedup_works(records)),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = relational.BloomKeyFilter(spark.range(5000), 5000).thin(
        spark.range(105_000), "id"
    )
    [(true_positives, false_positives)] = as_tuples(
        filtered_df.agg(count_if(col("id") < 5000), count_if(col("id") >= 5000))
    )
    assert true_positives == 5000 and false_positives < 1000
