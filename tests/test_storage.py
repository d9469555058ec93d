from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, raise_error, spark_partition_id

from citelake import files, scratch
from citelake.operators import indexing, search
from citelake.sources import commits
from citelake.sources.commits import CommitLog
from citelake.sources.index_store import IndexStore
from citelake.sources.tables import (
    load_tables,
    read_balanced,
    read_table,
    superseded_folders,
    swap_tables,
    write_table,
    write_tables,
)
from tests.arrivals import update
from tests.support import as_dicts, as_mapping, as_tuples, assert_same_rows, make_df


def with_injected_failure(df):
    return df.repartition(2).withColumn(
        "title", raise_error(lit("executor lost")).cast("string")
    )


@pytest.fixture
def store(spark, tmp_path) -> IndexStore:
    rows = [
        {"work_id": "a", "title": "Running cats", "abstract": "Gone"},
        {"work_id": "b", "title": "Cats"},
    ]
    works = make_df(spark, "works", rows)
    metrics = make_df(spark, "metrics", [("a", 2.5, "c", 7)])
    index_store = IndexStore(spark, str(tmp_path / "index"))
    index_store.replace(indexing.build_search_documents(works, metrics), stemmed=True)
    return index_store


def test_year_filter_scan_prunes_partitions_and_columns(spark, odd_dir, tmp_path):
    write_table(read_table(spark, odd_dir, "works"), str(tmp_path), "works")
    titles = (
        read_table(spark, str(tmp_path), "works").filter("year = 2024").select("title")
    )
    scan_metadata = (
        titles._jdf.queryExecution().executedPlan().collectLeaves().head().metadata()
    )
    assert "= 2024" in scan_metadata.apply("PartitionFilters")
    assert scan_metadata.apply("ReadSchema") == "struct<title:string>"


def test_read_balanced_splits_skewed_year_across_tasks_without_shuffle(spark, tmp_path):
    rows_per_core = 6000
    cores = spark.sparkContext.defaultParallelism
    columns = {
        "work_id": expr("string(id)"),
        "year": expr(f"int(if(id % 2 = 0, 2025, 2024 - id DIV 2 % {4 * cores}))"),
        "abstract": expr(
            "concat_ws(' ', transform(sequence(1, 3), i -> sha2(concat(i, id), 512)))"
        ),
    }
    skewed_works = spark.range(rows_per_core * cores).withColumns(columns).drop("id")
    write_table(
        skewed_works.unionByName(make_df(spark, "works", []), allowMissingColumns=True),
        str(tmp_path),
        "works",
    )
    works = read_balanced(spark, str(tmp_path), "works")
    partition_sizes = [
        size for _, size in as_tuples(works.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == rows_per_core * cores
        and max(partition_sizes) < 1.5 * rows_per_core
    )
    assert "Exchange" not in works._jdf.queryExecution().executedPlan().toString()


def test_load_tables_registers_views_and_skips_missing_tables(spark, tmp_path):
    write_table(
        make_df(spark, "works", [{"work_id": "undated"}]),
        str(tmp_path / "first"),
        "works",
    )
    write_table(
        make_df(spark, "metrics", [("undated", 1.0)]),
        str(tmp_path / "second"),
        "metrics",
    )
    assert list(
        load_tables(spark, str(tmp_path / "first"), str(tmp_path / "second"))
    ) == ["works", "metrics"]
    assert as_tuples(
        spark.sql("SELECT year, pagerank FROM works JOIN metrics USING (work_id)")
    ) == [(None, 1.0)]
    with pytest.raises(FileNotFoundError, match="venues"):
        read_table(spark, str(tmp_path / "first"), "venues")


def test_failed_swap_leaves_previous_table_readable(spark, tmp_path):
    write_table(
        make_df(spark, "works", [{"work_id": "a", "title": "Before", "year": 2020}]),
        str(tmp_path),
        "works",
    )
    with pytest.raises(Exception, match="executor lost"):
        swap_tables(
            spark,
            {"works": with_injected_failure(read_table(spark, str(tmp_path), "works"))},
            str(tmp_path),
        )
    assert as_tuples(read_table(spark, str(tmp_path), "works"), "title") == [
        ("Before",)
    ]


@pytest.mark.parametrize("renames_done", range(5))
def test_swap_interrupted_at_any_rename_leaves_previous_tables_readable(
    spark, tmp_path, monkeypatch, renames_done
):
    def make_tables(version: str) -> dict:
        return {
            table: make_df(spark, table, [(version,)]) for table in ("works", "metrics")
        }

    def read_published_ids() -> list:
        return [
            as_tuples(read_table(spark, str(tmp_path), table), "work_id")
            for table in ("works", "metrics")
        ]

    write_tables(spark, make_tables("before"), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        renames = iter([files.rename] * renames_done)
        patch.setattr(files, "rename", lambda *args: next(renames)(*args))
        swap_tables(spark, make_tables("lost"), str(tmp_path))
    assert read_published_ids() == [[("before",)]] * 2
    swap_tables(spark, make_tables("after"), str(tmp_path))
    assert (
        read_published_ids() == [[("after",)]] * 2
        and len(superseded_folders(spark, str(tmp_path))) == 1
    )


def test_snapshot_is_isolated_from_failed_and_later_commits(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    schema = "key string, title string"

    def commit(df, is_base=False):
        with log.commit(is_base) as transaction:
            transaction.write("table", df)

    assert log.snapshot() is None
    commit(make_df(spark, schema, [("a", "1"), ("b", "1")]), is_base=True)
    base_snapshot = log.snapshot()
    commit(make_df(spark, schema, [("b", "2"), ("c", "2")]))
    with pytest.raises(Exception, match="executor lost"):
        commit(with_injected_failure(make_df(spark, schema, [("a", "lost")])))
    commit(make_df(spark, schema, [("c", "3")]))
    assert as_mapping(
        log.snapshot().current("table", schema, "key"), "key", "title"
    ) == {"a": "1", "b": "2", "c": "3"}
    assert as_mapping(
        base_snapshot.current("table", schema, "key"), "key", "title"
    ) == {"a": "1", "b": "1"}
    assert len(log.unused_folders()) == 1


def test_upserted_index_matches_full_rebuild_before_and_after_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_DELTAS", 2)
    requests = make_df(spark, "search_requests", [(1, "cat"), (2, "runs dgo gone")])
    first_batch = [update(1, "a", "Dogs"), update(2, "c", "Cat runs")]
    second_batch = [update(3, "c", "Dog")]
    for expected_commits, updates in ((2, first_batch), (1, second_batch)):
        store.upsert(make_df(spark, "work_updates", updates))
        index = store.open()
        rebuilt = indexing.build_transient_index(index.documents, stemmed=True)
        assert len(store.log.snapshot().commits) == expected_commits and index.stemmed
        assert_same_rows(index.postings, as_dicts(rebuilt.postings))
        assert_same_rows(index.dictionary(), as_dicts(rebuilt.dictionary()))
        actual, expected = (
            search.score_hits(search_index, requests, fuzzy=True)
            for search_index in (index, rebuilt)
        )
        assert_same_rows(actual, as_dicts(expected))
    assert as_tuples(index.documents, "title", "pagerank") == [
        ("Cats", 0.0),
        ("Dog", 0.0),
        ("Dogs", 2.5),
    ]


def test_upsert_ignores_duplicate_stale_and_untitled_updates(spark, store):
    latest = update(5, "a", "Newest", minute=9)
    assert (
        store.upsert(
            make_df(
                spark, "work_updates", [latest, latest, update(4, "a", "Tie", minute=9)]
            )
        )
        == 1
    )
    snapshot_before = store.log.snapshot()
    assert (
        store.upsert(
            make_df(
                spark,
                "work_updates",
                [latest, update(6, "a", "Late"), update(7, "b", None, 99)],
            )
        )
        == 0
    )
    assert store.log.snapshot() == snapshot_before
    assert as_mapping(store.open().documents, "work_id", "title") == {
        "a": "Newest",
        "b": "Cats",
    }


def test_index_replace_is_atomic(spark, store):
    documents = indexing.build_search_documents(
        make_df(spark, "works", [{"work_id": "z", "title": "Running"}])
    )
    with pytest.raises(Exception, match="executor lost"):
        store.replace(with_injected_failure(documents), stemmed=False)
    assert store.open().documents.count() == 2
    store.replace(documents, stemmed=False)
    assert as_tuples(store.open().postings, "term", "work_id") == [("running", "z")]
    assert not store.open().stemmed


def test_synchronize_upserts_and_deletes_documents_and_refreshes_all_metrics(
    spark, store
):
    rows = [
        {"work_id": "b", "title": "Cats"},
        {"work_id": "c", "title": "Horses"},
        {"work_id": "a"},
    ]
    documents = indexing.build_search_documents(
        make_df(spark, "works", rows), make_df(spark, "metrics", [("b", 3.0, "c", 1)])
    )
    assert store.synchronize(documents) == 2
    rebuilt = indexing.build_transient_index(documents, stemmed=True)
    fuzzy_requests = make_df(spark, "search_requests", [(1, "rnu hors")])
    for prepare in (lambda: None, store.compact):
        prepare()
        index = store.open()
        assert as_mapping(index.documents, "work_id", "pagerank") == {
            "b": 3.0,
            "c": 0.0,
        }
        assert_same_rows(index.postings, as_dicts(rebuilt.postings))
        assert_same_rows(index.dictionary(), as_dicts(rebuilt.dictionary()))
        assert as_tuples(
            search.score_hits(index, fuzzy_requests, fuzzy=True), "work_id"
        ) == [("c",)]


def test_metrics_refresh_skips_reindexing_and_survives_upsert_and_delta_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_DELTAS", 2)
    monkeypatch.setattr(commits, "_FOLD_SHARE", 100)
    works = store.open().documents.select(*indexing.CONTENT_COLUMNS)
    assert (
        store.synchronize(
            indexing.build_search_documents(
                works, make_df(spark, "metrics", [("b", 4.0, "c", 1)])
            )
        )
        == 0
    )
    delta_snapshot = commits.Snapshot(store.log.snapshot().commits[1:])
    assert all(
        delta_snapshot.rows(table, "work_id string").isEmpty()
        for table in ("documents", "postings")
    )
    store.upsert(make_df(spark, "work_updates", [update(1, "new", "Dogs")]))
    assert len(store.log.snapshot().commits) == 2 and store.open().stemmed
    assert as_mapping(store.open().documents, "work_id", "pagerank") == {
        "a": 0.0,
        "b": 4.0,
        "new": 0.0,
    }


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    session = spark.newSession()
    session.conf.set(scratch._SHUFFLE_CLEANUP_KEY, "false")
    with ExitStack() as first_context:
        first_context.enter_context(scratch.releasing_shuffles(session))
        with scratch.releasing_shuffles(session):
            first_context.close()
            assert session.conf.get(scratch._SHUFFLE_CLEANUP_KEY) == "true"
    assert session.conf.get(scratch._SHUFFLE_CLEANUP_KEY) == "false"


def test_stage_result_deletes_intermediate_tables(spark):
    intermediates = []

    def compute():
        intermediates.append(scratch.StagedTable(spark.range(3), "step"))
        return intermediates[0].read(spark)

    assert scratch.stage_result(spark, "result", compute).count() == 3
    assert not files.exists(spark, intermediates[0].path)


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_tables(spark):
    outer_table = scratch.StagedTable(spark.range(3), "kept", total=F.sum("id"))
    with scratch.scope(spark):
        scoped_table = scratch.StagedTable(spark.range(3), "temporary")
        assert files.exists(spark, scoped_table.path)
    assert spark.conf.get(
        "spark.checkpoint.dir"
    ) in outer_table.path and outer_table.totals == {"total": 3}
    assert files.exists(spark, outer_table.path) and not files.exists(
        spark, scoped_table.path
    )


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), files.temporary_folder(spark, str(tmp_path)):
        pass
    assert tmp_path.exists()


def test_cluster_master_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._create_local_folder("yarn")
