"""Tests that an index's term and field statistics are computed in a single pass over its postings."""

from citelake.operators import indexing
from citelake.sources.commits import Commit
from citelake.sources.index_store import IndexStore
from tests.support import as_tuples, make_df, with_read_counter


def documents(spark, *works: dict):
    return indexing.build_search_documents(make_df(spark, "works", works))


def test_written_postings_are_scanned_once(spark, tmp_path, monkeypatch):
    read_counters, original_write = {}, Commit.write

    def write_with_read_counter(commit: Commit, table: str, *args):
        stored_df, read_counters[table] = with_read_counter(
            original_write(commit, table, *args)
        )
        return stored_df

    monkeypatch.setattr(Commit, "write", write_with_read_counter)
    store = IndexStore(spark, str(tmp_path))
    store.replace(
        documents(spark, {"work_id": "a", "title": "Cats chase cats"}), stemmed=True
    )
    assert (
        read_counters["postings"].value
        == store.open().read("postings", None).count()
        == 4
    )


def test_statistics_count_duplicate_works_and_skip_empty_fields_before_and_after_update(
    spark, tmp_path
):
    duplicated_work = {"work_id": "a", "title": "Cats cats dogs", "abstract": "The"}
    retained_work = {"work_id": "b", "title": "Dogs", "abstract": ""}
    deleted_work = {
        "work_id": "c",
        "title": "?!",
        "abstract": "cats",
        "primary_field": "The",
    }
    store = IndexStore(spark, str(tmp_path))
    store.replace(
        documents(
            spark,
            duplicated_work,
            duplicated_work,
            retained_work,
            deleted_work,
            {"work_id": "d", "abstract": "cats"},
        ),
        stemmed=True,
    )
    assert as_tuples(store.open().fields) == [
        ("abstract", 1, 1),
        ("primary_field", 1, 1),
        ("title", 3, 7),
    ]
    assert as_tuples(store.open().terms) == [
        ("abstract", "cat", 1, 1),
        ("primary_field", "the", 1, 1),
        ("title", "cat", 2, 4),
        ("title", "dog", 3, 3),
    ]

    store.synchronize(
        documents(spark, retained_work, {"work_id": "e", "title": "Dogs chase dogs"})
    )
    assert as_tuples(store.open().fields) == [("title", 2, 4)]
    assert as_tuples(store.open().terms) == [
        ("title", "chase", 1, 1),
        ("title", "dog", 2, 3),
    ]

    store.replace(documents(spark), stemmed=True)
    assert as_tuples(store.open().fields) == as_tuples(store.open().terms) == []
