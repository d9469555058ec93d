"""Tests that searches and updates scan only a small fraction of a large stored table."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from citelake.operators import curation, indexing, matching, search
from citelake.sources import commits, keyed
from citelake.sources.commits import CommitLog
from citelake.sources.index_store import IndexStore
from citelake.streaming.curation import upsert_records, read_current_works
from tests.arrivals import update
from tests.support import as_mapping, as_tuples, make_df

NUM_WORKS = 400_000


def make_large_table(spark, table: str, **column_exprs: str) -> DataFrame:
    generated_df = spark.range(NUM_WORKS).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    return make_df(spark, table, []).unionByName(generated_df, allowMissingColumns=True)


def count_scanned_rows(df: DataFrame) -> int:
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    scans = plan.collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@pytest.fixture
def lookups(monkeypatch) -> dict[str, int]:
    """Track the number of rows scanned by keyed lookups, per table."""
    scanned_rows, original_look_up = {}, keyed.look_up

    def look_up_spy(paths: list[str], schema: str, keys: DataFrame) -> DataFrame:
        table = paths[0].rpartition("/")[2]
        df = original_look_up(paths, schema, keys)
        scanned_rows[table] = scanned_rows.get(table, 0) + count_scanned_rows(df)
        return df

    monkeypatch.setattr(keyed, "look_up", look_up_spy)
    return scanned_rows


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> IndexStore:
    works = make_large_table(
        spark,
        "works",
        work_id="string(id)",
        title="'common ' || char(97 + id % 20) || id % 10000",
    )
    index = IndexStore(spark, str(tmp_path_factory.mktemp("index")))
    index.replace(indexing.build_search_documents(works), stemmed=True, size=NUM_WORKS)
    return index


def test_lookup_of_hundreds_of_keys_skips_most_pages(spark, tmp_path):
    df = spark.range(3_000_000).selectExpr("id DIV 3 AS key", "xxhash64(id) AS payload")
    keyed.write(df, str(tmp_path / "table"), df["key"], folders=8)
    keys = spark.range(300).toDF("key")
    result_df = keyed.look_up([str(tmp_path / "table")], "key long", keys)
    assert result_df.join(keys, "key").count() == 900
    assert count_scanned_rows(result_df) < 3_000_000 / 4


def test_lookup_of_ten_thousand_keys_skips_most_pages(spark, tmp_path, monkeypatch):
    # Use small pages to simulate a table with 100x as many rows.
    monkeypatch.setattr(keyed, "_ROWS_PER_PAGE", 20)
    monkeypatch.setattr(keyed, "_SMALLEST_SKIP_BYTES", 320)
    df = spark.range(1_000_000).selectExpr("id AS key", "xxhash64(id) AS payload")
    keyed.write(df, str(tmp_path / "table"), df["key"], folders=64)
    keys = spark.range(10_000).toDF("key")
    result_df = keyed.look_up([str(tmp_path / "table")], "key long", keys)
    assert result_df.join(keys, "key").count() == 10_000
    assert count_scanned_rows(result_df) < 1_000_000 / 4


def test_single_term_lookup_prunes_to_one_file(spark, store):
    index = store.open()
    keys = make_df(spark, "field string, term string", [("title", "b21")])
    assert (
        len(index.look_up("postings", keys).inputFiles())
        == 1
        < 4
        <= len(index.postings.inputFiles())
    )


def test_fuzzy_search_and_suggestions_use_keyed_lookups(
    spark, store, lookups, monkeypatch
):
    monkeypatch.setattr(
        indexing,
        "spelling_keys",
        lambda _: pytest.fail("the dictionary was expanded again"),
    )
    requests = make_df(spark, "search_requests", [(1, "b4321")])
    assert (
        search.score_hits(store.open(), requests, fuzzy=True).count()
        > NUM_WORKS / 10000
    )
    assert as_tuples(matching.suggest_titles(store.open(), requests), "suggestion") == [
        ("common b4321",)
    ]
    assert lookups.keys() == {"spellings", "terms", "postings", "documents"}
    assert (
        lookups["postings"] < store.open().postings.count() / 5
        and lookups["documents"] < NUM_WORKS / 10
    )


def test_prefix_lookup_reads_only_matching_completions(spark, store):
    prefixes = make_df(spark, "field string, term string", [("title_words", "b432")])
    keys = prefixes.select(xxhash64(indexing.prefix_key()).alias("key"))
    assert as_tuples(store.open().look_up("spellings", keys), "term") == [("b4321",)]


def test_small_index_upserts_scan_few_rows_and_do_not_rewrite_base_commit(
    spark, store, lookups, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_DELTAS", 2)
    base_commit = store.log.snapshot().commits[0]
    store.upsert(
        make_df(spark, "work_updates", [update(i, str(i), "first") for i in range(10)])
    )
    assert lookups["documents"] < NUM_WORKS / 10
    store.upsert(make_df(spark, "work_updates", [update(10, "0", "second")]))
    assert store.log.snapshot().commits[:-1] == (base_commit,)
    index = store.open()
    expected = {"common": NUM_WORKS - 10, "first": 9, "second": 1}
    assert (
        as_mapping(index.terms.filter(f"term IN {tuple(expected)}"), "term", "doc_freq")
        == expected
    )
    assert as_tuples(index.postings.filter("work_id IN ('0', '1')"), "term") == [
        ("first",),
        ("second",),
    ]


def test_small_record_upserts_scan_few_rows_and_do_not_rewrite_base_commit(
    spark, tmp_path, lookups, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_DELTAS", 2)
    log = CommitLog(spark, str(tmp_path))

    def upsert(source: str, raw_df: DataFrame) -> None:
        upsert_records(log, curation.normalize_records({source: raw_df}))

    upsert(
        "pubmed",
        make_large_table(spark, "raw_pubmed", pmid="string(id)", doi="'d' || id"),
    )
    base_commit = log.snapshot().commits[0]
    upsert(
        "openalex",
        make_df(spark, "raw_openalex", [(f"W{i}", f"d{i}") for i in range(5)]),
    )
    assert max(lookups["holders"], lookups["records"]) < NUM_WORKS / 10
    upsert("openalex", make_df(spark, "raw_openalex", [("W5", "d5")]))
    assert log.snapshot().commits[:-1] == (base_commit,)
    source_counts = read_current_works(spark, str(tmp_path)).groupBy("source").count()
    assert as_mapping(source_counts, "source", "count") == {
        "pubmed": NUM_WORKS - 6,
        "openalex": 6,
    }
