"""Check that a hot key with at least a third of the rows is spread across tasks with AQE disabled."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, concat_ws, lit, spark_partition_id

from citelake.llm import simhash, substring_dedup, warc
from citelake.llm.skew import SALT_COL, salt_hot_keys, salted_join
from citelake.session import clone_session
from tests.llm.texts import generate_text
from tests.support import as_dicts, as_tuples, executed_plan

ROWS, TASKS = 24_000, 16


@pytest.fixture(scope="module")
def unaided(spark):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return clone_session(spark, {**conf, "spark.sql.shuffle.partitions": str(TASKS)})


def table(session, *columns: str):
    return session.range(ROWS, numPartitions=4).selectExpr(*columns)


def collect_and_assert_balanced(df) -> list[dict]:
    """Collect the rows and assert that each partition holds less than a quarter of them."""
    rows = as_dicts(df.withColumn("task", spark_partition_id()))
    assert max(Counter(row.pop("task") for row in rows).values()) < len(rows) / 4
    return rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_with_hot_null_missing_and_duplicate_keys(
    unaided, how
):
    skewed_df = table(
        unaided, "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = table(unaided, "nullif(id div 2, 5) AS key", "string(id) AS name")
    assert as_tuples(
        collect_and_assert_balanced(salted_join(skewed_df, lookup_df, "key", how))
    ) == as_tuples(skewed_df.join(lookup_df, "key", how))


def test_only_hot_keys_are_replicated(unaided):
    skewed_df = table(unaided, "IF(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = table(unaided, "id AS key")
    replicated_df = salt_hot_keys(skewed_df, lookup_df, ["key"])[1].filter(
        col(SALT_COL) > 0
    )
    assert as_tuples(replicated_df) == [(0, salt) for salt in range(1, 6)]


def test_component_assignment_for_hot_fingerprint_is_spread_across_tasks(unaided):
    fingerprints = table(
        unaided, "id AS doc_id", "xxhash64(IF(id % 3 = 0, 0, id)) AS fingerprint"
    )
    rows = collect_and_assert_balanced(simhash.cluster_fingerprints(fingerprints))
    assert {row["doc_id"]: row["component_id"] for row in rows} == {
        i: i if i % 3 else 0 for i in range(ROWS)
    }


def test_parsing_of_passage_shared_by_all_batches_is_spread_across_tasks(
    unaided, monkeypatch
):
    monkeypatch.setattr("citelake.llm.skew._MIN_SHARE_ROWS", 10)
    ids = (
        clone_session(unaided, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
        .range(800)
        .toDF("doc_id")
    )
    docs = ids.withColumn("text", concat_ws(" ", "doc_id", lit(generate_text(1, 50))))
    spans = substring_dedup.duplicate_spans(docs)
    assert sorted(as_tuples(collect_and_assert_balanced(spans))) == [
        (doc_id, 1, 51, 0) for doc_id in range(1, 800)
    ]
    plan = executed_plan(spans)
    assert (
        plan.count("BroadcastHashJoin") == plan.count("BroadcastHashJoin [_key#") == 2
    )


def test_revisit_resolution_for_hot_response_is_spread_across_tasks(unaided):
    records = table(
        unaided,
        "string(id) AS record_id",
        "IF(id = 0, 'response', 'revisit') AS record_type",
        "IF(id = 0, NULL, '0') AS refers_to",
        "map('page-id', string(id)) AS fields",
        "binary(IF(id = 0, 'page', '')) AS payload",
        "string(id) AS payload_digest",
    )
    pages = collect_and_assert_balanced(warc.resolve_revisits(records))
    assert Counter(as_tuples(pages, "payload_bytes", "refers_to")) == {
        (4, None): 1,
        (4, 0): ROWS - 1,
    }
