"""Check that executor loss and task retries do not change results."""

import pytest

from citelake import scratch
from citelake.llm import language_model, simhash, substring_dedup, warc
from citelake.llm.jaccard_join import JaccardJoin
from citelake.llm.manifest import Layout, Manifest
from tests.llm.texts import PAGES_SCHEMA, documents, generate_text
from tests.support import as_dicts, as_tuples, assert_same_rows, make_df
from tests.test_recovery import simulate_executor_loss, simulate_executor_loss_after


def jaccard_components(docs):
    return JaccardJoin(docs).components()


def manifest_proofs(docs):
    return Manifest.build(docs, Layout(block_nodes=4)).proofs()


OPERATORS = (
    language_model.backoff_scores,
    simhash.near_duplicates,
    substring_dedup.remove_duplicate_spans,
    jaccard_components,
    manifest_proofs,
)


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda operator: operator.__name__)
def test_operators_recover_from_shuffle_output_loss_after_every_step(
    spark, monkeypatch, operator
):
    docs = documents(
        spark, {i: generate_text(i % 3, 60 + i // 6) for i in range(12)}
    ).repartition(2)
    expected = as_dicts(operator(docs))
    losses = simulate_executor_loss_after(spark, monkeypatch, scratch, "stage")
    result = operator(docs)
    as_dicts(result)
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)
    assert len(losses) >= 3


def test_task_retries_do_not_write_duplicate_records(spark, tmp_path, monkeypatch):
    original_stage = scratch.stage

    def stage_twice(df, purpose):
        original_stage(df, purpose)
        return original_stage(df, purpose)

    with monkeypatch.context() as patch:
        patch.setattr(scratch, "stage", stage_twice)
        warc.write_archives(
            make_df(spark, PAGES_SCHEMA, [(1, None, "a"), (2, None, "b")]),
            str(tmp_path),
        )
    assert as_tuples(warc.read_archives(spark, str(tmp_path)), "payload") == [
        (b"a",),
        (b"b",),
    ]
