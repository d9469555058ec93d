from collections import Counter

import corpus_pipeline
from citelake import scratch
from tests.llm.brute_force import token_ids, unpack_token_ids
from tests.llm.texts import (
    with_dirty_records,
    documents,
    make_edge_case_texts,
    generate_text,
    split,
)
from tests.support import as_dicts, as_mapping, make_df


def write_labels(spark, folder, labels) -> str:
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    clean = {i: generate_text(i, 400) for i in range(200)}
    low_quality = {
        200: "too short",
        201: generate_text(201, 90).replace(" ", " | "),
        202: "buy it now\n" * 40,
        203: None,
    }
    duplicates = {210: clean[0], 211: clean[1] + " x"}
    overlapping = {
        220: f"{generate_text(220, 300)} {generate_text(2, 70)}",
        221: generate_text(3, 60),
    }
    rows = [
        (i, text, "en", "web" if i % 4 else "books")
        for i, text in (clean | low_quality | duplicates | overlapping).items()
    ]
    folder = write_labels(spark, tmp_path, [(i, 1) for i in clean])

    docs, outputs = documents(spark, rows), []
    for name, stage in corpus_pipeline.STAGES:
        docs = scratch.stage(stage(spark, docs, folder), name)
        outputs.append(as_dicts(docs))
    assert all(tuple(output[0]) == corpus_pipeline.COLUMNS for output in outputs[:-1])
    filtered, deduplicated, span_deduplicated, mixed = (
        as_mapping(output, "doc_id", "text") for output in outputs[:-1]
    )

    assert filtered == clean | duplicates | overlapping
    assert deduplicated == clean | overlapping
    assert span_deduplicated == clean | {220: generate_text(220, 300) + " "}
    assert as_mapping(outputs[2], "doc_id", "n_chars")[220] == len(
        span_deduplicated[220]
    )
    # Two sources reach 95% of the maximum entropy at a 37:63 ratio.
    source_counts = Counter(row["source"] for row in outputs[3])
    assert (
        mixed.items() <= span_deduplicated.items()
        and source_counts["books"] == 51
        and 85 <= source_counts["web"] <= 89
    )
    packed = {row["doc_id"]: unpack_token_ids(row["ids"]) for row in outputs[4]}
    assert packed == {doc_id: [*token_ids(text), 1] for doc_id, text in mixed.items()}


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    texts = make_edge_case_texts()
    folder = write_labels(spark, tmp_path, [])
    docs = with_dirty_records(documents(spark, texts))
    filtered, deduplicated, span_deduplicated, mixed, packed = (
        as_dicts(stage(spark, docs, folder)) for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        tuple(output[0]) == corpus_pipeline.COLUMNS
        for output in (filtered, deduplicated, span_deduplicated, mixed)
    )
    assert all(
        as_mapping(output, "doc_id", "text").items() < texts.items()
        for output in (filtered, deduplicated)
    )
    assert as_mapping(mixed, "doc_id", "text") == texts
    assert all(len(split(row["text"])) >= 50 for row in filtered)
    assert texts.keys() - as_mapping(span_deduplicated, "doc_id", "text").keys() == {
        11,
        12,
        2**63 - 1,
    }
    assert Counter(
        row["doc_id"] for row in packed if row["start"] == 0
    ) == dict.fromkeys(texts, 2)


def test_mix_sources_does_not_downsample_balanced_sources(spark):
    docs = documents(
        spark,
        [
            (i, generate_text(i, 20 + i % 30), "en", f"source {i % 7}")
            for i in range(300)
        ],
    )
    assert corpus_pipeline.mix_sources(spark, docs, "").count() == 300


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, write_labels(spark, tmp_path, [])).isEmpty()
