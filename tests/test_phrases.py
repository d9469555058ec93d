import math
import random
import re
from collections import Counter
from itertools import pairwise

from citelake.config import TopicSettings
from citelake.operators.phrases import extract_topic_phrases
from citelake.plans.analytics import run_topic_stage
from citelake.sources.tables import read_table
from tests.support import as_tuples, assert_same_rows, make_df
from tests.test_topics import make_synthetic_works


def likelihood_ratio(samples: list[tuple], first, second) -> float:
    contingency = Counter((x == first, y == second) for x, y in samples)
    row_totals, col_totals = (
        Counter(cell[axis] for cell in contingency.elements()) for axis in (0, 1)
    )
    ratio = 2 * sum(
        count * math.log(count * len(samples) / row_totals[a] / col_totals[b])
        for (a, b), count in contingency.items()
    )
    return (
        ratio
        if contingency[True, True] * len(samples) > row_totals[True] * col_totals[True]
        else -ratio
    )


def test_phrase_scores_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "Gene",
        "gene-flow",
        "dark\nmatter",
        "dark",
        "matter,",
        "of",
        "the",
        "x1",
        "flow.",
        "data model",
        "model",
    ]
    texts = [" ".join(rng.choices(fragments[i % 3 :], k=30)) for i in range(90)] + [
        None,
        "",
    ]
    topic_ids = [None if i % 10 == 0 else i % 3 for i in range(len(texts))]
    occurrences = [
        (topic, bigram)
        for topic, text in zip(topic_ids, texts)
        for bigram in pairwise(re.findall(r"\w+|[,.]", (text or "").lower()))
        if topic is not None
        and all(len(word) >= 3 and word != "the" for word in bigram)
    ]
    bigrams = [bigram for _, bigram in occurrences]
    expected = []
    cohesion = {
        bigram: likelihood_ratio(bigrams, *bigram)
        for bigram in set(bigrams)
        if not {*bigram} <= {"data", "model"}
    }
    for topic in range(3):
        scored = [
            (likelihood_ratio(occurrences, topic, bigram), bigram)
            for bigram, ratio in cohesion.items()
            if ratio >= 1
        ]
        for rank, (score, bigram) in enumerate(
            sorted(filter(lambda x: x[0] > 0, scored), reverse=True)[:4], 1
        ):
            counts = occurrences.count((topic, bigram)), bigrams.count(bigram)
            expected.append(
                (topic, rank, " ".join(bigram), *counts, cohesion[bigram], score)
            )

    works = make_df(
        spark,
        "works",
        [{"work_id": str(i), "abstract": text} for i, text in enumerate(texts)],
    )
    work_topics = make_df(
        spark,
        "work_topics",
        [(str(i), None, topic) for i, topic in enumerate(topic_ids)],
    )
    actual = extract_topic_phrases(works, work_topics, limit=4, min_ratio=1)
    assert len(expected) > 6
    assert_same_rows(actual, [dict(zip(actual.columns, row)) for row in expected])
    assert extract_topic_phrases(works.limit(0), work_topics).isEmpty()


def test_labels_use_topic_specific_phrases_and_ignore_corpus_wide_phrases(
    spark, tmp_path
):
    phrase_by_theme = {"0": "Black holes", "1": "protein-folding"}
    works = [
        work
        | {
            "abstract": f"Previous work on {phrase_by_theme[work['work_id'][0]]}: {work['abstract']}"
        }
        for work in make_synthetic_works(themes=2, per_theme=30)
    ]
    settings = TopicSettings(num_topics=2, iterations=8, phrase_labels=True)
    run_topic_stage(make_df(spark, "works", works), str(tmp_path), settings)
    labels = as_tuples(
        read_table(spark, str(tmp_path), "topics"), "label", "paper_count"
    )
    assert labels == [("Black holes", 30), ("Protein folding", 30)]
