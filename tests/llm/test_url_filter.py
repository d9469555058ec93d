import math
import random
import re
from collections import Counter

import pytest

from citelake.llm import queries, url_filter
from citelake.llm.url_filter import (
    UrlModel,
    classify_urls,
    lexical_features,
    build_rule_table,
    with_host_and_path,
)
from tests.llm.texts import with_dirty_records, generate_text
from tests.support import as_dicts, as_mapping, as_tuples, make_df

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "NET/es/"),
]


def made_up_url(number: int) -> tuple[str, bool]:
    """Return a synthetic (url, blocked) pair. Deep paths under .test and tracking links with random tokens are blocked."""
    rng = random.Random(number)
    is_deep = rng.random() < 0.5
    is_test = rng.random() < 0.5
    is_tracking = rng.random() < 0.2
    path = "/".join(
        rng.choices(
            ["news", "about", "archive", "a"],
            k=rng.randint(*((5, 7) if is_deep else (1, 3))),
        )
    )
    query = (
        "&".join(f"k{i}={rng.getrandbits(40):x}" for i in range(4))
        if is_tracking
        else "page=2"
    )
    host = f"site{rng.getrandbits(rng.randint(24, 64)):x}.{'test' if is_test else 'example'}"
    return f"https://{host}/{path}?{query}", is_deep and is_test or is_tracking


def test_longest_matching_host_and_path_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "com"
    cases = [
        (
            "http://A.Example.COM/en/x?q=/",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.www.example.com/en/#/es/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://net/es/\n://x", "net", "/es/\n://x", "NET/es/", "block"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("http://tie.org/", "tie.org", "/", "tie.org/", "block"),
        (f"://{long_host}/", long_host, "/", "com/", "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_dirty_records(
        make_df(
            spark, PAGES, [(page_id, case[0]) for page_id, case in enumerate(cases)]
        )
    )
    rules = build_rule_table(
        spark,
        [*RULES, *RULES, ("allow", "tie.org/"), ("block", "tie.org/"), ("block", None)],
    )
    classified_df = classify_urls(
        pages, rules, UrlModel.train(make_df(spark, LABELLED, []), pages)
    ).drop("block_score")
    assert as_tuples(classified_df) == sorted(
        ((page_id, *case[1:]) for page_id, case in enumerate(cases)), key=repr
    )


def test_model_classifies_unseen_hosts_and_rules_override_predictions(spark):
    labelled = [made_up_url(page_id) for page_id in range(900)] + [
        (None, False),
        ("http://a/", None),
    ]
    held_out = {page_id: made_up_url(page_id) for page_id in range(900, 1300)}
    pages = make_df(
        spark,
        PAGES,
        [(page_id, url) for page_id, (url, _) in held_out.items()]
        + [(0, None), (1, "?")],
    )
    model = UrlModel.train(
        with_dirty_records(make_df(spark, LABELLED, labelled)),
        pages,
        max_labelled=600,
        trees=5,
    )
    allowlisted_id = next(
        page_id
        for page_id, (url, blocked) in held_out.items()
        if blocked and ".test/" in url
    )
    classified_df = classify_urls(
        pages,
        build_rule_table(
            spark, [("allow", held_out[allowlisted_id][0].split("/")[2] + "/")]
        ),
        model,
    )
    verdicts = as_mapping(classified_df, "page_id", "verdict")
    mismatched_ids = {
        page_id
        for page_id, (_, blocked) in held_out.items()
        if blocked != (verdicts[page_id] == "block")
    }
    assert allowlisted_id in mismatched_ids and len(mismatched_ids) <= 0.02 * len(
        held_out
    )
    assert {verdicts[0], verdicts[1]} <= {"allow", "block"}
    assert classify_urls(
        make_df(spark, PAGES, []), build_rule_table(spark, []), model
    ).isEmpty()


def test_single_class_training_set_predicts_that_class(spark):
    pages = make_df(spark, PAGES, [(1, "http://a.example/")])
    model = UrlModel.train(
        make_df(spark, LABELLED, [("http://b.example/", True)]), pages
    )
    assert as_mapping(
        classify_urls(pages, build_rule_table(spark, []), model), "page_id", "verdict"
    ) == {1: "block"}


def test_lexical_features_match_hand_computed_values(spark):
    urls = with_host_and_path(
        make_df(spark, PAGES, [(1, "x://a-1.a-1./p//q?k=1&flag#2&3")])
    )
    [actual] = as_dicts(urls.withColumns(lexical_features()))
    expected = {
        "length": 30,
        "host_depth": 2,
        "path_depth": 2,
        "digit_ratio": 5 / 30,
        "host_entropy": 2,
    }
    expected |= {"host_hyphens": 2, "parameters": 2, "parameters_with_values": 1}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def reference_features(
    url: str, crawl_urls: list[str], labelled: dict[str, bool]
) -> list[float]:
    def parse_url(text: str) -> tuple[str, str, str]:
        base_url, _, query = text.partition("#")[0].partition("?")
        host, slash, path = base_url.partition("://")[2].partition("/")
        return host.lower(), slash + path, query

    def extract_suffixes(text: str) -> list[str]:
        host, path, _ = parse_url(text)
        host_labels = host.split(".")
        filename = path.rpartition("/")[2]
        return [
            host_labels[-1],
            ".".join(host_labels[-2:]) * (len(host_labels) > 1),
            filename.rpartition(".")[2] * ("." in filename),
        ]

    def split_nonempty(text: str, separator: str) -> list[str]:
        return list(filter(None, text.split(separator)))

    def entropy(text: str) -> float:
        return -sum(
            count / len(text) * math.log2(count / len(text))
            for count in Counter(text).values()
        )

    host, path, query = parse_url(url)
    features = [
        *map(
            len,
            (
                url,
                host,
                path,
                query,
                split_nonempty(host, "."),
                split_nonempty(path, "/"),
            ),
        )
    ]
    features += [
        sum(map(str.isdigit, text)) / max(len(text), 1) for text in (url, host)
    ]
    features += [
        host.count("-"),
        entropy(url),
        entropy(host),
        len(split_nonempty(query, "&")),
    ]
    features += [
        sum(bool(re.search("=.", param)) for param in split_nonempty(query, "&")),
        url.count("%"),
    ]
    for kind, suffix in enumerate(extract_suffixes(url)):
        labels = [
            blocked
            for other_url, blocked in labelled.items()
            if extract_suffixes(other_url)[kind] == suffix
        ]
        features.append(
            max(
                len(labels),
                sum(
                    extract_suffixes(other_url)[kind] == suffix
                    for other_url in crawl_urls
                ),
            )
        )
        features.append(
            (sum(labels) + 20 * sum(labelled.values()) / len(labelled))
            / (len(labels) + 20)
        )
    return features


def test_all_features_match_pure_python_reference(spark):
    edge_cases = [
        "",
        "no scheme",
        "http://Solo",
        "http://a-b.c.test/x.y/z.PDF?a=&b==1&&c#d?e=%20",
        "ftp://c.test/é%41.pdf",
    ]
    labelled = dict(map(made_up_url, range(40))) | {
        edge_cases[3]: True,
        "http://d.c.test/b.pdf": False,
    }
    crawl_urls = edge_cases + [made_up_url(seed)[0] for seed in range(30, 90)]
    pages = make_df(spark, PAGES, enumerate(crawl_urls))
    model = UrlModel.train(make_df(spark, LABELLED, labelled.items()), pages, trees=1)
    features_df = url_filter._with_features(
        with_host_and_path(pages),
        model.suffixes,
        model.block_rate,
        url_filter._NUM_FOLDS,
    )
    for row in features_df.collect():
        assert row["features"].toArray() == pytest.approx(
            reference_features(row["url"], crawl_urls, labelled)
        )
        assert len(row["features"]) == len(model.importances())


def test_model_learns_from_content_labels_and_ignores_uninformative_hyphens(spark):
    # Synthetic low-quality pages: almost no text, symbol-heavy text, and a repeated phrase.
    junk_bodies = [
        "Not found",
        generate_text(0, 80).replace(" ", "# "),
        "buy now " * 90,
    ]

    def make_page(page_id: int) -> tuple:
        url, is_junk = made_up_url(page_id)
        body = junk_bodies[page_id % 3] if is_junk else generate_text(page_id, 80)
        html = (
            f"<script>{generate_text(1, 90)}</script><p>{body}</p><!-- {'#' * 50} -->"
        )
        return (
            page_id,
            url.replace("site", "city-library-" * (page_id % 2) + "site"),
            html,
        )

    pages = make_df(
        spark,
        f"{PAGES}, html string",
        [*map(make_page, range(900)), (900, "http://a/", None)],
    )
    labels = url_filter.derive_labels_from_content(pages)
    expected = {
        make_page(page_id)[1]: made_up_url(page_id)[1] for page_id in range(900)
    }
    assert as_mapping(labels, "url", "blocked") == expected | {"http://a/": None}
    model = UrlModel.train(
        url_filter.derive_labels_from_content(pages.filter("page_id < 600")),
        pages,
        trees=5,
    )
    assert (
        min(
            model.evaluate(
                url_filter.derive_labels_from_content(pages.filter("page_id >= 600"))
            ).values()
        )
        > 0.95
    )
    assert model.importances()["host_hyphens"] < 0.01


def test_query_uses_url_labels_table_when_present(spark, tmp_path):
    pages = make_df(
        spark, f"{PAGES}, html string", [(1, "http://a.example/", generate_text(1, 80))]
    )
    pages.write.parquet(str(tmp_path / "pages"))
    make_df(spark, LABELLED, [("http://b.example/", True)]).write.parquet(
        str(tmp_path / "url_labels")
    )
    assert as_tuples(queries.url_verdicts(spark, str(tmp_path)), "verdict") == [
        ("block",)
    ]
