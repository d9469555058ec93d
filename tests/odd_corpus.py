"""A small synthetic test corpus that covers the edge cases permitted by the table contracts.

Any column may be null, strings differ only in case or whitespace, ids are not hashes, and each
table is skewed, with one key holding a third of its rows.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from citelake.schemas import INPUT_TABLES
from tests.support import write_rows

WORDS = (
    "graph graphs grpah graphing Graph the of and it's x ab ac a_b 50% R&D 3d über ÜBER naïve 鉱紋 мелтор 🧪 "
    "tifern plahid Tifern running runs studies study learning relational dying cats 007 \t \n"
).split(" ")
FIELDS = [
    None,
    "",
    " ",
    "Other",
    "Tifern plahid",
    "tifern plahid",
    "Learning graphs",
    "Of the",
    "Über",
    "鉱",
    "x",
    "y",
]
DOIS = [
    None,
    "",
    " ",
    "10.1/a",
    " 10.1/A ",
    "https://doi.example/10.1/a",
    "HTTP://DOI.EXAMPLE/10.1/B",
    "https://d.e/",
]
NAMES = [
    None,
    "",
    " ",
    "Ada Byron",
    " ada byron ",
    "Ada  Byron",
    "Ada\tByron",
    "Émile Roux",
    "ÉMILE ROUX",
]
DATES = [
    None,
    "",
    *"unknown 2021-02-30 2020-02-29 2019-1-1 2018-01-01T00:00:00Z 2024-12-31 1500-03-01".split(),
]
YEARS = [None, 1850, 2016, 2019, 2021, 2023, 2023, 2024, 2024, 2024, 2025, 2025, 2025]
START = datetime(2026, 1, 5, 23, 59, 58, tzinfo=UTC)

FEED_TEMPLATE = (
    '<feed xmlns="http://ns.example/a" xmlns:arxiv="http://ns.example/x">{}</feed>'
)
ARTICLE_TEMPLATE = (
    "<PubmedArticle><MedlineCitation>{}</MedlineCitation>{}</PubmedArticle>"
)

# Deliberately malformed responses, which every provider must report as failed.
BROKEN_BODIES = [
    None,
    "",
    "  ",
    "Rate exceeded.",
    "<html><body>503</body></html>",
    '{"error": "busy"}',
    "[]",
    "null",
]

BODIES = {
    "arxiv": [
        FEED_TEMPLATE.format(""),
        "<feed/>",
        FEED_TEMPLATE.format("<entry><id>http://a.example/abs/1v1</id></entry>")[:-3],
        FEED_TEMPLATE.format("<entry><id>http://a.example/abs/1v1</id></entry>")
        + "trailing",
        FEED_TEMPLATE.format("<entry><id>http://a.example/abs/1v1</id></entry>") * 2,
        FEED_TEMPLATE.format(
            "<entry><id>abs/2v1</id><title>an <i>open tag</title></entry>"
        ),
        "<feedback><entry><id>abs/3v1</id></entry></feedback>",
        '<?xml version="1.0"?>\n<!-- fetched --><feed><entry><id>abs/abs/4</id></entry></feed>\n<!-- end -->\n',
        FEED_TEMPLATE.format(
            "<id>abs/feed</id><entry/><entry><id>http://a.example/abs/</id></entry>"
            "<entry><id>\n http://a.example/abs/hep/01v2\t</id><title> \t</title>"
            "<summary>\n a &lt;b&gt; &amp;lt; <![CDATA[<raw> &lt;]]> &#x1F9EA;  </summary>"
            "<author><name> </name></author><author><arxiv:affiliation>Lost</arxiv:affiliation></author>"
            "<author><name>Ada</name><arxiv:affiliation>First</arxiv:affiliation>"
            "<arxiv:affiliation>Second</arxiv:affiliation></author>"
            '<category term=""/><category/><category term="a&lt;b"/><link href="h" rel=""/><link/>'
            "<extra><title>Not the title</title></extra><arxiv:primary_category/></entry>"
            "<entry><id>abs/5v1</id><title>007</title><published>2020-01-01T00:00:00Z</published>"
            "<arxiv:doi>10.1/a</arxiv:doi></entry><entry><id>abs/5v1</id><title>Fetched twice</title></entry>"
        ),
    ],
    "pubmed": [
        "<!DOCTYPE PubmedArticleSet><PubmedArticleSet>\n</PubmedArticleSet>",
        "<PubmedArticleSet><PubmedArticle><MedlineCitation><PMID>1</PMID>",
        '<!DOCTYPE PubmedArticleSet PUBLIC "-//X//DTD//EN" "https://dtd.example/p.dtd"><PubmedArticleSet>'
        + ARTICLE_TEMPLATE.format("<PMID>1</PMID>", "")
        + ARTICLE_TEMPLATE.format(
            "<Article/><CommentsCorrectionsList><PMID>9</PMID></CommentsCorrectionsList>",
            "",
        )
        + ARTICLE_TEMPLATE.format('<PMID Version="1"> 002 </PMID><Article/>', "")
        + ARTICLE_TEMPLATE.format(
            "<PMID>3</PMID><Article><Journal><JournalIssue><PubDate><Year>2021</Year><Month>MARCH</Month></PubDate>"
            "</JournalIssue><Title>J &amp; J</Title></Journal>"
            "<ArticleTitle><i>E.</i> <b>coli<sup>2</sup></b> &lt;i&gt;</ArticleTitle><Abstract>"
            '<AbstractText Label="A>B">Role of <i>p53</i> here </AbstractText><AbstractText Label="NONE"/>'
            '<AbstractText Label=""><u>Done</u></AbstractText></Abstract><AuthorList>'
            "<Author><CollectiveName>Group</CollectiveName></Author><Author><LastName>Solo</LastName></Author>"
            "<Author><LastName>Byron</LastName><ForeName>Ada</ForeName><AffiliationInfo/>"
            "<AffiliationInfo><Affiliation>CO<sub>2</sub> Lab</Affiliation></AffiliationInfo></Author>"
            "</AuthorList></Article><MeshHeadingList><MeshHeading/><MeshHeading>"
            '<DescriptorName UI="D1" MajorTopicYN="Y"><i>In</i> vivo</DescriptorName></MeshHeading>'
            "<MeshHeading><DescriptorName>Plain</DescriptorName></MeshHeading></MeshHeadingList>"
            "<KeywordList><Keyword>one</Keyword></KeywordList><KeywordList/>"
            "<KeywordList><Keyword>two</Keyword></KeywordList>",
            '<PubmedData><ArticleIdList><ArticleId IdType="pmc">PMC1</ArticleId></ArticleIdList><ReferenceList>'
            '<Reference><ArticleIdList><ArticleId IdType="doi">10.9/other</ArticleId></ArticleIdList></Reference>'
            "</ReferenceList></PubmedData>",
        )
        + "".join(
            ARTICLE_TEMPLATE.format(
                f"<PMID>4</PMID><Article><Journal><JournalIssue><PubDate><Year>1999</Year></PubDate></JournalIssue>"
                f"</Journal><ArticleTitle>Dated</ArticleTitle><ArticleDate>{date_parts}</ArticleDate></Article>",
                "",
            )
            for date_parts in (
                "",
                "<Month>3</Month>",
                "<Year>2020</Year><Month>Winter</Month><Day>x</Day>",
                "<Year>2020</Year><Month>13</Month><Day>7</Day>",
            )
        )
        + "</PubmedArticleSet>",
    ],
    "openalex": [
        '{"results": []}',
        '{"results": null}',
        '{"results": {"id": "W1"}}',
        '[{"results": [{"id": "W1"}]}]',
        '{"results": [{"id": "W1"}]} trailing',
        '{"results": [{"id": "W1"}], "meta": {',
        json.dumps(
            {
                "results": [
                    None,
                    {"id": "", "abstract_inverted_index": {"orphan": [4]}},
                    {
                        "id": "W1",
                        "abstract_inverted_index": {},
                        "primary_location": {"source": None},
                    },
                    {
                        "id": "https://o.example/W2",
                        "doi": "https://doi.example/10.1/A",
                        "title": "",
                        "display_name": 'Shown "name"\n',
                        "publication_year": 2020,
                        "cited_by_count": None,
                        "authorships": [
                            {"author": None},
                            {
                                "institutions": [
                                    {"display_name": ""},
                                    {"display_name": "U"},
                                ]
                            },
                        ],
                        "concepts": [{"id": "http://o.example/C1", "score": 0.1}],
                        "primary_location": {"source": {"display_name": "Venue"}},
                        "referenced_works": [
                            "https://o.example/W1",
                            None,
                            "https://o.example/W1",
                            "W2",
                        ],
                        "abstract_inverted_index": {
                            "b": [1],
                            "a": [0, 30],
                            "A": [2],
                            "é": [1],
                            "no": [],
                            "nil": None,
                        },
                    },
                ]
            }
        ),
    ],
}

# A mix of valid and deliberately malformed lines, each paired with its expected status.
LINES = [
    (
        '{"pmid": "1", "title": "caf\\u00e9", "authors": [{"name": "A"}, null], "unknown": {"a": [1]}}',
        "ok",
    ),
    (' {"pmid": "2", "authors": null} ', "ok"),
    ('{"pmid": "10", "_page_id": "x", "_entry_no": [1]}', "ok"),
    ("", "blank"),
    (" \t", "blank"),
    ('{"pmid": "3", "title": "cut', "corrupt"),
    ('{"pmid": "4"}{"pmid": "5"}', "corrupt"),
    ('{"pmid": "4"},{"pmid": "5"}', "corrupt"),
    ('{"pmid": "4"}]', "corrupt"),
    ('[{"pmid": "6"}]', "corrupt"),
    ("{'pmid': '7'}", "corrupt"),
    ("null", "corrupt"),
    ("42", "corrupt"),
    ('{"pmid": "8", "authors": "many"}', "corrupt"),
    ('{"pmid": "9", "mesh_terms": [{"major_topic": "Y"}]}', "corrupt"),
    ('{"authors": {"name": "A"}}', "corrupt"),
    ("{}", "no_id"),
    ('{"pmid": "", "title": "No id"}', "no_id"),
]


def harvest_pages() -> list[dict]:
    bodies = [
        (source, body)
        for source, samples in BODIES.items()
        for body in (*samples, *samples[-1:] * 2, *BROKEN_BODIES)
    ]
    return [
        {
            "page_id": page_id,
            "source": source,
            "batch_id": ["b/1 %", "b=2"][page_id % 2],
            "fetched_at": START
            + timedelta(seconds=page_id * 7 % 3, microseconds=page_id % 4 // 3),
            "body": body,
        }
        for page_id, (source, body) in enumerate(
            [*bodies, ("elsewhere", '{"results": [{"id": "W9"}]}')]
        )
    ]


def write_edge_case_corpus(folder: Path) -> None:
    rng = random.Random(7)
    choice = rng.choice

    def skewed_choice(values: list):
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def random_list(factory, size_bound: int = 4) -> list | None:
        return choice(
            [None, *([factory() for _ in range(size)] for size in range(size_bound))]
        )

    def random_text(max_words: int) -> str | None:
        texts = [
            " ".join(choice(WORDS) for _ in range(rng.randint(1, max_words)))
            for _ in range(8)
        ]
        return choice([None, "", *texts])

    def make_work(work_id: str) -> dict:
        return {
            "work_id": work_id,
            "source_id": choice(
                ["arxiv:1v1", "pmid:2", "openalex:W3", "bare", "a:b:c"]
            ),
            "source": choice(["arxiv", "pubmed", "openalex", "openalex", "Other", ""]),
            "title": random_text(4),
            "abstract": random_text(40),
            "fields": random_list(lambda: choice(FIELDS)),
            "primary_field": skewed_choice(["Tifern plahid", *FIELDS]),
            "pub_date": choice(
                [None, date(2024, 3, 31), date(2024, 4, 1), date(1969, 12, 31)]
            ),
            "year": choice(YEARS),
            "doi": choice([*DOIS, f"10.2/{work_id}"]),
            "venue_id": choice([None, "", "v1", "v2"]),
            "venue_name": choice(NAMES),
        }

    def make_raw_rows(
        source: str, id_column: str, ids: list, **column_factories
    ) -> list[dict]:
        rows = [
            {
                id_column: skewed_choice(ids),
                "title": random_text(4),
                "abstract": random_text(8),
                "doi": choice([*DOIS, *(f"10.3/{n}" for n in range(30))]),
                **{name: factory() for name, factory in column_factories.items()},
                "_ingested_at": (START + timedelta(milliseconds=i * 100))
                .replace(tzinfo=None)
                .isoformat(),
                "_source": source,
                "_batch_id": choice(["b1", "a/b=c%", ""]),
            }
            for i in range(60)
        ]
        return rows + rows[:5]

    def make_authors() -> list | None:
        return random_list(
            lambda: choice(
                [None, *[{"name": choice(NAMES), "affiliation": choice(NAMES)}] * 5]
            )
        )

    def make_openalex_author() -> dict | None:
        return choice(
            [
                None,
                *[
                    {
                        "name": choice(NAMES),
                        "affiliations": random_list(lambda: choice(NAMES)),
                    }
                ]
                * 5,
            ]
        )

    work_ids = ["hub", "", "É", "z", "🧪", *(f"w{i}" for i in range(235))]
    linked_ids = [*work_ids[:150], "missing"]
    author_ids = [f"a{i}" for i in range(30)]
    provider_ids = ["1", "", *map(str, range(2, 25))]
    reference_ids = [
        None,
        "",
        "openalex:W2",
        "arxiv:3",
        "pmid:4",
        "w5",
        *(f"W{i}" for i in range(30)),
    ]
    edges = {(choice(linked_ids), skewed_choice(linked_ids)) for _ in range(330)} | {
        ("w200", "w201"),
        ("w202", "w202"),
        ("hub", "hub"),
    }
    edges |= {(f"w{i}", f"w{i + 1}") for i in range(210, 222)}
    updates = [
        {
            "update_id": update_id,
            "sent_at": START + timedelta(seconds=choice(range(4))),
            **make_work(skewed_choice([*work_ids[:30], "n1", "n2"])),
        }
        for update_id in range(60)
    ]
    search_queries = [
        "",
        " ",
        "%",
        "_",
        "a",
        "the",
        "of the",
        "graph graph",
        "GRPAH",
        "tifern pla",
        "graph of the ru",
        *WORDS,
    ]
    tables = {
        "works": [make_work(work_id) for work_id in work_ids],
        "citations": sorted(edges),
        "authors": [
            (author_id, choice(NAMES), choice(NAMES)) for author_id in author_ids
        ],
        "work_authors": [
            (work_id, skewed_choice([*author_ids, None, "missing"]), position)
            for work_id in linked_ids
            for position in reversed(
                range(120 if work_id == "hub" else choice([0, 1, 2, 7]))
            )
        ],
        "work_updates": updates + updates[:7],
        "harvest_pages": harvest_pages(),
        "raw_lines": [
            (path, line_number, line)
            for path in (
                "pubmed/d=1/a.ndjson",
                "pubmed/d=2/a.ndjson.tmp",
                "loose.ndjson",
                "pubmed/notes.txt",
            )
            for line_number, (line, _) in enumerate(LINES, 1)
        ],
        "raw_arxiv": make_raw_rows(
            "arxiv",
            "arxiv_id",
            provider_ids,
            authors=make_authors,
            categories=lambda: random_list(
                lambda: choice([None, "qa.AX", "qa.ax", "zz"])
            ),
            primary_category=lambda: choice(FIELDS),
            published=lambda: choice(DATES),
            journal_ref=lambda: choice(NAMES),
        ),
        "raw_pubmed": make_raw_rows(
            "pubmed",
            "pmid",
            [*provider_ids, None],
            authors=make_authors,
            journal=lambda: choice(NAMES),
            pub_date=lambda: choice(DATES),
            mesh_terms=lambda: random_list(
                lambda: choice([None, {"term": choice(FIELDS)}])
            ),
        ),
        "raw_openalex": make_raw_rows(
            "openalex",
            "openalex_id",
            [provider_id and f"W{provider_id}" for provider_id in provider_ids],
            authors=lambda: random_list(make_openalex_author),
            publication_year=lambda: choice(YEARS),
            publication_date=lambda: choice(DATES),
            cited_by_count=lambda: choice([None, 5, 6]),
            concepts=lambda: random_list(
                lambda: choice([None, {"id": "C9000000000", "name": choice(FIELDS)}])
            ),
            venue=lambda: choice([None, {}, {"name": choice(NAMES)}]),
            referenced_works=lambda: random_list(lambda: choice(reference_ids), 9),
        ),
        "search_requests": [
            (
                request_id,
                query,
                choice([None, None, None, 2019, 2025]),
                choice([None, None, None, 2024]),
                choice([None, None, None, "", "openalex", "PUBMED"]),
                choice([None, None, None, "", "Tifern plahid"]),
                choice(["relevance", "year", "citations", "pagerank", "YEAR"]),
                choice([1, 1, 1, 1, 2, 0, 2_000_000_000]),
                choice([3, 20, 20, 0]),
            )
            for request_id, query in enumerate(search_queries * 2)
        ],
        "graph_requests": [
            *(
                (
                    request_id,
                    skewed_choice(linked_ids),
                    choice([-1, 0, 1, 2, 4]),
                    choice([0, 1, 10, 10, 2000]),
                    choice(["both", "both", "citing", "cited", "Both"]),
                    choice([None, None, 2019]),
                    choice([None, None, 2024, 1900]),
                    choice(
                        [
                            None,
                            "missing",
                            "w200",
                            *(choice(linked_ids) for _ in range(9)),
                        ]
                    ),
                    choice([0, 1, 2, 3, 6]),
                )
                for request_id in range(40)
            ),
            (40, "w210", 4, 10, "cited", None, None, "w217", 7),
            (41, "w217", 4, 10, "citing", None, None, "w210", 6),
            (42, "w230", 1, 10, "both", None, None, "w230", 0),
            (43, "w230", 1, 10, "both", None, None, "w230", -1),
            (44, "missing", 1, 10, "both", None, None, "missing", 3),
        ],
    }
    tables["work_references"] = [
        (work_id, random_list(lambda: choice([*reference_ids, "bare"]), 6))
        for work_id in [*work_ids, "missing"]
    ]
    for record in tables["raw_openalex"]:
        for author in filter(None, record["authors"] or []):
            author["orcid"] = choice([None, None, "", "o1", " O1", "o2", "o3"])
    tables["stored_topics"] = [
        (0, None, "Graphs"),
        (1, [], None),
        (2**40, None, "Far"),
        (3, None, "Unused"),
    ]
    scores = [None, float("nan"), float("inf"), 0.5, 0.5, 0.0, -0.0, -1.0]
    tables["stored_work_topics"] = [
        (work_id, 1900, skewed_choice([0, 1, 2**40, 9, None]), choice(scores))
        for work_id in [*work_ids[:200], "missing"]
    ]
    tables["topic_requests"] = [
        (
            request_id,
            skewed_choice([0, 1, 2**40, 3, 9]),
            choice([None, 1, 2, 5, 0, 2**31 - 1]),
            choice([None, 1, 7, 100, 0, 101]),
        )
        for request_id in range(80)
    ]
    for name, rows in tables.items():
        write_rows(folder, name, rows)


def write_empty_corpus(folder: Path) -> None:
    for name in (
        *INPUT_TABLES,
        "works",
        "authors",
        "work_authors",
        "citations",
        "work_references",
    ):
        write_rows(folder, name, [])
