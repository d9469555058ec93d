"""Brute-force reference implementations for testing Spark results that can't be expressed in SQL."""

import json
import math
import re
from collections import Counter, defaultdict, deque
from functools import cache
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from citelake.functions.stemming import stem
from citelake.functions.wordlists import SEARCH_STOP_WORDS
from citelake.queries import curation_sql
from citelake.schemas import SOURCES
from tests.support import run_sql, write_rows, read_rows

MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]


def parse_page_records(page: dict) -> list[dict] | None:
    """Return a page's records with their entry numbers, or None if its body is missing or malformed."""
    entries = _page_entries(page)
    if entries is None:
        return None
    parse = {
        "arxiv": _parse_arxiv_record,
        "pubmed": _parse_pubmed_record,
        "openalex": _parse_openalex_record,
    }[page["source"]]
    return [
        {"entry_no": entry_no, **record}
        for entry_no, entry in enumerate(entries)
        if (record := parse(entry))
    ]


def latest_pages_by_batch(pages: list[dict]) -> dict[tuple, dict]:
    """Return the latest page with valid records for each source, fetch date and batch."""
    sorted_pages = sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"]))
    return {
        (p["source"], p["fetched_at"].date(), p["batch_id"]): p
        for p in sorted_pages
        if parse_page_records(p)
    }


def _page_entries(page: dict) -> list | None:
    if page["body"] is None:
        return None
    try:
        if page["source"] == "openalex":
            body = json.loads(page["body"])
            return (
                body["results"]
                if isinstance(body, dict) and isinstance(body.get("results"), list)
                else None
            )
        root_tag, entry_tag = (
            ("feed", "entry")
            if page["source"] == "arxiv"
            else ("PubmedArticleSet", "PubmedArticle")
        )
        document = minidom.parseString(page["body"])
        return (
            _find_all(document, f"{root_tag}/{entry_tag}")
            if _find_all(document, root_tag)
            else None
        )
    except (ValueError, ExpatError):
        return None


def _find_all(node, path: str) -> list:
    nodes = [node]
    for name in path.split("/"):
        nodes = [
            child
            for parent in nodes
            for child in parent.childNodes
            if getattr(child, "tagName", "") == name
        ]
    return nodes


def _text_content(node) -> str:
    is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
    return node.data if is_text else "".join(map(_text_content, node.childNodes))


def _find_text(node, path: str | None = None) -> str | None:
    matches = _find_all(node, path) if path else [node]
    return (_text_content(matches[0]).strip(" \t\r\n") or None) if matches else None


def _get_attribute(node, name: str, default: str | None = None) -> str | None:
    return node.getAttribute(name) if node.hasAttribute(name) else default


def _parse_arxiv_record(entry) -> dict | None:
    arxiv_id = (_find_text(entry, "id") or "").partition("abs/")[2]
    if not arxiv_id:
        return None
    return {
        "arxiv_id": arxiv_id,
        "title": _find_text(entry, "title"),
        "abstract": _find_text(entry, "summary"),
        "authors": [
            {
                "name": _find_text(author, "name"),
                "affiliation": _find_text(author, "arxiv:affiliation"),
            }
            for author in _find_all(entry, "author")
            if _find_text(author, "name")
        ],
        "categories": [
            term
            for category in _find_all(entry, "category")
            if (term := _get_attribute(category, "term"))
        ],
        "primary_category": next(
            (
                _get_attribute(node, "term")
                for node in _find_all(entry, "arxiv:primary_category")
            ),
            None,
        ),
        **{name: _find_text(entry, name) for name in ("published", "updated")},
        **{
            name: _find_text(entry, f"arxiv:{name}")
            for name in ("doi", "journal_ref", "comment")
        },
        "links": [
            {
                "href": _get_attribute(n, "href"),
                "type": _get_attribute(n, "type"),
                "rel": _get_attribute(n, "rel", "alternate"),
            }
            for n in _find_all(entry, "link")
        ],
    }


def _parse_pubmed_record(entry) -> dict | None:
    pmid = _find_text(entry, "MedlineCitation/PMID")
    articles = _find_all(entry, "MedlineCitation/Article")
    if not pmid or not articles:
        return None
    article = articles[0]
    ids = _find_all(entry, "PubmedData/ArticleIdList/ArticleId")
    sections = [
        ": ".join(filter(None, [_get_attribute(section, "Label"), _find_text(section)]))
        for section in _find_all(article, "Abstract/AbstractText")
        if _find_text(section)
    ]
    dates = _find_all(article, "ArticleDate") + _find_all(
        article, "Journal/JournalIssue/PubDate"
    )
    return {
        "pmid": pmid,
        "title": _find_text(article, "ArticleTitle"),
        "abstract": " ".join(sections) or None,
        "authors": [
            {
                "name": " ".join(
                    filter(
                        None,
                        [
                            _find_text(author, "ForeName"),
                            _find_text(author, "LastName"),
                        ],
                    )
                ),
                "affiliation": _find_text(author, "AffiliationInfo/Affiliation"),
            }
            for author in _find_all(article, "AuthorList/Author")
            if _find_text(author, "LastName")
        ],
        "journal": _find_text(article, "Journal/Title"),
        "pub_date": _parse_pubmed_date(dates[0]) if dates else None,
        "mesh_terms": [
            {
                "term": _find_text(node),
                "ui": _get_attribute(node, "UI"),
                "major_topic": _get_attribute(node, "MajorTopicYN") == "Y",
            }
            for node in _find_all(
                entry, "MedlineCitation/MeshHeadingList/MeshHeading/DescriptorName"
            )
            if _find_text(node)
        ],
        "keywords": [
            _find_text(node)
            for node in _find_all(entry, "MedlineCitation/KeywordList/Keyword")
            if _find_text(node)
        ],
        "doi": next(
            (
                _find_text(node)
                for node in ids
                if _get_attribute(node, "IdType") == "doi"
            ),
            None,
        ),
        "pmc_id": next(
            (
                _find_text(node)
                for node in ids
                if _get_attribute(node, "IdType") == "pmc"
            ),
            None,
        ),
    }


def _parse_pubmed_date(node) -> str | None:
    year, month, day = (
        _find_text(node, part) or "" for part in ("Year", "Month", "Day")
    )
    month_from_name = (
        MONTHS.index(month[:3].lower()) + 1 if month[:3].lower() in MONTHS else 1
    )
    month_no = int(month) if month.isdigit() else month_from_name
    day_no = int(day) if day.isdigit() else 1
    return f"{year}-{month_no:02d}-{day_no:02d}" if year else None


def _parse_openalex_record(result) -> dict | None:
    def strip_url_prefix(url: str | None) -> str | None:
        return url and re.sub("^https?://[^/]+/", "", url)

    if not isinstance(result, dict) or not result.get("id"):
        return None
    venue = (result.get("primary_location") or {}).get("source")
    open_access = result.get("open_access") or {}
    inverted_index = result.get("abstract_inverted_index") or {}
    words = sorted(
        (position, word)
        for word, positions in inverted_index.items()
        for position in positions or []
    )
    return {
        "openalex_id": strip_url_prefix(result["id"]),
        "title": result.get("title") or result.get("display_name"),
        **{
            name: result.get(name)
            for name in ("doi", "publication_year", "publication_date", "type")
        },
        "cited_by_count": result.get("cited_by_count") or 0,
        "authors": [
            {
                "openalex_id": strip_url_prefix(
                    (authorship.get("author") or {}).get("id")
                ),
                "name": (authorship.get("author") or {}).get("display_name"),
                "orcid": (authorship.get("author") or {}).get("orcid"),
                "position": authorship.get("author_position"),
                "affiliations": [
                    i["display_name"]
                    for i in authorship.get("institutions") or []
                    if i.get("display_name")
                ],
            }
            for authorship in result.get("authorships") or []
        ],
        "concepts": [
            {
                "id": strip_url_prefix(concept.get("id")),
                "name": concept.get("display_name"),
                "level": concept.get("level"),
                "score": (
                    None
                    if concept.get("score") is None
                    else float(np.float32(concept["score"]))
                ),
            }
            for concept in result.get("concepts") or []
        ],
        "venue": venue
        and {
            "id": strip_url_prefix(venue.get("id")),
            "name": venue.get("display_name"),
            "type": venue.get("type"),
            "issn": venue.get("issn_l"),
        },
        **{
            name: [strip_url_prefix(url) for url in result.get(name) or []]
            for name in ("referenced_works", "related_works")
        },
        "abstract": " ".join(word for _, word in words) if words else None,
        "is_oa": bool(open_access.get("is_oa")),
        "oa_status": open_access.get("oa_status"),
        "oa_url": open_access.get("oa_url"),
    }


def corpus_edges(
    works: list[dict], citations: list[dict]
) -> tuple[list[str], list[tuple[str, str]]]:
    ids = {work["work_id"] for work in works}
    pairs = [(row["citing_work_id"], row["cited_work_id"]) for row in citations]
    return sorted(ids), [pair for pair in pairs if set(pair) <= ids]


def pagerank(
    ids: list[str], edges: list[tuple[str, str]], iterations: int = 20
) -> dict[str, float]:
    out_degree, ranks = Counter(citing for citing, _ in edges), dict.fromkeys(ids, 1.0)
    for _ in range(iterations):
        previous_ranks, ranks = ranks, dict.fromkeys(ids, 0.15)
        for citing, cited in edges:
            ranks[cited] += 0.85 * previous_ranks[citing] / out_degree[citing]
    mean = sum(ranks.values()) / max(len(ids), 1)
    return {work: rank / mean for work, rank in ranks.items()}


def neighbours(edges: list[tuple[str, str]]) -> dict[str, list[str]]:
    adjacency = defaultdict(list)
    for citing, cited in edges:
        adjacency[citing].append(cited)
        adjacency[cited].append(citing)
    return adjacency


def personalised_pagerank(
    ids: list[str], edges: list[tuple[str, str]], histories: dict
) -> dict[int, dict[str, float]]:
    """Compute personalised PageRank for each history with dense matrices, summing over walks shorter than 512 steps."""
    adjacency = np.zeros((len(ids), len(ids)))
    work_index = {work: i for i, work in enumerate(ids)}
    for citing, cited in edges:
        adjacency[work_index[citing], work_index[cited]] = adjacency[
            work_index[cited], work_index[citing]
        ] = (citing != cited)
    adjacency += np.diag(adjacency.sum(axis=1) == 0)
    # np.linalg.inv can hang on a matrix of this size while a Spark session is running.
    scores, transition = 0.15 * np.eye(len(ids)), 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    )
    for _ in range(9):
        scores, transition = scores + scores @ transition, transition @ transition
    seeds_by_request = {
        request: [work_index[work] for work in set(history) & work_index.keys()]
        for request, history in histories.items()
    }
    return {
        request: dict(zip(ids, scores[seeds].mean(axis=0)))
        for request, seeds in seeds_by_request.items()
        if seeds
    }


def communities(
    ids: list[str], edges: list[tuple[str, str]], iterations: int = 10
) -> dict[str, str]:
    adjacency, labels = neighbours(edges), {work: work for work in ids}
    for _ in range(iterations):
        label_counts = {
            work: Counter(labels[neighbour] for neighbour in neighbour_ids)
            for work, neighbour_ids in adjacency.items()
        }
        labels |= {
            work: min((-n, label) for label, n in counts.items())[1]
            for work, counts in label_counts.items()
        }
    return labels


def shortest_distances(start: str, adjacency: dict[str, list[str]]) -> dict[str, int]:
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in adjacency.get(node, []):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


@cache
def alignment_distance(left: str, right: str) -> int:
    table = [[i + j for j in range(len(right) + 1)] for i in range(len(left) + 1)]
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            table[i][j] = min(
                table[i - 1][j] + 1, table[i][j - 1] + 1, table[i - 1][j - 1] + (a != b)
            )
            if i > 1 and j > 1 and a == right[j - 2] and b == left[i - 2]:
                table[i][j] = min(table[i][j], table[i - 2][j - 2] + 1)
    return table[-1][-1]


class StemmedSearch:
    """In-memory BM25 search with stemming, field boosts and optional fuzzy matching."""

    BOOSTS = {"title": 3, "primary_field": 2, "abstract": 1}

    def __init__(self, works: list[dict]):
        self.postings = {field: defaultdict(dict) for field in self.BOOSTS}
        self.lengths = {field: {} for field in self.BOOSTS}
        for work in works:
            for field in self.BOOSTS:
                if work["title"] is not None and (
                    terms := self.terms(work[field] or "", field)
                ):
                    self.lengths[field][work["work_id"]] = len(terms)
                    for term, count in Counter(terms).items():
                        self.postings[field][term][work["work_id"]] = count

    @staticmethod
    def terms(text: str, field: str) -> list[str]:
        words = [
            word.lower()
            for word in "".join(
                c if c.isalpha() or c.isdecimal() else " " for c in text
            ).split()
        ]
        return (
            words
            if field == "primary_field"
            else [stem(word) for word in words if word not in SEARCH_STOP_WORDS]
        )

    def dictionary(self) -> list[dict]:
        mean_lengths = {
            field: sum(lengths.values()) / max(len(lengths), 1)
            for field, lengths in self.lengths.items()
        }
        return [
            {
                "field": field,
                "term": term,
                "doc_freq": len(counts),
                "occurrences": sum(counts.values()),
                "field_docs": len(self.lengths[field]),
                "mean_length": mean_lengths[field],
            }
            for field, terms in self.postings.items()
            for term, counts in terms.items()
        ]

    def scores(self, query: str, fuzzy: bool) -> dict[str, float]:
        best_scores = defaultdict(float)
        for field, boost in self.BOOSTS.items():
            field_scores = Counter()
            for query_term in self.terms(query, field):
                field_scores.update(self._term_scores(query_term, field, fuzzy))
            for work, score in field_scores.items():
                best_scores[work] = max(best_scores[work], boost * score)
        return best_scores

    def _term_scores(
        self, query_term: str, field: str, fuzzy: bool
    ) -> dict[str, float]:
        max_edits = (len(query_term) > 2) + (len(query_term) > 5) if fuzzy else 0
        candidates = (
            term
            for term in self.postings[field]
            if len(set(term) ^ set(query_term)) <= 2 * max_edits
        )
        matches = sorted(
            (edits, term)
            for term in candidates
            if (edits := alignment_distance(query_term, term)) <= max_edits
        )
        lengths = self.lengths[field]
        best_scores = defaultdict(float)
        for edits, term in matches[:50]:
            counts = self.postings[field][term]
            mean_length = sum(lengths.values()) / len(lengths)
            idf = math.log(1 + (len(lengths) - len(counts) + 0.5) / (len(counts) + 0.5))
            for work, count in counts.items():
                score = (
                    idf
                    * 2.2
                    * count
                    / (count + 1.2 * (0.25 + 0.75 * lengths[work] / mean_length))
                )
                best_scores[work] = max(
                    best_scores[work],
                    score * (1 - edits / max(len(query_term), len(term))),
                )
        return best_scores


def indexed_year_distribution(corpus: str, folder: Path) -> list[dict]:
    """Compute the index's year distribution, using Python for parsing and PageRank and SQL for curation."""
    raw_records = {source: [] for source in SOURCES}
    for page in latest_pages_by_batch(read_rows(corpus, "harvest_pages")).values():
        for record in parse_page_records(page):
            ingestion_key = f"{page['fetched_at']:%Y%m%d%H%M%S%f} {page['page_id']:020d} {record.pop('entry_no'):09d}"
            record.pop("links", None)
            raw_records[page["source"]].append(
                {**record, "_ingested_at": ingestion_key}
            )
    for source, records in raw_records.items():
        write_rows(folder, f"raw_{source}", records)
    works = run_sql(curation_sql.CURATED_WORKS, folder)
    ids, edges = corpus_edges(works, run_sql(curation_sql.RESOLVED_CITATIONS, folder))
    ranks = pagerank(ids, edges)
    citation_counts = Counter(cited for _, cited in edges)
    works_by_year = defaultdict(list)
    for work in works:
        if work["title"] is not None:
            works_by_year[work["year"]].append(work["work_id"])
    return [
        {
            "year": year,
            "documents": len(work_ids),
            "percentage": 100 * len(work_ids) / sum(map(len, works_by_year.values())),
            "citations": sum(citation_counts[work] for work in work_ids),
            "total_pagerank": sum(ranks[work] for work in work_ids),
        }
        for year, work_ids in works_by_year.items()
    ]
