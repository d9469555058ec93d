"""Text matching without relevance scoring: title autocomplete and literal substring search."""

import math
from collections.abc import Callable, Iterator
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    startswith,
    substring,
    when,
    xxhash64,
)

from citelake.functions.arrays import collect_sorted
from citelake.functions.dates import within_years
from citelake.functions.identifiers import is_null_or_empty
from citelake.operators.indexing import (
    LOOKUP_KEYS,
    SUGGESTION_FIELDS,
    SearchIndex,
    build_postings,
    prefix_key,
    with_prefix_keys,
)
from citelake.operators.relational import top_k_per_group, union_all
from citelake.operators.search import analyze_query_terms
from citelake.scratch import stage

# Ranking weight of a match in each suggestion field.
SUGGESTION_WEIGHTS = {"title_words": 2, "subject_words": 1}

_MIN_QUERY_LENGTH = 2
_MAX_SUGGESTION_HITS = 10
_MAX_SUGGESTION_LENGTH = 100


def suggest_titles(
    index: SearchIndex, requests: DataFrame, limit: int = 5
) -> DataFrame:
    """Suggest distinct titles for partial queries, from the top ten documents that match as a phrase prefix.

    The index must include the suggestion fields, which are never stemmed. Only completions of the query
    prefixes are read from it, with no cap on the number of expansions.
    """
    tokens = _tokenize_requests(requests)
    prefixes = tokens.filter("is_last")
    completions = (
        index.look_up("spellings", prefixes)
        .distinct()
        .join(prefixes.drop("term"), "key")
    )
    expanded_terms = stage(
        union_all(
            [
                tokens.filter("NOT is_last"),
                completions.filter(startswith("term", "typed")),
            ]
        ),
        "meant",
    )
    hits = _find_top_phrase_hits(
        index.look_up("postings", expanded_terms).join(
            expanded_terms, ["field", "term"]
        )
    )
    return _rank_distinct_titles(index.look_up("documents", hits), hits, limit)


def suggest_without_index(
    documents: DataFrame, requests: DataFrame, limit: int = 5
) -> DataFrame:
    """Like :func:`suggest_titles`, but scan the titles and subjects once, keeping only the matching terms."""
    tokens = _tokenize_requests(requests)
    postings = build_postings(
        documents, False, SUGGESTION_FIELDS, only=tokens.select("lookup_key")
    )
    candidates = with_prefix_keys(postings, whole=True).join(
        tokens.drop("term"), ["field", "key"]
    )
    return _rank_distinct_titles(
        documents,
        _find_top_phrase_hits(candidates.filter(startswith("term", "typed"))),
        limit,
    )


def find_substring_hits(
    works: DataFrame, requests: DataFrame, bytes_per_scan: int = 1 << 22
) -> DataFrame:
    """Find works that pass a request's filters and contain its text in the title or abstract, ignoring case.

    No index is required. An Aho-Corasick automaton matches any number of patterns in a single pass over
    each work. The patterns are shipped to every task, so they are split across several scans if their
    total size exceeds ``bytes_per_scan``.
    """
    queries = requests.select(
        "request_id",
        lower("q").alias("text"),
        "year_from",
        "year_to",
        col("source").alias("wanted_source"),
    )
    query_texts = queries.select("text").distinct()
    num_scans = math.ceil(
        (query_texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1)
        / bytes_per_scan
    )

    def run_scan(scan_index: int) -> DataFrame:
        patterns = (
            query_texts.filter(pmod(xxhash64("text"), lit(num_scans)) == scan_index)
            .toArrow()["text"]
            .to_pylist()
        )
        matched_patterns = _make_substring_matcher(patterns)(
            lower("title"), lower("abstract")
        )
        hits = (
            works.select(
                "work_id",
                "year",
                "source",
                "primary_field",
                explode(matched_patterns).alias("text"),
            )
            .join(queries, "text")
            .filter(within_years(col("year"), col("year_from"), col("year_to")))
            .filter(
                is_null_or_empty("wanted_source")
                | (col("source") == col("wanted_source"))
            )
        )
        return stage(
            hits.select("request_id", "work_id", "year", "source", "primary_field"),
            "hits",
        )

    return union_all(map(run_scan, range(num_scans))).withColumn("score", lit(1.0))


def _tokenize_requests(requests: DataFrame) -> DataFrame:
    """Return each query token (``typed``) with its ``position`` and lookup key; the last token gets a prefix key."""
    phrase_window = Window.partitionBy("request_id", "field")
    valid_requests = requests.filter(length("q") >= _MIN_QUERY_LENGTH)
    tokens = (
        analyze_query_terms(valid_requests, False, SUGGESTION_WEIGHTS)
        .select(
            "request_id",
            "field",
            col("query_term").alias("term"),
            explode("typed_at").alias("position"),
        )
        .withColumn("phrase_terms", count("*").over(phrase_window))
        .withColumn("is_last", col("position") == F.max("position").over(phrase_window))
        .withColumn(
            "lookup_key",
            when(col("is_last"), prefix_key()).otherwise(expr(LOOKUP_KEYS["postings"])),
        )
    )
    return stage(
        tokens.withColumns({"typed": col("term"), "key": xxhash64("lookup_key")}),
        "typed",
    )


def _find_top_phrase_hits(postings: DataFrame) -> DataFrame:
    """Return the top documents in which one field contains all query tokens at the same relative positions.

    Token occurrences are grouped by the phrase start offset they imply. An offset shared by all tokens
    is a match, so a phrase of any length needs only one join.
    """
    weight = coalesce(
        *(
            when(col("field") == field, value)
            for field, value in SUGGESTION_WEIGHTS.items()
        )
    )
    hits = (
        postings.withColumn("found_at", explode("positions"))
        .groupBy(
            "request_id",
            "work_id",
            "field",
            "phrase_terms",
            col("found_at") - col("position"),
        )
        .count()
        .filter(col("count") == col("phrase_terms"))
        .groupBy("request_id", "work_id")
        .agg(F.max(weight).alias("weight"))
    )
    return stage(
        top_k_per_group(
            hits, ["request_id"], [desc("weight"), "work_id"], _MAX_SUGGESTION_HITS
        ),
        "hits",
    )


def _rank_distinct_titles(
    documents: DataFrame, hits: DataFrame, limit: int
) -> DataFrame:
    titled_hits = (
        documents.filter("title <> ''").select("work_id", "title").join(hits, "work_id")
    )
    hits_by_request = titled_hits.groupBy("request_id").agg(
        collect_sorted("rank", "work_id", "title").alias("hits")
    )
    distinct_hits = F.filter(
        "hits", lambda hit, i: array_position("hits.title", hit["title"]) == i + 1
    )
    top_hits = hits_by_request.select(
        "request_id", posexplode(F.slice(distinct_hits, 1, limit)).alias("place", "hit")
    )
    suggestion = substring("hit.title", 1, _MAX_SUGGESTION_LENGTH).alias("suggestion")
    return top_hits.select(
        "request_id", (col("place") + 1).alias("rank"), "hit.work_id", suggestion
    )


def _make_substring_matcher(patterns: list[str]) -> Callable[[Column, Column], Column]:
    """Return a UDF that lists the ``patterns`` occurring in either of two string columns."""

    @arrow_udf("array<string>")
    def match_patterns(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        empty_patterns = set(patterns) & {""}
        for pattern in set(patterns) - empty_patterns:
            automaton.add_word(pattern, pattern)
        automaton.make_automaton()

        def find_matches(text: str | None) -> set[str]:
            matches = automaton.iter(text) if text and len(automaton) else ()
            return (
                set()
                if text is None
                else empty_patterns.union(map(itemgetter(1), matches))
            )

        for columns in batches:
            rows = zip(*(column.to_numpy(zero_copy_only=False) for column in columns))
            yield pa.array(
                [
                    list(find_matches(first) | find_matches(second))
                    for first, second in rows
                ],
                pa.list_(pa.string()),
            )

    return match_patterns
