"""Full-text search for a whole table of requests at once.

A request has ``request_id`` and the typed text ``q``. Filtering and paging also read ``year_from``,
``year_to``, ``source``, ``field``, ``sort_by``, ``page`` and ``page_size``.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    desc,
    greatest,
    length,
    lit,
    log,
    lower,
    struct,
    when,
)

from citelake.functions.arrays import collect_sorted, head, array_or_empty
from citelake.functions.dates import within_years
from citelake.functions.identifiers import is_null_or_empty
from citelake.functions.numbers import round_score
from citelake.functions.spelling import allowed_edits, edit_distance, explode_query_keys
from citelake.operators.indexing import (
    FIELD_BOOSTS,
    SearchIndex,
    build_postings,
    with_field_statistics,
)
from citelake.operators.relational import (
    SortOrder,
    top_k_per_group,
    with_column_computed_once,
    with_group_size,
)
from citelake.scratch import stage

# BM25's saturation and length normalisation (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
B = 0.75

# A typed word stands for at most this many indexed ones, the closest first.
MAX_EXPANSIONS = 50

# Each facet's column and how many of its values are listed.
FACETS = {
    "years": ("year", 20),
    "sources": ("source", 10),
    "fields": ("primary_field", 20),
}

AUTHORS_PER_HIT = 5


def analyze_query_terms(
    requests: DataFrame, stemmed: bool, fields: Iterable[str] = FIELD_BOOSTS
) -> DataFrame:
    """Each request's text analysed like each field: ``query_term``, its ``repeats`` and where it was ``typed_at``."""
    postings = build_postings(
        requests, stemmed, dict.fromkeys(fields, "q"), key="request_id"
    ).drop("field_length")
    return postings.withColumnsRenamed(
        {"term": "query_term", "term_freq": "repeats", "positions": "typed_at"}
    )


def expand_fuzzy_terms(typed: DataFrame, index: SearchIndex) -> DataFrame:
    """For each ``field`` and ``query_term``, the indexed terms that it may be a mistyping of.

    ``closeness`` is 1 for the term itself and falls with each edit.
    """
    probes = stage(explode_query_keys(typed), "probes")
    candidates = (
        index.look_up("spellings", probes).join(probes, "key").drop("key").distinct()
    )
    measured = with_column_computed_once(
        candidates, "distance", edit_distance("query_term", "term")
    )
    close = measured.filter(col("distance") <= allowed_edits("query_term"))
    if "doc_freq" not in close.columns:
        spellings = stage(close, "spellings")
        close = index.look_up("terms", spellings).join(spellings, ["field", "term"])
    closeness = 1 - col("distance") / greatest(length("term"), length("query_term"))
    nearest = top_k_per_group(
        close, ["field", "query_term"], ["distance", "term"], MAX_EXPANSIONS
    )
    return nearest.withColumn("closeness", closeness).drop("rank")


def score_hits(
    index: SearchIndex,
    requests: DataFrame,
    fuzzy: bool = False,
    boosts: Mapping[str, float] = FIELD_BOOSTS,
) -> DataFrame:
    """``request_id``, ``work_id`` and ``score`` for every document that matches any typed term.

    A field scores the sum of each typed term's best BM25 match; a document scores its best boosted field.
    """
    return score_terms(
        index,
        stage(analyze_query_terms(requests, index.stemmed, boosts), "typed"),
        fuzzy,
        boosts,
    )


def score_terms(
    index: SearchIndex,
    typed: DataFrame,
    fuzzy: bool = False,
    boosts: Mapping[str, float] = FIELD_BOOSTS,
) -> DataFrame:
    """As :func:`score_hits`, for :func:`request_terms` that have been staged already."""
    if fuzzy:
        similar = expand_fuzzy_terms(
            typed.select("field", "query_term").distinct(), index
        )
        matches = typed.join(similar, ["field", "query_term"])
    else:
        exact = typed.withColumns({"term": col("query_term"), "closeness": lit(1.0)})
        matches = exact.join(index.look_up("terms", exact), ["field", "term"])

    rarity = log(
        1 + (col("field_docs") - col("doc_freq") + 0.5) / (col("doc_freq") + 0.5)
    )
    weight = col("repeats") * col("closeness") * rarity
    weights = with_field_statistics(matches, index.fields).select(
        "request_id",
        "field",
        head("typed_at").alias("typed_at"),
        "term",
        "mean_length",
        weight.alias("weight"),
    )
    frequency = col("term_freq")
    saturation = (
        (BM25_K1 + 1)
        * frequency
        / (frequency + BM25_K1 * (1 - B + B * col("field_length") / col("mean_length")))
    )
    field_scores = (
        boost * F.sum(when(col("field") == field, col("score")))
        for field, boost in boosts.items()
    )
    scored = _join_postings(index, weights).withColumn(
        "score", col("weight") * saturation
    )
    if fuzzy:
        # One shuffle by work serves both aggregations, and a later join with the documents as well.
        per_typed_term = scored.repartition("work_id").groupBy(
            "request_id", "work_id", "field", "typed_at"
        )
        scored = per_typed_term.agg(F.max("score").alias("score"))
    return scored.groupBy("request_id", "work_id").agg(
        array_max(array(*field_scores)).alias("score")
    )


def get_top_hits(hits: DataFrame, limit: int = 20) -> DataFrame:
    """Each request's best hits with their ``rank``, and the ``total`` of all its hits."""
    hits = stage(hits, "hits")
    best = top_k_per_group(hits, ["request_id"], _relevance_order(), limit)
    counted = with_group_size(best, hits, ["request_id"], "total")
    return counted.select("request_id", "work_id", "rank", "score", "total")


def filter_hits(
    hits: DataFrame, documents: DataFrame, requests: DataFrame
) -> DataFrame:
    """The hits that pass their request's filters, with the columns that sorting and facets need.

    A filter is off when null or empty, and never changes a score.
    """
    facet_columns = [column for column, _ in FACETS.values()]
    sort_columns = [
        column
        for column in ("citation_count", "pagerank")
        if column in documents.columns
    ]
    wanted = requests.select(
        "request_id",
        "year_from",
        "year_to",
        lower("source").alias("wanted_source"),
        col("field").alias("wanted_field"),
    )
    passing = (
        hits.join(documents.select("work_id", *facet_columns, *sort_columns), "work_id")
        .join(wanted, "request_id")
        .filter(within_years(col("year"), col("year_from"), col("year_to")))
        .filter(
            is_null_or_empty("wanted_source") | (col("source") == col("wanted_source"))
        )
        .filter(
            is_null_or_empty("wanted_field")
            | (col("primary_field") == col("wanted_field"))
        )
    )
    return stage(
        passing.select("request_id", "work_id", "score", *facet_columns, *sort_columns),
        "hits",
    )


def build_sort_order() -> list[Column]:
    """By the column that a request's ``sort_by`` names, then by relevance. Any other name means relevance."""
    columns = {
        "year": col("year"),
        "citations": col("citation_count"),
        "pagerank": round_score("pagerank"),
    }
    chosen = coalesce(
        *(
            when(col("sort_by") == name, value.cast("double"))
            for name, value in columns.items()
        )
    )
    return [chosen.desc_nulls_last(), *_relevance_order()]


def paginate_hits(hits: DataFrame, requests: DataFrame, order: SortOrder) -> DataFrame:
    """The hits on each request's page with their overall ``rank``, and the ``total`` of its hits."""
    return stage(
        with_group_size(
            _filter_to_page(hits, requests, order), hits, ["request_id"], "total"
        ),
        "page",
    )


def enrich_hits(page: DataFrame, documents: DataFrame) -> DataFrame:
    """A page of :func:`filter_hits` as a result list shows it, with each hit's texts and first authors."""
    first_authors = F.slice("authors", 1, AUTHORS_PER_HIT).alias("authors")
    shown = documents.select(
        "work_id", "title", "abstract", "doi", "venue_name", first_authors
    )
    return shown.join(page, "work_id").select(
        "request_id",
        "work_id",
        "rank",
        "score",
        "total",
        "title",
        "abstract",
        "year",
        "source",
        "primary_field",
        "doi",
        "venue_name",
        "authors",
        "pagerank",
        "citation_count",
    )


def compute_facet_counts(hits: DataFrame) -> DataFrame:
    """The commonest years, sources and fields among all of each request's :func:`filter_hits`."""
    pairs = ", ".join(
        f"'{facet}', {size}, string({column})"
        for facet, (column, size) in FACETS.items()
    )
    counts = (
        hits.selectExpr(
            "request_id", f"stack({len(FACETS)}, {pairs}) AS (facet, size, value)"
        )
        .filter(col("value").isNotNull())
        .groupBy("request_id", "facet", "size", "value")
        .agg(count("*").alias("hit_count"))
    )
    largest = max(size for _, size in FACETS.values())
    ranked = top_k_per_group(
        counts, ["request_id", "facet"], [desc("hit_count"), "value"], largest
    )
    return ranked.filter(col("rank") <= col("size")).select(
        "request_id", "facet", "value", "rank", "hit_count"
    )


def responses(
    requests: DataFrame, hits: DataFrame, order: SortOrder, with_facets: bool = True
) -> DataFrame:
    """One row per request: its total, its page of hits and its facets. Lists are empty, never null."""
    totals = hits.groupBy("request_id").agg(count("*").alias("total"))
    listed = collect_sorted("rank", "work_id", "score").alias("hits")
    page = _filter_to_page(hits, requests, order).groupBy("request_id").agg(listed)
    facets = (
        compute_facet_counts(hits if with_facets else hits.limit(0))
        .groupBy("request_id")
        .agg(
            collect_sorted(
                "rank", "facet", struct("value", "hit_count").alias("entry")
            ).alias("facets")
        )
    )

    def facet(name: str) -> Column:
        return array_or_empty(
            F.filter("facets", lambda row: row["facet"] == name)["entry"]
        )

    answered = requests.select("request_id")
    for part in (totals, page, facets):
        answered = answered.join(part, "request_id", "left")
    return answered.select(
        "request_id",
        coalesce("total", lit(0)).alias("total"),
        array_or_empty("hits.work_id").alias("work_ids"),
        array_or_empty("hits.score").alias("scores"),
        facet("years").alias("year_facet"),
        facet("sources").alias("source_facet"),
        facet("fields").alias("field_facet"),
    )


def _filter_to_page(
    hits: DataFrame, requests: DataFrame, order: SortOrder
) -> DataFrame:
    last_rank = col("page").cast("bigint") * col("page_size")
    deepest = requests.agg(F.max(last_rank)).first()[0] or 0
    with_settings = hits.join(
        requests.select("request_id", "sort_by", "page", "page_size"), "request_id"
    )
    ranked = top_k_per_group(
        with_settings, ["request_id"], order, deepest, own_limit=last_rank
    )
    return ranked.filter(col("rank") > last_rank - col("page_size")).drop(
        "sort_by", "page", "page_size"
    )


def _join_postings(index: SearchIndex, weights: DataFrame) -> DataFrame:
    """Join the postings to the weighted terms, which are staged so that their true size picks the join."""
    weights = stage(weights, "weights")
    return index.look_up("postings", weights).join(weights, ["field", "term"])


def _relevance_order() -> list[Column]:
    return [round_score("score").desc(), col("work_id")]
