"""Parser for OpenAlex JSON result pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    isnotnull,
    lit,
    map_entries,
    map_values,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from citelake.functions.arrays import head, let, array_or_empty
from citelake.functions.identifiers import null_if_empty, without_host
from citelake.operators.relational import with_column_computed_once
from citelake.sources.markup import (
    MALFORMED,
    NO_BODY,
    NOT_RESULT_PAGE,
    EntryReader,
    is_one_json_value,
    parse_json,
    whole_entry,
)

_RESULT_SCHEMA = """
    id string, doi string, title string, display_name string, publication_year int, publication_date string,
    type string, cited_by_count int,
    authorships array<struct<
        author_position: string, author: struct<id: string, display_name: string, orcid: string>,
        institutions: array<struct<display_name: string>>>>,
    concepts array<struct<id: string, display_name: string, level: int, score: float>>,
    primary_location struct<source: struct<id: string, display_name: string, type: string, issn_l: string>>,
    referenced_works array<string>, related_works array<string>,
    open_access struct<is_oa: boolean, oa_status: string, oa_url: string>,
    abstract_inverted_index map<string, array<int>>"""


def split_pages(pages: DataFrame, read: EntryReader = whole_entry) -> DataFrame:
    """Add ``error`` and ``entries`` columns. Valid pages are parsed once; only invalid ones are parsed again."""
    error = (
        when(col("entries").isNotNull(), None)
        .when(col("body").isNull(), NO_BODY)
        .when(is_one_json_value("body"), NOT_RESULT_PAGE)
        .otherwise(MALFORMED)
    )
    with_entries = with_column_computed_once(
        pages, "entries", transform(_parse_results(col("body")), read)
    )
    return with_entries.select(
        *pages.columns, error.alias("error"), array_or_empty("entries").alias("entries")
    )


def record_id(entry: Column) -> Column:
    return without_host(null_if_empty(entry["id"]))


def record_fields(entry: Column) -> dict[str, Column]:
    open_access = entry["open_access"]
    return {
        "doi": entry["doi"],
        "title": coalesce(null_if_empty(entry["title"]), entry["display_name"]),
        "publication_year": entry["publication_year"],
        "publication_date": entry["publication_date"],
        "type": entry["type"],
        "cited_by_count": coalesce(entry["cited_by_count"], lit(0)),
        "authors": array_or_empty(transform(entry["authorships"], _parse_author)),
        "concepts": array_or_empty(transform(entry["concepts"], _parse_concept)),
        "venue": _parse_venue(entry["primary_location"]["source"]),
        "referenced_works": array_or_empty(
            transform(entry["referenced_works"], without_host)
        ),
        "related_works": array_or_empty(
            transform(entry["related_works"], without_host)
        ),
        "abstract": abstract_text(entry["abstract_inverted_index"]),
        "is_oa": coalesce(open_access["is_oa"], lit(False)),
        "oa_status": open_access["oa_status"],
        "oa_url": open_access["oa_url"],
    }


def reconstruct_abstracts(rows: DataFrame, index_column: str) -> DataFrame:
    """Add ``abstract`` and ``word_count`` from an inverted index column (word to positions), without a shuffle."""
    index = col(index_column)
    return rows.withColumns(
        {"abstract": abstract_text(index), "word_count": _word_count(index)}
    )


def abstract_text(index: Column) -> Column:
    """Join the words of an inverted index in position order, ignoring gaps. Returns null if there are no words."""

    def to_occurrences(map_entry: Column) -> Column:
        return transform(
            array_or_empty(map_entry["value"]),
            lambda position: struct(
                position.alias("at"), map_entry["key"].alias("word")
            ),
        )

    sorted_occurrences = sort_array(
        flatten(transform(map_entries(index), to_occurrences))
    )
    return let(
        sorted_occurrences["word"],
        lambda words: when(size(words) > 0, array_join(words, " ")),
    )


def _parse_results(body: Column) -> Column:
    """Parse a page's results, returning null on failure.

    If any result has an invalid value, all are extracted as strings and parsed individually to isolate the failure.
    """
    # Appending a second array element forces the parser to read to the end of the page.
    wrapped = concat(lit('{"pages":['), body, lit(",null]}"))
    schema = f"pages array<struct<results array<struct<{_RESULT_SCHEMA}, _unparsed string>>>>"
    raw_results = parse_json(body, "results array<string>")["results"]
    fallback_results = transform(
        raw_results, lambda text: parse_json(text, _RESULT_SCHEMA)
    )

    def extract_results(parsed: Column) -> Column:
        is_valid = parsed["_unparsed"].isNull() & (size(parsed["pages"]) == 2)
        return when(is_valid, head(parsed["pages"])["results"]).when(
            is_one_json_value(body), fallback_results
        )

    return let(
        parse_json(wrapped, schema, allowNonNumericNumbers="false"), extract_results
    )


def _word_count(index: Column) -> Column:
    return size(array_or_empty(flatten(F.filter(map_values(index), isnotnull))))


def _parse_author(authorship: Column) -> Column:
    author = authorship["author"]
    institutions = authorship["institutions"]["display_name"]
    return struct(
        without_host(author["id"]).alias("openalex_id"),
        author["display_name"].alias("name"),
        author["orcid"].alias("orcid"),
        authorship["author_position"].alias("position"),
        array_or_empty(F.filter(institutions, lambda name: name != "")).alias(
            "affiliations"
        ),
    )


def _parse_concept(concept: Column) -> Column:
    return struct(
        without_host(concept["id"]).alias("id"),
        concept["display_name"].alias("name"),
        concept["level"].alias("level"),
        concept["score"].alias("score"),
    )


def _parse_venue(source: Column) -> Column:
    venue = struct(
        without_host(source["id"]).alias("id"),
        source["display_name"].alias("name"),
        source["type"].alias("type"),
        source["issn_l"].alias("issn"),
    )
    return when(source.isNotNull(), venue)
