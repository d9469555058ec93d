"""Parser for PubMed XML article sets.

The schema specifies the full path to each element, so the ids of other papers that are nested in
corrections and bibliographies are never mistaken for the article's own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    concat,
    flatten,
    format_string,
    greatest,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    split,
    struct,
    substring,
    transform,
    when,
)

from citelake.functions.arrays import head, array_or_empty
from citelake.functions.identifiers import null_if_empty
from citelake.sources.markup import (
    EntryReader,
    first_xml_text,
    split_xml_pages,
    whole_entry,
    xml_attribute,
    xml_text,
)

_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec"

_DATE_TYPE = "array<struct<Year: string, Month: string, Day: string>>"
_ARTICLE_SCHEMA = f"""
    MedlineCitation: struct<
        PMID: array<string>,
        Article: array<struct<
            Journal: struct<JournalIssue: struct<PubDate: {_DATE_TYPE}>, Title: array<string>>,
            ArticleTitle: array<string>,
            Abstract: struct<AbstractText: array<struct<_Label: string, content: string>>>,
            AuthorList: struct<Author: array<struct<
                LastName: string, ForeName: string, AffiliationInfo: array<struct<Affiliation: array<string>>>>>>,
            ArticleDate: {_DATE_TYPE}>>,
        MeshHeadingList: struct<MeshHeading: array<struct<
            DescriptorName: struct<_UI: string, _MajorTopicYN: string, content: string>>>>,
        KeywordList: array<struct<Keyword: array<string>>>>,
    PubmedData: struct<ArticleIdList: struct<ArticleId: array<struct<_IdType: string, content: string>>>>"""


def split_pages(pages: DataFrame, read: EntryReader = whole_entry) -> DataFrame:
    tags_with_attributes = ("AbstractText", "DescriptorName", "ArticleId")
    return split_xml_pages(
        pages,
        "PubmedArticleSet",
        "PubmedArticle",
        _ARTICLE_SCHEMA,
        tags_with_attributes,
        read,
    )


def record_id(entry: Column) -> Column:
    """Return the PMID, or null if the entry has no ``Article`` element."""
    citation = entry["MedlineCitation"]
    return when(citation["Article"].isNotNull(), first_xml_text(citation["PMID"]))


def record_fields(entry: Column) -> dict[str, Column]:
    citation = entry["MedlineCitation"]
    article = head(citation["Article"])
    authors = transform(article["AuthorList"]["Author"], _parse_author)
    dates = coalesce(
        article["ArticleDate"], article["Journal"]["JournalIssue"]["PubDate"]
    )
    headings = transform(
        citation["MeshHeadingList"]["MeshHeading"]["DescriptorName"],
        _parse_subject_heading,
    )
    keywords = transform(
        _flatten_non_null(citation["KeywordList"]["Keyword"]), xml_text
    )
    ids = entry["PubmedData"]["ArticleIdList"]["ArticleId"]
    return {
        "title": first_xml_text(article["ArticleTitle"]),
        "abstract": null_if_empty(
            array_join(
                transform(article["Abstract"]["AbstractText"], _format_section), " "
            )
        ),
        "authors": array_or_empty(
            F.filter(authors, lambda author: author["name"].isNotNull())
        ),
        "journal": first_xml_text(article["Journal"]["Title"]),
        "pub_date": head(transform(dates, _format_date)),
        "mesh_terms": array_or_empty(
            F.filter(headings, lambda heading: heading["term"].isNotNull())
        ),
        "keywords": array_or_empty(F.filter(keywords, isnotnull)),
        "doi": _first_id(ids, "doi"),
        "pmc_id": _first_id(ids, "pmc"),
    }


def _flatten_non_null(arrays: Column) -> Column:
    return flatten(F.filter(arrays, isnotnull))


def _format_section(section: Column) -> Column:
    label = xml_attribute(section["_Label"])
    heading = when(label != "", concat(label, lit(": "))).otherwise("")
    return concat(heading, xml_text(section["content"]))


def _parse_author(author: Column) -> Column:
    fore_name = coalesce(concat(xml_text(author["ForeName"]), lit(" ")), lit(""))
    return struct(
        concat(fore_name, xml_text(author["LastName"])).alias("name"),
        first_xml_text(
            _flatten_non_null(author["AffiliationInfo"]["Affiliation"])
        ).alias("affiliation"),
    )


def _format_date(date: Column) -> Column:
    """Format a date as ``YYYY-MM-DD`` without validating it. A season or a missing month or day defaults to 01."""

    def parse_int(text: Column) -> Column:
        return head(regexp_extract_all(text, lit(r"\A\d+\z"), 0)).try_cast("bigint")

    month = xml_text(date["Month"])
    month_from_name = array_position(
        split(lit(_MONTHS), " "), lower(substring(month, 1, 3))
    )
    month_and_day = format_string(
        "-%02d-%02d",
        coalesce(parse_int(month), greatest(month_from_name, lit(1))),
        coalesce(parse_int(xml_text(date["Day"])), lit(1)),
    )
    return concat(xml_text(date["Year"]), month_and_day)


def _parse_subject_heading(descriptor: Column) -> Column:
    return struct(
        xml_text(descriptor["content"]).alias("term"),
        xml_attribute(descriptor["_UI"]).alias("ui"),
        descriptor["_MajorTopicYN"].eqNullSafe("Y").alias("major_topic"),
    )


def _first_id(ids: Column, kind: str) -> Column:
    return xml_text(
        head(F.filter(ids, lambda article_id: article_id["_IdType"] == kind))["content"]
    )
