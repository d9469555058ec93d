"""Parser for arXiv Atom feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, struct, transform

from citelake.functions.arrays import head, array_or_empty
from citelake.sources.markup import (
    EntryReader,
    first_xml_text,
    split_xml_pages,
    whole_entry,
    xml_attribute,
)

_ENTRY_SCHEMA = """
    id: array<string>, title: array<string>, summary: array<string>, published: array<string>,
    updated: array<string>, author: array<struct<name: array<string>, `arxiv:affiliation`: array<string>>>,
    category: array<struct<_term: string>>, link: array<struct<_href: string, _type: string, _rel: string>>,
    `arxiv:primary_category`: array<struct<_term: string>>, `arxiv:doi`: array<string>,
    `arxiv:journal_ref`: array<string>, `arxiv:comment`: array<string>"""


def split_pages(pages: DataFrame, read: EntryReader = whole_entry) -> DataFrame:
    return split_xml_pages(pages, "feed", "entry", _ENTRY_SCHEMA, read=read)


def record_id(entry: Column) -> Column:
    """Extract the arXiv ID that follows ``abs/`` in the entry's URL, including the version suffix."""
    return head(regexp_extract_all(first_xml_text(entry["id"]), lit("(?s)abs/(.+)"), 1))


def record_fields(entry: Column) -> dict[str, Column]:
    authors = transform(entry["author"], _parse_author)
    categories = transform(entry["category"]["_term"], xml_attribute)
    return {
        "title": first_xml_text(entry["title"]),
        "abstract": first_xml_text(entry["summary"]),
        "authors": array_or_empty(
            F.filter(authors, lambda author: author["name"].isNotNull())
        ),
        "categories": array_or_empty(
            F.filter(categories, lambda category: category != "")
        ),
        "primary_category": xml_attribute(
            head(entry["arxiv:primary_category"])["_term"]
        ),
        "published": first_xml_text(entry["published"]),
        "updated": first_xml_text(entry["updated"]),
        "doi": first_xml_text(entry["arxiv:doi"]),
        "journal_ref": first_xml_text(entry["arxiv:journal_ref"]),
        "comment": first_xml_text(entry["arxiv:comment"]),
        "links": array_or_empty(transform(entry["link"], _parse_link)),
    }


def _parse_author(author: Column) -> Column:
    return struct(
        first_xml_text(author["name"]).alias("name"),
        first_xml_text(author["arxiv:affiliation"]).alias("affiliation"),
    )


def _parse_link(link: Column) -> Column:
    return struct(
        xml_attribute(link["_href"]).alias("href"),
        xml_attribute(link["_type"]).alias("type"),
        coalesce(xml_attribute(link["_rel"]), lit("alternate")).alias("rel"),
    )
