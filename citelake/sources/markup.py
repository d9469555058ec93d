"""Strict XML and JSON parsing on top of Spark's permissive parsers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    col,
    concat,
    concat_ws,
    from_json,
    from_xml,
    get,
    json_array_length,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from citelake.functions.arrays import head, let, array_or_empty
from citelake.operators.relational import with_column_computed_once

NO_BODY = "no body"
MALFORMED = "malformed"
NOT_RESULT_PAGE = "not a result page"

# During parsing, an escaped "<" is replaced by a marker, as it would otherwise be indistinguishable from the
# start of an inline tag. The marker starts with a Unicode noncharacter, which is itself escaped in the input.
_ESCAPE = "\ufdd0"
_ESCAPED_LT = f"{_ESCAPE}l"
_ESCAPED_ESCAPE = f"{_ESCAPE}e"

_IGNORABLE = r"\s++|<!--.*?-->|<\?.*?\?>"
_PROLOG = rf"(?s)\A\uFEFF?(?:{_IGNORABLE}|<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*)?>)*+"
_TAG = r'<(?:[^>"]++|"[^"]*+")*+>'
# Number of trailing bytes to search for a page's closing tag before falling back to the whole page.
_TAIL_BYTES = 128

# Maps a parsed entry and its index on the page to the value to keep.
EntryReader = Callable[[Column, Column], Column]


def whole_entry(entry: Column, entry_no: Column) -> Column:
    return entry


def split_xml_pages(
    pages: DataFrame,
    root: str,
    entry: str,
    entry_schema: str,
    tags_with_attributes: Sequence[str] = (),
    read: EntryReader = whole_entry,
) -> DataFrame:
    """Add ``error`` and ``entries`` columns to pages whose body should be a single ``root`` element.

    ``read`` is applied within the parsing expression, so the full nested entries are never copied into a row.
    Spark drops the text before an inline tag from an element that is read with its attributes. The
    content of the ``tags_with_attributes`` elements is therefore moved into a child named ``content``.
    """
    markup = col("markup")
    body = let(_escape_cdata(markup), _insert_markers)
    if tags_with_attributes:
        tag_names = "|".join(tags_with_attributes)
        opening_tag_pattern = (
            rf"""<(?:{tag_names})(?:\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+)?(?<!/)>"""
        )
        body = regexp_replace(body, opening_tag_pattern, "$0<content>")
        body = regexp_replace(body, rf"</(?:{tag_names})\s*>", "</content>$0")
    # The parser neither checks the outermost element's name nor reads past its end. Adding a
    # wrapper element makes it do both.
    parsed = from_xml(
        concat(lit("<page>"), body, lit("</page>")),
        f"`{root}` array<struct<`{entry}`: array<struct<{entry_schema}>>>>, _unparsed string",
        {"ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_unparsed"},
    )
    tail = substring(markup.cast("binary"), -_TAIL_BYTES, _TAIL_BYTES).cast("string")
    closing_tag_pattern = rf"(?s)/(?:{root}\s*)?>(?:{_IGNORABLE})*+\z"
    is_enclosed = markup.startswith(f"<{root}") & (
        tail.rlike(closing_tag_pattern) | markup.rlike(closing_tag_pattern)
    )

    def build_parse_result(document: Column) -> Column:
        roots = document[root]
        error = (
            when(markup.isNull(), NO_BODY)
            .when(
                document["_unparsed"].isNotNull() | ~markup.startswith("<"), MALFORMED
            )
            .when(roots.isNull(), NOT_RESULT_PAGE)
            .when(~(size(roots).eqNullSafe(1) & is_enclosed), MALFORMED)
        )
        entries = array_or_empty(
            when(error.isNull(), transform(head(roots)[entry], read))
        )
        return struct(error.alias("error"), entries.alias("entries"))

    without_prolog = pages.withColumn("markup", regexp_replace("body", _PROLOG, ""))
    return with_column_computed_once(
        without_prolog, "outcome", let(parsed, build_parse_result)
    ).select(*pages.columns, "outcome.*")


def xml_text(element: Column) -> Column:
    """Return an element's text with inline tags and surrounding whitespace removed, or null if it is empty."""
    without_tags = when(
        element.contains("<"), regexp_replace(element, _TAG, "")
    ).otherwise(element)
    trimmed = btrim(xml_attribute(without_tags), lit(" \t\r\n"))
    return head(array_remove(array(trimmed), ""))


def first_xml_text(elements: Column) -> Column:
    return xml_text(head(elements))


def xml_attribute(value: Column) -> Column:
    return replace(
        replace(value, lit(_ESCAPED_LT), lit("<")), lit(_ESCAPED_ESCAPE), lit(_ESCAPE)
    )


def is_one_json_value(text: Column | str) -> Column:
    """Check that the text is exactly one complete JSON value. ``from_json`` ignores anything after the first."""
    return json_array_length(concat(lit("["), text, lit(",0]"))).eqNullSafe(2)


def parse_json(text: Column | str, schema: str, **options: str) -> Column:
    """Parse a JSON object, setting the ``_unparsed`` field if it is malformed or a value has the wrong type."""
    options |= {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_unparsed"}
    return from_json(text, f"{schema}, _unparsed string", options)


def _insert_markers(markup: Column) -> Column:
    """Insert the escape markers. Regexes are slow, so they are only used for numeric character references."""
    marked = replace(markup, lit(_ESCAPE), lit(_ESCAPED_ESCAPE))
    marked = replace(marked, lit("&lt;"), lit(_ESCAPED_LT))
    numeric_refs_marked = regexp_replace(
        marked, "&#(?:0*64976|x0*(?i:fdd0));", _ESCAPED_ESCAPE
    )
    numeric_refs_marked = regexp_replace(
        numeric_refs_marked, "&#(?:0*60|x0*3[cC]);", _ESCAPED_LT
    )
    return when(markup.contains("&#"), numeric_refs_marked).otherwise(marked)


def _escape_cdata(markup: Column) -> Column:
    """Rewrite CDATA sections as ordinary escaped text."""

    def escape_segment(segment: Column, index: Column) -> Column:
        parts = split(segment, r"\]\]>", 2)
        escaped = regexp_replace(regexp_replace(parts[0], "&", "&amp;"), "<", "&lt;")
        return when(index == 0, segment).otherwise(
            concat_ws("", escaped, get(parts, 1))
        )

    rewritten = array_join(transform(split(markup, r"<!\[CDATA\["), escape_segment), "")
    return when(markup.contains("<![CDATA["), rewritten).otherwise(markup)
