"""Deterministic id generation and identifier normalization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    substr,
    substring,
    trim,
    unhex,
    when,
)

_SIGN_BIT = -(2**63)
_HASH_BYTES = 8


def short_hash(text: Column | str) -> Column:
    """Return the first 16 hex digits of the text's SHA-256 hash."""
    return substring(sha2(text, 256), 1, 16)


def is_short_hash(column: str) -> Column:
    return col(column).rlike(r"\A[0-9a-f]{16}\z")


def hash_to_long(column: str) -> Column:
    """Convert a short hash to a 64-bit integer, flipping the sign bit to preserve the string sort order."""
    return conv(column, 16, -10).cast("bigint").bitwiseXOR(_SIGN_BIT)


def long_to_hash(column: str) -> Column:
    return lower(lpad(F.hex(col(column).bitwiseXOR(_SIGN_BIT)), 16, "0"))


def pack_ids(df: DataFrame, *id_cols: str) -> DataFrame:
    """Encode ids as binary for shuffles and joins. Short hashes halve in size; other ids are padded to be longer."""

    def pack(name: str) -> Column:
        padded = concat(
            lit(bytes(_HASH_BYTES + 1)), col(name).cast("string").cast("binary")
        )
        return when(is_short_hash(name), unhex(name)).otherwise(padded)

    return df.withColumns({name: pack(name) for name in id_cols})


def unpack_ids(df: DataFrame, *id_cols: str) -> DataFrame:
    """Decode id columns encoded by :func:`pack_ids`."""

    def unpack(name: str) -> Column:
        unpadded = substr(name, lit(_HASH_BYTES + 2)).cast("string")
        return when(length(name) == _HASH_BYTES, lower(F.hex(name))).otherwise(unpadded)

    return df.withColumns({name: unpack(name) for name in id_cols})


def name_id(name: Column | str) -> Column:
    """Hash a trimmed, lowercased name into an author or venue id. Entities with the same name share an id."""
    return short_hash(lower(trim(name)))


def folded(text: Column | str) -> Column:
    """Trim and lowercase a name for comparison, returning null if the result is empty."""
    return null_if_empty(lower(trim(text)))


def without_host(link: Column | str) -> Column:
    """Strip the ``http(s)://host/`` prefix that providers add to identifiers."""
    return regexp_replace(link, "^https?://[^/]+/", "")


def bare_doi(doi: Column | str) -> Column:
    """Trim and lowercase a DOI and strip its URL prefix, returning null if the result is empty."""
    return null_if_empty(without_host(lower(trim(doi))))


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def is_null_or_empty(text: Column | str) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings are not considered empty."""
    return coalesce(text, lit("")) == ""
