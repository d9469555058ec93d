"""Tokenization for the topic model, and helpers for rendering word lists as SQL literals."""

from collections.abc import Iterable
from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    upper,
)


def to_sql_literals(values: Iterable[str]) -> str:
    """Render strings as comma-separated SQL literals, hex-encoded so that no escaping is needed.

    This takes one JVM call for the whole list, whereas ``isin`` makes several per value.
    """
    return ", ".join(f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values)


def tokenize_for_topics(column: str, min_length: int = 3) -> Column:
    """Extract lowercase tokens of ASCII letters, digits and underscores, excluding English stop words."""
    tokens = f"regexp_extract_all(lower(`{column}`), '[a-z0-9_]{{{min_length},}}', 0)"
    return expr(f"filter({tokens}, word -> word NOT IN ({_english_stop_words_sql()}))")


def word_pairs(column: str, min_length: int = 3) -> Column:
    """Extract space-joined bigrams of tokens separated only by whitespace or hyphens, including stop words."""
    normalized = regexp_replace(lower(column), r"[\s-]+", " ")
    token_pattern = f"[a-z0-9_]{{{min_length},}}+"
    return regexp_extract_all(
        normalized, lit(f"(?<![a-z0-9_])(?=({token_pattern} {token_pattern}))"), 1
    )


def is_stop_word(column: str) -> Column:
    return expr(f"`{column}` IN ({_english_stop_words_sql()})")


def capitalise_first(text: Column | str) -> Column:
    return concat(upper(substring(text, 1, 1)), substr(text, lit(2)))


@cache
def _english_stop_words_sql() -> str:
    return to_sql_literals(StopWordsRemover.loadDefaultStopWords("english"))
