"""Fuzzy term matching by edit distance, using an equi-join on deletion keys instead of a cross join."""

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode,
    expr,
    lit,
    sequence,
    when,
    xxhash64,
)

MAX_EDITS = 2

# Join keys are built from a prefix of this length, which bounds the number of keys per word.
_KEY_WIDTH = 7


def allowed_edits(word: Column | str) -> Column:
    """Return the maximum edit distance for a word: 0 up to two characters, 1 up to five, and 2 otherwise."""
    return (
        when(F.length(word) <= 2, 0).when(F.length(word) <= 5, 1).otherwise(MAX_EDITS)
    )


def deletion_keys(column: str, max_edits: Column | int = MAX_EDITS) -> Column:
    """Return join keys such that any two words within ``max_edits`` edits share at least one.

    Each edit can be undone by deleting at most one character from each word, and the same holds for
    their prefixes. The keys only generate candidate pairs; verify them on the full words with
    :func:`edit_distance`.
    """
    deletions = [
        positions
        for count in range(MAX_EDITS + 1)
        for positions in combinations(range(_KEY_WIDTH), count)
    ]
    keys = expr(
        f"array({', '.join(_delete_chars_sql(column, positions) for positions in deletions)})"
    )
    key_counts = [
        sum(comb(_KEY_WIDTH, count) for count in range(limit + 1))
        for limit in range(MAX_EDITS + 1)
    ]
    return array_distinct(F.slice(keys, 1, lit(key_counts)[max_edits]))


def explode_term_keys(terms: DataFrame) -> DataFrame:
    """Return one row per join ``key`` for each ``field`` and ``term``.

    The key includes the term length; otherwise all words with the same prefix would share every key.
    """
    return _explode_join_keys(terms, deletion_keys("term"), array(F.length("term")))


def explode_query_keys(query_terms: DataFrame) -> DataFrame:
    """Return one row per join ``key`` for each ``query_term``, to find candidates in :func:`explode_term_keys`."""
    edits = allowed_edits("query_term")
    length = F.length("query_term")
    return _explode_join_keys(
        query_terms,
        deletion_keys("query_term", edits),
        sequence(length - edits, length + edits),
    )


def edit_distance(left: str, right: str) -> Column:
    """Return the optimal string alignment distance of two columns, where an adjacent transposition is one edit.

    The result is exact up to ``MAX_EDITS``; more distant words get an unspecified larger value. After
    stripping the common prefix and suffix, two edits can only be at the two ends of the remainder, so
    only there can a transposition improve on the Levenshtein distance.
    """
    pair = f"array(named_struct('a', `{left}`, 'b', `{right}`))"
    stripped = _strip_common_affix_sql(
        "right", "left", _strip_common_affix_sql("left", "right", pair)
    )
    costs = ", ".join(
        _transposition_cost_sql(prefix_len, suffix_len)
        for prefix_len in (0, 2)
        for suffix_len in (0, 2)
    )
    return expr(f"transform({stripped}, w -> least({costs}))[0]")


def _explode_join_keys(df: DataFrame, variants: Column, lengths: Column) -> DataFrame:
    exploded = df.withColumn("_length", explode(lengths)).withColumn(
        "_stub", explode(variants)
    )
    return exploded.select(
        *df.columns, xxhash64("field", "_length", "_stub").alias("key")
    )


def _delete_chars_sql(column: str, positions: tuple[int, ...]) -> str:
    spans = zip(
        (0, *(position + 1 for position in positions)), (*positions, _KEY_WIDTH)
    )
    substrings = ", ".join(
        f"substr(`{column}`, {start + 1}, {stop - start})" for start, stop in spans
    )
    return f"concat({substrings})"


def _strip_common_affix_sql(side: str, opposite_side: str, pairs: str) -> str:
    affix_len = f"size(filter(sequence(0, least(length(w.a), length(w.b))), n -> {side}(w.a, n) = {side}(w.b, n))) - 1"
    remainders = ", ".join(
        f"'{field}', {opposite_side}(w.{field}, length(w.{field}) - cut)"
        for field in "ab"
    )
    return f"transform({pairs}, w -> transform(array({affix_len}), cut -> named_struct({remainders}))[0])"


def _transposition_cost_sql(prefix_len: int, suffix_len: int) -> str:
    """Build SQL for the distance if the prefix and suffix of these lengths are transposed pairs, else null."""
    middles = ", ".join(
        f"substr(w.{field}, {prefix_len + 1}, length(w.{field}) - {prefix_len + suffix_len})"
        for field in "ab"
    )
    return f"""
        CASE WHEN least(length(w.a), length(w.b)) >= {prefix_len + suffix_len}
              AND left(w.a, {prefix_len}) = reverse(left(w.b, {prefix_len})) AND right(w.a, {suffix_len}) = reverse(right(w.b, {suffix_len}))
             THEN levenshtein({middles}) + {(prefix_len + suffix_len) // 2} END"""
