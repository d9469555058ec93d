"""Array helpers that are safe on null and empty arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    get,
    isnotnull,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def head(values: Column | str) -> Column:
    """Return the first element, or null if the array is null or empty."""
    return get(values, 0)


def array_or_empty(values: Column | str) -> Column:
    return coalesce(values, array())


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Catalyst may inline a projected column into a lambda, where it is re-evaluated for every
    element. Binding it to a lambda argument prevents that.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def map_runs(sorted_values: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(start, length)`` to each run of equal values in a sorted array. ``start`` is zero-based."""
    boundaries = transform(
        sorted_values,
        lambda value, i: when(~value.eqNullSafe(get(sorted_values, i - 1)), i),
    )

    def apply_to_runs(starts: Column) -> Column:
        return transform(
            starts,
            lambda start, i: func(
                start, coalesce(get(starts, i + 1), size(sorted_values)) - start
            ),
        )

    return let(F.filter(boundaries, isnotnull), apply_to_runs)


def collect_sorted(sort_key: Column | str, *values: Column | str) -> Column:
    """Collect a bounded group into an array of structs sorted by ``sort_key``. Select a field to get a plain array."""
    return sort_array(collect_list(struct(sort_key, *values)))
