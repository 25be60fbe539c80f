"""Helpers for array columns and generator expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def drop_first(array_col: Column | str, n: int) -> Column:
    """Return the array without its first ``n`` elements."""
    return F.slice(array_col, n + 1, F.greatest(F.size(array_col), F.lit(0)))


def coalesce_empty_array(array_col: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array_col, F.array())


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a single-row generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression, so an
    expensive split would be re-evaluated for every predicate on its result. Filters on a
    generator's output are not pushed below it.
    """
    return F.explode(F.array(value))


def stack_rows(*rows: tuple[Column | str, ...]) -> Column:
    """Expand each input row into the given rows, which must have the same number of columns."""
    return F.stack(F.lit(len(rows)), *(value for row in rows for value in row))


def join_with_spaces(col_name: str) -> Column:
    """Join an array column into a space-separated string, keeping the column name."""
    return F.array_join(col_name, " ").alias(col_name)
