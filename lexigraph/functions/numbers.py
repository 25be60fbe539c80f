"""Column expressions for validating numeric strings and comparing ranks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number formats in count and rank files. Spark's casts are more lenient (padding, "1d", "inf").
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NON_FINITE = r"\A[+-]?(?:NaN|Infinity)\z"

RANK_DIGITS = 9


def is_integer(text: Column) -> Column:
    """Check whether the text is an optional sign followed by ASCII digits, of any magnitude."""
    return text.rlike(_INTEGER)


def is_decimal(text: Column) -> Column:
    """Check whether the text is a decimal of any magnitude, with optional sign and exponent."""
    return text.rlike(_DECIMAL)


def is_non_finite(text: Column) -> Column:
    """Check whether the text is ``NaN`` or ``Infinity``, with an optional sign."""
    return text.rlike(_NON_FINITE)


def round_rank(rank: Column | str) -> Column:
    """Round the rank to ``RANK_DIGITS`` significant digits.

    Floating-point sums vary in their low-order bits with summation order. Reports sort by the
    rounded value so that pages of equal rank tie regardless of partitioning.
    """
    return F.format_string(f"%.{RANK_DIGITS - 1}e", rank).cast("double")
