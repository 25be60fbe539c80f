"""Compute regex match positions using only built-in Spark functions.

Spark can return a pattern's matches and the gaps between them, but not their positions. A running
sum over match and gap lengths recovers the positions in time linear in the number of matches.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def extract_matches_with_deltas(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column]
) -> Column:
    """Return an array of ``(match, length, step)`` for the leftmost non-overlapping matches.

    ``step`` is the distance from the end of the previous match to the end of this one.
    ``length_fn`` returns a string's length in the desired unit. The pattern must not match the
    empty string.
    """
    entries = F.zip_with(
        F.regexp_extract_all(text, pattern, 0),
        F.split(text, pattern),
        lambda match, gap: F.struct(
            match.alias("match"),
            length_fn(match).alias("length"),
            (length_fn(gap) + length_fn(match)).alias("step"),
        ),
    )
    return F.filter(entries, lambda entry: entry["match"].isNotNull())


def explode_match_spans(
    df: DataFrame, keys: Sequence[str], matches: Column
) -> DataFrame:
    """Explode ``matches`` into ``(*keys, match, start, end)`` rows, with nulls if there are none.

    ``keys`` must uniquely identify the text and pattern. Rows with the same keys are deduplicated.
    """
    entries = df.select(*keys, F.posexplode_outer(matches).alias("place", "entry"))
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum("step").over(running_window)
    return (
        entries.select(*keys, "place", "entry.*")
        .distinct()
        .select(
            *keys, "match", (end - F.col("length")).alias("start"), end.alias("end")
        )
    )
