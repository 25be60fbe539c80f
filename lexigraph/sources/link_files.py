"""Readers, writers and parsers for the link data formats.

* adjacency lines: ``page TAB link TAB link ...``
* rank state lines: ``page TAB rank TAB link TAB link ...``
* sightings: rows of ``(pair_id, seen_at, src, dst)``

On read, any run of whitespace is treated as a field separator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.arrays import with_pushdown_barrier, drop_first
from lexigraph.functions.names import split_fields, is_page_name
from lexigraph.functions.numbers import is_decimal, is_non_finite
from lexigraph.sources.lines import (
    FIELD_SEPARATOR,
    Paths,
    read_traced_lines,
    quarantine_invalid_rows,
    write_lines,
)


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``page`` and ``links``, skipping null and blank lines."""
    return (
        _with_fields(lines)
        .filter(F.size("fields") > 0)
        .withColumns({"page": F.get("fields", 0), "links": drop_first("fields", 1)})
        .drop("line", "fields")
    )


def read_adjacency(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one ``(page, links)`` row per line, preserving link order and duplicates."""
    return parse_adjacency(read_traced_lines(spark, paths)).select("page", "links")


def write_adjacency(adjacency: DataFrame, path: str) -> None:
    """Write ``(page, links)`` as adjacency lines."""
    write_lines(adjacency, ["page", "links"], path)


def parse_rank_state(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``page``, ``rank`` and ``links``, with a ``reason`` for invalid rows."""
    page = F.get("fields", 0)
    raw_rank = F.get("fields", 1)
    parsed_rank = F.when(is_decimal(raw_rank), raw_rank.try_cast("double"))
    rank = F.col("rank")
    reason = (
        F.when(F.abs(rank) < float("inf"), None)
        .when(page.isNull(), "blank")
        .when(raw_rank.isNull(), "no_rank")
        .when(rank.isNotNull() | is_non_finite(raw_rank), "not_finite")
        .otherwise("not_number")
    )
    return (
        _with_fields(lines)
        .withColumn("rank", with_pushdown_barrier(parsed_rank))
        .withColumns({"page": page, "links": drop_first("fields", 2), "reason": reason})
        .drop("fields")
    )


def read_rank_state(
    spark: SparkSession, paths: Paths, quarantine: str | None = None
) -> DataFrame:
    """Read ``(page, rank, links)`` rows, failing on invalid lines unless ``quarantine`` is set."""
    parsed = parse_rank_state(read_traced_lines(spark, paths))
    return quarantine_invalid_rows(parsed, quarantine).select("page", "rank", "links")


def write_rank_state(state: DataFrame, path: str, gzipped: bool = False) -> None:
    """Write ``(page, rank, links)`` as rank state lines, sorted by page within each file.

    Ranks are formatted like ``1.0`` or ``1.0E-4`` and round-trip to the same double. A line without
    links ends in a tab.
    """
    fields = ["page", "rank", F.concat_ws(FIELD_SEPARATOR, "links")]
    write_lines(state.sortWithinPartitions("page"), fields, path, gzipped)


def parse_sightings(sightings: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to sightings whose ``src`` or ``dst`` is not a valid page name."""
    reason = F.when(~is_page_name(F.col("src")), "bad_src").when(
        ~is_page_name(F.col("dst")), "bad_dst"
    )
    return sightings.withColumn("reason", reason)


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", with_pushdown_barrier(split_fields("line")))
