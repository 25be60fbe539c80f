"""I/O for stopword lists (one entry per line) and count files (``word TAB count``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.numbers import is_integer
from lexigraph.sources.lines import (
    FIELD_SEPARATOR,
    Paths,
    is_single_line,
    read_traced_lines,
    quarantine_invalid_rows,
    write_lines,
)


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """Return the non-null lines as ``(word)``, without trimming or case folding."""
    return lines.select(F.col("line").alias("word")).dropna()


def read_stopwords(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the distinct entries of a stopword list as ``(word)``."""
    return parse_stopwords(read_traced_lines(spark, paths)).distinct()


def parse_counts(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``word`` and ``n``, with a ``reason`` for invalid rows.

    The word is everything before the first tab and may be empty. Everything after that tab must be
    a 64-bit integer, without padding.
    """
    line = F.col("line")
    parts = F.split(line, FIELD_SEPARATOR, 2)
    raw_count = F.get(parts, 1)
    count = raw_count.try_cast("long")
    reason = (
        F.when(~is_single_line(line), "not_a_line")
        .when(~line.contains(FIELD_SEPARATOR), "no_tab")
        .when(~is_integer(raw_count), "not_integer")
        .when(count.isNull(), "overflow")
    )
    return lines.withColumns({"word": F.get(parts, 0), "n": count, "reason": reason})


def read_counts(
    spark: SparkSession, paths: Paths, quarantine: str | None = None
) -> DataFrame:
    """Read one ``(word, n)`` row per line, failing on invalid lines unless ``quarantine`` is set."""
    return quarantine_invalid_rows(
        parse_counts(read_traced_lines(spark, paths)), quarantine
    ).select("word", "n")


def write_counts(counts: DataFrame, path: str) -> None:
    """Write ``word TAB n`` lines, sorted by word in byte order within each file."""
    write_lines(counts.sortWithinPartitions("word"), ["word", "n"], path)
