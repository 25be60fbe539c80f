"""Ranking files: ``score TAB name`` lines, sorted by descending score across files in name order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from lexigraph.plans.settings import SHUFFLE_PARTITIONS, session_settings
from lexigraph.sources.lines import FIELD_SEPARATOR, scan_text, write_lines

RANKED_WORDS_SCHEMA = StructType().add("n", LongType()).add("word", StringType())
RANKED_PAGES_SCHEMA = StructType().add("rank", DoubleType()).add("page", StringType())

# Part file numbers have five digits; beyond that, lexicographic and numeric order diverge.
_MAX_FILES = 100_000


def write_ranked(rows: DataFrame, path: str) -> None:
    """Sort ``(score, name)`` rows by score descending, then name, and write them.

    The sort is range-partitioned, with one file per range. Additional columns are not written. They
    only act as tie-breakers, so heavily duplicated lines can be spread over several files.
    """
    score_col, name_col, *tie_breakers = rows.columns
    spark = rows.sparkSession
    num_files = min(int(spark.conf.get(SHUFFLE_PARTITIONS)), _MAX_FILES)
    with session_settings(spark, {SHUFFLE_PARTITIONS: num_files}):
        write_lines(
            rows.orderBy(F.desc(score_col), name_col, *tie_breakers),
            [score_col, name_col],
            path,
        )


def with_scan_order(rows: DataFrame) -> DataFrame:
    """Add a tie-breaker column for ``write_ranked`` to rows that come directly from a file scan.

    Only a direct scan has a deterministic row order across task retries.
    """
    return rows.withColumn("scan_order", F.monotonically_increasing_id())


def read_ranked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a ranking using ``RANKED_WORDS_SCHEMA`` or ``RANKED_PAGES_SCHEMA``."""
    return scan_text(spark, path).select(*_parse_columns(schema))


def read_ranked_with_positions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a ranking with a leading ``position`` column: the 1-based line number across all files.

    Lines are numbered within each file split, then offset by the row counts of preceding splits.
    Only those counts, one row per split, are shuffled to a single partition.
    """
    split_keys = ["file_name", "file_block_start"]
    lines = scan_text(spark, path).select(
        "value", *(f"_metadata.{name}" for name in split_keys)
    )
    lines_before = F.sum("count").over(Window.orderBy(*split_keys)) - F.col("count")
    offsets = (
        lines.groupBy(*split_keys)
        .count()
        .select(*split_keys, lines_before.alias("offset"))
    )
    position_in_split = F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("arrival")
    )
    return (
        lines.withColumn("arrival", F.monotonically_increasing_id())
        .join(offsets, split_keys)
        .select(
            (F.col("offset") + position_in_split).alias("position"),
            *_parse_columns(schema),
        )
    )


def _parse_columns(schema: StructType) -> list[Column]:
    parts = F.split("value", FIELD_SEPARATOR, 2)
    return [
        parts[i].cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
