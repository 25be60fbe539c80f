"""Persist the as-of join between the lines of two corpora and the fetches of their pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators.links.timelines import join_fetch_as_of
from lexigraph.operators.words.tokens import tag_union
from lexigraph.sources.folders import require_new_outputs

_SCHEMA = (
    "side string, line_id long, page string, written_at timestamp,"
    " state string, change_id long, fetched_at timestamp, n_links long"
)


def write_dated_lines(
    left: DataFrame, right: DataFrame, fetches: DataFrame, path: str
) -> None:
    """Write each side's distinct ``(line_id, page, written_at)`` rows to a new Parquet folder.

    The remaining columns come from ``join_fetch_as_of``. The text column is not read. Each file is
    sorted by page so that page lookups can skip most of its data.
    """
    require_new_outputs(left.sparkSession, path)
    lines = tag_union(
        *(side.select("line_id", "page", "written_at") for side in (left, right))
    )
    joined_df = join_fetch_as_of(lines.distinct(), fetches, "written_at")
    joined_df.sortWithinPartitions("page", "written_at").write.parquet(path)


def read_dated_lines(
    spark: SparkSession, path: str, pages: Sequence[str] | None = None
) -> DataFrame:
    """Read the stored lines, optionally filtered to the given pages."""
    lines = spark.read.schema(_SCHEMA).parquet(path)
    return lines if pages is None else lines.filter(F.col("page").isin(*pages))
