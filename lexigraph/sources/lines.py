"""Read and write UTF-8 text files as rows, and handle the lines that fail to parse.

Every parser in this package keeps all its input rows and adds a ``reason`` column, which is null
for valid rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.plans.lineage import checkpoint
from lexigraph.sources.folders import require_inputs_exist

Paths = str | Sequence[str]

FIELD_SEPARATOR = "\t"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# monotonically_increasing_id stores the row number within its partition in the lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


def scan_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, globs or folders as text, recursing into subfolders."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    require_inputs_exist(spark, *paths)
    return spark.read.text(paths, recursiveFileLookup=True)


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return one ``(text)`` row per line. Lines may end in LF, CR or CRLF."""
    return scan_text(spark, paths).select(F.col("value").alias("text"))


def read_traced_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return one ``(file, line)`` row per line, where ``file`` is the source file path."""
    return scan_text(spark, paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def write_lines(
    df: DataFrame, fields: Sequence[Column | str], path: str, gzipped: bool = False
) -> None:
    """Write each row as a line of unquoted, tab-separated fields. ``path`` must not exist.

    An array field expands to one field per element. Readers strip a byte order mark (BOM) at the
    start of a file, so a first line that begins with that character is escaped with an extra BOM.
    """
    line = F.col("line")
    is_first_row = F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK) == 0
    escaped_line = F.when(
        is_first_row & line.startswith(_BYTE_ORDER_MARK),
        F.concat(F.lit(_BYTE_ORDER_MARK), line),
    )
    lines_df = df.select(F.concat_ws(FIELD_SEPARATOR, *fields).alias("line"))
    lines_df.select(escaped_line.otherwise(line)).write.options(
        **(_GZIP_OPTIONS if gzipped else {})
    ).text(path)


def is_single_line(text: Column) -> Column:
    """Return whether the value is non-null and has no line breaks. The result is never null."""
    return text.isNotNull() & ~text.contains("\n") & ~text.contains("\r")


def export_lines(df: DataFrame, column: str, path: str) -> str:
    """Write a column of whitespace-delimited text as one line per row, and return the path.

    Embedded line breaks are replaced with spaces, since both delimit words and fields. Nulls are
    written as empty lines.
    """
    text = F.col(column)
    for line_break in "\n\r":
        text = F.replace(text, F.lit(line_break), F.lit(" "))
    write_lines(df, [text], path)
    return path


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows of a parser's output."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid rows of a parser's output, with their ``reason``."""
    return parsed_df.filter(F.col("reason").isNotNull())


def quarantine_invalid_rows(
    parsed_df: DataFrame, quarantine_path: str | None
) -> DataFrame:
    """Return the valid rows of parsed ``(file, line)`` input, quarantining or failing on the rest.

    If ``quarantine_path`` is set, invalid lines are written there as Parquet with their file and
    reason, and the input is checkpointed so that it is parsed only once. Otherwise the read is
    strict: the first invalid line fails the job that evaluates it.
    """
    if quarantine_path is not None:
        is_rejected = F.col("reason").isNotNull()
        source_columns = {
            name: F.when(is_rejected, F.col(name)) for name in ("file", "line")
        }
        parsed_df = checkpoint(parsed_df.withColumns(source_columns))
        filter_rejected(parsed_df).select("file", "line", "reason").write.parquet(
            quarantine_path
        )
        return filter_accepted(parsed_df)
    error_message = F.format_string(
        "invalid line (%s) in %s: %.200s", "reason", "file", "line"
    )
    return parsed_df.filter(
        F.assert_true(F.col("reason").isNull(), error_message).isNull()
    ).drop("reason")
