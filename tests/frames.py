"""Helpers for creating small DataFrames and files and for reading results back."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexigraph.sources.link_files import parse_adjacency


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow, so that downstream jobs don't need a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def create_string_df(
    spark: SparkSession, column: str, values: Iterable[str | None]
) -> DataFrame:
    return create_df(spark, [(value,) for value in values], f"{column} string")


def adjacency(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return parse_adjacency(create_string_df(spark, "line", lines))


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_by_key(df: DataFrame) -> dict:
    """Map the first column, which must be unique, to the second or to a tuple of all the rest."""
    rows = collect_rows(df)
    values_by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def write_text_file(path: Path, text: str) -> str:
    path.write_bytes(text.encode())
    return str(path)


def read_part_files(folder: Path | str) -> list[list[str]]:
    """Return the lines of each part file, ordered by file name."""
    parts = sorted(Path(folder).glob("part-*"))
    return [part.read_bytes().decode("utf-8-sig").split("\n")[:-1] for part in parts]


def read_output_lines(folder: Path | str) -> list[str]:
    return [line for lines in read_part_files(folder) for line in lines]
