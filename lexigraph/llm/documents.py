"""Shared helpers for operators on document tables with the schema ``(doc_id, text, ...)``."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.plans.lineage import fresh_table
from lexigraph.plans.skew import choose_join_strategy, size_aware_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def hash_fraction(*cols: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across reruns."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select non-null ``(doc_id, text)``, dropping rows without an id as they can't be referenced."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def split_by_id(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``doc_id`` is in the materialized table ``ids``, and the rest."""
    join = choose_join_strategy(ids)
    return join(df, ids, ["doc_id"], "left_semi"), join(
        df, ids, ["doc_id"], "left_anti"
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate the output of ``select_texts_with_id``, comparing only rows that share an id."""
    texts = select_texts_with_id(docs)
    duplicate_ids = fresh_table(_find_duplicate_ids(texts))
    if duplicate_ids.isEmpty():
        return texts
    duplicate_rows, unique_rows = split_by_id(texts, duplicate_ids)
    return unique_rows.union(fresh_table(duplicate_rows.distinct()))


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, text_key: Callable[[Column], Column]
) -> DataFrame:
    """Return one row, with all columns, for each id and text in ``docs`` but not in ``excluded``.

    ``excluded`` identifies documents by ``doc_id`` and the ``text_key`` of their text. Only rows
    with duplicate ids are hashed; they are sorted by content to pick one deterministically.
    """
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    join_keys = ["doc_id", "text_key"]
    excluded = fresh_table(excluded.select(join_keys))
    duplicate_ids = fresh_table(_find_duplicate_ids(rows))
    ids_to_skip = excluded.select("doc_id").union(duplicate_ids)
    result = size_aware_join(rows, ids_to_skip, ["doc_id"], "left_anti").select("row")
    if not duplicate_ids.isEmpty():
        duplicates = size_aware_join(rows, duplicate_ids, ["doc_id"], "left_semi")
        duplicates = duplicates.withColumn(
            "text_key", text_key(F.coalesce("row.text", F.lit("")))
        )
        row_number = F.row_number().over(
            Window.partitionBy(*join_keys).orderBy(F.to_json("row"))
        )
        duplicates = size_aware_join(
            duplicates, excluded, join_keys, "left_anti"
        ).withColumn("place", row_number)
        result = result.union(duplicates.filter(F.col("place") == 1).select("row"))
    return result.select("row.*")


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    return df.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
