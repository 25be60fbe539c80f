"""Words common to two ``(line_id, written_at, text)`` streams, using a static stopword list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.times import utc_day
from lexigraph.operators.words.common import intersect_counts, side_counts, vocabulary
from lexigraph.operators.words.tokens import (
    LEFT,
    RIGHT,
    aggregate_per_side,
    remove_stopwords,
    tag_union,
    tokenize,
)
from lexigraph.streaming.copies import deduplicate_stream
from lexigraph.streaming.job import TableUpsertJob


def common_words_job(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None, folder: str
) -> TableUpsertJob:
    """Maintain ``(word, n_left, n_right, n)`` over all input received so far."""
    return TableUpsertJob(
        intersect_counts(vocabulary(left, right, stopwords)), folder, ["word"]
    )


def daily_common_words_job(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None, folder: str
) -> TableUpsertJob:
    """Maintain ``(day, word, n)``, grouped by the UTC day of ``written_at``.

    Redelivered lines are deduplicated, and a late line updates the counts for its day.
    """
    lines = (
        tag_union(left, right)
        .dropna(subset="written_at")
        .select("side", "line_id", utc_day("written_at").alias("day"), "text")
    )
    tokens = tokenize(deduplicate_stream(lines, "side", "line_id"))
    counts = remove_stopwords(side_counts(tokens, ["day", "word"]), stopwords)
    return TableUpsertJob(
        intersect_counts(counts).select("day", "word", "n"), folder, ["day", "word"]
    )


def first_shared_job(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None, folder: str
) -> TableUpsertJob:
    """Maintain ``(word, first_side, first_at, shared_at)``: when a word first appeared on each side.

    ``first_side`` is ``both`` on a tie. A late line with an earlier timestamp updates the word's row.
    """
    first_seen_aggs = aggregate_per_side(F.min, F.col("written_at"))
    tokens = tokenize(tag_union(left, right).dropna(subset="written_at"))
    left_time, right_time = F.col(LEFT), F.col(RIGHT)
    first_side = (
        F.when(left_time < right_time, LEFT)
        .when(right_time < left_time, RIGHT)
        .otherwise("both")
    )
    shared_words = (
        remove_stopwords(tokens.groupBy("word").agg(*first_seen_aggs), stopwords)
        .dropna()
        .select(
            "word",
            first_side.alias("first_side"),
            F.least(left_time, right_time).alias("first_at"),
            F.greatest(left_time, right_time).alias("shared_at"),
        )
    )
    return TableUpsertJob(shared_words, folder, ["word"])
