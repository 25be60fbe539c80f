"""Stopword list maintenance: measure the effect of existing entries and suggest new ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.text import is_word
from lexigraph.operators.words.common import vocabulary
from lexigraph.plans.skew import size_aware_join


def measure_stopword_effect(
    left: DataFrame, right: DataFrame, stop_lines: DataFrame
) -> DataFrame:
    """Return ``(entry, n_listed, usable, n_left, n_right)`` for each distinct stopword ``line``.

    An entry is not usable if it is empty, padded with whitespace or contains several words, because
    it can never match a token.
    """
    entries = stop_lines.select(F.col("line").alias("word")).dropna()
    removed_counts = size_aware_join(
        vocabulary(left, right), entries, ["word"], "left_semi"
    )
    return (
        entries.groupBy("word")
        .agg(F.count("*").alias("n_listed"), is_word(F.col("word")).alias("usable"))
        .join(removed_counts, "word", "left")
        .fillna({"n_left": 0, "n_right": 0})
        .withColumnRenamed("word", "entry")
    )


def find_stopword_candidates(
    left: DataFrame,
    right: DataFrame,
    stopwords: DataFrame | None = None,
    min_percent: int = 5,
) -> DataFrame:
    """Return ``(word, pages_left, pages_right)`` for non-stopwords with high document frequency.

    A word qualifies if it appears on at least ``min_percent`` percent of the pages of each corpus.
    """
    left = left.dropna(subset="page")
    right = right.dropna(subset="page")
    page_counts = (
        vocabulary(left, right, stopwords, by=["page"])
        .groupBy("word")
        .agg(
            F.count_if(F.col("n_left") > 0).alias("pages_left"),
            F.count_if(F.col("n_right") > 0).alias("pages_right"),
        )
    )
    for corpus, n_pages in ((left, F.col("pages_left")), (right, F.col("pages_right"))):
        total_pages = corpus.select(F.count_distinct("page")).scalar()
        page_counts = page_counts.filter(
            (n_pages > 0) & (n_pages * 100 >= total_pages * min_percent)
        )
    return page_counts
