"""Tokenization and stopword removal."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import with_pushdown_barrier, drop_first
from lexigraph.functions.text import folded, split_words
from lexigraph.plans.skew import size_aware_join

LEFT, RIGHT = "left", "right"


def tag_union(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both inputs, prepending a ``side`` column set to ``'left'`` or ``'right'``."""
    return left.select(F.lit(LEFT).alias("side"), "*").unionByName(
        right.select(F.lit(RIGHT).alias("side"), "*"), allowMissingColumns=True
    )


def aggregate_per_side(
    agg_func: Callable[[Column], Column], value: Column
) -> list[Column]:
    """Return columns ``left`` and ``right`` that aggregate ``value`` over each side's rows."""
    return [
        agg_func(F.when(F.col("side") == side, value)).alias(side)
        for side in (LEFT, RIGHT)
    ]


def tokenize(lines: DataFrame, column: str = "text") -> DataFrame:
    """Explode the text column into one row per token, replacing it with ``word``."""
    other_cols = [name for name in lines.columns if name != column]
    return lines.select(*other_cols, F.explode(split_words(column)).alias("word"))


def remove_stopwords(
    df: DataFrame, stopwords: DataFrame | None, column: str = "word"
) -> DataFrame:
    """Drop rows that exactly match a stopword: ``the`` removes neither ``The`` nor ``the,``."""
    if stopwords is None:
        return df
    stopword_keys = stopwords.select(F.col("word").alias(column))
    return size_aware_join(df, stopword_keys, [column], "left_anti").select(*df.columns)


def normalize_words(df: DataFrame) -> DataFrame:
    """Normalize the ``word`` column and drop rows whose word is only punctuation."""
    return df.withColumn("word", with_pushdown_barrier(folded("word"))).filter(
        F.col("word") != ""
    )


def remove_normalized_stopwords(
    df: DataFrame, stopwords: DataFrame | None
) -> DataFrame:
    """Remove stopwords from normalized words, normalizing the stopword list the same way."""
    return df if stopwords is None else remove_stopwords(df, normalize_words(stopwords))


def tokenize_sides(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Tokenize both corpora and return ``(side, ..., word)`` for every non-stopword token."""
    return remove_stopwords(tokenize(tag_union(left, right)), stopwords)


def build_word_sequences(lines: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    """Replace ``text`` with an ordered ``words`` array without stopwords and a ``copies`` weight.

    Identical lines are deduplicated and counted in ``copies``, and lines with no words are dropped.
    Stopwords are removed with a join and the word order is then restored, so the list can be any
    size. Deduplication and reassembly share one key, so no tokens are shuffled when the list is
    broadcast.
    """
    other_cols = [name for name in lines.columns if name != "text"]
    tokens = (
        lines.withColumn("digest", F.unhex(F.sha2("text", 256)))
        .groupBy(*other_cols, "digest")
        .agg(F.count("*").alias("copies"), F.first("text").alias("text"))
        .select(
            *other_cols,
            "digest",
            "copies",
            F.posexplode(split_words("text")).alias("place", "word")
        )
    )
    return (
        remove_stopwords(tokens, stopwords)
        .groupBy(*other_cols, "digest", "copies")
        .agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("placed"))
        .select(*other_cols, F.col("placed.word").alias("words"), "copies")
    )


def explode_bigrams(sequences: DataFrame) -> DataFrame:
    """Explode ``words`` into ``(first_word, second_word)`` rows, pairing the last word with null."""
    other_cols = [name for name in sequences.columns if name != "words"]
    bigrams = F.inline(F.arrays_zip("words", drop_first("words", 1))).alias(
        "first_word", "second_word"
    )
    return sequences.select(*other_cols, bigrams)
