"""Unsupervised stemming of a vocabulary by successor variety (Hafer and Weiss, 1974).

The successor variety of a prefix is the number of distinct characters that follow it, counting the
end of a word as one. It decreases along a word and spikes at the boundary between stem and suffix.
No suffix list is needed, so the method works for any language that inflects with suffixes.

The prefix trie is stored as a table of its branching nodes. These are the longest common prefixes
of adjacent words in byte order, so there are fewer nodes than words regardless of word length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.operators.words.common import in_both, vocabulary
from lexigraph.operators.words.tokens import (
    normalize_words,
    remove_normalized_stopwords,
)
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.scans import add_preceding_max
from lexigraph.plans.skew import size_aware_join

MIN_STEM_CHARS = 3


def stems(words: DataFrame, min_chars: int = MIN_STEM_CHARS) -> DataFrame:
    """Add a ``stem`` column to a materialized table with one row per ``word``.

    The stem is the word's longest prefix of at least ``min_chars`` code points that is a peak: its
    successor variety is greater than that of the previous prefix and no less than that of the next
    one. A word without a peak is its own stem.
    """
    if min_chars < 1:
        raise ValueError("a stem has at least one character")
    word = F.col("word")
    length = F.col("length")
    variety = F.col("variety")
    prefix_lengths = _compute_common_prefix_lengths(words.select("word"))
    trie_nodes = checkpoint(
        prefix_lengths.groupBy(F.left(word, length).alias("prefix")).agg(
            (F.count("*") + 1).alias("variety")
        )
    )
    # Stop at the word's deepest branching node, since no other word shares a longer prefix.
    prefixes = (
        prefix_lengths.select(
            F.explode(F.array("previous", word)).alias("word"), length
        )
        .groupBy("word")
        .agg(F.max(length).alias("length"))
        .filter(length >= min_chars)
        .withColumn("length", F.explode(F.sequence(F.lit(min_chars - 1), length)))
        .withColumn("prefix", F.left(word, length))
    )
    prefix_window = Window.partitionBy("word").orderBy(length)
    prev_variety, next_variety = (
        F.coalesce(
            F.max(variety).over(prefix_window.rangeBetween(offset, offset)), F.lit(1)
        )
        for offset in (-1, 1)
    )
    peaks = (
        size_aware_join(prefixes, trie_nodes, ["prefix"])
        .withColumn("is_peak", (variety > prev_variety) & (variety >= next_variety))
        .filter(F.col("is_peak") & (length >= min_chars))
        .groupBy("word")
        .agg(F.max(length).alias("_stem_chars"))
    )
    stem = F.coalesce(F.left(word, "_stem_chars"), word).alias("stem")
    return words.join(peaks, "word", "left").select(*words.columns, stem)


def build_stemmed_vocabulary(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Return ``(word, stem, n_left, n_right)`` for the normalized words of both corpora."""
    sum_aggs = [F.sum(name).alias(name) for name in ("n_left", "n_right")]
    counts = normalize_words(vocabulary(left, right)).groupBy("word").agg(*sum_aggs)
    words = checkpoint(remove_normalized_stopwords(counts, stopwords))
    return stems(words).select("word", "stem", "n_left", "n_right")


def find_common_stems(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Return ``(stem, n_forms, n_left, n_right, n, n_gained)`` for the stems in both corpora.

    ``n`` is the smaller of the stem's two counts, and ``n_gained`` is the part of ``n`` that
    matching on exact word forms would miss.
    """
    min_count = F.least("n_left", "n_right")
    stem_counts = (
        build_stemmed_vocabulary(left, right, stopwords)
        .groupBy("stem")
        .agg(
            F.count("*").alias("n_forms"),
            *(F.sum(name).alias(name) for name in ("n_left", "n_right")),
            F.sum(min_count).alias("by_form"),
        )
    )
    score_cols = {"n": min_count, "n_gained": min_count - F.col("by_form")}
    return in_both(stem_counts).withColumns(score_cols).drop("by_form")


def _compute_common_prefix_lengths(words: DataFrame) -> DataFrame:
    """Return ``(word, previous, length)``: adjacent words in byte order and their LCP length."""
    mismatches = F.zip_with(
        F.split("previous", ""), F.split("word", ""), lambda x, y: ~x.eqNullSafe(y)
    )
    adjacent_pairs = add_preceding_max(
        words, ["word"], F.col("word"), "previous"
    ).dropna()
    length = (F.array_position(mismatches, True) - 1).cast("int")
    return checkpoint(adjacent_pairs.withColumn("length", length))
