"""Single-pass approximate word statistics. Only fixed-size sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.times import utc_day
from lexigraph.operators.words.tokens import (
    LEFT,
    RIGHT,
    aggregate_per_side,
    tokenize_sides,
)
from lexigraph.plans.lineage import checkpoint

# 2**14 HyperLogLog registers give a standard error of 0.8%.
VOCABULARY_SKETCH_BITS = 14

# Sketches from a large scan are pre-aggregated into this many groups before the final merge.
MERGE_GROUPS = 256

# Maximum number of counters supported by Spark's frequent-items sketch.
_MAX_COUNTERS = 1_000_000


def estimate_vocabulary_overlap(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Estimate the distinct word counts of two corpora and their overlap.

    Returns ``(period, words_left, words_right, words_either, words_shared)`` with one row per UTC
    day that has words, plus an ``'all'`` row that merges the daily sketches and also covers undated
    lines. The overlap is derived by inclusion-exclusion.
    """
    left, right = (
        corpus.select(utc_day("written_at").alias("day"), "text")
        for corpus in (left, right)
    )
    sketch_aggs = aggregate_per_side(
        lambda word: F.hll_sketch_agg(word, VOCABULARY_SKETCH_BITS), F.col("word")
    )
    merge_aggs = [F.hll_union_agg(side).alias(side) for side in (LEFT, RIGHT)]
    daily_sketches = checkpoint(
        _assign_merge_groups(tokenize_sides(left, right, stopwords))
        .groupBy("day", "merge_group")
        .agg(*sketch_aggs)
        .groupBy("day")
        .agg(*merge_aggs)
    )
    period_sketches = (
        daily_sketches.dropna(subset="day")
        .select(F.col("day").cast("string").alias("period"), LEFT, RIGHT)
        .union(daily_sketches.agg(F.lit("all"), *merge_aggs))
    )
    n_left = F.hll_sketch_estimate(LEFT)
    n_right = F.hll_sketch_estimate(RIGHT)
    union_estimate = F.hll_sketch_estimate(F.hll_union(LEFT, RIGHT))
    n_either = F.least(F.greatest(union_estimate, n_left, n_right), n_left + n_right)
    return period_sketches.select(
        "period",
        n_left.alias("words_left"),
        n_right.alias("words_right"),
        n_either.alias("words_either"),
        (n_left + n_right - n_either).alias("words_shared"),
    )


def find_frequent_common_words(
    left: DataFrame,
    right: DataFrame,
    stopwords: DataFrame | None = None,
    one_in: int = 5_000,
) -> DataFrame:
    """Find the words that are frequent in both corpora without counting the full vocabulary.

    Returns ``(word, n_estimate, n_tokens)``. With ``threshold = n_tokens / one_in``, every word
    whose smaller count reaches the threshold is reported, no word below half the threshold is, and
    the estimation error is at most a quarter of the threshold. These bounds hold for any input,
    because a frequent-items sketch with c counters has an error below ``3.5 * n_tokens / c``.
    """
    n_counters = 14 * one_in
    if not 0 < n_counters <= _MAX_COUNTERS:
        raise ValueError(
            f"one_in must be between 1 and {_MAX_COUNTERS // 14}, not {one_in}"
        )
    # Fewer than 2 * one_in items can reach half the threshold, so a top-k of that size covers them.
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {2 * one_in})"
    )
    estimates = (
        _assign_merge_groups(tokenize_sides(left, right, stopwords))
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(concat(side, ' ', word), {n_counters})"
            ).alias("sketch"),
            F.count("*").alias("n_tokens"),
        )
        # Group by a constant so that input with no words yields no rows, not an unreadable sketch.
        .groupBy(F.lit("all").alias("whole"))
        .agg(top_items.alias("leaders"), F.sum("n_tokens").alias("n_tokens"))
        .select(F.inline("leaders"), "n_tokens")
    )
    return (
        estimates.filter(F.col("count") >= 0.75 * F.col("n_tokens") / one_in)
        .groupBy(F.substring_index("item", " ", -1).alias("word"), "n_tokens")
        .agg(F.min("count").alias("n_estimate"), F.count("*").alias("n_sides"))
        .filter(F.col("n_sides") == 2)
        .select("word", "n_estimate", "n_tokens")
    )


def _assign_merge_groups(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
