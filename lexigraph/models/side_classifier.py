"""Classify which of two corpora a line comes from, using naive Bayes on its distinct words."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.text import split_words
from lexigraph.operators.words.tokens import (
    LEFT,
    RIGHT,
    aggregate_per_side,
    remove_stopwords,
    tag_union,
)
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.skew import size_aware_join

# Smoothing pseudo-count per word, split in proportion to corpus size, to down-weight rare words.
PRIOR_LINES = 20

# Sum log ratios as fixed-point integers so identical texts score the same in any summation order.
_LOG_RATIO_SCALE = 1_000_000


def classify_sides(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None, held_out: Column
) -> DataFrame:
    """Return ``(side, line_id, held_out, p_left)`` for each distinct line with a non-stopword.

    ``held_out`` is a predicate on ``line_id`` that selects lines to score but exclude from
    training. The model is a DataFrame with one row per word, so the vocabulary size needs no cap.
    """
    lines = checkpoint(
        tag_union(left, right).select("side", "line_id", "text").distinct()
    )
    lines = lines.withColumn("held_out", held_out)
    tokens = lines.withColumn(
        "word", F.explode(F.array_distinct(split_words("text")))
    ).drop("text")
    train_count_aggs = aggregate_per_side(F.count_if, ~F.col("held_out"))
    word_counts = checkpoint(
        remove_stopwords(tokens.groupBy("word").agg(*train_count_aggs), stopwords)
    )
    n_left_lines, n_right_lines = lines.agg(*train_count_aggs).first()
    log_odds = (
        math.log((n_left_lines + 1) / (n_right_lines + 1))
        + F.sum("evidence") / _LOG_RATIO_SCALE
    )
    return (
        size_aware_join(tokens, _compute_word_log_ratios(word_counts), ["word"])
        .groupBy("side", "line_id", "held_out")
        .agg((1 / (1 + F.exp(-log_odds))).alias("p_left"))
    )


def _compute_word_log_ratios(word_counts: DataFrame) -> DataFrame:
    """Return ``(word, evidence)``: each word's scaled log-likelihood ratio of left to right."""
    left_total, right_total = (
        total or 1 for total in word_counts.agg(F.sum(LEFT), F.sum(RIGHT)).first()
    )
    prior = PRIOR_LINES / (left_total + right_total)
    ratio = (F.col(LEFT) / left_total + prior) / (F.col(RIGHT) / right_total + prior)
    scaled_log_ratio = F.round(F.log(ratio) * _LOG_RATIO_SCALE).cast("long")
    return word_counts.select("word", scaled_log_ratio.alias("evidence"))
