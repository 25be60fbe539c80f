"""Similarity and difference metrics for two corpora."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.times import utc_day
from lexigraph.operators.words.common import vocabulary
from lexigraph.operators.words.tokens import LEFT, RIGHT
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.ordering import expand_range, add_running_total

# Chi-squared critical value for one degree of freedom at the 5% significance level.
SIGNIFICANT_SCORE = 3.84


def compute_similarity(counts: DataFrame) -> DataFrame:
    """Summarize per-side word counts as a single row of similarity metrics.

    The row holds the vocabulary sizes, the overlap, the plain and weighted Jaccard indexes and the
    cosine similarity. A ratio is null when its denominator is zero.
    """
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    words_shared = F.count_if((n_left > 0) & (n_right > 0))
    tokens_shared = F.coalesce(F.sum(F.least(n_left, n_right)), F.lit(0))
    # Cast to double because squared counts overflow 64-bit integers on a large corpus.
    x = n_left.cast("double")
    y = n_right.cast("double")
    return counts.agg(
        F.count_if(n_left > 0).alias("words_left"),
        F.count_if(n_right > 0).alias("words_right"),
        words_shared.alias("words_shared"),
        tokens_shared.alias("tokens_shared"),
        F.try_divide(words_shared, F.count("*")).alias("jaccard"),
        F.try_divide(tokens_shared, F.sum(F.greatest(n_left, n_right))).alias(
            "weighted_jaccard"
        ),
        F.try_divide(F.sum(x * y), F.sqrt(F.sum(x * x) * F.sum(y * y))).alias("cosine"),
    )


def find_distinctive_words(
    counts: DataFrame, min_score: float = SIGNIFICANT_SCORE
) -> DataFrame:
    """Return ``(word, n_left, n_right, side, score)`` for words ``side`` uses significantly more.

    The score is the log-likelihood ratio of Rayson and Garside (2000). The result is empty if
    either corpus is empty.
    """
    counts = checkpoint(counts)
    total_left, total_right = counts.agg(F.sum("n_left"), F.sum("n_right")).first()
    size_left = F.lit(float(total_left or 0))
    size_right = F.lit(float(total_right or 0))
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    pooled_rate = F.try_divide(n_left + n_right, size_left + size_right)

    def llr_term(observed: Column, size: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log(F.try_divide(observed, size * pooled_rate))
        ).otherwise(0.0)

    return counts.select(
        "word",
        n_left,
        n_right,
        F.when(n_left * size_right > n_right * size_left, LEFT)
        .otherwise(RIGHT)
        .alias("side"),
        (2 * (llr_term(n_left, size_left) + llr_term(n_right, size_right))).alias(
            "score"
        ),
    ).filter((size_left > 0) & (size_right > 0) & (F.col("score") >= min_score))


def compute_overlap_growth(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Return the cumulative overlap up to each UTC day as ``(day, words_shared, tokens_shared)``.

    The overlap is summed from per-word daily deltas, so the text is counted once rather than once
    per day. Each window partition holds at most one row per calendar day.
    """
    left, right = (
        corpus.dropna(subset="written_at").select(
            utc_day("written_at").alias("day"), "text"
        )
        for corpus in (left, right)
    )
    word_window = Window.partitionBy("word").orderBy("day")
    cum_left = F.sum("n_left").over(word_window)
    cum_right = F.sum("n_right").over(word_window)
    shared = F.least(cum_left, cum_right)
    prev_shared = F.least(cum_left - F.col("n_left"), cum_right - F.col("n_right"))
    deltas = vocabulary(left, right, stopwords, by=["day"]).select(
        "day",
        ((shared > 0) & (prev_shared == 0)).cast("long").alias("words"),
        (shared - prev_shared).alias("tokens"),
    )
    days = left.union(right).select(
        "day", F.lit(0).alias("words"), F.lit(0).alias("tokens")
    )
    day_window = Window.orderBy("day")
    return (
        deltas.union(days)
        .groupBy("day")
        .agg(F.sum("words").alias("words"), F.sum("tokens").alias("tokens"))
        .select(
            "day",
            F.sum("words").over(day_window).alias("words_shared"),
            F.sum("tokens").over(day_window).alias("tokens_shared"),
        )
    )


def fit_power_law(counts: DataFrame) -> DataFrame:
    """Fit Zipf's law to each side and return ``(side, n_words, intercept, exponent, r_squared)``.

    Fits ``ln(count) = intercept - exponent * ln(rank)`` by least squares over all words, ranked by
    descending count. The fit is null for a side with fewer than two distinct counts. Words with
    equal counts take consecutive ranks, so only the distinct counts need to be sorted.
    """
    histogram = (
        counts.select(F.col("n_left").alias(LEFT), F.col("n_right").alias(RIGHT))
        .unpivot([], [LEFT, RIGHT], "side", "n")
        .filter(F.col("n") > 0)
        .groupBy("side", "n")
        .agg(F.count("*").alias("length"))
    )
    histogram = add_running_total(
        histogram, [F.desc("n")], F.col("length"), "last", within=["side"]
    )
    ranks = expand_range(
        histogram, F.col("last") - F.col("length") + 1, F.col("last"), "place"
    )
    y, x = F.log("n"), F.log("place")
    has_variance = F.min("n") < F.max("n")
    fits = ranks.groupBy("side").agg(
        F.count("*").alias("n_words"),
        F.when(has_variance, F.regr_intercept(y, x)).alias("intercept"),
        F.when(has_variance, -F.regr_slope(y, x)).alias("exponent"),
        F.when(has_variance, F.regr_r2(y, x)).alias("r_squared"),
    )
    sides = counts.sparkSession.range(1).select(
        F.explode(F.lit([LEFT, RIGHT])).alias("side")
    )
    return sides.join(fits, "side", "left").fillna({"n_words": 0})
