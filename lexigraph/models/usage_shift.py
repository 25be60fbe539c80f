"""Find shared words that two corpora use in different contexts.

Each shared word gets one vector of context words per corpus, weighted by positive pointwise mutual
information (Levy and Goldberg, 2014). The dimensions are the joint vocabulary, so the vectors can
be compared without alignment, and a context that occurs in only one corpus keeps its full weight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import stack_rows
from lexigraph.operators.words.common import side_counts
from lexigraph.operators.words.tokens import (
    LEFT,
    RIGHT,
    explode_bigrams,
    tag_union,
    build_word_sequences,
)
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.skew import partial_broadcast_join

# Shrinks a word's shift towards 0, as if it had this many extra co-occurrences with no difference.
PRIOR_COOCCURRENCES = 20


def build_word_vectors(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Build sparse co-occurrence vectors for all words that occur in both corpora.

    Returns one row per ``word`` and ``context``, which is any other word adjacent to it. ``n_left``
    and ``n_right`` are the observed co-occurrence counts, ``chance_left`` and ``chance_right`` the
    expected counts under independence, and ``word_left`` and ``word_right`` the word's marginal
    totals. Every word also has a row with a null context and zero counts. Lines are deduplicated so
    that boilerplate does not bias the counts.
    """
    lines = build_word_sequences(
        tag_union(left, right).select("side", "text"), stopwords
    )
    # Count each unordered pair once. A word with no distinct neighbour is paired with null.
    words = F.col("first_word"), F.col("second_word")
    pair_cols = {
        "one": F.least(*words),
        "other": F.when(words[0] != words[1], F.greatest(*words)),
    }
    pairs = checkpoint(
        side_counts(explode_bigrams(lines).withColumns(pair_cols), list(pair_cols))
    )
    both_directions = stack_rows(("one", "other"), ("other", "one")).alias(
        "word", "context"
    )
    cooccurrences = pairs.select(both_directions, "n_left", "n_right").dropna(
        subset="word"
    )
    has_context = F.col("context").isNotNull()
    count_cols = ("n_left", "n_right")
    marginals = checkpoint(
        cooccurrences.groupBy("word").agg(
            *(
                F.sum(F.when(has_context, F.col(name)).otherwise(0)).alias(name)
                for name in count_cols
            ),
            ((F.max("n_left") > 0) & (F.max("n_right") > 0)).alias("shared"),
        )
    )
    totals = marginals.groupBy().sum(*count_cols).first()
    word_totals = (
        marginals.filter("shared")
        .drop("shared")
        .toDF("word", "word_left", "word_right")
    )
    context_totals = marginals.drop("shared").toDF(
        "context", "context_left", "context_right"
    )
    cooccurrences = cooccurrences.filter(has_context)
    for key, key_totals in (("context", context_totals), ("word", word_totals)):
        cooccurrences = partial_broadcast_join(
            cooccurrences,
            key_totals,
            [key],
            F.col(f"{key}_left") + F.col(f"{key}_right"),
        )
    null_context_rows = word_totals.withColumns(dict.fromkeys(count_cols, F.lit(0)))
    cooccurrences = cooccurrences.unionByName(
        null_context_rows, allowMissingColumns=True
    )
    expected_counts = [
        (F.col(f"word_{side}") / (total or 1) * F.col(f"context_{side}")).alias(
            f"chance_{side}"
        )
        for side, total in zip((LEFT, RIGHT), totals, strict=True)
    ]
    return cooccurrences.select(
        "word",
        "context",
        "n_left",
        "n_right",
        *expected_counts,
        "word_left",
        "word_right",
    )


def compute_usage_shift(vectors: DataFrame) -> DataFrame:
    """Return ``(word, shift, cosine, n_contexts, left_context, right_context)``, largest shift first.

    ``cosine`` is the similarity of the word's two vectors. It is low for any rare word, so rows are
    sorted by ``shift``, which measures how well the context predicts the corpus: the chi-squared
    statistic minus its expected value from sampling noise, divided by its maximum. It is near 0 for
    identical usage and for rare words, and near 1 if the corpora share no context. ``left_context``
    and ``right_context`` are the contexts most over-represented in each corpus.
    """
    pair_total = F.col("n_left") + F.col("n_right")
    # Probability that a co-occurrence comes from the left corpus if usage is identical.
    p_left = F.try_divide("word_left", F.col("word_left") + F.col("word_right"))
    z_score = F.try_divide(
        F.col("n_left") - pair_total * p_left,
        F.sqrt(pair_total * p_left * (1 - p_left)),
    )
    normalizer = F.sum(pair_total) - F.count("context") + PRIOR_COOCCURRENCES
    score_cols = {"lean": z_score, "x": _compute_ppmi(LEFT), "y": _compute_ppmi(RIGHT)}
    z_score, x, y = map(F.col, score_cols)
    return (
        vectors.withColumns(score_cols)
        .groupBy("word")
        .agg(
            (F.sum(z_score * z_score - 1) / normalizer).alias("shift"),
            F.try_divide(F.sum(x * y), F.sqrt(F.sum(x * x) * F.sum(y * y))).alias(
                "cosine"
            ),
            F.count("context").alias("n_contexts"),
            F.max(F.when(z_score > 0, F.struct(z_score, "context"))).context.alias(
                "left_context"
            ),
            F.min(F.when(z_score < 0, F.struct(z_score, "context"))).context.alias(
                "right_context"
            ),
        )
        .fillna({"shift": 0.0, "cosine": 0.0})
        .orderBy(F.desc("shift"), "word")
    )


def _compute_ppmi(side: str) -> Column:
    return F.log(F.greatest(F.try_divide(f"n_{side}", f"chance_{side}"), F.lit(1.0)))
