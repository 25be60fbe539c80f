"""Fuzzy matching of words at edit distance 1, using a deletion neighbourhood index.

Two words differ by a substitution if deleting the same position from both gives the same variant,
and by an insertion if one is a deletion variant of the other (Mor and Fraenkel, 1982). The index is
pre-aggregated by variant, so words that share one, such as all single-character words, are never
joined pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import stack_rows
from lexigraph.operators.words.common import vocabulary
from lexigraph.operators.words.tokens import LEFT, RIGHT
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.skew import size_aware_join

# Variants longer than this are keyed by their SHA-256 hash. Words more than twice this long are
# prefiltered by prefix and suffix.
_KEY_CHARS = 32

# Sentinels used instead of a substitution position: the indexed word is one character longer or
# one character shorter.
_LONGER, _SHORTER = -1, -2


def find_fuzzy_word_matches(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Fuzzy match the words that occur in only one corpus against the words of the other.

    Returns ``(word, side, n_word, n_matches, best_match, n)`` for each word with a match. Words
    match if they differ by one inserted, deleted or substituted code point. ``best_match`` is the
    most frequent match in the other corpus, with ties broken by byte order, and ``n`` is the
    smaller of the two counts. There is no length limit, but the cost is quadratic in the length of
    any word that shares a prefix or suffix with a word on the other side.
    """
    sides = stack_rows(
        (F.lit(LEFT), "n_left", "n_right"), (F.lit(RIGHT), "n_right", "n_left")
    )
    words = checkpoint(
        vocabulary(left, right, stopwords)
        .select("word", sides.alias("side", "n_word", "n_other"))
        .filter(F.col("n_word") > 0)
        .withColumn("id", F.monotonically_increasing_id())
    )
    variants = _generate_deletion_variants(_prune_unmatchable_words(words))
    sort_key = F.struct((-F.col("n_word")).alias("rank"), "word")
    index = (
        _entries(variants, as_rest=_LONGER, as_whole=_SHORTER)
        .groupBy(_get_opposite_side().alias("side"), "rest", "edit")
        .agg(F.count("*").alias("n_matches"), F.min(sort_key).alias("best"))
    )
    # The number of words per entry is bounded by the alphabet size, so this join has no hot key.
    matches = (
        _entries(
            variants.filter(F.col("n_other") == 0), as_rest=_SHORTER, as_whole=_LONGER
        )
        .join(index, ["side", "rest", "edit"])
        .groupBy("id")
        .agg(F.sum("n_matches").alias("n_matches"), F.min("best").alias("best"))
    )
    return words.join(matches, "id").select(
        "word",
        "side",
        "n_word",
        "n_matches",
        F.col("best.word").alias("best_match"),
        F.least("n_word", -F.col("best.rank")).alias("n"),
    )


def _get_opposite_side() -> Column:
    return F.when(F.col("side") == LEFT, RIGHT).otherwise(LEFT)


def _prune_unmatchable_words(words: DataFrame) -> DataFrame:
    """Drop long words that cannot match, since their deletion variants are expensive to generate.

    A single edit preserves a long word's prefix or suffix and changes its length by at most one.
    """
    word = F.col("word")
    length = F.length("word")
    affix_length = F.lit(_KEY_CHARS)
    affixes = words.filter(length >= 2 * _KEY_CHARS).select(
        "id",
        "side",
        length.alias("length"),
        F.explode(
            F.array(F.left(word, affix_length), F.right(word, affix_length))
        ).alias("end"),
    )
    lengths = F.explode(F.sequence(F.col("length") - 1, F.col("length") + 1)).alias(
        "length"
    )
    blocking_keys = checkpoint(
        affixes.select(_get_opposite_side().alias("side"), lengths, "end").distinct()
    )
    candidates = size_aware_join(
        affixes, blocking_keys, blocking_keys.columns, "left_semi"
    )
    long_words = words.filter(length > 2 * _KEY_CHARS).join(
        candidates, "id", "left_semi"
    )
    return words.filter(length <= 2 * _KEY_CHARS).unionByName(checkpoint(long_words))


def _generate_deletion_variants(words: DataFrame) -> DataFrame:
    """Emit each word with the character at each ``place`` deleted, and unchanged at ``place`` 0."""
    word, position = F.col("word"), F.col("place")
    variant = F.concat(F.left(word, position - 1), F.substr(word, position + 1))
    key = F.when(F.length("rest") > _KEY_CHARS, F.sha2("rest", 256)).otherwise(
        F.col("rest")
    )
    return (
        words.withColumn("place", F.explode(F.sequence(F.lit(0), F.length(word))))
        .withColumn("rest", variant)
        .withColumn("rest", key)
    )


def _entries(variants: DataFrame, as_rest: int, as_whole: int) -> DataFrame:
    """Explode variants into index entries by ``edit``, so that two words share at most one entry.

    All deletions within a run of identical characters give the same variant, so only the first is
    indexed under ``as_rest``.
    """
    position = F.col("place")
    previous_char, current_char = (
        F.substr("word", pos, F.lit(1)) for pos in (position - 1, position)
    )
    edits = (
        F.when(position == 0, F.array(F.lit(as_whole)))
        .when((position > 1) & (previous_char == current_char), F.array(position))
        .otherwise(F.array(position, F.lit(as_rest)))
    )
    return variants.withColumn("edit", F.explode(edits))
