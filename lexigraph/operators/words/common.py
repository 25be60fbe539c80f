"""Find the words common to two corpora, scoring each by the smaller of its two counts.

Both corpora are counted in a single aggregation. With map-side partial aggregation, the one shuffle
carries only each task's distinct words, so a very frequent word costs no more than a rare one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.names import extract_site
from lexigraph.functions.text import split_words
from lexigraph.operators.words.tokens import (
    LEFT,
    RIGHT,
    normalize_words,
    explode_bigrams,
    remove_normalized_stopwords,
    remove_stopwords,
    tag_union,
    tokenize,
)
from lexigraph.plans.ordering import get_top_per_group, get_top_rows


def count_words(corpus: DataFrame) -> DataFrame:
    """Return ``(word, n)`` with the number of occurrences of each word."""
    return tokenize(corpus).groupBy("word").agg(F.count("*").alias("n"))


def side_counts(tagged: DataFrame, keys: Sequence[str] = ("word",)) -> DataFrame:
    """Return ``(*keys, n_left, n_right)`` row counts per side, with 0 for a side with no rows."""
    side = F.col("side")
    return tagged.groupBy(*keys).agg(
        F.count_if(side == LEFT).alias("n_left"),
        F.count_if(side == RIGHT).alias("n_right"),
    )


def in_both(counts: DataFrame) -> DataFrame:
    """Keep the rows with a positive count on both sides."""
    return counts.filter((F.col("n_left") > 0) & (F.col("n_right") > 0))


def intersect_counts(counts: DataFrame) -> DataFrame:
    """Keep the rows with a positive count on both sides and add the smaller count as ``n``."""
    return in_both(counts).withColumn("n", F.least("n_left", "n_right"))


def shared_words(left_tokens: DataFrame, right_tokens: DataFrame) -> DataFrame:
    """Return ``(word, n_left, n_right)`` for the words present in both token tables."""
    return in_both(side_counts(tag_union(left_tokens, right_tokens)))


def common_counts(left_tokens: DataFrame, right_tokens: DataFrame) -> DataFrame:
    """Return the multiset intersection of two token tables as ``(word, n)`` counts."""
    return intersect_counts(shared_words(left_tokens, right_tokens)).select("word", "n")


def vocabulary(
    left: DataFrame,
    right: DataFrame,
    stopwords: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*by, word, n_left, n_right)`` for all words in either corpus except stop words.

    Stop words are removed after aggregation, so individual tokens are never shuffled, regardless of
    the size of the stop word list.
    """
    counts = side_counts(tokenize(tag_union(left, right)), [*by, "word"])
    return remove_stopwords(counts, stopwords)


def rank_words(counts: DataFrame, k: int | None = None) -> DataFrame:
    """Return ``(n, word)`` sorted by count descending, then byte order, limited to ``k`` if set."""
    ranked = counts.select("n", "word").orderBy(F.desc("n"), "word")
    return ranked if k is None else ranked.limit(k)


def common_words(
    left: DataFrame,
    right: DataFrame,
    stopwords: DataFrame | None = None,
    k: int | None = None,
) -> DataFrame:
    """Return ``(n, word)`` for the words in both corpora, by their smaller count descending."""
    return rank_words(intersect_counts(vocabulary(left, right, stopwords)), k)


def find_top_common_words(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None = None, k: int = 20
) -> DataFrame:
    """Return ``(position, n, word)`` for the top ``k`` shared words."""
    shared = intersect_counts(vocabulary(left, right, stopwords)).select("n", "word")
    return get_top_rows(shared, [F.desc("n"), "word"], k)


def find_common_normalized_words(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Return ``(word, n)`` for shared words, ignoring case and surrounding punctuation.

    Raw words are aggregated first, so normalization runs once per distinct spelling rather than
    once per occurrence.
    """
    sums = [F.sum(name).alias(name) for name in ("n_left", "n_right")]
    counts = normalize_words(vocabulary(left, right)).groupBy("word").agg(*sums)
    return intersect_counts(remove_normalized_stopwords(counts, stopwords)).select(
        "word", "n"
    )


def find_common_bigrams(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Return ``(first_word, second_word, n)`` for shared bigrams that contain no stop word."""
    bigram_cols = ["first_word", "second_word"]
    lines = tag_union(left, right).select("side", split_words("text").alias("words"))
    counts = side_counts(explode_bigrams(lines).dropna(), bigram_cols)
    for column in bigram_cols:
        counts = remove_stopwords(counts, stopwords, column)
    return intersect_counts(counts).select(*bigram_cols, "n")


def find_common_words_by_site(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None = None, k: int = 10
) -> DataFrame:
    """Return ``(site, position, word, n)`` for the top ``k`` shared words within each site."""
    left, right = (
        corpus.dropna(subset="page").select(extract_site("page").alias("site"), "text")
        for corpus in (left, right)
    )
    shared = intersect_counts(vocabulary(left, right, stopwords, by=["site"]))
    top_words = get_top_per_group(shared, "site", [F.desc("n"), "word"], k)
    return top_words.select("site", "position", "word", "n")
