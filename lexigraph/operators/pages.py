"""Operators that join page text with links and ranks."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.links.structure import get_distinct_links
from lexigraph.operators.words.tokens import (
    LEFT,
    RIGHT,
    aggregate_per_side,
    remove_stopwords,
    tag_union,
    tokenize,
    build_word_sequences,
)
from lexigraph.plans import skew
from lexigraph.plans.layout import choose_num_partitions
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.ordering import get_top_per_group
from lexigraph.plans.skew import choose_join_strategy, size_aware_join, salted_join

# Approximate number of distinct words per join chunk. Chunking spreads a huge page across tasks.
PIECE_WORDS = 1_000

# Target bytes of text per word-count task. Larger pages are split across several tasks.
COUNTED_BYTES = 8 * 1024 * 1024

_WORD_BYTES = 8


def weight_common_words_by_rank(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None, ranks: DataFrame
) -> DataFrame:
    """Return ``(word, weight)`` for shared words, weighting each occurrence by its page's rank.

    Lines whose page is missing from the ``(page, rank)`` table are dropped.
    """
    lines = size_aware_join(
        tag_union(left, right).dropna(subset="page"), ranks, ["page"]
    )
    weights = (
        tokenize(lines).groupBy("word").agg(*aggregate_per_side(F.sum, F.col("rank")))
    )
    shared = remove_stopwords(weights, stopwords).dropna()
    return shared.select("word", F.least(LEFT, RIGHT).alias("weight"))


def count_page_words(corpus: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    """Return checkpointed ``(page, word, n)`` word counts per page, excluding stop words.

    Lines are much cheaper to shuffle than exploded ``(page, word)`` rows, so they are repartitioned
    by page before tokenizing. Only oversized pages are pre-aggregated before the shuffle.
    """
    lines = corpus.select("page", "text").dropna()
    size = F.sum(F.octet_length("text") + _WORD_BYTES).alias("size")
    sizes = checkpoint(lines.groupBy(F.hash("page").alias("key")).agg(size))
    total_bytes, max_bytes = (
        n or 0 for n in sizes.agg(F.sum("size"), F.max("size")).first()
    )
    n_partitions = choose_num_partitions(
        corpus.sparkSession, total_bytes // _WORD_BYTES
    )
    n_partitions = max(n_partitions, math.ceil(total_bytes / COUNTED_BYTES))
    if max_bytes <= COUNTED_BYTES:
        counts = _count_words(lines.repartition(n_partitions, "page"))
    else:
        skewed_keys = sizes.filter(F.col("size") > COUNTED_BYTES).select("key")
        join = choose_join_strategy(skewed_keys)
        lines = lines.withColumn("key", F.hash("page"))
        counts = _count_words(
            join(lines, skewed_keys, ["key"], "left_anti").repartition(
                n_partitions, "page"
            )
        )
        counts = counts.union(
            _count_words(join(lines, skewed_keys, ["key"], "left_semi"))
        )
    return checkpoint(remove_stopwords(counts, stopwords))


def compute_link_word_overlap(
    corpus: DataFrame, stopwords: DataFrame | None, adjacency: DataFrame
) -> DataFrame:
    """Return ``(src, dst, words_shared, tokens_shared)`` for each link between pages with words.

    The smaller page's bag of words is joined to the larger page's as a single row, and the two are
    intersected. If the larger page spans multiple chunks, the words are exploded and joined
    individually instead. A link therefore costs one lookup per distinct word of its smaller page,
    regardless of the size of the larger one.
    """
    counts = count_page_words(corpus, stopwords)
    sizes = checkpoint(counts.groupBy("page").count())
    long_pages = sizes.filter(F.col("count") > PIECE_WORDS)
    bags = checkpoint(_build_word_bags(counts, long_pages))
    join_sizes = choose_join_strategy(sizes)
    join_bags = choose_join_strategy(bags)
    links = get_distinct_links(adjacency).filter(F.col("src") != F.col("dst"))
    for endpoint in ("src", "dst"):
        links = join_sizes(links, sizes.toDF(endpoint, f"{endpoint}_words"), [endpoint])
    chunk_id = F.explode(
        F.sequence(F.lit(0), _count_pieces(F.least("src_words", "dst_words")) - 1)
    )
    has_long_page = F.greatest("src_words", "dst_words") > PIECE_WORDS
    link_chunks = checkpoint(
        links.withColumn("forward", F.col("src_words") <= F.col("dst_words"))
        .select(*_orient_columns("src", "dst"), "forward", has_long_page, chunk_id)
        .toDF("page", "larger", "forward", "to_long", "piece")
    )
    short_links, long_links = (
        link_chunks.filter(F.col("to_long") == flag).drop("to_long")
        for flag in (False, True)
    )
    short_link_bags, long_link_bags = (
        join_bags(subset, bags.drop("is_long"), ["page", "piece"]).drop("piece")
        for subset in (short_links, long_links)
    )
    short_page_bags = bags.filter(~F.col("is_long")).select("page", "words", "repeats")
    bag_pairs = join_bags(
        short_link_bags,
        short_page_bags.toDF("larger", "host_words", "host_repeats"),
        ["larger"],
        sizes=short_links.groupBy("larger").count(),
    )
    probe_words = long_link_bags.select(
        "page", "larger", "forward", _explode_word_bag()
    ).fillna({"n": 1})
    long_page_words = (
        bags.filter("is_long").select("page", _explode_word_bag()).fillna({"n": 1})
    )
    long_page_words = long_page_words.toDF("larger", "word", "there")
    joined_words = choose_join_strategy(long_page_words)(
        probe_words,
        long_page_words,
        ["larger", "word"],
        "left",
        sizes=_build_hub_lookups(long_links, probe_words),
    )
    return (
        joined_words.groupBy(*_orient_columns("page", "larger"))
        .agg(F.count("there"), F.sum(F.least("n", F.coalesce("there", F.lit(0)))))
        .toDF("src", "dst", "words_shared", "tokens_shared")
        .union(_intersected(bag_pairs))
    )


def search_ranked_pages(
    corpus: DataFrame,
    stopwords: DataFrame | None,
    ranks: DataFrame,
    searches: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return ``(search_id, position, page, rank)`` for the top ``k`` matches of each search.

    ``searches`` has the schema ``(search_id, text)``. A page matches if it contains every search
    term, ignoring stop words. Unranked pages default to rank 0. Searches with the same set of terms
    are evaluated once.
    """
    queries = checkpoint(
        build_word_sequences(searches.select("search_id", "text"), stopwords)
        .select("search_id", F.array_sort(F.array_distinct("words")).alias("words"))
        .withColumn("question", F.unhex(F.sha2(F.concat_ws(" ", "words"), 256)))
    )
    terms = queries.select(
        "question", F.size("words").alias("n_words"), F.explode("words").alias("word")
    ).distinct()
    postings = tokenize(corpus.dropna(subset="page")).select("page", "word").distinct()
    postings = size_aware_join(postings, terms.select("word"), ["word"], "left_semi")
    matches = checkpoint(
        size_aware_join(postings, terms, ["word"])
        .groupBy("question", "n_words", "page")
        .count()
        .filter(F.col("count") == F.col("n_words"))
        .select("question", "page")
    )
    matches = salted_join(matches, ranks, ["page"], "left").fillna({"rank": 0.0})
    top_matches = get_top_per_group(matches, "question", [F.desc("rank"), "page"], k)
    results = salted_join(queries.drop("words"), top_matches, ["question"])
    return results.select("search_id", "position", "page", "rank")


def _count_words(lines: DataFrame) -> DataFrame:
    return tokenize(lines).groupBy("page", "word").agg(F.count("*").alias("n"))


def _build_word_bags(counts: DataFrame, long_pages: DataFrame) -> DataFrame:
    """Return ``(page, piece, is_long, words, repeats)``, with one bag of words per page chunk.

    ``words`` holds the chunk's distinct words, separated by spaces. Words that occur more than once
    on the page come first, and ``repeats`` holds their counts.
    """
    n, vocab_size = F.col("n"), F.col("count")
    chunk_id = F.coalesce(
        F.pmod(F.xxhash64("word"), _count_pieces(vocab_size)), F.lit(0)
    )
    words = F.array_join(F.concat("repeated.word", "single"), " ").alias("words")
    return (
        choose_join_strategy(long_pages)(
            counts, long_pages, ["page"], "left", sizes=long_pages
        )
        .groupBy(
            "page", chunk_id.alias("piece"), vocab_size.isNotNull().alias("is_long")
        )
        .agg(
            F.collect_list(F.when(n > 1, F.struct("word", "n"))).alias("repeated"),
            F.collect_list(F.when(n == 1, F.col("word"))).alias("single"),
        )
        .select("page", "piece", "is_long", words, F.col("repeated.n").alias("repeats"))
    )


def _explode_word_bag() -> Column:
    """Explode a bag of words into ``(word, n)`` rows, where a null ``n`` means a count of 1."""
    return F.inline(F.arrays_zip(F.split("words", " "), "repeats")).alias("word", "n")


def _intersected(bag_pairs: DataFrame) -> DataFrame:
    """Intersect each link's two bags and return its endpoints and shared word and token counts."""

    def build_count_map(words_col: str, repeats_col: str) -> Column:
        return F.map_from_arrays(
            F.slice(words_col, 1, F.size(repeats_col)), repeats_col
        )

    extra_counts = F.map_zip_with(
        build_count_map("words", "repeats"),
        build_count_map("host_words", "host_repeats"),
        lambda _, n1, n2: F.least(F.coalesce(n1, F.lit(1)), F.coalesce(n2, F.lit(1)))
        - 1,
    )
    tokens_shared = F.aggregate(
        F.map_values(extra_counts), F.col("shared"), lambda acc, n: acc + n
    )
    return (
        bag_pairs.withColumns(
            {name: F.split(name, " ") for name in ("words", "host_words")}
        )
        .withColumn(
            "shared", F.size(F.array_intersect("host_words", "words")).cast("long")
        )
        .select(*_orient_columns("page", "larger"), "shared", tokens_shared)
    )


def _orient_columns(first: str, second: str) -> list[Column]:
    """Return the two columns, swapped unless ``forward`` (the link starts at its smaller page)."""
    cols = F.col(first), F.col(second)
    return [
        F.when(F.col("forward"), original).otherwise(swapped)
        for original, swapped in (cols, cols[::-1])
    ]


def _build_hub_lookups(link_chunks: DataFrame, probe_words: DataFrame) -> DataFrame:
    """Return ``(larger, word, count)`` for pages with enough links to produce a hot join key."""
    link_counts = link_chunks.groupBy("larger").count()
    hubs = checkpoint(
        link_counts.filter(F.col("count") > skew.ROWS_PER_SALT).select("larger")
    )
    return (
        size_aware_join(probe_words, hubs, ["larger"], "left_semi")
        .groupBy("larger", "word")
        .count()
    )


def _count_pieces(n_words: Column) -> Column:
    return F.ceil(n_words / PIECE_WORDS)
