"""Word overlap across any number of corpora, given as ``(source, text)`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.words.tokens import tokenize
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.ordering import numbered
from lexigraph.plans.skew import size_aware_join

TILE_WIDTH = 32


def find_words_in_all_sources(documents: DataFrame) -> DataFrame:
    """Return ``(word, n, n_total)``, the minimum and total count of each word in every source."""
    documents = documents.dropna(subset="source")
    n_sources = documents.select(F.count_distinct("source")).scalar()
    return (
        _count_words_by_source(documents)
        .groupBy("word")
        .agg(
            F.min("n").alias("n"),
            F.sum("n").alias("n_total"),
            F.count("*").alias("n_sources"),
        )
        .filter(F.col("n_sources") == n_sources)
        .drop("n_sources")
    )


def compute_overlap_matrix(documents: DataFrame) -> DataFrame:
    """Return ``(source_a, source_b, words_shared, tokens_shared)`` for every pair of sources.

    ``source_a`` precedes ``source_b`` in byte order. The matrix is aggregated in tiles: a word's
    counts for up to ``TILE_WIDTH`` sources are pivoted into one row, and each source containing the
    word contributes its pairwise minimum with every column of that row. Source pairs are exploded
    into rows only in the result, never per word.
    """
    documents = documents.dropna(subset="source").select("source", "text")
    sources = checkpoint(
        numbered(documents.select("source").distinct(), ["source"], "number")
    )
    width = min(TILE_WIDTH, max(sources.count(), 1))
    lane_cols = [f"lane_{lane}" for lane in range(width)]
    source_id, n = F.col("number"), F.col("n")
    tile = F.floor((source_id - 1) / width)
    lane = (source_id - 1) % width

    # Add a zero-count empty word to every source so that pairs with no overlap also get a cell.
    counts = checkpoint(
        size_aware_join(_count_words_by_source(documents), sources, ["source"])
        .select("number", "word", "n")
        .union(sources.select("number", F.lit(""), F.lit(0)))
    )
    tiles = counts.groupBy("word", tile.alias("tile")).agg(
        *(
            F.sum(F.when(lane == i, n).otherwise(0)).alias(name)
            for i, name in enumerate(lane_cols)
        )
    )
    cells = [
        F.struct(
            (F.col("tile") * width + i + 1).alias("other"),
            F.count_if(F.col(name) > 0).alias("words_shared"),
            F.sum(F.least(n, name)).alias("tokens_shared"),
        )
        for i, name in enumerate(lane_cols)
    ]
    return (
        counts.join(tiles, "word")
        .filter(tile <= F.col("tile"))
        .groupBy("number", "tile")
        .agg(F.array(*cells).alias("cells"))
        .select("number", F.inline("cells"))
        .filter(source_id < F.col("other"))
        .join(sources.toDF("source_a", "number"), "number")
        .join(sources.toDF("source_b", "other"), "other")
        .select("source_a", "source_b", "words_shared", "tokens_shared")
    )


def _count_words_by_source(documents: DataFrame) -> DataFrame:
    return tokenize(documents).groupBy("source", "word").agg(F.count("*").alias("n"))
