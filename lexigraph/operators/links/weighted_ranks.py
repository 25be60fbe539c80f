"""PageRank on edge lists weighted by occurrence count, for sightings, sites and words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import stack_rows
from lexigraph.functions.names import extract_site
from lexigraph.operators.links.adjacency import (
    edges,
    explode_page_names,
    one_list_per_page,
)
from lexigraph.operators.links.flow import (
    DAMPING,
    INITIAL_RANK,
    ITERATIONS,
    validate_iterations,
)
from lexigraph.operators.links.graph import build_graph_from_links
from lexigraph.operators.links.sightings import deduplicate_sightings
from lexigraph.operators.links.uniform_ranks import compute_uniform_ranks
from lexigraph.operators.words.tokens import explode_bigrams, build_word_sequences


def compute_weighted_ranks(
    links: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return ``(page, rank)`` for a ``(src, dst, weight)`` edge list.

    A row with a null ``dst`` adds ``src`` as a node without an edge. N is the number of pages.
    Every page starts at rank 1 and distributes its rank in proportion to its edge weights.
    """
    validate_iterations(iterations)
    graph = build_graph_from_links(links)
    return compute_uniform_ranks(
        graph, graph.n_pages, damping, F.lit(INITIAL_RANK), iterations
    ).drop("id")


def compute_sighting_ranks(
    sightings: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return ``(page, rank)``, weighting each link by its number of distinct sightings."""
    links = deduplicate_sightings(sightings).withColumn("weight", F.lit(1))
    return compute_weighted_ranks(links, iterations, damping)


def compute_site_ranks(
    adjacency: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return ``(site, rank)`` for every page's site, based on the retained cross-site links."""
    links = (
        edges(one_list_per_page(adjacency))
        .select(extract_site("src").alias("src"), extract_site("dst").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .union(explode_page_names(adjacency).select(extract_site("page"), F.lit(None)))
        .withColumn("weight", F.lit(1))
    )
    return compute_weighted_ranks(links, iterations, damping).withColumnRenamed(
        "page", "site"
    )


def compute_word_ranks(
    corpus: DataFrame,
    stopwords: DataFrame | None = None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(word, rank)`` using TextRank (Mihalcea and Tarau, 2004) over the whole corpus.

    Two distinct words are linked in both directions if they are adjacent after stop word removal.
    """
    adjacent_word = F.nullif("second_word", "first_word")
    bidirectional_edges = stack_rows(
        ("first_word", adjacent_word), (adjacent_word, "first_word")
    )
    links = (
        explode_bigrams(build_word_sequences(corpus.select("text"), stopwords))
        .select(
            bidirectional_edges.alias("src", "dst"), F.col("copies").alias("weight")
        )
        .dropna(subset="src")
    )
    return compute_weighted_ranks(links, iterations, damping).withColumnRenamed(
        "page", "word"
    )
