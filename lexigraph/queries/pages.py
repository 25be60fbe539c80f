"""Queries that combine page text with links and ranks."""

from pyspark.sql import DataFrame, SparkSession

from lexigraph.jobs.dated_lines import read_dated_lines, write_dated_lines
from lexigraph.jobs.word_index import build_word_index, read_word_index
from lexigraph.operators import pages
from lexigraph.operators.links.pagerank import page_ranks
from lexigraph.operators.links.rank_reports import get_max_ranks
from lexigraph.operators.links.weighted_ranks import compute_word_ranks
from lexigraph.plans.lineage import new_work_folder
from lexigraph.sources.tables import Tables


def common_words_rank_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shared words, weighting each occurrence by the rank of its page."""
    tables = Tables(spark, folder)
    return pages.weight_common_words_by_rank(
        *tables.comparison(), page_ranks(tables.adjacency())
    )


def word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an inverted index of both corpora, with TF-IDF weights per word and page."""
    left, right, stopwords = Tables(spark, folder).comparison()
    index_path = new_work_folder(spark, "word-index")
    build_word_index(left.union(right), stopwords, index_path)
    return read_word_index(spark, index_path)


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten matching pages for each saved search, by stored rank."""
    tables = Tables(spark, folder)
    left, right, stopwords = tables.comparison()
    ranks = get_max_ranks(tables.rank_state())
    return pages.search_ranked_pages(
        left.union(right), stopwords, ranks, tables.read("search_lines")
    )


def linked_pages_common_words(spark: SparkSession, folder: str) -> DataFrame:
    """Score each link by the word overlap between its source and target pages."""
    tables = Tables(spark, folder)
    left, right, stopwords = tables.comparison()
    return pages.compute_link_word_overlap(
        left.union(right), stopwords, tables.adjacency()
    )


def word_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the words of the left corpus by PageRank over the graph of adjacent words."""
    tables = Tables(spark, folder)
    return compute_word_ranks(tables.read("corpus_left"), tables.stopwords())


def lines_as_of_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an as-of join of each line to its page's latest fetch at that time."""
    tables = Tables(spark, folder)
    output_path = new_work_folder(spark, "dated-lines")
    left, right, _ = tables.comparison()
    write_dated_lines(left, right, tables.fetches(), output_path)
    return read_dated_lines(spark, output_path)
