"""The common-words job and its standalone count and sort stages."""

from pyspark.sql import DataFrame, SparkSession

from lexigraph.operators.words.common import intersect_counts, vocabulary
from lexigraph.plans.lineage import checkpoint
from lexigraph.sources.folders import require_new_outputs
from lexigraph.sources.lines import Paths, read_lines
from lexigraph.sources.ranked_files import with_scan_order, write_ranked
from lexigraph.sources.word_files import read_counts, read_stopwords, write_counts


def count_common_words(
    spark: SparkSession,
    left: Paths,
    right: Paths,
    stop_list: Paths | None,
    counts_folder: str,
) -> DataFrame:
    """Write ``word TAB n`` for words in both corpora; return ``(word, n_left, n_right, n)``."""
    return store_common_counts(
        *_read_inputs(spark, left, right, stop_list), counts_folder
    )


def store_common_counts(
    left: DataFrame, right: DataFrame, stopwords: DataFrame | None, counts_folder: str
) -> DataFrame:
    """Like ``count_common_words``, but take the corpora and stopwords as DataFrames."""
    require_new_outputs(left.sparkSession, counts_folder)
    counts = checkpoint(intersect_counts(vocabulary(left, right, stopwords)))
    write_counts(counts, counts_folder)
    return counts


def sort_counts(
    spark: SparkSession,
    counts: Paths,
    ranked_folder: str,
    quarantine: str | None = None,
) -> None:
    """Sort count files into a single ``n TAB word`` ranking, without merging duplicates.

    Invalid lines go to the ``quarantine`` folder, or fail the job if none is given.
    """
    require_new_outputs(spark, ranked_folder, quarantine)
    counts_df = read_counts(spark, counts, quarantine).select("n", "word")
    write_ranked(with_scan_order(counts_df), ranked_folder)


def run_common_words(
    spark: SparkSession,
    left: Paths,
    right: Paths,
    stop_list: Paths | None,
    counts_folder: str,
    ranked_folder: str,
) -> None:
    """Count and sort common words. If the sort fails, run ``sort_counts`` on the stored counts."""
    require_new_outputs(spark, counts_folder, ranked_folder)
    counts = intersect_counts(vocabulary(*_read_inputs(spark, left, right, stop_list)))
    write_counts(counts, counts_folder)
    sort_counts(spark, counts_folder, ranked_folder)


def _read_inputs(
    spark: SparkSession, left: Paths, right: Paths, stop_list: Paths | None
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    corpora = read_lines(spark, left), read_lines(spark, right)
    stopwords = None if stop_list is None else read_stopwords(spark, stop_list)
    return *corpora, stopwords
