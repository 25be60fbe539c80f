"""Build, store and query the inverted index of a corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.operators.pages import count_page_words
from lexigraph.plans import skew
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.skew import choose_join_strategy
from lexigraph.sources.folders import require_new_outputs

_SCHEMA = "word string, page string, n long, n_pages long, weight double"


def postings(corpus: DataFrame, stopwords: DataFrame | None = None) -> DataFrame:
    """Return ``(word, page, n, n_pages, weight)`` for every word on every page.

    ``n`` is the term frequency and ``n_pages`` is the document frequency. ``weight`` is the TF-IDF
    score ``n * ln(P / n_pages)``, where P is the number of pages with at least one word.

    Rows are sorted by word and page, and are shuffled only for that sort: document frequency is
    computed within each range partition. Only hot words, which may span partitions, are
    pre-aggregated.
    """
    counts = count_page_words(corpus, stopwords)
    total_pages = counts.select("page").distinct().count()
    hot_words = checkpoint(
        counts.groupBy("word").count().filter(F.col("count") > skew.ROWS_PER_SALT)
    )
    word_window = (
        Window.partitionBy("word", "part")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    tf_idf = F.col("n") * F.log(total_pages / F.col("n_pages"))
    return (
        choose_join_strategy(hot_words)(
            counts, hot_words, ["word"], "left", sizes=hot_words
        )
        .withColumn("part", F.when(F.col("count").isNotNull(), F.col("page")))
        .repartitionByRange("word", "part")
        .withColumn("n_pages", F.coalesce("count", F.count("*").over(word_window)))
        .sortWithinPartitions("word", "part", "page")
        .select("word", "page", "n", "n_pages", tf_idf.alias("weight"))
    )


def build_word_index(corpus: DataFrame, stopwords: DataFrame | None, path: str) -> None:
    """Write the ``postings`` to a new Parquet folder, sorted by word and page.

    Each file covers one key range, so lookups skip the other files. A hot word can span several.
    """
    require_new_outputs(corpus.sparkSession, path)
    postings(corpus, stopwords).write.parquet(path)


def read_word_index(
    spark: SparkSession, path: str, words: Sequence[str] | None = None
) -> DataFrame:
    """Read the stored postings, optionally filtered to the given words."""
    index = spark.read.schema(_SCHEMA).parquet(path)
    return index if words is None else index.filter(F.col("word").isin(*words))
