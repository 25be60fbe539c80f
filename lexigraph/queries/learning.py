"""Queries that train machine learning models and apply them to the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.models.communities import detect_communities
from lexigraph.models.link_prediction import mark_hits, suggest_links
from lexigraph.models.link_spam import score_spam
from lexigraph.models.side_classifier import classify_sides
from lexigraph.models.topics import compare_by_topics, fit_topics
from lexigraph.models.usage_shift import compute_usage_shift, build_word_vectors
from lexigraph.operators.links.reviews import get_latest_verdicts
from lexigraph.operators.words.tokens import LEFT, RIGHT
from lexigraph.sources.tables import Tables

# IDs divisible by this form the holdout set: scored but excluded from training, to measure accuracy.
HOLDOUT_MODULUS = 5


def corpus_side_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each line comes from the left corpus, based on its words."""
    is_holdout = F.col("line_id") % HOLDOUT_MODULUS == 0
    return classify_sides(*Tables(spark, folder).comparison(), is_holdout)


def link_spam_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each page belongs to a link farm."""
    tables = Tables(spark, folder)
    is_holdout = F.col("review_id") % HOLDOUT_MODULUS == 0
    return score_spam(
        tables.adjacency(), get_latest_verdicts(tables.reviews()), is_holdout
    )


def link_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict five new links per page of the stored state and flag those in the current crawl."""
    tables = Tables(spark, folder)
    return mark_hits(suggest_links(tables.rank_state()), tables.adjacency()).drop(
        "chance"
    )


def link_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's link community and that community's top-ranked page."""
    return detect_communities(Tables(spark, folder).adjacency())


def corpus_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a topic model on both corpora and return each topic's share of each corpus."""
    return compare_by_topics(fit_topics(*Tables(spark, folder).comparison()))


def page_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic of each page in either corpus, using the topic IDs of ``corpus_topics``."""
    return fit_topics(*Tables(spark, folder).comparison()).pages


def common_word_usage_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Score all shared words by how much their contexts differ between the corpora."""
    return compute_usage_shift(build_word_vectors(*Tables(spark, folder).comparison()))


def specialist_usage_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Score usage shift in the specialist corpus, where terms that changed domain rank highest."""
    tables = Tables(spark, folder)
    lines = tables.read("corpus_supplement")
    corpora = (
        lines.filter(F.lower("side") == side).select("text") for side in (LEFT, RIGHT)
    )
    return compute_usage_shift(build_word_vectors(*corpora, tables.stopwords()))
