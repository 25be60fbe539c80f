"""Queries that replay full tables through the streaming jobs, restarting between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lexigraph.functions.arrays import join_with_spaces
from lexigraph.sources.tables import Tables
from lexigraph.streaming.bursts import LinkBurstsJob
from lexigraph.streaming.confirmations import ConfirmedSightingsJob
from lexigraph.streaming.job import StreamJob
from lexigraph.streaming.recrawls import RankRefreshJob, latest_adjacency_job
from lexigraph.streaming.replay import replay
from lexigraph.streaming.sighting_log import SightingLogJob
from lexigraph.streaming.sightings import NewInlinksJob, hourly_inlinks_job
from lexigraph.streaming.silences import InactivePagesJob
from lexigraph.streaming.words import (
    common_words_job,
    daily_common_words_job,
    first_shared_job,
)


def stream_common_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words common to two streaming corpora."""
    return _replay_corpora(common_words_job, Tables(spark, folder))


def stream_daily_common_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the common words per day, including late lines and deduplicating redeliveries."""
    return _replay_corpora(daily_common_words_job, Tables(spark, folder))


def stream_first_shared(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time at which each word first became common to both corpora."""
    return _replay_corpora(first_shared_job, Tables(spark, folder))


def stream_latest_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest adjacency list for each page from out-of-order fetches."""
    latest_df = replay(
        latest_adjacency_job, Tables(spark, folder).read("recrawl_lines")
    )
    return latest_df.withColumn("links", join_with_spaces("links"))


def stream_hourly_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the inlinks observed per page and hour, for detecting link bursts."""
    return replay(hourly_inlinks_job, Tables(spark, folder).read("link_pairs"))


def stream_new_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Return pages with inlinks missing from the stored state, and their sources' total rank."""
    tables = Tables(spark, folder)
    return replay(
        partial(NewInlinksJob, state=tables.rank_state()), tables.read("link_pairs")
    )


def stream_pagerank_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranking published after all recrawl updates are applied to the graph."""
    tables = Tables(spark, folder)
    job_factory = partial(RankRefreshJob, adjacency=tables.adjacency())
    return replay(job_factory, tables.read("recrawl_lines"))


def stream_sighting_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sighting once, as logged (append-only) or rejected as late or invalid."""
    return replay(
        SightingLogJob, Tables(spark, folder).read("link_pairs"), ordered_by="pair_id"
    )


def stream_link_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the link bursts for each page. Late sightings can extend or merge bursts."""
    return replay(LinkBurstsJob, Tables(spark, folder).read("link_pairs"))


def stream_confirmed_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether a fetch of the source page confirms each link sighting within 24 hours."""
    tables = Tables(spark, folder)
    return replay(
        ConfirmedSightingsJob, tables.read("link_pairs"), tables.read("recrawl_lines")
    )


def stream_silent_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each gap of more than a week in which a live page was not fetched."""
    return replay(InactivePagesJob, Tables(spark, folder).read("recrawl_lines"))


def _replay_corpora(job_factory: Callable[..., StreamJob], tables: Tables) -> DataFrame:
    left, right, stopwords = tables.comparison()
    return replay(partial(job_factory, stopwords=stopwords), left, right)
