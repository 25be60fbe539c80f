"""Point-in-time operators that match lines and link sightings to the fetch history of their pages.

A fetch has the schema ``(change_id, fetched_at, gone, page, links)``, and a sighting has the schema
``(pair_id, seen_at, src, dst)``. Redelivered rows are deduplicated, and fetches and sightings with
a null timestamp are dropped.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.temporal.as_of import as_of_join
from lexigraph.operators.temporal.ranges import count_between, range_join
from lexigraph.operators.temporal.sessions import sessions
from lexigraph.operators.temporal.ticks import add_duration
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.skew import size_aware_join

BURST_GAP = timedelta(minutes=30)
CHECK_PERIOD = timedelta(hours=24)

_LINK_KEYS = ["src", "dst"]
_PERIOD_COLUMNS = ["valid_from", "valid_to"]


def get_active_links() -> Column:
    """Return the links of a fetch, or an empty array if the page is marked ``gone``."""
    return F.when(F.col("gone"), F.array()).otherwise(F.col("links"))


def get_timestamped_sightings(sightings: DataFrame) -> DataFrame:
    """Return the distinct ``(pair_id, seen_at, src, dst)`` rows with a non-null timestamp."""
    return (
        sightings.select("pair_id", "seen_at", *_LINK_KEYS)
        .dropna(subset="seen_at")
        .distinct()
    )


def join_fetch_as_of(df: DataFrame, fetches: DataFrame, time_col: str) -> DataFrame:
    """Add ``(state, change_id, fetched_at, n_links)`` from the latest fetch as of ``time_col``.

    The join key is ``page``, and the highest ``change_id`` breaks timestamp ties. ``state`` is
    ``live`` or ``gone``. If no fetch matches, it is ``unknown`` and the other columns are null.
    """
    versions = fetches.select(
        "page",
        F.when(F.col("gone"), "gone").otherwise("live").alias("state"),
        "change_id",
        "fetched_at",
        F.size(get_active_links()).cast("long").alias("n_links"),
    )
    joined = as_of_join(
        df, versions, ["page"], time_col, "fetched_at", ties=["change_id"]
    )
    return joined.fillna({"state": "unknown"})


def count_sightings_per_period(sightings: DataFrame, periods: DataFrame) -> DataFrame:
    """Count the sightings of each link within each of its validity periods.

    Returns one ``(src, dst, valid_from, valid_to, n_sightings, first_seen_at, last_seen_at)`` row
    per period. ``first_seen_at`` and ``last_seen_at`` are null for a period with no sightings.
    """
    periods = checkpoint(periods.select(*_LINK_KEYS, *_PERIOD_COLUMNS))
    period_stats = (
        range_join(
            checkpoint(get_timestamped_sightings(sightings)),
            periods,
            _LINK_KEYS,
            "seen_at",
            *_PERIOD_COLUMNS
        )
        .groupBy(*_LINK_KEYS, "valid_from")
        .agg(
            F.count("*").alias("n_sightings"),
            F.min("seen_at").alias("first_seen_at"),
            F.max("seen_at").alias("last_seen_at"),
        )
    )
    return periods.join(period_stats, [*_LINK_KEYS, "valid_from"], "left").fillna(
        {"n_sightings": 0}
    )


def find_out_of_period_sightings(sightings: DataFrame, periods: DataFrame) -> DataFrame:
    """Return ``(pair_id, seen_at, src, dst, place)`` for sightings outside all validity periods.

    Only links with at least one period are considered. ``place`` is ``before`` the first period
    (indicating crawl lag), ``after`` the last (e.g. from a stale copy), or ``between`` two periods.
    """
    periods = checkpoint(periods.select(*_LINK_KEYS, *_PERIOD_COLUMNS))
    start_aggs = F.min("valid_from").alias("first_start"), F.max("valid_from").alias(
        "last_start"
    )
    known_links = checkpoint(periods.groupBy(*_LINK_KEYS).agg(*start_aggs))
    known_sightings = size_aware_join(
        get_timestamped_sightings(sightings), known_links, _LINK_KEYS
    )
    position = (
        F.when(F.col("seen_at") < F.col("first_start"), "before")
        .when(F.col("seen_at") > F.col("last_start"), "after")
        .otherwise("between")
    )
    unmatched = range_join(
        known_sightings,
        periods,
        _LINK_KEYS,
        "seen_at",
        *_PERIOD_COLUMNS,
        how="left_anti"
    )
    return unmatched.select("pair_id", "seen_at", *_LINK_KEYS, position.alias("place"))


def find_link_bursts(sightings: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize sightings by target page into ``(page, started_at, ended_at, n_sightings)``.

    Consecutive sightings at most ``gap`` apart belong to the same burst.
    """
    events = get_timestamped_sightings(sightings).withColumnRenamed("dst", "page")
    return sessions(events, ["page"], "seen_at", gap).withColumnRenamed(
        "n_events", "n_sightings"
    )


def verify_sightings(
    sightings: DataFrame, fetches: DataFrame, period: timedelta = CHECK_PERIOD
) -> DataFrame:
    """Return ``(pair_id, seen_at, src, dst, status, n_checks, confirmed_at)`` for every sighting.

    A check is a fetch of ``src`` between ``seen_at`` and ``seen_at + period``, inclusive. A
    sighting is ``confirmed`` by the first check that contains the link, ``refuted`` if no check
    does, and ``unchecked`` if there are no checks. Sighting-check pairs are never materialized, so
    this scales to pages with very many of both.
    """
    checks = fetches.select(
        F.col("page").alias("src"), "change_id", "fetched_at"
    ).distinct()
    fetched_links = fetches.select(
        "page", F.explode(F.array_distinct(get_active_links())), "fetched_at"
    )
    check_windows = get_timestamped_sightings(sightings).withColumn(
        "until", add_duration("seen_at", period)
    )
    check_counts = count_between(
        check_windows, checks, ["src"], "seen_at", "until", "fetched_at", "n_checks"
    )
    status = (
        F.when(F.col("confirmed_at").isNotNull(), "confirmed")
        .when(F.col("n_checks") == 0, "unchecked")
        .otherwise("refuted")
    )
    return as_of_join(
        check_counts,
        fetched_links.toDF(*_LINK_KEYS, "confirmed_at"),
        _LINK_KEYS,
        "seen_at",
        "confirmed_at",
        forward=True,
        tolerance=period,
    ).select(
        "pair_id",
        "seen_at",
        *_LINK_KEYS,
        status.alias("status"),
        "n_checks",
        "confirmed_at"
    )
