"""Session windows over a stream of link sightings that may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.links.timelines import BURST_GAP
from lexigraph.operators.temporal.sessions import sessions
from lexigraph.operators.temporal.ticks import add_duration
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.skew import size_aware_join
from lexigraph.sources.lines import filter_accepted
from lexigraph.sources.link_files import parse_sightings
from lexigraph.streaming.copies import deduplicate_stream
from lexigraph.streaming.job import TableUpsertJob

_BURST_SCHEMA = "page string, started_at timestamp, ended_at timestamp, n_events long"
_KEY_COLUMNS = ["page", "started_at"]


class LinkBurstsJob(TableUpsertJob):
    """Maintains ``(page, started_at, ended_at, n_sightings)``, as defined by ``find_link_bursts``.

    A late sighting may move the start of a stored burst or merge two bursts. A superseded burst is
    overwritten with a tombstone (a count of 0) in the same table version.
    """

    def __init__(
        self, sightings: DataFrame, folder: str, gap: timedelta = BURST_GAP
    ) -> None:
        valid_sightings = filter_accepted(parse_sightings(sightings)).dropna(
            subset="seen_at"
        )
        events = valid_sightings.select(
            "pair_id", "seen_at", F.col("dst").alias("page")
        )
        super().__init__(
            deduplicate_stream(events, "pair_id"), folder, _KEY_COLUMNS, _BURST_SCHEMA
        )
        self._gap = gap

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge the batch with its pages' stored bursts that end at most ``gap`` before it."""
        events = checkpoint(batch)
        earliest = checkpoint(
            events.groupBy("page").agg(F.min("seen_at").alias("earliest"))
        )
        candidates = checkpoint(
            size_aware_join(
                self.table.read(before=batch_id).filter("n_events > 0"),
                earliest,
                ["page"],
            )
            .filter(add_duration("ended_at", self._gap) >= F.col("earliest"))
            .drop("earliest")
        )
        merged = checkpoint(
            sessions(events, ["page"], "seen_at", self._gap, earlier=candidates)
        )
        tombstones = candidates.join(merged, _KEY_COLUMNS, "left_anti").withColumn(
            "n_events", F.lit(0)
        )
        return merged.join(
            candidates, [*_KEY_COLUMNS, "n_events"], "left_anti"
        ).unionByName(tombstones)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .filter("n_events > 0")
            .withColumnRenamed("n_events", "n_sightings")
        )
