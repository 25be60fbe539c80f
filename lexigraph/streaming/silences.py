"""Inactivity alerts for pages that are not recrawled in time, based on event-time timers.

The state is a table of visits, each with the time of its page's next visit. Every visit also acts
as a timer, and the event-time clock is the latest fetch of any page. Spark's built-in timers need a
watermark, which drops late rows; here a fetch corrects the alerts however late it arrives.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.temporal.as_of import as_of_join
from lexigraph.operators.temporal.ticks import duration_to_ticks, add_duration
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.skew import size_aware_join
from lexigraph.sources.keyed_table import KeyedTable
from lexigraph.sources.link_files import parse_adjacency
from lexigraph.streaming.job import TableUpsertJob

INACTIVITY_TIMEOUT = timedelta(hours=168)

_VISIT_SCHEMA = "fetched_at timestamp, page string, change_id long, gone boolean, resumed_at timestamp"
_ALERT_SCHEMA = "page string, fetched_at timestamp, due_at timestamp, resumed_at timestamp, event string"
_KEY_COLUMNS = ["page", "fetched_at"]


class InactivePagesJob(TableUpsertJob):
    """Maintains ``(page, fetched_at, due_at, resumed_at)`` for each inactive period of a live page.

    Fetches are deduplicated to one visit per page and timestamp, keeping the highest ``change_id``.
    Unless the page is ``gone``, its next visit is due ``timeout`` later. An alert is raised once
    the clock passes that deadline without another visit. ``resumed_at`` is the next visit, if any.
    """

    def __init__(
        self, fetches: DataFrame, folder: str, timeout: timedelta = INACTIVITY_TIMEOUT
    ) -> None:
        valid_fetches = parse_adjacency(fetches.dropna(subset="fetched_at")).fillna(
            {"gone": False}
        )
        super().__init__(
            valid_fetches.select(*_KEY_COLUMNS, "change_id", "gone"),
            folder,
            _KEY_COLUMNS,
            _ALERT_SCHEMA,
        )
        # Key by time first, so the scan for expired timers can skip most of each file.
        self._visits = KeyedTable(
            self.spark, f"{folder}/visits", _VISIT_SCHEMA, _KEY_COLUMNS[::-1]
        )
        self._patience = timeout

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the alert changes for visits that this batch updated or made overdue."""
        fetches = checkpoint(batch)
        previous_clock = self._visits.note(before=batch_id).get("clock")
        max_event_time = F.max(F.unix_micros("fetched_at"))
        clock = fetches.agg(F.greatest(max_event_time, F.lit(previous_clock))).first()[
            0
        ]
        updated_visits = checkpoint(self._relinked(fetches, batch_id))
        self._visits.upsert(updated_visits, batch_id, clock=clock)

        is_inactive = self._is_overdue(clock) & ~F.col("gone") & F.col("is_left_alone")
        due_at = add_duration("fetched_at", self._patience)
        has_alert = F.col("alert").isNotNull()
        expired = self._visits.read().filter(
            self._is_overdue(clock) & ~self._is_overdue(previous_clock)
        )
        visits = checkpoint(updated_visits.unionByName(expired).distinct())
        alerts = self.table.read(before=batch_id, only=visits).filter(
            F.col("event") != "withdrawn"
        )
        event = (
            F.when(is_inactive & ~has_alert, "raised")
            .when(has_alert & ~is_inactive, "withdrawn")
            .when(has_alert & (F.col("alert") != F.struct("resumed_at")), "corrected")
        )
        return (
            visits.join(
                alerts.select(*_KEY_COLUMNS, F.struct("resumed_at").alias("alert")),
                _KEY_COLUMNS,
                "left",
            )
            .withColumn(
                "is_left_alone", F.coalesce(F.col("resumed_at") > due_at, F.lit(True))
            )
            .withColumns({"due_at": due_at, "event": event})
            .dropna(subset="event")
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(F.col("event") != "withdrawn").drop("event")

    def events(self, after: int = -1) -> DataFrame:
        """Return the alerts ``raised``, ``corrected`` or ``withdrawn`` in each batch ``version``."""
        return self.table.history(after)

    def _is_overdue(self, clock: int | None) -> Column:
        if clock is None:
            return F.lit(False)
        cutoff = clock - duration_to_ticks(self._patience)
        return F.col("fetched_at") < F.timestamp_micros(F.lit(cutoff))

    def _relinked(self, fetches: DataFrame, batch_id: int) -> DataFrame:
        """Recompute ``resumed_at`` for each fetched page, from its last visit before the batch on."""
        earliest = checkpoint(
            fetches.groupBy("page").agg(F.min("fetched_at").alias("earliest"))
        )
        visits = checkpoint(
            size_aware_join(self._visits.read(before=batch_id), earliest, ["page"])
            .filter(F.coalesce(F.col("resumed_at") > F.col("earliest"), F.lit(True)))
            .select(*fetches.columns)
            .union(fetches)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.max("change_id").alias("change_id"),
                F.max_by("gone", "change_id").alias("gone"),
            )
        )
        visit_times = visits.select("page", F.col("fetched_at").alias("resumed_at"))
        return as_of_join(
            visits,
            visit_times,
            ["page"],
            "fetched_at",
            "resumed_at",
            forward=True,
            strict=True,
        )
