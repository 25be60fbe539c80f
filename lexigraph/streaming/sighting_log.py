"""An immutable, append-only log of link sightings, with a watermark and a table of rejected rows.

Spark's built-in watermark advances only between batches and silently drops late rows. This one
advances with every row, so the log is independent of batch boundaries, and late rows are stored
separately. Sightings are assumed to first arrive in ID order. The state is therefore just the
maximum ID and maximum event time so far, with no per-row state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.temporal.ticks import duration_to_ticks
from lexigraph.plans.lineage import fresh_table, release_tables
from lexigraph.plans.scans import add_preceding_max
from lexigraph.sources.folders import VersionedFolders
from lexigraph.sources.link_files import parse_sightings
from lexigraph.sources.tables import SIGHTING_SCHEMA
from lexigraph.streaming.job import StreamJob

ALLOWED_LATENESS = timedelta(hours=24)

_SIGHTING_COLUMNS = ["pair_id", "seen_at", "src", "dst"]


class SightingLogJob(StreamJob):
    """Appends one folder per batch, committing its rows and the updated state atomically.

    A sighting is ``invalid`` if it has no timestamp or its ``src`` or ``dst`` is not a page name.
    It is ``late`` if a valid sighting with a smaller ID has an event time more than ``lateness``
    after its own. Otherwise it is ``logged``.
    """

    def __init__(
        self, sightings: DataFrame, folder: str, lateness: timedelta = ALLOWED_LATENESS
    ) -> None:
        super().__init__(sightings.select(*_SIGHTING_COLUMNS), folder)
        self._lateness = duration_to_ticks(lateness)
        self._batches = VersionedFolders(self.spark, f"{folder}/batches", "batch")

    def state(self) -> dict[str, int | None]:
        """Return the maximum ID so far and the latest valid event time, in microseconds."""
        latest = self._batches.latest()
        return (
            self._batches.note(latest[1])
            if latest
            else {"last_id": None, "latest_time": None}
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self._batches.complete(after=batch_id - 1):
            return
        last_id, latest_time = (
            F.lit(self.state()[name]) for name in ("last_id", "latest_time")
        )
        event_time = F.when(F.col("reason").isNull(), F.unix_micros("seen_at")).alias(
            "time"
        )
        incoming = fresh_table(
            parse_sightings(batch.distinct()).select(*_SIGHTING_COLUMNS, event_time)
        )
        is_new = F.coalesce(F.col("pair_id") > last_id, F.col("pair_id").isNotNull())
        status = (
            F.when(F.col("time").isNull(), "invalid")
            .when(
                F.greatest("reached", latest_time) - F.col("time") > self._lateness,
                "late",
            )
            .otherwise("logged")
        )
        classified = add_preceding_max(
            incoming.filter(is_new), ["pair_id"], F.col("time"), "reached"
        )
        classified = fresh_table(
            classified.select(*_SIGHTING_COLUMNS, status.alias("status"))
        )
        new_state = incoming.agg(
            F.greatest(F.max("pair_id"), last_id).alias("last_id"),
            F.greatest(F.max(F.when(is_new, F.col("time"))), latest_time).alias(
                "latest_time"
            ),
        )

        def write_batch(path: str) -> None:
            classified.filter(F.col("status") == "logged").write.parquet(f"{path}/log")
            classified.filter(F.col("status") != "logged").write.parquet(
                f"{path}/aside"
            )
            incoming.filter(~is_new).select(*_SIGHTING_COLUMNS).write.parquet(
                f"{path}/repeats"
            )

        self._batches.add(batch_id, write_batch, **new_state.first().asDict())
        release_tables(incoming, classified)

    def log(self) -> DataFrame:
        """Return the logged sightings as immutable ``(pair_id, seen_at, src, dst, status)`` rows."""
        return self._read("log")

    def set_aside(self) -> DataFrame:
        """Return the late and invalid sightings, with the same schema as ``log``."""
        return self._read("aside")

    def result(self) -> DataFrame:
        return self.log().union(self.set_aside())

    def out_of_order(self) -> DataFrame:
        """Audit source ordering: return rows treated as duplicates whose ID was never ingested."""
        duplicates = self._read("repeats").drop("status").distinct()
        return duplicates.join(self.result(), "pair_id", "left_anti")

    def _read(self, subfolder: str) -> DataFrame:
        paths = [
            f"{batch_path}/{subfolder}"
            for batch_path in self._batches.complete().values()
        ]
        return self.spark.read.schema(f"{SIGHTING_SCHEMA}, status string").parquet(
            *paths
        )
