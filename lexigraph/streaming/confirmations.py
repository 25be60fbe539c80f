"""A stream-stream interval join of link sightings with the fetches that verify them.

Spark's built-in stream-stream join emits an unmatched row only after the watermark passes it, drops
late data, and joins all rows of a key in one task. Here both sides are stored in tables keyed by
time bucket and page. A sighting is stored immediately with its current status, and is re-verified
whenever a fetch arrives for its page and time range, however late.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.links.timelines import CHECK_PERIOD, verify_sightings
from lexigraph.operators.temporal.ticks import duration_to_ticks
from lexigraph.plans.lineage import checkpoint
from lexigraph.sources.keyed_table import KeyedTable
from lexigraph.sources.lines import filter_accepted
from lexigraph.sources.link_files import parse_adjacency, parse_sightings
from lexigraph.streaming.job import TableUpsertJob

_FETCH_STATE_SCHEMA = (
    "slot long, page string, change_id long, fetched_at timestamp, gone boolean,"
    " links array<string>"
)
_SIGHTING_STATE_SCHEMA = (
    "slot long, pair_id long, seen_at timestamp, src string, dst string,"
    " status string, n_checks long, confirmed_at timestamp"
)
_SIGHTING_COLUMNS = ["pair_id", "seen_at", "src", "dst"]


class ConfirmedSightingsJob(TableUpsertJob):
    """Maintains ``(pair_id, src, dst, status, n_checks, confirmed_at)``; see ``verify_sightings``."""

    def __init__(
        self,
        sightings: DataFrame,
        fetches: DataFrame,
        folder: str,
        period: timedelta = CHECK_PERIOD,
    ) -> None:
        valid_sightings = filter_accepted(parse_sightings(sightings)).dropna(
            subset="seen_at"
        )
        valid_fetches = parse_adjacency(fetches.dropna(subset="fetched_at"))
        events = valid_sightings.select(*_SIGHTING_COLUMNS).unionByName(
            valid_fetches, allowMissingColumns=True
        )
        super().__init__(
            events, folder, ["slot", "src", "pair_id"], _SIGHTING_STATE_SCHEMA
        )
        fetch_keys = ["slot", "page", "change_id"]
        self._fetches = KeyedTable(
            self.spark, f"{folder}/fetches", _FETCH_STATE_SCHEMA, fetch_keys
        )
        self._period = period

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Verify new sightings, and stored ones in range of a new fetch, against all fetches.

        Rows are upserted by key and statuses are recomputed, so duplicates are never counted twice.
        """
        events = checkpoint(batch.distinct())
        new_fetches = events.dropna(subset="fetched_at").withColumn(
            "slot", self._slot("fetched_at")
        )
        self._fetches.upsert(new_fetches, batch_id)
        sighting_buckets = self._slots(new_fetches, "page", "fetched_at", -1).toDF(
            "slot", "src"
        )
        to_verify = checkpoint(
            self.table.read_groups(sighting_buckets, before=batch_id)
            .select(*_SIGHTING_COLUMNS)
            .union(events.select(*_SIGHTING_COLUMNS).dropna(subset="seen_at"))
        )
        fetch_buckets = self._slots(to_verify, "src", "seen_at", 1).toDF("slot", "page")
        candidate_fetches = self._fetches.read_groups(fetch_buckets)
        verified = verify_sightings(
            to_verify, checkpoint(candidate_fetches), self._period
        )
        return verified.withColumn("slot", self._slot("seen_at"))

    def result(self) -> DataFrame:
        return self.table.read().drop("slot", "seen_at")

    def _slot(self, time_col: str) -> Column:
        """Return the time bucket. Times at most one period apart get equal or adjacent buckets."""
        return F.call_function(
            "div", F.unix_micros(time_col), F.lit(duration_to_ticks(self._period) + 1)
        )

    def _slots(
        self, df: DataFrame, page_col: str, time_col: str, offset: int
    ) -> DataFrame:
        buckets = F.explode(
            F.array(self._slot(time_col), self._slot(time_col) + offset)
        )
        return df.select(buckets.alias("slot"), page_col)
