"""A persistent link graph with one row per page, updated incrementally from recrawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators.links.adjacency import one_list_per_page
from lexigraph.operators.links.crawls import get_fetch_order, get_latest_fetches
from lexigraph.plans.lineage import checkpoint
from lexigraph.sources.keyed_table import KeyedTable

_SCHEMA = (
    "page string, links array<string>, crawled boolean,"
    " gone boolean, fetched_at timestamp, change_id long"
)


class StoredGraph:
    """Link graph table in which each row records its fetch and only a later fetch can replace it.

    Deleted pages are kept as tombstones (``gone``). Merges are therefore idempotent and
    order-independent: a late-arriving older fetch cannot overwrite a newer fetch or a deletion.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _SCHEMA, ["page"])

    def version(self) -> int:
        """Return the version: 0 after the initial load, plus 1 per merge that changed a page."""
        return self._table.next_version() - 1

    def load(self, adjacency: DataFrame) -> None:
        """Load one adjacency list per page from the initial crawl. No-op if already loaded."""
        defaults = {
            "crawled": True,
            "gone": False,
            "fetched_at": None,
            "change_id": None,
        }
        pages_df = one_list_per_page(adjacency)
        self._table.upsert(
            pages_df.withColumns({k: F.lit(v) for k, v in defaults.items()}), version=0
        )

    def merge(self, fetches: DataFrame) -> None:
        """Upsert ``(change_id, fetched_at, gone, page, links)`` rows, writing only changes."""
        latest_df = checkpoint(get_latest_fetches(fetches))
        existing_df = self._table.read(only=latest_df).withColumn(
            "held", get_fetch_order()
        )
        changes_df = checkpoint(
            latest_df.join(
                existing_df.select("page", "crawled", "held"), "page", "left"
            )
            .filter(F.col("held").isNull() | (get_fetch_order() > F.col("held")))
            .fillna({"crawled": False})
        )
        if not changes_df.isEmpty():
            self._table.upsert(changes_df, self._table.next_version())

    def pages(self) -> DataFrame:
        """Return ``(page, links, status)`` for pages that are not deleted.

        ``status`` is ``kept``, ``replaced`` or ``added``, relative to the initial crawl.
        """
        status = (
            F.when(F.col("change_id").isNull(), "kept")
            .when(F.col("crawled"), "replaced")
            .otherwise("added")
        )
        active_df = self._table.read().filter(~F.col("gone"))
        return active_df.select("page", "links", status.alias("status"))
