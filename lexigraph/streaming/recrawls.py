"""Streaming jobs over possibly out-of-order ``(change_id, fetched_at, gone, line)`` fetches."""

from pyspark.sql import DataFrame

from lexigraph.jobs.stored_graph import StoredGraph
from lexigraph.operators.links.crawls import get_latest_fetches
from lexigraph.operators.links.pagerank import page_ranks
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.settings import separate_session
from lexigraph.sources.folders import VersionedFolders
from lexigraph.sources.link_files import parse_adjacency
from lexigraph.sources.ranked_files import (
    RANKED_PAGES_SCHEMA,
    read_ranked,
    write_ranked,
)
from lexigraph.streaming.copies import deduplicate_stream
from lexigraph.streaming.job import StreamJob, TableUpsertJob


def latest_adjacency_job(fetches: DataFrame, folder: str) -> TableUpsertJob:
    """Maintain each page's latest fetch as ``(page, change_id, gone, links, n_fetches)``."""
    latest_fetches = get_latest_fetches(
        parse_adjacency(deduplicate_stream(fetches, "change_id"))
    )
    return TableUpsertJob(latest_fetches.drop("fetched_at"), folder, ["page"])


class RankRefreshJob(StreamJob):
    """Merges each batch into a stored graph, seeded from ``adjacency``, and recomputes PageRank.

    Each ranking is published atomically in ``rankings/`` under the graph version it was computed
    from. A retried batch leaves the graph unchanged, so at most it completes an interrupted
    ranking.
    """

    def __init__(self, fetches: DataFrame, adjacency: DataFrame, folder: str) -> None:
        super().__init__(parse_adjacency(fetches), folder)
        # Use a separate session because ranking changes SQL settings from the streaming thread.
        self.graph = StoredGraph(separate_session(self.spark, {}), f"{folder}/graph")
        self.rankings = VersionedFolders(self.spark, f"{folder}/rankings", "ranking")
        self.graph.load(adjacency)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.graph.merge(batch)
        self.publish()

    def catch_up(self, state_rows: int | None = None) -> None:
        """Process available input, publishing the initial ranking if no fetch has arrived yet."""
        super().catch_up(state_rows)
        self.publish()

    def publish(self) -> None:
        """Compute and publish a ranking, unless one exists for the current graph version."""
        version = self.graph.version()
        latest = self.rankings.latest()
        if latest is None or latest[0] < version:
            adjacency = checkpoint(self.graph.pages().select("page", "links"))
            ranks = page_ranks(adjacency).select("rank", "page")
            self.rankings.add(version, lambda path: write_ranked(ranks, path))

    def result(self) -> DataFrame:
        latest = self.rankings.latest()
        if latest is None:
            raise FileNotFoundError(
                f"no ranking is published in {self.rankings.root} yet"
            )
        return read_ranked(self.spark, latest[1], RANKED_PAGES_SCHEMA).select(
            "page", "rank"
        )
