"""Streaming aggregations over ``(pair_id, seen_at, src, dst)`` link sightings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import stack_rows
from lexigraph.functions.times import utc_hour
from lexigraph.operators.links.adjacency import edges
from lexigraph.operators.links.rank_reports import get_max_ranks
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.skew import size_aware_join, salted_join
from lexigraph.sources.lines import filter_accepted
from lexigraph.sources.link_files import parse_sightings
from lexigraph.streaming.copies import deduplicate_stream
from lexigraph.streaming.job import TableUpsertJob


def hourly_inlinks_job(sightings: DataFrame, folder: str) -> TableUpsertJob:
    """Maintain exact distinct counts per UTC hour as ``(hour_start, page, n_links, n_sources)``.

    Each sighting expands into two rows for its hour and target page: one for its ID and one for its
    source. Each distinct row is a separate state entry, counted when first seen, so a hot page
    never accumulates a large set in state.
    """
    keys = ["hour_start", "page"]
    id_or_source = stack_rows(("pair_id", F.lit(None)), (F.lit(None), "src")).alias(
        "pair_id", "src"
    )
    expanded = (
        filter_accepted(parse_sightings(sightings))
        .dropna(subset="seen_at")
        .select(
            utc_hour("seen_at").alias("hour_start"),
            F.col("dst").alias("page"),
            id_or_source,
        )
    )
    counts = (
        deduplicate_stream(expanded)
        .groupBy(*keys)
        .agg(F.count("pair_id").alias("n_links"), F.count("src").alias("n_sources"))
    )
    return TableUpsertJob(counts, folder, keys)


class NewInlinksJob(TableUpsertJob):
    """Maintains ``(page, n_sources, source_rank)`` for links missing from a static rank state.

    ``n_sources`` counts the other pages that newly link to the page, and ``source_rank`` sums
    their maximum stored ranks. The stream is deduplicated by link, so only a link's first sighting
    is compared with its source page's rows in the rank state.
    """

    def __init__(self, sightings: DataFrame, state: DataFrame, folder: str) -> None:
        links = filter_accepted(parse_sightings(sightings)).filter(
            F.col("src") != F.col("dst")
        )
        schema = "page string, n_sources long, source_rank double"
        super().__init__(
            deduplicate_stream(links.select("src", "dst")), folder, ["page"], schema
        )
        self._state = checkpoint(state)

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return stored totals plus this batch's deltas for the pages that gained inlinks."""
        links = checkpoint(batch)
        source_pages = links.select(F.col("src").alias("page")).distinct()
        source_state = size_aware_join(self._state, source_pages, ["page"], "left_semi")
        new_links = links.join(
            edges(source_state).select("src", "dst").distinct(),
            ["src", "dst"],
            "left_anti",
        )
        ranks = get_max_ranks(source_state).withColumnRenamed("page", "src")
        deltas = checkpoint(
            salted_join(
                new_links, ranks, ["src"], "left", sizes=links.groupBy("src").count()
            )
            .fillna({"rank": 0.0})
            .groupBy(F.col("dst").alias("page"))
            .agg(F.count("*").alias("n_sources"), F.sum("rank").alias("source_rank"))
        )
        return (
            deltas.union(self.table.read(before=batch_id, only=deltas))
            .groupBy("page")
            .agg(
                F.sum("n_sources").alias("n_sources"),
                F.sum("source_rank").alias("source_rank"),
            )
        )
