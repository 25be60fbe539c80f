"""Jobs that build adjacency lists from an edge list and write reverse adjacency (inlink) lists."""

from pyspark.sql import DataFrame

from lexigraph.operators.links.sightings import build_adjacency_from_sightings
from lexigraph.operators.links.structure import SOURCES_PER_BLOCK, build_inlink_blocks
from lexigraph.plans.lineage import checkpoint
from lexigraph.sources.folders import require_new_outputs
from lexigraph.sources.lines import filter_accepted, filter_rejected, write_lines
from lexigraph.sources.link_files import parse_sightings, write_adjacency


def build_adjacency(raw_edges: DataFrame, adjacency_path: str, quarantine: str) -> None:
    """Write adjacency lists for the PageRank job from raw ``(pair_id, src, dst)`` rows.

    Rows whose source or destination is not a valid page name go to ``quarantine`` as Parquet.
    """
    require_new_outputs(raw_edges.sparkSession, adjacency_path, quarantine)
    parsed_df = parse_sightings(raw_edges)
    filter_rejected(parsed_df).write.parquet(quarantine)
    write_adjacency(
        build_adjacency_from_sightings(filter_accepted(parsed_df)), adjacency_path
    )


def write_inlink_lists(
    adjacency: DataFrame, path: str, block_size: int = SOURCES_PER_BLOCK
) -> DataFrame:
    """Write ``page TAB source TAB source`` for each block; return ``(page, block, sources)``."""
    require_new_outputs(adjacency.sparkSession, path)
    blocks = checkpoint(build_inlink_blocks(adjacency, block_size))
    write_lines(blocks, ["page", "sources"], path)
    return blocks
