"""A link graph keyed by 64-bit ids instead of page names, for iterative jobs."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.links.adjacency import (
    explode_page_names,
    one_list_per_page,
    drop_null_pages_and_links,
)
from lexigraph.operators.links.passes import Fanout
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.skew import partial_broadcast_join, size_aware_join

# A trillion pages are expected to produce about 50,000 hash collisions.
MAX_HASH_COLLISIONS = 1_000_000


@dataclass(frozen=True)
class PageIds:
    """Maps each page of one graph to a unique non-negative id without joining a lookup table.

    The id is a hash of the page name. ``clashes`` lists the few colliding hashes found in each
    attempt, and the affected names are rehashed with the next hash function.
    """

    clashes: tuple[tuple[int, ...], ...] = ()

    def of(self, name: Column | str) -> Column:
        """Return the id for a page name. The result is only valid for pages in the graph."""
        page_id = _name_hash(name, 0)
        for attempt, collisions in enumerate(self.clashes, start=1):
            page_id = F.when(
                page_id.isin(*collisions), _name_hash(name, attempt)
            ).otherwise(page_id)
        return page_id


@dataclass(frozen=True)
class Graph:
    """The nodes and edges of a link graph, keyed by page id.

    ``nodes`` has one row per page, with its ``id``, its name ``page`` and ``n_out``, which is 0
    exactly for dangling nodes. ``edges`` has ``src``, ``dst`` and the ``share`` of the source's
    rank sent along the edge. ``n_lines`` is N in the PageRank formula. ``n_edges`` and the
    ``most_*`` fields are upper bounds on the total edge count and on the edges and lines per page.
    """

    nodes: DataFrame
    edges: DataFrame
    n_pages: int
    n_lines: int
    n_edges: int
    most_out: int
    most_in: int
    most_lines: int

    @property
    def sending(self) -> Fanout:
        """Out-degree statistics, allowing for one extra edge per page."""
        return self._fanout("n_out", self.most_out)

    @property
    def receiving(self) -> Fanout:
        """In-degree statistics, allowing for one extra edge per page."""
        return self._fanout("n_in", self.most_in)

    def with_page_columns(self, attributes: DataFrame) -> Self:
        """Left join a DataFrame with one row per ``page`` to the nodes."""
        return replace(
            self, nodes=checkpoint(self.nodes.join(attributes, "page", "left"))
        )

    def with_sender_column(self, name: str) -> Self:
        """Copy a node column to each node's outgoing edges."""
        src_nodes = self.nodes.select(F.col("id").alias("src"), name).dropna()
        return replace(
            self, edges=size_aware_join(self.edges, src_nodes, ["src"], "left")
        )

    def with_stored_edges(self) -> Self:
        """Return the graph with its edges checkpointed, for jobs that read them more than once."""
        return replace(self, edges=checkpoint(self.edges))

    def named(self, df: DataFrame) -> DataFrame:
        """Return every ``(id, page)``, left joined with a DataFrame that has one row per ``id``."""
        return self.nodes.select("id", "page").join(df, "id", "left")

    def _fanout(self, degree_col: str, max_degree: int) -> Fanout:
        counts = self.nodes.select("id", F.col(degree_col).alias("count"))
        return Fanout(counts, max_degree, self.n_edges + self.n_pages)


def assign_name_ids(names: DataFrame) -> tuple[DataFrame, PageIds]:
    """Checkpoint a column of distinct names; return it with a unique ``id``, and the id mapping."""
    zero_counts = dict.fromkeys(("n_lines", "n_out", "n_in"), F.lit(0))
    names_with_ids, ids, _ = _assign_page_ids(
        names.toDF("page").withColumns(zero_counts)
    )
    return names_with_ids.select("page", "id").toDF(*names.columns, "id"), ids


def build_graph_from_adjacency(
    adjacency: DataFrame, with_places: bool = False
) -> Graph:
    """Build a graph with a node for every name and edges from the adjacency deduplicated by page.

    Nodes also get ``inflow``, the contribution they would receive if every input row, including
    duplicates, had rank 1. ``with_places`` adds each edge's position in its link list (``place``)
    and the list's ``out_degree``.
    """
    adjacency = checkpoint(drop_null_pages_and_links(adjacency).select("page", "links"))
    is_declared = F.col("declared")
    n_links = F.col("length")
    pages = (
        explode_page_names(adjacency)
        .groupBy("page")
        .agg(
            F.count_if(is_declared).alias("n_lines"),
            F.max(F.when(is_declared, n_links).otherwise(0)).alias("n_out"),
            F.count_if(~is_declared).alias("n_in"),
            F.sum(F.when(is_declared, 0.0).otherwise(1 / n_links)).alias("inflow"),
        )
    )
    nodes, ids, stats = _assign_page_ids(pages)
    # Deduplicating by id leaves the edges partitioned by the join key that iterations use.
    adjacency_by_id = adjacency.withColumn("page", ids.of("page"))
    edges = (
        (
            one_list_per_page(adjacency_by_id)
            if stats["most_lines"] > 1
            else adjacency_by_id
        )
        .withColumn("out_degree", F.size("links"))
        .select("page", "out_degree", F.posexplode("links").alias("place", "link"))
        .select(
            F.col("page").alias("src"),
            ids.of("link").alias("dst"),
            (1 / F.col("out_degree")).alias("share"),
            *(["place", "out_degree"] if with_places else []),
        )
    )
    return Graph(nodes, edges, **stats)


def build_graph_from_links(links: DataFrame) -> Graph:
    """Build a graph from ``(src, dst, weight)`` rows, splitting rank by the positive weights.

    A row with a null ``dst`` only declares ``src`` as a page, and N is the number of pages. A
    page's links are never collected into a single row, so any out-degree is supported.
    """
    links = checkpoint(links.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    non_null_links = links.dropna(subset="dst")
    edge_weight = F.when(F.col("dst").isNotNull(), F.col("weight"))
    pages = (
        links.select(
            F.col("src").alias("page"),
            edge_weight.alias("sent"),
            F.lit(0).alias("received"),
        )
        .union(non_null_links.select("dst", F.lit(None), F.lit(1)))
        .groupBy("page")
        .agg(
            F.lit(1).alias("n_lines"),
            F.count("sent").alias("n_out"),
            F.sum("received").alias("n_in"),
            F.sum("sent").alias("out_weight"),
        )
    )
    nodes, ids, stats = _assign_page_ids(pages)
    edges = non_null_links.withColumns(
        {endpoint: ids.of(endpoint) for endpoint in ("src", "dst")}
    )
    src_nodes = nodes.select(F.col("id").alias("src"), "n_out", "out_weight").dropna()
    edges = partial_broadcast_join(edges, src_nodes, ["src"], F.col("n_out"))
    share = (F.col("weight") / F.col("out_weight")).alias("share")
    return Graph(nodes, edges.select("src", "dst", share), **stats)


def _assign_page_ids(pages: DataFrame) -> tuple[DataFrame, PageIds, dict[str, int]]:
    """Checkpoint the pages and assign unique ids. The collision check also computes graph stats."""
    pages = checkpoint(pages)
    counts = [F.sum(name).alias(name) for name in ("n_lines", "n_out", "n_in")]
    is_collision = F.col("n_pages") > 1
    ids = PageIds()
    while True:
        counts_by_id = pages.groupBy(ids.of("page")).agg(
            F.count("*").alias("n_pages"), *counts
        )
        stats_df = counts_by_id.agg(
            F.count_if(is_collision).alias("n_clashes"),
            F.sum("n_pages").alias("n_pages"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_out").alias("n_edges"),
            F.max("n_out").alias("most_out"),
            F.max("n_in").alias("most_in"),
            F.max("n_lines").alias("most_lines"),
        )
        stats = {name: value or 0 for name, value in stats_df.first().asDict().items()}
        n_collisions = stats.pop("n_clashes")
        if n_collisions == 0:
            return pages.withColumn("id", ids.of("page")), ids, stats
        if n_collisions > MAX_HASH_COLLISIONS:
            raise ValueError(
                f"page names share {n_collisions} hashes, far more than chance allows"
            )
        ids = PageIds(
            (
                *ids.clashes,
                tuple(row[0] for row in counts_by_id.filter(is_collision).collect()),
            )
        )


def _name_hash(name: Column | str, attempt: int) -> Column:
    # The attempt comes first because each argument seeds the hash of the next.
    return F.shiftrightunsigned(F.xxhash64(F.lit(attempt), name), 1)
