"""Iterative message passing along edges, with one shuffle per pass.

Edges are partitioned by source once and never reshuffled. Each pass joins them to the
co-partitioned page values and aggregates by destination, which leaves the new values partitioned
for the next pass. Pages with a high in-degree are cheap because their messages are combined
map-side. The edges of pages with a high out-degree are salted across several partitions.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, repeat
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.plans.layout import FixedLayout, fixed_layout
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.skew import (
    SALT_COL,
    find_hot_keys,
    choose_join_strategy,
    replicate_by_salt,
    with_one_salt,
)

STEPS_PER_CHECKPOINT = 10

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Fanout:
    """Upper bounds for an edge table: ``(id, count)`` per source, maximum count and total rows."""

    counts: DataFrame
    largest: int
    n_rows: int

    @classmethod
    def measure(cls, edges: DataFrame) -> Self:
        """Compute exact out-degree statistics for ``edges``."""
        counts = edges.groupBy(F.col("src").alias("id")).count()
        max_degree, n_rows = counts.agg(F.max("count"), F.sum("count")).first()
        return cls(counts, max_degree or 0, n_rows or 0)


class LinkTable:
    """``(src, dst, ...)`` edges, pre-partitioned for repeated passes within a ``fixed_layout``."""

    def __init__(self, layout: FixedLayout, edges: DataFrame, fanout: Fanout) -> None:
        edges = edges.withColumnRenamed("src", "id")
        self._keys = ["id"]
        self._hubs = None
        # Salting adds a second, smaller shuffle per pass, so use it only when a single page has
        # more edges than an average partition.
        rows_per_partition = fanout.n_rows // layout.partitions
        if fanout.largest > rows_per_partition:
            self._keys.append(SALT_COL)
            self._hubs = checkpoint(
                find_hot_keys(fanout.counts, ["id"], rows_per_partition // 4 + 1)
            )
            edges = with_one_salt(edges, ["id"], self._hubs)
        self._edges = layout.hold(edges, *self._keys)

    def send(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join each edge to its source's row in ``values``, which is keyed by ``id``.

        With ``how="left"``, edges whose source has no matching row are kept with null values.
        """
        if self._hubs is not None:
            values = replicate_by_salt(values, ["id"], self._hubs)
        return self._edges.join(values.hint("shuffle_hash"), self._keys, how)

    def step(
        self, *aggregates: Column, only: Column | None = None, how: str = "inner"
    ) -> Step:
        """Build a pass that sends values, filters by ``only`` and aggregates per destination."""
        dst_id = F.col("dst").alias("id")

        def run_pass(values: DataFrame) -> DataFrame:
            messages = self.send(values, how)
            return (
                (messages if only is None else messages.filter(only))
                .groupBy(dst_id)
                .agg(*aggregates)
            )

        return run_pass


@contextmanager
def held_links(
    edges: DataFrame, fanout: Fanout | None = None, weight: int = 1
) -> Iterator[LinkTable]:
    """Yield a ``LinkTable`` that is valid within the block. Checkpoint results before exiting.

    ``weight`` is the compute or memory cost of each edge in a pass, measured in plain rows.
    """
    fanout = fanout or Fanout.measure(edges)
    with fixed_layout(edges.sparkSession, fanout.n_rows * weight) as layout:
        yield LinkTable(layout, edges, fanout)


def iterate(step: Step, state: DataFrame, iterations: int) -> DataFrame:
    """Apply ``step`` repeatedly. Up to ``STEPS_PER_CHECKPOINT`` steps run as one Spark job."""
    for iteration in range(iterations):
        if iteration and iteration % STEPS_PER_CHECKPOINT == 0:
            state = checkpoint(state)
        state = step(state)
    return state


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the ``src`` and ``dst`` of every edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def add_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a self-loop flagged ``own`` for every node ``id``, with nulls in the other columns.

    The self-loop carries a page's previous value through the same pass as its incoming messages.
    Each step then reads its input once, so the query plan grows linearly with the number of steps
    instead of exponentially.
    """
    self_loops = nodes.select(
        F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(True).alias("own")
    )
    return edges.withColumn("own", F.lit(False)).unionByName(
        self_loops, allowMissingColumns=True
    )


def filter_edges_by_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints both appear in the ``id`` column of ``nodes``."""
    columns = edges.columns
    node_ids = nodes.select("id")
    join = choose_join_strategy(node_ids)
    for endpoint in ("dst", "src"):
        edges = join(edges, node_ids.toDF(endpoint), [endpoint], "left_semi")
    return edges.select(*columns)


def iter_doubling_schedule() -> Iterator[int]:
    """Yield the number of pointer-doubling rounds to run after each phase of an unfinished search.

    Most graphs finish within two phases and incur no doubling cost. After six phases, one step
    spans about a million links of a chain.
    """
    return chain((0, 3, 4, 4, 4, 5), repeat(0))
