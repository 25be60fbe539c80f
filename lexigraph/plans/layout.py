"""Fixed hash partitioning for iterative jobs, so large tables are not reshuffled between steps."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.settings import SHUFFLE_PARTITIONS, session_settings

# Below the minimum, task startup overhead exceeds the work done. The maximum keeps a partition of
# narrow rows, and therefore the hash table of a partition-wise join, within a few hundred megabytes.
MIN_PARTITION_ROWS = 50_000
MAX_PARTITION_ROWS = 20_000_000


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count for ``n_rows``, starting from the session's shuffle partitions.

    The count is increased for large inputs and, if coalescing is enabled, reduced for small ones.
    """
    n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "true"
    ):
        n_partitions = min(n_partitions, n_rows // MIN_PARTITION_ROWS)
    return max(n_partitions, math.ceil(n_rows / MAX_PARTITION_ROWS), 1)


@dataclass(frozen=True)
class FixedLayout:
    """The partitioning used within a ``fixed_layout`` context."""

    partitions: int

    def hold(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition ``df`` by ``keys`` and checkpoint it, so joins on them do not shuffle it.

        A checkpoint is used instead of a cache because it survives executor loss, and because Spark
        fails to recognise some cached plans when they occur several times in one query.
        """
        return checkpoint(df.repartition(self.partitions, *keys))


@contextmanager
def fixed_layout(spark: SparkSession, n_rows: int) -> Iterator[FixedLayout]:
    """Configure a fixed partitioning for an iterative job over about ``n_rows`` rows.

    Adaptive query execution is disabled because it would re-plan every step and make checkpoints
    lose their partitioning. Automatic broadcast joins are disabled because size estimates are
    unreliable in a long chain of joins. The job must therefore handle skewed keys itself. Identical
    steps share one generated class, which avoids recompilation. Checkpoint the result before
    exiting the context.
    """
    layout = FixedLayout(choose_num_partitions(spark, n_rows))
    settings = {
        SHUFFLE_PARTITIONS: layout.partitions,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.codegen.useIdInClassName": "false",
    }
    with session_settings(spark, settings):
        yield layout
