"""Replay stored tables through a streaming job, for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.plans.lineage import scratch_folder, new_work_folder
from lexigraph.sources.folders import exists, make_folder, rename, get_size_bytes
from lexigraph.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3

# Approximate compressed input bytes per state row, used to size a job's state partitions.
_BYTES_PER_STATE_ROW = 16


class ReplaySource:
    """Exposes a table as a file stream that receives one batch at a time.

    By default rows are assigned to batches round-robin, so most arrive out of order. If
    ``ordered_by`` is set, batches cover ascending ranges of that column instead.
    """

    def __init__(
        self,
        table: DataFrame,
        folder: str,
        num_batches: int = DEFAULT_NUM_BATCHES,
        ordered_by: str | None = None,
    ) -> None:
        self._spark = table.sparkSession
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"
        batched = table.withColumn(
            "delivery", _assign_batch(table, num_batches, ordered_by)
        )
        batched.write.partitionBy("delivery").parquet(self._waiting)
        make_folder(self._spark, self._inbox)
        reader = self._spark.readStream.schema(table.schema)
        self.stream = reader.parquet(self._inbox, recursiveFileLookup=True)

    def deliver(self, batch_index: int) -> None:
        """Move one batch's files, if any, into the stream's input folder."""
        batch_path = f"{self._waiting}/delivery={batch_index}"
        if exists(self._spark, batch_path):
            rename(self._spark, batch_path, f"{self._inbox}/delivery-{batch_index}")


def replay(
    make_job: Callable[..., StreamJob],
    *tables: DataFrame,
    deliveries: int = DEFAULT_NUM_BATCHES,
    ordered_by: str | None = None,
) -> DataFrame:
    """Replay the tables through ``make_job(*streams, folder=...)`` and return the final result.

    The job runs as it would on a schedule, once for each of the ``deliveries``: it resumes from its
    checkpoint, processes the new input as one batch, and stops.
    """
    spark = tables[0].sparkSession
    with scratch_folder(spark, "feeds") as folder:
        sources = [
            ReplaySource(table, f"{folder}/feed-{index}", deliveries, ordered_by)
            for index, table in enumerate(tables)
        ]
        state_rows = get_size_bytes(spark, folder) // _BYTES_PER_STATE_ROW
        job = make_job(
            *(source.stream for source in sources),
            folder=new_work_folder(spark, "replay"),
        )
        for batch_index in range(deliveries):
            for source in sources:
                source.deliver(batch_index)
            job.catch_up(state_rows)
    return job.result()


def _assign_batch(table: DataFrame, num_batches: int, ordered_by: str | None) -> Column:
    if ordered_by is None:
        return F.monotonically_increasing_id() % num_batches
    quantiles = [(index + 1) / num_batches for index in range(num_batches)]
    upper_bounds = (
        table.agg(F.percentile_approx(ordered_by, quantiles)).first()[0] or []
    )
    return sum(
        ((F.col(ordered_by) > bound).cast("int") for bound in upper_bounds[:-1]),
        F.lit(0),
    )
