"""Base classes for streaming jobs that store results exactly once across restarts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lexigraph.plans.layout import choose_num_partitions
from lexigraph.plans.settings import (
    SHUFFLE_PARTITIONS,
    bind_to_session,
    separate_session,
)
from lexigraph.sources.keyed_table import KeyedTable

# State never expires, so keep it on disk by default. Session settings take precedence.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A ``foreachBatch`` streaming job that keeps its checkpoint and results in one folder.

    Spark records a micro-batch's input offsets before running it, and after a failure retries the
    batch with the same batch ID. ``store`` must therefore be idempotent.
    """

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.spark = stream.sparkSession
        self.rows = stream
        self.folder = folder

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored results."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored results as of the last completed batch."""

    def start(
        self, state_rows: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint, with a ``DataStreamWriter.trigger``.

        The stream runs in a separate session, so the caller's settings never change. The first run
        fixes the number of state partitions: sized for ``state_rows``, or else the session default.
        """
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_CONF.items()
        }
        if state_rows is not None:
            settings[SHUFFLE_PARTITIONS] = choose_num_partitions(self.spark, state_rows)
        writer = (
            bind_to_session(separate_session(self.spark, settings), self.rows)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.store)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, state_rows: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(state_rows, availableNow=True).awaitTermination()


class TableUpsertJob(StreamJob):
    """Upserts each batch's changed rows into a table, using the batch ID as the version."""

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        keys: Sequence[str],
        schema: str | None = None,
    ) -> None:
        super().__init__(stream, folder)
        self.table = KeyedTable(
            self.spark, f"{folder}/table", schema or stream.schema.toDDL(), keys
        )

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert. For a streaming aggregation, this is the batch itself."""
        return batch

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self.table.next_version():
            # The rows are already stored, but Spark only commits a batch's state if it is executed.
            batch.write.format("noop").mode("append").save()
        else:
            self.table.upsert(self.changes(batch, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
