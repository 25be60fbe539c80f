"""Test helpers for sending input to streaming jobs and injecting failures."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.frames import create_df


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def send(self, *rows):
        create_df(self.spark, rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)


def crash_before_commit(job):
    """Fail a micro-batch after its results are written but before Spark commits it to the checkpoint."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up()


def crash_before_publishing(job):
    """Fail a table job's micro-batch after its auxiliary state is written but before the result upsert."""

    def crash(*_):
        raise RuntimeError("made-up crash")

    job.table.upsert = crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up()
