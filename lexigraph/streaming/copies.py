"""Stream deduplication that handles any number of duplicates, however late they arrive."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key, using all columns as the key if none are given.

    Spark's streaming deduplication shuffles every duplicate to the task that owns the key. Dropping
    duplicates within each Arrow batch first keeps a hot key from overloading that task.
    """
    dedup_keys = list(keys or stream.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(dedup_keys)).append_column(
                "_row", pa.arange(0, len(batch))
            )
            first_indices = indexed.group_by(dedup_keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        dedup_keys
    )
