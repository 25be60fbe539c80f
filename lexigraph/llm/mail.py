"""Message passing between shards without shuffling the shard data.

A shard table has one row per ``shard``, with its data in binary columns. The table is bucketed, so
only messages are shuffled. A shard sends at most one message to each other shard and deduplicates
repeated values, such as frequent words, before sending.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexigraph.llm.arrays import run_start_mask, iter_single_row_batches, stable_argsort
from lexigraph.plans.lineage import write_bucketed_table

MESSAGE_SCHEMA = "shard long, sender long, letter binary"

_SHARDS_PER_BUCKET = 4

Shard = dict[str, Any]


class Inbox(NamedTuple):
    """Messages received by one shard, sorted by sender. ``letters`` holds the payloads."""

    shard: int
    senders: np.ndarray
    letters: list[bytes]

    def reply(self, payloads: Iterable[bytes]) -> pa.RecordBatch:
        """Build one reply message per sender."""
        return build_messages(self.shard, self.senders, payloads)


class Routes(NamedTuple):
    """Item indices grouped by receiver.

    The items at ``order[offsets[n]:offsets[n + 1]]`` are sent to ``receivers[n]``.
    """

    receivers: np.ndarray
    order: np.ndarray
    offsets: np.ndarray

    @classmethod
    def to(cls, shard_ids: np.ndarray) -> "Routes":
        """Build routes from each item's destination shard, preserving order within a shard."""
        order = stable_argsort(shard_ids)
        run_starts = np.flatnonzero(run_start_mask(shard_ids.take(order)))
        return cls(
            shard_ids[order[run_starts]], order, np.append(run_starts, len(order))
        )

    def parts(self, items: np.ndarray) -> list[np.ndarray]:
        """Partition ``items`` along the last axis into one array per receiver."""
        items = items.take(self.order, axis=-1)
        return [
            items[..., start:end] for start, end in zip(self.offsets, self.offsets[1:])
        ]

    def restored(self, replies: np.ndarray) -> np.ndarray:
        """Restore the original item order of replies concatenated along the last axis."""
        items = np.empty_like(replies)
        items[..., self.order] = replies
        return items


def build_messages(
    sender: int, receivers: np.ndarray, payloads: Iterable[bytes]
) -> pa.RecordBatch:
    """Build a ``MESSAGE_SCHEMA`` record batch with one row per receiver."""
    return pa.record_batch(
        {
            "shard": receivers.astype(np.int64),
            "sender": np.full(len(receivers), sender),
            "letter": pa.array([*payloads], pa.binary()),
        }
    )


def shard_row(**columns: Any) -> pa.RecordBatch:
    """Build a single-row record batch for a shard table."""
    return pa.RecordBatch.from_pylist([columns])


def store_shards(shards: DataFrame, n_shards: int) -> DataFrame:
    """Write a shard table, bucketed for approximately ``n_shards`` shards."""
    return write_bucketed_table(
        shards, "shard", _bucket_count(shards.sparkSession, n_shards)
    )


def copartition_with_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Repartition ``df`` to match a shard table, so a join does not shuffle that table."""
    return df.repartition(_bucket_count(df.sparkSession, n_shards), "shard")


def map_shards(
    shards: DataFrame,
    func: Callable[[Shard], pa.RecordBatch],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each shard."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(*row.to_pylist()) for row in iter_single_row_batches(batches))

    return shards.mapInArrow(process_batches, schema)


def map_inboxes(
    messages: DataFrame,
    func: Callable[[Inbox], pa.RecordBatch],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Group messages by receiver and apply ``func`` to each inbox."""

    def process_group(key: tuple[pa.Scalar, ...], received: pa.Table) -> pa.Table:
        return pa.table(func(_inbox(key, received)))

    return messages.groupBy("shard").applyInArrow(process_group, schema)


def map_shards_with_inbox(
    shards: DataFrame,
    messages: DataFrame,
    func: Callable[[Shard | None, Inbox], pa.RecordBatch],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each shard and its inbox, passing None if a receiver has no shard row."""

    def process_cogroup(
        key: tuple[pa.Scalar, ...], shard: pa.Table, received: pa.Table
    ) -> pa.Table:
        return pa.table(
            func(next(iter(shard.to_pylist()), None), _inbox(key, received))
        )

    return (
        shards.groupBy("shard")
        .cogroup(messages.groupBy("shard"))
        .applyInArrow(process_cogroup, schema)
    )


def _bucket_count(spark: SparkSession, n_shards: int) -> int:
    """Return a bucket count with a few shards per bucket, unless that would leave cores idle."""
    n_cores = spark.sparkContext.defaultParallelism
    return max(n_shards // _SHARDS_PER_BUCKET, min(2 * n_shards, 3 * n_cores), 1)


def _inbox(key: tuple[pa.Scalar, ...], messages: pa.Table) -> Inbox:
    sorted_messages = sorted(
        zip(messages["sender"].to_pylist(), messages["letter"].to_pylist())
    )
    senders = np.array([sender for sender, _ in sorted_messages], np.int64)
    return Inbox(key[0].as_py(), senders, [payload for _, payload in sorted_messages])
