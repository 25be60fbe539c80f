"""Block-partitioned graph whose edges are index arrays, so iterations shuffle values and not ids.

Each vertex id is owned by one block, and each edge is stored in the block that owns its ``src``.
During setup, each block tells the others which of their ids it links to. After that, one block
sends another a single message per iteration, containing only the values in that order. The blocks
stay in place and Spark shuffles only the messages.

All edges with the same ``src`` are processed in one task, at about 100 bytes per edge.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from lexigraph.plans.layout import fixed_layout
from lexigraph.plans.lineage import checkpoint

# Upper bound on the mean number of edges per block.
BLOCK_LINKS = 3_000_000

_KEPT, _GIVEN = -1, -2
_MESSAGE_SCHEMA = "block int, sender int, letter binary, figures array<double>"
_INDEX_SCHEMA = pa.schema(
    {
        "ids": pa.list_(pa.int64()),
        "links": pa.binary(),
        "requests": pa.list_(pa.binary()),
    }
)
_EMPTY_ARRAY = np.zeros(0, np.int64)

Arrays = Sequence[np.ndarray]
MessagesByBlock = dict[int, Arrays]


class MessageBatch(NamedTuple):
    """The data that a block sends or receives in one step.

    ``letters`` holds the messages, keyed by the other block's number, and ``kept`` is the block's
    own state, carried between steps. ``figures`` are metrics for ``BlockGraph.totals`` and are not
    delivered to any block. ``given`` holds the ids and values from ``BlockGraph.with_values``.
    """

    letters: MessagesByBlock
    kept: Arrays = ()
    figures: Sequence[float] = ()
    given: Arrays = (_EMPTY_ARRAY, _EMPTY_ARRAY)

    def gathered(self, column: int = 0) -> np.ndarray:
        """Concatenate the array at index ``column`` of every message, in block order."""
        parts = [self.letters[sender][column] for sender in sorted(self.letters)]
        return np.concatenate(parts or [_EMPTY_ARRAY], axis=-1)


class Block:
    """A single graph block, loaded in a task. The last axis of an array indexes ids or edges.

    ``ids`` holds the source vertices in ascending order. For each one, ``n_links`` is its number of
    distinct edges, ``starts`` is the offset of its first edge and ``loops`` is its self-loop weight.
    Each edge has an entry in ``weights`` and one in ``targets``, which indexes into the array that
    ``gathered`` returns after ``to_linkers``. ``linked`` holds the ids owned by this block that any
    block links to, in ascending order.
    """

    def __init__(self, n_blocks: int, block_table: pa.Table) -> None:
        self.number, links, routing = (
            block_table[name][0].as_py() for name in ("block", "links", "asked")
        )
        links = (
            links
            or _build_block_index(n_blocks, _EMPTY_ARRAY, _EMPTY_ARRAY, _EMPTY_ARRAY)[
                "links"
            ]
        )
        (
            self.ids,
            self.n_links,
            self.loops,
            self.targets,
            self._weights,
            self._bounds,
        ) = pickle.loads(links)
        self.linked, self._asked = (
            pickle.loads(routing) if routing else (_EMPTY_ARRAY, {})
        )
        self.n_blocks, self.starts = n_blocks, np.cumsum(self.n_links) - self.n_links
        self.marks = None
        if "marks" in block_table.column_names:
            self.marks = (
                block_table["marks"]
                .combine_chunks()
                .flatten()
                .to_numpy(zero_copy_only=False)
            )

    @property
    def weights(self) -> np.ndarray:
        """The total weight of each edge, as a 64-bit array."""
        return self._weights.astype(self.loops.dtype, copy=False)

    def on_links(self, values: np.ndarray) -> np.ndarray:
        """Repeat each source vertex's value for each of its edges."""
        return np.repeat(values, self.n_links)

    def sum_by_sender(self, values: np.ndarray) -> np.ndarray:
        """Sum per-edge values by source vertex."""
        return np.add.reduceat(values, self.starts)

    def to_linkers(self, *values: np.ndarray) -> MessagesByBlock:
        """Build messages that send each block the values of the ``linked`` ids it links to."""
        return {
            src_block: [column.take(indices, axis=-1) for column in values]
            for src_block, indices in self._asked.items()
        }

    def to_homes(self, sums: np.ndarray) -> MessagesByBlock:
        """Build messages that send the value at each ``targets`` index to the owner of that id."""
        return split_into_messages(self._bounds, sums)

    def added_up(self, messages: MessageBatch, *shape: int) -> np.ndarray:
        """Sum the values that all blocks sent with ``to_homes`` for each ``linked`` id."""
        totals = np.zeros((*shape, len(self.linked)))
        for src_block in sorted(messages.letters):
            totals[..., self._asked[src_block]] += messages.letters[src_block][0]
        return totals


BlockFunction = Callable[[Block, MessageBatch], MessageBatch]
Marker = Callable[[Column], Column]


class BlockGraph:
    """A graph of ``(src, dst, weight)`` edges, partitioned into blocks within a ``fixed_layout``.

    Ids are 64-bit hashes and weights are non-negative. Duplicate edges are merged by summing their
    weights.
    """

    def __init__(self, links: DataFrame, n_blocks: int) -> None:
        @F.arrow_udf(from_arrow_schema(_INDEX_SCHEMA))
        def build_index(src: pa.Array, dst: pa.Array, weight: pa.Array) -> pa.Scalar:
            columns = (column.to_numpy() for column in (src, dst, weight))
            return pa.scalar(
                _build_block_index(n_blocks, *columns), pa.struct(_INDEX_SCHEMA)
            )

        self.n_blocks = n_blocks
        indexed = self._at_home(links, "src").groupBy("block")
        indexed = checkpoint(
            indexed.agg(build_index("src", "dst", "weight").alias("index"))
        )
        requests = indexed.select(
            F.col("block").alias("sender"),
            F.posexplode("index.requests").alias("block", "wanted"),
        )
        routing_agg = F.arrow_udf(_build_routing_table, "binary")(
            "sender", "wanted"
        ).alias("asked")
        block_ids = links.sparkSession.range(n_blocks).select(
            F.col("id").cast("int").alias("block")
        )
        self._held = checkpoint(
            block_ids.join(
                indexed.select("block", "index.ids", "index.links"), "block", "left"
            ).join(
                requests.where(F.length("wanted") > 0)
                .groupBy("block")
                .agg(routing_agg),
                "block",
                "left",
            )
        )

    def step(
        self,
        messages: DataFrame | None,
        func: BlockFunction,
        marks: Marker | None = None,
    ) -> DataFrame:
        """Run one superstep: deliver ``messages``, if any, and return the outgoing messages.

        ``marks`` builds a column expression from an id. When provided, ``Block.marks`` holds its
        value for each of the block's ``ids``.
        """

        def build_outbox(block: Block, received: MessageBatch) -> list[list]:
            outgoing, state, metrics, _ = func(block, received)
            rows = [
                (receiver, block.number, _serialize_arrays(arrays), None)
                for receiver, arrays in outgoing.items()
            ]
            rows.append(
                (block.number, _KEPT, _serialize_arrays(state), [*map(float, metrics)])
            )
            return [*map(list, zip(*rows, strict=True))]

        return self.rows(messages, build_outbox, _MESSAGE_SCHEMA, marks)

    def rows(
        self,
        messages: DataFrame | None,
        func: Callable[[Block, MessageBatch], Sequence],
        schema: str,
        marks: Marker | None = None,
    ) -> DataFrame:
        """Build a DataFrame from the columns ``func`` returns for each block and its messages."""
        n_blocks = self.n_blocks
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(block_table: pa.Table, inbox: list[dict]) -> pa.Table:
            incoming = {row["sender"]: _opened(row["letter"]) for row in inbox}
            state = incoming.pop(_KEPT, ())
            inputs = incoming.pop(_GIVEN, (_EMPTY_ARRAY, _EMPTY_ARRAY))
            received = MessageBatch(incoming, state, given=inputs)
            return pa.table(
                list(func(Block(n_blocks, block_table), received)), schema=arrow_schema
            )

        extra_cols = [F.transform("ids", marks).alias("marks")] if marks else []
        blocks = self._held.select("block", "links", "asked", *extra_cols).groupBy(
            "block"
        )
        if messages is None:
            return blocks.applyInArrow(lambda table: process_block(table, []), schema)
        cogrouped = blocks.cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda table, inbox: process_block(table, inbox.to_pylist()), schema
        )

    def with_values(self, messages: DataFrame | None, values: DataFrame) -> DataFrame:
        """Add messages that give each block the ``(id, value)`` rows it owns, sorted by id."""

        @F.arrow_udf("binary")
        def serialize_values(ids: pa.Array, block_values: pa.Array) -> bytes:
            order = np.argsort(ids.to_numpy())
            return _serialize_arrays(
                [column.to_numpy()[order] for column in (ids, block_values)]
            )

        grouped = self._at_home(values.toDF("id", "value"), "id").groupBy("block")
        inputs = grouped.agg(
            serialize_values("id", "value").alias("letter")
        ).withColumn("sender", F.lit(_GIVEN))
        return (
            inputs
            if messages is None
            else messages.unionByName(inputs, allowMissingColumns=True)
        )

    @staticmethod
    def totals(messages: DataFrame, n_metrics: int = 1) -> list[float]:
        """Sum each metric in the ``figures`` of materialized messages across all blocks."""
        return list(
            messages.agg(
                *(F.sum(F.get("figures", i)) for i in range(n_metrics))
            ).first()
        )

    def _at_home(self, df: DataFrame, key: str) -> DataFrame:
        return df.withColumn("block", F.pmod(key, F.lit(self.n_blocks)).cast("int"))


@contextmanager
def held_blocks(links: DataFrame, n_links: int) -> Iterator[BlockGraph]:
    """Yield a ``BlockGraph`` of at most ``n_links`` edges for an iterative job.

    Fewer blocks exchange fewer values, so only as many are created as the available cores and the
    block size limit require. Checkpoint the result before exiting the context.
    """
    spark = links.sparkSession
    with fixed_layout(spark, n_links) as layout:
        parallelism = min(layout.partitions, spark.sparkContext.defaultParallelism)
        n_blocks = max(parallelism, math.ceil(n_links / BLOCK_LINKS))
        yield BlockGraph(links.toDF("src", "dst", "weight"), n_blocks)


def partition_ids_by_block(ids: np.ndarray, n_blocks: int) -> Arrays:
    """Return the distinct ids sorted by block, each id's index among them, and the block offsets."""
    codes, unique_ids = pd.factorize(ids, sort=True)
    order = np.argsort(downcast_unsigned(unique_ids % n_blocks), kind="stable")
    indices = np.empty_like(order)
    unique_ids = unique_ids[order]
    indices[order] = np.arange(len(order))
    return (
        unique_ids,
        indices[codes],
        (unique_ids % n_blocks).searchsorted(np.arange(n_blocks + 1)),
    )


def split_into_messages(bounds: np.ndarray, *values: np.ndarray) -> MessagesByBlock:
    """Slice values in ``partition_ids_by_block`` order into one message per non-empty block."""
    return {
        block_id: [column[..., start:end] for column in values]
        for block_id, (start, end) in enumerate(pairwise(bounds))
        if start < end
    }


def sum_weights_by_pair(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> Arrays:
    """Return the distinct (row, column) index pairs in ascending order and their total weights."""
    width = int(columns.max(initial=0)) + 1
    pair_keys = rows * width + columns
    order = np.argsort(pair_keys)
    pair_keys = pair_keys[order]
    group_starts = np.flatnonzero(np.diff(pair_keys, prepend=-1))
    return *np.divmod(pair_keys[group_starts], width), np.add.reduceat(
        weights[order], group_starts
    )


def lookup_values(
    query_ids: np.ndarray,
    ids: np.ndarray,
    values: np.ndarray,
    otherwise: np.ndarray | int = 0,
) -> np.ndarray:
    """Look up the value of each query id in sorted ``ids``, using ``otherwise`` if it is missing."""
    indices = ids.searchsorted(query_ids)
    is_found = indices < ids.searchsorted(query_ids, "right")
    return np.where(is_found, np.append(values, 0)[indices], otherwise)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _build_block_index(
    n_blocks: int, src: np.ndarray, dst: np.ndarray, weights: np.ndarray
) -> dict:
    src_idx, ids = pd.factorize(src, sort=True)
    dst_ids, dst_idx, bounds = partition_ids_by_block(dst, n_blocks)
    self_loops = np.zeros(len(ids), np.result_type(weights, np.int64))
    np.add.at(self_loops, src_idx[src == dst], weights[src == dst])
    src_idx, dst_idx, weights = sum_weights_by_pair(src_idx, dst_idx, weights)
    weights = weights if weights.dtype.kind == "f" else downcast_unsigned(weights)
    links = pickle.dumps(
        (
            ids,
            np.bincount(src_idx),
            self_loops,
            downcast_unsigned(dst_idx),
            weights,
            bounds,
        )
    )
    requests = [dst_ids[start:end].tobytes() for start, end in pairwise(bounds)]
    return {"ids": ids, "links": links, "requests": requests}


def _build_routing_table(linkers: pa.Array, requests: pa.Array) -> bytes:
    requested_ids = [
        np.frombuffer(request, np.int64) for request in requests.to_pylist()
    ]
    indices, linked_ids = pd.factorize(np.concatenate(requested_ids), sort=True)
    indices = np.split(
        downcast_unsigned(indices), np.cumsum([*map(len, requested_ids)])[:-1]
    )
    return pickle.dumps(
        (linked_ids, dict(zip(linkers.to_pylist(), indices, strict=True)))
    )


def _serialize_arrays(arrays: Arrays) -> bytes:
    """Serialize arrays and compress them with zstd.

    Numeric values are byte-shuffled, which improves compression. Ids (int64) compress only through
    exact repeats, so their bytes are left in order.
    """
    parts = []
    for array in map(np.ascontiguousarray, arrays):
        raw = array.reshape(-1, 1).view(np.uint8)
        # Reorder with ravel: tobytes can do it too, but copies one byte at a time.
        parts.append(
            (
                array.dtype.str,
                array.shape,
                raw.ravel(_get_byte_layout(array.dtype)).tobytes(),
            )
        )
    pickled = pickle.dumps(parts)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def _opened(letter: bytes) -> Arrays:
    arrays = []
    pickled = pa.decompress(letter[8:], int.from_bytes(letter[:8]), "zstd")
    for dtype, shape, raw in pickle.loads(pickled):
        dtype = np.dtype(dtype)
        raw = np.frombuffer(raw, np.uint8).reshape(
            -1, dtype.itemsize, order=_get_byte_layout(dtype)
        )
        arrays.append(raw.copy().view(dtype).reshape(shape))
    return arrays


def _get_byte_layout(kind: np.dtype) -> str:
    return "C" if kind == np.int64 else "F"
