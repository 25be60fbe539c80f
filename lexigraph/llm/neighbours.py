"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Vectors are stored once, hash-partitioned by id into blocks of bounded size. A directory, split into
pages of bounded size, maps each bucket (cell) to the blocks that contain its members. A query sends
one list of probes to each page and is routed only to the matching blocks, which rerank its
candidates exactly and return the top k. This spreads a hot bucket across all its blocks and avoids
materializing a row per probe or per query-candidate pair. The hash code length grows with the row
count to keep buckets small.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.arrays import (
    to_list_array,
    flatten_list_column,
    repeat_per_item,
    ranges,
    run_start_mask,
    iter_single_row_batches,
    stable_argsort,
)
from lexigraph.llm.cross_polytope import CrossPolytopeHash
from lexigraph.plans.lineage import fresh_table
from lexigraph.plans.ordering import get_top_per_group
from lexigraph.plans.skew import size_aware_join

NUM_NEIGHBOURS = 5
TARGET_RECALL = 0.98
TUNING_SAMPLE_SIZE = 200
BLOCK_BYTES = 4 * 1024 * 1024
PAGE_ENTRIES = 2**20

# The average bucket holds between one and two times this many rows.
_ROWS_PER_BUCKET = 8
_CELLS_PER_BATCH = 2**19
_WIDENING_FACTOR = 4

_BLOCK_SCHEMA = (
    "dimension int, block long, n_bits int, n_pages long, "
    "ids array<long>, vectors array<double>, cells array<long>"
)
_PAGE_SCHEMA = "dimension int, page long, cells array<long>, blocks array<int>"
_ENTRIES_SCHEMA = "dimension int, block long, page long, cells array<long>"
_PROBES_SCHEMA = "query_id long, dimension int, page long, cells array<long>"
_ROUTES_SCHEMA = "query_id long, dimension int, block long, cells array<long>"
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index: vector blocks, their directory, and the number of probes per hash table.

    For each ``dimension``, ``sizes`` holds the row count (``n_rows``), hash code length
    (``n_bits``) and directory page count (``n_pages``). A cell's page is ``cell % n_pages``.
    """

    blocks: DataFrame
    directory: DataFrame
    sizes: DataFrame
    hashing: CrossPolytopeHash
    probes: int

    def search(self, queries: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's approximate ``k`` nearest.

        ``queries`` has columns ``(vec_id, embedding)`` and is validated and deduplicated like the
        indexed rows. Ties go to the smaller id, and a query never matches its own id. A query with
        fewer than ``k`` candidates across all blocks is retried with more probes until it has
        ``k`` results or every bucket has been probed.
        """
        deduped_df = (
            _filter_valid_embeddings(queries)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )
        pending_df = _with_sizes(deduped_df, self.sizes).withColumnRenamed(
            "vec_id", "query_id"
        )
        result_dfs, depth = [], self.probes
        while not result_dfs or not pending_df.isEmpty():
            matches_df = self._visits(pending_df, depth).mapInArrow(
                partial(_rerank, k), _CANDIDATES_SCHEMA
            )
            matches_df = fresh_table(_rank_top_k(matches_df, k))
            retryable_df = pending_df.where(F.col("n_bits") >= depth.bit_length())
            pending_df = fresh_table(
                retryable_df.join(
                    matches_df.where(matches_df.rank == k), "query_id", "anti"
                )
            )
            result_dfs.append(matches_df.join(pending_df, "query_id", "anti"))
            depth *= _WIDENING_FACTOR
        return reduce(DataFrame.union, result_dfs)

    def _visits(self, queries: DataFrame, depth: int) -> DataFrame:
        """Return each block's row, followed by the queries routed to it and their probed cells."""
        probes_df = queries.mapInArrow(
            partial(_probes, self.hashing, depth), _PROBES_SCHEMA
        )
        routed_df = (
            _colocate_queries(self.directory, probes_df, "page")
            .mapInArrow(_route_probes, _ROUTES_SCHEMA)
            .repartition("query_id")
            .groupBy("query_id", "dimension", "block")
            .agg(F.flatten(F.collect_list("cells")).alias("cells"))
            .join(queries.select("query_id", "embedding"), "query_id")
        )
        return _colocate_queries(self.blocks, routed_df, "block")


def build_index(
    embeddings: DataFrame,
    k: int = NUM_NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    tuning_vectors: int = TUNING_SAMPLE_SIZE,
    hashing: CrossPolytopeHash = CrossPolytopeHash(),
) -> NeighbourIndex:
    """Build a nearest neighbour index over ``(vec_id, embedding)`` rows.

    The probe count is the smallest that reaches ``target_recall`` for the true ``k`` nearest
    neighbours on a sample of at most ``tuning_vectors`` rows. Rows are dropped if the id is null or
    the vector is null, empty, all zeros or has a null or non-finite component. Only vectors of the
    same dimension are compared, and duplicate ids among them keep the smallest vector. Other
    columns are ignored. An index built from an empty table returns no matches.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    n_bits = F.length(F.bin(F.floor(F.count("*") / _ROWS_PER_BUCKET))) - 1
    by_dimension = valid_df.groupBy(F.size("embedding").alias("dimension"))
    sizes = by_dimension.agg(F.count("*").alias("n_rows"), n_bits.alias("n_bits"))
    n_pages = F.ceil(F.col("n_rows") * hashing.n_tables / PAGE_ENTRIES)
    sizes = fresh_table(sizes.withColumn("n_pages", n_pages))
    row_bytes = 8 * (F.col("dimension") + 1 + hashing.n_tables)
    block_id = F.pmod(
        F.xxhash64("vec_id"), F.ceil(F.col("n_rows") * row_bytes / BLOCK_BYTES)
    )
    blocks = fresh_table(
        _with_sizes(valid_df, sizes)
        .groupBy("dimension", block_id.alias("block"), "n_bits", "n_pages", "vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .groupBy("dimension", "block")
        .applyInArrow(lambda rows: _build_hashed_block(hashing, rows), _BLOCK_SCHEMA)
    )
    entries = blocks.drop("ids", "vectors").mapInArrow(_entries, _ENTRIES_SCHEMA)
    directory = fresh_table(
        entries.groupBy("dimension", "page").applyInArrow(
            _build_directory_page, _PAGE_SCHEMA
        )
    )
    index = NeighbourIndex(blocks, directory, sizes, hashing, probes=1)
    sample = valid_df.orderBy(F.xxhash64("vec_id")).limit(tuning_vectors).toArrow()
    return replace(index, probes=_tune_probe_count(index, sample, k, target_recall))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def _with_sizes(vectors: DataFrame, sizes: DataFrame) -> DataFrame:
    return size_aware_join(
        vectors.withColumn("dimension", F.size("embedding")), sizes, ["dimension"]
    )


def _colocate_queries(
    index_df: DataFrame, queries_df: DataFrame, key: str
) -> DataFrame:
    """Partition and sort by dimension and ``key`` so that each index row precedes its queries."""
    return (
        index_df.unionByName(queries_df, allowMissingColumns=True)
        .repartition("dimension", key)
        .sortWithinPartitions("dimension", key, "query_id")
    )


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    return get_top_per_group(
        candidates_df, "query_id", [F.desc("score"), "vec_id"], k
    ).select(
        "query_id",
        F.col("position").cast("int").alias("rank"),
        *candidates_df.columns[1:],
    )


def _tune_probe_count(
    index: NeighbourIndex, sample: pa.Table, k: int, target_recall: float
) -> int:
    """Return the probe count that reaches the target recall against a brute-force search."""
    vectors_by_id = dict(
        zip(sample["vec_id"].to_pylist(), sample["embedding"].to_pylist())
    )
    broadcast_sample = index.blocks.sparkSession.sparkContext.broadcast(vectors_by_id)
    schema = f"{_CANDIDATES_SCHEMA}, dimension int, n_bits int, cells array<long>"
    ground_truth = _rank_top_k(
        index.blocks.mapInArrow(partial(_scan, broadcast_sample, k), schema), k
    )
    ground_truth = ground_truth.toArrow().to_pandas()
    depth = 4 * _WIDENING_FACTOR
    while len(ground_truth):
        hit_depths = []
        for (_, n_bits), pairs in ground_truth.groupby(["dimension", "n_bits"]):
            query_ids, query_indices = np.unique(pairs["query_id"], return_inverse=True)
            unit_vectors = _l2_normalize(
                np.array([vectors_by_id[query_id] for query_id in query_ids])
            )
            probed_cells = index.hashing.cells(unit_vectors, int(n_bits), depth)
            for query_index, cells in zip(query_indices, pairs["cells"], strict=True):
                hits = np.flatnonzero(
                    (probed_cells[query_index] == cells[:, None]).any(axis=0)
                )
                hit_depths.append(hits.min(initial=depth) + 1)
        if (
            required_depth := np.quantile(hit_depths, target_recall, method="higher")
        ) <= depth:
            return int(required_depth)
        depth *= _WIDENING_FACTOR
    return 1


def _build_hashed_block(hashing: CrossPolytopeHash, rows: pa.Table) -> pa.Table:
    vectors = _rescale(flatten_list_column(rows, "embedding").reshape(len(rows), -1))
    columns = {
        "ids": rows["vec_id"].to_numpy(),
        "vectors": vectors.ravel(),
        "cells": hashing.cells(
            _l2_normalize(vectors), rows["n_bits"][0].as_py()
        ).ravel(),
    }
    list_columns = {
        name: to_list_array(np.array([0, len(values)]), values)
        for name, values in columns.items()
    }
    metadata_columns = {
        name: rows[name][:1] for name in ("dimension", "block", "n_bits", "n_pages")
    }
    return pa.table(metadata_columns | list_columns)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield directory entries: each block's non-empty cells, grouped by page."""
    for row in iter_single_row_batches(batches):
        cells = np.unique(flatten_list_column(row, "cells"))[None]
        pages = cells % row["n_pages"][0].as_py()
        yield _group_cells_by_destination(
            row.select(["dimension", "block"]), cells, "page", pages
        )


def _build_directory_page(entries: pa.Table) -> pa.Table:
    """Return a single row with the page's (cell, block) pairs, sorted by cell."""
    cells = flatten_list_column(entries, "cells")
    blocks = repeat_per_item(entries, "block", "cells").astype(np.int32)
    order = np.argsort(cells)
    offsets = np.array([0, len(cells)])
    list_columns = {
        "cells": to_list_array(offsets, cells[order]),
        "blocks": to_list_array(offsets, blocks[order]),
    }
    return pa.table(
        {name: entries[name][:1] for name in ("dimension", "page")} | list_columns
    )


def _probes(
    hashing: CrossPolytopeHash, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_size = _CELLS_PER_BATCH // (hashing.n_tables * depth) + 1
    for batch in batches:
        for dimension in np.unique(batch["dimension"]):
            group = batch.filter(batch["dimension"].to_numpy() == dimension)
            for chunk in (
                group.slice(start, chunk_size)
                for start in range(0, len(group), chunk_size)
            ):
                unit_vectors = _l2_normalize(
                    flatten_list_column(chunk, "embedding").reshape(len(chunk), -1)
                )
                cells = hashing.cells(unit_vectors, chunk["n_bits"][0].as_py(), depth)
                pages = cells % chunk["n_pages"][0].as_py()
                yield _group_cells_by_destination(
                    chunk.select(["query_id", "dimension"]), cells, "page", pages
                )


def _route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up each query's probed cells in its directory page and group the matches by block."""
    cells = blocks = None
    for row in iter_single_row_batches(batches):
        if row["query_id"].null_count:
            cells = flatten_list_column(row, "cells")
            blocks = flatten_list_column(row, "blocks")
        elif (
            positions := _find_positions(cells, flatten_list_column(row, "cells"))[None]
        ).size:
            query = row.select(["query_id", "dimension"])
            yield _group_cells_by_destination(
                query, cells[positions], "block", blocks[positions]
            )


def _group_cells_by_destination(
    sources: pa.RecordBatch, cells: np.ndarray, name: str, destinations: np.ndarray
) -> pa.RecordBatch:
    """Return one row per source and destination, with the list of its ``cells``.

    The first axis of ``cells`` and ``destinations`` indexes the rows of ``sources``.
    """
    order = stable_argsort(destinations.ravel())
    source_indices = order // cells[0].size
    destinations = destinations.take(order).astype(np.int64)
    group_starts = np.flatnonzero(run_start_mask(destinations, source_indices))
    cell_lists = to_list_array(np.append(group_starts, len(order)), cells.take(order))
    grouped = sources.take(source_indices[group_starts]).append_column(
        name, pa.array(destinations[group_starts])
    )
    return grouped.append_column("cells", cell_lists)


def _find_positions(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of all occurrences of ``targets`` in ``sorted_values``."""
    start, end = (
        sorted_values.searchsorted(targets, side) for side in ("left", "right")
    )
    return ranges(start, end - start)


class _Block:
    """An in-memory block of vectors, indexed by cell."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.ids = flatten_list_column(row, "ids")
        self.vectors = flatten_list_column(row, "vectors").reshape(len(self.ids), -1)
        self.cells = flatten_list_column(row, "cells").reshape(len(self.ids), -1)
        self._norms, order = _norms(self.vectors), np.argsort(self.cells, axis=None)
        self._sorted_cells, self._members = (
            self.cells.take(order),
            order // self.cells.shape[1],
        )

    def members(self, cells: np.ndarray) -> np.ndarray:
        """Return the distinct indices of the vectors in the given cells."""
        members = np.sort(
            self._members.take(_find_positions(self._sorted_cells, cells))
        )
        return members[run_start_mask(members)]

    def nearest(
        self, query_id: int, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return (query id, vector index, cosine) for the top ``k``, excluding the query itself."""
        query = _rescale(query[None])
        candidates = candidates[self.ids[candidates] != query_id]
        # Unlike a matrix product, this gives identical vectors the same score at any position.
        dot_products = (self.vectors[candidates] * query).sum(axis=1)
        scores = dot_products / (self._norms[candidates] * _norms(query))
        if len(scores) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            candidates = candidates[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((self.ids[candidates], -scores))[:k]
        return np.full(len(top_k), query_id), candidates[top_k], scores[top_k]


def _rerank(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = None
    for batch in batches:
        results = []
        queries = batch["embedding"]
        probed_cells = batch["cells"]
        for row_index, query_id in enumerate(batch["query_id"].to_pylist()):
            if query_id is None:
                block = _Block(batch.slice(row_index, 1))
                continue
            query = queries[row_index].values.to_numpy()
            cells = probed_cells[row_index].values.to_numpy()
            query_ids, members, scores = block.nearest(
                query_id, query, block.members(cells), k
            )
            results.append((query_ids, block.ids[members], scores))
        if results:
            yield pa.record_batch(
                [*map(np.concatenate, zip(*results))], _CANDIDATES_SCHEMA.split()[::2]
            )


def _scan(
    sample: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_single_row_batches(batches):
        block = _Block(row)
        results = [
            block.nearest(query_id, np.array(query), np.arange(len(block.ids)), k)
            for query_id, query in sample.value.items()
            if len(query) == block.vectors.shape[1]
        ]
        if results:
            query_ids, members, scores = map(np.concatenate, zip(*results, strict=True))
            offsets = np.arange(len(members) + 1) * block.cells.shape[1]
            yield pa.record_batch(
                {"query_id": query_ids, "vec_id": block.ids[members], "score": scores}
                | {
                    name: pa.repeat(row[name][0], len(members))
                    for name in ("dimension", "n_bits")
                }
                | {"cells": to_list_array(offsets, block.cells[members].ravel())}
            )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale by a power of two, which preserves cosines and avoids over/underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / _norms(vectors)[:, None]


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))
