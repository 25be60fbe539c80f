"""Exact search over a sharded BM25 index for a bounded block of seeds, using all their terms.

1. The block's terms are broadcast, and each shard ranks its unused documents for every seed.
2. The per-shard rankings are merged and truncated where a shard could have omitted a better hit.
3. In priority order, each seed is greedily assigned the best unused documents on its result page.
   A seed that exhausts its page stays open and is searched again.

Memory usage is bounded throughout, but the total work is quadratic in the corpus size.
"""

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm import mail
from lexigraph.llm.arrays import (
    flatten_list_column,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)
from lexigraph.llm.blobs import from_blob, to_blob
from lexigraph.llm.block_scores import SCORE_UNIT, QueryBlock
from lexigraph.llm.bm25 import Bm25Index
from lexigraph.llm.memory import returning_memory
from lexigraph.llm.retrieval import POSITION_BITS
from lexigraph.plans.lineage import fresh_table, release_tables

# Per-block limits on seeds, tokens (excluding the last seed), and hits across all result pages.
MAX_SEEDS = 4096
_BLOCK_TOKENS = 2**24
_BLOCK_HITS = 2**22

_DOCS_AT_ONCE = 2560
_SEEDS_PER_BATCH = 192

_SHARDS_PER_MERGER = 8
_HITS_PER_MERGER = 2**19


class _QueryBlock(NamedTuple):
    """Seed queries in priority order. Seed ``i`` already has ``n_held[i]`` of the ``held`` ids."""

    held: np.ndarray
    n_held: np.ndarray
    queries: QueryBlock


class BlockSearch:
    """Searches a materialized ``(shard, index)`` table for the seeds of ``size``-token windows.

    When seeds compete for the same documents, blocks shrink and their result pages grow.
    """

    def __init__(self, shards: DataFrame, n_shards: int, size: int) -> None:
        self.n_shards = n_shards
        self.max_seeds = MAX_SEEDS
        self._shards = shards.select("shard", "index")
        self._size = size
        self._taken = None

    def best_seeds(self, windows: DataFrame, unused: DataFrame) -> DataFrame:
        """Return ``(doc, seed, score)`` assignments, prioritizing seeds with the least free space.

        ``windows`` holds the chunks ``(doc, doc_id, doc_tokens, length, seed)``, and ``unused`` the
        ``doc`` and ``length`` arrays of each ``shard``. A seed is never assigned an id already in
        its window, and only one unused row per id is a candidate.
        """
        seeds = self._next_seeds(windows)
        if not len(seeds):
            return windows.select("doc", "seed", F.lit(0.0).alias("score")).limit(0)
        block = windows.sparkSession.sparkContext.broadcast(tuple(self._block(seeds)))
        page_size = max(_BLOCK_HITS // len(seeds), 1)
        # Almost every shard contributes fewer hits than this to a page.
        depth = math.ceil(
            page_size / self.n_shards + 3 * math.sqrt(page_size / self.n_shards) + 2
        )
        mergers_per_shard = max(
            len(seeds) * depth / _HITS_PER_MERGER, 1 / _SHARDS_PER_MERGER
        )
        n_mergers = min(math.ceil(mergers_per_shard * self.n_shards), len(seeds))

        shards = self._shards.join(
            unused.where(F.size("doc") > 0).hint("shuffle_hash"), "shard"
        )
        rankings = mail.map_shards(
            shards, partial(_rank_shard, block, depth, n_mergers)
        )
        pages = mail.map_inboxes(rankings, partial(_merge_shard_hits, page_size))
        assign_hits = partial(
            _assign_hits_to_seeds, seeds["seed"].to_numpy(), seeds["room"].to_numpy()
        )
        assignments = mail.map_inboxes(
            pages, assign_hits, "doc long, seed long, score double, fills boolean"
        )
        release_tables(self._taken)
        self._taken = fresh_table(assignments)
        block.destroy()

        n_filled = self._taken.where("fills").count()
        self.max_seeds = min(max(2 * n_filled, self.max_seeds // 2, 1), MAX_SEEDS)
        return self._taken.drop("fills")

    def _next_seeds(self, windows: DataFrame) -> pa.Table:
        seed_tokens = F.max(F.when(F.col("doc") == F.col("seed"), F.col("doc_tokens")))
        seeds = windows.groupBy("seed").agg(
            (self._size - F.sum("length")).alias("room"),
            F.collect_list("doc_id").alias("held"),
            seed_tokens.alias("doc_tokens"),
        )
        seeds = seeds.orderBy("room", "seed").limit(self.max_seeds).toArrow()
        return seeds.filter(
            lengths_to_offsets(seeds["doc_tokens"].to_numpy())[:-1] < _BLOCK_TOKENS
        )

    def _block(self, seeds: pa.Table) -> _QueryBlock:
        terms = mail.map_shards(
            self._shards, partial(_emit_seed_terms, seeds["seed"].to_numpy())
        )
        (row,) = mail.map_inboxes(
            terms, _build_block_queries, "arrays binary"
        ).collect()
        doc_counts = seeds["held"].combine_chunks().value_lengths().to_numpy()
        return _QueryBlock(
            flatten_list_column(seeds, "held"),
            doc_counts,
            QueryBlock(*from_blob(row.arrays)),
        )


def _emit_seed_terms(seeds: np.ndarray, stored: mail.Shard) -> pa.RecordBatch:
    doc_ids, term_ids, *arrays = from_blob(stored["index"])
    index = Bm25Index(*arrays)
    seed_idx = np.flatnonzero(seeds >> POSITION_BITS == stored["shard"])
    doc_to_seed = np.zeros(len(doc_ids), np.min_scalar_type(len(seed_idx)))
    doc_to_seed[seeds[seed_idx] - (stored["shard"] << POSITION_BITS)] = 1 + np.arange(
        len(seed_idx)
    )
    posting_seeds = doc_to_seed[index.holders]
    postings = np.flatnonzero(posting_seeds)
    terms = lengths_to_offsets(index.n_holding).searchsorted(postings, "right") - 1
    n_terms = np.bincount(posting_seeds[postings], minlength=len(seed_idx) + 1)[1:]
    terms = term_ids[terms[np.argsort(posting_seeds[postings], kind="stable")]]
    payloads = [to_blob(seed_idx, n_terms, terms)] if len(seed_idx) else []
    return mail.build_messages(stored["shard"], np.zeros(len(payloads)), payloads)


@returning_memory
def _build_block_queries(inbox: mail.Inbox) -> pa.RecordBatch:
    """Build the serialized ``QueryBlock`` that maps each term to the seeds containing it."""
    seed_idx, n_terms, terms = map(np.concatenate, zip(*map(from_blob, inbox.letters)))
    seed_order = np.argsort(seed_idx)
    terms = terms[ranges(lengths_to_offsets(n_terms)[seed_order], n_terms[seed_order])]
    return mail.shard_row(arrays=to_blob(*QueryBlock.build(terms, n_terms[seed_order])))


def _rank_shard(
    shared: Broadcast, depth: int, n_mergers: int, stored: mail.Shard
) -> pa.RecordBatch:
    """Send each seed's top ``depth`` hits in this shard to its merger; smaller ids win ties."""
    block, (doc_ids, term_ids, *arrays) = _QueryBlock(*shared.value), from_blob(
        stored["index"]
    )
    lengths = np.zeros(len(doc_ids), np.int32)
    lengths[np.array(stored["doc"]) - (stored["shard"] << POSITION_BITS)] = stored[
        "length"
    ]
    unused = np.flatnonzero(lengths)
    unused = unused[run_start_mask(doc_ids[unused])]
    columns, top_keys = block.queries.columns, []
    excluded_columns = np.repeat(columns, block.n_held)
    for positions in np.array_split(unused, -(-len(unused) // _DOCS_AT_ONCE)):
        scores = block.queries.scores(Bm25Index(*arrays), term_ids, positions)
        excluded_rows = pd.Index(doc_ids[positions]).get_indexer(block.held)
        scores[
            excluded_rows[excluded_rows >= 0], excluded_columns[excluded_rows >= 0]
        ] = -1
        top_keys = [
            _top_k(
                np.hstack([*top_keys, _top_k_keys(scores, positions, depth)[columns]]),
                depth,
            )
        ]
        del scores

    def serialize_hits(keys: np.ndarray) -> bytes:
        scores, positions = np.divmod(np.sort(-keys), 1 << POSITION_BITS)
        cutoffs = -scores[:, -1] * (len(unused) > depth)
        return to_blob(
            cutoffs,
            *(arr.astype(np.int32) for arr in (-scores, positions, lengths[positions]))
        )

    payloads = map(serialize_hits, np.array_split(*top_keys, n_mergers))
    return mail.build_messages(stored["shard"], np.arange(n_mergers), payloads)


def _top_k_keys(scores: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Return the ``depth`` largest packed (score, position) keys for each column of scores.

    They must lie in the ``depth`` row chunks with the highest maxima, so only those chunks and any
    trailing rows are compared.
    """
    n_rows, n_columns = scores.shape
    chunk_size = max(math.isqrt(n_rows // (2 * depth)), 1)
    end = n_rows - n_rows % chunk_size
    chunk_maxima = (
        scores
        if chunk_size == 1
        else scores[:end].reshape(-1, chunk_size, n_columns).max(axis=1)
    )
    keys = np.empty((n_columns, min(depth, n_rows)), np.int64)
    for batch_start in range(0, n_columns, _SEEDS_PER_BATCH):
        batch = slice(batch_start, batch_start + _SEEDS_PER_BATCH)
        rows = np.arange(n_rows)
        candidates = scores[:, batch].T
        if chunk_size > 1:
            top_chunks = _top_k(
                _keys(chunk_maxima[:, batch].T, rows[:end:chunk_size]), depth
            )
            starts, tail_rows = -top_chunks & (1 << POSITION_BITS) - 1, np.tile(
                rows[end:], (len(candidates), 1)
            )
            rows = np.hstack(
                [*(starts + offset for offset in range(chunk_size)), tail_rows]
            )
            candidates = np.take_along_axis(candidates, rows, axis=1)
        keys[batch] = _top_k(_keys(candidates, places.take(rows)), depth)
    return keys


@returning_memory
def _merge_shard_hits(page: int, inbox: mail.Inbox) -> pa.RecordBatch:
    """Merge hits into one page per seed, cut off at the highest score a shard may have omitted.

    Documents that share no term with the seed are included only if no others remain.
    """
    cutoffs, *columns = zip(*map(from_blob, inbox.letters))
    scores, positions, lengths = (
        [arr.reshape(len(cutoffs[0]), -1) for arr in parts] for parts in columns
    )
    docs = [
        (shard << POSITION_BITS) + pos
        for shard, pos in zip(inbox.senders, positions, strict=True)
    ]
    order = np.argsort(-np.hstack(scores), axis=1, kind="stable")[:, :page]
    columns = [
        np.take_along_axis(np.hstack(parts), order, axis=1)
        for parts in (scores, docs, lengths)
    ]
    meets_cutoff = (
        columns[0] >= np.max([*cutoffs, columns[0][:, 0] > 0], axis=0)[:, None]
    )
    payload = to_blob(
        meets_cutoff.sum(axis=1), *(column[meets_cutoff] for column in columns)
    )
    return mail.build_messages(inbox.shard, np.zeros(1), [payload])


@returning_memory
def _assign_hits_to_seeds(
    seeds: np.ndarray, rooms: np.ndarray, inbox: mail.Inbox
) -> pa.RecordBatch:
    """Greedily assign unused hits to each seed, deserializing one merger's pages at a time."""
    parts = []
    used_docs = np.zeros(0, np.int64)
    seed_capacities = zip(seeds, rooms, strict=True)
    for n_hits, scores, docs, lengths in map(from_blob, inbox.letters):
        codes, unique_docs = pd.factorize(docs, size_hint=len(n_hits))
        is_unused = ~np.isin(unique_docs, used_docs)
        for start, end in pairwise(lengths_to_offsets(n_hits)):
            (seed, capacity), available = next(seed_capacities), start + np.flatnonzero(
                is_unused[codes[start:end]]
            )
            cum_lengths = np.cumsum(lengths[available])
            assigned = available[: cum_lengths.searchsorted(capacity) + 1]
            is_unused[codes[assigned]] = False
            fills_window = cum_lengths[: len(assigned)] >= capacity
            parts.append(
                (
                    docs[assigned],
                    np.full(len(assigned), seed),
                    scores[assigned] * SCORE_UNIT,
                    fills_window,
                )
            )
        used_docs = np.union1d(used_docs, unique_docs[~is_unused])
    return pa.record_batch(
        [*map(np.concatenate, zip(*parts))], ["doc", "seed", "score", "fills"]
    )


def _keys(scores: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Pack sort keys that are larger for higher scores and, on ties, for earlier positions."""
    return (scores.astype(np.int64, order="C") << POSITION_BITS) - places


def _top_k(keys: np.ndarray, count: int) -> np.ndarray:
    if keys.shape[1] > count:
        keys.partition(-count)
    return keys[:, -count:]
