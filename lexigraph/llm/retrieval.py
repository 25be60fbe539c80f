"""Routed search over a sharded BM25 index, querying all seeds at once with a few terms each.

1. Each shard sends every term's directory its local document frequency for the term and the seeds
   that query it.
2. The directory concatenates the shards' posting lists into a ring and routes each seed to the
   shards with the postings that follow it. A seed thus reaches only the shards that have its terms.
3. Each shard scores its unused documents against the seeds routed to them.

A seed reads at most ``reach`` postings per term, so each posting is read by at most that many
seeds. This splits a hot term (say, one in a third of the corpus) across its seeds and keeps the
work linear.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm import mail
from lexigraph.llm.arrays import lengths_to_offsets, ranges, run_start_mask
from lexigraph.llm.blobs import from_blob, pack_numbers, unpack_numbers
from lexigraph.llm.bm25 import Bm25Index
from lexigraph.llm.grams import unique_ngrams
from lexigraph.plans.lineage import fresh_table

# A global document number is the shard ID followed by this many bits for the position in the shard.
POSITION_BITS = 32

_SHARDS_PER_DIRECTORY = 4
_UNLIMITED = 2**62


@dataclass(frozen=True)
class RoutedSearch:
    """Search over a stored ``(shard, index)`` table. ``reach=None`` reads full posting lists."""

    shards: DataFrame
    n_shards: int
    reach: int | None
    max_seeds = math.inf

    def best_seeds(self, windows: DataFrame, unused: DataFrame) -> DataFrame:
        """Return ``(doc, seed, score)`` with the top-scoring seed of each retrieved unused doc.

        ``windows`` has a ``seed`` column, and ``unused`` has a ``doc`` array per ``shard``. Ties go
        to the nearest preceding seed. A seed never retrieves a copy with its own document ID.
        """
        seeds = windows.select(
            "seed", F.shiftright("seed", POSITION_BITS).alias("shard")
        )
        seeds = mail.copartition_with_shards(seeds, self.n_shards).groupBy("shard")
        active_docs = unused.join(
            seeds.agg(F.collect_set("seed").alias("seeds")), "shard", "left"
        )
        shards = self.shards.select("shard", "index").join(
            active_docs.hint("shuffle_hash"), "shard"
        )
        reach = self.reach or _UNLIMITED
        n_directories = -(-self.n_shards // _SHARDS_PER_DIRECTORY)
        term_counts = mail.map_shards(
            shards, partial(_emit_term_counts, reach, n_directories)
        )
        requests = mail.map_inboxes(term_counts, partial(_route_seeds, reach))
        score_fn = partial(_score_shard, reach)
        schema = "doc long, seed long, score double"
        return fresh_table(
            mail.map_shards_with_inbox(shards, requests, score_fn, schema)
        )


class _ShardPostings:
    """Postings of a shard's seeds and unused documents. Term ``n`` starts at ``bounds[n]``."""

    def __init__(self, stored: mail.Shard) -> None:
        self.doc_ids, self.term_ids, *arrays = from_blob(stored["index"])
        self.index = Bm25Index(*arrays)
        self.first_doc = stored["shard"] << POSITION_BITS
        is_seed, self.is_unused = masks = np.zeros((2, len(self.doc_ids)), bool)
        for mask, name in zip(masks, ("seeds", "doc"), strict=True):
            mask[np.array(stored[name] or [], np.int64) - self.first_doc] = True
        posting_docs = self.index.holders
        queries = self.index.queries
        self.postings = np.flatnonzero(masks.any(axis=0)[posting_docs])
        self.bounds = self.postings.searchsorted(
            lengths_to_offsets(self.index.n_holding)
        )

        # For each query term of each seed: the seed, the term and the local postings after it.
        queries = queries[is_seed[posting_docs[queries]]]
        self.seeds = self.first_doc + posting_docs[queries].astype(np.int64)
        self.after = self.postings.searchsorted(queries) + 1
        self.terms = self.bounds.searchsorted(self.after) - 1
        self.n_after = self.bounds[self.terms + 1] - self.after


def _emit_term_counts(
    reach: int, n_directories: int, stored: mail.Shard
) -> pa.RecordBatch:
    """Emit ``(term, n_postings, 0)`` per term and ``(term, n_after, 1 + position)`` per query."""
    shard = _ShardPostings(stored)
    n_postings = np.diff(shard.bounds)
    term_counts = np.stack([shard.term_ids, n_postings, np.zeros_like(n_postings)])
    queries = np.stack([shard.term_ids[shard.terms], shard.n_after, shard.seeds + 1])
    queries[2] -= shard.first_doc
    records = np.hstack(
        [
            term_counts.compress(n_postings > 0, 1),
            queries.compress(shard.n_after < reach, 1),
        ]
    )
    routes = mail.Routes.to(records[0] % n_directories)
    payloads = map(pack_numbers, routes.parts(records))
    return mail.build_messages(stored["shard"], routes.receivers, payloads)


def _route_seeds(reach: int, inbox: mail.Inbox) -> pa.RecordBatch:
    """Send each shard the posting range that each seed reads, as ``(term, offset, count, ...)``."""
    messages = [*map(unpack_numbers, inbox.letters)]
    sender = np.repeat(
        np.arange(len(messages)), [message.shape[1] for message in messages]
    )
    term, count, seed_ordinal = np.hstack(messages)
    keys = term * len(messages) + sender
    queries = np.flatnonzero(seed_ordinal)
    posting_lists = np.flatnonzero((seed_ordinal == 0) & np.isin(term, term[queries]))
    posting_lists = posting_lists[np.argsort(keys[posting_lists])]
    offsets = lengths_to_offsets(count[posting_lists])

    # A seed continues from the end of its own shard's list, then wraps around to the ring's start.
    low, high = (
        offsets[term[posting_lists].searchsorted(term[queries], side)]
        for side in ("left", "right")
    )
    next_offset = offsets[keys[posting_lists].searchsorted(keys[queries]) + 1]
    n_remaining = np.minimum(high - low - 1, reach) - count[queries]
    begin = np.append(next_offset, low)
    end = np.append(
        np.minimum(next_offset + n_remaining, high),
        low + n_remaining - (high - next_offset),
    )
    query, begin, end = (
        column[begin < end] for column in (np.tile(queries, 2), begin, end)
    )

    first_list = offsets.searchsorted(begin, "right") - 1
    n_lists = offsets.searchsorted(end) - first_list
    query, begin, end = (np.repeat(column, n_lists) for column in (query, begin, end))
    list_index = ranges(first_list, n_lists)
    begin, end = np.maximum(begin, offsets[list_index]), np.minimum(
        end, offsets[list_index + 1]
    )
    seeds = inbox.senders[sender[query]], seed_ordinal[query] - 1
    requests = np.stack([term[query], begin - offsets[list_index], end - begin, *seeds])
    routes = mail.Routes.to(inbox.senders[sender[posting_lists[list_index]]])
    return mail.build_messages(
        inbox.shard, routes.receivers, map(pack_numbers, routes.parts(requests))
    )


def _score_shard(reach: int, stored: mail.Shard, inbox: mail.Inbox) -> pa.RecordBatch:
    shard = _ShardPostings(stored)
    requests = np.hstack(
        [np.empty((5, 0), np.int64), *map(unpack_numbers, inbox.letters)]
    )
    term_ids, offsets, counts, seed_shards, seed_positions = requests
    requested_terms = shard.term_ids.searchsorted(term_ids)
    starts = np.append(shard.after, shard.bounds[requested_terms] + offsets)
    counts = np.append(np.minimum(shard.n_after, reach), counts)
    term = np.repeat(np.append(shard.terms, requested_terms), counts)
    seed = np.repeat(
        np.append(shard.seeds, seed_shards << POSITION_BITS | seed_positions), counts
    )
    posting = shard.postings.take(ranges(starts, counts))
    position = shard.index.holders.take(posting).astype(np.int64)

    is_match = shard.is_unused[position]
    local = np.flatnonzero(seed >> POSITION_BITS == stored["shard"])
    is_match[local] &= (
        shard.doc_ids[position[local]] != shard.doc_ids[seed[local] - shard.first_doc]
    )
    term, seed, posting, position = (
        column[is_match] for column in (term, seed, posting, position)
    )
    (position, seed), pair_ids = unique_ngrams(np.stack([position, seed]))
    score = np.bincount(pair_ids, shard.index.weights(term, posting)).astype(float)

    is_run_start = run_start_mask(position)
    starts = np.flatnonzero(is_run_start)
    best_score = np.maximum.reduceat(score, starts)
    doc = shard.first_doc + position
    distance = np.where(
        score == best_score[np.cumsum(is_run_start) - 1],
        (doc - seed) % _UNLIMITED,
        _UNLIMITED,
    )
    best_seed = (doc[starts] - np.minimum.reduceat(distance, starts)) % _UNLIMITED
    return pa.record_batch({"doc": doc[starts], "seed": best_seed, "score": best_score})
