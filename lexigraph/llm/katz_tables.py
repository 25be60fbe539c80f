"""Count, normalize and query the materialized n-gram table for one order of a Katz model.

N-grams are partitioned by context (all words but the last). A partition therefore holds every
continuation of a context and can compute the context's total and backoff weight locally. Hot
contexts are salted across several partitions; their partial sums are aggregated and broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm import mail
from lexigraph.llm.arrays import to_list_array, flatten_list_column, lengths_to_offsets
from lexigraph.llm.blobs import from_blob, to_blob
from lexigraph.llm.grams import (
    context_start_mask,
    count_ngrams,
    unique_ngrams,
    lookup_ngrams,
    hash_ngrams,
    pack_grams,
    unpack_grams,
)
from lexigraph.llm.vocabulary import START
from lexigraph.plans import skew
from lexigraph.plans.lineage import release_tables

_COUNTS_SCHEMA = (
    "shard long, grams binary, n_with_count array<long>, "
    "frequent array<struct<ids: array<long>, count: long>>"
)
_WEIGHTS_SCHEMA = (
    "shard long, grams binary, backoffs binary, "
    "hot_sums array<struct<context: long, total: double, freed: double, lower: double>>"
)

NgramExtractor = Callable[[mail.Shard], np.ndarray]


class LookupResult(NamedTuple):
    """For each n-gram, its log10 probability if it was seen, or else its log10 backoff weight."""

    log_weight: np.ndarray
    is_seen: np.ndarray


class Layout(NamedTuple):
    """Partitioning scheme: the partition count, sorted hot contexts, and salt count for each."""

    n_parts: int
    hot: np.ndarray
    spread: np.ndarray

    @classmethod
    def for_unigrams(cls, n_parts: int) -> "Layout":
        """Return the unigram layout, whose single empty context is salted across all partitions."""
        return cls(n_parts, np.empty((0, 1), np.int64), np.array([n_parts]))

    def routes(self, grams: np.ndarray) -> mail.Routes:
        """Route each n-gram to its partition, salting hot contexts by the last word."""
        partition_keys = hash_ngrams(grams[:-1])
        hot_indices = lookup_ngrams(self.hot, grams[:-1])
        salted = np.flatnonzero(hot_indices >= 0)
        partition_keys[salted] += (
            hash_ngrams(grams[-1:, salted]) % self.spread[hot_indices[salted]]
        )
        return mail.Routes.to(partition_keys % self.n_parts)


class _SharedParams(NamedTuple):
    """Parameters broadcast to all partitions: the layout, discounts and hot context aggregates."""

    layout: Layout
    discounts: np.ndarray
    hot_totals: np.ndarray
    hot_backoffs: np.ndarray


@dataclass(frozen=True)
class NgramTable:
    """A partitioned table of n-grams with their counts and backoff weights."""

    parts: DataFrame
    shared: Broadcast

    def look_up(
        self,
        query_shards: DataFrame,
        grams_of: NgramExtractor,
        apply_results: Callable[[mail.Shard, LookupResult], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Look up each materialized shard's n-grams and pass shard and results to ``apply_results``."""
        get_shared = partial(_read_shared_params, self.shared)

        def build_requests(shard: mail.Shard) -> pa.RecordBatch:
            grams = count_ngrams(grams_of(shard))[:-1]
            return _route_ngrams(
                shard["shard"], get_shared().layout.routes(grams), grams
            )

        def handle_responses(shard: mail.Shard, inbox: mail.Inbox) -> pa.RecordBatch:
            grams, inverse = unique_ngrams(grams_of(shard))
            routes = get_shared().layout.routes(grams)
            responses = zip(
                (np.empty(0), np.empty(0, bool)), *map(from_blob, inbox.letters)
            )
            result = LookupResult(
                *(
                    routes.restored(np.concatenate(arrays)).take(inverse)
                    for arrays in responses
                )
            )
            del grams, inverse, routes, responses
            return apply_results(shard, result)

        responses = mail.map_shards_with_inbox(
            self.parts.drop("hot_sums"),
            mail.map_shards(query_shards, build_requests),
            lambda partition, inbox: _answer_lookups(get_shared(), partition, inbox),
        )
        return mail.map_shards_with_inbox(
            query_shards, responses, handle_responses, schema
        )


def good_turing_discounts(n_with_count: Sequence[int]) -> np.ndarray:
    """Return discount ratios indexed by count, with a last entry of 1 for all larger counts.

    ``n_with_count[r]`` is the number of n-grams that occur ``r`` times; the last ``r`` is the first
    count that is not discounted (Katz, 1987). If these frequencies are too irregular to give ratios
    within (0, 1], fewer counts are discounted. As a last resort, only singletons are, by half.
    """
    n = np.array(n_with_count, float)
    for cutoff in range(len(n) - 1, 2, -1):
        counts = np.arange(1, cutoff)
        if n[1:cutoff].all() and (correction := cutoff * n[cutoff] / n[1]) < 1:
            turing_ratios = (counts + 1) * n[counts + 1] / (counts * n[counts])
            discounts = (turing_ratios - correction) / (1 - correction)
            if ((discounts > 0) & (discounts <= 1)).all():
                return np.array([1, *discounts, 1])
    return np.array([1, 0.5, 1])


def build_ngram_table(
    shards: DataFrame,
    grams_of: NgramExtractor,
    layout: Layout,
    lower: NgramTable | None,
    max_discounted: int,
    n_texts: int,
) -> tuple[NgramTable, Layout]:
    """Build the table of all n-grams in the materialized shards, and the next order's layout."""
    partial_counts = mail.map_shards(
        shards, partial(_emit_partial_counts, layout, grams_of)
    )
    merge_counts = partial(_merge_counts, max_discounted, skew.ROWS_PER_SALT)
    counts_df = mail.store_shards(
        mail.map_inboxes(partial_counts, merge_counts, _COUNTS_SCHEMA), layout.n_parts
    )
    sums = (F.sum(F.col("n_with_count")[count]) for count in range(max_discounted + 2))
    discounts = good_turing_discounts([n or 0 for n in counts_df.agg(*sums).first()])

    add_weights = partial(_add_backoff_weights, layout, discounts)
    grams_df = counts_df.select("shard", "grams")
    if lower is None:
        partitions = mail.map_shards(grams_df, add_weights, _WEIGHTS_SCHEMA)
    else:
        partitions = lower.look_up(
            grams_df, _extract_suffixes, add_weights, _WEIGHTS_SCHEMA
        )
    partitions = mail.store_shards(partitions, layout.n_parts)
    shared = (*layout, discounts, *_compute_hot_weights(partitions, layout))
    next_layout = _next_order_layout(counts_df, layout, n_texts)
    release_tables(counts_df)
    return (
        NgramTable(partitions, shards.sparkSession.sparkContext.broadcast(shared)),
        next_layout,
    )


def _read_shared_params(shared: Broadcast) -> _SharedParams:
    return _SharedParams(Layout(*shared.value[:3]), *shared.value[3:])


def _compute_hot_weights(
    partitions: DataFrame, layout: Layout
) -> tuple[np.ndarray, np.ndarray]:
    names = ("total", "freed", "lower")
    aggregated = (
        partitions.select(F.inline("hot_sums")).groupBy("context").sum(*names).toArrow()
    )
    sums = np.zeros((len(names), len(layout.spread)))
    sums[:, aggregated["context"].to_numpy()] = [
        aggregated[f"sum({name})"].to_numpy() for name in names
    ]
    return _compute_denominators(*sums[:2]), _compute_log_backoffs(*sums)


def _next_order_layout(counts_df: DataFrame, layout: Layout, n_texts: int) -> Layout:
    """Build the next layout, with the most frequent n-grams and the text start as hot contexts."""
    order = len(layout.hot) + 1
    frequent = counts_df.select(F.inline("frequent")).orderBy(F.desc("count"), "ids")
    frequent = frequent.limit(skew.MAX_HOT_KEYS).toArrow()
    ids = np.append(flatten_list_column(frequent, "ids"), [START] * order).reshape(
        -1, order
    )
    hot_contexts, inverse = unique_ngrams(ids.T)
    counts = np.bincount(inverse, np.append(frequent["count"].to_numpy(), n_texts))
    n_salts = np.clip(np.ceil(counts / skew.ROWS_PER_SALT), 1, layout.n_parts)
    return Layout(layout.n_parts, hot_contexts, n_salts.astype(np.int64))


def _compute_denominators(total: np.ndarray, freed: np.ndarray) -> np.ndarray:
    """Return the context totals, reserving one extra occurrence where no count was discounted."""
    return total + (freed == 0)


def _compute_log_backoffs(
    total: np.ndarray, freed: np.ndarray, lower: np.ndarray
) -> np.ndarray:
    """Return log10 of each context's leftover mass over the lower-order mass of its unseen words."""
    return np.log10(
        np.where(freed == 0, 1, freed)
        / _compute_denominators(total, freed)
        / (1 - lower)
    )


class _Partition:
    """A decoded partition: its n-grams, their context indices and the sums per context."""

    def __init__(self, ngram_counts: np.ndarray, discounts: np.ndarray) -> None:
        self.grams = ngram_counts[:-1]
        counts = ngram_counts[-1]
        is_context_start = context_start_mask(self.grams)
        self.contexts = self.grams[:-1].compress(is_context_start, axis=1)
        self.context = np.cumsum(is_context_start) - 1
        self.kept = counts * discounts.take(counts, mode="clip")
        self.total = np.bincount(self.context, counts)
        self.freed = np.bincount(self.context, counts - self.kept)


def _route_ngrams(
    sender: int, routes: mail.Routes, grams: np.ndarray
) -> pa.RecordBatch:
    return mail.build_messages(
        sender, routes.receivers, map(pack_grams, routes.parts(grams))
    )


def _emit_partial_counts(
    layout: Layout, grams_of: NgramExtractor, shard: mail.Shard
) -> pa.RecordBatch:
    ngram_counts = count_ngrams(grams_of(shard))
    return _route_ngrams(shard["shard"], layout.routes(ngram_counts[:-1]), ngram_counts)


def _merge_counts(
    max_discounted: int, hot_count: int, inbox: mail.Inbox
) -> pa.RecordBatch:
    ngram_counts = np.hstack([*map(unpack_grams, inbox.letters)])
    ngram_counts = count_ngrams(ngram_counts[:-1], ngram_counts[-1])
    grams = ngram_counts[:-1]
    counts = ngram_counts[-1]
    is_frequent = counts > hot_count
    ids = pa.array(grams[:, is_frequent].T.tolist(), pa.list_(pa.int64()))
    row = mail.shard_row(
        shard=inbox.shard,
        grams=pack_grams(ngram_counts),
        n_with_count=np.bincount(
            counts.clip(max=max_discounted + 2), minlength=max_discounted + 2
        ),
    )
    return row.append_column(
        "frequent", _single_row_struct_list(ids=ids, count=counts[is_frequent])
    )


def _extract_suffixes(stored: mail.Shard) -> np.ndarray:
    """Return a partition's n-grams without their first word and without their counts."""
    return unpack_grams(stored["grams"])[1:-1]


def _add_backoff_weights(
    layout: Layout,
    discounts: np.ndarray,
    stored: mail.Shard,
    below: LookupResult | None = None,
) -> pa.RecordBatch:
    """Add backoff weights to a partition. Unigrams back off only to the unknown word."""
    partition = _Partition(unpack_grams(stored["grams"]), discounts)
    lower = (
        np.bincount(partition.context, 10**below.log_weight)
        if below
        else np.zeros_like(partition.total)
    )
    sums = {"total": partition.total, "freed": partition.freed, "lower": lower}
    hot_indices = lookup_ngrams(layout.hot, partition.contexts)
    hot_sums = _single_row_struct_list(
        context=hot_indices[hot_indices >= 0],
        **{name: sums[name][hot_indices >= 0] for name in sums},
    )
    row = mail.shard_row(**stored, backoffs=to_blob(_compute_log_backoffs(**sums)))
    return row.append_column("hot_sums", hot_sums)


def _answer_lookups(
    shared: _SharedParams, stored: mail.Shard | None, inbox: mail.Inbox
) -> pa.RecordBatch:
    if not inbox.letters:
        return inbox.reply([])
    blocks = [*map(unpack_grams, inbox.letters)]
    split_points = lengths_to_offsets([block.shape[1] for block in blocks])[1:-1]
    queries = np.hstack(blocks)
    del blocks
    log_weight = np.zeros(queries.shape[1])
    is_seen = np.zeros(queries.shape[1], bool)
    if stored:
        partition = _Partition(unpack_grams(stored["grams"]), shared.discounts)
        denominators = _compute_denominators(partition.total, partition.freed)
        hot_indices = lookup_ngrams(shared.layout.hot, partition.contexts)
        denominators[hot_indices >= 0] = shared.hot_totals[
            hot_indices[hot_indices >= 0]
        ]
        indices = lookup_ngrams(partition.grams, queries)
        log_weight = np.log10(partition.kept / denominators[partition.context]).take(
            indices
        )
        is_seen = indices >= 0
        # An unseen context has a backoff weight of 1 (0 in log space).
        backoffs = np.append(*from_blob(stored["backoffs"]), 0)
        log_weight[~is_seen] = backoffs[
            lookup_ngrams(partition.contexts, queries[:-1, ~is_seen])
        ]
    unseen = np.flatnonzero(~is_seen)
    hot_indices = lookup_ngrams(shared.layout.hot, queries[:-1, unseen])
    log_weight[unseen[hot_indices >= 0]] = shared.hot_backoffs[
        hot_indices[hot_indices >= 0]
    ]
    return inbox.reply(
        map(
            to_blob, np.split(log_weight, split_points), np.split(is_seen, split_points)
        )
    )


def _single_row_struct_list(**fields: np.ndarray | pa.Array) -> pa.ListArray:
    structs = pa.StructArray.from_arrays([*fields.values()], [*fields])
    return to_list_array(np.array([0, len(structs)]), structs)
