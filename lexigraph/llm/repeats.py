"""Passage-level deduplication: use recompression to remove text seen earlier in the corpus.

Documents are partitioned into shards of bounded size and processed in four stages:

1. Recompress each shard, which anchors every window of words on one high-level symbol.
2. Shuffle by anchor. A window whose anchor occurs nowhere else cannot be a duplicate.
3. Group the passages around each shared anchor and compare their windows word by word. Among equal
   windows, all but the earliest are duplicates. Hashes are thus only used to co-locate candidates.
4. Remove the words covered by duplicate windows from each shard.

A shard emits each distinct window once, so a passage in a third of all documents costs one entry
per shard. To avoid skew, the windows of a hot anchor are partitioned by their own hash instead.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.arrays import (
    to_list_array,
    flatten_list_column,
    items,
    lengths_to_offsets,
    group_by_destination,
    repeat_per_item,
    ranges,
    run_start_mask,
)
from lexigraph.llm.documents import deduplicate_texts, hash_fraction
from lexigraph.llm.recompression import (
    NO_ANCHOR,
    window_anchors,
    window_class_ids,
    window_hashes,
)
from lexigraph.llm.shards import shard_count
from lexigraph.llm.words import WordSpans

WINDOW_WORDS = 20
SHARD_BYTES = 4 * 1024 * 1024
HOT_ANCHOR = 4096

# ``place`` is a word's position within its shard. A span is ``length`` windows starting there.
# Rows flagged ``known`` were resolved locally by their shard and are only passed through.
_ANCHORS_SCHEMA = (
    "bucket long, shard long, known boolean, "
    "anchor array<long>, place array<int>, length array<int>"
)
_SPANS_SCHEMA = "shard long, anchor array<long>, place array<int>, length array<int>, is_hot array<boolean>"
_PASSAGES_SCHEMA = (
    "bucket long, shard long, known boolean, "
    "text array<string>, doc_id array<long>, place array<int>"
)
_REPEATS_SCHEMA = "shard long, place array<int>"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeated passages and return ``(doc_id, n_words, n_removed, text, removed)``.

    Words are split on ASCII whitespace. A word is removed if it is part of ``window`` consecutive
    words that also start earlier in the input: in a document with a smaller ID, or earlier in the
    same document. ``text`` is the remaining words joined by spaces, and ``removed`` lists the
    removed word ranges. Nothing is removed from null or short texts.

    Rows are deduplicated on ID and text, and rows with a null ID are dropped. Different texts with
    the same ID are separate documents, ordered by hash. A task needs memory for 30 times the size
    of a single document. Other columns are ignored, and empty input gives an empty result.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts = deduplicate_texts(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_shards = shard_count(docs.sparkSession, total_bytes, shard_bytes)
    # Range-partition on the hash, so shard order matches hash order for texts with the same ID.
    shards = texts.withColumn("hash", hash_fraction("doc_id", "text"))
    shards = shards.withColumn("shard", F.floor(F.col("hash") * n_shards))

    def cogroup_with_shards(
        messages: DataFrame, func: partial, schema: str
    ) -> DataFrame:
        return (
            shards.groupBy("shard")
            .cogroup(messages.groupBy("shard"))
            .applyInArrow(func, schema)
        )

    anchors = shards.groupBy("shard").applyInArrow(
        lambda shard: _emit_anchor_spans(window, n_shards, shard), _ANCHORS_SCHEMA
    )
    candidates = anchors.groupBy("bucket").applyInArrow(
        _find_shared_spans, _SPANS_SCHEMA
    )
    passages = cogroup_with_shards(
        candidates,
        partial(_emit_candidate_passages, window, n_shards),
        _PASSAGES_SCHEMA,
    )
    repeats = passages.groupBy("bucket").applyInArrow(
        lambda bucket: _find_duplicate_windows(window, bucket), _REPEATS_SCHEMA
    )
    return cogroup_with_shards(
        repeats, partial(_remove_duplicate_windows, window), _RESULT_SCHEMA
    )


def _emit_anchor_spans(window: int, n_buckets: int, shard: pa.Table) -> pa.Table:
    """Emit the spans of consecutive windows that share an anchor, bucketed by that anchor."""
    _, words = _read(shard)
    anchors, repeated_anchors = window_anchors(words.names(), window)
    positions = ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - window + 1, 0)
    )
    anchors = anchors[positions]
    run_starts = np.flatnonzero(
        run_start_mask(anchors, positions - np.arange(len(positions)))
    )
    anchor = anchors[run_starts]
    position = positions[run_starts].astype(np.int32)
    length = np.diff(run_starts, append=len(positions)).astype(np.int32)
    is_resolved = (anchor == NO_ANCHOR) | np.asarray(
        pc.is_in(anchor, pa.array(repeated_anchors))
    )

    # Other shards still need to know about an anchor that repeats locally. Emit it as a zero-length
    # span, with its span count stored in ``place``.
    resolved_anchors, n_spans = np.unique(anchor[is_resolved], return_counts=True)
    emitted_anchors = np.append(anchor[~is_resolved], resolved_anchors)
    unresolved = {
        "anchor": emitted_anchors.view(np.int64),
        "place": np.append(position[~is_resolved], n_spans.astype(np.int32)),
        "length": np.append(
            length[~is_resolved], np.zeros(len(resolved_anchors), np.int32)
        ),
    }
    spans = {"anchor": anchor.view(np.int64), "place": position, "length": length}
    resolved = {name: values[is_resolved] for name, values in spans.items()}
    return _build_shuffle_rows(shard, emitted_anchors % n_buckets, unresolved, resolved)


def _find_shared_spans(bucket: pa.Table) -> pa.Table:
    """Return the spans whose anchor occurs more than once, grouped by source shard."""
    codes = (
        pa.array(flatten_list_column(bucket, "anchor"))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_resolved = repeat_per_item(bucket, "known", "place")
    weights = np.where(
        flatten_list_column(bucket, "length") == 0,
        flatten_list_column(bucket, "place"),
        ~is_resolved,
    )
    n_spans = np.bincount(codes, weights)[codes]
    columns = {
        name: flatten_list_column(bucket, name)
        for name in ("anchor", "place", "length")
    }
    columns["is_hot"], is_shared = n_spans > HOT_ANCHOR, (n_spans > 1) | is_resolved
    source_shards = repeat_per_item(bucket, "shard", "place")[is_shared]
    return group_by_destination(
        "shard",
        source_shards,
        {name: values[is_shared] for name, values in columns.items()},
    )


def _emit_candidate_passages(
    window: int, n_buckets: int, shard: pa.Table, suspects: pa.Table
) -> pa.Table:
    """Emit the text of each candidate window's first occurrence in the shard, keyed by anchor."""
    doc_ids, words = _read(shard)
    anchor, position, length = (
        flatten_list_column(suspects, name) for name in ("anchor", "place", "length")
    )
    hot_anchors = [
        NO_ANCHOR,
        *np.unique(anchor[np.asarray(items(suspects, "is_hot"), bool)]),
    ]
    order = np.argsort(position)
    positions = ranges(position[order], length[order])
    shuffle_keys = np.repeat(anchor[order], length[order])

    covered = np.flatnonzero(_coverage_mask(positions, window, len(words.starts)))
    candidate_words = WordSpans(
        words.data, words.starts[covered], words.lengths[covered], words.offsets
    )
    covered_indices = np.searchsorted(covered, positions)
    is_duplicate = _is_duplicate(
        window_class_ids(candidate_words.numbered()[0], window)[covered_indices]
    )
    if (is_hot := np.isin(shuffle_keys, hot_anchors)).any():
        hashes = window_hashes(candidate_words.names(), window).view(np.int64)
        shuffle_keys[is_hot] = hashes[covered_indices[is_hot]]

    first_positions = positions[~is_duplicate]
    shuffle_keys = shuffle_keys[~is_duplicate]
    run_starts = np.flatnonzero(
        run_start_mask(shuffle_keys, first_positions - np.arange(len(first_positions)))
    )
    passages = {
        "text": words.passages(
            first_positions[run_starts],
            np.diff(run_starts, append=len(first_positions)) + window - 1,
        ),
        "doc_id": doc_ids[
            np.searchsorted(words.offsets, first_positions[run_starts], "right") - 1
        ],
        "place": first_positions[run_starts].astype(np.int32),
    }
    resolved = {
        "text": pa.repeat("", np.count_nonzero(is_duplicate)),
        "doc_id": np.zeros_like(positions[is_duplicate]),
        "place": positions[is_duplicate].astype(np.int32),
    }
    return _build_shuffle_rows(
        shard, shuffle_keys[run_starts] % n_buckets, passages, resolved
    )


def _find_duplicate_windows(window: int, bucket: pa.Table) -> pa.Table:
    """Return the windows that exactly match an earlier window, grouped by source shard."""
    shard, is_resolved = (
        repeat_per_item(bucket, name, "place") for name in ("shard", "known")
    )
    position = flatten_list_column(bucket, "place")
    order = np.flatnonzero(~is_resolved)
    order = order[
        np.lexsort((shard[order], flatten_list_column(bucket, "doc_id")[order]))
    ]
    words = WordSpans.between_spaces(items(bucket, "text").take(order))
    n_windows = np.diff(words.offsets) - window + 1
    class_ids = window_class_ids(words.numbered()[0], window)[
        ranges(words.offsets[:-1], n_windows)
    ]
    is_duplicate = _is_duplicate(class_ids)
    source_shards = np.append(
        shard[is_resolved], np.repeat(shard[order], n_windows)[is_duplicate]
    )
    positions = np.append(
        position[is_resolved], ranges(position[order], n_windows)[is_duplicate]
    )
    return group_by_destination(
        "shard", source_shards, {"place": positions.astype(np.int32)}
    )


def _remove_duplicate_windows(
    window: int, shard: pa.Table, repeats: pa.Table
) -> pa.Table:
    doc_ids, words = _read(shard)
    is_removed = _coverage_mask(
        flatten_list_column(repeats, "place"), window, len(words.starts)
    )
    n_words = np.diff(words.offsets)
    doc_index = np.repeat(np.arange(len(doc_ids)), n_words)
    run_starts = np.flatnonzero(run_start_mask(is_removed, doc_index))
    starts = run_starts[is_removed[run_starts]]
    ends = np.append(run_starts, len(is_removed))[1:][is_removed[run_starts]]
    doc_offsets = words.offsets[doc_index[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": n_words,
            "n_removed": np.diff(lengths_to_offsets(is_removed)[words.offsets]),
            "text": words.joined(~is_removed),
            "removed": to_list_array(np.searchsorted(starts, words.offsets), spans),
        }
    )


def _read(shard: pa.Table) -> tuple[np.ndarray, WordSpans]:
    """Return a shard's document IDs and words, sorted so that every stage sees the same order."""
    docs = shard.sort_by([(name, "ascending") for name in ("doc_id", "hash", "text")])
    return docs["doc_id"].to_numpy(), WordSpans.between_spaces(
        docs["text"].combine_chunks()
    )


def _coverage_mask(places: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """Return a mask of the words covered by windows starting at ``places`` (must be distinct)."""
    deltas = np.zeros(n_words + 1, np.int32)
    deltas[places] += 1
    deltas[places + window] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _is_duplicate(class_ids: np.ndarray) -> np.ndarray:
    return pd.Index(class_ids).duplicated()


def _build_shuffle_rows(
    shard: pa.Table,
    buckets: np.ndarray,
    unresolved: dict[str, np.ndarray],
    resolved: dict[str, np.ndarray],
) -> pa.Table:
    """Route unresolved entries to ``buckets`` and resolved entries to the shard's own bucket."""
    shard_id = shard["shard"][0].as_py()
    own_bucket = np.full(len(resolved["place"]), shard_id)
    return pa.concat_tables(
        [
            group_by_destination(
                "bucket", buckets, unresolved, shard=shard_id, known=False
            ),
            group_by_destination(
                "bucket", own_bucket, resolved, shard=shard_id, known=True
            ),
        ]
    )
