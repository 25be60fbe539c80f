"""Find and collapse periodic runs: spans of text that repeat the same word sequence consecutively.

The search uses internal pattern matching (Kociumaka et al., 2015). A text is split into blocks of
1, 2, 4, ... words. Every run contains a block roughly as long as its period, which recurs one
period later, so each block looks up its occurrences in the adjacent window. These form an
arithmetic progression, leaving at most four candidate periods, each of which is extended maximally.

Texts are processed batch by batch within their partitions, so no shuffle is needed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lexigraph.llm.arrays import to_list_array, run_start_mask, slices
from lexigraph.llm.documents import select_texts_with_id
from lexigraph.llm.suffix_arrays import SuffixArray, WaveletTree
from lexigraph.llm.words import WordSpans

MIN_REPEATS = 4
MIN_WORDS = 6

_BATCH_BYTES = 1024 * 1024
_RESULT_SCHEMA = (
    "doc_id long, n_words long, "
    "runs array<struct<start: long, length: long, period: long>>, text string"
)


def collapse_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return ``(doc_id, n_words, runs, text)`` with each document's runs and its collapsed text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run
    ``(start, length, period)`` spans at least ``min_words`` words and at least ``min_repeats``
    times its smallest period, and cannot be extended in either direction. Runs may overlap and are
    sorted by start, then period. ``text`` drops every word after a run's first period and joins
    the remaining words with spaces.

    A null or empty text yields no runs and an empty string. Rows are processed independently, so
    duplicates are preserved; rows with a null id are dropped. Other columns are ignored, and an
    empty table yields an empty result. Text length is limited only by task memory, at 200 bytes
    per word.
    """
    if min_repeats < 3:
        raise ValueError("a run repeats its period at least three times")
    return select_texts_with_id(docs).mapInArrow(
        partial(_collapse_batches, min_repeats, min_words), _RESULT_SCHEMA
    )


def find_runs(symbols: np.ndarray, min_repeats: int, min_length: int) -> np.ndarray:
    """Return all runs as rows ``start``, ``end`` and ``period``. The last symbol must be unique."""
    suffix_array = SuffixArray(symbols)
    tree = WaveletTree(suffix_array.order)
    runs_by_level = [np.empty((3, 0), np.int64)]
    for level in range(len(suffix_array.ranks) - 1):
        block_start, period = _candidate_periods(suffix_array, tree, level, min_repeats)
        start = block_start - suffix_array.common_before(
            block_start, block_start + period
        )
        end = (
            block_start
            + period
            + suffix_array.common_after(block_start, block_start + period)
        )
        is_run = end - start >= np.maximum(min_repeats * period, min_length)
        runs_by_level.append(
            _keep_smallest_periods(np.stack([start, end, period])[:, is_run])
        )
    runs = _keep_smallest_periods(np.hstack(runs_by_level))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _candidate_periods(
    suffix_array: SuffixArray, tree: WaveletTree, level: int, min_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return start positions of blocks of ``2**level`` symbols, paired with candidate periods.

    A level covers the periods for which its block size is the largest that is guaranteed to occur
    twice in a run.
    """
    block_size = 1 << level
    min_period, period_limit = (
        -(-(n * block_size - 1) // (min_repeats - 1)) for n in (2, 4)
    )
    if min_period == period_limit:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    block_start = np.arange(0, len(suffix_array.order), block_size)
    low, high = suffix_array.ranges(block_start, level)
    block_start, low, high = _filter_arrays(high - low > 1, block_start, low, high)
    first = tree.successor(low, high, block_start + min_period)
    block_start, low, high, first = _filter_arrays(
        first < block_start + period_limit, block_start, low, high, first
    )
    candidates = [(block_start, first - block_start)]

    # The occurrences lie in a span whose period is the progression's step, and the block lies in
    # another such span. A longer period must align the starts or the ends of the two spans.
    second = tree.successor(low, high, first + 1)
    block_start, first, second = _filter_arrays(
        second < block_start + period_limit, block_start, first, second
    )
    block_pair = (block_start, block_start + second - first)
    match_pair = (first, second)
    candidates += [
        (block_start, second - block_start),
        (
            block_start,
            first
            - block_start
            + suffix_array.common_after(*match_pair)
            - suffix_array.common_after(*block_pair),
        ),
        (
            block_start,
            first
            - block_start
            - suffix_array.common_before(*match_pair)
            + suffix_array.common_before(*block_pair),
        ),
    ]
    block_start, period = np.hstack(candidates)
    in_range = (period >= min_period) & (
        period < np.minimum(period_limit, len(suffix_array.order) - block_start)
    )
    return _filter_arrays(in_range, block_start, period)


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by span, keeping the smallest period. Its multiples give the same span."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_start_mask(runs[0], runs[1])]


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    return tuple(array[mask] for array in arrays)


def _collapse_batches(
    min_repeats: int, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(
            pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
        ):
            words = WordSpans.between_spaces(batch["text"][row_slice])
            symbols, doc_offsets = _encode_symbols(words)
            start, end, period = find_runs(symbols, min_repeats, min_words)
            doc_indices = doc_offsets.searchsorted(start, "right") - 1

            coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
            np.add.at(coverage_deltas, start + period - doc_indices, 1)
            np.add.at(coverage_deltas, end - doc_indices, -1)
            runs = pa.StructArray.from_arrays(
                [start - doc_offsets[doc_indices], end - start, period],
                ["start", "length", "period"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_words": np.diff(words.offsets),
                    "runs": to_list_array(start.searchsorted(doc_offsets), runs),
                    "text": words.joined(
                        np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0
                    ),
                }
            )


def _encode_symbols(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated symbols and text offsets. Each text has its own alphabet and sentinel."""
    codes, vocabulary = words.numbered()
    doc_indices = np.arange(len(words.offsets) - 1)
    symbols = np.repeat(doc_indices << 32, np.diff(words.offsets) + 1)
    symbols |= np.insert(codes, words.offsets[1:], len(vocabulary))
    return symbols, words.offsets + np.arange(len(words.offsets))
