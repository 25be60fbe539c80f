"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of keys in [0, 2**31). Sorting packed integers is much faster."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def flatten_list_column(table: pa.Table | pa.RecordBatch, col_name: str) -> np.ndarray:
    """Flatten a numeric list column into a NumPy array."""
    return items(table, col_name).to_numpy()


def items(table: pa.Table | pa.RecordBatch, col_name: str) -> pa.Array:
    """Flatten a list column into an Arrow array."""
    return _combine_chunks(table[col_name]).flatten()


def repeat_per_item(table: pa.Table, col_name: str, list_col: str) -> np.ndarray:
    """Repeat each value of a scalar column once per element of that row's ``list_col``."""
    return np.repeat(
        table[col_name].to_numpy(),
        _combine_chunks(table[list_col]).value_lengths().to_numpy(),
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting the values at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_by_destination(
    destination_col: str,
    destinations: np.ndarray,
    columns: Mapping[str, np.ndarray | pa.Array],
    **constants: int | bool,
) -> pa.Table:
    """Return one row per destination, collecting each column into a list in input order.

    A shuffle then moves a few large rows instead of millions of small ones. ``constants`` are added
    to every row as literal columns.
    """
    downcast_keys = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(downcast_keys, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(downcast_keys[order]))
    offsets = np.append(group_starts, len(order))
    return pa.table(
        {destination_col: destinations[order[group_starts]].astype(np.int64)}
        | {name: np.full(len(group_starts), value) for name, value in constants.items()}
        | {
            name: to_list_array(offsets, values.take(order))
            for name, values in columns.items()
        }
    )


def slices(lengths: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding ``budget`` by at most one item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // budget)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(lengths)])


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each row as a single-row batch."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
