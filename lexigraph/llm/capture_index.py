"""Build a globally sorted index of captures with an external merge sort.

Each task sorts its captures into runs and range-partitions the runs at shared splitters. All run
segments between two splitters go to one task, which merges them with a loser tree (Knuth, 1973).
Splitters are full sort keys, so a hot URL's history can span as many partitions as it needs.
"""

import bisect
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from lexigraph.llm.arrays import to_list_array
from lexigraph.llm.shards import shard_count
from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.ordering import numbered

CAPTURES_PER_PART = 200_000

_SORT_COLUMNS = ("url_key", "micros", "record_key", "archive", "offset")
_SAMPLES_PER_PART = 16
_NULL_TIME_MICROS = -(2**63)

# Regex groups: host, port, path and query.
_URL_PATTERN = (
    r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\.)?"
    r"([^/?#]*?)(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
)


def url_key(url: Column) -> Column:
    """Canonicalize a URL to the SURT form of web archive indexes, e.g. ``com,example)/a?x=1&y=2``.

    Lowercases the URL, drops the scheme, user info, "www.", default port and fragment, reverses the
    host and sorts the query parameters. Non-URL text is only lowercased; null gives an empty key.
    """
    lower_url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(lower_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_params = F.array_join(F.sort_array(F.split(query, "&")), "&")
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_params)),
    )
    return F.when(lower_url.rlike(_URL_PATTERN), key).otherwise(lower_url)


def build_capture_index(
    records: DataFrame, part_captures: int = CAPTURES_PER_PART
) -> DataFrame:
    """Index ``read_warc`` records: drop payloads and add ``url_key``, ``part`` and ``position``.

    ``(part, position)`` orders all captures by URL key and timestamp, with ties broken by record
    id, archive and offset. Null URLs and timestamps sort first. One splitter per partition is
    collected to the driver.
    """
    sort_keys = {
        "url_key": url_key(F.col("url")),
        "micros": F.coalesce(F.unix_micros("captured_at"), F.lit(_NULL_TIME_MICROS)),
        "record_key": F.coalesce("record_id", F.lit("")),
    }
    captures = checkpoint(
        records.withColumns(sort_keys).drop(
            "payload", "captured_at", "part", "position"
        )
    )
    n_captures = captures.count()
    splitters = _sample_range_bounds(
        captures,
        n_captures,
        shard_count(records.sparkSession, n_captures, part_captures),
    )
    part_field, position_field = (
        StructField(name, LongType()) for name in ("part", "position")
    )
    capture_schema = captures.schema.toNullable()
    runs = captures.mapInArrow(
        partial(_build_sorted_runs, splitters, part_captures),
        StructType([part_field, StructField("run", ArrayType(capture_schema))]),
    )
    merged = runs.groupBy("part").applyInArrow(
        _merge_sorted_runs, StructType([*capture_schema, part_field, position_field])
    )
    captured_at = F.timestamp_micros(
        F.nullif(F.col("micros"), F.lit(_NULL_TIME_MICROS))
    )
    return merged.withColumn("captured_at", captured_at).drop("micros", "record_key")


def with_capture_number(index: DataFrame) -> DataFrame:
    """Add a ``capture`` column with each row's 1-based row number within its URL key."""
    return numbered(index, ["part", "position"], "capture", within=["url_key"])


def loser_tree_merge(keys: Sequence, run_offsets: Sequence[int]) -> Iterator[int]:
    """Merge the sorted runs delimited by ``run_offsets``, yielding indices in ascending key order.

    Each internal node stores the run that lost there, so the winner's next key is compared only
    with the losers on its path to the root: about log2(k) comparisons per key for k runs. The merge
    is stable: earlier runs win ties.
    """
    heads = list(run_offsets[:-1])
    ends = run_offsets[1:]
    k = len(heads)

    def precedes(run: int, other: int) -> bool:
        if heads[run] == ends[run] or heads[other] == ends[other]:
            return heads[other] == ends[other]
        return (keys[heads[run]], run) < (keys[heads[other]], other)

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if k else 0
    for _ in keys:
        yield heads[winner]
        heads[winner] += 1
        node = winner + k
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _sample_range_bounds(
    captures: DataFrame, n_captures: int, n_partitions: int
) -> list[tuple]:
    """Return sort keys that split the captures into roughly equal ranges, using a hash sample."""
    stride = max(n_captures // (n_partitions * _SAMPLES_PER_PART), 1)
    is_sampled = F.xxhash64("url_key", "micros", "record_key", "offset") % stride == 0
    sample = numbered(
        captures.filter(is_sampled).select(*_SORT_COLUMNS), _SORT_COLUMNS, "place"
    )
    bounds = sample.filter(F.col("place") % _SAMPLES_PER_PART == 0).select(
        *_SORT_COLUMNS
    )
    return sorted(map(tuple, bounds.collect()))


def _build_sorted_runs(
    splitters: list[tuple], run_captures: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered = [first_batch]
        while (
            sum(map(len, buffered)) < run_captures
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
        run = pa.concat_batches(buffered).sort_by(
            [(name, "ascending") for name in _SORT_COLUMNS]
        )
        partition_ids = [bisect.bisect_left(splitters, key) for key in _keys(run)]
        partition_ids, starts = np.unique(
            np.array(partition_ids, np.int64), return_index=True
        )
        rows = pa.StructArray.from_arrays(run.columns, run.schema.names)
        yield pa.record_batch(
            {
                "part": partition_ids,
                "run": to_list_array(np.append(starts, len(run)), rows),
            }
        )


def _merge_sorted_runs(pieces: pa.Table) -> pa.Table:
    runs = pieces["run"].combine_chunks()
    captures = pa.Table.from_struct_array(runs.flatten())
    order = list(loser_tree_merge(_keys(captures), runs.offsets.to_pylist()))
    partition_ids = pa.repeat(pieces["part"][0], len(order))
    merged = captures.take(order).append_column("part", partition_ids)
    return merged.append_column("position", pa.array(np.arange(len(order))))


def _keys(captures: pa.Table | pa.RecordBatch) -> list[tuple]:
    return list(
        zip(*(captures[name].to_pylist() for name in _SORT_COLUMNS), strict=True)
    )
