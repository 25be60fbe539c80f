"""Skew-resistant many-to-one joins, for data where one key holds a large share of the rows."""

from bisect import bisect
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.settings import SHUFFLE_PARTITIONS

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 250_000

# Caps the broadcast list of hot keys, at 16 bytes per key. Any key beyond the cap holds less than
# 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 100_000

SALT_COL = "_salt"
_KEY_HASH_COL = "_key_hash"
_N_SALTS_COL = "_n_salts"
_SALTS_PER_PARTITION = 4
_FIELD_BYTES = 16


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within ``BROADCAST_BYTES``."""
    return (
        rows.agg(F.sum(_estimate_row_bytes(rows))).first()[0] or 0
    ) <= BROADCAST_BYTES


def find_hot_keys(
    sizes: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return the hash and salt count of each key in ``(*keys, count)`` that needs multiple salts.

    The salt count is capped at a few per shuffle partition, as more would not reduce skew further.
    """
    max_salts = _SALTS_PER_PARTITION * int(
        sizes.sparkSession.conf.get(SHUFFLE_PARTITIONS)
    )
    return (
        sizes.filter(F.col("count") > rows_per_salt)
        .groupBy(F.xxhash64(*keys).alias(_KEY_HASH_COL))
        .agg(
            F.least(F.ceil(F.max("count") / rows_per_salt), F.lit(max_salts)).alias(
                _N_SALTS_COL
            )
        )
        .orderBy(F.desc(_N_SALTS_COL), _KEY_HASH_COL)
        .limit(MAX_HOT_KEYS)
    )


def with_one_salt(rows: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Add a salt column that assigns each row one of its key's salts.

    The salt is a hash of the row and its partition ID, so exact duplicates are distributed too.
    Unlike a random salt, it is deterministic when a task is retried after an executor is lost.
    """
    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), _N_SALTS_COL)
    return _with_salt_count(rows, keys, hot).select(*rows.columns, salt.alias(SALT_COL))


def replicate_by_salt(
    rows: DataFrame, keys: Sequence[str], hot: DataFrame
) -> DataFrame:
    """Replicate each row once per salt of its key."""
    salts = F.explode(F.sequence(F.lit(0), F.col(_N_SALTS_COL) - 1))
    return _with_salt_count(rows, keys, hot).select(
        *rows.columns, salts.alias(SALT_COL)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``rows`` to distribute them across tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The join keys must have the
    same types on both sides. ``rows`` is scanned a second time to count rows per key, unless
    ``sizes`` provides a cheaper upper bound as ``(*keys, count)``. Streaming input cannot be
    counted in advance and falls back to a plain join, so aggregate it first.
    """
    if rows.isStreaming:
        return rows.join(lookup, list(keys), how)
    if sizes is None:
        sizes = rows.groupBy(*keys).count()
    hot_keys = find_hot_keys(sizes, keys, ROWS_PER_SALT)
    salted_rows = with_one_salt(rows, keys, hot_keys)
    return salted_rows.join(
        replicate_by_salt(lookup, keys, hot_keys), [*keys, SALT_COL], how
    ).drop(SALT_COL)


def choose_join_strategy(lookup: DataFrame) -> Callable[..., DataFrame]:
    """Return a broadcast join function if ``lookup`` is small enough, otherwise ``salted_join``.

    The result is valid for any lookup of this size or smaller. Estimating the size evaluates
    ``lookup``, so pass a stored table or a checkpoint.
    """
    return _broadcast_join if fits_broadcast(lookup) else salted_join


def size_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``rows`` with a broadcast or salted join, based on its estimated size."""
    return choose_join_strategy(lookup)(rows, lookup, keys, how)


def partial_broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], key_count: Column
) -> DataFrame:
    """Run an inner join that shuffles only infrequent keys if ``lookup`` is too large to broadcast.

    ``lookup`` has one row per key, and ``key_count`` is an expression over it giving an upper bound
    on the number of ``rows`` with that key. The most frequent keys are broadcast, as many as are
    estimated to fit. Both inputs are scanned multiple times.
    """
    keys = list(keys)
    freq_bucket = F.floor(4 * F.log2(key_count + 1))
    bucket_sizes = sorted(
        lookup.groupBy(freq_bucket).agg(F.sum(_estimate_row_bytes(lookup))).collect(),
        reverse=True,
    )
    cumulative_bytes = list(accumulate(size for _, size in bucket_sizes))
    if max(cumulative_bytes, default=0) <= max(BROADCAST_BYTES, 0):
        return _broadcast_join(rows, lookup, keys)
    # Use a quarter of the limit: frequent keys are broadcast twice, and a plan may have two such joins.
    is_frequent = (
        freq_bucket > bucket_sizes[bisect(cumulative_bytes, BROADCAST_BYTES // 4)][0]
    )
    frequent_lookup = lookup.filter(is_frequent)
    rare_lookup = lookup.filter(~is_frequent)
    rare_rows = _broadcast_join(rows, frequent_lookup.select(*keys), keys, "left_anti")
    rare_joined = salted_join(
        rare_rows,
        rare_lookup,
        keys,
        sizes=rare_lookup.select(*keys, key_count.alias("count")),
    )
    return _broadcast_join(rows, frequent_lookup, keys).unionByName(rare_joined)


def join_prepartitioned(
    rows: DataFrame, partitioned: DataFrame, keys: Sequence[str], at_most: int
) -> DataFrame:
    """Run an inner join without shuffling ``partitioned``.

    ``partitioned`` must have one narrow row per key and be partitioned by ``keys``; ``rows`` is
    shuffled to match. ``at_most`` is an upper bound on the rows per key. If it exceeds
    ``ROWS_PER_SALT``, hot keys skip the shuffle and their few ``partitioned`` rows are broadcast.
    """
    keys = list(keys)
    if at_most <= ROWS_PER_SALT:
        return partitioned.join(rows.hint("shuffle_hash"), keys)
    hot_keys = F.broadcast(
        checkpoint(find_hot_keys(rows.groupBy(*keys).count(), keys, ROWS_PER_SALT))
    )
    is_hot = F.xxhash64(*keys) == F.col(_KEY_HASH_COL)
    non_hot_joined = partitioned.join(
        rows.join(hot_keys, is_hot, "left_anti").hint("shuffle_hash"), keys
    )
    return non_hot_joined.union(
        F.broadcast(partitioned.join(hot_keys, is_hot, "left_semi")).join(rows, keys)
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    return sum(
        _estimate_value_bytes(rows[field.name], field.dataType) for field in rows.schema
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Return an upper bound on the in-memory size of a value within a row, in bytes."""
    payload_bytes = zero = F.lit(0).cast("long")
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            zero,
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            zero,
            lambda acc, element: acc + _estimate_value_bytes(element, kind.elementType),
        )
    elif isinstance(kind, MapType):
        payload_bytes = _estimate_value_bytes(
            F.map_keys(value), ArrayType(kind.keyType)
        )
        payload_bytes += _estimate_value_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    return F.coalesce(payload_bytes, zero) + _FIELD_BYTES


def _broadcast_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Drop-in replacement for ``salted_join``. Nothing is shuffled, so ``sizes`` is ignored."""
    return rows.join(F.broadcast(lookup), list(keys), how)


def _with_salt_count(rows: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    return (
        rows.withColumn(_KEY_HASH_COL, F.xxhash64(*keys))
        .join(F.broadcast(hot), _KEY_HASH_COL, "left")
        .fillna({_N_SALTS_COL: 1})
    )
