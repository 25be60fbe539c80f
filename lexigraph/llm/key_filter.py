"""A Bloom filter of size-bounded broadcast bitmaps, for filtering a scan without a shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.plans.lineage import fresh_table
from lexigraph.plans.skew import salted_join

# Limit the 64-bit words per broadcast bitmap (16 MB with their indices) and the number of bitmaps.
BITMAP_WORDS = 2**20
MAX_BITMAPS = 16

_BITS_PER_KEY = 16


class BloomFilter:
    """A single-hash Bloom filter, sized for a materialized table of distinct ``members``.

    It has no false negatives and a false positive rate of at most about 1 in 16. If the members
    need more than ``MAX_BITMAPS`` bitmaps, it falls back to a join, which is exact but shuffles.
    """

    def __init__(self, members: DataFrame, keys: Sequence[str]) -> None:
        self._members = members.select(*keys)
        self._keys = list(keys)
        self._n_bitmaps = max(
            math.ceil(members.count() * _BITS_PER_KEY / 64 / BITMAP_WORDS), 1
        )
        key_hash = F.xxhash64(*keys)
        n_words = self._n_bitmaps * BITMAP_WORDS
        self._word = (F.shiftrightunsigned(key_hash, 6) % n_words).alias("bitmap_word")
        one = F.lit(1).cast("long")
        bit_index = F.pmod(key_hash, 64).cast("int")
        self._bit = F.call_function("shiftleft", one, bit_index)
        if self._n_bitmaps <= MAX_BITMAPS:
            bits = F.bit_or(self._bit).alias("bits")
            self._bitmaps = fresh_table(members.groupBy(self._word).agg(bits))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose keys may be members and rows whose keys definitely are not."""
        if self._n_bitmaps > MAX_BITMAPS:
            return tuple(
                salted_join(df, self._members, self._keys, how).select(df.columns)
                for how in ("left_semi", "left_anti")
            )
        joined = df.select("*", self._word)
        bit_columns = [f"bits_{n}" for n in range(self._n_bitmaps)]
        for bitmap_index, column in enumerate(bit_columns):
            bitmap = self._bitmaps.filter(
                F.col("bitmap_word") % len(bit_columns) == bitmap_index
            )
            bitmap = F.broadcast(bitmap.withColumnRenamed("bits", column))
            joined = joined.join(bitmap, "bitmap_word", "left")
        might_contain = F.coalesce(*bit_columns, F.lit(0)).bitwiseAND(self._bit) != 0
        return joined.filter(might_contain).select(df.columns), joined.filter(
            ~might_contain
        ).select(df.columns)
