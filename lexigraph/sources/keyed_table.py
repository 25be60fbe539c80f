"""A plain Parquet table with one row per key and idempotent upserts."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexigraph.plans.lineage import checkpoint
from lexigraph.plans.skew import fits_broadcast, size_aware_join
from lexigraph.sources.folders import VersionedFolders

CHANGES_PER_SNAPSHOT = 16

_VERSION_COLUMN = "_version"


class KeyedTable:
    """A merge-on-read table of versioned change folders. Reads return the latest row per key.

    An upsert writes only the changed rows and commits them atomically. After
    ``CHANGES_PER_SNAPSHOT`` upserts the table is compacted into a full snapshot, which bounds
    the number of folders that a read has to merge.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._changes = VersionedFolders(spark, path, "change")
        self._snapshots = VersionedFolders(spark, path, "snapshot")

    def next_version(self) -> int:
        """Return the lowest version that ``upsert`` would apply, which is 0 for a new table."""
        latest = self._changes.latest()
        return latest[0] + 1 if latest else 0

    def notes(self) -> list[dict[str, Any]]:
        """Return the metadata of every upsert, oldest first."""
        return [self._changes.note(path) for path in self._changes.complete().values()]

    def note(self, before: int | None = None) -> dict[str, Any]:
        """Return the metadata of the latest upsert, or of the latest one ``before`` a version."""
        latest = self._changes.latest(before)
        return self._changes.note(latest[1]) if latest else {}

    def upsert(self, df: DataFrame, version: int, **metadata: Any) -> None:
        """Insert or replace rows, one per key. Versions up to the latest commit are skipped."""
        if version < self.next_version():
            return
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        self._changes.add(version, partial(self._write, typed_df), **metadata)
        if len(self._folders(before=None)) > CHANGES_PER_SNAPSHOT:
            self._snapshots.add(version, partial(self._write, self.read()))

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as they were ``before`` a version.

        ``only`` restricts the read to the keys in that DataFrame. As long as the changes since the
        last snapshot are small, the bulk of the table is scanned without a shuffle.
        """
        version_dfs = [
            self.spark.read.schema(self.schema)
            .parquet(path)
            .withColumn(_VERSION_COLUMN, F.lit(version))
            for version, path in self._folders(before)
        ]
        if not version_dfs:
            return self._no_rows()
        if only is not None:
            keys_df = self._keys_of(only)
            version_dfs = [
                df.join(keys_df, self.keys, "left_semi") for df in version_dfs
            ]
        table_df, *change_dfs = version_dfs
        if change_dfs:
            changes_df = reduce(DataFrame.union, change_dfs)
            row_num = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION_COLUMN))
            )
            latest_df = (
                changes_df.withColumn("_age", row_num)
                .filter(F.col("_age") == 1)
                .drop("_age")
            )
            table_df = table_df.join(
                self._keys_of(changes_df), self.keys, "left_anti"
            ).unionByName(latest_df)
        return table_df.select(*self.schema.names)

    def read_groups(self, groups: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but return only rows matching ``groups``, which holds leading key columns.

        Files are sorted by key, so row groups outside the range of the first key are skipped.
        """
        groups = checkpoint(groups.distinct())
        first_key = F.col(self.keys[0])
        min_key, max_key = groups.agg(F.min(first_key), F.max(first_key)).first()
        in_range_df = self.read(before).filter(first_key.between(min_key, max_key))
        return size_aware_join(in_range_df, groups, groups.columns, "left_semi").select(
            *self.schema.names
        )

    def history(self, after: int = -1) -> DataFrame:
        """Return the rows of all upserts ``after`` a version, with a ``version`` column."""
        change_dfs = (
            self.spark.read.schema(self.schema)
            .parquet(path)
            .withColumn("version", F.lit(version))
            for version, path in self._changes.complete(after).items()
        )
        return reduce(
            DataFrame.union, change_dfs, self._no_rows().withColumn("version", F.lit(0))
        )

    def _no_rows(self) -> DataFrame:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(*null_columns)

    def _keys_of(self, df: DataFrame) -> DataFrame:
        keys_df = df.select(*self.keys)
        return F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df

    def _write(self, df: DataFrame, path: str) -> None:
        # Sort by key so that a filter on the first key, such as a day, can skip most of a file.
        df.sortWithinPartitions(*self.keys).write.parquet(path)

    def _folders(self, before: int | None) -> list[tuple[int, str]]:
        snapshot = self._snapshots.latest(before)
        changes = self._changes.complete(after=snapshot[0] if snapshot else -1).items()
        visible_changes = [
            change for change in changes if before is None or change[0] < before
        ]
        return [snapshot, *visible_changes] if snapshot else visible_changes
