"""Test that plan helpers match native Spark results, salt hot keys and limit broadcast size."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lexigraph.plans import ordering, skew
from lexigraph.plans.layout import MAX_PARTITION_ROWS, choose_num_partitions
from lexigraph.plans.lineage import (
    CHECKPOINT_SETTING,
    write_bucketed_table,
    fresh_table,
    release_tables,
    scratch_folder,
    get_shared_folder,
    new_work_folder,
)
from lexigraph.sources.folders import exists
from tests.frames import create_df, collect_rows, create_string_df


@pytest.fixture
def skewed(spark):
    rows = [("hot", i) for i in range(60)] + [
        ("a", 1),
        ("a", 1),
        ("unmatched", 2),
        (None, 3),
    ]
    return create_df(spark, rows, "key string, value long")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, as_if_large, how):
    rows = [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)]
    lookup = create_df(spark, rows, "key string, extra long")
    salted = skew.salted_join(skewed, lookup, ["key"], how)
    assert Counter(collect_rows(salted)) == Counter(
        collect_rows(skewed.join(lookup, "key", how))
    )


def test_prepartitioned_join_matches_native_join(spark, skewed, as_if_large):
    lookup = create_df(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "key string, extra long"
    )
    joined = skew.join_prepartitioned(skewed, lookup, ["key"], at_most=60)
    assert Counter(collect_rows(joined)) == Counter(
        collect_rows(lookup.join(skewed, "key"))
    )


def test_duplicate_rows_are_spread_across_salts(spark):
    duplicates = spark.range(400, numPartitions=20).select(F.lit("hot").alias("key"))
    hot_keys = skew.find_hot_keys(
        duplicates.groupBy("key").count(), ["key"], rows_per_salt=100
    )
    assert skew.with_one_salt(duplicates, ["key"], hot_keys).distinct().count() == 4


def test_only_hot_keys_are_salted(skewed):
    hot_keys = skew.find_hot_keys(
        skewed.groupBy("key").count(), ["key"], rows_per_salt=15
    )
    salts = (
        skew.with_one_salt(skewed, ["key"], hot_keys)
        .select("key", skew.SALT_COL)
        .distinct()
    )
    assert Counter(key for key, _ in collect_rows(salts)) == {
        "hot": 4,
        "a": 1,
        "unmatched": 1,
        None: 1,
    }


def test_broadcast_limit_is_measured_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1_000)
    assert skew.fits_broadcast(create_string_df(spark, "word", ["short", None]))
    assert not skew.fits_broadcast(create_string_df(spark, "word", ["long" * 300]))
    assert not skew.fits_broadcast(spark.range(100))


def test_row_numbers_are_consecutive_across_partitions(skewed, as_if_large):
    numbered_df = ordering.numbered(
        skewed.dropna(), [F.desc("value")], "place", within=["key"]
    )
    expected = [("hot", i, 60 - i) for i in range(60)] + [("a", 1, 1), ("a", 1, 2)]
    assert sorted(collect_rows(numbered_df)) == sorted([*expected, ("unmatched", 2, 1)])


def test_long_ranges_are_expanded_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "NUMBERS_PER_ROW", 4)
    ranges = create_df(spark, [(1, 1), (2, 9), (10, 22)], "low long, high long")
    numbers = ordering.expand_range(ranges, F.col("low"), F.col("high"), "n")
    assert sorted(row.n for row in numbers.collect()) == list(range(1, 23))


def test_partition_count_scales_with_row_count(spark):
    assert choose_num_partitions(spark, 0) == 1
    assert choose_num_partitions(spark, MAX_PARTITION_ROWS) == 4
    assert choose_num_partitions(spark, 5_000 * MAX_PARTITION_ROWS) == 5_000


def test_work_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_work_folder(spark, "test")


def test_fresh_table_resets_join_size_estimate(spark):
    df = spark.range(100)
    for _ in range(4):
        df = df.join(df, "id")
    table = fresh_table(df)
    assert table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000
    assert table.count() == 100


def test_cleanup_deletes_only_temporary_data(spark):
    table = fresh_table(spark.range(3))
    file = table.inputFiles()[0]
    release_tables(None, table.select("id"), spark.read.parquet(file))
    assert exists(spark, file)
    with scratch_folder(spark, "test") as folder:
        table.write.parquet(folder)
    release_tables(table)
    assert not exists(spark, file) and not exists(spark, folder)


def test_nested_values_count_towards_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1_000)
    for length, fits in ((10, True), (1_000, False)):
        nested = F.create_map(F.lit(1), F.array(F.struct(F.lit("x" * length))))
        assert (
            skew.fits_broadcast(spark.range(1).select(nested.alias("nested"))) == fits
        )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_bucketed_table_is_aggregated_without_shuffle(spark, skewed):
    table = write_bucketed_table(skewed, "key", 3)
    counts = table.groupBy("key").count()
    assert dict(collect_rows(counts)) == {"hot": 60, "a": 2, "unmatched": 1, None: 1}
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert not spark.catalog.listTables()
    files = table.inputFiles()
    release_tables(table)
    assert files and not any(exists(spark, file) for file in files)
