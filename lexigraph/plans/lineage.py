"""Lineage truncation backed by storage that survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lexigraph.plans.settings import INFER_CONSTRAINTS, session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a table is materialized, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    In local mode, a temporary folder is used if the setting is missing. On a cluster, executors
    could not access that folder, so a missing setting raises an error.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, "")
    if current_dir is None or urlparse(configured_dir).path not in current_dir:
        sc.setCheckpointDir(configured_dir or _create_local_temp_folder(sc.master))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a ``new_work_folder`` path and delete it recursively on exit."""
    path = new_work_folder(spark, purpose)
    try:
        yield path
    finally:
        _remove_work_folder(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return a DataFrame that reads from the checkpoint."""
    get_shared_folder(rows.sparkSession)
    # A checkpoint keeps the constraints inferred for its plan under their old column ids. Spark 4.1
    # then fails on a self-join of a union that contains the checkpoint.
    with session_settings(rows.sparkSession, {INFER_CONSTRAINTS: "false"}):
        return rows.checkpoint()


def fresh_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, so Spark estimates its size from the files.

    A checkpoint inherits the size estimate of its plan, and a join multiplies the estimates of its
    inputs. With iterative self-joins, the estimate soon has millions of digits and planning stalls.
    Such loops should use this instead of ``checkpoint`` and free old tables with ``release_tables``.
    """
    path = new_work_folder(rows.sparkSession, "table")
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _TABLE_FOLDERS[table] = path
    return table


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with ``fresh_table`` unless it is already such a table."""
    return rows if rows in _TABLE_FOLDERS else fresh_table(rows)


def write_bucketed_table(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Materialize ``rows`` as a bucketed ``fresh_table`` to join or group on ``key`` shuffle-free.

    The write does not shuffle either: each task writes one file per bucket that it has rows for.
    The table stays in the catalog only until its bucketing metadata has been read.
    """
    spark = rows.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    path = new_work_folder(spark, "table")
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.bucketBy(n_buckets, key).saveAsTable(
            table_name, "parquet", path=path
        )
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    _TABLE_FOLDERS[table] = path
    return table


def release_tables(*tables: DataFrame | None) -> None:
    """Delete the files of ``fresh_table`` results that are no longer needed.

    Other arguments are ignored, so only folders created by this process can be deleted.
    """
    for table in tables:
        if table in _TABLE_FOLDERS:
            _remove_work_folder(table.sparkSession, _TABLE_FOLDERS.pop(table))


def _remove_work_folder(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _create_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="lexigraph-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()
