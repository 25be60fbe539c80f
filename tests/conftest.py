"""Shared fixtures for the Spark session and the test data directories."""

import os

import pytest

from lexigraph.operators import pages
from lexigraph.plans import skew
from lexigraph.plans.settings import session_settings
from lexigraph.session import build_local_session
from tests.small_tables import write_tables, generate_table_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional UTC offset exposes any dependence on local dates or hours.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Thousands of tiny jobs don't benefit from the optimising JIT compiler or file checksums.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # They also don't need per-session class loaders or detailed query plans in the Spark UI.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Skip disk preallocation, since the streaming state holds only a few rows.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }
    session = build_local_session("lexigraph tests", cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_table_rows())


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small inputs onto the large-data code paths: salting, chunking and no broadcasts."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(pages, "PIECE_WORDS", 10)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        yield
