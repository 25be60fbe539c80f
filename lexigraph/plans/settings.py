"""Job-scoped Spark session configuration."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INFER_CONSTRAINTS = "spark.sql.constraintPropagation.enabled"


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit.

    Settings are session-wide, so jobs that run in parallel threads should each use their own
    ``separate_session``.
    """
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def separate_session(
    spark: SparkSession, values: Mapping[str, str | int]
) -> SparkSession:
    """Create an isolated session that copies the settings of ``spark`` and applies ``values``."""
    session = spark.newSession()
    inherited_settings = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**inherited_settings, **values}.items():
        if key in values or spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a batch or streaming DataFrame so that ``session`` plans and executes it."""
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
