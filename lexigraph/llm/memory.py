"""Utilities for limiting executor off-heap memory usage.

Python workers are reused across tasks, and allocators retain freed memory. The memory used by one
step's largest batch therefore stays resident during all later steps, so batches must be kept small
or their memory explicitly released.
"""

import ctypes
import sys
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

from lexigraph.plans.settings import session_settings

BATCH_BYTES = 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES`` for jobs run in this context."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    )


def release_unused_memory() -> None:
    """Release memory freed by Arrow to the OS, and by NumPy if ``malloc_trim`` is available."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def returning_memory(step: Callable) -> Callable:
    """Wrap ``step`` to call ``release_unused_memory`` after it returns."""

    @wraps(step)
    def wrapper(*args: object) -> object:
        result = step(*args)
        release_unused_memory()
        return result

    return wrapper
