"""SparkSession builders for the CLI and local runs. The library works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column slows down building iterative plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs generate more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the master set by ``spark-submit``, with optional config overrides."""
    conf = {**_DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def build_local_session(
    app_name: str, cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with shuffle partitions and page size tuned for small inputs."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(app_name, {**local_conf, **(settings or {})})
