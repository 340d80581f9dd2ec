"""SparkSession factory with defaults tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    # Delete checkpoint files when their DataFrames are garbage-collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No session adds its own JARs, and per-session class loaders slow down codegen compilation for every stage.
    "spark.sql.artifact.isolation.enabled": "false",
    # A micro-batch runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing and, by default, the master are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("ebbline").config(
        map={**_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
