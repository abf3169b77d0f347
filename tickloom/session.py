"""Spark session configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each stream runs in its own session. These two settings avoid recompiling the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# On a local disk, Spark's default checkpoint file manager spawns several shell processes per file.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``.

    The library's results do not depend on these settings, so any other session can be used instead.
    """
    defaults = (
        DEFAULTS | LOCAL_DEFAULTS if master and master.startswith("local") else DEFAULTS
    )
    builder = SparkSession.builder.appName("tickloom").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
