"""Recommended SparkSession configuration. The library also works with any other session."""

from pyspark.sql import SparkSession


def session_builder(app_name: str = "pulsegrid") -> SparkSession.Builder:
    """A builder that leaves the master, memory and `spark.checkpoint.dir` to the deployment."""
    settings = {
        # A grid search runs thousands of short jobs, far more than the Spark UI can display.
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Clean up a trainer's checkpointed beats once the trainer is garbage collected.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Capturing each column's Python call site takes longer than building the column.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Let streaming queries reuse the session's compiled code and Python workers.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
    }
    return SparkSession.builder.appName(app_name).config(map=settings)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes; negative if it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
