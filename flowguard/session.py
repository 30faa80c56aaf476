"""Spark session setup for the command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    # Results never depend on the session time zone; it only affects how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site for every column takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from `spark-submit` or `settings`."""
    config = {**SESSION_CONFIG, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
