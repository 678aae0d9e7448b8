"""Build a SparkSession with recommended settings. The jobs also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the full plan description after every stage, and these plans are large.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join and output partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The jobs share most of their transformations, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site for each column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave `master` unset under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("closebook")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | dict(settings or {})).getOrCreate()
