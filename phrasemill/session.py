"""SparkSession setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # N-grams have high cardinality within a task, so most lookups would miss the small first-level aggregate hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``SETTINGS`` and any overrides. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("phrasemill")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
