"""Recommended Spark session configuration for the jobs."""

from pyspark.sql import SparkSession


def session_builder() -> SparkSession.Builder:
    """Return a builder with the static configs, which must be set before the session starts. None affect results.

    By default PySpark sends the Python call site of every column expression to the JVM for error messages, at several
    round trips each. The parsing plans have many expressions, and streaming rebuilds them for every micro-batch.
    """
    return SparkSession.builder.appName("tallybook").config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
