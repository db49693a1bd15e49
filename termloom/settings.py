"""Spark configuration read by the library, and a session builder for its jobs."""

from pyspark.sql import SparkSession

BROADCAST_LIMIT = "spark.termloom.broadcastLimitBytes"
MODEL_LIMIT = "spark.termloom.modelLimitBytes"

_MEBIBYTE = 1 << 20

_JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast instead of shuffled."""
    return int(spark.conf.get(BROADCAST_LIMIT, str(64 * _MEBIBYTE)))


def get_model_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of an in-memory model such as a set of centroids."""
    return int(spark.conf.get(MODEL_LIMIT, str(256 * _MEBIBYTE)))


def get_training_pass_limit(spark: SparkSession) -> int:
    """Return the byte limit for models trained in one pass, which holds their previous, current and next state."""
    return get_model_limit(spark) // 3


def create_session_builder(app_name: str) -> SparkSession.Builder:
    """Create a session builder with the recommended job settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=_JOB_SETTINGS)
