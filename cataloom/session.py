"""Spark session configuration."""

from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import cataloom

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only to keys that are not already set on the session.
_DEFAULT_CONFIG = {
    # HTML and JSON compress well and are costly to parse, so even small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so fall back from whole-stage to per-operator codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Size estimates ignore compression and exploded arrays, so all but tiny tables need runtime statistics
# before they are broadcast. Applied only if neither threshold is already set.
_BROADCAST_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for running the jobs. ``master`` defaults to the value from spark-submit."""
    builder = SparkSession.builder.appName("cataloom").config(map=_STARTUP_CONFIG)
    if master:
        builder = builder.master(master)
    return apply_default_config(builder.config(map=dict(settings or {})).getOrCreate())


def apply_default_config(spark: SparkSession) -> SparkSession:
    """Apply the default job configuration without overriding explicit settings."""
    defaults = {
        key: value
        for key, value in _DEFAULT_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    if all(spark.conf.get(key, None) is None for key in _BROADCAST_LIMITS):
        defaults |= _BROADCAST_LIMITS
    for key, value in defaults.items():
        spark.conf.set(key, value)
    return spark


def register_pickle_by_value() -> None:
    """Pickle this package's helpers by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(cataloom)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about 8 MB unless already configured. Spark only supports this per session."""
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of duplicate JSON keys unless already configured. Spark only supports this per session."""
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) is None:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
