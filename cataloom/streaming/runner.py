"""Helpers for running Structured Streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cataloom.sources import filesystem
from cataloom.workspace import scratch_scope

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Used if neither the caller nor the session sets a value. Not based on core count, since the cluster may scale up.
_DEFAULT_PARTITIONS = 16
# Late rows must not be dropped, so state never expires and has to be stored on disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    df: DataFrame, output: str, save_batch: Callable[[DataFrame, int], None]
) -> None:
    """Pass each micro-batch of new or updated rows to ``save_batch`` until all available data is processed.

    Offsets and state are stored in ``checkpoint`` under ``output``, so the next call resumes from
    there. An interrupted batch is replayed with the same ID and rows. Tables materialized by a
    batch are deleted once it is saved.
    """
    _start_query(df, output, save_batch, availableNow=True).awaitTermination()


def run_stateful_stream(
    df: DataFrame,
    output: str,
    save_batch: Callable[[DataFrame, int], None],
    state_partitions: int | None = None,
) -> None:
    """Run a stateful query like ``run_available_now``. ``state_partitions`` cannot change after the first run."""
    conf = df.sparkSession.conf
    original_conf = {
        key: conf.get(key, None)
        for key in (_SHUFFLE_PARTITIONS_KEY, *_ROCKSDB_STATE_STORE_CONF)
    }
    query_conf = {
        key: original_conf[key] or value
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
    }
    query_conf[_SHUFFLE_PARTITIONS_KEY] = (
        state_partitions
        or original_conf[_SHUFFLE_PARTITIONS_KEY]
        or _DEFAULT_PARTITIONS
    )
    try:
        for key, value in query_conf.items():
            conf.set(key, value)
        query = _start_query(df, output, save_batch, availableNow=True)
    finally:
        for key, value in original_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
    query.awaitTermination()


def start_background_stream(
    df: DataFrame,
    output: str,
    save_batch: Callable[[DataFrame, int], None],
    every_seconds: int,
) -> StreamingQuery:
    """Like ``run_available_now``, but run in the background on a processing-time trigger until stopped."""
    return _start_query(
        df, output, save_batch, processingTime=f"{every_seconds} seconds"
    )


def has_uncommitted_batch(spark: SparkSession, output: str) -> bool:
    """Return whether the checkpoint under ``output`` has a batch that was planned but not committed."""
    log_files = (
        filesystem.list_names(spark, f"{output}/checkpoint/{log}", "[0-9]*")
        for log in ("offsets", "commits")
    )
    last_planned_id, last_committed_id = (
        max(map(int, names), default=-1) for names in log_files
    )
    return last_planned_id > last_committed_id


def _start_query(
    df: DataFrame, output: str, save_batch: Callable[[DataFrame, int], None], **trigger
) -> StreamingQuery:
    def save_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            save_batch(batch_df, batch_id)

    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(save_with_cleanup)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{output}/checkpoint")
