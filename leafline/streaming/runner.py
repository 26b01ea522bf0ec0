"""Start streaming queries with shared checkpoint, trigger and state store configuration."""

import logging
from collections.abc import Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from leafline.functions.utc import to_interval_string
from leafline.runtime import is_local_mode, session_settings
from leafline.settings import require_settings
from leafline.sources.appender import BatchWriter
from leafline.sources.files import Folder

logger = logging.getLogger(__name__)

_LOG_INTERVAL_SECONDS = 10

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Applied only to keys that are not already set on the session.
_DEFAULT_CONF = {
    # Keep state off-heap in RocksDB with changelog checkpointing, so it can exceed available memory.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions locally before the shuffle to limit skew from high-volume senders.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # State eviction can wait until the next non-empty micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# On a mounted filesystem, the default manager spawns several shell commands per checkpoint file.
_MOUNTED_FS_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    The query resumes from ``checkpoint``. ``every`` is the trigger interval; if unset, micro-batches
    run back to back. With ``drain``, the query stops after processing all available data.
    ``state_partitions`` is fixed by the first run and defaults to ``spark.sql.shuffle.partitions``.
    """

    checkpoint: str
    every: timedelta | None = None
    drain: bool = False
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        require_settings(checkpoint=self.checkpoint)


def start_stream(
    df: DataFrame,
    batch_writer: BatchWriter,
    options: StreamOptions,
    output_mode: str = "append",
    needs: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_writer``, with SQL config overrides from ``needs``."""
    spark, query_future = df.sparkSession, Future()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID comes from the checkpoint, so a new checkpoint never reuses an idempotency token.
        batch_writer(batch_df, f"{query_future.result().id}-{batch_id}")

    writer = df.writeStream.foreachBatch(write_batch).outputMode(output_mode)
    if options.drain:
        writer = writer.trigger(availableNow=True)
    elif options.every:
        writer = writer.trigger(processingTime=to_interval_string(options.every))

    defaults = _DEFAULT_CONF | (
        _MOUNTED_FS_CONF if Folder(spark, options.checkpoint).is_mounted else {}
    )
    if is_local_mode(spark):
        # Each state partition writes files on every batch, so Spark's default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = options.state_partitions
    with session_settings(spark, settings | dict(needs or {})):
        query_future.set_result(
            writer.start(checkpointLocation=str(options.checkpoint))
        )
    return query_future.result()


def await_with_logging(query: StreamingQuery) -> None:
    """Wait for the query to terminate, logging each non-empty micro-batch. Raise if the query fails."""
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_LOG_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and progress.numInputRows:
                last_batch_id = progress.batchId
                logger.info(
                    "Batch %d took %d ms: %s",
                    last_batch_id,
                    progress.batchDuration,
                    _format_progress(progress),
                )


def _format_progress(progress: StreamingQueryProgress) -> str:
    metrics = {"read": progress.numInputRows}
    for observed in progress.observedMetrics.values():
        metrics |= observed.asDict()
    for operator in progress.stateOperators:
        metrics |= {
            "dropped as late": operator.numRowsDroppedByWatermark,
            "keys in state": operator.numRowsTotal,
        }
    return ", ".join(f"{count} {label}" for label, count in metrics.items())
