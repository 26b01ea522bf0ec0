"""Stage exported tables as job inputs: partitioned zone directories and a replayed topic."""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leafline.functions.names import HOUR_PARTITION_COLUMNS
from leafline.functions.utc import period_number
from leafline.runtime import Scratch
from leafline.sources.appender import write_partitioned
from leafline.sources.files import Folder
from leafline.sources.tables import read_table, repartition_small_scan, table_path
from leafline.sources.topics import ALL_TOPICS, StartingOffsets, filter_from_offsets
from leafline.sources.zones import ProcessedZone, Quarantine, RawZone
from leafline.streaming.replay import Replay
from leafline.streaming.runner import StreamOptions

# Processing-time interval covered by each replay batch, regardless of log or cluster size.
REPLAY_SPAN = timedelta(days=2)

# Target range of stored topic log bytes per state partition during a replay.
_MIN_BYTES_PER_STATE_PARTITION = 2 * 2**20
_MAX_BYTES_PER_STATE_PARTITION = 512 * 2**20


def read_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone export, restoring its partition column names."""
    return read_table(spark, data_dir, "raw_zone").withColumnsRenamed(
        {f"zone_{name}": name for name in HOUR_PARTITION_COLUMNS}
    )


def read_processed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the processed zone export, restoring its stored column names."""
    return read_table(spark, data_dir, "processed_zone").withColumnRenamed(
        "zone_hour", "hour"
    )


def read_declared_root_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the declared fields whose schema label can be a root tag. Namespaced roots are treated as undeclared."""
    return read_table(spark, data_dir, "declared_fields").filter(
        ~F.col("schema_label").startswith("{")
    )


class Workspace:
    """Temporary zones, quarantine and checkpoint location for a single run, all initially empty."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._log = Folder(spark, table_path(data_dir, "topic_records"))
        self._cores = spark.sparkContext.defaultParallelism
        self._root = Scratch(spark).folder
        self.raw = RawZone(spark, self._root / "raw")
        self.processed = ProcessedZone(spark, self._root / "processed")
        self.quarantine = Quarantine(spark, self.path("quarantine"))
        self.checkpoint = self.path("checkpoint")

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def load_raw_zone(self) -> RawZone:
        write_partitioned(
            read_raw_export(self._spark, self._data_dir),
            HOUR_PARTITION_COLUMNS,
            lambda writer: writer.parquet(self.raw.path),
        )
        return self.raw

    def load_processed_zone(self) -> ProcessedZone:
        df = read_processed_export(self._spark, self._data_dir)
        write_partitioned(
            df, ["date_partition"], lambda writer: writer.parquet(self.processed.path)
        )
        return self.processed

    def replay(
        self,
        batch_number: Column | None = None,
        subscribe: str = ALL_TOPICS,
        offsets: StartingOffsets = "earliest",
    ) -> Replay:
        """Prepare a replay of the subscribed topics from ``offsets``, with one ``REPLAY_SPAN`` per batch by default."""
        messages = filter_from_offsets(
            read_table(self._spark, self._data_dir, "topic_records"), offsets
        )
        if subscribe != ALL_TOPICS:
            messages = messages.filter(F.col("topic") == subscribe)
        if batch_number is None:
            batch_number = period_number("processing_time", REPLAY_SPAN)
        num_batches = max(1, messages.select(batch_number).distinct().count())
        return Replay(
            repartition_small_scan(messages, str(self._log), num_batches),
            self.path("replay"),
            batch_number,
            subscribe,
        )

    def stream_log(
        self,
        start_query: Callable[[DataFrame, StreamOptions], StreamingQuery],
        batch_number: Column | None = None,
    ) -> StreamingQuery:
        """Run a streaming query over the full topic log."""
        with self.replay(batch_number) as replay:
            return replay.feed(
                lambda: start_query(
                    replay.topic.read_stream(self._spark), self.replay_options()
                )
            )

    def replay_options(self) -> StreamOptions:
        """Return options for a stream fed by ``replay``, scaling the state partition count with the log size."""
        log_bytes = self._log.size()
        parallelism = min(
            self._cores, math.ceil(log_bytes / _MIN_BYTES_PER_STATE_PARTITION)
        )
        num_partitions = max(
            parallelism, log_bytes // _MAX_BYTES_PER_STATE_PARTITION, 1
        )
        return StreamOptions(self.checkpoint, state_partitions=num_partitions)

    def drain_options(self) -> StreamOptions:
        """Return options for a stream that processes all available data and then stops."""
        return StreamOptions(self.checkpoint, drain=True, state_partitions=self._cores)
