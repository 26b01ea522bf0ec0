"""Message topics backed by Kafka, or by a folder of Parquet files when no broker is available.

Both return the columns of ``MESSAGE_SCHEMA``, so jobs can use them interchangeably.
"""

import json
import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.functions.text import nested_literal
from leafline.settings import require_settings
from leafline.sources.appender import (
    IdempotentAppender,
    BatchWriter,
    read_complete_batches,
)
from leafline.sources.files import Folder
from leafline.sources.tables import file_stream_reader

MESSAGE_SCHEMA = (
    "msg_key string, msg_value binary, topic string, partition_id bigint, msg_offset bigint, "
    "msg_time timestamp, time_type int"
)

# The columns that identify a message within its topic.
POSITION_COLUMNS = ("partition_id", "msg_offset")

# Wildcard topic name that subscribes to all topics in the broker or folder.
ALL_TOPICS = "*"

# "earliest", "latest", or the first offset to read per partition. Unlisted partitions start at the earliest offset.
StartingOffsets = str | Mapping[int, int]

_KAFKA_FORMAT = "kafka"
_KAFKA_EARLIEST = -2


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector, e.g. security settings or ``maxOffsetsPerTrigger``.
    ``partitions`` is the topic's partition count, required only when starting from explicit offsets.
    """

    bootstrap_servers: str
    name: str
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        require_settings(bootstrap_servers=self.bootstrap_servers, topic=self.name)

    def read_stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Read the topic as a stream. ``starting_offsets`` applies only to a new checkpoint."""
        return from_kafka_rows(
            spark.readStream.load(
                format=_KAFKA_FORMAT, **self.source_options(starting_offsets)
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka_rows(
            spark.read.load(format=_KAFKA_FORMAT, **self.source_options("earliest"))
        )

    def sender(self, spark: SparkSession) -> BatchWriter:
        """Return a writer that publishes each row's ``msg_value``, keyed by ``msg_key`` if that column exists."""

        def send(messages_df: DataFrame, token: str) -> None:
            key_columns = (
                [F.col("msg_key").alias("key")]
                if "msg_key" in messages_df.columns
                else []
            )
            records_df = messages_df.select(
                *key_columns, F.col("msg_value").alias("value")
            )
            records_df.write.save(
                format=_KAFKA_FORMAT, mode="append", **self.sink_options()
            )

        return send

    def source_options(self, starting_offsets: StartingOffsets) -> dict[str, str]:
        starting_offsets = _validate_starting_offsets(starting_offsets)
        if not isinstance(starting_offsets, str):
            # The connector requires an offset for every partition.
            require_settings(partitions=self.partitions)
            offsets = {
                partition: starting_offsets.get(partition, _KAFKA_EARLIEST)
                for partition in range(self.partitions)
            }
            starting_offsets = json.dumps({self.name: offsets})
        subscription = (
            {"subscribePattern": ".*"}
            if self.name == ALL_TOPICS
            else {"subscribe": self.name}
        )
        return {
            **self._connection(),
            **subscription,
            "startingOffsets": starting_offsets,
        }

    def sink_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.name}

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.bootstrap_servers}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. If ``stamped`` is set, the files also contain ``processing_time``."""

    folder: str
    name: str
    stamped: bool = False
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        require_settings(folder=self.folder, topic=self.name)

    def read_stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Stream messages from existing and newly added files."""
        starting_offsets = _validate_starting_offsets(starting_offsets)
        if starting_offsets == "latest":
            raise ValueError(
                "A folder can be read from 'earliest' or from given offsets, not from 'latest'"
            )
        Folder(spark, self.folder).create()
        return filter_from_offsets(
            self._subscribe(
                file_stream_reader(spark, self._schema, self.files_per_batch)
            ),
            starting_offsets,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return read_complete_batches(
            Folder(spark, self.folder),
            0,
            lambda: self._subscribe(spark.read.schema(self._schema)),
        )

    def sender(self, spark: SparkSession) -> BatchWriter:
        """Return a writer that publishes each row's ``msg_value``, keyed by ``msg_key`` if that column exists."""
        append = IdempotentAppender(spark, str(Folder(spark, self.folder).create()))

        def send(messages_df: DataFrame, token: str) -> None:
            key = F.col("msg_key") if "msg_key" in messages_df.columns else F.lit(None)
            records_df = messages_df.select(
                key.cast("string").alias("msg_key"),
                "msg_value",
                F.lit(self.name).alias("topic"),
                F.spark_partition_id().cast("bigint").alias("partition_id"),
                _increasing_offset().alias("msg_offset"),
                F.current_timestamp().alias("msg_time"),
                F.lit(0).alias("time_type"),
            )
            append(records_df, token)

        return send

    @property
    def _schema(self) -> str:
        return MESSAGE_SCHEMA + (", processing_time timestamp" if self.stamped else "")

    def _subscribe(self, reader) -> DataFrame:
        messages_df = reader.option("recursiveFileLookup", True).parquet(self.folder)
        return (
            messages_df
            if self.name == ALL_TOPICS
            else messages_df.filter(F.col("topic") == self.name)
        )


Topic = KafkaTopic | FolderTopic


def filter_from_offsets(
    messages_df: DataFrame, starting_offsets: StartingOffsets
) -> DataFrame:
    """Keep the messages at or after their partition's starting offset."""
    if isinstance(starting_offsets, str) or not starting_offsets:
        return messages_df
    start = nested_literal(starting_offsets, "map<string, bigint>").cast(
        "map<bigint, bigint>"
    )[F.col("partition_id")]
    return messages_df.filter(start.isNull() | (F.col("msg_offset") >= start))


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to ``MESSAGE_SCHEMA``, whose names avoid SQL keywords."""
    return kafka_df.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("timestampType").alias("time_type"),
    )


def _validate_starting_offsets(starting_offsets: StartingOffsets) -> StartingOffsets:
    require_settings(starting_offsets=starting_offsets)
    if not isinstance(starting_offsets, str):
        return {
            int(partition): int(offset)
            for partition, offset in starting_offsets.items()
        }
    if starting_offsets not in ("earliest", "latest"):
        raise ValueError(
            f"Starting offsets must be 'earliest', 'latest' or a mapping, not {starting_offsets!r}"
        )
    return starting_offsets


def _increasing_offset() -> Column:
    """Generate increasing offsets without reading the log: epoch nanoseconds plus the row's index in its partition."""
    row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return F.lit(time.time_ns()) + row_index
