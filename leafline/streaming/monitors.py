"""Streaming monitors for a topic's senders. Each maintains a table that can be queried while it runs.

Input messages must have a ``processing_time`` column. Every monitor is an aggregation, so partial
aggregation before the shuffle limits the skew caused by a high-volume sender.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leafline.functions.text import byte_length
from leafline.functions.utc import (
    HOUR,
    MINUTE,
    to_interval_string,
    add_duration,
    to_micros,
    micros_between,
    period_start,
)
from leafline.operators.flatten import check_documents, list_paths
from leafline.sources.appender import IdempotentAppender, read_append_table
from leafline.sources.files import Folder
from leafline.sources.keyed_table import KeyedTable, latest_per_key
from leafline.sources.topics import POSITION_COLUMNS
from leafline.streaming.runner import StreamOptions, start_stream
from leafline.streaming.state import (
    SHIFTED_TIME_COLUMN,
    WATERMARK_SHIFT,
    emit_first_occurrences,
    with_watermark,
)

# Processing time is normally monotonic, so this watermark delay only covers backward clock adjustments.
_ARRIVAL_TOLERANCE = HOUR


class HourlyVolume:
    """Tracks message and byte counts per sender and event-time hour. Late messages of any age update their hour."""

    _SCHEMA = "msg_key string, hour_start timestamp, messages bigint, payload_bytes bigint, delayed bigint"

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            self._SCHEMA,
            latest_per_key(["msg_key", "hour_start"], ["messages"]),
        )

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Upsert the totals updated by each micro-batch."""
        totals = messages.groupBy(
            "msg_key", period_start("msg_time", HOUR).alias("hour_start")
        ).agg(
            F.count("*").alias("messages"),
            F.sum(_payload_size()).alias("payload_bytes"),
            F.count_if(
                micros_between("msg_time", "processing_time") > to_micros(HOUR)
            ).alias("delayed"),
        )
        return start_stream(totals, self._table.merge, options, "update")

    def read(self) -> DataFrame:
        return self._table.read()


class BadRateAlerts:
    """Alerts on senders with a high error rate in a one-hour sliding window.

    An alert is raised as soon as a window has at least ``min_bad`` invalid messages and an error rate
    of at least ``1 / rate_denominator``. It clears if valid messages bring the rate below that threshold.
    """

    _SCHEMA = "msg_key string, window_start timestamp, messages bigint, bad bigint, raised boolean"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_bad: int = 5,
        rate_denominator: int = 5,
    ):
        self._table = KeyedTable(
            spark,
            path,
            self._SCHEMA,
            latest_per_key(["msg_key", "window_start"], ["messages"]),
        )
        self._min_bad = min_bad
        self._one_in = rate_denominator

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Upsert the windows updated by each micro-batch that have at least ``min_bad`` invalid messages."""
        total_count = F.col("messages")
        bad_count = F.col("bad")
        alerts = (
            check_documents(messages, "msg_value", "mark")
            .select(
                "msg_key",
                "processing_time",
                F.col("xml_error").isNotNull().alias("is_bad"),
            )
            .transform(with_watermark, "processing_time", _ARRIVAL_TOLERANCE)
            .groupBy(
                "msg_key",
                F.window(
                    SHIFTED_TIME_COLUMN,
                    to_interval_string(HOUR),
                    to_interval_string(15 * MINUTE),
                ),
            )
            .agg(F.count("*").alias("messages"), F.count_if("is_bad").alias("bad"))
            .filter(bad_count >= self._min_bad)
            .select(
                "msg_key",
                add_duration("window.start", -WATERMARK_SHIFT).alias("window_start"),
                total_count,
                bad_count,
            )
            .withColumn("raised", bad_count * self._one_in >= total_count)
        )
        return start_stream(alerts, self._table.merge, options, "update")

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._table.read().filter("raised").drop("raised")


class SenderSessions:
    """Sessionizes each sender's messages using an inactivity ``gap``.

    Closed sessions are appended to the table. Open sessions remain in the checkpointed state store.
    """

    _SCHEMA = "msg_key string, session_start timestamp, session_end timestamp, messages bigint, payload_bytes bigint"

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = 10 * MINUTE):
        self._spark = spark
        self._path = path
        self._gap = gap

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Append each session once the watermark closes it."""
        sessions = (
            messages.filter(F.col("msg_key").isNotNull())
            .select("msg_key", "processing_time", _payload_size().alias("size"))
            .transform(with_watermark, "processing_time", _ARRIVAL_TOLERANCE)
            .groupBy(
                "msg_key",
                F.session_window(SHIFTED_TIME_COLUMN, to_interval_string(self._gap)),
            )
            .agg(
                F.min("processing_time").alias("session_start"),
                F.max("processing_time").alias("session_end"),
                F.count("*").alias("messages"),
                F.sum("size").alias("payload_bytes"),
            )
            .drop("session_window")
        )
        return start_stream(
            sessions, IdempotentAppender(self._spark, self._path), options
        )

    def read(self, checkpoint: str | None = None) -> DataFrame:
        """Return closed sessions, plus open sessions from the state store if ``checkpoint`` is given."""
        closed_sessions = read_append_table(self._spark, self._path, self._SCHEMA)
        if (
            not checkpoint
            or not (Folder(self._spark, checkpoint) / "commits").children()
        ):
            return closed_sessions
        state_df = self._spark.read.format("statestore").load(str(checkpoint))
        open_sessions = state_df.select(
            "value.msg_key", "value.min", "value.max", "value.count", "value.sum"
        )
        # Deduplicate, since a session appears in both sources while the batch that closes it is being committed.
        return latest_per_key(["msg_key", "session_start"], ["messages"])(
            closed_sessions.union(open_sessions)
        )


class NewPaths:
    """Records the first occurrence of each element path per sender, exactly once."""

    _SCHEMA = "msg_key string, path string, first_seen timestamp, partition_id bigint, msg_offset bigint"

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Append the (sender, path) pairs first seen in each micro-batch."""
        paths_df = list_paths(messages, "msg_value", "skip").withColumn(
            "path", F.explode("paths")
        )
        first_seen = F.min(
            F.struct(F.col("processing_time").alias("first_seen"), *POSITION_COLUMNS)
        ).alias("first")
        new_paths_df = emit_first_occurrences(
            paths_df, ["msg_key", "path"], first_seen
        ).select("msg_key", "path", "first.*")
        return start_stream(
            new_paths_df, IdempotentAppender(self._spark, self._path), options, "update"
        )

    def read(self) -> DataFrame:
        return read_append_table(self._spark, self._path, self._SCHEMA)


MONITORS = {
    "volume": HourlyVolume,
    "alerts": BadRateAlerts,
    "sessions": SenderSessions,
    "paths": NewPaths,
}


def _payload_size() -> Column:
    return F.coalesce(byte_length("msg_value"), F.lit(0))
