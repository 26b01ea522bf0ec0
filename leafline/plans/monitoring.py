"""Run the streaming queries that incrementally update tables, and return those tables."""

from pyspark.sql import DataFrame, SparkSession

from leafline.analysis.conformance import read_declared_schemas
from leafline.plans.staging import Workspace, read_declared_root_fields
from leafline.sources.tables import (
    read_table,
    repartition_small_scan,
    read_table_stream,
    table_path,
)
from leafline.streaming.catalog import CurrentCatalog, UnseenRecords
from leafline.streaming.monitors import (
    BadRateAlerts,
    HourlyVolume,
    NewPaths,
    SenderSessions,
)
from leafline.streaming.routing import Router

HOURLY_VOLUME_SQL = """
SELECT msg_key, date_trunc('hour', msg_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (epoch_us(processing_time) - epoch_us(msg_time) > 3600000000) AS delayed
FROM topic_records GROUP BY ALL
"""

SENDER_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, epoch_us(processing_time) - lag(epoch_us(processing_time)) OVER sender AS gap
    FROM topic_records WHERE msg_key IS NOT NULL WINDOW sender AS (PARTITION BY msg_key ORDER BY processing_time)),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY msg_key ORDER BY processing_time) AS run FROM gaps)
SELECT msg_key, min(processing_time) AS session_start, max(processing_time) AS session_end, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM numbered GROUP BY msg_key, run
"""


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message and byte counts per sender and event-time hour."""
    workspace = Workspace(spark, data_dir)
    volume = HourlyVolume(spark, workspace.path("volume"))
    workspace.stream_log(volume.start)
    return volume.read()


def stream_bad_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a sender had a high bad-message rate."""
    workspace = Workspace(spark, data_dir)
    alerts = BadRateAlerts(spark, workspace.path("alerts"))
    workspace.stream_log(alerts.start)
    return alerts.read()


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's sessions, including those still open."""
    workspace = Workspace(spark, data_dir)
    sessions = SenderSessions(spark, workspace.path("sessions"))
    workspace.stream_log(sessions.start)
    return sessions.read(workspace.checkpoint)


def stream_new_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first message in which each sender used each XML path."""
    workspace = Workspace(spark, data_dir)
    new_paths = NewPaths(spark, workspace.path("announcements"))
    workspace.stream_log(new_paths.start)
    return new_paths.read()


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's upserts and withdrawals to the catalog and return the result."""
    workspace = Workspace(spark, data_dir)
    catalog = CurrentCatalog(spark, workspace.path("catalog"))
    catalog.seed(read_table(spark, data_dir, "book_rows"))
    workspace.stream_log(catalog.start)
    return catalog.read()


def stream_unseen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's records that have no match in the processed zone."""
    workspace = Workspace(spark, data_dir)
    unseen_records = UnseenRecords(spark, workspace.path("unseen"))
    history = read_table(spark, data_dir, "processed_zone")
    workspace.stream_log(
        lambda messages, options: unseen_records.start(messages, history, options)
    )
    return unseen_records.read()


def stream_route_by_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route documents to one table per declared root tag and return each document's destination."""
    workspace = Workspace(spark, data_dir)
    router = Router(
        spark,
        workspace.path("routed"),
        read_declared_schemas(read_declared_root_fields(spark, data_dir)),
    )
    path = table_path(data_dir, "xml_messages")
    router.start(
        repartition_small_scan(read_table_stream(spark, path), path),
        workspace.drain_options(),
    ).awaitTermination()
    return router.overview()
