"""Ingest the topic log into the raw zone in streaming or batch mode, and recover quarantined messages."""

import logging
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leafline.analysis.offsets import get_committed_offsets
from leafline.analysis.salvage import salvage_records, summarize_bad_messages
from leafline.books import BOOK_SCHEMA, BOOK_TOPIC, RECORD, RECORD_SCHEMA
from leafline.functions.layout import flatten_schema
from leafline.functions.names import HOUR_PARTITION_COLUMNS
from leafline.functions.text import byte_length
from leafline.functions.utc import HOUR, period_number
from leafline.jobs import rebuild
from leafline.jobs.promote import backfill
from leafline.operators.cleaning import FlattenFn
from leafline.operators.dedup import keep_first_per_key
from leafline.operators.flatten import flatten_to_map
from leafline.operators.wide import (
    compute_column_statistics,
    build_column_mapping,
    discover_paths,
    build_wide_schema,
)
from leafline.plans.staging import Workspace
from leafline.sources.appender import IdempotentAppender, read_append_table
from leafline.sources.tables import read_repartitioned, read_table
from leafline.sources.topics import POSITION_COLUMNS
from leafline.streaming.catalog import WatermarkedRecords
from leafline.streaming.ingest import (
    IngestJob,
    map_flattener,
    parse_bad_message_position,
    declared_schema_flattener,
    discovered_schema_flattener,
)
from leafline.streaming.recovery import QuarantineReplay
from leafline.streaming.replay import Replay
from leafline.streaming.runner import start_stream

logger = logging.getLogger(__name__)

UNREAD_MESSAGES_SQL = """
WITH starts AS (
    SELECT partition_id, next_offset FROM offset_commits WHERE consumer_group = 'raw_ingest'
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY committed_at DESC, next_offset DESC) = 1)
SELECT partition_id, msg_offset, msg_key, octet_length(msg_value) AS payload_bytes
FROM topic_records LEFT JOIN starts USING (partition_id)
WHERE topic = 'books' AND (next_offset IS NULL OR msg_offset >= next_offset)
"""


def ingest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the book messages and return each distinct record with its row count and earliest processing time."""
    workspace = Workspace(spark, data_dir)
    _ingest_log(workspace, declared_schema_flattener(BOOK_SCHEMA))
    order_columns = ["processing_time", *HOUR_PARTITION_COLUMNS]
    records = keep_first_per_key(
        workspace.raw.read(RECORD_SCHEMA),
        RECORD,
        order_columns,
        F.count("*").alias("landed"),
    )
    return records.select(*RECORD, "landed", *order_columns)


def ingest_any_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest without a schema and return each distinct record as ``path=value`` lines."""
    workspace = Workspace(spark, data_dir)
    _ingest_log(workspace, map_flattener())
    records = (
        workspace.raw.read("fields map<string, string>")
        .select(F.map_entries("fields").alias("entries"))
        .distinct()
    )
    lines = F.transform(
        "entries", lambda entry: F.concat_ws("=", entry["key"], entry["value"])
    )
    return records.select(
        F.array_join(lines, "\n").alias("fields"), F.size("entries").alias("n_fields")
    )


def ingest_discovered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the feed's XML paths, ingest with one column per path, and return column statistics."""
    workspace = Workspace(spark, data_dir)
    messages = read_repartitioned(spark, data_dir, "topic_records")
    column_mapping = build_column_mapping(
        discover_paths(flatten_to_map(messages, "msg_value", "skip"))
    )
    _ingest_log(workspace, discovered_schema_flattener(column_mapping))
    records = (
        workspace.raw.read(build_wide_schema(column_mapping))
        .select(*column_mapping.values())
        .distinct()
    )
    return compute_column_statistics(records, column_mapping).drop("n_rows")


def ingest_restart(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2025, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Ingest up to ``stop_at``, restart for the rest, restart again with no new data, and return the raw zone."""
    workspace = Workspace(spark, data_dir)
    run_col = F.when(F.col("processing_time") < F.lit(stop_at), 1).otherwise(2)
    with workspace.replay(run_col) as replay:
        job = IngestJob(
            replay.topic,
            workspace.raw.path,
            declared_schema_flattener(BOOK_SCHEMA),
            workspace.quarantine.path,
            delay=None,
        )
        for run_number in (1, 2, 3):
            _replay_into_job(workspace, replay, job, before=run_number + 1)
    return workspace.raw.read(RECORD_SCHEMA).select(
        *RECORD, run_col.alias("run"), "processing_time"
    )


def ingest_promote_dotted(
    spark: SparkSession, data_dir: str, sep: str = "."
) -> DataFrame:
    """Ingest and promote the first occurrence of each record, using ``sep`` as the separator in stored column names."""
    workspace = Workspace(spark, data_dir)
    with workspace.replay() as replay:
        job = IngestJob(
            replay.topic,
            workspace.raw.path,
            declared_schema_flattener(BOOK_SCHEMA, sep),
            workspace.quarantine.path,
            delay=None,
        )
        _replay_into_job(workspace, replay, job)
    backfill(workspace.raw, workspace.processed, BOOK_SCHEMA, sep=sep)
    promoted = workspace.processed.read(flatten_schema(BOOK_SCHEMA, sep))
    return promoted.withColumnsRenamed(
        {f"author{sep}{name}": name for name in ("fname", "lname")}
    )


def ingest_stop_on_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest in fail-fast mode, resume with quarantine enabled, and report the failing offset and record counts."""
    workspace = Workspace(spark, data_dir)
    with workspace.replay() as replay:
        strict_job, bad_position = (
            IngestJob(
                replay.topic, workspace.raw.path, declared_schema_flattener(BOOK_SCHEMA)
            ),
            None,
        )
        try:
            _replay_into_job(workspace, replay, strict_job)
        except StreamingQueryException as error:
            bad_position = parse_bad_message_position(error)
            if bad_position is None:
                raise
        _replay_into_job(
            workspace, replay, replace(strict_job, quarantine=workspace.quarantine.path)
        )
    partition, offset = bad_position or (None, None)
    records = (
        workspace.raw.read(RECORD_SCHEMA)
        .select(*RECORD)
        .distinct()
        .select(F.lit(True).alias("landed"))
    )
    return records.union(workspace.quarantine.read().select(F.lit(False))).agg(
        F.lit(bad_position is not None).alias("stopped"),
        F.lit(partition).cast("bigint").alias("bad_partition_id"),
        F.lit(offset).cast("bigint").alias("bad_offset"),
        F.count_if("landed").alias("records"),
        F.count_if(~F.col("landed")).alias("quarantined"),
    )


def stream_dedup_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate with an event-time watermark in six-hour batches, and count how often each record was emitted."""
    workspace = Workspace(spark, data_dir)
    deduplicator = WatermarkedRecords(spark, workspace.path("passed"))
    workspace.stream_log(
        deduplicator.start, batch_number=period_number("processing_time", 6 * HOUR)
    )
    logger.warning("Dropped %d messages as late", deduplicator.dropped_as_late())
    return deduplicator.read().groupBy(*RECORD).agg(F.count("*").alias("passed"))


def topic_read_from_offsets(
    spark: SparkSession,
    data_dir: str,
    topic: str = BOOK_TOPIC,
    consumer_group: str = "raw_ingest",
) -> DataFrame:
    """Subscribe from a consumer group's committed offsets and return the delivered messages."""
    workspace = Workspace(spark, data_dir)
    offsets = get_committed_offsets(
        read_table(spark, data_dir, "offset_commits"), consumer_group
    )
    with workspace.replay(subscribe=topic, offsets=offsets) as replay:
        messages = replay.topic.read_stream(spark, offsets)
        messages = messages.select(
            *POSITION_COLUMNS,
            "msg_key",
            byte_length("msg_value").alias("payload_bytes"),
        )
        replay.feed(
            lambda: start_stream(
                messages,
                IdempotentAppender(spark, workspace.path("delivered")),
                workspace.replay_options(),
            )
        )
    return read_append_table(spark, workspace.path("delivered"), messages.schema)


def rebuild_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw zone from the full topic log with a one-hour deduplication window, and return it."""
    workspace = Workspace(spark, data_dir)
    rebuild.rebuild_raw_zone(
        read_repartitioned(spark, data_dir, "topic_records"),
        workspace.raw,
        workspace.quarantine,
        BOOK_SCHEMA,
    )
    return workspace.raw.read(RECORD_SCHEMA)


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bad messages by sender and error type, with the first example and the number recoverable by replay."""
    return summarize_bad_messages(read_repartitioned(spark, data_dir, "topic_records"))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad messages, replay them with the predefined repairs, and return each message's outcome."""
    workspace = Workspace(spark, data_dir)
    rebuild.quarantine_bad_messages(
        read_repartitioned(spark, data_dir, "topic_records"), workspace.quarantine
    )
    replay = QuarantineReplay(
        workspace.quarantine, workspace.raw, BOOK_SCHEMA, workspace.path("outcomes")
    )
    replay.start(workspace.drain_options()).awaitTermination()
    return replay.outcomes().drop("topic")


def repair_broken_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recoverable data from each message that the predefined repairs cannot fix."""
    return salvage_records(read_repartitioned(spark, data_dir, "topic_records"))


def _ingest_log(workspace: Workspace, flatten: FlattenFn) -> None:
    with workspace.replay() as replay:
        _replay_into_job(
            workspace,
            replay,
            IngestJob(
                replay.topic, workspace.raw.path, flatten, workspace.quarantine.path
            ),
        )


def _replay_into_job(
    workspace: Workspace, replay: Replay, job: IngestJob, before: int | None = None
) -> StreamingQuery:
    return replay.feed(
        lambda: job.start(workspace.raw.spark, workspace.replay_options()), before
    )
