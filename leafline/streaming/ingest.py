"""Ingest XML messages from a topic into the raw zone as flattened, deduplicated records."""

import re
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leafline.functions.layout import Schema
from leafline.functions.text import digest
from leafline.operators.cleaning import FlattenFn, parse_messages
from leafline.operators.columns import stamp_processing_time, with_hour_folders
from leafline.operators.flatten import flatten_declared, flatten_to_map
from leafline.operators.wide import ColumnMapping, flatten_to_columns
from leafline.settings import require_settings
from leafline.sources.topics import POSITION_COLUMNS, StartingOffsets, Topic
from leafline.sources.zones import Quarantine, RawZone
from leafline.streaming.runner import StreamOptions, start_stream
from leafline.streaming.state import STREAM_DEDUP_CONF, deduplicate_stream

DEDUP_DELAY = timedelta(hours=1)


def declared_schema_flattener(schema: Schema, sep: str = "_") -> FlattenFn:
    """Return a flattener that extracts the leaf fields of a declared nested schema."""
    return partial(flatten_declared, schema=schema, sep=sep)


def map_flattener(sep: str = "_") -> FlattenFn:
    """Return a flattener that puts all paths and values in the ``fields`` map column, so new paths need no restart."""
    return partial(flatten_to_map, sep=sep)


def discovered_schema_flattener(columns: ColumnMapping, sep: str = "_") -> FlattenFn:
    """Return a flattener with a string column per path discovered before startup and a map for new paths."""
    return partial(flatten_to_columns, columns=columns, sep=sep)


class BadMessage(ValueError):
    """Raised when an ingest job in strict mode encounters an invalid message."""


@dataclass(frozen=True)
class IngestJob:
    """Defines the source, sinks and settings of a streaming ingest.

    Without a ``quarantine``, the job runs in strict mode: an invalid message fails its batch and
    nothing from that batch is written. Restarting with a quarantine resumes from the failed batch.
    Duplicates are dropped for ``delay`` after a record is ingested, or indefinitely if it is ``None``.
    """

    topic: Topic
    raw_zone: str
    flatten: FlattenFn
    quarantine: str | None = None
    starting_offsets: StartingOffsets = "earliest"
    delay: timedelta | None = DEDUP_DELAY

    def __post_init__(self) -> None:
        require_settings(
            topic=self.topic,
            raw_zone=self.raw_zone,
            starting_offsets=self.starting_offsets,
        )

    def start(self, spark: SparkSession, options: StreamOptions) -> StreamingQuery:
        """Start the stream. Each message is read and parsed once for both sinks."""
        append_raw = RawZone(spark, self.raw_zone).appender()
        handle_rejected = (
            Quarantine(spark, self.quarantine).appender()
            if self.quarantine
            else _fail_on_bad_messages
        )
        is_rejected = F.col("refused").isNotNull()

        def write_batch(batch_df: DataFrame, token: str) -> None:
            batch_df.persist()
            try:
                handle_rejected(batch_df.filter(is_rejected).select("refused.*"), token)
                append_raw(
                    with_hour_folders(
                        batch_df.filter(~is_rejected).select(
                            "record.*", "processing_time"
                        )
                    ),
                    token,
                )
            finally:
                batch_df.unpersist()

        outcomes = self.outcomes(self.topic.read_stream(spark, self.starting_offsets))
        metrics = [
            F.count_if(~is_rejected).alias("landed"),
            F.count_if(is_rejected).alias("quarantined"),
        ]
        return start_stream(
            outcomes.observe("ingest", *metrics),
            write_batch,
            options,
            needs=STREAM_DEDUP_CONF,
        )

    def outcomes(self, messages: DataFrame) -> DataFrame:
        """Parse and deduplicate messages, populating ``record`` for valid ones and ``refused`` for invalid ones."""
        parsed_df = parse_messages(stamp_processing_time(messages), self.flatten)
        # Invalid messages survive deduplication: each is keyed by its position and has no timestamp, so is never late.
        position_cols = [
            F.col("refused")[name].alias(name) for name in ("topic", *POSITION_COLUMNS)
        ]
        return deduplicate_stream(
            parsed_df, digest("record", *position_cols), "processing_time", self.delay
        )


def parse_bad_message_position(error: Exception) -> tuple[int, int] | None:
    """Return the partition and offset of the message that failed a strict ingest, or ``None`` for other errors.

    Spark reports streaming failures as text, so the position is parsed from the error message.
    """
    match = re.search(
        r"BadMessage: Bad message at partition (-?\d+), offset (-?\d+)", str(error)
    )
    return match and (int(match[1]), int(match[2]))


def _fail_on_bad_messages(refused: DataFrame, token: str) -> None:
    (first,) = refused.agg(
        F.min(F.struct(*POSITION_COLUMNS, "reason", "detail"))
    ).first()
    if first:
        raise BadMessage(
            f"Bad message at partition {first.partition_id}, offset {first.msg_offset} ({first.reason}): {first.detail}"
        )
