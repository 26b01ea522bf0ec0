"""Feed configuration and job entry points."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, field, fields
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leafline.functions.layout import as_struct, flatten_schema
from leafline.functions.names import quoted
from leafline.jobs import promote, rebuild, retention, upkeep
from leafline.operators.cleaning import FlattenFn
from leafline.operators.columns import stamp_processing_time
from leafline.operators.flatten import flatten_to_map
from leafline.operators.wide import build_column_mapping, discover_paths
from leafline.settings import require_settings
from leafline.sources.topics import FolderTopic, KafkaTopic, StartingOffsets, Topic
from leafline.sources.zones import (
    MAX_FILES_PER_DATE,
    ProcessedZone,
    Quarantine,
    RawZone,
)
from leafline.streaming.ingest import (
    IngestJob,
    map_flattener,
    declared_schema_flattener,
    discovered_schema_flattener,
)
from leafline.streaming.monitors import MONITORS, SenderSessions
from leafline.streaming.promote import start_promotion
from leafline.streaming.publish import publish_documents, publish_rows
from leafline.streaming.recovery import QuarantineReplay
from leafline.streaming.runner import StreamOptions


@dataclass(frozen=True)
class FeedSettings:
    """Configuration for a feed. Each job fails at startup if a setting it requires is missing.

    See ``examples/books.toml`` for a description of each setting.
    """

    topic: str | None = None
    bootstrap_servers: str | None = None
    topic_folder: str | None = None
    partitions: int | None = None
    kafka_options: dict[str, str] = field(default_factory=dict, repr=False)
    starting_offsets: StartingOffsets = "earliest"
    root: str | None = None
    schema: str | None = None
    sep: str = "_"
    discover_columns: bool = False
    raw_zone: str | None = None
    processed_zone: str | None = None
    quarantine: str | None = None
    replay_outcomes: str | None = None
    rejects: str | None = None
    monitors: str | None = None
    checkpoints: str | None = None
    dedup_minutes: float | str = 60
    trigger_seconds: float | None = None
    state_partitions: int | None = None
    max_files_per_date: int = MAX_FILES_PER_DATE

    @property
    def delay(self) -> timedelta | None:
        """The deduplication window for ingested records, or ``None`` if unbounded."""
        return (
            None
            if self.dedup_minutes == "forever"
            else timedelta(minutes=self.dedup_minutes)
        )

    @classmethod
    def load(cls, path: str) -> "FeedSettings":
        """Load settings from a TOML file. Unknown keys raise an error, since they are most likely typos."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        if unknown_keys := sorted(
            config.keys() - {setting.name for setting in fields(cls)}
        ):
            raise ValueError(f"Unknown settings in {path}: {', '.join(unknown_keys)}")
        return cls(**config)


class Feed:
    """Runs a feed's jobs. Streaming jobs return an active query; with ``drain`` it stops once caught up."""

    def __init__(self, spark: SparkSession, settings: FeedSettings):
        self.spark, self.settings = spark, settings

    @property
    def topic(self) -> Topic:
        settings = self.settings
        source = settings.bootstrap_servers or settings.topic_folder
        require_settings(
            **{"bootstrap_servers or topic_folder": source, "topic": settings.topic}
        )
        if settings.bootstrap_servers:
            return KafkaTopic(
                settings.bootstrap_servers,
                settings.topic,
                settings.partitions,
                settings.kafka_options,
            )
        return FolderTopic(settings.topic_folder, settings.topic)

    @property
    def raw(self) -> RawZone:
        return RawZone(self.spark, self.settings.raw_zone)

    @property
    def processed(self) -> ProcessedZone:
        return ProcessedZone(self.spark, self.settings.processed_zone)

    @property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.spark, self.settings.quarantine)

    def publish(self, df: DataFrame, drain: bool = False) -> StreamingQuery | None:
        """Publish a table or stream, using ``xml_content`` if present or else the schema's columns as XML."""
        settings = self.settings
        options = self._options("publish", drain) if df.isStreaming else None
        if "xml_content" in df.columns:
            return publish_documents(df, self.topic, options)
        content = (
            F.struct(*map(quoted, as_struct(settings.schema).fieldNames()))
            if settings.schema
            else None
        )
        return publish_rows(
            df, self.topic, settings.root, settings.rejects, content, options
        )

    def ingest(self, drain: bool = False) -> StreamingQuery:
        """Ingest the topic into the raw zone as declared columns, discovered columns or a single map column."""
        settings = self.settings
        options = self._options("ingest", drain)
        job = IngestJob(
            self.topic,
            self.raw.path,
            self._flatten(),
            settings.quarantine,
            settings.starting_offsets,
            settings.delay,
        )
        return job.start(self.spark, options)

    def promote(self, run_date: date | None = None) -> None:
        """Promote one date partition, today's by default."""
        promote.promote(
            self.raw, self.processed, run_date=run_date, **self._promotion()
        )

    def backfill(self) -> None:
        """Promote every date in the raw zone."""
        promote.backfill(self.raw, self.processed, **self._promotion())

    def catch_up(self) -> DataFrame:
        """Promote the dates whose processed partition is stale."""
        return promote.catch_up(self.raw, self.processed, **self._promotion())

    def follow(self, drain: bool = False) -> StreamingQuery:
        """Promote raw files incrementally as they arrive, instead of by date."""
        options = self._options("follow", drain)
        return start_promotion(
            self.raw, self.processed, self._schema(), options, sep=self.settings.sep
        )

    def compact(self) -> list[date]:
        """Compact small files in the processed zone."""
        return upkeep.compact(self.processed, self.settings.max_files_per_date)

    def deduplicate(self, dates: Sequence[date] | None = None) -> list[date]:
        """Remove duplicates within each processed date partition, optionally limited to the given dates."""
        record_columns = flatten_schema(self._schema(), self.settings.sep).fieldNames()
        return upkeep.drop_duplicates(
            self.processed, record_columns, dates, self.settings.max_files_per_date
        )

    def retention(self, cutoff_date: date) -> DataFrame:
        """Report which raw dates before the cutoff are fully promoted and therefore safe to delete."""
        record_schema = flatten_schema(self._schema(), self.settings.sep)
        return retention.build_retention_report(
            self.raw, self.processed, record_schema, cutoff_date
        )

    def replay(self, drain: bool = False) -> StreamingQuery:
        """Repair quarantined messages and write the recovered records to the raw zone."""
        settings = self.settings
        require_settings(replay_outcomes=settings.replay_outcomes)
        job = QuarantineReplay(
            self.quarantine,
            self.raw,
            self._schema(),
            settings.replay_outcomes,
            settings.sep,
        )
        return job.start(self._options("replay", drain))

    def rebuild(self, archive_df: DataFrame) -> None:
        """Rebuild the raw zone from an archive of the topic's messages."""
        rebuild.rebuild_raw_zone(
            archive_df,
            self.raw,
            self.quarantine,
            self._schema(),
            self.settings.delay,
            self.settings.sep,
        )

    def monitor(self, name: str, drain: bool = False) -> StreamingQuery:
        """Start a monitor that maintains a table of sender volume, alerts, sessions or new paths."""
        messages_df = stamp_processing_time(
            self.topic.read_stream(self.spark, self.settings.starting_offsets)
        )
        return self._monitor(name).start(
            messages_df, self._options(f"monitor-{name}", drain)
        )

    def monitored(self, name: str) -> DataFrame:
        """Read a monitor's current results."""
        monitor = self._monitor(name)
        if isinstance(monitor, SenderSessions):
            return monitor.read(
                self._options(f"monitor-{name}", drain=False).checkpoint
            )
        return monitor.read()

    def _promotion(self) -> dict[str, object]:
        return {
            "schema": self.settings.schema,
            "max_files": self.settings.max_files_per_date,
            "sep": self.settings.sep,
        }

    def _monitor(self, name: str):
        require_settings(monitors=self.settings.monitors)
        return MONITORS[name](self.spark, f"{self.settings.monitors}/{name}")

    def _flatten(self) -> FlattenFn:
        sep = self.settings.sep
        if self.settings.schema:
            return declared_schema_flattener(self.settings.schema, sep)
        if not self.settings.discover_columns:
            return map_flattener(sep)
        paths = discover_paths(
            flatten_to_map(self.topic.read(self.spark), "msg_value", "skip", sep=sep)
        )
        if not paths:
            raise ValueError(
                "The topic holds no good message yet from which to discover columns"
            )
        return discovered_schema_flattener(build_column_mapping(paths), sep)

    def _schema(self) -> str:
        require_settings(schema=self.settings.schema)
        return self.settings.schema

    def _options(self, job_name: str, drain: bool) -> StreamOptions:
        settings = self.settings
        require_settings(checkpoints=settings.checkpoints)
        trigger_interval = (
            timedelta(seconds=settings.trigger_seconds)
            if settings.trigger_seconds
            else None
        )
        return StreamOptions(
            f"{settings.checkpoints}/{job_name}",
            trigger_interval,
            drain,
            settings.state_partitions,
        )
