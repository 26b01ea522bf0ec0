"""Batch jobs that populate the raw zone and the quarantine from a topic's stored history."""

from collections import defaultdict
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.functions.layout import Schema
from leafline.functions.text import has_text
from leafline.functions.utc import utc_date
from leafline.operators.cleaning import parse_messages
from leafline.operators.columns import with_hour_folders
from leafline.operators.dedup import deduplicate_within_delay
from leafline.operators.flatten import check_documents, flatten_to_map
from leafline.operators.wide import build_column_mapping, expand_map_to_columns
from leafline.runtime import Scratch, map_concurrently, create_scratch_folder
from leafline.sources.appender import new_token, file_sizing_conf
from leafline.sources.files import Folder
from leafline.sources.zones import Quarantine, RawZone
from leafline.streaming.ingest import DEDUP_DELAY, declared_schema_flattener


def quarantine_bad_messages(messages_df: DataFrame, quarantine: Quarantine) -> None:
    """Write invalid messages to the quarantine with their rejection reason."""
    invalid_df = check_documents(messages_df, "msg_value", "mark").filter(
        F.col("xml_error").isNotNull()
    )
    quarantine.add_missing(invalid_df.select(*messages_df.columns, "xml_error.*"))


def split_messages(
    messages_df: DataFrame, output_path: str, quarantine: Quarantine
) -> None:
    """Write valid messages to a new table and invalid messages to the quarantine.

    The input is read and validated once, then written partitioned by validation result. Only invalid
    messages are validated again, to get their rejection reasons.
    """
    spark = messages_df.sparkSession
    checked_df = check_documents(messages_df, "msg_value", "mark")
    is_invalid = F.col("xml_error").isNotNull()
    writer = checked_df.select(
        *messages_df.columns, is_invalid.alias("refused")
    ).write.partitionBy("refused")
    staging_dir = Folder(spark, f"{output_path}-{new_token()}")
    staging_dir.write_atomically(writer.parquet)
    valid_dir, invalid_dir = (
        staging_dir / f"refused={value}" for value in ("false", "true")
    )
    if invalid_dir.exists():
        quarantine_bad_messages(spark.read.parquet(str(invalid_dir)), quarantine)
    if not valid_dir.exists():
        messages_df.limit(0).write.parquet(str(valid_dir))
    valid_dir.rename(Folder(spark, output_path))
    staging_dir.discard()


def rebuild_raw_zone(
    messages_df: DataFrame,
    raw: RawZone,
    quarantine: Quarantine,
    schema: Schema,
    delay: timedelta | None = DEDUP_DELAY,
    sep: str = "_",
) -> None:
    """Rebuild the raw zone, dropping duplicates within ``delay`` of a record's last retained occurrence.

    Unlike streaming ingestion, the result doesn't depend on batch boundaries. Hourly partitions that
    receive rows are overwritten, so the job is idempotent.
    """
    with Scratch(raw.spark) as scratch:
        parsed_df = scratch.store(
            parse_messages(messages_df, declared_schema_flattener(schema, sep))
        )
        is_valid = F.col("refused").isNull()
        quarantine.add_missing(parsed_df.filter(~is_valid).select("refused.*"))
        deduplicated_df = deduplicate_within_delay(
            parsed_df.filter(is_valid), ["record"], "processing_time", delay
        )
        raw.finish_rewrites()
        raw.replace_hours(
            with_hour_folders(deduplicated_df.select("record.*", "processing_time"))
        )


def land_daily_columns(messages_df: DataFrame, raw: RawZone) -> None:
    """Write all valid messages to the raw zone, keeping only the columns that contain text on each date.

    A path maps to the same column name on every date, so all dates can be read as one table. Dates with
    the same columns are written together, and these groups are written concurrently.
    """
    staging_dir = Folder(raw.spark, create_scratch_folder(raw.spark)) / "by_date"
    flat_df = flatten_to_map(
        messages_df.select("msg_value", "processing_time"),
        "msg_value",
        "skip",
        keep_interior=True,
    )
    flat_df = flat_df.select(
        "fields", "processing_time", utc_date("processing_time").alias("date")
    )
    staging_dir.write_atomically(flat_df.write.partitionBy("date").parquet)
    flat_df = raw.spark.read.schema(flat_df.schema).parquet(str(staging_dir))

    # Include the root path, which every document has, so dates without any text are still listed.
    used_paths = F.map_keys(
        F.map_filter("fields", lambda path, value: (path == "") | has_text(value))
    )
    paths_df = (
        flat_df.select("date", F.explode(used_paths).alias("path"))
        .groupBy("date")
        .agg(F.collect_set("path"))
    )
    dates_by_paths = defaultdict(list)
    for day, paths in paths_df.collect():
        dates_by_paths[frozenset(paths) - {""}].append(day)

    def write_date_group(paths: frozenset[str]) -> None:
        group_df = flat_df.filter(F.col("date").isin(dates_by_paths[paths])).drop(
            "date"
        )
        raw.replace_hours(
            with_hour_folders(
                expand_map_to_columns(group_df, build_column_mapping(paths))
            )
        )

    with file_sizing_conf(raw.spark):
        map_concurrently(raw.spark, write_date_group, dates_by_paths)
    staging_dir.discard()
