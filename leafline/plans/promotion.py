"""Promote raw zone data and maintain the processed zone."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.analysis import zones
from leafline.books import BOOK_SCHEMA, RECORD, RECORD_SCHEMA, parse_book_records
from leafline.jobs import retention, upkeep
from leafline.jobs.promote import backfill, catch_up, promote
from leafline.jobs.rebuild import land_daily_columns
from leafline.jobs.register import RecordRegistry
from leafline.operators.wide import compute_column_statistics, get_column_mapping
from leafline.plans.staging import Workspace, read_processed_export, read_raw_export
from leafline.sources.tables import read_repartitioned
from leafline.sources.zones import Hour
from leafline.streaming.promote import start_promotion

_NEW_YEAR = date(2025, 1, 1)

_TRIMMED_SQL = ", ".join(f"trim({name}, ' ') AS {name}" for name in RECORD)
_ZONES_SQL = f"""
WITH due AS (
    SELECT {_TRIMMED_SQL}, processing_time, zone_hour AS hour,
           try(make_date(zone_year, zone_month, zone_day)) AS date_partition
    FROM raw_zone WHERE zone_year BETWEEN 1 AND 9999 AND date_partition IS NOT NULL),
stored AS (
    SELECT title, author_fname, author_lname, processing_time, zone_hour AS hour, date_partition FROM processed_zone),
compared AS (
    SELECT date_partition, hour, processing_time, title, author_fname, author_lname,
           count(*) FILTER (side = 'due') AS raw_rows, count(*) FILTER (side = 'stored') AS processed_rows
    FROM (SELECT *, 'due' AS side FROM due UNION ALL SELECT *, 'stored' FROM stored) GROUP BY ALL)
"""

ALL_DATES_PROMOTED_SQL = f"{_ZONES_SQL} SELECT * FROM due"

ONE_DATE_PROMOTED_SQL = f"""{_ZONES_SQL}, promoted AS (SELECT * FROM due WHERE date_partition = DATE '2025-01-01')
SELECT * FROM promoted UNION ALL SELECT * FROM stored ANTI JOIN promoted USING (date_partition)
"""

ZONE_DIFFERENCES_SQL = f"""{_ZONES_SQL}
SELECT * FROM compared SEMI JOIN due USING (date_partition) WHERE raw_rows <> processed_rows
"""

STALE_DATES_SQL = f"""{_ZONES_SQL}
SELECT date_partition,
       CASE WHEN sum(processed_rows) = 0 THEN 'added' WHEN sum(raw_rows) = 0 THEN 'kept'
            WHEN bool_and(raw_rows = processed_rows) THEN 'unchanged' ELSE 'rewritten' END AS action,
       sum(processed_rows)::BIGINT AS rows_before,
       if(sum(raw_rows) = 0, sum(processed_rows), sum(raw_rows))::BIGINT AS rows_after
FROM compared GROUP BY date_partition
"""

HOUR_RANGE_SQL = """
SELECT title, author_fname, author_lname, processing_time,
       zone_year AS year, zone_month AS month, zone_day AS day, zone_hour AS hour
FROM raw_zone
WHERE [year, month, day, hour] = least(greatest([year, month, day, hour], [2024, 12, 31, 18]), [2025, 1, 1, 5])
"""

DEDUPLICATED_ZONE_SQL = f"""
SELECT * FROM (SELECT {_TRIMMED_SQL}, processing_time, zone_hour AS hour, date_partition FROM processed_zone)
QUALIFY row_number() OVER (
    PARTITION BY date_partition, title, author_fname, author_lname ORDER BY processing_time, hour) = 1
"""

FOLDER_HEALTH_SQL = """
SELECT zone_year AS year, zone_month AS month, zone_day AS day, zone_hour AS hour,
       year BETWEEN 1 AND 9999 AND try(make_date(year, month, day)) IS NOT NULL AS promotable, count(*) AS n_rows,
       count(*) - count(DISTINCT (texts, processing_time)) AS repeated,
       count(*) FILTER (
           [year(t), month(t), day(t), hour(t)] <> [zone_year, zone_month, zone_day, zone_hour]) AS misfiled,
       count(*) FILTER (trim(concat(title, author_fname, author_lname), ' ') = '') AS empty,
       count(*) FILTER (texts IS DISTINCT FROM [trim(text, ' ') FOR text IN texts]) AS padded
FROM (SELECT *, processing_time AT TIME ZONE 'UTC' AS t, [title, author_fname, author_lname] AS texts FROM raw_zone)
GROUP BY zone_year, zone_month, zone_day, zone_hour
"""

RECORD_REGISTER_SQL = f"""{_ZONES_SQL}
SELECT {_TRIMMED_SQL}, min(date_partition) AS first_date, max(date_partition) AS last_date, count(*) AS n_rows,
       CASE WHEN last_date < DATE '2025-01-01' THEN 'kept' WHEN first_date >= DATE '2025-01-01' THEN 'inserted'
            ELSE 'updated' END AS status
FROM (SELECT * FROM stored WHERE date_partition < DATE '2025-01-01'
      UNION ALL SELECT * FROM due WHERE date_partition >= DATE '2025-01-01')
GROUP BY 1, 2, 3
"""


def promote_day(
    spark: SparkSession, data_dir: str, run_date: date = _NEW_YEAR
) -> DataFrame:
    """Promote one date into the existing processed zone, and return the whole zone."""
    workspace = Workspace(spark, data_dir)
    promote(
        workspace.load_raw_zone(),
        workspace.load_processed_zone(),
        BOOK_SCHEMA,
        run_date,
    )
    return workspace.processed.read(RECORD_SCHEMA)


def promote_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new processed zone from every date in the raw zone, and return it."""
    workspace = Workspace(spark, data_dir)
    backfill(workspace.load_raw_zone(), workspace.processed, BOOK_SCHEMA)
    return workspace.processed.read(RECORD_SCHEMA)


def promote_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the dates whose processed partition is missing or stale, and return the action taken for each date."""
    workspace = Workspace(spark, data_dir)
    return catch_up(
        workspace.load_raw_zone(), workspace.load_processed_zone(), BOOK_SCHEMA
    )


def promote_evolving_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and promote daily partitions with an evolving schema, and return column statistics per date."""
    workspace = Workspace(spark, data_dir)
    land_daily_columns(
        read_repartitioned(spark, data_dir, "topic_records"), workspace.raw
    )
    if workspace.raw.exists():
        backfill(workspace.raw, workspace.processed, schema=None)
    merged = workspace.processed.read() or workspace.processed.read(RECORD_SCHEMA)
    return compute_column_statistics(
        merged, get_column_mapping(merged), "date_partition"
    ).drop("position")


def stream_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the raw zone's files as a stream, and return the processed zone."""
    workspace = Workspace(spark, data_dir)
    start_promotion(
        workspace.load_raw_zone(),
        workspace.processed,
        BOOK_SCHEMA,
        workspace.drain_options(),
    ).awaitTermination()
    return workspace.processed.read(RECORD_SCHEMA)


def raw_zone_range_scan(
    spark: SparkSession,
    data_dir: str,
    first: Hour = (2024, 12, 31, 18),
    last: Hour = (2025, 1, 1, 5),
) -> DataFrame:
    """Read the raw zone's hourly partitions from ``first`` to ``last``, inclusive."""
    return (
        Workspace(spark, data_dir)
        .load_raw_zone()
        .read_hours(first, last, RECORD_SCHEMA)
    )


def dedup_processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each date partition of the processed zone, and return the zone."""
    zone = Workspace(spark, data_dir).load_processed_zone()
    upkeep.drop_duplicates(zone, RECORD)
    return zone.read(RECORD_SCHEMA)


def expire_raw_zone(
    spark: SparkSession, data_dir: str, cut_off: date = _NEW_YEAR
) -> DataFrame:
    """Delete the fully promoted raw partitions dated before ``cut_off``, and return a per-day report."""
    workspace = Workspace(spark, data_dir)
    return retention.delete_expired_days(
        workspace.load_raw_zone(),
        workspace.load_processed_zone(),
        RECORD_SCHEMA,
        cut_off,
    )


def erase_withdrawn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete withdrawn records from the raw and processed zones, and return the remaining rows of both."""
    workspace = Workspace(spark, data_dir)
    messages = parse_book_records(
        read_repartitioned(spark, data_dir, "topic_records"), "status"
    )
    withdrawn = messages.filter("status = 'withdrawn' and trim(title) != ''").select(
        *RECORD
    )
    retention.erase_records(
        withdrawn, workspace.load_raw_zone(), workspace.load_processed_zone()
    )
    date_parts = [
        extract_part("date_partition") for extract_part in (F.year, F.month, F.day)
    ]
    processed = workspace.processed.read(RECORD_SCHEMA).select(
        F.lit("processed"), *RECORD, "processing_time", *date_parts, "hour"
    )
    return (
        workspace.raw.read(RECORD_SCHEMA)
        .select(F.lit("raw").alias("zone"), "*")
        .union(processed)
    )


def reconcile_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that were never promoted, were promoted too many times, or are no longer in the raw zone."""
    differences = zones.reconcile(
        read_raw_export(spark, data_dir), read_processed_export(spark, data_dir)
    )
    return differences.select(
        "date_partition",
        "hour",
        "processing_time",
        *RECORD,
        "raw_rows",
        "processed_rows",
    )


def raw_zone_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each hourly raw partition is promotable, and count its misplaced, duplicate, empty and padded rows."""
    return zones.report_partition_health(read_raw_export(spark, data_dir), RECORD)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find processed records that differ only in case, whitespace or Unicode form, with their most common spelling."""
    return zones.find_spelling_variants(read_processed_export(spark, data_dir), RECORD)


def merge_record_register(
    spark: SparkSession, data_dir: str, first_merged: date = _NEW_YEAR
) -> DataFrame:
    """Seed a registry from processed dates before ``first_merged``, upsert each raw date from then on, and return it."""
    workspace = Workspace(spark, data_dir)
    registry = RecordRegistry(spark, workspace.path("register"), RECORD_SCHEMA)
    registry.seed(
        read_processed_export(spark, data_dir).filter(
            F.col("date_partition") < first_merged
        )
    )
    raw_zone = workspace.load_raw_zone()
    for day in raw_zone.dates():
        if day >= first_merged:
            registry.merge_date(raw_zone.read_date(day, RECORD_SCHEMA), day)
    return registry.read()
