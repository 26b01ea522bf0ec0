"""Audit reports for the topic's messages and books, and sizing estimates for the jobs that process them."""

from pyspark.sql import DataFrame, SparkSession

from leafline.analysis import arrivals, catalog, estimates, forecast, offsets
from leafline.books import RECORD, parse_book_records
from leafline.operators.bloom import build_bloom_filter, probe_bloom_filter
from leafline.operators.columns import trim_strings
from leafline.plans.staging import read_processed_export, read_raw_export
from leafline.sources.tables import read_or_build, read_repartitioned, read_table

OFFSET_GAPS_SQL = """
SELECT partition_id, previous + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - previous - 1 AS n_missing, processing_time AS noticed_at
FROM (SELECT *, lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS previous FROM topic_records)
WHERE msg_offset - previous > 1
"""

CONSUMER_LAG_SQL = """
WITH latest AS (
    SELECT consumer_group, partition_id, next_offset FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, partition_id ORDER BY committed_at DESC, next_offset DESC) = 1),
pairs AS (
    SELECT consumer_group, unnest((SELECT list(DISTINCT partition_id) FROM topic_records)) AS partition_id FROM latest
    UNION SELECT consumer_group, partition_id FROM latest)
SELECT consumer_group, partition_id, next_offset,
       count(msg_offset) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS pending,
       min(msg_time) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_pending,
       coalesce(next_offset < min(msg_offset), false) AS expired
FROM pairs LEFT JOIN latest USING (consumer_group, partition_id) LEFT JOIN topic_records USING (partition_id)
GROUP BY consumer_group, partition_id, next_offset
"""

LATE_MESSAGES_SQL = """
SELECT partition_id, msg_offset, msg_key, msg_time, newest_seen,
       (epoch_us(newest_seen) - epoch_us(msg_time)) // 1000000 AS behind_seconds
FROM (SELECT *, max(msg_time) OVER (
          ORDER BY epoch_us(processing_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
      FROM topic_records)
WHERE epoch_us(newest_seen) - epoch_us(msg_time) > 3600000000
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that are missing from the log."""
    return offsets.find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag and flag expired offsets."""
    messages_df = read_table(spark, data_dir, "topic_records")
    return offsets.compute_consumer_lag(
        messages_df, read_table(spark, data_dir, "offset_commits")
    )


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that a one-hour event-time watermark could drop."""
    return arrivals.find_late_messages(read_table(spark, data_dir, "topic_records"))


def dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct record with its first arrival and its counts of copies and payload variants."""
    return arrivals.get_first_arrivals(
        read_repartitioned(spark, data_dir, "topic_records")
    )


def ingest_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, new and duplicate messages per arrival hour."""
    return arrivals.count_messages_by_hour(
        read_repartitioned(spark, data_dir, "topic_records")
    )


def watermark_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of duplicates that each of five watermark delays would catch."""
    return arrivals.compute_duplicate_share_by_delay(
        read_repartitioned(spark, data_dir, "topic_records")
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each catalogue book reached the topic intact, altered or not at all."""
    books_df = read_table(spark, data_dir, "book_rows")
    return catalog.get_delivery_status(
        books_df, read_repartitioned(spark, data_dir, "topic_records")
    )


def field_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each book's fields, with validity intervals."""
    return catalog.build_field_history(
        read_repartitioned(spark, data_dir, "topic_records")
    )


def book_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ISBNs that are connected by shared records."""
    return catalog.group_connected_isbns(
        read_repartitioned(spark, data_dir, "topic_records")
    )


def edition_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each book's first edition, or report a cycle in its edition chain."""
    return catalog.resolve_first_editions(
        read_repartitioned(spark, data_dir, "topic_records")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay and message size quantiles for each sender."""
    return estimates.estimate_sender_quantiles(
        read_table(spark, data_dir, "topic_records")
    )


def approx_distinct_records(
    spark: SparkSession, data_dir: str, summaries: str | None = None
) -> DataFrame:
    """Estimate distinct raw record counts by hour, by day and overall from stored hourly sketches.

    Pass a path as ``summaries`` to persist the sketches, so later runs don't read the raw zone.
    """
    sketches_df = read_or_build(
        spark,
        summaries,
        lambda: estimates.build_hourly_sketches(
            read_raw_export(spark, data_dir), RECORD
        ),
    )
    return estimates.estimate_distinct_records(sketches_df)


def approx_seen_before(
    spark: SparkSession, data_dir: str, summary: str | None = None
) -> DataFrame:
    """Check the topic's distinct records against a stored Bloom filter of the processed zone.

    Pass a path as ``summary`` to persist the filter, so later runs don't read the processed zone.
    """
    bloom_filter_df = read_or_build(
        spark,
        summary,
        lambda: build_bloom_filter(
            trim_strings(read_processed_export(spark, data_dir)), RECORD
        ),
    )
    incoming_df = trim_strings(
        parse_book_records(read_repartitioned(spark, data_dir, "topic_records")).select(
            *RECORD
        )
    ).distinct()
    return probe_bloom_filter(incoming_df, RECORD, bloom_filter_df, "maybe_seen")


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast row counts for each hour of the raw zone's last day."""
    return forecast.forecast_last_day(read_table(spark, data_dir, "raw_zone"))
