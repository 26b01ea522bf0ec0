"""Reports on duplicate, late and malformed messages, used to tune the ingest job's delay."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafline.books import RECORD, parse_book_records
from leafline.functions.utc import (
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    period_number,
    period_start,
)
from leafline.operators.dedup import keep_first_per_key
from leafline.operators.joins import lookup
from leafline.operators.ordered import running_max_before
from leafline.runtime import materialize
from leafline.sources.topics import POSITION_COLUMNS


def get_first_arrivals(log: DataFrame) -> DataFrame:
    """Return each record's first message, message count (``copies``) and distinct payload count (``spellings``)."""
    arrival_order = ["processing_time", *POSITION_COLUMNS]
    messages = parse_book_records(log).withColumn(
        "spelling", F.unhex(F.sha2("msg_value", 256))
    )
    payloads = keep_first_per_key(
        messages, [*RECORD, "spelling"], arrival_order, F.count("*").alias("copies")
    )
    records = keep_first_per_key(
        payloads,
        RECORD,
        arrival_order,
        F.sum("copies").alias("copies"),
        F.count("*").alias("spellings"),
    )
    return records.select(
        *RECORD, *POSITION_COLUMNS, "processing_time", "copies", "spellings"
    )


def count_messages_by_hour(log: DataFrame) -> DataFrame:
    """Count the messages ``received`` per arrival hour, split into ``bad``, ``new_records`` and ``repeats``."""
    is_valid = F.col("good")
    messages = parse_book_records(log, on_error="mark").withColumn(
        "good", F.col("xml_error").isNull()
    )
    hourly_counts = messages.groupBy(
        is_valid, *RECORD, period_start("processing_time", HOUR).alias("hour_start")
    ).count()
    # Pre-aggregation leaves one row per record and hour, which limits skew in this window.
    first_hour = F.min("hour_start").over(Window.partitionBy(is_valid, *RECORD))
    return (
        hourly_counts.withColumn("new", is_valid & (F.col("hour_start") == first_hour))
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("received"),
            F.sum(F.when(is_valid, 0).otherwise(F.col("count"))).alias("bad"),
            F.count_if("new").alias("new_records"),
        )
        .withColumn("repeats", F.col("received") - F.col("bad") - F.col("new_records"))
    )


def compute_duplicate_share_by_delay(
    log: DataFrame, delay_minutes: Sequence[int] = (1, 10, 60, 360, 1440)
) -> DataFrame:
    """Compute the fraction of duplicates that arrive within each delay of their previous occurrence.

    Each record is first aggregated into time buckets as wide as the shortest delay. Duplicates in the
    same bucket are within every delay of each other, so only gaps between buckets need to be measured.
    """
    time_bucket = period_number("processing_time", min(delay_minutes) * MINUTE).alias(
        "slot"
    )
    buckets = (
        parse_book_records(log)
        .groupBy(*RECORD, time_bucket)
        .agg(
            F.count("*").alias("copies"),
            F.min("processing_time").alias("first"),
            F.max("processing_time").alias("last"),
        )
    )
    previous_arrival = F.lag("last").over(Window.partitionBy(*RECORD).orderBy("slot"))
    gaps = buckets.select(
        "copies", micros_between(previous_arrival, "first").alias("gap")
    )
    in_bucket_duplicates = F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))
    delay_stats = [
        F.struct(
            F.lit(minutes).alias("delay_minutes"),
            (in_bucket_duplicates + F.count("gap")).alias("repeats"),
            (
                in_bucket_duplicates
                + F.count_if(F.col("gap") <= to_micros(minutes * MINUTE))
            ).alias("caught"),
        )
        for minutes in delay_minutes
    ]
    totals = gaps.agg(F.array(*delay_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return totals.withColumn("caught_share", F.try_divide("caught", "repeats"))


def find_late_messages(log: DataFrame, allowed_lateness: timedelta = HOUR) -> DataFrame:
    """Return messages whose event time is more than ``allowed_lateness`` behind that of an earlier arrival."""
    max_event_times = materialize(
        running_max_before(log, "processing_time", "msg_time", "newest_seen")
    )
    lateness_micros = micros_between("msg_time", "newest_seen")
    late = lookup(log, max_event_times, ["processing_time"], "inner").filter(
        lateness_micros > to_micros(allowed_lateness)
    )
    lateness_seconds = floor_div(lateness_micros, to_micros(SECOND))
    return late.select(
        *POSITION_COLUMNS,
        "msg_key",
        "msg_time",
        "newest_seen",
        lateness_seconds.alias("behind_seconds")
    )
