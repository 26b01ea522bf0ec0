"""Approximate aggregations that use bounded-size sketches to avoid shuffling every value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.functions.text import byte_length, has_text
from leafline.functions.utc import DAY, HOUR, micros_between, period_start
from leafline.operators.flatten import flatten_paths, list_paths
from leafline.sources.topics import POSITION_COLUMNS

# 2^15 registers give a standard error of 0.6%.
_HLL_BITS = 15

# Limits the relative rank error of quantiles to 0.1%.
_QUANTILE_ACCURACY = 1000

# This many counters keep the count error below 0.2% of the path's total value count.
_MAX_TRACKED_VALUES = 1000


def build_hourly_sketches(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``n_rows`` and a HyperLogLog ``sketch`` of distinct records per arrival hour."""
    return df.groupBy(period_start("processing_time", HOUR).alias("hour_start")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.to_json(F.struct(*key_columns)), _HLL_BITS).alias("sketch"),
    )


def estimate_distinct_records(sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches into row counts and approximate distinct counts by hour, by day and overall."""
    aggregates = [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_records"),
    ]
    period_starts = {
        "hour": F.col("hour_start"),
        "day": period_start("hour_start", DAY),
    }
    periods = F.array(
        *[
            F.struct(F.lit(name).alias("level"), start.alias("period_start"))
            for name, start in period_starts.items()
        ]
    )
    by_period = (
        sketches.select("*", F.inline(periods))
        .groupBy("level", "period_start")
        .agg(*aggregates)
    )
    return by_period.unionByName(
        sketches.agg(F.lit("all").alias("level"), *aggregates), allowMissingColumns=True
    )


def estimate_sender_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of delivery delay and message size for each sender."""
    probabilities = [percentile / 100 for percentile in percentiles]
    metrics = {
        "delay_micros": micros_between("msg_time", "processing_time"),
        "payload_bytes": F.coalesce(byte_length("msg_value"), F.lit(0)),
    }
    quantiles = [
        F.percentile_approx(value, probabilities, _QUANTILE_ACCURACY).alias(name)
        for name, value in metrics.items()
    ]
    return (
        log.groupBy("msg_key")
        .agg(
            F.count("*").alias("messages"),
            F.lit(list(percentiles)).alias("percentile"),
            *quantiles,
        )
        .select("msg_key", "messages", F.inline(F.arrays_zip("percentile", *metrics)))
        .select("msg_key", "percentile", "messages", *metrics)
    )


def find_frequent_values(log: DataFrame) -> DataFrame:
    """Find each path's heavy hitters: all values with a frequency of at least 2%, and none below 1%."""
    values = flatten_paths(log.select("msg_value"), "msg_value", "skip")
    top_k = F.call_function(
        "approx_top_k", F.col("value"), F.lit(100), F.lit(_MAX_TRACKED_VALUES)
    )
    return (
        values.filter((F.col("path") != "") & has_text(F.col("value")))
        .groupBy("path")
        .agg(F.count("*").alias("n_values"), top_k.alias("top"))
        .select("path", "n_values", F.inline("top").alias("value", "approx_count"))
        .filter(F.col("approx_count") >= 0.015 * F.col("n_values"))
        .select("path", "value", "n_values", "approx_count")
    )


def estimate_path_counts(log: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Count messages per path in a sample, and scale the counts to the full log as ``approx_messages``.

    Messages are sampled before parsing by hashing their partition and offset, so the sample is
    deterministic regardless of how the log is ordered or partitioned.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}")
    sample = log.filter(
        F.shiftrightunsigned(F.xxhash64(*POSITION_COLUMNS), 11) < int(fraction * 2**53)
    )
    return (
        list_paths(sample, "msg_value", "skip")
        .select(F.explode("paths").alias("path"))
        .groupBy("path")
        .agg(F.round(F.count("*") / fraction).cast("bigint").alias("approx_messages"))
    )
