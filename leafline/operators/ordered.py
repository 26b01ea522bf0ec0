"""Window computations that avoid sorting all rows, or all rows of one key, in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafline.functions.utc import MINUTE, floor_div, period_number
from leafline.operators.joins import lookup
from leafline.runtime import materialize

IDS_PER_BLOCK = 4096


def running_max_before(
    df: DataFrame, time_column: str, value_column: str, output_column: str
) -> DataFrame:
    """For each distinct timestamp, return the maximum ``value_column`` over all strictly earlier rows.

    The running maximum is computed within each minute. Only the per-minute maxima are sorted globally.
    """
    timestamps_df = (
        df.groupBy(time_column)
        .agg(F.max(value_column).alias("_top"))
        .withColumn("_minute", period_number(time_column, MINUTE))
    )
    prior_minutes_window = Window.orderBy("_minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    minutes_df = timestamps_df.groupBy("_minute").agg(
        F.max(F.max("_top")).over(prior_minutes_window).alias("_carried")
    )
    within_minute_window = (
        Window.partitionBy("_minute")
        .orderBy(time_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max = F.greatest("_carried", F.max("_top").over(within_minute_window))
    return timestamps_df.join(minutes_df, "_minute").select(
        time_column, running_max.alias(output_column)
    )


def rank_by_id(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Add each row's ``rank`` within its key, ordered by a unique integer id.

    Rows are ranked within fixed-size id blocks, then offset by the row count of the key's earlier blocks.
    """
    blocked_df = df.withColumn("_block", floor_div(F.col(id_column), IDS_PER_BLOCK))
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy(key).orderBy("_block")
    )
    block_offsets_df = blocked_df.groupBy(key, "_block").agg(
        (cumulative_count - F.count("*")).alias("_before")
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy(key, "_block").orderBy(id_column)
    )
    ranked_df = blocked_df.join(block_offsets_df, [key, "_block"]).withColumn(
        "rank", F.col("_before") + rank_in_block
    )
    return ranked_df.drop("_block", "_before")


def with_range_buckets(
    df: DataFrame, order_by: Sequence[str], num_buckets: int | None = None
) -> DataFrame:
    """Range-partition the rows into evenly sized buckets and add the bucket id as ``slice``."""
    partitioned_df = (
        df.repartitionByRange(num_buckets, *order_by)
        if num_buckets
        else df.repartitionByRange(*order_by)
    )
    return partitioned_df.withColumn("slice", F.spark_partition_id())


def build_value_history(
    bucketed_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Build a per-key SCD Type 2 history of non-null ``value``, with ``version``, ``valid_from`` and ``valid_to``.

    ``order_by`` must start with the timestamp, and the input must come from ``with_range_buckets``.
    Runs of equal values are found within each bucket, then merged using one summary per key and bucket.
    """
    bucket_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    runs_df = materialize(
        bucketed_df.withColumn(
            "same", F.lag("value").over(bucket_window).eqNullSafe(F.col("value"))
        )
        .filter(~F.col("same"))
        .select(
            *keys,
            "slice",
            "value",
            F.row_number().over(bucket_window).alias("number"),
            F.col(order_by[0]).alias("valid_from"),
            F.lead(order_by[0]).over(bucket_window).alias("valid_to"),
        )
    )
    is_continuation = (F.col("number") == 1) & F.coalesce("continues", F.lit(False))
    return (
        lookup(
            runs_df, materialize(_find_boundary_runs(runs_df, keys)), [*keys, "slice"]
        )
        .filter(~is_continuation)
        .select(
            *keys,
            (F.col("number") + F.coalesce("shift", F.lit(0)))
            .cast("int")
            .alias("version"),
            "value",
            "valid_from",
            F.coalesce("valid_to", "next_start").alias("valid_to"),
        )
    )


def _find_boundary_runs(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Determine how runs merge across bucket boundaries, for the few keys that span multiple buckets."""
    is_first = F.col("number") == 1
    is_last = F.col("valid_to").isNull()
    summaries_df = runs_df.groupBy(*keys, "slice").agg(
        F.count("*").alias("runs"),
        F.max(F.when(is_first, F.struct("value", "valid_from", "valid_to"))).alias(
            "head"
        ),
        F.max(F.when(is_last, F.col("value"))).alias("last_value"),
    )
    key_window = Window.partitionBy(*keys).orderBy("slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col("continues")
    first_start = F.when(is_continuation, F.col("head.valid_to")).otherwise(
        F.col("head.valid_from")
    )
    prior_run_count = F.coalesce(
        F.sum(F.col("runs") - is_continuation.cast("int")).over(preceding_window),
        F.lit(0),
    )
    return (
        summaries_df.withColumns(
            {
                "continues": F.lag("last_value")
                .over(key_window)
                .eqNullSafe(F.col("head.value")),
                "neighbour": F.coalesce(
                    F.lag("slice").over(key_window), F.lead("slice").over(key_window)
                ),
            }
        )
        .filter(F.col("neighbour").isNotNull())
        .select(
            *keys,
            "slice",
            is_continuation,
            (prior_run_count - is_continuation.cast("int")).alias("shift"),
            F.min(first_start).over(following_window).alias("next_start"),
        )
    )
