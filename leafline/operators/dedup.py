"""Batch deduplication. Duplicates are combined map-side before any shuffle."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafline.functions.names import quoted
from leafline.functions.utc import to_micros
from leafline.operators.joins import lookup
from leafline.operators.ordered import with_range_buckets
from leafline.runtime import Scratch, materialize, materialize_with_metrics


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return one row per key with the keys, the smallest tuple of ``order_by`` values, and any ``agg_exprs``."""
    first_rows = df.groupBy(*map(quoted, keys)).agg(
        F.min(F.struct(*map(quoted, order_by))).alias("_first"), *agg_exprs
    )
    return first_rows.select(
        *map(quoted, keys), "_first.*", *first_rows.columns[len(keys) + 1 :]
    )


def compare_row_counts(
    left: DataFrame, right: DataFrame, left_count_column: str, right_count_column: str
) -> DataFrame:
    """Return each distinct row with its occurrence count in each DataFrame, using null-safe equality."""
    combined = left.withColumn("_left", F.lit(True)).unionByName(
        right, allowMissingColumns=True
    )
    grouped = combined.groupBy(
        *[quoted(name) for name in combined.columns if name != "_left"]
    )
    return grouped.agg(
        F.count("_left").alias(left_count_column),
        F.count_if(F.col("_left").isNull()).alias(right_count_column),
    )


def deduplicate_within_delay(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    delay: timedelta | None,
    max_instants: int = 10_000,
) -> DataFrame:
    """Per key, keep the first occurrence and each one that is more than ``delay`` after the last one kept.

    Each decision depends on the previous one, so a single task scans a key's distinct timestamps in order.
    Hot keys with more than ``max_instants`` timestamps are distributed across tasks, with the same result.
    ``df`` is read once. If ``delay`` is None, only the first occurrence is kept.
    """
    if delay is None:
        return keep_first_per_key(df, keys, [time_column])
    gap_micros = to_micros(delay)
    key = F.struct(*map(quoted, keys)).alias("key")
    timestamps = materialize(
        df.select(key, F.unix_micros(time_column).alias("at")).dropna().distinct()
    )
    hot_keys = (
        timestamps.groupBy("key")
        .count()
        .filter(F.col("count") > max_instants)
        .drop("count")
    )
    hot_keys, metrics = materialize_with_metrics(hot_keys, keys=F.count("*"))
    retained_times = _filter_by_min_gap(
        F.sort_array(F.collect_list("at")), gap_micros
    ).alias("at")
    deduped = (
        lookup(timestamps, hot_keys, ["key"], "anti")
        .groupBy("key")
        .agg(retained_times)
        .withColumn("at", F.explode("at"))
    )
    if metrics["keys"]:
        deduped = deduped.union(
            _deduplicate_by_pointer_jumping(
                lookup(timestamps, hot_keys, ["key"], "semi"), gap_micros
            )
        )
    return deduped.select("key.*", F.timestamp_micros("at").alias(time_column))


def _deduplicate_by_pointer_jumping(
    timestamps: DataFrame, gap_micros: int
) -> DataFrame:
    """Follow each key's successor chain from its earliest timestamp by pointer jumping, in O(log n) passes."""
    with Scratch(timestamps.sparkSession) as scratch:
        pointers = scratch.store(_find_successors(timestamps, gap_micros, scratch))
        deduped = scratch.store(timestamps.groupBy("key").agg(F.min("at").alias("at")))
        while True:
            frontier = lookup(pointers, deduped, ["key", "at"], "semi").select(
                "key", F.col("next").alias("at")
            )
            frontier, metrics = scratch.store_measured(frontier, instants=F.count("*"))
            if not metrics["instants"]:
                return materialize(deduped)
            deduped = deduped.union(frontier)
            two_hop = lookup(
                pointers,
                pointers.toDF("key", "next", "beyond"),
                ["key", "next"],
                "inner",
            )
            pointers = scratch.store(
                two_hop.select("key", "at", F.col("beyond").alias("next"))
            )


def _find_successors(
    timestamps: DataFrame, gap_micros: int, scratch: Scratch
) -> DataFrame:
    """Pair each timestamp with ``next``, the first one for its key that is more than ``gap_micros`` later, if any."""
    probes = timestamps.select(
        "key", (F.col("at") + gap_micros).alias("at"), F.lit(True).alias("asks")
    )
    bucketed = scratch.store(
        with_range_buckets(
            probes.union(timestamps.withColumn("asks", F.lit(False))), probes.columns
        )
    )
    min_candidate = F.min(F.when(~F.col("asks"), F.col("at")))
    bucket_window = Window.partitionBy("key", "slice").orderBy(
        F.desc("at"), F.desc("asks")
    )
    later_buckets = (
        Window.partitionBy("key")
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_successors = bucketed.groupBy("key", "slice").agg(
        F.min(min_candidate).over(later_buckets).alias("beyond")
    )
    resolved = lookup(
        bucketed.withColumn("next", min_candidate.over(bucket_window)).filter("asks"),
        bucket_successors,
        ["key", "slice"],
    )
    return resolved.select(
        "key",
        (F.col("at") - gap_micros).alias("at"),
        F.coalesce("next", "beyond").alias("next"),
    ).dropna()


def _filter_by_min_gap(timestamps: Column, gap_micros: int) -> Column:
    def append_if_after_gap(acc: Column, ts: Column) -> Column:
        return F.when(
            ts <= F.try_element_at(acc, F.lit(-1)) + gap_micros, acc
        ).otherwise(F.array_append(acc, ts))

    return F.aggregate(timestamps, F.array().cast("array<bigint>"), append_if_after_gap)
