"""Stateful streaming operators that track previously seen keys and avoid skew from hot keys."""

import sys
from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.functions.names import quoted
from leafline.functions.utc import to_interval_string, add_duration

# Pickle the Arrow UDF by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's initial watermark is the Unix epoch, which drops rows timestamped at or before it. To avoid
# this, watermark a timestamp shifted forward by enough whole days to move year 1 past 1970.
WATERMARK_SHIFT = timedelta(days=730_000)
SHIFTED_TIME_COLUMN = "_shifted_time"

# Spark rejects all sorts on a stream, including the within-partition sort that ``deduplicate_stream`` needs.
STREAM_DEDUP_CONF = {"spark.sql.streaming.unsupportedOperationCheck": "false"}


def with_watermark(rows: DataFrame, time: str, delay: timedelta) -> DataFrame:
    """Add a watermarked ``SHIFTED_TIME_COLUMN`` so that no row in the first micro-batch is treated as late."""
    shifted_df = rows.withColumn(
        SHIFTED_TIME_COLUMN, add_duration(time, WATERMARK_SHIFT)
    )
    return shifted_df.withWatermark(SHIFTED_TIME_COLUMN, to_interval_string(delay))


def deduplicate_stream(
    rows: DataFrame, key: Column, time: str, delay: timedelta | None
) -> DataFrame:
    """Deduplicate on a binary ``key``, such as a record ``digest``, keeping the earliest row unless it is late.

    With a ``delay``, each key stays in state for that long after the emitted row's ``time``, and rows
    at least that far behind the stream's latest timestamp are dropped as late. Rows with a null
    timestamp are never late and are not retained in state. Without a delay, state never expires.
    Start the query with ``STREAM_DEDUP_CONF``.

    Spark shuffles all duplicates of a key to one task. To limit skew, each Arrow batch is pre-filtered
    to the earliest and latest row per key before the shuffle. The latest is a fallback in case the
    earliest is late. Spark keeps the first row it encounters, so each partition is sorted by time.
    """
    prefilter_udf = F.arrow_udf(_earliest_or_latest, "boolean").asNondeterministic()
    keyed_df = rows.withColumn("_key", key).filter(
        prefilter_udf("_key", F.coalesce(F.unix_micros(time), F.lit(0)))
    )
    # Spark loses partitioning information at a watermark, so adding it after the sort would cause a second shuffle.
    watermarked_df = (
        keyed_df if delay is None else with_watermark(keyed_df, time, delay)
    )
    sorted_df = watermarked_df.repartition("_key").sortWithinPartitions(time)
    deduped_df = (
        sorted_df.dropDuplicates(["_key"])
        if delay is None
        else sorted_df.dropDuplicatesWithinWatermark(["_key"])
    )
    return deduped_df.select(*map(quoted, rows.columns))


def emit_first_occurrences(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears, with ``agg_exprs`` computed over that batch.

    Rows are partially aggregated before the shuffle. Write the result in update output mode.
    """
    batch_time = F.col("_batch_time")
    grouped = rows.withColumn("_batch_time", F.current_timestamp()).groupBy(*keys)
    return (
        grouped.agg(*agg_exprs, (F.min(batch_time) == F.max(batch_time)).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def _earliest_or_latest(keys: pa.Array, times: pa.Array) -> pa.Array:
    group_ids = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
    sort_indices = np.lexsort((times.to_numpy(), group_ids))
    is_boundary = np.diff(group_ids[sort_indices], prepend=-1, append=-1) != 0
    keep_mask = np.empty(len(group_ids), dtype=bool)
    keep_mask[sort_indices] = is_boundary[:-1] | is_boundary[1:]
    return pa.array(keep_mask)
