"""Compute running totals without sorting the whole table, or all rows of a key, in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafline.operators.joins import lookup
from leafline.runtime import Scratch, get_shuffle_partitions

_RANGES_PER_PARTITION = 8


def deterministic_random(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number between 0 and 1 that is stable across runs and retries."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def with_offsets(
    df: DataFrame,
    size_column: str,
    sort_key: Column,
    tiebreakers: Sequence[str],
    scratch: Scratch,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``offset``, the sum of ``size_column`` over all preceding rows with the same ``keys``.

    Rows are ordered by ``sort_key``, which should be uniform between 0 and 1, and then by ``tiebreakers``.
    Equal-width ranges of ``sort_key`` are sorted in parallel, and only their totals are summed sequentially.
    The ranges need no sampling pass, and the result doesn't depend on the number of ranges.
    """
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(sort_key, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranged_df = df.withColumn("_range", F.floor(sort_key * num_ranges))
    ranged_df = scratch.store(
        ranged_df.withColumn("offset", F.zeroifnull(F.sum(size_column).over(window)))
    )
    range_offset = F.sum(F.sum(size_column)).over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.sum(size_column)
    offsets_df = scratch.store(
        ranged_df.groupBy(*keys, "_range").agg(range_offset.alias("_before"))
    )
    joined_df = lookup(ranged_df, offsets_df, [*keys, "_range"])
    return joined_df.withColumn("offset", F.col("offset") + F.col("_before")).drop(
        "_range", "_before"
    )
