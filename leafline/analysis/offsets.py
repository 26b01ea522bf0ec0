"""Report offset gaps and consumer lag from a topic's log and consumer commits.

Topic partitions can be heavily skewed, so offsets are processed in fixed-size blocks. Unique offsets
bound the rows per block, and only one summary row per block is sorted across the whole partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafline.functions.utc import floor_div
from leafline.runtime import materialize

BLOCK_SIZE = 65_536


def find_offset_gaps(log: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return each range of missing offsets per partition, with the arrival time of the next message."""
    offsets = log.select(
        "partition_id",
        _offset_block("msg_offset", block_size),
        "msg_offset",
        "processing_time",
    )
    block_window = Window.partitionBy("partition_id", "block").orderBy("msg_offset")
    within_blocks = offsets.withColumn(
        "previous", F.lag("msg_offset").over(block_window)
    )
    block_boundaries = offsets.groupBy("partition_id", "block").agg(
        F.min("msg_offset").alias("msg_offset"),
        F.min_by("processing_time", "msg_offset").alias("processing_time"),
        F.lag(F.max("msg_offset"))
        .over(Window.partitionBy("partition_id").orderBy("block"))
        .alias("previous"),
    )
    offset = F.col("msg_offset")
    previous_offset = F.col("previous")
    return (
        within_blocks.unionByName(block_boundaries)
        .filter(offset - 1 > previous_offset)
        .select(
            "partition_id",
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("n_missing"),
            F.col("processing_time").alias("noticed_at"),
        )
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per consumer group and partition, even if it rewinds."""
    latest_offset = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("consumer_group", "partition_id").agg(
        latest_offset.alias("next_offset")
    )


def get_committed_offsets(commits: DataFrame, group: str) -> dict[int, int]:
    """Return a consumer group's committed offset per partition, for use as a stream's starting offsets."""
    committed_offsets = get_latest_commits(
        commits.filter(F.col("consumer_group") == group)
    ).drop("consumer_group")
    return dict(committed_offsets.collect())


def compute_consumer_lag(
    log: DataFrame, commits: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the lag of each consumer group on each partition.

    Returns the ``pending`` message count, the oldest pending event time and whether the offset has ``expired``.
    """
    messages = log.select(
        "partition_id",
        _offset_block("msg_offset", block_size),
        "msg_offset",
        "msg_time",
    )
    aggregates = [
        F.count("msg_offset").alias("pending"),
        F.min("msg_time").alias("oldest"),
    ]
    blocks = materialize(
        messages.groupBy("partition_id", "block").agg(
            *aggregates, F.min("msg_offset").alias("least")
        )
    )

    # Give every group a row for every partition of the log, including those it has never committed to.
    key_columns = ["consumer_group", "partition_id"]
    group_partitions = commits.select("consumer_group").unionByName(
        blocks.select("partition_id"), allowMissingColumns=True
    )
    group_partitions = group_partitions.agg(
        *[F.collect_set(name).alias(name) for name in key_columns]
    )
    for name in key_columns:
        group_partitions = group_partitions.withColumn(name, F.explode(name))
    committed_offsets = get_latest_commits(
        commits.unionByName(group_partitions, allowMissingColumns=True)
    )
    committed_offsets = materialize(
        committed_offsets.select("*", _offset_block("next_offset", block_size))
    )

    # Join individual messages only for the block that contains the committed offset.
    partial_block_lag = (
        messages.join(committed_offsets, ["partition_id", "block"])
        .filter(F.col("msg_offset") >= F.col("next_offset"))
        .groupBy("consumer_group", "partition_id")
        .agg(F.struct(*aggregates).alias("own"))
    )
    committed_offsets = committed_offsets.join(
        partial_block_lag, ["consumer_group", "partition_id"], "left"
    )

    # In descending block order, a committed offset sorts just before its own block, or last if it is null.
    partition_window = Window.partitionBy("partition_id")
    is_block = F.col("consumer_group").isNull()
    later_blocks_window = partition_window.orderBy(
        F.desc_nulls_last("block"), is_block
    ).rowsBetween(Window.unboundedPreceding, 0)
    return (
        committed_offsets.unionByName(blocks, allowMissingColumns=True)
        .select(
            "consumer_group",
            "partition_id",
            "next_offset",
            (
                F.zeroifnull("own.pending")
                + F.coalesce(F.sum("pending").over(later_blocks_window), F.lit(0))
            ).alias("pending"),
            F.least("own.oldest", F.min("oldest").over(later_blocks_window)).alias(
                "oldest_pending"
            ),
            F.coalesce(
                F.col("next_offset") < F.min("least").over(partition_window),
                F.lit(False),
            ).alias("expired"),
        )
        .filter(~is_block)
    )


def _offset_block(offset_column: str, block_size: int) -> Column:
    return floor_div(F.col(offset_column), block_size).alias("block")
