"""Mine small frequent itemsets from baskets of any length with Spark's FP-growth.

FP-growth enumerates every subset of a frequent basket, which takes time exponential in its length.
Long baskets are therefore split into short sub-baskets that together cover every small itemset.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.runtime import Scratch, get_shuffle_partitions

_MAX_RUN_LENGTH = 1024


def find_candidate_itemsets(
    baskets: DataFrame,
    min_count: float,
    max_items: int,
    max_basket_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return all itemsets of up to ``max_items`` tokens found in at least ``min_count`` baskets, as sorted ``items``.

    The result may also include less frequent itemsets. ``baskets`` must have distinct ``tokens`` and a
    ``copies`` count. FP-growth receives up to ``max_basket_size`` tokens per transaction.
    """
    baskets, num_dropped = _drop_longest_baskets(
        scratch.store(baskets), max_basket_size, min_count / 2
    )
    transactions = scratch.store(
        _replicate_parts(_parts(baskets, max_items, max_basket_size))
    )
    num_transactions = transactions.count()
    if not num_transactions:
        return transactions
    # Dropping baskets reduces an itemset's support by at most num_dropped, so lower the threshold to match.
    fp_growth = FPGrowth(
        minSupport=(min_count - num_dropped - 0.5) / num_transactions,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    itemsets = fp_growth.fit(transactions).freqItemsets
    return itemsets.filter(F.size("items") <= max_items).select(
        F.sort_array("items").alias("items")
    )


def _drop_longest_baskets(
    baskets: DataFrame, max_basket_size: int, drop_limit: float
) -> tuple[DataFrame, int]:
    """Drop fewer than ``drop_limit`` of the longest baskets, which would generate the most sub-baskets.

    Returns the remaining baskets and the number dropped.
    """
    length = F.size("tokens")
    length_cutoff = math.inf
    num_dropped = 0
    for num_tokens, copies in sorted(
        baskets.filter(length > max_basket_size)
        .groupBy(length)
        .sum("copies")
        .collect(),
        reverse=True,
    ):
        if num_dropped + copies >= drop_limit:
            break
        length_cutoff = num_tokens
        num_dropped = num_dropped + copies
    return baskets.filter(length < length_cutoff), num_dropped


def _parts(baskets: DataFrame, max_items: int, max_basket_size: int) -> DataFrame:
    """Slice each basket and emit a sub-basket per combination of ``max_items`` slices. Short baskets stay whole."""
    length = F.size("tokens")
    slice_idx = F.col("chosen")
    slice_size = (
        F.when(length <= max_basket_size, F.ceil(length / max_items))
        .otherwise(max(max_basket_size // max_items, 1))
        .cast("int")
    )
    num_slices = F.greatest(F.ceil(length / slice_size), F.lit(max_items)).cast("int")
    sub_baskets = baskets.withColumns(
        {"items": F.slice("tokens", 1, 0), "chosen": F.lit(-1)}
    )
    for remaining in range(max_items, 0, -1):
        sub_baskets = sub_baskets.withColumn(
            "chosen", F.explode(F.sequence(slice_idx + 1, num_slices - remaining))
        )
        sub_baskets = sub_baskets.withColumn(
            "items",
            F.concat(
                "items", F.slice("tokens", slice_idx * slice_size + 1, slice_size)
            ),
        )
    return sub_baskets.select("items", "copies")


def _replicate_parts(sub_baskets: DataFrame) -> DataFrame:
    """Explode each sub-basket into one row per copy, first repartitioning bounded runs of copies to avoid skew."""
    runs = sub_baskets.select(
        "items",
        F.explode(F.sequence("copies", F.lit(1), F.lit(-_MAX_RUN_LENGTH))).alias(
            "left"
        ),
    )
    runs = runs.repartition(
        get_shuffle_partitions(sub_baskets.sparkSession), "items", "left"
    )
    return runs.select(
        F.explode(
            F.array_repeat("items", F.least("left", F.lit(_MAX_RUN_LENGTH)).cast("int"))
        ).alias("items")
    )
