"""Chain traversal and connected components in a logarithmic number of iterations.

Each iteration is checkpointed to shared scratch space until the result is materialised. This truncates
the lineage, and a lost executor costs at most one iteration. Nodes with a high in-degree cause join
skew, which ``lookup`` handles.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.operators.joins import lookup
from leafline.runtime import Scratch, materialize

_JUMPS_PER_PASS = 3


def find_chain_ends(edges_df: DataFrame) -> DataFrame:
    """Follow each ``node`` to the end of its chain, given one row per node with its ``target``.

    Returns ``node``, ``end`` and ``hops``. The last two are null if the chain leads to a cycle.
    ``edges_df`` is read more than once, so it should be materialised.
    """
    with Scratch(edges_df.sparkSession) as scratch:
        return materialize(_follow_chains(edges_df, scratch))


def _follow_chains(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    pointers_df = edges_df.select(
        "node",
        "target",
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("ended"),
    )
    resolved_dfs: list[DataFrame] = []
    unresolved_df = pointers_df
    max_hops = 1
    ended = F.col("ended")
    jump_columns = [
        F.coalesce("next_target", "target").alias("target"),
        (F.col("hops") + F.zeroifnull("next_hops")).alias("hops"),
        F.coalesce("next_ended", F.lit(True)).alias("ended"),
    ]
    metric_exprs = {
        "left": F.count_if(~ended),
        "longest": F.max(F.when(ended, F.col("hops"))),
    }
    while True:
        lookup_df = pointers_df.toDF("target", "next_target", "next_hops", "next_ended")
        for _ in range(_JUMPS_PER_PASS):
            unresolved_df = lookup(unresolved_df, lookup_df, ["target"]).select(
                "node", *jump_columns
            )
        max_hops *= _JUMPS_PER_PASS + 1
        checkpoint_df, metrics = scratch.store_measured(unresolved_df, **metric_exprs)
        resolved_dfs.append(checkpoint_df.filter(ended))
        unresolved_df = checkpoint_df.filter(~ended)
        pointers_df = reduce(DataFrame.union, resolved_dfs[:-1], checkpoint_df)
        # Any longer chain has a suffix of exactly this length. If there is none, the remaining nodes lead to cycles.
        if not metrics["left"] or metrics["longest"] != max_hops - 1:
            break
    return pointers_df.select(
        "node",
        F.when(ended, F.col("target")).alias("end"),
        F.when(ended, F.col("hops")).alias("hops"),
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its component, ``least``, given a two-column edge list.

    The minimum node of each component is omitted. Each iteration links every node to its minimum
    neighbour, if smaller than itself, and contracts the resulting trees to their roots. This halves
    a component's node count at least every two iterations.
    """
    edges_df = edges_df.toDF("high", "low")
    labels_df = None
    with Scratch(edges_df.sparkSession) as scratch:
        while True:
            oriented_df = edges_df.select(
                F.greatest("high", "low").alias("high"),
                F.least("high", "low").alias("low"),
            )
            edges_df, metrics = scratch.store_measured(
                oriented_df.filter("high != low").distinct(), edges=F.count("*")
            )
            if not metrics["edges"]:
                return materialize(
                    edges_df.toDF("node", "least") if labels_df is None else labels_df
                )
            parents_df = edges_df.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("target")
            )
            roots_df = _follow_chains(parents_df, scratch).select(
                "node", F.col("end").alias("least")
            )
            edges_df = _relabel(_relabel(edges_df, "high", roots_df), "low", roots_df)
            labels_df = (
                roots_df
                if labels_df is None
                else _relabel(labels_df, "least", roots_df).union(roots_df)
            )


def _relabel(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    joined_df = lookup(df, roots_df.toDF(column, "_root"), [column])
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop("_root")
