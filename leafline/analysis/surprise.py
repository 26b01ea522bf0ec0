"""Score messages by how improbable their set of paths is for their sender.

The model treats a sender's paths as independent, each present with the Laplace-smoothed probability
``(messages with the path + 1) / (messages + 2)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.functions.text import digest
from leafline.operators.flatten import list_paths
from leafline.operators.joins import lookup
from leafline.runtime import materialize
from leafline.sources.topics import POSITION_COLUMNS


def extract_message_paths(messages_df: DataFrame) -> DataFrame:
    """Return the topic position, sender and sorted ``paths`` of each valid message."""
    return list_paths(messages_df, "msg_value", "skip").select(
        *POSITION_COLUMNS, "msg_key", F.sort_array("paths").alias("paths")
    )


def count_path_frequencies(message_paths_df: DataFrame) -> DataFrame:
    """Count ``messages`` per sender and path. The empty path ``''`` holds the sender's total."""
    return (
        message_paths_df.select(
            "msg_key", F.explode(F.array_append("paths", "")).alias("path")
        )
        .groupBy("msg_key", "path")
        .agg(F.count("*").alias("messages"))
    )


def score(message_paths_df: DataFrame, frequencies_df: DataFrame) -> DataFrame:
    """Compute each message's ``surprise``, the negative log-likelihood of its set of paths.

    Each distinct set is scored once per sender, starting from the baseline score of a message with no
    paths and correcting for the paths present. Unseen paths and senders get a count of zero.
    """
    total_count = F.coalesce("total", F.lit(0))
    path_count = F.coalesce("messages", F.lit(0))

    def neg_log_prob(message_count: Column) -> Column:
        return F.log((total_count + 2) / (message_count + 1))

    totals_df = frequencies_df.filter(F.col("path") == "").select(
        "msg_key", F.col("messages").alias("total")
    )
    path_counts_df = frequencies_df.filter(F.col("path") != "")
    baseline_df = (
        lookup(path_counts_df, totals_df, ["msg_key"])
        .groupBy("msg_key")
        .agg(F.sum(neg_log_prob(total_count - path_count)).alias("bare"))
    )

    messages_df = message_paths_df.withColumn("shape", digest("paths"))
    exploded_df = (
        messages_df.select("msg_key", "shape", "paths")
        .distinct()
        .withColumn("path", F.explode_outer("paths"))
    )
    correction = neg_log_prob(path_count) - F.when(
        path_count > 0, neg_log_prob(total_count - path_count)
    ).otherwise(0.0)
    corrections_df = (
        lookup(
            lookup(exploded_df.drop("paths"), path_counts_df, ["msg_key", "path"]),
            totals_df,
            ["msg_key"],
        )
        .groupBy("msg_key", "shape")
        .agg(
            F.sum(F.when(F.col("path").isNotNull(), correction).otherwise(0.0)).alias(
                "correction"
            )
        )
    )
    surprise = F.greatest(
        F.coalesce("bare", F.lit(0.0)) + F.col("correction"), F.lit(0.0)
    )
    scores_df = lookup(corrections_df, baseline_df, ["msg_key"]).select(
        "msg_key", "shape", surprise.alias("surprise")
    )
    return lookup(messages_df, materialize(scores_df), ["msg_key", "shape"]).select(
        *POSITION_COLUMNS, "msg_key", "surprise"
    )
