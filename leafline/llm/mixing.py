"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents. A document's virtual finish time is the cumulative size of
its queue up to and including it, divided by the source's target. Sorting all documents by that time
interleaves the sources so that every contiguous range of the mix has the target proportions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafline.functions.names import quoted
from leafline.llm.offsets import deterministic_random, with_offsets
from leafline.llm.words import count_words, normalize_text
from leafline.operators.joins import lookup
from leafline.runtime import Scratch, materialize


def compute_document_sizes(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return a materialized DataFrame of each document's ``id``, ``source`` and ``size`` (total word count).

    Null text has size 0, and null is a valid id or source. Rows with the same id and source are
    treated as one document: their sizes are summed and they are sampled together. Other columns are ignored.
    """
    word_counts = documents.select(
        quoted(id_column),
        quoted(source_column),
        count_words(normalize_text(text_column)),
    )
    return materialize(
        word_counts.toDF("id", "source", "size")
        .groupBy("id", "source")
        .agg(F.sum("size").alias("size"))
    )


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in code point order with nulls last."""
    weight_idx = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(weights)
    return (
        sizes.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(map(float, weights)))[weight_idx])
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` word count.

    The budget is ``budget_share`` of the total size, allocated in proportion to ``weight``. Targets are
    capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. A source
    without a positive weight gets 0. The unpartitioned window sorts only one row per source.
    """
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = lookup(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        ["source"],
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    # Water-filling: sources reach their caps in this order. Each row assumes only the preceding sources are capped.
    cap_window = Window.orderBy(F.try_divide(cap, weight), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = budget_share * F.sum("source_size").over(
        full_window
    ) - F.zeroifnull(F.sum(cap).over(preceding_window))
    remaining_weight = F.sum(weight).over(full_window) - F.zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    source_levels = sources.withColumn(
        "level", F.zeroifnull(F.try_divide(remaining_budget, remaining_weight))
    )
    target = F.least(cap, weight * F.max("level").over(full_window))
    return materialize(
        source_levels.select("source", "source_size", target.alias("target"))
    )


def build_mixing_schedule(
    sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its ``epoch`` and ``position`` (word offset).

    Each source is reshuffled every epoch and queues documents until it reaches its target. The
    sorted queue is truncated at the document boundary nearest to the sum of the targets, so each source
    ends within one of its documents of its target. Ties are broken by source and id. Documents of size 0 are
    never sampled, and empty input returns no rows. The result is deterministic given the rows and ``seed``.
    """
    eligible_docs = lookup(
        sizes.filter("size > 0"), targets.filter("target > 0"), ["source"], "inner"
    )
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    )
    doc_epochs = eligible_docs.withColumn("epoch", F.explode(epochs))
    budget = round(targets.agg(F.sum("target")).first()[0] or 0)
    with Scratch(sizes.sparkSession) as scratch:
        sort_key = deterministic_random(F.lit(seed), "epoch", "id")
        shuffled = with_offsets(
            doc_epochs, "size", sort_key, ["id"], scratch, keys=["source", "epoch"]
        )
        source_offset = F.col("epoch") * F.col("source_size") + F.col("offset")
        finish_time = ((source_offset + F.col("size")) / F.col("target")).alias(
            "finish"
        )
        queued = shuffled.filter(source_offset < F.col("target")).select(
            "id", "source", "size", "epoch", finish_time
        )
        scheduled = with_offsets(
            queued, "size", F.col("finish"), ["source", "id", "epoch"], scratch
        )
        in_budget = scheduled.filter(2 * F.col("offset") + F.col("size") <= 2 * budget)
        return materialize(in_budget.withColumnRenamed("offset", "position"))


def select_scheduled_documents(
    documents: DataFrame,
    schedule: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return the documents in schedule order, once per scheduled occurrence, with all columns unchanged."""
    keyed_docs = documents.select(
        quoted(id_column), quoted(source_column), F.struct("*")
    ).toDF("id", "source", "row")
    return (
        lookup(keyed_docs, schedule, ["id", "source"], "inner")
        .orderBy("position")
        .select("row.*")
    )
