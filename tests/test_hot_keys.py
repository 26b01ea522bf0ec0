"""Force hot-key splitting with very low thresholds and verify that results are unchanged."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leafline.analysis.offsets import compute_consumer_lag, find_offset_gaps
from leafline.operators import encode
from leafline.operators.dedup import deduplicate_within_delay
from leafline.operators.graphs import find_chain_ends, find_connected_components
from leafline.operators.joins import lookup
from leafline.operators.ordered import build_value_history, with_range_buckets
from leafline.operators.paging import page_by_hash, page_in_order
from leafline.plans.audits import CONSUMER_LAG_SQL, OFFSET_GAPS_SQL
from leafline.plans.publishing import ORDER_LINES_SQL, order_xml_round_trip
from leafline.runtime import session_settings
from leafline.sources.tables import read_table
from tests.support.feeds import at, executed_plan, make_df
from tests.support.tables import assert_same_rows, group_by_key, collect_rows


def test_lookup_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), F.xxhash64("id")
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 40,
    }
    with session_settings(spark, skew_join_settings):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(joined_df)
        assert_same_rows(
            collect_rows(joined_df.groupBy(F.col("count").alias("copies")).count()),
            [(1, 40_000), (20_000, 20_000)],
        )


@pytest.mark.parametrize("max_instants", [1, 25, 10_000])
def test_deduplication_is_independent_of_hot_key_threshold(spark, max_instants):
    rng, delay = random.Random(1), timedelta(hours=1)
    minutes = [*range(0, 240, 5), *range(420, 500, 5)]
    rows = [
        (rng.choice(["hot"] * 9 + [None, "b"]), at(f"0:{rng.choice(minutes)}"))
        for _ in range(250)
    ]
    expected = []
    for key, times in group_by_key(rows).items():
        for time in sorted(times):
            if not expected or expected[-1][0] != key or time - expected[-1][1] > delay:
                expected.append((key, time))
    deduped_df = deduplicate_within_delay(
        make_df(spark, rows, "key string, time timestamp"),
        ["key"],
        "time",
        delay,
        max_instants,
    )
    assert_same_rows(collect_rows(deduped_df), expected)


def test_deduplication_scans_input_once_regardless_of_time_span(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    @F.arrow_udf("bigint")
    def count_scanned_rows(ids: pa.Array) -> pa.Array:
        rows_scanned.add(len(ids))
        return ids

    minute = count_scanned_rows.asNondeterministic()("id")
    df = spark.range(61 * 40).select(
        F.lit("hot").alias("key"), F.timestamp_seconds(minute * 60).alias("time")
    )
    deduped_df = deduplicate_within_delay(
        df, ["key"], "time", timedelta(hours=1), max_instants=10
    )
    assert_same_rows(
        collect_rows(deduped_df.select(F.unix_seconds("time"))),
        zip(range(0, 3_660 * 40, 3_660)),
    )
    assert rows_scanned.value == 61 * 40


def test_parent_with_many_children_encodes_as_one_message_and_decodes_in_chunks(spark):
    lines_df = spark.range(20_000).select(
        F.lit(0).cast("bigint").alias("key"), F.nullif("id", F.lit(7)).alias("no")
    )
    children_df = encode.encode_children(lines_df, ["key"], "line", F.struct("no"))
    messages_df = encode.encode_nested(
        spark.range(2).toDF("key"), children_df, ["key"], "order", F.struct("key")
    )
    order = encode.decode_trusted(
        F.col("xml_content"), "key int, line array<struct<no: int>>"
    )
    decoded_df = encode.split_nested(messages_df, "order", "line").select(
        order["key"], F.explode_outer(order["line"]["no"])
    )
    assert messages_df.count() == 2
    assert_same_rows(collect_rows(decoded_df), [*collect_rows(lines_df), (1, None)])


@pytest.mark.parametrize("slices", [1, 40])
def test_value_history_is_independent_of_bucket_count(spark, slices):
    rng = random.Random(2)
    rows = [
        (rng.choice("hhhhab"), rng.randrange(6), n, rng.choice("x" * 9 + "y"))
        for n in range(300)
    ]
    expected = []
    for key, key_rows in groupby(sorted(rows), key=lambda row: row[0]):
        starts = [
            (value, next(run)[1])
            for value, run in groupby(key_rows, key=lambda row: row[3])
        ]
        expected += [
            (key, n, *run, next_run[1])
            for n, (run, next_run) in enumerate(pairwise([*starts, (None, None)]), 1)
        ]
    bucketed_df = with_range_buckets(
        make_df(spark, rows, "key string, time int, n int, value string"),
        ["key", "time", "n"],
        slices,
    )
    assert_same_rows(
        collect_rows(build_value_history(bucketed_df, ["key"], ["time", "n"])), expected
    )


def test_offset_reports_match_sql_with_small_block_size(tables):
    log_df, commits_df = (
        read_table(tables.spark, tables.folder, name)
        for name in ("topic_records", "offset_commits")
    )
    assert_same_rows(
        collect_rows(find_offset_gaps(log_df, block_size=4)),
        tables.sql(OFFSET_GAPS_SQL),
    )
    assert_same_rows(
        collect_rows(compute_consumer_lag(log_df, commits_df, block_size=4)),
        tables.sql(CONSUMER_LAG_SQL),
    )


def test_orders_round_trip_with_small_page_size(tables):
    assert_same_rows(
        collect_rows(order_xml_round_trip(tables.spark, tables.folder, page_size=2)),
        tables.sql(ORDER_LINES_SQL),
    )


@pytest.mark.parametrize(
    "paging, largest", [(page_in_order, 1_000), (page_by_hash, 1_200)]
)
def test_each_page_has_bounded_size_and_a_parent_row(spark, paging, largest):
    children_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50 + 1)
    )
    parents_df, paged_df = paging(
        spark.range(52).toDF("key"), children_df, "key", "id", 1_000
    )
    page_sizes = collect_rows(paged_df.groupBy("key", "page").count())
    assert (
        max(size for *_, size in page_sizes) <= largest
        and sum(size for *_, size in page_sizes) == 30_000
    )
    assert_same_rows(
        collect_rows(parents_df.select("key", "page")),
        [row[:2] for row in page_sizes] + [(51, 1)],
    )


@pytest.mark.parametrize("length", [3, 4, 5, 6, 16, 700])
def test_find_chain_ends_handles_long_chains_hubs_and_cycles(spark, length):
    chain = [(node, node - 1) for node in range(1, length + 1)]
    spokes = [(node, 1) for node in range(10_000, 10_300)]
    cycle = [(-node, -(node % 50) - 1) for node in range(1, 80)]
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 0, 2) for node, _ in spokes
    ]
    chain_ends_df = find_chain_ends(
        make_df(spark, chain + spokes + cycle, "node int, target int")
    )
    assert_same_rows(
        collect_rows(chain_ends_df),
        expected + [(node, None, None) for node, _ in cycle],
    )


def test_finds_connected_components_of_any_diameter(spark):
    path = random.Random(3).sample(range(300), 300)
    star = [(9_999, node) for node in range(1_000, 1_300)]
    components_df = find_connected_components(
        make_df(spark, [*pairwise(path), *star, *star, (5_000, 5_000)], "a int, b int")
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1_000) for node in [*range(1_001, 1_300), 9_999]
    ]
    assert_same_rows(collect_rows(components_df), expected)
