"""Tests for streaming monitors. Each batch runs separately and is retried once to simulate a lost commit."""

import pytest

from leafline.functions.utc import HOUR, period_number
from leafline.sources.tables import read_table_stream
from leafline.streaming.catalog import CurrentCatalog, UnseenRecords
from leafline.streaming.monitors import (
    BadRateAlerts,
    HourlyVolume,
    NewPaths,
    SenderSessions,
)
from leafline.streaming.replay import Replay
from leafline.streaming.routing import BAD, UNDECLARED, Router
from leafline.streaming.runner import StreamOptions, start_stream
from tests.support.feeds import (
    ManualTopic,
    at,
    backdate,
    make_book_xml,
    remove_last_commit,
    make_df,
    make_topic_log,
)
from tests.support.tables import assert_same_rows, collect_rows


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def feed(tmp_path):
    return ManualTopic(tmp_path)


@pytest.fixture
def run(spark, feed):
    def run_batch(start_query, *messages):
        feed.add(*messages)
        start_query(feed.topic.read_stream(spark), feed.options).awaitTermination()
        remove_last_commit(feed.options)
        start_query(feed.topic.read_stream(spark), feed.options).awaitTermination()

    return run_batch


def test_late_message_updates_hourly_volume(spark, table, run):
    volume = HourlyVolume(spark, table)
    run(volume.start, ("ab", at("10:00")), (None, at("11:59"), at("10:59")))
    run(volume.start, ("c", at("10:00", day=9), at("10:30")))
    assert collect_rows(volume.read()) == [("sender", at("10:00"), 3, 3, 1)]


def test_alert_fires_immediately_and_clears_when_error_rate_drops(spark, table, run):
    alerts = BadRateAlerts(spark, table)
    run(alerts.start, *[("", at("10:00"))] * 5)
    assert alerts.read().count() == 4
    run(
        alerts.start,
        *[(make_book_xml("a"), at("10:20"))] * 20,
        (make_book_xml("a"), at("10:30")),
    )
    assert_same_rows(
        collect_rows(alerts.read()),
        [("sender", at("9:15"), 5, 5), ("sender", at("9:30"), 25, 5)],
    )


def test_sessions_persist_across_batches_and_restarts(spark, table, feed, run):
    sessions = SenderSessions(spark, table)
    run(sessions.start, ("a", at("10:00")))
    run(sessions.start, ("b", at("10:10")), ("c", at("10:21")), ("d", at("15:00")))
    run(sessions.start, (None, at("15:00")))
    closed_sessions = [
        ("sender", at("10:00"), at("10:10"), 2, 2),
        ("sender", at("10:21"), at("10:21"), 1, 1),
    ]
    assert_same_rows(collect_rows(sessions.read()), closed_sessions)
    assert_same_rows(
        collect_rows(sessions.read(feed.options.checkpoint)),
        [*closed_sessions, ("sender", at("15:00"), at("15:00"), 2, 1)],
    )


def test_new_path_is_reported_once_per_sender(spark, table, run):
    paths = NewPaths(spark, table)
    run(
        paths.start,
        (make_book_xml("a"), at("10:00")),
        (make_book_xml("b"), at("10:00")),
    )
    run(
        paths.start,
        (make_book_xml("a", isbn=1), at("10:00", day=30)),
        (make_book_xml("a"), at("11:00", day=30), None, None),
    )
    expected = [("sender", "title", 0), ("sender", "isbn", 2), (None, "title", 3)]
    assert_same_rows(
        collect_rows(paths.read().select("msg_key", "path", "msg_offset")), expected
    )


def test_out_of_order_message_does_not_restore_withdrawn_book(spark, table, run):
    catalog = CurrentCatalog(spark, table)
    run(
        catalog.start,
        (make_book_xml("gone", isbn=1, status="withdrawn"), at("10:00")),
        (make_book_xml("first", isbn=2), at("10:00")),
    )
    run(
        catalog.start,
        (make_book_xml("older", isbn=1), at("11:00"), at("9:00")),
        (make_book_xml("second", isbn=2), at("11:00")),
    )
    assert collect_rows(catalog.read().select("isbn", "title", "as_of")) == [
        ("2", "second", at("11:00"))
    ]


def test_previously_seen_records_are_excluded_across_batches(
    spark, table, tmp_path, run
):
    zone_path = str(tmp_path / "zone")
    unseen = UnseenRecords(spark, table)
    make_df(
        spark,
        [("known ", None, None)],
        "title string, author_fname string, author_lname string",
    ).write.parquet(zone_path)
    queries = []

    def start_query(messages_df, options):
        queries.append(
            unseen.start(messages_df, spark.read.parquet(zone_path), options)
        )
        return queries[-1]

    run(start_query, (make_book_xml("new"), at("10:00")))
    assert queries[0].lastProgress.stateOperators[0].numRowsTotal == 1
    run(
        start_query,
        *[
            (make_book_xml(title), at("10:00", day=20))
            for title in (" known", " new", "newer")
        ],
    )
    assert_same_rows(collect_rows(unseen.read().select("title")), zip(["new", "newer"]))


def test_each_document_is_routed_to_one_table(spark, table, feed, tmp_path):
    source_path = str(tmp_path / "source")
    router = Router(spark, table, {"book": ["title", "isbn"], "unused": ["x"]})
    for rows in (
        [(1, make_book_xml(" a", isbn=7)), (2, "<other/>")],
        [(3, "<book>"), (4, "<book/>")],
    ):
        existing_files = set(tmp_path.glob("source/*.parquet"))
        make_df(spark, rows, "message_id bigint, xml_content string").write.mode(
            "append"
        ).parquet(source_path)
        for path in (
            set(tmp_path.glob("source/*.parquet")) - existing_files
            if existing_files
            else ()
        ):
            backdate(path)
        router.start(
            read_table_stream(spark, source_path), feed.options
        ).awaitTermination()
        remove_last_commit(feed.options)
    assert router.read("book").columns == ["message_id", "title", "isbn"]
    assert_same_rows(
        collect_rows(router.read("book")), [(1, " a", "7"), (4, None, None)]
    )
    assert [
        collect_rows(router.read(name)) for name in (UNDECLARED, BAD, "unused")
    ] == [[(2, "<other/>")], [(3, "<book>")], []]


def test_replay_delivers_complete_batches_in_arrival_order(spark, tmp_path):
    log_df = make_topic_log(
        spark, [("", at(f"{hour % 12}:00")) for hour in range(36)]
    ).repartition(3)
    batches = []
    options = StreamOptions(str(tmp_path / "checkpoint"))

    def collect_batch(batch_df, token):
        batches.append(collect_rows(batch_df.select("processing_time")))

    with Replay(
        log_df, str(tmp_path / "replay"), period_number("processing_time", HOUR)
    ) as replay:
        replay.feed(
            lambda: start_stream(
                replay.topic.read_stream(spark), collect_batch, options
            )
        )
    assert batches == [[(at(f"{hour}:00"),)] * 3 for hour in range(12)]
    assert not (tmp_path / "replay").exists()
