"""Tests for the ingest job across batches, failures and restarts. Corrupt payloads are synthetic."""

from dataclasses import replace
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leafline.jobs.rebuild import rebuild_raw_zone, split_messages
from leafline.operators.wide import build_column_mapping
from leafline.runtime import session_settings
from leafline.settings import MissingSettingsError
from leafline.sources.zones import Quarantine, RawZone
from leafline.streaming.catalog import WatermarkedRecords
from leafline.streaming.ingest import (
    IngestJob,
    map_flattener,
    parse_bad_message_position,
    declared_schema_flattener,
    discovered_schema_flattener,
)
from leafline.streaming.recovery import QuarantineReplay
from leafline.streaming.runner import StreamOptions
from tests.support.feeds import (
    ManualTopic,
    at,
    backdate,
    make_book_xml,
    list_data_files,
    remove_last_commit,
    make_topic_log,
)
from tests.support.tables import assert_same_rows, collect_rows

SCHEMA = "title string"


class IngestHarness(ManualTopic):
    def __init__(self, spark, folder):
        super().__init__(folder)
        self.spark = spark
        self.raw = RawZone(spark, folder / "raw")
        self.quarantine = Quarantine(spark, folder / "bad")
        self.job = IngestJob(
            self.topic,
            self.raw.path,
            declared_schema_flattener(SCHEMA),
            self.quarantine.path,
        )

    def run(self, *messages, **overrides):
        """Add a batch of messages, restart the job and wait for it to process all available input."""
        if messages:
            self.add(*messages)
        query = replace(self.job, **overrides).start(self.spark, self.options)
        query.awaitTermination()
        return query

    def landed(self):
        return collect_rows(self.raw.read(SCHEMA).select("title", "processing_time"))

    def refused(self):
        return collect_rows(
            self.quarantine.read().select("msg_offset", "msg_value", "reason")
        )


@pytest.fixture
def feed(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


def _state_rows_after_five_batches(feed, **overrides):
    batches = [
        "a 10:00,a 10:00",
        "a 10:30,b 10:40",
        "c 13:00",
        "d 13:05",
        "a 13:10,e 10:05",
    ]
    for batch in batches:
        query = feed.run(
            *[(make_book_xml(entry[0]), at(entry[2:])) for entry in batch.split(",")],
            **overrides,
        )
    return query.lastProgress.stateOperators[0].numRowsTotal


def test_deduplicates_within_one_hour_then_evicts_state(feed):
    num_state_rows = _state_rows_after_five_batches(feed)
    expected = zip("abcda", map(at, ["10:00", "10:40", "13:00", "13:05", "13:10"]))
    assert_same_rows(feed.landed(), expected)
    assert num_state_rows == 3
    assert {str(path.parent) for path in list_data_files(feed.raw.path)} == {
        f"year=2024/month=1/day=1/hour={h}" for h in (10, 13)
    }


def test_state_is_never_evicted_without_watermark_delay(feed):
    assert _state_rows_after_five_batches(feed, delay=None) == 5
    assert_same_rows(
        feed.landed(),
        zip("abcde", map(at, ["10:00", "10:40", "13:00", "13:05", "10:05"])),
    )


def test_retried_batch_is_written_and_quarantined_exactly_once(feed):
    feed.run(
        (make_book_xml("a"), at("10:00")),
        (b"\xff", at("10:00")),
        (b"\xff", at("10:00")),
    )
    remove_last_commit(feed.options)
    feed.run(
        (make_book_xml("a"), at("10:01")),
        (make_book_xml("b"), at("10:01")),
        (None, at("1:00")),
    )
    assert_same_rows(feed.landed(), [("a", at("10:00")), ("b", at("10:01"))])
    assert_same_rows(
        feed.refused(),
        [(1, b"\xff", "encoding"), (2, b"\xff", "encoding"), (5, None, "null")],
    )
    assert sum(progress.numInputRows for progress in feed.run().recentProgress) == 0


def test_new_checkpoint_is_not_treated_as_batch_retry(feed, tmp_path):
    feed.run((make_book_xml("a"), at("10:00")))
    feed.options = replace(feed.options, checkpoint=str(tmp_path / "another"))
    feed.run((make_book_xml("b"), at("10:01")), starting_offsets={0: 1})
    assert_same_rows(feed.landed(), [("a", at("10:00")), ("b", at("10:01"))])


def test_hot_key_is_partially_deduplicated_before_shuffle(feed):
    query = feed.run(
        *[(make_book_xml("stuck", note=i), at(f"10:{i % 60}")) for i in range(5_000)]
    )
    assert len(feed.landed()) == 1
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 1
    )


def test_strict_mode_writes_nothing_from_bad_batch_and_can_resume(feed):
    feed.run((make_book_xml("a"), at("10:00")), quarantine=None)
    with pytest.raises(StreamingQueryException) as exc_info:
        feed.run(
            (make_book_xml("b"), at("10:01")), ("<book>", at("10:01")), quarantine=None
        )
    assert (
        parse_bad_message_position(exc_info.value) == (0, 2)
        and parse_bad_message_position(OSError("disk full")) is None
    )
    assert feed.landed() == [("a", at("10:00"))]
    feed.run()
    assert_same_rows(feed.landed(), [("a", at("10:00")), ("b", at("10:01"))])
    assert feed.refused() == [(2, b"<book>", "malformed")]


def test_missing_arrival_time_defaults_to_current_timestamp(feed):
    start_time = datetime.now(UTC).replace(microsecond=0)
    feed.run(
        (make_book_xml("a"), at("10:00")), topic=replace(feed.topic, stamped=False)
    )
    [(_, processing_time)] = feed.landed()
    assert start_time <= processing_time <= datetime.now(UTC)


def test_map_flattener_deduplicates_on_fields_not_markup(feed):
    texts = [
        "<a><x>1</x><y>2</y></a>",
        '<b id="1">\n<y>2</y><x>1</x></b>',
        "<a><x>1</x><y/></a>",
        "<a><x>1</x></a>",
    ]
    feed.run(*[(text, at("10:00")) for text in texts], flatten=map_flattener())
    assert_same_rows(
        collect_rows(feed.raw.read().select("fields")),
        zip([{"x": "1", "y": "2"}, {"x": "1", "y": None}, {"x": "1"}]),
    )


def test_rejects_missing_or_invalid_settings(feed):
    with pytest.raises(MissingSettingsError, match="topic, raw_zone, starting_offsets"):
        IngestJob(None, "", declared_schema_flattener(SCHEMA), starting_offsets=None)
    with pytest.raises(MissingSettingsError, match="checkpoint"):
        StreamOptions(None)
    with pytest.raises(ValueError, match="time columns: Year"):
        feed.run(flatten=declared_schema_flattener("title string, Year string"))


def test_counts_all_late_messages_and_keeps_on_time_duplicate(spark, feed, tmp_path):
    watermarked = WatermarkedRecords(spark, str(tmp_path / "passed"))
    late_duplicates = [("b", f"8:{minute}") for minute in range(30)]
    for batch in (
        [("a", "12:00")],
        [("a", "12:01"), ("d", "10:59")],
        [*late_duplicates, ("b", "12:02"), ("c", "9:00")],
    ):
        feed.add(
            *[
                (make_book_xml(title), at("13:00"), at(event_time))
                for title, event_time in batch
            ]
        )
        with session_settings(
            spark, {"spark.sql.streaming.numRecentProgressUpdates": 1}
        ):
            watermarked.start(
                feed.topic.read_stream(spark), feed.options
            ).awaitTermination()
        remove_last_commit(feed.options)
    assert WatermarkedRecords(spark, str(tmp_path / "passed")).dropped_as_late() == 32
    assert_same_rows(
        collect_rows(watermarked.read().select("title", "msg_time")),
        [("a", at("12:00")), ("b", at("12:02"))],
    )


def test_quarantine_replay_writes_recovered_records_once_to_original_partitions(
    feed, tmp_path
):
    replay = QuarantineReplay(
        feed.quarantine, feed.raw, SCHEMA, str(tmp_path / "outcomes")
    )
    options = StreamOptions(str(tmp_path / "replay"), drain=True)
    replay.start(options).awaitTermination()
    feed.run(
        (make_book_xml("good"), at("10:00")),
        (make_book_xml("Q & A"), at("10:05")),
        ("<book>", at("10:06")),
    )
    replay.start(options).awaitTermination()
    remove_last_commit(options)
    feed.run((make_book_xml("é").encode("latin-1"), at("15:00", day=2)))
    quarantine_files = list_data_files(feed.quarantine.path)
    for _ in range(2):
        replay.start(options).awaitTermination()
    assert_same_rows(
        collect_rows(feed.raw.read().select("title", "day", "hour")),
        [("good", 1, 10), ("Q & A", 1, 10), ("é", 2, 15)],
    )
    assert collect_rows(replay.unresolved().select("msg_value")) == [(b"<book>",)]
    assert list_data_files(feed.quarantine.path) == quarantine_files


def test_rebuild_overwrites_affected_partitions_and_is_idempotent(spark, feed):
    feed.run(
        (make_book_xml("stale"), at("10:00")), (make_book_xml("elsewhere"), at("20:00"))
    )
    log_df = make_topic_log(
        spark,
        [
            *[
                (make_book_xml("a"), at(time))
                for time in ("10:00", "10:00", "11:00", "11:01", "12:01")
            ],
            ("", at("9:00")),
        ],
    )
    for _ in range(2):
        rebuild_raw_zone(log_df, feed.raw, feed.quarantine, SCHEMA)
        assert_same_rows(
            feed.landed(),
            [("a", at("10:00")), ("a", at("11:01")), ("elsewhere", at("20:00"))],
        )
        assert feed.refused() == [(5, b"", "empty")]


def test_split_messages_preserves_all_messages_in_one_scan(spark, feed, tmp_path):
    log_df = make_topic_log(
        spark,
        [
            (text, at("10:00"))
            for text in (make_book_xml("a"), b"\x1f\x8b\xff", None, make_book_xml("a"))
        ],
    )
    rows_scanned = spark.sparkContext.accumulator(0)

    @F.arrow_udf("binary")
    def count_scanned_rows(payloads: pa.Array) -> pa.Array:
        rows_scanned.add(len(payloads))
        return payloads

    instrumented_df = log_df.withColumn(
        "msg_value", count_scanned_rows.asNondeterministic()("msg_value")
    )
    split_messages(instrumented_df, str(tmp_path / "good"), feed.quarantine)
    assert rows_scanned.value == 4
    valid_df = spark.read.parquet(str(tmp_path / "good"))
    assert valid_df.count() == 2
    assert_same_rows(
        collect_rows(valid_df.union(feed.quarantine.read().select(log_df.columns))),
        collect_rows(log_df),
    )


def test_ingests_backdated_file_after_restart(feed):
    feed.run((make_book_xml("a"), at("10:00")))
    feed.add((make_book_xml("b"), at("10:01")))
    backdate(feed.folder / "1.parquet")
    feed.run()
    assert_same_rows(feed.landed(), [("a", at("10:00")), ("b", at("10:01"))])


def test_keeps_messages_with_timestamps_at_or_before_epoch(spark, feed, tmp_path):
    times = [
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime.fromtimestamp(-0.001, UTC),
        datetime(1901, 1, 1, tzinfo=UTC),
    ]
    expected = list(zip("abc", times))
    feed.run(*[(make_book_xml(title), time) for title, time in expected])
    watermarked = WatermarkedRecords(spark, str(tmp_path / "passed"))
    options = replace(feed.options, checkpoint=str(tmp_path / "own"))
    watermarked.start(feed.topic.read_stream(spark), options).awaitTermination()
    assert_same_rows(feed.landed(), expected)
    assert_same_rows(
        collect_rows(watermarked.read().select("title", "msg_time")), expected
    )


@pytest.mark.parametrize("changes", [{}, {"delay": None}])
def test_keeps_earliest_duplicate_in_batch_with_one_shuffle(feed, changes, capsys):
    for hours in ([30, 29], [12, 2, 40], [31]):
        feed.add(
            *[
                (make_book_xml(title), at(f"{hour}:00"))
                for hour in hours
                for title in "abc"
            ]
        )
    feed.run(**changes).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert_same_rows(feed.landed(), [(title, at("2:00")) for title in "abc"])


def test_unmapped_paths_are_preserved_and_included_in_dedup_key(feed):
    texts = [
        make_book_xml("a"),
        make_book_xml("a", isbn=1),
        make_book_xml("a", isbn=2),
        make_book_xml("a", isbn=2),
    ]
    feed.run(
        *[(text, at("10:00")) for text in texts],
        flatten=discovered_schema_flattener(build_column_mapping(["title"])),
    )
    expected = [("a", None), ("a", {"isbn": "1"}), ("a", {"isbn": "2"})]
    assert_same_rows(collect_rows(feed.raw.read().select("title", "_other")), expected)
