import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leafline.jobs.promote import backfill, catch_up, promote
from leafline.jobs.register import RecordRegistry
from leafline.jobs.retention import erase_records, delete_expired_days
from leafline.jobs.upkeep import compact, drop_duplicates
from leafline.operators.columns import utc_today
from leafline.runtime import Scratch, session_settings
from leafline.settings import MissingSettingsError
from leafline.sources.appender import new_token
from leafline.sources.files import Folder
from leafline.sources.zones import ProcessedZone, RawZone
from leafline.streaming.promote import start_promotion
from leafline.streaming.runner import StreamOptions
from tests.support.feeds import (
    make_arrow_table,
    at,
    list_data_files,
    remove_last_commit,
    make_df,
)
from tests.support.tables import assert_same_rows, collect_rows

SCHEMA = "title string"
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def raw(spark, tmp_path):
    return RawZone(spark, tmp_path / "raw")


@pytest.fixture
def processed(spark, tmp_path):
    return ProcessedZone(spark, tmp_path / "processed")


def _write_parquet_file(folder, rows, schema):
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), folder / f"{new_token()}.parquet")


def write_raw_records(raw, day, *values, hour=0, schema=SCHEMA):
    partition_dir = Path(
        raw.path, f"year={day.year}/month={day.month}/day={day.day}/hour={hour}"
    )
    rows = [
        (at("0:00"), *(value if isinstance(value, tuple) else [value]))
        for value in values
    ]
    _write_parquet_file(partition_dir, rows, f"processing_time timestamp, {schema}")


def store(processed, day, *titles):
    rows = [(title, at("0:00"), 0) for title in titles]
    _write_parquet_file(
        Path(processed.path, f"date_partition={day}"),
        rows,
        f"{SCHEMA}, processing_time timestamp, hour int",
    )


def read_titles(processed):
    return collect_rows(processed.read(SCHEMA).select("date_partition", "title"))


def list_partition_files(processed, day):
    return {
        path
        for path in list_data_files(processed.path)
        if path.parent.name == f"date_partition={day}"
    }


def test_promote_reads_and_overwrites_only_run_date_partition(raw, processed):
    store(processed, FIRST, " untrimmed ")
    store(processed, SECOND, "old")
    write_raw_records(raw, SECOND, " a ", "a")
    write_raw_records(raw, THIRD, "unreadable")
    next(Path(raw.path).glob("*/*/day=3/*/*.parquet")).write_text(
        "made up to fail any read"
    )
    original_files = list_partition_files(processed, FIRST)
    for day in (SECOND, SECOND, FIRST):
        promote(raw, processed, SCHEMA, day)
        assert_same_rows(
            read_titles(processed),
            [(FIRST, " untrimmed "), (SECOND, "a"), (SECOND, "a")],
        )
    assert list_partition_files(processed, FIRST) == original_files


def test_promote_defaults_to_today_and_preserves_extra_columns(raw, processed, caplog):
    today = utc_today()
    write_raw_records(raw, today, (" a", " b"), schema=f"{SCHEMA}, note string")
    promote(raw, processed, SCHEMA)
    assert collect_rows(processed.read().select("title", "note", "date_partition")) == [
        ("a", "b", today)
    ]
    assert [
        record.args for record in caplog.records if record.levelname == "WARNING"
    ] == [("note",)]


def test_missing_settings_or_raw_zone_raises(spark, raw, processed):
    with pytest.raises(FileNotFoundError):
        promote(raw, processed, SCHEMA)
    with pytest.raises(MissingSettingsError, match="processed_zone"):
        ProcessedZone(spark, None)


@pytest.mark.parametrize(
    "schema, error", [("Title int", ValueError), ("title int", TypeError)]
)
def test_schema_mismatch_in_one_partition_fails_before_any_write(
    raw, processed, tmp_path, schema, error
):
    write_raw_records(raw, SECOND, 1, schema=schema)
    with pytest.raises(error):
        start_promotion(
            raw, processed, SCHEMA, StreamOptions(str(tmp_path / "checkpoint"))
        )
    write_raw_records(raw, FIRST, "fine")
    for job in (backfill, catch_up):
        with pytest.raises(error):
            job(raw, processed, SCHEMA)
    assert not Path(processed.path).exists()


def test_promote_writes_multiple_files_per_partition_within_limit(
    spark, raw, processed
):
    for hour in range(12):
        write_raw_records(raw, FIRST, *map(str, range(50)), hour=hour)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": 50,
        "spark.sql.files.maxRecordsPerFile": 5,
    }
    with session_settings(spark, settings):
        promote(raw, processed, SCHEMA, FIRST)
    assert (
        1 < len(list_partition_files(processed, FIRST)) <= 8
        and len(read_titles(processed)) == 600
    )


def test_identical_rows_are_balanced_when_files_exceed_shuffle_partitions(
    raw, processed
):
    for day in (FIRST, SECOND):
        write_raw_records(raw, day, *["same"] * 12_000)
    backfill(raw, processed, SCHEMA, max_files=12)
    for day in (FIRST, SECOND):
        row_counts = [
            pq.read_metadata(Path(processed.path, path)).num_rows
            for path in list_partition_files(processed, day)
        ]
        assert (
            len(row_counts) == 12 and 850 < min(row_counts) <= max(row_counts) < 1_150
        )


@pytest.mark.parametrize("day, hour", [(SECOND, 0), (FIRST, 1), (FIRST, 0)])
def test_detects_file_with_missing_column_alongside_valid_file(
    raw, processed, tmp_path, day, hour
):
    write_raw_records(raw, FIRST, "fine", None)
    query = start_promotion(
        raw, processed, SCHEMA, StreamOptions(str(tmp_path / "checkpoint"))
    )
    query.processAllAvailable()
    invalid_df = raw.spark.sql(
        f"SELECT 'a' note, now() processing_time, 2024 year, 1 month, {day.day} day, {hour} hour"
    )
    raw.appender()(invalid_df, "batch")
    with pytest.raises(StreamingQueryException, match="lacks declared columns: title"):
        query.awaitTermination(60)
    with pytest.raises(ValueError, match="lacks declared columns: title"):
        backfill(raw, processed, SCHEMA)
    assert_same_rows(read_titles(processed), [(FIRST, "fine"), (FIRST, None)])


def test_interrupted_erasure_completes_on_next_run(spark, monkeypatch):
    scratch_dir = Scratch(spark).folder
    raw = RawZone(spark, scratch_dir / "raw")
    processed = ProcessedZone(spark, scratch_dir / "processed")
    rows = [
        (" gone", 1, 0),
        ("a", 1, 0),
        ("a", 1, 0),
        ("gone", 2, 0),
        ("b", 3, 0),
        (None, 3, 1),
    ]
    schema = "title string, day int, hour int, processing_time timestamp, year int, month int"
    raw.replace_hours(
        make_df(spark, [(*row, at("0:00"), 2024, 1) for row in rows], schema)
    )
    backfill(raw, processed, SCHEMA)
    to_erase_df = make_df(spark, [("gone ",)], SCHEMA)
    original_files = set(raw.read_date(THIRD).inputFiles())

    def delete_old_files_and_fail(*_):
        raw.folder(2024, 1, 1, 0).discard()
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            "leafline.sources.zones._replace_folders", delete_old_files_and_fail
        )
        erase_records(to_erase_df, raw, processed)
    erase_records(to_erase_df, raw, processed)
    for zone in (raw, processed):
        assert_same_rows(
            collect_rows(spark.read.parquet(zone.path).select("title")),
            zip(["a", "a", "b", None]),
        )
    assert set(raw.read_date(THIRD).inputFiles()) == original_files


def test_retention_does_not_delete_from_zone_not_owned_by_current_run(raw, processed):
    write_raw_records(raw, FIRST, "a")
    promote(raw, processed, SCHEMA, FIRST)
    with pytest.raises(PermissionError, match="day=1"):
        delete_expired_days(raw, processed, SCHEMA, SECOND)
    assert raw.read().count() == 1


def test_catch_up_writes_only_stale_partitions_and_is_idempotent(raw, processed):
    write_raw_records(raw, FIRST, "same")
    store(processed, FIRST, "same")
    write_raw_records(raw, SECOND, "a", "a", "b")
    store(processed, SECOND, "a", "b", "b")
    write_raw_records(raw, THIRD, ("c", "x"), schema=f"{SCHEMA}, note string")
    original_files = list_partition_files(processed, FIRST)
    report = collect_rows(catch_up(raw, processed, SCHEMA))
    assert_same_rows(
        report,
        [
            (FIRST, "unchanged", 1, 1),
            (SECOND, "rewritten", 3, 3),
            (THIRD, "added", 0, 1),
        ],
    )
    assert_same_rows(
        read_titles(processed),
        [(FIRST, "same"), (SECOND, "a"), (SECOND, "a"), (SECOND, "b"), (THIRD, "c")],
    )
    files_after_catch_up = list_data_files(processed.path)
    assert {row.action for row in catch_up(raw, processed, SCHEMA).collect()} == {
        "unchanged"
    }
    assert original_files < files_after_catch_up == list_data_files(processed.path)


def test_catch_up_supports_map_columns(raw, processed):
    write_raw_records(
        raw, FIRST, [("a", "1"), ("b", None)], schema="fields map<string, string>"
    )
    assert [catch_up(raw, processed, None).first().action for _ in range(2)] == [
        "added",
        "unchanged",
    ]
    assert processed.read().first().fields == {"a": "1", "b": None}


def test_streaming_promotion_processes_late_files_exactly_once(
    raw, processed, tmp_path
):
    options = StreamOptions(str(tmp_path / "checkpoint"), drain=True)
    start_promotion(raw, processed, SCHEMA, options).awaitTermination()
    write_raw_records(raw, FIRST, " a ")
    write_raw_records(raw, SECOND, "b")
    start_promotion(
        raw, processed, SCHEMA, options, files_per_batch=1
    ).awaitTermination()
    remove_last_commit(options)
    write_raw_records(raw, FIRST, "a", "late")
    start_promotion(raw, processed, SCHEMA, options).awaitTermination()
    assert_same_rows(
        read_titles(processed),
        [(FIRST, "a"), (FIRST, "a"), (FIRST, "late"), (SECOND, "b")],
    )


def test_streaming_promotion_can_start_with_empty_raw_zone(raw, processed, tmp_path):
    query = start_promotion(
        raw, processed, SCHEMA, StreamOptions(str(tmp_path / "checkpoint"))
    )
    try:
        df = raw.spark.sql(
            "SELECT 'a ' title, now() processing_time, 2024 year, 1 month, 2 day, 3 hour"
        )
        raw.appender()(df, "batch")
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_titles(processed) == [(SECOND, "a")]


def test_read_hours_prunes_partitions_outside_range(raw):
    partitions = [
        (date(2023, 12, 31), 9),
        (date(2023, 12, 31), 10),
        (FIRST, 2),
        (date(2024, 1, 10), 2),
        (date(2024, 1, 10), 11),
    ]
    for i, (day, hour) in enumerate(partitions):
        write_raw_records(raw, day, str(i), hour=hour)
    df = raw.read_hours((2023, 12, 31, 10), (2024, 1, 10, 3))
    assert (
        sorted(row.title for row in df.collect()) == ["1", "2", "3"]
        and len(df.inputFiles()) == 3
    )
    assert raw.read_hours((2030, 1, 1, 0), (2031, 1, 1, 0), SCHEMA).isEmpty()


def test_compaction_rewrites_only_partitions_over_file_limit(processed):
    for title in ("a", "a", " b", None):
        store(processed, FIRST, title)
    store(processed, SECOND, "c")
    original_rows = read_titles(processed)
    original_files = list_partition_files(processed, SECOND)
    assert [compact(processed, max_files=2) for _ in range(2)] == [[FIRST], []]
    assert_same_rows(read_titles(processed), original_rows)
    assert (
        len(list_partition_files(processed, FIRST)) <= 2
        and list_partition_files(processed, SECOND) == original_files
    )


def test_interrupted_compaction_loses_no_rows(processed, monkeypatch):
    for title in "abc":
        store(processed, FIRST, title)
    store(processed, SECOND, "d")
    original_rows = read_titles(processed)

    def delete_old_files_and_fail(*_):
        shutil.rmtree(Path(processed.path, f"date_partition={FIRST}"))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            "leafline.sources.zones._replace_folders", delete_old_files_and_fail
        )
        compact(processed, max_files=1)
    assert_same_rows(read_titles(processed), original_rows)
    assert (
        processed.row_counts() == {FIRST: 3, SECOND: 1}
        and processed.read(dates=[FIRST]).count() == 3
    )
    compact(processed, max_files=1)
    assert_same_rows(
        collect_rows(
            processed.spark.read.parquet(processed.path).select(
                "date_partition", "title"
            )
        ),
        original_rows,
    )


def test_drop_duplicates_rewrites_only_changed_partitions(processed):
    store(processed, FIRST, "a", None, "")
    store(processed, SECOND, " padded")
    store(processed, THIRD, None, None)
    original_files = list_partition_files(processed, FIRST)
    assert drop_duplicates(processed, ["title"], [FIRST]) == []
    assert [drop_duplicates(processed, ["title"]) for _ in range(2)] == [
        [SECOND, THIRD],
        [],
    ]
    assert_same_rows(
        read_titles(processed),
        [(FIRST, "a"), (FIRST, None), (FIRST, ""), (SECOND, "padded"), (THIRD, None)],
    )
    assert list_partition_files(processed, FIRST) == original_files


def test_registry_merges_each_date_once_regardless_of_order(
    spark, tmp_path, monkeypatch
):
    def make_titles_df(*titles):
        return spark.range(1).select(
            F.explode(F.lit(list(titles))).alias("title"),
            F.lit(FIRST).alias("date_partition"),
        )

    def fail_rename(*_):
        raise OSError("stopped")

    registry = RecordRegistry(spark, str(tmp_path), SCHEMA)
    registry.seed(make_titles_df("old", "both"))
    registry.merge_date(make_titles_df("both ", "new"), THIRD)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename", fail_rename)
        registry.merge_date(make_titles_df("new", "new"), SECOND)
    for _ in range(2):
        registry.merge_date(make_titles_df("new", "new"), SECOND)
    expected = [
        ("old", FIRST, FIRST, 1, "kept"),
        ("both", FIRST, THIRD, 2, "updated"),
        ("new", SECOND, THIRD, 3, "inserted"),
    ]
    assert_same_rows(collect_rows(registry.read()), expected)
