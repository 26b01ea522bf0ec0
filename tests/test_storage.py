import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leafline.runtime import (
    Scratch,
    materialize,
    create_scratch_folder,
    session_settings,
)
from leafline.sources.appender import (
    IdempotentAppender,
    read_append_table,
    read_complete_batches,
)
from leafline.sources.files import Folder
from leafline.sources.keyed_table import KeyedTable, latest_per_key
from leafline.sources.tables import read_or_build, read_repartitioned
from leafline.sources.zones import RawZone
from tests.support.feeds import list_data_files, executed_plan, make_df
from tests.support.tables import assert_same_rows, collect_rows


def make_range_df(spark, count):
    return spark.range(count).withColumn("part", (F.col("id") % 3).cast("int"))


def test_append_is_idempotent_per_batch(spark, tmp_path):
    IdempotentAppender(spark, tmp_path, ["part"])(make_range_df(spark, 6), "first")
    restarted_appender = IdempotentAppender(spark, tmp_path, ["part"])
    for batch_id in ("first", "second", "third", "third"):
        restarted_appender(make_range_df(spark, 6), batch_id)
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path))),
        collect_rows(make_range_df(spark, 6)) * 3,
    )
    assert {path.name for path in (tmp_path / "_receipts").iterdir()} == {
        "first",
        "third",
    }


def test_failed_write_leaves_no_data_files(spark, tmp_path):
    failing_df = make_range_df(spark, 100).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        IdempotentAppender(spark, tmp_path)(failing_df, "batch")
    assert not list_data_files(tmp_path)
    IdempotentAppender(spark, tmp_path)(make_range_df(spark, 100), "batch")
    assert spark.read.parquet(str(tmp_path)).count() == 100


def test_retry_completes_interrupted_commit_with_original_data(
    spark, tmp_path, monkeypatch
):
    original_rename = Folder.rename

    def fail_on_second_partition(source, target):
        if target.name == "part=1":
            raise OSError("stopped")
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename", fail_on_second_partition)
        IdempotentAppender(spark, tmp_path, ["part"])(make_range_df(spark, 6), "batch")
    IdempotentAppender(spark, tmp_path, ["part"])(make_range_df(spark, 2), "batch")
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path))),
        collect_rows(make_range_df(spark, 6)),
    )


def test_keyed_table_keeps_latest_rows_across_compactions(spark, tmp_path):
    schema = "key string, version int, value string"
    table = KeyedTable(
        spark, tmp_path, schema, latest_per_key(["key"], ["version"]), fold_after=2
    )
    assert table.read().isEmpty()
    for version in (1, 5, 2, 3, 4):
        table.merge(
            make_df(
                spark,
                [(None, version, f"v{version}"), (f"k{version}", 0, None)],
                schema,
            ),
            str(version),
        )
    table.merge(make_df(spark, [(None, 9, "repeated name")], schema), "1")
    assert_same_rows(
        collect_rows(table.read()),
        [(None, 5, "v5"), *[(f"k{n}", 0, None) for n in range(1, 6)]],
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_keyed_table_storage_stays_bounded_across_merges(spark, tmp_path):
    table = KeyedTable(
        spark,
        tmp_path,
        "id bigint",
        lambda df: df.agg(F.sum("id").alias("id")),
        fold_after=3,
    )
    stream_id = uuid.uuid4()
    for batch_id in range(20):
        for _ in range(2):
            table.merge(
                spark.range(batch_id, batch_id + 1, 1, 1), f"{stream_id}-{batch_id}"
            )
        assert len(list(tmp_path.iterdir())) <= 10
    assert collect_rows(table.read()) == [(sum(range(20)),)]
    assert all(path.stat().st_size < 100 for path in tmp_path.glob("*/_merged.json"))


@pytest.mark.parametrize("renames", range(4))
def test_read_excludes_partially_committed_batch(spark, tmp_path, monkeypatch, renames):
    raw_zone = RawZone(spark, tmp_path)
    original_rename = Folder.rename
    allowed_renames = iter(range(renames))

    def make_raw_df(*hours):
        return make_df(
            spark,
            [(0, 2024, 1, 1, hour) for hour in hours],
            "id int, year int, month int, day int, hour int",
        )

    def rename_or_fail(source, target):
        if next(allowed_renames, None) is None:
            raise OSError("stopped")
        original_rename(source, target)

    raw_zone.appender()(make_raw_df(1), "earlier")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename", rename_or_fail)
        raw_zone.appender()(make_raw_df(1, 2, 3), "batch")
    assert (
        raw_zone.read().count()
        == raw_zone.read_date(raw_zone.dates()[0], "id int").count()
        == 1
    )
    raw_zone.appender()(make_raw_df(1, 2, 3), "batch")
    assert raw_zone.read().count() == 4


def test_batch_committed_during_file_listing_is_read_in_full(spark, tmp_path):
    append = IdempotentAppender(spark, tmp_path, ["part"])
    listing_paths = iter([tmp_path / "part=0", tmp_path])

    def read_with_concurrent_append():
        append(make_range_df(spark, 6), "batch")
        return spark.read.parquet(str(next(listing_paths)))

    assert (
        read_complete_batches(
            Folder(spark, tmp_path), 1, read_with_concurrent_append
        ).count()
        == 6
    )
    assert read_append_table(spark, str(tmp_path), "id bigint", 1).count() == 6


def test_scratch_context_removes_tables_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
    assert not scratch.folder.exists()


def test_discard_rejects_unmanaged_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, tmp_path).create().discard()
    assert tmp_path.exists()


def test_read_or_build_reuses_existing_table(spark, tmp_path):
    path = str(tmp_path / "kept")
    assert [
        read_or_build(spark, path, lambda: spark.range(size)).count() for size in (3, 5)
    ] == [3, 3]


def test_scratch_folders_are_created_in_checkpoint_dir(spark):
    folder = create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(folder).parent == Path(
        checkpoint_dir
    ) and folder != create_scratch_folder(spark)
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_session_settings_are_restored_after_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxRecordsPerFile": 7,
    }
    with pytest.raises(ZeroDivisionError), session_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_only_tables_with_few_files_are_repartitioned(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for name, num_files in (("one", 1), ("many", cores)):
        spark.range(0, 100_000, 1, num_files).select(F.xxhash64("id")).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert (
        "Exchange" in executed_plan(read_repartitioned(spark, tmp_path, "one"))
    ) == (cores > 1)
    assert "Exchange" not in executed_plan(read_repartitioned(spark, tmp_path, "many"))
