"""Test helpers for building messages, writing to a file-backed topic and inspecting job output."""

import os
import time
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from leafline.sources.topics import FolderTopic
from leafline.streaming.runner import StreamOptions
from tests.support.odd_tables import SCHEMAS


def at(clock, day=1):
    """Return a UTC timestamp on the given day of January 2024, from a time such as ``10:30``."""
    hours, minutes = map(int, clock.split(":"))
    return datetime(2024, 1, day, tzinfo=UTC) + timedelta(hours=hours, minutes=minutes)


def make_book_xml(title, **fields):
    return (
        "<book>"
        + "".join(
            f"<{tag}>{text}</{tag}>" for tag, text in {"title": title, **fields}.items()
        )
        + "</book>"
    )


def make_arrow_table(rows, ddl):
    schema = to_arrow_schema(DataType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, ddl):
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def make_message(offset, value, processing_time, event_time=None, key="sender"):
    payload = value.encode() if isinstance(value, str) else value
    return (
        key,
        payload,
        "books",
        0,
        offset,
        event_time or processing_time,
        0,
        processing_time,
    )


def make_topic_log(spark, messages):
    """Build a topic log DataFrame from ``(value, processing_time[, event_time[, key]])`` tuples."""
    return make_df(
        spark,
        [make_message(offset, *fields) for offset, fields in enumerate(messages)],
        SCHEMAS["topic_records"],
    )


class ManualTopic:
    """A file-backed topic that tests append to one file at a time, with stream options that drain it."""

    def __init__(self, folder: Path):
        self.folder = folder / "topic"
        self._offsets = count()
        self._files = count()
        self.folder.mkdir()
        self.topic = FolderTopic(str(self.folder), "books", stamped=True)
        self.options = StreamOptions(
            str(folder / "checkpoint"), drain=True, state_partitions=2
        )

    def add(self, *messages):
        rows = [make_message(next(self._offsets), *fields) for fields in messages]
        pq.write_table(
            make_arrow_table(rows, SCHEMAS["topic_records"]),
            self.folder / f"{next(self._files)}.parquet",
        )


def backdate(path, days=30):
    """Backdate a file's modification time to simulate a copy or move that preserves timestamps."""
    os.utime(path, (time.time() - days * 86_400,) * 2)


def remove_last_commit(options):
    """Delete the checkpoint's latest commit so that Spark replays that micro-batch."""
    commits_dir = Path(options.checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def list_data_files(folder):
    """Return the relative paths of a table's Parquet files, excluding hidden paths that readers ignore."""
    paths = [path.relative_to(folder) for path in Path(folder).rglob("*.parquet")]
    return {
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
