"""Exactly-once appends of streaming micro-batches to a plain Parquet table."""

import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from leafline.functions.layout import Schema
from leafline.runtime import session_settings
from leafline.sources.files import Folder
from leafline.sources.tables import create_local_dataframe

# Takes a batch and an idempotency token, which repeats only when Spark replays the same batch.
BatchWriter = Callable[[DataFrame, str], None]

# Stateful streams disable adaptive query execution, but file sizing needs it. The low minimum size
# spreads many small partitions across many tasks, since their cost is per file rather than per byte.
_FILE_SIZING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}

# Spark includes the same UUID in the name of every file produced by a single write.
_WRITE_ID_PATTERN = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def file_sizing_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily apply the config for ``write_partitioned``. Enter this before writing from multiple threads."""
    return session_settings(spark, _FILE_SIZING_CONF)


def write_partitioned(
    df: DataFrame,
    partition_columns: Sequence[str],
    save: Callable[[DataFrameWriter], None],
) -> None:
    """Write evenly sized files: one for a small partition, many in parallel for a large one."""
    spark = df.sparkSession
    with file_sizing_conf(spark):
        if partition_columns:
            df = df.hint(
                "rebalance", spark.sparkContext.defaultParallelism, *partition_columns
            )
        save(df.write.partitionBy(*partition_columns))


def new_token() -> str:
    """Generate a unique token for a non-streaming write, which is never replayed."""
    return uuid.uuid4().hex


def get_stream_id(token: str) -> str:
    """Extract the stream ID from a micro-batch token. Any other token is returned unchanged."""
    return re.sub(rf"^({_WRITE_ID_PATTERN})-\d+$", r"\1", token)


def write_of(file: str) -> str:
    """Extract the ID shared by all files of one write, or return the path if Spark didn't write the file."""
    match = re.search(_WRITE_ID_PATTERN, file.rpartition("/")[2])
    return match[0] if match else file


def read_complete_batches(
    table: Folder, depth: int, read: Callable[[], DataFrame | None]
) -> DataFrame | None:
    """Call ``read`` on a table with ``depth`` partition levels, excluding partially appended batches.

    If an append is in progress or was interrupted, the files are listed twice. A batch that appears
    in the first listing, and has no staged files left afterwards, is complete in the second.
    """

    def get_append_state() -> tuple[list[str], set[str]]:
        return table.names("_receipts/[^_]*"), set(
            map(write_of, table.names(f"_receipts/[^_]*/{'*/' * depth}part-*"))
        )

    state_before = get_append_state()
    df = read()
    state_after = get_append_state()
    if df is None or (state_before == state_after and not state_after[1]):
        return df
    complete_ids = set(map(write_of, df.inputFiles())) - state_after[1]
    df = read()
    partial_ids = set(map(write_of, df.inputFiles())) - complete_ids
    return (
        df.filter(
            ~F.regexp_extract("_metadata.file_name", _WRITE_ID_PATTERN, 0).isin(
                *partial_ids
            )
        )
        if partial_ids
        else df
    )


def read_append_table(
    spark: SparkSession, path: str, schema: Schema, depth: int = 0
) -> DataFrame:
    """Read the complete batches of an append table, or return an empty DataFrame if it doesn't exist yet."""
    table = Folder(spark, path)
    if not table.exists():
        return create_local_dataframe(spark, [], schema)
    return read_complete_batches(
        table, depth, lambda: spark.read.schema(schema).parquet(path)
    )


def write_noop(df: DataFrame) -> None:
    """Evaluate a batch without storing it. A stateful stream commits its state only if the batch is evaluated."""
    df.write.format("noop").mode("append").save()


class IdempotentAppender:
    """Appends each batch of a single stream exactly once, even if Spark replays it after a failure.

    A batch is staged in full under ``_receipts/<token>``, which readers ignore, and its files are
    then moved into the table. The emptied folder remains as a marker, so a replay only moves the
    remaining files. The last move is the commit: ``read_complete_batches`` hides the batch until then.
    Unlike Spark's file sink, this leaves no commit log that every later writer would have to honour:
    batch jobs can compact, rebuild and append to the same table, and one stream can write to several
    tables in a single pass over its input.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_columns: Sequence[str] = ()
    ):
        self._table = Folder(spark, path)
        self._folders = partition_columns
        self._own_receipt: Folder | None = None

    def __call__(self, batch_df: DataFrame, token: str) -> None:
        staging_folder = self._table / "_receipts" / token
        if staging_folder.exists():
            write_noop(batch_df)
        else:
            staging_folder.write_atomically(
                lambda temp_path: write_partitioned(
                    batch_df, self._folders, lambda writer: writer.parquet(temp_path)
                )
            )
            # Spark starts a batch only after committing the previous one, so that one can't be replayed.
            if self._own_receipt:
                self._own_receipt.discard()
            self._own_receipt = staging_folder
        staging_folder.move_content_to(self._table)
