"""A feed's storage zones: the raw zone partitioned by hour, the processed zone by date, and the quarantine."""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from leafline.functions.layout import Schema, as_struct
from leafline.functions.names import HOUR_PARTITION_COLUMNS
from leafline.functions.text import nested_literal
from leafline.functions.utc import utc_date
from leafline.runtime import map_concurrently
from leafline.settings import require_settings
from leafline.sources.appender import (
    IdempotentAppender,
    BatchWriter,
    new_token,
    read_append_table,
    read_complete_batches,
    write_partitioned,
    write_of,
)
from leafline.sources.files import Folder
from leafline.sources.tables import (
    file_stream_reader,
    missing_columns,
    row_location,
    create_local_dataframe,
)
from leafline.sources.topics import MESSAGE_SCHEMA

MAX_FILES_PER_DATE = 8

_ROW_LOCATION_COLUMN = "_place"

# Year, month, day and hour.
Hour = tuple[int, int, int, int]


class RawZone:
    """Records as ingested, stored as Parquet partitioned by ``year=/month=/day=/hour=``.

    Batch reads accept an optional record ``schema``. Without one, they merge the file schemas
    and return ``None`` if there are no files. Partially appended batches are never visible
    to them.
    """

    def __init__(self, spark: SparkSession, path: str | Folder):
        require_settings(raw_zone=path)
        self.spark, self.path = spark, str(path)
        self._root = path if isinstance(path, Folder) else Folder(spark, self.path)
        self._copies = _PartitionBackups(spark, self._root)

    def exists(self) -> bool:
        return self._root.exists()

    def dates(self) -> list[date]:
        """List the partition dates in order, skipping partitions that aren't valid dates."""
        return sorted(set(self._folder_dates()))

    def read(self, schema: Schema | None = None) -> DataFrame | None:
        """Read all partitions."""
        return self._read(self._root.children, schema)

    def read_date(self, day: date, schema: Schema | None = None) -> DataFrame | None:
        """Read one day's partitions without listing or scanning any other day."""
        date_parts = (day.year, day.month, day.day)
        return self._read(
            lambda: _list_partitions_in_range(self._root, (), date_parts, date_parts),
            schema,
        )

    def read_each(self, dates: Sequence[date]) -> dict[date, DataFrame]:
        """Read each date separately with the schema of its own files, omitting dates with no data."""
        daily_dfs = map_concurrently(self.spark, self.read_date, dates)
        return {day: df for day, df in zip(dates, daily_dfs) if df is not None}

    def read_hours(
        self, start: Hour, end: Hour, schema: Schema | None = None
    ) -> DataFrame | None:
        """Read the hourly partitions from ``start`` to ``end`` inclusive, without scanning any others."""
        return self._read(
            lambda: _list_partitions_in_range(self._root, (), tuple(start), tuple(end)),
            schema,
        )

    def read_stream(
        self, schema: Schema, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream each existing or newly added file once, regardless of its partition."""
        return file_stream_reader(
            self.spark, _raw_schema(schema), files_per_batch
        ).parquet(str(self._root.create()))

    def require_in_files(self, files: Iterable[str], schema: Schema) -> None:
        """Raise ``ValueError`` if a file lacks a column. Files of one write share a schema, so only one is checked."""
        columns, files = as_struct(schema).fieldNames(), list(
            {write_of(file): file for file in files}.values()
        )
        missing_per_file = map_concurrently(
            self.spark, lambda file: missing_columns(self.spark, file, columns), files
        )
        for file, missing in zip(files, missing_per_file):
            if missing:
                raise ValueError(f"{file} lacks declared columns: {', '.join(missing)}")

    def replace_hours(self, df: DataFrame) -> None:
        """Overwrite the hourly partitions present in ``df``, leaving the others unchanged."""
        write_partitioned(
            df,
            HOUR_PARTITION_COLUMNS,
            lambda writer: _replace_folders(writer, self._root),
        )

    def rewrite_hours(self, df: DataFrame) -> None:
        """Like ``replace_hours``, but back up ``df`` first. Use when this zone holds the only copy of the rows."""
        self._copies.rewrite(df, self.replace_hours)

    def finish_rewrites(self) -> None:
        """Complete interrupted rewrites from their backups."""
        self._copies.finish(self.replace_hours)

    def folder(self, *values: int) -> Folder:
        """Return the partition folder for a year, month, day or hour."""
        return self._root / "/".join(
            f"{name}={value}" for name, value in zip(HOUR_PARTITION_COLUMNS, values)
        )

    def appender(self) -> IdempotentAppender:
        """Return a writer that appends each batch of a single stream exactly once, partitioned by hour."""
        self.finish_rewrites()
        return IdempotentAppender(
            self.spark, str(self._root.create()), HOUR_PARTITION_COLUMNS
        )

    def _folder_dates(self) -> Iterator[date]:
        for year, year_folder in _list_numeric_partitions(self._root):
            for month, month_folder in _list_numeric_partitions(year_folder):
                for day, _ in _list_numeric_partitions(month_folder):
                    try:
                        yield date(year, month, day)
                    except ValueError:
                        continue

    def _read(
        self, list_folders: Callable[[], Iterable[Folder]], schema: Schema | None
    ) -> DataFrame | None:
        def read_partitions() -> DataFrame | None:
            full_schema = None if schema is None else _raw_schema(schema)
            return _read_folders(
                self.spark, self.path, list(list_folders()), full_schema
            )

        return read_complete_batches(
            self._root, len(HOUR_PARTITION_COLUMNS), read_partitions
        )


class ProcessedZone:
    """Checked and trimmed records, in Parquet under ``date_partition=``. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str | Folder):
        require_settings(processed_zone=path)
        self.spark, self.path = spark, str(path)
        self._root = path if isinstance(path, Folder) else Folder(spark, self.path)
        self._copies = _PartitionBackups(spark, self._root)

    def read(
        self, schema: Schema | None = None, dates: Collection[date] | None = None
    ) -> DataFrame | None:
        """Read all dates or only ``dates``, using the record ``schema`` if given or else merging the file schemas.

        Return ``None`` if there is no schema and there are no files. Dates with an interrupted rewrite
        are read from its backup, so no rows are missing before the rewrite is completed.
        """
        backup_dfs = [backup_df for _, backup_df in self._copies.unfinished()]
        if dates is not None:
            backup_dfs = [
                backup_df.filter(in_date_partitions(dates)) for backup_df in backup_dfs
            ]
        backup_dates = {
            day for backup_df in backup_dfs for day in count_rows_by_date(backup_df)
        }
        full_schema = None if schema is None else _processed_schema(schema)

        def read_partitions() -> DataFrame | None:
            days = [
                day
                for day in self._date_folders()
                if day not in backup_dates and (dates is None or day in dates)
            ]
            return _read_folders(
                self.spark, self.path, list(map(self.folder, days)), full_schema
            )

        df = read_complete_batches(self._root, 1, read_partitions)
        for backup_df in backup_dfs:
            df = (
                backup_df
                if df is None
                else df.unionByName(backup_df, allowMissingColumns=True)
            )
        return df.to(full_schema) if backup_dfs and full_schema else df

    def row_counts(self) -> dict[date, int]:
        """Count the rows in each date partition without reading any data columns."""
        return count_rows_by_date(self.read(StructType()))

    def file_counts(self) -> dict[date, int]:
        """Count the data files in each date partition."""
        return {
            day: folder.count("[^_.]*") for day, folder in self._date_folders().items()
        }

    def replace_dates(
        self, df: DataFrame, dates: Sequence[date], max_files: int = MAX_FILES_PER_DATE
    ) -> None:
        """Overwrite the ``dates`` present in ``df``, which must have the column added by ``with_row_location``.

        Each date is written by ``max_files`` dedicated tasks, so it has at most that many files.
        """
        self.finish_rewrites(max_files)
        self._replace(df, dates, max_files)

    def rewrite_dates(
        self, df: DataFrame, dates: Sequence[date], max_files: int = MAX_FILES_PER_DATE
    ) -> None:
        """Like ``replace_dates``, but back up ``df`` first. Use when this zone holds the only copy of the rows."""
        _validate_max_files(max_files)
        self._copies.rewrite(
            df,
            lambda backup_df: self._replace(
                with_row_location(backup_df), dates, max_files
            ),
        )

    def finish_rewrites(self, max_files: int = MAX_FILES_PER_DATE) -> None:
        """Complete interrupted rewrites from their backups."""
        self._copies.finish(
            lambda df: self._replace(
                with_row_location(df), list(count_rows_by_date(df)), max_files
            )
        )

    def folder(self, day: date) -> Folder:
        return self._root / f"date_partition={day}"

    def appender(self) -> IdempotentAppender:
        """Return a writer that appends each batch of a single stream exactly once, partitioned by date."""
        self.finish_rewrites()
        return IdempotentAppender(self.spark, self.path, ["date_partition"])

    def _date_folders(self) -> dict[date, Folder]:
        return {
            date.fromisoformat(folder.name.partition("=")[2]): folder
            for folder in self._root.children()
        }

    def _replace(self, df: DataFrame, dates: Sequence[date], max_files: int) -> None:
        _validate_max_files(max_files)
        # Shuffle instead of coalescing to keep the scan parallel. Salting by row location spreads
        # duplicate rows across tasks too, and keeps the partitioning deterministic on task retries.
        date_index = (
            F.array_position(
                nested_literal(list(map(str, dates)), "array<date>"),
                F.col("date_partition"),
            )
            - 1
        )
        partition_id = (
            date_index * max_files + F.pmod(_ROW_LOCATION_COLUMN, F.lit(max_files))
        ).cast("int")
        writer = (
            df.repartitionById(max(len(dates), 1) * max_files, partition_id)
            .drop(_ROW_LOCATION_COLUMN)
            .write
        )
        _replace_folders(
            writer.partitionBy("date_partition").option("maxRecordsPerFile", 0),
            self._root,
        )


class _PartitionBackups:
    """Backs up rows that have no other copy before a partition overwrite, so an interrupted rewrite can be completed.

    Spark deletes a partition's old files just before moving the new ones in, so a failure in between would lose data.
    """

    def __init__(self, spark: SparkSession, zone_root: Folder):
        self._spark = spark
        self._folder = zone_root / "_rewrites"

    def rewrite(self, df: DataFrame, overwrite: Callable[[DataFrame], None]) -> None:
        backup = self._folder / new_token()
        backup.write_atomically(df.write.parquet)
        overwrite(self._spark.read.schema(df.schema).parquet(str(backup)))
        # Delete the marker last, so a partially deleted backup is never mistaken for an unfinished rewrite.
        (backup / "_finished").create()
        for data_file in backup.children():
            data_file.discard()
        backup.discard()

    def finish(self, overwrite: Callable[[DataFrame], None]) -> None:
        """Complete interrupted rewrites. Backups from earlier runs are marked as finished, not deleted."""
        for backup, backup_df in self.unfinished():
            overwrite(backup_df)
            (backup / "_finished").create()

    def unfinished(self) -> list[tuple[Folder, DataFrame]]:
        backups = [
            backup
            for backup in self._folder.children()
            if backup.children() and not (backup / "_finished").exists()
        ]
        return [(backup, self._spark.read.parquet(str(backup))) for backup in backups]


class Quarantine:
    """Rejected messages, stored unmodified with their position and rejection reason, partitioned by ``arrival_date``."""

    SCHEMA = f"{MESSAGE_SCHEMA}, processing_time timestamp, reason string, detail string, arrival_date date"

    def __init__(self, spark: SparkSession, path: str):
        require_settings(quarantine=path)
        self.spark, self.path = spark, str(path)
        self._root = Folder(spark, self.path)

    def read(self) -> DataFrame:
        return read_append_table(self.spark, self.path, self.SCHEMA, depth=1)

    def read_stream(self) -> DataFrame:
        return file_stream_reader(self.spark, self.SCHEMA).parquet(
            str(self._root.create())
        )

    def add_missing(self, rejected_df: DataFrame) -> None:
        """Append only messages that aren't already quarantined, so batch job reruns are idempotent."""
        if self._root.children():
            rejected_df = rejected_df.join(
                self.read(), ["topic", "partition_id", "msg_offset"], "left_anti"
            )
        self.appender()(rejected_df, new_token())

    def appender(self) -> BatchWriter:
        """Return a writer that appends each batch of rejected messages exactly once."""
        append = IdempotentAppender(self.spark, self.path, ["arrival_date"])
        columns = [
            *as_struct(self.SCHEMA).fieldNames()[:-1],
            utc_date("processing_time").alias("arrival_date"),
        ]
        return lambda rejected_df, token: append(rejected_df.select(*columns), token)


def with_row_location(df: DataFrame) -> DataFrame:
    """Add a row location column to a file scan, used to distribute each date's rows across its write tasks."""
    return df.withColumn(_ROW_LOCATION_COLUMN, row_location())


def in_date_partitions(dates: Collection[date]) -> Column:
    """Return a predicate matching rows whose ``date_partition`` is in ``dates``."""
    return F.col("date_partition").isin(*dates)


def count_rows_by_date(df: DataFrame) -> dict[date, int]:
    """Count the rows for each ``date_partition``."""
    return dict(df.groupBy("date_partition").count().collect())


def _read_folders(
    spark: SparkSession,
    base_path: str,
    folders: Sequence[Folder],
    schema: StructType | None,
) -> DataFrame | None:
    if not folders:
        return None if schema is None else create_local_dataframe(spark, [], schema)
    reader = spark.read.option("basePath", base_path)
    if schema is not None:
        return reader.schema(schema).parquet(*map(str, folders))
    try:
        return reader.option("mergeSchema", True).parquet(*map(str, folders))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def _raw_schema(schema: Schema) -> StructType:
    partition_fields = [
        StructField(name, IntegerType()) for name in HOUR_PARTITION_COLUMNS
    ]
    return StructType(
        [
            *as_struct(schema),
            StructField("processing_time", TimestampType()),
            *partition_fields,
        ]
    )


def _processed_schema(schema: Schema) -> StructType:
    return StructType(
        [
            *as_struct(schema),
            *as_struct("processing_time timestamp, hour int, date_partition date"),
        ]
    )


def _validate_max_files(max_files: int) -> None:
    if max_files < 1:
        raise ValueError(f"A date needs at least one file, not {max_files}")


def _replace_folders(writer: DataFrameWriter, root: Folder) -> None:
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        str(root)
    )


def _list_numeric_partitions(parent: Folder) -> Iterator[tuple[int, Folder]]:
    for folder in parent.children():
        value = folder.name.partition("=")[2]
        if value.removeprefix("-").isdecimal():
            yield int(value), folder


def _list_partitions_in_range(
    parent: Folder, parent_values: tuple, start: tuple, end: tuple
) -> Iterator[Folder]:
    """Yield the fewest partition folders covering an inclusive range, recursing only into boundary partitions."""
    for value, folder in _list_numeric_partitions(parent):
        partition_values = (*parent_values, value)
        lower_bound = start[: len(partition_values)]
        upper_bound = end[: len(partition_values)]
        if not lower_bound <= partition_values <= upper_bound:
            continue
        if lower_bound < partition_values < upper_bound or len(partition_values) == len(
            start
        ):
            yield folder
        else:
            yield from _list_partitions_in_range(folder, partition_values, start, end)
