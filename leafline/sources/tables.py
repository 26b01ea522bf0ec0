"""Parquet tables stored in a data directory as ``<name>.parquet``, each a single file or a folder of files."""

from collections.abc import Callable, Iterable
from contextlib import closing
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from leafline.functions.layout import Schema, as_struct
from leafline.runtime import create_scratch_folder
from leafline.sources.files import Folder

# On-disk bytes per task: smaller inputs don't justify the task overhead, and Spark splits larger ones well.
_MIN_TASK_BYTES = 128 * 1024
_FULL_TASK_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, repartitioning it if small, for per-row work that far outweighs the scan, such as parsing."""
    return repartition_small_scan(
        read_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def repartition_small_scan(df: DataFrame, path: str, num_batches: int = 1) -> DataFrame:
    """Repartition a DataFrame read directly from ``path`` if the scan might leave cores idle.

    A table with a few small files may have a single row group, which would be processed on one
    core. Larger tables are returned unchanged, with no shuffle. If the rows will be processed in
    ``num_batches`` batches, the task count is based on the size of one batch.
    """
    table = Folder(df.sparkSession, path)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_files = max(table.count("[^_.]*"), 1)
    if num_files >= num_cores:
        return df
    size_bytes = table.size()
    num_tasks = min(num_cores, size_bytes // (num_batches * _MIN_TASK_BYTES))
    if num_tasks <= num_files or size_bytes >= num_cores * _FULL_TASK_BYTES:
        return df
    return (
        df.withColumn("_place", F.col("_metadata.row_index"))
        .repartition(num_tasks, "_place")
        .drop("_place")
    )


def row_location() -> Column:
    """Hash a scanned row's file name and row index. Distinguishes duplicates and is stable across task retries."""
    return F.xxhash64("_metadata.file_name", "_metadata.row_index")


def file_stream_reader(
    spark: SparkSession, schema: Schema, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark ignores files a week older than the newest."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and newly added files, inferring the schema from the existing ones."""
    reader = file_stream_reader(spark, spark.read.parquet(path).schema, files_per_batch)
    folder = Folder(spark, path)
    return reader.parquet(path if folder.count("*") else folder.as_glob())


def missing_columns(
    spark: SparkSession, file_uri: str, columns: Iterable[str]
) -> list[str]:
    """Return the ``columns`` missing from a Parquet file's footer. Spark would read them as nulls."""
    hadoop = spark._jvm.org.apache.hadoop
    parquet = spark._jvm.org.apache.parquet.hadoop
    file = parquet.util.HadoopInputFile.fromPath(
        hadoop.fs.Path(unquote(file_uri)), spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(file)) as reader:
        file_schema = reader.getFileMetaData().getSchema()
        return [name for name in columns if not file_schema.containsField(name)]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: Schema
) -> DataFrame:
    """Create a small or empty DataFrame. Using Arrow exposes the rows to the optimiser and launches no tasks."""
    struct = as_struct(schema).toNullable()
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct)


def read_or_build(
    spark: SparkSession, path: str | None, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read a materialised summary or model, building and writing it first if it doesn't exist.

    Without a ``path``, it is written to scratch space and lasts until the application exits.
    """
    table = Folder(spark, path or f"{create_scratch_folder(spark)}/rows")
    if not table.exists():
        table.write_atomically(build().write.parquet)
    return spark.read.parquet(str(table))
