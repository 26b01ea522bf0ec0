"""Continuously promote raw rows to the processed zone, including those arriving after a day's last batch run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leafline.functions.layout import Schema, flatten_schema
from leafline.functions.names import TIME_COLUMNS
from leafline.operators.columns import with_date_partition, trim_strings
from leafline.operators.gates import require_schema
from leafline.sources.zones import ProcessedZone, RawZone
from leafline.streaming.runner import StreamOptions, start_stream


def start_promotion(
    raw_zone: RawZone,
    processed_zone: ProcessedZone,
    schema: Schema,
    options: StreamOptions,
    files_per_batch: int | None = None,
    sep: str = "_",
) -> StreamingQuery:
    """Append each raw file's rows to the processed zone exactly once, trimmed and partitioned by date.

    Files present at startup must match the declared ``schema``, and their extra columns are
    preserved. A file with a missing declared column or a type mismatch fails its batch before
    any of the batch is written.
    """
    declared_schema = record_schema = flatten_schema(schema, sep)
    existing_df = raw_zone.read()
    if existing_df is not None:
        record_schema = require_schema(
            existing_df.drop(*TIME_COLUMNS), declared_schema
        ).schema
    raw_df = raw_zone.read_stream(record_schema, files_per_batch).withColumn(
        "_file", F.col("_metadata.file_path")
    )
    append = processed_zone.appender()

    def write_batch(batch_df: DataFrame, token: str) -> None:
        raw_zone.require_in_files(
            [file for (file,) in batch_df.select("_file").distinct().collect()],
            declared_schema,
        )
        append(batch_df.drop("_file"), token)

    return start_stream(trim_strings(with_date_partition(raw_df)), write_batch, options)
