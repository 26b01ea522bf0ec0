"""Row-level transformations for the jobs. All work on batch and streaming DataFrames without a shuffle."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from leafline.functions.names import quoted
from leafline.functions.utc import try_make_date, utc_date, utc_hour


def decode_payload(messages: DataFrame, column: str = "msg_value") -> DataFrame:
    """Add the decoded payload as ``xml_content`` (null for invalid UTF-8) and a ``valid_utf8`` flag."""
    text = quoted(column).cast("string")
    return messages.withColumns(
        {"xml_content": F.try_validate_utf8(text), "valid_utf8": F.is_valid_utf8(text)}
    )


def stamp_processing_time(df: DataFrame) -> DataFrame:
    """Add the current timestamp as ``processing_time``, one value per batch, unless the column already exists."""
    if "processing_time" in df.columns:
        return df
    return df.withColumn("processing_time", F.current_timestamp())


def with_hour_folders(df: DataFrame) -> DataFrame:
    """Add the UTC ``year``, ``month``, ``day`` and ``hour`` of ``processing_time`` as partition columns."""
    day = utc_date("processing_time")
    return df.withColumns(
        {
            "year": F.year(day),
            "month": F.month(day),
            "day": F.dayofmonth(day),
            "hour": utc_hour("processing_time"),
        }
    )


def utc_today() -> date:
    """Return the current date in UTC, which the data zones use for all dates."""
    return datetime.now(UTC).date()


def stamp_partition_date(df: DataFrame, run_date: date | None = None) -> DataFrame:
    """Add the run date, today by default, as ``date_partition``."""
    return df.withColumn(
        "date_partition", F.lit((run_date or utc_today()).isoformat()).cast("date")
    )


def with_date_partition(df: DataFrame) -> DataFrame:
    """Replace ``year``, ``month`` and ``day`` with ``date_partition``, dropping rows with invalid dates."""
    dated_df = df.withColumn(
        "date_partition", try_make_date(F.col("year"), F.col("month"), F.col("day"))
    )
    return dated_df.filter(F.col("date_partition").isNotNull()).drop(
        "year", "month", "day"
    )


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim surrounding spaces from top-level string columns. Tabs, line feeds and nested strings are unchanged."""
    return df.select(*map(_trim_field, df.schema))


def _trim_field(field: StructField) -> Column:
    if not isinstance(field.dataType, StringType):
        return quoted(field.name)
    return F.trim(quoted(field.name)).alias(field.name, metadata=field.metadata)
