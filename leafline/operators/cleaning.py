"""Message parsing and cleaning steps shared by the ingest stream and the batch jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.functions.layout import Schema
from leafline.functions.names import TIME_COLUMNS, quoted
from leafline.operators.columns import trim_strings
from leafline.operators.flatten import OnError, flatten_declared

# A flattening operator whose remaining arguments are the DataFrame, the payload column and ``on_error``.
FlattenFn = Callable[..., DataFrame]


def parse_messages(messages: DataFrame, flatten: FlattenFn) -> DataFrame:
    """Parse valid messages into ``record`` and ``processing_time``, and return invalid ones intact in ``refused``.

    ``record`` and ``refused`` are structs, so document fields can't collide with the message's own columns.
    """
    packed = messages.select(
        F.struct("*").alias("_message"), F.col("msg_value").alias("_xml")
    )
    flattened = flatten(packed, "_xml", on_error="mark")
    record_columns = [
        name for name in flattened.columns if name not in (*packed.columns, "xml_error")
    ]
    if collisions := [name for name in record_columns if name.lower() in TIME_COLUMNS]:
        raise ValueError(
            f"The zones keep these names for their time columns: {', '.join(collisions)}"
        )
    is_valid = F.col("xml_error").isNull()
    return flattened.select(
        F.struct(*map(quoted, record_columns)).alias("record"),
        F.when(is_valid, F.col("_message.processing_time")).alias("processing_time"),
        F.when(~is_valid, F.struct("_message.*", "xml_error.*")).alias("refused"),
    )


def clean_records(
    messages: DataFrame, column: str, schema: Schema, on_error: OnError = "fail"
) -> DataFrame:
    """Decode, flatten, deduplicate and then trim a table of messages, matching ingest and promotion."""
    records = flatten_declared(
        messages.select(quoted(column)), column, schema, on_error
    ).drop(column)
    return trim_strings(records.distinct())
