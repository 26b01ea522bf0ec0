"""Reprocess quarantined messages with a fixed set of XML repairs and write recovered records to the raw zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from leafline.functions.layout import Schema, as_struct, flatten_schema
from leafline.functions.names import quoted
from leafline.functions.xml_repair import repair_xml
from leafline.operators.columns import with_hour_folders
from leafline.operators.flatten import flatten_declared
from leafline.sources.appender import IdempotentAppender, read_append_table
from leafline.sources.topics import POSITION_COLUMNS
from leafline.sources.zones import Quarantine, RawZone
from leafline.streaming.runner import StreamOptions, start_stream


class QuarantineReplay:
    """Retries each quarantined message once and records the outcome in the table at ``outcomes_path``.

    The quarantine is never modified. It is read as a stream, so later runs process only newly
    quarantined messages and never write a record twice.
    """

    def __init__(
        self,
        quarantine: Quarantine,
        raw_zone: RawZone,
        schema: Schema,
        outcomes_path: str,
        sep: str = "_",
    ):
        self._quarantine = quarantine
        self._raw = raw_zone
        self._schema = schema
        self._outcomes = outcomes_path
        self._record = flatten_schema(schema, sep)
        self._sep = sep

    def start(self, options: StreamOptions) -> StreamingQuery:
        """Write each recovered record to the hourly partition of its original processing time."""
        repaired_df = self._quarantine.read_stream().select(
            "topic",
            *POSITION_COLUMNS,
            "processing_time",
            repair_xml(F.col("msg_value")).alias("_xml")
        )
        parsed_df = flatten_declared(
            repaired_df, "_xml", self._schema, "mark", sep=self._sep
        )
        record_cols = [quoted(name) for name in self._record.fieldNames()]
        is_recovered = F.col("xml_error").isNull().alias("recovered")
        parsed_df = parsed_df.select(
            "topic", *POSITION_COLUMNS, is_recovered, *record_cols, "processing_time"
        )
        append_raw = self._raw.appender()
        append_outcomes = IdempotentAppender(self._raw.spark, self._outcomes)

        def write_batch(batch_df: DataFrame, token: str) -> None:
            batch_df.persist()
            try:
                append_raw(
                    with_hour_folders(
                        batch_df.filter("recovered").select(
                            *record_cols, "processing_time"
                        )
                    ),
                    token,
                )
                append_outcomes(batch_df.drop("processing_time"), token)
            finally:
                batch_df.unpersist()

        return start_stream(parsed_df, write_batch, options)

    def outcomes(self) -> DataFrame:
        """Return each retried message with its ``recovered`` flag and, if recovered, its record."""
        status_schema = as_struct(
            "topic string, partition_id bigint, msg_offset bigint, recovered boolean"
        )
        return read_append_table(
            self._raw.spark, self._outcomes, StructType([*status_schema, *self._record])
        )

    def unresolved(self) -> DataFrame:
        """Return the quarantined messages that have not been recovered."""
        return self._quarantine.read().join(
            self.outcomes().filter("recovered"),
            ["topic", *POSITION_COLUMNS],
            "left_anti",
        )
