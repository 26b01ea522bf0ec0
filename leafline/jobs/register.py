"""A registry of all distinct records, updated incrementally from each day of raw data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leafline.functions.layout import Schema, as_struct
from leafline.functions.names import quoted
from leafline.operators.columns import stamp_partition_date, trim_strings
from leafline.sources.keyed_table import KeyedTable

_REGISTRY_STATS_SCHEMA = (
    "first_date date, last_date date, n_rows bigint, seeded boolean, merged boolean"
)


class RecordRegistry:
    """Track the first date, last date, row count and merge status of each distinct trimmed record.

    Each merge is atomic and uses its date as an idempotency key, so a date is never counted twice.
    """

    def __init__(self, spark: SparkSession, path: str, record: Schema):
        fields = as_struct(record)
        self._record = [quoted(name) for name in fields.fieldNames()]
        self._table = KeyedTable(
            spark,
            path,
            StructType([*fields, *as_struct(_REGISTRY_STATS_SCHEMA)]),
            self._combine,
        )

    def seed(self, processed_df: DataFrame) -> None:
        """Initialize the registry from processed rows."""
        self._add(processed_df, "seed", seeded=True)

    def merge_date(self, raw_df: DataFrame, day: date) -> None:
        """Upsert the records for one date. ``raw_df`` must contain all raw rows for that date."""
        self._add(stamp_partition_date(raw_df, day), day.isoformat(), seeded=False)

    def read(self) -> DataFrame:
        """Read the registry. ``status`` is ``kept``, ``inserted`` or ``updated``, relative to the seed data."""
        status = (
            F.when(~F.col("merged"), "kept")
            .when(~F.col("seeded"), "inserted")
            .otherwise("updated")
        )
        return self._table.read().withColumn("status", status).drop("seeded", "merged")

    def _add(self, df: DataFrame, merge_id: str, seeded: bool) -> None:
        if self._table.has_merged(merge_id):
            return
        entries_df = df.select(
            *self._record,
            F.col("date_partition").alias("first_date"),
            F.col("date_partition").alias("last_date"),
            F.lit(1).alias("n_rows"),
            F.lit(seeded).alias("seeded"),
            F.lit(not seeded).alias("merged"),
        )
        self._table.merge(self._combine(trim_strings(entries_df)), merge_id)

    def _combine(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy(*self._record).agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_rows").alias("n_rows"),
            F.bool_or("seeded").alias("seeded"),
            F.bool_or("merged").alias("merged"),
        )
