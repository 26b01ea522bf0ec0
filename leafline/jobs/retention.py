"""Retention and erasure jobs: delete old, fully promoted raw partitions and erase withdrawn records.

The library only deletes folders created by the current run, such as those in a workspace. For any other zone,
a job that needs to delete a folder raises ``PermissionError`` with its path before modifying that zone.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leafline.functions.layout import Schema
from leafline.functions.names import HOUR_PARTITION_COLUMNS, quoted
from leafline.functions.utc import try_make_date
from leafline.operators.columns import trim_strings
from leafline.operators.dedup import compare_row_counts
from leafline.operators.joins import lookup
from leafline.runtime import Scratch, materialize
from leafline.sources.files import Folder
from leafline.sources.zones import MAX_FILES_PER_DATE, ProcessedZone, RawZone

_DAY_PARTITION_COLUMNS = list(HOUR_PARTITION_COLUMNS[:3])


def build_retention_report(
    raw: RawZone, processed: ProcessedZone, record_schema: Schema, cutoff: date
) -> DataFrame:
    """Report the ``action``, row count (``rows_before``) and ``unpromoted`` row count for each raw day.

    Trimmed raw rows are matched one-to-one with processed rows. A day is ``invalid`` if it is not a calendar
    date, ``recent`` if on or after ``cutoff``, ``held`` if any raw row is unmatched, and otherwise ``expired``.
    """
    date_parts = {
        "year": F.year("date_partition"),
        "month": F.month("date_partition"),
        "day": F.day("date_partition"),
    }
    stored_df = (
        processed.read(record_schema, raw.dates())
        .withColumns(date_parts)
        .drop("date_partition")
    )
    counts_df = compare_row_counts(
        trim_strings(raw.read(record_schema)), stored_df, "_raw", "_stored"
    ).filter("_raw > 0")
    unpromoted = F.greatest(F.col("_raw") - F.col("_stored"), F.lit(0))
    daily_df = counts_df.groupBy(_DAY_PARTITION_COLUMNS).agg(
        F.sum("_raw").alias("rows_before"), F.sum(unpromoted).alias("unpromoted")
    )
    day = try_make_date(*map(F.col, _DAY_PARTITION_COLUMNS))
    action = (
        F.when(day.isNull(), "invalid")
        .when(day >= cutoff, "recent")
        .when(F.col("unpromoted") > 0, "held")
    )
    return daily_df.select(
        *_DAY_PARTITION_COLUMNS,
        action.otherwise("expired").alias("action"),
        "rows_before",
        "unpromoted",
    )


def delete_expired_days(
    raw: RawZone, processed: ProcessedZone, record_schema: Schema, cutoff: date
) -> DataFrame:
    """Delete expired raw days and return the ``build_retention_report`` result with each day's ``rows_after``."""
    report_df = materialize(
        build_retention_report(raw, processed, record_schema, cutoff)
    )
    for day in (
        report_df.filter("action = 'expired'").select(_DAY_PARTITION_COLUMNS).collect()
    ):
        raw.folder(*day).discard()
    remaining_counts_df = (
        raw.read(StructType())
        .groupBy(_DAY_PARTITION_COLUMNS)
        .agg(F.count("*").alias("rows_after"))
    )
    return report_df.join(remaining_counts_df, _DAY_PARTITION_COLUMNS, "left").fillna(
        {"rows_after": 0}
    )


def erase_records(
    records_df: DataFrame,
    raw: RawZone,
    processed: ProcessedZone,
    max_files: int = MAX_FILES_PER_DATE,
) -> None:
    """Delete all rows that match ``records_df`` from both zones, comparing trimmed values.

    Only partitions with matching rows are rewritten. An interrupted run is safe to retry. Stop all
    other writers to the zones first.
    """
    join_key = F.struct(
        *[F.trim(quoted(name)).alias(name) for name in records_df.columns]
    )
    raw.finish_rewrites()
    processed.finish_rewrites(max_files)
    with Scratch(raw.spark) as scratch:
        erasure_keys_df = scratch.store(
            records_df.select(join_key.alias("_key"))
            .distinct()
            .withColumn("_erased", F.lit(True))
        )

        def flag_for_erasure(df: DataFrame) -> DataFrame:
            return lookup(
                df.withColumn("_key", join_key), erasure_keys_df, ["_key"]
            ).drop("_key")

        if (df := raw.read()) is not None:
            remaining_df, hours = _drop_fully_erased_partitions(
                flag_for_erasure(df), HOUR_PARTITION_COLUMNS, raw.folder
            )
            if hours:
                raw.rewrite_hours(remaining_df)
        if (df := processed.read()) is not None:
            remaining_df, dates = _drop_fully_erased_partitions(
                flag_for_erasure(df), ["date_partition"], processed.folder
            )
            if dates:
                processed.rewrite_dates(
                    remaining_df, [day for (day,) in dates], max_files
                )


def _drop_fully_erased_partitions(
    df: DataFrame, partition_columns: Sequence[str], get_folder: Callable[..., Folder]
) -> tuple[DataFrame, list[tuple]]:
    """Delete fully erased partitions. Return the remaining rows and partition keys of partially erased ones."""
    counts_df = df.groupBy(*partition_columns).agg(
        F.count("_erased").alias("erased"),
        F.count_if(F.isnull("_erased")).alias("others"),
    )
    remaining_counts = {
        tuple(partition): count
        for *partition, _, count in counts_df.filter("erased > 0").collect()
    }
    for partition in remaining_counts:
        if not remaining_counts[partition]:
            get_folder(*partition).discard()
    partitions_to_rewrite = [
        partition for partition in remaining_counts if remaining_counts[partition]
    ]
    needs_rewrite = F.concat_ws("/", *partition_columns).isin(
        ["/".join(map(str, partition)) for partition in partitions_to_rewrite]
    )
    return (
        df.filter(needs_rewrite & F.isnull("_erased")).drop("_erased"),
        partitions_to_rewrite,
    )
