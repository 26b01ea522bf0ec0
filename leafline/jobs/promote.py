"""Promotion job: validate and trim raw data, then overwrite the matching date partitions in the processed zone."""

import logging
import time
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leafline.functions.layout import Schema, flatten_schema
from leafline.functions.names import TIME_COLUMNS
from leafline.operators.columns import stamp_partition_date, utc_today, trim_strings
from leafline.operators.dedup import compare_row_counts
from leafline.operators.gates import require_schema
from leafline.sources.tables import create_local_dataframe
from leafline.sources.zones import (
    MAX_FILES_PER_DATE,
    ProcessedZone,
    RawZone,
    count_rows_by_date,
    with_row_location,
)

logger = logging.getLogger(__name__)

_DATES_PER_WRITE = 32


def promote(
    raw: RawZone,
    processed: ProcessedZone,
    schema: Schema | None,
    run_date: date | None = None,
    max_files: int = MAX_FILES_PER_DATE,
    sep: str = "_",
) -> None:
    """Promote a single date, today by default. Nothing is overwritten if the date has no raw rows."""
    backfill(raw, processed, schema, [run_date or utc_today()], max_files, sep)


def backfill(
    raw: RawZone,
    processed: ProcessedZone,
    schema: Schema | None,
    dates: Sequence[date] | None = None,
    max_files: int = MAX_FILES_PER_DATE,
    sep: str = "_",
) -> None:
    """Promote the given dates, defaulting to every date in the raw zone.

    Every file is validated against the declared nested ``schema``, flattened with ``sep``, before the first
    date is written. Partitions are overwritten rather than appended to, so an interrupted run is safe to retry.
    """
    _write(_read_raw_by_date(raw, schema, sep, dates), processed, max_files)


def catch_up(
    raw: RawZone,
    processed: ProcessedZone,
    schema: Schema | None,
    max_files: int = MAX_FILES_PER_DATE,
    sep: str = "_",
) -> DataFrame:
    """Promote only the dates whose stored rows differ from the expected rows, and report on every date.

    ``action`` is ``added``, ``rewritten``, ``unchanged``, or ``kept`` if the date is no longer in the raw zone.
    """
    raw_by_date = _read_raw_by_date(raw, schema, sep)
    stored_counts = processed.row_counts()
    expected_counts = (
        count_rows_by_date(_build_processed_rows(list(raw_by_date.values())))
        if raw_by_date
        else {}
    )
    # Compare counts first, which reads no columns. Only dates with equal counts need a row-level comparison.
    matching_dates = {
        day for day, count in expected_counts.items() if stored_counts.get(day) == count
    }
    if matching_dates:
        expected_df = _build_processed_rows(
            [raw_by_date[day] for day in matching_dates]
        )
        counts_df = compare_row_counts(
            expected_df, processed.read(dates=matching_dates), "_due", "_stored"
        )
        mismatched_df = (
            counts_df.filter(F.col("_due") != F.col("_stored"))
            .select("date_partition")
            .distinct()
        )
        matching_dates -= {day for (day,) in mismatched_df.collect()}
    _write(
        {
            day: raw_by_date[day]
            for day in sorted(expected_counts.keys() - matching_dates)
        },
        processed,
        max_files,
    )

    def get_action(day: date) -> str:
        if day in expected_counts and day in stored_counts:
            return "unchanged" if day in matching_dates else "rewritten"
        return "added" if day in expected_counts else "kept"

    final_counts = processed.row_counts()
    report = [
        (day, get_action(day), stored_counts.get(day, 0), final_counts[day])
        for day in sorted(final_counts)
    ]
    return create_local_dataframe(
        raw.spark,
        report,
        "date_partition date, action string, rows_before bigint, rows_after bigint",
    )


def _read_raw_by_date(
    raw: RawZone, schema: Schema | None, sep: str, dates: Sequence[date] | None = None
) -> dict[date, DataFrame]:
    """Read and validate the raw rows for each date, and add the partition date."""
    if not raw.exists():
        raise FileNotFoundError(f"There is no raw zone at {raw.path}")
    record_schema = flatten_schema(schema, sep) if schema else None
    raw_by_date = raw.read_each(raw.dates() if dates is None else dates)
    for df in raw_by_date.values():
        require_schema(df.drop(*TIME_COLUMNS), record_schema)
    if record_schema:
        raw.require_in_files(
            [file for df in raw_by_date.values() for file in df.inputFiles()],
            record_schema,
        )
    return {day: stamp_partition_date(df, day) for day, df in raw_by_date.items()}


def _write(
    raw_by_date: dict[date, DataFrame], processed: ProcessedZone, max_files: int
) -> None:
    if not raw_by_date:
        logger.info("There is nothing to promote")
    for dates in batched(raw_by_date, _DATES_PER_WRITE):
        start_time = time.monotonic()
        processed.replace_dates(
            _build_processed_rows(
                [with_row_location(raw_by_date[day]) for day in dates]
            ),
            dates,
            max_files,
        )
        logger.info(
            "Promoted %s in %.1f s",
            ", ".join(map(str, dates)),
            time.monotonic() - start_time,
        )


def _build_processed_rows(daily_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union daily DataFrames by name, allowing missing columns, and convert them to the processed zone format."""
    # A union takes column metadata, such as a wide table's paths, from its first input only.
    schema = StructType(
        list({field.name: field for df in daily_dfs for field in df.schema}.values())
    )
    empty_df = create_local_dataframe(daily_dfs[0].sparkSession, [], schema)
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        daily_dfs,
        empty_df,
    )
    return trim_strings(combined_df.drop("year", "month", "day"))
