"""Data quality checks on the zones, covering issues that schema validation can't detect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.functions.names import HOUR_PARTITION_COLUMNS
from leafline.functions.utc import try_make_date, utc_date, utc_hour
from leafline.operators.columns import with_date_partition, trim_strings
from leafline.operators.dedup import compare_row_counts
from leafline.operators.joins import lookup


def reconcile(raw_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the zones, for dates still in the raw zone."""
    expected_df = trim_strings(with_date_partition(raw_df))
    # Safe to broadcast: there are fewer than four million possible dates.
    dates_df = F.broadcast(expected_df.select("date_partition").distinct())
    counts_df = compare_row_counts(
        expected_df,
        processed_df.join(dates_df, "date_partition", "left_semi"),
        "raw_rows",
        "processed_rows",
    )
    return counts_df.filter(F.col("raw_rows") != F.col("processed_rows"))


def report_partition_health(
    raw_df: DataFrame, record_columns: Sequence[str]
) -> DataFrame:
    """Report whether each hourly partition can be promoted, and count rows that indicate upstream issues.

    ``misfiled`` rows arrived in a different hour, ``repeated`` rows are exact duplicates of an earlier
    row, ``empty`` rows have no text after trimming, and ``padded`` rows have leading or trailing spaces.
    """
    partition_date = try_make_date(F.col("year"), F.col("month"), F.col("day"))
    row_count = F.col("count")
    trimmed = [F.trim(name) for name in record_columns]
    checks = {
        "misfiled": ~utc_date("processing_time").eqNullSafe(partition_date)
        | (utc_hour("processing_time") != F.col("hour")),
        "empty": F.concat_ws("", *trimmed) == "",
        "padded": F.array(*record_columns) != F.array(*trimmed),
    }
    return (
        raw_df.groupBy(*HOUR_PARTITION_COLUMNS, "processing_time", *record_columns)
        .count()
        .groupBy(*HOUR_PARTITION_COLUMNS)
        .agg(
            partition_date.isNotNull().alias("promotable"),
            F.sum(row_count).alias("n_rows"),
            F.sum(row_count - 1).alias("repeated"),
            *[
                F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in checks.items()
            ],
        )
    )


def find_spelling_variants(df: DataFrame, record_columns: Sequence[str]) -> DataFrame:
    """Find records that differ from a more frequent record only in case, whitespace or Unicode form.

    Exact deduplication misses these variants. Each is returned with its ``n_rows`` and the canonical
    spelling in ``usual_*`` columns, so the result can serve as a correction table. Matching is
    accent-sensitive.
    """
    match_keys = {
        f"_loose_{name}": _normalize_for_comparison(F.col(name))
        for name in record_columns
    }
    spellings_df = (
        df.groupBy(*record_columns)
        .agg(F.count("*").alias("n_rows"))
        .withColumns(match_keys)
    )
    canonical = F.min(
        F.struct(
            -F.col("n_rows"),
            F.length(F.concat_ws("", *record_columns)),
            F.struct(*record_columns).alias("record"),
        )
    )
    groups_df = spellings_df.groupBy(*match_keys).agg(
        canonical["record"].alias("usual"), F.count("*").alias("spellings")
    )
    return (
        lookup(
            spellings_df,
            groups_df.filter(F.col("spellings") > 1),
            list(match_keys),
            "inner",
        )
        .filter(F.struct(*record_columns) != F.col("usual"))
        .select(
            *record_columns,
            "n_rows",
            *[F.col("usual")[name].alias(f"usual_{name}") for name in record_columns],
        )
    )


def _normalize_for_comparison(text: Column) -> Column:
    normalized = F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"[\s\p{Z}]+", " ")
    )
    return F.collate(normalized, "UNICODE_CI")
