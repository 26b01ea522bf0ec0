"""Processed zone maintenance: compaction and deduplication without risking data loss."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.functions.layout import Schema
from leafline.functions.names import quoted
from leafline.operators.dedup import keep_first_per_key
from leafline.runtime import materialize_with_metrics
from leafline.sources.tables import create_local_dataframe
from leafline.sources.zones import MAX_FILES_PER_DATE, ProcessedZone, in_date_partitions


def compact(zone: ProcessedZone, max_files: int = MAX_FILES_PER_DATE) -> list[date]:
    """Compact partitions with more than ``max_files`` files and return their dates. Rows are unchanged."""
    zone.finish_rewrites(max_files)
    dates_to_compact = sorted(
        day for day, file_count in zone.file_counts().items() if file_count > max_files
    )
    if dates_to_compact:
        zone.rewrite_dates(
            zone.read(dates=dates_to_compact), dates_to_compact, max_files
        )
    return dates_to_compact


def drop_duplicates(
    zone: ProcessedZone,
    record_columns: Sequence[str],
    dates: Sequence[date] | None = None,
    max_files: int = MAX_FILES_PER_DATE,
) -> list[date]:
    """Trim ``record_columns`` and deduplicate on them within each date, keeping the earliest row.

    Checks the given ``dates`` (all by default), rewrites only those whose rows change, and returns them.
    """
    zone.finish_rewrites(max_files)
    stored_df = zone.read(dates=dates)
    if stored_df is None:
        return []
    trimmed_columns = {name: F.trim(quoted(name)) for name in record_columns}
    needs_trim = F.array(*map(quoted, record_columns)) != F.array(
        *trimmed_columns.values()
    )
    dedup_keys = ["date_partition", *record_columns]
    order_by = ["processing_time", "hour"]
    tiebreakers = [
        name for name in stored_df.columns if name not in (*dedup_keys, *order_by)
    ]
    is_changed = ((F.count("*") > 1) | F.bool_or("_padded")).alias("_changed")
    deduplicated_df, metrics = materialize_with_metrics(
        keep_first_per_key(
            stored_df.withColumns({"_padded": needs_trim, **trimmed_columns}),
            dedup_keys,
            [*order_by, *tiebreakers],
            is_changed,
        ),
        dates=F.collect_set(F.when(F.col("_changed"), F.col("date_partition"))),
    )
    changed_dates = sorted(metrics["dates"])
    if changed_dates:
        output_df = deduplicated_df.filter(in_date_partitions(changed_dates)).select(
            *map(quoted, stored_df.columns)
        )
        zone.rewrite_dates(output_df, changed_dates, max_files)
    return changed_dates


def build_file_report(zone: ProcessedZone, schema: Schema) -> DataFrame:
    """Report ``n_rows``, ``n_distinct_rows`` and the number of data ``files`` for each date partition."""
    stored_df = zone.read(schema)
    occurrences_df = stored_df.groupBy(*map(quoted, stored_df.columns)).agg(
        F.count("*").alias("_copies")
    )
    row_counts_df = occurrences_df.groupBy("date_partition").agg(
        F.sum("_copies").alias("n_rows"), F.count("*").alias("n_distinct_rows")
    )
    file_counts_df = create_local_dataframe(
        zone.spark, zone.file_counts().items(), "date_partition date, files int"
    )
    return row_counts_df.join(file_counts_df, "date_partition")
