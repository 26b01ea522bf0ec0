"""Forecast feed volume from its daily seasonality, as a baseline for detecting outages and spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafline.functions.utc import HOUR, floor_div, to_micros, period_number


def forecast_last_day(df: DataFrame, half_life_days: float = 2.0) -> DataFrame:
    """Return ``actual`` and ``predicted`` hourly row counts for the last date, fitted on earlier dates.

    Each prediction is the hour's typical share of daily volume times the recency-weighted daily level.
    Shares and levels are medians, which makes the forecast robust to past spikes and outages.
    """
    counts = df.groupBy(period_number("processing_time", HOUR).alias("slot")).count()
    hour_index = F.col("slot")
    day = F.col("day")
    last_day = F.col("last_day")
    hourly_series = (
        counts.agg(
            floor_div(F.min(hour_index), 24).alias("first_day"),
            floor_div(F.max(hour_index), 24).alias("last_day"),
        )
        .select(
            last_day,
            F.explode(F.sequence(F.col("first_day") * 24, last_day * 24 + 23)).alias(
                "slot"
            ),
        )
        .join(counts, "slot", "left")
        .fillna(0, ["count"])
        .withColumns(
            {"day": floor_div(hour_index, 24), "hour": F.pmod(hour_index, F.lit(24))}
        )
    )
    training_count = F.when(day < last_day, F.col("count"))
    day_window = Window.partitionBy("day")
    hour_window = Window.partitionBy("hour")
    weight = F.when(
        day < last_day, F.pow(F.lit(0.5), (last_day - day) / half_life_days)
    )
    return (
        hourly_series.withColumn(
            "share",
            F.try_divide(training_count, F.sum(training_count).over(day_window)),
        )
        .withColumn("usual_share", F.median("share").over(hour_window))
        .withColumn(
            "level",
            F.median(F.try_divide(training_count, "usual_share")).over(day_window),
        )
        .withColumn(
            "fitted", F.coalesce(F.col("level") * F.col("usual_share"), F.lit(0.0))
        )
        .groupBy("hour")
        .agg(
            F.timestamp_micros(F.max(hour_index) * to_micros(HOUR)).alias("hour_start"),
            F.max_by("count", hour_index).alias("actual"),
            F.round(F.sum(weight * F.col("fitted")) / F.sum(weight), 6).alias(
                "predicted"
            ),
        )
        .drop("hour")
    )
