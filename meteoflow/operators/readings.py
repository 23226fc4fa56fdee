"""Building blocks over reading tables (``station, obs_date, obs_time, value, quality``).

Every function is a lazy DataFrame transformation. Grouped statistics use
algebraic aggregates only, so Spark combines them map-side before the shuffle
and a station holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.columns import (
    day_of,
    exact_mean,
    exact_sum,
    month_of,
    usable,
    year_of,
    year_window,
)


def usable_readings(readings: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Readings with a value that is neither NULL nor NaN, inside an optional
    inclusive year range. The year range is a date range, pushed to the scan."""
    return readings.filter(year_window(first_year, last_year) & usable("value"))


def with_calendar(readings: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Adds ``year``, ``month`` and ``day`` (bigint) from the date column."""
    return readings.withColumns(
        {"year": year_of(date_col), "month": month_of(date_col), "day": day_of(date_col)}
    )


def above(readings: DataFrame, threshold: float) -> DataFrame:
    """Readings whose value is strictly above the threshold."""
    return readings.filter(F.col("value") > F.lit(float(threshold)))


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Largest and smallest value per station and day (usable readings expected)."""
    return readings.groupBy("station", "obs_date").agg(
        F.max("value").alias("max_temp"), F.min("value").alias("min_temp")
    )


def dealt_by_day(readings: DataFrame) -> DataFrame:
    """Readings dealt out by station and day, for groups of one or two readings.

    Grouped before the shuffle, they would fill a task's memory with almost as
    many groups as readings.
    """
    return readings.repartition("station", "obs_date")


def daily_totals(readings: DataFrame) -> DataFrame:
    """Exact sum and number of values per station and day (usable readings expected)."""
    return dealt_by_day(readings).groupBy("station", "obs_date").agg(
        exact_sum("value").alias("daily_precip"), F.count("value").alias("n_readings")
    )


def max_daily_total(readings: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Largest daily total per station (and optional extra keys such as ``year``)."""
    daily = daily_totals(readings)
    if "year" in keys:
        daily = daily.withColumn("year", year_of("obs_date"))
    return daily.groupBy("station", *keys).agg(F.max("daily_precip").alias("max_daily_precip"))


def monthly_means(readings: DataFrame) -> DataFrame:
    """Exact mean and count of values per (year, month, station)."""
    return (
        readings.withColumns({"year": year_of("obs_date"), "month": month_of("obs_date")})
        .groupBy("year", "month", "station")
        .agg(exact_mean("value").alias("mean_temp"), F.count("value").alias("n_readings"))
    )


def monthly_midranges(readings: DataFrame) -> DataFrame:
    """Mean over observed days of the daily midpoint (max + min) / 2, per
    (year, month, station), with the number of days.

    The daily sums max + min are averaged exactly and halved once at the end,
    so the monthly mean does not depend on the order in which days are summed.
    """
    return (
        daily_extremes(readings)
        .withColumns({"year": year_of("obs_date"), "month": month_of("obs_date")})
        .groupBy("year", "month", "station")
        .agg((exact_mean(F.col("max_temp") + F.col("min_temp")) / 2).alias("midrange_temp"), F.count("max_temp").alias("n_days"))
    )


def monthly_totals(readings: DataFrame) -> DataFrame:
    """Exact total per (station, year, month)."""
    return (
        readings.withColumns({"year": year_of("obs_date"), "month": month_of("obs_date")})
        .groupBy("station", "year", "month")
        .agg(exact_sum("value").alias("monthly_precip"))
    )


def tagged_union(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Both reading tables stacked with a ``kind`` column naming the source."""
    return temperature.withColumn("kind", F.lit("temperature")).unionByName(
        precipitation.withColumn("kind", F.lit("precipitation"))
    )
