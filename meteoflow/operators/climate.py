"""Climate reports over reading tables, as DataFrame transformations.

Conventions shared by every report:

* a reading is *usable* when its value is neither NULL nor NaN; the quality
  flag never decides anything;
* repeated rows count each time in counts, sums and means, and change nothing
  in maxima, minima and distinct counts;
* year ranges are inclusive calendar years of ``obs_date``;
* sums and means of one-decimal measurements are exact (decimal sums), so
  results and inclusive bounds do not depend on summation order;
* descending orders append the remaining keys so ties sort the same way on
  every run. Station ids are text and sort as text.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.columns import (
    clock_angle,
    exact_mean,
    exact_part,
    gamma,
    hashed_sample,
    large_part,
    month_of,
    season_angle,
    year_of,
)
from meteoflow.operators.readings import (
    above,
    daily_extremes,
    daily_totals,
    max_daily_total,
    monthly_means,
    monthly_midranges,
    monthly_totals,
    usable_readings,
    with_calendar,
)
from meteoflow.operators.stations import bounded_broadcast, members, station_positions

# log2 of the register count of the distinct-count sketches.
SKETCH_LG_K = 16
# Size parameter of the quantile sketches: larger ones are more exact.
QUANTILE_K = 400
# Euler's constant.
EULER = 0.5772156649015329

# ---------------------------------------------------------------- row-wise views


def readings_with_calendar(temperature: DataFrame) -> DataFrame:
    """Every reading row with ``year, month, day`` of its date."""
    return with_calendar(temperature.select("station", "obs_date", "obs_time", "value", "quality"))


def readings_season_cycle(temperature: DataFrame) -> DataFrame:
    """Every reading with sine and cosine of its day on a 365-day circle."""
    a = season_angle("obs_date")
    return temperature.select(
        "station", "obs_date", "obs_time", "value", F.sin(a).alias("season_sin"), F.cos(a).alias("season_cos")
    )


def readings_clock_cycle(temperature: DataFrame) -> DataFrame:
    """Every reading with sine and cosine of its clock time on a 24-hour circle."""
    a = clock_angle("obs_time")
    return temperature.select(
        "station", "obs_date", "obs_time", "value", F.sin(a).alias("clock_sin"), F.cos(a).alias("clock_cos")
    )


# ---------------------------------------------------------------- condensed readings


def station_year_extremes(temperature: DataFrame) -> DataFrame:
    """Highest and lowest usable reading of every station-year, dated the first day of the year.

    Reports on yearly and all-time extremes give the same rows over these few readings as over all.
    """
    year = F.trunc("obs_date", "year").alias("obs_date")
    both = usable_readings(temperature).groupBy("station", year).agg(F.max("value").alias("hi"), F.min("value").alias("lo"))
    return both.select("station", "obs_date", F.explode(F.array("hi", "lo")).alias("value"))


def monthly_warm_values(temperature: DataFrame, first_year: int = 1950, last_year: int = 2014,
                        threshold: float = 10.0) -> DataFrame:
    """Each value above the threshold once per month, dated the first day of the month, with its ``n_readings``.

    The monthly counts of warm readings and of warm values give the same rows over these as over all readings.
    """
    month = F.trunc("obs_date", "month").alias("obs_date")
    warm = above(usable_readings(temperature, first_year, last_year), threshold)
    return warm.groupBy(month, "value").agg(F.count(F.lit(1)).alias("n_readings"))


# ---------------------------------------------------------------- yearly reports


def yearly_extremes(temperature: DataFrame, first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    """Largest and smallest usable value of each year over all stations."""
    return (
        usable_readings(temperature, first_year, last_year)
        .groupBy(year_of("obs_date").alias("year"))
        .agg(F.max("value").alias("max_temp"), F.min("value").alias("min_temp"))
        .orderBy(F.desc("max_temp"), F.desc("year"))
    )


def station_yearly_min(temperature: DataFrame, first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    """Smallest usable value of every station-year."""
    return (
        usable_readings(temperature, first_year, last_year)
        .groupBy(year_of("obs_date").alias("year"), "station")
        .agg(F.min("value").alias("min_temp"))
        .orderBy(F.desc("min_temp"), F.desc("year"), F.desc("station"))
    )


def station_yearly_max(temperature: DataFrame, first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    """Largest usable value of every station-year."""
    return (
        usable_readings(temperature, first_year, last_year)
        .groupBy(year_of("obs_date").alias("year"), "station")
        .agg(F.max("value").alias("max_temp"))
        .orderBy(F.desc("max_temp"), F.desc("year"), F.desc("station"))
    )


def yearly_record_stations(temperature: DataFrame, first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    """The station or stations holding each year's largest and smallest value.

    Readings are scanned once and aggregated to station-year extremes first
    (map-side combined); each year's window then holds one row per station,
    never its readings.
    """
    per_station = (
        usable_readings(temperature, first_year, last_year)
        .groupBy(year_of("obs_date").alias("year"), "station")
        .agg(F.max("value").alias("hi"), F.min("value").alias("lo"))
    )
    year = Window.partitionBy("year")
    both = F.array(
        F.struct(F.lit("max").alias("record"), F.col("hi").alias("temp"), F.max("hi").over(year).alias("best")),
        F.struct(F.lit("min").alias("record"), F.col("lo").alias("temp"), F.min("lo").over(year).alias("best")),
    )
    rows = per_station.select("year", "station", both.alias("both")).select("year", "station", F.inline("both"))
    return rows.filter(F.col("temp") == F.col("best")).select("year", "record", "station", "temp")


def approx_distinct(col: str, lg_config_k: int = SKETCH_LG_K) -> F.Column:
    """Estimated distinct count from a DataSketches HLL sketch.

    While a group holds few distinct values the sketch keeps their hashes
    exactly (list and set modes), so small counts come out exact; larger
    groups switch to 2^lg_config_k registers, whose relative standard error
    is about 1.04 / sqrt(2^lg_config_k) (0.4% at the default 16). Sketches
    merge map-side, so memory per group stays bounded however many rows it has.
    Measurements are sketched by their text form, which is the same exactly
    when the doubles are equal (the sketch takes integers, text or bytes).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col).cast("string"), lg_config_k)).cast("bigint")


def approx_yearly_reporting_stations(temperature: DataFrame, lg_config_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated number of distinct stations with a usable reading per year."""
    return (
        usable_readings(temperature)
        .groupBy(year_of("obs_date").alias("year"))
        .agg(approx_distinct("station", lg_config_k).alias("n_stations"))
    )


# ---------------------------------------------------------------- monthly reports


def _warm(temperature: DataFrame, first_year: int, last_year: int, threshold: float) -> DataFrame:
    r = above(usable_readings(temperature, first_year, last_year), threshold)
    return r.withColumns({"year": year_of("obs_date"), "month": month_of("obs_date")})


def monthly_warm_counts(temperature: DataFrame, first_year: int = 1950, last_year: int = 2014,
                        threshold: float = 10.0) -> DataFrame:
    """Number of readings strictly above the threshold per (year, month).

    A row counts once, or ``n_readings`` times where the table has that column.
    """
    n = F.sum("n_readings") if "n_readings" in temperature.columns else F.count(F.lit(1))
    return (
        _warm(temperature, first_year, last_year, threshold)
        .groupBy("year", "month")
        .agg(n.alias("n_readings"))
        .orderBy(F.desc("n_readings"), F.desc("year"), F.desc("month"))
    )


def monthly_warm_distinct(temperature: DataFrame, first_year: int = 1950, last_year: int = 2014,
                          threshold: float = 10.0) -> DataFrame:
    """Number of distinct values strictly above the threshold per (year, month).

    Spark plans the distinct count as two aggregations, the first keyed on
    (year, month, value), so a month with many readings is spread over tasks.
    """
    return (
        _warm(temperature, first_year, last_year, threshold)
        .groupBy("year", "month")
        .agg(F.count_distinct("value").alias("n_distinct"))
        .orderBy(F.desc("n_distinct"), F.desc("year"), F.desc("month"))
    )


def approx_monthly_warm_distinct(temperature: DataFrame, first_year: int = 1950, last_year: int = 2014,
                                 threshold: float = 10.0, lg_config_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct warm values per (year, month), one pass, bounded memory per group."""
    return (
        _warm(temperature, first_year, last_year, threshold)
        .groupBy("year", "month")
        .agg(approx_distinct("value", lg_config_k).alias("n_distinct"))
    )


def monthly_warm_value_set(temperature: DataFrame, first_year: int = 1950, last_year: int = 2014,
                           threshold: float = 10.0) -> DataFrame:
    """The distinct (year, month, value) among readings above the threshold."""
    return _warm(temperature, first_year, last_year, threshold).select("year", "month", "value").distinct()


def monthly_warm_station_counts(temperature: DataFrame, first_year: int = 1950, last_year: int = 2014,
                                threshold: float = 10.0) -> DataFrame:
    """Number of distinct stations with a reading above the threshold per (year, month)."""
    return (
        _warm(temperature, first_year, last_year, threshold)
        .groupBy("year", "month")
        .agg(F.count_distinct("station").alias("n_stations"))
    )


def monthly_midrange(temperature: DataFrame, first_year: int = 1960, last_year: int = 2014) -> DataFrame:
    """Monthly temperature as the mean over observed days of (daily max + daily min) / 2."""
    return (
        monthly_midranges(usable_readings(temperature, first_year, last_year))
        .select("year", "month", "station", F.col("midrange_temp").alias("avg_temp"))
        .orderBy(F.desc("year"), F.desc("month"), F.desc("station"))
    )


def monthly_mean(temperature: DataFrame, first_year: int = 1960, last_year: int = 2014) -> DataFrame:
    """Monthly temperature as the mean of all usable readings of a station-month."""
    return (
        monthly_means(usable_readings(temperature, first_year, last_year))
        .select("year", "month", "station", F.col("mean_temp").alias("avg_temp"))
        .orderBy(F.desc("avg_temp"), F.desc("year"), F.desc("month"), F.desc("station"))
    )


def monthly_definitions_compared(temperature: DataFrame, first_year: int = 1960, last_year: int = 2014) -> DataFrame:
    """Both monthly definitions side by side, computed from one daily aggregation."""
    day = (
        usable_readings(temperature, first_year, last_year)
        .groupBy("station", "obs_date")
        .agg(
            F.max("value").alias("hi"),
            F.min("value").alias("lo"),
            F.sum(exact_part("value")).alias("day_sum"),
            F.sum(large_part("value")).alias("day_large"),
            F.count("value").alias("day_n"),
        )
    )
    month = (
        day.withColumns({"year": year_of("obs_date"), "month": month_of("obs_date")})
        .groupBy("year", "month", "station")
        .agg(
            (exact_mean(F.col("hi") + F.col("lo")) / 2).alias("midrange_temp"),
            ((F.coalesce(F.sum("day_sum").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("day_large"), F.lit(0.0)))
             / F.sum("day_n")).alias("mean_temp"),
            F.count(F.lit(1)).alias("n_days"),
            F.sum("day_n").alias("n_readings"),
        )
    )
    return month.select(
        "year", "month", "station", "midrange_temp", "mean_temp",
        (F.col("mean_temp") - F.col("midrange_temp")).alias("difference"), "n_days", "n_readings",
    )


# ---------------------------------------------------------------- daily and station reports


def station_daily_extremes(temperature: DataFrame) -> DataFrame:
    return daily_extremes(usable_readings(temperature))


def daily_extremes_stacked(temperature: DataFrame, first_year: int = 1960, last_year: int = 2014) -> DataFrame:
    """Daily maximum and daily minimum of each station-day as two rows, from one aggregation."""
    days = daily_extremes(usable_readings(temperature, first_year, last_year))
    return days.select(year_of("obs_date").alias("year"), month_of("obs_date").alias("month"),
                       F.dayofmonth("obs_date").cast("bigint").alias("day"), "station",
                       F.explode(F.array("max_temp", "min_temp")).alias("temp"))


def station_daily_precipitation(precipitation: DataFrame) -> DataFrame:
    return daily_totals(usable_readings(precipitation))


def station_monthly_precipitation(precipitation: DataFrame) -> DataFrame:
    return monthly_totals(usable_readings(precipitation)).select("station", "year", "month", "monthly_precip")


def station_max_daily_precipitation(precipitation: DataFrame) -> DataFrame:
    """Largest daily total per station and its date (the latest date on ties)."""
    best = daily_totals(usable_readings(precipitation)).groupBy("station").agg(
        F.max(F.struct("daily_precip", "obs_date")).alias("best")
    )
    return best.select("station", F.col("best.daily_precip").alias("max_daily_precip"),
                       F.col("best.obs_date").alias("max_day"))


def station_alltime_max(temperature: DataFrame) -> DataFrame:
    return usable_readings(temperature).groupBy("station").agg(F.max("value").alias("max_temp"))


def warm_wet_metrics(temperature: DataFrame, precipitation: DataFrame, fill: float | None = None) -> DataFrame:
    """All-time maximum temperature and largest daily precipitation per station.

    Both sides are aggregated to one row per station before the full outer
    join, so the join only sees station-sized inputs. With ``fill`` a missing
    side is written as that value instead of NULL.
    """
    t = station_alltime_max(temperature)
    p = max_daily_total(usable_readings(precipitation))
    out = t.join(p, "station", "full").select("station", "max_temp", "max_daily_precip")
    if fill is not None:
        out = out.fillna(float(fill), subset=["max_temp", "max_daily_precip"])
    return out.orderBy(F.desc("station"))


def warm_wet_screen(temperature: DataFrame, precipitation: DataFrame,
                    temp_low: float = 25.0, temp_high: float = 30.0,
                    precip_low: float = 100.0, precip_high: float = 200.0) -> DataFrame:
    """Stations whose all-time maximum temperature and largest daily total lie in inclusive ranges."""
    t = station_alltime_max(temperature).filter(F.col("max_temp").between(temp_low, temp_high))
    p = max_daily_total(usable_readings(precipitation)).filter(
        F.col("max_daily_precip").between(precip_low, precip_high)
    )
    return t.join(p, "station").select("station", "max_temp", "max_daily_precip").orderBy(F.desc("station"))


def yearly_warm_wet_screen(temperature: DataFrame, precipitation: DataFrame,
                           temp_low: float = 25.0, temp_high: float = 30.0,
                           precip_low: float = 100.0, precip_high: float = 200.0) -> DataFrame:
    """The warm-and-wet rule applied to each calendar year separately."""
    t = (
        usable_readings(temperature)
        .groupBy(year_of("obs_date").alias("year"), "station")
        .agg(F.max("value").alias("max_temp"))
        .filter(F.col("max_temp").between(temp_low, temp_high))
    )
    p = max_daily_total(usable_readings(precipitation), keys=("year",)).filter(
        F.col("max_daily_precip").between(precip_low, precip_high)
    )
    return t.join(p, ["year", "station"]).select("year", "station", "max_temp", "max_daily_precip")


def station_yearly_coverage(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Usable readings and observed days per station, year and kind.

    Readings are first reduced to one row per (station, day, kind); the yearly
    counts are then sums and counts over those rows.
    """
    def per_day(df: DataFrame, kind: str) -> DataFrame:
        return usable_readings(df).groupBy("station", "obs_date").agg(F.count(F.lit(1)).alias("n")).withColumn(
            "kind", F.lit(kind)
        )

    days = per_day(temperature, "t").unionByName(per_day(precipitation, "p"))
    is_t, is_p = F.col("kind") == "t", F.col("kind") == "p"
    return (
        days.groupBy("station", year_of("obs_date").alias("year"))
        .agg(
            F.coalesce(F.sum(F.when(is_t, F.col("n"))), F.lit(0)).cast("bigint").alias("n_temperature"),
            F.coalesce(F.sum(F.when(is_p, F.col("n"))), F.lit(0)).cast("bigint").alias("n_precipitation"),
            F.count(F.when(is_t, 1)).alias("temperature_days"),
            F.count(F.when(is_p, 1)).alias("precipitation_days"),
        )
    )


def station_climate_summary(temperature: DataFrame, precipitation: DataFrame, catalog: DataFrame) -> DataFrame:
    """One profile row per station with a usable reading of either kind."""
    t = usable_readings(temperature).groupBy("station").agg(
        F.min("obs_date").alias("t_first"),
        F.max("obs_date").alias("t_last"),
        F.count("value").alias("n_temperature"),
        exact_mean("value").alias("mean_temp"),
        F.max("value").alias("max_temp"),
        F.min("value").alias("min_temp"),
    )
    p = daily_totals(usable_readings(precipitation)).groupBy("station").agg(
        F.min("obs_date").alias("p_first"),
        F.max("obs_date").alias("p_last"),
        F.max("daily_precip").alias("max_daily_precip"),
    )
    pos = station_positions(catalog).select("station", "lat", "lon")
    both = t.join(p, "station", "full")
    return both.join(bounded_broadcast(pos), "station", "left").select(
        "station",
        F.least("t_first", "p_first").alias("first_date"),
        F.greatest("t_last", "p_last").alias("last_date"),
        F.coalesce(F.col("n_temperature"), F.lit(0)).cast("bigint").alias("n_temperature"),
        "mean_temp",
        "max_temp",
        "min_temp",
        "max_daily_precip",
        "lat",
        "lon",
    )


# ---------------------------------------------------------------- regional reports


def regional_monthly_precipitation(precipitation: DataFrame, region_members: DataFrame, region: str,
                                   first_year: int = 1960, last_year: int = 2014) -> DataFrame:
    """Mean over a region's reporting members of their monthly totals.

    Readings are semi-joined to the member list (broadcast when proven
    small) before aggregating, so only members' readings are shuffled.
    """
    ids = bounded_broadcast(members(region_members, region).select("station"))
    r = usable_readings(precipitation, first_year, last_year).join(ids, "station", "left_semi")
    totals = monthly_totals(r)
    return (
        totals.groupBy("year", "month")
        .agg(exact_mean("monthly_precip").alias("avg_precip"))
        .orderBy(F.desc("year"), F.desc("month"))
    )


def all_regions_monthly_precipitation(precipitation: DataFrame, region_members: DataFrame,
                                      first_year: int = 1960, last_year: int = 2014,
                                      positions: DataFrame | None = None) -> DataFrame:
    """The regional monthly precipitation of every region in one job.

    Station-month totals are computed first and joined to the (region,
    station) list afterwards, so the join input is station-month sized. With
    ``positions``, ``n_located`` counts the reporting stations found there.
    """
    ids = bounded_broadcast(members(region_members).select("station").distinct())
    r = usable_readings(precipitation, first_year, last_year).join(ids, "station", "left_semi")
    totals = monthly_totals(r)
    counts = [F.count(F.lit(1)).alias("n_stations")]
    if positions is not None:
        located = bounded_broadcast(positions.select("station", F.lit(1).alias("located")))
        totals = totals.join(located, "station", "left")
        counts.append(F.count("located").alias("n_located"))
    return (
        totals.join(bounded_broadcast(members(region_members)), "station")
        .groupBy("region", "year", "month")
        .agg(exact_mean("monthly_precip").alias("avg_precip"), *counts)
    )


def regional_monthly_mean_temperature(temperature: DataFrame, region_members: DataFrame,
                                      first_year: int = 1960, last_year: int = 2014) -> DataFrame:
    """Unweighted mean over reporting members of their monthly mean temperatures."""
    ids = bounded_broadcast(members(region_members).select("station").distinct())
    r = usable_readings(temperature, first_year, last_year).join(ids, "station", "left_semi")
    means = monthly_means(r)
    return (
        means.join(bounded_broadcast(members(region_members)), "station")
        .groupBy("region", "year", "month")
        .agg(F.avg("mean_temp").alias("avg_temp"), F.count(F.lit(1)).alias("n_stations"))
    )


def regional_yearly_extremes(temperature: DataFrame, region_members: DataFrame,
                             first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    """Largest and smallest member value per (region, year), with reporting members."""
    ids = bounded_broadcast(members(region_members).select("station").distinct())
    r = usable_readings(temperature, first_year, last_year).join(ids, "station", "left_semi")
    per_station = r.groupBy("station", year_of("obs_date").alias("year")).agg(
        F.max("value").alias("hi"), F.min("value").alias("lo")
    )
    return (
        per_station.join(bounded_broadcast(members(region_members)), "station")
        .groupBy("region", "year")
        .agg(F.max("hi").alias("max_temp"), F.min("lo").alias("min_temp"), F.count(F.lit(1)).alias("n_stations"))
    )



def hashed_reading_sample(temperature: DataFrame) -> DataFrame:
    """The reproducible one-in-ten sample of reading rows, all five columns unchanged.

    The rule reads only station, date and time, so repeated rows are kept or
    dropped together and the sample of a union is the union of the samples.
    """
    return temperature.select("station", "obs_date", "obs_time", "value", "quality").filter(hashed_sample())


def monthly_anomalies(temperature: DataFrame, baseline_first: int = 1961, baseline_last: int = 1990,
                      first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Monthly mean temperature of each station-month against the station's
    mean for that calendar month over a baseline period.

    ``baseline_temp`` is the unweighted mean of the station's monthly means of
    that calendar month in the baseline years (each year once, however many
    readings it has); ``anomaly`` is ``avg_temp - baseline_temp``. Station-
    months whose station has no baseline for that calendar month are left
    out. Readings are aggregated once; the baseline is a window over the
    monthly means, one row per year of a station's calendar month.
    """
    means = monthly_means(usable_readings(temperature, first_year, last_year))
    month = Window.partitionBy("station", "month")
    base = F.when(F.col("year").between(baseline_first, baseline_last), F.col("mean_temp"))
    both = means.withColumns({"baseline_temp": F.avg(base).over(month), "baseline_years": F.count(base).over(month)})
    return both.filter(F.col("baseline_years") > 0).select(
        "station", "year", "month", F.col("mean_temp").alias("avg_temp"), "baseline_temp", "baseline_years",
        (F.col("mean_temp") - F.col("baseline_temp")).alias("anomaly"),
    )


def frost_days(temperature: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Per station and year: days observed, frost days (daily minimum below
    0 degrees) and ice days (daily maximum below 0 degrees)."""
    days = daily_extremes(usable_readings(temperature, first_year, last_year))
    return days.groupBy("station", year_of("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("observed_days"),
        F.count(F.when(F.col("min_temp") < 0, 1)).alias("frost_days"),
        F.count(F.when(F.col("max_temp") < 0, 1)).alias("ice_days"),
    )


def complete_years(temperature: DataFrame) -> DataFrame:
    """Yearly means (station, year, mean_temp) of the years with a usable reading in all twelve months,
    the unweighted mean of the monthly means."""
    return monthly_means(usable_readings(temperature)).groupBy("station", "year").agg(
        F.avg("mean_temp").alias("mean_temp"), F.count(F.lit(1)).alias("months")).filter("months = 12").drop("months")


def temperature_trends(temperature: DataFrame, min_years: int = 10) -> DataFrame:
    """Linear trend of each station's yearly mean temperature, in degrees per decade.

    A year counts when all twelve months have a usable reading; its mean is
    the unweighted mean of the twelve monthly means. Stations with fewer than
    ``min_years`` such years (never below 2) are left out.
    """
    trend = complete_years(temperature).groupBy("station").agg(
        F.count(F.lit(1)).alias("n_years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        (F.regr_slope("mean_temp", "year") * 10).alias("trend_per_decade"))
    return trend.filter(F.col("n_years") >= max(2, min_years))


def dry_spells(precipitation: DataFrame, dry_below: float = 1.0, min_days: int = 5) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with a total below ``dry_below`` mm.

    A day without a usable reading ends a run. Days of one run share the
    difference between their date and their rank among the station's dry days.
    """
    days = daily_totals(usable_readings(precipitation)).filter(F.col("daily_precip") < dry_below)
    rank = F.row_number().over(Window.partitionBy("station").orderBy("obs_date"))
    runs = days.select("station", "obs_date", F.date_sub("obs_date", rank).alias("run")).groupBy("station", "run").agg(
        F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day"), F.count(F.lit(1)).alias("n_days"))
    return runs.filter(F.col("n_days") >= min_days).drop("run")


def summary_by_level(temperature: DataFrame, region_members: DataFrame, first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    """Temperature figures of every station-year, station, region-year, region, year and of the whole network.

    Readings are reduced once, to one row per station and year; all levels
    are grouping sets over those rows. Stations that no region lists have
    region NULL; one that several list counts in each, and once in ``year`` and ``all``.
    """
    years = usable_readings(temperature, first_year, last_year).groupBy("station", year_of("obs_date").alias("year")).agg(
        F.count("value").alias("n"), F.sum(exact_part("value")).alias("exact"), F.sum(large_part("value")).alias("large"),
        F.max("value").alias("hi"), F.min("value").alias("lo"))

    def levels(rows: DataFrame, sets: dict[str, tuple[str, ...]]) -> DataFrame:
        keys = ["region", "station", "year"]
        total = F.coalesce(F.sum("exact").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("large"), F.lit(0.0))
        marks = {sum(1 << (2 - i) for i, k in enumerate(keys) if k not in used): level for level, used in sets.items()}
        level = F.coalesce(*(F.when(F.grouping_id() == mark, name) for mark, name in marks.items()))
        return (rows.withColumn("id", F.col("station")).groupingSets([[F.col(k) for k in used] for used in sets.values()], *keys)
                .agg(level.alias("level"), F.count_distinct("id").alias("n_stations"), F.sum("n").alias("n_readings"),
                     (total / F.sum("n")).alias("mean_temp"), F.max("hi").alias("max_temp"), F.min("lo").alias("min_temp"))
                .where("n_readings > 0")
                .select("level", *keys, "n_stations", "n_readings", "mean_temp", "max_temp", "min_temp"))

    listed = years.join(bounded_broadcast(members(region_members)), "station", "left")
    return levels(listed, {"station-year": ("region", "station", "year"), "station": ("region", "station"),
                           "region-year": ("region", "year"), "region": ("region",)}).unionByName(
        levels(years.withColumn("region", F.lit(None).cast("string")), {"year": ("year",), "all": ()}))


def rain_return_levels(precipitation: DataFrame, min_years: int = 20, periods: tuple[int, ...] = (10, 50, 100)) -> DataFrame:
    """Daily rainfall that each station exceeds once in 10, 50 and 100 years on average.

    A generalized extreme value distribution is fitted by L-moments to the
    yearly maxima of the daily totals, of years with a total in every month.
    Stations with fewer than ``min_years`` such years (never below 3), or with
    equal maxima only, are left out.
    """
    days = daily_totals(usable_readings(precipitation))
    years = (days.groupBy("station", year_of("obs_date").alias("year")).agg(
        F.max("daily_precip").alias("x"), F.count_distinct(F.month("obs_date")).alias("months")).where("months = 12"))
    rank = F.row_number().over(Window.partitionBy("station").orderBy("x")) - 1
    fit = years.withColumn("i", rank.cast("double")).groupBy("station").agg(
        F.count("x").alias("n_years"), F.min("x").alias("lo"), F.max("x").alias("hi"), F.avg("x").alias("b0"),
        F.avg(F.col("x") * F.col("i")).alias("s1"), F.avg(F.col("x") * F.col("i") * (F.col("i") - 1)).alias("s2"))
    fit = fit.where((F.col("n_years") >= max(3, min_years)) & (F.col("lo") < F.col("hi")))
    for name, value in {
        "b1": "s1 / (n_years - 1)", "b2": "s2 / ((n_years - 1) * (n_years - 2))", "l": "2 * b1 - b0",
        "c": "2 / (3 + (6 * b2 - 6 * b1 + b0) / l) - ln(2) / ln(3)", "k": "7.859D * c + 2.9554D * c * c",
    }.items():
        fit = fit.withColumn(name, F.expr(value))
    k, flat = F.col("k"), F.abs("k") < 1e-9  # at k = 0 the limits hold
    fit = fit.withColumn("g", gamma(1 + k))
    fit = fit.withColumn("a", F.when(flat, F.col("l") / math.log(2)).otherwise(F.col("l") * k / ((1 - F.pow(F.lit(2.0), -k)) * F.col("g"))))
    fit = fit.withColumn("m", F.col("b0") - F.col("a") * F.when(flat, F.lit(EULER)).otherwise((1 - F.col("g")) / k))
    levels = []
    for years_apart in periods:
        y = -math.log(1 - 1 / years_apart)
        step = F.when(flat, F.lit(-math.log(y))).otherwise((1 - F.pow(F.lit(y), k)) / k)
        levels.append((F.col("m") + F.col("a") * step).alias(f"level_{years_apart}"))
    return fit.select("station", "n_years", *levels)


def month_sketches(temperature: DataFrame) -> DataFrame:
    """Number of finite readings and a mergeable quantile sketch of every station-month."""
    finite = usable_readings(temperature).where(F.abs("value") < float("inf"))
    return finite.groupBy("station", year_of("obs_date").alias("year"), month_of("obs_date").alias("month")).agg(
        F.count("value").alias("n_readings"), F.kll_sketch_agg_double("value", F.lit(QUANTILE_K)).alias("sketch"))


def regional_percentiles(sketches: DataFrame, region_members: DataFrame, first_year: int = 1960, last_year: int = 2014,
                         percents: tuple[int, ...] = (5, 50, 95)) -> DataFrame:
    """Percentiles of the members' temperatures per region and calendar month, from station-month sketches alone.

    Ranks are off by less than one percent of the readings, as good as always.
    """
    rows = sketches.where(F.col("year").between(first_year, last_year)).join(bounded_broadcast(members(region_members)), "station")
    merged = rows.groupBy("region", "month").agg(F.sum("n_readings").alias("n_readings"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("region", "month", "n_readings",
                         *(F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p:02}") for p in percents))
