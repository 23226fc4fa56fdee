"""Climate report jobs: each takes a session and the folder holding the tables.

The DataFrame logic lives in :mod:`meteoflow.operators.climate`; these
functions load the stored tables with their declared schemas and pass the
job parameters, whose defaults are the standard report settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import climate as C
from meteoflow.operators import network as N
from meteoflow.sources import tables as T
from meteoflow.sources.store import stored

# Region used by the regional report when none is given.
DEFAULT_REGION = "Dalsholm"


def readings_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings with calendar year, month and day added."""
    return C.readings_with_calendar(T.temperature(spark, data_dir))


def readings_season_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings with the sine and cosine of their day of the year."""
    return C.readings_season_cycle(T.temperature(spark, data_dir))


def readings_clock_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings with the sine and cosine of their time of day."""
    return C.readings_clock_cycle(T.temperature(spark, data_dir))


def hashed_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-in-ten sample of temperature readings, the same on every run and engine."""
    return C.hashed_reading_sample(T.temperature(spark, data_dir))


def yearly_temperature_extremes(spark: SparkSession, data_dir: str, first_year: int = 1950,
                                last_year: int = 2014) -> DataFrame:
    """Highest and lowest temperature of each year over all stations."""
    return C.yearly_extremes(T.temperature(spark, data_dir), first_year, last_year)


def station_yearly_min_temperature(spark: SparkSession, data_dir: str, first_year: int = 1950,
                                   last_year: int = 2014) -> DataFrame:
    """Lowest temperature of every station in every year."""
    return C.station_yearly_min(T.temperature(spark, data_dir), first_year, last_year)


def station_yearly_max_temperature(spark: SparkSession, data_dir: str, first_year: int = 1950,
                                   last_year: int = 2014) -> DataFrame:
    """Highest temperature of every station in every year."""
    return C.station_yearly_max(T.temperature(spark, data_dir), first_year, last_year)


def yearly_record_stations(spark: SparkSession, data_dir: str, first_year: int = 1950,
                           last_year: int = 2014) -> DataFrame:
    """The station or stations holding each year's highest and lowest temperature."""
    return C.yearly_record_stations(T.temperature(spark, data_dir), first_year, last_year)


def monthly_warm_reading_counts(spark: SparkSession, data_dir: str, first_year: int = 1950,
                                last_year: int = 2014, threshold: float = 10.0) -> DataFrame:
    """Readings above a threshold per month, over all stations."""
    return C.monthly_warm_counts(T.temperature(spark, data_dir), first_year, last_year, threshold)


def monthly_warm_distinct_temperatures(spark: SparkSession, data_dir: str, first_year: int = 1950,
                                       last_year: int = 2014, threshold: float = 10.0) -> DataFrame:
    """Distinct temperature values above a threshold per month."""
    return C.monthly_warm_distinct(T.temperature(spark, data_dir), first_year, last_year, threshold)


def approx_monthly_warm_distinct_temperatures(spark: SparkSession, data_dir: str, first_year: int = 1950,
                                              last_year: int = 2014, threshold: float = 10.0) -> DataFrame:
    """Estimated distinct temperature values above a threshold per month."""
    return C.approx_monthly_warm_distinct(T.temperature(spark, data_dir), first_year, last_year, threshold)


def approx_yearly_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of reporting stations per year."""
    return C.approx_yearly_reporting_stations(T.temperature(spark, data_dir))


def monthly_warm_value_set(spark: SparkSession, data_dir: str, first_year: int = 1950, last_year: int = 2014,
                           threshold: float = 10.0) -> DataFrame:
    """Distinct temperature values above a threshold seen in each month."""
    return C.monthly_warm_value_set(T.temperature(spark, data_dir), first_year, last_year, threshold)


def monthly_warm_station_counts(spark: SparkSession, data_dir: str, first_year: int = 1950,
                                last_year: int = 2014, threshold: float = 10.0) -> DataFrame:
    """Distinct stations with a reading above a threshold in each month."""
    return C.monthly_warm_station_counts(T.temperature(spark, data_dir), first_year, last_year, threshold)


def monthly_midrange_temperature(spark: SparkSession, data_dir: str, first_year: int = 1960,
                                 last_year: int = 2014) -> DataFrame:
    """Monthly temperature per station from daily maxima and minima."""
    return C.monthly_midrange(T.temperature(spark, data_dir), first_year, last_year)


def monthly_mean_temperature(spark: SparkSession, data_dir: str, first_year: int = 1960,
                             last_year: int = 2014) -> DataFrame:
    """Monthly mean of all readings per station."""
    return C.monthly_mean(T.temperature(spark, data_dir), first_year, last_year)


def monthly_temperature_definitions_compared(spark: SparkSession, data_dir: str, first_year: int = 1960,
                                             last_year: int = 2014) -> DataFrame:
    """Both monthly temperature definitions side by side."""
    return C.monthly_definitions_compared(T.temperature(spark, data_dir), first_year, last_year)


def station_daily_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest temperature of each station-day."""
    return C.station_daily_extremes(T.temperature(spark, data_dir))


def daily_extremes_stacked(spark: SparkSession, data_dir: str, first_year: int = 1960,
                           last_year: int = 2014) -> DataFrame:
    """Daily maximum and minimum stacked as two rows per station-day."""
    return C.daily_extremes_stacked(T.temperature(spark, data_dir), first_year, last_year)


def station_daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total precipitation of each station-day."""
    return C.station_daily_precipitation(T.precipitation(spark, data_dir))


def station_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total precipitation of each station-month."""
    return C.station_monthly_precipitation(T.precipitation(spark, data_dir))


def station_max_daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest daily precipitation total of each station and its date."""
    return C.station_max_daily_precipitation(T.precipitation(spark, data_dir))


def station_alltime_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest temperature ever recorded at each station."""
    return C.station_alltime_max(T.temperature(spark, data_dir))


def warm_wet_station_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station all-time maximum temperature and largest daily precipitation, missing sides NULL."""
    return C.warm_wet_metrics(T.temperature(spark, data_dir), T.precipitation(spark, data_dir))


def warm_wet_station_metrics_zero_fill(spark: SparkSession, data_dir: str, fill: float = 0.0) -> DataFrame:
    """As :func:`warm_wet_station_metrics` with a missing side written as ``fill``."""
    return C.warm_wet_metrics(T.temperature(spark, data_dir), T.precipitation(spark, data_dir), fill=fill)


def warm_wet_station_screen(spark: SparkSession, data_dir: str, temp_low: float = 25.0, temp_high: float = 30.0,
                            precip_low: float = 100.0, precip_high: float = 200.0) -> DataFrame:
    """Stations whose maximum temperature and largest daily precipitation fall in ranges."""
    return C.warm_wet_screen(T.temperature(spark, data_dir), T.precipitation(spark, data_dir),
                             temp_low, temp_high, precip_low, precip_high)


def yearly_warm_wet_screen(spark: SparkSession, data_dir: str, temp_low: float = 25.0, temp_high: float = 30.0,
                           precip_low: float = 100.0, precip_high: float = 200.0) -> DataFrame:
    """The warm-and-wet screen per calendar year."""
    return C.yearly_warm_wet_screen(T.temperature(spark, data_dir), T.precipitation(spark, data_dir),
                                    temp_low, temp_high, precip_low, precip_high)


def station_yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable readings and observed days per station-year of both kinds."""
    return C.station_yearly_coverage(T.temperature(spark, data_dir), T.precipitation(spark, data_dir))


def station_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per station."""
    return C.station_climate_summary(T.temperature(spark, data_dir), T.precipitation(spark, data_dir),
                                     T.catalog(spark, data_dir))


def regional_monthly_precipitation(spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION,
                                   first_year: int = 1960, last_year: int = 2014) -> DataFrame:
    """Average monthly precipitation of one region's reporting stations."""
    return C.regional_monthly_precipitation(T.precipitation(spark, data_dir), T.region_members(spark, data_dir),
                                            region, first_year, last_year)


def all_regions_monthly_precipitation(spark: SparkSession, data_dir: str, first_year: int = 1960,
                                      last_year: int = 2014) -> DataFrame:
    """Regional monthly precipitation for every region at once."""
    return C.all_regions_monthly_precipitation(T.precipitation(spark, data_dir), T.region_members(spark, data_dir),
                                               first_year, last_year)


def regional_monthly_mean_temperature(spark: SparkSession, data_dir: str, first_year: int = 1960,
                                      last_year: int = 2014) -> DataFrame:
    """Average monthly temperature of every region."""
    return C.regional_monthly_mean_temperature(T.temperature(spark, data_dir), T.region_members(spark, data_dir),
                                               first_year, last_year)


def regional_yearly_temperature_extremes(spark: SparkSession, data_dir: str, first_year: int = 1950,
                                         last_year: int = 2014) -> DataFrame:
    """Yearly highest and lowest temperature within each region."""
    return C.regional_yearly_extremes(T.temperature(spark, data_dir), T.region_members(spark, data_dir),
                                      first_year, last_year)


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str, baseline_first: int = 1961,
                                  baseline_last: int = 1990) -> DataFrame:
    """Station-month mean temperatures against the station's 1961-1990 mean of that calendar month."""
    return C.monthly_anomalies(T.temperature(spark, data_dir), baseline_first, baseline_last)


def station_frost_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed, frost and ice days per station and year."""
    return C.frost_days(T.temperature(spark, data_dir))


def station_temperature_trends(spark: SparkSession, data_dir: str, min_years: int = 10) -> DataFrame:
    """How fast each station is warming or cooling, in degrees per decade."""
    return C.temperature_trends(T.temperature(spark, data_dir), min_years)


def station_dry_spells(spark: SparkSession, data_dir: str, dry_below: float = 1.0, min_days: int = 5) -> DataFrame:
    """Unbroken runs of dry days at each station."""
    return C.dry_spells(T.precipitation(spark, data_dir), dry_below, min_days)


def temperature_summary_by_level(spark: SparkSession, data_dir: str, first_year: int = 1950, last_year: int = 2014) -> DataFrame:
    """Temperature figures at every level, from a station's year up to the whole network."""
    return C.summary_by_level(T.temperature(spark, data_dir), T.region_members(spark, data_dir), first_year, last_year)


def rainfall_return_levels(spark: SparkSession, data_dir: str, min_years: int = 20) -> DataFrame:
    """Daily rainfall that each station exceeds once in 10, 50 and 100 years on average."""
    return C.rain_return_levels(T.precipitation(spark, data_dir), min_years)


def station_record_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year in which each station's temperatures shift most against its neighbours'."""
    return N.record_breaks(T.temperature(spark, data_dir), T.catalog(spark, data_dir))


def gap_filled_daily_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperatures of every station without holes, written as a table and read back."""
    return stored(N.gap_filled_days(T.temperature(spark, data_dir), T.catalog(spark, data_dir)), "gap-filled-days")
