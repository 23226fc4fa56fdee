"""Data-quality and catalog jobs: repeated and conflicting readings, orphans,
region list checks and clean station positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import quality as Q
from meteoflow.operators.stations import station_positions
from meteoflow.session import fresh_work_dir
from meteoflow.sources import tables as T
from meteoflow.sources.store import write_table


def repeated_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stored more than once, identical in every column, with their copies."""
    return Q.repeated_readings(T.temperature(spark, data_dir), T.precipitation(spark, data_dir))


def conflicting_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots holding two or more different usable values."""
    return Q.conflicting_slots(T.temperature(spark, data_dir), T.precipitation(spark, data_dir))


def deduplicate_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both histories with exact repeated rows collapsed to one."""
    return Q.deduplicated(T.temperature(spark, data_dir), T.precipitation(spark, data_dir))


def run_deduplicate_reading_history(spark: SparkSession, data_dir: str, output_root: str) -> int:
    """Write the de-duplicated history as the next version of a table
    (atomic replacement); returns the version written."""
    return write_table(deduplicate_reading_history(spark, data_dir), output_root)


def orphan_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids found in readings but not in the catalog, with reading counts."""
    return Q.orphan_stations(T.temperature(spark, data_dir), T.precipitation(spark, data_dir),
                             T.catalog(spark, data_dir))


def region_membership_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of the region member lists."""
    return Q.membership_check(T.region_members(spark, data_dir), T.catalog(spark, data_dir),
                              T.temperature(spark, data_dir), T.precipitation(spark, data_dir))


def clean_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogued station with its position or a conflict mark."""
    return station_positions(T.catalog(spark, data_dir))


def temperature_spike_quarantine(spark: SparkSession, data_dir: str, factor: float = 3.0,
                                 output_root: str | None = None) -> DataFrame:
    """Implausible temperatures with the range their station and calendar month allows.

    All other readings, unusable ones included, are written as the next
    version of the table at ``output_root`` (a new work folder by default).
    """
    rows = Q.with_spike_bounds(T.temperature(spark, data_dir), factor)
    write_table(rows.filter(~F.col("spike")).select(*Q.READING_COLUMNS),
                output_root or fresh_work_dir(spark, "plausible-readings"))
    return rows.filter("spike").drop("spike")
