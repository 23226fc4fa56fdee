"""Declared schemas and loaders for the stored tables.

Every loader reads Parquet with a declared schema, so a file whose columns
drift fails loudly instead of being re-inferred, and Spark prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteoflow.session import small_shuffles, small_tasks

READING_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("obs_time", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("quality", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("measure_height", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("readings_from", T.TimestampType()),
        T.StructField("readings_to", T.TimestampType()),
        T.StructField("elevation", T.DoubleType()),
    ]
)

REGION_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("station_label", T.StringType()),
    ]
)

TARGET_SCHEMA = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("target_lat", T.DoubleType()),
        T.StructField("target_lon", T.DoubleType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("target_time", T.StringType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "temperature_readings": READING_SCHEMA,
    "precipitation_readings": READING_SCHEMA,
    "station_catalog": CATALOG_SCHEMA,
    "region_members": REGION_SCHEMA,
    "forecast_targets": TARGET_SCHEMA,
    "landing_lines": LANDING_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema, in tasks of bounded size."""
    small_tasks(spark)
    path = table_path(data_dir, name)
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    small_shuffles(spark, path)
    return table


def temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "temperature_readings")


def precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "precipitation_readings")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_catalog")


def region_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_members")


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_targets")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")
