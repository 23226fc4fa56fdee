"""Deliveries whose lines land in several files or runs are neither cut short nor counted twice."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from meteoflow.functions.columns import exact_mean, exact_sum
from meteoflow.plans import deliveries
from meteoflow.sources.store import read_log

AT = dt.datetime(2016, 3, 2, 6)
NAME = "temperature-readings_20160302_1.csv"
LINES = "file_name string, line_no bigint, line string, received_at timestamp"


def lines(spark, *numbers: int):
    """Made-up lines of one delivery; number 3 has a value that is no number."""
    return spark.createDataFrame(
        [(NAME, n, f"8540;2016-03-01;0{n}:00:00;{'abc' if n == 3 else n};G", AT) for n in numbers], LINES)


def test_lines_that_land_after_a_merge(spark, scratch):
    history = spark.createDataFrame([("1", dt.date(2016, 3, 1), "00:00:00", 5.0, "G")],
                                    "station string, obs_date date, obs_time string, value double, quality string")
    history.write.parquet(f"{scratch}/history")
    for now in (lines(spark, 1, 3), lines(spark, 1, 2, 3, 4), lines(spark, 1, 2, 3, 4)):
        deliveries.run_merge_deliveries(spark, now, f"{scratch}/history", "temperature", f"{scratch}/work")
    assert deliveries.read_merged_history(spark, f"{scratch}/work").count() == 4
    assert read_log(spark, f"{scratch}/work/quarantine", deliveries.QUARANTINE_LOG_SCHEMA).count() == 1


def test_large_values_do_not_stop_sums(spark):
    values = spark.createDataFrame([(1234567890123.5,), (0.5,)], "value double")
    assert values.agg(exact_sum(F.col("value")), exact_mean(F.col("value"))).first() == (1234567890124.0, 617283945062.0)
