"""Backtest errors with known answers, and forecasts from deliveries."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from compare import diff_rows, spark_rows
from meteoflow.plans import forecasts


def test_next_day_forecast_is_the_same_after_a_restart(spark, small_dir, scratch):
    first = spark_rows(forecasts.next_day_station_forecast(spark, small_dir, f"{scratch}/work"))
    again = spark_rows(forecasts.next_day_station_forecast(spark, small_dir, f"{scratch}/work"))
    assert first and len(first) % 11 == 0
    assert diff_rows(first, again, rel=1e-7) is None


def test_seasonal_readings_are_shuffled_once(spark, small_dir):
    """Both sums by station and clock time work on readings dealt out by these two."""
    plan = forecasts.kernel_forecast_leave_station_out(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\((.*)\), (\w+)", plan)
    by_time = [keys for keys, _ in dealt if "tsec#" in keys]
    assert len(by_time) == 1 and re.match(r"station#\d+, tsec#\d+, \d+$", by_time[0])
    assert not any(keys.startswith("station#") for keys, why in dealt if why == "REPARTITION_BY_NUM")


def test_history_pairs_need_no_shuffle_when_many_tasks_scan(spark, small_dir):
    """Only a table that few tasks scan is spread before each reading is paired with the targets."""
    def plan(session) -> str:
        return forecasts.target_history_weights(session, small_dir)._jdf.queryExecution().executedPlan().toString()

    many = spark.newSession()
    many.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    many.conf.set("spark.sql.files.openCostInBytes", "1")
    assert "RoundRobinPartitioning" in plan(spark)
    assert "RoundRobinPartitioning" not in plan(many)
