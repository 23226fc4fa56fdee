"""Laws of the reports and forecasts, checked on generated small tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteoflow.operators import climate as C
from meteoflow.operators.readings import daily_totals

READING = "station string, obs_date date, obs_time string, value double, quality string"
TARGET = "target_id bigint, target_lat double, target_lon double, target_date date, target_time string"

stations = st.sampled_from(["1", "2", "10", "8540"])
dates = st.dates(min_value=dt.date(1949, 12, 25), max_value=dt.date(2015, 1, 5))
times = st.sampled_from(["00:00:00", "06:00:00", "12:00:00", "18:30:15", "23:59:59"])
values = st.one_of(
    st.integers(min_value=-300, max_value=400).map(lambda v: v / 10.0),
    st.just(float("nan")),
    st.none(),
)
readings = st.lists(st.tuples(stations, dates, times, values, st.sampled_from(["G", "Y", "G ", None])),
                    min_size=1, max_size=40)
FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def catalog(spark):
    rows = [("1", 58.0, 15.0), ("2", 60.0, 17.0), ("10", 65.5, 21.0), ("8540", 58.4, 14.8)]
    return spark.createDataFrame([(s, None, None, la, lo, None, None, None) for s, la, lo in rows],
                                 "station string, station_name string, measure_height double, lat double, lon double,"
                                 " readings_from timestamp, readings_to timestamp, elevation double")


@FAST
@given(rows=readings)
def test_distinct_counts_never_exceed_reading_counts(spark, rows):
    t = spark.createDataFrame(rows, READING)
    counts = {(r[0], r[1]): r[2] for r in C.monthly_warm_counts(t).collect()}
    distinct = {(r[0], r[1]): r[2] for r in C.monthly_warm_distinct(t).collect()}
    assert counts.keys() == distinct.keys()
    assert all(distinct[k] <= counts[k] for k in counts)


@FAST
@given(rows=readings)
def test_yearly_maximum_is_largest_station_maximum(spark, rows):
    t = spark.createDataFrame(rows, READING)
    yearly = {r["year"]: r["max_temp"] for r in C.yearly_extremes(t).collect()}
    best: dict = {}
    for r in C.station_yearly_max(t).collect():
        best[r["year"]] = max(best.get(r["year"], r["max_temp"]), r["max_temp"])
    assert yearly == best


@FAST
@given(rows=readings)
def test_exact_sums_do_not_depend_on_partitioning(spark, rows):
    t = spark.createDataFrame(rows, READING)
    one = sorted(tuple(r) for r in daily_totals(t.filter(~F.isnan("value"))).collect())
    many = sorted(tuple(r) for r in daily_totals(t.repartition(7).filter(~F.isnan("value"))).collect())
    assert one == many


def test_hashed_sample_of_a_union_is_the_union_of_samples(spark, small_dir):
    from meteoflow.functions.columns import hashed_sample
    from meteoflow.sources import tables as T

    t = T.temperature(spark, small_dir)
    a, b = t.filter(F.col("obs_date") < dt.date(1990, 1, 1)), t.filter(F.col("obs_date") >= dt.date(1990, 1, 1))
    whole = t.filter(hashed_sample()).count()
    assert whole == a.filter(hashed_sample()).count() + b.filter(hashed_sample()).count()
    assert 0.05 < whole / t.count() < 0.15
