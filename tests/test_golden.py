"""Reports and forecasts on small invented inputs with hand-checked results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import golden
from meteoflow.functions.columns import cyclic_chord
from meteoflow.operators import climate as C


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return golden.load(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_yearly_extremes_drop_years_outside_range(tables):
    t = tables[0]
    got = rows(C.yearly_extremes(t))
    assert got == [(2014, 30.0, 30.0), (2013, 24.0, -15.0), (1959, 10.1, 10.1), (1950, 10.0, 10.0),
                   (1960, -8.0, -8.0)]


def test_station_yearly_min_has_every_station_year(tables):
    got = set(rows(C.station_yearly_min(tables[0])))
    assert got == {(1950, "9", 10.0), (1959, "9", 10.1), (1960, "9", -8.0), (2013, "9", 12.0),
                   (2013, "10", 3.0), (2013, "30", -15.0), (2014, "10", 30.0), (2014, "20", 30.0)}


def test_station_yearly_max_orders_ties_by_station_text(tables):
    got = rows(C.station_yearly_max(tables[0]))
    assert got[:2] == [(2014, "20", 30.0), (2014, "10", 30.0)]
    assert set(got) == {(1950, "9", 10.0), (1959, "9", 10.1), (1960, "9", -8.0), (2013, "9", 24.0),
                        (2013, "10", 20.0), (2013, "30", -15.0), (2014, "10", 30.0), (2014, "20", 30.0)}


def test_warm_counts_threshold_is_strict_and_quality_ignored(tables):
    assert set(rows(C.monthly_warm_counts(tables[0]))) == {(1959, 7, 1), (2013, 7, 5), (2014, 7, 2)}


def test_warm_distinct_counts_values_not_stations(tables):
    assert set(rows(C.monthly_warm_distinct(tables[0]))) == {(1959, 7, 1), (2013, 7, 3), (2014, 7, 1)}


def test_midrange_is_mean_of_daily_midpoints(tables):
    got = set(rows(C.monthly_midrange(tables[0])))
    assert got == {(1960, 12, "9", -8.0), (2013, 1, "30", -15.0), (2013, 7, "9", 19.0), (2013, 7, "10", 20.0),
                   (2013, 11, "10", 3.0), (2014, 7, "10", 30.0), (2014, 7, "20", 30.0)}
    order = rows(C.monthly_midrange(tables[0]))
    assert [r[:3] for r in order][:3] == [(2014, 7, "20"), (2014, 7, "10"), (2013, 11, "10")]


def test_mean_is_mean_of_all_readings(tables):
    got = set(rows(C.monthly_mean(tables[0])))
    assert (2013, 7, "9", 17.0) in got and len(got) == 7


def test_warm_wet_screen_bounds_inclusive_and_text_order(tables):
    t, p = tables[0], tables[1]
    assert rows(C.warm_wet_screen(t, p)) == [("9", 25.0, 100.0), ("10", 30.0, 200.0)]


def test_warm_wet_screen_upper_rain_bound(spark, tables):
    t, p = tables[0], tables[1]
    extra = spark.createDataFrame([("10", dt.date(2014, 7, 1), "18:00:00", 0.1, "G")], p.schema)
    assert rows(C.warm_wet_screen(t, p.unionByName(extra))) == [("9", 25.0, 100.0)]


def test_warm_wet_metrics_null_and_zero_fill(tables):
    t, p = tables[0], tables[1]
    assert set(rows(C.warm_wet_metrics(t, p))) == {
        ("9", 25.0, 100.0), ("10", 30.0, 200.0), ("20", 30.1, 150.0), ("30", -15.0, None), ("40", None, 120.0)}
    filled = set(rows(C.warm_wet_metrics(t, p, fill=0.0)))
    assert ("30", -15.0, 0.0) in filled and ("40", 0.0, 120.0) in filled


def test_regional_precipitation_counts_reporting_members_once(tables):
    p, reg = tables[1], tables[3]
    assert set(rows(C.regional_monthly_precipitation(p, reg, "Golden"))) == {(1960, 1, 0.0), (2014, 7, 105.0)}
    assert rows(C.regional_monthly_precipitation(p, reg, "Nowhere")) == []


def test_stacked_extremes_keep_duplicates(tables):
    got = C.daily_extremes_stacked(tables[0], None, None)
    assert got.count() == 24
    assert got.filter((F.col("station") == "30")).count() == 2


def test_season_distance_wraps_leap_year_end(spark):
    df = spark.createDataFrame([(dt.date(1960, 12, 31), dt.date(1960, 1, 1))], "a date, b date")
    chord = df.select(cyclic_chord(F.dayofyear("a") - F.dayofyear("b"), 365.0).alias("c")).first()["c"]
    assert chord == pytest.approx(0.0, abs=1e-9)
