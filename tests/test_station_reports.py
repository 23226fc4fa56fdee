"""Station reports on a few readings made up for the tests, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from meteoflow.operators import climate as C
from meteoflow.operators.quality import with_spike_bounds
from meteoflow.sources.tables import CATALOG_SCHEMA, READING_SCHEMA

NAN = float("nan")


def readings(spark, rows):
    """Readings from (station, day, value), each an hour after the one before."""
    return spark.createDataFrame([(s, dt.date.fromisoformat(d), f"{i % 24:02}:00:00", v, "G") for i, (s, d, v) in enumerate(rows)], READING_SCHEMA)


def found(df):
    return sorted(map(tuple, df.collect()))


def test_frost_and_ice_days(spark):
    r = readings(spark, [("1", "2000-01-01", -3.0), ("1", "2000-01-01", 2.0), ("1", "2000-01-02", -3.0), ("1", "2000-01-02", -0.1),
                         ("1", "2000-01-03", 0.0), ("1", "2000-01-04", None), ("1", "2000-01-05", NAN), ("1", "2001-01-01", -1.0)])
    assert found(C.frost_days(r)) == [("1", 2000, 3, 2, 1), ("1", 2001, 1, 1, 1)]


def test_dry_spells_end_with_rain_and_gaps(spark):
    days = {1: 0.0, 2: 0.4, 3: 0.9, 4: 1.0, 5: 0.0, 6: 0.0, 8: 0.0, 9: 0.0, 10: 0.0, 11: None}
    rows = [("1", f"2000-02-{d:02}", v) for d, v in days.items()] + [("1", "2000-02-09", 0.5), ("2", "2000-02-07", 0.0)]
    day = lambda d: dt.date(2000, 2, d)
    assert found(C.dry_spells(readings(spark, rows), min_days=3)) == [("1", day(1), day(3), 3), ("1", day(8), day(10), 3)]


def test_trend_needs_whole_years(spark):
    rows = [("1", f"{year}-{month:02}-15", month + 0.2 * (year - 2000)) for year in range(2000, 2005) for month in range(1, 13)]
    rows += [("1", "2005-01-15", 90.0), ("2", "2000-01-01", 1.0)]
    station, years, first, last, trend = found(C.temperature_trends(readings(spark, rows), min_years=5))[0]
    assert (station, years, first, last) == ("1", 5, 2000, 2004) and trend == pytest.approx(2.0)
    assert C.temperature_trends(readings(spark, rows), min_years=6).isEmpty()


def test_anomalies_weigh_baseline_years_alike(spark):
    rows = [("1", "1970-03-01", 1.0), ("1", "1970-03-02", 3.0), ("1", "1971-03-01", 6.0), ("1", "2000-03-01", 5.0), ("1", "2000-04-01", 5.0)]
    assert found(C.monthly_anomalies(readings(spark, rows))) == [
        ("1", 1970, 3, 2.0, 4.0, 2, -2.0), ("1", 1971, 3, 6.0, 4.0, 2, 2.0), ("1", 2000, 3, 5.0, 4.0, 2, 1.0)]


def test_stations_that_tie_share_a_record(spark):
    rows = [("1", "2000-01-01", 9.0), ("2", "2000-07-01", 9.0), ("2", "2000-08-01", -4.0), ("3", "2000-01-01", NAN), ("3", "1949-01-01", 50.0)]
    assert found(C.yearly_record_stations(readings(spark, rows))) == [
        (2000, "max", "1", 9.0), (2000, "max", "2", 9.0), (2000, "min", "2", -4.0)]


def test_coverage_and_summary_keep_stations_with_one_kind(spark):
    t = readings(spark, [("1", "2000-01-01", 1.0), ("1", "2000-01-01", 3.0), ("1", "2000-01-02", None), ("1", "2001-05-01", 8.0)])
    p = readings(spark, [("1", "1999-12-31", 2.0), ("2", "2000-01-01", 1.5), ("2", "2000-01-01", 2.0), ("2", "2000-01-02", 3.0)])
    assert found(C.station_yearly_coverage(t, p).select("station", "year", "n_temperature", "n_precipitation", "temperature_days", "precipitation_days")) == [
        ("1", 1999, 0, 1, 0, 1), ("1", 2000, 2, 0, 1, 0), ("1", 2001, 1, 0, 1, 0), ("2", 2000, 0, 3, 0, 2)]
    since = dt.datetime(1990, 1, 1)
    places = spark.createDataFrame([("1", None, None, 58.0, 15.0, since, since, None)], CATALOG_SCHEMA)
    one, two = found(C.station_climate_summary(t, p, places))
    assert one == ("1", dt.date(1999, 12, 31), dt.date(2001, 5, 1), 3, 4.0, 8.0, 1.0, 2.0, 58.0, 15.0)
    assert two == ("2", dt.date(2000, 1, 1), dt.date(2000, 1, 2), 0, None, None, None, 3.5, None, None)


def test_spikes_lie_far_beyond_the_quartiles_of_their_month(spark):
    rows = [("1", f"{2000 + i}-01-01", v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 5.0, 100.0])] + [("1", "2000-07-01", 100.0), ("1", "2001-01-02", NAN)]
    marked = with_spike_bounds(readings(spark, rows)).collect()
    assert len(marked) == len(rows)
    assert [(r.obs_date, r.low, r.high) for r in marked if r.spike] == [(dt.date(2005, 1, 1), -5.25, 12.25)]
