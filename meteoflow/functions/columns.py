"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in kilometres used by every distance in the forecasts.
EARTH_RADIUS_KM = 6367.0
# Length of the year used by the seasonal angle: 31 December of a leap year
# therefore lands on the same point as 1 January.
DAYS_PER_YEAR = 365.0
SECONDS_PER_DAY = 86400.0
# Exact sums run over this decimal type, which Spark keeps in a long: values may carry up to six decimals.
EXACT_DECIMAL = "decimal(18,6)"
# Scale of the few values beyond it while they are averaged, so that their sum stays finite.
LARGE_SCALE = 2.0**64


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(value: str | Column = "value") -> Column:
    """True when a measurement is present: neither NULL nor NaN."""
    v = col(value)
    return v.isNotNull() & ~F.isnan(v)


def year_window(first_year: int | None, last_year: int | None, date_col: str = "obs_date") -> Column:
    """Inclusive calendar-year range as a date range.

    Written on the date column itself (not on ``year(date)``) so that the
    bounds reach the Parquet scan as pushed filters and row groups outside the
    range are skipped.
    """
    d = F.col(date_col)
    cond = F.lit(True)
    if first_year is not None:
        cond = cond & (d >= F.lit(dt.date(first_year, 1, 1)))
    if last_year is not None:
        cond = cond & (d <= F.lit(dt.date(last_year, 12, 31)))
    return cond


def year_of(date_col: str | Column = "obs_date") -> Column:
    return F.year(col(date_col)).cast("bigint")


def month_of(date_col: str | Column = "obs_date") -> Column:
    return F.month(col(date_col)).cast("bigint")


def day_of(date_col: str | Column = "obs_date") -> Column:
    return F.dayofmonth(col(date_col)).cast("bigint")


def exact_part(value: str | Column = "value") -> Column:
    """The value as a decimal, NULL from 10**12 up."""
    return col(value).try_cast(EXACT_DECIMAL)


def large_part(value: str | Column = "value") -> Column:
    """The value where :func:`exact_part` can't hold it, else NULL."""
    return F.when(exact_part(value).isNull(), col(value))


def exact_sum(value: str | Column = "value") -> Column:
    """Sum of one-decimal measurements, exact whatever the summation order.

    The values are summed as decimals and converted to double once, so the
    result is the double nearest to the true sum on every engine and for every
    partitioning of the input. Delivered values may have any size; those of
    10**12 and more, which no instrument reports, are added as doubles.
    """
    exact, large = F.sum(exact_part(value)).cast("double"), F.sum(large_part(value))
    return F.when(large.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + large)


def exact_mean(value: str | Column = "value") -> Column:
    """Arithmetic mean of the values, exact and of any size as :func:`exact_sum`."""
    n = F.count(col(value))
    exact, large = F.sum(exact_part(value)).cast("double") / n, F.sum(large_part(value) / LARGE_SCALE) / n * LARGE_SCALE
    return F.when(large.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + large)


def gamma(x: Column) -> Column:
    """Gamma function of a positive number, by Stirling's series at ``x + 8``."""
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, 3)) + 1 / (1260 * F.pow(y, 5)) - 1 / (1680 * F.pow(y, 7))
    steps = x
    for i in range(1, 8):
        steps = steps * (x + i)
    return F.exp((y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series) / steps


def clock_seconds(time_col: str | Column = "obs_time") -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` clock text."""
    t = col(time_col)
    return (
        F.substring(t, 1, 2).cast("int") * 3600
        + F.substring(t, 4, 2).cast("int") * 60
        + F.substring(t, 7, 2).cast("int")
    )


def season_angle(date_col: str | Column = "obs_date") -> Column:
    """Angle of a day on the yearly circle: 2*pi*(day_of_year - 1)/365."""
    return F.lit(2.0 * math.pi) * (F.dayofyear(col(date_col)) - 1) / F.lit(DAYS_PER_YEAR)


def clock_angle(time_col: str | Column = "obs_time") -> Column:
    """Angle of a clock time on the daily circle: 2*pi*seconds/86400."""
    return F.lit(2.0 * math.pi) * clock_seconds(time_col) / F.lit(SECONDS_PER_DAY)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in decimal degrees.

    The square root is clamped to 1 so that rounding never pushes ``asin``
    outside its domain for antipodal points. Callers must make sure that the
    coordinates are not NULL before calling, because ``least(1, NULL)`` is 1.
    """
    la1, lo1, la2, lo2 = F.radians(lat1), F.radians(lon1), F.radians(lat2), F.radians(lon2)
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def gaussian_kernel(distance: Column, bandwidth: float | Column) -> Column:
    """exp(-(d/h)^2): no one-half factor and no normalising constant."""
    h = bandwidth if isinstance(bandwidth, Column) else F.lit(float(bandwidth))
    return F.exp(-F.pow(distance / h, 2))


def cyclic_chord(difference: Column, period: float) -> Column:
    """Chord between two points on the unit circle whose positions differ by
    ``difference`` in units of one ``period``: 2*|sin(pi*difference/period)|,
    between 0 and 2."""
    return F.lit(2.0) * F.abs(F.sin(F.lit(math.pi) * difference / F.lit(float(period))))


def hashed_sample(station: str = "station", date_col: str = "obs_date", time_col: str = "obs_time",
                  below: str = "199a") -> Column:
    """Reproducible one-in-ten sample predicate.

    A reading is kept when the first four lower-case hex digits of the MD5 of
    ``station;YYYY-MM-DD;HH:MM:SS`` sort below ``below`` as text. It reads only
    those three fields, so every engine and every run keeps the same rows.
    """
    key = F.concat(F.col(station), F.lit(";"), F.col(date_col).cast("string"), F.lit(";"), F.col(time_col))
    return F.substring(F.md5(key), 1, 4) < F.lit(below)


def utc_date(ts_col: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts_col)) / 86400).cast("int"))
