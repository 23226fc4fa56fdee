"""Rules for the raw lines of delivered files.

Reading lines are ``station;date;time;value;quality`` and station lines are
``station;name;height;lat;lon;from;to;elevation``. Lines are split on ``;``
with no quoting and no trimming. The patterns are anchored with ``\\z`` so a
stray carriage return inside a field is never taken for the end of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File name prefixes of the three delivery kinds.
TEMPERATURE_PREFIX = "temperature-readings_"
PRECIPITATION_PREFIX = "precipitation-readings_"
STATIONS_PREFIX = "stations_"

# Field patterns: digit-only station ids, ISO dates, 24-hour clock times and
# plain decimal numbers (optional minus, digits, optional fraction).
STATION_PATTERN = r"^[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Quarantine reasons, in the order in which the checks are made.
REASONS = ("empty", "field_count", "station", "date", "time", "value")


def kind_of(file_name: str | Column = "file_name") -> Column:
    """Delivery kind from the file name prefix."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    return (
        F.when(f.startswith(TEMPERATURE_PREFIX), F.lit("temperature"))
        .when(f.startswith(PRECIPITATION_PREFIX), F.lit("precipitation"))
        .when(f.startswith(STATIONS_PREFIX), F.lit("stations"))
        .otherwise(F.lit("unknown"))
    )


def without_carriage_return(line: str | Column = "line") -> Column:
    """The line with one trailing carriage return removed."""
    s = F.col(line) if isinstance(line, str) else line
    return F.when(s.endswith("\r"), F.substring(s, F.lit(1), F.length(s) - 1)).otherwise(s)


def fields_of(clean: Column) -> Column:
    """Fields of a cleaned line, trailing empty fields included."""
    return F.split(clean, ";", -1)


def calendar_date(text: Column) -> Column:
    """Parsed date for ``YYYY-MM-DD`` text naming a real calendar day, else NULL."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def parse_reading_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``lines`` with the parsed reading fields and the first rule each line breaks.

    Adds ``station, obs_date, obs_time, value, quality`` (NULL when the line
    is rejected) and ``reason`` (NULL when it is accepted); helper columns are
    dropped. The work is staged in projections (clean text, fields and date,
    reason, outputs) so that every split, pattern match and date parse is
    evaluated once per line.
    """
    staged = (
        lines.withColumn("_clean", without_carriage_return(line))
        .withColumn("_f", fields_of(F.col("_clean")))
        .withColumn("_date", calendar_date(F.get("_f", 1)))
    )
    f = [F.get("_f", i) for i in range(5)]
    reason = (
        F.when(F.length("_clean") == 0, F.lit("empty"))
        .when(F.size("_f") != 5, F.lit("field_count"))
        .when(~f[0].rlike(STATION_PATTERN), F.lit("station"))
        .when(F.col("_date").isNull(), F.lit("date"))
        .when(~f[2].rlike(TIME_PATTERN), F.lit("time"))
        .when(~f[3].rlike(NUMBER_PATTERN), F.lit("value"))
    )
    ok = F.col("reason").isNull()
    return staged.withColumn("reason", reason).select(
        *[c for c in lines.columns],
        F.when(ok, f[0]).alias("station"),
        F.when(ok, F.col("_date")).alias("obs_date"),
        F.when(ok, f[2]).alias("obs_time"),
        F.when(ok, f[3].cast("double")).alias("value"),
        F.when(ok, f[4]).alias("quality"),
        "reason",
    )


def parse_station_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``lines`` with ``station, lat, lon`` (NULL when rejected) and ``accepted``
    for station lines of any width of at least five fields."""
    staged = lines.withColumn("_f", fields_of(without_carriage_return(line)))
    f0, f3, f4 = F.get("_f", 0), F.get("_f", 3), F.get("_f", 4)
    ok = F.coalesce(
        (F.size("_f") >= 5) & f0.rlike(STATION_PATTERN) & f3.rlike(NUMBER_PATTERN) & f4.rlike(NUMBER_PATTERN),
        F.lit(False),
    )
    accepted = staged.withColumn("accepted", ok)
    a = F.col("accepted")
    return accepted.select(
        *[c for c in lines.columns],
        F.when(a, f0).alias("station"),
        F.when(a, f3.cast("double")).alias("lat"),
        F.when(a, f4.cast("double")).alias("lon"),
        "accepted",
    )
