"""Readers for ``;``-separated text files without header or quoting.

Reading files have exactly five fields ``station;date;time;value;quality``.
Station files have any number of fields of which 0 (station), 3 (latitude)
and 4 (longitude) are used; region lists have the station id in field 0.

``strict=True`` makes a malformed reading line fail the job; with
``strict=False`` such lines are dropped. A value field of ``NaN`` is read as
NaN and an empty value as NULL, which the reports then treat as unusable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.lines import (
    NUMBER_PATTERN,
    STATION_PATTERN,
    fields_of,
    parse_reading_lines,
    without_carriage_return,
)
from meteoflow.sources.store import write_report
from meteoflow.sources.tables import READING_SCHEMA


def read_readings(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Temperature or precipitation readings from delimited text with the declared schema."""
    mode = "FAILFAST" if strict else "DROPMALFORMED"
    df = (
        spark.read.schema(READING_SCHEMA)
        .option("sep", ";")
        .option("quote", "")
        .option("mode", mode)
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    # The CSV parser checks only the fields a query reads, so a bare count
    # would neither fail on nor drop a malformed line. A filter that reads
    # every field (and keeps every parsed row) makes each line checked
    # whatever follows.
    every_field = F.lit(True)
    for name in READING_SCHEMA.fieldNames():
        every_field = every_field & (F.col(name).isNull() | F.col(name).isNotNull())
    return df.filter(every_field)


def read_temperature(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    return read_readings(spark, path, strict)


def read_precipitation(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    return read_readings(spark, path, strict)


def read_stations(spark: SparkSession, path: str, checked: bool = True) -> DataFrame:
    """Station id, latitude (field 3) and longitude (field 4) from station lines of any width.

    Lines are split without quoting, so a stray double quote is ordinary
    text. Lines whose id or coordinates are not well formed are dropped; with
    ``checked`` off only too short lines are.
    """
    parts = fields_of(without_carriage_return(F.col("value")))
    lines = spark.read.text(path).select(parts.alias("f"))
    if not checked:
        return lines.filter(F.size("f") >= 5).select(
            F.get("f", 0).alias("station"),
            F.get("f", 3).try_cast("double").alias("lat"),
            F.get("f", 4).try_cast("double").alias("lon"),
        )
    ok = (
        (F.size("f") >= 5)
        & F.get("f", 0).rlike(STATION_PATTERN)
        & F.get("f", 3).rlike(NUMBER_PATTERN)
        & F.get("f", 4).rlike(NUMBER_PATTERN)
    )
    return lines.filter(ok).select(
        F.get("f", 0).alias("station"),
        F.get("f", 3).cast("double").alias("lat"),
        F.get("f", 4).cast("double").alias("lon"),
    )


def stations_as_catalog(stations: DataFrame) -> DataFrame:
    """A station table from :func:`read_stations` shaped like the stored catalog."""
    return stations.select(
        "station",
        F.lit(None).cast("string").alias("station_name"),
        F.lit(None).cast("double").alias("measure_height"),
        "lat",
        "lon",
        F.lit(None).cast("timestamp").alias("readings_from"),
        F.lit(None).cast("timestamp").alias("readings_to"),
        F.lit(None).cast("double").alias("elevation"),
    )


def read_region_stations(spark: SparkSession, path: str, region: str) -> DataFrame:
    """A region's member list (field 0 of each non-empty line) shaped like ``region_members``."""
    f0 = F.get(fields_of(without_carriage_return(F.col("value"))), 0)
    return (
        spark.read.text(path)
        .select(F.lit(region).alias("region"), f0.alias("station"), F.lit(None).cast("string").alias("station_label"))
        .filter(F.length("station") > 0)
    )


def write_region_lists(region_members: DataFrame, path: str) -> None:
    """Write one list per region, station first, each in a subfolder named after the region's UTF-8 bytes."""
    rows = region_members.select("station", F.lit(None).cast("string").alias("label"),
                                 F.concat(F.lit("r"), F.hex("region")).alias("list"))
    write_report(rows, path, folders="list")


def read_region_lists(spark: SparkSession, path: str) -> DataFrame:
    """(region, station) of all lists written by :func:`write_region_lists`."""
    rows = (
        spark.read.schema("station string, label string, list string")
        .option("sep", ";").option("quote", "")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return rows.select(F.decode(F.unhex(F.substring("list", 2, 1 << 30)), "UTF-8").alias("region"),
                       F.coalesce("station", F.lit("")).alias("station"))


def register_view(df: DataFrame, name: str) -> None:
    """Expose a table to Spark SQL under ``name``."""
    df.createOrReplaceTempView(name)



def typed_readings(lines: DataFrame, strict: bool = True, line: str = "value") -> DataFrame:
    """Raw reading lines (as read by ``spark.read.text``) as typed columns
    ``station, year, month, day, time, value, quality``.

    Lines are checked with the delivery rules. With ``strict`` a bad line
    fails the job with its first broken rule; otherwise bad lines are dropped.
    """
    parsed = parse_reading_lines(lines.select(F.col(line).alias("line")))
    if strict:
        parsed = parsed.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("bad reading line ("), F.col("reason"), F.lit("): "), F.col("line")))),
        )
    ok = parsed.filter(F.col("reason").isNull())
    return ok.select(
        "station",
        F.year("obs_date").cast("bigint").alias("year"),
        F.month("obs_date").cast("bigint").alias("month"),
        F.dayofmonth("obs_date").cast("bigint").alias("day"),
        F.col("obs_time").alias("time"),
        "value",
        "quality",
    )


def typed_lines(lines: DataFrame, strict: bool = False, line: str = "line", left_out: Observation | None = None) -> DataFrame:
    """Raw reading lines as typed columns, read leniently: dates and times are not checked and texts stay as delivered.

    A line needs five ``;`` fields or more, a date that starts with three
    numbers and a value that is a number or NaN. Others are left out; with
    ``strict`` the first of them fails the job. ``left_out`` observes how many
    there were (``lines``) while the result is computed.
    """
    fields = F.split(without_carriage_return(F.col(line)), ";", -1)
    day = F.split(F.get(fields, F.lit(1)), "-", -1)
    value = F.trim(F.get(fields, F.lit(3)))
    number = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN])\z"
    parts = [F.get(day, F.lit(i)) for i in range(3)]
    ok = (F.size(fields) >= 5) & value.rlike(number)
    for p in parts:
        ok = ok & F.coalesce(p.rlike(r"^[0-9]{1,9}\z"), F.lit(False))
    rows = lines.select(F.col(line).alias("line"), F.coalesce(ok, F.lit(False)).alias("ok"), fields.alias("f"), F.array(*parts).alias("d"), value.alias("v"))
    if strict:
        rows = rows.withColumn("ok", F.when(F.col("ok"), True).otherwise(
            F.raise_error(F.concat(F.lit("not a reading line: "), F.coalesce("line", F.lit("NULL"))))))
    if left_out is not None:
        rows = rows.observe(left_out, F.count_if(~F.col("ok")).alias("lines"))
    number = F.when(F.lower("v") == "nan", F.lit(float("nan"))).otherwise(F.col("v").try_cast("double"))
    return rows.where("ok").select(
        F.col("f")[0].alias("station"), *(F.col("d")[i].cast("bigint").alias(n) for i, n in enumerate(("year", "month", "day"))),
        F.col("f")[2].alias("time"), number.alias("value"), F.col("f")[4].alias("quality"))
