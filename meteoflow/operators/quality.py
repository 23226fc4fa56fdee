"""Data-quality reports over reading tables, the catalog and region lists.

Copies of a reading are rows equal in all five columns, NULL equal to NULL
and NaN equal to NaN (Spark's grouping already treats NULLs and NaNs as
equal keys), with text compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.columns import usable
from meteoflow.operators.readings import dealt_by_day, tagged_union
from meteoflow.operators.stations import bounded_broadcast, members, station_positions
from meteoflow.sources.store import stored

READING_COLUMNS = ["station", "obs_date", "obs_time", "value", "quality"]
# The same columns for a shuffle of whole readings. Spark stores a row's numbers before its texts, so date, value
# and time, which differ from reading to reading, lie side by side and the rest compresses better.
SHUFFLED_COLUMNS = ["obs_time", "station", "quality", "obs_date", "value"]


def copy_groups(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """One row per group of identical readings of each kind, with ``n_copies``."""
    def copies(readings: DataFrame) -> DataFrame:
        return dealt_by_day(readings.select(*READING_COLUMNS)).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))

    return tagged_union(copies(temperature), copies(precipitation)).select("kind", *READING_COLUMNS, "n_copies")


def repeated_readings(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Readings stored more than once, with their number of copies."""
    return copy_groups(temperature, precipitation).filter(F.col("n_copies") >= 2)


def deduplicated(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Both histories with each group of copies collapsed to one row.

    Rows of one slot that differ in value or quality are all kept. Running it
    on its own output changes nothing.
    """
    single = [dealt_by_day(readings.select(*SHUFFLED_COLUMNS)).distinct() for readings in (temperature, precipitation)]
    return tagged_union(*single).select("kind", *READING_COLUMNS)


def conflicting_slots(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Slots (kind, station, date, time) whose usable values take two or more values.

    Smallest and largest value show which slots conflict; distinct values are
    counted for those alone, so the readings are shuffled once.
    """
    slot = ["kind", "station", "obs_date", "obs_time"]
    both = tagged_union(temperature.select(*READING_COLUMNS), precipitation.select(*READING_COLUMNS))
    v = F.when(usable("value"), F.col("value"))

    def ranges(readings: DataFrame) -> DataFrame:
        rows = dealt_by_day(readings.select(*slot[1:], v.alias("value")))
        return rows.groupBy(*slot[1:]).agg(
            F.count(F.lit(1)).alias("n_rows"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))

    found = stored(tagged_union(ranges(temperature), ranges(precipitation)).filter("min_value < max_value"), "conflicting-slots").alias("s")
    readings = both.filter(usable("value")).select(*slot, "value").alias("r")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in slot]
    return readings.join(bounded_broadcast(found), same).groupBy(*[f"s.{c}" for c in slot], "n_rows", "min_value", "max_value").agg(
        F.count_distinct("value").alias("n_values")).select(*slot, "n_rows", "n_values", "min_value", "max_value")


def orphan_stations(temperature: DataFrame, precipitation: DataFrame, catalog: DataFrame) -> DataFrame:
    """Station ids of the readings that have no catalog row, with row counts per table.

    Readings are counted per station first (map-side combined), so only
    station-sized tables meet the catalog in the anti-join.
    """
    t = temperature.groupBy("station").agg(F.count(F.lit(1)).alias("n_temperature"))
    p = precipitation.groupBy("station").agg(F.count(F.lit(1)).alias("n_precipitation"))
    both = t.join(p, "station", "full")
    known = bounded_broadcast(catalog.select("station").distinct())
    return both.join(known, "station", "left_anti").select(
        "station",
        F.coalesce("n_temperature", F.lit(0)).cast("bigint").alias("n_temperature"),
        F.coalesce("n_precipitation", F.lit(0)).cast("bigint").alias("n_precipitation"),
    )


def membership_check(region_members: DataFrame, catalog: DataFrame, temperature: DataFrame,
                     precipitation: DataFrame) -> DataFrame:
    """Each listed (region, station) with repeat count, catalog status, reading
    presence and the number of other regions listing the same station."""
    listed = region_members.groupBy("region", "station").agg(F.count(F.lit(1)).alias("n_listed"))
    regions_per_station = members(region_members).groupBy("station").agg(F.count(F.lit(1)).alias("n_regions"))
    status = station_positions(catalog).select("station", F.col("status").alias("catalog"))
    ids = listed.select("station").distinct()
    has_t = temperature.select("station").join(bounded_broadcast(ids), "station", "left_semi").distinct()
    has_p = precipitation.select("station").join(bounded_broadcast(ids), "station", "left_semi").distinct()
    out = (
        listed.join(regions_per_station, "station")
        .join(status, "station", "left")
        .join(has_t.withColumn("t", F.lit(True)), "station", "left")
        .join(has_p.withColumn("p", F.lit(True)), "station", "left")
    )
    return out.select(
        "region",
        "station",
        "n_listed",
        F.coalesce(F.col("catalog"), F.lit("missing")).alias("catalog"),
        F.coalesce(F.col("t"), F.lit(False)).alias("has_temperature"),
        F.coalesce(F.col("p"), F.lit(False)).alias("has_precipitation"),
        (F.col("n_regions") - 1).cast("bigint").alias("other_regions"),
    )


def with_spike_bounds(temperature: DataFrame, factor: float = 3.0) -> DataFrame:
    """Every reading with ``low`` and ``high``, the plausible range of its station and calendar month, and ``spike``.

    The range reaches ``factor`` interquartile ranges beyond the quartiles of
    the usable values of that month over all years. Unusable readings are no spikes.
    """
    month = F.month("obs_date").alias("_month")
    q = temperature.filter(usable("value")).groupBy("station", month).agg(
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    reach = F.lit(float(factor)) * (F.col("q")[1] - F.col("q")[0])
    bounds = q.select("station", "_month", (F.col("q")[0] - reach).alias("low"), (F.col("q")[1] + reach).alias("high"))
    rows = temperature.select(*READING_COLUMNS, month).join(bounds, ["station", "_month"], "left")
    beyond = (F.col("value") < F.col("low") - 1e-6) | (F.col("value") > F.col("high") + 1e-6)
    return rows.select(*READING_COLUMNS, "low", "high", F.coalesce(usable("value") & beyond, F.lit(False)).alias("spike"))
