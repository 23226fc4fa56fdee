"""Station dimension: clean positions, size-checked broadcasts, region members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on the rows of a dimension table that may be broadcast. Beyond
# it the join falls back to a shuffle join, which Spark plans by itself.
BROADCAST_MAX_ROWS = 200_000


def proven_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The proof is a ``limit(max_rows + 1).count()`` on a dimension-sized
    frame, which stops reading as soon as the bound is exceeded.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if(small: bool, df: DataFrame) -> DataFrame:
    """Hint a broadcast of ``df`` when its size bound has been proven."""
    return F.broadcast(df) if small else df


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after proving that ``df`` has at most ``max_rows`` rows.

    When the bound does not hold, the frame is returned unhinted and Spark
    chooses a shuffle join, so a dimension that grows with the data never
    overwhelms executor memory.
    """
    return broadcast_if(proven_small(df, max_rows), df)


def station_positions(catalog: DataFrame) -> DataFrame:
    """One row per catalogued station id with its position status.

    ``n_rows`` is the number of catalog rows, ``n_positions`` the number of
    distinct (lat, lon) pairs. With one position, ``status`` is ``ok`` and
    ``lat, lon`` carry it; otherwise ``status`` is ``conflict`` and they are NULL.
    """
    agg = catalog.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("lat", "lon").alias("n_positions"),
        F.min("lat").alias("_lat"),
        F.min("lon").alias("_lon"),
    )
    ok = F.col("n_positions") == 1
    return agg.select(
        "station",
        F.when(ok, F.col("_lat")).alias("lat"),
        F.when(ok, F.col("_lon")).alias("lon"),
        "n_rows",
        "n_positions",
        F.when(ok, F.lit("ok")).otherwise(F.lit("conflict")).alias("status"),
    )


def unique_positions(catalog: DataFrame) -> DataFrame:
    """``station, lat, lon`` for stations whose catalog rows agree on one position."""
    return station_positions(catalog).filter(F.col("status") == "ok").select("station", "lat", "lon")


def attach_positions(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings of stations with a unique catalog position, with ``lat, lon``.

    The position table has one row per station, so the join never multiplies
    a reading. It is broadcast when the catalog's size is proven small (the
    position table never has more rows than the catalog).
    """
    return readings.join(broadcast_if(proven_small(catalog), unique_positions(catalog)), "station", "inner")


def position_drop_counts(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Number of readings left out for a missing station and for conflicting positions.

    One row with ``missing_station`` and ``conflicting_position``.
    """
    status = station_positions(catalog).select("station", "status")
    joined = readings.select("station").join(bounded_broadcast(status), "station", "left")
    return joined.agg(
        F.count(F.when(F.col("status").isNull(), 1)).alias("missing_station"),
        F.count(F.when(F.col("status") == "conflict", 1)).alias("conflicting_position"),
    )


def members(region_members: DataFrame, region: str | None = None) -> DataFrame:
    """Distinct (region, station) pairs, optionally for one region (exact text)."""
    m = region_members
    if region is not None:
        m = m.filter(F.col("region") == F.lit(region))
    return m.select("region", "station").distinct()
