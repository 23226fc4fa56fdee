"""Delivered files: parsing raw lines, quarantining bad ones, merging readings.

A *delivery* is a (file_name, received_at) pair of ``landing_lines``. A file
name delivered again later is a *redelivery*: parsing jobs use only its
earliest delivery, while merge jobs use every delivery so that corrections
win. A *slot* is (station, obs_date, obs_time); among delivered readings of a
slot the one with the greatest received_at, then the greatest line_no, wins.

All operators work on the whole table with joins and aggregations; no
delivery is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions import lines as rules
from meteoflow.functions.columns import haversine_km
from meteoflow.functions.lines import PRECIPITATION_PREFIX, STATIONS_PREFIX, TEMPERATURE_PREFIX, kind_of
from meteoflow.operators.stations import bounded_broadcast
from meteoflow.sources.store import stored

READING_COLUMNS = ["station", "obs_date", "obs_time", "value", "quality"]
SOURCE_COLUMNS = ["file_name", "line_no", "received_at"]
SLOT = ["station", "obs_date", "obs_time"]
# Delivered slots up to this number are broadcast to the history merge; more
# slots fall back to a shuffle join on the slot key.
MAX_BROADCAST_SLOTS = 1_000_000

PREFIX = {"temperature": TEMPERATURE_PREFIX, "precipitation": PRECIPITATION_PREFIX, "stations": STATIONS_PREFIX}


def of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of files of one kind, chosen by file name prefix."""
    return lines.filter(F.col("file_name").startswith(PREFIX[kind]))


def first_delivery_only(lines: DataFrame) -> DataFrame:
    """Lines of the earliest delivery of each file name.

    The earliest received_at per file name is an aggregation (one row per
    file name) semi-joined back to the lines, so a large file is never
    gathered in one task.
    """
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    return lines.join(bounded_broadcast(first), ["file_name", "received_at"], "left_semi")


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Every reading line with its parsed fields and the first rule it breaks (``reason``)."""
    return rules.parse_reading_lines(lines.select(*SOURCE_COLUMNS, "line"))


def accepted_readings(lines: DataFrame, kind: str, first_only: bool = True) -> DataFrame:
    """Well-formed reading lines of one kind as typed readings with their source columns."""
    src = of_kind(lines, kind)
    if first_only:
        src = first_delivery_only(src)
    parsed = parse_reading_lines(src)
    return parsed.filter(F.col("reason").isNull()).select(*READING_COLUMNS, *SOURCE_COLUMNS)


def quarantine(lines: DataFrame, first_only: bool = True) -> DataFrame:
    """Rejected reading lines of both kinds, with the line as delivered and the reason."""
    src = lines.filter(
        F.col("file_name").startswith(TEMPERATURE_PREFIX) | F.col("file_name").startswith(PRECIPITATION_PREFIX)
    )
    if first_only:
        src = first_delivery_only(src)
    parsed = parse_reading_lines(src)
    return parsed.filter(F.col("reason").isNotNull()).select(*SOURCE_COLUMNS, "line", "reason")


def station_lines(lines: DataFrame, first_only: bool = True) -> DataFrame:
    """Accepted station lines: station id and coordinates with their source columns."""
    src = of_kind(lines, "stations")
    if first_only:
        src = first_delivery_only(src)
    parsed = rules.parse_station_lines(src.select(*SOURCE_COLUMNS, "line"))
    return parsed.filter("accepted").select(*SOURCE_COLUMNS, "station", "lat", "lon")


def ledger(lines: DataFrame) -> DataFrame:
    """One bookkeeping row per delivery: kind, line counts and redelivery flag.

    Acceptance uses the reading rules for reading files and the station rules
    for station files; lines of unknown kinds are never accepted.
    """
    kind = kind_of("file_name")
    readings = rules.parse_reading_lines(lines.filter(kind.isin("temperature", "precipitation"))).select(
        "file_name", "received_at", F.col("reason").isNull().alias("ok"))
    stations = rules.parse_station_lines(lines.filter(kind == "stations")).select(
        "file_name", "received_at", F.col("accepted").alias("ok"))
    others = lines.filter(kind == "unknown").select("file_name", "received_at", F.lit(False).alias("ok"))
    counts = readings.unionByName(stations).unionByName(others).groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("ok"), 1)).alias("n_accepted")
    )
    first = counts.groupBy("file_name").agg(F.min("received_at").alias("first_received_at"))
    return counts.join(first, "file_name").select(
        "file_name",
        "received_at",
        kind_of("file_name").alias("kind"),
        "n_lines",
        "n_accepted",
        (F.col("n_lines") - F.col("n_accepted")).alias("n_rejected"),
        (F.col("received_at") > F.col("first_received_at")).alias("redelivery"),
    )


def latest_per_slot(delivered: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The winning delivered reading of each slot: greatest received_at, then
    line_no (file name as the last tie-breaker).

    A max over a struct is an algebraic aggregate, so it is combined map-side
    and a slot's rows are never sorted in one task.
    """
    keys = keys or SLOT
    payload = [c for c in delivered.columns if c not in keys]
    order = ["received_at", "line_no", "file_name"]
    rest = [c for c in payload if c not in order]
    best = delivered.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("best"))
    return best.select(*keys, *[F.col(f"best.{c}").alias(c) for c in order + rest])


def without_slots(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """History rows whose slot has no delivered reading.

    Most deliveries bring days that the history doesn't reach yet. Their slots
    replace nothing, so only those between its first and last day are looked up.
    """
    day = F.unix_date("obs_date")
    first, last = history.agg(F.min(day), F.max(day)).first()
    slots = delivered.select(*SLOT).filter(day.between(F.lit(first), F.lit(last)))
    return history.join(bounded_broadcast(slots, MAX_BROADCAST_SLOTS), SLOT, "left_anti")


def merge_into_history(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered readings into a reading history.

    Every slot with a delivered reading gets exactly one row, the winner of
    :func:`latest_per_slot`; all history rows of that slot are replaced.
    Other slots keep all their history rows unchanged. Merging the same
    deliveries again changes nothing. The winners are stored first, so the
    delivered lines are parsed once.
    """
    winners = stored(latest_per_slot(delivered.select(*READING_COLUMNS, *SOURCE_COLUMNS)), "delivered-readings")
    return without_slots(history.select(*READING_COLUMNS), winners).unionByName(winners.select(*READING_COLUMNS))


def apply_station_lines(catalog_positions: DataFrame, delivered_positions: DataFrame) -> DataFrame:
    """Station positions after applying delivered station lines to the catalog.

    ``catalog_positions`` comes from the position status table; a station with
    delivered lines takes the position of its latest line (source
    ``delivered``); others keep an agreed catalog position (source
    ``catalog``) and are left out when their rows conflict.
    """
    latest = latest_per_slot(
        delivered_positions.select("station", "lat", "lon", *SOURCE_COLUMNS), keys=["station"]
    ).select("station", "lat", "lon", F.lit("delivered").alias("source"))
    keep = (
        catalog_positions.filter(F.col("status") == "ok")
        .join(latest.select("station"), "station", "left_anti")
        .select("station", "lat", "lon", F.lit("catalog").alias("source"))
    )
    return latest.unionByName(keep)


def lateness(lines: DataFrame) -> DataFrame:
    """Per delivery of readings, how many of its accepted readings arrived how many days after their day.

    Days are counted to the UTC calendar date of arrival; ``n_ahead`` counts
    readings dated after it. Repeat deliveries are included.
    """
    kind = kind_of("file_name")
    parsed = parse_reading_lines(lines.filter(kind.isin("temperature", "precipitation")))
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    late = F.when(F.col("reason").isNull(), F.date_diff(arrived, F.col("obs_date")))
    return parsed.select("file_name", "received_at", kind.alias("kind"), late.alias("late")).groupBy(
        "file_name", "received_at", "kind").agg(
        F.count("late").alias("n_readings"),
        F.count_if(F.col("late") == 0).alias("n_0_days"),
        F.count_if(F.col("late").between(1, 3)).alias("n_1_to_3_days"),
        F.count_if(F.col("late").between(4, 30)).alias("n_4_to_30_days"),
        F.count_if(F.col("late") > 30).alias("n_over_30_days"),
        F.count_if(F.col("late") < 0).alias("n_ahead"),
    )


def position_moves(agreed: DataFrame, lines: DataFrame) -> DataFrame:
    """Every delivered station position that differs from the one before it, with the distance in km.

    A station starts from its position in ``agreed`` (station, lat, lon), or
    from its first delivered one. All deliveries count, in order of arrival.
    """
    order = Window.partitionBy("station").orderBy("received_at", "line_no", "file_name")
    start = agreed.select("station", F.col("lat").alias("lat0"), F.col("lon").alias("lon0"))
    steps = station_lines(lines, first_only=False).join(start, "station", "left").select(
        "station", *SOURCE_COLUMNS,
        F.coalesce(F.lag("lat").over(order), "lat0").alias("old_lat"),
        F.coalesce(F.lag("lon").over(order), "lon0").alias("old_lon"),
        F.col("lat").alias("new_lat"), F.col("lon").alias("new_lon"))
    moved = steps.filter((F.col("old_lat") != F.col("new_lat")) | (F.col("old_lon") != F.col("new_lon")))
    return moved.withColumn("moved_km", haversine_km(*map(F.col, ("old_lat", "old_lon", "new_lat", "new_lon"))))


# ------------------------------------------------------------------ stored history with lineage

LINEAGE_COLUMNS = ["received_at", "line_no", "file_name"]
HISTORY_DDL = ("station string, obs_date date, obs_time string, value double, quality string, "
               "received_at timestamp, line_no bigint, file_name string")


def with_lineage(history: DataFrame) -> DataFrame:
    """History rows with empty lineage: they came from the stored history, not a delivery."""
    return history.select(*READING_COLUMNS).withColumns(
        {"received_at": F.lit(None).cast("timestamp"), "line_no": F.lit(None).cast("bigint"),
         "file_name": F.lit(None).cast("string")}
    )


def month_key(date_col: str = "obs_date") -> F.Column:
    """Partition key of the stored history: year * 100 + month."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


def merge_with_lineage(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered readings into history rows that carry lineage.

    Rows that came from earlier deliveries compete again with the new ones,
    so a delivery that arrives late never beats a later delivery of its slot;
    rows without lineage are replaced whenever their slot has a delivery.
    Applying the same deliveries again changes nothing. The winners are stored
    first, as the merged rows are read more than once while they are sorted.
    """
    candidates = current.filter(F.col("received_at").isNotNull()).unionByName(
        delivered.select(*READING_COLUMNS, *LINEAGE_COLUMNS))
    winners = stored(latest_per_slot(candidates), "latest-readings")
    kept = without_slots(current.filter(F.col("received_at").isNull()), winners)
    return kept.unionByName(winners.select(*kept.columns))
