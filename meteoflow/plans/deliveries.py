"""Delivery jobs: parse landing lines, quarantine bad lines, keep a ledger,
merge delivered readings and station lines into the stored tables.

The ``(spark, data_dir)`` functions return the result of a job over the whole
landing table. The ``run_*`` functions are the production form: they keep
their state in versioned tables and append-only logs under a work folder,
so a job stopped at any point and restarted applies each delivery once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from meteoflow.operators import deliveries as D
from meteoflow.operators.climate import month_sketches, regional_percentiles
from meteoflow.operators.readings import monthly_means, usable_readings
from meteoflow.operators.stations import station_positions, unique_positions
from meteoflow.session import fresh_work_dir
from meteoflow.sources import tables as T
from meteoflow.sources.store import (
    append_log,
    latest_version,
    read_log,
    read_months,
    start_months,
    stored,
    write_months,
    write_table,
)
from meteoflow.sources.text import register_view, typed_lines
from meteoflow.streaming import jobs as S

DELIVERY_LOG_SCHEMA = T_.StructType(
    [T_.StructField("file_name", T_.StringType()), T_.StructField("received_at", T_.TimestampType())]
)
MERGE_LOG_SCHEMA = T_.StructType([*DELIVERY_LOG_SCHEMA.fields, T_.StructField("n_lines", T_.LongType())])
LEDGER_LOG_SCHEMA = ("file_name string, received_at timestamp, kind string, n_lines bigint, n_accepted bigint, "
                     "n_rejected bigint, redelivery boolean")
QUARANTINE_LOG_SCHEMA = "file_name string, line_no bigint, received_at timestamp, line string, reason string"


def ingest_temperature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed temperature lines of first deliveries as typed readings."""
    return D.accepted_readings(T.landing_lines(spark, data_dir), "temperature")


def ingest_precipitation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed precipitation lines of first deliveries as typed readings."""
    return D.accepted_readings(T.landing_lines(spark, data_dir), "precipitation")


def landing_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected reading lines of first deliveries with the first rule they break."""
    return D.quarantine(T.landing_lines(spark, data_dir))


def station_lines_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids and coordinates from station lines of first deliveries."""
    return D.station_lines(T.landing_lines(spark, data_dir))


def delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bookkeeping row per delivery."""
    return D.ledger(T.landing_lines(spark, data_dir))


def delivery_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, how many readings arrive how many days late."""
    return D.lateness(T.landing_lines(spark, data_dir))


def station_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every move of a station's delivered position with its size in km."""
    return D.position_moves(unique_positions(T.catalog(spark, data_dir)), T.landing_lines(spark, data_dir))


def station_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station positions after applying every delivered station line to the catalog."""
    lines = T.landing_lines(spark, data_dir)
    return D.apply_station_lines(station_positions(T.catalog(spark, data_dir)),
                                 D.station_lines(lines, first_only=False))


def merge_deliveries_into_temperature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature history with every delivery upserted, the latest reading winning per slot."""
    delivered = D.accepted_readings(T.landing_lines(spark, data_dir), "temperature", first_only=False)
    return D.merge_into_history(T.temperature(spark, data_dir), delivered)


def merge_deliveries_into_precipitation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation history with every delivery upserted, the latest reading winning per slot."""
    delivered = D.accepted_readings(T.landing_lines(spark, data_dir), "precipitation", first_only=False)
    return D.merge_into_history(T.precipitation(spark, data_dir), delivered)


def refresh_monthly_mean_after_merge(spark: SparkSession, data_dir: str, first_year: int = 1960,
                                     last_year: int = 2014) -> DataFrame:
    """Monthly mean temperature over the history after merging every delivery."""
    merged = merge_deliveries_into_temperature_history(spark, data_dir)
    return monthly_means(usable_readings(merged, first_year, last_year)).select(
        "year", "month", "station", F.col("mean_temp").alias("avg_temp")
    )


# ------------------------------------------------------------------ production runs


def _new_deliveries(spark: SparkSession, lines: DataFrame, log_root: str) -> DataFrame:
    """Deliveries that have more lines than the log says were merged, with ``n_lines``; none logged counts as 0."""
    done = read_log(spark, log_root, MERGE_LOG_SCHEMA).groupBy("file_name", "received_at").agg(F.max("n_lines").alias("done"))
    here = lines.groupBy("file_name", "received_at").agg(F.count("*").alias("n_lines"))
    return here.join(done, ["file_name", "received_at"], "left").where(
        F.col("done").isNull() | (F.col("n_lines") > F.col("done"))).drop("done")


def _history_root(work_root: str) -> str:
    return f"{work_root}/history"


def _ensure_history(spark: SparkSession, base_history_path: str, root: str) -> None:
    """Start the month-keyed history from the stored history table (no copy)."""
    if latest_version(spark, f"{root}/manifest") is None:
        start_months(spark, root, base_history_path)


def _delivered_months(delivered: DataFrame) -> list[int]:
    # Months touched by the deliveries: bounded by the calendar, not the data.
    return [r[0] for r in delivered.select(D.month_key().alias("m")).distinct().collect()]


def run_merge_deliveries(spark: SparkSession, lines: DataFrame, base_history_path: str, kind: str,
                         work_root: str) -> dict:
    """Merge deliveries not merged before into the stored history of one kind.

    State under ``work_root``: ``history`` (month-keyed table, starting as the
    stored history at ``base_history_path``; delivered rows carry received_at,
    line_no and file_name, so a delivery arriving late never beats a later
    one), ``merged`` (log of merged deliveries) and ``quarantine`` (rejected
    lines, each once). Lines that land after their delivery was merged make it
    count as new again. Only the months touched by the new deliveries are read and
    rewritten; the new version is published atomically through its manifest. Order: history version, quarantine, log
    entry; a stop before the log entry only repeats an idempotent merge.
    """
    root, log_root, q_root = _history_root(work_root), f"{work_root}/merged", f"{work_root}/quarantine"
    _ensure_history(spark, base_history_path, root)
    own = D.of_kind(lines, kind)
    batch = _new_deliveries(spark, own, log_root).persist()
    if batch.isEmpty():
        return {"merged_deliveries": 0, "months": []}
    new_lines = own.join(batch, ["file_name", "received_at"], "left_semi")
    parsed = stored(D.parse_reading_lines(new_lines), "parsed-lines")
    delivered = parsed.filter(F.col("reason").isNull()).select(*D.READING_COLUMNS, *D.SOURCE_COLUMNS)
    months = _delivered_months(delivered)
    base_version = latest_version(spark, f"{root}/manifest")
    # Merging and sorting read these rows several times; the history isn't clustered by month, so finding them scans it whole.
    current = stored(read_months(spark, root, D.HISTORY_DDL, months=months, version=base_version), "touched-months")
    merged = D.merge_with_lineage(current, delivered)
    version = write_months(merged, root, "obs_date", token=uuid.uuid4().hex, base_version=base_version,
                           months=months)
    rejected = parsed.filter(F.col("reason").isNotNull()).select(*D.SOURCE_COLUMNS, "line", "reason")
    held = read_log(spark, q_root, QUARANTINE_LOG_SCHEMA)  # a stop after this write doesn't write a line twice
    append_log(rejected.join(held, D.SOURCE_COLUMNS, "left_anti"), q_root)
    n = batch.count()
    append_log(batch, log_root)
    return {"merged_deliveries": n, "version": version, "months": sorted(months)}


def read_merged_history(spark: SparkSession, work_root: str) -> DataFrame | None:
    """The five reading columns of the latest merged history version."""
    if latest_version(spark, f"{_history_root(work_root)}/manifest") is None:
        return None
    return read_months(spark, _history_root(work_root), D.HISTORY_DDL).select(*D.READING_COLUMNS)


SUMMARIES_DDL = "station string, year bigint, month bigint, n_readings bigint, sketch binary, month_start date"
MEANS_DDL = "year bigint, month bigint, station string, avg_temp double, month_start date"


def run_refresh_monthly_mean(spark: SparkSession, lines: DataFrame, base_history_path: str, work_root: str,
                             first_year: int = 1960, last_year: int = 2014) -> dict:
    """Merge new temperature deliveries and keep a stored monthly mean table current.

    The means table is month-partitioned like the history. Deliveries merged
    but not yet refreshed (the ``refreshed`` log lags the ``merged`` log) name
    the station-months to recompute, so a stop between the merge and the
    refresh is caught up by the next run. The means of a touched month's other
    stations are carried over as they are.
    """
    def means(rows: DataFrame) -> DataFrame:
        m = monthly_means(usable_readings(rows, first_year, last_year))
        return m.select("year", "month", "station", F.col("mean_temp").alias("avg_temp"))

    return _refresh_months(spark, lines, base_history_path, work_root, "monthly_mean", "refreshed", MEANS_DDL, means)


def _refresh_months(spark: SparkSession, lines: DataFrame, base_history_path: str, work_root: str, table: str, log: str,
                    schema: str, summarise: Callable[[DataFrame], DataFrame]) -> dict:
    """Merge new temperature deliveries, then recompute a stored table with a row for each
    (station, year, month) where they touched it. ``summarise`` makes the rows from readings."""
    table_root, refreshed_root = f"{work_root}/{table}", f"{work_root}/{log}"
    run_merge_deliveries(spark, lines, base_history_path, "temperature", work_root)
    hist_root = _history_root(work_root)

    def rows_of(readings: DataFrame) -> DataFrame:
        return summarise(readings).withColumn(
            "month_start", F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1)))

    if latest_version(spark, f"{table_root}/manifest") is None:
        write_months(rows_of(read_months(spark, hist_root, D.HISTORY_DDL)), table_root, "month_start", "base", None)
        append_log(read_log(spark, f"{work_root}/merged", MERGE_LOG_SCHEMA), refreshed_root)
        return {"refreshed_months": "all"}
    pending = read_log(spark, f"{work_root}/merged", MERGE_LOG_SCHEMA).join(
        read_log(spark, refreshed_root, MERGE_LOG_SCHEMA), ["file_name", "received_at", "n_lines"], "left_anti")
    if pending.isEmpty():
        return {"refreshed_months": []}
    parsed = D.parse_reading_lines(lines.join(pending, ["file_name", "received_at"], "left_semi"))
    touched = stored(parsed.filter(F.col("reason").isNull()).select(
        "station", F.trunc("obs_date", "month").alias("month_start")).distinct(), "touched-station-months")
    months = _delivered_months(touched.withColumnRenamed("month_start", "obs_date"))
    base_version = latest_version(spark, f"{table_root}/manifest")
    readings = read_months(spark, hist_root, D.HISTORY_DDL, months=months).withColumn("month_start", F.trunc("obs_date", "month"))
    fresh = rows_of(readings.join(touched, ["station", "month_start"], "left_semi").drop("month_start"))
    others = read_months(spark, table_root, schema, date_col="month_start", months=months, version=base_version).join(
        touched, ["station", "month_start"], "left_anti")
    write_months(fresh.unionByName(others), table_root, "month_start", uuid.uuid4().hex, base_version, months=months)
    append_log(pending, refreshed_root)
    return {"refreshed_months": sorted(months)}


def run_refresh_temperature_summaries(spark: SparkSession, lines: DataFrame, base_history_path: str, work_root: str) -> dict:
    """Merge new temperature deliveries and keep the stored summaries of all station-months current.

    A summary is the number of readings and a quantile sketch, a few kilobytes
    whatever the number of readings. :func:`read_temperature_summaries` gives them.
    """
    return _refresh_months(spark, lines, base_history_path, work_root, "temperature_summary", "summarised", SUMMARIES_DDL, month_sketches)


def read_temperature_summaries(spark: SparkSession, work_root: str) -> DataFrame:
    return read_months(spark, f"{work_root}/temperature_summary", SUMMARIES_DDL, date_col="month_start").drop("month_start")


def regional_temperature_percentiles(spark: SparkSession, data_dir: str, first_year: int = 1960, last_year: int = 2014) -> DataFrame:
    """The usual range of temperatures in each region and calendar month, from summaries kept current by deliveries."""
    work = fresh_work_dir(spark, "temperature-summaries")
    run_refresh_temperature_summaries(spark, T.landing_lines(spark, data_dir), T.table_path(data_dir, "temperature_readings"), work)
    return regional_percentiles(read_temperature_summaries(spark, work), T.region_members(spark, data_dir), first_year, last_year)


def read_monthly_means(spark: SparkSession, work_root: str) -> DataFrame:
    return read_months(spark, f"{work_root}/monthly_mean", MEANS_DDL, date_col="month_start").drop("month_start")


def run_delivery_ledger(spark: SparkSession, lines: DataFrame, ledger_root: str) -> int:
    """Append ledger rows for deliveries that are new or have more lines than before; returns how many.

    :func:`read_delivery_ledger` gives the current row of each delivery.
    """
    done = read_log(spark, ledger_root, DELIVERY_LOG_SCHEMA)
    fresh = lines.join(_new_deliveries(spark, lines, ledger_root), ["file_name", "received_at"], "left_semi")
    rows = stored(D.ledger(fresh), "ledger-rows")
    # Redelivery must look at earlier deliveries already in the ledger too.
    seen = done.groupBy("file_name").agg(F.min("received_at").alias("seen_first"))
    rows = rows.join(seen, "file_name", "left").withColumn(
        "redelivery", F.col("redelivery") | F.coalesce(F.col("received_at") > F.col("seen_first"), F.lit(False))
    ).drop("seen_first")
    n = rows.count()
    if n:
        append_log(rows, ledger_root)
    return n


def read_delivery_ledger(spark: SparkSession, ledger_root: str) -> DataFrame:
    """One row per delivery, from its fullest count; redeliveries are judged by all deliveries of the ledger."""
    log = read_log(spark, ledger_root, LEDGER_LOG_SCHEMA)
    last = log.groupBy("file_name", "received_at", "kind").agg(F.max(F.struct("n_lines", "n_accepted", "n_rejected")).alias("n"))
    first = log.groupBy("file_name").agg(F.min("received_at").alias("first"))
    return last.join(first, "file_name").select("file_name", "received_at", "kind", "n.*",
                                                (F.col("received_at") > F.col("first")).alias("redelivery"))


def run_station_catalog_upsert(spark: SparkSession, data_dir: str, output_root: str) -> int:
    """Write the station positions after applying every delivered station line
    as the next version of a table (atomic replacement); returns the version."""
    return write_table(station_catalog_upsert(spark, data_dir), output_root)


def run_ingest_deliveries(spark: SparkSession, landing_dir: str, work_root: str) -> dict:
    """Parse every delivery file that arrived in ``landing_dir`` since the last run.

    The streaming ingest run with an ``availableNow`` trigger: its checkpoint
    remembers which files were read, so a rerun over the same deliveries
    writes nothing twice; accepted readings and quarantined lines go to their
    tables under ``work_root``.
    """
    q = S.start_ingest(S.landing_stream(spark, landing_dir), work_root)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return {"readings": S.ingested_readings(spark, work_root).count(),
            "quarantined": S.quarantined_lines(spark, work_root).count()}


def typed_reading_lines(spark: SparkSession, data_dir: str, kind: str = "temperature", strict: bool = False,
                        view: str = "typed_readings", left_out: Observation | None = None) -> DataFrame:
    """Raw reading lines of all deliveries as a typed table, open to SQL under the name ``view``.

    ``left_out`` observes the number of lines that are no readings, ``strict`` fails at the first.
    """
    lines = T.landing_lines(spark, data_dir).where(F.col("file_name").startswith(f"{kind}-readings_"))
    rows = typed_lines(lines, strict, left_out=left_out)
    register_view(rows, view)
    return rows
