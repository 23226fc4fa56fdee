"""Kernel forecast jobs and the station-distance reports that support them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.columns import exact_mean
from meteoflow.operators import backtest as B
from meteoflow.operators import forecast as K
from meteoflow.operators import learned as L
from meteoflow.operators.readings import usable_readings
from meteoflow.operators.stations import attach_positions, position_drop_counts, unique_positions
from meteoflow.plans.deliveries import read_merged_history, run_merge_deliveries, station_catalog_upsert
from meteoflow.session import fresh_work_dir
from meteoflow.sources import tables as T
from meteoflow.sources.store import read_table, stored, write_table


def _forecast(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return K.kernel_forecast(T.temperature(spark, data_dir), T.catalog(spark, data_dir),
                             T.targets(spark, data_dir), **kw)


def kernel_forecast_sum(spark: SparkSession, data_dir: str, bandwidths: K.Bandwidths = K.Bandwidths()) -> DataFrame:
    """Forecast with summed kernels, date kernel constant 1."""
    f = _forecast(spark, data_dir, bandwidths=bandwidths, seasonal=False)
    return f.select(*K.TARGET_COLUMNS, F.col("predicted_sum").alias("predicted_temp"))


def kernel_forecast_product(spark: SparkSession, data_dir: str,
                            bandwidths: K.Bandwidths = K.Bandwidths()) -> DataFrame:
    """Forecast with multiplied kernels, date kernel constant 1."""
    f = _forecast(spark, data_dir, bandwidths=bandwidths, seasonal=False)
    return f.select(*K.TARGET_COLUMNS, F.col("predicted_product").alias("predicted_temp"))


def kernel_forecast_seasonal(spark: SparkSession, data_dir: str,
                             bandwidths: K.Bandwidths = K.Bandwidths()) -> DataFrame:
    """Both forecasts with a working day-of-year date kernel."""
    return _forecast(spark, data_dir, bandwidths=bandwidths, seasonal=True)


def kernel_forecast_strict_history(spark: SparkSession, data_dir: str,
                                   bandwidths: K.Bandwidths = K.Bandwidths()) -> DataFrame:
    """Seasonal forecasts from readings strictly before each target moment."""
    return _forecast(spark, data_dir, bandwidths=bandwidths, seasonal=True, strict=True)


def sampled_kernel_forecast_sum(spark: SparkSession, data_dir: str,
                                bandwidths: K.Bandwidths = K.Bandwidths()) -> DataFrame:
    """Summed-kernel forecast on the reproducible one-in-ten sample of readings."""
    f = _forecast(spark, data_dir, bandwidths=bandwidths, seasonal=False, sample=True)
    return f.select(*K.TARGET_COLUMNS, F.col("predicted_sum").alias("predicted_temp"))


def target_history_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every target with each reading of its history and the kernel weights."""
    return K.target_history_pairs(T.temperature(spark, data_dir), T.catalog(spark, data_dir),
                                  T.targets(spark, data_dir))


def history_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings available up to and including each target date."""
    return K.history_counts(T.temperature(spark, data_dir), T.targets(spark, data_dir))


def station_target_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance from every station with a unique position to every target place."""
    return K.station_place_distances(unique_positions(T.catalog(spark, data_dir)), T.targets(spark, data_dir))


def nearest_station_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest catalogued station to each target place."""
    return K.nearest_stations(unique_positions(T.catalog(spark, data_dir)), T.targets(spark, data_dir))


def readings_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable temperature readings of stations with one agreed position, with lat and lon."""
    r = T.temperature(spark, data_dir).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return attach_positions(r.select("station", "obs_date", "obs_time", "value"), T.catalog(spark, data_dir)).select(
        "station", "obs_date", "obs_time", "value", "lat", "lon"
    )


def coordinate_drop_report(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Usable temperature readings left out for a missing station or conflicting positions."""
    r = T.temperature(spark, data_dir).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    row = position_drop_counts(r, T.catalog(spark, data_dir)).first()
    return {"missing_station": int(row["missing_station"]), "conflicting_position": int(row["conflicting_position"])}


def kernel_forecast_grid(spark: SparkSession, data_dir: str, target_date: dt.date = dt.date(2013, 11, 4),
                         lat_min: float = 55.0, lat_max: float = 69.0, lon_min: float = 11.0,
                         lon_max: float = 24.0, step: float = 0.5,
                         bandwidths: K.Bandwidths = K.Bandwidths()) -> DataFrame:
    """Seasonal forecasts on a regular grid at the eleven forecast times of one date, for mapping."""
    grid = K.grid_targets(spark, target_date, K.FORECAST_TIMES, lat_min, lat_max, lon_min, lon_max, step)
    f = K.kernel_forecast(T.temperature(spark, data_dir), T.catalog(spark, data_dir), grid,
                          bandwidths=bandwidths, seasonal=True)
    return f.select(F.col("target_lat").alias("grid_lat"), F.col("target_lon").alias("grid_lon"), "target_date",
                    "target_time", "predicted_sum", "predicted_product")


def run_kernel_forecast(spark: SparkSession, data_dir: str, output_path: str, seasonal: bool = True,
                        strict: bool = False, bandwidths: K.Bandwidths = K.Bandwidths()) -> dict[str, int]:
    """Production run: write one prediction row per target as a table version
    and report how many readings were left out for missing or conflicting
    station coordinates."""
    f = _forecast(spark, data_dir, bandwidths=bandwidths, seasonal=seasonal, strict=strict)
    version = write_table(f, output_path)
    report = coordinate_drop_report(spark, data_dir)
    report["version"] = version
    return report


def kernel_forecast_backtest_errors(spark: SparkSession, data_dir: str, day_hash_below: str = "005",
                                    bandwidths: K.Bandwidths = K.Bandwidths()) -> DataFrame:
    """Forecast held-out readings from strictly earlier history and report the
    errors of both kernel methods (one row per method)."""
    p = B.backtest_predictions(T.temperature(spark, data_dir), T.catalog(spark, data_dir), (bandwidths.distance,),
                               (bandwidths.date,), (bandwidths.time,), day_hash_below)
    return B.forecast_errors(p).drop("h_distance", "h_date", "h_time")


def kernel_bandwidth_search(spark: SparkSession, data_dir: str, day_hash_below: str = "005") -> DataFrame:
    """Errors of a grid of distance, date and time bandwidths on held-out
    readings, ranked per method, with the best combination marked."""
    return B.bandwidth_search(T.temperature(spark, data_dir), T.catalog(spark, data_dir),
                              day_hash_below=day_hash_below)


def run_kernel_forecast_grid(spark: SparkSession, data_dir: str, output_root: str,
                             target_date: dt.date = dt.date(2013, 11, 4)) -> int:
    """Write the grid forecasts of one date as the next version of a table; returns the version."""
    return write_table(kernel_forecast_grid(spark, data_dir, target_date=target_date), output_root)


def kernel_forecast_leave_station_out(spark: SparkSession, data_dir: str, day_hash_below: str = "005",
                                      bandwidths: K.Bandwidths = K.Bandwidths()) -> DataFrame:
    """Backtest errors of both methods when each held-out reading's own station
    is left out of its history (one row per method)."""
    p = B.backtest_predictions(T.temperature(spark, data_dir), T.catalog(spark, data_dir), (bandwidths.distance,),
                               (bandwidths.date,), (bandwidths.time,), day_hash_below, leave_station_out=True)
    return B.forecast_errors(p).drop("h_distance", "h_date", "h_time")


def next_day_station_forecast(spark: SparkSession, data_dir: str, work_root: str | None = None,
                              bandwidths: K.Bandwidths = K.Bandwidths()) -> DataFrame:
    """Apply all new deliveries, then forecast the day after the latest one for every station.

    Under ``work_root`` (a new work folder by default) lie the merged history,
    the quarantine, the station positions and the forecasts. A run with the
    same folder merges only deliveries that it doesn't hold yet, so a restart
    after a stop applies each once.
    """
    root = work_root or fresh_work_dir(spark, "next-day")
    lines = T.landing_lines(spark, data_dir)
    run_merge_deliveries(spark, lines, T.table_path(data_dir, "temperature_readings"), "temperature", root)
    write_table(station_catalog_upsert(spark, data_dir), f"{root}/positions")
    positions = read_table(spark, f"{root}/positions").select("station", "lat", "lon")
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds(F.max("received_at")) / 86400).cast("int"))
    last = lines.agg(arrived.alias("day")).first()["day"]
    times = F.explode(F.array(*map(F.lit, K.FORECAST_TIMES)))
    targets = positions.filter(F.lit(last is not None)).select(
        "station", F.col("lat").alias("target_lat"), F.col("lon").alias("target_lon"),
        F.date_add(F.lit(last).cast("date"), 1).alias("target_date"), times.alias("target_time"))
    targets = stored(targets.withColumn("target_id", F.monotonically_increasing_id()), "next-day-targets")
    f = K.kernel_forecast(read_merged_history(spark, root), positions, targets, bandwidths, seasonal=True)
    rows = f.join(targets.select("target_id", "station"), "target_id").select(
        "station", "target_date", "target_time", F.col("target_lat").alias("lat"), F.col("target_lon").alias("lon"),
        "predicted_sum", "predicted_product")
    return read_table(spark, f"{root}/forecasts", write_table(rows, f"{root}/forecasts"))


def run_learned_forecast(spark: SparkSession, data_dir: str, model_root: str, cutoff: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """Learn a temperature model from the readings before ``cutoff`` and forecast all later ones.

    ``model_root/model`` keeps the model as a versioned table, for forecasts by
    :func:`meteoflow.operators.learned.forecast`, and ``model_root/errors`` the mean
    absolute errors of the model and of predicting the mean everywhere.
    """
    readings, catalog = T.temperature(spark, data_dir), T.catalog(spark, data_dir)
    history = readings.filter(F.col("obs_date") < F.lit(cutoff))
    write_table(L.learn(history, catalog), f"{model_root}/model")
    model = read_table(spark, f"{model_root}/model", schema=L.MODEL_SCHEMA)
    later = attach_positions(usable_readings(readings).filter(F.col("obs_date") >= F.lit(cutoff)), catalog)
    found = L.forecast(model, later).select("station", "obs_date", "obs_time", "value", "predicted_temp")
    mean = attach_positions(usable_readings(history), catalog).agg(exact_mean("value")).first()[0] or 0.0
    write_table(L.errors(found, mean), f"{model_root}/errors")
    return found


def learned_temperature_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """Every reading from ``cutoff`` on with the forecast of a model learnt from the earlier ones."""
    return run_learned_forecast(spark, data_dir, fresh_work_dir(spark, "learned-forecast"), cutoff)
