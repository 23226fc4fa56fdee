"""A temperature model learnt from the history: where, when in the year and when in the day.

Two ridge regressions make a forecast. The first, over all stations, uses
the position with the season and serves any place. The second adds to it what
is particular to a station, the less the fewer readings it has. Readings are
first reduced to means per station, week and hour, so that every later step is
as large as the stations are many, whatever their readings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.columns import clock_angle, exact_part, season_angle
from meteoflow.operators.readings import usable_readings
from meteoflow.operators.stations import attach_positions

#: Readings' worth of doubt about a station's own terms.
DOUBT = 20.0
MODEL_SCHEMA = "station string, weights array<double>"


def terms() -> list[Column]:
    """What a forecast depends on in time: two waves over the year, two over the day, and the day's by season."""
    season, clock = season_angle(), clock_angle()
    waves = [f(n * a) for a in (season, clock) for n in (1, 2) for f in (F.sin, F.cos)]
    return [F.lit(1.0), *waves, *(f(season) * g(clock) for f in (F.sin, F.cos) for g in (F.sin, F.cos))]


def place_terms() -> list[Column]:
    """The time terms, and the position on its own and with the season."""
    lat, lon, season = (F.col("lat") - 45) / 45, F.col("lon") / 180, season_angle()
    return [*terms(), lat, lon, lat * lat, lat * F.sin(season), lat * F.cos(season)]


def dot(weights: Column, values: list[Column]) -> Column:
    """Sum of the products of an array column and as many columns."""
    return sum((weights[i] * v for i, v in enumerate(values[1:], 1)), weights[0] * values[0])


def learn(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """The model as a table (station, weights): one row for each station, and one without a station for all places.

    Readings without a usable value or without one agreed station position are ignored.
    """
    known = attach_positions(usable_readings(readings), catalog)
    week, hour = F.floor((F.dayofyear("obs_date") - 1) / 7), F.substring("obs_time", 1, 2)
    cells = known.groupBy("station", week.alias("week"), hour.alias("hour")).agg(
        F.min("lat").alias("lat"), F.min("lon").alias("lon"), F.count("value").cast("double").alias("n"),
        (F.sum(exact_part("value")).cast("double") / F.count(exact_part("value"))).alias("y"))
    # The middle of a week and of an hour stand for all readings of the cell.
    cells = cells.where("y is not null").select(
        "station", "lat", "lon", "n", "y", F.date_add(F.lit("2001-01-04").cast("date"), (F.col("week") * 7).cast("int")).alias("obs_date"),
        F.concat("hour", F.lit(":30:00")).alias("obs_time"))
    cells = cells.select("station", "n", "y", F.array(*place_terms()).alias("x"))
    size, own = len(place_terms()), len(terms())

    # Sums of products, added up per task and then over all tasks: a matrix of a fixed size.
    def products(parts):
        total = np.zeros((size, size + 1))
        for p in parts:
            x = np.array(p["x"].tolist()).reshape(-1, size)
            total += (x * p["n"].to_numpy()[:, None]).T @ np.column_stack([x, p["y"]])
        yield pd.DataFrame({"place": np.arange(total.size), "total": total.ravel()})

    sums = cells.mapInPandas(products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toPandas()
    sums = sums["total"].to_numpy().reshape(size, size + 1) if len(sums) else np.zeros((size, size + 1))
    anywhere = np.linalg.solve(sums[:, :size] + DOUBT * np.eye(size), sums[:, size])

    def station_weights(key, p: pd.DataFrame) -> pd.DataFrame:  # one row a week and hour at most
        x = np.array(p["x"].tolist())
        y, x = p["y"].to_numpy() - x @ anywhere, x[:, :own]
        weighted = (x * p["n"].to_numpy()[:, None]).T
        return pd.DataFrame({"station": [key[0]], "weights": [np.linalg.solve(weighted @ x + DOUBT * np.eye(own), weighted @ y)]})

    model = cells.groupBy("station").applyInPandas(station_weights, MODEL_SCHEMA)
    return model.unionByName(cells.sparkSession.createDataFrame([(None, anywhere.tolist())], MODEL_SCHEMA))


def forecast(model: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` (station, lat, lon, obs_date, obs_time and any others) with ``predicted_temp``.

    A station that the model doesn't know gets the forecast for its place.
    """
    anywhere = model.where("station is null").first()["weights"]
    own = model.where("station is not null").select("station", F.col("weights").alias("_weights"))
    place = dot(F.array(*map(F.lit, anywhere)), place_terms())
    station = F.coalesce(dot(F.col("_weights"), terms()), F.lit(0.0))
    return moments.join(own, "station", "left").withColumn("predicted_temp", place + station).drop("_weights")


def errors(forecasts: DataFrame, constant: float) -> DataFrame:
    """Mean absolute error of the forecasts and of predicting ``constant`` everywhere: (n, model, constant)."""
    return forecasts.agg(F.count("value").alias("n"), F.avg(F.abs(F.col("predicted_temp") - F.col("value"))).alias("model"),
                         F.avg(F.abs(F.col("value") - constant)).alias("constant"))
