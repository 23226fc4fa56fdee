"""Reports that compare stations, fit distributions or learn from the history, on readings made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from meteoflow.functions.columns import gamma
from meteoflow.operators import climate as C
from meteoflow.operators import learned as L
from meteoflow.operators.readings import monthly_midranges
from meteoflow.plans import deliveries, forecasts
from meteoflow.sources.tables import CATALOG_SCHEMA, LANDING_SCHEMA, READING_SCHEMA


def readings(spark, rows):
    return spark.createDataFrame([(s, d, t, v, "G") for s, d, t, v in rows], READING_SCHEMA)


def catalog(spark, places):
    day = dt.datetime(1990, 1, 1)
    return spark.createDataFrame([(s, None, None, lat, lon, day, day, None) for s, lat, lon in places], CATALOG_SCHEMA)


@pytest.mark.parametrize("large", [3e12, 1e23, 1e300])
def test_sums_and_means_take_values_of_any_size(spark, large):
    day = dt.date(2000, 1, 1)
    r = readings(spark, [("1", day, "06:00:00", large), ("1", day, "07:00:00", 10.0), ("2", day, "06:00:00", 0.1), ("2", day, "07:00:00", 0.2)])
    for row, want in ((C.monthly_mean(r), large / 2), (monthly_midranges(r), large / 2)):
        found = {x["station"]: x for x in row.collect()}
        name = "avg_temp" if "avg_temp" in found["1"] else "midrange_temp"
        assert found["1"][name] == pytest.approx(want) and found["2"][name] == pytest.approx(0.15)
    both = {x["station"]: x for x in C.monthly_definitions_compared(r).collect()}
    assert both["1"]["mean_temp"] == pytest.approx(large / 2) == both["1"]["midrange_temp"]


def test_known_return_levels_are_recovered(spark):
    n, location, scale = 4000, 40.0, 10.0
    p = (np.arange(n) + 0.5) / n
    top = location - scale * np.log(-np.log(p))  # a Gumbel distribution, evenly spread
    rows = [(s, dt.date(1, 1, 1).replace(year=1 + i, month=m), "06:00:00", float(x) * f if m == 7 else 1.0)
            for s, f in (("a", 1), ("b", 2)) for i, x in enumerate(top) for m in range(1, 13)]
    found = {r.station: r for r in C.rain_return_levels(readings(spark, rows)).collect()}
    for years in (10, 50, 100):
        want = location - scale * math.log(-math.log(1 - 1 / years))
        assert found["a"][f"level_{years}"] == pytest.approx(want, rel=0.01)
        assert found["b"][f"level_{years}"] == pytest.approx(2 * found["a"][f"level_{years}"])
    assert C.rain_return_levels(readings(spark, [(s, d, t, 5.0) for s, d, t, _ in rows[:1200]])).collect() == []


def test_gamma(spark):
    values = [0.02, 0.5, 1.0, 1.3, 2.0, 4.4]
    found = spark.createDataFrame([(v,) for v in values], "x double").select(gamma(F.col("x"))).collect()
    assert [r[0] for r in found] == pytest.approx([math.gamma(v) for v in values], rel=1e-9)


def test_held_out_values_change_no_forecast(spark, small_dir, scratch):
    found = forecasts.run_learned_forecast(spark, small_dir, f"{scratch}/a")
    errors = spark.read.parquet(f"{scratch}/a/errors/*").first()
    assert errors.n == found.count() > 0 and errors.model <= errors.constant / 2
    assert found.where("predicted_temp is null or isnan(predicted_temp)").isEmpty()
    for name in ("temperature_readings", "station_catalog"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").withColumns(
            {"value": F.expr("if(obs_date >= '2015-01-01', value * -3 + 50, value)")} if name[0] == "t" else {}).write.parquet(f"{scratch}/{name}.parquet")
    other = forecasts.run_learned_forecast(spark, scratch, f"{scratch}/b")
    key = ["station", "obs_date", "obs_time", F.round("predicted_temp", 6)]
    assert found.select(key).exceptAll(other.select(key)).isEmpty()
    place = spark.createDataFrame([("new", 58.0, 15.0, dt.date(2020, 7, 1), "14:00:00"), ("new", 58.0, 15.0, dt.date(2020, 1, 1), "04:00:00")],
                                  "station string, lat double, lon double, obs_date date, obs_time string")
    model = spark.read.schema(L.MODEL_SCHEMA).parquet(f"{scratch}/a/model/*")
    summer, winter = (r.predicted_temp for r in L.forecast(model, place).orderBy(F.desc("obs_date")).collect())
    assert summer > winter + 5


def test_typed_lines_are_read_leniently(spark, scratch):
    lines = ["1;2013-13-40;24:00:00; 1.5 ;G ;more", "x ;1-2-3-4;;nan;\r", "1;2013-02;1;1;G", "1;2013-02-03;1;1,5;G", "", "1;2013-02-03;1;;G", "1;2013-02-03;1;-.5e1;"]
    rows = [("temperature-readings_1.csv", i, x, dt.datetime(2016, 1, 1)) for i, x in enumerate(lines)]
    spark.createDataFrame(rows, LANDING_SCHEMA).write.parquet(f"{scratch}/landing_lines.parquet")
    left_out = Observation()
    found = sorted((tuple(r) for r in deliveries.typed_reading_lines(spark, scratch, left_out=left_out).collect()), key=lambda r: r[:3])
    assert left_out.get == {"lines": 4}
    assert found[:2] == [("1", 2013, 2, 3, "1", -5.0, ""), ("1", 2013, 13, 40, "24:00:00", 1.5, "G ")]
    assert found[2][:5] == ("x ", 1, 2, 3, "") and math.isnan(found[2][5])
    assert spark.sql("select count(*) from typed_readings where month = 2").first()[0] == 2
    with pytest.raises(Exception, match="not a reading line"):
        deliveries.typed_reading_lines(spark, scratch, strict=True).collect()


def test_percentiles_come_from_summaries_within_their_error(spark, small_dir):
    found = deliveries.regional_temperature_percentiles(spark, small_dir).collect()
    merged = deliveries.merge_deliveries_into_temperature_history(spark, small_dir).where("year(obs_date) between 1960 and 2014 and not isnan(value)")
    members = spark.read.parquet(f"{small_dir}/region_members.parquet").select("region", "station").distinct()
    want = {(r.region, r.month): np.sort(r.v) for r in merged.join(members, "station").groupBy("region", F.month("obs_date").alias("month")).agg(
        F.collect_list("value").alias("v")).collect()}
    assert len(found) == len(want) > 0
    for r in found:
        values = want[r.region, r.month]
        assert r.n_readings == len(values)
        for p, x in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            below, upto = np.searchsorted(values, x) / len(values), np.searchsorted(values, x, "right") / len(values)
            assert upto > below and below <= p + 0.02 and upto >= p - 0.02
