"""Run the nine standard climate reports and write each to its own folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T_

from meteoflow.operators import climate as C
from meteoflow.plans.climate import DEFAULT_REGION
from meteoflow.session import fresh_work_dir
from meteoflow.sources import tables as T
from meteoflow.sources.store import stored, write_report

SUITE_SCHEMA = T_.StructType([T_.StructField("report", T_.StringType()), T_.StructField("n_rows", T_.LongType())])


def _reports(spark: SparkSession, data_dir: str, region: str) -> list[tuple[str, Callable[[], DataFrame]]]:
    # Each report builds its own plan over freshly loaded tables, or over readings
    # condensed by the first report that needs them. If condensing fails, nothing is
    # kept and the next report tries again, so one report's failure cannot affect
    # another's rows.
    def temp() -> DataFrame:
        return T.temperature(spark, data_dir)

    def prec() -> DataFrame:
        return T.precipitation(spark, data_dir)

    @cache
    def extremes() -> DataFrame:
        return stored(C.station_year_extremes(temp()), "station-year-extremes")

    @cache
    def warm() -> DataFrame:
        return stored(C.monthly_warm_values(temp()), "monthly-warm-values")

    return [
        ("yearly_temperature_extremes", lambda: C.yearly_extremes(extremes())),
        ("station_yearly_min_temperature", lambda: C.station_yearly_min(extremes())),
        ("station_yearly_max_temperature", lambda: C.station_yearly_max(extremes())),
        ("monthly_warm_reading_counts", lambda: C.monthly_warm_counts(warm())),
        ("monthly_warm_distinct_temperatures", lambda: C.monthly_warm_distinct(warm())),
        ("monthly_midrange_temperature", lambda: C.monthly_midrange(temp())),
        ("monthly_mean_temperature", lambda: C.monthly_mean(temp())),
        ("warm_wet_station_screen", lambda: C.warm_wet_screen(extremes(), prec())),
        ("regional_monthly_precipitation",
         lambda: C.regional_monthly_precipitation(prec(), T.region_members(spark, data_dir), region)),
    ]


def run_climate_reports(spark: SparkSession, data_dir: str, output_root: str,
                        region: str = DEFAULT_REGION) -> list[tuple[str, int | None]]:
    """Write each report as ``;``-separated text to ``output_root/<report>``.

    Every report is its own Spark job that reads its inputs once at most;
    reports on extremes share one scan, and so do those on warm readings. The row
    count comes from the written folder, not from a second pass over the
    inputs. A failing report is recorded with ``None`` and the others run on.
    An existing report folder is an error for that report.
    """
    out: list[tuple[str, int | None]] = []
    for name, build in _reports(spark, data_dir, region):
        path = f"{output_root.rstrip('/')}/{name}"
        try:
            write_report(build(), path)
            n = spark.read.text(path).count()
        except Exception as err:  # one report failing must not stop the others
            print(f"report {name} failed: {err}")
            n = None
        out.append((name, n))
    return out


def climate_report_suite(spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Run the nine climate reports into a fresh folder and list what each produced."""
    root = fresh_work_dir(spark, "climate-reports")
    return spark.createDataFrame(run_climate_reports(spark, data_dir, root, region), SUITE_SCHEMA)
