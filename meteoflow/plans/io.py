"""Reports made from delimited text files alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators.climate import all_regions_monthly_precipitation
from meteoflow.operators.readings import with_calendar
from meteoflow.operators.stations import unique_positions
from meteoflow.sources import text
from meteoflow.sources.store import stored, write_report

#: View over the precipitation readings that a report from text files reads.
TEXT_VIEW = "precipitation_from_text"


def precipitation_report_from_text(spark: SparkSession, folder: str, report_path: str) -> DataFrame:
    """Monthly precipitation of every region from a folder of text files, also written to ``report_path``.

    The readings, with year, month and day, stay open to SQL as the view
    ``precipitation_from_text``. Fails if ``report_path`` exists.
    """
    readings = text.read_precipitation(spark, f"{folder}/readings").withColumn("station", F.coalesce("station", F.lit("")))
    text.register_view(with_calendar(readings), TEXT_VIEW)
    report = stored(all_regions_monthly_precipitation(
        spark.table(TEXT_VIEW), text.read_region_lists(spark, f"{folder}/regions"),
        positions=unique_positions(text.read_stations(spark, f"{folder}/stations", checked=False))), "regional-report")
    write_report(report, report_path)
    return report
