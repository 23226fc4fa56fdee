"""Small invented inputs with hand-checked results, covering every year and
threshold boundary of the reports and the forecast defaults."""

from __future__ import annotations

import datetime as dt
import os

from meteoflow.sources import text

# Made-up readings for the tests; they sit on the year and threshold boundaries.
TEMPERATURE = """\
9;1949-07-01;12:00:00;25.0;G
9;1950-07-01;12:00:00;10.0;G
9;1959-07-01;12:00:00;10.1;G
9;1960-12-31;06:00:00;-8.0;G
9;2013-07-01;06:00:00;12.0;G
9;2013-07-01;09:00:00;12.0;Y
9;2013-07-01;15:00:00;24.0;G
9;2013-07-02;12:00:00;20.0;G
10;2013-07-01;12:00:00;20.0;G
10;2013-11-04;18:00:00;3.0;G
10;2014-07-01;12:00:00;30.0;G
20;2014-07-01;12:00:00;30.0;G
20;2015-07-01;12:00:00;30.1;G
30;2013-01-15;00:00:00;-15.0;G
"""

PRECIPITATION = """\
9;1959-07-01;06:00:00;60.0;G
9;1959-07-01;18:00:00;40.0;G
9;1960-01-01;06:00:00;0.0;G
9;2014-07-01;06:00:00;4.0;G
9;2014-07-02;06:00:00;6.0;Y
10;2014-07-01;06:00:00;200.0;G
10;2015-01-01;06:00:00;5.0;G
20;2014-07-01;06:00:00;150.0;G
40;2014-07-01;06:00:00;120.0;G
"""

# The stray quote, the extra field and the non-ASCII name are deliberate.
STATIONS = """\
9;A;x;58.4274;14.826
10;B;x;59.4274;14.826
20;"C;x;65.0;20.0;extra
30;Ö;x;56.0;13.0
"""

# Station 10 is listed twice; station 30 has no precipitation.
REGION = """\
9;A
10;B
10;B
30
"""

FORECAST_TIMES = ("23:59:59", "22:00:00", "20:00:00", "18:00:00", "16:00:00", "14:00:00",
                  "12:00:00", "10:00:00", "08:00:00", "06:00:00", "04:00:00")

# Expected forecasts at the default place and date, to six decimals: summed and
# multiplied kernels with the date kernel 1, then both with the seasonal kernel.
FORECASTS = {
    "23:59:59": (10.346746, 10.503101, 10.217849, 10.111127),
    "22:00:00": (10.388436, 10.634593, 10.261012, 10.243963),
    "20:00:00": (10.461796, 10.851882, 10.337325, 10.465992),
    "18:00:00": (10.547432, 11.093298, 10.426592, 10.714472),
    "16:00:00": (10.622262, 11.292262, 10.504743, 10.921013),
    "14:00:00": (10.665816, 11.396960, 10.550410, 11.031646),
    "12:00:00": (10.666103, 11.382501, 10.551050, 11.019694),
    "10:00:00": (10.623164, 11.254457, 10.506625, 10.889992),
    "08:00:00": (10.548975, 11.045899, 10.429512, 10.676170),
    "06:00:00": (10.463756, 10.809751, 10.340706, 10.432750),
    "04:00:00": (10.390173, 10.607339, 10.263818, 10.223077),
}


def write(folder: str, name: str, content: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(content)
    return path


def load(spark, folder: str):
    """The golden inputs as DataFrames shaped like the stored tables."""
    t = text.read_temperature(spark, write(folder, "temperature.csv", TEMPERATURE))
    p = text.read_precipitation(spark, write(folder, "precipitation.csv", PRECIPITATION))
    cat = text.stations_as_catalog(text.read_stations(spark, write(folder, "stations.csv", STATIONS)))
    reg = text.read_region_stations(spark, write(folder, "region.csv", REGION), "Golden")
    targets = spark.createDataFrame(
        [(i, 58.4274, 14.826, dt.date(2013, 11, 4), t) for i, t in enumerate(FORECAST_TIMES)],
        "target_id bigint, target_lat double, target_lon double, target_date date, target_time string",
    )
    return t, p, cat, reg, targets
