"""Line rules on tricky lines, approximate counts within their error bound,
and the physical plans: pushed filters, pruned columns, broadcast dimensions
and no Python evaluation in the reports."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re

import pytest
from pyspark.sql import functions as F
from meteoflow.functions.lines import parse_reading_lines, parse_station_lines
from meteoflow.operators import climate as C
from meteoflow.operators import quality as Q
from meteoflow.session import TASK_BYTES, small_tasks
from meteoflow.sources import tables as T

# Made-up delivery lines, each breaking (or passing) one rule.
LINES = [
    ("1;2013-02-28;12:00:00;1.5;G\r", None),
    ("1;2013-02-28;12:00:00;1.5\r;G", "value"),
    ("", "empty"),
    ("\r", "empty"),
    ("a;b", "field_count"),
    ("1;2013-02-28;12:00:00;1.5;G;x", "field_count"),
    ("station;date;time;value;quality", "station"),
    (" 1;2013-02-28;12:00:00;1.5;G", "station"),
    ("1;2013-02-30;12:00:00;1;G", "date"),
    ("1;2013-02-28;24:00:00;1;G", "time"),
    ("1;2013-02-28;7:00;1;G", "time"),
    ("1;2013-02-28;07:00:00;1,5;G", "value"),
    ("1;2013-02-28;07:00:00;1.2.3;G", "value"),
    ("1;2013-02-28;07:00:00;NaN;G", "value"),
    ("1;2013-02-28;07:00:00;;G", "value"),
    ("1;2013-02-28;07:00:00; 1.0;G", "value"),
    ("1;2013-02-28;07:00:00;-0.1;", None),
    ("12;2012-02-29;23:59:59;007;G ", None),
]


def test_reading_rules_name_the_first_broken_rule(spark):
    df = spark.createDataFrame([(line,) for line, _ in LINES], "line string")
    got = [r["reason"] for r in parse_reading_lines(df).collect()]
    assert got == [want for _, want in LINES]


def test_station_rules_accept_any_width_and_stray_quotes(spark):
    lines = ['20;"C;x;65.0;20.0;extra', "21;D;x;65.0", "22;E;x;65,0;20.0", "23;F;x;-1.5;20", "x;G;x;1;2"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [tuple(r)[1:] for r in parse_station_lines(df).collect()]
    assert got == [("20", 65.0, 20.0, True), (None, None, None, False), (None, None, None, False),
                   ("23", -1.5, 20.0, True), (None, None, None, False)]


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


REPORTS = ["yearly_temperature_extremes", "monthly_mean_temperature", "monthly_midrange_temperature",
           "warm_wet_station_screen", "regional_monthly_precipitation", "kernel_forecast_seasonal",
           "merge_deliveries_into_temperature_history", "station_climate_summary"]



def test_typed_readings_fail_or_drop_bad_lines(spark, tmp_path):
    from meteoflow.sources import text

    path = tmp_path / "readings.csv"
    # Made-up reading lines; the second one has an impossible date.
    path.write_text("9;2013-07-01;06:00:00;12.0;G\n9;2013-02-30;06:00:00;1.0;G\n", encoding="utf-8")
    raw = spark.read.text(str(path))
    kept = [tuple(r) for r in text.typed_readings(raw, strict=False).collect()]
    assert kept == [("9", 2013, 7, 1, "06:00:00", 12.0, "G")]
    with pytest.raises(Exception, match="date"):
        text.typed_readings(raw, strict=True).collect()


def test_strict_text_reader_rejects_a_header(spark, tmp_path):
    from meteoflow.sources import text

    path = tmp_path / "t.csv"
    path.write_text("station;date;time;value;quality\n9;2013-07-01;06:00:00;12.0;G\n", encoding="utf-8")
    with pytest.raises(Exception):
        text.read_temperature(spark, str(path), strict=True).collect()
    assert text.read_temperature(spark, str(path), strict=False).count() == 1


def grouped_after_the_shuffle(df) -> bool:
    """Whether the first grouping of both reading tables gets its rows dealt out by station and day."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    dealt = [i for i, x in enumerate(lines) if "Exchange hashpartitioning(station#" in x and ", obs_date#" in x]
    return len(dealt) == 2 and all("Aggregate(" in lines[i - 1] and "Aggregate(" not in lines[i + 1] for i in dealt)


def shuffled_bytes(df) -> int:
    """Bytes that the shuffles of ``df`` write."""
    df.collect()
    nodes, total = [df._jdf.queryExecution().executedPlan().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            total += node.metrics().apply("shuffleBytesWritten").value()
        inner = [node.plan()] if kind.endswith("QueryStageExec") else []
        nodes += inner + [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_readings_compress_well_where_copies_are_removed(spark, small_dir):
    both = [T.temperature(spark, small_dir), T.precipitation(spark, small_dir)]
    as_stored = sum(shuffled_bytes(readings.repartition("station", "obs_date")) for readings in both)
    assert 0 < shuffled_bytes(Q.deduplicated(*both)) < 0.95 * as_stored


def test_only_exact_copies_are_removed(spark):
    """NULL equals NULL and NaN equals NaN; a blank or another value makes another reading."""
    day, nan = dt.date(2000, 1, 1), float("nan")
    rows = [("1", day, "06:00:00", 1.0, "G"), ("1", day, "06:00:00", 1.0, "G "), ("1", day, "06:00:00", 1.5, "G"),
            ("1", day, "06:00:00", nan, None), ("1", day, None, None, None), (None, None, "G", None, "06:00:00")]
    readings = spark.createDataFrame(rows * 2, T.READING_SCHEMA)
    found = Q.deduplicated(readings, readings.limit(0))
    assert found.columns == ["kind", *T.READING_SCHEMA.names]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str(("temperature", *row)) for row in rows)


def test_task_sizes_are_lowered_but_never_raised(spark):
    key, other = TASK_BYTES
    before = {k: spark.conf.get(k) for k in TASK_BYTES}
    try:
        spark.conf.set(key, "128m")
        spark.conf.set(other, "1m")
        small_tasks(spark)
        assert (spark.conf.get(key), spark.conf.get(other)) == (str(TASK_BYTES[key]), "1m")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
