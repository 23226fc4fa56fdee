"""Persistent runs: versioned tables, delivery logs and report folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff_rows, spark_rows
from meteoflow.operators import deliveries as D
from meteoflow.plans import deliveries as PD
from meteoflow.plans import suite
from meteoflow.sources import store


def landing(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp")


T1, T2, T3 = dt.datetime(2016, 5, 1, 6), dt.datetime(2016, 5, 2, 6), dt.datetime(2016, 5, 3, 6)
# Made-up delivery lines: a correction (line 1 of the second file) and a bad line.
FIRST = [("temperature-readings_a.csv", 1, "7;2016-04-30;06:00:00;5.0;G", T1),
         ("temperature-readings_a.csv", 2, "7;2016-04-30;07:00:00;x;G", T1)]
SECOND = [("temperature-readings_b.csv", 1, "7;2016-04-30;06:00:00;6.0;G", T2),
          ("temperature-readings_b.csv", 2, "8;2016-04-30;06:00:00;1.0;G", T2)]


HISTORY = [("7", dt.date(2016, 4, 30), "06:00:00", 4.0, "G"), ("7", dt.date(2016, 4, 30), "06:00:00", 4.5, "Y"),
           ("9", dt.date(2016, 4, 30), "06:00:00", None, None)]
READING_DDL = "station string, obs_date date, obs_time string, value double, quality string"


def stored(spark, rows, folder) -> str:
    path = str(folder / "history.parquet")
    spark.createDataFrame(rows, READING_DDL).write.parquet(path)
    return path


@pytest.fixture
def history(spark):
    return spark.createDataFrame(HISTORY, READING_DDL)


@pytest.fixture
def history_path(spark, tmp_path):
    return stored(spark, HISTORY, tmp_path)


def test_versioned_table_replaces_atomically(spark, tmp_path):
    root = str(tmp_path / "t")
    assert store.read_table(spark, root) is None
    assert store.write_table(spark.range(3), root) == 1
    assert store.write_table(spark.range(5), root) == 2
    assert store.read_table(spark, root).count() == 5
    assert store.read_table(spark, root, version=1).count() == 3
    os.makedirs(store.version_path(root, 3))  # an unfinished write: no _SUCCESS marker
    assert store.latest_version(spark, root) == 2
    assert store.write_table(spark.range(1), root) == 4


def test_report_writer_refuses_existing_folder(spark, tmp_path):
    path = str(tmp_path / "r")
    store.write_report(spark.createDataFrame([(1, "a")], "n int, s string"), path)
    with pytest.raises(Exception):
        store.write_report(spark.createDataFrame([(1, "a")], "n int, s string"), path)


def test_merge_runs_apply_each_delivery_once(spark, tmp_path, history, history_path):
    work = str(tmp_path / "merge")
    r1 = PD.run_merge_deliveries(spark, landing(spark, FIRST), history_path, "temperature", work)
    assert r1["merged_deliveries"] == 1
    both = landing(spark, FIRST + SECOND)
    r2 = PD.run_merge_deliveries(spark, both, history_path, "temperature", work)
    assert r2["merged_deliveries"] == 1
    assert PD.run_merge_deliveries(spark, both, history_path, "temperature", work)["merged_deliveries"] == 0
    got = spark_rows(PD.read_merged_history(spark, work))
    want = spark_rows(D.merge_into_history(history, D.accepted_readings(both, "temperature", first_only=False)))
    assert diff_rows(got, want) is None
    assert ("7", dt.date(2016, 4, 30), "06:00:00", 6.0, "G") in got
    q = spark.read.parquet(os.path.join(work, "quarantine")).select("line_no", "reason").collect()
    assert [tuple(r) for r in q] == [(2, "value")]


def test_merge_finds_the_touched_months_in_the_history_once(spark, tmp_path, history, history_path, monkeypatch):
    merge, seen = D.merge_with_lineage, []
    monkeypatch.setattr(D, "merge_with_lineage", lambda current, delivered: seen.append(current) or merge(current, delivered))
    PD.run_merge_deliveries(spark, landing(spark, FIRST), history_path, "temperature", str(tmp_path / "merge"))
    touched = history.filter(F.month("obs_date") == 4).filter(F.year("obs_date") == 2016)
    assert sorted(map(str, seen[0].select(*history.columns).collect())) == sorted(map(str, touched.collect())) != []
    assert not [f for f in seen[0].inputFiles() if history_path in f]


def test_merge_looks_up_only_slots_of_the_days_in_the_history(spark, history, monkeypatch):
    """Two of the three delivered slots are newer than the history, so the one left is few enough to broadcast."""
    monkeypatch.setattr(D, "MAX_BROADCAST_SLOTS", 1)
    # Made-up delivery lines.
    lines = [("temperature-readings_a.csv", i, f"7;{day};06:00:00;5.0;G", T3)
             for i, day in enumerate(["2016-04-30", "2016-05-01", "2016-05-02"])]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = D.merge_into_history(history, D.accepted_readings(landing(spark, lines), "temperature", first_only=False))
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        new = [("7", dt.date(2016, 4, 30) + dt.timedelta(i), "06:00:00", 5.0, "G") for i in range(3)]
        assert diff_rows(spark_rows(merged), [*new, HISTORY[2]]) is None
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_merge_run_parses_lines_once(spark, tmp_path, history_path, monkeypatch):
    seen, merge = [], D.merge_with_lineage
    monkeypatch.setattr(D, "merge_with_lineage", lambda current, delivered: seen.append(delivered) or merge(current, delivered))
    PD.run_merge_deliveries(spark, landing(spark, SECOND), history_path, "temperature", str(tmp_path / "merge"))
    assert len(seen) == 1 and "RLIKE" not in seen[0]._jdf.queryExecution().executedPlan().toString()


def test_merge_keeps_later_delivery_when_an_earlier_one_arrives_late(spark, tmp_path, history_path):
    work = str(tmp_path / "merge")
    PD.run_merge_deliveries(spark, landing(spark, SECOND), history_path, "temperature", work)
    PD.run_merge_deliveries(spark, landing(spark, FIRST + SECOND), history_path, "temperature", work)
    got = spark_rows(PD.read_merged_history(spark, work).filter(F.col("station") == "7"))
    assert got == [("7", dt.date(2016, 4, 30), "06:00:00", 6.0, "G")]


def test_ledger_appends_new_deliveries_only(spark, tmp_path):
    root = str(tmp_path / "ledger")
    assert PD.run_delivery_ledger(spark, landing(spark, FIRST), root) == 1
    again = FIRST + [("temperature-readings_a.csv", 1, "7;2016-04-30;06:00:00;5.0;G", T3)]
    assert PD.run_delivery_ledger(spark, landing(spark, again), root) == 1
    assert PD.run_delivery_ledger(spark, landing(spark, again), root) == 0
    rows = {(r["received_at"], r["redelivery"], r["n_accepted"]) for r in spark.read.parquet(root).collect()}
    assert rows == {(T1, False, 1), (T3, True, 1)}


def test_ledger_follows_lines_and_deliveries_that_land_late(spark, tmp_path):
    root = str(tmp_path / "ledger")
    redelivered = [("temperature-readings_a.csv", 1, "7;2016-04-30;06:00:00;5.0;G", T3)]
    for now in (redelivered, redelivered + FIRST[:1], redelivered + FIRST):
        assert PD.run_delivery_ledger(spark, landing(spark, now), root) == 1
    assert PD.run_delivery_ledger(spark, landing(spark, redelivered + FIRST), root) == 0
    got = spark_rows(PD.read_delivery_ledger(spark, root))
    assert diff_rows(got, spark_rows(D.ledger(landing(spark, redelivered + FIRST)))) is None


def test_refresh_carries_over_untouched_stations(spark, tmp_path):
    work, path = str(tmp_path / "refresh"), stored(spark, [("7", dt.date(2010, 4, 30), "06:00:00", 4.0, "G"),
                                                           ("9", dt.date(2010, 4, 30), "06:00:00", 2.0, "G")], tmp_path)
    lines = [("temperature-readings_a.csv", 1, "7;2010-04-29;06:00:00;6.0;G", T1)]
    PD.run_refresh_monthly_mean(spark, landing(spark, lines), path, work)
    lines += [("temperature-readings_b.csv", 1, "7;2010-04-29;06:00:00;8.0;G", T2)]
    PD.run_refresh_monthly_mean(spark, landing(spark, lines), path, work)
    assert sorted(spark_rows(PD.read_monthly_means(spark, work))) == [(2010, 4, "7", 6.0), (2010, 4, "9", 2.0)]


def test_a_month_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(40_000).selectExpr("string(id % 50) station", "date'2010-04-01' + int(id % 30) obs_date",
                                          "string(id) obs_time", "1.0D value", "'G' quality")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.write_months(rows, str(tmp_path), "obs_date", "one", None)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "parts" / "one").glob("*.parquet"))) > 1
    assert store.read_months(spark, str(tmp_path), READING_DDL, months=[201004]).count() == 40_000


def test_distant_months_are_separate_date_ranges(spark, tmp_path):
    path = stored(spark, HISTORY, tmp_path)
    store.start_months(spark, str(tmp_path / "t"), path)
    plan = store.read_months(spark, str(tmp_path / "t"), READING_DDL, months=[196001, 196002, 201604])
    assert plan.count() == 3
    pushed = plan._jdf.queryExecution().executedPlan().toString()
    assert "1960-03-01" in pushed and "2016-04-01" in pushed


def test_report_suite_writes_nine_folders_and_refuses_reuse(spark, small_dir, tmp_path):
    root = str(tmp_path / "reports")
    first = suite.run_climate_reports(spark, small_dir, root)
    assert len(first) == 9 and all(n is not None for _, n in first)
    assert sorted(os.listdir(root)) == sorted(name for name, _ in first)
    again = suite.run_climate_reports(spark, small_dir, root)
    assert all(n is None for _, n in again)


def test_report_suite_scans_temperatures_once_for_related_reports(spark, odd_dir, tmp_path, monkeypatch):
    """The odd tables hold missing values, NaNs and repeated rows; every report is as over all readings."""
    from meteoflow.operators import climate as C
    from meteoflow.sources import tables as T

    readings, rain, loads = T.temperature(spark, odd_dir), T.precipitation(spark, odd_dir), []
    monkeypatch.setattr(suite.T, "temperature", lambda *_: loads.append(1) or readings)
    suite.run_climate_reports(spark, odd_dir, str(tmp_path / "reports"))
    assert len(loads) == 4
    want = {"yearly_temperature_extremes": C.yearly_extremes(readings), "station_yearly_min_temperature": C.station_yearly_min(readings),
            "station_yearly_max_temperature": C.station_yearly_max(readings), "monthly_warm_reading_counts": C.monthly_warm_counts(readings),
            "monthly_warm_distinct_temperatures": C.monthly_warm_distinct(readings), "warm_wet_station_screen": C.warm_wet_screen(readings, rain)}
    for name, report in want.items():
        got = store.read_report(spark, str(tmp_path / "reports" / name), report.schema)
        assert [tuple(r) for r in got.collect()] == [tuple(r) for r in report.collect()], name


def test_condensed_readings_keep_those_without_date_or_station(spark):
    from meteoflow.operators import climate as C
    from meteoflow.sources import tables as T

    day, nan = dt.date(2000, 7, 31), float("nan")
    rows = [("1", None, None, 26.0, None), ("1", day, None, 25.0, None), (None, day, None, 27.0, None), (None, day, None, 27.0, None),
            ("2", day, None, nan, None), ("2", day, None, None, None)]
    readings = spark.createDataFrame(rows, T.READING_SCHEMA)
    for report in (C.station_alltime_max, C.station_yearly_min, C.station_yearly_max, C.yearly_extremes):
        assert {*report(C.station_year_extremes(readings)).collect()} == {*report(readings).collect()} != set()
    for report in (C.monthly_warm_counts, C.monthly_warm_distinct):
        assert report(C.monthly_warm_values(readings)).collect() == report(readings).collect() != []


def test_merge_rewrites_only_touched_months(spark, tmp_path):
    work = str(tmp_path / "merge")
    path = stored(spark, HISTORY + [("7", dt.date(1999, 1, 1), "06:00:00", 1.0, "G")], tmp_path)
    PD.run_merge_deliveries(spark, landing(spark, FIRST), path, "temperature", work)
    manifest = {r["month"]: r["path"] for r in store.read_manifest(spark, f"{work}/history").collect()}
    assert manifest == {None: path, 201604: manifest[201604]}
    assert "/parts/" in manifest[201604]
    got = PD.read_merged_history(spark, work).filter(F.col("obs_date") == dt.date(1999, 1, 1)).count()
    assert got == 1


def test_refresh_monthly_mean_matches_full_recomputation(spark, tmp_path, small_dir):
    from meteoflow.operators.readings import monthly_means, usable_readings
    from meteoflow.sources import tables as T

    work = str(tmp_path / "refresh")
    lines = T.landing_lines(spark, small_dir)
    base = T.temperature(spark, small_dir)
    base_path = T.table_path(small_dir, "temperature_readings")
    first_files = lines.filter(F.col("received_at") < dt.datetime(2016, 7, 1))
    PD.run_refresh_monthly_mean(spark, first_files, base_path, work)
    report = PD.run_refresh_monthly_mean(spark, lines, base_path, work)
    assert report["refreshed_months"]
    got = spark_rows(PD.read_monthly_means(spark, work))
    merged = D.merge_into_history(base, D.accepted_readings(lines, "temperature", first_only=False))
    want = spark_rows(monthly_means(usable_readings(merged, 1960, 2014)).select("year", "month", "station",
                                                                                 "mean_temp"))
    assert diff_rows(got, want) is None


def test_forecast_run_writes_predictions_and_reports_left_out_readings(spark, tmp_path, small_dir):
    from meteoflow.plans import forecasts as PF
    from meteoflow.sources import tables as T

    root = str(tmp_path / "forecast")
    report = PF.run_kernel_forecast(spark, small_dir, root)
    assert report["version"] == 1
    assert store.read_table(spark, root).count() == T.targets(spark, small_dir).count()
    assert report["missing_station"] >= 0 and report["conflicting_position"] >= 0
    usable = T.temperature(spark, small_dir).filter(F.col("value").isNotNull() & ~F.isnan("value")).count()
    kept = PF.readings_with_coordinates(spark, small_dir).count()
    assert usable - kept == report["missing_station"] + report["conflicting_position"]


def test_deduplicated_history_is_a_fixed_point(spark, tmp_path, small_dir):
    from meteoflow.operators import quality as Q
    from meteoflow.plans import quality as PQ

    root = str(tmp_path / "dedup")
    assert PQ.run_deduplicate_reading_history(spark, small_dir, root) == 1
    once = store.read_table(spark, root)
    t = once.filter(F.col("kind") == "temperature").drop("kind")
    p = once.filter(F.col("kind") == "precipitation").drop("kind")
    assert diff_rows(spark_rows(Q.deduplicated(t, p)), spark_rows(once)) is None


def test_batch_ingest_rerun_writes_nothing_twice(spark, tmp_path, small_dir):
    from meteoflow.sources import tables as T

    landing = str(tmp_path / "landing")
    T.landing_lines(spark, small_dir).write.parquet(landing)
    work = str(tmp_path / "ingest")
    first = PD.run_ingest_deliveries(spark, landing, work)
    again = PD.run_ingest_deliveries(spark, landing, work)
    assert first == again and first["readings"] > 0
