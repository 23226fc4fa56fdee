"""The regional precipitation report made from text files, with known answers."""

from __future__ import annotations

import pytest

from meteoflow.plans.io import precipitation_report_from_text


def test_report_from_text_files(spark, tmp_path):
    # Made-up files: station 2 has two positions, station 3 is in no region, region "N;1" lists no station that reports.
    files = {
        "readings/a.csv": "1;2000-01-01;06:00:00;1.5;G\n1;2000-01-02;06:00:00;0.5;Y\n2;2000-01-05;06:00:00;4.0;G\n",
        "readings/b.csv": "2;1959-12-31;06:00:00;9.0;G\n3;2000-01-01;06:00:00;7.0;G\n1;2000-02-01;06:00:00;NaN;G\n1;2000-02-01;07:00:00;3.0;\n",
        "stations/a.csv": "1;One;5;58.0;15.0\n2;Two;5;58.0;16.0\n2;Two;5;59.0;16.0\n",
        f"regions/list=r{'S'.encode().hex()}/a.csv": "1;\n2;\n1;\n",
        f"regions/list=r{'N;1'.encode().hex()}/a.csv": "4;\n",
    }
    for name, content in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    report = precipitation_report_from_text(spark, str(tmp_path), str(tmp_path / "report"))
    got = {(r.region, r.year, r.month): (r.avg_precip, r.n_stations, r.n_located) for r in report.collect()}
    assert got == {("S", 2000, 1): (3.0, 2, 1), ("S", 2000, 2): (3.0, 1, 1)}
    assert spark.sql("SELECT count(*) FROM precipitation_from_text").first()[0] == 7
    with pytest.raises(Exception, match="exist"):
        precipitation_report_from_text(spark, str(tmp_path), str(tmp_path / "report"))
