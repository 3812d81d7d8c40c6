"""The command line runs a report job and writes its rows."""

from __future__ import annotations

from tests.conftest import table_root
from wardstats.__main__ import main


def test_report_command_writes_rows(spark, tmp_path):
    out = str(tmp_path / "weeks")
    main(["report", "available_weeks", "--tables", table_root("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["collection_week", "week_text"]
    assert written.count() > 0


def test_report_command_takes_a_week(spark, tmp_path):
    out = str(tmp_path / "state")
    main(["report", "covid_by_state", "--tables", table_root("sf0.01"), "--week", "2022-08-19", "--out", out])
    assert spark.read.parquet(out).columns == ["state", "covid_beds"]
