"""Trend, rating-history and facility jobs against independently written SQL."""

from __future__ import annotations

import pytest
from wardstats.plans import trends as tr


def test_strained_weeks_off_the_weekly_grid_do_not_join_a_run(spark, tmp_path):
    """Weeks on days 0, 3, 14 and 21 (made up for the test) hold no run of three."""
    rows = [("100001", day, 10.0, 9.5) for day in (0, 3, 14, 21)]
    frame = spark.createDataFrame(rows, "hospital_id string, day int, icu_beds double, icu_bed_occupied double")
    frame.selectExpr(
        "hospital_id", "date_add(date'2022-03-04', day) AS collection_week",
        "cast(icu_beds AS decimal(18,4)) AS icu_beds", "cast(icu_bed_occupied AS decimal(18,4)) AS icu_bed_occupied",
    ).write.parquet(str(tmp_path / "weekly_capacity.parquet"))
    assert tr.icu_strain_alerts(spark, str(tmp_path)).count() == 0
    assert tr.icu_strain_alerts(spark, str(tmp_path), min_weeks=2).count() == 1
