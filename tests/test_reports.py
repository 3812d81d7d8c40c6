"""Dashboard and map reports against independently written SQL."""

from __future__ import annotations

import pytest

from tests.conftest import duck_for, rows_of_spark, rows_of_sql, same_rows, table_root
from wardstats.plans import reports as r

CASES = [
    (r.available_weeks, r.AVAILABLE_WEEKS_SQL),
    (r.record_count_trend, r.RECORD_COUNT_TREND_SQL),
    (r.record_count_summary, r.RECORD_COUNT_SUMMARY_SQL),
    (r.recent_bed_summary, r.RECENT_BED_SUMMARY_SQL),
    (r.occupancy_by_rating, r.OCCUPANCY_BY_RATING_SQL),
    (r.capacity_vs_covid_trend, r.CAPACITY_VS_COVID_TREND_SQL),
    (r.covid_trend_extent, r.COVID_TREND_EXTENT_SQL),
    (r.covid_by_rating_trend, r.COVID_BY_RATING_TREND_SQL),
    (r.covid_totals_trend, r.COVID_TOTALS_TREND_SQL),
    (r.covid_by_state, r.COVID_BY_STATE_SQL),
    (r.facility_filter_options, r.FACILITY_FILTER_OPTIONS_SQL),
    (r.emergency_service_map, r.EMERGENCY_SERVICE_MAP_SQL),
    (r.emergency_map_filtered, r.EMERGENCY_MAP_FILTERED_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, tables, job, sql):
    root = table_root(tables)
    got = rows_of_spark(job(spark, root))
    want = rows_of_sql(duck_for(root), sql)
    same_rows(got, want)


def test_trend_is_ordered(spark):
    rows = r.record_count_trend(spark, table_root("sf0.01")).collect()
    weeks = [x.collection_week for x in rows]
    assert weeks == sorted(weeks)
    assert rows[0].prev_week_records is None and rows[0].percent_change is None


def test_recent_summary_labels(spark):
    rows = r.recent_bed_summary(spark, table_root("sf0.01")).orderBy("week_label").collect()
    assert [x.week_label for x in rows] == [f"Week {i}" for i in range(1, len(rows) + 1)]
    assert [x.is_current for x in rows] == [True] + [False] * (len(rows) - 1)
    assert len(rows) == 5


def test_absent_week_gives_empty_reports(spark):
    root = table_root("sf0.01")
    assert r.record_count_summary(spark, root, "1999-01-01").count() == 0
    assert r.occupancy_by_rating(spark, root, "1999-01-01").count() == 0
    assert r.covid_by_state(spark, root, "1999-01-01").count() == 0


def test_empty_score_choice_gives_no_rows(spark):
    assert r.covid_totals_trend(spark, table_root("sf0.01"), scores=()).count() == 0
