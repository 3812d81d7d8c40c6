"""Load audits and transfer options against SQL, replay and brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tests.conftest import duck_for, rows_of_spark, rows_of_sql, same_rows, table_root
from tests.feeds import capacity_row, rating_row, write_tables
from tests.test_bruteforce import _haversine, _table
from wardstats.plans import audits, loads, sites
from wardstats.schemas import LOCATION_COLUMNS, PROFILE_COLUMNS


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (audits.ignored_corrections, audits.IGNORED_CORRECTIONS_SQL),
    (audits.bad_id_matches, audits.BAD_ID_MATCHES_SQL),
    (audits.weekly_total_revisions, audits.WEEKLY_TOTAL_REVISIONS_SQL),
], ids=["ignored_corrections", "bad_id_matches", "weekly_total_revisions"])
def test_audit_matches_sql(spark, tables, job, sql):
    root = table_root(tables)
    got = rows_of_spark(job(spark, root))
    assert got
    same_rows(got, rows_of_sql(duck_for(root), sql))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_replaying_the_change_log_gives_the_merged_facilities(spark, tables):
    root = table_root(tables)
    order = {f["file_id"]: (f["arrived_at"], f["file_id"]) for f in _table("feed_files", tables)}
    columns = [*LOCATION_COLUMNS, *PROFILE_COLUMNS]
    text = lambda v: None if v is None else str(v).lower() if isinstance(v, bool) else str(v)
    now = {f["id"]: {c: text(f[c]) for c in columns} for f in _table("facilities", tables)}
    log = sorted(audits.facility_change_log(spark, root).collect(), key=lambda r: order[r.file_id])
    assert log and len({(r.file_id, r.id, r.column) for r in log}) == len(log)
    new = {}
    for r in log:
        if r.id not in now:
            assert r.inserted
            now[r.id], new[r.id] = dict.fromkeys(columns), r.file_id
        assert r.inserted == (new.get(r.id) == r.file_id)
        assert now[r.id][r.column] == r.old_value != r.new_value
        now[r.id][r.column] = r.new_value
    merged = {r["id"]: {c: text(r[c]) for c in columns} for r in loads.merge_facility_dimension(spark, root).collect()}
    assert {i: v for i, v in merged.items() if i in now or any(v.values())} == now


def test_change_log_follows_both_feeds(spark, tmp_path):
    # Made-up files: two capacity files around a ratings file, the last one without a name.
    week = "2022-01-07"
    root = write_tables(
        spark, str(tmp_path / "t"), files=[(1, "capacity", None, 0), (2, "ratings", "2022-01-01", 1), (3, "capacity", None, 2), (4, "capacity", None, 3)],
        capacity=[capacity_row(f, 1, "100001", week, name=n) for f, n in ((1, "North"), (3, "NA"), (4, "NA"))],
        ratings=[rating_row(2, 1, "100001", emergency="No")],
    )
    rows = audits.facility_change_log(spark, root).collect()
    assert {r.column for r in rows if r.file_id == 1 and r.inserted} == set(LOCATION_COLUMNS)
    assert {(r.column, r.old_value, r.new_value, r.inserted) for r in rows if r.file_id == 2} == {
        ("type_of_hospital", None, "Acute Care", False), ("type_of_ownership", None, "Private", False), ("emergency_service", None, "false", False),
    }
    assert [(r.column, r.old_value, r.new_value) for r in rows if r.file_id > 2] == [("name", "North", None)]
    assert [r.new_value for r in rows if r.column == "latitude"] == ["32.000000"]


def test_change_log_sorts_values_without_column_names(spark):
    series = audits._facility_series(loads.Backlog(spark, table_root("sf0.001")))
    assert dict(series.dtypes)["values"] == "array<string>"
    assert {len(r["values"]) for r in series.select("values").distinct().collect()} == {len(LOCATION_COLUMNS), len(PROFILE_COLUMNS)}


def test_a_busy_address_suggests_no_id(spark, tmp_path):
    # Made-up rows: two facilities share one address, a third has its own.
    week = "2022-01-07"
    rows = [("100001", "1 Main St"), ("100002", " 1  main ST"), ("100003", "2 Elm"), ("1003", "2 ELM "), ("x", "1 Main St"), (None, "9 New Rd"), ("NA", None)]
    root = write_tables(spark, str(tmp_path / "t"), capacity=[capacity_row(1, i, pk, week, address=a) for i, (pk, a) in enumerate(rows)])
    got = {r.line_no: (r.hospital_pk, r.candidates, r.suggested_id) for r in audits.bad_id_matches(spark, root).collect()}
    assert got == {3: ("1003", 1, "100003"), 4: ("x", 2, None), 5: (None, 0, None), 6: (None, 0, None)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_transfer_options_brute_force(spark, tables):
    places = {f["id"]: (float(f["latitude"]), float(f["longitude"])) for f in _table("facilities", tables) if f["latitude"] is not None and f["longitude"] is not None}
    weeks = defaultdict(list)
    for r in _table("weekly_capacity", tables):
        if r["hospital_id"] in places and r["icu_beds"] is not None and r["icu_bed_occupied"] is not None:
            weeks[r["collection_week"]].append((r["hospital_id"], r["icu_beds"], r["icu_beds"] - r["icu_bed_occupied"]))
    want = {}
    for week, rows in weeks.items():
        for hospital in (h for h, beds, free in rows if beds > 0 and free < 1):
            want[hospital, week] = min(((_haversine(places[hospital], places[h]), h, free) for h, _, free in rows if free >= 1 and h != hospital), default=(None,) * 3)
    got = sites.icu_transfer_options(spark, table_root(tables)).collect()
    assert want and len(got) == len(want)
    for r in got:
        distance, nearest, free = want[r.hospital_id, r.collection_week]
        assert (r.nearest_id, r.free_icu_beds) == (nearest, free)
        assert r.distance_km == distance or math.isclose(r.distance_km, distance, rel_tol=1e-9, abs_tol=1e-9)
