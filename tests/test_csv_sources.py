"""Reading delivered CSV files: header binding, quoting, line order (rows made up for the tests)."""

from __future__ import annotations

import csv

import pytest

from tests.feeds import CAPACITY_TEXT, capacity_row
from wardstats.schemas import RATING_HEADERS
from wardstats.sources.csv import CAPACITY_HEADERS, scan_capacity_csv, scan_ratings_csv


def _write(path, header, rows):
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if r.get(h) is None else r[h] for h in header])


def test_capacity_csv_round_trip_with_reordered_and_extra_columns(spark, tmp_path):
    rows = [
        capacity_row(7, i + 1, f"{i:06d}", "2022-09-23", name=f'Hospital "{i}", Inc.', zip_code="02115")
        for i in range(300)
    ]
    rows[5]["hospital_name"] = "Line one\nline two"
    header = list(reversed(CAPACITY_TEXT)) + ["unused_extra"]
    path = tmp_path / "capacity.csv"
    _write(path, header, rows)
    got = scan_capacity_csv(spark, [(7, str(path))]).orderBy("line_no").collect()
    assert len(got) == len(rows)
    for r, g in zip(rows, got):
        assert g.file_id == 7 and g.line_no == r["line_no"]
        for h in CAPACITY_HEADERS:
            want = r[h] if r[h] not in (None, "") else None
            assert g[h] == want, (h, g[h], want)


def test_capacity_csv_missing_header_is_an_error(spark, tmp_path):
    path = tmp_path / "bad.csv"
    _write(path, ["hospital_pk", "collection_week"], [capacity_row(1, 1, "000001", "2022-09-23")])
    with pytest.raises(ValueError):
        scan_capacity_csv(spark, [(1, str(path))])


def test_ratings_csv_headers_with_spaces(spark, tmp_path):
    header = [h for h, _ in RATING_HEADERS]
    rows = [
        {"Facility ID": "010001", "Hospital Type": "Acute Care", "Hospital Ownership": "Private",
         "Emergency Services": "Yes", "Hospital overall rating": "4"},
        {"Facility ID": "010002", "Hospital Type": "Critical", "Hospital Ownership": "Gov",
         "Emergency Services": "No", "Hospital overall rating": "Not Available"},
    ]
    path = tmp_path / "ratings.csv"
    _write(path, header, rows)
    got = scan_ratings_csv(spark, [(3, str(path))]).orderBy("line_no").collect()
    assert [(g.file_id, g.line_no, g.facility_id, g.hospital_overall_rating) for g in got] == [
        (3, 1, "010001", "4"), (3, 2, "010002", "Not Available")]
