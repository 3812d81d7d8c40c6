"""Cleaning rules on small hand-built feed rows (all made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from tests.feeds import capacity_frame, capacity_row, manifest_frame, rating_frame, rating_row
from wardstats.operators import clean, validate


def _clean(spark, rows):
    out = clean.clean_capacity_rows(capacity_frame(spark, rows)).collect()
    return {(r.file_id, r.hospital_id): r for r in out}


def test_first_line_per_facility_wins_across_weeks(spark):
    rows = [
        capacity_row(1, 1, "010001", "2022-09-23"),
        capacity_row(1, 2, "010001", "2022-09-30", measures=("999",) * 8),
    ]
    out = _clean(spark, rows)
    assert len(out) == 1
    assert str(out[(1, "010001")].collection_week) == "2022-09-23"


def test_invalid_ids_are_dropped_without_trimming(spark):
    ids = ["01000F", "10001", " 010001", "010001\n", "٠١٠٠٠١", None, "NA"]
    rows = [capacity_row(1, i + 1, pk, "2022-09-23") for i, pk in enumerate(ids)]
    assert _clean(spark, rows) == {}


def test_missing_week_is_dropped_before_dedup(spark):
    rows = [
        capacity_row(1, 1, "010002", None),
        capacity_row(1, 2, "010002", "NA"),
        capacity_row(1, 3, "010002", "2022-10-14", measures=("200", "150", "20", "10", "40", "20", "40", "10")),
    ]
    out = _clean(spark, rows)
    assert out[(1, "010002")].adult_beds == Decimal("200.0000")


def test_week_formats(spark):
    rows = [
        capacity_row(1, 1, "000001", "2022-09-23"),
        capacity_row(1, 2, "000002", "2022/09/23"),
        capacity_row(1, 3, "000003", "9/23/2022"),
        capacity_row(1, 4, "000004", "2022-02-30"),
        capacity_row(1, 5, "000005", "23.09.2022"),
    ]
    out = _clean(spark, rows)
    weeks = {k[1]: (str(v.collection_week) if v.collection_week else None) for k, v in out.items()}
    assert weeks == {"000001": "2022-09-23", "000002": "2022-09-23", "000003": "2022-09-23",
                     "000004": None, "000005": None}


def test_repairs_in_order(spark):
    rows = [
        # adult occupied above capacity nulls both; pediatric fine; COVID then unbounded
        capacity_row(1, 1, "010002", "2022-09-30", measures=("200", "250", "20", "10", "40", "20", "30", "6")),
        # pediatric missing: NA and suppressed values; ICU occupied above ICU beds;
        # ICU COVID survives because its bound became NULL first
        capacity_row(1, 2, "390003", "2022-09-30", measures=("50", "25", "-999999", "NA", "10", "12", "5", "3")),
        # ICU COVID above ICU occupied nulls those two only
        capacity_row(1, 3, "010001", "2022-10-14", measures=("100", "60", "10", "5", "20", "10", "12", "11")),
    ]
    out = _clean(spark, rows)
    a = out[(1, "010002")]
    assert a.adult_beds is None and a.adult_bed_occupied is None and a.beds_covid is None
    assert a.pediatric_beds == Decimal("20.0000") and a.icu_covid == Decimal("6.0000")
    b = out[(1, "390003")]
    assert b.pediatric_beds is None and b.pediatric_bed_occupied is None
    assert b.icu_beds is None and b.icu_bed_occupied is None
    assert b.beds_covid is None and b.icu_covid == Decimal("3.0000")
    c = out[(1, "010001")]
    assert c.icu_bed_occupied is None and c.icu_covid is None and c.icu_beds == Decimal("20.0000")
    assert c.beds_covid == Decimal("12.0000")


def test_equal_and_unknown_bounds_keep_values(spark):
    rows = [
        capacity_row(1, 1, "000001", "2022-09-23", measures=("50", "50", "10", "10", "5", "5", "0.8", "5")),
        capacity_row(1, 2, "000002", "2022-09-23", measures=("NA", "50", "10", "0.7", "5", "5", "0.8", "1")),
        # exact decimals: 0.1 + 0.7 is 0.8
        capacity_row(1, 3, "000003", "2022-09-23", measures=("10", "0.1", "10", "0.7", "5", "5", "0.8", "1")),
    ]
    out = _clean(spark, rows)
    assert out[(1, "000001")].adult_bed_occupied == Decimal("50.0000")
    assert out[(1, "000002")].adult_bed_occupied == Decimal("50.0000")
    assert out[(1, "000003")].beds_covid == Decimal("0.8000")


def test_rounding_half_away_from_zero(spark):
    rows = [capacity_row(1, 1, "000001", "2022-09-23", measures=("12.34565", "0.00005", "1", "1", "1", "1", "1", "1"))]
    r = _clean(spark, rows)[(1, "000001")]
    assert r.adult_beds == Decimal("12.3457") and r.adult_bed_occupied == Decimal("0.0001")


def test_point_parsing(spark):
    points = {
        "000001": "POINT (-86.1 32.1)",
        "000002": "POINT(-86.1 32.1)",
        "000003": "POINT (-86.1 32.1) approx",
        "000004": "POINT (-79 40)",
        "000005": "point (-86.1 32.1)",
        "000006": "POINT EMPTY",
        "000007": "POINT (-120.1234567 36.1234565)",
        "000008": "POINT (-86.1 100.5)",
    }
    rows = [capacity_row(1, i + 1, pk, "2022-09-23", point=p) for i, (pk, p) in enumerate(points.items())]
    out = {r.id: (r.latitude, r.longitude) for r in clean.clean_capacity_facilities(capacity_frame(spark, rows)).collect()}
    assert out["000001"] == (Decimal("32.100000"), Decimal("-86.100000"))
    assert out["000002"] == (None, None)
    assert out["000003"] == (Decimal("32.100000"), Decimal("-86.100000"))
    assert out["000004"] == (None, None)
    assert out["000005"] == (None, None)
    assert out["000006"] == (None, None)
    assert out["000007"] == (Decimal("36.123457"), Decimal("-120.123457"))
    assert out["000008"][0] is None


def test_zip_keeps_leading_zero(spark):
    rows = [capacity_row(1, 1, "000001", "2022-09-23", zip_code="02115")]
    (r,) = clean.clean_capacity_facilities(capacity_frame(spark, rows)).collect()
    assert r.zip == "02115"


def test_capacity_violations(spark):
    rows = [
        capacity_row(1, 1, "000001", "2022-02-30"),
        capacity_row(2, 1, "000001", "2022-09-23", ab="abc"),
        capacity_row(3, 1, "000001", "2022-09-23", point="POINT (-86.1 100.5)"),
        capacity_row(4, 1, "000001", "2022-09-23"),
    ]
    v = validate.capacity_batch_violations(capacity_frame(spark, rows)).collect()
    got = sorted((r.file_id, r.rule, r.column) for r in v)
    assert got == [(1, "type", "collection_week"), (2, "type", "adult_beds"), (3, "type", "latitude")]


def test_quarantine_accounts_for_every_row(spark):
    rows = [
        capacity_row(1, 1, "01000F", "2022-09-23"),
        capacity_row(1, 2, "010001", None),
        capacity_row(1, 3, "010001", "2022-09-23"),
        capacity_row(1, 4, "010001", "2022-09-30"),
        capacity_row(1, 4, "010001", "2022-09-30"),
    ]
    feed = capacity_frame(spark, rows)
    q = {r.line_no: r.reason for r in clean.capacity_quarantine(feed).collect()}
    assert q == {1: "bad_id", 2: "missing_week", 4: "duplicate"}
    kept = clean.clean_capacity_rows(feed).count()
    assert kept + len(q) == len({(r["file_id"], r["line_no"]) for r in rows})


def test_ratings_cleaning_and_flags(spark):
    rows = [
        rating_row(10, 1, "010001", "5", "Yes"),
        rating_row(10, 2, "010002", "Not Available", "no"),
        rating_row(10, 3, "010003", "4", " TRUE "),
        rating_row(10, 4, "010001", "1", "No"),
        rating_row(10, 5, "01000F", "2", "Yes"),
        rating_row(10, 6, "010004", "Four", "maybe"),
        rating_row(10, 7, "010005", None, None),
    ]
    feed = rating_frame(spark, rows)
    manifest = manifest_frame(spark, [(10, "ratings", "2022-10-14", 1)]).withColumn("load_order", F_struct())
    scores = {r.hospital_id: r.quality_score for r in clean.clean_rating_rows(feed, manifest).collect()}
    assert scores == {"010001": 5, "010003": 4, "010004": None, "010005": None}
    flags = {r.id: r.emergency_service for r in clean.clean_rating_profiles(feed).collect()}
    assert flags == {"010001": True, "010002": False, "010003": True, "010004": None, "010005": None}
    v = sorted((r.hospital_id, r.rule, r.column) for r in validate.rating_batch_violations(feed, manifest).collect())
    assert v == [
        ("010004", "not_null", "quality_score"),
        ("010004", "type", "emergency_service"),
        ("010004", "type", "quality_score"),
        ("010005", "not_null", "quality_score"),
    ]


def F_struct():
    from pyspark.sql import functions as F

    return F.struct("arrived_at", "file_id")
