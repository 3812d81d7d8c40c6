"""Versions of a store: restarts after a stop, fresh starts and files taken back (rows made up for the tests)."""

from __future__ import annotations

import pytest

from tests.conftest import table_root
from tests.feeds import capacity_row, rating_row, write_tables
from wardstats.plans import loads, restore
from wardstats.sources.tables import read_table


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    capacity = [
        capacity_row(1, 1, "010001", "2022-09-23", name="First"), capacity_row(1, 2, "010002", "2022-09-23"), capacity_row(1, 3, "10002", "2022-09-23"),
        capacity_row(2, 1, "010001", "2022-09-23", name="Second", ab="90"), capacity_row(2, 2, "010003", "2022-09-16"), capacity_row(2, 3, "010003", "2022-09-23"),
        capacity_row(3, 1, "010001", "2022-09-23", name="Third", ab="80"), capacity_row(3, 2, "010004", None),
        capacity_row(4, 1, "010005", "2022-09-23", ab="many"),
    ]
    ratings = [rating_row(10, 1, "010001", "4"), rating_row(10, 2, "010002", "Not Available"), rating_row(11, 1, "010001", "2", htype="Other")]
    files = [(1, "capacity", None, 1), (10, "ratings", "2022-07-01", 2), (2, "capacity", None, 3), (3, "capacity", None, 4), (4, "capacity", None, 5), (11, "ratings", "2022-07-01", 6), (5, "capacity", None, 7)]
    return write_tables(spark, str(tmp_path_factory.mktemp("tables") / "t"), capacity, ratings, files, facilities=[("010002", "Stored", "PA", *[None] * 5, "Kept", None, True)])


@pytest.fixture(autouse=True)
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_withdrawing_files_of_a_month_equals_a_load_without_them(spark):
    tables = table_root("sf0.001")
    manifest = read_table(spark, tables, "feed_files").where("not (feed_kind = 'capacity' and date_format(arrived_at, 'yyyy-MM') = '2022-11')")
    expected = loads.weekly_after(loads.Backlog(spark, tables, tables={"feed_files": manifest}))
    found = restore.withdraw_feed_file(spark, tables)
    assert rows(found) == rows(expected) and found.columns == expected.columns


def test_a_rebuilt_store_holds_what_the_files_give(spark, root):
    found = {(r.hospital_id, str(r.collection_week)): r for r in restore.rebuild_store(spark, root).collect()}
    assert set(found) == {("010001", "2022-09-23"), ("010002", "2022-09-23"), ("010003", "2022-09-16")}
    first = found["010001", "2022-09-23"]
    assert (first.file_id, first.name, first.type_of_hospital, str(first.rating_date), first.quality_score) == (1, "Third", "Other", "2022-07-01", 4)
    other = found["010002", "2022-09-23"]  # what the store held before plays no part
    assert (other.type_of_hospital, other.emergency_service, other.rating_date) == ("Acute Care", True, None)
