"""Merge semantics of the loads on small hand-built tables (all made up for the tests)."""

from __future__ import annotations

import os
import tempfile
from datetime import date
from decimal import Decimal

import pytest

from tests.feeds import capacity_row, rating_row, write_tables
from wardstats.plans import loads

M = Decimal


def _fac(id_, name=None, state=None, htype=None, em=None):
    return (id_, name, state, None, None, None, None, None, htype, None, em)


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="wardstats-merge-")
    capacity = [
        # file 1 arrives first: new facility 010001 and a stored key 010009/09-23
        capacity_row(1, 1, "010001", "2022-09-23", name="First Name"),
        capacity_row(1, 2, "010009", "2022-09-23", measures=("1",) * 8),
        # file 2 arrives later with an older week and a NULL name
        capacity_row(2, 1, "010001", "2022-09-16", name=None),
        # file 3 re-delivers file 1's key with new measures: ignored
        capacity_row(3, 1, "010001", "2022-09-23", measures=("300", "1", "1", "1", "1", "1", "1", "1"), name=None),
        # file 4 is rejected (bad measure), so it writes nothing at all
        capacity_row(4, 1, "010005", "2022-09-23", ab="abc", name="Rejected"),
    ]
    ratings = [
        rating_row(10, 1, "010001", "4", "Yes", htype="Acute"),
        rating_row(10, 2, "010002", "Not Available", "No", htype="Critical"),
        rating_row(11, 1, "010002", "2", "Yes", htype="Critical"),
    ]
    files = [
        (1, "capacity", None, 1), (10, "ratings", "2022-07-01", 2), (2, "capacity", None, 3),
        (3, "capacity", None, 4), (4, "capacity", None, 5), (11, "ratings", "2022-07-01", 6),
    ]
    facilities = [_fac("010009", name="Stored", state="PA", htype="Kept", em=True)]
    weekly = [(7, "010009", date(2022, 9, 23)) + (M("5"),) * 8]
    stored_ratings = [(3, "010002", date(2022, 4, 1), 3)]
    return write_tables(spark, os.path.join(folder, "tables"), capacity, ratings, files, facilities, weekly,
                        stored_ratings)


def test_first_write_wins_and_stored_keys_stay(spark, root):
    rows = {(r.hospital_id, str(r.collection_week)): r for r in loads.load_capacity_files(spark, root).collect()}
    assert set(rows) == {("010009", "2022-09-23"), ("010001", "2022-09-23"), ("010001", "2022-09-16")}
    assert rows[("010009", "2022-09-23")].file_id is None
    assert rows[("010009", "2022-09-23")].adult_beds == M("5")
    assert rows[("010001", "2022-09-23")].file_id == 1
    assert rows[("010001", "2022-09-23")].adult_beds == M("100")
    assert rows[("010001", "2022-09-16")].file_id == 2


def test_last_file_wins_in_dimension_even_with_null(spark, root):
    dim = {r.id: r for r in loads.merge_facility_dimension(spark, root).collect()}
    assert set(dim) == {"010001", "010002", "010009"}
    assert dim["010001"].name is None  # the last file carries NULL and overwrites
    assert dim["010001"].type_of_hospital == "Acute" and dim["010001"].emergency_service is True
    assert dim["010009"].name == "Test Hospital" and dim["010009"].type_of_hospital == "Kept"
    assert dim["010002"].name is None and dim["010002"].emergency_service is True


def test_rejected_file_writes_nothing(spark, root):
    rejected = {r.file_id for r in loads.rejected_feed_files(spark, root).collect()}
    assert rejected == {4}
    dim = {r.id for r in loads.merge_facility_dimension(spark, root).collect()}
    assert "010005" not in dim


def test_ratings_first_write_and_not_available(spark, root):
    rows = {(r.hospital_id, str(r.date)): r for r in loads.load_rating_files(spark, root).collect()}
    assert rows[("010001", "2022-07-01")].quality_score == 4
    # file 10 had no rating for 010002 (Not Available); file 11 writes it
    assert rows[("010002", "2022-07-01")].quality_score == 2 and rows[("010002", "2022-07-01")].file_id == 11
    assert rows[("010002", "2022-04-01")].file_id is None


def test_load_counts(spark, root):
    cap = {r.file_id: r for r in loads.capacity_load_counts(spark, root).collect()}
    assert [cap[i].load_rank for i in (1, 2, 3, 4)] == [1, 3, 4, 5]
    assert (cap[1].facilities_inserted, cap[1].facilities_updated, cap[1].weekly_inserted) == (1, 1, 1)
    assert (cap[2].facilities_inserted, cap[2].facilities_updated, cap[2].weekly_inserted) == (0, 1, 1)
    assert cap[3].weekly_inserted == 0
    assert cap[4].rejected and cap[4].facilities_inserted == 0 and cap[4].rows_kept == 1
    rat = {r.file_id: r for r in loads.rating_load_counts(spark, root).collect()}
    assert (rat[10].rows_kept, rat[10].rated_rows, rat[10].facilities_inserted, rat[10].facilities_updated) == (
        2, 1, 1, 1)
    assert rat[11].ratings_inserted == 1


def test_fact_ids_depend_only_on_key(spark, root):
    a = {(r.hospital_id, str(r.collection_week)): r.id for r in loads.assign_fact_ids(spark, root).collect()}
    b = {(r.hospital_id, str(r.collection_week)): r.id for r in loads.assign_fact_ids(spark, root).collect()}
    assert a == b and len(set(a.values())) == len(a) == 2


def test_results_do_not_depend_on_partition_count(spark):
    from tests.conftest import table_root

    root = table_root("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = loads.load_capacity_files(spark, root).collect()
        dims_few = loads.merge_facility_dimension(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = loads.load_capacity_files(spark, root).collect()
        dims_many = loads.merge_facility_dimension(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, few), key=str) == sorted(map(tuple, many), key=str)
    assert sorted(map(tuple, dims_few), key=str) == sorted(map(tuple, dims_many), key=str)
