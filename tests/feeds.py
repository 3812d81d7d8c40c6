"""Builders for small feed tables written by the tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wardstats.schemas import CAPACITY_MEASURES, FACILITIES_SCHEMA, FEED_FILES_SCHEMA, RATINGS_SCHEMA, WEEKLY_SCHEMA

CAPACITY_TEXT = (
    ["hospital_pk", "collection_week"]
    + [h for h, _ in CAPACITY_MEASURES]
    + ["hospital_name", "address", "city", "zip", "fips_code", "state", "geocoded_hospital_address"]
)
CAPACITY_SCHEMA = StructType(
    [StructField("file_id", LongType(), False), StructField("line_no", LongType(), False)]
    + [StructField(c, StringType()) for c in CAPACITY_TEXT]
)
RATING_TEXT = [
    "facility_id", "facility_name", "address", "city_town", "state", "zip_code", "county_parish",
    "hospital_type", "hospital_ownership", "emergency_services", "hospital_overall_rating",
    "hospital_overall_rating_footnote",
]
RATING_SCHEMA = StructType(
    [StructField("file_id", LongType(), False), StructField("line_no", LongType(), False)]
    + [StructField(c, StringType()) for c in RATING_TEXT]
)
MEASURE_KEYS = ["ab", "ao", "pb", "po", "ib", "io", "bc", "ic"]


def capacity_row(file_id, line_no, pk, week, measures=("100", "50", "10", "5", "20", "10", "10", "2"),
                 name="Test Hospital", zip_code="01001", state="AL", point="POINT (-86.0 32.0)", **over):
    row = {
        "file_id": file_id, "line_no": line_no, "hospital_pk": pk, "collection_week": week,
        "hospital_name": name, "address": "1 Main St", "city": "Town", "zip": zip_code, "fips_code": "01001",
        "state": state, "geocoded_hospital_address": point,
    }
    for (h, _), v in zip(CAPACITY_MEASURES, measures):
        row[h] = v
    for k, v in over.items():
        row[dict(zip(MEASURE_KEYS, [h for h, _ in CAPACITY_MEASURES])).get(k, k)] = v
    return row


def rating_row(file_id, line_no, fid, rating="3", emergency="Yes", htype="Acute Care", own="Private"):
    return {
        "file_id": file_id, "line_no": line_no, "facility_id": fid, "facility_name": "X", "address": "a",
        "city_town": "t", "state": "AL", "zip_code": "01001", "county_parish": "c", "hospital_type": htype,
        "hospital_ownership": own, "emergency_services": emergency, "hospital_overall_rating": rating,
        "hospital_overall_rating_footnote": None,
    }


def capacity_frame(spark: SparkSession, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in CAPACITY_SCHEMA.fields) for r in rows],
                                 CAPACITY_SCHEMA)


def rating_frame(spark: SparkSession, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in RATING_SCHEMA.fields) for r in rows], RATING_SCHEMA)


def manifest_frame(spark: SparkSession, files):
    """files: (file_id, kind, snapshot_date, arrival day number)."""
    rows = [
        (fid, f"{kind}_{fid}.csv", kind, snap, datetime(2022, 1, 1 + day))
        for fid, kind, snap, day in files
    ]
    return spark.createDataFrame(rows, FEED_FILES_SCHEMA)


def write_tables(spark: SparkSession, folder: str, capacity=(), ratings=(), files=(), facilities=(),
                 weekly=(), stored_ratings=()):
    """Write a complete table root of small tables under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    capacity_frame(spark, list(capacity)).write.parquet(os.path.join(folder, "capacity_feed.parquet"))
    rating_frame(spark, list(ratings)).write.parquet(os.path.join(folder, "rating_feed.parquet"))
    manifest_frame(spark, list(files)).write.parquet(os.path.join(folder, "feed_files.parquet"))
    spark.createDataFrame(list(facilities), FACILITIES_SCHEMA).write.parquet(os.path.join(folder, "facilities.parquet"))
    wschema = StructType([StructField("id", LongType())] + WEEKLY_SCHEMA.fields[1:])
    spark.createDataFrame(list(weekly), wschema).write.parquet(os.path.join(folder, "weekly_capacity.parquet"))
    rschema = StructType([StructField("id", LongType())] + RATINGS_SCHEMA.fields[1:])
    spark.createDataFrame(list(stored_ratings), rschema).write.parquet(
        os.path.join(folder, "quality_ratings.parquet")
    )
    return folder
