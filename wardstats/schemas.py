"""Fixed names, schemas and token lists shared by every job.

Building blocks in ``operators`` take column names as arguments; the
hospital-specific names live here and in ``plans``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Text that the feeds use for "no value". These are the default missing-value
# tokens of the CSV reader the feeds were designed for, compared exactly and
# case-sensitively.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

# The rating text that means the facility has no published rating.
NOT_AVAILABLE = "Not Available"

# Words accepted for a true / false emergency-service flag, compared after
# trimming white space and ignoring case.
TRUE_WORDS = ("yes", "y", "true", "t", "on", "1")
FALSE_WORDS = ("no", "n", "false", "f", "off", "0")

MEASURE = DecimalType(18, 4)
LATITUDE = DecimalType(8, 6)
LONGITUDE = DecimalType(9, 6)

# Capacity feed header -> stored weekly column, in feed order.
CAPACITY_MEASURES = (
    ("all_adult_hospital_beds_7_day_avg", "adult_beds"),
    ("all_adult_hospital_inpatient_bed_occupied_7_day_avg", "adult_bed_occupied"),
    ("all_pediatric_inpatient_beds_7_day_avg", "pediatric_beds"),
    ("all_pediatric_inpatient_bed_occupied_7_day_avg", "pediatric_bed_occupied"),
    ("total_icu_beds_7_day_avg", "icu_beds"),
    ("icu_beds_used_7_day_avg", "icu_bed_occupied"),
    ("inpatient_beds_used_covid_7_day_avg", "beds_covid"),
    ("staffed_icu_adult_patients_confirmed_covid_7_day_avg", "icu_covid"),
)
MEASURES = tuple(stored for _, stored in CAPACITY_MEASURES)

# (occupied, capacity) pairs checked by the over-capacity repair.
CAPACITY_PAIRS = (
    ("adult_bed_occupied", "adult_beds"),
    ("pediatric_bed_occupied", "pediatric_beds"),
    ("icu_bed_occupied", "icu_beds"),
)

# Capacity feed header -> stored facility column (descriptive part).
CAPACITY_FACILITY_COLUMNS = (
    ("hospital_name", "name"),
    ("address", "address"),
    ("zip", "zip"),
    ("fips_code", "fips"),
    ("state", "state"),
)
POINT_COLUMN = "geocoded_hospital_address"

# Ratings CSV header -> column name used in the ratings feed table.
RATING_HEADERS = (
    ("Facility ID", "facility_id"),
    ("Facility Name", "facility_name"),
    ("Address", "address"),
    ("City/Town", "city_town"),
    ("State", "state"),
    ("ZIP Code", "zip_code"),
    ("County/Parish", "county_parish"),
    ("Hospital Type", "hospital_type"),
    ("Hospital Ownership", "hospital_ownership"),
    ("Emergency Services", "emergency_services"),
    ("Hospital overall rating", "hospital_overall_rating"),
    ("Hospital overall rating footnote", "hospital_overall_rating_footnote"),
)

# Columns each feed owns in the facility dimension.
LOCATION_COLUMNS = ("name", "state", "address", "zip", "fips", "latitude", "longitude")
PROFILE_COLUMNS = ("type_of_hospital", "type_of_ownership", "emergency_service")

FACILITIES_SCHEMA = StructType([
    StructField("id", StringType(), False),
    StructField("name", StringType()),
    StructField("state", StringType()),
    StructField("address", StringType()),
    StructField("zip", StringType()),
    StructField("fips", StringType()),
    StructField("latitude", LATITUDE),
    StructField("longitude", LONGITUDE),
    StructField("type_of_hospital", StringType()),
    StructField("type_of_ownership", StringType()),
    StructField("emergency_service", BooleanType()),
])

WEEKLY_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("hospital_id", StringType(), False),
        StructField("collection_week", DateType(), False),
    ]
    + [StructField(m, MEASURE) for m in MEASURES]
)

RATINGS_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("hospital_id", StringType(), False),
    StructField("date", DateType(), False),
    StructField("quality_score", IntegerType(), False),
])

FEED_FILES_SCHEMA = StructType([
    StructField("file_id", LongType(), False),
    StructField("file_name", StringType(), False),
    StructField("feed_kind", StringType(), False),
    StructField("snapshot_date", StringType()),
    StructField("arrived_at", TimestampType(), False),
])

# The week the weekly report is produced for when the caller names none.
DEFAULT_WEEK = "2022-08-26"
