"""Datasets of the weekly dashboard and the emergency-services map page.

Each report is a function of (spark, table_root, parameters) returning a lazy
DataFrame over the stored tables ``weekly_capacity``, ``quality_ratings``
and ``facilities``. The week filter reaches the Parquet scan, so a report
for one week reads only what it needs once the weekly table is partitioned by
week. Every aggregate is computed before any window or sort, so windows
without a partition key see one row per week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstats.functions import flag_color, flag_label, format_date, format_percent, percent_change, ratio
from wardstats.operators.analytics import (
    latest_before,
    padded_extent,
    period_over_period,
    pooled_ratio,
    sum_as_double,
    with_all_member,
)
from wardstats.schemas import DEFAULT_WEEK
from wardstats.sources.tables import read_table


def _week(week: str) -> F.Column:
    return F.lit(week).cast("date")


def _weekly(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weekly_capacity")


def available_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored weeks, oldest first, with their ISO text for a selector."""
    weeks = _weekly(spark, root).select("collection_week").distinct()
    return weeks.select("collection_week", format_date("collection_week").alias("week_text")).orderBy(
        "collection_week"
    )


def record_count_trend(spark: SparkSession, root: str, week: str = DEFAULT_WEEK) -> DataFrame:
    """Rows per week up to ``week``, with the change from the previous week present."""
    counts = (
        _weekly(spark, root)
        .filter(F.col("collection_week") <= _week(week))
        .groupBy("collection_week")
        .agg(F.count("*").cast("bigint").alias("hospital_records"))
    )
    trend = period_over_period(counts, "collection_week", "hospital_records")
    return trend.select(
        "collection_week",
        "hospital_records",
        F.col("prev_hospital_records").alias("prev_week_records"),
        (F.col("hospital_records") - F.col("prev_hospital_records")).alias("diff"),
        percent_change("hospital_records", "prev_hospital_records").alias("percent_change"),
    ).orderBy("collection_week")


def record_count_summary(spark: SparkSession, root: str, week: str = DEFAULT_WEEK) -> DataFrame:
    """The selected week's row of the record-count trend, with a formatted percent.

    The previous week is found before the selected week is filtered out.
    """
    trend = record_count_trend(spark, root, week)
    return trend.filter(F.col("collection_week") == _week(week)).select(
        "*",
        F.col("prev_week_records").isNotNull().alias("has_previous"),
        format_percent("percent_change").alias("percent_text"),
    )


def recent_bed_summary(spark: SparkSession, root: str, week: str = DEFAULT_WEEK, n: int = 5) -> DataFrame:
    """Bed totals for the ``n`` newest weeks up to ``week``, labelled 'Week 1' (newest) onwards.

    Each total is a sum of column sums, so a column that is NULL for a whole
    week makes its total NULL.
    """
    per_week = (
        _weekly(spark, root)
        .filter(F.col("collection_week") <= _week(week))
        .groupBy("collection_week")
        .agg(
            F.sum("adult_beds").cast("double").alias("adult_beds"),
            F.sum("pediatric_beds").cast("double").alias("pediatric_beds"),
            (F.sum("adult_bed_occupied") + F.sum("pediatric_bed_occupied")).cast("double").alias("beds_used"),
            (F.sum("beds_covid") + F.sum("icu_covid")).cast("double").alias("beds_covid"),
        )
    )
    recent = per_week.orderBy(F.desc("collection_week")).limit(n)
    pos = F.row_number().over(Window.orderBy(F.desc("collection_week")))
    return recent.select(
        "*",
        F.concat(F.lit("Week "), pos.cast("string")).alias("week_label"),
        (pos == 1).alias("is_current"),
    )


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quality_ratings")


def occupancy_by_rating(spark: SparkSession, root: str, week: str = DEFAULT_WEEK) -> DataFrame:
    """Pooled adult occupancy in ``week`` by each facility's newest rating dated before it."""
    rows = _weekly(spark, root).filter(
        (F.col("collection_week") == _week(week))
        & F.col("adult_bed_occupied").isNotNull()
        & F.col("adult_beds").isNotNull()
    )
    rated = latest_before(_ratings(spark, root), ["hospital_id"], "date", ["quality_score"], week, inclusive=False)
    return (
        rows.join(rated, "hospital_id")
        .groupBy("quality_score")
        .agg(pooled_ratio("adult_bed_occupied", "adult_beds").alias("bed_fraction"))
    )


def capacity_vs_covid_trend(spark: SparkSession, root: str, week: str = DEFAULT_WEEK) -> DataFrame:
    """Weekly adult bed capacity against COVID inpatient beds, up to ``week``."""
    return (
        _weekly(spark, root)
        .filter(
            (F.col("collection_week") <= _week(week))
            & F.col("adult_beds").isNotNull()
            & F.col("beds_covid").isNotNull()
        )
        .groupBy("collection_week")
        .agg(sum_as_double("adult_beds").alias("total_beds"), sum_as_double("beds_covid").alias("covid_beds"))
        .orderBy("collection_week")
    )


def covid_trend_extent(spark: SparkSession, root: str, week: str = DEFAULT_WEEK) -> DataFrame:
    """Padded axis ranges of the capacity-versus-COVID trend."""
    trend = capacity_vs_covid_trend(spark, root, week)
    return padded_extent(
        trend,
        [("total_beds", 5000, 5000, "beds_low", "beds_high"), ("covid_beds", 1000, 500, "covid_low", "covid_high")],
    )


def covid_by_rating_trend(
    spark: SparkSession, root: str, week: str = DEFAULT_WEEK, scores: Sequence[int] | None = None
) -> DataFrame:
    """Weekly COVID and ICU COVID beds up to ``week`` by the rating in force at ``week``.

    The rating dated on or before ``week`` relabels all of a facility's
    history. Groups with any NULL total are dropped; ``scores`` then keeps the
    chosen ratings (None keeps all, an empty choice keeps none).
    """
    rated = latest_before(_ratings(spark, root), ["hospital_id"], "date", ["quality_score"], week, inclusive=True)
    rows = _weekly(spark, root).filter(F.col("collection_week") <= _week(week)).join(
        rated.select("hospital_id", "quality_score"), "hospital_id"
    )
    out = (
        rows.groupBy("collection_week", "quality_score")
        .agg(F.sum("beds_covid").alias("_b"), F.sum("icu_covid").alias("_i"))
        .select(
            "collection_week",
            "quality_score",
            F.col("_b").cast("double").alias("beds_covid"),
            F.col("_i").cast("double").alias("icu_covid"),
            ratio("_i", "_b").alias("icu_fraction"),
        )
        .dropna()
    )
    if scores is not None:
        out = out.filter(F.col("quality_score").isin(*scores)) if scores else out.limit(0)
    return out.orderBy("collection_week", "quality_score")


def covid_totals_trend(
    spark: SparkSession, root: str, week: str = DEFAULT_WEEK, scores: Sequence[int] | None = (4, 5)
) -> DataFrame:
    """Weekly COVID totals over the chosen ratings, re-aggregated from the rating-level trend."""
    by_rating = covid_by_rating_trend(spark, root, week, scores)
    return (
        by_rating.groupBy("collection_week")
        .agg(F.sum("beds_covid").alias("total_beds_covid"), F.sum("icu_covid").alias("total_icu_covid"))
        .orderBy("collection_week")
    )


def _facilities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "facilities")


def covid_by_state(spark: SparkSession, root: str, week: str = DEFAULT_WEEK) -> DataFrame:
    """COVID inpatient beds in ``week`` summed by facility state (NULL state is a group)."""
    rows = _weekly(spark, root).filter(F.col("collection_week") == _week(week))
    fac = _facilities(spark, root).select(F.col("id").alias("hospital_id"), "state")
    return rows.join(fac, "hospital_id").groupBy("state").agg(sum_as_double("beds_covid").alias("covid_beds"))


def _mapped(spark: SparkSession, root: str) -> DataFrame:
    return _facilities(spark, root).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def facility_filter_options(spark: SparkSession, root: str) -> DataFrame:
    """Map filter choices: states and ZIPs of mapped facilities, plus the 'all' entries."""
    mapped = _mapped(spark, root)
    states = with_all_member(mapped, "state", "All States").select(F.lit("state").alias("kind"), F.col("state").alias("value"))
    zips = with_all_member(mapped, "zip", "All ZIP Codes").select(F.lit("zip").alias("kind"), F.col("zip").alias("value"))
    return states.unionByName(zips)


def rating_filter_options(spark: SparkSession, root: str, week: str = DEFAULT_WEEK) -> DataFrame:
    """Rating choices of the COVID trend up to ``week``, plus the 'Total' entry."""
    scores = covid_by_rating_trend(spark, root, week).select(F.col("quality_score").alias("value"))
    return with_all_member(scores, "value", "Total")


def emergency_service_map(
    spark: SparkSession,
    root: str,
    state: str | None = None,
    zip_code: str | None = None,
    emergency_only: bool = False,
) -> DataFrame:
    """Map points of mapped facilities, labelled by emergency service, with their centroid.

    Optional filters: exact state, exact ZIP, and emergency service known to
    be offered. The centroid is over the filtered points; it is computed as
    one aggregate and attached as scalar subqueries, so no row is moved to a
    single task.
    """
    pts = _mapped(spark, root)
    if state is not None:
        pts = pts.filter(F.col("state") == state)
    if zip_code is not None:
        pts = pts.filter(F.col("zip") == zip_code)
    if emergency_only:
        pts = pts.filter(F.col("emergency_service"))
    centroid = pts.agg(
        F.try_divide(F.sum("latitude").cast("double"), F.count("latitude").cast("double")).alias("lat"),
        F.try_divide(F.sum("longitude").cast("double"), F.count("longitude").cast("double")).alias("lon"),
    )
    return pts.select(
        "id",
        "name",
        "state",
        "zip",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        flag_label("emergency_service").alias("emergency_service_text"),
        flag_color("emergency_service").alias("color"),
        centroid.select("lat").scalar().alias("latitude_avg"),
        centroid.select("lon").scalar().alias("longitude_avg"),
    )


def emergency_map_filtered(spark: SparkSession, root: str, state: str = "CA") -> DataFrame:
    """Map points of one state's facilities that offer emergency service, with their centroid."""
    return emergency_service_map(spark, root, state=state, emergency_only=True)


# Reference SQL for the reports at the default week, over the stored tables
# registered as views under their own names. Tests run it in an embedded
# SQL engine and compare it with the DataFrame jobs.

AVAILABLE_WEEKS_SQL = """
SELECT DISTINCT collection_week, strftime(collection_week, '%Y-%m-%d') AS week_text
FROM weekly_capacity ORDER BY collection_week
"""

RECORD_COUNT_TREND_SQL = """
WITH c AS (
  SELECT collection_week, count(*)::BIGINT AS hospital_records
  FROM weekly_capacity WHERE collection_week <= DATE '2022-08-26' GROUP BY 1)
SELECT collection_week, hospital_records,
       lag(hospital_records) OVER (ORDER BY collection_week) AS prev_week_records,
       hospital_records - lag(hospital_records) OVER (ORDER BY collection_week) AS diff,
       (hospital_records - lag(hospital_records) OVER (ORDER BY collection_week)) * 100.0
         / lag(hospital_records) OVER (ORDER BY collection_week) AS percent_change
FROM c ORDER BY collection_week
"""

RECORD_COUNT_SUMMARY_SQL = f"""
SELECT *, prev_week_records IS NOT NULL AS has_previous,
       CASE WHEN percent_change IS NOT NULL
            THEN printf('%.2f', round_even(percent_change, 2)) || '%' END AS percent_text
FROM ({RECORD_COUNT_TREND_SQL}) t WHERE collection_week = DATE '2022-08-26'
"""

RECENT_BED_SUMMARY_SQL = """
WITH w AS (
  SELECT collection_week,
         sum(adult_beds)::DOUBLE AS adult_beds,
         sum(pediatric_beds)::DOUBLE AS pediatric_beds,
         (sum(adult_bed_occupied) + sum(pediatric_bed_occupied))::DOUBLE AS beds_used,
         (sum(beds_covid) + sum(icu_covid))::DOUBLE AS beds_covid
  FROM weekly_capacity WHERE collection_week <= DATE '2022-08-26' GROUP BY 1
  ORDER BY collection_week DESC LIMIT 5)
SELECT *, 'Week ' || row_number() OVER (ORDER BY collection_week DESC) AS week_label,
       row_number() OVER (ORDER BY collection_week DESC) = 1 AS is_current
FROM w
"""

OCCUPANCY_BY_RATING_SQL = """
SELECT q.quality_score,
       sum(w.adult_bed_occupied)::DOUBLE / nullif(sum(w.adult_beds)::DOUBLE, 0) AS bed_fraction
FROM weekly_capacity w
JOIN quality_ratings q ON q.hospital_id = w.hospital_id
 AND q.date = (SELECT max(date) FROM quality_ratings r
               WHERE r.hospital_id = w.hospital_id AND r.date < DATE '2022-08-26')
WHERE w.collection_week = DATE '2022-08-26'
  AND w.adult_bed_occupied IS NOT NULL AND w.adult_beds IS NOT NULL
GROUP BY q.quality_score
"""

CAPACITY_VS_COVID_TREND_SQL = """
SELECT collection_week, sum(adult_beds)::DOUBLE AS total_beds, sum(beds_covid)::DOUBLE AS covid_beds
FROM weekly_capacity
WHERE collection_week <= DATE '2022-08-26' AND adult_beds IS NOT NULL AND beds_covid IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

COVID_TREND_EXTENT_SQL = f"""
SELECT min(total_beds) - 5000 AS beds_low, max(total_beds) + 5000 AS beds_high,
       min(covid_beds) - 1000 AS covid_low, max(covid_beds) + 500 AS covid_high
FROM ({CAPACITY_VS_COVID_TREND_SQL}) t
"""

COVID_BY_RATING_TREND_SQL = """
WITH r AS (
  SELECT hospital_id, arg_max(quality_score, date) AS quality_score
  FROM quality_ratings WHERE date <= DATE '2022-08-26' GROUP BY 1),
g AS (
  SELECT w.collection_week, r.quality_score,
         sum(w.beds_covid)::DOUBLE AS beds_covid, sum(w.icu_covid)::DOUBLE AS icu_covid
  FROM weekly_capacity w JOIN r USING (hospital_id)
  WHERE w.collection_week <= DATE '2022-08-26' GROUP BY 1, 2)
SELECT *, icu_covid / nullif(beds_covid, 0) AS icu_fraction FROM g
WHERE beds_covid IS NOT NULL AND icu_covid IS NOT NULL AND beds_covid <> 0
ORDER BY 1, 2
"""

COVID_TOTALS_TREND_SQL = f"""
SELECT collection_week, sum(beds_covid) AS total_beds_covid, sum(icu_covid) AS total_icu_covid
FROM ({COVID_BY_RATING_TREND_SQL}) t WHERE quality_score IN (4, 5)
GROUP BY 1 ORDER BY 1
"""

COVID_BY_STATE_SQL = """
SELECT f.state, sum(w.beds_covid)::DOUBLE AS covid_beds
FROM weekly_capacity w JOIN facilities f ON w.hospital_id = f.id
WHERE w.collection_week = DATE '2022-08-26' GROUP BY 1
"""

FACILITY_FILTER_OPTIONS_SQL = """
WITH m AS (SELECT * FROM facilities WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT DISTINCT 'state' AS kind, state AS value FROM m
UNION ALL SELECT 'state', 'All States'
UNION ALL SELECT DISTINCT 'zip', zip FROM m
UNION ALL SELECT 'zip', 'All ZIP Codes'
"""

_MAP_SQL = """
WITH m AS (SELECT * FROM facilities WHERE latitude IS NOT NULL AND longitude IS NOT NULL {extra})
SELECT id, name, state, zip, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
       CASE WHEN emergency_service THEN 'Yes' ELSE 'No' END AS emergency_service_text,
       CASE WHEN emergency_service THEN '[0, 255, 0]' ELSE '[255, 0, 0]' END AS color,
       (SELECT sum(latitude)::DOUBLE / count(latitude) FROM m) AS latitude_avg,
       (SELECT sum(longitude)::DOUBLE / count(longitude) FROM m) AS longitude_avg
FROM m
"""

EMERGENCY_SERVICE_MAP_SQL = _MAP_SQL.format(extra="")
EMERGENCY_MAP_FILTERED_SQL = _MAP_SQL.format(extra="AND state = 'CA' AND emergency_service")


def dashboard_datasets(spark: SparkSession, root: str, week: str = DEFAULT_WEEK) -> dict[str, DataFrame]:
    """Every dataset of the weekly dashboard and the map page for ``week``, by name."""
    return {
        "available_weeks": available_weeks(spark, root),
        "record_count_trend": record_count_trend(spark, root, week),
        "record_count_summary": record_count_summary(spark, root, week),
        "recent_bed_summary": recent_bed_summary(spark, root, week),
        "occupancy_by_rating": occupancy_by_rating(spark, root, week),
        "capacity_vs_covid_trend": capacity_vs_covid_trend(spark, root, week),
        "covid_trend_extent": covid_trend_extent(spark, root, week),
        "covid_by_rating_trend": covid_by_rating_trend(spark, root, week),
        "covid_totals_trend": covid_totals_trend(spark, root, week),
        "covid_by_state": covid_by_state(spark, root, week),
        "facility_filter_options": facility_filter_options(spark, root),
        "emergency_service_map": emergency_service_map(spark, root),
    }


def weekly_dashboard_bundle(spark: SparkSession, root: str, week: str = DEFAULT_WEEK) -> DataFrame:
    """All dashboard datasets for ``week`` as one frame of (report, row_json).

    Each report keeps its own plan; the union lets one action compute them
    all, and a consumer splits the rows by ``report``.
    """
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        for name, df in dashboard_datasets(spark, root, week).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
