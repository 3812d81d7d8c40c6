"""Rating history analytics: ratings in force at a date, per week, and their changes.

The rating in force at one date is a map-side combined "max by date" per
facility. The rating in force at each row's own week uses a sorted union of
weekly rows and ratings with a forward fill, so each weekly row meets only
its own facility's ratings and no row pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstats.operators.analytics import asof_attach, latest_before, pooled_ratio
from wardstats.schemas import DEFAULT_WEEK
from wardstats.sources.tables import read_table


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quality_ratings")


def _weekly(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weekly_capacity")


def latest_rating_as_of(spark: SparkSession, root: str, as_of: str = DEFAULT_WEEK) -> DataFrame:
    """Each facility's newest rating dated on or before ``as_of``."""
    return latest_before(_ratings(spark, root), ["hospital_id"], "date", ["quality_score"], as_of, inclusive=True)


def rating_before_date(spark: SparkSession, root: str, before: str = DEFAULT_WEEK) -> DataFrame:
    """Each facility's newest rating dated strictly before ``before``."""
    return latest_before(_ratings(spark, root), ["hospital_id"], "date", ["quality_score"], before, inclusive=False)


def rating_as_of_each_week(spark: SparkSession, root: str) -> DataFrame:
    """Every weekly row with the rating in force at its own week (dated on or before it)."""
    weekly = _weekly(spark, root).select("hospital_id", "collection_week")
    ratings = _ratings(spark, root).select("hospital_id", F.col("date").alias("rating_date"), "quality_score")
    return asof_attach(weekly, ratings, "hospital_id", "collection_week", "rating_date", ["quality_score"])


def occupancy_by_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Pooled adult occupancy by rating for every stored week, each week using
    the ratings dated strictly before it."""
    weekly = _weekly(spark, root).filter(
        F.col("adult_bed_occupied").isNotNull() & F.col("adult_beds").isNotNull()
    ).select("hospital_id", "collection_week", "adult_bed_occupied", "adult_beds")
    ratings = _ratings(spark, root).select("hospital_id", F.col("date").alias("rating_date"), "quality_score")
    rated = asof_attach(
        weekly, ratings, "hospital_id", "collection_week", "rating_date", ["quality_score"], strict=True
    ).filter(F.col("rating_date").isNotNull())
    return rated.groupBy("collection_week", "quality_score").agg(
        pooled_ratio("adult_bed_occupied", "adult_beds").alias("bed_fraction")
    )


def rating_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rating changes between each facility's consecutive rating dates."""
    w = Window.partitionBy("hospital_id").orderBy("date")
    prev = _ratings(spark, root).select(
        "hospital_id",
        "date",
        "quality_score",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("quality_score").over(w).alias("previous_score"),
    )
    return prev.filter(
        F.col("previous_date").isNotNull() & (F.col("quality_score") != F.col("previous_score"))
    ).withColumn("change", F.col("quality_score") - F.col("previous_score"))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Facilities holding each score on each rating date, by state."""
    fac = read_table(spark, root, "facilities").select(F.col("id").alias("hospital_id"), "state")
    return (
        _ratings(spark, root)
        .join(fac, "hospital_id")
        .groupBy("date", "state", "quality_score")
        .agg(F.count("*").cast("bigint").alias("facilities"))
    )


def unrated_facility_weeks(spark: SparkSession, root: str, week: str = DEFAULT_WEEK) -> DataFrame:
    """Selected-week rows the occupancy-by-rating report drops for lack of an earlier rating."""
    w = F.lit(week).cast("date")
    rows = _weekly(spark, root).filter(
        (F.col("collection_week") == w) & F.col("adult_bed_occupied").isNotNull() & F.col("adult_beds").isNotNull()
    ).select("hospital_id")
    per_facility = (
        _ratings(spark, root)
        .filter(F.col("date") <= w)
        .groupBy("hospital_id")
        .agg(
            F.count_if(F.col("date") < w).alias("_before"),
            F.count_if(F.col("date") == w).alias("_on"),
        )
    )
    joined = rows.join(per_facility, "hospital_id", "left")
    return joined.filter(F.coalesce(F.col("_before"), F.lit(0)) == 0).select(
        "hospital_id", (F.coalesce(F.col("_on"), F.lit(0)) > 0).alias("has_rating_on_w")
    )


# Reference SQL over the stored tables registered as views under their own
# names; tests compare each job with it.

LATEST_RATING_AS_OF_SQL = """
SELECT hospital_id, date, quality_score FROM quality_ratings WHERE date <= DATE '2022-08-26'
QUALIFY row_number() OVER (PARTITION BY hospital_id ORDER BY date DESC) = 1
"""

RATING_BEFORE_DATE_SQL = """
SELECT hospital_id, date, quality_score FROM quality_ratings WHERE date < DATE '2022-08-26'
QUALIFY row_number() OVER (PARTITION BY hospital_id ORDER BY date DESC) = 1
"""

RATING_AS_OF_EACH_WEEK_SQL = """
SELECT w.hospital_id, w.collection_week, q.date AS rating_date, q.quality_score
FROM weekly_capacity w ASOF LEFT JOIN quality_ratings q
  ON w.hospital_id = q.hospital_id AND w.collection_week >= q.date
"""

OCCUPANCY_BY_RATING_HISTORY_SQL = """
SELECT w.collection_week, q.quality_score,
  sum(w.adult_bed_occupied)::DOUBLE / nullif(sum(w.adult_beds)::DOUBLE, 0) AS bed_fraction
FROM weekly_capacity w ASOF JOIN quality_ratings q
  ON w.hospital_id = q.hospital_id AND w.collection_week > q.date
WHERE w.adult_bed_occupied IS NOT NULL AND w.adult_beds IS NOT NULL
GROUP BY 1, 2
"""

RATING_CHANGES_SQL = """
WITH p AS (
  SELECT hospital_id, date, quality_score,
    lag(date) OVER (PARTITION BY hospital_id ORDER BY date) AS previous_date,
    lag(quality_score) OVER (PARTITION BY hospital_id ORDER BY date) AS previous_score
  FROM quality_ratings)
SELECT *, quality_score - previous_score AS change FROM p
WHERE previous_date IS NOT NULL AND quality_score <> previous_score
"""

RATING_DISTRIBUTION_SQL = """
SELECT q.date, f.state, q.quality_score, count(*)::BIGINT AS facilities
FROM quality_ratings q JOIN facilities f ON q.hospital_id = f.id GROUP BY 1, 2, 3
"""

UNRATED_FACILITY_WEEKS_SQL = """
SELECT w.hospital_id,
  EXISTS (SELECT 1 FROM quality_ratings q WHERE q.hospital_id = w.hospital_id
          AND q.date = DATE '2022-08-26') AS has_rating_on_w
FROM weekly_capacity w
WHERE w.collection_week = DATE '2022-08-26' AND w.adult_bed_occupied IS NOT NULL AND w.adult_beds IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM quality_ratings q WHERE q.hospital_id = w.hospital_id
                  AND q.date < DATE '2022-08-26')
"""
