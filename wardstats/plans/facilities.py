"""Facility-level analytics and the audit of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.operators.validate import duplicate_key_rows, measure_rule_checks, orphan_rows, row_violations
from wardstats.sources.tables import read_table


def emergency_coverage_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state: facilities with and without emergency service, and how many are mapped."""
    fac = read_table(spark, root, "facilities")
    return fac.groupBy("state").agg(
        F.count("*").cast("bigint").alias("facilities"),
        F.count_if(F.coalesce(F.col("emergency_service"), F.lit(False))).cast("bigint").alias("with_emergency"),
        F.count_if(~F.coalesce(F.col("emergency_service"), F.lit(False))).cast("bigint").alias("without_emergency"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).cast("bigint").alias("mapped"),
    )


def stored_table_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every declared-constraint violation in the three stored tables.

    Rules: ``not_null``, ``unique`` (id and natural keys), ``references``
    (facts and ratings to facilities), ``non_negative`` and ``bound`` on the
    weekly measures. Unknown comparisons pass. Empty means consistent.
    """
    fac = read_table(spark, root, "facilities")
    weekly = read_table(spark, root, "weekly_capacity")
    ratings = read_table(spark, root, "quality_ratings")

    def tagged(df: DataFrame, table: str, key: str) -> DataFrame:
        return df.withColumns({"table_name": F.lit(table), "row_key": F.col(key).cast("string")})

    keep = ["table_name", "row_key"]
    f = tagged(fac, "facilities", "id")
    w = tagged(weekly, "weekly_capacity", "id")
    r = tagged(ratings, "quality_ratings", "id")
    parts = [
        row_violations(f, keep, [("not_null", "id", F.col("id").isNull())]),
        row_violations(
            w, keep,
            [("not_null", c, F.col(c).isNull()) for c in ("hospital_id", "collection_week")]
            + measure_rule_checks(),
        ),
        row_violations(
            r, keep, [("not_null", c, F.col(c).isNull()) for c in ("hospital_id", "date", "quality_score")]
        ),
        duplicate_key_rows(f, ["id"], keep, "id"),
        duplicate_key_rows(w, ["id"], keep, "id"),
        duplicate_key_rows(w, ["hospital_id", "collection_week"], keep, "hospital_id"),
        duplicate_key_rows(r, ["id"], keep, "id"),
        duplicate_key_rows(r, ["hospital_id", "date"], keep, "hospital_id"),
        orphan_rows(w, fac, "hospital_id", "id", keep),
        orphan_rows(r, fac, "hospital_id", "id", keep),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "row_key", "rule", "column").distinct()


# Reference SQL over the stored tables registered as views under their own
# names; tests compare each job with it.

EMERGENCY_COVERAGE_BY_STATE_SQL = """
SELECT state, count(*)::BIGINT AS facilities,
  count(*) FILTER (WHERE emergency_service)::BIGINT AS with_emergency,
  count(*) FILTER (WHERE emergency_service IS NOT TRUE)::BIGINT AS without_emergency,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL)::BIGINT AS mapped
FROM facilities GROUP BY 1
"""

STORED_TABLE_AUDIT_SQL = """
WITH w AS (SELECT *, id::VARCHAR AS k FROM weekly_capacity),
r AS (SELECT *, id::VARCHAR AS k FROM quality_ratings),
v AS (
  SELECT 'facilities' AS table_name, id AS row_key, 'not_null' AS rule, 'id' AS "column" FROM facilities
  WHERE id IS NULL
  UNION ALL SELECT 'weekly_capacity', k, 'not_null', 'hospital_id' FROM w WHERE hospital_id IS NULL
  UNION ALL SELECT 'weekly_capacity', k, 'not_null', 'collection_week' FROM w WHERE collection_week IS NULL
  UNION ALL SELECT 'quality_ratings', k, 'not_null', 'hospital_id' FROM r WHERE hospital_id IS NULL
  UNION ALL SELECT 'quality_ratings', k, 'not_null', 'date' FROM r WHERE date IS NULL
  UNION ALL SELECT 'quality_ratings', k, 'not_null', 'quality_score' FROM r WHERE quality_score IS NULL
  UNION ALL SELECT 'facilities', id, 'unique', 'id' FROM facilities
    WHERE id IN (SELECT id FROM facilities WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'weekly_capacity', k, 'unique', 'id' FROM w
    WHERE id IN (SELECT id FROM w WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'weekly_capacity', k, 'unique', 'hospital_id' FROM w
    WHERE (hospital_id, collection_week) IN (SELECT (hospital_id, collection_week) FROM w
      WHERE hospital_id IS NOT NULL AND collection_week IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'quality_ratings', k, 'unique', 'id' FROM r
    WHERE id IN (SELECT id FROM r WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'quality_ratings', k, 'unique', 'hospital_id' FROM r
    WHERE (hospital_id, date) IN (SELECT (hospital_id, date) FROM r
      WHERE hospital_id IS NOT NULL AND date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'weekly_capacity', k, 'references', 'hospital_id' FROM w
    WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT id FROM facilities WHERE id IS NOT NULL)
  UNION ALL SELECT 'quality_ratings', k, 'references', 'hospital_id' FROM r
    WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT id FROM facilities WHERE id IS NOT NULL)
  UNION ALL SELECT 'weekly_capacity', k, 'non_negative', m.name FROM w,
    (VALUES ('adult_beds'), ('adult_bed_occupied'), ('pediatric_beds'), ('pediatric_bed_occupied'),
            ('icu_beds'), ('icu_bed_occupied'), ('beds_covid'), ('icu_covid')) m(name)
    WHERE CASE m.name WHEN 'adult_beds' THEN adult_beds WHEN 'adult_bed_occupied' THEN adult_bed_occupied
      WHEN 'pediatric_beds' THEN pediatric_beds WHEN 'pediatric_bed_occupied' THEN pediatric_bed_occupied
      WHEN 'icu_beds' THEN icu_beds WHEN 'icu_bed_occupied' THEN icu_bed_occupied
      WHEN 'beds_covid' THEN beds_covid ELSE icu_covid END < 0
  UNION ALL SELECT 'weekly_capacity', k, 'bound', 'adult_bed_occupied' FROM w WHERE adult_bed_occupied > adult_beds
  UNION ALL SELECT 'weekly_capacity', k, 'bound', 'pediatric_bed_occupied' FROM w
    WHERE pediatric_bed_occupied > pediatric_beds
  UNION ALL SELECT 'weekly_capacity', k, 'bound', 'icu_bed_occupied' FROM w WHERE icu_bed_occupied > icu_beds
  UNION ALL SELECT 'weekly_capacity', k, 'bound', 'icu_covid' FROM w WHERE icu_covid > icu_bed_occupied
  UNION ALL SELECT 'weekly_capacity', k, 'bound', 'beds_covid' FROM w
    WHERE beds_covid > adult_bed_occupied + pediatric_bed_occupied)
SELECT DISTINCT * FROM v
"""
