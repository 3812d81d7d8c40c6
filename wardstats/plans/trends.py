"""State- and facility-level trend analytics over the whole stored history.

All of these read ``weekly_capacity`` (and ``facilities`` for the state or
profile of a facility). Windows are partitioned by facility or state and
ordered by week; a facility has at most one row per week, so no window
partition grows with the number of files or feed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstats.functions import percent_change, ratio
from wardstats.operators.analytics import period_over_period, pooled_ratio, sum_as_double
from wardstats.schemas import DEFAULT_WEEK
from wardstats.sources.tables import read_table


def _weekly(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weekly_capacity")


def _with_facility(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Weekly rows joined to their facility's ``cols``; rows without a facility drop."""
    fac = read_table(spark, root, "facilities").select(F.col("id").alias("hospital_id"), *cols)
    return _weekly(spark, root).join(fac, "hospital_id")


def state_weekly_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per (state, week): facility rows, pooled adult occupancy and COVID beds."""
    both = F.col("adult_beds").isNotNull() & F.col("adult_bed_occupied").isNotNull()
    rows = _with_facility(spark, root, "state").withColumns({
        "_beds": F.when(both, F.col("adult_beds")),
        "_occ": F.when(both, F.col("adult_bed_occupied")),
    })
    return rows.groupBy("state", "collection_week").agg(
        F.count("*").cast("bigint").alias("facility_count"),
        sum_as_double("_beds").alias("adult_beds"),
        sum_as_double("_occ").alias("adult_bed_occupied"),
        pooled_ratio("_occ", "_beds").alias("occupancy"),
        sum_as_double("beds_covid").alias("beds_covid"),
    )


def state_icu_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per (state, week): pooled ICU occupancy and the share of occupied ICU beds holding COVID patients.

    Occupancy pools rows where ICU beds and ICU occupied are both known; the
    COVID share pools rows where ICU occupied and ICU COVID are both known.
    Both are NULL on a zero or missing denominator. NULL state is a group.
    """
    beds_known = F.col("icu_beds").isNotNull() & F.col("icu_bed_occupied").isNotNull()
    covid_known = F.col("icu_bed_occupied").isNotNull() & F.col("icu_covid").isNotNull()
    rows = _with_facility(spark, root, "state").withColumns({
        "_beds": F.when(beds_known, F.col("icu_beds")),
        "_occ": F.when(beds_known, F.col("icu_bed_occupied")),
        "_cov_occ": F.when(covid_known, F.col("icu_bed_occupied")),
        "_cov": F.when(covid_known, F.col("icu_covid")),
    })
    return rows.groupBy("state", "collection_week").agg(
        F.count("*").cast("bigint").alias("facility_count"),
        sum_as_double("_beds").alias("icu_beds"),
        sum_as_double("_occ").alias("icu_bed_occupied"),
        pooled_ratio("_occ", "_beds").alias("icu_occupancy"),
        pooled_ratio("_cov", "_cov_occ").alias("icu_covid_share"),
    )


def facility_occupancy_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and week: adult occupancy and its trailing four-week pooled value.

    The window is a 21-day range on the week, so missing weeks shrink the
    window instead of being filled.
    """
    both = F.col("adult_beds").isNotNull() & F.col("adult_bed_occupied").isNotNull()
    rows = _weekly(spark, root).select(
        "hospital_id",
        "collection_week",
        "adult_beds",
        "adult_bed_occupied",
        F.unix_date("collection_week").alias("_day"),
        F.when(both, F.col("adult_beds")).alias("_beds"),
        F.when(both, F.col("adult_bed_occupied")).alias("_occ"),
    )
    w = Window.partitionBy("hospital_id").orderBy("_day").rangeBetween(-21, 0)
    return rows.select(
        "hospital_id",
        "collection_week",
        ratio("adult_bed_occupied", "adult_beds").alias("occupancy"),
        F.try_divide(F.sum("_occ").over(w).cast("double"), F.sum("_beds").over(w).cast("double")).alias(
            "rolling_occupancy"
        ),
        F.count("_beds").over(w).cast("int").alias("weeks_in_window"),
    )


def facility_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Per facility and week: change in COVID beds from its previous reported week."""
    rows = _weekly(spark, root).select("hospital_id", "collection_week", "beds_covid")
    prev = period_over_period(rows, "collection_week", "beds_covid", partition=["hospital_id"])
    return prev.select(
        "hospital_id",
        "collection_week",
        "beds_covid",
        F.col("prev_collection_week").alias("previous_week"),
        F.col("prev_beds_covid").alias("previous_beds_covid"),
        (F.col("beds_covid") - F.col("prev_beds_covid")).alias("change"),
        F.floor(F.datediff("collection_week", "prev_collection_week") / 7).cast("int").alias("weeks_gap"),
    )


def state_covid_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Per state and week: COVID beds and the percent change from the state's previous week."""
    per_state = state_weekly_occupancy(spark, root).select("state", "collection_week", "beds_covid")
    prev = period_over_period(per_state, "collection_week", "beds_covid", partition=["state"])
    return prev.select(
        "state",
        "collection_week",
        "beds_covid",
        F.col("prev_collection_week").alias("previous_week"),
        F.col("prev_beds_covid").alias("previous_beds_covid"),
        percent_change("beds_covid", "prev_beds_covid").alias("percent_change"),
    )


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Weeks on each facility's 7-day grid, between its first and last week, with no row.

    The grid is generated per facility from its own first and last week
    (one aggregate row per facility), then the reported weeks are removed
    with an anti join on (facility, week).
    """
    weekly = _weekly(spark, root).select("hospital_id", "collection_week")
    span = weekly.groupBy("hospital_id").agg(
        F.min("collection_week").alias("_first"), F.max("collection_week").alias("_last")
    )
    grid = span.select(
        "hospital_id",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("missing_week"),
    )
    return grid.join(
        weekly.withColumnRenamed("collection_week", "missing_week"), ["hospital_id", "missing_week"], "left_anti"
    )


def reporting_completeness_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per (state, week): facilities reporting, facilities the state ever had, and their share."""
    rows = _with_facility(spark, root, "state").select("state", "collection_week", "hospital_id")
    reporting = rows.groupBy("state", "collection_week").agg(
        F.countDistinct("hospital_id").cast("bigint").alias("reporting")
    )
    known = rows.groupBy("state").agg(F.countDistinct("hospital_id").cast("bigint").alias("known"))
    joined = reporting.join(known, reporting["state"].eqNullSafe(known["state"])).select(
        reporting["state"], "collection_week", "reporting", "known"
    )
    return joined.withColumn("completeness", ratio("reporting", "known"))


def top_covid_facilities(spark: SparkSession, root: str, week: str = DEFAULT_WEEK, k: int = 10) -> DataFrame:
    """The ``k`` facilities with the most COVID beds in ``week``, ties by id."""
    rows = _weekly(spark, root).filter(
        (F.col("collection_week") == F.lit(week).cast("date")) & F.col("beds_covid").isNotNull()
    )
    top = rows.select("hospital_id", "beds_covid").orderBy(F.desc("beds_covid"), "hospital_id").limit(k)
    fac = read_table(spark, root, "facilities").select(F.col("id").alias("hospital_id"), "name", "state")
    ranked = top.join(fac, "hospital_id", "left")
    pos = F.row_number().over(Window.orderBy(F.desc("beds_covid"), "hospital_id"))
    return ranked.select(pos.cast("int").alias("rank"), "hospital_id", "name", "state", "beds_covid")


def state_covid_rank(spark: SparkSession, root: str) -> DataFrame:
    """Per week, states ranked by the share of occupied beds holding COVID patients."""
    known = (
        F.col("beds_covid").isNotNull()
        & F.col("adult_bed_occupied").isNotNull()
        & F.col("pediatric_bed_occupied").isNotNull()
        & F.col("state").isNotNull()
    )
    rows = _with_facility(spark, root, "state").filter(known)
    shares = rows.groupBy("collection_week", "state").agg(
        F.try_divide(
            F.sum("beds_covid").cast("double"),
            (F.sum("adult_bed_occupied") + F.sum("pediatric_bed_occupied")).cast("double"),
        ).alias("covid_share")
    )
    w = Window.partitionBy("collection_week").orderBy(F.desc_nulls_last("covid_share"))
    return shares.select(
        "collection_week",
        "state",
        "covid_share",
        F.when(F.col("covid_share").isNotNull(), F.dense_rank().over(w)).cast("int").alias("rank"),
    )


def covid_by_profile(spark: SparkSession, root: str) -> DataFrame:
    """Weekly COVID and ICU COVID beds by hospital type and ownership."""
    rows = _with_facility(spark, root, "type_of_hospital", "type_of_ownership")
    return rows.groupBy("collection_week", "type_of_hospital", "type_of_ownership").agg(
        F.count("*").cast("bigint").alias("facility_count"),
        sum_as_double("beds_covid").alias("beds_covid"),
        sum_as_double("icu_covid").alias("icu_covid"),
    )


def state_week_rollup(spark: SparkSession, root: str) -> DataFrame:
    """COVID beds by (state, week), by state, by week and in total, in one rollup.

    ``grouping_id`` tells a subtotal apart from a NULL state.
    """
    rows = _with_facility(spark, root, "state")
    agg = rows.cube("state", "collection_week").agg(
        F.grouping_id("state", "collection_week").alias("_g"),
        F.count("*").cast("bigint").alias("rows"),
        sum_as_double("beds_covid").alias("beds_covid"),
    )
    level = (
        F.when(F.col("_g") == 0, "state_week")
        .when(F.col("_g") == 1, "state")
        .when(F.col("_g") == 2, "week")
        .otherwise("all")
    )
    return agg.select(level.alias("level"), "state", "collection_week", "rows", "beds_covid")


def facility_latest_week(spark: SparkSession, root: str) -> DataFrame:
    """Each facility's most recent weekly row, with its name and state."""
    measures = ["adult_beds", "adult_bed_occupied", "icu_beds", "icu_bed_occupied", "beds_covid", "icu_covid"]
    latest = (
        _weekly(spark, root)
        .groupBy("hospital_id")
        .agg(F.max(F.struct("collection_week", *measures)).alias("_l"))
        .select("hospital_id", "_l.*")
    )
    fac = read_table(spark, root, "facilities").select(F.col("id").alias("hospital_id"), "name", "state")
    return latest.join(fac, "hospital_id", "left").select(
        "hospital_id", "name", "state", "collection_week", *measures
    )


def icu_strain_alerts(spark: SparkSession, root: str, threshold: float = 0.9, min_weeks: int = 3) -> DataFrame:
    """Facility-weeks in a run of ``min_weeks`` or more consecutive strained ICU weeks.

    Strained: ICU occupancy at or above ``threshold`` with ICU beds known and
    positive, compared in exact decimals (8.1 of 9.0 beds is exactly 0.9). A run goes on
    only with a week exactly 7 days after the one before it.
    """
    strained = _weekly(spark, root).filter(
        (F.col("icu_beds") > 0)
        & F.col("icu_bed_occupied").isNotNull()
        & (F.col("icu_bed_occupied") >= F.col("icu_beds") * F.lit(threshold).cast("decimal(4,3)"))
    ).select("hospital_id", "collection_week")
    w = Window.partitionBy("hospital_id").orderBy("collection_week")
    begins = ~F.lag("collection_week").over(w).eqNullSafe(F.date_sub("collection_week", 7))
    runs = strained.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(w))
    wr = Window.partitionBy("hospital_id", "_run").orderBy("collection_week")
    return runs.select(
        "hospital_id",
        "collection_week",
        F.row_number().over(wr).cast("int").alias("streak"),
        F.min("collection_week").over(wr).alias("run_start"),
    ).filter(F.col("streak") >= min_weeks)


def occupancy_percentiles_by_state(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of facility adult occupancy per state.

    ``percentile_approx`` keeps a bounded sketch per state, so a state with a
    third of all rows costs no more memory than any other; the rank error is
    at most n / ``accuracy``.
    """
    rows = _with_facility(spark, root, "state").filter(F.col("adult_beds") > 0).filter(
        F.col("adult_bed_occupied").isNotNull()
    )
    vals = rows.select("state", ratio("adult_bed_occupied", "adult_beds").alias("v"))
    return vals.groupBy("state").agg(
        F.count("v").cast("bigint").alias("n"),
        F.percentile_approx("v", 0.5, accuracy).alias("p50"),
        F.percentile_approx("v", 0.9, accuracy).alias("p90"),
    )


def covid_beds_forecast(spark: SparkSession, root: str, horizon: int = 4) -> DataFrame:
    """Forecast each state's COVID inpatient beds for the next ``horizon`` weeks.

    A least-squares line is fitted per state to all its weekly totals
    (``regr_slope`` / ``regr_intercept``, ordinary aggregates)
    and extended week by week from the state's latest week. States with a
    single week of history get a flat forecast. Forecasts below zero are
    clipped to zero.
    """
    per_state = (
        _with_facility(spark, root, "state")
        .groupBy("state", "collection_week")
        .agg(F.sum("beds_covid").cast("double").alias("beds_covid"))
        .filter(F.col("beds_covid").isNotNull())
    )
    x = F.unix_date("collection_week").cast("double") / F.lit(7.0)
    fit = per_state.groupBy("state").agg(
        F.max("collection_week").alias("last_week"),
        F.count("*").cast("int").alias("history_points"),
        F.regr_slope("beds_covid", x).alias("_slope"),
        F.regr_intercept("beds_covid", x).alias("_icpt"),
        F.avg("beds_covid").alias("_mean"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    target = F.date_add("last_week", F.col("horizon") * 7)
    tx = F.unix_date(target).cast("double") / F.lit(7.0)
    line = F.coalesce(F.col("_slope") * tx + F.col("_icpt"), F.col("_mean"))
    return steps.select(
        "state",
        "last_week",
        "horizon",
        target.alias("forecast_week"),
        F.greatest(line, F.lit(0.0)).alias("forecast_beds_covid"),
        F.coalesce(F.col("_slope"), F.lit(0.0)).alias("weekly_trend"),
        "history_points",
    )


# Reference SQL over the stored tables registered as views under their own
# names; tests compare each job with it.

STATE_WEEKLY_OCCUPANCY_SQL = """
SELECT f.state, w.collection_week, count(*)::BIGINT AS facility_count,
  sum(CASE WHEN w.adult_bed_occupied IS NOT NULL THEN w.adult_beds END)::DOUBLE AS adult_beds,
  sum(CASE WHEN w.adult_beds IS NOT NULL THEN w.adult_bed_occupied END)::DOUBLE AS adult_bed_occupied,
  sum(CASE WHEN w.adult_beds IS NOT NULL THEN w.adult_bed_occupied END)::DOUBLE
    / nullif(sum(CASE WHEN w.adult_bed_occupied IS NOT NULL THEN w.adult_beds END)::DOUBLE, 0) AS occupancy,
  sum(w.beds_covid)::DOUBLE AS beds_covid
FROM weekly_capacity w JOIN facilities f ON w.hospital_id = f.id
GROUP BY 1, 2
"""

FACILITY_OCCUPANCY_ROLLING_SQL = """
SELECT a.hospital_id, a.collection_week,
  a.adult_bed_occupied::DOUBLE / nullif(a.adult_beds::DOUBLE, 0) AS occupancy,
  (SELECT sum(b.adult_bed_occupied)::DOUBLE / nullif(sum(b.adult_beds)::DOUBLE, 0)
   FROM weekly_capacity b
   WHERE b.hospital_id = a.hospital_id AND b.adult_beds IS NOT NULL AND b.adult_bed_occupied IS NOT NULL
     AND b.collection_week BETWEEN a.collection_week - INTERVAL 21 DAY AND a.collection_week) AS rolling_occupancy,
  (SELECT count(*) FROM weekly_capacity b
   WHERE b.hospital_id = a.hospital_id AND b.adult_beds IS NOT NULL AND b.adult_bed_occupied IS NOT NULL
     AND b.collection_week BETWEEN a.collection_week - INTERVAL 21 DAY AND a.collection_week)::INTEGER
    AS weeks_in_window
FROM weekly_capacity a
"""

FACILITY_WEEK_OVER_WEEK_SQL = """
SELECT hospital_id, collection_week, beds_covid,
  lag(collection_week) OVER w AS previous_week,
  lag(beds_covid) OVER w AS previous_beds_covid,
  beds_covid - lag(beds_covid) OVER w AS change,
  (date_diff('day', lag(collection_week) OVER w, collection_week) // 7)::INTEGER AS weeks_gap
FROM weekly_capacity
WINDOW w AS (PARTITION BY hospital_id ORDER BY collection_week)
"""

STATE_COVID_WEEK_OVER_WEEK_SQL = f"""
WITH s AS (SELECT state, collection_week, beds_covid FROM ({STATE_WEEKLY_OCCUPANCY_SQL}))
SELECT state, collection_week, beds_covid,
  lag(collection_week) OVER w AS previous_week,
  lag(beds_covid) OVER w AS previous_beds_covid,
  (beds_covid - lag(beds_covid) OVER w) * 100.0 / nullif(lag(beds_covid) OVER w, 0) AS percent_change
FROM s WINDOW w AS (PARTITION BY state ORDER BY collection_week)
"""

REPORTING_GAPS_SQL = """
WITH span AS (
  SELECT hospital_id, min(collection_week) AS f, max(collection_week) AS l FROM weekly_capacity GROUP BY 1),
grid AS (
  SELECT hospital_id, unnest(generate_series(f, l, INTERVAL 7 DAY))::DATE AS missing_week FROM span)
SELECT g.hospital_id, g.missing_week FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM weekly_capacity w
                  WHERE w.hospital_id = g.hospital_id AND w.collection_week = g.missing_week)
"""

REPORTING_COMPLETENESS_BY_STATE_SQL = """
WITH j AS (SELECT f.state, w.collection_week, w.hospital_id
           FROM weekly_capacity w JOIN facilities f ON w.hospital_id = f.id),
k AS (SELECT state, count(DISTINCT hospital_id) AS known FROM j GROUP BY 1),
r AS (SELECT state, collection_week, count(DISTINCT hospital_id) AS reporting FROM j GROUP BY 1, 2)
SELECT r.state, r.collection_week, r.reporting::BIGINT AS reporting, k.known::BIGINT AS known,
  r.reporting::DOUBLE / k.known AS completeness
FROM r JOIN k ON r.state IS NOT DISTINCT FROM k.state
"""

TOP_COVID_FACILITIES_SQL = """
SELECT row_number() OVER (ORDER BY w.beds_covid DESC, w.hospital_id)::INTEGER AS rank,
  w.hospital_id, f.name, f.state, w.beds_covid
FROM weekly_capacity w LEFT JOIN facilities f ON w.hospital_id = f.id
WHERE w.collection_week = DATE '2022-08-26' AND w.beds_covid IS NOT NULL
ORDER BY w.beds_covid DESC, w.hospital_id LIMIT 10
"""

STATE_COVID_RANK_SQL = """
WITH s AS (
  SELECT w.collection_week, f.state,
    sum(w.beds_covid)::DOUBLE
      / nullif((sum(w.adult_bed_occupied) + sum(w.pediatric_bed_occupied))::DOUBLE, 0) AS covid_share
  FROM weekly_capacity w JOIN facilities f ON w.hospital_id = f.id
  WHERE w.beds_covid IS NOT NULL AND w.adult_bed_occupied IS NOT NULL
    AND w.pediatric_bed_occupied IS NOT NULL AND f.state IS NOT NULL
  GROUP BY 1, 2)
SELECT collection_week, state, covid_share,
  CASE WHEN covid_share IS NOT NULL
       THEN dense_rank() OVER (PARTITION BY collection_week ORDER BY covid_share DESC NULLS LAST) END::INTEGER
    AS rank
FROM s
"""

COVID_BY_PROFILE_SQL = """
SELECT w.collection_week, f.type_of_hospital, f.type_of_ownership, count(*)::BIGINT AS facility_count,
  sum(w.beds_covid)::DOUBLE AS beds_covid, sum(w.icu_covid)::DOUBLE AS icu_covid
FROM weekly_capacity w JOIN facilities f ON w.hospital_id = f.id
GROUP BY 1, 2, 3
"""

STATE_WEEK_ROLLUP_SQL = """
WITH j AS (SELECT f.state, w.collection_week, w.beds_covid
           FROM weekly_capacity w JOIN facilities f ON w.hospital_id = f.id)
SELECT 'state_week' AS level, state, collection_week, count(*)::BIGINT AS rows, sum(beds_covid)::DOUBLE
  AS beds_covid FROM j GROUP BY 2, 3
UNION ALL SELECT 'state', state, NULL, count(*), sum(beds_covid)::DOUBLE FROM j GROUP BY 2
UNION ALL SELECT 'week', NULL, collection_week, count(*), sum(beds_covid)::DOUBLE FROM j GROUP BY 3
UNION ALL SELECT 'all', NULL, NULL, count(*), sum(beds_covid)::DOUBLE FROM j
"""

FACILITY_LATEST_WEEK_SQL = """
SELECT w.hospital_id, f.name, f.state, w.collection_week, w.adult_beds, w.adult_bed_occupied, w.icu_beds,
  w.icu_bed_occupied, w.beds_covid, w.icu_covid
FROM weekly_capacity w LEFT JOIN facilities f ON w.hospital_id = f.id
QUALIFY row_number() OVER (PARTITION BY w.hospital_id ORDER BY w.collection_week DESC) = 1
"""

ICU_STRAIN_ALERTS_SQL = """
WITH s AS (
  SELECT hospital_id, collection_week FROM weekly_capacity
  WHERE icu_beds > 0 AND icu_bed_occupied IS NOT NULL AND icu_bed_occupied >= icu_beds * 0.9),
b AS (
  SELECT *, CASE WHEN lag(collection_week) OVER (PARTITION BY hospital_id ORDER BY collection_week)
           = collection_week - INTERVAL 7 DAY THEN 0 ELSE 1 END AS begins FROM s),
g AS (SELECT *, sum(begins) OVER (PARTITION BY hospital_id ORDER BY collection_week) AS grp FROM b),
r AS (
  SELECT hospital_id, collection_week,
    row_number() OVER (PARTITION BY hospital_id, grp ORDER BY collection_week)::INTEGER AS streak,
    min(collection_week) OVER (PARTITION BY hospital_id, grp) AS run_start
  FROM g)
SELECT * FROM r WHERE streak >= 3
"""

STATE_ICU_OCCUPANCY_SQL = """
SELECT f.state, w.collection_week, count(*)::BIGINT AS facility_count,
  sum(CASE WHEN w.icu_bed_occupied IS NOT NULL THEN w.icu_beds END)::DOUBLE AS icu_beds,
  sum(CASE WHEN w.icu_beds IS NOT NULL THEN w.icu_bed_occupied END)::DOUBLE AS icu_bed_occupied,
  sum(CASE WHEN w.icu_beds IS NOT NULL THEN w.icu_bed_occupied END)::DOUBLE
    / nullif(sum(CASE WHEN w.icu_bed_occupied IS NOT NULL THEN w.icu_beds END)::DOUBLE, 0) AS icu_occupancy,
  sum(CASE WHEN w.icu_bed_occupied IS NOT NULL THEN w.icu_covid END)::DOUBLE
    / nullif(sum(CASE WHEN w.icu_covid IS NOT NULL THEN w.icu_bed_occupied END)::DOUBLE, 0) AS icu_covid_share
FROM weekly_capacity w JOIN facilities f ON w.hospital_id = f.id
GROUP BY 1, 2
"""
