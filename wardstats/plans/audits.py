"""Audits of the loads: what later files changed, what was ignored, what can be mended.

The loads keep the first fact and the last facility row of every key. These
jobs show what that rule hides: facility values that a file overwrote, facts
that a later file delivers with other values, and rows dropped for a malformed
id whose facility is known by its address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstats.functions import is_facility_id, normalize_missing
from wardstats.plans import loads
from wardstats.plans.sites import normalize_text
from wardstats.schemas import LOCATION_COLUMNS, MEASURES, PROFILE_COLUMNS
from wardstats.sources.tables import read_table


def ignored_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Measures that an accepted file delivers with another value than the fact stored before it.

    One row per ignored value, with the file that wrote the stored fact (NULL
    if it was stored before the backlog). NULL equals NULL and differs from
    every number, so equal re-deliveries give no rows.
    """
    b = loads.Backlog(spark, root)
    keys = list(loads.WEEKLY_KEYS)
    stored = loads.weekly_after(b).select(*keys, F.struct(*MEASURES).alias("_stored"), F.col("file_id").alias("stored_file_id"))
    delivered = b.capacity_rows.join(b.capacity_files.select("file_id"), "file_id")
    later = delivered.join(stored, keys).filter(~F.col("file_id").eqNullSafe(F.col("stored_file_id")))
    values = [
        F.struct(F.lit(m).alias("measure"), F.col(f"_stored.{m}").alias("stored_value"), F.col(m).alias("delivered_value"))
        for m in MEASURES
    ]
    return (
        later.select("file_id", *keys, "stored_file_id", F.inline(F.array(*values)))
        .filter(~F.col("stored_value").eqNullSafe(F.col("delivered_value")))
        .select("file_id", *keys, "measure", "stored_value", "delivered_value", "stored_file_id")
    )


def facility_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every facility value that a load run changed, with the value just before the run.

    A facility's series is its stored row followed by the accepted files that
    carry it, in delivery order. Each feed sets its own columns only, so a value
    is compared with that feed's row before it. A series has at most one row per
    file, however often a file repeats a facility.
    """
    series = _facility_series(loads.Backlog(spark, root))
    # The stored row has no load order and so comes first.
    by_feed = Window.partitionBy("id", "feed").orderBy("load_order")
    by_id = Window.partitionBy("id").orderBy("load_order")
    runs = series.select(
        "id", "feed", "file_id", "values",
        (F.row_number().over(by_id) == 1).alias("inserted"),
        F.lag("values").over(by_feed).alias("_before"),
    ).filter(F.col("file_id").isNotNull())
    location, profile = (F.array(*map(F.lit, columns)) for columns in (LOCATION_COLUMNS, PROFILE_COLUMNS))
    names = F.when(F.col("feed") == LOCATION_COLUMNS[0], location).otherwise(profile).alias("_names")
    changes = F.expr(
        "transform(values, (v, i) -> struct(_names[i] AS column, _before[i] AS old_value, v AS new_value))"
    )
    return (
        runs.select("*", names).select("file_id", "id", "inserted", F.inline(changes))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("file_id", "id", "column", "old_value", "new_value", "inserted")
    )


def _facility_series(b: loads.Backlog) -> DataFrame:
    """The stored row of each facility and those that files deliver, by feed.

    ``values`` has the texts of the feed's columns in their order, without the
    names, as these rows are sorted by facility.
    """
    stored = b.table("facilities")
    parts = []
    for rows, files, columns in (
        (b.locations, b.capacity_files, LOCATION_COLUMNS),
        (b.profiles, b.rating_files, PROFILE_COLUMNS),
    ):
        feed = F.lit(columns[0]).alias("feed")
        texts = F.array(*[F.col(c).cast("string") for c in columns]).alias("values")
        nothing = {c: F.lit(None).cast(files.schema[c].dataType).alias(c) for c in ("file_id", "load_order")}
        before = stored.select("id", feed, nothing["file_id"], texts, nothing["load_order"])
        runs = rows.join(files, "file_id").select("id", feed, "file_id", texts, "load_order")
        parts += [before, runs]
    series = parts[0]
    for part in parts[1:]:
        series = series.unionByName(part)
    return series


def _address_part(name: str) -> Column:
    text = normalize_text(normalize_missing(name))
    return F.when(text != "", text).alias(name)


def bad_id_matches(spark: SparkSession, root: str) -> DataFrame:
    """For capacity rows with a malformed facility id, the known facility at the same address.

    Addresses of facilities and of well-formed feed rows are reduced to one row
    per address with the number of ids there, so a busy address costs each
    dropped row one match and not one per facility. An id is suggested only if
    it is the address's only one.
    """
    feed = read_table(spark, root, "capacity_feed")
    rows = feed.select("file_id", "line_no", normalize_missing("hospital_pk").alias("hospital_pk"), _address_part("address"), _address_part("zip"))
    known = is_facility_id("hospital_pk")
    sites = (
        rows.filter(known).select(F.col("hospital_pk").alias("id"), "address", "zip")
        .unionByName(read_table(spark, root, "facilities").select("id", _address_part("address"), _address_part("zip")))
        .filter(F.col("address").isNotNull() & F.col("zip").isNotNull())
        .groupBy("address", "zip")
        .agg(F.count_distinct("id").alias("_ids"), F.min("id").alias("_id"))
    )
    return rows.filter(~known).join(sites, ["address", "zip"], "left").select(
        "file_id", "line_no", "hospital_pk",
        F.coalesce("_ids", F.lit(0).cast("bigint")).alias("candidates"),
        F.when(F.col("_ids") == 1, F.col("_id")).alias("suggested_id"),
    )


def weekly_total_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each week's record count and COVID beds grew with every load that added to it.

    Facts are first summed by week and file, so the running totals pass over at
    most one row per file for each week. Facts stored before the backlog count
    as the first load, without a file.
    """
    b = loads.Backlog(spark, root)
    added = loads.weekly_after(b).groupBy("collection_week", "file_id").agg(
        F.count("*").alias("_records"), F.sum("beds_covid").alias("_covid")
    )
    runs = added.join(b.manifest.select("file_id", "arrived_at", "load_order"), "file_id", "left")
    week = Window.partitionBy("collection_week")
    # Stored facts have no load order and so come first.
    order = week.orderBy("load_order")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    records = F.sum("_records").over(so_far)
    return runs.select(
        "collection_week",
        F.row_number().over(order).alias("revision"),
        "file_id",
        records.alias("hospital_records"),
        F.sum("_covid").over(so_far).cast("double").alias("beds_covid"),
        (records / F.sum("_records").over(week)).alias("records_share"),
        F.datediff(F.to_date("arrived_at"), "collection_week").alias("days_after_week"),
    )


# Reference SQL for the jobs above, over the tables registered as views.

IGNORED_CORRECTIONS_SQL = f"""
WITH bad AS (SELECT DISTINCT file_id FROM ({loads.REJECTED_FEED_FILES_SQL})),
kept AS (SELECT hospital_id, collection_week, file_id AS stored_file_id, {", ".join(f"{m} AS s_{m}" for m in MEASURES)}
         FROM ({loads.LOAD_CAPACITY_FILES_SQL})),
pairs AS (
  SELECT c.*, k.* EXCLUDE (hospital_id, collection_week)
  FROM ({loads.CLEAN_CAPACITY_ROWS_SQL}) c JOIN kept k USING (hospital_id, collection_week)
  WHERE c.file_id NOT IN (SELECT file_id FROM bad) AND c.file_id IS DISTINCT FROM k.stored_file_id)
{" UNION ALL ".join(
    f"SELECT file_id, hospital_id, collection_week, '{m}' AS measure, s_{m} AS stored_value, {m} AS delivered_value, "
    f"stored_file_id FROM pairs WHERE s_{m} IS DISTINCT FROM {m}" for m in MEASURES)}
"""

BAD_ID_MATCHES_SQL = r"""
WITH tokens AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
  'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS t),
raw AS (
  SELECT file_id, line_no, CASE WHEN hospital_pk NOT IN (SELECT t FROM tokens) THEN hospital_pk END AS pk,
    CASE WHEN address NOT IN (SELECT t FROM tokens) THEN address END AS address,
    CASE WHEN zip NOT IN (SELECT t FROM tokens) THEN zip END AS zip FROM capacity_feed
  UNION ALL SELECT NULL, NULL, id, CASE WHEN address NOT IN (SELECT t FROM tokens) THEN address END,
    CASE WHEN zip NOT IN (SELECT t FROM tokens) THEN zip END FROM facilities),
n AS (
  SELECT file_id, line_no, pk,
    nullif(upper(trim(regexp_replace(address, '\s+', ' ', 'g'))), '') AS address,
    nullif(upper(trim(regexp_replace(zip, '\s+', ' ', 'g'))), '') AS zip FROM raw)
SELECT r.file_id, r.line_no, r.pk AS hospital_pk, count(DISTINCT s.pk) AS candidates,
  CASE WHEN count(DISTINCT s.pk) = 1 THEN min(s.pk) END AS suggested_id
FROM n r LEFT JOIN n s ON s.address = r.address AND s.zip = r.zip
  AND (s.file_id IS NULL OR regexp_full_match(s.pk, '[0-9]{6}'))
WHERE r.file_id IS NOT NULL AND (r.pk IS NULL OR NOT regexp_full_match(r.pk, '[0-9]{6}'))
GROUP BY ALL
"""

WEEKLY_TOTAL_REVISIONS_SQL = f"""
WITH facts AS (SELECT w.*, f.arrived_at FROM ({loads.LOAD_CAPACITY_FILES_SQL}) w LEFT JOIN feed_files f USING (file_id)),
runs AS (SELECT DISTINCT collection_week, file_id, arrived_at FROM facts)
SELECT r.collection_week,
  row_number() OVER (PARTITION BY r.collection_week ORDER BY r.arrived_at NULLS FIRST, r.file_id) AS revision,
  r.file_id, count(*) AS hospital_records, CAST(sum(f.beds_covid) AS DOUBLE) AS beds_covid,
  count(*) / (SELECT count(*) FROM facts a WHERE a.collection_week = r.collection_week) AS records_share,
  date_diff('day', r.collection_week, CAST(r.arrived_at AS DATE)) AS days_after_week
FROM runs r JOIN facts f ON f.collection_week = r.collection_week
  AND (f.file_id IS NULL OR (f.arrived_at, f.file_id) <= (r.arrived_at, r.file_id))
GROUP BY r.collection_week, r.file_id, r.arrived_at
"""
