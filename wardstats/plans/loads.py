"""Feed loading jobs: clean, validate and merge a backlog of delivered files.

Each function takes a SparkSession and a table root (a folder of Parquet
tables, see ``wardstats.sources.tables``) and returns a lazy DataFrame. None
of them writes; ``wardstats.plans.store`` writes their results.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.operators import clean, merge, validate
from wardstats.schemas import MEASURES
from wardstats.session import scratch_path
from wardstats.sources.landed import feed_rows
from wardstats.sources.tables import feed_manifest, read_table

WEEKLY_KEYS = ("hospital_id", "collection_week")
RATING_KEYS = ("hospital_id", "date")


class Backlog:
    """The delivered files under a table root and everything derived from them.

    Parts are built lazily and shared, so one plan that uses, say, both the
    violations and the cleaned rows lets Spark reuse the common exchanges.
    ``per_week`` keeps one capacity row per (facility, week) in each file
    instead of one per facility, for multi-week backfill files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        per_week: bool = False,
        tables: dict[str, DataFrame] | None = None,
        rejected: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self.per_week = per_week
        self.tables = dict(tables or {})
        if rejected is not None:
            self.rejected = rejected

    def table(self, name: str) -> DataFrame:
        """A table of the root, unless ``tables`` supplies it (a store table, a micro-batch)."""
        if name in self.tables:
            return self.tables[name]
        return read_table(self.spark, self.root, name)

    @cached_property
    def manifest(self) -> DataFrame:
        if "feed_files" in self.tables:
            files = self.tables["feed_files"]
            return files.select(
                "file_id", "file_name", "feed_kind", "snapshot_date", "arrived_at",
                F.struct("arrived_at", "file_id").alias("load_order"),
            )
        return feed_manifest(self.spark, self.root)

    @cached_property
    def capacity_batch(self) -> DataFrame:
        return clean.capacity_batch(self.table("capacity_feed"), per_week=self.per_week)

    @cached_property
    def ratings_batch(self) -> DataFrame:
        return clean.ratings_batch(self.table("rating_feed"))

    @cached_property
    def capacity_rows(self) -> DataFrame:
        rows = clean.repair_measures(clean.parse_measures(self.capacity_batch))
        return rows.select(
            "file_id",
            F.col("hospital_pk").alias("hospital_id"),
            clean.parse_week("week_text").alias("collection_week"),
            *MEASURES,
        )

    @cached_property
    def locations(self) -> DataFrame:
        return clean.capacity_facilities(self.capacity_batch)

    @cached_property
    def profiles(self) -> DataFrame:
        return clean.rating_profiles(self.ratings_batch)

    @cached_property
    def rating_rows(self) -> DataFrame:
        return clean.rating_rows(self.ratings_batch, self.manifest)

    @cached_property
    def capacity_violations(self) -> DataFrame:
        return validate.capacity_violations_of(self.capacity_batch)

    @cached_property
    def rating_violations(self) -> DataFrame:
        return validate.rating_violations_of(self.ratings_batch, self.manifest)

    @cached_property
    def rejected(self) -> DataFrame:
        return validate.rejected_files(self.manifest, self.capacity_violations, self.rating_violations)

    @cached_property
    def capacity_files(self) -> DataFrame:
        return self._accepted("capacity", "capacity_violations")

    @cached_property
    def rating_files(self) -> DataFrame:
        return self._accepted("ratings", "rating_violations")

    def _accepted(self, kind: str, violations: str) -> DataFrame:
        """Files of one kind without a violation; the other kind's feed is not read for it."""
        known = self.__dict__.get("rejected")
        return merge.accepted_files(self.manifest, getattr(self, violations) if known is None else known, kind)

    @cached_property
    def all_files(self) -> DataFrame:
        return self.capacity_files.unionByName(self.rating_files)

    def new_weekly(self, stored: DataFrame) -> DataFrame:
        """Fact rows this backlog adds to ``stored``: keys first written by an accepted file."""
        first = merge.first_writes(self.capacity_rows, self.capacity_files, WEEKLY_KEYS, MEASURES)
        return first.join(stored.select(*WEEKLY_KEYS), list(WEEKLY_KEYS), "left_anti")

    def new_ratings(self, stored: DataFrame) -> DataFrame:
        """Rating rows this backlog adds to ``stored``."""
        first = merge.first_writes(self.rating_rows, self.rating_files, RATING_KEYS, ["quality_score"])
        return first.join(stored.select(*RATING_KEYS), list(RATING_KEYS), "left_anti")

    def dimension(self, stored: DataFrame) -> DataFrame:
        """The facility table after all accepted files of both feeds."""
        return merge.merged_dimension(stored, self.locations, self.capacity_files, self.profiles, self.rating_files)

    def facility_counts(self, stored: DataFrame) -> DataFrame:
        kept = self.locations.select("file_id", "id").unionByName(self.profiles.select("file_id", "id"))
        return merge.facility_write_counts(stored, kept, self.all_files)


# ---------------------------------------------------------------- cleaning


def clean_capacity_rows(spark: SparkSession, root: str) -> DataFrame:
    """Weekly fact candidates of every capacity file: valid ids, first row per
    facility per file, parsed week, repaired measures."""
    return Backlog(spark, root).capacity_rows


def clean_capacity_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Facility rows of every capacity file: descriptive text and parsed coordinates."""
    return Backlog(spark, root).locations


def clean_rating_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rating candidates of every ratings file, dated by the file's snapshot date."""
    return Backlog(spark, root).rating_rows


def clean_rating_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows (type, ownership, emergency flag) of every ratings file."""
    return Backlog(spark, root).profiles


def capacity_quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw capacity row the cleaning drops, with its reason."""
    return clean.capacity_quarantine(read_table(spark, root, "capacity_feed"))


def rating_quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw ratings row that writes no rating, with its reason."""
    return clean.rating_quarantine(read_table(spark, root, "rating_feed"))


def capacity_repair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per capacity file, how many measure values each repair set to NULL."""
    return clean.capacity_repair_counts(read_table(spark, root, "capacity_feed"))


# ---------------------------------------------------------------- validation


def capacity_batch_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every rule violation in each capacity file's cleaned batch."""
    return Backlog(spark, root).capacity_violations


def rating_batch_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every rule violation in each ratings file's cleaned batch."""
    return Backlog(spark, root).rating_violations


def rejected_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Feed files whose batch fails validation and is not loaded."""
    return Backlog(spark, root).rejected


# ---------------------------------------------------------------- merging


def weekly_after(b: Backlog) -> DataFrame:
    """The stored facts and those the backlog adds, with the file that wrote each (NULL if stored before)."""
    stored = b.table("weekly_capacity")
    new = b.new_weekly(stored)
    old = stored.select(*WEEKLY_KEYS, *MEASURES, F.lit(None).cast("bigint").alias("file_id"))
    return old.unionByName(new.select(*WEEKLY_KEYS, *MEASURES, "file_id"))


def load_capacity_files(spark: SparkSession, root: str) -> DataFrame:
    """The weekly fact table after loading every accepted capacity file in delivery order."""
    return weekly_after(Backlog(spark, root))


def backfill_capacity_files(spark: SparkSession, root: str) -> DataFrame:
    """As ``load_capacity_files``, keeping one row per facility and week in each file."""
    return weekly_after(Backlog(spark, root, per_week=True))


def _ratings_after(b: Backlog) -> DataFrame:
    stored = b.table("quality_ratings")
    new = b.new_ratings(stored)
    old = stored.select(*RATING_KEYS, "quality_score", F.lit(None).cast("bigint").alias("file_id"))
    return old.unionByName(new.select(*RATING_KEYS, "quality_score", "file_id"))


def load_rating_files(spark: SparkSession, root: str) -> DataFrame:
    """The rating history after loading every accepted ratings file in delivery order."""
    return _ratings_after(Backlog(spark, root))


def landed_feed(files: DataFrame, kind: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Feed table and manifest of landed CSV files of one kind, and the files that cannot be read.

    The records are written to the session's checkpoint folder, so that the
    passes of a load read columns and not the files' text.
    """
    spark, path = files.sparkSession, scratch_path(files.sparkSession, f"landed-{kind}")
    rows = feed_rows(files, kind)
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    problems = rows.where("problem is not null").groupBy("file_id").agg(F.min_by("problem", "line_no").alias("problem"))
    manifest = files.where(F.col("feed_kind") == kind).drop("content").join(problems, "file_id", "left_anti")
    table = {"capacity": "capacity_feed", "ratings": "rating_feed"}[kind]
    return {"feed_files": manifest, table: rows.where("problem is null").drop("problem")}, problems


def load_capacity_csv(spark: SparkSession, root: str) -> DataFrame:
    """The weekly fact table after loading the capacity files of ``landed_files`` from their text."""
    tables, _ = landed_feed(read_table(spark, root, "landed_files"), "capacity")
    return weekly_after(Backlog(spark, root, tables=tables))


def load_ratings_csv(spark: SparkSession, root: str) -> DataFrame:
    """The rating history after loading the ratings files of ``landed_files`` from their text."""
    tables, _ = landed_feed(read_table(spark, root, "landed_files"), "ratings")
    return _ratings_after(Backlog(spark, root, tables=tables))


def merge_facility_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The facility table after applying every accepted file of both feeds in delivery order."""
    b = Backlog(spark, root)
    return b.dimension(b.table("facilities"))


def assign_fact_ids(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate ids of the fact rows the capacity load adds, derived from the natural key."""
    b = Backlog(spark, root)
    new = b.new_weekly(b.table("weekly_capacity"))
    return new.select(*WEEKLY_KEYS, merge.natural_key_id(*WEEKLY_KEYS).alias("id"))


def _file_counts(b: Backlog, kind: str, feed: str, kept: DataFrame, written: DataFrame, written_name: str) -> DataFrame:
    files = b.manifest.filter(F.col("feed_kind") == kind).select("file_id")
    read = b.table(feed).groupBy("file_id").agg(F.count("*").cast("bigint").alias("rows_read"))
    kept_n = kept.groupBy("file_id").agg(F.count("*").cast("bigint").alias("rows_kept"))
    written_n = written.groupBy("file_id").agg(F.count("*").cast("bigint").alias(written_name))
    facilities = b.facility_counts(b.table("facilities"))
    rejected = b.rejected.select("file_id", F.lit(True).alias("rejected"))
    out = (
        files.join(merge.load_rank(b.manifest), "file_id", "left")
        .join(read, "file_id", "left")
        .join(kept_n, "file_id", "left")
        .join(rejected, "file_id", "left")
        .join(facilities, "file_id", "left")
        .join(written_n, "file_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_id",
        "load_rank",
        F.coalesce("rows_read", zero).alias("rows_read"),
        F.coalesce("rows_kept", zero).alias("rows_kept"),
        F.coalesce("rejected", F.lit(False)).alias("rejected"),
        F.coalesce("facilities_inserted", zero).alias("facilities_inserted"),
        F.coalesce("facilities_updated", zero).alias("facilities_updated"),
        F.coalesce(written_name, zero).alias(written_name),
    )


def capacity_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per capacity file: rows read and kept, rejection, and rows written to each table."""
    b = Backlog(spark, root)
    written = b.new_weekly(b.table("weekly_capacity"))
    return _file_counts(b, "capacity", "capacity_feed", b.capacity_rows, written, "weekly_inserted")


def rating_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per ratings file: rows read, kept and rated, rejection, and rows written to each table."""
    b = Backlog(spark, root)
    written = b.new_ratings(b.table("quality_ratings"))
    out = _file_counts(b, "ratings", "rating_feed", b.profiles, written, "ratings_inserted")
    rated = b.rating_rows.groupBy("file_id").agg(F.count("*").cast("bigint").alias("rated_rows"))
    out = out.join(rated, "file_id", "left").withColumn(
        "rated_rows", F.coalesce("rated_rows", F.lit(0).cast("bigint"))
    )
    return out.select(
        "file_id", "load_rank", "rows_read", "rows_kept", "rated_rows", "rejected",
        "facilities_inserted", "facilities_updated", "ratings_inserted",
    )


# Reference SQL for the cleaning and loading jobs, over the feed and stored
# tables registered as views under their own names. Tests run it in an
# embedded SQL engine and compare it with the DataFrame jobs.

_TOKENS_SQL = (
    "('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', "
    "'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)


def _nz(col: str, alias: str) -> str:
    return f"CASE WHEN {col} IN {_TOKENS_SQL} THEN NULL ELSE {col} END AS {alias}"


def _num(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({col} AS DECIMAL(18,4)) END"


def _week(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y/%m/%d')::DATE "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({col}, '%m/%d/%Y')::DATE END"
    )


_CAPACITY_BATCH_SQL = f"""
n AS (
  SELECT file_id, line_no,
    {_nz('hospital_pk', 'pk')}, {_nz('collection_week', 'wt')},
    {_nz('all_adult_hospital_beds_7_day_avg', 'ab_t')},
    {_nz('all_adult_hospital_inpatient_bed_occupied_7_day_avg', 'ao_t')},
    {_nz('all_pediatric_inpatient_beds_7_day_avg', 'pb_t')},
    {_nz('all_pediatric_inpatient_bed_occupied_7_day_avg', 'po_t')},
    {_nz('total_icu_beds_7_day_avg', 'ib_t')},
    {_nz('icu_beds_used_7_day_avg', 'io_t')},
    {_nz('inpatient_beds_used_covid_7_day_avg', 'bc_t')},
    {_nz('staffed_icu_adult_patients_confirmed_covid_7_day_avg', 'ic_t')},
    {_nz('hospital_name', 'name')}, {_nz('address', 'address')}, {_nz('zip', 'zip')},
    {_nz('fips_code', 'fips')}, {_nz('state', 'state')}, {_nz('geocoded_hospital_address', 'pt')}
  FROM capacity_feed),
b AS (
  SELECT * FROM n WHERE regexp_full_match(pk, '[0-9]{{6}}') AND wt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_id, pk ORDER BY line_no) = 1),
s1 AS (
  SELECT file_id, line_no, pk, wt,
    CASE WHEN {_num('ab_t')} >= 0 THEN {_num('ab_t')} END AS ab,
    CASE WHEN {_num('ao_t')} >= 0 THEN {_num('ao_t')} END AS ao,
    CASE WHEN {_num('pb_t')} >= 0 THEN {_num('pb_t')} END AS pb,
    CASE WHEN {_num('po_t')} >= 0 THEN {_num('po_t')} END AS po,
    CASE WHEN {_num('ib_t')} >= 0 THEN {_num('ib_t')} END AS ib,
    CASE WHEN {_num('io_t')} >= 0 THEN {_num('io_t')} END AS io,
    CASE WHEN {_num('bc_t')} >= 0 THEN {_num('bc_t')} END AS bc,
    CASE WHEN {_num('ic_t')} >= 0 THEN {_num('ic_t')} END AS ic
  FROM b),
s2 AS (
  SELECT file_id, line_no, pk, wt,
    CASE WHEN ao > ab THEN NULL ELSE ab END AS ab, CASE WHEN ao > ab THEN NULL ELSE ao END AS ao,
    CASE WHEN po > pb THEN NULL ELSE pb END AS pb, CASE WHEN po > pb THEN NULL ELSE po END AS po,
    CASE WHEN io > ib THEN NULL ELSE ib END AS ib, CASE WHEN io > ib THEN NULL ELSE io END AS io,
    bc, ic
  FROM s1),
s3 AS (
  SELECT file_id, line_no, pk, wt, ab, ao, pb, po, ib,
    CASE WHEN ic > io THEN NULL ELSE io END AS io, bc, CASE WHEN ic > io THEN NULL ELSE ic END AS ic
  FROM s2),
clean AS (
  SELECT file_id, pk AS hospital_id, {_week('wt')} AS collection_week,
    ab AS adult_beds, ao AS adult_bed_occupied, pb AS pediatric_beds, po AS pediatric_bed_occupied,
    ib AS icu_beds, io AS icu_bed_occupied, CASE WHEN bc <= ao + po THEN bc END AS beds_covid,
    ic AS icu_covid
  FROM s3)
"""

CLEAN_CAPACITY_ROWS_SQL = f"WITH {_CAPACITY_BATCH_SQL} SELECT * FROM clean"

CLEAN_CAPACITY_FACILITIES_SQL = f"""
WITH {_CAPACITY_BATCH_SQL},
pts AS (
  SELECT *, regexp_matches(pt, '^POINT \\(([+-]?[0-9]+\\.[0-9]+)\\s+([+-]?[0-9]+\\.[0-9]+)\\)') AS ok FROM b)
SELECT file_id, pk AS id, name, address, zip, fips, state,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(pt, '^POINT \\(([+-]?[0-9]+\\.[0-9]+)\\s+([+-]?[0-9]+\\.[0-9]+)\\)', 2)
       AS DECIMAL(8,6)) END AS latitude,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(pt, '^POINT \\(([+-]?[0-9]+\\.[0-9]+)\\s+([+-]?[0-9]+\\.[0-9]+)\\)', 1)
       AS DECIMAL(9,6)) END AS longitude
FROM pts
"""

_RATINGS_BATCH_SQL = f"""
rn AS (
  SELECT file_id, line_no, {_nz('facility_id', 'fid')}, {_nz('hospital_type', 'htype')},
    {_nz('hospital_ownership', 'own')}, {_nz('emergency_services', 'em')},
    {_nz('hospital_overall_rating', 'rt')}
  FROM rating_feed),
rb AS (
  SELECT * FROM rn WHERE regexp_full_match(fid, '[0-9]{{6}}')
  QUALIFY row_number() OVER (PARTITION BY file_id, fid ORDER BY line_no) = 1),
rf AS (
  SELECT file_id, snapshot_date,
    CASE WHEN regexp_full_match(snapshot_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime(snapshot_date, '%Y-%m-%d')::DATE END AS date
  FROM feed_files WHERE feed_kind = 'ratings')
"""

CLEAN_RATING_ROWS_SQL = f"""
WITH {_RATINGS_BATCH_SQL}
SELECT rb.file_id, fid AS hospital_id, rf.date,
  CASE WHEN regexp_full_match(rt, '[+-]?[0-9]+') THEN TRY_CAST(rt AS INTEGER) END AS quality_score
FROM rb JOIN rf USING (file_id)
WHERE rt IS DISTINCT FROM 'Not Available'
"""

CLEAN_RATING_PROFILES_SQL = f"""
WITH {_RATINGS_BATCH_SQL}
SELECT file_id, fid AS id, htype AS type_of_hospital, own AS type_of_ownership,
  CASE WHEN lower(trim(em, ' \t\n\r')) IN ('yes', 'y', 'true', 't', 'on', '1') THEN TRUE
       WHEN lower(trim(em, ' \t\n\r')) IN ('no', 'n', 'false', 'f', 'off', '0') THEN FALSE END
    AS emergency_service
FROM rb
"""

_ORDER_SQL = """
ord AS (SELECT file_id, feed_kind, arrived_at FROM feed_files)
"""

LOAD_CAPACITY_FILES_SQL = f"""
WITH {_CAPACITY_BATCH_SQL},
bad AS (
  SELECT DISTINCT file_id FROM clean
  WHERE collection_week IS NULL
  UNION
  SELECT DISTINCT file_id FROM b WHERE
       (ab_t IS NOT NULL AND NOT regexp_full_match(ab_t, '[+-]?[0-9]+(\\.[0-9]+)?'))
    OR (ao_t IS NOT NULL AND NOT regexp_full_match(ao_t, '[+-]?[0-9]+(\\.[0-9]+)?'))
    OR (pb_t IS NOT NULL AND NOT regexp_full_match(pb_t, '[+-]?[0-9]+(\\.[0-9]+)?'))
    OR (po_t IS NOT NULL AND NOT regexp_full_match(po_t, '[+-]?[0-9]+(\\.[0-9]+)?'))
    OR (ib_t IS NOT NULL AND NOT regexp_full_match(ib_t, '[+-]?[0-9]+(\\.[0-9]+)?'))
    OR (io_t IS NOT NULL AND NOT regexp_full_match(io_t, '[+-]?[0-9]+(\\.[0-9]+)?'))
    OR (bc_t IS NOT NULL AND NOT regexp_full_match(bc_t, '[+-]?[0-9]+(\\.[0-9]+)?'))
    OR (ic_t IS NOT NULL AND NOT regexp_full_match(ic_t, '[+-]?[0-9]+(\\.[0-9]+)?'))
    OR (regexp_matches(pt, '^POINT \\(([+-]?[0-9]+\\.[0-9]+)\\s+([+-]?[0-9]+\\.[0-9]+)\\)') AND (
          abs(TRY_CAST(regexp_extract(pt, '^POINT \\(([+-]?[0-9]+\\.[0-9]+)\\s+([+-]?[0-9]+\\.[0-9]+)\\)', 2)
                       AS DOUBLE)) >= 100
       OR abs(TRY_CAST(regexp_extract(pt, '^POINT \\(([+-]?[0-9]+\\.[0-9]+)\\s+([+-]?[0-9]+\\.[0-9]+)\\)', 1)
                       AS DOUBLE)) >= 1000))),
ok AS (
  SELECT c.*, f.arrived_at FROM clean c JOIN feed_files f USING (file_id)
  WHERE f.feed_kind = 'capacity' AND c.file_id NOT IN (SELECT file_id FROM bad)),
firsts AS (
  SELECT * EXCLUDE (arrived_at) FROM ok
  QUALIFY row_number() OVER (PARTITION BY hospital_id, collection_week ORDER BY arrived_at, file_id) = 1)
SELECT hospital_id, collection_week, adult_beds, adult_bed_occupied, pediatric_beds,
  pediatric_bed_occupied, icu_beds, icu_bed_occupied, beds_covid, icu_covid, NULL::BIGINT AS file_id
FROM weekly_capacity
UNION ALL
SELECT hospital_id, collection_week, adult_beds, adult_bed_occupied, pediatric_beds,
  pediatric_bed_occupied, icu_beds, icu_bed_occupied, beds_covid, icu_covid, file_id
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM weekly_capacity w
                  WHERE w.hospital_id = f.hospital_id AND w.collection_week = f.collection_week)
"""

_POINT_RE = "'^POINT \\(([+-]?[0-9]+\\.[0-9]+)\\s+([+-]?[0-9]+\\.[0-9]+)\\)'"
_NUM_RE = "'[+-]?[0-9]+(\\.[0-9]+)?'"
_TEXT_MEASURES = (
    ("ab_t", "adult_beds"), ("ao_t", "adult_bed_occupied"), ("pb_t", "pediatric_beds"),
    ("po_t", "pediatric_bed_occupied"), ("ib_t", "icu_beds"), ("io_t", "icu_bed_occupied"),
    ("bc_t", "beds_covid"), ("ic_t", "icu_covid"),
)

CAPACITY_BATCH_VIOLATIONS_SQL = f"""
WITH {_CAPACITY_BATCH_SQL}
SELECT file_id, line_no, pk AS hospital_id, 'type' AS rule, 'collection_week' AS "column" FROM b
WHERE {_week('wt')} IS NULL
""" + "".join(
    f"""UNION ALL SELECT file_id, line_no, pk, 'type', '{name}' FROM b
WHERE {t} IS NOT NULL AND NOT regexp_full_match({t}, {_NUM_RE})
"""
    for t, name in _TEXT_MEASURES
) + f"""UNION ALL SELECT file_id, line_no, pk, 'type', 'latitude' FROM b
WHERE regexp_matches(pt, {_POINT_RE}) AND abs(TRY_CAST(regexp_extract(pt, {_POINT_RE}, 2) AS DOUBLE)) >= 100
UNION ALL SELECT file_id, line_no, pk, 'type', 'longitude' FROM b
WHERE regexp_matches(pt, {_POINT_RE}) AND abs(TRY_CAST(regexp_extract(pt, {_POINT_RE}, 1) AS DOUBLE)) >= 1000
"""

RATING_BATCH_VIOLATIONS_SQL = f"""
WITH {_RATINGS_BATCH_SQL},
r AS (SELECT rb.*, rf.snapshot_date, rf.date FROM rb JOIN rf USING (file_id))
SELECT file_id, line_no, fid AS hospital_id, 'not_null' AS rule, 'quality_score' AS "column" FROM r
WHERE rt IS DISTINCT FROM 'Not Available'
  AND (CASE WHEN regexp_full_match(rt, '[+-]?[0-9]+') THEN TRY_CAST(rt AS INTEGER) END) IS NULL
UNION ALL SELECT file_id, line_no, fid, 'not_null', 'date' FROM r WHERE snapshot_date IS NULL
UNION ALL SELECT file_id, line_no, fid, 'type', 'quality_score' FROM r
WHERE rt IS NOT NULL AND rt <> 'Not Available' AND NOT regexp_full_match(rt, '[+-]?[0-9]+')
UNION ALL SELECT file_id, line_no, fid, 'type', 'emergency_service' FROM r
WHERE em IS NOT NULL AND lower(trim(em, ' \t\n\r')) NOT IN
  ('yes', 'y', 'true', 't', 'on', '1', 'no', 'n', 'false', 'f', 'off', '0')
UNION ALL SELECT file_id, line_no, fid, 'type', 'date' FROM r WHERE snapshot_date IS NOT NULL AND date IS NULL
"""

REJECTED_FEED_FILES_SQL = f"""
WITH v AS (
  SELECT file_id, line_no, 'capacity' AS feed_kind FROM ({CAPACITY_BATCH_VIOLATIONS_SQL})
  UNION ALL SELECT file_id, line_no, 'ratings' FROM ({RATING_BATCH_VIOLATIONS_SQL}))
SELECT f.file_id, f.file_name, f.feed_kind, count(*)::BIGINT AS violations, min(v.line_no) AS first_line
FROM v JOIN feed_files f ON f.file_id = v.file_id AND f.feed_kind = v.feed_kind
GROUP BY 1, 2, 3
"""

LOAD_RATING_FILES_SQL = f"""
WITH c AS ({CLEAN_RATING_ROWS_SQL}),
bad AS (SELECT DISTINCT file_id FROM ({REJECTED_FEED_FILES_SQL})),
ok AS (
  SELECT c.*, f.arrived_at FROM c JOIN feed_files f USING (file_id)
  WHERE c.file_id NOT IN (SELECT file_id FROM bad)),
firsts AS (
  SELECT * FROM ok
  QUALIFY row_number() OVER (PARTITION BY hospital_id, date ORDER BY arrived_at, file_id) = 1)
SELECT hospital_id, date, quality_score, NULL::BIGINT AS file_id FROM quality_ratings
UNION ALL
SELECT hospital_id, date, quality_score, file_id FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM quality_ratings q WHERE q.hospital_id = f.hospital_id AND q.date = f.date)
"""

MERGE_FACILITY_DIMENSION_SQL = f"""
WITH bad AS (SELECT DISTINCT file_id FROM ({REJECTED_FEED_FILES_SQL})),
loc AS (
  SELECT l.* FROM ({CLEAN_CAPACITY_FACILITIES_SQL}) l JOIN feed_files f USING (file_id)
  WHERE f.feed_kind = 'capacity' AND l.file_id NOT IN (SELECT file_id FROM bad)
  QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY f.arrived_at DESC, f.file_id DESC) = 1),
prof AS (
  SELECT p.* FROM ({CLEAN_RATING_PROFILES_SQL}) p JOIN feed_files f USING (file_id)
  WHERE f.feed_kind = 'ratings' AND p.file_id NOT IN (SELECT file_id FROM bad)
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY f.arrived_at DESC, f.file_id DESC) = 1),
ids AS (SELECT id FROM facilities UNION SELECT id FROM loc UNION SELECT id FROM prof)
SELECT ids.id,
  CASE WHEN loc.id IS NOT NULL THEN loc.name ELSE d.name END AS name,
  CASE WHEN loc.id IS NOT NULL THEN loc.state ELSE d.state END AS state,
  CASE WHEN loc.id IS NOT NULL THEN loc.address ELSE d.address END AS address,
  CASE WHEN loc.id IS NOT NULL THEN loc.zip ELSE d.zip END AS zip,
  CASE WHEN loc.id IS NOT NULL THEN loc.fips ELSE d.fips END AS fips,
  CASE WHEN loc.id IS NOT NULL THEN loc.latitude ELSE d.latitude END AS latitude,
  CASE WHEN loc.id IS NOT NULL THEN loc.longitude ELSE d.longitude END AS longitude,
  CASE WHEN prof.id IS NOT NULL THEN prof.type_of_hospital ELSE d.type_of_hospital END AS type_of_hospital,
  CASE WHEN prof.id IS NOT NULL THEN prof.type_of_ownership ELSE d.type_of_ownership END AS type_of_ownership,
  CASE WHEN prof.id IS NOT NULL THEN prof.emergency_service ELSE d.emergency_service END AS emergency_service
FROM ids LEFT JOIN facilities d ON d.id = ids.id LEFT JOIN loc ON loc.id = ids.id
LEFT JOIN prof ON prof.id = ids.id
"""

CAPACITY_QUARANTINE_ROWS_SQL = f"""
WITH n AS (SELECT DISTINCT file_id, line_no, {_nz('hospital_pk', 'pk')}, {_nz('collection_week', 'wt')}
           FROM capacity_feed),
firsts AS (SELECT file_id, pk, min(line_no) AS first_line FROM n
           WHERE regexp_full_match(pk, '[0-9]{{6}}') AND wt IS NOT NULL GROUP BY 1, 2)
SELECT n.file_id, n.line_no, n.pk AS hospital_pk,
  CASE WHEN pk IS NULL OR NOT regexp_full_match(pk, '[0-9]{{6}}') THEN 'bad_id'
       WHEN wt IS NULL THEN 'missing_week' ELSE 'duplicate' END AS reason
FROM n LEFT JOIN firsts f USING (file_id, pk)
WHERE pk IS NULL OR NOT regexp_full_match(pk, '[0-9]{{6}}') OR wt IS NULL OR n.line_no > f.first_line
"""

RATING_QUARANTINE_ROWS_SQL = f"""
WITH n AS (SELECT DISTINCT file_id, line_no, {_nz('facility_id', 'fid')}, {_nz('hospital_overall_rating', 'rt')}
           FROM rating_feed),
firsts AS (SELECT file_id, fid, min(line_no) AS first_line FROM n
           WHERE regexp_full_match(fid, '[0-9]{{6}}') GROUP BY 1, 2)
SELECT n.file_id, n.line_no, n.fid AS facility_id,
  CASE WHEN fid IS NULL OR NOT regexp_full_match(fid, '[0-9]{{6}}') THEN 'bad_id'
       WHEN n.line_no > f.first_line THEN 'duplicate' ELSE 'not_available' END AS reason
FROM n LEFT JOIN firsts f USING (file_id, fid)
WHERE fid IS NULL OR NOT regexp_full_match(fid, '[0-9]{{6}}') OR n.line_no > f.first_line
   OR rt = 'Not Available'
"""

CAPACITY_REPAIR_COUNTS_SQL = f"""
WITH {_CAPACITY_BATCH_SQL},
neg AS (
  SELECT file_id, line_no, (
    coalesce({_num('ab_t')} < 0, FALSE)::INT + coalesce({_num('ao_t')} < 0, FALSE)::INT
    + coalesce({_num('pb_t')} < 0, FALSE)::INT + coalesce({_num('po_t')} < 0, FALSE)::INT
    + coalesce({_num('ib_t')} < 0, FALSE)::INT + coalesce({_num('io_t')} < 0, FALSE)::INT
    + coalesce({_num('bc_t')} < 0, FALSE)::INT + coalesce({_num('ic_t')} < 0, FALSE)::INT) AS k
  FROM b),
flags AS (
  SELECT s1.file_id, s1.line_no,
    coalesce(s1.ao > s1.ab, FALSE) AS ap, coalesce(s1.po > s1.pb, FALSE) AS pp,
    coalesce(s1.io > s1.ib, FALSE) AS ip, coalesce(s2.ic > s2.io, FALSE) AS ie,
    (s3.bc IS NOT NULL AND (s3.ao + s3.po) IS NULL) AS cu, coalesce(s3.bc > s3.ao + s3.po, FALSE) AS co
  FROM s1 JOIN s2 USING (file_id, line_no) JOIN s3 USING (file_id, line_no))
SELECT file_id, sum(coalesce(neg.k, 0))::BIGINT AS negatives,
  count(*) FILTER (WHERE ap)::BIGINT AS adult_pairs, count(*) FILTER (WHERE pp)::BIGINT AS pediatric_pairs,
  count(*) FILTER (WHERE ip)::BIGINT AS icu_pairs, count(*) FILTER (WHERE ie)::BIGINT AS icu_covid_excess,
  count(*) FILTER (WHERE cu)::BIGINT AS covid_unbounded, count(*) FILTER (WHERE co)::BIGINT AS covid_over_bound
FROM flags JOIN neg USING (file_id, line_no) GROUP BY 1
"""

_ACCEPTED_SQL = f"""
bad AS (SELECT DISTINCT file_id FROM ({REJECTED_FEED_FILES_SQL})),
rank AS (SELECT file_id, row_number() OVER (ORDER BY arrived_at, file_id) AS load_rank FROM feed_files),
kept_ids AS (
  SELECT l.file_id, l.id FROM ({CLEAN_CAPACITY_FACILITIES_SQL}) l JOIN feed_files f USING (file_id)
  WHERE f.feed_kind = 'capacity'
  UNION ALL
  SELECT p.file_id, p.id FROM ({CLEAN_RATING_PROFILES_SQL}) p JOIN feed_files f USING (file_id)
  WHERE f.feed_kind = 'ratings'),
acc AS (SELECT k.*, r.load_rank FROM kept_ids k JOIN rank r USING (file_id)
        WHERE k.file_id NOT IN (SELECT file_id FROM bad)),
first_seen AS (SELECT id, min(load_rank) AS first_rank FROM acc GROUP BY 1),
fac_counts AS (
  SELECT a.file_id,
    count(*) FILTER (WHERE a.load_rank = s.first_rank AND a.id NOT IN (SELECT id FROM facilities)) AS ins,
    count(*) FILTER (WHERE NOT (a.load_rank = s.first_rank AND a.id NOT IN (SELECT id FROM facilities))) AS upd
  FROM acc a JOIN first_seen s USING (id) GROUP BY 1)
"""

CAPACITY_LOAD_COUNTS_SQL = f"""
WITH {_ACCEPTED_SQL},
written AS (SELECT file_id, count(*) AS n FROM ({LOAD_CAPACITY_FILES_SQL}) WHERE file_id IS NOT NULL GROUP BY 1),
kept AS (SELECT file_id, count(*) AS n FROM ({CLEAN_CAPACITY_ROWS_SQL}) GROUP BY 1),
rd AS (SELECT file_id, count(*) AS n FROM capacity_feed GROUP BY 1)
SELECT f.file_id, r.load_rank::BIGINT AS load_rank, coalesce(rd.n, 0)::BIGINT AS rows_read,
  coalesce(kept.n, 0)::BIGINT AS rows_kept, f.file_id IN (SELECT file_id FROM bad) AS rejected,
  coalesce(fc.ins, 0)::BIGINT AS facilities_inserted, coalesce(fc.upd, 0)::BIGINT AS facilities_updated,
  coalesce(written.n, 0)::BIGINT AS weekly_inserted
FROM feed_files f JOIN rank r USING (file_id) LEFT JOIN rd USING (file_id) LEFT JOIN kept USING (file_id)
LEFT JOIN fac_counts fc USING (file_id) LEFT JOIN written USING (file_id)
WHERE f.feed_kind = 'capacity'
"""

RATING_LOAD_COUNTS_SQL = f"""
WITH {_ACCEPTED_SQL},
written AS (SELECT file_id, count(*) AS n FROM ({LOAD_RATING_FILES_SQL}) WHERE file_id IS NOT NULL GROUP BY 1),
kept AS (SELECT file_id, count(*) AS n FROM ({CLEAN_RATING_PROFILES_SQL}) GROUP BY 1),
rated AS (SELECT file_id, count(*) AS n FROM ({CLEAN_RATING_ROWS_SQL}) GROUP BY 1),
rd AS (SELECT file_id, count(*) AS n FROM rating_feed GROUP BY 1)
SELECT f.file_id, r.load_rank::BIGINT AS load_rank, coalesce(rd.n, 0)::BIGINT AS rows_read,
  coalesce(kept.n, 0)::BIGINT AS rows_kept, coalesce(rated.n, 0)::BIGINT AS rated_rows,
  f.file_id IN (SELECT file_id FROM bad) AS rejected,
  coalesce(fc.ins, 0)::BIGINT AS facilities_inserted, coalesce(fc.upd, 0)::BIGINT AS facilities_updated,
  coalesce(written.n, 0)::BIGINT AS ratings_inserted
FROM feed_files f JOIN rank r USING (file_id) LEFT JOIN rd USING (file_id) LEFT JOIN kept USING (file_id)
LEFT JOIN rated USING (file_id) LEFT JOIN fac_counts fc USING (file_id) LEFT JOIN written USING (file_id)
WHERE f.feed_kind = 'ratings'
"""

BACKFILL_CAPACITY_FILES_SQL = (
    LOAD_CAPACITY_FILES_SQL.replace(
        "QUALIFY row_number() OVER (PARTITION BY file_id, pk ORDER BY line_no) = 1",
        "QUALIFY row_number() OVER (PARTITION BY file_id, pk, coalesce(" + _week("wt") + "::VARCHAR, '?' || wt) "
        "ORDER BY line_no) = 1",
    )
)
