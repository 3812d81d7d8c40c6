"""Cleaning of the two raw feeds into load candidates.

Every step is a narrow projection except the per-file dedup, which is one
aggregation keyed by (file, facility). The aggregation combines map-side,
so a facility that floods a file (one system id may hold a tenth of all rows)
is reduced to one row per task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.functions import (
    decimal_text,
    extract_point,
    is_facility_id,
    normalize_missing,
    parse_iso_date,
    parse_week,
    to_flag,
    to_score,
)
from wardstats.schemas import (
    CAPACITY_FACILITY_COLUMNS,
    CAPACITY_MEASURES,
    CAPACITY_PAIRS,
    MEASURES,
    NOT_AVAILABLE,
    POINT_COLUMN,
)

def first_per_group(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group: the one with the smallest ``order`` value.

    Written as ``min(struct(order, ...))`` so that Spark combines partial
    minima before the shuffle; ties on ``order`` only occur between verbatim
    copies, which are equal in every column.
    """
    packed = F.min(F.struct(order, *[c for c in values if c != order])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, "_first.*")


def counted_firsts(norm: DataFrame, keep: Column, key: str) -> DataFrame:
    """The first line per file and ``key`` among the rows to keep, with ``raw_rows``, the rows it stands for.

    Each file's other rows are counted under a NULL key, so that one pass over a
    feed gives both its batches and how many rows were read.
    """
    known = norm.withColumn(key, F.when(keep, F.col(key)))
    values = [c for c in norm.columns if c not in ("file_id", "line_no", key)]
    first = F.min(F.struct("line_no", *values)).alias("_first")
    grouped = known.groupBy("file_id", key).agg(first, F.count("*").alias("raw_rows"))
    return grouped.select("file_id", key, "_first.*", "raw_rows")


# ---------------------------------------------------------------- capacity


def normalize_capacity(feed: DataFrame) -> DataFrame:
    """The capacity columns the loads use, with missing tokens as NULL.

    Measures keep their raw text (``<measure>_text``); the facility's
    descriptive columns take their stored names.
    """
    cols = [
        "file_id",
        "line_no",
        normalize_missing("hospital_pk").alias("hospital_pk"),
        normalize_missing("collection_week").alias("week_text"),
    ]
    cols += [normalize_missing(h).alias(f"{m}_text") for h, m in CAPACITY_MEASURES]
    cols += [normalize_missing(h).alias(name) for h, name in CAPACITY_FACILITY_COLUMNS]
    cols.append(normalize_missing(POINT_COLUMN).alias("point_text"))
    return feed.select(*cols)


def capacity_keep_mask() -> Column:
    """Rows the capacity load considers: six-digit id and a week text."""
    return is_facility_id("hospital_pk") & F.col("week_text").isNotNull()


def capacity_batch(feed: DataFrame, per_week: bool = False) -> DataFrame:
    """The capacity rows a load keeps, still as text: the first line per facility per file.

    With ``per_week`` the first line per (facility, week) is kept instead, for
    backfill files that carry several weeks. Week text that does not parse is
    its own group per facility and text.
    """
    norm = normalize_capacity(feed).filter(capacity_keep_mask())
    keys = ["file_id", "hospital_pk"]
    if per_week:
        norm = norm.withColumn(
            "_week_key", F.coalesce(parse_week("week_text").cast("string"), F.concat(F.lit("?"), "week_text"))
        )
        keys.append("_week_key")
    values = [c for c in norm.columns if c not in keys]
    out = first_per_group(norm, keys, "line_no", values)
    return out.drop("_week_key") if per_week else out


def parse_measures(df: DataFrame) -> DataFrame:
    """Measure texts to decimal(18,4), keeping the text columns."""
    return df.withColumns({m: decimal_text(f"{m}_text") for m in MEASURES})


def repair_measures(df: DataFrame, flags: bool = False) -> DataFrame:
    """Apply the measure repairs in order, each seeing the NULLs of the one before.

    1. Negative values become NULL.
    2. Occupied above capacity nulls both, for the adult, pediatric and ICU pairs.
    3. ICU COVID above ICU occupied nulls both.
    4. COVID beds stay only when known to be within adult + pediatric occupied.

    A comparison with NULL changes nothing in steps 2 and 3; step 4 needs
    both bounds known. Each step is one projection, so a step sees the
    previous step's NULLs, and both columns of a pair are nulled together.
    With ``flags`` the result also carries one boolean per repair
    (``neg_<measure>``, ``pair_<occupied>``, ``icu_covid_excess``,
    ``covid_unbounded``, ``covid_over_bound``) for monitoring.
    """
    out = df
    if flags:
        out = out.withColumns({f"neg_{m}": F.expr(f"coalesce({m} < 0, false)") for m in MEASURES})
    out = out.withColumns({m: F.expr(f"CASE WHEN {m} >= 0 THEN {m} END") for m in MEASURES})

    pair = {occ: f"coalesce({occ} > {cap}, false)" for occ, cap in CAPACITY_PAIRS}
    if flags:
        out = out.withColumns({f"pair_{occ}": F.expr(pair[occ]) for occ, _ in CAPACITY_PAIRS})
        pair = {occ: f"pair_{occ}" for occ, _ in CAPACITY_PAIRS}
    repaired = {}
    for occ, cap in CAPACITY_PAIRS:
        repaired[occ] = F.expr(f"CASE WHEN NOT {pair[occ]} THEN {occ} END")
        repaired[cap] = F.expr(f"CASE WHEN NOT {pair[occ]} THEN {cap} END")
    out = out.withColumns(repaired)

    excess = "coalesce(icu_covid > icu_bed_occupied, false)"
    if flags:
        out = out.withColumn("icu_covid_excess", F.expr(excess))
        excess = "icu_covid_excess"
    out = out.withColumns({
        "icu_covid": F.expr(f"CASE WHEN NOT {excess} THEN icu_covid END"),
        "icu_bed_occupied": F.expr(f"CASE WHEN NOT {excess} THEN icu_bed_occupied END"),
    })

    bound = "(adult_bed_occupied + pediatric_bed_occupied)"
    if flags:
        out = out.withColumns({
            "covid_unbounded": F.expr(f"beds_covid IS NOT NULL AND {bound} IS NULL"),
            "covid_over_bound": F.expr(f"coalesce(beds_covid > {bound}, false)"),
        })
    return out.withColumn("beds_covid", F.expr(f"CASE WHEN beds_covid <= {bound} THEN beds_covid END"))


def clean_capacity_rows(feed: DataFrame, per_week: bool = False) -> DataFrame:
    """Weekly fact candidates per file: (file_id, hospital_id, collection_week, 8 measures)."""
    batch = capacity_batch(feed, per_week=per_week)
    rows = repair_measures(parse_measures(batch))
    return rows.select(
        "file_id",
        F.col("hospital_pk").alias("hospital_id"),
        parse_week("week_text").alias("collection_week"),
        *MEASURES,
    )


def capacity_facilities(batch: DataFrame) -> DataFrame:
    """Facility location rows of a capacity batch: descriptive text and parsed point."""
    lat, lon = extract_point("point_text")
    return batch.select(
        "file_id",
        F.col("hospital_pk").alias("id"),
        "name",
        "address",
        "zip",
        "fips",
        "state",
        lat.alias("latitude"),
        lon.alias("longitude"),
    )


def clean_capacity_facilities(feed: DataFrame) -> DataFrame:
    """Facility rows derived from each capacity file, one per (file_id, id)."""
    return capacity_facilities(capacity_batch(feed))


def capacity_repair_counts(feed: DataFrame) -> DataFrame:
    """Per file, how many values each repair set to NULL."""
    rows = repair_measures(parse_measures(capacity_batch(feed)), flags=True)

    def n(c: Column) -> Column:
        return F.count_if(c).cast("bigint")

    negatives = sum((F.col(f"neg_{m}").cast("bigint") for m in MEASURES), F.lit(0).cast("bigint"))
    return rows.groupBy("file_id").agg(
        F.sum(negatives).cast("bigint").alias("negatives"),
        n(F.col("pair_adult_bed_occupied")).alias("adult_pairs"),
        n(F.col("pair_pediatric_bed_occupied")).alias("pediatric_pairs"),
        n(F.col("pair_icu_bed_occupied")).alias("icu_pairs"),
        n(F.col("icu_covid_excess")).alias("icu_covid_excess"),
        n(F.col("covid_unbounded")).alias("covid_unbounded"),
        n(F.col("covid_over_bound")).alias("covid_over_bound"),
    )


def capacity_quarantine(feed: DataFrame) -> DataFrame:
    """Every capacity row the cleaning drops, with the first reason that applies.

    Reasons: ``bad_id``, ``missing_week`` and ``duplicate`` (an earlier line
    of the same file had the same valid id and a week). The per-file first
    line is found by a map-side combined aggregation and joined back, so no
    facility's rows are gathered into one task.
    """
    norm = normalize_capacity(feed).select("file_id", "line_no", "hospital_pk", "week_text")
    passed = capacity_keep_mask()
    first = (
        norm.filter(passed)
        .groupBy("file_id", "hospital_pk")
        .agg(F.min("line_no").alias("first_line"))
    )
    tagged = norm.join(first, ["file_id", "hospital_pk"], "left")
    reason = (
        F.when(~is_facility_id("hospital_pk"), F.lit("bad_id"))
        .when(F.col("week_text").isNull(), F.lit("missing_week"))
        .when(F.col("line_no") > F.col("first_line"), F.lit("duplicate"))
    )
    out = tagged.select("file_id", "line_no", "hospital_pk", reason.alias("reason"))
    # Verbatim copies share (file_id, line_no) and get the same reason.
    return out.filter(F.col("reason").isNotNull()).dropDuplicates(["file_id", "line_no"])


# ---------------------------------------------------------------- ratings


def normalize_ratings(feed: DataFrame) -> DataFrame:
    """The ratings columns the loads use, with missing tokens as NULL."""
    return feed.select(
        "file_id",
        "line_no",
        normalize_missing("facility_id").alias("facility_id"),
        normalize_missing("hospital_type").alias("type_of_hospital"),
        normalize_missing("hospital_ownership").alias("type_of_ownership"),
        normalize_missing("emergency_services").alias("emergency_text"),
        normalize_missing("hospital_overall_rating").alias("rating_text"),
    )


def ratings_batch(feed: DataFrame) -> DataFrame:
    """The ratings rows a load keeps, as text: six-digit id, first line per id per file."""
    norm = normalize_ratings(feed).filter(is_facility_id("facility_id"))
    keys = ["file_id", "facility_id"]
    return first_per_group(norm, keys, "line_no", [c for c in norm.columns if c not in keys])


def rating_profiles(batch: DataFrame) -> DataFrame:
    """Facility profile rows of a ratings batch; 'Not Available' ratings included."""
    return batch.select(
        "file_id",
        F.col("facility_id").alias("id"),
        "type_of_hospital",
        "type_of_ownership",
        to_flag("emergency_text").alias("emergency_service"),
    )


def clean_rating_profiles(feed: DataFrame) -> DataFrame:
    """Profile rows derived from each ratings file, one per (file_id, id)."""
    return rating_profiles(ratings_batch(feed))


def ratings_files(manifest: DataFrame) -> DataFrame:
    """Ratings files of the manifest with their snapshot date parsed."""
    return manifest.filter(F.col("feed_kind") == "ratings").select(
        "file_id", "snapshot_date", parse_iso_date("snapshot_date").alias("date"), "load_order"
    )


def rating_rows(batch: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rating candidates of a ratings batch, dated by their file's snapshot date."""
    dated = batch.join(ratings_files(manifest).select("file_id", "date"), "file_id")
    rated = dated.filter(~F.coalesce(F.col("rating_text") == NOT_AVAILABLE, F.lit(False)))
    return rated.select(
        "file_id",
        F.col("facility_id").alias("hospital_id"),
        "date",
        to_score("rating_text").alias("quality_score"),
    )


def clean_rating_rows(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rating candidates per ratings file: (file_id, hospital_id, date, quality_score)."""
    return rating_rows(ratings_batch(feed), manifest)


def rating_quarantine(feed: DataFrame) -> DataFrame:
    """Every ratings row that writes no rating, with the first reason that applies.

    Reasons: ``bad_id``, ``duplicate`` and ``not_available``.
    """
    norm = normalize_ratings(feed).select("file_id", "line_no", "facility_id", "rating_text")
    first = (
        norm.filter(is_facility_id("facility_id"))
        .groupBy("file_id", "facility_id")
        .agg(F.min("line_no").alias("first_line"))
    )
    tagged = norm.join(first, ["file_id", "facility_id"], "left")
    reason = (
        F.when(~is_facility_id("facility_id"), F.lit("bad_id"))
        .when(F.col("line_no") > F.col("first_line"), F.lit("duplicate"))
        .when(F.col("rating_text") == NOT_AVAILABLE, F.lit("not_available"))
    )
    out = tagged.select("file_id", "line_no", "facility_id", reason.alias("reason"))
    return out.filter(F.col("reason").isNotNull()).dropDuplicates(["file_id", "line_no"])
