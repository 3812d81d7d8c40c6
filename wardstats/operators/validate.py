"""Data-quality rules as DataFrame jobs.

Parquet tables enforce no keys or CHECK constraints, so each rule is a job
that returns the rows breaking it. Row-level rules are evaluated together in
one projection: each row builds an array of the (rule, column) pairs it
fails and the array is exploded, so a batch is scanned once whatever the
number of rules. Key rules need one aggregation per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.functions import (
    is_flag_text,
    is_integer_text,
    parse_iso_date,
    parse_week,
    point_text,
    to_score,
)
from wardstats.functions.text import DECIMAL_PATTERN, sql_literal
from wardstats.operators.clean import capacity_batch, parse_measures, ratings_batch, repair_measures
from wardstats.schemas import CAPACITY_PAIRS, MEASURES, NOT_AVAILABLE

Check = tuple[str, str, Column | str]


def row_violations(df: DataFrame, keep: Sequence[str], checks: Sequence[Check]) -> DataFrame:
    """One row per (input row, failing check): ``keep`` columns plus ``rule`` and ``column``.

    Each check is (rule, column, condition), the condition a Column or a SQL
    expression; the row fails it when the condition is true. An unknown
    (NULL) condition passes. All checks are one array expression, built as
    a single SQL expression when every condition is SQL text.
    """
    if all(isinstance(cond, str) for _, _, cond in checks):
        items = ", ".join(
            f"CASE WHEN coalesce({cond}, false) THEN named_struct('rule', '{rule}', 'column', '{col}') END"
            for rule, col, cond in checks
        )
        failed = F.expr(f"filter(array({items}), x -> x IS NOT NULL)")
    else:
        failures = F.array(*[
            F.when(
                F.coalesce(F.expr(cond) if isinstance(cond, str) else cond, F.lit(False)),
                F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column")),
            )
            for rule, col, cond in checks
        ])
        failed = F.filter(failures, lambda x: x.isNotNull())
    return (
        df.select(*keep, F.explode(failed).alias("_v"))
        .select(*keep, F.col("_v.rule").alias("rule"), F.col("_v.column").alias("column"))
    )


def duplicate_key_rows(df: DataFrame, keys: Sequence[str], keep: Sequence[str], column: str) -> DataFrame:
    """Rows whose ``keys`` occur more than once, as ``unique`` violations.

    The key counts are combined map-side; only keys seen twice or more are
    joined back, so the join's small side is the set of repeated keys.
    """
    repeated = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .count()
        .filter(F.col("count") > 1)
        .select(*keys)
    )
    return (
        df.join(repeated, list(keys), "left_semi")
        .select(*keep, F.lit("unique").alias("rule"), F.lit(column).alias("column"))
    )


def orphan_rows(child: DataFrame, parent: DataFrame, on: str, parent_key: str, keep: Sequence[str]) -> DataFrame:
    """``references`` violations: child rows whose ``on`` value is not a parent key."""
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return (
        child.filter(F.col(on).isNotNull())
        .join(keys, F.col(on) == F.col("_pk"), "left_anti")
        .select(*keep, F.lit("references").alias("rule"), F.lit(on).alias("column"))
    )


def measure_rule_checks() -> list[Check]:
    """Non-negative and cross-column bound checks on the eight weekly measures."""
    checks: list[Check] = [("non_negative", m, f"{m} < 0") for m in MEASURES]
    checks += [("bound", occ, f"{occ} > {cap}") for occ, cap in CAPACITY_PAIRS]
    checks.append(("bound", "icu_covid", "icu_covid > icu_bed_occupied"))
    checks.append(("bound", "beds_covid", "beds_covid > adult_bed_occupied + pediatric_bed_occupied"))
    return checks


# ---------------------------------------------------------------- feed batches

VIOLATION_COLUMNS = ("file_id", "line_no", "hospital_id", "rule", "column")


def capacity_checked(batch: DataFrame) -> tuple[DataFrame, list[Check]]:
    """A capacity batch with its values parsed and repaired, and the rules that each row must keep.

    A batch has one row for each facility of a file, so its keys are unique by
    construction and need no check.
    """
    rows = repair_measures(parse_measures(batch)).withColumns({
        "hospital_id": F.col("hospital_pk"),
        "collection_week": parse_week("week_text"),
        "_lat": point_text("point_text", 2),
        "_lon": point_text("point_text", 1),
    })
    checks: list[Check] = [("type", "collection_week", "week_text IS NOT NULL AND collection_week IS NULL")]
    checks += [
        ("type", m, f"{m}_text IS NOT NULL AND NOT ({m}_text RLIKE {sql_literal(DECIMAL_PATTERN)})") for m in MEASURES
    ]
    checks += [
        # A coordinate that cannot be stored: |latitude| >= 100 does not fit
        # decimal(8,6), |longitude| >= 1000 does not fit decimal(9,6).
        ("type", "latitude", "abs(try_cast(_lat AS double)) >= 100"),
        ("type", "longitude", "abs(try_cast(_lon AS double)) >= 1000"),
        ("not_null", "hospital_id", "hospital_id IS NULL"),
        ("not_null", "collection_week", "week_text IS NULL"),
    ]
    return rows, checks + measure_rule_checks()


def capacity_violations_of(batch: DataFrame) -> DataFrame:
    """Every rule a capacity batch (as kept by the cleaning, still text) breaks."""
    rows, checks = capacity_checked(batch)
    return row_violations(rows, ["file_id", "line_no", "hospital_id"], checks).select(*VIOLATION_COLUMNS)


def capacity_batch_violations(feed: DataFrame, per_week: bool = False) -> DataFrame:
    """Rule violations of every capacity file's cleaned batch."""
    return capacity_violations_of(capacity_batch(feed, per_week=per_week))


def rating_checked(batch: DataFrame, manifest: DataFrame) -> tuple[DataFrame, list[Check]]:
    """A ratings batch dated by its files' snapshot dates, and the rules that each row must keep.

    Only files the manifest lists as ratings files are checked. As for capacity,
    a batch's keys are unique by construction.
    """
    files = manifest.filter(F.col("feed_kind") == "ratings").select(
        "file_id", "snapshot_date", parse_iso_date("snapshot_date").alias("date")
    )
    rows = batch.join(files, "file_id").withColumn("hospital_id", F.col("facility_id"))
    rated = ~F.coalesce(F.col("rating_text") == NOT_AVAILABLE, F.lit(False))
    return rows, [
        # NULL, non-integer or overflowing rating text leaves the score NULL.
        ("not_null", "quality_score", rated & to_score("rating_text").isNull()),
        ("not_null", "date", F.col("snapshot_date").isNull()),
        ("type", "quality_score", rated & F.col("rating_text").isNotNull() & ~is_integer_text("rating_text")),
        ("type", "emergency_service", F.col("emergency_text").isNotNull() & ~is_flag_text("emergency_text")),
        ("type", "date", F.col("snapshot_date").isNotNull() & F.col("date").isNull()),
    ]


def rating_violations_of(batch: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every rule a ratings batch (as kept by the cleaning, still text) breaks."""
    rows, checks = rating_checked(batch, manifest)
    return row_violations(rows, ["file_id", "line_no", "hospital_id"], checks).select(*VIOLATION_COLUMNS)


def breaks_rules(checks: Sequence[Check]) -> Column:
    """Whether a row breaks any of the checks."""
    conditions = [F.expr(c) if isinstance(c, str) else c for _, _, c in checks]
    return reduce(Column.__or__, [F.coalesce(c, F.lit(False)) for c in conditions])


def rating_batch_violations(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rule violations of every ratings file's cleaned batch."""
    return rating_violations_of(ratings_batch(feed), manifest)


def rejected_files(manifest: DataFrame, capacity_violations: DataFrame, rating_violations: DataFrame) -> DataFrame:
    """Files with at least one violation: (file_id, file_name, feed_kind, violations, first_line)."""
    per_file = (
        capacity_violations.select("file_id", "line_no", F.lit("capacity").alias("feed_kind"))
        .unionByName(rating_violations.select("file_id", "line_no", F.lit("ratings").alias("feed_kind")))
        .groupBy("file_id", "feed_kind")
        .agg(F.count("*").cast("bigint").alias("violations"), F.min("line_no").alias("first_line"))
    )
    return manifest.select("file_id", "file_name", "feed_kind").join(per_file, ["file_id", "feed_kind"]).select(
        "file_id", "file_name", "feed_kind", "violations", "first_line"
    )
