"""Reading delivered feed files (CSV) into the feed table layout.

Every column is read as text and addressed by its header name, so extra or
reordered columns do no harm. Each file gets a ``file_id`` and each data line a
1-based ``line_no``, the same layout as the ``capacity_feed`` and
``rating_feed`` tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.schemas import CAPACITY_FACILITY_COLUMNS, CAPACITY_MEASURES, POINT_COLUMN, RATING_HEADERS

CAPACITY_HEADERS = (
    ("hospital_pk", "collection_week")
    + tuple(h for h, _ in CAPACITY_MEASURES)
    + tuple(h for h, _ in CAPACITY_FACILITY_COLUMNS)
    + (POINT_COLUMN,)
)
RATING_NEEDED_HEADERS = frozenset(
    {"Facility ID", "Hospital Type", "Hospital Ownership", "Emergency Services", "Hospital overall rating"}
)


def _read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    # No schema inference: ids, ZIP and FIPS keep their leading zeros.
    # enforceSchema=False makes a header that does not match an error instead
    # of a silent positional bind; doubled quotes are escapes; quoted newlines
    # are allowed, so one file is read by one task.
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def _with_lines(df: DataFrame, file_id: int) -> DataFrame:
    """Add ``file_id`` and the 1-based data line number ``line_no``.

    With ``multiLine`` a CSV file is never split, so it is read by one task
    in file order, and the row's position within that task is its line. The
    increasing id holds that position in its low 33 bits, so no window or
    shuffle is needed.
    """
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return df.withColumns({"line_no": (position + 1).cast("bigint"), "file_id": F.lit(file_id).cast("bigint")})


def scan_capacity_csv(spark: SparkSession, files: Sequence[tuple[int, str]]) -> DataFrame:
    """Read capacity CSV files, each given as (file_id, path).

    Only the headers the loads use are kept; missing headers are an error.
    """
    frames = []
    for file_id, path in files:
        raw = _read_text_csv(spark, path)
        missing = [h for h in CAPACITY_HEADERS if h not in raw.columns]
        if missing:
            raise ValueError(f"{path}: missing capacity headers {missing}")
        frames.append(_with_lines(raw.select(*CAPACITY_HEADERS), file_id))
    return _union(frames)


def scan_ratings_csv(spark: SparkSession, files: Sequence[tuple[int, str]]) -> DataFrame:
    """Read ratings CSV files, each given as (file_id, path); headers contain spaces."""
    frames = []
    for file_id, path in files:
        raw = _read_text_csv(spark, path)
        present = [(h, name) for h, name in RATING_HEADERS if h in raw.columns]
        missing = RATING_NEEDED_HEADERS - {h for h, _ in present}
        if missing:
            raise ValueError(f"{path}: missing ratings headers {sorted(missing)}")
        cols = [F.col(f"`{h}`").alias(name) for h, name in present]
        cols += [F.lit(None).cast("string").alias(name) for h, name in RATING_HEADERS if h not in raw.columns]
        frames.append(_with_lines(raw.select(*cols), file_id))
    return _union(frames)


def _union(frames: list[DataFrame]) -> DataFrame:
    if not frames:
        raise ValueError("no files given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
