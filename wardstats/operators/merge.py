"""Keyed merges that replay feed files in delivery order, set-based.

Loading files one after another is equivalent to these rules, because
whether a file is rejected depends on its own rows only:

* facts: for each natural key the earliest accepted file writes it, unless
  the key is already stored (first write wins);
* dimension: for each id and feed kind the latest accepted file's row sets
  that feed's columns (last write wins, an incoming NULL included).

So a whole backlog of files is one aggregation per key instead of one job
per file. "Earliest" and "latest" compare the struct (arrived_at, file_id);
the aggregations combine map-side and need no global ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.schemas import LOCATION_COLUMNS, PROFILE_COLUMNS


def accepted_files(manifest: DataFrame, rejected: DataFrame, kind: str) -> DataFrame:
    """Files of ``kind`` that pass validation: (file_id, load_order)."""
    return (
        manifest.filter(F.col("feed_kind") == kind)
        .join(rejected.select("file_id"), "file_id", "left_anti")
        .select("file_id", "load_order")
    )


def first_writes(rows: DataFrame, files: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the row of the earliest file in ``files``; other files' rows drop.

    ``rows`` carries ``file_id``; the result has ``keys``, ``values`` and the
    ``file_id`` that wrote the key. Rows of files missing from ``files`` are
    not loaded.
    """
    ordered = rows.join(files, "file_id")
    packed = F.min(F.struct("load_order", "file_id", *values)).alias("_w")
    return ordered.groupBy(*keys).agg(packed).select(*keys, *[f"_w.{v}" for v in values], "_w.file_id")


def last_writes(rows: DataFrame, files: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest file in ``files``, with its ``file_id``."""
    ordered = rows.join(files, "file_id")
    packed = F.max(F.struct("load_order", "file_id", *values)).alias("_w")
    return ordered.groupBy(key).agg(packed).select(key, *[f"_w.{v}" for v in values], "_w.file_id")


def overwrite_columns(dim: DataFrame, key: str, updates: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Upsert the dimension: each update frame sets its own columns for its keys.

    A key present in an update takes that update's values, NULLs included;
    other columns keep the stored value; unknown keys are inserted with the
    remaining columns NULL. One full outer join per update, all on ``key``,
    so the exchanges are shared.
    """
    out = dim
    order = dim.columns
    for i, (upd, cols) in enumerate(updates):
        flag = f"_in{i}"
        u = upd.select(key, *[F.col(c).alias(f"_u{i}_{c}") for c in cols], F.lit(True).alias(flag))
        joined = out.join(u, key, "full_outer")
        out = joined.select(
            key,
            *[
                (F.when(F.col(flag), F.col(f"_u{i}_{c}")).otherwise(F.col(c)) if c in cols else F.col(c)).alias(c)
                for c in order
                if c != key
            ],
        )
    return out.select(*order)


def merged_dimension(
    dim: DataFrame,
    locations: DataFrame,
    capacity_files: DataFrame,
    profiles: DataFrame,
    rating_files: DataFrame,
) -> DataFrame:
    """The facility table after applying every accepted file of both feeds."""
    latest_loc = last_writes(locations, capacity_files, "id", LOCATION_COLUMNS).drop("file_id")
    latest_prof = last_writes(profiles, rating_files, "id", PROFILE_COLUMNS).drop("file_id")
    return overwrite_columns(dim, "id", [(latest_loc, LOCATION_COLUMNS), (latest_prof, PROFILE_COLUMNS)])


def facility_write_counts(dim: DataFrame, kept_ids: DataFrame, files: DataFrame) -> DataFrame:
    """Per accepted file: ids it inserts into, and ids it updates in, the dimension.

    ``kept_ids`` is (file_id, id) over files of both feeds. An id is inserted
    by the earliest accepted file that carries it when it was not stored
    before; every other accepted occurrence is an update.
    """
    ordered = kept_ids.join(files, "file_id")
    first = ordered.groupBy("id").agg(F.min("load_order").alias("_first"))
    new_ids = first.join(dim.select("id"), "id", "left_anti")
    tagged = ordered.join(new_ids, "id", "left").withColumn(
        "_inserted", F.coalesce(F.col("load_order") == F.col("_first"), F.lit(False))
    )
    return tagged.groupBy("file_id").agg(
        F.count_if("_inserted").cast("bigint").alias("facilities_inserted"),
        F.count_if(~F.col("_inserted")).cast("bigint").alias("facilities_updated"),
    )


def load_rank(manifest: DataFrame) -> DataFrame:
    """(file_id, load_rank): 1-based delivery position over all files.

    The manifest has one row per delivered file, so this global window is
    over files, not over rows.
    """
    w = Window.orderBy("arrived_at", "file_id")
    return manifest.select("file_id", F.row_number().over(w).cast("bigint").alias("load_rank"))


def natural_key_id(*cols: Column | str) -> Column:
    """Surrogate id from a natural key: SHA-256 of the key parts joined by '|'.

    It depends only on the key values, never on load order or partitioning.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256)
