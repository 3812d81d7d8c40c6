"""Reading the feed and stored tables from a folder of Parquet tables.

A *table root* is a folder holding one ``<name>.parquet`` table per name
(``capacity_feed``, ``rating_feed``, ``feed_files``, ``facilities``,
``weekly_capacity``, ``quality_ratings``). Reads are lazy, so Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = ("capacity_feed", "rating_feed", "feed_files")
STORED_TABLES = ("facilities", "weekly_capacity", "quality_ratings")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet`` or ``<root>/<name>``."""
    plain = os.path.join(root, name)
    with_suffix = plain + ".parquet"
    if "://" not in root and not os.path.exists(with_suffix) and os.path.exists(plain):
        return plain
    return with_suffix


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table root."""
    return spark.read.parquet(table_path(root, name))


def feed_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The delivery manifest with each file's load order.

    ``load_order`` is a struct of (arrived_at, file_id) and orders files by
    delivery: comparing it needs no global sort or rank.
    """
    files = read_table(spark, root, "feed_files")
    return files.select(
        "file_id",
        "file_name",
        "feed_kind",
        "snapshot_date",
        "arrived_at",
        F.struct("arrived_at", "file_id").alias("load_order"),
    )
