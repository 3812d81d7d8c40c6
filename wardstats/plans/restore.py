"""Starting the stored tables over, and taking wrongly delivered files back out."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.operators.analytics import asof_attach
from wardstats.plans.store import apply_feed_files, load_all_feed_files, open_store, reset_store, seed_store, withdraw_files
from wardstats.schemas import MEASURES
from wardstats.session import scratch_path
from wardstats.sources.tables import read_table

log = logging.getLogger(__name__)


def rebuild_store(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Empty the stored tables and load every delivered file again.

    Nothing of earlier contents remains; who reads an earlier version of the store
    is not disturbed. Without ``path``, the store is a new one that first holds the
    stored tables under ``root``. Returns the new weekly facts with what is known
    of each facility, and its newest rating dated on or before the week.
    """
    if path is None:
        path = scratch_path(spark, "store")
        seed_store(spark, root, path)
    reset_store(spark, path)
    ledger = apply_feed_files(spark, root, path)
    totals = ledger.groupBy("feed_kind").agg(F.count("*").alias("files"), F.count_if("rejected").alias("rejected"), F.sum("facts_inserted").alias("facts"), F.sum("facilities_inserted").alias("facilities"))
    for r in totals.collect():
        log.info("%s: %s files, %s of them rejected, wrote %s facts and %s new facilities", r.feed_kind, r.files, r.rejected, r.facts, r.facilities)
    store = open_store(spark, path)
    rated = asof_attach(store.table("weekly_capacity").drop("id"), store.table("quality_ratings"), "hospital_id", "collection_week", "date", ["quality_score"])
    facility = store.table("facilities").select(F.col("id").alias("hospital_id"), "name", "state", "type_of_hospital", "emergency_service")
    columns = ("hospital_id", "collection_week", *MEASURES, "file_id", "name", "state", "type_of_hospital", "emergency_service")
    return rated.join(facility, "hospital_id").select(*columns, F.col("date").alias("rating_date"), "quality_score")


def withdraw_feed_file(spark: SparkSession, root: str, since: str = "2022-11-01", before: str = "2022-12-01") -> DataFrame:
    """The weekly table after all files are loaded and the capacity files that arrived in a period are taken back."""
    path = scratch_path(spark, "store")
    seed_store(spark, root, path)
    load_all_feed_files(spark, root, path)
    arrived = F.col("arrived_at")
    wrong = read_table(spark, root, "feed_files").where("feed_kind = 'capacity'").where((arrived >= F.lit(since).cast("timestamp")) & (arrived < F.lit(before).cast("timestamp")))
    withdraw_files(spark, path, wrong)
    return open_store(spark, path).table("weekly_capacity").drop("id")
