"""Facility sites: nearest emergency service and facilities that share a site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.operators.graph import connected_components
from wardstats.operators.spatial import nearest_neighbour
from wardstats.sources.tables import read_table


def nearest_emergency_facility(spark: SparkSession, root: str) -> DataFrame:
    """For each mapped facility, the nearest other facility with emergency service.

    Distances are great-circle (haversine) on a sphere of radius 6371.0088 km;
    ties go to the smallest id; NULLs when no other candidate exists.
    """
    fac = read_table(spark, root, "facilities")
    mapped = fac.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"),
        "emergency_service",
    )
    candidates = mapped.filter(F.col("emergency_service"))
    found = nearest_neighbour(mapped, candidates)
    return mapped.select("id").join(found, "id", "left").select("id", "nearest_id", "distance_km")


def icu_transfer_options(spark: SparkSession, root: str) -> DataFrame:
    """For each facility and week with a full ICU, the nearest facility with a free ICU bed that week.

    An ICU with fewer than one free bed is full; one with unknown beds is
    neither full nor an option. Distances and ties are those of
    ``nearest_emergency_facility``; NULLs when no facility had a free bed.
    """
    places = read_table(spark, root, "facilities").select(
        F.col("id").alias("hospital_id"), F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"),
    ).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    beds = read_table(spark, root, "weekly_capacity").select(
        "hospital_id", "collection_week", "icu_beds",
        (F.col("icu_beds") - F.col("icu_bed_occupied")).cast("decimal(18,4)").alias("free_icu_beds"),
    )
    weekly = beds.filter(F.col("free_icu_beds").isNotNull()).join(places, "hospital_id")
    full = weekly.filter((F.col("icu_beds") > 0) & (F.col("free_icu_beds") < 1))
    free = weekly.filter(F.col("free_icu_beds") >= 1)
    found = nearest_neighbour(full, free, id_col="hospital_id", within=["collection_week"])
    options = free.select("collection_week", F.col("hospital_id").alias("nearest_id"), "free_icu_beds")
    return found.join(options, ["collection_week", "nearest_id"], "left").select(
        "hospital_id", "collection_week", "nearest_id", "distance_km", "free_icu_beds"
    )


def normalize_text(c: Column | str) -> Column:
    """Trim, collapse inner white space to one space and upper-case, Unicode-aware."""
    c = F.col(c) if isinstance(c, str) else c
    collapsed = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.upper(F.regexp_replace(collapsed, r"(?U)^\s+|\s+$", ""))


def shared_address_groups(spark: SparkSession, root: str) -> DataFrame:
    """Facility ids that appear to be one site, linked by shared address or name.

    Two facilities are linked by equal normalised (address, zip) or equal
    normalised (name, state); groups are connected components of two or more
    ids, named by their smallest id.
    """
    fac = read_table(spark, root, "facilities")
    by_address = fac.filter(F.col("address").isNotNull() & F.col("zip").isNotNull()).select(
        "id", F.struct(F.lit("a").alias("k"), normalize_text("address").alias("x"), normalize_text("zip").alias("y")).alias("key")
    )
    by_name = fac.filter(F.col("name").isNotNull() & F.col("state").isNotNull()).select(
        "id", F.struct(F.lit("n").alias("k"), normalize_text("name").alias("x"), normalize_text("state").alias("y")).alias("key")
    )
    # Keys held by a single id link nothing; dropping them keeps each round small.
    members = by_address.unionByName(by_name)
    shared = members.groupBy("key").agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select("key")
    links = members.join(shared, "key", "left_semi")
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count("*").cast("bigint").alias("group_size"))
    return (
        comps.join(sizes, "component")
        .filter(F.col("group_size") >= 2)
        .select("id", F.col("component").alias("group_id"), "group_size")
    )
