"""Exact nearest-neighbour search on the sphere with a multi-level grid.

Each query point is compared only with candidates in the 3 x 3 block of grid
cells around it, starting with a fine grid. A query is settled at a level
when its best distance is shorter than the distance from the query to the
edge of its block, which bounds every candidate outside the block. Unsettled
queries move on to the next, coarser level; the last level's block covers
the whole sphere, so every query is settled exactly.

Candidates sharing one coordinate are reduced to their two smallest ids
first (two map-side combined minima), so a location that holds many
candidates costs two rows, and a query never needs more than one of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
# Cell sizes in degrees, fine to coarse. The last one makes a 3 x 3 block
# cover every latitude and longitude.
DEFAULT_LEVELS = (0.05, 0.2, 0.8, 3.2, 12.8, 51.2, 360.0)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cell(value: Column, offset: float, size: float) -> Column:
    return F.floor((value + F.lit(offset)) / F.lit(size)).cast("long")


def _block_bound_km(lat: Column, lon: Column, cy: Column, cx: Column, size: float) -> Column:
    """Lower bound on the distance from (lat, lon) to any point outside its 3 x 3 block."""
    lat_lo = F.greatest(F.lit(-90.0), (cy - 1) * F.lit(size) - F.lit(90.0))
    lat_hi = F.least(F.lit(90.0), (cy + 2) * F.lit(size) - F.lit(90.0))
    lon_lo = F.greatest(F.lit(-180.0), (cx - 1) * F.lit(size) - F.lit(180.0))
    lon_hi = F.least(F.lit(180.0), (cx + 2) * F.lit(size) - F.lit(180.0))
    inf = F.lit(float("inf"))
    rad = F.lit(math.pi / 180.0)
    # Any path to a point beyond a latitude edge covers at least that latitude gap.
    south = F.when(lat_lo <= -90.0, inf).otherwise((lat - lat_lo) * rad * F.lit(EARTH_RADIUS_KM))
    north = F.when(lat_hi >= 90.0, inf).otherwise((lat_hi - lat) * rad * F.lit(EARTH_RADIUS_KM))
    # Distance to a meridian at longitude gap d: asin(cos(lat) * sin(d)), or to
    # the nearer pole beyond 90 degrees.
    pole = (F.lit(90.0) - F.abs(lat)) * rad * F.lit(EARTH_RADIUS_KM)

    def meridian(gap: Column) -> Column:
        near = F.asin(F.least(F.lit(1.0), F.cos(lat * rad) * F.sin(gap * rad))) * F.lit(EARTH_RADIUS_KM)
        return F.when(gap >= 90.0, pole).otherwise(F.least(near, pole))

    span_all = (lon_lo <= -180.0) & (lon_hi >= 180.0)
    west = F.when(span_all, inf).otherwise(meridian(lon - lon_lo))
    east = F.when(span_all, inf).otherwise(meridian(lon_hi - lon))
    return F.least(south, north, west, east)


def candidate_sites(candidates: DataFrame, id_col: str, lat: str, lon: str, within: Sequence[str] = ()) -> DataFrame:
    """Distinct candidate coordinates with their smallest and second smallest id."""
    site = [*within, "clat", "clon"]
    pts = candidates.select(*within, F.col(id_col).alias("cid"), F.col(lat).alias("clat"), F.col(lon).alias("clon"))
    first = pts.groupBy(*site).agg(F.min("cid").alias("id1"))
    second = (
        pts.join(first, site)
        .filter(F.col("cid") != F.col("id1"))
        .groupBy(*site)
        .agg(F.min("cid").alias("id2"))
    )
    return first.join(second, site, "left")


def nearest_neighbour(
    queries: DataFrame,
    candidates: DataFrame,
    id_col: str = "id",
    lat: str = "lat",
    lon: str = "lon",
    levels: Sequence[float] = DEFAULT_LEVELS,
    checkpoint: bool = True,
    within: Sequence[str] = (),
) -> DataFrame:
    """For each query row, the nearest candidate with a different id.

    Both frames carry ``id_col``, ``lat`` and ``lon`` in degrees (doubles).
    Returns (``id_col``, nearest_id, distance_km); ties go to the smallest
    id; both NULL when no other candidate exists. With ``within``, columns of
    both frames such as a week, a query meets only candidates that share their
    values, and the result has these columns too. Between levels the
    remaining queries are checkpointed, which cuts the plan's lineage.
    """
    sites = candidate_sites(candidates, id_col, lat, lon, within)
    if checkpoint:
        # Every level probes the same sites: compute them once.
        sites = sites.checkpoint()
    pending = queries.select(*within, F.col(id_col).alias("qid"), F.col(lat).alias("qlat"), F.col(lon).alias("qlon"))
    settled: list[DataFrame] = []
    for i, size in enumerate(levels):
        last = i == len(levels) - 1
        q = pending.withColumns({"cy": _cell(F.col("qlat"), 90.0, size), "cx": _cell(F.col("qlon"), 180.0, size)})
        s = sites.withColumns({"cy": _cell(F.col("clat"), 90.0, size), "cx": _cell(F.col("clon"), 180.0, size)})
        probes = q.select(
            "*",
            F.explode(
                F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
            ).alias("_o"),
        ).select(
            *within, "qid", "qlat", "qlon", "cy", "cx",
            (F.col("cy") + F.col("_o.dy")).alias("py"),
            (F.col("cx") + F.col("_o.dx")).alias("px"),
        )
        pairs = probes.join(
            s.select(*within, F.col("cy").alias("py"), F.col("cx").alias("px"), "clat", "clon", "id1", "id2"), [*within, "py", "px"]
        ).withColumn("cid", F.when(F.col("id1") != F.col("qid"), F.col("id1")).otherwise(F.col("id2")))
        pairs = pairs.filter(F.col("cid").isNotNull()).withColumn(
            "d", haversine_km(F.col("qlat"), F.col("qlon"), F.col("clat"), F.col("clon"))
        )
        best = pairs.groupBy(*within, "qid").agg(F.min(F.struct("d", "cid")).alias("b"))
        q = q.withColumn("bound", _block_bound_km(F.col("qlat"), F.col("qlon"), F.col("cy"), F.col("cx"), size))
        scored = q.join(best, [*within, "qid"], "left").select(*within, "qid", "qlat", "qlon", "bound", "b")
        if checkpoint and not last:
            scored = scored.checkpoint()
        # A small margin keeps rounding in the bound from settling a query early.
        done = F.lit(True) if last else (F.col("b").isNotNull() & (F.col("b.d") < F.col("bound") - F.lit(1e-6)))
        settled.append(scored.filter(done).select(*within, "qid", F.col("b.cid").alias("nearest_id"), F.col("b.d").alias("distance_km")))
        if last:
            break
        pending = scored.filter(~done).select(*within, "qid", "qlat", "qlon")
        if checkpoint and pending.isEmpty():
            break
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.withColumnRenamed("qid", id_col)
