"""Iterative and approximate jobs against brute-force answers computed in Python."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.conftest import table_root
from wardstats.operators.spatial import EARTH_RADIUS_KM, nearest_neighbour
from wardstats.plans import sites, trends


def _table(name, tables="sf0.01"):
    return pq.read_table(os.path.join(table_root(tables), f"{name}.parquet")).to_pylist()


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_nearest_emergency_facility_brute_force(spark, tables):
    fac = [r for r in _table("facilities", tables) if r["latitude"] is not None and r["longitude"] is not None]
    pts = {r["id"]: (float(r["latitude"]), float(r["longitude"])) for r in fac}
    cands = [r["id"] for r in fac if r["emergency_service"]]
    want = {}
    for q, qp in pts.items():
        best = min(((_haversine(qp, pts[c]), c) for c in cands if c != q), default=(None, None))
        want[q] = (best[1], best[0])
    got = {r.id: (r.nearest_id, r.distance_km) for r in sites.nearest_emergency_facility(spark, table_root(tables)).collect()}
    assert set(got) == set(want)
    for k, (nid, d) in want.items():
        assert got[k][0] == nid, k
        if d is not None:
            assert math.isclose(got[k][1], d, rel_tol=1e-9, abs_tol=1e-9)


def test_nearest_neighbour_ties_and_shared_sites(spark):
    # made-up points: three candidates share one site, one query sits on it
    rows = [("a", 10.0, 10.0), ("b", 10.0, 10.0), ("c", 10.0, 10.0), ("d", -10.0, 170.0), ("e", -10.0, -179.9)]
    df = spark.createDataFrame(rows, "id string, lat double, lon double")
    got = {r.id: (r.nearest_id, r.distance_km) for r in nearest_neighbour(df, df.filter("id != 'e'")).collect()}
    assert got["a"] == ("b", 0.0) and got["b"] == ("a", 0.0) and got["c"] == ("a", 0.0)
    # across the antimeridian the nearest is the point 9.9 degrees of longitude away
    assert got["e"][0] == "d"
    assert math.isclose(got["e"][1], _haversine((-10.0, -179.9), (-10.0, 170.0)), rel_tol=1e-12)
    assert got["d"][0] == "a"


def _components(edges_by_key):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in edges_by_key.values():
        ids = list(ids)
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return {x: (min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g}


def _norm(s):
    return " ".join(s.split()).upper()


def test_shared_address_groups_brute_force(spark, tmp_path):
    # made-up facilities: chains linked through address and through name
    from tests.feeds import write_tables

    fac = [
        ("000001", "Alpha Clinic", "AL", "1 Main St", "01001", None, None, None, None, None, None),
        ("000002", "Beta", "AL", " 1  main st ", "01001", None, None, None, None, None, None),
        ("000003", "beta", "al", "9 Other Rd", "02002", None, None, None, None, None, None),
        ("000004", "Gamma", "GA", "9 Other Rd", None, None, None, None, None, None, None),
        ("000005", None, "GA", "5 Elm", "03003", None, None, None, None, None, None),
        ("000006", "Delta", None, "5 Elm", "03003", None, None, None, None, None, None),
        ("000007", "Épée", "TX", "7 Rue", "04004", None, None, None, None, None, None),
        ("000008", "ÉPÉE", "tx", "8 Rue", "05005", None, None, None, None, None, None),
    ]
    root = write_tables(spark, str(tmp_path / "t"), facilities=fac)
    keys = defaultdict(set)
    for r in fac:
        if r[3] is not None and r[4] is not None:
            keys[("a", _norm(r[3]), _norm(r[4]))].add(r[0])
        if r[1] is not None and r[2] is not None:
            keys[("n", _norm(r[1]), _norm(r[2]))].add(r[0])
    want = _components(keys)
    got = {r.id: (r.group_id, r.group_size) for r in sites.shared_address_groups(spark, root).collect()}
    assert got == want
    assert got["000003"] == ("000001", 3) and got["000007"] == ("000007", 2) and "000004" not in got


def test_shared_address_groups_on_tables(spark):
    fac = _table("facilities", "odd")
    keys = defaultdict(set)
    for r in fac:
        if r["address"] is not None and r["zip"] is not None:
            keys[("a", _norm(r["address"]), _norm(r["zip"]))].add(r["id"])
        if r["name"] is not None and r["state"] is not None:
            keys[("n", _norm(r["name"]), _norm(r["state"]))].add(r["id"])
    want = _components(keys)
    got = {r.id: (r.group_id, r.group_size) for r in sites.shared_address_groups(spark, table_root("odd")).collect()}
    assert got == want


def test_percentiles_rank_tolerance(spark):
    from pyspark.sql import functions as F

    w = spark.read.parquet(os.path.join(table_root("sf0.01"), "weekly_capacity.parquet"))
    f = spark.read.parquet(os.path.join(table_root("sf0.01"), "facilities.parquet"))
    vals = defaultdict(list)
    for r in (
        w.join(f, w.hospital_id == f.id).filter("adult_beds > 0 and adult_bed_occupied is not null")
        .select("state", (F.col("adult_bed_occupied").cast("double") / F.col("adult_beds").cast("double")).alias("v"))
        .collect()
    ):
        vals[r.state].append(r.v)
    got = {r.state: r for r in trends.occupancy_percentiles_by_state(spark, table_root("sf0.01")).collect()}
    assert set(got) == set(vals)
    for state, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert got[state].n == n
        tol = max(1, math.floor(0.01 * n))
        for p, value in ((0.5, got[state].p50), (0.9, got[state].p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if math.isclose(v, value, rel_tol=1e-12)]
            assert any(abs(rk - target) <= tol for rk in ranks), (state, p)


def test_forecast_extends_each_state(spark):
    rows = trends.covid_beds_forecast(spark, table_root("sf0.01")).collect()
    per_state = defaultdict(list)
    for r in rows:
        per_state[r.state].append(r)
        assert r.forecast_beds_covid >= 0
        assert (r.forecast_week - r.last_week).days == 7 * r.horizon
    assert all(sorted(x.horizon for x in v) == [1, 2, 3, 4] for v in per_state.values())


def test_forecast_matches_least_squares(spark):
    import numpy as np

    weekly = _table("weekly_capacity")
    fac = {r["id"]: r["state"] for r in _table("facilities")}
    totals = defaultdict(lambda: defaultdict(_Total))
    for r in weekly:
        if r["hospital_id"] in fac and r["beds_covid"] is not None:
            totals[fac[r["hospital_id"]]][r["collection_week"]].add(r["beds_covid"])
    got = defaultdict(dict)
    for r in trends.covid_beds_forecast(spark, table_root("sf0.01")).collect():
        got[r.state][r.horizon] = r.forecast_beds_covid
    assert set(got) == set(totals)
    for state, weeks in totals.items():
        recent = sorted(weeks)
        x = np.array([w.toordinal() / 7.0 for w in recent])
        y = np.array([float(weeks[w].total) for w in recent])
        for h in (1, 2, 3, 4):
            tx = (recent[-1].toordinal() + 7 * h) / 7.0
            if len(recent) > 1 and np.ptp(x) > 0:
                slope, icpt = np.polyfit(x, y, 1)
                want = max(0.0, slope * tx + icpt)
            else:
                want = max(0.0, float(y.mean()))
            assert math.isclose(got[state][h], want, rel_tol=1e-6, abs_tol=1e-6), (state, h)


class _Total:
    """An exact running sum of decimal values."""

    def __init__(self):
        self.total = Decimal(0)

    def add(self, v):
        self.total += v
