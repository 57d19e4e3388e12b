"""Distance searches on the sphere against comparing everything with everything."""

from __future__ import annotations

import math
import random

import pytest

from registry_geo.operators import sphere


def metres(a, b):
    (la, lo), (lb, lp) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * sphere.RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def places(seed, count=260):
    """Ids and places made up for the test: a crowded town, one shared address, the poles, the date line, the rest anywhere."""
    rng = random.Random(seed)
    spots = [
        lambda: (-23.5 + rng.gauss(0, 0.01), -46.6 + rng.gauss(0, 0.01)),
        lambda: (-23.5, -46.6),
        lambda: (rng.choice([-90.0, 90.0, 89.9999, -89.9]), rng.uniform(-180, 180)),
        lambda: (rng.uniform(-1, 1) / 100, rng.choice([180.0, -180.0, 179.9999, -179.9999])),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    rows = []
    for i in range(count):
        # A third of all rows share one activity, and one company owns many of those.
        group = "a" if rng.random() < 0.4 else rng.choice("bcd")
        owner = "00000007" if group == "a" and rng.random() < 0.5 else f"{rng.randrange(60):08d}"
        rows.append((f"{owner}{i:06d}", group, owner, *map(float, rng.choice(spots)())))
    return rows


@pytest.fixture(params=[32, 2])
def cell_points(request, monkeypatch):
    monkeypatch.setattr(sphere, "CELL_POINTS", request.param)


def test_nearest_of_other_owners(spark, cell_points):
    rows = places(1) + [("99999999000001", "alone", "99999999", 1.0, 1.0)]
    points = spark.createDataFrame(rows, "point string, grp string, owner string, LATITUDE double, LONGITUDE double")
    found = sphere.nearest(points.withColumnRenamed("point", "query"), points, 5).collect()
    expected = set()
    for query, group, owner, *place in rows:
        near = sorted((math.floor(metres(place, p) + 0.5), point) for point, g, o, *p in rows if g == group and o != owner)
        expected |= {(query, point, d, rank) for rank, (d, point) in enumerate(near[:5], 1)}
    assert {(r.query, r.point, r.DISTANCE_M, r.RANK) for r in found} == expected


def test_queries_without_a_neighbour(spark, cell_points):
    points, queries = places(2), places(3)
    table = lambda rows, name: spark.createDataFrame(rows, f"{name} string, grp string, owner string, LATITUDE double, LONGITUDE double")
    queries.append(("q", "unknown", "", 0.0, 0.0))
    found = sphere.without_neighbour(table(queries, "query").drop("owner"), table(points, "point"), 500_000).collect()
    expected = {q for q, g, _, *place in queries if (
        near := [metres(place, p) for _, other, _, *p in points if other == g]) and min(near) > 500_000}
    assert expected and {r.query for r in found} == expected
