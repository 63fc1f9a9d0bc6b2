import math

import pytest
from pyspark.sql import functions as F

from envcube.functions import geo


def test_haversine_and_box_area():
    assert geo.haversine_m(40.748817, -73.985428, 34.052235, -118.243683) == pytest.approx(3_937_000, abs=1000)
    assert geo.box_area_km2(40, 30, -70, -80) == pytest.approx(1_011_437, abs=1000)


def _laea_forward(lat, lon):
    # Independent forward formula of the ellipsoidal LAEA (EPSG:3035) for the round trip.
    a, f = 6378137.0, 1 / 298.257222101
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def q(phi):
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    qp = q(math.pi / 2)
    phi1, lam0 = math.radians(52), math.radians(10)
    rq = a * math.sqrt(qp / 2)
    b1 = math.asin(q(phi1) / qp)
    m1 = math.cos(phi1) / math.sqrt(1 - e2 * math.sin(phi1) ** 2)
    d = a * m1 / (rq * math.cos(b1))
    b = math.asin(q(math.radians(lat)) / qp)
    lam = math.radians(lon)
    bb = rq * math.sqrt(2 / (1 + math.sin(b1) * math.sin(b) + math.cos(b1) * math.cos(b) * math.cos(lam - lam0)))
    x = bb * d * math.cos(b) * math.sin(lam - lam0)
    y = (bb / d) * (math.cos(b1) * math.sin(b) - math.sin(b1) * math.cos(b) * math.cos(lam - lam0))
    return x + 4321000, y + 3210000


def test_laea_inverse_round_trip(spark):
    pts = [(52.0, 10.0), (38.5, -8.1), (68.1, -7.9), (45.0, 30.0), (60.2, 24.9)]
    fwd = [(lat, lon) + _laea_forward(lat, lon) for lat, lon in pts]
    df = spark.createDataFrame(fwd, "lat0 double, lon0 double, x double, y double")
    for r in geo.with_laea_to_wgs84(df, "x", "y").collect():
        assert abs(r.lat - r.lat0) < 1e-7 and abs(r.lon - r.lon0) < 1e-7


RING = "array<struct<x:double,y:double>>"


def _ring(spark, pts):
    return spark.createDataFrame([([{"x": float(x), "y": float(y)} for x, y in pts],)], f"ring {RING}")


def test_centroid_of_square_and_triangle(spark):
    sq = _ring(spark, [(10, 50), (10.2, 50), (10.2, 50.2), (10, 50.2), (10, 50)])
    c = sq.select(geo.ring_centroid(F.col("ring")).alias("c")).first().c
    assert c.lon == pytest.approx(10.1, abs=1e-4) and c.lat == pytest.approx(50.1, abs=1e-3)


@pytest.mark.parametrize(
    "pts, expected",
    [
        ([(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)], True),  # box inside polygon
        ([(0.5, 0.5), (0.6, 0.5), (0.6, 0.6), (0.5, 0.5)], True),  # polygon inside box
        ([(-1, 0.5), (3, 0.5), (3, 0.6), (-1, 0.5)], True),  # edges cross the box
        ([(1.2, 1.2), (1.5, 1.2), (1.5, 1.5), (1.2, 1.2)], True),  # touches the corner
        ([(5, 5), (6, 5), (6, 6), (5, 5)], False),  # disjoint
        ([(1.3, 0), (2, 0), (2, 0.5), (1.3, 0)], False),  # envelope overlaps, polygon misses
    ],
)
def test_ring_meets_box(spark, pts, expected):
    # Box: lat 0.4..1.2, lon 0.4..1.2 ; points given as (x lon, y lat).
    df = _ring(spark, pts)
    got = df.select(geo.ring_meets_box(geo.closed_ring(F.col("ring")), 1.2, 0.4, 1.2, 0.4).alias("m")).first().m
    assert got is expected


def test_a_ring_without_area_has_no_centroid(spark):
    line = [(10.0, 50.0), (10.0, 51.0), (10.0, 52.0), (10.0, 50.0)]
    ring = spark.createDataFrame([(line,)], "ring array<struct<x:double,y:double>>")
    from envcube.functions.geo import ring_centroid

    assert ring.select(ring_centroid(F.col("ring")).alias("c")).first().c.lat is None
