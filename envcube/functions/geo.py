"""Geodesy as column expressions: distances, areas, LAEA Europe and polygon geometry."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# EPSG:3035 (ETRS89 / LAEA Europe) on the GRS80 ellipsoid: semi-major axis, flattening,
# latitude and longitude of the projection centre, false easting and northing.
LAEA_A = 6_378_137.0
LAEA_INV_F = 298.257222101
LAEA_LAT0 = 52.0
LAEA_LON0 = 10.0
LAEA_FE = 4_321_000.0
LAEA_FN = 3_210_000.0


def haversine_m(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Great-circle distance in metres (R = 6,371,000 m)."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def box_sides_m(north: float, south: float, east: float, west: float) -> tuple[float, float]:
    """(lat side along the east edge, lon side along the north edge) in metres."""
    return haversine_m(south, east, north, east), haversine_m(north, west, north, east)


def box_area_km2(north: float, south: float, east: float, west: float) -> float:
    """Area of a box: latitude side times longitude side measured at mid-latitude."""
    mid = (north + south) / 2
    return haversine_m(south, west, north, west) * haversine_m(mid, west, mid, east) / 1e6


def _laea_constants():
    f = 1 / LAEA_INV_F
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def q(phi):
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    qp = q(math.pi / 2)
    phi1 = math.radians(LAEA_LAT0)
    rq = LAEA_A * math.sqrt(qp / 2)
    beta1 = math.asin(q(phi1) / qp)
    m1 = math.cos(phi1) / math.sqrt(1 - e2 * math.sin(phi1) ** 2)
    d = LAEA_A * m1 / (rq * math.cos(beta1))
    return e2, e, qp, rq, beta1, d


def with_laea_to_wgs84(df: DataFrame, x: str, y: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Inverse ellipsoidal Lambert azimuthal equal-area (EPSG:3035) to degrees.

    Closed-form inverse to the authalic latitude, then six Newton steps from authalic
    back to geodetic latitude (converged to machine precision well before the last).
    """
    e2, e, qp, rq, beta1, d = _laea_constants()
    t = {n: f"__laea_{n}" for n in ("dx", "dy", "rho", "c", "q", "phi")}
    df = df.withColumns({t["dx"]: F.col(x) - LAEA_FE, t["dy"]: F.col(y) - LAEA_FN})
    dx, dy = F.col(t["dx"]), F.col(t["dy"])
    df = df.withColumn(t["rho"], F.sqrt((dx / d) * (dx / d) + (d * dy) * (d * dy)))
    rho = F.col(t["rho"])
    df = df.withColumn(t["c"], 2 * F.asin(rho / (2 * rq)))
    c = F.col(t["c"])
    safe_rho = F.when(rho > 0, rho).otherwise(F.lit(1.0))
    q = F.when(
        rho > 0, qp * (F.cos(c) * math.sin(beta1) + d * dy * F.sin(c) * math.cos(beta1) / safe_rho)
    ).otherwise(F.lit(qp * math.sin(beta1)))
    lam = F.when(
        rho > 0,
        F.atan2(
            dx * F.sin(c), d * rho * math.cos(beta1) * F.cos(c) - d * d * dy * math.sin(beta1) * F.sin(c)
        ),
    ).otherwise(F.lit(0.0))
    df = df.withColumns({t["q"]: q, lon: F.degrees(lam) + LAEA_LON0})
    qc = F.col(t["q"])
    start = F.asin(F.least(F.greatest(qc / qp, F.lit(-1.0)), F.lit(1.0)))

    def newton(phi, _k):
        s = F.sin(phi)
        one_m = 1 - e2 * s * s
        return phi + (one_m * one_m) / (2 * F.cos(phi)) * (
            qc / (1 - e2) - s / one_m + (1 / (2 * e)) * F.log((1 - e * s) / (1 + e * s))
        )

    # One lambda expression for all steps keeps the plan small (no expression copies).
    df = df.withColumn(t["phi"], F.aggregate(F.sequence(F.lit(1), F.lit(6)), start, newton))
    df = df.withColumn(lat, F.degrees(F.col(t["phi"])))
    return df.drop(*t.values())


def with_wgs84_to_laea(df: DataFrame, lon: str, lat: str, x: str = "x", y: str = "y") -> DataFrame:
    """Degrees to metres of ellipsoidal Lambert azimuthal equal-area (EPSG:3035)."""
    e2, e, qp, rq, beta1, d = _laea_constants()
    s, turn = F.sin(F.radians(lat)), F.radians(F.col(lon) - LAEA_LON0)
    q = (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * F.log((1 - e * s) / (1 + e * s)))
    df = df.withColumns({"__beta": F.asin(F.least(F.greatest(q / qp, F.lit(-1.0)), F.lit(1.0))), "__turn": turn})
    sin_b, cos_b, cos_t = F.sin("__beta"), F.cos("__beta"), F.cos("__turn")
    df = df.withColumn("__b", rq * F.sqrt(2 / (1 + math.sin(beta1) * sin_b + math.cos(beta1) * cos_b * cos_t)))
    east = LAEA_FE + F.col("__b") * d * cos_b * F.sin("__turn")
    north = LAEA_FN + F.col("__b") / d * (math.cos(beta1) * sin_b - math.sin(beta1) * cos_b * cos_t)
    return df.withColumns({x: east, y: north}).drop("__beta", "__turn", "__b")


# EPSG:2180 (ETRS89 / Poland CS92), a transverse Mercator projection on the GRS80 ellipsoid:
# central meridian, its scale, false easting and northing.
PL92_LON0 = 19.0
PL92_SCALE = 0.9993
PL92_FE = 500_000.0
PL92_FN = -5_300_000.0


def with_pl92_to_wgs84(df: DataFrame, easting: str, northing: str, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Metres of EPSG:2180 to degrees, by the series in the third flattening up to its fourth power.

    Within the zone the error stays far below a millimetre. Null coordinates give null degrees.
    """
    f = 1 / LAEA_INV_F
    n = f / (2 - f)
    radius = LAEA_A / (1 + n) * (1 + n**2 / 4 + n**4 / 64) * PL92_SCALE
    to_sphere = (
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
        n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
        17 * n**3 / 480 - 37 * n**4 / 840,
        4397 * n**4 / 161280,
    )
    to_latitude = (
        2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
        7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
        56 * n**3 / 15 - 136 * n**4 / 35,
        4279 * n**4 / 630,
    )
    df = df.withColumns({"__u": (F.col(northing) - PL92_FN) / radius, "__v": (F.col(easting) - PL92_FE) / radius})
    u, v = F.col("__u"), F.col("__v")
    waves = list(enumerate(to_sphere, 1))
    straight_u = u - sum(c * F.sin(2 * j * u) * F.cosh(2 * j * v) for j, c in waves)
    straight_v = v - sum(c * F.cos(2 * j * u) * F.sinh(2 * j * v) for j, c in waves)
    df = df.withColumns({"__u": straight_u, "__v": straight_v})
    df = df.withColumn("__chi", F.asin(F.sin("__u") / F.cosh("__v")))
    phi = F.col("__chi") + sum(c * F.sin(2 * j * F.col("__chi")) for j, c in enumerate(to_latitude, 1))
    turn = F.atan2(F.sinh("__v"), F.cos("__u"))
    return df.withColumns({lat: F.degrees(phi), lon: F.degrees(turn) + PL92_LON0}).drop("__u", "__v", "__chi")


def closed_ring(ring: Column) -> Column:
    """Ring with its first point appended when the last point differs."""
    first, last = F.element_at(ring, 1), F.element_at(ring, -1)
    return F.when((first["x"] == last["x"]) & (first["y"] == last["y"]), ring).otherwise(
        F.concat(ring, F.array(first))
    )


def ring_centroid(ring: Column) -> Column:
    """Area centroid ``struct<lon, lat>`` of a closed ring of ``struct<x lon, y lat>`` points.

    Points are mapped to a local sinusoidal (equal-area) plane around the first vertex,
    the shoelace centroid is taken there and mapped back to degrees.
    """
    lon0 = F.element_at(ring, 1)["x"]
    n = F.size(ring)

    def px(p):
        return (p["x"] - lon0) * F.cos(F.radians(p["y"]))

    def cross(i):
        a, b = F.element_at(ring, i + 1), F.element_at(ring, i + 2)
        return px(a) * b["y"] - px(b) * a["y"]

    terms = F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.struct(
            cross(i).alias("w"),
            (cross(i) * (px(F.element_at(ring, i + 1)) + px(F.element_at(ring, i + 2)))).alias("wx"),
            (cross(i) * (F.element_at(ring, i + 1)["y"] + F.element_at(ring, i + 2)["y"])).alias("wy"),
        ),
    )
    zero = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wx"), F.lit(0.0).alias("wy"))
    sums = F.aggregate(
        terms,
        zero,
        lambda acc, t: F.struct(
            (acc["w"] + t["w"]).alias("w"), (acc["wx"] + t["wx"]).alias("wx"), (acc["wy"] + t["wy"]).alias("wy")
        ),
    )
    cx = F.try_divide(sums["wx"], 3 * sums["w"])  # null for a ring without area
    cy = F.try_divide(sums["wy"], 3 * sums["w"])
    return F.struct((lon0 + cx / F.cos(F.radians(cy))).alias("lon"), cy.alias("lat"))


def ring_meets_box(ring: Column, north: float, south: float, east: float, west: float) -> Column:
    """True when the filled polygon of a closed ring shares a point with the closed box.

    Either an edge touches the box (separating-axis test of segment against rectangle,
    touching counts) or the box lies inside the polygon (crossing-number test of one
    box corner).
    """
    n = F.size(ring)
    corners = [(west, south), (east, south), (east, north), (west, north)]

    def seg_hits(a, b):
        bbox = (
            (F.least(a["x"], b["x"]) <= east)
            & (F.greatest(a["x"], b["x"]) >= west)
            & (F.least(a["y"], b["y"]) <= north)
            & (F.greatest(a["y"], b["y"]) >= south)
        )
        sides = [(b["x"] - a["x"]) * (cy - a["y"]) - (b["y"] - a["y"]) * (cx - a["x"]) for cx, cy in corners]
        all_pos = sides[0] > 0
        all_neg = sides[0] < 0
        for s in sides[1:]:
            all_pos = all_pos & (s > 0)
            all_neg = all_neg & (s < 0)
        return bbox & ~all_pos & ~all_neg

    edge = F.exists(
        F.sequence(F.lit(1), n - 1), lambda i: seg_hits(F.element_at(ring, i), F.element_at(ring, i + 1))
    )
    px, py = west, south

    def crosses(a, b):
        straddles = (a["y"] > py) != (b["y"] > py)
        x_at = a["x"] + (py - a["y"]) * (b["x"] - a["x"]) / F.when(b["y"] != a["y"], b["y"] - a["y"]).otherwise(1.0)
        return F.when(straddles & (F.lit(px) < x_at), 1).otherwise(0)

    crossings = F.aggregate(
        F.sequence(F.lit(1), n - 1),
        F.lit(0),
        lambda acc, i: acc + crosses(F.element_at(ring, i), F.element_at(ring, i + 1)),
    )
    return edge | (crossings % 2 == 1)
