"""Projections, warped rasters and projected groundwater points on small rows with known answers."""

import math
import random

from pyspark.sql import functions as F

from envcube.functions import geo
from envcube.plans.request import Box, Request
from envcube.sources import rasters, surveys
from envcube.sources.tables import SCHEMAS

ECC2 = 2 / geo.LAEA_INV_F - 1 / geo.LAEA_INV_F**2


def to_pl92(lon, lat):
    """Metres of EPSG:2180 from the power series in the longitude difference, with the arc integrated."""
    phi, d = math.radians(lat), math.radians(lon - geo.PL92_LON0)
    steps = 20_000
    arc = lambda p: (1 - ECC2) / (1 - ECC2 * math.sin(p) ** 2) ** 1.5
    h = phi / steps
    m = geo.LAEA_A * h / 3 * sum((1 if i in (0, steps) else 4 if i % 2 else 2) * arc(i * h) for i in range(steps + 1))
    nu = geo.LAEA_A / math.sqrt(1 - ECC2 * math.sin(phi) ** 2)
    t, e, c = math.tan(phi) ** 2, ECC2 / (1 - ECC2) * math.cos(phi) ** 2, d * math.cos(phi)
    east = c + c**3 / 6 * (1 - t + e) + c**5 / 120 * (5 - 18 * t + t * t + 14 * e - 58 * t * e)
    east += c**7 / 5040 * (61 - 479 * t + 179 * t**2 - t**3)
    north = c**2 / 2 + c**4 / 24 * (5 - t + 9 * e + 4 * e * e) + c**6 / 720 * (61 - 58 * t + t * t + 270 * e - 330 * t * e)
    north += c**8 / 40320 * (1385 - 3111 * t + 543 * t**2 - t**3)
    return geo.PL92_FE + geo.PL92_SCALE * nu * east, geo.PL92_FN + geo.PL92_SCALE * (m + nu * math.tan(phi) * north)


def to_laea(lon, lat):
    """Metres of EPSG:3035 by the closed formula."""
    e2, e, qp, rq, beta1, d = geo._laea_constants()
    s, turn = math.sin(math.radians(lat)), math.radians(lon - geo.LAEA_LON0)
    beta = math.asin((1 - e2) * (s / (1 - e2 * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e)) / qp)
    b = rq * math.sqrt(2 / (1 + math.sin(beta1) * math.sin(beta) + math.cos(beta1) * math.cos(beta) * math.cos(turn)))
    north = math.cos(beta1) * math.sin(beta) - math.sin(beta1) * math.cos(beta) * math.cos(turn)
    return geo.LAEA_FE + b * d * math.cos(beta) * math.sin(turn), geo.LAEA_FN + b / d * north


def test_polish_metres_to_degrees(spark):
    places = [(lon, lat) for lon in (14.1, 16.5, 19.0, 21.006, 24.1) for lat in (49.0, 52.23, 54.8)]
    rows = spark.createDataFrame([(*p, *to_pl92(*p)) for p in places], "a double, b double, e double, n double")
    for r in geo.with_pl92_to_wgs84(rows, "e", "n").collect():
        assert abs(r.longitude - r.a) < 1e-7 and abs(r.latitude - r.b) < 1e-7


def test_degrees_to_metres_and_back(spark):
    rows = spark.createDataFrame([(10.0, 52.0), (-9.5, 36.1), (31.0, 70.0), (10.0, 40.0)], "a double, b double")
    there = geo.with_wgs84_to_laea(rows, "a", "b")
    for r in geo.with_laea_to_wgs84(there, "x", "y").collect():
        assert abs(r.lon - r.a) < 1e-9 and abs(r.lat - r.b) < 1e-9


def test_warped_raster_equals_a_search_of_all_pixels(spark):
    nodata = -1.0
    # Two tiles that overlap, one far away and one of another layer.
    tiles = [
        (7, "env_zones", 3035, 4_300_000.0, 1000.0, 0.0, 3_220_000.0, 0.0, -1000.0, 30, 20, 1, nodata, None, None),
        (3, "env_zones", 3035, 4_320_000.0, 1500.0, 0.0, 3_230_000.0, 0.0, -1500.0, 12, 15, 1, nodata, None, None),
        (4, "env_zones", 3035, 5_320_000.0, 1000.0, 0.0, 3_230_000.0, 0.0, -1000.0, 4, 4, 1, nodata, None, None),
        (5, "conductivity", 3035, 4_300_000.0, 1000.0, 0.0, 3_220_000.0, 0.0, -1000.0, 30, 20, 1, nodata, None, None),
    ]
    pixels = {(t[0], r, c): float((t[0] * 31 + r * 7 + c) % 11 - 1) for t in tiles for r in range(t[10]) for c in range(t[9])}
    pixels[(3, 0, 0)] = float("nan")
    box, step = Box(52.2, 51.9, 10.4, 9.6), 0.013
    want = {}
    for row in range(24):
        for col in range(62):
            lat, lon = box.north - (row + 0.5) * step, box.west + (col + 0.5) * step
            if lat < box.south or lon > box.east:
                continue
            x, y = to_laea(lon, lat)
            for t in sorted(tiles[:3]):
                c, r = math.floor((x - t[3]) / t[4]), math.floor((y - t[6]) / t[8])
                value = pixels.get((t[0], r, c), nodata) if c >= 0 and r >= 0 else nodata
                if value == value and value != nodata:
                    want[(row, col)] = value
                    break
    rows = [(i, 1, r, c, v) for (i, r, c), v in pixels.items()] + [(7, 2, 0, 0, 99.0)]
    found = rasters.warp_to_degrees(
        spark.createDataFrame(tiles, SCHEMAS["tiles"]), spark.createDataFrame(rows, SCHEMAS["pixels"]), "env_zones", box, step
    )
    assert {(r.row, r.col): r.value for r in found.collect()} == want and len(want) > 500


def test_projected_groundwater_results(spark):
    e, n = to_pl92(21.0, 52.2)
    rows = [
        (1, e, n, "05.03.2023", "< 2,5", " 100,0", None, "<0,5", "n.o.", "1d", "", None),
        (1, e, n, "05.03.2023", "< 2,5", " 100,0", None, "<0,5", "n.o.", "1d", "", None),
        (2, e, n, "05.03.2023", "3.5", "300", "NaN", "1.5", None, None, None, None),
        (3, e, n, "31.02.2023", "9", "9", "9", "9", "9", "9", "9", None),
        (4, e, None, "05.03.2023", "9", "9", "9", "9", "9", "9", "9", None),
        (5, e, n, "2023-03-05", "9", "9", "9", "9", "9", "9", "9", None),
    ]
    points = spark.createDataFrame([r[:-1] for r in rows], SCHEMAS["gw_quality_points"])
    req = Request(Box(55.0, 49.0, 24.5, 14.0), "2023-01-01", "2023-12-31", 8, ("groundwater quality", "groundwater quantity"))
    found = {r.parameter: r.value for r in surveys.normalize_projected_gw(points, req).collect()}
    assert found == {"EC [µS/cm]": 200.0, "Arsenic [mgAs/l]": 1.0, "Depth to Top of Aquifer Layer [m b.g.l.]": 3.0}
    assert surveys.normalize_projected_gw(points, req.with_(factors=("soil",))).count() == 0


def test_crop_codes_repeat_over_the_days_of_their_year(spark):
    rows = [(50.0, 20.0, 3, 5), (50.0, 20.0, 2, 5), (50.0, 20.0, None, 1), (None, 20.0, 9, 9)]
    plots = spark.createDataFrame(rows, "latitude double, longitude double, c2022 int, c2023 int")
    req = Request(Box(55.0, 49.0, 24.5, 14.0), "2021-12-30", "2023-01-02", 8)
    days = surveys.normalize_crop_codes(plots, req).groupBy(F.year("day").alias("y"), "value").count().collect()
    assert {(r.y, r.value, r["count"]) for r in days} == {(2022, 2.0, 365), (2023, 5.0, 2)}


def test_no_tile_with_a_pixel_in_the_box_is_passed_over(spark):
    # Tiles all over Europe in metres, and others in degrees; every tile has one pixel in each corner.
    rng = random.Random(11)
    tiles, pixels = [], []
    for i in range(400):
        metres = i % 2 == 0
        x, y = (rng.uniform(2.5e6, 6.5e6), rng.uniform(1.5e6, 5.2e6)) if metres else (rng.uniform(-180, 180), rng.uniform(-89, 90))
        step = rng.choice([100.0, 9000.0]) if metres else rng.choice([0.01, 0.2])
        tiles.append((i, "made up", 3035 if metres else 4326, x, step, 0.0, y, 0.0, -step, 20, 10, 1, None, None, None))
        pixels += [(i, 1, r, c, 1.0) for r in (0, 9) for c in (0, 19)]
    names = "tile_id layer epsg x_origin x_step x_skew y_origin y_skew y_step width height bands nodata census_from census_to".split()
    types = {f.name: f.dataType.simpleString() for f in SCHEMAS["tiles"].fields}
    tiles = spark.createDataFrame(tiles, ", ".join(f"{n} {types[n]}" for n in names))
    pixels = spark.createDataFrame(pixels, SCHEMAS["pixels"])
    in_degrees, box = rasters._degree_points, Box(55.0, 45.0, 20.0, 5.0)
    near = {e: {r.tile_id for r in rasters._tiles_near(tiles.where(f"epsg = {e}"), box).collect()} for e in (3035, 4326)}
    inside = f"lat between {box.south} and {box.north} and lon between {box.west} and {box.east}"
    hit = {3035: rasters._metre_points(tiles, pixels, "made up"), 4326: in_degrees(tiles, pixels, Box(90.0, -90.0, 180.0, -180.0))}
    for epsg, points in hit.items():
        assert {r.tile_id for r in points.where(inside).select("tile_id").distinct().collect()} <= near[epsg]
        assert 0 < len(near[epsg]) < 150
