import math
import random

import pytest
from pyspark.sql import functions as F

from envcube.functions import s2
from envcube.operators.cover import cover_box, grid_shape

# Leaf cells of the public S2 test data: (id hex, lat, lon).
GOLDEN = [
    ("47a1cbd595522b39", 49.703498679, 11.770681595),
    ("46525318b63be0f9", 55.685376759, 12.588490937),
    ("52b30b71698e729d", 45.486546517, -93.449700022),
    ("46ed8886cfadda85", 58.299984854, 23.049300056),
    ("3663f18a24cbe857", 34.364439040, 108.330699969),
    ("010a06c0a948cf5d", -30.694551352, -30.048758753),
    ("2b2bfd076787c5df", -25.285264027, 133.823116966),
    ("b09dff882a7809e1", -75.000000031, 0.000000133),
]

# Level-10 tokens of points.
LEVEL10 = [((50.0, 14.0), "470bb1"), ((49.5, 13.5), "470adf"), ((51.0, 15.0), "470927"),
           ((51.5, 15.5), "4708b3"), ((49.0, 13.0), "47753f")]


def test_golden_leaf_ids_and_round_trip(spark):
    df = spark.createDataFrame(GOLDEN, "hex string, lat double, lon double")
    df = s2.with_cell_id(df, "lat", "lon", 30).withColumn("tok", s2.token("cell_id"))
    df = df.withColumn("back", s2.from_token("tok"))
    df = s2.with_cell_center(df, "cell_id", 30, "clat", "clon")
    for r in df.collect():
        assert r.tok == r.hex.rstrip("0")
        assert r.back == r.cell_id
        assert abs(r.clat - r.lat) < 1e-8 and abs(r.clon - r.lon) < 1e-8


def test_level10_tokens_and_containment(spark):
    df = spark.createDataFrame([(a, b, t) for (a, b), t in LEVEL10], "lat double, lon double, tok string")
    df = s2.with_cell_id(df, "lat", "lon", 10).withColumn("got", s2.token("cell_id"))
    leaf = s2.with_cell_id(df, "lat", "lon", 30, "leaf")
    rows = leaf.collect()
    for r in rows:
        assert r.got == r.tok
        # The level-10 cell contains the leaf: same id prefix above the level's lowest bit.
        lsb = 1 << (2 * (30 - 10))
        assert (r.leaf & ~(2 * lsb - 1)) == (r.cell_id & ~(2 * lsb - 1))


def test_null_coordinates_give_null_cell(spark):
    df = spark.createDataFrame([(None, 14.0), (50.0, None)], "lat double, lon double")
    assert all(r.cell_id is None for r in s2.with_cell_id(df, "lat", "lon", 8).collect())


def test_centre_and_vertices_enclose(spark):
    df = spark.createDataFrame([(50.0, 14.0)], "lat double, lon double")
    cell = s2.with_cell_id(df, "lat", "lon", 10)
    centre = s2.with_cell_center(cell, "cell_id", 10).first()
    assert abs(centre.lat - 50.036152) < 1e-5 and abs(centre.lon - 14.023988) < 1e-5
    corners = s2.with_cell_vertex_rows(cell, "cell_id", 10).orderBy("k").collect()
    assert [c.k for c in corners] == [0, 1, 2, 3]
    lats, lons = [c.lat for c in corners], [c.lon for c in corners]
    assert min(lats) < 50.0 < max(lats) and min(lons) < 14.0 < max(lons)


def test_cover_holds_every_point_cell(spark):
    # Brute force: cells of random points inside the box must all be in the covering.
    random.seed(3)
    cov = {r.cell_id for r in cover_box(spark, 51.0, 50.0, 15.0, 14.0, 10).collect()}
    pts = spark.createDataFrame(
        [(50 + random.random(), 14 + random.random()) for _ in range(3000)] + [(51.0, 15.0), (50.0, 14.0)],
        "lat double, lon double",
    )
    cells = {r.cell_id for r in s2.with_cell_id(pts, "lat", "lon", 10).select("cell_id").distinct().collect()}
    assert cells <= cov
    # No cell is far from the box: every covering cell centre lies within one cell of it.
    centres = s2.with_cell_center(spark.createDataFrame([(c,) for c in cov], "cell_id long"), "cell_id", 10).collect()
    assert all(49.9 < c.lat < 51.1 and 13.85 < c.lon < 15.15 for c in centres)


def test_large_cover_and_sizes(spark):
    assert cover_box(spark, 50.0, 40.0, 20.0, -10.0, 5).count() > 0
    assert s2.mean_cell_area_km2(5) == pytest.approx(83018.57, abs=50)
    assert s2.mean_cell_edge_m(5) / 1000 == pytest.approx(140, abs=100)
    assert grid_shape(40, 30, -70, -80, 5) == (8, 6)
