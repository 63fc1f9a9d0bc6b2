"""Raster layers, target grids and request metadata on hand-made rows with known answers."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from envcube.functions import s2
from envcube.operators.cover import grid_shape, target_grid
from envcube.plans.catalog import source_metadata
from envcube.plans.request import Box, Request
from envcube.sources import rasters
from envcube.sources.tables import SCHEMAS

REQ = Request(Box(60.0, 40.0, 20.0, 0.0), "2023-01-01", "2023-01-02", 8)
DAYS = [dt.date(2023, 1, 1), dt.date(2023, 1, 2)]


def _layer(spark, tiles, pixels):
    return spark.createDataFrame(tiles, SCHEMAS["tiles"]), spark.createDataFrame(pixels, SCHEMAS["pixels"])


def _degree_tile(i, layer, lon, lat, nodata=None, census=(None, None)):
    return (i, layer, 4326, lon, 0.001, 0.0, lat, 0.0, -0.001, 3, 2, 2, nodata, *census)


def test_land_cover_of_the_census_around_the_start(spark):
    tiles = [_degree_tile(1, "land_cover", 10.0, 50.0, None, (2018, 2024)), _degree_tile(2, "land_cover", 10.0, 50.0, None, (2000, 2006))]
    tiles += [_degree_tile(3, "land_cover", 10.0, 50.0, None, (2023, 2029)), _degree_tile(4, "land_cover", 30.0, 50.0, None, (2018, 2024))]
    pixels = [(1, 1, 0, 0, 10.0), (1, 1, 1, 2, 20.0), (1, 2, 0, 0, 7.0)] + [(i, 1, 0, 0, 200.0) for i in (2, 3, 4)]
    found = rasters.normalize_land_cover(*_layer(spark, tiles, pixels), REQ).collect()
    assert {(r.parameter, r.day, r.value) for r in found} == {(b, d, v) for b, v in (("band_1", 15.0), ("band_2", 7.0)) for d in DAYS}


def test_days_of_a_census_inside_the_request(spark):
    tiles = [_degree_tile(1, "land_cover", 0.0, 50.0, None, (2018, 2022)), _degree_tile(2, "land_cover", 0.0, 50.0, None, (2023, 2023))]
    tiles += [_degree_tile(3, "land_cover", 0.0, 50.0), _degree_tile(4, "depth_grid", 0.0, 50.0, None, (2018, 2024))]
    req = REQ.with_(date_from="2022-12-30")
    found = rasters.expand_census_to_days(_layer(spark, tiles, [(1, 1, 0, 0, 1.0)])[0], req).collect()
    want = {(1, dt.date(2022, 12, 30)), (1, dt.date(2022, 12, 31)), (2, DAYS[0]), (2, DAYS[1])}
    assert {(r.tile_id, r.day) for r in found} == want


def test_degree_layer_leaves_out_nodata_and_pixels_beyond_the_box(spark):
    tiles = [_degree_tile(1, "depth_grid", 10.0, 50.0, -9.0), _degree_tile(2, "depth_grid", 20.0005, 50.0), _degree_tile(3, "other", 10.0, 50.0)]
    pixels = [(1, 1, 0, 0, 1.0), (1, 1, 0, 1, 4.0), (1, 1, 0, 2, -9.0), (2, 1, 0, 0, 50.0), (3, 1, 0, 0, 70.0), (9, 1, 0, 0, 90.0)]
    found = rasters.normalize_raster_layer(*_layer(spark, tiles, pixels), REQ, "depth_grid").collect()
    assert {(r.parameter, r.day, r.value) for r in found} == {("depth_grid", d, 2.5) for d in DAYS}


def test_zones_round_half_to_even_and_count(spark):
    # The projection's origin lies at 52 N, 10 E.
    tile = (1, "env_zones", 3035, 4_321_000.0, 100.0, 0.0, 3_210_000.0, 0.0, -100.0, 4, 1, 1, -1.0, None, None)
    layer = _layer(spark, [tile], [(1, 1, 0, c, v) for c, v in enumerate((2.0, 3.0, 3.0, 2.0))])
    assert {(r.day, r.value) for r in rasters.normalize_env_zones(*layer, REQ).collect()} == {(d, 2.0) for d in DAYS}
    assert [(r.zone, r.n_pixels) for r in rasters.env_zone_mode_per_cell(*layer, 8).collect()] == [(2.0, 4)]


def test_target_grid_holds_the_lattice_cells_with_their_centre_inside(spark):
    box, level = (50.0, 48.5, 12.0, 9.0), 8
    rows, cols = grid_shape(*box, level)
    points = [(float(la), float(lo)) for la in np.linspace(box[1], box[0], rows) for lo in np.linspace(box[3], box[2], cols)]
    cells = s2.with_cell_id(spark.createDataFrame(points, "lat double, lon double"), "lat", "lon", level).select("cell_id").distinct()
    centres = s2.with_cell_center(cells, "cell_id", level, "lat", "lon").collect()
    want = {r.cell_id for r in centres if box[1] <= r.lat <= box[0] and box[3] <= r.lon <= box[2]}
    boxes = spark.createDataFrame([box, (None,) * 4], "north double, south double, east double, west double")
    found = [r.cell_id for r in target_grid(boxes, level).collect()]
    assert sorted(found) == sorted(want) and len(want) > 20


def test_metadata_lists_sources_without_data_too(spark):
    places = spark.createDataFrame([("a", 50.0, 10.0), ("b", 45.0, 5.0)], "name string, lat double, lon double")
    cell = {r.name: r.cell_id for r in s2.with_cell_id(places, "lat", "lon", 8).collect()}
    rows = [("x", "T", cell["a"], DAYS[0], 1.0), ("x", "P", cell["b"], DAYS[1], 2.0), ("y", "T", cell["a"], DAYS[1], 3.0)]
    cube = spark.createDataFrame(rows, "source string, parameter string, cell_id long, day date, value double")
    kept = spark.createDataFrame([("x",), ("y",), ("z",)], "source string")
    found = {r.source: r for r in source_metadata(cube, kept, 8).withColumn("tall", F.col("north") - F.col("south")).collect()}
    assert (found["x"].parameters, found["x"].first_day, found["x"].last_day, found["x"].status) == (["P", "T"], *DAYS, "ok")
    assert abs(found["x"].tall - 5.0) < 0.5 and found["y"].tall == 0.0
    assert (found["z"].parameters, found["z"].first_day, found["z"].north, found["z"].status) == ([], None, None, "empty")
