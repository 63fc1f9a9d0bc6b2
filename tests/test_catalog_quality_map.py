import datetime as dt

import pytest
from pyspark.sql import functions as F

from envcube.functions import s2
from envcube.operators import mapdata, quality
from envcube.plans import catalog
from envcube.plans.request import Box, Request
from envcube.sources.tables import SCHEMAS

REQ = Request(box=Box(51.0, 49.0, 15.0, 13.0), date_from="2023-01-01", date_to="2023-01-10", level=8,
              factors=("temperature", "precipitation"), as_of="2023-06-01")


def _catalog(spark):
    d = dt.date
    rows = [
        ("a", 51.0, 49.0, 15.0, 13.0, d(2000, 1, 1), None, ["temperature", "precipitation"], "daily", 1, 1, True),
        ("touch", 52.0, 51.0, 16.0, 15.0, d(2000, 1, 1), d(2023, 1, 1), ["temperature"], "daily", 1, 1, True),
        ("off", 51.0, 49.0, 15.0, 13.0, d(2000, 1, 1), None, ["temperature"], "daily", 1, 1, False),
        ("late", 51.0, 49.0, 15.0, 13.0, d(2023, 1, 11), None, ["temperature"], "daily", 1, 1, True),
        ("other", 51.0, 49.0, 15.0, 13.0, d(2000, 1, 1), None, ["land cover"], "census", 2, 1, True),
    ]
    return spark.createDataFrame(rows, SCHEMAS["catalog"])


def test_prune_sources_touching_counts(spark):
    got = {r.source: r.matched for r in catalog.prune_sources(_catalog(spark), REQ).collect()}
    assert got == {"a": ["precipitation", "temperature"], "touch": ["temperature"]}


def test_country_box_skips_incomplete_and_foreign(spark):
    schema = SCHEMAS["countries"]
    rows = [("AA", "Ä", "Europe", {"sw": {"lat": 40.0, "lon": 1.0}, "ne": {"lat": 45.0, "lon": 5.0}}),
            ("BB", "B", "Europe", {"sw": {"lat": 44.0, "lon": None}, "ne": {"lat": 50.0, "lon": 9.0}}),
            ("CC", "C", "Asia", {"sw": {"lat": 10.0, "lon": 60.0}, "ne": {"lat": 20.0, "lon": 70.0}}),
            ("DD", "D", "Europe", None)]
    c = spark.createDataFrame(rows, schema)
    r = catalog.country_request_box(c, ["AA", "BB", "CC", "DD", "ZZ"]).first()
    assert (r.north, r.south, r.east, r.west, r.n_countries) == (45.0, 40.0, 5.0, 1.0, 1)
    none = catalog.country_request_box(c, ["ZZ"]).first()
    assert none.north is None and none.n_countries == 0


def test_resolve_factor_codes(spark):
    rows = [("s", "t ", "temperature", "T", None), ("s", "t", "precipitation", "T", None), ("s", "x", "soil", "X", None)]
    cm = spark.createDataFrame(rows, SCHEMAS["code_map"])
    got = [(r.source, r.raw_code, r.factors) for r in catalog.resolve_factor_codes(cm, [" Temperature", "PRECIPITATION", "nope"]).collect()]
    assert got == [("s", "t", ["precipitation", "temperature"])]


def _per_source(spark):
    cell = s2.with_cell_id(spark.createDataFrame([(50.0, 14.0)], "lat double, lon double"), "lat", "lon", 8).first().cell_id
    d = lambda k: dt.date(2023, 1, k)
    rows = [("a", "T", cell, d(2), 1.0), ("a", "T", cell, d(4), 100.0), ("a", "P", cell, d(2), 3.0)]
    return spark.createDataFrame(rows, "source string, parameter string, cell_id long, day date, value double"), cell


def test_quality_figures(spark):
    ps, _ = _per_source(spark)
    cat = _catalog(spark)
    ms = {r.parameter: r for r in quality.missing_shares(ps).collect()}
    # Cube: 3 days x 2 pairs = 6 entries, 3 valued; only day 2 is complete.
    assert ms[None].total_missing == pytest.approx(0.5) and ms[None].missing_days == pytest.approx(2 / 3)
    assert ms["P"].factor_missing == pytest.approx(0.5) and ms["T"].factor_missing == pytest.approx(0.0)
    dc = quality.delay_cutshort(ps, cat, REQ).first()
    assert (dc.delay_h, dc.cutshort_h) == (24, 6 * 24)
    assert quality.factor_completeness(ps, cat, REQ).first().completeness == pytest.approx(1.0)
    # Family temperature: 100 is implausible; T has 1 error in 3 entries, P none.
    assert quality.error_values(ps, cat).first().error_values == pytest.approx((1 / 3 + 0) / 2)
    comp = quality.cell_completeness(ps, cat.where("source = 'a'"), REQ).first()
    assert 0 < comp.completeness < 1


def test_map_products(spark):
    ps, cell = _per_source(spark)
    cube = ps.drop("source")
    empty = spark.createDataFrame([("Z", cell, dt.date(2023, 1, 1), None)], "parameter string, cell_id long, day date, value double")
    ranges = {r.parameter: (r.min_value, r.max_value) for r in mapdata.parameter_ranges(cube.unionByName(empty)).collect()}
    assert ranges == {"T": (1.0, 100.0), "P": (3.0, 3.0), "Z": (0.0, 0.0)}
    colors = {(r.parameter, r.day.day): r.color for r in mapdata.color_index(cube, mapdata.parameter_ranges(cube)).collect()}
    assert colors == {("T", 2): 0, ("T", 4): 255, ("P", 2): None}
    ext = mapdata.map_extent(cube, 8).first()
    assert ext.south < 50.0 < ext.north and ext.west < 14.0 < ext.east
    px = mapdata.rasterize_cells(cube.where("parameter = 'P'"), 8, 0.05).collect()
    assert len(px) > 0 and all(r.value == 3.0 for r in px)
