"""Wide tables, requests for many boxes, and cubes that follow revised readings, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from envcube.operators import ingest, quality, refresh, wide
from envcube.plans.request import Box, Request
from envcube.sources import station_readings as sr
from envcube.sources.tables import SCHEMAS

UTC = dt.timezone.utc
DAY = dt.date(2023, 5, 1)
REQ = Request(Box(60.0, 40.0, 20.0, 0.0), "2023-01-01", "2023-12-31", 8, ("temperature",))
CUBE = "parameter string, cell_id long, day date, value double"


def test_wide_table_reads_back_exactly(spark, tmp_path):
    names = ["T [°C]", "t [°C]", "a|b", 'quo"te', "x,y", "line\nbreak\r", " blank ", "100%25", "%7C", "", "day", "日本"]
    cells = [5106562407534985216, -6917529027641081856, 1 << 60]
    rows = [(n, c, DAY + dt.timedelta(days=i % 3), float(i) / 3) for i, (n, c) in enumerate((n, c) for n in names for c in cells)]
    rows += [("a|b", cells[0], DAY + dt.timedelta(days=9), 0.0), ("x,y", cells[0], DAY + dt.timedelta(days=9), None), ("never", 1 << 60, DAY, None)]
    path = str(tmp_path / "wide")
    written = wide.write_wide_cube(spark.createDataFrame(rows, CUBE).repartition(3), path, 36)
    want = {r for r in rows if r[3] is not None}
    assert written.count() == len(want)
    assert {tuple(r) for r in wide.read_wide_cube(spark, path).collect()} == want
    plain = spark.read.option("header", True).csv(path)
    assert len(plain.columns) == 37 and plain.count() == 4
    with pytest.raises(ValueError):
        wide.write_wide_cube(spark.createDataFrame(rows, CUBE), str(tmp_path / "narrow"), 35)


def _tables(spark, rows):
    at = lambda day, h=0: dt.datetime(2023, 5, day, h, tzinfo=UTC)
    readings = [(s, "net", "temp", at(d, h), v, "C", 1, at(20 + late)) for s, d, h, v, late in rows]
    stations = [(i, "net", str(i), "n", la, lo, 1.0, "DE", dt.date(2000, 1, 1), None) for i, la, lo in [(1, 50.0, 10.0), (2, 50.001, 10.001), (3, 45.0, 5.0)]]
    return (
        spark.createDataFrame(readings, SCHEMAS["readings"]),
        spark.createDataFrame(stations, SCHEMAS["stations"]),
        spark.createDataFrame([("net", "temp", "temperature", "T", "C")], SCHEMAS["code_map"]),
    )


def test_each_box_has_the_cube_of_its_own_request(spark):
    readings, stations, codes = _tables(spark, [(1, 1, 0, 2.0, 0), (1, 1, 5, 4.0, 0), (2, 1, 0, 9.0, 0), (3, 1, 0, 1.0, 0), (3, 2, 0, 1.5, 0)])
    boxes = {"all": Box(60.0, 40.0, 20.0, 0.0), "edge": Box(50.0, 49.0, 10.0, 9.0), "south": Box(46.0, 44.0, 6.0, 4.0), "sea": Box(60.0, 59.0, 1.0, 0.0)}
    table = spark.createDataFrame([(k, b.north, b.south, b.east, b.west) for k, b in boxes.items()], "key string, n double, s double, e double, w double")
    rows = lambda df, *columns: sorted(map(tuple, df.select(*columns, "parameter", "cell_id", "day", "value").collect()))
    want = []
    for key, box in boxes.items():
        alone = sr.station_cell_day_mean(readings, stations, codes, REQ.with_(box=box))
        want += rows(alone, F.lit(key))
    assert rows(sr.cubes_of_boxes(readings, stations, codes, table, REQ), "key") == sorted(want) and len(want) == 6


def test_refreshed_cube_equals_a_full_build(spark, tmp_path):
    first = [(1, 1, 0, 2.0, 0), (2, 1, 0, 4.0, 0), (3, 1, 0, 1.0, 0), (1, 2, 0, 7.0, 0)]
    later = [(1, 1, 0, 6.0, 1), (1, 1, 3, 5.0, 1), (3, 4, 0, 8.0, 1), (3, 5, 0, float("nan"), 1)]  # a revision, new rows, a bad one
    all_readings, stations, codes = _tables(spark, first + later)
    observations, cube, work = (str(tmp_path / n) for n in ("obs", "cube", "work"))
    ingest.ingest_readings(_tables(spark, first)[0], stations, codes, observations, str(tmp_path / "q"))
    refresh.build_cube(observations, cube, stations, codes, REQ)
    clean, _ = ingest.clean_observations(all_readings, stations, codes)
    want = sorted(map(tuple, refresh.observation_cube(clean, stations, codes, REQ).select(*refresh.COLUMNS).collect()))
    for _ in range(2):  # applying the batch again changes nothing
        refresh.refresh_cube(_tables(spark, later)[0], stations, codes, REQ, observations, cube, work, "late")
        assert sorted(map(tuple, refresh.read_cube(spark, cube).collect())) == want
    assert len(want) == 4


def test_a_refresh_computes_no_cell_beside_those_touched(spark, tmp_path):
    first, later = [(1, 1, 0, 2.0, 0), (2, 1, 0, 4.0, 0), (3, 1, 0, 1.0, 0)], [(2, 1, 0, 6.0, 1)]
    all_readings, stations, codes = _tables(spark, first + later)
    # Station 1 is listed twice at its place and once at that of station 3, which the batch leaves alone.
    moved = stations.where("station_id = 1").withColumns({"latitude": F.lit(45.0), "longitude": F.lit(5.0)})
    stations = stations.unionByName(stations.where("station_id = 1")).unionByName(moved)
    observations, cube, work = (str(tmp_path / n) for n in ("obs", "cube", "work"))
    ingest.ingest_readings(_tables(spark, first)[0], stations, codes, observations, str(tmp_path / "q"))
    refresh.build_cube(observations, cube, stations, codes, REQ)
    refresh.refresh_cube(_tables(spark, later)[0], stations, codes, REQ, observations, cube, work, "late")
    clean, _ = ingest.clean_observations(all_readings, stations, codes)
    want = sorted(map(tuple, refresh.observation_cube(clean, stations, codes, REQ).select(*refresh.COLUMNS).collect()))
    assert sorted(map(tuple, refresh.read_cube(spark, cube).collect())) == want
    assert sorted(r[4:] for r in want) == [(1.5, 2), (10 / 3, 3)]


def test_disabled_sources_that_deliver_have_their_figures(spark):
    rows = [("off", 60.0, 40.0, 20.0, 0.0, dt.date(2022, 1, 1), None, ["temperature"], "daily", 1, 1, False)]
    catalog = spark.createDataFrame(rows + [("far", -10.0, -20.0, 20.0, 0.0, *rows[0][5:])], SCHEMAS["catalog"])
    cube = spark.createDataFrame([("off", "T", 5106562407534985216, DAY, 99.0)], "source string, " + CUBE)
    assert {(r.source, r.completeness is None) for r in quality.cell_completeness(cube, catalog, REQ.with_(level=4)).collect()} == {("off", False), ("far", True)}
    assert quality.factor_completeness(cube, catalog, REQ).first()[:] == ("off", 1.0)
    assert quality.error_values(cube, catalog).first()[:] == ("off", 1.0)
    assert quality.delay_cutshort(cube, catalog, REQ).first()[:] == ("off", 120 * 24, 244 * 24)
