"""Sources added at run time, and text members of zip archives. All files and sources are made up for the tests."""

import datetime as dt
import json
import sys
import zipfile

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader

from envcube.plans import area
from envcube.plans import request as rq
from envcube.plans.registry import AddedSource, SourceRegistry, data_source
from envcube.sources.archives import scan_zip_csv, synoptic_days
from envcube.sources.tables import Tables

BOX = rq.Box(50.0, 48.0, 12.0, 10.0)


class Buoys(DataSource):
    """A service that answers with one reading on the first day asked for, and one elsewhere."""

    @classmethod
    def name(cls):
        return "buoys"

    def schema(self):
        return "latitude double, longitude double, day date, parameter string, value double"

    def reader(self, schema):
        return BuoyReader(self.options)


class BuoyReader(DataSourceReader):
    def __init__(self, options):
        self.day = dt.date.fromisoformat(options["date_from"])

    def read(self, partition):
        yield (49.0, 11.0, self.day, "Swell [m]", 1.5)
        yield (49.0, 11.0, self.day, "Swell [m]", 2.5)
        yield (49.0, 11.0, self.day, "Swell [m]", float("nan"))
        yield (70.0, 11.0, self.day, "Swell [m]", 9.0)


@pytest.fixture
def buoys(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers cannot import test modules
    spark.dataSource.register(Buoys)
    sources = SourceRegistry()
    sources.register(AddedSource("buoys", ("swell",), BOX, "2022-01-01", data_source("buoys")))
    return sources


def test_an_added_source_serves_its_factor_only(spark, data_dir, buoys, tmp_path):
    t = Tables(spark, f"{data_dir}/sf0.001")
    req = rq.STATIONS.with_(factors=("swell",), date_from="2023-05-01")
    cube = area.station_request(t, req, buoys, str(tmp_path / "with")).collect()
    assert [(r.parameter, r.day, r.value) for r in cube] == [("Swell [m]", dt.date(2023, 5, 1), 2.0)]
    listed = [r.source for r in spark.read.json(str(tmp_path / "with" / "metadata")).collect()]
    assert listed == ["buoys"]
    away = req.with_(box=rq.Box(40.0, 39.0, 12.0, 10.0))
    assert area.station_request(t, away, buoys, str(tmp_path / "away")).count() == 0


def test_area_requests_take_added_sources(spark, data_dir, buoys, tmp_path):
    req = rq.AREA.with_(factors=("swell",), countries=(), date_to=rq.AREA.date_from)
    cube = area.area_request_cube(spark, f"{data_dir}/sf0.001", req, str(tmp_path / "run"), buoys)
    assert [r.value for r in cube.collect()] == [2.0]
    meta = [json.loads(line) for f in (tmp_path / "run" / "metadata").glob("*.json") for line in f.read_text().splitlines()]
    assert [(m["source"], m["status"]) for m in meta] == [("buoys", "ok")]


def test_names_are_taken_once(spark, data_dir, buoys):
    again = AddedSource("buoys", ("swell",), BOX, "2022-01-01", data_source("buoys"))
    with pytest.raises(ValueError):
        buoys.register(again)
    catalog = Tables(spark, f"{data_dir}/sf0.001").catalog
    buoys.register(AddedSource(catalog.first().source, ("swell",), BOX, "2022-01-01", data_source("buoys")))
    with pytest.raises(ValueError):
        buoys.extended(catalog)


@pytest.fixture
def archives(tmp_path):
    with zipfile.ZipFile(tmp_path / "2023_01.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("s_d_2023_01.csv", "1,2023,1,1,0.5\r\n1,2023,1,2,1.5\n\n2,2023,1,1,7\n2,2023,1,40,7\n")
        z.writestr("s_d_t_2023_01.csv", "1,2023,1,1,-3\n1,2023,1,2,\n2,2023,1,1,4.5,surplus\n")
        z.writestr("deep/readme.txt", "no data")
    with zipfile.ZipFile(tmp_path / "2023_02.zip", "w") as z:
        z.writestr("s_d_2023_02.csv", "1,2023,2,1,2.5\n")
        z.writestr("s_d_t_2023_02.csv", "1,2023,2,1,6\nx,2023,2,1,6")
        z.writestr("empty_t.csv", "")
    return tmp_path


def test_station_days_found_in_both_families(spark, archives):
    found = {(r.station_id, str(r.day), r.temperature, r.precipitation) for r in synoptic_days(spark, str(archives), "2023-01-01", "2023-12-31").collect()}
    assert found == {(1, "2023-01-01", -3.0, 0.5), (2, "2023-01-01", 4.5, 7.0), (1, "2023-02-01", 6.0, 2.5)}
    assert synoptic_days(spark, str(archives), "2023-02-01", "2023-02-01").count() == 1


def test_members_of_one_archive_and_code_page(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "one.zip", "w") as z:
        z.writestr("a.csv", 'Łódź;"x;y"\n'.encode("windows-1250") * 60_000)
        z.writestr("b.txt", "left out")
    lines = scan_zip_csv(spark, str(tmp_path / "one.zip"), ["place", "note", "more"], r"\.csv$", "windows-1250", ";")
    assert lines.selectExpr("count(*)", "max(line_no)", "min(place)", "max(note)", "max(more)").first()[:] == (60_000, 59_999, "Łódź", "x;y", None)
    assert scan_zip_csv(spark, str(tmp_path), ["x"], "no such member").count() == 0
