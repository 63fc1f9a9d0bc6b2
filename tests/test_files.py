"""Raw source file readers on small files written by the tests."""

import json

from pyspark.sql import types as T

from envcube.plans.request import Box
from envcube.sources import files


def test_headerless_csv_decodes_windows_1250(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("249180010,ŁÓDŹ,2023,1,5,-3.5\n249180010,ŁÓDŹ,2023,1,6,\n".encode("cp1250"))
    df = files.scan_headerless_csv(spark, str(tmp_path), ["code", "name", "year", "month", "day", "tmp"])
    rows = sorted(map(tuple, df.collect()))
    assert rows == [("249180010", "ŁÓDŹ", "2023", "1", "5", "-3.5"), ("249180010", "ŁÓDŹ", "2023", "1", "6", None)]


def test_semicolon_csv_bom_positions_and_unnamed(spark, tmp_path):
    text = "﻿point;x1;x2;x3;x4;value;\nP1;a;b;c;d;1,5;\nP2;a;b;c;d;2;\n"
    (tmp_path / "ua.csv").write_text(text, encoding="utf-8")
    df = files.scan_semicolon_csv(spark, str(tmp_path))
    assert df.columns == ["point", "value"]
    assert sorted(map(tuple, df.collect())) == [("P1", "1,5"), ("P2", "2")]


def test_skip_preamble_and_dates(spark, tmp_path):
    lines = [f"preamble {i}" for i in range(7)] + ["2023-01-02,4.5,x", "2023-01-03,5.0,y", "bad,1,z"]
    (tmp_path / "gw.csv").write_text("\n".join(lines) + "\n")
    df = files.scan_csv_skip_preamble(spark, str(tmp_path), 7, ["date", "level"], date_format="yyyy-MM-dd")
    got = sorted((str(r.date), r.level) for r in df.collect())
    assert got == [("2023-01-02", "4.5"), ("2023-01-03", "5.0"), ("None", "1")]


def test_find_header_before_first_day_line(spark, tmp_path):
    a = "Station: X\nLat: 53.1\ndate,rain,ind\n01-jan-2023,0.4,0\n02-Jan-2023,1.2,0\n"
    b = "Station: Y\nno data here\n"
    (tmp_path / "a.csv").write_text(a)
    (tmp_path / "b.csv").write_text(b)
    df = files.scan_csv_find_header(spark, str(tmp_path))
    rows = sorted((r.fields["date"], r.fields["rain"]) for r in df.collect())
    assert rows == [("01-jan-2023", "0.4"), ("02-Jan-2023", "1.2")]


def test_header_values_station_and_paged_json(spark, tmp_path):
    hv = {"data": {"data": {"header": "STATION,ELEMENT,DT,VAL", "values": [["S1", "T", "2023-01-01T00:00:00Z", "1.5"]]}}}
    (tmp_path / "hv").mkdir()
    (tmp_path / "hv" / "1.json").write_text(json.dumps(hv))
    r = files.scan_header_values_json(spark, str(tmp_path / "hv")).first()
    assert r.fields == {"STATION": "S1", "ELEMENT": "T", "DT": "2023-01-01T00:00:00Z", "VAL": "1.5"}

    (tmp_path / "st").mkdir()
    (tmp_path / "st" / "s.json").write_text(json.dumps({"stations": [{"id": "11", "name": "Wien", "lat": 48.2, "lon": 16.4}]}))
    assert [tuple(x) for x in files.scan_station_json(spark, str(tmp_path / "st")).collect()] == [("11", "Wien", 48.2, 16.4)]

    (tmp_path / "pg").mkdir()
    for i in range(3):
        (tmp_path / "pg" / f"p{i}.json").write_text(json.dumps({"count": 5, "data": [{"code": f"c{i}{k}"} for k in range(2 if i < 2 else 1)]}))
    rec = T.StructType([T.StructField("code", T.StringType())])
    assert sorted(r.code for r in files.scan_paged_json(spark, str(tmp_path / "pg"), rec).collect()) == ["c00", "c01", "c10", "c11", "c20"]


def test_csv_bbox_and_countries(spark, tmp_path):
    (tmp_path / "c").mkdir()
    (tmp_path / "c" / "x.csv").write_text("id,lat,lon\n1,50,10\n2,40,10\n3,x,10\n4,55,20\n")
    got = sorted(r.id for r in files.scan_csv_bbox(spark, str(tmp_path / "c"), Box(55, 45, 20, 5)).collect())
    assert got == ["1", "4"]

    countries = {
        "PL": {"name": "Polska", "region": "Europe", "bbox": {"sw": {"lat": 49.0, "lon": 14.1}, "ne": {"lat": 54.8, "lon": 24.1}}},
        "EG": {"name": "Egypt", "region": "Africa", "bbox": {"sw": {"lat": 22.0, "lon": 25.0}, "ne": {"lat": 31.6, "lon": 36.9}}},
    }
    (tmp_path / "countries.json").write_text(json.dumps(countries))
    rows = files.scan_countries(spark, str(tmp_path / "countries.json")).collect()
    assert [(r.code, r.name, r.bbox.ne.lat) for r in rows] == [("PL", "Polska", 54.8)]


def test_windows_1250_translation_round_trips_every_byte(spark, tmp_path):
    # Every byte the code page defines, except the CSV separator, quote and line breaks.
    skip = {ord(","), ord('"'), ord("\n"), ord("\r")}
    data = bytes(b for b in range(32, 256) if b not in skip and _defined(b))
    (tmp_path / "all.csv").write_bytes(data + b"\n")
    got = files.scan_headerless_csv(spark, str(tmp_path), ["text"]).first().text
    assert got == data.decode("cp1250")


def _defined(b: int) -> bool:
    try:
        bytes([b]).decode("cp1250")
        return True
    except UnicodeDecodeError:
        return False
