"""Requests that outlive a source that cannot be read, and the stored table of all observations."""

import os

import pytest

from compare import diff, rows_of_spark, same_rows
from envcube.operators.combine import combine_sources
from envcube.plans import request as rq
from envcube.plans import store
from envcube.plans.by_source import answer_by_source
from envcube.sources.station_readings import station_cell_day_mean
from envcube.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


def test_other_sources_do_not_depend_on_a_failed_one(spark, tables, tmp_path):
    path = tmp_path / "readings"
    tables.readings.write.partitionBy("source").parquet(str(path))
    whole = {r.source: r for r in answer_by_source(tables, rq.STATIONS, str(path), str(tmp_path / "whole")).collect()}
    assert all(r.status in ("ok", "empty") and r.error is None and r.aggregated == (r.rows_in > r.rows_out) for r in whole.values())
    assert {"ok", "empty"} == {r.status for r in whole.values()}
    for file in (path / "source=climate_daily").iterdir():
        file.write_bytes(b"made up for the test: no table")
    report = {r.source: r for r in answer_by_source(tables, rq.STATIONS, str(path), str(tmp_path / "part")).collect()}
    failed = report.pop("climate_daily")
    assert failed.status == "failed" and failed.error and (failed.rows_in, failed.rows_out, failed.aggregated) == (None, None, None)
    assert report == {s: r for s, r in whole.items() if s != "climate_daily"}
    rest = tables.readings.where(f"source in ({', '.join(repr(s) for s in report)})")
    want = rows_of_spark(combine_sources(station_cell_day_mean(rest, tables.stations, tables.code_map, rq.STATIONS)))
    got = rows_of_spark(spark.read.parquet(str(tmp_path / "part" / "cube")))
    assert want and same_rows(got, want), diff(got, want)


def test_a_stored_source_is_loaded_anew_alone(spark, tables, tmp_path):
    path, req = str(tmp_path / "store"), rq.EVERYTHING.with_(date_to="2023-03-31")
    store.load_sources(tables, req, path)
    first = rows_of_spark(store.read_store(spark, path))
    keys = [row[:4] for row in first]
    assert len(keys) == len(set(keys))
    for source in ("climate_daily", "fr_sw_quality", "vegetation"):
        own = store.STORED[source](tables, req).select("parameter", "cell_id", "day", "value")
        want, got = rows_of_spark(own), [row[1:] for row in first if row[0] == source]
        assert want and same_rows(got, want), diff(got, want)
    store.load_sources(tables, req, path)
    again = rows_of_spark(store.read_store(spark, path))
    assert same_rows(again, first), diff(again, first)
    # No longer any day of the vegetation product in the request: its old rows go, all others stay.
    store.load_sources(tables, req.with_(date_from="2023-01-02", date_to="2023-01-03"), path, ["vegetation"])
    left = rows_of_spark(store.read_store(spark, path))
    rest = [row for row in first if row[0] != "vegetation"]
    assert len(rest) < len(first) and same_rows(left, rest), diff(left, rest)
