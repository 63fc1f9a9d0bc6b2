import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from envcube.functions import s2
from envcube.operators import combine
from envcube.plans.request import Box, Request
from envcube.sources import station_readings as sr
from envcube.sources import stations as st
from envcube.sources.tables import SCHEMAS

UTC = dt.timezone.utc
REQ = Request(box=Box(52.0, 48.0, 16.0, 12.0), date_from="2023-01-01", date_to="2023-01-31", level=8,
              factors=("temperature", "precipitation"))


def _stations(spark):
    rows = [
        (1, "synop_daily", " 0012", "A", 50.0, 14.0, 300.0, "CZ", dt.date(2000, 1, 1), None),
        (2, "synop_daily", "", "B", 50.0001, 14.0001, None, "CZ", dt.date(2000, 1, 1), dt.date(2022, 12, 31)),
        (3, "synop_daily", None, "C", None, 14.0, 10.0, "CZ", dt.date(2024, 1, 1), None),
        (4, "climate_daily", "x7", "D", 52.0, 16.0, 5.0, "DE", dt.date(2000, 1, 1), None),  # on the box corner
        (5, "climate_daily", "9", "E", 60.0, 16.0, 5.0, "SE", dt.date(2000, 1, 1), None),  # outside
    ]
    return spark.createDataFrame(rows, SCHEMAS["stations"])


def _readings(spark):
    t = lambda d, h=0: dt.datetime(2023, 1, d, h, tzinfo=UTC)
    rec = dt.datetime(2023, 2, 1, tzinfo=UTC)
    rows = [
        (1, "synop_daily", "tmp_mean", t(1), 1.0, "C", 1, rec),
        (1, "synop_daily", "tmp_mean", t(1), 1.0, "C", 1, rec),  # exact repeat counts once
        (2, "synop_daily", "TMP_MEAN ", t(1), 3.0, "C", 1, rec),  # case and blanks ignored
        (1, "synop_daily", "precip_sum", t(1), float("nan"), "mm", 1, rec),  # NaN dropped
        (1, "synop_daily", "precip_sum", t(1), None, "mm", 1, rec),  # null dropped
        (99, "synop_daily", "tmp_mean", t(1), 50.0, "C", 1, rec),  # unknown station dropped
        (1, "synop_daily", "unmapped", t(2), 5.0, "C", 1, rec),  # unmapped code dropped
        (4, "climate_daily", "temperature_air_mean_2m", t(2, 23), 280.0, "K", 1, rec),
        (4, "climate_daily", "precipitation_height", t(2, 5), 2.0, "mm", 1, rec),
        (5, "climate_daily", "precipitation_height", t(2), 7.0, "mm", 1, rec),  # station outside box
        (1, "synop_daily", "tmp_mean", dt.datetime(2023, 2, 1, tzinfo=UTC), 9.0, "C", 1, rec),  # after period
    ]
    return spark.createDataFrame(rows, SCHEMAS["readings"])


def _code_map(spark):
    rows = [
        ("synop_daily", "tmp_mean", "temperature", "Mean daily temperature [°C]", "°C"),
        ("synop_daily", "precip_sum", "precipitation", "Daily precipitation sum [mm]", "mm"),
        ("climate_daily", "temperature_air_mean_2m", "temperature", "Mean air temperature [°C]", "K"),
        ("climate_daily", "precipitation_height ", "precipitation", "Precipitation [mm]", "mm"),
    ]
    return spark.createDataFrame(rows, SCHEMAS["code_map"])


def test_stations_in_box_edges_and_nulls(spark):
    got = {r.station_id for r in st.stations_in_box(_stations(spark), REQ.box).collect()}
    assert got == {1, 2, 4}


def test_station_directory_codes(spark):
    got = {r.station_id: r.code for r in st.station_directory(_stations(spark)).collect()}
    assert got == {1: 12, 2: 0, 4: 0, 5: 9}


def test_active_stations_matches_brute_force(spark):
    days = st.sample_dates("2023-01-01", "2023-12-31", 200)
    assert days[0] == dt.date(2023, 1, 1) and days[-1] == dt.date(2023, 12, 31)
    pdf = _stations(spark).toPandas()
    expected = {
        r.station_id for r in pdf.itertuples()
        if any(r.start_date <= d and (r.end_date is None or pd.isna(r.end_date) or d <= r.end_date) for d in days)
    }
    got = {r.station_id for r in st.active_stations(_stations(spark), "2023-01-01", "2023-12-31").collect()}
    assert got == expected


def test_station_cell_day_mean_rules(spark):
    out = sr.station_cell_day_mean(_readings(spark), _stations(spark), _code_map(spark), REQ)
    got = {(r.source, r.parameter, r.day): r.value for r in out.collect()}
    # Stations 1 and 2 share a level-8 cell: mean of 1.0 (repeat counted once) and 3.0.
    assert got[("synop_daily", "Mean daily temperature [°C]", dt.date(2023, 1, 1))] == pytest.approx(2.0)
    assert got[("climate_daily", "Mean air temperature [°C]", dt.date(2023, 1, 2))] == pytest.approx(280.0)
    assert got[("climate_daily", "Precipitation [mm]", dt.date(2023, 1, 2))] == pytest.approx(2.0)
    assert len(got) == 3


def test_combine_counts_each_source_once(spark):
    rows = [("a", "T", 1, dt.date(2023, 1, 1), 1.0), ("a", "T", 1, dt.date(2023, 1, 1), 1.0),
            ("b", "T", 1, dt.date(2023, 1, 1), 4.0), ("b", "T", 2, dt.date(2023, 1, 1), None)]
    df = spark.createDataFrame(rows, "source string, parameter string, cell_id long, day date, value double")
    got = combine.combine_sources(df).collect()
    assert len(got) == 1 and got[0].value == pytest.approx(2.5)
    tagged = {r.parameter for r in combine.tag_sources_separate(df).collect()}
    assert tagged == {"T (a)", "T (b)"}


def test_climate_normaliser_kelvin_and_complete_days(spark):
    out = sr.normalize_climate_daily(_readings(spark), _stations(spark), REQ)
    got = {r.parameter: r.value for r in out.collect()}
    assert got == {"Mean air temperature [°C]": pytest.approx(280.0 - 273.15), "Precipitation [mm]": pytest.approx(2.0)}


def test_alpine_negative_precipitation_is_zero(spark):
    rec = dt.datetime(2023, 2, 1, tzinfo=UTC)
    t = dt.datetime(2023, 1, 5, tzinfo=UTC)
    rows = [(1, "alpine_daily", "tl_mittel", t, 2.0, "C", 1, rec), (1, "alpine_daily", "RR", t, -3.0, "mm", 1, rec),
            (2, "alpine_daily", "tl_mittel", t, 4.0, "C", 1, rec)]  # station-day without rr drops
    out = sr.normalize_alpine_daily(spark.createDataFrame(rows, SCHEMAS["readings"]), _stations(spark), REQ)
    got = {r.parameter: r.value for r in out.collect()}
    assert got == {"Mean air temperature [°C]": 2.0, "Precipitation [mm]": 0.0}
