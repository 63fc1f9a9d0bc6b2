"""Climate sources side by side, and the weather they carry to plots and water samples."""

import datetime as dt
import math
import os
import random

import pytest

from compare import diff, duckdb_views, rows_of_spark, rows_of_sql, same_rows
from envcube.functions.geo import haversine_m
from envcube.plans import jobs, weather_sql
from envcube.plans import request as rq


@pytest.mark.parametrize("name", ["blend_climate_sources", "compare_climate_sources", "samples_with_rainfall"])
def test_job_equals_reference_sql(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.01")
    got = rows_of_spark(getattr(jobs, name)(spark, base))
    want = rows_of_sql(duckdb_views(base), getattr(weather_sql, f"{name.upper()}_SQL"))
    assert want and same_rows(got, want), diff(got, want)


def test_some_samples_have_rain_before_them(spark, data_dir):
    rows = jobs.samples_with_rainfall(spark, os.path.join(data_dir, "sf0.01")).select("rain_days").collect()
    assert 0 < sum(r.rain_days > 0 for r in rows) < len(rows)


def _nearest_by_hand(known, lat, lon):
    return min((haversine_m(lat, lon, k[2], k[3]), k[1]) for k in known)


def test_plots_take_the_nearest_reporting_station(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    con = duckdb_views(base)
    reported = con.execute(f"""
        WITH codes AS (SELECT DISTINCT source, lower(trim(raw_code)) AS code, factor FROM code_map WHERE factor IN ('temperature', 'precipitation')),
        r AS (SELECT DISTINCT r.*, factor FROM readings r JOIN codes c ON r.source = c.source AND lower(trim(parameter)) = code
              WHERE r.source IN ('climate_daily', 'alpine_daily', 'synop_daily', 'rain_daily') AND value IS NOT NULL AND NOT isnan(value))
        SELECT factor, station_id, any_value(latitude), any_value(longitude), CAST(timezone('UTC', obs_time) AS DATE) AS day,
               avg(value - CASE WHEN r.source = 'climate_daily' AND factor = 'temperature' THEN 273.15 ELSE 0 END)
        FROM r JOIN stations USING (station_id) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
          AND day BETWEEN DATE '{rq.FARM.date_from}' AND DATE '{rq.FARM.date_to}' GROUP BY ALL""").fetchall()
    places = {r.plot_id: (r.lat, r.lon) for r in jobs.polygon_centroids(spark, base).collect()}
    days = {}
    for row in reported:
        days.setdefault((row[0], row[4]), []).append(row)
    got = {(r.plot_id, r.factor, r.day): r for r in jobs.plot_daily_weather(spark, base).collect()}
    assert got and set(got) == {(p, *d) for p in places for d in days}
    assert all(isinstance(day, dt.date) for _, _, day in got)
    for (plot, factor, day), r in got.items():
        distance, station = _nearest_by_hand(days[factor, day], *places[plot])
        value = next(row[5] for row in days[factor, day] if row[1] == station)
        assert r.station_id == station and math.isclose(r.distance_m, distance, abs_tol=0.01) and math.isclose(r.value, value, abs_tol=1e-9)
