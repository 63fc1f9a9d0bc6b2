import datetime as dt

import pytest
from pyspark.sql import functions as F

from envcube.functions.common import below_limit, parse_lab_number, utc_day
from envcube.streaming import hydro as hydro_stream
from envcube.sources import hydrometry, water_quality as wq
from envcube.sources.tables import SCHEMAS

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "text, value, flag",
    [("0.5", 0.5, False), (" 0,25 ", 0.25, False), ("<0,05", 0.05, True), ("<0.05", 0.05, True),
     ("n.o.", None, False), ("", None, False), ("abc", None, False), (None, None, None)],
)
def test_parse_lab_number(spark, text, value, flag):
    r = spark.createDataFrame([(text,)], "t string").select(
        parse_lab_number("t").alias("v"), below_limit("t").alias("b")).first()
    assert r.v == value and r.b == flag


def test_utc_day_is_session_independent(spark):
    ts = dt.datetime(2023, 1, 1, 23, 30, tzinfo=UTC)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = spark.createDataFrame([(ts,)], "ts timestamp").select(utc_day("ts").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.date(2023, 1, 1)


def _sample(point, day, code, text, unit, lat=45.0, lon=2.0, hour=8):
    return (point, "fr_gw", dt.datetime(2023, 1, day, hour, tzinfo=UTC), code, "lbl", text, unit, 1, 3, lat, lon)


def test_substance_pivot_mean_and_modal_unit(spark):
    rows = [_sample("P", 1, "1340", "2", "mg/L"), _sample("P", 1, "1340", "4", "mg/l", hour=9),
            _sample("P", 1, "1340", "6", "mg/l", hour=10), _sample("P", 1, "1340", "6", "mg/l", hour=10),
            _sample("P", 1, "1340", "n.o.", "µg/L", hour=11)]
    got = wq.substance_pivot(spark.createDataFrame(rows, SCHEMAS["water_samples"])).collect()
    assert len(got) == 1 and got[0].value == pytest.approx(4.0) and got[0].unit == "mg/l"


def test_point_first_coordinates_ties(spark):
    rows = [_sample("P", 2, "1", "1", "u", lat=45.2), _sample("P", 1, "1", "1", "u", lat=45.1, lon=3.0),
            _sample("P", 1, "1", "1", "u", lat=45.1, lon=2.0), _sample("Q", 1, "1", "1", "u", lat=None)]
    got = {r.point_code: (r.latitude, r.longitude) for r in wq.point_first_coordinates(
        spark.createDataFrame(rows, SCHEMAS["water_samples"])).collect()}
    assert got == {"P": (45.1, 2.0)}


def _h(code, series, measure, t, value, q=16):
    return (code, series, measure, t, value, q, None)


def _hydro(spark):
    d = lambda day, h=0, m=0: dt.datetime(2024, 12, day, h, m, tzinfo=UTC)
    rows = [
        _h("A", "consolidated", "Q", d(1), 10.0), _h("A", "consolidated", "Q", d(1, 12), 20.0),
        _h("A", "realtime", "Q", d(1, 1), 99.0),  # consolidated day wins
        _h("A", "realtime", "Q", d(2, 1), 30.0), _h("A", "realtime", "Q", d(2, 2), 50.0),
        _h("A", "realtime", "Q", d(2, 2), 50.0),  # exact repeat counts once
        _h("A", "realtime", "H", d(2, 1), 5.0), _h("A", "realtime", "H", d(2, 2), 7.0),
        _h("A", "realtime", "Q", d(3), 1.0, q=12),  # rejected qualification
        _h("B", "realtime", "Q", d(20), 8.0),  # no consolidated rows: after as_of - 93 days
    ]
    return spark.createDataFrame(rows, SCHEMAS["hydro_readings"])


def test_realtime_daily_and_preference(spark):
    rt = {(r.station_code, r.measure, r.day.day): r.value for r in hydrometry.realtime_to_daily(_hydro(spark)).collect()}
    assert rt[("A", "Q", 2)] == pytest.approx(40.0) and rt[("A", "H", 2)] == 7.0 and ("A", "Q", 3) not in rt
    pref = {(r.station_code, r.measure, r.day.day): (r.value, r.origin) for r in hydrometry.prefer_consolidated(_hydro(spark)).collect()}
    assert pref[("A", "Q", 1)] == (15.0, "consolidated") and pref[("A", "Q", 2)] == (pytest.approx(40.0), "realtime")


def test_merge_realtime_after_last_consolidated_day(spark):
    got = {(r.station_code, r.measure, r.day.day): r.value
           for r in hydrometry.merge_realtime_hydro(_hydro(spark), "2024-12-31").collect()}
    assert got[("A", "Q", 1)] == 15.0 and got[("A", "Q", 2)] == pytest.approx(40.0)
    assert ("A", "H", 2) in got and ("B", "Q", 20) in got


def test_stream_emits_each_day_once_across_restarts(spark, tmp_path):
    src, sink, checkpoint = tmp_path / "hydro_readings.parquet", str(tmp_path / "daily"), str(tmp_path / "ckpt")
    rows = lambda df: sorted((r.station_code, r.measure, r.day, round(r.value, 9)) for r in df.collect())
    early = F.col("obs_time") < F.lit(dt.datetime(2024, 12, 3, tzinfo=UTC))
    _hydro(spark).where(early).coalesce(1).write.parquet(str(src))
    hydro_stream.start(spark, str(src), sink, checkpoint).awaitTermination()
    assert spark.read.parquet(sink).count() == 0  # the last two days stay open
    _hydro(spark).where(~early).coalesce(1).write.mode("append").parquet(str(src))
    want = rows(hydrometry.realtime_to_daily(_hydro(spark)))
    for _ in range(2):  # running again changes nothing
        assert rows(hydro_stream.run(spark, str(src), sink, checkpoint)) == want


def test_small_gauge_files_share_a_batch(spark, tmp_path):
    src, checkpoint = tmp_path / "hydro_readings.parquet", tmp_path / "ckpt"
    for _ in range(3):
        _hydro(spark).coalesce(1).write.mode("append").parquet(str(src))
    hydro_stream.start(spark, str(src), str(tmp_path / "daily"), str(checkpoint)).awaitTermination()
    read = [p for p in (checkpoint / "sources" / "0").iterdir() if p.name.isdigit()]
    assert len(read) == 1
