"""Calendar expansion, long/wide reshaping and small column helpers on hand-made rows."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from envcube.functions import common
from envcube.operators import joins, reshape
from envcube.plans.request import Box, Request
from envcube.sources.rasters import downsample_pixels

D = dt.date


def test_buffered_period_clamps_month_ends():
    req = Request(Box(1, 0, 1, 0), "2023-03-31", "2023-12-31", 5)
    assert reshape.buffered_period(req) == (D(2023, 2, 28), D(2024, 1, 31))
    req = Request(Box(1, 0, 1, 0), "2024-01-15", "2024-02-29", 5)
    assert reshape.buffered_period(req) == (D(2023, 12, 15), D(2024, 3, 29))


def test_month_and_year_expansion(spark):
    df = spark.createDataFrame([(D(2024, 2, 17), 1.0)], "month date, value double")
    days = [r.day for r in reshape.expand_month_to_days(df).collect()]
    assert len(days) == 29 and min(days) == D(2024, 2, 1) and max(days) == D(2024, 2, 29)
    y = spark.createDataFrame([(2022, 1.0), (2023, 2.0), (2030, 3.0)], "year int, value double")
    out = reshape.expand_year_to_days(y, D(2022, 12, 30), D(2023, 1, 2)).collect()
    assert sorted((r.year, r.day) for r in out) == [
        (2022, D(2022, 12, 30)), (2022, D(2022, 12, 31)), (2023, D(2023, 1, 1)), (2023, D(2023, 1, 2))
    ]


def test_monthly_stats_daily_matches_pandas(spark):
    rows = [
        ("t", 1, D(2023, 2, 20), 4.0),  # before the request, same month as its start
        ("t", 1, D(2023, 2, 25), None),  # a missing value does not count
        ("t", 1, D(2023, 3, 2), 10.0),  # outside the request and its months
        ("t", 1, D(2023, 1, 31), 99.0),  # outside the widened period
        ("t", 2, D(2023, 2, 28), -1.0),
        ("p", 1, D(2023, 2, 10), 0.0),
        ("p", 1, D(2023, 2, 10), 2.0),
    ]
    cube = spark.createDataFrame(rows, "parameter string, cell_id long, day date, value double")
    req = Request(Box(1, 0, 1, 0), "2023-02-15", "2023-02-28", 5)
    got = sorted(tuple(r) for r in reshape.monthly_stats_daily(cube, req).collect())

    pdf = pd.DataFrame(rows, columns=["parameter", "cell_id", "day", "value"]).dropna()
    lo, hi = reshape.buffered_period(req)
    pdf = pdf[(pdf.day >= lo) & (pdf.day <= hi)]
    pdf["month"] = pdf.day.map(lambda d: d.replace(day=1))
    want = []
    for (p, c, m), g in pdf.groupby(["parameter", "cell_id", "month"]):
        for k, v in (("min", g.value.min()), ("mean", g.value.mean()), ("max", g.value.max())):
            d = m
            while d.month == m.month:
                if req.day_from <= d <= req.day_to:
                    want.append((f"{p} {k}", c, d, float(v)))
                d += dt.timedelta(days=1)
    assert got == sorted(want)


def test_cell_year_mean_weighs_years_equally(spark):
    df = spark.createDataFrame([(1, 2020, 1.0), (1, 2020, 1.0), (1, 2020, 1.0), (1, 2021, 3.0), (1, 2021, None)],
                               "cell_id long, year int, value double")
    assert reshape.cell_year_mean(df, ["cell_id"]).first().value == 2.0


def test_first_per_group_and_union(spark):
    df = spark.createDataFrame([(1, D(2023, 1, 3), 5.0), (1, D(2023, 1, 1), 6.0), (2, D(2023, 1, 2), 7.0)],
                               "cell_id long, day date, value double")
    got = sorted(tuple(r) for r in reshape.first_per_group(df, ["cell_id"], ["day"]).collect())
    assert got == [(1, D(2023, 1, 1), 6.0), (2, D(2023, 1, 2), 7.0)]
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, 2.5)], "id int, b double")
    u = reshape.union_sources([a, b])
    assert u.columns == ["id", "a", "b"] and sorted(tuple(r) for r in u.collect()) == [(1, "x", None), (2, None, 2.5)]


def test_year_columns_wide_to_long_and_cube_round_trip(spark):
    df = spark.createDataFrame([("A", 1.0, 2.0, 0.5, None)], "id string, v2019 double, v2020 double, c2020 double, cf2020 double")
    assert reshape.select_year_columns(df, [2020]) == ["v2020", "c2020", "cf2020"]
    ys = reshape.unpivot_years(df.select("id", "v2019", "v2020"), ["id"], [2019, 2020])
    assert sorted((r.year, r.value) for r in ys.collect()) == [(2019, 1.0), (2020, 2.0)]
    wl = reshape.wide_to_long(df, ["id"], ["c", "cf"]).collect()
    assert [(r.id, r.year, r.c, r.cf) for r in wl] == [("A", 2020, 0.5, None)]

    long = spark.createDataFrame(
        [(D(2023, 1, 1), "t|a", 1.0), (D(2023, 1, 1), "t|b", 2.0), (D(2023, 1, 2), "t|a", 3.0)],
        "day date, column string, value double",
    )
    cube = reshape.long_to_cube(long, ["t|a", "t|b"])
    back = reshape.cube_to_long(cube, ["t|a", "t|b"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in long.collect())


def test_standardize_schema_and_pick_date(spark):
    df = spark.createDataFrame([("1.5", "x", "2023-01-02 10:00:00")], "a string, b string, dt string")
    s = reshape.standardize_schema(df, {"b": "string", "a": "double", "c": "int"})
    assert s.columns == ["b", "a", "c"] and tuple(s.first()) == ("x", 1.5, None)
    assert reshape.pick_date_column(df, ["date", "dt"]).first().date == dt.datetime(2023, 1, 2, 10, 0)
    assert reshape.pick_date_column(df, ["date"]).first().date is None


def test_dates_codes_and_labels(spark):
    rows = [("2023-01-02",), ("02.01.2023",), ("02-jan-2023",), ("2023-01-02T00:00:00Z",), ("2023",), ("bad",), (None,)]
    df = spark.createDataFrame(rows, "t string").withColumn("d", common.parse_dates("t").cast("date"))
    got = [r.d for r in df.collect()]
    assert got[:4] == [D(2023, 1, 2)] * 4 and got[4] == D(2023, 1, 1) and got[5:] == [None, None]

    e = spark.createDataFrame([(D(3999, 12, 31),), (D(2020, 5, 1),)], "d date")
    out = [r.c for r in e.select(common.clamp_future_date("d", F.lit(D(2024, 6, 1))).alias("c")).collect()]
    assert out == [D(2024, 6, 1), D(2020, 5, 1)]

    labels = spark.createDataFrame([("Mean air temperature [°C] CellId: 47A1C (alpine_daily)",), ("no cell",)], "l string")
    assert [r.c for r in labels.select(common.parse_cell_label("l").alias("c")).collect()] == ["47a1c", None]

    codes = spark.createDataFrame([("O123456789XYZ",), ("H1234567",), ("PTP001",), ("opr9",), (None,)], "c string")
    out = codes.select(common.truncate_code("c").alias("t"), common.gauge_entity("c").alias("g"), common.withdrawal_entity("c").alias("w"))
    assert [tuple(r) for r in out.collect()] == [
        ("O123456789", "station", None), ("H1234567", "site", None), ("PTP001", "site", "point"),
        ("opr9", "site", "structure"), (None, None, None),
    ]
    neg = spark.createDataFrame([(-1.0,), (2.0,), (None,)], "v double")
    assert [r.v for r in neg.select(common.clamp_negative("v").alias("v")).collect()] == [0.0, 2.0, None]


def test_geocode_join_and_downsample(spark):
    places = spark.createDataFrame([("Kraków", ), ("  WARSZAWA ",), ("Atlantis",), (None,)], "place string")
    gaz = spark.createDataFrame([("kraków", 50.06, 19.94), ("Warszawa", 52.23, 21.01), ("Warszawa", 52.0, 21.0)],
                                "name string, lat double, lon double")
    got = sorted((r.place or "", r.lat) for r in joins.geocode_join(places, "place", gaz).collect())
    assert got == [("", None), ("  WARSZAWA ", 52.0), ("Atlantis", None), ("Kraków", 50.06)]
    px = spark.createDataFrame([(1, 1, r, c, 0.0) for r in range(4) for c in range(4)],
                               "tile_id long, band int, pixel_row int, pixel_col int, value double")
    assert downsample_pixels(px, 2).count() == 4
