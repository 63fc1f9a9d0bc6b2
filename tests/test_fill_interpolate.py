import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from envcube.functions import s2
from envcube.operators import fill, interpolate
from envcube.operators.cover import target_grid

D0 = dt.date(2023, 1, 1)


def _cube(spark, rows):
    return spark.createDataFrame(rows, "parameter string, cell_id long, day date, value double")


def _random_cube(seed=7, n_cells=6, n_days=8, p_value=0.3):
    rnd = random.Random(seed)
    rows = []
    for p in ("A", "B"):
        for c in range(1, n_cells + 1):
            for d in range(n_days):
                if rnd.random() < p_value:
                    rows.append((p, c * 1000, D0 + dt.timedelta(days=d), round(rnd.uniform(-5, 5), 3)))
    return rows


def test_resample_and_fill_per_cell_match_pandas(spark):
    rows = _random_cube()
    pdf = pd.DataFrame(rows, columns=["parameter", "cell_id", "day", "value"])
    want = {}
    for (p, c), g in pdf.groupby(["parameter", "cell_id"]):
        idx = pd.date_range(g.day.min(), g.day.max(), freq="D").date
        s = g.set_index("day").value.reindex(idx)
        for d, v in s.ffill().bfill().items():
            want[(p, c, d)] = v
    got = {(r.parameter, r.cell_id, r.day): r.value for r in fill.ordered_fill_per_cell(_cube(spark, rows)).collect()}
    assert got == pytest.approx(want)
    spine = fill.resample_daily_spine(_cube(spark, rows)).collect()
    assert len(spine) == len(want) and sum(r.value is None for r in spine) == len(want) - len(rows)


def test_ordered_fill_global_matches_pandas(spark):
    rows = _random_cube(seed=11, p_value=0.2)
    pdf = pd.DataFrame(rows, columns=["parameter", "cell_id", "day", "value"])
    want = {}
    for p, g in pdf.groupby("parameter"):
        days, cells = sorted(g.day.unique()), sorted(g.cell_id.unique())
        grid = pd.MultiIndex.from_product([days, cells], names=["day", "cell_id"])
        s = g.set_index(["day", "cell_id"]).value.reindex(grid)
        for (d, c), v in s.ffill().bfill().items():
            want[(p, c, d)] = v
    # More partitions than rows so blocks really are split across tasks.
    cube = _cube(spark, rows).repartition(7)
    got = {(r.parameter, r.cell_id, r.day): r.value for r in fill.ordered_fill_global(cube).collect()}
    assert got == pytest.approx(want)


def _known_cells(spark, pts, level):
    df = spark.createDataFrame(pts, "lat double, lon double, v double")
    return s2.with_cell_id(df, "lat", "lon", level)


def test_nearest_matches_brute_force(spark):
    level = 6
    rnd = random.Random(5)
    pts = [(rnd.uniform(45, 55), rnd.uniform(0, 20), float(i)) for i in range(25)]
    known = _known_cells(spark, pts, level).dropDuplicates(["cell_id"])
    cube = known.select(F.lit("T").alias("parameter"), "cell_id", F.lit(D0).alias("day"), F.col("v").alias("value"))
    tpts = [(rnd.uniform(40, 60), rnd.uniform(-10, 30), 0.0) for _ in range(60)]
    targets = _known_cells(spark, tpts, level).select("cell_id").distinct()
    got = {r.cell_id: r.value for r in interpolate.interpolate_nearest(cube, targets, level, bucket_deg=0.5).collect()}
    kc = s2.with_cell_center(cube, "cell_id", level).collect()
    tc = s2.with_cell_center(targets, "cell_id", level).collect()
    for t in tc:
        best = min(kc, key=lambda k: ((k.lat - t.lat) ** 2 + (k.lon - t.lon) ** 2, k.cell_id))
        assert got[t.cell_id] == best.value
    assert len(got) == len(tc)


def _areas(points, corners):
    a, b, c = (points[corners[:, i]] for i in range(3))
    return ((b[:, 0] - a[:, 0]) * (c[:, 1] - a[:, 1]) - (b[:, 1] - a[:, 1]) * (c[:, 0] - a[:, 0])) / 2


def _hull_area(points):
    """Area of the convex hull, from the upper and lower chain of the sorted points."""
    chain = []
    for ordered in (sorted(map(tuple, points)), sorted(map(tuple, points), reverse=True)):
        part = []
        for p in ordered:
            while len(part) > 1 and (part[-1][0] - part[-2][0]) * (p[1] - part[-2][1]) <= (part[-1][1] - part[-2][1]) * (p[0] - part[-2][0]):
                part.pop()
            part.append(p)
        chain += part[:-1]
    return abs(sum(a[0] * b[1] - a[1] * b[0] for a, b in zip(chain, chain[1:] + chain[:1]))) / 2


@pytest.mark.parametrize("kind", ["random", "lattice", "flat rim", "ring"])
def test_triangles_fill_the_hull_and_have_empty_circles(kind):
    rnd = np.random.default_rng(5)
    if kind == "random":
        points = rnd.uniform(0, 10, size=(300, 2))
    elif kind == "lattice":
        points = np.array([(x, y) for x in range(12) for y in range(9)], float)
    elif kind == "flat rim":  # points that almost lie on a line make long thin triangles
        points = np.array([(x, 1e-5 * (x - 10) ** 2) for x in range(20)] + [(9.5, 8.0), (3.3, 4.0)])
    else:
        points = np.array([(np.cos(t), np.sin(t)) for t in np.linspace(0, 2 * np.pi, 24, endpoint=False)])
    corners = interpolate.delaunay(points)
    areas = _areas(points, corners)
    assert (areas > 0).all() and areas.sum() == pytest.approx(_hull_area(points), rel=1e-9)
    for a, b, c in points[corners]:
        m = np.linalg.solve(2 * np.array([b - a, c - a]), [(b @ b) - (a @ a), (c @ c) - (a @ a)])
        assert (np.linalg.norm(points - m, axis=1) >= np.linalg.norm(a - m) * (1 - 1e-6) - 1e-9).all()


def test_points_on_a_line_have_no_triangle():
    assert len(interpolate.delaunay(np.array([(i, 2.0 * i) for i in range(9)]))) == 0
    assert len(interpolate.delaunay(np.zeros((0, 2)))) == 0


def test_linear_reproduces_a_plane_inside_the_hull(spark):
    level = 7
    rnd = np.random.default_rng(2)
    known = _known_cells(spark, [(float(la), float(lo), 0.0) for la, lo in rnd.uniform((45, 5), (52, 15), size=(40, 2))], level)
    places = s2.with_cell_center(known.select("cell_id").distinct(), "cell_id", level)
    plane = 3.0 + 2.0 * F.col("lat") - 0.5 * F.col("lon")
    day = lambda i: F.lit(D0 + dt.timedelta(days=i))
    # Three days know the same cells, a fourth one fewer.
    cube = places.select(F.lit("T").alias("parameter"), "cell_id", F.explode(F.array(*map(day, range(3)))).alias("day"), plane.alias("value"))
    fewer = places.orderBy("cell_id").limit(20).select(F.lit("T").alias("parameter"), "cell_id", day(3).alias("day"), plane.alias("value"))
    box = spark.createDataFrame([(50.0, 47.0, 12.0, 8.0)], "north double, south double, east double, west double")
    grid = target_grid(box, level)
    found = s2.with_cell_center(interpolate.interpolate_linear(cube.unionByName(fewer), grid, level), "cell_id", level)
    found = found.withColumn("off", F.abs(F.col("value") - plane)).collect()
    assert len(found) == 4 * grid.count()
    assert max(r.off for r in found if r.day != D0 + dt.timedelta(days=3)) < 1e-6


def test_linear_falls_back_to_nearest_with_two_points(spark):
    level = 6
    known = _known_cells(spark, [(50.0, 10.0, 1.0), (51.0, 12.0, 2.0)], level)
    cube = known.select(F.lit("T").alias("parameter"), "cell_id", F.lit(D0).alias("day"), F.col("v").alias("value"))
    targets = _known_cells(spark, [(50.1, 10.1, 0.0), (51.2, 12.3, 0.0)], level).select("cell_id")
    got = sorted(r.value for r in interpolate.interpolate_linear(cube, targets, level).collect())
    assert got == [1.0, 2.0]
