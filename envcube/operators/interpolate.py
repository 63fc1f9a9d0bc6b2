"""Spatial interpolation of a cube onto a target grid of cells.

Both methods answer, for every (parameter, day) that has values, every target cell
of the request grid; that dense grid is the output and is produced once by
pairing the (parameter, day) groups with the bounded target grid.

* Nearest: each target takes the value of the known cell whose centre is nearest in
  (lat, lon) degrees, ties to the smallest cell id. Known cells are hashed into
  square buckets; a target looks only at the 3 x 3 buckets around its own and a
  candidate is accepted when it is closer than one bucket width (no closer point can
  hide outside the searched square). Unresolved targets retry with buckets three
  times wider. No known x target pair list is ever formed.
* Linear: piecewise-linear interpolation on the Delaunay triangulation of the known
  cell centres, nearest value outside their hull or when fewer than three of them span a
  triangle. Triangles depend on where values are known, not on the values, so the (parameter, day)
  groups are first told apart by their set of known cells. Each different set is triangulated once,
  and its weights (up to three known cells for each target) are stored; a join applies them to all
  groups of the set. A task holds the known cells of one set, never the target grid.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envcube.functions import s2
from envcube.operators.joins import bounded_broadcast
from envcube.plans.storage import run_dir, shared_dir

#: Largest target grid shipped whole to every task.
MAX_TARGETS = 5_000_000


def _centres(cells: DataFrame, level: int, lat: str = "lat", lon: str = "lon") -> DataFrame:
    return s2.with_cell_center(cells, "cell_id", level, lat, lon)


def dense_grid(cube: DataFrame, targets: DataFrame) -> DataFrame:
    """Every (parameter, day) with a value, paired with every target cell: the output grid."""
    groups = cube.where(F.col("value").isNotNull()).select("parameter", "day").distinct()
    return groups.crossJoin(bounded_broadcast(targets.select(F.col("cell_id").alias("t_cell")), MAX_TARGETS))


def interpolate_nearest(cube: DataFrame, targets: DataFrame, level: int, bucket_deg: float | None = None) -> DataFrame:
    """Nearest known value for each (parameter, day, target cell)."""
    shared_dir(cube.sparkSession)
    known = cube.where(F.col("value").isNotNull()).groupBy("parameter", "cell_id", "day").agg(F.avg("value").alias("value"))
    known = _centres(known, level)
    tgt = _centres(targets.select("cell_id").distinct(), level, "t_lat", "t_lon").withColumnRenamed("cell_id", "t_cell")
    if bucket_deg is None:
        # About two cell edges: a few known cells per bucket at typical station density.
        bucket_deg = max(2 * s2.mean_cell_edge_m(level) / 111_000.0, 1e-6)
    g = float(bucket_deg)
    # Inputs of every round are written once to the checkpoint folder (lineage cut),
    # so later rounds never recompute the cube or the target grid.
    todo = dense_grid(cube, targets).join(tgt, "t_cell")
    best = _nearest(known.checkpoint(), todo.checkpoint(), ["parameter", "day"], g)
    return best.select("parameter", F.col("t_cell").alias("cell_id"), "day", "value")


def _nearest(known: DataFrame, todo: DataFrame, keys: list[str], g: float) -> DataFrame:
    """Nearest known cell and its value for each target of ``todo`` (keys, t_cell, t_lat, t_lon).

    Both tables are read once a round; ``g`` is the width of the first buckets in degrees.
    """
    ring = F.sequence(F.lit(-1), F.lit(1))
    done = None
    while True:
        # 3 x 3 buckets of width g around each target; a hit closer than g is certain.
        final = g >= 360.0
        kb = known.withColumns({"bx": F.floor(F.col("lon") / g), "by": F.floor(F.col("lat") / g)})
        cand = todo.withColumns({"tbx": F.floor(F.col("t_lon") / g), "tby": F.floor(F.col("t_lat") / g)})
        cand = cand.withColumn("dx", F.explode(ring)).withColumn("dy", F.explode(ring))
        cand = cand.withColumns({"bx": F.col("tbx") + F.col("dx"), "by": F.col("tby") + F.col("dy")})
        cand = cand.join(kb, [*keys, "bx", "by"])
        d2 = F.pow(F.col("lat") - F.col("t_lat"), 2) + F.pow(F.col("lon") - F.col("t_lon"), 2)
        best = cand.groupBy(*keys, "t_cell").agg(
            F.min_by(F.struct("cell_id", "value"), F.struct(d2.alias("d2"), F.col("cell_id"))).alias("b"),
            F.min(d2).alias("d2"),
        )
        ok = best if final else best.where(F.col("d2") < g * g)
        ok = ok.select(*keys, "t_cell", "b.cell_id", "b.value")
        if not final:
            ok = ok.checkpoint()
        done = ok if done is None else done.unionByName(ok)
        if final:
            break
        todo = todo.join(ok.select(*keys, "t_cell"), [*keys, "t_cell"], "left_anti").checkpoint()
        if todo.isEmpty():
            break
        # Unresolved targets lie in sparse areas: search again with buckets three times wider.
        g *= 3
    return done


_TRIANGLES = T.StructType(
    [T.StructField("set_id", T.LongType())]
    + [T.StructField(f"{c}{i}", t) for i in range(3) for c, t in (("cell", T.LongType()), ("x", T.DoubleType()), ("y", T.DoubleType()))]
)


def _turn(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Positive where ``p`` lies left of the way from ``a`` to ``b``."""
    return (b[..., 0] - a[..., 0]) * (p[..., 1] - a[..., 1]) - (b[..., 1] - a[..., 1]) * (p[..., 0] - a[..., 0])


def delaunay(points: np.ndarray) -> np.ndarray:
    """Delaunay triangulation of the whole convex hull: (m, 3) vertex indices, counter-clockwise.

    Empty if all points lie on a line. Points are added one by one; the triangles whose circumcircle
    holds the new point make way for new ones around it. Beyond each edge of the hull stands a triangle with
    a corner at infinity (index -1), whose circle is the half-plane outside that edge, so the
    hull has no gaps at any point. Each step tests all triangles at once.
    """
    none = np.zeros((0, 3), np.int64)
    if len(points) < 3:
        return none
    p = (points - points.mean(axis=0)) / max(float(np.ptp(points, axis=0).max()), 1e-12)
    far = int(np.argmax(((p - p[0]) ** 2).sum(axis=1)))
    off = np.abs(_turn(p[0], p[far], p))
    third = int(off.argmax())
    if off[third] < 1e-12:
        return none
    a, b, c = (0, far, third) if _turn(p[0], p[far], p[third]) > 0 else (far, 0, third)
    tris = np.array([[a, b, c], [b, a, -1], [c, b, -1], [a, c, -1]])
    n = len(p) + 1
    for i in range(len(p)):
        if i in (a, b, c):
            continue
        q = p[i]
        d = p[tris] - q
        real = tris[:, 2] >= 0
        lift = (d**2).sum(axis=2)
        (x0, y0), (x1, y1), (x2, y2) = (d[:, k].T for k in range(3))
        circle = lift[:, 0] * (x1 * y2 - x2 * y1) - lift[:, 1] * (x0 * y2 - x2 * y0) + lift[:, 2] * (x0 * y1 - x1 * y0)
        side = x0 * y1 - x1 * y0  # of the hull edge, as seen from the new point
        on_edge = (np.abs(side) <= 1e-15) & (x0 * x1 + y0 * y1 < 0)
        gone = np.where(real, circle > 1e-15, (side > 1e-15) | on_edge)
        hole = tris[gone]
        start, end = hole.ravel() + 1, np.roll(hole, -1, axis=1).ravel() + 1
        rim = ~np.isin(start * n + end, end * n + start)
        start, end = start[rim] - 1, end[rim] - 1
        new = np.column_stack([start, end, np.full(len(start), i)])
        new[start < 0] = new[start < 0][:, [1, 2, 0]]  # the corner at infinity comes last
        new[end < 0] = new[end < 0][:, [2, 0, 1]]
        tris = np.concatenate([tris[~gone], new])
    return tris[tris[:, 2] >= 0]


def _triangulated(members: pd.DataFrame) -> pd.DataFrame:
    members = members.sort_values("cell_id")
    xy, cells = members[["lon", "lat"]].to_numpy(float), members["cell_id"].to_numpy()
    corners = delaunay(xy)
    columns = {"set_id": np.full(len(corners), members["set_id"].iloc[0])}
    for i in range(3):
        at = corners[:, i]
        columns |= {f"cell{i}": cells[at], f"x{i}": xy[at, 0], f"y{i}": xy[at, 1]}
    return pd.DataFrame(columns)


def _inside_weights(triangles: DataFrame, targets: DataFrame, g: float) -> DataFrame:
    """``set_id, t_cell, shares`` of the targets inside a triangle; on a common edge the first triangle counts."""
    xs, ys = [F.col(f"x{i}") for i in range(3)], [F.col(f"y{i}") for i in range(3)]
    square = lambda c: F.floor(c / g)
    spread = triangles.withColumn("bx", F.explode(F.sequence(square(F.least(*xs)), square(F.greatest(*xs)))))
    spread = spread.withColumn("by", F.explode(F.sequence(square(F.least(*ys)), square(F.greatest(*ys)))))
    met = targets.withColumns({"bx": square(F.col("t_lon")), "by": square(F.col("t_lat"))}).join(spread, ["bx", "by"])
    x, y = F.col("t_lon"), F.col("t_lat")
    area = lambda ax, ay, bx, by, cx, cy: (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    whole = area(xs[0], ys[0], xs[1], ys[1], xs[2], ys[2])
    met = met.withColumns({f"w{i}": area(xs[i - 2], ys[i - 2], xs[i - 1], ys[i - 1], x, y) / whole for i in range(3)})
    met = met.where(F.least("w0", "w1", "w2") >= -1e-9)
    shares = F.array(*(F.struct(F.col(f"cell{i}").alias("cell_id"), F.col(f"w{i}").alias("w")) for i in range(3)))
    return met.groupBy("set_id", "t_cell").agg(F.min_by(shares, F.struct("cell0", "cell1", "cell2")).alias("shares"))


#: Parts in which the targets of a set are handled, for one set may serve every day.
_PARTS = 32


def interpolate_linear(cube: DataFrame, targets: DataFrame, level: int) -> DataFrame:
    """Linear interpolation on the triangulation of the known cells of each (parameter, day)."""
    spark = cube.sparkSession
    folder = run_dir(spark, "interpolation_weights")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    known = cube.where(F.col("value").isNotNull()).groupBy("parameter", "day", "cell_id").agg(F.avg("value").alias("value"))
    known = stored(known, "known")
    prints = [F.bit_xor(F.xxhash64("cell_id", F.lit(i))) for i in range(2)]
    groups = known.groupBy("parameter", "day").agg(F.xxhash64(F.count("*"), *prints).alias("set_id"))
    groups = stored(groups, "groups")
    example = groups.groupBy("set_id").agg(F.min(F.struct("parameter", "day")).alias("e")).select("set_id", "e.parameter", "e.day")
    members = stored(_centres(known.join(example, ["parameter", "day"]).select("set_id", "cell_id"), level), "members")
    # The group function travels with its task, so workers need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    triangles = members.repartition(parts, "set_id").groupBy("set_id").applyInPandas(_triangulated, _TRIANGLES)

    g = max(4 * s2.mean_cell_edge_m(level) / 111_000.0, 1e-6)
    grid = stored(_centres(targets.select("cell_id").distinct(), level, "t_lat", "t_lon").withColumnRenamed("cell_id", "t_cell"), "targets")
    inside = stored(_inside_weights(triangles, grid, g), "inside")
    rest = example.select("set_id").crossJoin(grid).join(inside, ["set_id", "t_cell"], "left_anti")
    nearest = _nearest(members.withColumn("value", F.lit(1.0)), rest.checkpoint(), ["set_id"], g)
    weights = inside.select("set_id", "t_cell", F.inline("shares")).unionByName(nearest.select("set_id", "t_cell", "cell_id", F.col("value").alias("w")))
    weights = stored(weights.withColumn("part", F.pmod(F.xxhash64("t_cell"), F.lit(_PARTS))), "weights")

    shared = groups.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_PARTS - 1).cast("long"))))
    terms = shared.join(weights, ["set_id", "part"]).join(known, ["parameter", "day", "cell_id"])
    return terms.groupBy("parameter", F.col("t_cell").alias("cell_id"), "day").agg(F.sum(F.col("w") * F.col("value")).alias("value"))
