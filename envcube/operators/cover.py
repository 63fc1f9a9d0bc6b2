"""Cell coverings of boxes and regular target grids.

A covering is built top-down: six face cells, then at each level every surviving
cell is exploded into its four children and children whose latitude/longitude
bound misses the box are dropped. Each step is a narrow explode+filter, so the
whole covering is one stage; once the frontier is large it is spread over the
cluster with a single round-robin repartition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcube.functions import s2
from envcube.functions.geo import haversine_m

#: Small widening of a cell's lat/lon bound (radians -> degrees) so rounding never
#: drops a cell whose edge touches the box.
_BOUND_EPS_DEG = math.degrees(2.0**-51)
#: Level after which the covering frontier is spread over all tasks.
_SPREAD_LEVEL = 5


def _bound_meets(face: Column, ci: Column, cj: Column, size: Column) -> Column:
    """Whether the lat/lon bound of cell (face, i, j) of a ``size`` x ``size`` face grid meets
    the row's box ``n, s, e, w``. Corners are bound once, then tested."""
    offsets = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di, dj in [(0, 0), (1, 0), (1, 1), (0, 1)]])
    corners = F.transform(offsets, lambda o: s2.ij_point(face, ci + o["di"], cj + o["dj"], size))
    half = size / 2
    centre = (ci <= half) & (ci + 1 >= half) & (cj <= half) & (cj + 1 >= half)

    def test(cs):
        lats = F.transform(cs, lambda c: c["lat"])
        lons = F.transform(cs, lambda c: c["lon"])
        north_pole = (face == 2) & centre
        south_pole = (face == 5) & centre
        lat_lo = F.when(south_pole, -90.0).otherwise(F.array_min(lats) - _BOUND_EPS_DEG)
        lat_hi = F.when(north_pole, 90.0).otherwise(F.array_max(lats) + _BOUND_EPS_DEG)
        lon_lo, lon_hi = F.array_min(lons) - _BOUND_EPS_DEG, F.array_max(lons) + _BOUND_EPS_DEG
        wraps = (lon_hi - lon_lo) > 180
        pos_lo = F.array_min(F.filter(lons, lambda x: x >= 0))
        neg_hi = F.array_max(F.filter(lons, lambda x: x < 0))
        lon_ok = (
            F.when(north_pole | south_pole, True)
            .when(wraps, (F.col("e") >= pos_lo) | (F.col("w") <= neg_hi))
            .otherwise((lon_lo <= F.col("e")) & (lon_hi >= F.col("w")))
        )
        return ((lat_lo <= F.col("n")) & (lat_hi >= F.col("s"))) & lon_ok

    return s2._let(corners, test)


_QUADRANTS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def cover_boxes(boxes: DataFrame, level: int, partitions: int | None = None) -> DataFrame:
    """All level-``level`` cells whose lat/lon bound meets each row's closed box.

    ``boxes`` has a key column ``key`` and box columns ``n, s, e, w``; the result has
    ``key, cell_id``. There is no cap on the number of cells. Cells travel as integer
    (face, i, j) through the levels (children are (2i+di, 2j+dj)); the Hilbert id is
    computed once, for the final cells.
    """
    spark = boxes.sparkSession
    parts = partitions or max(8, spark.sparkContext.defaultParallelism * 4)
    keep = ["key", "n", "s", "e", "w"]
    cur = boxes.select(
        *keep,
        F.explode(F.sequence(F.lit(0), F.lit(5))).alias("face"),
        F.lit(0).cast("long").alias("i"),
        F.lit(0).cast("long").alias("j"),
    )
    quads = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di, dj in _QUADRANTS])
    # The level step is built once as column objects and reused at every level (the
    # face grid size is a column), so planning cost does not grow with the bound test.
    split = F.explode(quads).alias("q")
    children = [(F.col("i") * 2 + F.col("q.di")).alias("i"), (F.col("j") * 2 + F.col("q.dj")).alias("j")]
    meets = _bound_meets(F.col("face"), F.col("i"), F.col("j"), F.col("size"))
    for lvl in range(1, level + 1):
        cur = cur.select(*keep, "face", "i", "j", split)
        cur = cur.select(*keep, "face", *children, F.lit(float(1 << lvl)).alias("size"))
        cur = cur.where(meets).drop("size")
        if lvl == min(level, _SPREAD_LEVEL):
            cur = cur.repartition(parts)
    out = s2.with_cell_id_from_ij(cur, "face", "i", "j", level)
    return out.select("key", "cell_id")


def cover_box(spark, north: float, south: float, east: float, west: float, level: int) -> DataFrame:
    """Cells of one level meeting one closed box."""
    box = spark.createDataFrame([("box", north, south, east, west)], "key string, n double, s double, e double, w double")
    return cover_boxes(box, level).select("cell_id")


def grid_shape(north: float, south: float, east: float, west: float, level: int) -> tuple[int, int]:
    """(rows, cols) of the target lattice: box sides divided by the mean cell edge, rounded up."""
    edge = s2.mean_cell_edge_m(level)
    lat_side = haversine_m(south, east, north, east)
    lon_side = haversine_m(north, west, north, east)
    return math.ceil(lat_side / edge), math.ceil(lon_side / edge)


def target_grid(box_row: DataFrame, level: int) -> DataFrame:
    """Distinct level-``level`` cells of the box lattice whose centre lies in the closed box.

    ``box_row`` holds one row with ``north, south, east, west``; the lattice is built
    with ``sequence`` on the executors (rows x cols points, the grid itself).
    """
    edge = s2.mean_cell_edge_m(level)
    r = 6_371_000.0

    def hav(lat1, lon1, lat2, lon2):
        p1, p2 = F.radians(lat1), F.radians(lat2)
        dp, dl = p2 - p1, F.radians(lon2 - lon1)
        a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
        return 2 * r * F.atan2(F.sqrt(a), F.sqrt(1 - a))

    n, s_, e, w = F.col("north"), F.col("south"), F.col("east"), F.col("west")
    b = box_row.where(n.isNotNull()).select(
        "north", "south", "east", "west",
        F.ceil(hav(s_, e, n, e) / edge).cast("int").alias("rows"),
        F.ceil(hav(n, w, n, e) / edge).cast("int").alias("cols"),
    )

    def linspace(lo, hi, count, idx):
        step = (hi - lo) / F.greatest(count - 1, F.lit(1))
        return F.when(idx == 0, lo).when(idx == count - 1, hi).otherwise(lo + idx * step)

    b = b.withColumn("i", F.explode(F.sequence(F.lit(0), F.greatest(F.col("rows"), F.lit(1)) - 1)))
    b = b.withColumn("j", F.explode(F.sequence(F.lit(0), F.greatest(F.col("cols"), F.lit(1)) - 1)))
    pts = b.select(
        "north", "south", "east", "west",
        linspace(s_, n, F.col("rows"), F.col("i")).alias("lat"),
        linspace(w, e, F.col("cols"), F.col("j")).alias("lon"),
    )
    cells = s2.with_cell_id(pts, "lat", "lon", level).select("north", "south", "east", "west", "cell_id").distinct()
    cells = s2.with_cell_center(cells, "cell_id", level, "clat", "clon")
    inside = F.col("clat").between(F.col("south"), F.col("north")) & F.col("clon").between(F.col("west"), F.col("east"))
    return cells.where(inside).select("cell_id")
