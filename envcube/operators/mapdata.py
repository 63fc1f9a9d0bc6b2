"""Map data products of a result cube: colour ranges, colour indices, extent and pixel layers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcube.functions import s2

#: Default map pixel size in degrees.
PIXEL_DEG = 0.01


def parameter_ranges(cube: DataFrame) -> DataFrame:
    """Min and max of each parameter over all days; a parameter without values gets 0 and 0."""
    agg = cube.groupBy("parameter").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    return agg.select(
        "parameter",
        F.coalesce("lo", F.lit(0.0)).alias("min_value"),
        F.coalesce("hi", F.lit(0.0)).alias("max_value"),
    )


def color_index(cube: DataFrame, ranges: DataFrame) -> DataFrame:
    """Byte colour index of each value on its parameter's range; null for no value or a flat range."""
    j = cube.join(F.broadcast(ranges), "parameter")
    span = F.col("max_value") - F.col("min_value")
    scaled = (F.col("value") - F.col("min_value")) / span * 255
    idx = F.floor(F.least(F.greatest(scaled, F.lit(0.0)), F.lit(255.0))).cast("int")
    return j.select("parameter", "cell_id", "day", F.when(F.col("value").isNotNull() & (span != 0), idx).alias("color"))


def map_extent(cube: DataFrame, level: int) -> DataFrame:
    """Bounds over the corners of all delivered cells and the centre of those bounds."""
    cells = cube.where(F.col("value").isNotNull()).select("cell_id").distinct()
    corners = s2.with_cell_vertex_rows(cells, "cell_id", level)
    b = corners.agg(
        F.max("lat").alias("north"), F.min("lat").alias("south"), F.max("lon").alias("east"), F.min("lon").alias("west")
    )
    return b.select(
        "north", "south", "east", "west",
        ((F.col("north") + F.col("south")) / 2).alias("centre_lat"),
        ((F.col("east") + F.col("west")) / 2).alias("centre_lon"),
    )


def rasterize_cells(cube: DataFrame, level: int, pixel_deg: float = PIXEL_DEG) -> DataFrame:
    """Paint cell values onto a regular pixel grid per (day, parameter).

    The grid origin is the north-west corner of the bounds of all delivered cell
    polygons of that (day, parameter); a pixel takes a cell's value when its centre
    lies inside the cell quad (a pixel at a shared edge goes to the smaller cell id).
    Each cell emits only the pixels of its own envelope, so work is proportional to
    the painted area, never to cells x pixels.
    """
    cells = cube.where(F.col("value").isNotNull()).select("day", "parameter", "cell_id", "value")
    corners = s2.with_cell_vertex_rows(cells.select("cell_id").distinct(), "cell_id", level)
    quads = corners.groupBy("cell_id").agg(F.array_sort(F.collect_list(F.struct("k", "lon", "lat"))).alias("quad"))
    lats = F.transform("quad", lambda p: p["lat"])
    lons = F.transform("quad", lambda p: p["lon"])
    quads = quads.select(
        "cell_id", "quad",
        F.array_min(lons).alias("x0"), F.array_max(lons).alias("x1"),
        F.array_min(lats).alias("y0"), F.array_max(lats).alias("y1"),
    )
    painted = cells.join(quads, "cell_id")
    frame = painted.groupBy("day", "parameter").agg(F.min("x0").alias("west"), F.max("y1").alias("north"))
    p = painted.join(frame, ["day", "parameter"])
    col0 = F.floor((F.col("x0") - F.col("west")) / pixel_deg).cast("int")
    col1 = F.floor((F.col("x1") - F.col("west")) / pixel_deg).cast("int")
    row0 = F.floor((F.col("north") - F.col("y1")) / pixel_deg).cast("int")
    row1 = F.floor((F.col("north") - F.col("y0")) / pixel_deg).cast("int")
    p = p.withColumn("px_col", F.explode(F.sequence(col0, col1))).withColumn("px_row", F.explode(F.sequence(row0, row1)))
    cx = F.col("west") + (F.col("px_col") + 0.5) * pixel_deg
    cy = F.col("north") - (F.col("px_row") + 0.5) * pixel_deg

    def inside(quad, x, y):
        # Convex quad, counter-clockwise corners: the point is left of (or on) every edge.
        tests = []
        for k in range(4):
            a, b = F.element_at(quad, k + 1), F.element_at(quad, (k + 1) % 4 + 1)
            tests.append((b["lon"] - a["lon"]) * (y - a["lat"]) - (b["lat"] - a["lat"]) * (x - a["lon"]) >= 0)
        out = tests[0]
        for t in tests[1:]:
            out = out & t
        return out

    p = p.where(inside(F.col("quad"), cx, cy))
    best = F.min_by(F.struct("cell_id", "value"), "cell_id")
    px = p.groupBy("day", "parameter", "px_row", "px_col").agg(best.alias("b"))
    return px.select("day", "parameter", "px_row", "px_col", F.col("b.cell_id").alias("cell_id"), F.col("b.value").alias("value"))


def grid_dims(west: float, east: float, south: float, north: float, pixel_deg: float = PIXEL_DEG) -> tuple[int, int]:
    """(width, height) in pixels of a frame: extent / pixel size, rounded up."""
    return math.ceil((east - west) / pixel_deg), math.ceil((north - south) / pixel_deg)
