"""Station dimension: box selection, cell assignment, activity and the directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcube.functions import s2
from envcube.functions.common import f32, in_box_f32
from envcube.operators.cover import cover_boxes
from envcube.plans.request import Box


def stations_in_box(stations: DataFrame, box: Box) -> DataFrame:
    """Stations whose float32-rounded coordinates lie in the closed box (edges included)."""
    return stations.where(in_box_f32("latitude", "longitude", box.north, box.south, box.east, box.west)).select(
        "station_id", f32("latitude").alias("lat"), f32("longitude").alias("lon")
    )


def with_point_cell(df: DataFrame, lat: str, lon: str, level: int, out: str = "cell_id") -> DataFrame:
    """Cell of a point after rounding its coordinates to 32-bit float."""
    df = df.withColumns({"__lat32": f32(lat).cast("double"), "__lon32": f32(lon).cast("double")})
    return s2.with_cell_id(df, "__lat32", "__lon32", level, out).drop("__lat32", "__lon32")


def station_cells(stations: DataFrame, box: Box, level: int) -> DataFrame:
    """``station_id, lat, lon, cell_id`` of stations in the box, coordinates as float32."""
    return with_point_cell(stations_in_box(stations, box), "lat", "lon", level)


#: Level of the cells through which points and many boxes find each other.
MEETING_LEVEL = 5


def stations_in_boxes(stations: DataFrame, boxes: DataFrame, level: int) -> DataFrame:
    """``key, station_id, cell_id`` of each station in each closed box (key, n, s, e, w) that holds it.

    A station is compared only with boxes that meet its own coarse cell, so any number of boxes
    takes one equality join.
    """
    placed = stations.select("station_id", f32("latitude").alias("lat"), f32("longitude").alias("lon")).dropna()
    placed = with_point_cell(with_point_cell(placed, "lat", "lon", level), "lat", "lon", MEETING_LEVEL, "near")
    near = cover_boxes(boxes, MEETING_LEVEL).withColumnRenamed("cell_id", "near").join(boxes, "key")
    inside = F.col("lat").between(f32("s"), f32("n")) & F.col("lon").between(f32("w"), f32("e"))
    return placed.join(near, "near").where(inside).select("key", "station_id", "cell_id")


def assign_cells(stations: DataFrame, level: int) -> DataFrame:
    """Cell id and token of every station with both coordinates."""
    st = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    st = with_point_cell(st.select("station_id", "latitude", "longitude"), "latitude", "longitude", level)
    return st.select("station_id", "cell_id", s2.token("cell_id").alias("token"))


def cell_centres(cells: DataFrame, level: int) -> DataFrame:
    """Centre lat/lon of each distinct cell of ``cells.cell_id``."""
    distinct = cells.select("cell_id").where(F.col("cell_id").isNotNull()).distinct()
    return s2.with_cell_center(distinct, "cell_id", level, "lat", "lon")


def cell_vertices(cells: DataFrame, level: int) -> DataFrame:
    """Four corners per distinct cell: ``cell_id, k, lon, lat`` in S2 vertex order."""
    distinct = cells.select("cell_id").where(F.col("cell_id").isNotNull()).distinct()
    return s2.with_cell_vertex_rows(distinct, "cell_id", level).select("cell_id", "k", "lon", "lat")


def cell_polygons_wkt(cells: DataFrame, level: int) -> DataFrame:
    """``cell_id, token, wkt`` polygon per distinct cell, for vector output."""
    corners = cell_vertices(cells, level)
    ring = F.array_sort(F.collect_list(F.struct("k", "lon", "lat")))
    poly = corners.groupBy("cell_id").agg(ring.alias("v"))
    return poly.select("cell_id", s2.token("cell_id").alias("token"), s2.vertices_wkt("v").alias("wkt"))


def cell_grid(cells: DataFrame, level: int) -> DataFrame:
    """``cell_id, token, lat, lon, wkt`` of each distinct cell: centre and polygon, for vector output."""
    return cell_polygons_wkt(cells, level).join(cell_centres(cells, level), "cell_id").select("cell_id", "token", "lat", "lon", "wkt")


def sample_dates(date_from: str, date_to: str, n: int = 200) -> list[dt.date]:
    """``n`` evenly spaced days of a closed period: from + round(k * span / (n - 1))."""
    d0, d1 = dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to)
    span = (d1 - d0).days
    if n == 1:
        return [d0]
    return sorted({d0 + dt.timedelta(days=round(k * span / (n - 1))) for k in range(n)})


def active_stations(stations: DataFrame, date_from: str, date_to: str, n: int = 200) -> DataFrame:
    """Stations active on any of ``n`` evenly spaced days of the period.

    Active on d: ``start_date <= d`` and (no end date or ``d <= end_date``). The few
    sample days are a literal array, so the test is one JVM-side ``exists`` per row.
    """
    days = F.array(*[F.lit(d) for d in sample_dates(date_from, date_to, n)])
    active = F.exists(
        days,
        lambda d: (F.col("start_date") <= d) & (F.col("end_date").isNull() | (d <= F.col("end_date"))),
    )
    return stations.where(active).select("station_id", "latitude", "longitude")


def station_directory(stations: DataFrame) -> DataFrame:
    """Distinct stations with coordinates; code = trimmed station_code as a whole number, else 0."""
    code = F.coalesce(F.trim(F.col("station_code")).try_cast("long"), F.lit(0).cast("long"))
    return (
        stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("station_id", code.alias("code"), "name", "latitude", "longitude")
        .dropDuplicates()
    )
