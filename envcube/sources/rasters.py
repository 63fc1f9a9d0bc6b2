"""Raster tiles: pixel centres from affine transforms, reprojection and per-cell means.

Pixels are a long table (tile, band, row, col, value) joined to the small tile
table; all per-cell work is a partial+final aggregate, and the expansion over
request days happens only after aggregation, on the (small) per-cell result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcube.functions.common import in_box_f32
from envcube.functions.geo import with_laea_to_wgs84, with_wgs84_to_laea
from envcube.operators.joins import bounded_broadcast
from envcube.plans.request import Box, Request
from envcube.sources.stations import with_point_cell

WGS84 = 4326
LAEA_EUROPE = 3035
ENV_ZONE_LABEL = "value"
CONDUCTIVITY_LABEL = "Hydraulic conductivity [m/d]"


def raster_pixel_centres(tiles: DataFrame, pixels: DataFrame) -> DataFrame:
    """Pixel centre (x, y) in the tile's units; nodata pixels and unknown tiles drop."""
    t = bounded_broadcast(tiles)
    p = pixels.join(t, "tile_id")
    r, c = F.col("pixel_row") + 0.5, F.col("pixel_col") + 0.5
    x = F.col("x_origin") + c * F.col("x_step") + r * F.col("x_skew")
    y = F.col("y_origin") + c * F.col("y_skew") + r * F.col("y_step")
    keep = F.col("nodata").isNull() | (F.col("value") != F.col("nodata"))
    return p.where(keep).select(
        "tile_id", "band", "pixel_row", "pixel_col", x.alias("x"), y.alias("y"), "value", "layer", "epsg",
        "census_from", "census_to",
    )


def reproject_pixel_centres(tiles: DataFrame, pixels: DataFrame) -> DataFrame:
    """Centres of LAEA Europe (EPSG:3035) pixels as WGS84 lon/lat degrees."""
    c = raster_pixel_centres(tiles.where(F.col("epsg") == LAEA_EUROPE), pixels)
    c = with_laea_to_wgs84(c, "x", "y", "lon", "lat")
    return c.select("tile_id", "band", "pixel_row", "pixel_col", "lon", "lat")


#: Metres a degree of latitude has at least, and how much the projection may stretch a tile.
_SHORTEST_DEGREE_M = 110_500
_STRETCH = 1.2


def _tile_reach() -> tuple[Column, Column, Column]:
    """Middle (x, y) of a tile in its own units, and the distance from there to its farthest corner."""
    across, down = F.col("width") / 2, F.col("height") / 2
    x = F.col("x_origin") + across * F.col("x_step") + down * F.col("x_skew")
    y = F.col("y_origin") + across * F.col("y_skew") + down * F.col("y_step")
    dx = across * F.abs("x_step") + down * F.abs("x_skew")
    dy = across * F.abs("y_skew") + down * F.abs("y_step")
    return x, y, F.sqrt(dx * dx + dy * dy)


def _tiles_near(tiles: DataFrame, box: Box) -> DataFrame:
    """Tiles of one projection without those that surely miss the box, so that their pixels are never placed.

    A tile counts as the circle around it, a little widened; pixels are tested one by one later.
    """
    x, y, reach = _tile_reach()
    placed = tiles.withColumns({"__x": x, "__y": y, "__reach": reach})
    metres = with_laea_to_wgs84(placed, "__x", "__y", "__lon", "__lat")
    in_metres = F.col("epsg") == LAEA_EUROPE
    lat = F.when(in_metres, F.col("__lat")).otherwise(F.col("__y"))
    lon = F.when(in_metres, F.col("__lon")).otherwise(F.col("__x"))
    up = F.when(in_metres, F.col("__reach") * _STRETCH / _SHORTEST_DEGREE_M).otherwise(F.col("__reach")) + 1e-3
    farthest = F.abs(lat) + up
    aside = F.when(in_metres, up / F.cos(F.radians(F.least(farthest, F.lit(89.0))))).otherwise(up)
    near = lat.between(box.south - up, box.north + up) & lon.between(box.west - aside, box.east + aside)
    # Around a pole and across the date line, degrees of longitude tell nothing.
    unsure = in_metres & ((farthest >= 89) | (F.abs(lon) + aside >= 180))
    return metres.where(near | unsure).select(*tiles.columns)


def _degree_points(tiles: DataFrame, pixels: DataFrame, box: Box) -> DataFrame:
    """Pixel centres of the degree tiles near a box as lon/lat, with layer, band and value."""
    c = raster_pixel_centres(_tiles_near(tiles.where(F.col("epsg") == WGS84), box), pixels)
    return c.withColumnsRenamed({"x": "lon", "y": "lat"})


def _cells_in_box(points: DataFrame, req: Request) -> DataFrame:
    b = req.box
    pts = points.where(in_box_f32("lat", "lon", b.north, b.south, b.east, b.west))
    return with_point_cell(pts, "lat", "lon", req.level)


def _over_days(per_cell: DataFrame, req: Request) -> DataFrame:
    days = F.sequence(F.lit(req.day_from), F.lit(req.day_to), F.expr("interval 1 day"))
    return per_cell.withColumn("day", F.explode(days)).select("parameter", "cell_id", "day", "value")


def normalize_land_cover(tiles: DataFrame, pixels: DataFrame, req: Request) -> DataFrame:
    """Mean band values per cell from the land-cover census valid for the request start year."""
    year = req.day_from.year
    lc = tiles.where(
        (F.col("layer") == "land_cover") & (F.col("census_to") >= year) & (F.col("census_from") < year)
    )
    pts = _cells_in_box(_degree_points(lc, pixels, req.box), req)
    per_cell = pts.groupBy(F.concat(F.lit("band_"), F.col("band").cast("string")).alias("parameter"), "cell_id").agg(
        F.avg("value").alias("value")
    )
    return _over_days(per_cell, req)


def expand_census_to_days(tiles: DataFrame, req: Request) -> DataFrame:
    """Land-cover tiles with census years, expanded to the request days inside their census."""
    lc = tiles.where(
        (F.col("layer") == "land_cover") & F.col("census_from").isNotNull() & F.col("census_to").isNotNull()
    )
    start = F.greatest(F.lit(req.day_from), F.make_date(F.col("census_from"), F.lit(1), F.lit(1)))
    end = F.least(F.lit(req.day_to), F.make_date(F.col("census_to"), F.lit(12), F.lit(31)))
    lc = lc.where(start <= end)
    return lc.select("tile_id", F.explode(F.sequence(start, end, F.expr("interval 1 day"))).alias("day"))


def normalize_raster_layer(tiles: DataFrame, pixels: DataFrame, req: Request, layer: str) -> DataFrame:
    """Mean of a degree-gridded layer per cell, repeated over the request days."""
    pts = _cells_in_box(_degree_points(tiles.where(F.col("layer") == layer), pixels, req.box), req)
    per_cell = pts.groupBy(F.lit(layer).alias("parameter"), "cell_id").agg(F.avg("value").alias("value"))
    return _over_days(per_cell, req)


def _metre_points(tiles: DataFrame, pixels: DataFrame, layer: str, box: Box | None = None) -> DataFrame:
    """Pixel centres of a metre-projected layer as lon/lat, with band and value; with a box, of the tiles near it."""
    own = tiles.where((F.col("layer") == layer) & (F.col("epsg") == LAEA_EUROPE))
    c = raster_pixel_centres(_tiles_near(own, box) if box else own, pixels)
    return with_laea_to_wgs84(c, "x", "y", "lon", "lat")


def normalize_conductivity(tiles: DataFrame, pixels: DataFrame, req: Request) -> DataFrame:
    """Mean hydraulic conductivity per cell, repeated over the request days."""
    valid = pixels.where((F.col("band") == 1) & ~F.isnan("value"))
    pts = _cells_in_box(_metre_points(tiles, valid, "conductivity", req.box), req)
    per_cell = pts.groupBy(F.lit(CONDUCTIVITY_LABEL).alias("parameter"), "cell_id").agg(F.avg("value").alias("value"))
    return _over_days(per_cell, req)


def normalize_env_zones(tiles: DataFrame, pixels: DataFrame, req: Request) -> DataFrame:
    """Environmental zone per cell: cell mean rounded half-to-even, repeated over the request days."""
    pts = _cells_in_box(_metre_points(tiles, pixels, "env_zones", req.box), req)
    per_cell = pts.groupBy(F.lit(ENV_ZONE_LABEL).alias("parameter"), "cell_id").agg(
        F.bround(F.avg("value"), 0).alias("value")
    )
    return _over_days(per_cell, req)


def env_zone_mode_per_cell(tiles: DataFrame, pixels: DataFrame, level: int) -> DataFrame:
    """Most frequent zone code per cell over the whole layer (ties: smallest), with the pixel count."""
    pts = with_point_cell(_metre_points(tiles, pixels, "env_zones"), "lat", "lon", level)
    return pts.groupBy("cell_id").agg(F.mode("value", True).alias("zone"), F.count("*").alias("n_pixels"))


def downsample_pixels(pixels: DataFrame, k: int) -> DataFrame:
    """Every ``k``-th pixel row and column of each tile (preview layers)."""
    return pixels.where((F.col("pixel_row") % k == 0) & (F.col("pixel_col") % k == 0))


#: Target pixels on each side of the blocks that are matched with tiles first.
_BLOCK = 32
#: No degree of latitude or longitude is longer (metres).
_DEGREE_M = 111_700


def _raster_size(box: Box, step: float) -> tuple[int, int]:
    """Rows and columns of a degree raster whose pixels have their centre in the box."""

    def count(side: float) -> int:
        n = math.floor(side / step + 0.5)
        return n - 1 if (n - 0.5) * step > side else n

    return count(box.north - box.south), count(box.east - box.west)


def _blocks_on_tiles(tiles: DataFrame, box: Box, step: float) -> DataFrame:
    """Every block of target pixels (block_row, block_col) with each tile that it may touch.

    Blocks and tiles meet in squares as wide as the largest tile and a block together. A block reaches
    no farther from its centre than its own height, so no tile is missed.
    """
    rows, cols = (math.ceil(n / _BLOCK) for n in _raster_size(box, step))
    reach = _BLOCK * step * _DEGREE_M
    corners = [(F.col("width") * c, F.col("height") * r) for c in (0, 1) for r in (0, 1)]
    xs = [F.col("x_origin") + c * F.col("x_step") + r * F.col("x_skew") for c, r in corners]
    ys = [F.col("y_origin") + c * F.col("y_skew") + r * F.col("y_step") for c, r in corners]
    ends = {"x0": F.least(*xs), "x1": F.greatest(*xs), "y0": F.least(*ys), "y1": F.greatest(*ys)}
    tiles = tiles.withColumns({c: e + (reach if c[1] == "1" else -reach) for c, e in ends.items()})
    side = tiles.agg(F.max(F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")))).first()[0] or 1.0
    square = lambda c: F.floor(F.col(c) / side)
    spread = tiles.withColumn("sx", F.explode(F.sequence(square("x0"), square("x1"))))
    spread = spread.withColumn("sy", F.explode(F.sequence(square("y0"), square("y1"))))
    blocks = tiles.sparkSession.range(rows * cols).select(
        F.floor(F.col("id") / max(cols, 1)).cast("int").alias("block_row"), (F.col("id") % max(cols, 1)).cast("int").alias("block_col")
    )
    middle = lambda c: (F.col(c) + 0.5) * _BLOCK * step
    blocks = blocks.withColumns({"lat": box.north - middle("block_row"), "lon": box.west + middle("block_col")})
    blocks = with_wgs84_to_laea(blocks, "lon", "lat").drop("lat", "lon").withColumns({"sx": square("x"), "sy": square("y")})
    near = F.col("x").between(F.col("x0"), F.col("x1")) & F.col("y").between(F.col("y0"), F.col("y1"))
    return blocks.join(spread, ["sx", "sy"]).where(near).drop("x", "y", "x0", "x1", "y0", "y1", "sx", "sy")


def _source_pixels(tiles: DataFrame, box: Box, step: float) -> DataFrame:
    """Target pixels (row, col, lat, lon) with the tile_id, pixel_row and pixel_col that hold their centre."""
    rows, cols = _raster_size(box, step)
    within = F.sequence(F.lit(0), F.lit(_BLOCK - 1))
    at = _blocks_on_tiles(tiles, box, step).withColumn("row", F.explode(within)).withColumn("col", F.explode(within))
    at = at.withColumns({"row": F.col("block_row") * _BLOCK + F.col("row"), "col": F.col("block_col") * _BLOCK + F.col("col")})
    at = at.where((F.col("row") < rows) & (F.col("col") < cols))
    at = at.withColumns({"lat": box.north - (F.col("row") + 0.5) * step, "lon": box.west + (F.col("col") + 0.5) * step})
    at = with_wgs84_to_laea(at, "lon", "lat")
    dx, dy = F.col("x") - F.col("x_origin"), F.col("y") - F.col("y_origin")
    area = F.col("x_step") * F.col("y_step") - F.col("x_skew") * F.col("y_skew")
    across, down = (dx * F.col("y_step") - dy * F.col("x_skew")) / area, (dy * F.col("x_step") - dx * F.col("y_skew")) / area
    at = at.withColumns({"pixel_row": F.floor(down).cast("int"), "pixel_col": F.floor(across).cast("int")})
    inside = F.col("pixel_row").between(0, F.col("height") - 1) & F.col("pixel_col").between(0, F.col("width") - 1)
    return at.where(inside).select("row", "col", "lat", "lon", "tile_id", "pixel_row", "pixel_col", "nodata")


def warp_to_degrees(tiles: DataFrame, pixels: DataFrame, layer: str, box: Box, step: float) -> DataFrame:
    """A metre-projected layer as a regular degree raster: each pixel takes the source value at its centre.

    Rows and columns count from the box's north-west corner. The work runs backwards, from the target
    pixels near a tile to the one source pixel that each of them needs. Pixels of tiles outside the box are
    dropped where they are read. Where tiles overlap, the lowest tile id with a value counts;
    missing values give no row.
    """
    own = tiles.where((F.col("layer") == layer) & (F.col("epsg") == LAEA_EUROPE))
    met = _blocks_on_tiles(own, box, step).select("tile_id").distinct()
    source = pixels.where((F.col("band") == 1) & ~F.isnan("value")).join(met, "tile_id", "left_semi")
    found = _source_pixels(own, box, step).join(source, ["tile_id", "pixel_row", "pixel_col"])
    found = found.where(F.col("nodata").isNull() | (F.col("value") != F.col("nodata")))
    return found.groupBy("row", "col", "lat", "lon").agg(F.min_by("value", "tile_id").alias("value"))
