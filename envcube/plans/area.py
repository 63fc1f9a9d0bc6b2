"""Answering an area request end to end.

prune sources -> normalise each surviving source -> per-source (parameter, cell, day)
means -> combine (or keep apart) -> optional gap fill and interpolation -> sinks.
The whole chain is one lazy plan per source unioned together; a source whose
normaliser fails is reported in the metadata table instead of silently missing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envcube.operators import combine, fill, interpolate
from envcube.operators.cover import target_grid
from envcube.plans import catalog as cat
from envcube.plans.registry import LONG, Reader, SourceRegistry
from envcube.plans.request import Box, Request
from envcube.sources import farm, rasters, reanalysis
from envcube.sources import station_readings as sr
from envcube.sources import water_quality as wq
from envcube.sources.tables import Tables


def _station(fn) -> Reader:
    return lambda t, req: fn(t.readings, t.stations, req)


def _water(fn) -> Reader:
    return lambda t, req: fn(t.water_samples, t.code_map, req)


def _raster_layer(layer: str) -> Reader:
    def run(t: Tables, req: Request) -> DataFrame:
        return rasters.normalize_raster_layer(t.tiles, t.pixels, req, layer)

    return run


#: Normaliser of every catalog source that lands cell-keyed data.
NORMALISERS: dict[str, Reader] = {
    "climate_daily": _station(sr.normalize_climate_daily),
    "alpine_daily": _station(sr.normalize_alpine_daily),
    "synop_daily": _station(sr.normalize_synop_daily),
    "rain_daily": _station(sr.normalize_rain_daily),
    "gw_level": _station(sr.normalize_gw_level),
    "meteo_cz": lambda t, req: sr.normalize_meteo_cz(t.readings, t.station_periods, req),
    "reanalysis_hourly": lambda t, req: reanalysis.normalize_reanalysis(t.reanalysis, req),
    "fr_gw_quality": _water(wq.normalize_fr_gw_quality),
    "fr_sw_quality": _water(wq.normalize_fr_sw_quality),
    "pl_gw_quality": _water(wq.normalize_pl_gw_quality),
    "ua_sw_quality": _water(wq.normalize_ua_sw_quality),
    "land_cover": lambda t, req: rasters.normalize_land_cover(t.tiles, t.pixels, req),
    "depth_grid": _raster_layer("depth_grid"),
    "conductivity": lambda t, req: rasters.normalize_conductivity(t.tiles, t.pixels, req),
    "env_zones": lambda t, req: rasters.normalize_env_zones(t.tiles, t.pixels, req),
    "farm_indicators": lambda t, req: farm.normalize_farm_indicators(t.farm_plots, t.code_map, req),
}

#: Sources whose outputs carry code_map labels, so requested factors select parameters.
_LABELLED = {"climate_daily", "alpine_daily", "synop_daily", "rain_daily", "gw_level", "meteo_cz"}

#: Sources whose normalisers read the long station ``readings`` table.
READING_SOURCES = ("climate_daily", "alpine_daily", "synop_daily", "rain_daily", "gw_level", "meteo_cz")

#: Catalog sources without a cell-keyed normaliser and why.
NOT_CELL_KEYED = {
    "hydrometry": "gauges carry no coordinates",
}


def request_box(spark: SparkSession, countries: DataFrame, req: Request) -> Box:
    """The request's box: its own, or the union box of its countries (one small aggregate row)."""
    if not req.countries:
        return req.box
    row = cat.country_request_box(countries, req.countries).first()
    if row is None or row["north"] is None:
        raise ValueError("none of the requested countries has a usable box")
    return Box(row["north"], row["south"], row["east"], row["west"])


def stage_readings(t: Tables, req: Request, kept: list[str], path: str) -> Tables:
    """Scan ``readings`` once for all kept station networks of a request.

    The rows of those networks inside the request period are written under ``path``,
    partitioned by source; the returned tables read them from there, so each network's
    normaliser reads only its own partition instead of scanning the whole landing table
    again. Every station normaliser applies the same period filter, so the results are
    unchanged.
    """
    sources = [s for s in kept if s in READING_SOURCES]
    if len(sources) < 2:
        return t
    r = sr.readings_in_period(t.readings, req).drop("day").where(F.col("source").isin(sources))
    r.write.mode("overwrite").partitionBy("source").parquet(path)
    staged = Tables(t.spark, t.base)
    staged.readings = t.spark.read.parquet(path).select(*sr.READING_COLUMNS)
    return staged


def per_source_results(
    t: Tables, req: Request, kept: list[str], added: SourceRegistry | None = None
) -> tuple[DataFrame | None, dict[str, str]]:
    """Union of the long results of the kept sources, and the status of each source."""
    status: dict[str, str] = {}
    parts = []
    for source in kept:
        fn = added.reader(source) if added and source in added else NORMALISERS.get(source)
        if fn is None:
            status[source] = NOT_CELL_KEYED.get(source, "no normaliser")
            continue
        df = fn(t, req).select("parameter", "cell_id", "day", "value").withColumn("source", F.lit(source))
        if source in _LABELLED:
            labels = t.code_map.where((F.col("source") == source) & F.col("factor").isin(list(req.factors)))
            df = df.join(labels.select(F.col("label").alias("parameter")).distinct(), "parameter", "left_semi")
        parts.append(df.select(*LONG))
        status[source] = "planned"
    if not parts:
        return None, status
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, status


def area_request_cube(
    spark: SparkSession, base: str, req: Request, out_dir: str, added: SourceRegistry | None = None
) -> DataFrame:
    """Answer a request: write the long cube (Parquet, partitioned by parameter) and metadata JSON.

    Sources in ``added`` take part like those of the catalog. Returns the combined cube read back
    from storage.
    """
    t, added = Tables(spark, base), added or SourceRegistry()
    box = request_box(spark, t.countries, req)
    req = req.with_(box=box)
    kept_df = cat.prune_sources(added.extended(t.catalog), req)
    # The kept list is at most the catalog size (a few dozen sources).
    kept = [r.source for r in kept_df.select("source").collect()]
    t = stage_readings(t, req, kept, f"{out_dir}/readings")
    per_source, status = per_source_results(t, req, kept, added)
    if per_source is None:
        per_source = spark.createDataFrame([], "source string, parameter string, cell_id bigint, day date, value double")
    per_source_path = f"{out_dir}/per_source"
    per_source.write.mode("overwrite").partitionBy("source").parquet(per_source_path)
    stored = spark.read.parquet(per_source_path).select(*LONG)
    cube = combine.tag_sources_separate(stored) if req.separate else combine.combine_sources(stored)
    cube_path = f"{out_dir}/cube"
    cube.write.mode("overwrite").partitionBy("parameter").parquet(cube_path)
    meta = cat.source_metadata(stored, kept_df, req.level)
    status_df = spark.createDataFrame(list(status.items()) or [("", "")], "source string, plan string")
    meta = meta.join(status_df, "source", "left")
    meta.write.mode("overwrite").json(f"{out_dir}/metadata")
    request_json = json.dumps({"box": box.__dict__, "from": req.date_from, "to": req.date_to, "level": req.level,
                               "factors": list(req.factors), "separate": req.separate})
    spark.createDataFrame([request_json], "string").write.mode("overwrite").text(f"{out_dir}/request")
    return spark.read.parquet(cube_path).select("parameter", "cell_id", "day", "value")


def station_request(t: Tables, req: Request, added: SourceRegistry, out_dir: str) -> DataFrame:
    """Combined cube of the station readings and of the added sources that the request meets.

    The rows of each source and the metadata (one JSON row per source) are written under ``out_dir``.
    """
    # A row for each source, so few that they pass through the driver.
    served = [r.source for r in cat.prune_sources(added.extended(t.catalog), req).select("source").collect() if r.source in added]
    per_source = sr.station_cell_day_mean(t.readings, t.stations, t.code_map, req).select(*LONG)
    for source in served:
        own = added.reader(source)(t, req).withColumn("source", F.lit(source))
        per_source = per_source.unionByName(own.select(*LONG))
    per_source.write.parquet(f"{out_dir}/per_source")
    stored = t.spark.read.schema(per_source.schema).parquet(f"{out_dir}/per_source")
    listed = stored.select("source").union(t.spark.createDataFrame([(s,) for s in served], "source string")).distinct()
    cat.source_metadata(stored, listed, req.level).write.json(f"{out_dir}/metadata")
    return combine.combine_sources(stored)


def area_request_interpolated(spark: SparkSession, base: str, req: Request, out_dir: str, method: str = "nearest") -> DataFrame:
    """Area request whose combined cube is gap-filled per cell and interpolated onto the box grid."""
    cube = area_request_cube(spark, base, req, out_dir)
    t = Tables(spark, base)
    box = request_box(spark, t.countries, req)
    box_row = spark.createDataFrame([(box.north, box.south, box.east, box.west)], "north double, south double, east double, west double")
    targets = target_grid(box_row, req.level)
    filled = fill.ordered_fill_per_cell(cube)
    if method == "linear":
        out = interpolate.interpolate_linear(filled, targets, req.level)
    else:
        out = interpolate.interpolate_nearest(filled, targets, req.level)
    path = f"{out_dir}/interpolated"
    out.write.mode("overwrite").partitionBy("parameter").parquet(path)
    return spark.read.parquet(path).select("parameter", "cell_id", "day", "value")
