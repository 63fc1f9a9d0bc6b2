"""Packaged jobs: each answers one standard request over a folder of landing tables.

Every job has the signature ``job(spark, base) -> DataFrame`` where ``base`` is the
folder holding ``<table>.parquet``. They are thin compositions of the library
functions with a preset request from :mod:`envcube.plans.request`; callers that
need another area, period or level call the library functions directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envcube.operators import combine, cover, fill, ingest, interpolate, mapdata, quality, reshape, wide
from envcube.plans import area, catalog, registry, storage, store, weather
from envcube.plans import request as rq
from envcube.sources import farm, html, hydrometry, rasters, reanalysis, surveys
from envcube.sources import station_readings as sr
from envcube.sources import stations as st
from envcube.sources import water_quality as wq
from envcube.sources.tables import Tables, table_path
from envcube.streaming import hydro as hydro_stream
from envcube.streaming import readings as readings_stream

#: Level used by the cell-geometry jobs over the station table.
STATION_CELL_LEVEL = 10
#: Level of the whole-layer zone map.
ZONE_LEVEL = 8
#: Pixel size of warped layers in degrees.
WARP_STEP = 0.02
#: Degree-gridded layer served by the generic raster job.
RASTER_LAYER = "depth_grid"


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


# --- station dimension and cell geometry -------------------------------------------


def stations_in_box(spark: SparkSession, base: str) -> DataFrame:
    return st.stations_in_box(_t(spark, base).stations, rq.STATIONS.box)


def s2_cell_assign(spark: SparkSession, base: str) -> DataFrame:
    return st.assign_cells(_t(spark, base).stations, STATION_CELL_LEVEL)


def s2_cell_centre(spark: SparkSession, base: str) -> DataFrame:
    cells = st.assign_cells(_t(spark, base).stations, STATION_CELL_LEVEL)
    return st.cell_centres(cells, STATION_CELL_LEVEL)


def s2_cell_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Corners of every station cell; the cells' polygons are written to a vector table."""
    cells = st.assign_cells(_t(spark, base).stations, STATION_CELL_LEVEL)
    st.cell_polygons_wkt(cells, STATION_CELL_LEVEL).write.parquet(storage.run_dir(spark, "station_cell_polygons"))
    return st.cell_vertices(cells, STATION_CELL_LEVEL)


def export_request_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every cell that meets the box of the area countries, written as polygons and read back."""
    path = storage.run_dir(spark, "request_grid")
    st.cell_grid(catalog.country_cells(_t(spark, base).countries, rq.AREA_COUNTRIES, COVER_LEVEL), COVER_LEVEL).write.parquet(path)
    return spark.read.parquet(path)


def active_stations(spark: SparkSession, base: str) -> DataFrame:
    return st.active_stations(_t(spark, base).stations, rq.STATIONS.date_from, rq.STATIONS.date_to, 200)


def station_directory(spark: SparkSession, base: str) -> DataFrame:
    return st.station_directory(_t(spark, base).stations)


# --- station readings ---------------------------------------------------------------


def station_cell_day_mean(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sr.station_cell_day_mean(t.readings, t.stations, t.code_map, rq.STATIONS)


def combine_sources(spark: SparkSession, base: str) -> DataFrame:
    return combine.combine_sources(station_cell_day_mean(spark, base))


def tag_sources_separate(spark: SparkSession, base: str) -> DataFrame:
    return combine.tag_sources_separate(station_cell_day_mean(spark, base))


def monthly_cell_stats(spark: SparkSession, base: str) -> DataFrame:
    return combine.monthly_cell_stats(station_cell_day_mean(spark, base))


def monthly_stats_daily(spark: SparkSession, base: str) -> DataFrame:
    """Monthly minimum, mean and maximum of the combined station cube on each request day.

    Daily means are taken over the request widened by a month on each side, so the
    months the request starts and ends in are summarised whole.
    """
    t = _t(spark, base)
    lo, hi = reshape.buffered_period(rq.MONTHLY)
    wide = rq.MONTHLY.with_(date_from=lo.isoformat(), date_to=hi.isoformat())
    cube = combine.combine_sources(sr.station_cell_day_mean(t.readings, t.stations, t.code_map, wide))
    return reshape.monthly_stats_daily(cube, rq.MONTHLY)


def normalize_climate_daily(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sr.normalize_climate_daily(t.readings, t.stations, rq.STATIONS)


def normalize_alpine_daily(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sr.normalize_alpine_daily(t.readings, t.stations, rq.STATIONS)


def normalize_synop_daily(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sr.normalize_synop_daily(t.readings, t.stations, rq.STATIONS)


def normalize_rain_daily(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sr.normalize_rain_daily(t.readings, t.stations, rq.STATIONS)


def normalize_gw_level(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sr.normalize_gw_level(t.readings, t.stations, rq.STATIONS)


def validity_join_readings(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sr.validity_join_readings(t.readings, t.station_periods)


def normalize_meteo_cz(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sr.normalize_meteo_cz(t.readings, t.station_periods, rq.STATIONS)


# --- climate across sources ----------------------------------------------------------


def blend_climate_sources(spark: SparkSession, base: str) -> DataFrame:
    return weather.blend_climate_sources(_t(spark, base), rq.CLIMATE)


def compare_climate_sources(spark: SparkSession, base: str) -> DataFrame:
    return weather.compare_climate_sources(_t(spark, base), rq.CLIMATE)


def samples_with_rainfall(spark: SparkSession, base: str) -> DataFrame:
    return weather.samples_with_rainfall(_t(spark, base), rq.SAMPLES)


def plot_daily_weather(spark: SparkSession, base: str) -> DataFrame:
    return weather.plot_daily_weather(_t(spark, base), rq.FARM)


# --- water quality ------------------------------------------------------------------


def parse_lab_results(spark: SparkSession, base: str) -> DataFrame:
    return wq.parse_lab_results(_t(spark, base).water_samples)


def substance_pivot(spark: SparkSession, base: str) -> DataFrame:
    return wq.substance_pivot(_t(spark, base).water_samples)


def point_first_coordinates(spark: SparkSession, base: str) -> DataFrame:
    return wq.point_first_coordinates(_t(spark, base).water_samples)


def points_per_cell(spark: SparkSession, base: str) -> DataFrame:
    return wq.points_per_cell(_t(spark, base).water_samples, rq.WATER)


def normalize_fr_gw_quality(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return wq.normalize_fr_gw_quality(t.water_samples, t.code_map, rq.WATER)


def normalize_fr_sw_quality(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return wq.normalize_fr_sw_quality(t.water_samples, t.code_map, rq.WATER)


def normalize_pl_gw_quality(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return wq.normalize_pl_gw_quality(t.water_samples, t.code_map, rq.WATER)


def normalize_ua_sw_quality(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return wq.normalize_ua_sw_quality(t.water_samples, t.code_map, rq.WATER)


# --- river gauges -------------------------------------------------------------------


def realtime_to_daily(spark: SparkSession, base: str) -> DataFrame:
    return hydrometry.realtime_to_daily(_t(spark, base).hydro_readings)


def prefer_consolidated(spark: SparkSession, base: str) -> DataFrame:
    return hydrometry.prefer_consolidated(_t(spark, base).hydro_readings)


def merge_realtime_hydro(spark: SparkSession, base: str) -> DataFrame:
    return hydrometry.merge_realtime_hydro(_t(spark, base).hydro_readings, rq.HYDRO.as_of)


def normalize_hydrometry(spark: SparkSession, base: str) -> DataFrame:
    return hydrometry.normalize_hydrometry(_t(spark, base).hydro_readings, rq.HYDRO)


# --- reanalysis ---------------------------------------------------------------------


def reanalysis_daily_grid(spark: SparkSession, base: str) -> DataFrame:
    return reanalysis.reanalysis_daily_grid(_t(spark, base).reanalysis)


def normalize_reanalysis(spark: SparkSession, base: str) -> DataFrame:
    return reanalysis.normalize_reanalysis(_t(spark, base).reanalysis, rq.REANALYSIS)


# --- rasters ------------------------------------------------------------------------


def raster_pixel_centres(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    c = rasters.raster_pixel_centres(t.tiles, t.pixels)
    return c.select("tile_id", "band", "pixel_row", "pixel_col", "x", "y", "value")


def reproject_pixel_centres(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rasters.reproject_pixel_centres(t.tiles, t.pixels)


def expand_census_to_days(spark: SparkSession, base: str) -> DataFrame:
    return rasters.expand_census_to_days(_t(spark, base).tiles, rq.RASTER)


def normalize_land_cover(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rasters.normalize_land_cover(t.tiles, t.pixels, rq.RASTER)


def normalize_raster_layer(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rasters.normalize_raster_layer(t.tiles, t.pixels, rq.RASTER, RASTER_LAYER)


def normalize_env_zones(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rasters.normalize_env_zones(t.tiles, t.pixels, rq.RASTER)


def env_zone_mode_per_cell(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rasters.env_zone_mode_per_cell(t.tiles, t.pixels, ZONE_LEVEL)


def warp_zones_to_degrees(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rasters.warp_to_degrees(t.tiles, t.pixels, "env_zones", rq.RASTER.box, WARP_STEP)


# --- farm polygons ------------------------------------------------------------------


def polygon_centroids(spark: SparkSession, base: str) -> DataFrame:
    return farm.polygon_centroids(_t(spark, base).farm_plots)


def plots_in_box(spark: SparkSession, base: str) -> DataFrame:
    return farm.plots_in_box(_t(spark, base).farm_plots, rq.FARM_BOX_REQUEST)


def normalize_farm_indicators(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return farm.normalize_farm_indicators(t.farm_plots, t.code_map, rq.FARM)


# --- catalog, request area and coverings --------------------------------------------

#: Level of the per-source box coverings.
COVER_LEVEL = 8
#: Column limit of the wide export.
WIDE_MAX_COLUMNS = 100_000
#: Link suffix of the link inventory job (every link; pass '.zip' for archives only).
LINK_SUFFIX = ""


def prune_sources(spark: SparkSession, base: str) -> DataFrame:
    return catalog.prune_sources(_t(spark, base).catalog, rq.STATIONS)


def country_request_box(spark: SparkSession, base: str) -> DataFrame:
    return catalog.country_request_box(_t(spark, base).countries, rq.AREA_COUNTRIES)


def resolve_factor_codes(spark: SparkSession, base: str) -> DataFrame:
    return catalog.resolve_factor_codes(_t(spark, base).code_map, rq.FACTOR_QUERY)


def s2_cover_box(spark: SparkSession, base: str) -> DataFrame:
    return catalog.s2_cover_sources(_t(spark, base).catalog.where("enabled"), rq.STATIONS.box, COVER_LEVEL)


def target_grid_cells(spark: SparkSession, base: str) -> DataFrame:
    box = catalog.country_request_box(_t(spark, base).countries, rq.INTERP.countries)
    return cover.target_grid(box, rq.INTERP.level)


def source_metadata(spark: SparkSession, base: str) -> DataFrame:
    kept = catalog.prune_sources(_t(spark, base).catalog, rq.STATIONS)
    out = catalog.source_metadata(station_cell_day_mean(spark, base), kept, rq.STATIONS.level)
    out.write.mode("overwrite").json(storage.run_dir(spark, "source_metadata"))
    return out


# --- gap filling and interpolation --------------------------------------------------


def resample_daily_spine(spark: SparkSession, base: str) -> DataFrame:
    return fill.resample_daily_spine(combine_sources(spark, base))


def ordered_fill_per_cell(spark: SparkSession, base: str) -> DataFrame:
    return fill.ordered_fill_per_cell(combine_sources(spark, base))


def ordered_fill_global(spark: SparkSession, base: str) -> DataFrame:
    return fill.ordered_fill_global(combine_sources(spark, base))


def _interp_inputs(spark: SparkSession, base: str):
    t = _t(spark, base)
    box = area.request_box(spark, t.countries, rq.INTERP)
    req = rq.INTERP.with_(box=box)
    cube = combine.combine_sources(sr.station_cell_day_mean(t.readings, t.stations, t.code_map, req))
    targets = cover.target_grid(catalog.country_request_box(t.countries, req.countries), req.level)
    return cube, targets, req


def interpolate_nearest(spark: SparkSession, base: str) -> DataFrame:
    storage.shared_dir(spark)
    cube, targets, req = _interp_inputs(spark, base)
    return interpolate.interpolate_nearest(cube, targets, req.level)


def interpolate_linear(spark: SparkSession, base: str) -> DataFrame:
    cube, targets, req = _interp_inputs(spark, base)
    return interpolate.interpolate_linear(cube, targets, req.level)


# --- quality report -----------------------------------------------------------------


def _quality_inputs(spark: SparkSession, base: str):
    t = _t(spark, base)
    storage.shared_dir(spark)
    # Every figure reads the per-source cube: compute it once and cut the lineage.
    per_source = station_cell_day_mean(spark, base).checkpoint()
    # Sources that a request would keep, and those that deliver all the same, such as disabled ones.
    kept = catalog.prune_sources(t.catalog, rq.STATIONS).select("source").union(per_source.select("source")).distinct()
    cat_rows = t.catalog.join(kept, "source", "left_semi")
    return per_source, cat_rows, kept


def quality_cell_completeness(spark: SparkSession, base: str) -> DataFrame:
    per_source, cat_rows, _ = _quality_inputs(spark, base)
    return quality.cell_completeness(per_source, cat_rows, rq.STATIONS)


def quality_missing_shares(spark: SparkSession, base: str) -> DataFrame:
    per_source, _, _ = _quality_inputs(spark, base)
    return quality.missing_shares(per_source)


def quality_delay_cutshort(spark: SparkSession, base: str) -> DataFrame:
    per_source, cat_rows, _ = _quality_inputs(spark, base)
    return quality.delay_cutshort(per_source, cat_rows, rq.STATIONS)


def quality_factor_completeness(spark: SparkSession, base: str) -> DataFrame:
    per_source, cat_rows, _ = _quality_inputs(spark, base)
    return quality.factor_completeness(per_source, cat_rows, rq.STATIONS)


def quality_error_values(spark: SparkSession, base: str) -> DataFrame:
    per_source, cat_rows, _ = _quality_inputs(spark, base)
    return quality.error_values(per_source, cat_rows)


def source_quality_report(spark: SparkSession, base: str) -> DataFrame:
    per_source, cat_rows, kept = _quality_inputs(spark, base)
    return quality.source_quality_report(per_source, cat_rows, kept, rq.STATIONS)


# --- map data -----------------------------------------------------------------------


def parameter_ranges(spark: SparkSession, base: str) -> DataFrame:
    return mapdata.parameter_ranges(combine_sources(spark, base))


def color_index(spark: SparkSession, base: str) -> DataFrame:
    cube = combine_sources(spark, base)
    return mapdata.color_index(cube, mapdata.parameter_ranges(cube))


def map_extent(spark: SparkSession, base: str) -> DataFrame:
    return mapdata.map_extent(combine_sources(spark, base), rq.STATIONS.level)


def rasterize_cells(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    cube = combine.combine_sources(sr.station_cell_day_mean(t.readings, t.stations, t.code_map, rq.MAP))
    return mapdata.rasterize_cells(cube, rq.MAP.level)


def wide_cube_export(spark: SparkSession, base: str) -> DataFrame:
    path = storage.run_dir(spark, "wide_cube_export")
    return wide.write_wide_cube(combine_sources(spark, base), path, WIDE_MAX_COLUMNS)


def cube_to_long_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """The combined station cube, written as a wide table and read back."""
    path = storage.run_dir(spark, "cube_to_long_roundtrip")
    wide.write_wide_cube(combine_sources(spark, base), path, WIDE_MAX_COLUMNS)
    return wide.read_wide_cube(spark, path)


# --- yearly, dekadal and survey sources ------------------------------------------------


def normalize_withdrawals(spark: SparkSession, base: str) -> DataFrame:
    return surveys.normalize_withdrawals(_t(spark, base).withdrawals, rq.WITHDRAWALS)


def normalize_vegetation(spark: SparkSession, base: str) -> DataFrame:
    return surveys.normalize_vegetation(_t(spark, base).vegetation, rq.VEGETATION)


def normalize_soil_survey(spark: SparkSession, base: str) -> DataFrame:
    return surveys.normalize_soil_survey(_t(spark, base).soil_samples, rq.SOIL)


def normalize_projected_gw(spark: SparkSession, base: str) -> DataFrame:
    return surveys.normalize_projected_gw(_t(spark, base).gw_quality_points, rq.GROUNDWATER)


def normalize_conductivity(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rasters.normalize_conductivity(t.tiles, t.pixels, rq.RASTER)


def cell_year_mean(spark: SparkSession, base: str) -> DataFrame:
    return farm.cell_year_mean(_t(spark, base).farm_plots, rq.FARM_YEARS)


def station_day_sum_mean(spark: SparkSession, base: str) -> DataFrame:
    return sr.station_day_sum_mean(_t(spark, base).readings)


def distinct_tuple_mean(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sr.distinct_tuple_mean(t.readings, t.stations, t.code_map, rq.STATIONS)


def select_stations(spark: SparkSession, base: str) -> DataFrame:
    """Stations of the standard request's box that ran at its start and have at least ten measurements."""
    t = _t(spark, base)
    return sr.select_stations(t.stations, t.readings, rq.STATIONS.box, least_measurements=10, active_on=rq.STATIONS.day_from)


# --- landing web pages --------------------------------------------------------------


def extract_download_links(spark: SparkSession, base: str) -> DataFrame:
    return html.extract_download_links(_t(spark, base).pages, LINK_SUFFIX)


def extract_link_ids(spark: SparkSession, base: str) -> DataFrame:
    return html.extract_link_ids(_t(spark, base).pages)


def extract_span_pairs(spark: SparkSession, base: str) -> DataFrame:
    return html.extract_span_pairs(_t(spark, base).pages)


def extract_html_table(spark: SparkSession, base: str) -> DataFrame:
    return html.extract_html_table(_t(spark, base).pages)


# --- loading readings ---------------------------------------------------------------


def ingest_readings(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    run = storage.run_dir(spark, "ingest_readings")
    counts = ingest.ingest_readings(t.readings, t.stations, t.code_map, f"{run}/observations", f"{run}/quarantine")
    spark.createDataFrame([counts]).write.mode("overwrite").json(f"{run}/counts")
    return ingest.read_table(spark, f"{run}/observations")


def stream_readings_to_obs(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    run = storage.run_dir(spark, "stream_readings_to_obs")
    return readings_stream.load_readings_stream(
        spark, table_path(base, "readings"), t.stations, t.code_map,
        f"{run}/observations", f"{run}/quarantine", f"{run}/checkpoint",
    )


def batch_country_requests(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return sr.cubes_of_boxes(t.readings, t.stations, t.code_map, catalog.country_boxes(t.countries), rq.STATIONS).withColumnRenamed("key", "country_code")


def publish_observation_store(spark: SparkSession, base: str) -> DataFrame:
    """All cell-day observations of a year, stored in one table; the rain gauges are then loaded anew, as after a correction."""
    path = storage.run_dir(spark, "observation_store")
    store.load_sources(_t(spark, base), rq.EVERYTHING, path)
    store.load_sources(_t(spark, base), rq.EVERYTHING, path, ["rain_daily"])
    return store.read_store(spark, path)


def stream_hydro_daily(spark: SparkSession, base: str) -> DataFrame:
    run = storage.run_dir(spark, "stream_hydro_daily")
    return hydro_stream.run(spark, table_path(base, "hydro_readings"), f"{run}/daily", f"{run}/checkpoint")


# --- whole requests -----------------------------------------------------------------


def area_request_cube(spark: SparkSession, base: str) -> DataFrame:
    return area.area_request_cube(spark, base, rq.AREA, storage.run_dir(spark, "area_request_cube"))


def request_with_added_source(spark: SparkSession, base: str) -> DataFrame:
    """A station request in which the gridded vegetation product, added for it, serves potential evaporation."""
    added = registry.SourceRegistry()
    vegetation = lambda t, req: surveys.normalize_vegetation(t.vegetation, req)
    added.register(registry.AddedSource("vegetation", ("potential evaporation",), rq.VEGETATION.box, "2022-01-01", vegetation, spatial_type=2))
    return area.station_request(_t(spark, base), rq.ADDED, added, storage.run_dir(spark, "request_with_added_source"))


def area_request_interpolated(spark: SparkSession, base: str) -> DataFrame:
    return area.area_request_interpolated(spark, base, rq.INTERP, storage.run_dir(spark, "area_request_interpolated"))
