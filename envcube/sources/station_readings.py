"""Station networks reporting long-form readings: per-cell daily means.

Every function here follows the same plan shape: prune the readings scan by date
(pushed to Parquet), keep the source's codes, attach the station cell through a
size-checked broadcast join, then aggregate per (parameter, cell, day). The
aggregates are partial+final, so a hot station is reduced map-side before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcube.functions.common import in_box_f32, nan_to_null, norm_code, utc_day
from envcube.operators.joins import bounded_broadcast
from envcube.plans.request import Box, Request
from envcube.sources.stations import station_cells, stations_in_boxes, with_point_cell

READING_COLUMNS = ["station_id", "source", "parameter", "obs_time", "value", "unit", "quality", "received_at"]

# Output labels of the station networks (label text as users see it).
CLIMATE_LABELS = {"temperature_air_mean_2m": "Mean air temperature [°C]", "precipitation_height": "Precipitation [mm]"}
ALPINE_LABELS = {"tl_mittel": "Mean air temperature [°C]", "rr": "Precipitation [mm]"}
SYNOP_LABELS = {"tmp_mean": "Mean daily temperature [°C]", "precip_sum": "Daily precipitation sum [mm]"}
RAIN_LABELS = {"rain": "Precipitation [mm]"}
GW_LEVEL_LABEL = "Depth to groundwater [cm]"
METEO_CZ_LABELS = {"SRA": "Precipitation [mm]", "T": "Air temperature [°C]"}

KELVIN = 273.15


def _utc(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def readings_in_period(readings: DataFrame, req: Request, ts: str = "obs_time") -> DataFrame:
    """Readings whose UTC day lies in the request period.

    The instant bounds are pushed to the Parquet scan; the day column is exact.
    """
    lo, hi = _utc(req.day_from), _utc(req.day_to + dt.timedelta(days=1))
    out = readings.where((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi)))
    return out.withColumn("day", utc_day(ts))


def valid_values(df: DataFrame) -> DataFrame:
    """Drop rows whose value is null or NaN."""
    return df.where(F.col("value").isNotNull() & ~F.isnan("value"))


def requested_codes(code_map: DataFrame, factors) -> DataFrame:
    """``source, code, label``: normalised raw codes whose factor is requested, with their label."""
    return (
        code_map.where(F.col("factor").isin(list(factors)))
        .select("source", norm_code("raw_code").alias("code"), "label")
        .distinct()
    )


def counted_cell_day_mean(readings: DataFrame, stations: DataFrame, code_map: DataFrame, req: Request) -> DataFrame:
    """Mean raw value per (source, parameter label, cell, day) and the number of readings behind it.

    Identical reading rows count once; readings without a known station, without a
    requested code mapping, or with a null/NaN value do not count. Filters and the
    two broadcast joins run before the single de-duplication shuffle, and the mean is
    pre-aggregated map-side after it.
    """
    codes = bounded_broadcast(requested_codes(code_map, req.factors))
    cells = bounded_broadcast(station_cells(stations, req.box, req.level).select("station_id", "cell_id"))
    r = valid_values(readings_in_period(readings, req)).withColumn("code", norm_code("parameter"))
    r = r.join(codes, ["source", "code"]).join(cells, "station_id")
    r = r.dropDuplicates(READING_COLUMNS + ["label"])
    cube = r.groupBy("source", F.col("label").alias("parameter"), "cell_id", "day")
    return cube.agg(F.avg("value").alias("value"), F.count("*").alias("n_readings"))


def station_cell_day_mean(readings: DataFrame, stations: DataFrame, code_map: DataFrame, req: Request) -> DataFrame:
    """Mean raw value per (source, parameter label, cell, day) over mapped station readings."""
    return counted_cell_day_mean(readings, stations, code_map, req).drop("n_readings")


def cubes_of_boxes(readings: DataFrame, stations: DataFrame, code_map: DataFrame, boxes: DataFrame, req: Request) -> DataFrame:
    """The combined station cube of every box in one job: key, parameter, cell_id, day, value.

    Readings are summed up per station and day first; only these sums are repeated for each of the
    boxes (key, n, s, e, w) that hold their station. ``req`` gives the dates, level and factors.
    """
    r = valid_values(readings_in_period(readings, req)).withColumn("code", norm_code("parameter"))
    r = r.join(requested_codes(code_map, req.factors), ["source", "code"]).dropDuplicates([*READING_COLUMNS, "label"])
    daily = r.groupBy("source", "label", "station_id", "day").agg(F.sum("value").alias("total"), F.count("*").alias("n"))
    placed = daily.join(stations_in_boxes(stations, boxes, req.level), "station_id")
    cube = ["key", F.col("label").alias("parameter"), "cell_id", "day"]
    per_source = placed.groupBy(*cube, "source").agg((F.sum("total") / F.sum("n")).alias("value"))
    return per_source.groupBy("key", "parameter", "cell_id", "day").agg(F.avg("value").alias("value"))


def _station_daily(
    readings: DataFrame,
    stations: DataFrame,
    req: Request,
    source: str,
    labels: dict[str, str],
    dedupe: bool,
) -> DataFrame:
    """Readings of one source and code set with a valid value, in period, with station cells."""
    r = readings.where(F.col("source") == source)
    r = valid_values(readings_in_period(r, req)).withColumn("code", norm_code("parameter"))
    r = r.where(F.col("code").isin(list(labels)))
    if dedupe:
        r = r.dropDuplicates(READING_COLUMNS)
    return r


def _labelled(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    m = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn("parameter", m[F.col("code")])


def _cells(stations: DataFrame, req: Request) -> DataFrame:
    return bounded_broadcast(station_cells(stations, req.box, req.level).select("station_id", "cell_id"))


def normalize_synop_daily(readings: DataFrame, stations: DataFrame, req: Request) -> DataFrame:
    """Synoptic stations: daily mean temperature and precipitation sum per cell."""
    r = _station_daily(readings, stations, req, "synop_daily", SYNOP_LABELS, dedupe=True)
    r = _labelled(r.join(_cells(stations, req), "station_id"), SYNOP_LABELS)
    return r.groupBy("parameter", "cell_id", "day").agg(F.avg("value").alias("value"))


def normalize_rain_daily(readings: DataFrame, stations: DataFrame, req: Request) -> DataFrame:
    """Rain gauges: daily precipitation per cell; negative values kept as sent."""
    r = _station_daily(readings, stations, req, "rain_daily", RAIN_LABELS, dedupe=True)
    r = _labelled(r.join(_cells(stations, req), "station_id"), RAIN_LABELS)
    return r.groupBy("parameter", "cell_id", "day").agg(F.avg("value").alias("value"))


def normalize_gw_level(readings: DataFrame, stations: DataFrame, req: Request) -> DataFrame:
    """Groundwater levels: depth = (station height - level) * 100 cm, mean per cell and day."""
    r = _station_daily(readings, stations, req, "gw_level", {"water_level": GW_LEVEL_LABEL}, dedupe=True)
    st = station_cells(stations.where(F.col("height_m").isNotNull()), req.box, req.level).select("station_id", "cell_id")
    heights = stations.where(F.col("height_m").isNotNull()).select("station_id", "height_m")
    dim = bounded_broadcast(st.join(heights, "station_id"))
    r = r.join(dim, "station_id").withColumn("depth", (F.col("height_m") - F.col("value")) * 100)
    return r.groupBy(F.lit(GW_LEVEL_LABEL).alias("parameter"), "cell_id", "day").agg(F.avg("depth").alias("value"))


def _station_day_pairs(r: DataFrame, a: str, b: str) -> DataFrame:
    """Per (station, day): mean of code ``a`` and of code ``b``, only days having both."""
    per = r.groupBy("station_id", "day").agg(
        F.avg(F.when(F.col("code") == a, F.col("value"))).alias(a),
        F.avg(F.when(F.col("code") == b, F.col("value"))).alias(b),
    )
    return per.where(F.col(a).isNotNull() & F.col(b).isNotNull())


def _long(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Wide (cell, day, one column per parameter) to long rows, nulls dropped."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(label).alias("parameter"), F.col(c).alias("value")) for c, label in columns.items()])
    )
    out = df.select("cell_id", "day", stacked.alias("kv")).select("kv.parameter", "cell_id", "day", "kv.value")
    return out.where(F.col("value").isNotNull())


def normalize_climate_daily(readings: DataFrame, stations: DataFrame, req: Request) -> DataFrame:
    """Kelvin-reporting climate stations: complete station-days, equal tuples per cell counted once."""
    t, p = "temperature_air_mean_2m", "precipitation_height"
    r = _station_daily(readings, stations, req, "climate_daily", CLIMATE_LABELS, dedupe=False)
    pairs = _station_day_pairs(r, t, p).join(_cells(stations, req), "station_id")
    tuples = pairs.select("cell_id", "day", t, p).distinct()
    cube = tuples.groupBy("cell_id", "day").agg(
        (F.avg(t) - KELVIN).alias("temp"), F.avg(p).alias("precip")
    )
    return _long(cube, {"temp": CLIMATE_LABELS[t], "precip": CLIMATE_LABELS[p]})


def normalize_alpine_daily(readings: DataFrame, stations: DataFrame, req: Request) -> DataFrame:
    """Alpine stations: complete station-days, negative precipitation set to zero."""
    t, p = "tl_mittel", "rr"
    r = readings.where(F.col("source") == "alpine_daily")
    r = readings_in_period(r, req).withColumn("code", norm_code("parameter")).where(F.col("code").isin(t, p))
    r = r.withColumn("value", nan_to_null("value"))
    pairs = _station_day_pairs(r, t, p).withColumn(p, F.greatest(F.col(p), F.lit(0.0)))
    pairs = pairs.join(_cells(stations, req), "station_id")
    cube = pairs.groupBy("cell_id", "day").agg(F.avg(t).alias("temp"), F.avg(p).alias("precip"))
    return _long(cube, {"temp": ALPINE_LABELS[t], "precip": ALPINE_LABELS[p]})


def validity_join_readings(readings: DataFrame, periods: DataFrame, req: Request | None = None) -> DataFrame:
    """Attach to each hourly reading every station metadata period valid at its time.

    Equi-join on (station, element) with the closed interval test as join condition;
    periods are a small dimension (a few per station), broadcast behind a size check.
    """
    r = readings.where(F.col("source") == "meteo_cz")
    if req is not None:
        r = readings_in_period(r, req).drop("day")
    r = r.select(
        "station_id",
        F.upper(F.trim("parameter")).alias("element"),
        "obs_time",
        nan_to_null("value").alias("value"),
    ).where(F.col("element").isin("T", "SRA"))
    p = periods.select(
        F.col("station_id").alias("p_station"),
        F.col("element").alias("p_element"),
        "begin_time",
        "end_time",
        "latitude",
        "longitude",
    )
    cond = (
        (r.station_id == p.p_station)
        & (r.element == p.p_element)
        & (r.obs_time >= p.begin_time)
        & (r.obs_time <= p.end_time)
    )
    out = r.join(bounded_broadcast(p), cond)
    return out.select("station_id", "element", "obs_time", "value", "begin_time", "latitude", "longitude")


def normalize_meteo_cz(readings: DataFrame, periods: DataFrame, req: Request) -> DataFrame:
    """Hourly stations placed by validity periods: daily precipitation sum and mean temperature per cell."""
    pairs = validity_join_readings(readings, periods, req).withColumn("day", utc_day("obs_time"))
    daily = pairs.groupBy("station_id", "element", "day", "latitude", "longitude").agg(
        F.when(F.col("element") == "SRA", F.coalesce(F.sum("value"), F.lit(0.0)))
        .otherwise(F.avg("value"))
        .alias("value")
    )
    daily = daily.where(in_box_f32("latitude", "longitude", req.box.north, req.box.south, req.box.east, req.box.west))
    daily = with_point_cell(daily, "latitude", "longitude", req.level)
    label = F.create_map(*[x for k, v in METEO_CZ_LABELS.items() for x in (F.lit(k), F.lit(v))])
    out = daily.groupBy(label[F.col("element")].alias("parameter"), "cell_id", "day").agg(F.avg("value").alias("value"))
    return out.where(F.col("value").isNotNull())


def station_day_sum_mean(readings: DataFrame) -> DataFrame:
    """Precipitation sum and mean temperature per station and UTC day of the hourly network.

    Of repeated and revised hours the latest received counts. A day without a precipitation value sums to zero.
    """
    r = readings.where(F.col("source") == "meteo_cz").withColumns({"code": norm_code("parameter"), "value": nan_to_null("value")})
    hour = ["station_id", "code", "obs_time"]
    # Both aggregates below find their groups together after this one shuffle.
    r = r.where(F.col("code").isin("sra", "t")).select(*hour, "received_at", "value").repartition(*hour)
    r = r.groupBy(*hour, "received_at").agg(F.max("value").alias("value"))
    r = r.groupBy(*hour).agg(F.max_by("value", "received_at").alias("value"))
    of = lambda code: F.when(F.col("code") == code, F.col("value"))
    return r.groupBy("station_id", utc_day("obs_time").alias("day")).agg(
        F.coalesce(F.sum(of("sra")), F.lit(0.0)).alias("precipitation"), F.avg(of("t")).alias("temperature")
    )


def distinct_tuple_mean(readings: DataFrame, stations: DataFrame, code_map: DataFrame, req: Request) -> DataFrame:
    """Mean temperature and precipitation per (source, cell, day) over the different pairs its stations report.

    Stations that pass on the same measurement under several ids so count once. Only station-days with
    both values count.
    """
    factors = ("temperature", "precipitation")
    codes = code_map.where(F.col("factor").isin(*factors)).select("source", norm_code("raw_code").alias("code"), "factor").distinct()
    r = valid_values(readings_in_period(readings, req)).withColumn("code", norm_code("parameter"))
    r = r.join(codes, ["source", "code"]).dropDuplicates([*READING_COLUMNS, "factor"])
    means = [F.avg(F.when(F.col("factor") == f, F.col("value"))).alias(f) for f in factors]
    daily = r.groupBy("source", "station_id", "day").agg(*means).where("temperature is not null and precipitation is not null")
    placed = daily.join(station_cells(stations, req.box, req.level).select("station_id", "cell_id"), "station_id")
    pairs = placed.select("source", "cell_id", "day", *(F.round(f, 9).alias(f) for f in factors)).distinct()
    return pairs.groupBy("source", "cell_id", "day").agg(*(F.avg(f).alias(f) for f in factors), F.count("*").alias("n_pairs"))


def select_stations(
    stations: DataFrame,
    readings: DataFrame,
    box: Box | None = None,
    codes: tuple[str, ...] | None = None,
    least_measurements: int | None = None,
    active_on: dt.date | None = None,
) -> DataFrame:
    """Stations that pass every given condition, with their number of measured (parameter, time) pairs."""
    kept = stations.withColumn("station_code", F.trim("station_code"))
    if box is not None:
        kept = kept.where(in_box_f32("latitude", "longitude", box.north, box.south, box.east, box.west))
    if codes is not None:
        kept = kept.where(F.col("station_code").isin(*(c.strip() for c in codes if c and c.strip())))
    if active_on is not None:
        day = F.lit(active_on)
        kept = kept.where((F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= day)))
    own = valid_values(readings).join(kept.select("station_id"), "station_id", "left_semi")  # others need no counting
    measured = own.select("station_id", norm_code("parameter").alias("code"), "obs_time").distinct()
    counts = measured.groupBy("station_id").agg(F.count("*").alias("n_measurements"))
    out = kept.join(counts, "station_id", "left").select("station_id", "station_code", F.coalesce("n_measurements", F.lit(0)).alias("n_measurements"))
    return out if least_measurements is None else out.where(F.col("n_measurements") >= least_measurements)
