"""Hourly gridded reanalysis: daily means per grid point, then per S2 cell.

Grid points are few relative to hours, so the daily reduction is a partial+final
aggregate keyed by (point, day); cells are assigned to the daily grid, not to the
hourly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcube.functions.common import in_box_f32, nan_to_null, utc_day
from envcube.plans.request import Request
from envcube.sources.station_readings import readings_in_period
from envcube.sources.stations import with_point_cell

KELVIN = 273.15
#: Hourly precipitation in metres is scaled by this factor into the daily figure.
PRECIP_FACTOR = 86400

# factor -> (variable, output label)
VARIABLES = {
    "temperature": ("t2m", "2 metre temperature [°C]"),
    "precipitation": ("tp", "Total precipitation [mm]"),
    "soil humidity": ("swvl1", "Volumetric soil water layer 1 [m3/m3]"),
}


def reanalysis_daily_grid(grid: DataFrame) -> DataFrame:
    """Daily means of t2m, tp, swvl1 per grid point; repeated deliveries of an hour count once."""
    rows = grid.select(
        "latitude",
        "longitude",
        "valid_time",
        nan_to_null("t2m").alias("t2m"),
        nan_to_null("tp").alias("tp"),
        nan_to_null("swvl1").alias("swvl1"),
    ).distinct()
    rows = rows.withColumn("day", utc_day("valid_time"))
    return rows.groupBy("latitude", "longitude", "day").agg(
        F.avg("t2m").alias("t2m"), F.avg("tp").alias("tp"), F.avg("swvl1").alias("swvl1")
    )


def normalize_reanalysis(grid: DataFrame, req: Request) -> DataFrame:
    """Daily temperature (°C), precipitation and soil water per cell for the requested factors."""
    b = req.box
    g = readings_in_period(grid, req, "valid_time").where(in_box_f32("latitude", "longitude", b.north, b.south, b.east, b.west))
    daily = reanalysis_daily_grid(g)
    daily = with_point_cell(daily, "latitude", "longitude", req.level)
    wanted = [VARIABLES[f] for f in VARIABLES if f in req.factors]
    if not wanted:
        return daily.select(
            F.lit(None).cast("string").alias("parameter"), "cell_id", "day", F.lit(None).cast("double").alias("value")
        ).limit(0)
    aggs = {
        "t2m": (F.avg("t2m") - KELVIN).alias("t2m"),
        "tp": (F.avg("tp") * PRECIP_FACTOR).alias("tp"),
        "swvl1": F.avg("swvl1").alias("swvl1"),
    }
    cube = daily.groupBy("cell_id", "day").agg(*[aggs[v] for v, _ in wanted])
    stacked = F.explode(F.array(*[F.struct(F.lit(label).alias("parameter"), F.col(v).alias("value")) for v, label in wanted]))
    out = cube.select("cell_id", "day", stacked.alias("kv")).select("kv.parameter", "cell_id", "day", "kv.value")
    return out.where(F.col("value").isNotNull())
