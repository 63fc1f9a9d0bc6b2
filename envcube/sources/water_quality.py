"""Laboratory water-quality networks: result parsing, per-point pivots and per-cell means.

Sampling points report many substances on many dates and a few points hold most
rows; every aggregate here is keyed finer than the point (point, day, substance) or
is a partial+final mean, so hot points are reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcube.functions.common import below_limit, in_box_f32, parse_lab_number, utc_day
from envcube.operators.joins import bounded_broadcast
from envcube.plans.request import Request
from envcube.sources.station_readings import readings_in_period
from envcube.sources.stations import with_point_cell

#: Unit of phosphate results expressed as P2O5, and the factor converting them to P.
P2O5_UNIT = "mg(P2O5)/L"
P2O5_TO_P = 0.436


def parse_lab_results(samples: DataFrame) -> DataFrame:
    """One row per sample row: numeric result and the below-detection-limit flag."""
    return samples.select(
        "point_code",
        "param_code",
        "sampled_at",
        parse_lab_number("result_text").alias("result"),
        below_limit("result_text").alias("below_limit"),
    )


def _with_result(samples: DataFrame) -> DataFrame:
    return samples.withColumn("result", parse_lab_number("result_text"))


def substance_pivot(samples: DataFrame) -> DataFrame:
    """Mean result and modal unit per (point, UTC day, substance).

    Identical rows count once; rows without a numeric result drop. The unit is the
    most frequent exact string, ties to the smallest.
    """
    s = _with_result(samples.dropDuplicates()).where(F.col("result").isNotNull())
    s = s.withColumn("day", utc_day("sampled_at"))
    return s.groupBy("point_code", "day", "param_code").agg(
        F.avg("result").alias("value"), F.mode("unit", True).alias("unit")
    )


def point_first_coordinates(samples: DataFrame) -> DataFrame:
    """Coordinates of each point's earliest sample (ties: smallest latitude, then longitude)."""
    s = samples.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    first = F.min_by(F.struct("latitude", "longitude"), F.struct("sampled_at", "latitude", "longitude"))
    return s.groupBy("point_code").agg(first.alias("c")).select("point_code", "c.latitude", "c.longitude")


def _points_in_box(samples: DataFrame, req: Request) -> DataFrame:
    b = req.box
    pts = point_first_coordinates(samples)
    pts = pts.where(in_box_f32("latitude", "longitude", b.north, b.south, b.east, b.west))
    return with_point_cell(pts, "latitude", "longitude", req.level).select("point_code", "cell_id")


def _in_period(samples: DataFrame, req: Request) -> DataFrame:
    """Samples of the request's days; the bounds reach the scan."""
    return readings_in_period(samples, req, "sampled_at").drop("day")


def points_per_cell(samples: DataFrame, req: Request) -> DataFrame:
    """Distinct sampling points with a numeric result per (network, cell, day)."""
    s = _with_result(_in_period(samples, req)).where(F.col("result").isNotNull())
    s = s.select("network", "point_code", utc_day("sampled_at").alias("day"))
    s = s.join(bounded_broadcast(_points_in_box(samples, req)), "point_code")
    return s.groupBy("network", "cell_id", "day").agg(F.countDistinct("point_code").alias("n_points"))


def _labels(code_map: DataFrame, source: str) -> DataFrame:
    return (
        code_map.where(F.col("source") == source)
        .select(F.trim("raw_code").alias("param_code"), F.col("label").alias("parameter"))
        .distinct()
    )


def _french_quality(
    samples: DataFrame, code_map: DataFrame, req: Request, network: str, source: str, accepted=None
) -> DataFrame:
    s = _in_period(samples.where(F.col("network") == network), req)
    if accepted is not None:
        s = s.where(accepted)
    labels = bounded_broadcast(_labels(code_map, source))
    s = s.join(labels.select("param_code").distinct(), "param_code", "left_semi")
    pivot = substance_pivot(s).withColumn(
        "value", F.when(F.col("unit") == P2O5_UNIT, F.col("value") * P2O5_TO_P).otherwise(F.col("value"))
    )
    # Point positions come from all of the point's samples, not only the accepted ones.
    cells = bounded_broadcast(_points_in_box(samples.where(F.col("network") == network), req))
    out = pivot.join(cells, "point_code").join(labels, "param_code")
    out = out.groupBy("parameter", "cell_id", "day").agg(F.avg("value").alias("value"))
    return out.where(F.col("value").isNotNull())


def normalize_fr_gw_quality(samples: DataFrame, code_map: DataFrame, req: Request) -> DataFrame:
    """French groundwater quality per cell and day; phosphate as P2O5 converted to P."""
    return _french_quality(samples, code_map, req, "fr_gw", "fr_gw_quality")


def normalize_fr_sw_quality(samples: DataFrame, code_map: DataFrame, req: Request) -> DataFrame:
    """French surface-water quality: water support (3) and qualifications 0, 1, 4 only."""
    accepted = (F.col("support") == 3) & F.col("qualification").isin(0, 1, 4)
    return _french_quality(samples, code_map, req, "fr_sw", "fr_sw_quality", accepted)


def _row_cell_quality(samples: DataFrame, code_map: DataFrame, req: Request, network: str, source: str) -> DataFrame:
    b = req.box
    s = _in_period(samples.where(F.col("network") == network), req)
    s = s.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    s = s.join(bounded_broadcast(_labels(code_map, source)), "param_code").dropDuplicates()
    s = _with_result(s).withColumn("day", utc_day("sampled_at"))
    s = s.where(in_box_f32("latitude", "longitude", b.north, b.south, b.east, b.west))
    s = with_point_cell(s, "latitude", "longitude", req.level)
    out = s.groupBy("parameter", "cell_id", "day").agg(F.avg("result").alias("value"))
    return out.where(F.col("value").isNotNull())


def normalize_pl_gw_quality(samples: DataFrame, code_map: DataFrame, req: Request) -> DataFrame:
    """Polish groundwater quality: decimal commas and detection limits, mean per cell and day."""
    return _row_cell_quality(samples, code_map, req, "pl_gw", "pl_gw_quality")


def normalize_ua_sw_quality(samples: DataFrame, code_map: DataFrame, req: Request) -> DataFrame:
    """Ukrainian surface-water quality: rows with numeric coordinates, mean per cell and day."""
    return _row_cell_quality(samples, code_map, req, "ua_sw", "ua_sw_quality")
