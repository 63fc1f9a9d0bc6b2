"""Data-quality report of a request, per source.

Inputs are the long per-source result ``(source, parameter, cell_id, day, value)`` of
a request, the catalog and the request. Cube sizes (days x parameter-cell pairs) are
computed from counts, never by materialising the dense cube, so the report costs a
few aggregations over the delivered rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcube.plans.catalog import s2_cover_sources
from envcube.plans.request import Request

# Plausible value ranges by factor family: family -> (low, high); values outside are errors.
ERROR_RULES = {
    "precipitation": (0.0, 500.0),
    "temperature": (-80.0, 80.0),
    "soil_or_water": (0.0, None),
    "land cover": (0.0, 255.0),
}


def _family(first_factor):
    f = first_factor
    return (
        F.when(f == "precipitation", "precipitation")
        .when(f == "temperature", "temperature")
        .when(f == "land cover", "land cover")
        .when(f.contains("soil") | f.contains("water"), "soil_or_water")
    )


def _clipped(catalog: DataFrame, req: Request) -> DataFrame:
    """Catalog rows with the request period clipped to the source period (open end = request end)."""
    t_to = F.coalesce(F.col("t_to"), F.lit(req.day_to))
    return catalog.select(
        "source",
        "factors",
        F.greatest(F.col("t_from"), F.lit(req.day_from)).alias("clip_from"),
        F.least(t_to, F.lit(req.day_to)).alias("clip_to"),
    )


def cell_completeness(per_source: DataFrame, catalog: DataFrame, req: Request) -> DataFrame:
    """Share of the cells expected in a source's box (clipped to the request) that it delivered.

    One row for each source of ``catalog``; null where nothing is expected.
    """
    expected = s2_cover_sources(catalog, req.box, req.level)
    delivered = per_source.select("source", "cell_id").distinct().withColumn("hit", F.lit(1))
    joined = expected.join(delivered, ["source", "cell_id"], "left")
    agg = joined.groupBy("source").agg(F.count("*").alias("n_expected"), F.count("hit").alias("n_hit"))
    shares = agg.select("source", (F.col("n_hit") / F.col("n_expected")).alias("completeness"))
    return catalog.select("source").join(shares, "source", "left")


def _cube_sizes(per_source: DataFrame) -> DataFrame:
    """Per source: number of cube days, of (parameter, cell) pairs and of valued entries."""
    v = per_source.where(F.col("value").isNotNull())
    return v.groupBy("source").agg(
        (F.datediff(F.max("day"), F.min("day")) + 1).alias("n_days"),
        F.countDistinct("parameter", "cell_id").alias("n_pairs"),
        F.count("*").alias("n_values"),
    )


def missing_shares(per_source: DataFrame) -> DataFrame:
    """Missing shares of each source's daily cube, overall and per parameter.

    The source row has a null parameter; parameter rows repeat the source figures
    and add ``factor_missing``.
    """
    v = per_source.where(F.col("value").isNotNull())
    sizes = _cube_sizes(per_source)
    full_days = (
        v.groupBy("source", "day").agg(F.countDistinct("parameter", "cell_id").alias("n"))
        .join(sizes.select("source", "n_pairs"), "source")
        .groupBy("source")
        .agg(F.count(F.when(F.col("n") == F.col("n_pairs"), 1)).alias("full_days"))
    )
    src = sizes.join(full_days, "source").select(
        "source",
        (1 - F.col("n_values") / (F.col("n_days") * F.col("n_pairs"))).alias("total_missing"),
        (1 - F.col("full_days") / F.col("n_days")).alias("missing_days"),
    )
    entries = v.groupBy("source").agg(F.countDistinct("day", "cell_id").alias("n_entries"))
    per_param = v.groupBy("source", "parameter").agg(F.countDistinct("day", "cell_id").alias("n_param"))
    per_param = per_param.join(entries, "source").select(
        "source", "parameter", (1 - F.col("n_param") / F.col("n_entries")).alias("factor_missing")
    )
    rows = src.select("source", F.lit(None).cast("string").alias("parameter"), "total_missing", "missing_days",
                      F.lit(None).cast("double").alias("factor_missing"))
    params = per_param.join(src, "source").select("source", "parameter", "total_missing", "missing_days", "factor_missing")
    return rows.unionByName(params)


def delay_cutshort(per_source: DataFrame, catalog: DataFrame, req: Request) -> DataFrame:
    """Hours from the clipped period start to the first delivered day and from the last to its end."""
    v = per_source.where(F.col("value").isNotNull())
    span = v.groupBy("source").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    j = span.join(_clipped(catalog, req), "source")
    return j.select(
        "source",
        (F.datediff("first_day", "clip_from") * 24).cast("long").alias("delay_h"),
        (F.datediff("clip_to", "last_day") * 24).cast("long").alias("cutshort_h"),
    )


def factor_completeness(per_source: DataFrame, catalog: DataFrame, req: Request) -> DataFrame:
    """Delivered parameters over requested factors the source lists (null when it lists none)."""
    wanted = F.array(*[F.lit(f) for f in req.factors]) if req.factors else F.array().cast("array<string>")
    delivered = per_source.where(F.col("value").isNotNull()).groupBy("source").agg(
        F.countDistinct("parameter").alias("n_params")
    )
    offered = catalog.select("source", F.size(F.array_intersect("factors", wanted)).alias("n_factors"))
    j = offered.join(delivered, "source")
    ratio = F.when(F.col("n_factors") > 0, F.col("n_params") / F.col("n_factors"))
    return j.select("source", ratio.alias("completeness"))


def error_values(per_source: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean over a source's parameters of implausible values / cube entries (missing included)."""
    v = per_source.where(F.col("value").isNotNull())
    fam = catalog.select("source", _family(F.element_at("factors", 1)).alias("family"))
    val = F.col("value")
    err = (
        F.when(F.col("family") == "precipitation", (val < 0) | (val > 500))
        .when(F.col("family") == "temperature", (val < -80) | (val > 80))
        .when(F.col("family") == "soil_or_water", val < 0)
        .when(F.col("family") == "land cover", (val < 0) | (val > 255))
    )
    days = v.groupBy("source").agg((F.datediff(F.max("day"), F.min("day")) + 1).alias("n_days"))
    per_param = (
        v.join(fam, "source")
        .groupBy("source", "parameter", "family")
        .agg(F.count(F.when(err, 1)).alias("n_err"), F.countDistinct("cell_id").alias("n_cells"))
        .join(days, "source")
    )
    rate = F.when(F.col("family").isNotNull(), F.col("n_err") / (F.col("n_days") * F.col("n_cells")))
    return per_param.groupBy("source").agg(F.avg(rate).alias("error_values"))


def source_quality_report(per_source: DataFrame, catalog: DataFrame, kept: DataFrame, req: Request) -> DataFrame:
    """One row per kept source with every quality figure (null where a source delivered nothing)."""
    ms = missing_shares(per_source).where(F.col("parameter").isNull()).drop("parameter", "factor_missing")
    out = kept.select("source")
    out = out.join(cell_completeness(per_source, catalog, req).withColumnRenamed("completeness", "s2_completeness"),
                   "source", "left")
    out = out.join(ms, "source", "left")
    out = out.join(delay_cutshort(per_source, catalog, req), "source", "left")
    out = out.join(
        factor_completeness(per_source, catalog, req).withColumnRenamed("completeness", "factors_completeness"),
        "source", "left",
    )
    return out.join(error_values(per_source, catalog), "source", "left")
