"""Yearly, dekadal and survey sources: withdrawals, vegetation, soil, crops and projected groundwater points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcube.functions.common import add_days_column, in_box_f32, nan_to_null
from envcube.functions.geo import with_pl92_to_wgs84
from envcube.plans.request import Request
from envcube.sources.stations import with_point_cell

VEGETATION_LABEL = "Potential Evaporation [m]"
#: Days of the month on which a dekad of the vegetation product begins.
DEKAD_DAYS = (1, 11, 21)
SOIL_SURVEYS = (1995, 2000, 2005, 2010, 2015, 2020)
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

#: Factor -> column of the projected groundwater points -> label.
GROUNDWATER_LABELS = {
    "groundwater quality": {
        "ec": "EC [µS/cm]",
        "ph": "pH",
        "arsenic": "Arsenic [mgAs/l]",
        "chlorides": "Chlorides [mgCl/l]",
        "magnesium": "Magnesium [mgMg/l]",
        "phosphates": "Phosphates [mgPO4/l]",
    },
    "groundwater quantity": {"aquifer_top_m": "Depth to Top of Aquifer Layer [m b.g.l.]"},
}
CROP_LABEL = "Original cultivation code in the annual GSA layer"


def _cells(rows: DataFrame, req: Request) -> DataFrame:
    b = req.box
    inside = rows.where(in_box_f32("latitude", "longitude", b.north, b.south, b.east, b.west))
    return with_point_cell(inside, "latitude", "longitude", req.level)


def normalize_withdrawals(withdrawals: DataFrame, req: Request) -> DataFrame:
    """Volume and number of entities per (kind, cell, year), dated 1 January.

    Structures (``OPR``) and their single points (``PTP``) stay apart, since a structure's
    volume includes its points. Repeated rows count once; several meters of an entity add up.
    """
    code = F.col("entity_code")
    kind = F.when(code.startswith("OPR"), "structure").when(code.startswith("PTP"), "point")
    rows = withdrawals.where(F.col("year").between(req.day_from.year, req.day_to.year))
    rows = rows.withColumns({"entity_code": F.trim("entity_code"), "volume_m3": nan_to_null("volume_m3")})
    rows = rows.withColumn("kind", kind).where("kind is not null and volume_m3 is not null").dropDuplicates()
    return _cells(rows, req).groupBy("kind", "cell_id", F.make_date("year", F.lit(1), F.lit(1)).alias("day")).agg(
        F.sum("volume_m3").alias("volume_m3"), F.countDistinct("entity_code").alias("n_entities")
    )


def normalize_vegetation(vegetation: DataFrame, req: Request) -> DataFrame:
    """Mean potential evaporation per cell on the dekad days of the request; no other day gets a value."""
    rows = vegetation.where(F.col("day").between(req.day_from, req.day_to) & F.dayofmonth("day").isin(*DEKAD_DAYS))
    rows = rows.select("latitude", "longitude", "day", nan_to_null("potential_et").alias("value")).where("value is not null")
    return _cells(rows, req).groupBy(F.lit(VEGETATION_LABEL).alias("parameter"), "cell_id", "day").agg(F.avg("value").alias("value"))


def surveys_for(year: int) -> list[int]:
    """The last soil survey before ``year``, and that year's own if there is one."""
    return [s for s in SOIL_SURVEYS if s < year][-1:] + [s for s in SOIL_SURVEYS if s == year]


def normalize_soil_survey(soil_samples: DataFrame, req: Request) -> DataFrame:
    """Soil results per (parameter, cell), averaged over the surveys around the request start, on each request day.

    Texts that hold no number, missing ones included, count as zero: the survey leaves out what it did not find.
    """
    years = surveys_for(req.day_from.year)
    if not years:
        raise ValueError(f"no soil survey was taken by {req.day_from.year}")
    text = lambda y: F.regexp_replace(F.trim(f"y{y}"), ",", ".")
    result = lambda y: F.when(text(y).rlike(_NUMBER), text(y).try_cast("double")).otherwise(0.0)
    means = [F.avg(result(y)) for y in years]
    per_cell = _cells(soil_samples, req).groupBy("parameter", "cell_id").agg((sum(means[1:], means[0]) / len(means)).alias("value"))
    return add_days_column(per_cell, req.date_from, req.date_to).select("parameter", "cell_id", "day", "value")


def normalize_projected_gw(points: DataFrame, req: Request) -> DataFrame:
    """Groundwater results per (parameter, cell, day) from points in Polish metres (EPSG:2180).

    Results are text: a decimal comma is read as a point and the limit after ``<`` stands for what lies
    below it; other texts hold no result. Repeated rows count once. Rows without a position or a
    day written as dd.mm.yyyy are left out.
    """
    labels = {c: label for factor in req.factors for c, label in GROUNDWATER_LABELS.get(factor, {}).items()}
    if not labels:
        return points.sparkSession.createDataFrame([], "parameter string, cell_id long, day date, value double")
    day = F.when(F.col("sampled_on").rlike(r"^\d{2}\.\d{2}\.\d{4}$"), F.try_to_date("sampled_on", "dd.MM.yyyy"))
    rows = points.dropDuplicates().withColumn("day", day).where(F.col("day").between(req.day_from, req.day_to))
    text = lambda c: F.trim(F.regexp_replace(F.regexp_replace(F.trim(c), ",", "."), "^<", ""))
    result = lambda c: F.when(text(c).rlike(_NUMBER), text(c).try_cast("double"))
    results = F.array(*(F.struct(F.lit(label).alias("parameter"), result(c).alias("value")) for c, label in labels.items()))
    placed = with_pl92_to_wgs84(rows.dropna(subset=["easting", "northing"]), "easting", "northing")
    cells = _cells(placed, req).select("cell_id", "day", F.inline(results)).where("value is not null")
    return cells.groupBy("parameter", "cell_id", "day").agg(F.avg("value").alias("value"))


def normalize_crop_codes(declarations: DataFrame, req: Request) -> DataFrame:
    """Most frequent crop code per cell and year (ties: the smallest), on each request day of that year.

    ``declarations`` has one row per plot with latitude, longitude and a column cYYYY for each year.
    """
    years = [y for y in range(req.day_from.year, req.day_to.year + 1) if f"c{y}" in declarations.columns]
    if not years:
        return declarations.sparkSession.createDataFrame([], "parameter string, cell_id long, day date, value double")
    codes = F.array(*(F.struct(F.lit(y).alias("year"), F.col(f"c{y}").cast("double").alias("code")) for y in years))
    rows = _cells(declarations, req).select("cell_id", F.inline(codes)).where("code is not null")
    # Counted before the choice, so that a cell with many plots is one short list of codes.
    counted = rows.groupBy("cell_id", "year", "code").agg(F.count("*").alias("n"))
    chosen = counted.groupBy("cell_id", "year").agg(F.max_by("code", F.struct("n", -F.col("code"))).alias("value"))
    first = F.greatest(F.lit(req.day_from), F.make_date("year", F.lit(1), F.lit(1)))
    last = F.least(F.lit(req.day_to), F.make_date("year", F.lit(12), F.lit(31)))
    days = F.explode(F.sequence(first, last, F.expr("interval 1 day"))).alias("day")
    return chosen.select(F.lit(CROP_LABEL).alias("parameter"), "cell_id", days, "value")
