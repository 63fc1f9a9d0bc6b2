"""Regular daily series and gap filling of the long cube (parameter, cell_id, day, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envcube.operators.joins import bounded_broadcast
from envcube.plans.storage import shared_dir


def resample_daily_spine(cube: DataFrame) -> DataFrame:
    """Every day from each (parameter, cell) pair's first to last valued day; gaps null."""
    present = cube.where(F.col("value").isNotNull())
    span = present.groupBy("parameter", "cell_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    spine = span.select("parameter", "cell_id", F.explode(F.sequence("d0", "d1", F.expr("interval 1 day"))).alias("day"))
    values = present.groupBy("parameter", "cell_id", "day").agg(F.avg("value").alias("value"))
    return spine.join(values, ["parameter", "cell_id", "day"], "left")


def ordered_fill_per_cell(cube: DataFrame) -> DataFrame:
    """Daily spine per (parameter, cell) with gaps taking the latest earlier value (else the next)."""
    spine = resample_daily_spine(cube)
    w = Window.partitionBy("parameter", "cell_id").orderBy("day")
    before = F.last("value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("value", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    return spine.select("parameter", "cell_id", "day", F.coalesce(before, after).alias("value"))


def ordered_fill_global(cube: DataFrame) -> DataFrame:
    """Forward then backward fill down the global (day, cell) order of each parameter.

    The spine is every day present for a parameter times every cell present for it.
    Filling runs in two levels so no window ever spans a whole parameter: within a
    (parameter, day) block the fill is a window over that day's cells; across blocks
    a per-day summary (last and first value of the day) is carried forward and
    backward by a window over the few summary rows of the parameter.
    """
    present = cube.where(F.col("value").isNotNull())
    values = present.groupBy("parameter", "cell_id", "day").agg(F.avg("value").alias("value"))
    # The spine, the day blocks and the carry summary all read these means: they are
    # computed once and written to the shared checkpoint folder, so the upstream plan
    # never runs more than once.
    shared_dir(cube.sparkSession)
    values = values.checkpoint()
    days = values.select("parameter", "day").distinct()
    cells = values.select("parameter", "cell_id").distinct()
    spine = cells.join(bounded_broadcast(days), "parameter")
    grid = spine.join(values, ["parameter", "cell_id", "day"], "left")

    block = Window.partitionBy("parameter", "day").orderBy("cell_id")
    grid = grid.select(
        "parameter",
        "cell_id",
        "day",
        "value",
        F.last("value", ignorenulls=True).over(block.rowsBetween(Window.unboundedPreceding, 0)).alias("fwd"),
        F.first("value", ignorenulls=True).over(block.rowsBetween(0, Window.unboundedFollowing)).alias("bwd"),
    )
    last_of_day = F.max_by("value", "cell_id")
    first_of_day = F.min_by("value", "cell_id")
    summary = values.groupBy("parameter", "day").agg(last_of_day.alias("day_last"), first_of_day.alias("day_first"))
    carry = Window.partitionBy("parameter").orderBy("day")
    summary = summary.select(
        "parameter",
        "day",
        F.last("day_last", ignorenulls=True).over(carry.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_last"),
        F.first("day_first", ignorenulls=True).over(carry.rowsBetween(1, Window.unboundedFollowing)).alias("next_first"),
    )
    out = grid.join(bounded_broadcast(summary), ["parameter", "day"])
    filled = F.coalesce("fwd", "prev_last", "bwd", "next_first")
    return out.select("parameter", "cell_id", "day", filled.alias("value"))
