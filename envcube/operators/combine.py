"""Combining per-source results into the cube users receive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUBE_KEY = ["parameter", "cell_id", "day"]


def combine_sources(per_source: DataFrame) -> DataFrame:
    """Unweighted mean over sources of per-source (parameter, cell, day) values.

    Each source counts once per key: its rows are first reduced to one value, then
    the sources are averaged. Both aggregations share one hash partitioning on the
    cube key, so the plan has a single shuffle, and a key holds at most one row per
    source, so no key can be hot.
    """
    present = per_source.where(F.col("value").isNotNull()).repartition(*CUBE_KEY)
    one_per_source = present.groupBy(*CUBE_KEY, "source").agg(F.avg("value").alias("value"))
    return one_per_source.groupBy(*CUBE_KEY).agg(F.avg("value").alias("value"))


def tag_sources_separate(per_source: DataFrame) -> DataFrame:
    """Keep sources apart: the parameter name carries its source, nothing is averaged."""
    tagged = F.concat(F.col("parameter"), F.lit(" ("), F.col("source"), F.lit(")"))
    return per_source.select(tagged.alias("parameter"), "cell_id", "day", "value")


def monthly_cell_stats(per_source: DataFrame) -> DataFrame:
    """Minimum, mean and maximum per (source, parameter, cell, calendar month) of daily values."""
    month = F.trunc("day", "month").alias("month")
    return per_source.groupBy("source", "parameter", "cell_id", month).agg(
        F.min("value").alias("min_value"), F.avg("value").alias("mean_value"), F.max("value").alias("max_value")
    )
