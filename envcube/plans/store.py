"""One stored table of cell-day values of every source whose observations have a position.

The table is partitioned by source. A load replaces the partitions of the sources it is given and no others; a
load that was stopped is finished or repeated by the next one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envcube.operators import ingest
from envcube.plans.area import NORMALISERS, stage_readings
from envcube.plans.registry import LONG, Reader
from envcube.plans.request import Request
from envcube.plans.storage import run_dir
from envcube.sources import surveys
from envcube.sources.tables import Tables

_DAILY = ("climate_daily", "alpine_daily", "synop_daily", "rain_daily", "meteo_cz", "gw_level", "reanalysis_hourly")
_SAMPLED = ("fr_gw_quality", "fr_sw_quality", "pl_gw_quality", "ua_sw_quality")
STORED: dict[str, Reader] = {
    **{s: NORMALISERS[s] for s in (*_DAILY, *_SAMPLED)},
    "vegetation": lambda t, req: surveys.normalize_vegetation(t.vegetation, req),
    "projected_gw": lambda t, req: surveys.normalize_projected_gw(t.gw_quality_points, req),
}


def load_sources(t: Tables, req: Request, path: str, sources: list[str] | None = None) -> None:
    """Put the rows of the given sources (all of ``STORED`` by default) in the place of those stored under ``path``."""
    ingest.finish_interrupted(t.spark, path, ["source"])
    names = list(sources or STORED)
    t = stage_readings(t, req, names, run_dir(t.spark, "stored_readings"))
    # A row without a parameter marks each source as loaded, so that one without data loses its old rows, too.
    marks = t.spark.createDataFrame([(s,) for s in names], "source string")
    marks = marks.selectExpr("source", "cast(null as string) parameter", "cast(null as long) cell_id", "cast(null as date) day", "cast(null as double) value")
    rows = reduce(DataFrame.unionByName, (STORED[s](t, req).withColumn("source", F.lit(s)).select(*LONG) for s in names), marks)
    # Files of one source and few months each, so that later requests skip most of them by their dates.
    rows = rows.withColumn("month", F.trunc("day", "month")).hint("rebalance", "source", "month").drop("month")
    load = uuid.uuid4().hex
    ingest.replace_partitions(rows, path, ["source"], run_dir(t.spark, "observation_store_staging"), load)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where("parameter is not null").select(*LONG)
