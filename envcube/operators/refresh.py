"""A stored cell-day cube that follows late and revised readings without being rebuilt.

The cube rests on the keyed observation table of :mod:`envcube.operators.ingest`. A batch is merged
into that table; then only the cell-days that the batch touches are computed again from it. They are
not corrected by differences, so the cube equals a full build however often readings are revised.
Both tables are replaced by partitions of source and year, and a stop at any point loses nothing: the
same batch can be applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcube.functions.common import utc_day
from envcube.operators import ingest
from envcube.operators.joins import bounded_broadcast
from envcube.plans.request import Request
from envcube.plans.storage import run_dir
from envcube.sources.station_readings import requested_codes
from envcube.sources.stations import assign_cells

COLUMNS = ["source", "parameter", "cell_id", "day", "value", "n_readings"]
CELL_DAY = ["source", "cell_id", "day"]


def observation_cube(
    observations: DataFrame, stations: DataFrame, code_map: DataFrame, req: Request, cell_days: DataFrame | None = None
) -> DataFrame:
    """Mean and number of clean observations per (source, parameter, cell, day), for the level and factors of ``req``.

    With ``cell_days`` (source, cell_id, day), only these are computed.
    """
    codes = requested_codes(code_map, req.factors).withColumnRenamed("code", "parameter")
    cells = bounded_broadcast(assign_cells(stations, req.level).drop("token"))
    placed = observations.join(codes, ["source", "parameter"]).join(cells, "station_id")
    placed = placed.select("source", F.col("label").alias("parameter"), "cell_id", utc_day("obs_time").alias("day"), "value")
    if cell_days is not None:
        placed = placed.join(cell_days, CELL_DAY, "left_semi")
    return placed.groupBy("source", "parameter", "cell_id", "day").agg(F.avg("value").alias("value"), F.count("*").alias("n_readings"))


def _with_year(cube: DataFrame) -> DataFrame:
    return cube.withColumn("obs_year", F.year("day"))


def build_cube(observations_path: str, cube_path: str, stations: DataFrame, code_map: DataFrame, req: Request) -> None:
    """Write the cube of a whole observation table."""
    observations = ingest.read_table(stations.sparkSession, observations_path)
    _with_year(observation_cube(observations, stations, code_map, req)).write.partitionBy(*ingest.PARTITIONS).parquet(cube_path)


def refresh_cube(
    batch: DataFrame,
    stations: DataFrame,
    code_map: DataFrame,
    req: Request,
    observations_path: str,
    cube_path: str,
    work_path: str,
    batch_id: str,
) -> None:
    """Merge a batch of readings into the observation table and bring the cell-days it touches up to date."""
    spark = batch.sparkSession
    ingest.merge_batch(batch, stations, code_map, observations_path, f"{work_path}/quarantine", f"{work_path}/observations", batch_id)
    ingest.finish_interrupted(spark, cube_path, ingest.PARTITIONS)
    cells = bounded_broadcast(assign_cells(stations, req.level).drop("token"))
    good = ingest.validate(batch, stations, code_map).where("reason is null")
    touched = good.select("source", "station_id", utc_day("obs_time").alias("day")).distinct().join(cells, "station_id")
    path = f"{run_dir(spark, 'refreshed_cell_days')}"
    touched.select(*CELL_DAY).distinct().write.parquet(path)
    touched = spark.read.parquet(path)
    parts = [(r.source, r.y) for r in touched.select("source", F.year("day").alias("y")).distinct().collect()]  # sources x years
    if not parts:
        return
    observations = ingest.current_partitions(spark, observations_path, parts).select(*ingest.COLUMNS)
    fresh = observation_cube(observations, stations, code_map, req, touched)
    stored = ingest.current_partitions(spark, cube_path, parts)
    if stored is not None:
        fresh = stored.select(*COLUMNS).join(touched, CELL_DAY, "left_anti").unionByName(fresh)
    ingest.replace_partitions(_with_year(fresh), cube_path, ingest.PARTITIONS, f"{work_path}/cube/{batch_id}", batch_id)


def read_cube(spark, cube_path: str) -> DataFrame:
    return spark.read.parquet(cube_path).select(*COLUMNS)
