"""Station requests that are answered even if a source cannot be read, with a report on every source."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envcube.operators.combine import combine_sources
from envcube.plans.catalog import prune_sources
from envcube.plans.request import Request
from envcube.plans.storage import path_exists
from envcube.sources.station_readings import counted_cell_day_mean
from envcube.sources.tables import SCHEMAS, Tables

#: Sources that are read side by side.
AT_ONCE = 4
_STORED = "source string, parameter string, cell_id long, day date, value double, n_readings long"
_REPORT = "source string, status string, error string, rows_in long, rows_out long, aggregated boolean"


def readings_of(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Readings of one source in a table that is partitioned by source; none if it has no partition."""
    folder = f"{path}/source={source}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], SCHEMAS["readings"])
    return spark.read.schema(SCHEMAS["readings"]).option("basePath", path).parquet(folder)


def answer_by_source(t: Tables, req: Request, readings_path: str, out_dir: str) -> DataFrame:
    """Write the combined cube of all sources that can be read, and return the report that is written next to it.

    The report has a row for each source the catalog keeps for the request. ``status`` is ok, empty or
    failed; ``error`` says why a source failed. ``rows_in`` readings were averaged into ``rows_out`` values,
    and ``aggregated`` tells whether any value stands for more than one reading. These counts come from
    the stored values, so that repeated tasks cannot distort them. Each source is a Spark job of its own:
    one that fails takes no other with it.
    """
    spark = t.spark
    kept = sorted(r.source for r in prune_sources(t.catalog, req).select("source").collect())  # a few dozen at most
    per_source = f"{out_dir}/per_source"

    def store(source: str) -> str | None:
        try:
            cube = counted_cell_day_mean(readings_of(spark, readings_path, source), t.stations, t.code_map, req)
            cube.drop("source").write.parquet(f"{per_source}/source={source}")
        except Py4JJavaError as error:
            return error.java_exception.toString().splitlines()[0]
        except PySparkException as error:
            return str(error).strip().partition("\n")[0] or type(error).__name__
        return None

    with ThreadPoolExecutor(AT_ONCE) as pool:
        errors = dict(zip(kept, pool.map(store, kept)))
    readable = [f"{per_source}/source={s}" for s in kept if errors[s] is None]
    stored = spark.createDataFrame([], _STORED)
    if readable:
        stored = spark.read.schema(_STORED).option("basePath", per_source).parquet(*readable)
    combine_sources(stored).write.parquet(f"{out_dir}/cube")
    counts = stored.groupBy("source").agg(F.sum("n_readings").alias("n_in"), F.count("*").alias("n_out"))
    report = spark.createDataFrame(list(errors.items()), "source string, error string").join(counts, "source", "left")
    read = lambda c: F.when(F.col("error").isNull(), F.coalesce(c, F.lit(0)))
    status = F.when(F.col("error").isNotNull(), "failed").when(F.col("n_out") > 0, "ok").otherwise("empty")
    report = report.select("source", status.alias("status"), "error", read("n_in").alias("rows_in"), read("n_out").alias("rows_out"))
    report.withColumn("aggregated", F.col("rows_in") > F.col("rows_out")).write.json(f"{out_dir}/metadata")
    return spark.read.schema(_REPORT).json(f"{out_dir}/metadata")
