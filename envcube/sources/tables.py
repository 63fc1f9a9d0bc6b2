"""Landing tables of the engine with explicit schemas.

Every scan names its schema so Spark never infers types from data, and so a
column-pruned projection reaches the Parquet reader as a narrow ``ReadSchema``.
Tables live as ``<base>/<name>.parquet`` (a file or a directory of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LATLON = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

SCHEMAS: dict[str, T.StructType] = {
    "catalog": T.StructType(
        [
            T.StructField("source", T.StringType()),
            T.StructField("north", T.DoubleType()),
            T.StructField("south", T.DoubleType()),
            T.StructField("east", T.DoubleType()),
            T.StructField("west", T.DoubleType()),
            T.StructField("t_from", T.DateType()),
            T.StructField("t_to", T.DateType()),
            T.StructField("factors", T.ArrayType(T.StringType())),
            T.StructField("temporal_type", T.StringType()),
            T.StructField("spatial_type", T.IntegerType()),
            T.StructField("quality_rank", T.IntegerType()),
            T.StructField("enabled", T.BooleanType()),
        ]
    ),
    "countries": T.StructType(
        [
            T.StructField("code", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("bbox", T.StructType([T.StructField("sw", _LATLON), T.StructField("ne", _LATLON)])),
        ]
    ),
    "code_map": T.StructType(
        [
            T.StructField("source", T.StringType()),
            T.StructField("raw_code", T.StringType()),
            T.StructField("factor", T.StringType()),
            T.StructField("label", T.StringType()),
            T.StructField("unit", T.StringType()),
        ]
    ),
    "stations": T.StructType(
        [
            T.StructField("station_id", T.LongType()),
            T.StructField("source", T.StringType()),
            T.StructField("station_code", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("height_m", T.DoubleType()),
            T.StructField("country", T.StringType()),
            T.StructField("start_date", T.DateType()),
            T.StructField("end_date", T.DateType()),
        ]
    ),
    "station_periods": T.StructType(
        [
            T.StructField("station_id", T.LongType()),
            T.StructField("element", T.StringType()),
            T.StructField("begin_time", T.TimestampType()),
            T.StructField("end_time", T.TimestampType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("height_m", T.DoubleType()),
        ]
    ),
    "readings": T.StructType(
        [
            T.StructField("station_id", T.LongType()),
            T.StructField("source", T.StringType()),
            T.StructField("parameter", T.StringType()),
            T.StructField("obs_time", T.TimestampType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("unit", T.StringType()),
            T.StructField("quality", T.IntegerType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    "reanalysis": T.StructType(
        [
            T.StructField("latitude", T.FloatType()),
            T.StructField("longitude", T.FloatType()),
            T.StructField("valid_time", T.TimestampType()),
            T.StructField("t2m", T.DoubleType()),
            T.StructField("tp", T.DoubleType()),
            T.StructField("swvl1", T.DoubleType()),
            T.StructField("expver", T.StringType()),
            T.StructField("number", T.IntegerType()),
        ]
    ),
    "water_samples": T.StructType(
        [
            T.StructField("point_code", T.StringType()),
            T.StructField("network", T.StringType()),
            T.StructField("sampled_at", T.TimestampType()),
            T.StructField("param_code", T.StringType()),
            T.StructField("param_label", T.StringType()),
            T.StructField("result_text", T.StringType()),
            T.StructField("unit", T.StringType()),
            T.StructField("qualification", T.IntegerType()),
            T.StructField("support", T.IntegerType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
        ]
    ),
    "hydro_readings": T.StructType(
        [
            T.StructField("station_code", T.StringType()),
            T.StructField("series", T.StringType()),
            T.StructField("measure", T.StringType()),
            T.StructField("obs_time", T.TimestampType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("qualification", T.IntegerType()),
            T.StructField("status", T.StringType()),
        ]
    ),
    "tiles": T.StructType(
        [
            T.StructField("tile_id", T.LongType()),
            T.StructField("layer", T.StringType()),
            T.StructField("epsg", T.IntegerType()),
            T.StructField("x_origin", T.DoubleType()),
            T.StructField("x_step", T.DoubleType()),
            T.StructField("x_skew", T.DoubleType()),
            T.StructField("y_origin", T.DoubleType()),
            T.StructField("y_skew", T.DoubleType()),
            T.StructField("y_step", T.DoubleType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("bands", T.IntegerType()),
            T.StructField("nodata", T.DoubleType()),
            T.StructField("census_from", T.IntegerType()),
            T.StructField("census_to", T.IntegerType()),
        ]
    ),
    "pixels": T.StructType(
        [
            T.StructField("tile_id", T.LongType()),
            T.StructField("band", T.IntegerType()),
            T.StructField("pixel_row", T.IntegerType()),
            T.StructField("pixel_col", T.IntegerType()),
            T.StructField("value", T.DoubleType()),
        ]
    ),
    "farm_plots": T.StructType(
        [
            T.StructField("plot_id", T.LongType()),
            T.StructField("variable", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("value", T.DoubleType()),
            T.StructField(
                "ring",
                T.ArrayType(T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])),
            ),
        ]
    ),
    "withdrawals": T.StructType(
        [
            T.StructField("entity_code", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("volume_m3", T.DoubleType()),
            T.StructField("water_use", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
        ]
    ),
    "soil_samples": T.StructType(
        [
            T.StructField("point_id", T.LongType()),
            T.StructField("parameter", T.StringType()),
            T.StructField("y1995", T.StringType()),
            T.StructField("y2000", T.StringType()),
            T.StructField("y2005", T.StringType()),
            T.StructField("y2010", T.StringType()),
            T.StructField("y2015", T.StringType()),
            T.StructField("y2020", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
        ]
    ),
    "vegetation": T.StructType(
        [
            T.StructField("latitude", T.FloatType()),
            T.StructField("longitude", T.FloatType()),
            T.StructField("day", T.DateType()),
            T.StructField("potential_et", T.DoubleType()),
        ]
    ),
    "gw_quality_points": T.StructType(
        [
            T.StructField("point_id", T.LongType()),
            T.StructField("easting", T.DoubleType()),
            T.StructField("northing", T.DoubleType()),
            T.StructField("sampled_on", T.StringType()),
            T.StructField("aquifer_top_m", T.StringType()),
            T.StructField("ec", T.StringType()),
            T.StructField("ph", T.StringType()),
            T.StructField("arsenic", T.StringType()),
            T.StructField("chlorides", T.StringType()),
            T.StructField("magnesium", T.StringType()),
            T.StructField("phosphates", T.StringType()),
        ]
    ),
    "pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("url", T.StringType()),
            T.StructField("html", T.StringType()),
        ]
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read landing table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the landing tables of one folder: ``Tables(spark, base).readings``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load(self.spark, self.base, name)
        raise AttributeError(name)


def read_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> DataFrame:
    """Stream the files of landing table ``name`` at ``path`` with its declared schema.

    A table stored as one file is streamed from its folder with a file-name filter;
    a table stored as a folder of part files is streamed from that folder. A batch takes all files
    that are there, unless their number or else their size is bounded.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
