"""Streaming daily aggregation of real-time river-gauge readings.

Event-time tumbling windows of one UTC day with a two-day watermark; each window is appended to
the sink once, when the watermark passes it. Progress and window state live in the checkpoint, so a
restarted query resumes where it stopped.

The watermark follows the readings, so the last days of a gauge table stay open for as long as
more may come. ``close`` says that nothing will: it leaves a closing mark, a time stamp beyond all
days, in a folder that the same query reads as its second input. The mark moves the watermark past
every open window and the stream itself appends them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from envcube.functions.common import utc_day
from envcube.sources.hydrometry import ACCEPTED_QUALIFICATIONS
from envcube.sources.tables import SCHEMAS, read_stream

WATERMARK = "2 days"
#: Of files in a batch. Every batch has the cost of its tasks, however small it is, and keeps its rows as state until the next.
BATCH_BYTES = 16 << 20
#: Later than any reading; its own window never closes.
END_OF_TIME = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)
_SCHEMA = SCHEMAS["hydro_readings"]


def _marks(checkpoint_path: str) -> str:
    return checkpoint_path.rstrip("/") + "_closing"


def daily_windows(stream: DataFrame, marks: DataFrame) -> DataFrame:
    """Closed daily windows of valid real-time rows: max level (H), mean flow (Q)."""
    rt = stream.where(
        (F.col("series") == "realtime")
        & F.col("qualification").isin(*ACCEPTED_QUALIFICATIONS)
        & F.col("value").isNotNull()
    )
    rt = rt.unionByName(marks).withWatermark("obs_time", WATERMARK).dropDuplicates(_SCHEMA.fieldNames())
    value = F.when(F.col("measure") == "H", F.max("value")).otherwise(F.avg("value"))
    agg = rt.groupBy(F.window("obs_time", "1 day"), "station_code", "measure").agg(value.alias("value"))
    return agg.select("station_code", "measure", utc_day("window.start").alias("day"), "value")


def start(spark: SparkSession, hydro_path: str, sink_path: str, checkpoint_path: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the append-mode query over the gauge files and closing marks available now."""
    spark.createDataFrame([], _SCHEMA).write.mode("ignore").parquet(_marks(checkpoint_path))
    stream = read_stream(spark, hydro_path, "hydro_readings", files_per_batch, BATCH_BYTES)
    marks = spark.readStream.schema(_SCHEMA).parquet(_marks(checkpoint_path))
    return (
        daily_windows(stream, marks)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def close(spark: SparkSession, checkpoint_path: str) -> None:
    """Let the next run of the query append all open windows; readings that come later are late.

    Closing again changes nothing.
    """
    marked = spark.read.schema(_SCHEMA).parquet(_marks(checkpoint_path))
    if marked.isEmpty():
        mark = {f: None for f in _SCHEMA.fieldNames()} | {"obs_time": END_OF_TIME}
        spark.createDataFrame([mark], _SCHEMA).coalesce(1).write.mode("append").parquet(_marks(checkpoint_path))


def run(spark: SparkSession, hydro_path: str, sink_path: str, checkpoint_path: str) -> DataFrame:
    """Consume a complete gauge table and return its daily values; a run that was stopped is taken up again."""
    for closing in (False, True):
        if closing:
            close(spark, checkpoint_path)
        query = start(spark, hydro_path, sink_path, checkpoint_path)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return spark.read.parquet(sink_path).select("station_code", "measure", "day", "value")
