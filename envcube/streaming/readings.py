"""Continuous loading of station readings into the clean observation table.

The readings folder is read as a file stream with an explicit schema; each
micro-batch is validated and merged into the keyed table by
:func:`envcube.operators.ingest.merge_batch`. Progress is checkpointed, and the
merge is idempotent, so a stop and restart neither loses nor double counts rows.
There is no event-time cut-off: a late revision still replaces an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envcube.operators.ingest import merge_batch, read_table
from envcube.sources.tables import read_stream


def start_readings_stream(
    spark: SparkSession,
    readings_path: str,
    stations: DataFrame,
    code_map: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the loader; returns the StreamingQuery.

    A batch rewrites the partitions it touches, so it takes all files that wait, unless ``files_per_batch`` bounds them.
    """
    stream = read_stream(spark, readings_path, "readings", files_per_batch)

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_batch(batch, stations, code_map, table_path, quarantine_path, checkpoint_path + "_staging", f"epoch-{epoch}")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def load_readings_stream(
    spark: SparkSession,
    readings_path: str,
    stations: DataFrame,
    code_map: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
) -> DataFrame:
    """Consume all readings available now, then return the clean table."""
    q = start_readings_stream(spark, readings_path, stations, code_map, table_path, quarantine_path, checkpoint_path)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_table(spark, table_path)
