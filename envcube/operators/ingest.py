"""Loading station readings into the clean keyed observation table.

Rows are validated (value present and not NaN, known station, mapped code); bad rows
go to a quarantine table with a reason. Good rows are reduced to one row per key
``(station_id, parameter, obs_time)``: the latest ``received_at`` wins, ties go to
the larger value, then to unit, quality and source. The reduction is a ``max``
aggregate, which is partial+final and order independent, so exact repeats and
arrival order never change the result, and a merge of a batch into the table is the
same reduction over table ∪ batch.

The table is Parquet partitioned by ``source`` and ``obs_year``. A merge rewrites
only the partitions a batch touches. It first writes them whole to a staging folder and notes that
they are ready, and then puts them into the table. A stop at any point so leaves the old partitions or
a complete copy of the new ones, and the next merge puts that copy in place before it reads the
table. The notes also hold the highest ``received_at`` merged, so that a restarted loader can
resume after it.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from envcube.functions.common import norm_code
from envcube.operators.joins import bounded_broadcast
from envcube.plans.storage import path_exists

KEY = ["station_id", "parameter", "obs_time"]
PARTITIONS = ["source", "obs_year"]
COLUMNS = ["station_id", "source", "parameter", "obs_time", "value", "unit", "quality", "received_at"]


def validate(readings: DataFrame, stations: DataFrame, code_map: DataFrame) -> DataFrame:
    """Readings with the normalised parameter and ``reason`` (null for good rows)."""
    r = readings.withColumn("parameter", norm_code("parameter"))
    known = stations.select("station_id").distinct().withColumn("__known", F.lit(True))
    codes = code_map.select("source", norm_code("raw_code").alias("parameter")).distinct().withColumn("__mapped", F.lit(True))
    r = r.join(bounded_broadcast(known), "station_id", "left").join(bounded_broadcast(codes), ["source", "parameter"], "left")
    reason = (
        F.when(F.col("value").isNull() | F.isnan("value"), "missing value")
        .when(F.col("__known").isNull(), "unknown station")
        .when(F.col("__mapped").isNull(), "unmapped code")
    )
    return r.withColumn("reason", reason).drop("__known", "__mapped")


def latest_per_key(good: DataFrame) -> DataFrame:
    """One row per key: greatest received_at, ties to the larger value.

    Rows still tied (same key, time and value, e.g. a code sent in two spellings) are
    ordered by unit, quality and source, a present value above a missing one, so the
    result never depends on the order rows arrive in.
    """
    # What decides is all that a row has besides its key, so nothing is shuffled twice.
    best = F.max(F.struct("received_at", "value", "unit", "quality", "source"))
    return good.groupBy(*KEY).agg(best.alias("r")).select(*KEY, "r.*").select(*COLUMNS)


def clean_observations(
    readings: DataFrame, stations: DataFrame, code_map: DataFrame, checked: Observation | None = None
) -> tuple[DataFrame, DataFrame]:
    """(clean table rows, quarantined rows with reason) of a batch of readings.

    Writing the quarantined rows also counts all readings and the quarantined ones into ``checked``.
    """
    v = validate(readings, stations, code_map)
    counted = v if checked is None else v.observe(checked, F.count("*").alias("read"), F.count("reason").alias("quarantined"))
    return latest_per_key(v.where(F.col("reason").isNull()).select(*COLUMNS)), counted.where(F.col("reason").isNotNull())


def _utc_year(df: DataFrame) -> DataFrame:
    micros = F.unix_micros("obs_time")
    days = ((micros - F.pmod(micros, F.lit(86_400_000_000))) / F.lit(86_400_000_000)).cast("int")
    return df.withColumn("obs_year", F.year(F.date_from_unix_date(days)))


def write_table(rows: DataFrame, path: str) -> None:
    """Write clean rows partitioned by source and UTC observation year."""
    _utc_year(rows).write.mode("overwrite").partitionBy("source", "obs_year").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*COLUMNS)


def ingest_readings(
    readings: DataFrame, stations: DataFrame, code_map: DataFrame, table_path: str, quarantine_path: str
) -> dict:
    """Validate, reduce and write a full load; returns the counts read, kept and quarantined."""
    checked = Observation()
    good, bad = clean_observations(readings, stations, code_map, checked)
    write_table(good, table_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    kept = readings.sparkSession.read.parquet(table_path).count()
    return {"read": checked.get["read"], "kept": kept, "quarantined": checked.get["quarantined"]}


_NOTES = "batch_id string, step string, staging string, high_water long, at long"


def _notes(spark: SparkSession, table_path: str) -> DataFrame:
    """What merges into the table noted so far; ``at`` puts the notes in order."""
    path = table_path.rstrip("/") + "_state"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _NOTES)
    return spark.read.schema(_NOTES).json(path)


def _note(spark: SparkSession, table_path: str, batch_id: str, step: str, staging: str, high_water: int | None) -> None:
    row = (batch_id, step, staging, high_water, time.time_ns())
    spark.createDataFrame([row], _NOTES).coalesce(1).write.mode("append").json(table_path.rstrip("/") + "_state")


def merged_high_water(spark: SparkSession, table_path: str) -> dt.datetime | None:
    """Highest received_at merged into the table so far (None before the first merge)."""
    micros = _notes(spark, table_path).where("step = 'merged'").agg(F.max("high_water")).first()[0]
    return None if micros is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


def _put_in_place(spark: SparkSession, staging: str, table_path: str, columns: list[str]) -> None:
    """Replace the table's partitions that a complete staging copy holds; doing it again changes nothing."""
    staged = spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    staged.partitionBy(*columns).parquet(table_path)


def finish_interrupted(spark: SparkSession, table_path: str, columns: list[str]) -> None:
    """Put the partitions in place that a stopped merge had ready."""
    last = _notes(spark, table_path).orderBy(F.desc("at")).first()
    if last is not None and last.step == "ready":
        _put_in_place(spark, last.staging, table_path, columns)
        _note(spark, table_path, last.batch_id, "merged", last.staging, last.high_water)


def replace_partitions(rows: DataFrame, table_path: str, columns: list[str], staging: str, batch_id: str, high_water: int | None = None) -> None:
    """Replace the partitions (by ``columns``) that ``rows`` hold whole, so that a stop loses nothing.

    ``rows`` may be computed from the table itself.
    """
    spark = rows.sparkSession
    rows.write.mode("overwrite").partitionBy(*columns).parquet(staging)
    _note(spark, table_path, batch_id, "ready", staging, high_water)
    _put_in_place(spark, staging, table_path, columns)
    _note(spark, table_path, batch_id, "merged", staging, high_water)


def current_partitions(spark: SparkSession, table_path: str, touched: list[tuple]) -> DataFrame | None:
    """The table's rows in the given (source, year) partitions; None if there is no table yet."""
    if not path_exists(spark, table_path):
        return None
    held = F.lit(False)
    for source, year in touched:
        held = held | ((F.col("source") == source) & (F.col("obs_year") == year))
    return spark.read.parquet(table_path).where(held)


def merge_batch(
    batch: DataFrame,
    stations: DataFrame,
    code_map: DataFrame,
    table_path: str,
    quarantine_path: str,
    staging_path: str,
    batch_id: str,
    in_order: bool = False,
) -> None:
    """Upsert a batch into the keyed table; re-applying a batch changes nothing.

    The touched partitions are read, reduced per key together with the batch, and replaced. With
    ``in_order``, batches arrive by ``received_at``: rows up to the highest one merged are skipped, so a
    restarted loader may start again from the beginning.
    """
    spark = batch.sparkSession
    finish_interrupted(spark, table_path, PARTITIONS)
    if in_order and (merged := merged_high_water(spark, table_path)):
        batch = batch.where(F.col("received_at") > F.lit(merged))
    checked = validate(batch, stations, code_map)
    # The pass that writes the bad rows also finds what the good ones touch: at most sources x years partitions.
    seen, is_good = Observation(), F.col("reason").isNull()
    touched = F.collect_set(F.when(is_good, F.struct(*PARTITIONS))).alias("touched")
    latest = F.max(F.when(is_good, F.unix_micros("received_at"))).alias("latest")
    bad = _utc_year(checked).observe(seen, touched, latest).where("reason is not null").drop("obs_year")
    bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
    found = seen.get
    if not found["touched"]:
        return
    # The batch is reduced once, together with the rows it meets.
    good = checked.where(is_good).select(*COLUMNS)
    current = current_partitions(spark, table_path, [(r.source, r.obs_year) for r in found["touched"]])
    rows = good if current is None else current.select(*COLUMNS).unionByName(good)
    stage = f"{staging_path.rstrip('/')}/{batch_id}"
    replace_partitions(_utc_year(latest_per_key(rows)), table_path, PARTITIONS, stage, batch_id, found["latest"])
