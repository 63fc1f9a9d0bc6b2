"""River gauges: sub-daily real-time readings and consolidated daily series.

Gauge rows are keyed by (station_code, measure, day); all reductions are
partial+final aggregates on that key, and the merge of the two series is one
aggregation that picks the preferred origin per key (no window, no self-join).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcube.functions.common import utc_day
from envcube.plans.request import Request

#: Qualification codes of accepted gauge values (good, doubtful).
ACCEPTED_QUALIFICATIONS = (16, 20)
#: Real-time readings cover this many days before the end of the consolidated record.
REALTIME_WINDOW_DAYS = 93
FLOW_LABEL = "Mean daily flow [m3/s]"
KEY = ["station_code", "measure", "day"]


def valid_readings(hydro: DataFrame) -> DataFrame:
    """Accepted qualification and a value present."""
    return hydro.where(F.col("qualification").isin(*ACCEPTED_QUALIFICATIONS) & F.col("value").isNotNull())


def realtime_to_daily(hydro: DataFrame) -> DataFrame:
    """Daily values of real-time readings: highest level (H), mean flow (Q).

    Identical rows count once.
    """
    rt = valid_readings(hydro.where(F.col("series") == "realtime")).dropDuplicates()
    rt = rt.withColumn("day", utc_day("obs_time"))
    value = F.when(F.col("measure") == "H", F.max("value")).otherwise(F.avg("value"))
    return rt.groupBy(*KEY).agg(value.alias("value"))


def consolidated_daily(hydro: DataFrame) -> DataFrame:
    """Daily mean of consolidated rows per gauge, measure and UTC day."""
    c = valid_readings(hydro.where(F.col("series") == "consolidated")).withColumn("day", utc_day("obs_time"))
    return c.groupBy(*KEY).agg(F.avg("value").alias("value"))


def prefer_consolidated(hydro: DataFrame) -> DataFrame:
    """One value per key; a consolidated value wins over a real-time one."""
    both = consolidated_daily(hydro).withColumn("origin", F.lit("consolidated")).unionByName(
        realtime_to_daily(hydro).withColumn("origin", F.lit("realtime"))
    )
    rank = F.when(F.col("origin") == "consolidated", 0).otherwise(1)
    best = F.min_by(F.struct("value", "origin"), rank)
    return both.groupBy(*KEY).agg(best.alias("b")).select(*KEY, "b.value", "b.origin")


def merge_realtime_hydro(hydro: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Consolidated daily series extended by real-time days after its last consolidated day.

    A gauge without consolidated rows takes ``as_of`` minus 93 days as its last day.
    """
    cons = consolidated_daily(hydro).withColumn("origin", F.lit(0))
    rt = realtime_to_daily(hydro).withColumn("origin", F.lit(1))
    fallback = F.lit(dt.date.fromisoformat(as_of) - dt.timedelta(days=REALTIME_WINDOW_DAYS))
    last = cons.groupBy("station_code", "measure").agg(F.max("day").alias("last"))
    rt = rt.join(last, ["station_code", "measure"], "left").where(F.col("day") > F.coalesce("last", fallback))
    return cons.select(*KEY, "value").unionByName(rt.select(*KEY, "value"))


def normalize_hydrometry(hydro: DataFrame, req: Request) -> DataFrame:
    """Daily mean flow in m3/s per gauge within the request period."""
    q = merge_realtime_hydro(hydro.where(F.col("measure") == "Q"), req.as_of)
    q = q.where(F.col("day").between(F.lit(req.day_from), F.lit(req.day_to)))
    return q.select("station_code", "day", F.lit(FLOW_LABEL).alias("parameter"), (F.col("value") / 1000).alias("value"))
