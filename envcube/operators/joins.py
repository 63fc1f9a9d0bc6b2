"""Join helpers: broadcast a dimension only behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension (bytes, as Catalyst estimates it) shipped whole to every task.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
#: Largest dimension (rows, counted) shipped whole when the estimate is inconclusive.
MAX_BROADCAST_ROWS = 2_000_000
#: Largest counted dimension (rows x the schema's nominal row width) shipped whole.
MAX_COUNTED_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (no job runs).

    For file scans and the filters, projections and aggregates over them the estimate
    is the scanned size, an upper bound of the real one.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size) if isinstance(size, int) else int(size.toString())


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast when its size is provably small.

    First the optimizer's size estimate is checked (free); when it exceeds
    ``max_bytes`` the rows are counted (one job over the already filtered dimension)
    and both the count and count x nominal row width must stay in bounds. Above them
    the plain DataFrame is returned and Spark plans a shuffle join, which adaptive
    execution may still turn into a broadcast from runtime sizes.
    """
    try:
        if estimated_bytes(dim) <= max_bytes:
            return F.broadcast(dim)
    except Exception:
        pass
    n = dim.limit(max_rows + 1).count()
    width = int(dim._jdf.schema().defaultSize())
    return F.broadcast(dim) if n <= max_rows and n * width <= MAX_COUNTED_BYTES else dim


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a large fact table to a dimension, broadcasting the dimension when small."""
    return fact.join(bounded_broadcast(dim, max_rows), on=on, how=how)


def _place_key(c):
    return F.regexp_replace(F.lower(F.trim(c)), r"\s+", " ")


def geocode_join(df: DataFrame, name: str, gazetteer: DataFrame) -> DataFrame:
    """Add ``lat, lon`` of each row's place ``name`` from a gazetteer ``(name, lat, lon)``.

    Names match case-insensitively with blanks collapsed; unknown places get nulls.
    A name listed twice takes its smallest coordinates, so the result is deterministic.
    """
    g = gazetteer.groupBy(_place_key(F.col("name")).alias("__place")).agg(
        F.min_by(F.struct("lat", "lon"), F.struct("lat", "lon")).alias("__c")
    )
    out = df.withColumn("__place", _place_key(F.col(name))).join(bounded_broadcast(g), "__place", "left")
    return out.withColumns({"lat": F.col("__c.lat"), "lon": F.col("__c.lon")}).drop("__place", "__c")
