"""Reshaping of source tables and cubes: periods, calendar expansion, long and wide forms.

Sources deliver values per day, per month, per year or per census interval, in long or
wide layouts. These operators bring them to the long ``(parameter, cell_id, day,
value)`` cube. All are narrow projections, ``explode`` over ``sequence`` or single
aggregations, so they stay inside whole-stage code generation; none gathers a group
on one task.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envcube.plans.request import Request


def _one_day() -> Column:
    return F.expr("interval 1 day")


def buffered_period(req: Request, months: int = 1) -> tuple[dt.date, dt.date]:
    """The request period widened by ``months`` calendar months on each side (inclusive)."""

    def shift(d: dt.date, k: int) -> dt.date:
        m = d.month - 1 + k
        y, m = d.year + m // 12, m % 12 + 1
        last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
        return dt.date(y, m, min(d.day, last))

    return shift(req.day_from, -months), shift(req.day_to, months)


def time_cut(df: DataFrame, day_from: dt.date, day_to: dt.date, day: str = "day") -> DataFrame:
    """Rows whose ``day`` lies in the closed range."""
    return df.where(F.col(day).between(F.lit(day_from), F.lit(day_to)))


def expand_month_to_days(df: DataFrame, month: str = "month", out: str = "day") -> DataFrame:
    """Repeat each row on every day of its calendar month (``month`` is any day of it)."""
    first = F.trunc(F.col(month), "month")
    return df.withColumn(out, F.explode(F.sequence(first, F.last_day(first), _one_day())))


def expand_year_to_days(df: DataFrame, day_from: dt.date, day_to: dt.date, year: str = "year", out: str = "day") -> DataFrame:
    """Repeat each yearly row on the days of its year inside the closed request range."""
    lo = F.greatest(F.make_date(F.col(year), F.lit(1), F.lit(1)), F.lit(day_from))
    hi = F.least(F.make_date(F.col(year), F.lit(12), F.lit(31)), F.lit(day_to))
    days = F.when(lo <= hi, F.sequence(lo, hi, _one_day())).otherwise(F.array().cast("array<date>"))
    return df.withColumn(out, F.explode(days))


def monthly_stats_daily(cube: DataFrame, req: Request) -> DataFrame:
    """Minimum, mean and maximum per parameter, cell and calendar month, on each request day.

    ``cube`` holds daily values over the request widened by a month on each side, so a
    request that starts or ends mid-month still sees the whole months it touches. The
    monthly figures are repeated on every day of their month and cut to the request
    period exactly. Output is long: parameters ``<name> min``, ``<name> mean``,
    ``<name> max``.
    """
    lo, hi = buffered_period(req)
    v = time_cut(cube.where(F.col("value").isNotNull()), lo, hi)
    month = F.trunc("day", "month").alias("month")
    stats = v.groupBy("parameter", "cell_id", month).agg(
        F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max")
    )
    long = stats.select(
        "cell_id",
        "month",
        F.explode(
            F.array(*[
                F.struct(F.concat(F.col("parameter"), F.lit(f" {k}")).alias("parameter"), F.col(k).alias("value"))
                for k in ("min", "mean", "max")
            ])
        ).alias("kv"),
    ).select("kv.parameter", "cell_id", "month", "kv.value")
    daily = expand_month_to_days(long)
    return time_cut(daily, req.day_from, req.day_to).select("parameter", "cell_id", "day", "value")


def cell_year_mean(df: DataFrame, keys: list[str], year: str = "year") -> DataFrame:
    """Mean of yearly values per key: first the mean per (key, year), then over years.

    Each year weighs the same whatever the number of rows it has.
    """
    per_year = df.where(F.col("value").isNotNull()).groupBy(*keys, year).agg(F.avg("value").alias("value"))
    return per_year.groupBy(*keys).agg(F.avg("value").alias("value"))


def first_per_group(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """The first row of each group by ascending ``order``; ties go to the smallest whole row.

    A ``min_by`` aggregate, reduced map-side, so a group holding a large share of the
    rows never lands whole in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    by = F.struct(*[(F.col(o) if isinstance(o, str) else o) for o in order], F.struct(*rest))
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), by).alias("__r"))
    return best.select(*keys, *[F.col(f"__r.`{c}`").alias(c) for c in rest]).select(*df.columns)


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; columns a frame lacks are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def select_year_columns(df: DataFrame, years) -> list[str]:
    """Names of the columns that end in one of ``years``."""
    suffixes = tuple(str(y) for y in years)
    return [c for c in df.columns if c.endswith(suffixes)]


def unpivot_years(df: DataFrame, ids: list[str], years, value: str = "value") -> DataFrame:
    """Wide year columns (``..2019``, ``..2020``) to rows ``ids.., year, value``."""
    cols = select_year_columns(df, years)
    long = df.unpivot(ids, cols, "column", value)
    return long.withColumn("year", F.regexp_extract("column", r"(\d{4})$", 1).cast("int")).drop("column")


def wide_to_long(df: DataFrame, ids: list[str], stubs: list[str]) -> DataFrame:
    """Stub-and-year columns (``c2019``, ``cf2019``, ``c2020``, ..) to rows ``ids.., year, <stub>..``."""
    pattern = re.compile(r"^(" + "|".join(sorted(map(re.escape, stubs), key=len, reverse=True)) + r")(\d{4})$")
    by_year: dict[str, dict[str, str]] = {}
    for c in df.columns:
        m = pattern.match(c)
        if m:
            by_year.setdefault(m.group(2), {})[m.group(1)] = c
    rows = [
        F.struct(F.lit(int(y)).alias("year"), *[(F.col(cols[s]) if s in cols else F.lit(None)).alias(s) for s in stubs])
        for y, cols in sorted(by_year.items())
    ]
    return df.select(*ids, F.explode(F.array(*rows)).alias("r")).select(*ids, "r.*")


def long_to_cube(long: DataFrame, columns: list[str]) -> DataFrame:
    """Long ``(day, column, value)`` to one row per day and one column per name given.

    The column names are passed in (a bounded, known list), so the pivot needs no
    extra pass to find them.
    """
    return long.groupBy("day").pivot("column", columns).agg(F.first("value"))


def cube_to_long(cube: DataFrame, columns: list[str]) -> DataFrame:
    """Inverse of :func:`long_to_cube`: ``day, column, value`` for the non-null entries."""
    return cube.unpivot(["day"], columns, "column", "value").where(F.col("value").isNotNull())


def standardize_schema(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """The columns of ``schema`` in its order and types; absent columns are null, bad values null."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{c}`").try_cast(t) if c in present else F.lit(None).cast(t)).alias(c) for c, t in schema.items()
    ])


def pick_date_column(df: DataFrame, candidates: list[str], out: str = "date") -> DataFrame:
    """The first of ``candidates`` the frame has becomes timestamp column ``out`` (null if none)."""
    for c in candidates:
        if c in df.columns:
            return df.withColumn(out, F.try_to_timestamp(F.col(f"`{c}`")))
    return df.withColumn(out, F.lit(None).cast("timestamp"))
