"""Small column helpers shared by every source: days, boxes, numbers and codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone.

    Integer arithmetic on epoch microseconds keeps it exact and inside codegen.
    """
    micros = F.unix_micros(col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null so averages skip it, as missing values should."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def norm_code(c: Column | str) -> Column:
    """Parameter code compared case-insensitively after trimming blanks."""
    return F.lower(F.trim(col(c)))


def f32(c: Column | str) -> Column:
    """Round to 32-bit float, as coordinates are before box tests and cell assignment."""
    return col(c).cast("float")


def in_box_f32(lat: Column | str, lon: Column | str, north: float, south: float, east: float, west: float) -> Column:
    """Closed box test on 32-bit float coordinates and bounds; nulls are outside."""
    la, lo = f32(lat), f32(lon)
    return (
        la.isNotNull()
        & lo.isNotNull()
        & (la >= F.lit(south).cast("float"))
        & (la <= F.lit(north).cast("float"))
        & (lo >= F.lit(west).cast("float"))
        & (lo <= F.lit(east).cast("float"))
    )


def parse_lab_number(text: Column | str) -> Column:
    """Laboratory result text to a number.

    Trimmed, decimal comma read as a point, a leading '<' (detection limit) removed;
    'n.o.', empty or unparsable text and null give null.
    """
    t = F.trim(col(text))
    t = F.regexp_replace(t, ",", ".")
    t = F.regexp_replace(t, "^<\\s*", "")
    return t.try_cast("double")


def below_limit(text: Column | str) -> Column:
    """True when the trimmed result text starts with '<'; null for null text."""
    return F.when(col(text).isNotNull(), F.trim(col(text)).startswith("<"))


def days_between(start: Column, end: Column) -> Column:
    """All days of a closed date interval as an array (empty when end < start)."""
    return F.when(end >= start, F.sequence(start, end, F.expr("interval 1 day"))).otherwise(F.array().cast("array<date>"))


def add_days_column(df: DataFrame, date_from: str, date_to: str, out: str = "day") -> DataFrame:
    """Repeat every row on each day of the closed range ``date_from..date_to``."""
    return df.withColumn(out, F.explode(F.sequence(F.to_date(F.lit(date_from)), F.to_date(F.lit(date_to)), F.expr("interval 1 day"))))


#: Date layouts found in source files, tried in this order: ISO day, dotted day,
#: day-month-name-year, ISO instant with zone, bare year.
DATE_FORMATS = ["yyyy-MM-dd", "dd.MM.yyyy", "dd-MMM-yyyy", "yyyy-MM-dd'T'HH:mm:ssX", "yyyy"]


def parse_dates(text: Column | str, formats: list[str] = DATE_FORMATS) -> Column:
    """Timestamp of the first format that reads the trimmed text; null when none does."""
    t = F.trim(col(text))
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in formats])


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of a calendar month."""
    return F.make_date(col(year), col(month), F.lit(1))


def clamp_future_date(day: Column | str, today: Column) -> Column:
    """Dates in a year after today's year become today (open-ended sentinels such as year 3999)."""
    d = col(day)
    return F.when(F.year(d) > F.year(today), today).otherwise(d)


def parse_cell_label(label: Column | str) -> Column:
    """Hex cell token from a column label ``... CellId: <hex> (suffix)``; null when absent."""
    stripped = F.regexp_replace(col(label), r"\s*\([^)]*\)\s*$", "")
    token = F.regexp_extract(stripped, r"CellId:\s*([0-9a-fA-F]+)", 1)
    return F.when(token != "", F.lower(token))


def truncate_code(code: Column | str, width: int = 10) -> Column:
    """The first ``width`` characters of a station code."""
    return F.substring(col(code), 1, width)


def gauge_entity(code: Column | str) -> Column:
    """Gauge codes of at most 8 characters name a site, longer ones a station."""
    return F.when(F.length(col(code)) <= 8, "site").when(col(code).isNotNull(), "station")


def withdrawal_entity(code: Column | str) -> Column:
    """Withdrawal codes starting ``OPR`` name a structure, ``PTP`` a point; others null."""
    c = F.upper(F.trim(col(code)))
    return F.when(c.startswith("OPR"), "structure").when(c.startswith("PTP"), "point")


def clamp_negative(c: Column | str) -> Column:
    """Negative values become zero; null stays null."""
    return F.when(col(c) < 0, F.lit(0.0)).otherwise(col(c))
