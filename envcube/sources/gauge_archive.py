"""Daily river levels and flows from an archive of folders, each of which holds one or more hydrological years.

Hydrological year Y runs from 1 November of Y - 1 to 31 October of Y. A folder is named for its year ('2022')
or for the first and last of its years ('2023_2025'); only folders that meet the wanted dates are read.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envcube.plans.storage import folder_names

#: Fields of a line, in order; the files have no header.
LINE = "station_code string, hydro_year int, day_of_month int, level_cm double, flow_m3s double, month int"
#: Codes are kept to the letter: quotes are doubled inside quotes, and no blank is cut off.
CSV = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def hydrological_year(day: dt.date) -> int:
    return day.year + (day.month >= 11)


def year_folders(names: list[str], date_from: str, date_to: str) -> list[str]:
    """The folder names whose years meet the closed date range; other names are passed over."""
    first, last = (hydrological_year(dt.date.fromisoformat(d)) for d in (date_from, date_to))
    years = {name: [int(y) for y in name.split("_")] for name in names if re.fullmatch(r"\d{4}(_\d{4})?", name)}
    return [name for name, y in years.items() if y[0] <= last and y[-1] >= first]


def gauge_days(spark: SparkSession, path: str, date_from: str, date_to: str) -> DataFrame:
    """``station_code, day, level_cm, flow_m3s`` of the days with a level or a flow in the closed date range.

    A line without a code belongs to the gauge whose code is the empty text.
    """
    folders = [f"{path}/{name}" for name in year_folders(folder_names(spark, path), date_from, date_to)]
    if not folders:
        return spark.createDataFrame([], "station_code string, day date, level_cm double, flow_m3s double")
    lines = spark.read.schema(LINE).options(**CSV).csv(folders)
    year = F.col("hydro_year") - F.when(F.col("month") >= 11, 1).otherwise(0)
    day = F.try_to_date(F.format_string("%04d-%02d-%02d", year, "month", "day_of_month"), "yyyy-MM-dd")
    days = lines.select(F.coalesce("station_code", F.lit("")).alias("station_code"), day.alias("day"), "level_cm", "flow_m3s")
    return days.where(F.col("day").between(date_from, date_to) & F.coalesce("level_cm", "flow_m3s").isNotNull())
