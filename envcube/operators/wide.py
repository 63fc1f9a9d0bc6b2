"""The cube as users download it: a CSV table with a row per day and a column per (parameter, cell).

A column's name is the parameter, ``|`` and the cell's token. Characters of a parameter that would
break the header (``%``, ``|``, quotes, commas, line breaks, blanks at the ends) are written as ``%`` and
their hex code, so every name reads back exactly. Lines are put together from the day's own values,
not from a pivot, so a table of a hundred thousand columns needs no plan of that width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envcube.functions.s2 import from_token, token

#: Written as % and their code; % itself has to come first.
_ESCAPED = "%|\",\r\n"


def encoded_name(parameter: Column) -> Column:
    for c in _ESCAPED:
        parameter = F.replace(parameter, F.lit(c), F.lit(f"%{ord(c):02X}"))
    return F.regexp_replace(F.regexp_replace(parameter, "^ ", "%20"), " $", "%20")


def decoded_name(name: Column) -> Column:
    for c in " " + _ESCAPED[::-1]:
        name = F.replace(name, F.lit(f"%{ord(c):02X}"), F.lit(c))
    return name


def write_wide_cube(cube: DataFrame, path: str, max_columns: int) -> DataFrame:
    """Write the cube's non-null values as a wide table; fail above ``max_columns`` (parameter, cell) pairs.

    Returns what was written in long form: day, parameter, token, value.
    """
    spark = cube.sparkSession
    present = cube.where(F.col("value").isNotNull()).select("day", "parameter", token("cell_id").alias("token"), "value")
    # The header has to be known as a whole, so it is limited; nothing else passes through the driver.
    pairs = present.select("parameter", "token").distinct().orderBy("parameter", "token").limit(max_columns + 1)
    pairs = pairs.select("*", F.concat(encoded_name(F.col("parameter")), F.lit("|"), "token").alias("name")).collect()
    if len(pairs) > max_columns:
        raise ValueError(f"more than {max_columns} (parameter, cell) columns")
    header = ",".join(["day", *(r.name for r in pairs)])
    places = spark.createDataFrame([(r.parameter, r.token, i) for i, r in enumerate(pairs, 1)], "parameter string, token string, place int")
    placed = present.join(places, ["parameter", "token"])
    gap = F.col("place") - F.lag("place", 1, 0).over(Window.partitionBy("day").orderBy("place"))
    entry = F.concat(F.expr("repeat(',', gap)"), F.col("value").cast("string"))
    days = placed.withColumn("gap", gap).groupBy("day").agg(F.array_sort(F.collect_list(F.struct("place", entry.alias("text")))).alias("e"), F.max("place").alias("last"))
    line = F.concat(F.col("day").cast("string"), F.array_join("e.text", ""), F.expr(f"repeat(',', {len(pairs)} - last)"))
    # The line is the one column that is written, and its name the header; the separator occurs in neither.
    days.orderBy("day").select(line.alias(header)).write.option("header", True).option("sep", "\x01").option("quote", "").csv(path)
    return present


def read_wide_cube(spark: SparkSession, path: str) -> DataFrame:
    """parameter, cell_id, day and value of every entry of a table that ``write_wide_cube`` wrote."""
    lines = spark.read.text(path).select(F.split("value", ",", -1).alias("fields"))
    is_header = F.col("fields")[0] == "day"
    names = lines.where(is_header).distinct().select(F.posexplode("fields").alias("place", "name")).where("place > 0")
    cell = F.substring_index("name", "|", -1)
    parameter = F.expr("left(name, length(name) - length(substring_index(name, '|', -1)) - 1)")
    names = names.select("place", decoded_name(parameter).alias("parameter"), from_token(cell).alias("cell_id"))
    entries = lines.where(~is_header).select(F.col("fields")[0].cast("date").alias("day"), F.posexplode("fields").alias("place", "text"))
    entries = entries.where("place > 0 and text <> ''").join(names, "place")
    return entries.select("parameter", "cell_id", "day", F.col("text").cast("double").alias("value"))
