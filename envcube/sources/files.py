"""Raw source files as DataFrames: the CSV and JSON shapes the station services deliver.

Each reader is a plain ``spark.read`` with an explicit layout, so a folder of thousands
of downloaded files is one distributed scan. Readers that must find a header or skip a
preamble inside each file read every file as one text row (``wholetext``) and split it
into numbered lines with ``posexplode``; such files are single station downloads of a
few megabytes, far below a task's memory.

Files whose header differs from file to file come back as ``fields``, a
``map<string,string>`` from column name to raw text, next to the file and line number;
a normaliser then picks and casts the columns it knows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envcube.plans.request import Box

#: Day stamps such as ``05-mar-2020`` that open the data block of a station file.
DAY_MON_YEAR = r"^\s*\d{1,2}-[A-Za-z]{3}-\d{4}"


#: Character sets the CSV reader decodes itself.
_READER_CHARSETS = {"iso-8859-1", "latin1", "us-ascii", "utf-8", "utf8", "utf-16", "utf-16be", "utf-16le", "utf-32"}


def _byte_translation(encoding: str) -> tuple[str, str]:
    """Characters that differ between ISO-8859-1 and the single-byte ``encoding``, as two strings.

    Read as ISO-8859-1, byte ``b`` becomes character ``chr(b)``; translating each such
    character to ``bytes([b]).decode(encoding)`` gives the text in ``encoding`` exactly.
    Bytes the code page leaves undefined stay as read.
    """
    src, dst = [], []
    for b in range(256):
        try:
            ch = bytes([b]).decode(encoding)
        except UnicodeDecodeError:
            continue
        if ch != chr(b):
            src.append(chr(b))
            dst.append(ch)
    return "".join(src), "".join(dst)


def scan_headerless_csv(spark: SparkSession, path: str, names: list[str], encoding: str = "windows-1250", sep: str = ",") -> DataFrame:
    """CSV files without a header line; columns take ``names`` in order, all as text.

    Single-byte code pages the CSV reader does not know (such as windows-1250) are read
    as ISO-8859-1 and mapped character by character, inside the scan's stage.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    reader = spark.read.schema(schema).option("header", False).option("sep", sep)
    if encoding.lower() in _READER_CHARSETS:
        return reader.option("encoding", encoding).csv(path)
    src, dst = _byte_translation(encoding)
    df = reader.option("encoding", "iso-8859-1").csv(path)
    return df.select(*[F.translate(F.col(n), src, dst).alias(n) for n in names])


def scan_semicolon_csv(spark: SparkSession, path: str, drop_positions: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """``;``-separated UTF-8 files with a header and a byte-order mark.

    Malformed lines are skipped, the columns at ``drop_positions`` (0-based) are dropped,
    as are columns without a name; the mark is removed from the first column name.
    """
    df = (
        spark.read.option("header", True).option("sep", ";").option("encoding", "UTF-8")
        .option("mode", "DROPMALFORMED").csv(path)
    )
    names = [c.lstrip("\ufeff") for c in df.columns]
    df = df.toDF(*names)
    keep = [
        c for i, c in enumerate(names)
        if i not in drop_positions and c.strip() and not c.startswith("Unnamed") and not c.startswith("_c")
    ]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, line_no, line``: every line of every file, numbered from 0 within its file."""
    whole = spark.read.text(path, wholetext=True).withColumn("file", F.col("_metadata.file_path"))
    lines = whole.select("file", F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("line_no", "line"))
    return lines.where(F.length(F.trim("line")) > 0)


def scan_csv_skip_preamble(
    spark: SparkSession, path: str, skip: int, names: list[str], sep: str = ",", date_format: str | None = None
) -> DataFrame:
    """Files that open with ``skip`` preamble lines: the first ``len(names)`` fields of every later line.

    With ``date_format`` the first column is parsed as a date (bad text gives null).
    """
    lines = _numbered_lines(spark, path).where(F.col("line_no") >= skip)
    fields = F.split(F.col("line"), sep)
    out = lines.select("file", "line_no", *[F.trim(fields.getItem(i)).alias(n) for i, n in enumerate(names)])
    if date_format:
        out = out.withColumn(names[0], F.try_to_timestamp(F.col(names[0]), F.lit(date_format)).cast("date"))
    return out


def scan_csv_find_header(spark: SparkSession, path: str, first_data: str = DAY_MON_YEAR, sep: str = ",") -> DataFrame:
    """Files whose header is the line before the first data line (one matching ``first_data``).

    Returns ``file, line_no, fields`` for the data lines; a file without a data line
    contributes no rows.
    """
    lines = _numbered_lines(spark, path)
    w = Window.partitionBy("file")
    start = F.min(F.when(F.col("line").rlike(first_data), F.col("line_no"))).over(w)
    lines = lines.withColumn("start", start).where(F.col("start").isNotNull())
    # The header is the last non-empty line above the first data line.
    header = F.max_by(F.col("line"), F.col("line_no"))
    headers = lines.where(F.col("line_no") < F.col("start")).groupBy("file").agg(header.alias("header"))
    data = lines.where(F.col("line_no") >= F.col("start")).join(headers, "file")
    names = F.transform(F.split("header", sep), lambda c: F.trim(c))
    values = F.transform(F.split("line", sep), lambda c: F.trim(c))
    width = F.least(F.size(names), F.size(values))
    fields = F.map_from_arrays(F.slice(names, 1, width), F.slice(values, 1, width))
    return data.select("file", "line_no", fields.alias("fields"))


def scan_header_values_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON documents ``{"data": {"data": {"header": "a,b,..", "values": [[..], ..]}}}``.

    One row per value row: ``file, row_no, fields`` with the header names as keys.
    """
    schema = T.StructType([
        T.StructField("data", T.StructType([
            T.StructField("data", T.StructType([
                T.StructField("header", T.StringType()),
                T.StructField("values", T.ArrayType(T.ArrayType(T.StringType()))),
            ])),
        ])),
    ])
    doc = spark.read.schema(schema).option("multiLine", True).json(path).withColumn("file", F.col("_metadata.file_path"))
    body = doc.select("file", F.col("data.data.header").alias("header"), F.col("data.data.values").alias("values"))
    rows = body.select("file", "header", F.posexplode("values").alias("row_no", "row"))
    names = F.transform(F.split("header", ","), lambda c: F.trim(c))
    width = F.least(F.size(names), F.size("row"))
    return rows.select("file", "row_no", F.map_from_arrays(F.slice(names, 1, width), F.slice("row", 1, width)).alias("fields"))


def scan_station_json(spark: SparkSession, path: str) -> DataFrame:
    """Station lists ``{"stations": [{"id", "name", "lat", "lon"}, ..]}`` as rows."""
    station = T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ])
    schema = T.StructType([T.StructField("stations", T.ArrayType(station))])
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    return doc.select(F.explode("stations").alias("s")).select("s.id", "s.name", "s.lat", "s.lon")


def scan_paged_json(spark: SparkSession, path: str, record: T.StructType) -> DataFrame:
    """A folder of result pages ``{"data": [record, ..], ..}``: the union of all pages' records."""
    schema = T.StructType([T.StructField("data", T.ArrayType(record))])
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    return doc.select(F.explode("data").alias("r")).select("r.*")


def scan_csv_bbox(spark: SparkSession, path: str, box: Box, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """CSV files with a header, rows whose ``lat``/``lon`` lie in the closed box.

    Coordinates that do not parse as numbers are outside.
    """
    df = spark.read.option("header", True).csv(path)
    la, lo = F.col(lat).try_cast("double"), F.col(lon).try_cast("double")
    return df.where(la.between(box.south, box.north) & lo.between(box.west, box.east))


def scan_countries(spark: SparkSession, path: str, region: str = "Europe") -> DataFrame:
    """Country map ``{"PL": {"name", "region", "bbox": {"sw": {lat, lon}, "ne": {..}}}, ..}`` as rows.

    Only countries of ``region`` are kept; the result has the ``countries`` table layout.
    """
    latlon = "struct<lat: double, lon: double>"
    entry = f"struct<name: string, region: string, bbox: struct<sw: {latlon}, ne: {latlon}>>"
    text = spark.read.text(path, wholetext=True)
    m = F.from_json(F.col("value"), f"map<string, {entry}>")
    rows = text.select(F.explode(m).alias("code", "c"))
    return rows.where(F.col("c.region") == region).select("code", "c.name", "c.region", "c.bbox")
