"""Text members of zip archives as DataFrames, without unpacking the archives first.

``ZipLines`` is a Spark data source. Each archive member is a partition of its own: its task opens
the archive where it lies, seeks the member and unpacks it while it reads, so neither an archive
nor a member has to fit into memory, and a lost task repeats one member. Only the archives' tables of
contents are read while Spark plans the scan.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

_BATCH = 50_000  # lines


def _file_system(path: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


@dataclass
class Member(InputPartition):
    archive: str
    name: str


class _ZipReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path, self.encoding = options["path"], options.get("encoding", "utf-8")
        self.wanted = re.compile(options.get("member", ""))

    def partitions(self) -> list[Member]:
        from pyarrow.fs import FileSelector, FileType

        fs, path = _file_system(self.path)
        info = fs.get_file_info(path)
        files = [info] if info.type == FileType.File else fs.get_file_info(FileSelector(path, recursive=True))
        found = []
        for archive in sorted(f.path for f in files if f.path.lower().endswith(".zip")):
            with fs.open_input_file(archive) as file, zipfile.ZipFile(file) as members:
                found += [Member(archive, m.filename) for m in members.infolist() if not m.is_dir() and self.wanted.search(m.filename)]
        return found or [Member("", "")]  # Spark asks for one partition at least

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        if not partition.archive:
            return
        fs, _ = _file_system(self.path)
        with fs.open_input_file(partition.archive) as file, zipfile.ZipFile(file) as members, members.open(partition.name) as raw:
            lines: list[str] = []
            first = 0
            for line in io.TextIOWrapper(raw, self.encoding):
                lines.append(line.rstrip("\n"))
                if len(lines) == _BATCH:
                    yield self._batch(partition, first, lines)
                    first, lines = first + len(lines), []
            yield self._batch(partition, first, lines)

    @staticmethod
    def _batch(member: Member, first: int, lines: list[str]) -> pa.RecordBatch:
        n = len(lines)
        columns = [pa.array([member.archive] * n, pa.string()), pa.array([member.name] * n, pa.string())]
        columns += [pa.array(range(first, first + n), pa.int64()), pa.array(lines, pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["archive", "member", "line_no", "line"])


class ZipLines(DataSource):
    """Lines of all archive members below a path whose name matches the option ``member``."""

    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> str:
        return "archive string, member string, line_no long, line string"

    def reader(self, schema) -> DataSourceReader:
        return _ZipReader(self.options)


def scan_zip_csv(spark: SparkSession, path: str, names: list[str], member: str = "", encoding: str = "utf-8", sep: str = ",") -> DataFrame:
    """Lines without a header in the members whose name matches ``member``: one text column for each of ``names``.

    ``path`` is an archive or a folder of archives. Missing fields are null, surplus ones are left out.
    The columns archive, member and line_no tell where a line stands.
    """
    spark.dataSource.register(ZipLines)
    lines = spark.read.format("zip_lines").option("member", member).option("encoding", encoding).load(path)
    fields = F.from_csv("line", F.lit(", ".join(f"`{n}` string" for n in names)), {"sep": sep})
    return lines.where(F.trim("line") != "").select("archive", "member", "line_no", fields.alias("f")).select("archive", "member", "line_no", "f.*")


def join_file_families(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that two families of files both have, by ``keys``; where both have a column, ``one`` gives it."""
    return one.join(other.select(*keys, *(c for c in other.columns if c not in one.columns)), keys)


def synoptic_days(spark: SparkSession, path: str, date_from: str, date_to: str) -> DataFrame:
    """Daily temperature and precipitation per station from a folder of the synoptic service's archives.

    Temperatures stand in members with ``_t`` in their name, precipitation in the others. Only
    station-days found in both count. Lines whose date or station is no number are left out.
    """

    def family(member: str, value: str) -> DataFrame:
        raw = scan_zip_csv(spark, path, ["station_id", "year", "month", "day", value], member)
        year, month, day = (F.col(c).try_cast("int") for c in ("year", "month", "day"))
        date = F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")
        rows = raw.select(F.trim("station_id").try_cast("long").alias("station_id"), date.alias("day"), F.trim(value).try_cast("double").alias(value))
        return rows.where(F.col("day").between(date_from, date_to)).dropna()

    return join_file_families(family("_t", "temperature"), family("^(?!.*_t)", "precipitation"), ["station_id", "day"])
