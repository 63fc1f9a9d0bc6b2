"""Sources that users add at run time, next to the built-in ones.

An added source has a catalog entry (what it offers, where and when) and a reader. It then takes
part in every request that asks for one of its factors inside its box and period, and shows up in the
request's metadata, without any change to this package::

    sources = SourceRegistry()
    sources.register(AddedSource("buoys", ("temperature",), Box(60, 50, 10, 0), "2022-01-01", data_source("my_buoys")))

``my_buoys`` may be any format that Spark can read, such as a Python data source that was registered
with ``spark.dataSource.register``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcube.functions.common import in_box_f32, nan_to_null
from envcube.plans.request import Box, Request
from envcube.sources.stations import with_point_cell
from envcube.sources.tables import SCHEMAS, Tables

#: Gives the rows of one source for a request: parameter, cell_id, day, value.
Reader = Callable[[Tables, Request], DataFrame]

LONG = ["source", "parameter", "cell_id", "day", "value"]


@dataclass(frozen=True)
class AddedSource:
    """A source's catalog entry and reader; without ``date_to`` it goes on up to today."""

    name: str
    factors: tuple[str, ...]
    box: Box
    date_from: str
    reader: Reader
    date_to: str | None = None
    temporal_type: str = "daily"
    spatial_type: int = 1
    quality_rank: int = 1


def data_source(format: str, path: str | None = None, **options: str) -> Reader:
    """Reader over any Spark data source of points: latitude, longitude, day, parameter and value.

    The source gets the request's bounds as options (north, south, east, west, date_from, date_to),
    so that it need not deliver more; rows beyond them are dropped all the same. Values are
    averaged per cell and day.
    """

    def read(t: Tables, req: Request) -> DataFrame:
        b = req.box
        bounds = {"north": b.north, "south": b.south, "east": b.east, "west": b.west, "date_from": req.date_from, "date_to": req.date_to}
        points = t.spark.read.format(format).options(**{**bounds, **options}).load(path)
        points = points.select("latitude", "longitude", "day", "parameter", nan_to_null("value").alias("value"))
        inside = F.col("day").between(req.day_from, req.day_to) & in_box_f32("latitude", "longitude", b.north, b.south, b.east, b.west)
        cells = with_point_cell(points.where(inside & F.col("value").isNotNull()), "latitude", "longitude", req.level)
        return cells.groupBy("parameter", "cell_id", "day").agg(F.avg("value").alias("value"))

    return read


class SourceRegistry:
    """The added sources of a session, by name."""

    def __init__(self) -> None:
        self._sources: dict[str, AddedSource] = {}

    def register(self, source: AddedSource) -> None:
        """Add a source; a name can be taken once, so that no source hides another."""
        if source.name in self._sources:
            raise ValueError(f"source {source.name} is registered already")
        self._sources[source.name] = source

    def __contains__(self, name: str) -> bool:
        return name in self._sources

    def reader(self, name: str) -> Reader:
        return self._sources[name].reader

    def extended(self, catalog: DataFrame) -> DataFrame:
        """``catalog`` with a row for each added source; fails if one has the name of a catalog source."""
        names = list(self._sources)
        taken = [r.source for r in catalog.where(F.col("source").isin(names)).select("source").collect()]
        if taken:
            raise ValueError(f"the catalog has sources of these names: {taken}")
        rows = [
            {
                "source": s.name, "north": float(s.box.north), "south": float(s.box.south), "east": float(s.box.east), "west": float(s.box.west),
                "t_from": dt.date.fromisoformat(s.date_from), "t_to": dt.date.fromisoformat(s.date_to) if s.date_to else None,
                "factors": list(s.factors), "temporal_type": s.temporal_type, "spatial_type": s.spatial_type,
                "quality_rank": s.quality_rank, "enabled": True,
            }
            for s in self._sources.values()
        ]
        return catalog.unionByName(catalog.sparkSession.createDataFrame(rows, SCHEMAS["catalog"]))
