"""User requests: an area, a closed date range, an S2 level and a list of factors.

A request is plain driver-side configuration; every job takes one and builds a lazy
Spark plan from it. The named presets below are the standard requests the packaged
jobs answer when run over a folder of landing tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

#: User vocabulary of factors a request may ask for.
FACTORS = (
    "temperature",
    "precipitation",
    "soil",
    "soil humidity",
    "potential evaporation",
    "surface water quantity",
    "land cover",
    "hydraulic conductivity",
    "depth to watertable",
    "groundwater quality",
    "groundwater quantity",
    "surface water quality",
    "livestock pressure",
    "agricultural structure",
    "environmental data",
)


@dataclass(frozen=True)
class Box:
    """Closed latitude/longitude rectangle in degrees."""

    north: float
    south: float
    east: float
    west: float

    def __post_init__(self):
        if self.north < self.south or self.east < self.west:
            raise ValueError(f"box needs north >= south and east >= west: {self}")

    def meets(self, other: "Box") -> bool:
        """Closed-interval overlap; touching edges count."""
        return not (
            self.south > other.north or other.south > self.north or self.west > other.east or other.west > self.east
        )

    def intersection(self, other: "Box") -> "Box | None":
        if not self.meets(other):
            return None
        return Box(
            min(self.north, other.north),
            max(self.south, other.south),
            min(self.east, other.east),
            max(self.west, other.west),
        )


@dataclass(frozen=True)
class Request:
    """What a user asks for."""

    box: Box
    date_from: str
    date_to: str
    level: int
    factors: tuple[str, ...] = ()
    #: Date that stands for "today" when a catalog period is open-ended.
    as_of: str = "2024-12-31"
    #: Keep sources apart instead of averaging them.
    separate: bool = False
    countries: tuple[str, ...] = field(default=())

    def __post_init__(self):
        d0, d1 = dt.date.fromisoformat(self.date_from), dt.date.fromisoformat(self.date_to)
        if d1 < d0:
            raise ValueError("date_to must not precede date_from")
        if not 1 <= self.level <= 30:
            raise ValueError("level must be within 1..30")

    @property
    def day_from(self) -> dt.date:
        return dt.date.fromisoformat(self.date_from)

    @property
    def day_to(self) -> dt.date:
        return dt.date.fromisoformat(self.date_to)

    def with_(self, **kw) -> "Request":
        return replace(self, **kw)


#: Station networks of central Europe and Ireland over one year.
STATIONS = Request(
    box=Box(56.0, 45.0, 25.0, -11.0),
    date_from="2023-01-01",
    date_to="2023-12-31",
    level=8,
    factors=("temperature", "precipitation", "depth to watertable", "groundwater quantity"),
)

#: Station networks over a period that starts and ends inside a month, for monthly figures.
MONTHLY = STATIONS.with_(date_from="2023-03-15", date_to="2023-09-10")

#: Water-quality networks over the whole observation span.
WATER = Request(
    box=Box(55.0, 42.0, 40.0, -2.0),
    date_from="2022-01-01",
    date_to="2024-12-31",
    level=8,
    factors=("groundwater quality", "surface water quality"),
)

#: River gauges in the last year of the span.
HYDRO = Request(
    box=Box(51.2, 41.3, 9.6, -5.2),
    date_from="2024-01-01",
    date_to="2024-12-31",
    level=8,
    factors=("surface water quantity",),
)

#: Hourly reanalysis over Iberia.
REANALYSIS = Request(
    box=Box(44.0, 35.0, 4.0, -10.0),
    date_from="2023-01-01",
    date_to="2023-12-31",
    level=8,
    factors=("temperature", "precipitation", "soil humidity"),
)

#: Static raster layers over Europe, repeated over one month.
RASTER = Request(
    box=Box(72.0, 34.0, 45.0, -25.0),
    date_from="2023-01-01",
    date_to="2023-01-31",
    level=10,
    factors=("land cover", "hydraulic conductivity", "depth to watertable", "environmental data"),
)

#: Farm-structure polygons over Europe, repeated over one month.
FARM = Request(
    box=Box(71.0, 34.0, 45.0, -25.0),
    date_from="2023-01-01",
    date_to="2023-01-31",
    level=8,
    factors=("livestock pressure", "agricultural structure"),
)

#: Central-European box for selecting farm plots (a part of the farm polygons' extent).
FARM_BOX_REQUEST = FARM.with_(box=Box(52.0, 45.0, 20.0, 5.0))

#: Farm indicators of several years, for yearly means.
FARM_YEARS = FARM.with_(date_from="2010-01-01", date_to="2024-12-31")

#: Water withdrawals in France over ten years.
WITHDRAWALS = Request(box=Box(51.5, 41.0, 10.0, -5.5), date_from="2015-01-01", date_to="2024-12-31", level=8)

#: Soil survey of Poland; the period starts in a survey year.
SOIL = Request(box=Box(55.0, 49.0, 24.5, 14.0), date_from="2020-03-01", date_to="2020-03-31", level=8)

#: Vegetation product over Europe in one year.
VEGETATION = RASTER.with_(date_to="2023-12-31", level=8)

#: Groundwater points of Poland over the whole observation span.
GROUNDWATER = Request(
    box=Box(55.0, 49.0, 24.5, 14.0),
    date_from="2022-01-01",
    date_to="2024-12-31",
    level=8,
    factors=("groundwater quality", "groundwater quantity"),
)

#: Crop declarations of Poland over two years, the last of which ends early.
CROPS = Request(box=Box(55.0, 49.0, 24.5, 14.0), date_from="2022-11-01", date_to="2023-03-31", level=8)

#: Station networks with a factor that only an added source serves.
ADDED = STATIONS.with_(factors=(*STATIONS.factors, "potential evaporation"))

#: Temperature and precipitation from every climate source, over the area and year of the station networks.
CLIMATE = STATIONS.with_(factors=("temperature", "precipitation"))

#: Water samples of one year, to be set against the rain before them.
SAMPLES = WATER.with_(date_from="2023-02-01", date_to="2023-12-31")

#: The whole Earth.
EARTH = Box(90.0, -90.0, 180.0, -180.0)

#: All sources over one year, for the stored table of observations.
EVERYTHING = Request(box=EARTH, date_from="2023-01-01", date_to="2023-12-31", level=8, factors=FACTORS)

#: Countries of a whole-area request.
AREA_COUNTRIES = ("DE", "PL", "CZ", "AT", "FR", "IE", "XK")

#: Whole-area request: every factor over a quarter, bounded by AREA_COUNTRIES.
AREA = Request(
    box=Box(55.4, 41.3, 24.2, -10.5),
    date_from="2023-01-01",
    date_to="2023-03-31",
    level=8,
    factors=FACTORS,
    countries=AREA_COUNTRIES,
)

#: Interpolation request: the area countries at a coarse level over one month.
INTERP = Request(
    box=AREA.box,
    date_from="2023-01-01",
    date_to="2023-01-31",
    level=6,
    factors=("temperature", "precipitation"),
    countries=AREA_COUNTRIES,
)

#: Map-layer request: station networks over three days at a fine level.
MAP = STATIONS.with_(date_from="2023-01-01", date_to="2023-01-03", level=10)

#: Factor names as a user might type them, for resolving raw codes.
FACTOR_QUERY = (" Temperature", "precipitation ", "GROUNDWATER QUANTITY", "no such factor")
