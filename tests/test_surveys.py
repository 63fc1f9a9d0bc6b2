"""Yearly indicators, soil surveys and conductivity on small rows with known answers."""

from pyspark.sql import functions as F

from envcube.plans.area import NORMALISERS, NOT_CELL_KEYED
from envcube.plans.request import Box, Request
from envcube.sources import rasters, surveys
from envcube.sources.tables import SCHEMAS, load

EUROPE = Request(box=Box(72.0, 34.0, 45.0, -25.0), date_from="2020-01-01", date_to="2021-12-31", level=8)


def test_soil_surveys_around_the_start():
    assert surveys.surveys_for(1995) == [1995]
    assert surveys.surveys_for(2020) == [2015, 2020]
    assert surveys.surveys_for(2023) == [2020]


def test_conductivity_of_metre_pixels(spark):
    # The projection's origin lies at 52 N, 10 E; the pixel centre stands right on it.
    tile = (1, "conductivity", 3035, 4320500.0, 1000.0, 0.0, 3210500.0, 0.0, -1000.0, 3, 1, 2, -1.0, None, None)
    pixels = [(1, 1, 0, 0, 3.0), (1, 1, 0, 1, -1.0), (1, 1, 0, 2, float("nan")), (1, 2, 0, 0, 99.0), (2, 1, 0, 0, 99.0)]
    req = EUROPE.with_(date_to="2020-01-02")
    found = rasters.normalize_conductivity(
        spark.createDataFrame([tile], SCHEMAS["tiles"]), spark.createDataFrame(pixels, SCHEMAS["pixels"]), req
    )
    assert [(r.parameter, str(r.day), r.value) for r in found.orderBy("day").collect()] == [
        ("Hydraulic conductivity [m/d]", "2020-01-01", 3.0), ("Hydraulic conductivity [m/d]", "2020-01-02", 3.0)
    ]


def test_area_requests_serve_every_source_with_a_position(spark, data_dir):
    enabled = load(spark, f"{data_dir}/sf0.001", "catalog").where(F.col("enabled")).select("source").collect()
    assert {r.source for r in enabled} <= {*NORMALISERS, *NOT_CELL_KEYED}
    assert set(NOT_CELL_KEYED) == {"hydrometry"}
