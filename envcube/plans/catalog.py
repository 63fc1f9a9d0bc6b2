"""Catalog-level planning: source pruning, request areas and run metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envcube.operators.cover import cover_boxes
from envcube.plans.request import Box, Request
from envcube.sources.stations import cell_centres


def prune_sources(catalog: DataFrame, req: Request) -> DataFrame:
    """Enabled sources overlapping the request in space, time and factors.

    Closed intervals throughout (touching counts); an open-ended period ends at the
    request's ``as_of`` day. ``matched`` lists the requested factors a source offers.
    """
    b = req.box
    wanted = F.array(*[F.lit(f) for f in req.factors]) if req.factors else F.array().cast("array<string>")
    matched = F.array_sort(F.array_distinct(F.array_intersect(F.col("factors"), wanted)))
    t_to = F.coalesce(F.col("t_to"), F.lit(req.as_of).cast("date"))
    keep = (
        F.col("enabled")
        & (F.col("south") <= b.north)
        & (F.col("north") >= b.south)
        & (F.col("west") <= b.east)
        & (F.col("east") >= b.west)
        & (F.col("t_from") <= F.lit(req.day_to))
        & (t_to >= F.lit(req.day_from))
    )
    out = catalog.where(keep).select("source", matched.alias("matched"))
    return out.where(F.size("matched") > 0)


def country_request_box(countries: DataFrame, codes) -> DataFrame:
    """Union box of the listed European countries with complete bounding boxes.

    One row always: the box (null when no country counts) and the number counted.
    """
    bb = F.col("bbox")
    complete = (
        bb["sw"]["lat"].isNotNull() & bb["sw"]["lon"].isNotNull() & bb["ne"]["lat"].isNotNull() & bb["ne"]["lon"].isNotNull()
    )
    c = countries.where(F.col("code").isin(list(codes)) & (F.col("region") == "Europe") & complete)
    return c.agg(
        F.max(bb["ne"]["lat"]).alias("north"),
        F.min(bb["sw"]["lat"]).alias("south"),
        F.max(bb["ne"]["lon"]).alias("east"),
        F.min(bb["sw"]["lon"]).alias("west"),
        F.count("*").alias("n_countries"),
    )


def country_cells(countries: DataFrame, codes, level: int) -> DataFrame:
    """``cell_id`` of all cells that meet the union box of the listed countries; none without a box."""
    box = country_request_box(countries, codes).where("north is not null")
    names = {"north": "n", "south": "s", "east": "e", "west": "w"}
    return cover_boxes(box.select(F.lit("box").alias("key"), *(F.col(c).alias(a) for c, a in names.items())), level).select("cell_id")


def country_boxes(countries: DataFrame) -> DataFrame:
    """``key`` (= country code), ``n, s, e, w`` of every European country with a complete bounding box."""
    corners = {"n": "bbox.ne.lat", "s": "bbox.sw.lat", "e": "bbox.ne.lon", "w": "bbox.sw.lon"}
    own = countries.where(F.col("region") == "Europe").select(F.col("code").alias("key"), *(F.col(c).alias(a) for a, c in corners.items()))
    return own.dropna()


def source_boxes(catalog: DataFrame, box: Box) -> DataFrame:
    """``key`` (= source), ``n, s, e, w``: each source's box clipped to the request box.

    Sources whose box misses the request box (touching counts as meeting) drop.
    """
    c = catalog.select(
        F.col("source").alias("key"),
        F.least("north", F.lit(box.north)).alias("n"),
        F.greatest("south", F.lit(box.south)).alias("s"),
        F.least("east", F.lit(box.east)).alias("e"),
        F.greatest("west", F.lit(box.west)).alias("w"),
    )
    return c.where((F.col("n") >= F.col("s")) & (F.col("e") >= F.col("w")))


def s2_cover_sources(catalog: DataFrame, box: Box, level: int) -> DataFrame:
    """``source, cell_id``: cells of each source's box clipped to the request box."""
    return cover_boxes(source_boxes(catalog, box), level).withColumnRenamed("key", "source")


def source_metadata(per_source: DataFrame, kept: DataFrame, level: int) -> DataFrame:
    """Run metadata per kept source from its long (source, parameter, cell_id, day, value) result."""
    summary = per_source.groupBy("source").agg(
        F.array_sort(F.collect_set("parameter")).alias("parameters"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    centres = cell_centres(per_source.select("cell_id"), level)
    boxes = (
        per_source.select("source", "cell_id").distinct().join(centres, "cell_id")
        .groupBy("source")
        .agg(
            F.max("lat").alias("north"), F.min("lat").alias("south"), F.max("lon").alias("east"), F.min("lon").alias("west")
        )
    )
    out = kept.select("source").join(summary.join(boxes, "source", "left"), "source", "left")
    delivered = F.col("first_day").isNotNull()
    return out.select(
        "source",
        F.coalesce("parameters", F.array().cast("array<string>")).alias("parameters"),
        "first_day",
        "last_day",
        "north",
        "south",
        "east",
        "west",
        F.when(delivered, "ok").otherwise("empty").alias("status"),
    )


def resolve_factor_codes(code_map: DataFrame, factors) -> DataFrame:
    """``source, raw_code, factors``: trimmed raw codes serving any requested factor.

    Factor names are lower-cased and trimmed; unknown names match nothing.
    """
    wanted = sorted({f.strip().lower() for f in factors})
    m = code_map.where(F.col("factor").isin(wanted))
    return m.groupBy("source", F.trim("raw_code").alias("raw_code")).agg(
        F.array_sort(F.collect_set("factor")).alias("factors")
    )
