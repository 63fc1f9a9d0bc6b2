"""S2 cell geometry as plain Spark column expressions.

Cell ids follow the public S2 geometry definition: a point on the unit sphere is
projected onto one of six cube faces, the face coordinates (u, v) are warped by the
quadratic projection to (s, t) in [0, 1], discretised to 30-bit (i, j) integers and
walked along a Hilbert curve. A level-L id is ``face << 61 | pos << (2(30-L)+1) |
1 << 2(30-L)`` stored as a signed 64-bit long.

Everything here is a Catalyst expression (trigonometry, bit operations and one
``aggregate`` over ``sequence`` for the Hilbert walk), so cell assignment runs
JVM-side inside the query plan with no Python UDF. The functions take a DataFrame
and column names and add columns; temporary columns are prefixed ``__s2_`` and
dropped again.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LEVEL = 30

# Hilbert curve tables of the S2 definition, indexed [orientation * 4 + k]:
# (i, j) bit pair -> position, position -> (i, j) bit pair, and the
# orientation change applied after visiting each position.
IJ_TO_POS = [0, 1, 3, 2, 0, 3, 1, 2, 2, 3, 1, 0, 2, 1, 3, 0]
POS_TO_IJ = [0, 1, 3, 2, 0, 2, 3, 1, 3, 2, 0, 1, 3, 1, 0, 2]
POS_TO_ORIENTATION = [1, 0, 0, 3]


def _sql_array(values: list[int]) -> str:
    return "array(" + ", ".join(str(v) for v in values) + ")"


def _check_level(level: int) -> int:
    level = int(level)
    if not 0 <= level <= MAX_LEVEL:
        raise ValueError(f"S2 level must be within 0..30, got {level}")
    return level


def _tmp(name: str) -> str:
    return f"__s2_{name}"


def _barrier(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns through a one-row ``inline`` generator.

    Filters and projections on the new columns cannot be pushed below a generator,
    so the optimizer never inlines (and copies) the cell arithmetic into them; the
    generator stays inside the same stage and whole-stage code generation.
    """
    row = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


_EXPRESSIONS: dict[tuple, Column] = {}


def _cached(key: tuple, build) -> Column:
    """A column expression built once per JVM and reused.

    The cell arithmetic is a tree of many hundred expression nodes; building it costs
    one call into the JVM per node. Expressions over fixed temporary column names are
    therefore built once and shared by every plan.
    """
    k = (id(SparkContext._gateway),) + key
    c = _EXPRESSIONS.get(k)
    if c is None:
        c = _EXPRESSIONS[k] = build()
    return c


def _let(value: Column, body) -> Column:
    """Bind ``value`` to a lambda variable and evaluate ``body`` on it.

    Expressions built this way reference each intermediate once, so the optimizer can
    inline them into filters and projections without copying large subtrees.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _face_ij(lat: Column, lon: Column) -> Column:
    """``struct<f, i, j>``: cube face and 30-bit leaf (i, j) of a point in degrees."""
    angles = F.struct(F.radians(lat.cast("double")).alias("phi"), F.radians(lon.cast("double")).alias("theta"))

    def xyz(a):
        return F.struct(
            (F.cos(a["theta"]) * F.cos(a["phi"])).alias("x"),
            (F.sin(a["theta"]) * F.cos(a["phi"])).alias("y"),
            F.sin(a["phi"]).alias("z"),
        )

    def face_uv(p):
        x, y, z = p["x"], p["y"], p["z"]
        ax, ay, az = F.abs(x), F.abs(y), F.abs(z)
        axis = F.when(ax > ay, F.when(ax > az, 0).otherwise(2)).otherwise(F.when(ay > az, 1).otherwise(2))

        def with_face(f):
            u = F.when(f == 0, y / x).when(f == 1, -x / y).when(f == 2, -x / z).when(f == 3, z / x).when(f == 4, z / y).otherwise(-y / z)
            v = F.when(f == 0, z / x).when(f == 1, z / y).when(f == 2, -y / z).when(f == 3, y / x).when(f == 4, -x / y).otherwise(-x / z)
            return F.struct(f.alias("f"), u.alias("u"), v.alias("v"))

        negative = F.when(axis == 0, x < 0).when(axis == 1, y < 0).otherwise(z < 0)
        return _let(axis + F.when(negative, 3).otherwise(0), with_face)

    def to_ij(c: Column) -> Column:
        st = F.when(c >= 0, F.sqrt(1 + 3 * c) * 0.5).otherwise(1 - F.sqrt(1 - 3 * c) * 0.5)
        return F.least(F.greatest(F.floor(st * float(1 << 30)), F.lit(0)), F.lit((1 << 30) - 1)).cast("long")

    def fij(w):
        return F.struct(w["f"].cast("long").alias("f"), to_ij(w["u"]).alias("i"), to_ij(w["v"]).alias("j"))

    return _let(_let(_let(angles, xyz), face_uv), fij)


def _walk_sql(face: str, i: str, j: str, top_bit: int, level: int) -> str:
    """SQL for the Hilbert position of the first ``level`` bit pairs of (i, j) from bit ``top_bit`` down."""
    step = (
        f"element_at({_sql_array(IJ_TO_POS)}, acc.o * 4 "
        f"+ cast((shiftright({i}, k) & 1) * 2 + (shiftright({j}, k) & 1) as int) + 1)"
    )
    return (
        f"aggregate(sequence({top_bit}, {top_bit - level + 1}, -1), "
        f"named_struct('p', 0L, 'o', cast({face} & 1 as int)), "
        f"(acc, k) -> named_struct('p', acc.p * 4 + {step}, "
        f"'o', acc.o ^ element_at({_sql_array(POS_TO_ORIENTATION)}, {step} + 1))).p"
    )


def _assemble(face: Column, pos: Column, level: int) -> Column:
    shift = 2 * (MAX_LEVEL - level)
    return (
        F.shiftleft(face.cast("long"), 61)
        .bitwiseOR(F.shiftleft(pos, shift + 1))
        .bitwiseOR(F.lit(1 << shift).cast("long"))
    )


def with_cell_id(df: DataFrame, lat: str, lon: str, level: int, out: str = "cell_id") -> DataFrame:
    """Add the level-``level`` S2 cell id of the point (``lat``, ``lon``) in degrees.

    Null coordinates give a null id. Callers that must match float32 inputs cast the
    coordinates to float before calling.
    """
    level = _check_level(level)
    t = _tmp
    la, lo = t("lat"), t("lon")
    df = df.withColumns({la: F.col(lat), lo: F.col(lon)})
    df = df.withColumn(t("fij"), _cached(("face_ij",), lambda: _face_ij(F.col(la), F.col(lo))))

    def cell() -> Column:
        f, i, j = t("fij") + ".f", t("fij") + ".i", t("fij") + ".j"
        pos = F.lit(0).cast("long") if level == 0 else F.expr(_walk_sql(f, i, j, 29, level))
        return F.when(F.col(la).isNotNull() & F.col(lo).isNotNull(), _assemble(F.col(f), pos, level))

    df = _barrier(df, {out: _cached(("cell", level), cell)})
    return df.drop(t("fij"), la, lo)


def with_cell_id_from_ij(df: DataFrame, face: str, i: str, j: str, level: int, out: str = "cell_id") -> DataFrame:
    """Add the id of the level-``level`` cell at integer face coordinates (i, j) of that level."""
    level = _check_level(level)
    pos = F.lit(0).cast("long") if level == 0 else F.expr(_walk_sql(face, i, j, level - 1, level))
    return df.withColumn(out, _assemble(F.col(face), pos, level))


def token(cell: Column | str) -> Column:
    """Hex token of a cell id: lower-case 16 hex digits with trailing zeros removed."""
    c = F.col(cell) if isinstance(cell, str) else cell
    padded = F.lower(F.lpad(F.hex(c), 16, "0"))
    return F.regexp_replace(padded, "0+$", "")


def from_token(tok: Column | str) -> Column:
    """Inverse of :func:`token`: hex token back to the signed 64-bit id."""
    c = F.col(tok) if isinstance(tok, str) else tok
    hex16 = F.rpad(c, 16, "0")
    # Split in two 32-bit halves so the conversion stays exact for ids above 2^63.
    hi = F.conv(F.substring(hex16, 1, 8), 16, 10).cast("long")
    lo = F.conv(F.substring(hex16, 9, 8), 16, 10).cast("long")
    return F.shiftleft(hi, 32).bitwiseOR(lo)


def _walk_back(cell: str, level: int) -> Column:
    """``struct<f, i, j>`` of a level-``level`` cell id: face and (i, j) at that level."""
    face = f"cast(shiftrightunsigned({cell}, 61) as int)"
    if level == 0:
        return F.expr(f"named_struct('f', {face}, 'i', 0L, 'j', 0L)")
    q = f"cast(shiftright({cell}, 61 - 2 * k) & 3 as int)"
    ij = f"element_at({_sql_array(POS_TO_IJ)}, acc.o * 4 + {q} + 1)"
    walk = (
        f"aggregate(sequence(1, {level}), "
        f"named_struct('i', 0L, 'j', 0L, 'o', {face} & 1), "
        f"(acc, k) -> named_struct("
        f"'i', acc.i * 2 + shiftright({ij}, 1), "
        f"'j', acc.j * 2 + ({ij} & 1), "
        f"'o', acc.o ^ element_at({_sql_array(POS_TO_ORIENTATION)}, {q} + 1)))"
    )
    return _let(F.expr(walk), lambda w: F.struct(F.expr(face).alias("f"), w["i"].alias("i"), w["j"].alias("j")))


def _st_to_uv(s: Column) -> Column:
    return F.when(s >= 0.5, (4 * s * s - 1) / 3.0).otherwise((1 - 4 * (1 - s) * (1 - s)) / 3.0)


def face_uv_to_latlon(face: Column, u: Column, v: Column) -> Column:
    """``struct<lat, lon>`` in degrees of face coordinates (u, v) (u, v should be bound values)."""
    one = F.lit(1.0)
    x = F.when(face == 0, one).when(face.isin(1, 2), -u).when(face == 3, -one).otherwise(v)
    y = F.when(face.isin(0, 5), u).when(face == 1, one).when(face.isin(2, 3), -v).otherwise(-one)
    z = F.when(face.isin(0, 1), v).when(face == 2, one).when(face.isin(3, 4), -u).otherwise(-one)

    def latlon(p):
        return F.struct(
            F.degrees(F.atan2(p["z"], F.sqrt(p["x"] * p["x"] + p["y"] * p["y"]))).alias("lat"),
            F.degrees(F.atan2(p["y"], p["x"])).alias("lon"),
        )

    return _let(F.struct(x.alias("x"), y.alias("y"), z.alias("z")), latlon)


def ij_point(face: Column, si: Column, ti: Column, size: float) -> Column:
    """``struct<lat, lon>`` of the point at fractional face grid position (si, ti) / size."""

    def at(uv):
        return face_uv_to_latlon(face, uv["u"], uv["v"])

    return _let(F.struct(_st_to_uv(si / size).alias("u"), _st_to_uv(ti / size).alias("v")), at)


def with_cell_center(df: DataFrame, cell: str, level: int, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add the centre (degrees) of each level-``level`` cell: the centre of its (i, j) square."""
    level = _check_level(level)
    t = _tmp
    size = float(1 << level)
    df = df.withColumn(t("cell"), F.col(cell))
    df = _barrier(df, {t("fij"): _cached(("walk_back", level), lambda: _walk_back(t("cell"), level))})
    centre = _cached(
        ("centre", level), lambda: _let(F.col(t("fij")), lambda w: ij_point(w["f"], w["i"] + 0.5, w["j"] + 0.5, size))
    )
    df = _barrier(df, {t("c"): centre})
    df = df.withColumns({lat: F.col(t("c") + ".lat"), lon: F.col(t("c") + ".lon")})
    return df.drop(t("fij"), t("c"), t("cell"))


def with_cell_vertex_rows(df: DataFrame, cell: str, level: int) -> DataFrame:
    """One row per cell corner: adds ``k, lon, lat`` in S2 vertex order.

    Vertex k sits at (u_lo, v_lo), (u_hi, v_lo), (u_hi, v_hi), (u_lo, v_hi): counter-clockwise
    from the lower-left (i, j) corner.
    """
    level = _check_level(level)
    t = _tmp
    size = float(1 << level)
    offsets = F.array(
        *[F.struct(F.lit(k).alias("k"), F.lit(di).alias("di"), F.lit(dj).alias("dj"))
          for k, (di, dj) in enumerate([(0, 0), (1, 0), (1, 1), (0, 1)])]
    )
    df = df.withColumn(t("cell"), F.col(cell))
    df = _barrier(df, {t("fij"): _cached(("walk_back", level), lambda: _walk_back(t("cell"), level))})
    df = df.withColumn(t("corner"), F.explode(offsets))
    w, o = F.col(t("fij")), F.col(t("corner"))
    corner = _cached(("corner", level), lambda: ij_point(w["f"], w["i"] + o["di"], w["j"] + o["dj"], size))
    df = df.withColumn(t("c"), corner)
    df = df.withColumns({"k": o["k"], "lat": F.col(t("c") + ".lat"), "lon": F.col(t("c") + ".lon")})
    return df.drop(t("fij"), t("corner"), t("c"), t("cell"))


def vertices_wkt(vertices: Column | str) -> Column:
    """Closed WKT polygon from an array of ``struct<k, lon, lat>`` corners ordered by k."""
    v = F.col(vertices) if isinstance(vertices, str) else vertices
    pts = F.transform(F.concat(v, F.slice(v, 1, 1)), lambda p: F.concat_ws(" ", p["lon"].cast("string"), p["lat"].cast("string")))
    return F.concat(F.lit("POLYGON (("), F.array_join(pts, ", "), F.lit("))"))


def mean_cell_area_km2(level: int) -> float:
    """Average cell area at a level: Earth surface / (6 * 4^level)."""
    return 510.1e6 / (6 * 4 ** _check_level(level))


def mean_cell_edge_m(level: int) -> float:
    """Average cell edge length at a level in metres."""
    return 9_230_208 / 2 ** (_check_level(level) + 1)
