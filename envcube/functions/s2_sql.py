"""The S2 cell formula as portable SQL text, for cross-checking query results in DuckDB.

``cell_ctes`` writes a chain of common table expressions that takes a relation with
``lat, lon`` (degrees) and adds ``cell_id`` (signed 64-bit) at one level, using the
same projection, rounding and Hilbert walk as :mod:`envcube.functions.s2`.
"""

from __future__ import annotations

from envcube.functions.s2 import IJ_TO_POS, POS_TO_ORIENTATION


def _arr(values) -> str:
    return "[" + ", ".join(str(v) for v in values) + "]"


def cell_ctes(name: str, source: str, level: int) -> str:
    """CTEs ``<name>_xyz .. <name>`` adding ``cell_id`` to relation ``source`` (columns lat, lon)."""
    shift = 2 * (30 - level)
    ij_to_pos, pos_to_o = _arr(IJ_TO_POS), _arr(POS_TO_ORIENTATION)
    step = (
        f"{ij_to_pos}[acc.o * 4 + ((i >> k) & 1)::INTEGER * 2 + ((j >> k) & 1)::INTEGER + 1]"
    )
    walk = (
        f"list_reduce(range(29, {29 - level}, -1), "
        f"lambda acc, k: {{'p': acc.p * 4 + {step}, 'o': xor(acc.o, {pos_to_o}[{step} + 1])}}, "
        f"{{'p': 0::BIGINT, 'o': (face % 2)::INTEGER}}).p"
        if level > 0
        else "0::BIGINT"
    )
    unsigned = f"((face::HUGEINT << 61) | ({walk}::HUGEINT << {shift + 1}) | (1::HUGEINT << {shift}))"
    return f"""{name}_xyz AS (
    SELECT *, cos(radians(lon)) * cos(radians(lat)) AS x, sin(radians(lon)) * cos(radians(lat)) AS y,
           sin(radians(lat)) AS z
    FROM {source} WHERE lat IS NOT NULL AND lon IS NOT NULL
), {name}_face AS (
    SELECT *, CASE WHEN abs(x) > abs(y) THEN (CASE WHEN abs(x) > abs(z) THEN 0 ELSE 2 END)
                   ELSE (CASE WHEN abs(y) > abs(z) THEN 1 ELSE 2 END) END AS axis
    FROM {name}_xyz
), {name}_uv AS (
    SELECT *,
      CASE face WHEN 0 THEN y / x WHEN 1 THEN -x / y WHEN 2 THEN -x / z WHEN 3 THEN z / x WHEN 4 THEN z / y ELSE -y / z END AS u,
      CASE face WHEN 0 THEN z / x WHEN 1 THEN z / y WHEN 2 THEN -y / z WHEN 3 THEN y / x WHEN 4 THEN -x / y ELSE -x / z END AS v
    FROM (SELECT *, axis + CASE WHEN (CASE axis WHEN 0 THEN x WHEN 1 THEN y ELSE z END) < 0 THEN 3 ELSE 0 END AS face
          FROM {name}_face)
), {name}_ij AS (
    SELECT *,
      least(greatest(floor(1073741824 * (CASE WHEN u >= 0 THEN 0.5 * sqrt(1 + 3 * u) ELSE 1 - 0.5 * sqrt(1 - 3 * u) END)), 0), 1073741823)::BIGINT AS i,
      least(greatest(floor(1073741824 * (CASE WHEN v >= 0 THEN 0.5 * sqrt(1 + 3 * v) ELSE 1 - 0.5 * sqrt(1 - 3 * v) END)), 0), 1073741823)::BIGINT AS j
    FROM {name}_uv
), {name} AS (
    SELECT * EXCLUDE (x, y, z, axis, face, u, v, i, j),
      (CASE WHEN {unsigned} >= 9223372036854775808 THEN {unsigned} - 18446744073709551616 ELSE {unsigned} END)::BIGINT AS cell_id
    FROM {name}_ij
)"""
