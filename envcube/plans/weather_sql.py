"""Reference SQL (DuckDB dialect) of the jobs across climate sources, for cross-checking their results."""

from __future__ import annotations

import datetime as dt

from envcube.functions.s2_sql import cell_ctes
from envcube.plans import reference_sql as ref
from envcube.plans import request as rq

_SOURCES = {
    "climate_daily": ref.climate_daily_sql,
    "alpine_daily": ref.alpine_daily_sql,
    "synop_daily": ref.synop_daily_sql,
    "rain_daily": ref.rain_daily_sql,
    "meteo_cz": ref.meteo_cz_sql,
    "reanalysis_hourly": ref.reanalysis_sql,
}


def _values(req: rq.Request) -> str:
    """Values of all climate sources under the names of their factors."""
    every = " UNION ALL ".join(f"SELECT '{s}' AS source, parameter, cell_id, day, value FROM ({sql(req)})" for s, sql in _SOURCES.items())
    factor = "CASE WHEN parameter LIKE '%[°C]' THEN 'temperature' WHEN parameter LIKE '%[mm]' THEN 'precipitation' END"
    return f"SELECT source, {factor} AS factor, cell_id, day, value FROM ({every}) WHERE {factor} IN ({ref._list(req.factors)})"


def _blend(req: rq.Request) -> str:
    b = req.box
    return f"""
WITH kept AS (
    SELECT source, quality_rank FROM catalog
    WHERE enabled AND south <= {b.north} AND north >= {b.south} AND west <= {b.east} AND east >= {b.west}
      AND t_from <= DATE '{req.date_to}' AND coalesce(t_to, DATE '{req.as_of}') >= DATE '{req.date_from}'
      AND len(list_intersect(factors, [{ref._list(req.factors)}])) > 0
), v AS (SELECT * FROM ({_values(req)}) JOIN kept USING (source)),
best AS (SELECT *, min(quality_rank) OVER (PARTITION BY factor, cell_id, day) AS lowest FROM v)
SELECT factor, cell_id, day, avg(value) AS value, lowest AS quality_rank, list(source ORDER BY source) AS sources
FROM best WHERE quality_rank = lowest GROUP BY ALL"""


BLEND_CLIMATE_SOURCES_SQL = _blend(rq.CLIMATE)

COMPARE_CLIMATE_SOURCES_SQL = f"""
WITH v AS ({_values(rq.CLIMATE)})
SELECT a.factor, a.source AS source_a, b.source AS source_b, count(*) AS n_common,
       avg(a.value - b.value) AS mean_difference, avg(abs(a.value - b.value)) AS mean_abs_difference
FROM v a JOIN v b ON a.factor = b.factor AND a.cell_id = b.cell_id AND a.day = b.day AND a.source < b.source GROUP BY ALL"""

_W = rq.SAMPLES
_RAIN = _W.with_(box=rq.EARTH, factors=("precipitation",), date_from=(_W.day_from - dt.timedelta(days=30)).isoformat())
SAMPLES_WITH_RAINFALL_SQL = f"""
WITH rain AS ({_blend(_RAIN)}),
pts AS (SELECT point_code, CAST(CAST(latitude AS FLOAT) AS DOUBLE) AS lat, CAST(CAST(longitude AS FLOAT) AS DOUBLE) AS lon
        FROM ({ref.POINT_FIRST_COORDINATES_SQL})),
{cell_ctes("c", "pts", _W.level)},
s AS (SELECT p.*, c.cell_id FROM ({ref.SUBSTANCE_PIVOT_SQL}) p LEFT JOIN c USING (point_code)
      WHERE p.day BETWEEN DATE '{_W.date_from}' AND DATE '{_W.date_to}')
SELECT s.point_code, s.day, s.param_code, s.value, s.unit, s.cell_id, sum(rain.value) AS rain_mm, count(rain.value) AS rain_days
FROM s LEFT JOIN rain ON rain.cell_id = s.cell_id AND rain.day < s.day AND rain.day >= s.day - 30 GROUP BY ALL"""
