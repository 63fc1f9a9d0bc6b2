"""Reference SQL (DuckDB dialect) of the packaged jobs, for cross-checking their results.

Each constant states, over the landing tables registered as views under their own
names, what the job of the same name returns for the same preset request. They are
written independently of the Spark plans (plain joins and GROUP BYs), and the S2
cell formula comes from :mod:`envcube.functions.s2_sql`.
"""

from __future__ import annotations

from envcube.functions.s2_sql import cell_ctes
from envcube.plans import jobs
from envcube.operators.reshape import buffered_period
from envcube.plans import request as rq


def _day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def _in_box_f32(req: rq.Request, lat: str = "latitude", lon: str = "longitude") -> str:
    b = req.box
    return (
        f"{lat} IS NOT NULL AND {lon} IS NOT NULL "
        f"AND CAST({lat} AS FLOAT) BETWEEN CAST({b.south} AS FLOAT) AND CAST({b.north} AS FLOAT) "
        f"AND CAST({lon} AS FLOAT) BETWEEN CAST({b.west} AS FLOAT) AND CAST({b.east} AS FLOAT)"
    )


def _period(req: rq.Request, col: str) -> str:
    return f"{_day(col)} BETWEEN DATE '{req.date_from}' AND DATE '{req.date_to}'"


def _nan_null(col: str) -> str:
    """``col`` with NaN read as null (text test, independent of engine NaN semantics)."""
    return f"CASE WHEN lower(CAST({col} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {col} END"


def _list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _station_cells(req: rq.Request, extra_where: str = "") -> str:
    where = _in_box_f32(req) + (f" AND {extra_where}" if extra_where else "")
    src = (
        "st_src AS (SELECT station_id, height_m, CAST(CAST(latitude AS FLOAT) AS DOUBLE) AS lat, "
        f"CAST(CAST(longitude AS FLOAT) AS DOUBLE) AS lon FROM stations WHERE {where})"
    )
    return src + ", " + cell_ctes("st", "st_src", req.level)


def _station_cell_day_mean_ctes(req: rq.Request) -> str:
    return f"""{_station_cells(req)},
codes AS (SELECT DISTINCT source, lower(trim(raw_code)) AS code, label FROM code_map
          WHERE factor IN ({_list(req.factors)})),
r AS (SELECT DISTINCT r.*, c.label FROM readings r
      JOIN codes c ON r.source = c.source AND lower(trim(r.parameter)) = c.code
      WHERE {_nan_null('r.value')} IS NOT NULL AND {_period(req, 'r.obs_time')}),
scdm AS (SELECT r.source, r.label AS parameter, st.cell_id, {_day('r.obs_time')} AS day, avg(r.value) AS value
         FROM r JOIN st ON r.station_id = st.station_id GROUP BY ALL)"""


S = rq.STATIONS

STATIONS_IN_BOX_SQL = f"""
SELECT station_id, CAST(latitude AS FLOAT) AS lat, CAST(longitude AS FLOAT) AS lon
FROM stations WHERE {_in_box_f32(S)}
"""

S2_CELL_ASSIGN_SQL = f"""
WITH pts AS (SELECT station_id, CAST(CAST(latitude AS FLOAT) AS DOUBLE) AS lat,
                    CAST(CAST(longitude AS FLOAT) AS DOUBLE) AS lon FROM stations),
{cell_ctes("c", "pts", jobs.STATION_CELL_LEVEL)}
SELECT station_id, cell_id, rtrim(lower(printf('%016x', cell_id)), '0') AS token FROM c
"""

ACTIVE_STATIONS_SQL = f"""
WITH d AS (SELECT DISTINCT DATE '{S.date_from}' + CAST(round(k * (DATE '{S.date_to}' - DATE '{S.date_from}') / 199.0) AS INTEGER) AS d
           FROM range(0, 200) t(k))
SELECT s.station_id, s.latitude, s.longitude FROM stations s
WHERE EXISTS (SELECT 1 FROM d WHERE s.start_date <= d.d AND (s.end_date IS NULL OR d.d <= s.end_date))
"""

STATION_DIRECTORY_SQL = """
SELECT DISTINCT station_id, coalesce(TRY_CAST(trim(station_code) AS BIGINT), 0) AS code, name, latitude, longitude
FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

STATION_CELL_DAY_MEAN_SQL = f"""
WITH {_station_cell_day_mean_ctes(S)}
SELECT * FROM scdm
"""

COMBINE_SOURCES_SQL = f"""
WITH {_station_cell_day_mean_ctes(S)},
per AS (SELECT parameter, cell_id, day, source, avg(value) AS v FROM scdm WHERE value IS NOT NULL GROUP BY ALL)
SELECT parameter, cell_id, day, avg(v) AS value FROM per GROUP BY ALL
"""

TAG_SOURCES_SEPARATE_SQL = f"""
WITH {_station_cell_day_mean_ctes(S)}
SELECT parameter || ' (' || source || ')' AS parameter, cell_id, day, value FROM scdm
"""

MONTHLY_CELL_STATS_SQL = f"""
WITH {_station_cell_day_mean_ctes(S)}
SELECT source, parameter, cell_id, CAST(date_trunc('month', day) AS DATE) AS month,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM scdm GROUP BY ALL
"""

_M = rq.MONTHLY
_M_LO, _M_HI = buffered_period(_M)
MONTHLY_STATS_DAILY_SQL = f"""
WITH {_station_cell_day_mean_ctes(_M.with_(date_from=_M_LO.isoformat(), date_to=_M_HI.isoformat()))},
per AS (SELECT parameter, cell_id, day, source, avg(value) AS v FROM scdm WHERE value IS NOT NULL GROUP BY ALL),
cube AS (SELECT parameter, cell_id, day, avg(v) AS value FROM per GROUP BY ALL),
m AS (SELECT parameter, cell_id, CAST(date_trunc('month', day) AS DATE) AS month,
             min(value) AS mn, avg(value) AS me, max(value) AS mx
      FROM cube WHERE day BETWEEN DATE '{_M_LO}' AND DATE '{_M_HI}' GROUP BY ALL),
l AS (SELECT parameter || ' min' AS parameter, cell_id, month, mn AS value FROM m
      UNION ALL SELECT parameter || ' mean', cell_id, month, me FROM m
      UNION ALL SELECT parameter || ' max', cell_id, month, mx FROM m),
days AS (SELECT CAST(range AS DATE) AS day
         FROM range(DATE '{_M.date_from}', DATE '{_M.date_to}' + INTERVAL 1 DAY, INTERVAL 1 DAY))
SELECT l.parameter, l.cell_id, days.day, l.value
FROM l JOIN days ON CAST(date_trunc('month', days.day) AS DATE) = l.month
"""

PARAMETER_RANGES_SQL = f"""
WITH {_station_cell_day_mean_ctes(S)},
per AS (SELECT parameter, cell_id, day, source, avg(value) AS v FROM scdm WHERE value IS NOT NULL GROUP BY ALL),
cube AS (SELECT parameter, cell_id, day, avg(v) AS value FROM per GROUP BY ALL)
SELECT parameter, coalesce(min(value), 0.0) AS min_value, coalesce(max(value), 0.0) AS max_value FROM cube GROUP BY ALL
"""


_CUBE = """per AS (SELECT parameter, cell_id, day, source, avg(value) AS v FROM scdm WHERE value IS NOT NULL GROUP BY ALL),
cube AS (SELECT parameter, cell_id, day, avg(v) AS value FROM per GROUP BY ALL)"""

COLOR_INDEX_SQL = f"""
WITH {_station_cell_day_mean_ctes(S)},
{_CUBE},
ranges AS (SELECT parameter, coalesce(min(value), 0.0) AS mn, coalesce(max(value), 0.0) AS mx FROM cube GROUP BY ALL)
SELECT parameter, cell_id, day,
       CASE WHEN value IS NULL OR mx = mn THEN NULL
            ELSE CAST(floor(least(greatest((value - mn) / (mx - mn) * 255, 0.0), 255.0)) AS INTEGER) END AS color
FROM cube JOIN ranges USING (parameter)
"""

_SPINE = """span AS (SELECT parameter, cell_id, min(day) AS d0, max(day) AS d1 FROM cube GROUP BY ALL),
spine AS (SELECT parameter, cell_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
filled_in AS (SELECT s.parameter, s.cell_id, s.day, c.value FROM spine s LEFT JOIN cube c USING (parameter, cell_id, day))"""

RESAMPLE_DAILY_SPINE_SQL = f"""
WITH {_station_cell_day_mean_ctes(S)},
{_CUBE},
{_SPINE}
SELECT parameter, cell_id, day, value FROM filled_in
"""

ORDERED_FILL_PER_CELL_SQL = f"""
WITH {_station_cell_day_mean_ctes(S)},
{_CUBE},
{_SPINE}
SELECT parameter, cell_id, day, coalesce(
  last_value(value IGNORE NULLS) OVER (PARTITION BY parameter, cell_id ORDER BY day
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  first_value(value IGNORE NULLS) OVER (PARTITION BY parameter, cell_id ORDER BY day
                                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value
FROM filled_in
"""

ORDERED_FILL_GLOBAL_SQL = f"""
WITH {_station_cell_day_mean_ctes(S)},
{_CUBE},
days AS (SELECT DISTINCT parameter, day FROM cube),
cells AS (SELECT DISTINCT parameter, cell_id FROM cube),
g AS (SELECT d.parameter, c.cell_id, d.day, cube.value
      FROM days d JOIN cells c USING (parameter) LEFT JOIN cube USING (parameter, cell_id, day))
SELECT parameter, cell_id, day, coalesce(
  last_value(value IGNORE NULLS) OVER (PARTITION BY parameter ORDER BY day, cell_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  first_value(value IGNORE NULLS) OVER (PARTITION BY parameter ORDER BY day, cell_id
                                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value
FROM g
"""


def meteo_cz_sql(req: rq.Request) -> str:
    return f"""
WITH pairs AS (
  SELECT r.station_id, upper(trim(r.parameter)) AS element, {_day('r.obs_time')} AS day,
         {_nan_null('r.value')} AS value, p.latitude, p.longitude
  FROM readings r JOIN station_periods p
    ON r.station_id = p.station_id AND upper(trim(r.parameter)) = p.element
   AND r.obs_time >= p.begin_time AND r.obs_time <= p.end_time
  WHERE r.source = 'meteo_cz' AND upper(trim(r.parameter)) IN ('T', 'SRA') AND {_period(req, 'r.obs_time')}),
daily AS (SELECT station_id, element, day, latitude, longitude,
                 CASE WHEN element = 'SRA' THEN coalesce(sum(value), 0.0) ELSE avg(value) END AS value
          FROM pairs GROUP BY station_id, element, day, latitude, longitude),
pts AS (SELECT element, day, value, CAST(CAST(latitude AS FLOAT) AS DOUBLE) AS lat,
               CAST(CAST(longitude AS FLOAT) AS DOUBLE) AS lon
        FROM daily WHERE {_in_box_f32(req)}),
{cell_ctes("c", "pts", req.level)}
SELECT CASE element WHEN 'SRA' THEN 'Precipitation [mm]' ELSE 'Air temperature [°C]' END AS parameter,
       cell_id, day, avg(value) AS value
FROM c GROUP BY element, cell_id, day HAVING avg(value) IS NOT NULL
"""


NORMALIZE_METEO_CZ_SQL = meteo_cz_sql(S)


# The clean observation table; the batch load and the streaming loader both end in it.
INGEST_READINGS_SQL = """
WITH r AS (SELECT station_id, source, lower(trim(parameter)) AS parameter, obs_time, value, unit, quality, received_at
           FROM readings),
good AS (SELECT * FROM r
         WHERE value IS NOT NULL AND NOT isnan(value)
           AND station_id IN (SELECT station_id FROM stations)
           AND EXISTS (SELECT 1 FROM code_map c WHERE c.source = r.source AND lower(trim(c.raw_code)) = r.parameter)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station_id, parameter, obs_time
                                        ORDER BY received_at DESC, value DESC, unit DESC NULLS LAST,
                                                 quality DESC NULLS LAST, source DESC NULLS LAST) AS rn FROM good)
SELECT station_id, source, parameter, obs_time, value, unit, quality, received_at FROM ranked WHERE rn = 1
"""


# Quality figures of the station request: the per-source cube of each source and the
# catalog rows of the sources the request keeps or that deliver, with the period clipped to the request.
_QUALITY_CTES = f"""{_station_cell_day_mean_ctes(S)},
kept AS (SELECT source FROM catalog
         WHERE enabled AND south <= {S.box.north} AND north >= {S.box.south} AND west <= {S.box.east} AND east >= {S.box.west}
           AND t_from <= DATE '{S.date_to}' AND coalesce(t_to, DATE '{S.as_of}') >= DATE '{S.date_from}'
           AND len(list_filter(factors, lambda f: f IN ({_list(S.factors)}))) > 0
         UNION SELECT source FROM scdm),
cat AS (SELECT c.source, c.factors, greatest(c.t_from, DATE '{S.date_from}') AS clip_from,
               least(coalesce(c.t_to, DATE '{S.date_to}'), DATE '{S.date_to}') AS clip_to
        FROM catalog c JOIN kept USING (source)),
v AS (SELECT * FROM scdm WHERE value IS NOT NULL)"""

QUALITY_DELAY_CUTSHORT_SQL = f"""
WITH {_QUALITY_CTES}
SELECT v.source, CAST((min(v.day) - cat.clip_from) * 24 AS BIGINT) AS delay_h,
       CAST((cat.clip_to - max(v.day)) * 24 AS BIGINT) AS cutshort_h
FROM v JOIN cat USING (source) GROUP BY v.source, cat.clip_from, cat.clip_to
"""

QUALITY_MISSING_SHARES_SQL = f"""
WITH {_QUALITY_CTES},
sizes AS (SELECT source, CAST(max(day) - min(day) + 1 AS DOUBLE) AS n_days,
                 CAST(count(DISTINCT (parameter, cell_id)) AS DOUBLE) AS n_pairs, CAST(count(*) AS DOUBLE) AS n_values
          FROM v GROUP BY source),
per_day AS (SELECT source, day, count(DISTINCT (parameter, cell_id)) AS n FROM v GROUP BY ALL),
full_days AS (SELECT source, count(*) FILTER (WHERE n = n_pairs) AS full_days FROM per_day JOIN sizes USING (source) GROUP BY source),
src AS (SELECT source, 1 - n_values / (n_days * n_pairs) AS total_missing, 1 - full_days / n_days AS missing_days
        FROM sizes JOIN full_days USING (source)),
entries AS (SELECT source, CAST(count(DISTINCT (day, cell_id)) AS DOUBLE) AS n_entries FROM v GROUP BY source),
pp AS (SELECT source, parameter, count(DISTINCT (day, cell_id)) AS n_param FROM v GROUP BY ALL)
SELECT source, CAST(NULL AS VARCHAR) AS parameter, total_missing, missing_days, CAST(NULL AS DOUBLE) AS factor_missing FROM src
UNION ALL
SELECT pp.source, pp.parameter, src.total_missing, src.missing_days, 1 - pp.n_param / entries.n_entries
FROM pp JOIN entries USING (source) JOIN src USING (source)
"""

QUALITY_FACTOR_COMPLETENESS_SQL = f"""
WITH {_QUALITY_CTES},
offered AS (SELECT source, len(list_intersect(factors, [{_list(S.factors)}])) AS n_factors FROM cat),
delivered AS (SELECT source, count(DISTINCT parameter) AS n_params FROM v GROUP BY source)
SELECT source, CASE WHEN n_factors > 0 THEN n_params / n_factors END AS completeness
FROM offered JOIN delivered USING (source)
"""

QUALITY_ERROR_VALUES_SQL = f"""
WITH {_QUALITY_CTES},
fam AS (SELECT source, CASE WHEN f = 'precipitation' THEN 'precipitation' WHEN f = 'temperature' THEN 'temperature'
                            WHEN f = 'land cover' THEN 'land cover'
                            WHEN contains(f, 'soil') OR contains(f, 'water') THEN 'soil_or_water' END AS family
        FROM (SELECT source, factors[1] AS f FROM cat)),
days AS (SELECT source, max(day) - min(day) + 1 AS n_days FROM v GROUP BY source),
pp AS (SELECT v.source, v.parameter, fam.family,
              count(*) FILTER (WHERE CASE fam.family WHEN 'precipitation' THEN value < 0 OR value > 500
                                                     WHEN 'temperature' THEN value < -80 OR value > 80
                                                     WHEN 'soil_or_water' THEN value < 0
                                                     WHEN 'land cover' THEN value < 0 OR value > 255 END) AS n_err,
              count(DISTINCT cell_id) AS n_cells
       FROM v JOIN fam USING (source) GROUP BY ALL)
SELECT pp.source, avg(CASE WHEN family IS NOT NULL THEN n_err / (n_days * n_cells) END) AS error_values
FROM pp JOIN days USING (source) GROUP BY pp.source
"""


def _source_readings(source: str, codes: dict[str, str], req: rq.Request, distinct: bool) -> str:
    keys = ", ".join(f"'{k}'" for k in codes)
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in codes.items())
    d = "DISTINCT " if distinct else ""
    return f"""r AS (SELECT {d}r.* FROM readings r
      WHERE r.source = '{source}' AND lower(trim(r.parameter)) IN ({keys})
        AND {_nan_null('r.value')} IS NOT NULL AND {_period(req, 'r.obs_time')}),
rl AS (SELECT r.*, lower(trim(r.parameter)) AS code, CASE lower(trim(r.parameter)) {cases} END AS label,
              {_day('r.obs_time')} AS day FROM r)"""



def synop_daily_sql(req: rq.Request) -> str:
    return f"""
WITH {_station_cells(req)},
{_source_readings("synop_daily", {"tmp_mean": "Mean daily temperature [°C]", "precip_sum": "Daily precipitation sum [mm]"}, req, True)}
SELECT rl.label AS parameter, st.cell_id, rl.day, avg(rl.value) AS value
FROM rl JOIN st ON rl.station_id = st.station_id GROUP BY ALL
"""


NORMALIZE_SYNOP_DAILY_SQL = synop_daily_sql(S)


def rain_daily_sql(req: rq.Request) -> str:
    return f"""
WITH {_station_cells(req)},
{_source_readings("rain_daily", {"rain": "Precipitation [mm]"}, req, True)}
SELECT rl.label AS parameter, st.cell_id, rl.day, avg(rl.value) AS value
FROM rl JOIN st ON rl.station_id = st.station_id GROUP BY ALL
"""


NORMALIZE_RAIN_DAILY_SQL = rain_daily_sql(S)

NORMALIZE_GW_LEVEL_SQL = f"""
WITH {_station_cells(S, "height_m IS NOT NULL")},
{_source_readings("gw_level", {"water_level": "Depth to groundwater [cm]"}, S, True)}
SELECT 'Depth to groundwater [cm]' AS parameter, st.cell_id, rl.day, avg((st.height_m - rl.value) * 100) AS value
FROM rl JOIN st ON rl.station_id = st.station_id GROUP BY ALL
"""


def climate_daily_sql(req: rq.Request) -> str:
    return f"""
WITH {_station_cells(req)},
{_source_readings("climate_daily", {"temperature_air_mean_2m": "t", "precipitation_height": "p"}, req, False)},
sd AS (SELECT station_id, day, avg(CASE WHEN label = 't' THEN value END) AS t, avg(CASE WHEN label = 'p' THEN value END) AS p
       FROM rl GROUP BY ALL HAVING t IS NOT NULL AND p IS NOT NULL),
tup AS (SELECT DISTINCT st.cell_id, sd.day, sd.t, sd.p FROM sd JOIN st ON sd.station_id = st.station_id),
cube AS (SELECT cell_id, day, avg(t) - 273.15 AS temp, avg(p) AS precip FROM tup GROUP BY ALL)
SELECT 'Mean air temperature [°C]' AS parameter, cell_id, day, temp AS value FROM cube
UNION ALL SELECT 'Precipitation [mm]', cell_id, day, precip FROM cube
"""


NORMALIZE_CLIMATE_DAILY_SQL = climate_daily_sql(S)


def alpine_daily_sql(req: rq.Request) -> str:
    return f"""
WITH {_station_cells(req)},
r AS (SELECT station_id, lower(trim(parameter)) AS code, {_day('obs_time')} AS day,
             {_nan_null('value')} AS value
      FROM readings WHERE source = 'alpine_daily' AND lower(trim(parameter)) IN ('tl_mittel', 'rr')
        AND {_period(req, 'obs_time')}),
sd AS (SELECT station_id, day, avg(CASE WHEN code = 'tl_mittel' THEN value END) AS t,
              avg(CASE WHEN code = 'rr' THEN value END) AS p
       FROM r GROUP BY ALL HAVING t IS NOT NULL AND p IS NOT NULL),
cube AS (SELECT st.cell_id, sd.day, avg(sd.t) AS temp, avg(greatest(sd.p, 0.0)) AS precip FROM sd JOIN st ON sd.station_id = st.station_id GROUP BY ALL)
SELECT 'Mean air temperature [°C]' AS parameter, cell_id, day, temp AS value FROM cube
UNION ALL SELECT 'Precipitation [mm]', cell_id, day, precip FROM cube
"""


NORMALIZE_ALPINE_DAILY_SQL = alpine_daily_sql(S)

VALIDITY_JOIN_READINGS_SQL = f"""
SELECT r.station_id, upper(trim(r.parameter)) AS element, r.obs_time,
       {_nan_null('r.value')} AS value, p.begin_time, p.latitude, p.longitude
FROM readings r JOIN station_periods p
  ON r.station_id = p.station_id AND upper(trim(r.parameter)) = p.element
 AND r.obs_time >= p.begin_time AND r.obs_time <= p.end_time
WHERE r.source = 'meteo_cz' AND upper(trim(r.parameter)) IN ('T', 'SRA')
"""

PRUNE_SOURCES_SQL = f"""
SELECT source, list_sort(list_distinct(list_filter(factors, lambda f: f IN ({_list(S.factors)})))) AS matched
FROM catalog
WHERE enabled AND south <= {S.box.north} AND north >= {S.box.south} AND west <= {S.box.east} AND east >= {S.box.west}
  AND t_from <= DATE '{S.date_to}' AND coalesce(t_to, DATE '{S.as_of}') >= DATE '{S.date_from}'
  AND len(list_filter(factors, lambda f: f IN ({_list(S.factors)}))) > 0
"""

COUNTRY_REQUEST_BOX_SQL = f"""
SELECT max(bbox.ne.lat) AS north, min(bbox.sw.lat) AS south, max(bbox.ne.lon) AS east, min(bbox.sw.lon) AS west,
       count(*) AS n_countries
FROM countries
WHERE code IN ({_list(rq.AREA_COUNTRIES)}) AND region = 'Europe'
  AND bbox.sw.lat IS NOT NULL AND bbox.sw.lon IS NOT NULL AND bbox.ne.lat IS NOT NULL AND bbox.ne.lon IS NOT NULL
"""

RESOLVE_FACTOR_CODES_SQL = f"""
SELECT source, trim(raw_code) AS raw_code, list_sort(list_distinct(list(factor))) AS factors
FROM code_map WHERE factor IN ({_list(sorted({f.strip().lower() for f in rq.FACTOR_QUERY}))})
GROUP BY ALL
"""

_RESULT = (
    "TRY_CAST(regexp_replace(replace(trim(result_text), ',', '.'), '^<\\s*', '') AS DOUBLE)"
)

PARSE_LAB_RESULTS_SQL = f"""
SELECT point_code, param_code, sampled_at, {_RESULT} AS result,
       CASE WHEN result_text IS NULL THEN NULL ELSE starts_with(trim(result_text), '<') END AS below_limit
FROM water_samples
"""

SUBSTANCE_PIVOT_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM water_samples),
v AS (SELECT point_code, {_day('sampled_at')} AS day, param_code, unit, {_RESULT} AS result FROM s),
ok AS (SELECT * FROM v WHERE result IS NOT NULL),
u AS (SELECT point_code, day, param_code, unit, count(*) AS n FROM ok WHERE unit IS NOT NULL GROUP BY ALL),
m AS (SELECT point_code, day, param_code, arg_min(unit, (-n, unit)) AS unit FROM u GROUP BY ALL)
SELECT a.point_code, a.day, a.param_code, a.value, m.unit
FROM (SELECT point_code, day, param_code, avg(result) AS value FROM ok GROUP BY ALL) a
LEFT JOIN m USING (point_code, day, param_code)
"""

POINT_FIRST_COORDINATES_SQL = """
SELECT point_code, arg_min(latitude, (sampled_at, latitude, longitude)) AS latitude,
       arg_min(longitude, (sampled_at, latitude, longitude)) AS longitude
FROM water_samples WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY point_code
"""

_VALID_HYDRO = "qualification IN (16, 20) AND value IS NOT NULL"

# Daily gauge values of the real-time series; the streaming job's final table equals it.
REALTIME_TO_DAILY_SQL = f"""
SELECT station_code, measure, {_day('obs_time')} AS day,
       CASE WHEN measure = 'H' THEN max(value) ELSE avg(value) END AS value
FROM (SELECT DISTINCT * FROM hydro_readings WHERE series = 'realtime' AND {_VALID_HYDRO})
GROUP BY station_code, measure, {_day('obs_time')}
"""

_CONSOLIDATED_DAILY = f"""
SELECT station_code, measure, {_day('obs_time')} AS day, avg(value) AS value
FROM hydro_readings WHERE series = 'consolidated' AND {_VALID_HYDRO} GROUP BY ALL
"""

PREFER_CONSOLIDATED_SQL = f"""
WITH c AS ({_CONSOLIDATED_DAILY}), r AS ({REALTIME_TO_DAILY_SQL})
SELECT station_code, measure, day, value, 'consolidated' AS origin FROM c
UNION ALL
SELECT station_code, measure, day, value, 'realtime' FROM r
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.station_code = r.station_code AND c.measure = r.measure AND c.day = r.day)
"""

MERGE_REALTIME_HYDRO_SQL = f"""
WITH c AS ({_CONSOLIDATED_DAILY}), r AS ({REALTIME_TO_DAILY_SQL}),
last AS (SELECT station_code, measure, max(day) AS last FROM c GROUP BY ALL)
SELECT station_code, measure, day, value FROM c
UNION ALL
SELECT r.station_code, r.measure, r.day, r.value FROM r LEFT JOIN last USING (station_code, measure)
WHERE r.day > coalesce(last.last, DATE '{rq.HYDRO.as_of}' - INTERVAL 93 DAY)
"""

NORMALIZE_HYDROMETRY_SQL = f"""
WITH c AS (SELECT * FROM ({_CONSOLIDATED_DAILY}) WHERE measure = 'Q'),
r AS (SELECT * FROM ({REALTIME_TO_DAILY_SQL}) WHERE measure = 'Q'),
last AS (SELECT station_code, measure, max(day) AS last FROM c GROUP BY ALL),
m AS (SELECT station_code, day, value FROM c
      UNION ALL
      SELECT r.station_code, r.day, r.value FROM r LEFT JOIN last USING (station_code, measure)
      WHERE r.day > coalesce(last.last, DATE '{rq.HYDRO.as_of}' - INTERVAL 93 DAY))
SELECT station_code, day, 'Mean daily flow [m3/s]' AS parameter, value / 1000 AS value FROM m
WHERE day BETWEEN DATE '{rq.HYDRO.date_from}' AND DATE '{rq.HYDRO.date_to}'
"""

_REANALYSIS_DAILY = f"""
SELECT latitude, longitude, {_day('valid_time')} AS day, avg(t2m) AS t2m, avg(tp) AS tp, avg(swvl1) AS swvl1
FROM (SELECT DISTINCT latitude, longitude, valid_time,
             {_nan_null('t2m')} AS t2m, {_nan_null('tp')} AS tp, {_nan_null('swvl1')} AS swvl1
      FROM reanalysis)
GROUP BY ALL
"""

REANALYSIS_DAILY_GRID_SQL = _REANALYSIS_DAILY


def reanalysis_sql(req: rq.Request) -> str:
    return f"""
WITH g AS (SELECT *, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
           FROM ({_REANALYSIS_DAILY}) WHERE {_in_box_f32(req)} AND day BETWEEN DATE '{req.date_from}' AND DATE '{req.date_to}'),
{cell_ctes("gc", "g", req.level)},
cube AS (SELECT cell_id, day, avg(t2m) - 273.15 AS t, avg(tp) * 86400 AS p, avg(swvl1) AS w FROM gc GROUP BY ALL)
SELECT * FROM (
  SELECT '2 metre temperature [°C]' AS parameter, cell_id, day, t AS value FROM cube
  UNION ALL SELECT 'Total precipitation [mm]', cell_id, day, p FROM cube
  UNION ALL SELECT 'Volumetric soil water layer 1 [m3/m3]', cell_id, day, w FROM cube
) WHERE value IS NOT NULL
"""


NORMALIZE_REANALYSIS_SQL = reanalysis_sql(rq.REANALYSIS)

RASTER_PIXEL_CENTRES_SQL = """
SELECT p.tile_id, p.band, p.pixel_row, p.pixel_col,
       t.x_origin + (p.pixel_col + 0.5) * t.x_step + (p.pixel_row + 0.5) * t.x_skew AS x,
       t.y_origin + (p.pixel_col + 0.5) * t.y_skew + (p.pixel_row + 0.5) * t.y_step AS y,
       p.value
FROM pixels p JOIN tiles t ON p.tile_id = t.tile_id
WHERE t.nodata IS NULL OR p.value <> t.nodata
"""

_RA = rq.RASTER
EXPAND_CENSUS_TO_DAYS_SQL = f"""
SELECT tile_id, CAST(d AS DATE) AS day
FROM tiles, generate_series(greatest(DATE '{_RA.date_from}', make_date(census_from, 1, 1)),
                            least(DATE '{_RA.date_to}', make_date(census_to, 12, 31)), INTERVAL 1 DAY) g(d)
WHERE layer = 'land_cover' AND census_from IS NOT NULL AND census_to IS NOT NULL
"""

_W = rq.WATER


def _row_quality_sql(network: str, source: str) -> str:
    return f"""
WITH lab AS (SELECT DISTINCT trim(raw_code) AS param_code, label FROM code_map WHERE source = '{source}'),
s AS (SELECT DISTINCT w.*, lab.label FROM water_samples w JOIN lab ON w.param_code = lab.param_code
      WHERE w.network = '{network}' AND w.latitude IS NOT NULL AND w.longitude IS NOT NULL),
v AS (SELECT label, {_RESULT} AS result, {_day('sampled_at')} AS day,
             CAST(CAST(latitude AS FLOAT) AS DOUBLE) AS lat, CAST(CAST(longitude AS FLOAT) AS DOUBLE) AS lon
      FROM s WHERE {_in_box_f32(_W)} AND {_period(_W, 'sampled_at')}),
{cell_ctes("vc", "v", _W.level)}
SELECT label AS parameter, cell_id, day, avg(result) AS value FROM vc GROUP BY ALL HAVING avg(result) IS NOT NULL
"""


NORMALIZE_PL_GW_QUALITY_SQL = _row_quality_sql("pl_gw", "pl_gw_quality")
NORMALIZE_UA_SW_QUALITY_SQL = _row_quality_sql("ua_sw", "ua_sw_quality")

_FIRST = """first AS (SELECT point_code, arg_min(latitude, (sampled_at, latitude, longitude)) AS latitude,
       arg_min(longitude, (sampled_at, latitude, longitude)) AS longitude
FROM water_samples WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY point_code)"""

POINTS_PER_CELL_SQL = f"""
WITH {_FIRST},
pts AS (SELECT point_code, CAST(CAST(latitude AS FLOAT) AS DOUBLE) AS lat, CAST(CAST(longitude AS FLOAT) AS DOUBLE) AS lon
        FROM first WHERE {_in_box_f32(_W)}),
{cell_ctes("pc", "pts", _W.level)}
SELECT w.network, pc.cell_id, {_day('w.sampled_at')} AS day, count(DISTINCT w.point_code) AS n_points
FROM water_samples w JOIN pc ON w.point_code = pc.point_code
WHERE {_RESULT.replace('result_text', 'w.result_text')} IS NOT NULL AND {_period(_W, 'w.sampled_at')}
GROUP BY ALL
"""


def _french_quality_sql(network: str, source: str, accepted: str) -> str:
    return f"""
WITH {_FIRST},
lab AS (SELECT DISTINCT trim(raw_code) AS param_code, label FROM code_map WHERE source = '{source}'),
s AS (SELECT DISTINCT w.* FROM water_samples w WHERE w.network = '{network}' {accepted}
      AND w.param_code IN (SELECT param_code FROM lab)),
v AS (SELECT point_code, {_day('sampled_at')} AS day, param_code, unit, {_RESULT} AS result FROM s),
ok AS (SELECT * FROM v WHERE result IS NOT NULL),
u AS (SELECT point_code, day, param_code, unit, count(*) AS n FROM ok WHERE unit IS NOT NULL GROUP BY ALL),
m AS (SELECT point_code, day, param_code, arg_min(unit, (-n, unit)) AS unit FROM u GROUP BY ALL),
piv AS (SELECT a.point_code, a.day, a.param_code,
               CASE WHEN m.unit = 'mg(P2O5)/L' THEN a.value * 0.436 ELSE a.value END AS value
        FROM (SELECT point_code, day, param_code, avg(result) AS value FROM ok GROUP BY ALL) a
        LEFT JOIN m USING (point_code, day, param_code)
        WHERE a.day BETWEEN DATE '{_W.date_from}' AND DATE '{_W.date_to}'),
pts AS (SELECT point_code, CAST(CAST(latitude AS FLOAT) AS DOUBLE) AS lat, CAST(CAST(longitude AS FLOAT) AS DOUBLE) AS lon
        FROM first WHERE point_code IN (SELECT point_code FROM water_samples WHERE network = '{network}') AND {_in_box_f32(_W)}),
{cell_ctes("pc", "pts", _W.level)}
SELECT lab.label AS parameter, pc.cell_id, piv.day, avg(piv.value) AS value
FROM piv JOIN pc ON piv.point_code = pc.point_code JOIN lab ON piv.param_code = lab.param_code
GROUP BY ALL HAVING avg(piv.value) IS NOT NULL
"""


NORMALIZE_FR_GW_QUALITY_SQL = _french_quality_sql("fr_gw", "fr_gw_quality", "")
NORMALIZE_FR_SW_QUALITY_SQL = _french_quality_sql(
    "fr_sw", "fr_sw_quality", "AND w.support = 3 AND w.qualification IN (0, 1, 4)"
)

NORMALIZE_WITHDRAWALS_SQL = f"""WITH pts AS (
    SELECT DISTINCT trim(entity_code) AS code, year, volume_m3, water_use, latitude, longitude,
           CAST(CAST(latitude AS FLOAT) AS DOUBLE) AS lat, CAST(CAST(longitude AS FLOAT) AS DOUBLE) AS lon
    FROM withdrawals
    WHERE {_in_box_f32(rq.WITHDRAWALS)} AND volume_m3 IS NOT NULL AND NOT isnan(volume_m3)
      AND year BETWEEN {rq.WITHDRAWALS.day_from.year} AND {rq.WITHDRAWALS.day_to.year}
), {cell_ctes("c", "pts", rq.WITHDRAWALS.level)}
SELECT CASE WHEN code LIKE 'OPR%' THEN 'structure' ELSE 'point' END AS kind, cell_id, make_date(year, 1, 1) AS day,
       sum(volume_m3) AS volume_m3, count(DISTINCT code) AS n_entities
FROM c WHERE code LIKE 'OPR%' OR code LIKE 'PTP%' GROUP BY ALL"""



def _vegetation_sql(req: rq.Request) -> str:
    return f"""WITH pts AS (
    SELECT day, potential_et, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon FROM vegetation
    WHERE {_in_box_f32(req)} AND potential_et IS NOT NULL AND NOT isnan(potential_et)
      AND day BETWEEN DATE '{req.date_from}' AND DATE '{req.date_to}' AND day(day) IN (1, 11, 21)
), {cell_ctes("c", "pts", req.level)}
SELECT 'Potential Evaporation [m]' AS parameter, cell_id, day, avg(potential_et) AS value FROM c GROUP BY ALL"""


NORMALIZE_VEGETATION_SQL = _vegetation_sql(rq.VEGETATION)

#: No station network reports potential evaporation, so the parameters of both parts differ.
REQUEST_WITH_ADDED_SOURCE_SQL = f"{COMBINE_SOURCES_SQL} UNION ALL SELECT * FROM ({_vegetation_sql(rq.ADDED)})"

#: The request starts in a survey year, so that survey and the one before it count.
NORMALIZE_SOIL_SURVEY_SQL = f"""WITH pts AS (
    SELECT parameter, coalesce(try_cast(replace(trim(y2015), ',', '.') AS DOUBLE), 0) AS a,
           coalesce(try_cast(replace(trim(y2020), ',', '.') AS DOUBLE), 0) AS b,
           CAST(CAST(latitude AS FLOAT) AS DOUBLE) AS lat, CAST(CAST(longitude AS FLOAT) AS DOUBLE) AS lon
    FROM soil_samples WHERE {_in_box_f32(rq.SOIL)}
), {cell_ctes("c", "pts", rq.SOIL.level)}
SELECT parameter, cell_id, CAST(d AS DATE) AS day, (avg(a) + avg(b)) / 2 AS value
FROM c, range(DATE '{rq.SOIL.date_from}', DATE '{rq.SOIL.date_to}' + 1, INTERVAL 1 DAY) t(d) GROUP BY ALL"""

STATION_DAY_SUM_MEAN_SQL = f"""WITH hours AS (
    SELECT station_id, lower(trim(parameter)) AS code, obs_time, {_nan_null("value")} AS v, received_at
    FROM readings WHERE source = 'meteo_cz' AND lower(trim(parameter)) IN ('sra', 't')
), latest AS (
    SELECT * FROM hours
    QUALIFY row_number() OVER (PARTITION BY station_id, code, obs_time ORDER BY received_at DESC, v DESC NULLS LAST) = 1
)
SELECT station_id, {_day("obs_time")} AS day, coalesce(sum(v) FILTER (code = 'sra'), 0) AS precipitation,
       avg(v) FILTER (code = 't') AS temperature
FROM latest GROUP BY ALL"""

DISTINCT_TUPLE_MEAN_SQL = f"""WITH codes AS (
    SELECT DISTINCT source, lower(trim(raw_code)) AS code, factor FROM code_map WHERE factor IN ('temperature', 'precipitation')
), r AS (
    SELECT DISTINCT *, {_day("obs_time")} AS day FROM readings
    WHERE {_period(rq.STATIONS, "obs_time")} AND {_nan_null("value")} IS NOT NULL
), daily AS (
    SELECT r.source, station_id, day, avg(value) FILTER (factor = 'temperature') AS t, avg(value) FILTER (factor = 'precipitation') AS p
    FROM r JOIN codes ON r.source = codes.source AND lower(trim(parameter)) = code GROUP BY ALL
), pts AS (
    SELECT daily.source, day, t, p, CAST(CAST(latitude AS FLOAT) AS DOUBLE) AS lat, CAST(CAST(longitude AS FLOAT) AS DOUBLE) AS lon
    FROM daily JOIN stations USING (station_id) WHERE t IS NOT NULL AND p IS NOT NULL AND {_in_box_f32(rq.STATIONS)}
), {cell_ctes("c", "pts", rq.STATIONS.level)}, pairs AS (
    SELECT DISTINCT source, cell_id, day, round(t, 9) AS t, round(p, 9) AS p FROM c
)
SELECT source, cell_id, day, avg(t) AS temperature, avg(p) AS precipitation, count(*) AS n_pairs FROM pairs GROUP BY ALL"""

SELECT_STATIONS_SQL = f"""WITH n AS (
    SELECT station_id, count(DISTINCT (lower(trim(parameter)), obs_time)) AS n FROM readings
    WHERE {_nan_null("value")} IS NOT NULL GROUP BY station_id
)
SELECT station_id, trim(station_code) AS station_code, n AS n_measurements FROM stations JOIN n USING (station_id)
WHERE n >= 10 AND {_in_box_f32(rq.STATIONS)} AND start_date <= DATE '{rq.STATIONS.date_from}'
  AND (end_date IS NULL OR end_date >= DATE '{rq.STATIONS.date_from}')"""

BATCH_COUNTRY_REQUESTS_SQL = f"""WITH codes AS (
    SELECT DISTINCT source, lower(trim(raw_code)) AS code, label FROM code_map WHERE factor IN ({_list(S.factors)})
), boxes AS (
    SELECT code AS country_code, bbox.ne.lat AS n, bbox.sw.lat AS s, bbox.ne.lon AS e, bbox.sw.lon AS w FROM countries
    WHERE region = 'Europe' AND n + s + e + w IS NOT NULL
), pts AS (
    SELECT country_code, station_id, CAST(CAST(latitude AS FLOAT) AS DOUBLE) AS lat, CAST(CAST(longitude AS FLOAT) AS DOUBLE) AS lon
    FROM stations JOIN boxes ON CAST(latitude AS FLOAT) BETWEEN CAST(s AS FLOAT) AND CAST(n AS FLOAT)
                            AND CAST(longitude AS FLOAT) BETWEEN CAST(w AS FLOAT) AND CAST(e AS FLOAT)
), {cell_ctes("c", "pts", S.level)}, r AS (
    SELECT DISTINCT r.*, label FROM readings r JOIN codes ON r.source = codes.source AND lower(trim(r.parameter)) = code
    WHERE {_nan_null("r.value")} IS NOT NULL AND {_period(S, "r.obs_time")}
), per AS (
    SELECT country_code, source, label, cell_id, {_day("obs_time")} AS day, avg(value) AS v FROM r JOIN c USING (station_id) GROUP BY ALL
)
SELECT country_code, label AS parameter, cell_id, day, avg(v) AS value FROM per GROUP BY ALL"""

#: Query name -> reference SQL.
REFERENCE_SQL = {
    "stations_in_box": STATIONS_IN_BOX_SQL,
    "s2_cell_assign": S2_CELL_ASSIGN_SQL,
    "active_stations": ACTIVE_STATIONS_SQL,
    "station_directory": STATION_DIRECTORY_SQL,
    "station_cell_day_mean": STATION_CELL_DAY_MEAN_SQL,
    "combine_sources": COMBINE_SOURCES_SQL,
    "tag_sources_separate": TAG_SOURCES_SEPARATE_SQL,
    "monthly_cell_stats": MONTHLY_CELL_STATS_SQL,
    "monthly_stats_daily": MONTHLY_STATS_DAILY_SQL,
    "parameter_ranges": PARAMETER_RANGES_SQL,
    "color_index": COLOR_INDEX_SQL,
    "ingest_readings": INGEST_READINGS_SQL,
    "stream_readings_to_obs": INGEST_READINGS_SQL,
    "resample_daily_spine": RESAMPLE_DAILY_SPINE_SQL,
    "ordered_fill_per_cell": ORDERED_FILL_PER_CELL_SQL,
    "ordered_fill_global": ORDERED_FILL_GLOBAL_SQL,
    "normalize_meteo_cz": NORMALIZE_METEO_CZ_SQL,
    "quality_delay_cutshort": QUALITY_DELAY_CUTSHORT_SQL,
    "quality_missing_shares": QUALITY_MISSING_SHARES_SQL,
    "quality_factor_completeness": QUALITY_FACTOR_COMPLETENESS_SQL,
    "quality_error_values": QUALITY_ERROR_VALUES_SQL,
    "normalize_synop_daily": NORMALIZE_SYNOP_DAILY_SQL,
    "normalize_rain_daily": NORMALIZE_RAIN_DAILY_SQL,
    "normalize_gw_level": NORMALIZE_GW_LEVEL_SQL,
    "normalize_climate_daily": NORMALIZE_CLIMATE_DAILY_SQL,
    "normalize_alpine_daily": NORMALIZE_ALPINE_DAILY_SQL,
    "validity_join_readings": VALIDITY_JOIN_READINGS_SQL,
    "prune_sources": PRUNE_SOURCES_SQL,
    "country_request_box": COUNTRY_REQUEST_BOX_SQL,
    "resolve_factor_codes": RESOLVE_FACTOR_CODES_SQL,
    "parse_lab_results": PARSE_LAB_RESULTS_SQL,
    "substance_pivot": SUBSTANCE_PIVOT_SQL,
    "point_first_coordinates": POINT_FIRST_COORDINATES_SQL,
    "realtime_to_daily": REALTIME_TO_DAILY_SQL,
    "stream_hydro_daily": REALTIME_TO_DAILY_SQL,
    "prefer_consolidated": PREFER_CONSOLIDATED_SQL,
    "merge_realtime_hydro": MERGE_REALTIME_HYDRO_SQL,
    "normalize_hydrometry": NORMALIZE_HYDROMETRY_SQL,
    "reanalysis_daily_grid": REANALYSIS_DAILY_GRID_SQL,
    "normalize_reanalysis": NORMALIZE_REANALYSIS_SQL,
    "raster_pixel_centres": RASTER_PIXEL_CENTRES_SQL,
    "expand_census_to_days": EXPAND_CENSUS_TO_DAYS_SQL,
    "normalize_pl_gw_quality": NORMALIZE_PL_GW_QUALITY_SQL,
    "normalize_ua_sw_quality": NORMALIZE_UA_SW_QUALITY_SQL,
    "points_per_cell": POINTS_PER_CELL_SQL,
    "normalize_fr_gw_quality": NORMALIZE_FR_GW_QUALITY_SQL,
    "normalize_fr_sw_quality": NORMALIZE_FR_SW_QUALITY_SQL,
    "normalize_withdrawals": NORMALIZE_WITHDRAWALS_SQL,
    "normalize_vegetation": NORMALIZE_VEGETATION_SQL,
    "normalize_soil_survey": NORMALIZE_SOIL_SURVEY_SQL,
    "station_day_sum_mean": STATION_DAY_SUM_MEAN_SQL,
    "distinct_tuple_mean": DISTINCT_TUPLE_MEAN_SQL,
    "select_stations": SELECT_STATIONS_SQL,
    "request_with_added_source": REQUEST_WITH_ADDED_SOURCE_SQL,
    "batch_country_requests": BATCH_COUNTRY_REQUESTS_SQL,
    "cube_to_long_roundtrip": COMBINE_SOURCES_SQL,
}
