r"""DuckDB SQL stating what the SQL-expressible jobs return.

The input tables are registered as views under their names.  Each query is
a top-level constant, built from shared common-table expressions (resolved
cities, clean readings, daily pollution and weather, the city-day table).
The SQL is written for clarity, not speed: distances are a plain predicate
over all pairs and de-duplication is a window over all rows.

Model fits have no SQL form; their tests solve the same objectives in NumPy.
"""

HAVERSINE = (
    "2 * 6371.0 * asin(least(1.0, sqrt("
    "pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
    "cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
)


def _dist(lat1, lon1, lat2, lon2):
    return HAVERSINE.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)


RESOLVED_CTES = f"""
latest_resp AS (
    SELECT query, results FROM (
        SELECT query, results,
               row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC) AS rn
        FROM geocode_responses)
    WHERE rn = 1
),
cand AS (
    SELECT city, country_code, r, pos FROM (
        SELECT c.city, c.country_code, unnest(l.results) AS r,
               generate_subscripts(l.results, 1) AS pos
        FROM cities c JOIN latest_resp l ON l.query = c.city)
    WHERE r.country_code = country_code
),
resolved AS (
    SELECT city, country_code, r.latitude AS latitude, r.longitude AS longitude,
           r.elevation AS elevation, r.population AS population, r.id AS candidate_id
    FROM (SELECT *, row_number() OVER (
              PARTITION BY city ORDER BY coalesce(r.population, 0) DESC, pos) AS rn
          FROM cand)
    WHERE rn = 1
)"""

VALID_CTE = r"""
valid AS (
    SELECT station_id, parameter, value, unit, ts_utc,
           TRY_CAST(substr(ts_local, 1, 10) AS DATE) AS local_date, entity,
           coordinates.latitude AS latitude, coordinates.longitude AS longitude, received_at
    FROM readings
    WHERE value IS NOT NULL AND NOT isnan(value) AND value >= 0
      AND parameter IN ('pm25', 'pm10', 'o3', 'no2', 'so2', 'co')
      AND ts_local IS NOT NULL
      AND regexp_full_match(ts_local, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
      AND try_strptime(ts_local, '%Y-%m-%dT%H:%M:%S%z') = ts_utc
)"""

CLEAN_CTE = """
clean AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY station_id, parameter, ts_utc
            ORDER BY received_at DESC, value DESC, local_date DESC NULLS LAST,
                     entity DESC NULLS LAST, latitude DESC NULLS LAST,
                     longitude DESC NULLS LAST, unit DESC NULLS LAST) AS rn
        FROM valid)
    WHERE rn = 1
)"""

CITY_PM_CTE = f"""
city_pm AS (
    SELECT r.city, c.local_date AS date, c.parameter, c.value
    FROM clean c JOIN resolved r
      ON {_dist('c.latitude', 'c.longitude', 'r.latitude', 'r.longitude')} <= 5.0
    WHERE c.entity = 'government' AND c.parameter IN ('pm10', 'pm25')
      AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL
)"""

DAILY_CTE = """
daily AS (
    SELECT city, date,
           avg(value) FILTER (WHERE parameter = 'pm10') AS pm10_mean,
           avg(value) FILTER (WHERE parameter = 'pm25') AS pm25_mean,
           max(value) FILTER (WHERE parameter = 'pm10') AS pm10_max,
           max(value) FILTER (WHERE parameter = 'pm25') AS pm25_max,
           min(value) FILTER (WHERE parameter = 'pm10') AS pm10_min,
           min(value) FILTER (WHERE parameter = 'pm25') AS pm25_min
    FROM city_pm GROUP BY city, date
)"""

_MEASURES = ["tavg", "prcp", "wdir", "wspd", "wpgt", "pres"]
_PICKS = ",\n           ".join(
    f"first({m} ORDER BY c.dist, c.wx_station_id) FILTER (WHERE {m} IS NOT NULL) AS {m}"
    for m in _MEASURES
)

WEATHER_CTES = f"""
wx_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT wx_station_id, time, tavg, prcp, wdir, wspd, wpgt, pres,
               row_number() OVER (
                   PARTITION BY wx_station_id, time
                   ORDER BY fetched_at DESC, tavg DESC NULLS LAST, prcp DESC NULLS LAST,
                            wdir DESC NULLS LAST, wspd DESC NULLS LAST, wpgt DESC NULLS LAST,
                            pres DESC NULLS LAST) AS rn
        FROM weather_daily)
    WHERE rn = 1
),
wx_cand AS (
    SELECT r.city, s.wx_station_id,
           {_dist('r.latitude', 'r.longitude', 's.latitude', 's.longitude')} AS dist
    FROM resolved r JOIN weather_stations s
      ON {_dist('r.latitude', 'r.longitude', 's.latitude', 's.longitude')} <= 35.0
),
wx_pick AS (
    SELECT c.city, w.time AS date,
           {_PICKS}
    FROM wx_cand c JOIN wx_latest w ON w.wx_station_id = c.wx_station_id
    WHERE w.time BETWEEN DATE '2019-10-01' AND DATE '2021-09-30'
    GROUP BY c.city, w.time
),
wx_days AS (
    SELECT k.city, CAST(g.d AS DATE) AS date
    FROM (SELECT DISTINCT city FROM wx_cand) k,
         generate_series(DATE '2019-10-01', DATE '2021-09-30', INTERVAL 1 DAY) g(d)
),
daily_weather AS (
    SELECT d.city, d.date, p.tavg, p.prcp, p.wdir, p.wspd, p.wpgt, p.pres
    FROM wx_days d LEFT JOIN wx_pick p ON p.city = d.city AND p.date = d.date
)"""

CITY_DAY_CTE = """
city_day AS (
    SELECT p.city, p.date, p.pm10_mean, p.pm25_mean, p.pm10_max, p.pm25_max, p.pm10_min,
           p.pm25_min, w.tavg, w.prcp, w.wdir, w.wspd, w.wpgt, w.pres,
           CAST(month(p.date) AS INTEGER) AS month,
           strftime(p.date, '%B') AS month_string,
           CAST(isodow(p.date) - 1 AS INTEGER) AS day,
           CAST(CASE WHEN isodow(p.date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
           CAST(CASE WHEN p.pm10_mean > 40 OR p.pm25_mean > 30 THEN 1 ELSE 0 END AS INTEGER)
               AS is_pollution
    FROM daily p JOIN daily_weather w ON w.city = p.city AND w.date = p.date
)"""

LEGACY_CTE = r"""
legacy_named AS (
    SELECT url_decode(regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.csv$', ''))
               AS name,
           CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) AS date,
           pm10_mean, pm25_mean, pm10_max, pm25_max, pm10_min, pm25_min, ID AS id
    FROM legacy_daily
    WHERE regexp_full_match(Date, '\d{4}-\d{2}-\d{2}')
),
legacy AS (
    SELECT coalesce(c.city, l.name) AS city, l.date, l.pm10_mean, l.pm25_mean, l.pm10_max,
           l.pm25_max, l.pm10_min, l.pm25_min, l.id
    FROM legacy_named l
    LEFT JOIN (SELECT lower(city) AS fold, min(city) AS city FROM cities GROUP BY 1) c
      ON lower(l.name) = c.fold
    WHERE l.date IS NOT NULL
)"""

REQUEST_CTE = """
request AS (
    SELECT r.city, CAST(g.d AS DATE) AS date
    FROM resolved r,
         generate_series(DATE '2019-10-01', DATE '2021-09-30', INTERVAL 1 DAY) g(d)
)"""

MISSING_CTE = """
missing AS (
    SELECT q.city, q.date FROM request q
    WHERE NOT EXISTS (SELECT 1 FROM legacy s WHERE s.city = q.city AND s.date = q.date)
)"""


def _with(*ctes):
    return "WITH " + ",".join(ctes) + "\n"


DAILY_CHAIN = _with(RESOLVED_CTES, VALID_CTE, CLEAN_CTE, CITY_PM_CTE, DAILY_CTE)
WEATHER_CHAIN = _with(RESOLVED_CTES, WEATHER_CTES)
CITY_DAY_CHAIN = _with(RESOLVED_CTES, VALID_CTE, CLEAN_CTE, CITY_PM_CTE, DAILY_CTE,
                       WEATHER_CTES, CITY_DAY_CTE)
STORE_CHAIN = _with(RESOLVED_CTES, VALID_CTE, CLEAN_CTE, CITY_PM_CTE, DAILY_CTE, LEGACY_CTE,
                    REQUEST_CTE, MISSING_CTE)

STATS = "pm10_mean, pm25_mean, pm10_max, pm25_max, pm10_min, pm25_min"
CITY_DAY_COLS = (
    "city, date, pm10_mean, pm25_mean, pm10_max, pm25_max, pm10_min, pm25_min, tavg, prcp, "
    "wdir, wspd, wpgt, pres, month, month_string, day, is_weekend, is_pollution"
)

INGEST_READINGS_SQL = _with(VALID_CTE, CLEAN_CTE) + """
SELECT station_id, parameter, value, unit, ts_utc, local_date, entity, latitude, longitude,
       received_at
FROM clean"""

QUARANTINE_READINGS_SQL = r"""
SELECT station_id, parameter, value, ts_utc, received_at, reason FROM (
    SELECT *, CASE
        WHEN value IS NULL THEN 'value_null'
        WHEN isnan(value) THEN 'value_nan'
        WHEN value < 0 THEN 'value_negative'
        WHEN parameter IS NULL OR parameter NOT IN ('pm25', 'pm10', 'o3', 'no2', 'so2', 'co')
            THEN 'unknown_parameter'
        WHEN ts_local IS NULL
          OR NOT regexp_full_match(ts_local, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
          OR try_strptime(ts_local, '%Y-%m-%dT%H:%M:%S%z') IS DISTINCT FROM ts_utc
            THEN 'bad_local_time'
        END AS reason
    FROM readings)
WHERE reason IS NOT NULL"""

DEDUP_READINGS_SQL = """
SELECT k.station_id, k.parameter, k.ts_utc, b.value, b.received_at, k.n_rows, k.n_values
FROM (SELECT station_id, parameter, ts_utc, count(*) AS n_rows,
             count(DISTINCT value) AS n_values
      FROM readings GROUP BY 1, 2, 3) k
JOIN (SELECT station_id, parameter, ts_utc, value, received_at FROM (
          SELECT *, row_number() OVER (
              PARTITION BY station_id, parameter, ts_utc
              ORDER BY received_at DESC,
                       CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE 1 END DESC,
                       value DESC) AS rn
          FROM readings)
      WHERE rn = 1) b
  ON b.station_id = k.station_id AND b.parameter = k.parameter AND b.ts_utc = k.ts_utc"""

SCAN_LEGACY_DAILY_SQL = _with(LEGACY_CTE) + f"SELECT city, date, {STATS}, id FROM legacy"

DAILY_POLLUTION_SQL = DAILY_CHAIN + f"SELECT city, date, {STATS} FROM daily"

DAILY_STATS_LONG_SQL = DAILY_CHAIN + """
SELECT city, date, parameter, avg(value) AS mean_value, max(value) AS max_value,
       min(value) AS min_value, count(*) AS n_readings
FROM city_pm GROUP BY city, date, parameter"""

DAILY_WEATHER_SQL = WEATHER_CHAIN + "SELECT * FROM daily_weather"

UPSERT_DAILY_SQL = STORE_CHAIN + f"""
, store AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY id DESC) AS rn FROM legacy)
    WHERE rn = 1
)
SELECT city, date, {STATS} FROM daily
UNION ALL
SELECT city, date, {STATS} FROM store s
WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE d.city = s.city AND d.date = s.date)"""

WRITE_DAILY_SQL = STORE_CHAIN + f"""
SELECT city, date, {STATS} FROM daily
UNION ALL
SELECT city, date, {STATS} FROM legacy WHERE city NOT IN (SELECT DISTINCT city FROM daily)"""

REFRESH_DAILY_STORE_SQL = STORE_CHAIN + f"""
SELECT city, date, {STATS} FROM legacy
UNION ALL
SELECT d.city, d.date, {STATS.replace('pm', 'd.pm')} FROM daily d
JOIN missing m ON m.city = d.city AND m.date = d.date"""

LOAD_DAILY_SQL = STORE_CHAIN + f"""
, served AS (
    SELECT city, date, {STATS} FROM legacy
    WHERE date BETWEEN DATE '2020-04-01' AND DATE '2021-09-01'
      AND city IN (SELECT city FROM resolved)
)
SELECT * FROM served
UNION ALL
SELECT city, date, {STATS} FROM daily d
WHERE date BETWEEN DATE '2020-04-01' AND DATE '2021-09-01'
  AND city IN (SELECT city FROM resolved)
  AND NOT EXISTS (SELECT 1 FROM served s WHERE s.city = d.city AND s.date = d.date)"""

MISSING_DAYS_SQL = STORE_CHAIN + "SELECT city, date FROM missing"

COVERAGE_SQL = STORE_CHAIN + """
SELECT r.city, CAST(731 AS INTEGER) AS requested_days,
       CAST(coalesce(s.n, 0) AS BIGINT) AS stored_days, coalesce(s.n, 0) < 731 AS needs_more
FROM resolved r
LEFT JOIN (SELECT city, count(DISTINCT date) AS n FROM legacy
           WHERE date BETWEEN DATE '2019-10-01' AND DATE '2021-09-30' GROUP BY city) s
  ON s.city = r.city"""

BACKFILL_BLOCKS_SQL = STORE_CHAIN + """
, span AS (SELECT city, min(date) AS a, max(date) AS b FROM missing GROUP BY city),
blocks AS (
    SELECT s.city, CAST(k.k AS INTEGER) AS block_no,
           CAST(s.a + CAST(30 * k.k AS INTEGER) AS DATE) AS block_start,
           CAST(least(s.a + CAST(30 * k.k + 29 AS INTEGER), s.b) AS DATE) AS block_end
    FROM span s, LATERAL generate_series(0, CAST(floor(datediff('day', s.a, s.b) / 30) AS BIGINT)) k(k)
)
SELECT b.city, b.block_no, b.block_start, b.block_end,
       CAST((SELECT count(*) FROM missing m WHERE m.city = b.city
             AND m.date BETWEEN b.block_start AND b.block_end) AS BIGINT) AS n_missing
FROM blocks b"""

CLAMP_START_DATE_SQL = _with(RESOLVED_CTES) + f"""
SELECT r.city, min(s.first_updated) AS first_updated_min,
       count(DISTINCT s.station_id) AS n_stations,
       greatest(TIMESTAMPTZ '2019-10-01 00:00:00+00', min(s.first_updated)) AS start_ts
FROM resolved r JOIN stations s
  ON {_dist('r.latitude', 'r.longitude', 's.coordinates.latitude', 's.coordinates.longitude')} <= 10.0
WHERE s.coordinates.latitude IS NOT NULL AND s.coordinates.longitude IS NOT NULL
GROUP BY r.city"""

RESOLVE_CITY_SQL = _with(RESOLVED_CTES) + "SELECT * FROM resolved"

GEOCODE_CANDIDATES_SQL = """
SELECT query, fetched_at, CAST(pos - 1 AS INTEGER) AS position, r.id AS id, r.name AS name,
       r.country_code AS country_code, r.admin1 AS admin1, r.latitude AS latitude,
       r.longitude AS longitude, r.elevation AS elevation, r.population AS population,
       r.timezone AS timezone
FROM (SELECT query, fetched_at, unnest(results) AS r, generate_subscripts(results, 1) AS pos
      FROM geocode_responses)"""

LOOKUP_CITY_SQL = """
SELECT e.city, c.country_code, c.city IS NOT NULL AS known
FROM (SELECT DISTINCT city FROM city_events) e LEFT JOIN cities c ON c.city = e.city"""

STATIONS_WITHIN_RADIUS_SQL = _with(RESOLVED_CTES) + f"""
SELECT city, station_id, distance_km, distance_km <= 5.0 AS within_5km FROM (
    SELECT r.city, s.station_id,
           {_dist('s.coordinates.latitude', 's.coordinates.longitude', 'r.latitude', 'r.longitude')}
               AS distance_km
    FROM resolved r, stations s
    WHERE s.coordinates.latitude IS NOT NULL AND s.coordinates.longitude IS NOT NULL)
WHERE distance_km <= 10.0"""

CITY_DAY_TABLE_SQL = CITY_DAY_CHAIN + f"SELECT {CITY_DAY_COLS} FROM city_day"

JOIN_CITY_DAY_SQL = CITY_DAY_CHAIN + """
SELECT city, date, pm10_mean, pm25_mean, pm10_max, pm25_max, pm10_min, pm25_min, tavg, prcp,
       wdir, wspd, wpgt, pres
FROM city_day"""

FILTER_OUTLIERS_SQL = CITY_DAY_CHAIN + f"""
SELECT {CITY_DAY_COLS} FROM city_day WHERE pm10_max < 500 AND pm25_max < 500"""

DROP_INCOMPLETE_SQL = CITY_DAY_CHAIN + f"""
SELECT {CITY_DAY_COLS} FROM city_day
WHERE COLUMNS(*) IS NOT NULL"""

_NULLABLE = ["pm10_mean", "pm25_mean", "pm10_max", "pm25_max", "pm10_min", "pm25_min",
             "tavg", "prcp", "wdir", "wspd", "wpgt", "pres", "month", "month_string", "day",
             "is_weekend", "is_pollution"]
_NULL_LIST = "list_filter([" + ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _NULLABLE) + "], lambda x: x IS NOT NULL)"

INCOMPLETE_ROWS_SQL = CITY_DAY_CHAIN + f"""
SELECT city, date, null_columns, CAST(len(null_columns) AS INTEGER) AS n_null FROM (
    SELECT city, date, {_NULL_LIST} AS null_columns FROM city_day)
WHERE len(null_columns) > 0"""

CALENDAR_FEATURES_SQL = DAILY_CHAIN + """
SELECT city, date, CAST(month(date) AS INTEGER) AS month, strftime(date, '%B') AS month_string,
       CAST(isodow(date) - 1 AS INTEGER) AS day,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM daily"""


def _mean_ci(group):
    return CITY_DAY_CHAIN + f"""
SELECT {group}, n, mean_pm10,
       CASE WHEN n >= 2 THEN mean_pm10 - 1.96 * sd / sqrt(n) END AS ci_low,
       CASE WHEN n >= 2 THEN mean_pm10 + 1.96 * sd / sqrt(n) END AS ci_high
FROM (SELECT {group}, count(pm10_mean) AS n, avg(pm10_mean) AS mean_pm10,
             stddev_samp(pm10_mean) AS sd
      FROM city_day WHERE pm10_mean IS NOT NULL GROUP BY {group})"""


MEAN_BY_MONTH_SQL = _mean_ci("city, month, month_string")
MEAN_BY_WEEKDAY_SQL = _mean_ci("city, day")
MEAN_BY_WEEKEND_SQL = _mean_ci("city, is_weekend")

POLLUTION_TRAJECTORY_SQL = DAILY_CHAIN + """
SELECT city, date, measure, value FROM (
    UNPIVOT (SELECT city, date, pm10_mean, pm25_mean, pm10_max, pm25_max FROM daily)
    ON pm10_mean, pm25_mean, pm10_max, pm25_max INTO NAME measure VALUE value)
WHERE value IS NOT NULL"""

TREND_POINTS_CTE = """
points AS (
    SELECT city, 'pm10_on_wspd' AS model, wspd AS x, pm10_mean AS y FROM city_day
    WHERE wspd IS NOT NULL AND pm10_mean IS NOT NULL
    UNION ALL
    SELECT city, 'pm10_on_tavg', tavg, pm10_mean FROM city_day
    WHERE tavg IS NOT NULL AND pm10_mean IS NOT NULL
    UNION ALL
    SELECT city, 'logpm10_on_wspd', wspd, ln(pm10_mean) FROM city_day
    WHERE wspd IS NOT NULL AND pm10_mean > 0
),
lines AS (
    SELECT city, model, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
           sum((x - ax) * (x - ax)) AS sxx, sum((y - ay) * (y - ay)) AS syy,
           sum((x - ax) * (y - ay)) AS sxy
    FROM (SELECT *, avg(x) OVER (PARTITION BY city, model) AS ax,
                 avg(y) OVER (PARTITION BY city, model) AS ay FROM points)
    GROUP BY city, model
)"""

WEATHER_TREND_SQL = CITY_DAY_CHAIN + "," + TREND_POINTS_CTE + """
SELECT city, model, n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN mean_y - sxy / sxx * mean_x END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM lines"""

WEATHER_TREND_BAND_SQL = CITY_DAY_CHAIN + "," + TREND_POINTS_CTE + """
, fitted AS (
    SELECT *, sxy / sxx AS slope, mean_y - sxy / sxx * mean_x AS intercept,
           CASE WHEN n >= 3 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END AS s
    FROM lines WHERE n >= 2 AND sxx > 0
)
SELECT f.city, f.model, p.x, f.intercept + f.slope * p.x AS fit,
       f.intercept + f.slope * p.x - 1.96 * f.s * sqrt(1.0 / f.n + pow(p.x - f.mean_x, 2) / f.sxx)
           AS lower,
       f.intercept + f.slope * p.x + 1.96 * f.s * sqrt(1.0 / f.n + pow(p.x - f.mean_x, 2) / f.sxx)
           AS upper
FROM (SELECT DISTINCT city, model, x FROM points) p
JOIN fitted f ON f.city = p.city AND f.model = p.model"""

SCATTER_POINTS_SQL = CITY_DAY_CHAIN + """
SELECT 'wspd_pm10_mean' AS chart, city, date, is_weekend, wspd AS x, pm10_mean AS y
FROM city_day WHERE wspd IS NOT NULL AND pm10_mean IS NOT NULL
UNION ALL
SELECT 'prcp_pm10_max', city, date, is_weekend, prcp, pm10_max
FROM city_day WHERE prcp IS NOT NULL AND pm10_max IS NOT NULL
UNION ALL
SELECT 'tavg_pm10_max', city, date, is_weekend, tavg, pm10_max
FROM city_day WHERE tavg IS NOT NULL AND pm10_max IS NOT NULL"""

_BALANCE_COLS = _NULLABLE[:12]
CLASS_BALANCE_SQL = CITY_DAY_CHAIN + """
SELECT city, is_pollution, n_rows, column_name, non_null FROM (
    UNPIVOT (SELECT city, is_pollution, count(*) AS n_rows, """ + ", ".join(
    f"count({c}) AS {c}" for c in _BALANCE_COLS) + """
             FROM city_day GROUP BY city, is_pollution)
    ON """ + ", ".join(_BALANCE_COLS) + """ INTO NAME column_name VALUE non_null)"""

DAILY_ROW_ID_SQL = DAILY_CHAIN + """
SELECT city, date, row_number() OVER (PARTITION BY city ORDER BY date) - 1 AS id FROM daily"""

EVENT_WINDOWS_CTE = """
windows AS (
    SELECT * FROM city_events
    WHERE date_from IS NOT NULL AND date_to IS NOT NULL AND date_to - date_from >= 2
)"""

EVENT_WINDOW_SERIES_SQL = DAILY_CHAIN + "," + EVENT_WINDOWS_CTE + """
SELECT e.city, e.event, e.event_date, d.date,
       CAST(d.date - e.event_date AS INTEGER) AS days_from_event, d.pm10_mean, d.pm25_mean
FROM windows e JOIN daily d
  ON d.city = e.city AND d.date > e.date_from AND d.date < e.date_to"""

EVENT_EFFECT_SQL = DAILY_CHAIN + "," + EVENT_WINDOWS_CTE + """
SELECT e.city, e.event, e.event_date,
       count(d.pm10_mean) FILTER (WHERE d.date < e.event_date) AS n_before,
       avg(d.pm10_mean) FILTER (WHERE d.date < e.event_date) AS mean_before,
       count(d.pm10_mean) FILTER (WHERE d.date >= e.event_date) AS n_after,
       avg(d.pm10_mean) FILTER (WHERE d.date >= e.event_date) AS mean_after,
       avg(d.pm10_mean) FILTER (WHERE d.date >= e.event_date)
           - avg(d.pm10_mean) FILTER (WHERE d.date < e.event_date) AS change
FROM windows e LEFT JOIN daily d
  ON d.city = e.city AND d.date > e.date_from AND d.date < e.date_to
GROUP BY e.city, e.event, e.event_date, e.date_from, e.date_to"""

CITY_PREFIX_SEARCH_SQL = """
SELECT city, country_code FROM cities WHERE starts_with(city, 'M')"""

MONTHLY_CITY_MEANS_SQL = DAILY_CHAIN + """
SELECT city, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS n_days, avg(pm10_mean) AS pm10_avg, avg(pm25_mean) AS pm25_avg
FROM daily GROUP BY 1, 2, 3"""


def _long(table, value):
    return f"""
SELECT u.year, u.place, m.city, u.{value} FROM (
    UNPIVOT {table} ON COLUMNS(* EXCLUDE (year)) INTO NAME place VALUE {value}) u
LEFT JOIN place_to_city m ON m.place = u.place"""


GDP_LONG_SQL = _long("gdp_per_capita", "gdp_per_capita")
DENSITY_LONG_SQL = _long("density", "density")
POPULATION_LONG_SQL = """
SELECT year, place, city, population, population / 1000000.0 AS population_millions FROM (
""" + _long("population", "population") + ")"

LATEST_YEARS_SQL = """
SELECT year, place, population FROM (
    UNPIVOT population ON COLUMNS(* EXCLUDE (year)) INTO NAME place VALUE population)
WHERE year IN (SELECT DISTINCT year FROM population ORDER BY year DESC LIMIT 3)"""

DEMOGRAPHICS_CTE = """
demo AS (
    SELECT year, city,
           avg(v) FILTER (WHERE m = 'population_millions') AS population_millions,
           avg(v) FILTER (WHERE m = 'gdp_per_capita') AS gdp_per_capita,
           avg(v) FILTER (WHERE m = 'density') AS density
    FROM (
        SELECT u.year, p.city, 'population_millions' AS m, u.v / 1000000.0 AS v
        FROM (UNPIVOT population ON COLUMNS(* EXCLUDE (year)) INTO NAME place VALUE v) u
        JOIN place_to_city p ON p.place = u.place AND p.kind = 'city'
        UNION ALL
        SELECT u.year, p.city, 'gdp_per_capita', u.v
        FROM (UNPIVOT gdp_per_capita ON COLUMNS(* EXCLUDE (year)) INTO NAME place VALUE v) u
        JOIN place_to_city p ON p.place = u.place AND p.kind = 'country'
        UNION ALL
        SELECT u.year, p.city, 'density', u.v
        FROM (UNPIVOT density ON COLUMNS(* EXCLUDE (year)) INTO NAME place VALUE v) u
        JOIN place_to_city p ON p.place = u.place AND p.kind = 'country')
    WHERE city IN (SELECT city FROM cities)
    GROUP BY year, city
)"""

DEMOGRAPHICS_BY_YEAR_SQL = _with(DEMOGRAPHICS_CTE) + """
SELECT CAST(year AS INTEGER) AS year, city, population_millions, gdp_per_capita, density
FROM demo"""

POLLUTION_VS_DEMOGRAPHICS_SQL = CITY_DAY_CHAIN + "," + DEMOGRAPHICS_CTE + """
SELECT y.city, y.year, y.n_days, y.mean_pm10, d.population_millions, d.gdp_per_capita,
       d.density
FROM (SELECT city, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days,
             avg(pm10_mean) AS mean_pm10
      FROM city_day WHERE pm10_mean IS NOT NULL GROUP BY 1, 2) y
JOIN demo d ON d.city = y.city AND d.year = y.year"""

POLLUTION_PERCENTILES_SQL = DAILY_CHAIN + """
SELECT city, parameter, count(*) AS n,
       quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.95) AS p95
FROM city_pm GROUP BY city, parameter"""

MOVING_AVERAGE_30D_SQL = DAILY_CHAIN + """
SELECT city, date,
       avg(pm10_mean) OVER w AS pm10_ma30, count(pm10_mean) OVER w AS n_days
FROM daily
WINDOW w AS (PARTITION BY city ORDER BY date
             RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)"""

POLLUTION_BANDS_SQL = DAILY_CHAIN + """
SELECT city, band, count(*) AS n_days FROM (
    SELECT city, CASE WHEN pm10_mean < 50 THEN 'low' WHEN pm10_mean < 75 THEN 'moderate'
                      WHEN pm10_mean < 100 THEN 'high' WHEN pm10_mean IS NOT NULL
                      THEN 'very high' END AS band
    FROM daily)
GROUP BY city, band"""

DESIGN_MATRIX_SQL = CITY_DAY_CHAIN + """
SELECT city, date, is_pollution, wspd,
       CAST(is_weekend = 1 AS DOUBLE) AS is_weekend_1, """ + ", ".join(
    f"CAST(month = {k} AS DOUBLE) AS month_string_{m}" for k, m in enumerate(
        ["February", "March", "April", "May", "June", "July", "August", "September",
         "October", "November", "December"], start=2)) + """
FROM city_day WHERE wspd IS NOT NULL"""

STATION_UPTIME_SQL = _with(VALID_CTE.replace("SELECT ", "SELECT CAST(substr(ts_local, 12, 2) AS INTEGER) AS hour, ", 1),
                           CLEAN_CTE) + """
SELECT station_id, parameter, year, month, sum(n) AS n_readings, count(*) AS n_hours,
       CAST(day(last_day(make_date(year, month, 1))) * 24 AS INTEGER) AS hours_in_month,
       count(*) / (day(last_day(make_date(year, month, 1))) * 24.0) AS uptime
FROM (SELECT station_id, parameter, CAST(year(local_date) AS INTEGER) AS year,
             CAST(month(local_date) AS INTEGER) AS month,
             local_date, hour, count(*) AS n
      FROM clean GROUP BY ALL)
GROUP BY station_id, parameter, year, month"""

_VALUES = ", ".join(_MEASURES)
SERVE_REQUESTS_SQL = CITY_DAY_CHAIN + f"""
, request AS (
    SELECT e.*, unnest(generate_series(date_from, date_to, INTERVAL 1 DAY))::DATE AS date
    FROM city_events e JOIN resolved USING (city) WHERE date_from <= date_to
),
ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY city, date ORDER BY event_date, date_from, date_to, event) > 1 AS served_before
    FROM request
)
SELECT r.city, event, event_date, date_from, date_to, 'pollution' AS kind, r.date, {STATS},
       {", ".join(f"CAST(NULL AS DOUBLE) AS {m}" for m in _MEASURES)}, served_before
FROM ordered r JOIN daily d ON d.city = r.city AND d.date = r.date
UNION ALL
SELECT r.city, event, event_date, date_from, date_to, 'weather', r.date, NULL, NULL, NULL, NULL, NULL, NULL,
       {_VALUES}, served_before
FROM ordered r JOIN daily_weather w ON w.city = r.city AND w.date = r.date"""

CITY_CSV_EXCHANGE_SQL = CITY_DAY_CHAIN + f"""
SELECT 'pollution' AS kind, city, date, measure, value
FROM (SELECT city, date, {STATS} FROM daily) UNPIVOT INCLUDE NULLS (value FOR measure IN ({STATS}))
UNION ALL
SELECT 'weather', city, date, measure, value
FROM (SELECT city, date, {_VALUES} FROM daily_weather) UNPIVOT INCLUDE NULLS (value FOR measure IN ({_VALUES}))"""

_PM_CHAIN = _with(RESOLVED_CTES, VALID_CTE, CLEAN_CTE) + f"""
, pm AS (SELECT * FROM clean WHERE parameter IN ('pm10', 'pm25')),
placed AS (
    SELECT r.city, p.* FROM pm p JOIN resolved r
    ON {_dist('p.latitude', 'p.longitude', 'r.latitude', 'r.longitude')} <= 5.0
)"""

LAST_24H_STATUS_SQL = _PM_CHAIN + """
, hours AS (
    SELECT city, parameter, value, unnest(range(0, 24)) + CAST(ceil(epoch_us(ts_utc) / 3600000000) AS BIGINT) AS h
    FROM placed WHERE entity = 'government'
),
means AS (
    SELECT city, make_timestamptz(h * 3600000000) AS hour_utc,
           avg(value) FILTER (WHERE parameter = 'pm10') AS pm10_24h,
           avg(value) FILTER (WHERE parameter = 'pm25') AS pm25_24h, count(*) AS n_readings
    FROM hours GROUP BY city, h
)
SELECT *, coalesce(round(pm10_24h, 6) > 40, false) OR coalesce(round(pm25_24h, 6) > 30, false) AS is_dangerous
FROM means"""

SENSOR_AGREEMENT_SQL = _PM_CHAIN + """
, official AS (
    SELECT city, parameter, local_date, avg(value) AS g FROM placed WHERE entity = 'government' GROUP BY ALL
),
own AS (
    SELECT city, station_id, parameter, local_date, avg(value) AS s FROM placed
    WHERE entity <> 'government' GROUP BY ALL
)
SELECT city, station_id, parameter, count(*) AS n_days, count(g) AS n_paired, avg(s - g) AS bias,
       avg(abs(s - g)) AS mean_abs_diff,
       CASE WHEN count(DISTINCT round(g, 6)) > 1
             AND count(DISTINCT round(s, 6)) FILTER (WHERE g IS NOT NULL) > 1 THEN corr(s, g) END AS correlation
FROM own LEFT JOIN official USING (city, parameter, local_date) GROUP BY city, station_id, parameter"""

SUSPECT_READINGS_SQL = _PM_CHAIN + f"""
, days AS (SELECT DISTINCT station_id, parameter, local_date FROM pm),
near AS (
    SELECT d.*, p.value FROM days d JOIN pm p USING (station_id, parameter)
    WHERE p.local_date BETWEEN d.local_date - 15 AND d.local_date + 15
),
middle AS (SELECT station_id, parameter, local_date, median(value) AS m FROM near GROUP BY ALL),
spread AS (
    SELECT station_id, parameter, local_date, m, median(abs(value - m)) AS s
    FROM near JOIN middle USING (station_id, parameter, local_date) GROUP BY ALL
),
high AS (
    SELECT station_id, parameter, ts_utc, value, m AS median_value, round(m + 10 * s, 6) AS limit_value
    FROM pm JOIN spread USING (station_id, parameter, local_date) WHERE s > 0 AND value > round(m + 10 * s, 6)
),
place AS (SELECT station_id, coordinates.latitude AS lat, coordinates.longitude AS lon FROM stations)
SELECT h.*, EXISTS (
    SELECT 1 FROM high o JOIN place a ON a.station_id = h.station_id JOIN place b ON b.station_id = o.station_id
    WHERE o.station_id <> h.station_id AND o.parameter = h.parameter
      AND abs(epoch_us(o.ts_utc) - epoch_us(h.ts_utc)) <= 10800000000
      AND {_dist('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 10.0) AS confirmed
FROM high h"""

_CHECKED = "tavg, prcp, wspd, wpgt, pres"
WEATHER_CROSS_CHECK_SQL = WEATHER_CHAIN + f"""
, long AS (
    SELECT wx_station_id, time AS date, measure, value
    FROM (SELECT wx_station_id, time, {_CHECKED} FROM wx_latest) UNPIVOT (value FOR measure IN ({_CHECKED}))
),
pairs AS (
    SELECT a.wx_station_id, b.wx_station_id AS other, coalesce((b.elevation - a.elevation) / 1000, 0) AS descent,
           {_dist('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS d
    FROM weather_stations a JOIN weather_stations b ON a.wx_station_id <> b.wx_station_id
),
near AS (
    SELECT p.wx_station_id, l.date, l.measure, l.value, d, other, 1 / pow(greatest(d, 1), 2) AS w,
           CASE WHEN l.measure = 'tavg' THEN 6.5 * descent ELSE 0 END AS moved
    FROM long l JOIN pairs p ON p.other = l.wx_station_id WHERE d <= 35.0
),
told AS (
    SELECT wx_station_id, date, measure, count(*) AS n, arg_min(value, (d, other)) AS nearest,
           sum((value + moved) * w) / sum(w) AS interpolated
    FROM near GROUP BY ALL
)
SELECT l.wx_station_id, l.date, l.measure, l.value AS observed, coalesce(n, 0) AS n_neighbours, nearest, interpolated
FROM long l LEFT JOIN told USING (wx_station_id, date, measure)
WHERE l.wx_station_id IN (SELECT wx_station_id FROM weather_stations)"""

SUGGEST_CITIES_SQL = r"""
WITH used AS (
    SELECT city, count(*) AS n FROM readings GROUP BY city
    UNION ALL SELECT city, 0 FROM stations UNION ALL SELECT city, 0 FROM city_events
),
names AS (
    SELECT city AS name, CAST(sum(n) AS BIGINT) AS n_readings FROM used
    WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM cities) GROUP BY city
),
near AS (
    SELECT name, c.city, levenshtein(trim(regexp_replace(strip_accents(lower(name)), '\s+', ' ', 'g')),
                                     trim(regexp_replace(strip_accents(lower(c.city)), '\s+', ' ', 'g'))) AS d
    FROM names, cities c
),
best AS (
    SELECT name, list(city ORDER BY city) AS suggestions, d AS distance FROM near
    WHERE d <= 2 GROUP BY name, d QUALIFY row_number() OVER (PARTITION BY name ORDER BY d) = 1
)
SELECT name, coalesce(suggestions, []) AS suggestions, CAST(distance AS INT) AS distance, n_readings
FROM names LEFT JOIN best USING (name)"""

QUERIES = {
    "suggest_cities": SUGGEST_CITIES_SQL,
    "serve_requests": SERVE_REQUESTS_SQL,
    "city_csv_exchange": CITY_CSV_EXCHANGE_SQL,
    "clamp_start_date": CLAMP_START_DATE_SQL,
    "resolve_city": RESOLVE_CITY_SQL,
    "geocode_candidates": GEOCODE_CANDIDATES_SQL,
    "lookup_city": LOOKUP_CITY_SQL,
    "stations_within_radius": STATIONS_WITHIN_RADIUS_SQL,
    "city_day_table": CITY_DAY_TABLE_SQL,
    "join_city_day": JOIN_CITY_DAY_SQL,
    "filter_outliers": FILTER_OUTLIERS_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "incomplete_rows": INCOMPLETE_ROWS_SQL,
    "mean_by_month": MEAN_BY_MONTH_SQL,
    "mean_by_weekday": MEAN_BY_WEEKDAY_SQL,
    "mean_by_weekend": MEAN_BY_WEEKEND_SQL,
    "weather_trend": WEATHER_TREND_SQL,
    "weather_trend_band": WEATHER_TREND_BAND_SQL,
    "scatter_points": SCATTER_POINTS_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "event_window_series": EVENT_WINDOW_SERIES_SQL,
    "event_effect": EVENT_EFFECT_SQL,
    "city_prefix_search": CITY_PREFIX_SEARCH_SQL,
    "gdp_long": GDP_LONG_SQL,
    "population_long": POPULATION_LONG_SQL,
    "density_long": DENSITY_LONG_SQL,
    "latest_years": LATEST_YEARS_SQL,
    "demographics_by_year": DEMOGRAPHICS_BY_YEAR_SQL,
    "pollution_vs_demographics": POLLUTION_VS_DEMOGRAPHICS_SQL,
    "design_matrix": DESIGN_MATRIX_SQL,
}
