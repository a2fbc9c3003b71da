"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is a self-contained SELECT over the deployment tables
registered as views under their own names (``raw_lines``, ``locations``,
``cities``, ``api_blocks``, ``load_requests``, ``db_readings``), with the
session time zone set to UTC.  The tests compare the Spark queries with
them; they are plain statements of the rules, not a second implementation
to run in production.

Exact daily means follow the rule of the library: values taken to 6
decimals, summed as integers, and rounded half away from zero:
round(S / n, 2) = sign(S) * ((|S| + 5000 n) // (10000 n)) / 100.
"""

from __future__ import annotations

from meteolake.schema import MEASURE_LEADS, MEASURES, RAW_HEADER, wide_name

# Decimal number and instant patterns (RE2 syntax, no possessive quantifiers).
_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)?$"


def _measure(i: int, name: str) -> str:
    field = f"trim(f[{i + 2}])"
    return f"CASE WHEN regexp_full_match({field}, '{_DEC}') AND isfinite(TRY_CAST({field} AS DOUBLE)) THEN TRY_CAST({field} AS DOUBLE) + 0.0 END AS {name}"


def _instant(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_INSTANT}') THEN TRY_CAST("
        f"CASE WHEN length({expr}) = 19 THEN {expr} || '+00:00' ELSE {expr} END AS TIMESTAMPTZ) END"
    )


def _exact_mean(col: str) -> str:
    s = f"sum(CAST(round({col} * 1e6) AS HUGEINT))"
    n = f"nullif(count({col}), 0)"
    return f"(sign({s}) * ((abs({s}) + 5000 * {n}) // (10000 * {n})) / 1e2)"


# Accepted, well-formed data lines with typed measures (copies of a line once).
ACCEPTED_LINES_CTE = f"""
lines AS (SELECT DISTINCT city, path, line_no, text, modified_at FROM raw_lines),
files AS (
  SELECT path, max(modified_at) AS landed_at,
         bool_or(line_no = 0 AND CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END = '{RAW_HEADER}') AS ok
  FROM lines GROUP BY path
),
split AS (
  SELECT l.path, l.line_no, f.landed_at, l.text,
         TRY_CAST(NULLIF(regexp_extract(l.path, '(^|/)st=?([0-9]+)(/|$)', 2), '') AS BIGINT) AS location_id,
         string_split(l.text, ',') AS f
  FROM lines l JOIN files f USING (path)
  WHERE f.ok AND l.line_no > 0
),
typed AS (
  SELECT path, line_no, landed_at, location_id,
         {_instant("trim(f[1])")} AS hour,
         {", ".join(_measure(i, m) for i, m in enumerate(MEASURES))}
  FROM split WHERE len(f) = 23
)"""

# Trusted rows: complete lines, latest landed file per station-hour, known stations.
TRUSTED_ROWS_CTE = (
    ACCEPTED_LINES_CTE
    + f""",
complete AS (
  SELECT * FROM typed
  WHERE hour IS NOT NULL AND location_id IS NOT NULL AND {" AND ".join(f"{m} IS NOT NULL" for m in MEASURES)}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, hour ORDER BY landed_at DESC, path DESC, line_no DESC) AS rn
  FROM complete
),
trusted AS (
  SELECT CAST(r.hour AS DATE) AS fecha, r.hour, r.location_id, c.label AS ciudad, {", ".join("r." + m for m in MEASURES)}
  FROM ranked r JOIN locations l ON l.location_id = r.location_id JOIN cities c ON c.city_id = l.city_id
  WHERE r.rn = 1
)"""
)

BUILD_TRUSTED_SQL = "WITH " + TRUSTED_ROWS_CTE + "\nSELECT * FROM trusted"

DAILY_MEANS_SQL = (
    "WITH "
    + TRUSTED_ROWS_CTE
    + "\nSELECT fecha, ciudad, count(*) AS n, "
    + ", ".join(f"{_exact_mean(m)} AS {m}" for m in MEASURES)
    + "\nFROM trusted GROUP BY fecha, ciudad"
)

STATION_DAILY_MEANS_SQL = (
    "WITH "
    + TRUSTED_ROWS_CTE
    + "\nSELECT location_id, fecha, ciudad, count(*) AS n, "
    + ", ".join(f"{_exact_mean(m)} AS {m}" for m in MEASURES)
    + "\nFROM trusted GROUP BY location_id, fecha, ciudad"
)


def _refined_select(label_a: str, label_b: str) -> str:
    cols = []
    for label, code in ((label_a, "a"), (label_b, "b")):
        for f, k, m in MEASURE_LEADS:
            cols.append(
                f"{_exact_mean(f'CASE WHEN ciudad = {_q(label)} THEN {m} END')} AS {wide_name(f, code, k, 'avg_')}"
            )
    sa = f"sum(CASE WHEN ciudad = {_q(label_a)} THEN CAST(round(temperature_2m * 1e6) AS HUGEINT) END)"
    na = f"nullif(count(CASE WHEN ciudad = {_q(label_a)} THEN 1 END), 0)"
    sb = f"sum(CASE WHEN ciudad = {_q(label_b)} THEN CAST(round(temperature_2m * 1e6) AS HUGEINT) END)"
    nb = f"nullif(count(CASE WHEN ciudad = {_q(label_b)} THEN 1 END), 0)"
    num = f"({sa} * {nb} - {sb} * {na})"
    den = f"({na} * {nb})"
    diff = f"(sign({num}) * ((abs({num}) + 5000 * {den}) // (10000 * {den})) / 1e2) AS diferencia_temp"
    return (
        "WITH "
        + TRUSTED_ROWS_CTE
        + "\nSELECT fecha, "
        + ", ".join(cols)
        + ", "
        + diff
        + f"\nFROM trusted WHERE ciudad IN ({_q(label_a)}, {_q(label_b)}) GROUP BY fecha ORDER BY fecha"
    )


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


# The daily comparison of the default cities.
BUILD_REFINED_SQL = _refined_select("Valdoria", "Kettleford")

LOCATION_DIFFERENCE_SQL = (
    "WITH "
    + TRUSTED_ROWS_CTE
    + """,
parts AS (
  SELECT fecha,
         sum(CASE WHEN ciudad = 'Valdoria' THEN CAST(round(temperature_2m * 1e6) AS HUGEINT) END) AS sa,
         nullif(count(CASE WHEN ciudad = 'Valdoria' THEN 1 END), 0) AS na,
         sum(CASE WHEN ciudad = 'Kettleford' THEN CAST(round(temperature_2m * 1e6) AS HUGEINT) END) AS sb,
         nullif(count(CASE WHEN ciudad = 'Kettleford' THEN 1 END), 0) AS nb
  FROM trusted WHERE ciudad IN ('Valdoria', 'Kettleford') GROUP BY fecha
)
SELECT fecha,
       sign(sa * nb - sb * na) * ((abs(sa * nb - sb * na) + 5000 * na * nb) // (10000 * na * nb)) / 1e2
         AS diferencia_temp
FROM parts"""
)

VALIDATE_RAW_HEADERS_SQL = f"""
WITH lines AS (SELECT DISTINCT path, line_no, text FROM raw_lines),
files AS (
  SELECT path, max(CASE WHEN line_no = 0 THEN text END) AS header, count(CASE WHEN line_no > 0 THEN 1 END) AS data_lines
  FROM lines GROUP BY path
),
checked AS (
  SELECT path, header, data_lines,
    CASE WHEN header = '{RAW_HEADER}' THEN NULL
         WHEN CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END = '{RAW_HEADER}' THEN 'bom'
         WHEN list_sort(string_split(CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END, ','))
              = list_sort(string_split('{RAW_HEADER}', ',')) THEN 'order'
         ELSE 'columns' END AS problem
  FROM files
)
SELECT path, header, problem, problem IS NULL AS ok, data_lines FROM checked
"""

CAST_MEASURES_SQL = "WITH " + ACCEPTED_LINES_CTE + "\nSELECT path, line_no, " + ", ".join(MEASURES) + " FROM typed"

DERIVE_DAY_SQL = "WITH " + ACCEPTED_LINES_CTE + "\nSELECT path, line_no, hour AS ts, CAST(hour AS DATE) AS fecha FROM typed"

TIME_AXIS_SQL = """
WITH axis AS (
  SELECT block_id, start_s, step_s, unnest(range(0, CAST(ceil((end_s - start_s) / step_s) AS BIGINT))) AS j
  FROM api_blocks WHERE end_s > start_s
)
SELECT block_id, CAST(j AS INTEGER) AS pos, to_timestamp(start_s + j * step_s) AS ts FROM axis
"""

EPOCH_TO_TIMESTAMP_SQL = "SELECT block_id, to_timestamp(start_s) AS start_ts, to_timestamp(end_s) AS end_ts FROM api_blocks"

TRAILING_DAYS_SQL = """
SELECT request_id, CAST(as_of - to_days(days) AS DATE) AS first_day, CAST(as_of - INTERVAL 1 DAY AS DATE) AS last_day
FROM load_requests
"""

REQUEST_OUTCOMES_SQL = """
WITH g AS (
  SELECT location_id, job, as_of, count(*) AS attempts, max(attempt) AS max_attempt,
         arg_max(coalesce(status, 'stopped'), (requested_at, request_id)) AS final_status
  FROM load_requests GROUP BY location_id, job, as_of
)
SELECT job, final_status, count(*) AS groups, sum(attempts) AS attempts,
       count(CASE WHEN attempts > 1 THEN 1 END) AS retried, CAST(max(max_attempt) AS INTEGER) AS max_attempt
FROM g GROUP BY job, final_status
"""

RESUME_INGEST_AFTER_STOP_SQL = """
WITH g AS (
  SELECT location_id, job, as_of, count(*) AS attempts,
         arg_max(struct_pack(status := status, requested_at := requested_at, days := days),
                 (requested_at, request_id)) AS last
  FROM load_requests GROUP BY location_id, job, as_of
)
SELECT location_id, job, as_of, CAST(as_of - to_days(last.days) AS DATE) AS first_day,
       CAST(as_of - INTERVAL 1 DAY AS DATE) AS last_day, attempts, last.status AS last_status,
       last.requested_at AS last_requested_at
FROM g WHERE last.status IS NULL OR last.status NOT IN ('ok', 'empty')
"""

FILTER_TIME_RANGE_SQL = """
SELECT * FROM db_readings
WHERE date >= TIMESTAMP '2024-02-01 00:00:00' AND date < TIMESTAMP '2024-03-01 00:00:00'
"""

FORMAT_DAY_KEY_SQL = """
SELECT d.location_id, d.day,
       CASE WHEN c.slug IS NOT NULL THEN 'raw/' || c.slug || '/st' || CAST(d.location_id AS VARCHAR)
            || '/weather_' || strftime(d.day, '%Y-%m-%d') || '.csv' END AS file_key
FROM (SELECT DISTINCT location_id, CAST(date AS DATE) AS day FROM db_readings WHERE date IS NOT NULL) d
LEFT JOIN locations l ON l.location_id = d.location_id
LEFT JOIN cities c ON c.city_id = l.city_id
"""

DUPLICATE_HOURS_SQL = f"""
SELECT location_id, date, count(*) AS copies,
       count(DISTINCT ({", ".join(f"coalesce(CAST({m} AS VARCHAR), 'null')" for m in MEASURES)})) = 1 AS identical,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM db_readings WHERE date IS NOT NULL
GROUP BY location_id, date HAVING count(*) > 1
"""

LATE_FILES_SQL = """
WITH f AS (
  SELECT path, max(modified_at) AS landed,
         TRY_CAST(NULLIF(regexp_extract(path, '(weather_|day=)([0-9]{4}-[0-9]{2}-[0-9]{2})', 2), '') AS DATE) AS day
  FROM raw_lines GROUP BY path
)
SELECT path, TRY_CAST(NULLIF(regexp_extract(path, '(^|/)st=?([0-9]+)(/|$)', 2), '') AS BIGINT) AS location_id,
       day, landed,
       (epoch_us(landed) - epoch_us(CAST(day + INTERVAL 1 DAY AS TIMESTAMPTZ))) / 3600000000.0 AS hours_late
FROM f
WHERE day IS NOT NULL
  AND (epoch_us(landed) - epoch_us(CAST(day + INTERVAL 1 DAY AS TIMESTAMPTZ))) / 3600000000.0 > 24
"""

FORECAST_LEAD_ERROR_DAILY_SQL = (
    "WITH "
    + TRUSTED_ROWS_CTE
    + """
SELECT fecha, ciudad, CAST(k AS INTEGER) AS lead, count(*) AS n,
       avg(abs(CASE k WHEN 1 THEN temperature_2m_previous_day1 WHEN 2 THEN temperature_2m_previous_day2
                      WHEN 3 THEN temperature_2m_previous_day3 WHEN 4 THEN temperature_2m_previous_day4
                      ELSE temperature_2m_previous_day5 END - temperature_2m)) AS mae,
       max(abs(CASE k WHEN 1 THEN temperature_2m_previous_day1 WHEN 2 THEN temperature_2m_previous_day2
                      WHEN 3 THEN temperature_2m_previous_day3 WHEN 4 THEN temperature_2m_previous_day4
                      ELSE temperature_2m_previous_day5 END - temperature_2m)) AS max_abs
FROM (SELECT *, unnest(range(1, 6)) AS k FROM trusted)
GROUP BY fecha, ciudad, k"""
)

READ_RAW_CSV_SQL = (
    "WITH "
    + ACCEPTED_LINES_CTE
    + "\nSELECT path, line_no, "
    + ", ".join(f"CASE WHEN f[{i + 1}] != '' THEN f[{i + 1}] END AS {c}" for i, c in enumerate(["date", *MEASURES]))
    + "\nFROM split WHERE len(f) = 23"
)

QUARANTINE_BAD_LINES_SQL = (
    "WITH "
    + ACCEPTED_LINES_CTE
    + """,
reasons AS (
  SELECT path, line_no, text,
    CASE WHEN len(f) != 23 THEN 'fields'
         WHEN NOT regexp_full_match(trim(f[1]), '"""
    + _INSTANT
    + """') OR TRY_CAST(CASE WHEN length(trim(f[1])) = 19 THEN trim(f[1]) || '+00:00' ELSE trim(f[1]) END AS TIMESTAMPTZ) IS NULL THEN 'date'
         WHEN """
    + " OR ".join(f"(trim(f[{i + 2}]) != '' AND NOT regexp_full_match(trim(f[{i + 2}]), '{_DEC}'))" for i in range(len(MEASURES)))
    + """ THEN 'value' END AS reason
  FROM split
)
SELECT path, line_no, reason, text FROM reasons WHERE reason IS NOT NULL"""
)

TAG_LOCATION_SQL = """
WITH l AS (SELECT DISTINCT path, line_no FROM raw_lines WHERE line_no > 0)
SELECT l.path, l.line_no, c.label AS ciudad
FROM l
LEFT JOIN locations s ON s.location_id = TRY_CAST(NULLIF(regexp_extract(l.path, '(^|/)st=?([0-9]+)(/|$)', 2), '') AS BIGINT)
LEFT JOIN cities c ON c.city_id = s.city_id
"""

PROJECT_COLUMNS_SQL = (
    "WITH "
    + ACCEPTED_LINES_CTE
    + "\nSELECT CAST(t.hour AS DATE) AS fecha, "
    + ", ".join("t." + m for m in MEASURES)
    + ", c.label AS ciudad\nFROM typed t LEFT JOIN locations s ON s.location_id = t.location_id"
    + " LEFT JOIN cities c ON c.city_id = s.city_id"
)

DROP_INCOMPLETE_SQL = (
    "SELECT * FROM ("
    + PROJECT_COLUMNS_SQL
    + ") p WHERE fecha IS NOT NULL AND ciudad IS NOT NULL AND "
    + " AND ".join(f"{m} IS NOT NULL" for m in MEASURES)
)

ROUND_MEASURE_SQL = (
    "WITH "
    + ACCEPTED_LINES_CTE
    + "\nSELECT s.path, s.line_no, CAST(round(TRY_CAST(trim(s.f[2]) AS DECIMAL(38,18)), 2) AS DOUBLE) + 0.0 AS temp_2dp"
    + "\nFROM split s JOIN typed t ON t.path = s.path AND t.line_no = s.line_no WHERE t.temperature_2m IS NOT NULL"
)

SPLIT_BY_LOCATION_SQL = (
    "WITH "
    + TRUSTED_ROWS_CTE
    + "\nSELECT location_id, hour, fecha, ciudad, "
    + ", ".join(
        f"CASE WHEN ciudad = {_q(label)} THEN {m} END AS {wide_name(f, code, k)}"
        for label, code in (("Valdoria", "a"), ("Kettleford", "b"))
        for f, k, m in MEASURE_LEADS
    )
    + "\nFROM trusted"
)

LOCATION_DIFFERENCE_ROWWISE_SQL = (
    "WITH "
    + TRUSTED_ROWS_CTE
    + "\nSELECT fecha, CAST(NULL AS DOUBLE) AS diferencia_temp FROM trusted"
    + " WHERE ciudad IN ('Valdoria', 'Kettleford') GROUP BY fecha"
)

COMPARE_LOCATIONS_SQL = "SELECT fecha, avg_temp_a, avg_temp_b, diferencia_temp FROM (" + BUILD_REFINED_SQL + ")"

LEAD_HISTORY_SQL = (
    "SELECT fecha, avg_temp_a, avg_temp_a_pd1, avg_temp_a_pd2, avg_temp_a_pd3, avg_temp_a_pd4, avg_temp_a_pd5 FROM ("
    + BUILD_REFINED_SQL
    + ")"
)

CITY_VS_REFERENCE_DIFFERENCE_SQL = (
    "WITH "
    + TRUSTED_ROWS_CTE
    + """,
per_city AS (
  SELECT fecha, ciudad, sum(CAST(round(temperature_2m * 1e6) AS HUGEINT)) AS s, count(*) AS n
  FROM trusted GROUP BY fecha, ciudad
),
ref AS (SELECT fecha, s AS sr, n AS nr FROM per_city WHERE ciudad = 'Valdoria')
SELECT p.fecha, p.ciudad,
       sign(p.s * r.nr - r.sr * p.n) * ((abs(p.s * r.nr - r.sr * p.n) + 5000 * p.n * r.nr) // (10000 * p.n * r.nr)) / 1e2
         AS diferencia_temp
FROM per_city p JOIN ref r ON r.fecha = p.fecha
WHERE p.ciudad != 'Valdoria'"""
)

READ_DB_TABLE_SQL = "SELECT * FROM db_readings"

_BUSIEST_DAY = """
(SELECT d FROM (SELECT CAST(date AS DATE) AS d, count(*) AS n FROM db_readings WHERE date IS NOT NULL GROUP BY d)
 ORDER BY n DESC, d ASC LIMIT 1)"""

READ_DB_DAY_SQL = (
    "SELECT * FROM db_readings WHERE date >= CAST("
    + _BUSIEST_DAY
    + " AS TIMESTAMP) AND date < CAST("
    + _BUSIEST_DAY
    + " AS TIMESTAMP) + INTERVAL 1 DAY"
)

FILL_HOUR_GAPS_SQL = (
    """
WITH req AS (SELECT DISTINCT location_id, CAST(as_of - INTERVAL 1 DAY AS DATE) AS day FROM load_requests WHERE job = 'daily'),
grid AS (SELECT location_id, CAST(day AS TIMESTAMP) + to_hours(h) AS date FROM req, range(0, 24) t(h))
SELECT g.location_id, g.date, """
    + ", ".join("r." + m for m in MEASURES)
    + "\nFROM grid g LEFT JOIN db_readings r ON r.location_id = g.location_id AND r.date = g.date"
)

UNION_SOURCES_SQL = (
    "WITH "
    + TRUSTED_ROWS_CTE
    + "\nSELECT 'files' AS origin, t.location_id, t.hour, "
    + ", ".join("t." + m for m in MEASURES)
    + "\nFROM trusted t JOIN locations s ON s.location_id = t.location_id WHERE s.source = 'csv'"
    + "\nUNION ALL\nSELECT 'table' AS origin, location_id, CAST(date AS TIMESTAMPTZ) AS hour, "
    + ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE CAST({m} AS DOUBLE) END" for m in MEASURES)
    + "\nFROM db_readings WHERE date IS NOT NULL"
)

FORECAST_LEAD_ERROR_SQL = (
    "WITH "
    + TRUSTED_ROWS_CTE
    + ",\npairs AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT ciudad, '{f.name}' AS family, {k} AS lead, {f.column(k)} - {f.base} AS d FROM trusted"
        for f in (MEASURE_LEADS[0][0], MEASURE_LEADS[6][0], MEASURE_LEADS[14][0])
        for k in range(1, f.max_lead + 1)
    )
    + "\n)\nSELECT ciudad, family, CAST(lead AS INTEGER) AS lead, count(*) AS n, avg(abs(d)) AS mae, avg(d) AS bias"
    + "\nFROM pairs GROUP BY ciudad, family, lead"
)

DEDUP_FORECAST_BLOCKS_SQL = """
SELECT min(block_id) AS block_id, request_id, count(*) AS copies, min(received_at) AS first_received
FROM api_blocks
GROUP BY request_id, location_id, start_s, end_s, step_s, utc_offset_s, variables, series
"""

HOURLY_COVERAGE_SQL = (
    "WITH "
    + ACCEPTED_LINES_CTE
    + """,
dl AS (SELECT DISTINCT path, line_no FROM split),
lines_ok AS (
  SELECT s.location_id, t.hour, CAST(t.hour AS DATE) AS day,
         ("""
    + " AND ".join(f"t.{m} IS NOT NULL" for m in MEASURES)
    + """) AS complete,
         ("""
    + " AND ".join(f"s.f[{i + 2}] = ''" for i in range(len(MEASURES)))
    + """) AS empty
  FROM split s JOIN typed t ON t.path = s.path AND t.line_no = s.line_no
  WHERE t.hour IS NOT NULL AND s.location_id IS NOT NULL
),
per_hour AS (
  SELECT location_id, day, hour, count(*) AS lines, bool_or(complete) AS any_complete, bool_and(empty) AS all_empty
  FROM lines_ok GROUP BY location_id, day, hour
)
SELECT location_id, day, CAST(count(*) AS INTEGER) AS hours_present,
       CAST(count(CASE WHEN any_complete THEN 1 END) AS INTEGER) AS hours_complete,
       CAST(count(CASE WHEN all_empty THEN 1 END) AS INTEGER) AS hours_empty,
       sum(lines) - count(*) AS extra_lines
FROM per_hour GROUP BY location_id, day"""
)

# Decoded blocks: one row per block and hour of blocks whose arrays all match the axis.
_DECODED_CTE = f"""
axis AS (
  SELECT *, CAST(CASE WHEN end_s > start_s AND step_s > 0 THEN ceil((end_s - start_s) / step_s) ELSE 0 END AS BIGINT) AS h
  FROM api_blocks
),
valid AS (
  SELECT * FROM axis WHERE h > 0 AND list_bool_and(list_transform(series, lambda x: len(x) = h))
),
decoded AS (
  SELECT block_id, request_id, location_id, received_at, to_timestamp(start_s + j * step_s) AS hour,
         {", ".join(
             f"CASE WHEN list_position(variables, '{m}') > 0 AND NOT isnan(series[list_position(variables, '{m}')][j + 1])"
             f" AND isfinite(series[list_position(variables, '{m}')][j + 1])"
             f" THEN series[list_position(variables, '{m}')][j + 1] + 0.0 END AS {m}"
             for m in MEASURES
         )}
  FROM (SELECT *, unnest(range(0, h)) AS j FROM valid)
)"""

DECODE_FORECAST_BLOCKS_SQL = "WITH " + _DECODED_CTE + "\nSELECT block_id, request_id, location_id, hour, " + ", ".join(MEASURES) + " FROM decoded"

WRITE_CSV_BY_DAY_SQL = (
    "WITH "
    + _DECODED_CTE
    + "\nSELECT location_id, CAST(hour AS DATE) AS day, count(*) AS rows, min(hour) AS first_hour, max(hour) AS last_hour"
    + "\nFROM decoded GROUP BY location_id, CAST(hour AS DATE)"
)

BLOCK_INTEGRITY_SQL = """
WITH axis AS (
  SELECT *, CAST(CASE WHEN end_s > start_s AND step_s > 0 THEN ceil((end_s - start_s) / step_s) ELSE 0 END AS INTEGER) AS h
  FROM api_blocks
),
firsts AS (
  SELECT request_id, start_s, end_s, step_s, variables, series, min(block_id) AS first_id
  FROM api_blocks GROUP BY request_id, start_s, end_s, step_s, variables, series
)
SELECT a.block_id, a.h AS hours, CAST(len(a.series) AS INTEGER) AS arrays,
       NOT list_bool_and(list_transform(a.series, lambda x: len(x) = a.h)) AS short,
       CAST(coalesce(list_sum(list_transform(a.series, lambda x: len(list_filter(x, lambda v: isnan(v))))), 0) AS BIGINT) AS nan_values,
       CASE WHEN f.first_id < a.block_id THEN f.first_id END AS duplicate_of
FROM axis a JOIN firsts f
  ON f.request_id = a.request_id AND f.start_s = a.start_s AND f.end_s = a.end_s AND f.step_s = a.step_s
 AND f.variables = a.variables AND f.series = a.series
"""

MISSING_LOCATION_DAYS_SQL = (
    "WITH "
    + TRUSTED_ROWS_CTE
    + """,
req AS (
  SELECT r.location_id, CAST(d AS DATE) AS day
  FROM load_requests r JOIN locations s ON s.location_id = r.location_id,
       unnest(generate_series(CAST(r.as_of - to_days(r.days) AS DATE), CAST(r.as_of - INTERVAL 1 DAY AS DATE), INTERVAL 1 DAY)) t(d)
  WHERE r.job IN ('daily', 'backfill') AND s.source = 'csv'
),
counts AS (SELECT location_id, day, count(*) AS requests FROM req GROUP BY location_id, day)
SELECT c.location_id, c.day, c.requests FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM trusted t WHERE t.location_id = c.location_id AND t.fecha = c.day)"""
)

EXPORT_DB_TABLE_SQL = """
WITH per_day AS (
  SELECT location_id, CAST(date AS DATE) AS day, count(*) AS rows FROM db_readings WHERE date IS NOT NULL GROUP BY ALL
),
nulls AS (SELECT location_id, count(CASE WHEN date IS NULL THEN 1 END) AS null_dates FROM db_readings GROUP BY location_id)
SELECT p.location_id, p.day, p.rows, n.null_dates FROM per_day p LEFT JOIN nulls n USING (location_id)
"""

EXPORT_DB_DAY_SQL = READ_DB_DAY_SQL

FILTER_DAY_SQL = (
    "WITH p AS ("
    + PROJECT_COLUMNS_SQL
    + """),
top AS (SELECT fecha FROM p WHERE fecha IS NOT NULL GROUP BY fecha ORDER BY count(*) DESC, fecha ASC LIMIT 1)
SELECT p.* FROM p JOIN top ON p.fecha = top.fecha"""
)

DAY_BOUNDS_SQL = """
SELECT request_id, CAST(as_of - INTERVAL 1 DAY AS DATE) AS day,
       timezone(tz, CAST(as_of - INTERVAL 1 DAY AS TIMESTAMP)) AS day_start,
       timezone(tz, CAST(as_of AS TIMESTAMP)) AS day_end,
       CAST((epoch(timezone(tz, CAST(as_of AS TIMESTAMP))) - epoch(timezone(tz, CAST(as_of - INTERVAL 1 DAY AS TIMESTAMP)))) / 3600 AS INTEGER) AS hours
FROM load_requests WHERE tz IS NOT NULL
"""

DST_DAY_LENGTHS_SQL = """
WITH z AS (SELECT DISTINCT timezone FROM cities),
d AS (SELECT timezone, CAST(day AS DATE) AS day FROM z, unnest(generate_series(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY)) t(day)),
h AS (
  SELECT timezone, day,
         CAST((epoch(timezone(timezone, CAST(day + INTERVAL 1 DAY AS TIMESTAMP))) - epoch(timezone(timezone, CAST(day AS TIMESTAMP)))) / 3600 AS INTEGER) AS hours
  FROM d
)
SELECT timezone, day, hours FROM h WHERE hours != 24
"""


def _best_decoded(where: str) -> str:
    """Latest delivery (then greatest block) per station-hour of the decoded rows matching ``where``."""
    return (
        "WITH "
        + _DECODED_CTE
        + f""",
req AS (SELECT r.request_id, r.job, r.as_of, r.days, s.source FROM load_requests r JOIN locations s ON s.location_id = r.location_id),
picked AS (
  SELECT d.*, q.as_of, q.days FROM decoded d JOIN req q ON q.request_id = d.request_id WHERE {where}
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, hour ORDER BY received_at DESC, block_id DESC) AS rn FROM picked
)"""
    )


def _busiest_as_of(source: str) -> str:
    return f"""(SELECT r.as_of FROM api_blocks b JOIN load_requests r ON r.request_id = b.request_id
  JOIN locations s ON s.location_id = r.location_id
  WHERE r.job = 'daily' AND s.source = '{source}' GROUP BY r.as_of ORDER BY count(*) DESC, r.as_of LIMIT 1)"""


BACKFILL_TO_RAW_SQL = (
    _best_decoded(
        "q.job = 'backfill' AND q.source = 'csv' AND CAST(d.hour AS DATE) >= CAST(q.as_of - to_days(q.days) AS DATE)"
        " AND CAST(d.hour AS DATE) <= CAST(q.as_of - INTERVAL 1 DAY AS DATE)"
    )
    + "\nSELECT location_id, CAST(hour AS DATE) AS day, hour, "
    + ", ".join(MEASURES)
    + " FROM best WHERE rn = 1"
)

BACKFILL_TO_DB_SQL = (
    _best_decoded(
        "q.job = 'backfill' AND q.source = 'db' AND CAST(d.hour AS DATE) >= CAST(q.as_of - to_days(q.days) AS DATE)"
        " AND CAST(d.hour AS DATE) <= CAST(q.as_of - INTERVAL 1 DAY AS DATE)"
    )
    + "\nSELECT location_id, CAST(timezone('UTC', hour) AS TIMESTAMP) AS date, "
    + ", ".join(f"CAST({m} AS FLOAT) AS {m}" for m in MEASURES)
    + " FROM best WHERE rn = 1"
)

INGEST_DAY_CSV_SQL = (
    _best_decoded(
        f"q.job = 'daily' AND q.source = 'csv' AND q.as_of = {_busiest_as_of('csv')}"
        f" AND CAST(d.hour AS DATE) = CAST({_busiest_as_of('csv')} - INTERVAL 1 DAY AS DATE)"
    )
    + f""",
stations AS (
  SELECT DISTINCT r.location_id FROM load_requests r JOIN locations s ON s.location_id = r.location_id
  WHERE r.job = 'daily' AND s.source = 'csv' AND r.as_of = {_busiest_as_of('csv')}
),
grid AS (
  SELECT location_id, CAST(CAST({_busiest_as_of('csv')} - INTERVAL 1 DAY AS DATE) AS TIMESTAMPTZ) + to_hours(h) AS hour
  FROM stations, range(0, 24) t(h)
)
SELECT g.location_id, g.hour, """
    + ", ".join("b." + m for m in MEASURES)
    + "\nFROM grid g LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON b.location_id = g.location_id AND b.hour = g.hour"
)

EXPORT_DRIFT_SQL = (
    "WITH "
    + TRUSTED_ROWS_CTE
    + """,
file_rows AS (
  SELECT t.* FROM trusted t JOIN locations s ON s.location_id = t.location_id WHERE s.source = 'db'
),
latest AS (
  SELECT location_id, date, max(loaded_at) AS last FROM db_readings WHERE date IS NOT NULL GROUP BY location_id, date
),
tab AS (
  SELECT r.location_id, r.date, count(DISTINCT ("""
    + ", ".join(f"coalesce(CAST(r.{m} AS VARCHAR), 'null')" for m in MEASURES)
    + """)) > 1 AS ambiguous, """
    + ", ".join(f"min(r.{m}) AS {m}" for m in MEASURES)
    + """
  FROM db_readings r JOIN latest l ON l.location_id = r.location_id AND l.date = r.date AND l.last = r.loaded_at
  GROUP BY r.location_id, r.date
),
both_sides AS (
  SELECT coalesce(f.location_id, t.location_id) AS location_id,
         coalesce(CAST(timezone('UTC', f.hour) AS TIMESTAMP), t.date) AS date,
         f.location_id IS NOT NULL AS in_file, t.location_id IS NOT NULL AS in_table,
         (t.ambiguous OR """
    + " OR ".join(
        f"t.{m} IS NULL OR isnan(t.{m}) OR abs(f.{m} - CAST(t.{m} AS DOUBLE)) > 0.0001" for m in MEASURES
    )
    + """) AS differs
  FROM file_rows f FULL OUTER JOIN tab t
    ON t.location_id = f.location_id AND t.date = CAST(timezone('UTC', f.hour) AS TIMESTAMP)
)
SELECT location_id, CAST(date AS DATE) AS fecha,
       CAST(count(CASE WHEN in_file THEN 1 END) AS INTEGER) AS file_hours,
       CAST(count(CASE WHEN in_table THEN 1 END) AS INTEGER) AS table_hours,
       CAST(count(CASE WHEN in_file AND in_table AND differs THEN 1 END) AS INTEGER) AS differing
FROM both_sides GROUP BY location_id, CAST(date AS DATE)"""
)

REPLACE_CSV_DAY_SQL = (
    "WITH "
    + _DECODED_CTE
    + """,
top AS (SELECT CAST(hour AS DATE) AS d FROM decoded GROUP BY d ORDER BY count(*) DESC, d ASC LIMIT 1),
files AS (SELECT location_id, CAST(hour AS DATE) AS day, count(*) AS rows FROM decoded GROUP BY ALL),
early AS (
  SELECT location_id, CAST(hour AS DATE) AS day, count(*) AS rows FROM decoded
  WHERE CAST(hour AS DATE) = (SELECT d FROM top) AND hour(hour) < 5 GROUP BY ALL
)
SELECT f.location_id, f.day, coalesce(e.rows, f.rows) AS rows
FROM files f LEFT JOIN early e ON e.location_id = f.location_id AND e.day = f.day"""
)
