"""DuckDB statements of what the feed and snapshot queries return.

Each constant is a plain SQL query over the tables registered as views under their
names (``incident_feed``, ``dw_report``, ...). They state results the slow, obvious way
(global windows, self-joins) and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from blotter.schema import FEED_NAMES

_OTHER_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in FEED_NAMES if c not in ("dr_no", "extract_no", "crm_cd"))


def day(col: str) -> str:
    """The strict ``MM/dd/yyyy`` day in the first ten characters of ``col``."""
    head = f"substr({col}, 1, 10)"
    return (
        f"CASE WHEN regexp_full_match({head}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({head}, '%m/%d/%Y') AS DATE) END"
    )


HOUR = "CAST(floor(time_occ / 100.0) AS BIGINT)"
TIME_VALID = f"(time_occ IS NOT NULL AND {HOUR} BETWEEN 0 AND 23 AND time_occ - 100 * {HOUR} BETWEEN 0 AND 59)"
OCC_HOUR = f"CAST(CASE WHEN {TIME_VALID} THEN {HOUR} ELSE 0 END AS INTEGER)"
OCC_MINUTE = f"CAST(CASE WHEN {TIME_VALID} THEN time_occ - 100 * {HOUR} ELSE 0 END AS INTEGER)"
OCCURRED = (
    f"make_timestamp(year({day('date_occ')}), month({day('date_occ')}), day({day('date_occ')}), "
    f"{OCC_HOUR}, {OCC_MINUTE}, 0)"
)


def normalized(col: str) -> str:
    return f"replace(regexp_replace({col}, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), 'PLACE', 'PL')"


def text_len(col: str) -> str:
    return f"length(rtrim({col}, ' '))"


TOO_LONG = (
    "(coalesce("
    + " OR ".join(
        [f"{text_len(c)} > 2" for c in ("status", "vict_sex", "vict_descent")]
        + [f"{text_len(c)} > 255" for c in ("area_name", "crm_cd_desc", "premis_desc", "weapon_desc", "status_desc")]
        + [f"{text_len(normalized('location'))} > 255"]
    )
    + ", false))"
)

CLEANSED_SELECT = f"""dr_no, {day('date_rptd')} AS date_reported, {OCCURRED} AS date_occured,
  vict_age AS victim_age, coalesce(vict_sex, 'X') AS victim_sex, coalesce(vict_descent, 'X') AS victim_decent,
  area, area_name, crm_cd, crm_cd_desc, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, status_desc,
  crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, {normalized('location')} AS location_name, lat, lon, extract_no"""


def survivors(src: str, partition: str = "dr_no") -> str:
    """The surviving line per ``partition`` among the lines of ``src`` (a table or subquery)."""
    return f"""SELECT * EXCLUDE (_day, _rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {partition}
    ORDER BY extract_no DESC, _day DESC NULLS LAST, crm_cd DESC, {_OTHER_ORDER}) AS _rn
  FROM (SELECT *, {day('date_rptd')} AS _day FROM {src} WHERE dr_no IS NOT NULL) s0) s1
WHERE _rn = 1"""


KEPT = f"(SELECT * FROM incident_feed WHERE NOT {TOO_LONG})"


def reports(src: str = KEPT, partition: str = "dr_no") -> str:
    """Report rows (with address name, primary offence and extract) from surviving lines of ``src``."""
    return f"""SELECT dr_no AS report_id_pk, date_reported, date_occured, victim_age, victim_sex, victim_decent,
  area AS area_id_fk, premis_cd AS premisis_id_fk, weapon_used_cd AS weapon_id_fk, status AS status_code,
  lat AS latitude, lon AS longitude, location_name, crm_cd, extract_no
FROM (SELECT {CLEANSED_SELECT} FROM ({survivors(src, partition)}) sv) c"""


def bridge(src: str = KEPT) -> str:
    return f"""SELECT DISTINCT dr_no AS report_id_fk, code AS crime_id_fk
FROM (SELECT dr_no, unnest([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4]) AS code FROM ({survivors(src)}) sv) u
WHERE code IS NOT NULL AND code IN (SELECT crm_cd FROM {src} x WHERE crm_cd IS NOT NULL)"""


REPORTS = f"({reports()})"
BRIDGE = f"({bridge()})"

PARSE_MILITARY_TIME = f"SELECT time_occ, {OCC_HOUR} AS occ_hour, {OCC_MINUTE} AS occ_minute FROM incident_feed"
REPORTED_DATE = f"SELECT date_rptd, {day('date_rptd')} AS date_reported FROM incident_feed"
OCCURRENCE_TIMESTAMP = f"SELECT date_occ, time_occ, {OCCURRED} AS date_occured FROM incident_feed"
NORMALIZE_ADDRESS = (
    f"SELECT location, {normalized('location')} AS location_name "
    "FROM (SELECT DISTINCT location FROM incident_feed WHERE location IS NOT NULL) d"
)
CLEANSE_FEED = f"SELECT {CLEANSED_SELECT} FROM incident_feed"
LATEST_LINE_PER_REPORT = survivors("incident_feed")

RANK_LOCATION_KEY = f"""SELECT location_name, min(k) AS location_id, count(*) AS lines FROM (
  SELECT location_name, CAST(rank() OVER (ORDER BY location_name ASC NULLS FIRST) AS BIGINT) AS k
  FROM (SELECT {normalized('location')} AS location_name FROM incident_feed) n) r
GROUP BY location_name"""
DIM_LOCATION = (
    f"SELECT location_id AS location_id_pk, location_name FROM ({RANK_LOCATION_KEY}) k WHERE location_name IS NOT NULL"
)


def code_pairs(code: str, text: str, key: str, value: str) -> str:
    return f"SELECT DISTINCT {code} AS {key}, {text} AS {value} FROM incident_feed WHERE {code} IS NOT NULL"


DIM_AREA = code_pairs("area", "area_name", "area_id_pk", "area_name")
DIM_PREMISES = code_pairs("premis_cd", "premis_desc", "premisis_id_pk", "premisis_desc")
DIM_WEAPON = code_pairs("weapon_used_cd", "weapon_desc", "weapon_id_pk", "weapon")
DIM_STATUS = code_pairs("status", "status_desc", "status_code", "status_desc")
DIM_CRIME = code_pairs("crm_cd", "crm_cd_desc", "crime_id_pk", "crime_desc")

_CODES = [
    ("area", "area", "area_name"),
    ("premisis", "premis_cd", "premis_desc"),
    ("weapon", "weapon_used_cd", "weapon_desc"),
    ("status", "status", "status_desc"),
    ("crime", "crm_cd", "crm_cd_desc"),
]
RESOLVE_CODE_CONFLICTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({c} AS VARCHAR) AS code, max({d}) AS description "
    f"FROM incident_feed WHERE {c} IS NOT NULL GROUP BY {c}"
    for t, c, d in _CODES
)
BRIDGE_CRIME_REPORT = bridge("incident_feed")

_RULES = (
    [("dr_no IS NULL", "missing_report_number", "dr_no", "CAST(dr_no AS VARCHAR)")]
    + [(f"{day('date_rptd')} IS NULL", "bad_date", "date_rptd", "date_rptd")]
    + [(f"{day('date_occ')} IS NULL", "bad_date", "date_occ", "date_occ")]
    + [(f"NOT {TIME_VALID}", "bad_time", "time_occ", "CAST(time_occ AS VARCHAR)")]
    + [(f"{text_len(c)} > 2", "too_long", c, c) for c in ("status", "vict_sex", "vict_descent")]
    + [
        (f"{text_len(c)} > 255", "too_long", c, c)
        for c in ("area_name", "crm_cd_desc", "premis_desc", "weapon_desc", "status_desc")
    ]
    + [(f"{text_len(normalized('location'))} > 255", "too_long", "location", "location")]
)
FEED_VALIDATION = " UNION ALL ".join(
    f"SELECT dr_no, extract_no, '{rule}' AS rule, '{col}' AS column_name, {val} AS value "
    f"FROM incident_feed WHERE coalesce({cond}, false)"
    for cond, rule, col, val in _RULES
)

MONTHLY_REPORTS_BY_AREA = (
    f"SELECT area_id_fk, CAST(date_trunc('month', date_occured) AS DATE) AS occ_month, count(*) AS reports "
    f"FROM {REPORTS} r GROUP BY ALL"
)
HOURLY_PROFILE = (
    f"SELECT area_id_fk, CAST(hour(date_occured) AS INTEGER) AS occ_hour, count(*) AS reports "
    f"FROM {REPORTS} r WHERE date_occured IS NOT NULL GROUP BY ALL"
)
OFFENCE_COUNTS_BY_AREA = f"""SELECT r.area_id_fk, b.crime_id_fk, count(DISTINCT r.report_id_pk) AS reports
FROM {BRIDGE} b JOIN {REPORTS} r ON b.report_id_fk = r.report_id_pk GROUP BY ALL"""
TOP_OFFENCES_PER_AREA = f"""SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY area_id_fk ORDER BY reports DESC) AS INTEGER)
  AS offence_rank FROM ({OFFENCE_COUNTS_BY_AREA}) c) t WHERE offence_rank <= 5"""
VICTIM_PROFILE = f"""SELECT crm_cd AS crime_code, victim_sex, victim_decent,
  CAST(CASE WHEN victim_age >= 1 THEN floor(victim_age / 10.0) * 10 END AS INTEGER) AS age_band, count(*) AS reports
FROM {REPORTS} r GROUP BY ALL"""
WEAPON_SHARE_BY_AREA = f"""SELECT area_id_fk, count(*) AS reports, count(weapon_id_fk) AS with_weapon,
  count(weapon_id_fk) / count(*) AS weapon_share FROM {REPORTS} r GROUP BY ALL"""
CLEARANCE_BY_AREA_MONTH = f"""SELECT area_id_fk, CAST(date_trunc('month', date_reported) AS DATE) AS rpt_month, count(*) AS reports,
  CAST(sum(CASE WHEN status_code = 'AR' THEN 1 ELSE 0 END) AS BIGINT) AS arrests,
  sum(CASE WHEN status_code = 'AR' THEN 1 ELSE 0 END) / count(*) AS arrest_rate
FROM {REPORTS} r GROUP BY ALL"""
REPEAT_LOCATIONS = f"""SELECT location_name, CAST(year(date_occured) AS INTEGER) AS occ_year, count(*) AS reports
FROM {REPORTS} r WHERE location_name IS NOT NULL AND date_occured IS NOT NULL GROUP BY ALL HAVING count(*) >= 10"""
GEO_GRID_DENSITY = f"""SELECT CAST(floor(round(latitude * 10000) / 100) AS INTEGER) AS lat_cell,
  CAST(floor(round(longitude * 10000) / 100) AS INTEGER) AS lon_cell, count(*) AS reports
FROM {REPORTS} r WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
GROUP BY ALL"""
ROLLING_28DAY_AREA_COUNTS = f"""SELECT area_id_fk, day, reports_day,
  sum(reports_day) OVER (PARTITION BY area_id_fk ORDER BY day RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
    AS reports_28d
FROM (SELECT area_id_fk, date_reported AS day, count(*) AS reports_day FROM {REPORTS} r
      WHERE date_reported IS NOT NULL GROUP BY ALL) d"""
OFFENCE_COOCCURRENCE = f"""SELECT a.crime_id_fk AS code_a, b.crime_id_fk AS code_b, count(*) AS reports
FROM {BRIDGE} a JOIN {BRIDGE} b ON a.report_id_fk = b.report_id_fk AND a.crime_id_fk < b.crime_id_fk GROUP BY ALL"""

COORDINATE_QUALITY = """SELECT area, count(*) AS lines, count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_lines,
  count(*) FILTER (WHERE lat = 0 AND lon = 0) / count(*) AS zero_share FROM incident_feed GROUP BY area"""
_MONTH = f"((year({day('date_rptd')}) - 2020) * 12 + month({day('date_rptd')}))"
LATE_ARRIVALS = f"""SELECT extract_no, count(*) AS lines,
  count(*) FILTER (WHERE {_MONTH} < extract_no) AS late_lines,
  CAST(max(CASE WHEN {_MONTH} < extract_no THEN extract_no - {_MONTH} END) AS INTEGER) AS max_months_late
FROM incident_feed GROUP BY extract_no"""
EXACT_DUPLICATE_LINES = (
    f"SELECT {', '.join(FEED_NAMES)}, count(*) AS copies FROM incident_feed GROUP BY ALL HAVING count(*) > 1"
)
ORPHAN_SLOT_CODES = """SELECT code, count(*) AS slot_uses
FROM (SELECT unnest([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4]) AS code FROM incident_feed) u
WHERE code IS NOT NULL AND code NOT IN (SELECT crm_cd FROM incident_feed WHERE crm_cd IS NOT NULL) GROUP BY code"""
OFFENCE_LOOKUP = """SELECT f.dr_no, f.extract_no, f.crm_cd, c.crime_desc
FROM incident_feed f LEFT JOIN dw_crime c ON c.crime_id_pk = f.crm_cd"""
ADDRESS_VARIANTS = f"""SELECT {normalized('location')} AS location_name, count(DISTINCT location) AS spellings, count(*) AS lines
FROM incident_feed WHERE location IS NOT NULL GROUP BY 1"""
DESCRIPTION_DRIFT = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST({c} AS VARCHAR) AS code, {d} AS description,
  min(extract_no) AS first_extract, max(extract_no) AS last_extract, count(*) AS lines
FROM incident_feed WHERE {c} IS NOT NULL AND {d} IS NOT NULL
  AND {c} IN (SELECT {c} FROM incident_feed WHERE {d} IS NOT NULL GROUP BY {c} HAVING count(DISTINCT {d}) >= 2)
GROUP BY {c}, {d}"""
    for t, c, d in _CODES
)
REPORT_PRESENCE_DIFF = """SELECT coalesce(f.id, s.id) AS report_id,
  CASE WHEN f.id IS NULL THEN 'snapshot_only' ELSE 'feed_only' END AS side
FROM (SELECT DISTINCT dr_no AS id FROM incident_feed WHERE extract_no <= 30 AND dr_no IS NOT NULL) f
FULL OUTER JOIN (SELECT DISTINCT report_id_pk AS id FROM dw_report) s ON f.id = s.id
WHERE f.id IS NULL OR s.id IS NULL"""
REPORTS_WITHOUT_OFFENCE = """SELECT DISTINCT report_id_pk FROM dw_report
WHERE report_id_pk NOT IN (SELECT report_id_fk FROM dw_crime_report)"""
REPORT_WIDE_VIEW = """SELECT r.report_id_pk, r.date_reported,
  (SELECT max(area_name) FROM dw_area a WHERE a.area_id_pk = r.area_id_fk) AS area_name,
  (SELECT max(premisis_desc) FROM dw_premisis p WHERE p.premisis_id_pk = r.premisis_id_fk) AS premisis_desc,
  (SELECT max(weapon) FROM dw_weapon w WHERE w.weapon_id_pk = r.weapon_id_fk) AS weapon,
  (SELECT max(status_desc) FROM dw_status s WHERE s.status_code = r.status_code) AS status_desc,
  (SELECT max(location_name) FROM dw_location l WHERE l.location_id_pk = r.location_id_fk) AS location_name,
  coalesce((SELECT list(DISTINCT crime_id_fk ORDER BY crime_id_fk) FROM dw_crime_report b
            WHERE b.report_id_fk = r.report_id_pk), []) AS offences
FROM dw_report r"""
_COMPARED = [
    "date_reported", "date_occured", "victim_age", "victim_sex", "victim_decent", "area_id_fk",
    "premisis_id_fk", "weapon_id_fk", "location_name", "status_code", "latitude", "longitude",
]
SNAPSHOT_RECONCILIATION = f"""WITH s AS (
  SELECT r.*, (SELECT max(location_name) FROM dw_location l WHERE l.location_id_pk = r.location_id_fk) AS location_name
  FROM dw_report r),
f AS ({reports(f"(SELECT * FROM incident_feed WHERE extract_no <= 30 AND NOT {TOO_LONG})")}),
p AS (SELECT {', '.join(f's.{c} AS s_{c}, f.{c} AS f_{c}' for c in _COMPARED)} FROM s JOIN f ON s.report_id_pk = f.report_id_pk)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS pairs, "
    f"CAST(coalesce(sum(CASE WHEN s_{c} IS NOT DISTINCT FROM f_{c} THEN 0 ELSE 1 END), 0) AS BIGINT) AS differing FROM p"
    for c in _COMPARED
)

_PK = [
    ("area", "CAST(area_id_pk AS VARCHAR)"),
    ("premisis", "CAST(premisis_id_pk AS VARCHAR)"),
    ("weapon", "CAST(weapon_id_pk AS VARCHAR)"),
    ("status", "status_code"),
    ("crime", "CAST(crime_id_pk AS VARCHAR)"),
    ("location", "CAST(location_id_pk AS VARCHAR)"),
    ("report", "CAST(report_id_pk AS VARCHAR)"),
    ("crime_report", "CAST(report_id_fk AS VARCHAR) || '|' || CAST(crime_id_fk AS VARCHAR)"),
]
CHECK_PRIMARY_KEY = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, k AS key_value, count(*) AS rows FROM (SELECT {k} AS k FROM dw_{t}) x "
    "GROUP BY k HAVING count(*) > 1 OR k IS NULL"
    for t, k in _PK
)
_FK = [
    ("report", "area_id_fk", "area", "area_id_pk"),
    ("report", "premisis_id_fk", "premisis", "premisis_id_pk"),
    ("report", "weapon_id_fk", "weapon", "weapon_id_pk"),
    ("report", "location_id_fk", "location", "location_id_pk"),
    ("report", "status_code", "status", "status_code"),
    ("crime_report", "report_id_fk", "report", "report_id_pk"),
    ("crime_report", "crime_id_fk", "crime", "crime_id_pk"),
]
CHECK_FOREIGN_KEY = " UNION ALL ".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM dw_{c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {k} FROM dw_{p} WHERE {k} IS NOT NULL) GROUP BY {col}"
    for c, col, p, k in _FK
)
_CONFORM = (
    [(t, c, f"{c} NOT BETWEEN -2147483648 AND 2147483647", "out_of_range")
     for t, c in [("report", "report_id_pk"), ("crime_report", "report_id_fk"), ("location", "location_id_pk"), ("report", "location_id_fk")]]
    + [(t, c, f"{text_len(c)} > 2", "too_long")
       for t, c in [("status", "status_code"), ("report", "status_code"), ("report", "victim_sex"), ("report", "victim_decent")]]
    + [(t, c, f"{text_len(c)} > 255", "too_long")
       for t, c in [("area", "area_name"), ("premisis", "premisis_desc"), ("weapon", "weapon"), ("status", "status_desc"),
                    ("crime", "crime_desc"), ("location", "location_name")]]
)
CONFORM_TO_SCHEMA = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, '{p}' AS problem "
    f"FROM dw_{t} WHERE coalesce({cond}, false)"
    for t, c, cond, p in _CONFORM
)

SELECT_RENAME = """SELECT dr_no AS report_id_pk, vict_age AS victim_age, area AS area_id_fk, premis_cd AS premisis_id_fk,
  weapon_used_cd AS weapon_id_fk, status AS status_code, lat AS latitude, lon AS longitude FROM incident_feed"""
DERIVE_COLUMNS = (
    f"SELECT *, {day('date_rptd')} AS date_reported, {OCCURRED} AS date_occured, "
    f"{normalized('location')} AS location_name FROM incident_feed"
)
DROP_COLUMNS = f"SELECT * EXCLUDE (date_rptd, date_occ, time_occ, location) FROM ({DERIVE_COLUMNS}) d"
FILTER_NOT_NULL = "SELECT * FROM incident_feed WHERE dr_no IS NOT NULL"
DROP_NULLS = "SELECT * FROM incident_feed WHERE location IS NOT NULL"
FILL_NULLS = (
    "SELECT * REPLACE (coalesce(vict_sex, 'X') AS vict_sex, coalesce(vict_descent, 'X') AS vict_descent) "
    "FROM incident_feed"
)
_SLOTS = """(SELECT dr_no, extract_no, crime_id_fk FROM (
  SELECT dr_no, extract_no, unnest([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4]) AS crime_id_fk FROM incident_feed) u
  WHERE crime_id_fk IS NOT NULL)"""
LEFT_LOOKUP_JOIN = f"""SELECT s.dr_no, s.extract_no, s.crime_id_fk, d.crime_id_pk, d.crime_desc
FROM {_SLOTS} s LEFT JOIN ({DIM_CRIME}) d ON s.crime_id_fk = d.crime_id_pk"""
KEEP_KNOWN_KEYS = f"""SELECT dr_no, extract_no, crime_id_fk FROM {_SLOTS} s
WHERE crime_id_fk IN (SELECT crm_cd FROM incident_feed WHERE crm_cd IS NOT NULL)"""
DISTINCT_ROWS = "SELECT DISTINCT * FROM incident_feed"
DEDUPE_BY_KEY = LATEST_LINE_PER_REPORT
RANK_SURROGATE_KEY = f"""SELECT dr_no, extract_no, location_name,
  CAST(rank() OVER (ORDER BY location_name ASC NULLS FIRST) AS BIGINT) AS location_id_pk
FROM (SELECT dr_no, extract_no, {normalized('location')} AS location_name FROM incident_feed) n"""
SORT_BY_KEY = DIM_LOCATION
SUBSTRING_SLICE = (
    "SELECT date_rptd, substr(date_rptd, 1, 10) AS rptd_day, date_occ, substr(date_occ, 1, 10) AS occ_day "
    "FROM incident_feed"
)
CONCAT_PARTS = (
    "SELECT date_occ, time_occ, substr(date_occ, 1, 10) || ' ' || CAST(time_occ AS VARCHAR) AS occurred_text "
    "FROM incident_feed"
)
_COLLAPSED = "regexp_replace(location, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')"
COLLAPSE_WHITESPACE = (
    f"SELECT location, {_COLLAPSED} AS collapsed "
    "FROM (SELECT DISTINCT location FROM incident_feed WHERE location IS NOT NULL) d"
)
PARSE_DATE = REPORTED_DATE
CAST_TO_STRING = f"SELECT CAST({OCCURRED} AS VARCHAR) AS date_occured_text FROM incident_feed"
PACK_ARRAY = "SELECT dr_no, extract_no, [crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4] AS offence_slots FROM incident_feed"
EXPLODE_ARRAY = (
    "SELECT dr_no, extract_no, unnest([crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4]) AS crime_id_fk FROM incident_feed"
)
EXTRACT_DIMENSION = (
    "SELECT DISTINCT rpt_dist_no AS district_id_pk, area AS area_id_fk FROM incident_feed WHERE rpt_dist_no IS NOT NULL"
)

_NAMES = f"(SELECT DISTINCT {normalized('location')} AS name FROM incident_feed WHERE location IS NOT NULL)"
HEAVY_HITTER_ADDRESSES = f"""SELECT location_name, count(*) AS line_estimate
FROM (SELECT {normalized('location')} AS location_name FROM incident_feed) n
WHERE location_name IS NOT NULL GROUP BY location_name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM incident_feed)"""
NEAR_DUPLICATE_ADDRESSES = f"""WITH t AS (SELECT name, split_part(ltrim(name, ' '), ' ', 1) AS token FROM {_NAMES} n)
SELECT a.name AS name_a, b.name AS name_b, CAST(levenshtein(a.name, b.name) AS INTEGER) AS distance
FROM t a JOIN t b ON a.token = b.token AND a.name < b.name
WHERE levenshtein(a.name, b.name) <= 2"""
ADDRESS_MATCH_GROUPS = f"""WITH RECURSIVE pairs AS ({NEAR_DUPLICATE_ADDRESSES}),
e AS (SELECT name_a AS s, name_b AS d FROM pairs UNION SELECT name_b, name_a FROM pairs),
reach(name, other) AS (
  SELECT name, name FROM {_NAMES} n
  UNION SELECT r.name, e.d FROM reach r JOIN e ON r.other = e.s)
SELECT name AS location_name, min(other) AS group_name, count(DISTINCT other) AS group_size FROM reach GROUP BY name"""

_VERSION_COLUMNS = [
    "date_reported", "date_occured", "victim_age", "victim_sex", "victim_decent", "area_id_fk",
    "premisis_id_fk", "weapon_id_fk", "location_name", "status_code", "latitude", "longitude",
]
_VERSIONS = f"(SELECT report_id_pk, extract_no, {', '.join(_VERSION_COLUMNS)} FROM ({reports('incident_feed', 'dr_no, extract_no')}) r)"
_SAME_AS_PREVIOUS = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in _VERSION_COLUMNS)
REPORT_HISTORY_SCD2 = f"""WITH f AS (
  SELECT *, (lag(extract_no) OVER w IS NULL OR NOT ({_SAME_AS_PREVIOUS})) AS run_start
  FROM {_VERSIONS} v WINDOW w AS (PARTITION BY report_id_pk ORDER BY extract_no))
SELECT report_id_pk, extract_no AS valid_from_extract,
  CAST(lead(extract_no) OVER (PARTITION BY report_id_pk ORDER BY extract_no) - 1 AS INTEGER) AS valid_to_extract,
  {', '.join(_VERSION_COLUMNS)}
FROM f WHERE run_start"""
STATUS_TRANSITIONS = f"""WITH p AS (
  SELECT lag(status_code) OVER w AS from_status, status_code AS to_status, lag(extract_no) OVER w AS prev
  FROM {_VERSIONS} v WINDOW w AS (PARTITION BY report_id_pk ORDER BY extract_no))
SELECT from_status, to_status, count(*) AS changes FROM p
WHERE prev IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY ALL"""

NEAR_REPEAT_REPORTS = f"""WITH r AS (
  SELECT report_id_pk, crm_cd, date_occured, round(latitude * 10000) AS y, round(longitude * 10000) AS x
  FROM {REPORTS} q WHERE date_occured IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0))
SELECT a.report_id_pk, a.crm_cd AS crime_code, count(*) AS earlier_reports, max(b.date_occured) AS last_before
FROM r a JOIN r b ON a.crm_cd = b.crm_cd AND b.date_occured < a.date_occured AND b.date_occured >= a.date_occured - INTERVAL 28 DAY
  AND abs(a.y - b.y) <= 40 AND abs(a.x - b.x) <= 40
GROUP BY a.report_id_pk, a.crm_cd"""

SIMILAR_SOLVED_CASES = f"""WITH r AS (
  SELECT dr_no, area, crm_cd, status, list_distinct(list_filter(regexp_split_to_array(coalesce(mocodes, ''), '[ \\t\\n\\x0B\\f\\r]+'), lambda c: c <> '')) AS codes
  FROM ({survivors(KEPT)}) s),
p AS (
  SELECT o.dr_no AS report_id_pk, s.dr_no AS solved_report_id, len(list_intersect(o.codes, s.codes)) AS shared, len(o.codes) + len(s.codes) AS both_codes
  FROM r o JOIN r s ON o.area = s.area AND o.crm_cd = s.crm_cd AND o.status = 'OP' AND s.status = 'AR'
  WHERE len(list_intersect(o.codes, s.codes)) > 0)
SELECT * FROM (
  SELECT report_id_pk, CAST(row_number() OVER (PARTITION BY report_id_pk ORDER BY shared / (both_codes - shared) DESC, solved_report_id) AS INTEGER) AS match_rank,
    solved_report_id, CAST(shared AS INTEGER) AS shared_codes, shared / (both_codes - shared) AS similarity
  FROM p) m WHERE match_rank <= 3"""

_COLLAPSED = "regexp_replace(location, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')"
ABBREVIATE = f"""SELECT location, replace({_COLLAPSED}, 'PLACE', 'PL') AS abbreviated,
  regexp_replace({_COLLAPSED}, '\\bPLACE\\b', 'PL', 'g') AS abbreviated_words
FROM (SELECT DISTINCT location FROM incident_feed WHERE location IS NOT NULL) d"""
