"""DuckDB statements of what the load, merge and streamed-load jobs return.

Plain SQL over the tables registered as views under their names; independent checks
of the Spark jobs, written without any of their machinery.
"""

from __future__ import annotations

from blotter.operators.sql_statements import TOO_LONG, bridge, normalized, reports

REPORT_SELECT = (
    "report_id_pk, date_reported, date_occured, victim_age, victim_sex, victim_decent, area_id_fk, "
    "premisis_id_fk, weapon_id_fk, CAST(location_id_fk AS BIGINT) AS location_id_fk, status_code, latitude, longitude"
)
KEPT = f"(SELECT * FROM incident_feed WHERE NOT {TOO_LONG})"
NEW = "(SELECT * FROM incident_feed WHERE extract_no > 30)"
NEW_KEPT = f"(SELECT * FROM incident_feed WHERE extract_no > 30 AND NOT {TOO_LONG})"

FIRST_LOAD = f"""WITH keys AS (
  SELECT location_name, min(k) AS location_id FROM (
    SELECT location_name, rank() OVER (ORDER BY location_name ASC NULLS FIRST) AS k
    FROM (SELECT {normalized('location')} AS location_name FROM {KEPT} kl) n) r
  GROUP BY location_name),
r AS ({reports(KEPT)})
SELECT {REPORT_SELECT.replace('CAST(location_id_fk AS BIGINT)', 'CAST(keys.location_id AS BIGINT)')}
FROM r LEFT JOIN keys ON r.location_name = keys.location_name"""

_CODES = [
    ("area", "area", "area_name", "area_id_pk", "area_name"),
    ("premisis", "premis_cd", "premis_desc", "premisis_id_pk", "premisis_desc"),
    ("weapon", "weapon_used_cd", "weapon_desc", "weapon_id_pk", "weapon"),
    ("status", "status", "status_desc", "status_code", "status_desc"),
    ("crime", "crm_cd", "crm_cd_desc", "crime_id_pk", "crime_desc"),
]


def merge_codes(table: str, src: str = NEW) -> str:
    _, code, text, key, value = next(c for c in _CODES if c[0] == table)
    return f"""WITH s AS (SELECT {code} AS k, max({text}) AS v FROM {src} x WHERE {code} IS NOT NULL GROUP BY {code})
SELECT {key}, {value} FROM dw_{table} WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.k = dw_{table}.{key})
UNION ALL SELECT k AS {key}, v AS {value} FROM s"""


MERGE_AREA = merge_codes("area")
MERGE_PREMISES = merge_codes("premisis")
MERGE_WEAPON = merge_codes("weapon")
MERGE_STATUS = merge_codes("status")
MERGE_CRIME = merge_codes("crime")


def merge_location(src: str = NEW, target: str = "dw_location") -> str:
    return f"""WITH n AS (SELECT {normalized('location')} AS name FROM {src} x),
fresh AS (SELECT name FROM n WHERE name IS NOT NULL
          AND name NOT IN (SELECT location_name FROM {target} t0 WHERE location_name IS NOT NULL)),
ranked AS (SELECT name, min(r) AS r FROM (SELECT name, rank() OVER (ORDER BY name) AS r FROM fresh) q GROUP BY name)
SELECT location_id_pk, location_name FROM {target} t1
UNION ALL
SELECT CAST(coalesce((SELECT max(location_id_pk) FROM {target} t2), 0) + r AS BIGINT), name FROM ranked"""


MERGE_LOCATION = merge_location()


def merge_report(src: str = NEW, target: str = "dw_report", location: str = "dw_location") -> str:
    return f"""WITH loc AS ({merge_location(src, location)}),
names AS (SELECT location_name, min(location_id_pk) AS id FROM loc WHERE location_name IS NOT NULL GROUP BY 1),
src AS (SELECT r.*, names.id AS location_id_fk FROM ({reports(src)}) r LEFT JOIN names ON r.location_name = names.location_name)
SELECT {REPORT_SELECT} FROM {target} t WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.report_id_pk = t.report_id_pk)
UNION ALL SELECT {REPORT_SELECT} FROM src"""


MERGE_REPORT = merge_report()
INCREMENTAL_LOAD = merge_report(NEW_KEPT)


def first_load_location(src: str) -> str:
    return f"""SELECT location_id AS location_id_pk, location_name FROM (
  SELECT location_name, min(k) AS location_id FROM (
    SELECT location_name, rank() OVER (ORDER BY location_name ASC NULLS FIRST) AS k
    FROM (SELECT {normalized('location')} AS location_name FROM {src} kl) n) r
  GROUP BY location_name) g WHERE location_name IS NOT NULL"""


def first_load_report(src: str) -> str:
    return f"""SELECT r.report_id_pk, r.date_reported, r.date_occured, r.victim_age, r.victim_sex, r.victim_decent,
  r.area_id_fk, r.premisis_id_fk, r.weapon_id_fk, CAST(l.location_id_pk AS BIGINT) AS location_id_fk, r.status_code,
  r.latitude, r.longitude
FROM ({reports(src)}) r LEFT JOIN ({first_load_location(src)}) l ON r.location_name = l.location_name"""


FIRST_EXTRACTS_KEPT = f"(SELECT * FROM incident_feed WHERE extract_no <= 30 AND NOT {TOO_LONG})"
LOAD_PIPELINE = merge_report(
    NEW_KEPT, f"({first_load_report(FIRST_EXTRACTS_KEPT)})", f"({first_load_location(FIRST_EXTRACTS_KEPT)})"
)
MERGE_BRIDGE = f"""WITH s AS ({bridge(NEW)})
SELECT report_id_fk, crime_id_fk FROM dw_crime_report
UNION ALL SELECT report_id_fk, crime_id_fk FROM s
WHERE report_id_fk NOT IN (SELECT report_id_fk FROM dw_crime_report)"""

CASCADE_UPDATE = (
    "SELECT "
    + REPORT_SELECT.replace("area_id_fk,", "CAST(CASE WHEN area_id_fk = 1 THEN 99 ELSE area_id_fk END AS INTEGER) AS area_id_fk,")
    + " FROM dw_report"
)
CASCADE_DELETE = """WITH w AS (SELECT min(weapon_id_pk) AS w FROM dw_weapon),
gone AS (SELECT DISTINCT report_id_pk FROM dw_report WHERE weapon_id_fk = (SELECT w FROM w)),
counts AS (
  SELECT 'area' AS table_name, 0 AS d, count(*) AS n FROM dw_area
  UNION ALL SELECT 'premisis', 0, count(*) FROM dw_premisis
  UNION ALL SELECT 'weapon', count(*) FILTER (WHERE weapon_id_pk = (SELECT w FROM w)), count(*) FROM dw_weapon
  UNION ALL SELECT 'status', 0, count(*) FROM dw_status
  UNION ALL SELECT 'crime', 0, count(*) FROM dw_crime
  UNION ALL SELECT 'location', 0, count(*) FROM dw_location
  UNION ALL SELECT 'report', count(*) FILTER (WHERE weapon_id_fk = (SELECT w FROM w)), count(*) FROM dw_report
  UNION ALL SELECT 'crime_report', count(*) FILTER (WHERE report_id_fk IN (SELECT report_id_pk FROM gone)), count(*)
    FROM dw_crime_report)
SELECT table_name, CAST(d AS BIGINT) AS deleted_rows, CAST(n - d AS BIGINT) AS remaining_rows FROM counts"""

STAGE_TABLES = f"""SELECT 'area_tmp' AS table_name, count(DISTINCT area) AS staged_rows FROM {KEPT} k
UNION ALL SELECT 'premisis_tmp', count(DISTINCT premis_cd) FROM {KEPT} k
UNION ALL SELECT 'weapon_tmp', count(DISTINCT weapon_used_cd) FROM {KEPT} k
UNION ALL SELECT 'status_tmp', count(DISTINCT status) FROM {KEPT} k
UNION ALL SELECT 'crime_tmp', count(DISTINCT crm_cd) FROM {KEPT} k
UNION ALL SELECT 'location_tmp', count(DISTINCT {normalized('location')}) FROM {KEPT} k
UNION ALL SELECT 'report_tmp', count(DISTINCT dr_no) FROM {KEPT} k
UNION ALL SELECT 'crime_report_tmp', count(*) FROM ({bridge(KEPT)}) b"""

REPARTITION_WRITE = f"SELECT {REPORT_SELECT} FROM dw_report"

DISTRICT_DIMENSION = f"""WITH s AS (SELECT rpt_dist_no AS k, max(area) AS v FROM {NEW} x WHERE rpt_dist_no IS NOT NULL GROUP BY 1)
SELECT district_id_pk, area_id_fk FROM dw_district WHERE district_id_pk NOT IN (SELECT k FROM s)
UNION ALL SELECT k, v FROM s"""


def _known(column: str, parent: str, key: str) -> str:
    return f"CASE WHEN {column} IN (SELECT {key} FROM dw_{parent}) THEN {column} END AS {column}"


_REPORT_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("date_reported", "date_occured", "victim_age", "victim_sex", "victim_decent", "area_id_fk", "premisis_id_fk", "weapon_id_fk", "location_id_fk", "status_code", "latitude", "longitude")
)
WAREHOUSE_REPAIR = f"""SELECT report_id_pk, date_reported, date_occured, victim_age, victim_sex, victim_decent,
  {_known('area_id_fk', 'area', 'area_id_pk')}, {_known('premisis_id_fk', 'premisis', 'premisis_id_pk')},
  {_known('weapon_id_fk', 'weapon', 'weapon_id_pk')}, {_known('location_id_fk', 'location', 'location_id_pk')},
  {_known('status_code', 'status', 'status_code')}, latitude, longitude
FROM (SELECT *, row_number() OVER (PARTITION BY report_id_pk ORDER BY {_REPORT_ORDER}) AS n FROM dw_report) r WHERE n = 1"""
