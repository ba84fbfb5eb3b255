"""Every job whose result plain SQL can state, compared with that SQL in DuckDB.

Run over the regular scale and the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from blotter import jobs
from blotter.operators import sql_statements as op_sql
from blotter.plans import sql_statements as plan_sql
from tests.conftest import assert_same_rows, data_dir, duck

STATEMENTS = {
    "parse_military_time": op_sql.PARSE_MILITARY_TIME,
    "reported_date": op_sql.REPORTED_DATE,
    "occurrence_timestamp": op_sql.OCCURRENCE_TIMESTAMP,
    "normalize_address": op_sql.NORMALIZE_ADDRESS,
    "cleanse_feed": op_sql.CLEANSE_FEED,
    "latest_line_per_report": op_sql.LATEST_LINE_PER_REPORT,
    "rank_location_key": op_sql.RANK_LOCATION_KEY,
    "dim_location": op_sql.DIM_LOCATION,
    "dim_area": op_sql.DIM_AREA,
    "dim_premises": op_sql.DIM_PREMISES,
    "dim_weapon": op_sql.DIM_WEAPON,
    "dim_status": op_sql.DIM_STATUS,
    "dim_crime": op_sql.DIM_CRIME,
    "resolve_code_conflicts": op_sql.RESOLVE_CODE_CONFLICTS,
    "bridge_crime_report": op_sql.BRIDGE_CRIME_REPORT,
    "feed_validation": op_sql.FEED_VALIDATION,
    "monthly_reports_by_area": op_sql.MONTHLY_REPORTS_BY_AREA,
    "hourly_profile": op_sql.HOURLY_PROFILE,
    "offence_counts_by_area": op_sql.OFFENCE_COUNTS_BY_AREA,
    "top_offences_per_area": op_sql.TOP_OFFENCES_PER_AREA,
    "victim_profile": op_sql.VICTIM_PROFILE,
    "weapon_share_by_area": op_sql.WEAPON_SHARE_BY_AREA,
    "clearance_by_area_month": op_sql.CLEARANCE_BY_AREA_MONTH,
    "repeat_locations": op_sql.REPEAT_LOCATIONS,
    "geo_grid_density": op_sql.GEO_GRID_DENSITY,
    "rolling_28day_area_counts": op_sql.ROLLING_28DAY_AREA_COUNTS,
    "offence_cooccurrence": op_sql.OFFENCE_COOCCURRENCE,
    "coordinate_quality": op_sql.COORDINATE_QUALITY,
    "late_arrivals": op_sql.LATE_ARRIVALS,
    "exact_duplicate_lines": op_sql.EXACT_DUPLICATE_LINES,
    "orphan_slot_codes": op_sql.ORPHAN_SLOT_CODES,
    "offence_lookup": op_sql.OFFENCE_LOOKUP,
    "address_variants": op_sql.ADDRESS_VARIANTS,
    "description_drift": op_sql.DESCRIPTION_DRIFT,
    "report_presence_diff": op_sql.REPORT_PRESENCE_DIFF,
    "reports_without_offence": op_sql.REPORTS_WITHOUT_OFFENCE,
    "report_wide_view": op_sql.REPORT_WIDE_VIEW,
    "snapshot_reconciliation": op_sql.SNAPSHOT_RECONCILIATION,
    "check_primary_key": op_sql.CHECK_PRIMARY_KEY,
    "check_foreign_key": op_sql.CHECK_FOREIGN_KEY,
    "conform_to_schema": op_sql.CONFORM_TO_SCHEMA,
    "near_repeat_reports": op_sql.NEAR_REPEAT_REPORTS,
    "similar_solved_cases": op_sql.SIMILAR_SOLVED_CASES,
    "district_dimension": plan_sql.DISTRICT_DIMENSION,
    "warehouse_repair": plan_sql.WAREHOUSE_REPAIR,
    "abbreviate": op_sql.ABBREVIATE,
    "first_load": plan_sql.FIRST_LOAD,
    "incremental_load": plan_sql.INCREMENTAL_LOAD,
    "merge_area": plan_sql.MERGE_AREA,
    "merge_premises": plan_sql.MERGE_PREMISES,
    "merge_weapon": plan_sql.MERGE_WEAPON,
    "merge_status": plan_sql.MERGE_STATUS,
    "merge_crime": plan_sql.MERGE_CRIME,
    "merge_location": plan_sql.MERGE_LOCATION,
    "merge_report": plan_sql.MERGE_REPORT,
    "merge_bridge": plan_sql.MERGE_BRIDGE,
    "cascade_update": plan_sql.CASCADE_UPDATE,
    "cascade_delete": plan_sql.CASCADE_DELETE,
    "stage_tables": plan_sql.STAGE_TABLES,
    "select_rename": op_sql.SELECT_RENAME,
    "derive_columns": op_sql.DERIVE_COLUMNS,
    "drop_columns": op_sql.DROP_COLUMNS,
    "filter_not_null": op_sql.FILTER_NOT_NULL,
    "drop_nulls": op_sql.DROP_NULLS,
    "fill_nulls": op_sql.FILL_NULLS,
    "left_lookup_join": op_sql.LEFT_LOOKUP_JOIN,
    "keep_known_keys": op_sql.KEEP_KNOWN_KEYS,
    "distinct_rows": op_sql.DISTINCT_ROWS,
    "dedupe_by_key": op_sql.DEDUPE_BY_KEY,
    "rank_surrogate_key": op_sql.RANK_SURROGATE_KEY,
    "sort_by_key": op_sql.SORT_BY_KEY,
    "substring_slice": op_sql.SUBSTRING_SLICE,
    "concat_parts": op_sql.CONCAT_PARTS,
    "collapse_whitespace": op_sql.COLLAPSE_WHITESPACE,
    "parse_date": op_sql.PARSE_DATE,
    "cast_to_string": op_sql.CAST_TO_STRING,
    "pack_array": op_sql.PACK_ARRAY,
    "explode_array": op_sql.EXPLODE_ARRAY,
    "extract_dimension": op_sql.EXTRACT_DIMENSION,
    "fact_report": plan_sql.FIRST_LOAD,
    "load_pipeline": plan_sql.LOAD_PIPELINE,
    "heavy_hitter_addresses": op_sql.HEAVY_HITTER_ADDRESSES,
    "near_duplicate_addresses": op_sql.NEAR_DUPLICATE_ADDRESSES,
    "address_match_groups": op_sql.ADDRESS_MATCH_GROUPS,
    "report_history_scd2": op_sql.REPORT_HISTORY_SCD2,
    "status_transitions": op_sql.STATUS_TRANSITIONS,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, name, scale):
    df = getattr(jobs, name)(spark, data_dir(scale))
    assert_same_rows(df, duck(scale), STATEMENTS[name])
