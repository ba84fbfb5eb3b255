"""Runnable jobs: each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder holds ``incident_feed.parquet`` (the raw feed) and the earlier warehouse load
as ``dw_<table>.parquet``. Jobs that write (loads, staging, cascades) write under a fresh
folder of the session's shared checkpoint location and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import columns
from blotter.operators import addresses, analytics, audit, cleanse, clusters, forecast, history, keys, model, near_repeats, normalize, relational, similar_cases
from blotter.operators.constraints import (
    cascade_delete as cascade_delete_tables,
)
from blotter.operators.constraints import (
    cascade_update as cascade_update_tables,
)
from blotter.operators.constraints import (
    check_foreign_key as check_foreign_key_tables,
)
from blotter.operators.constraints import (
    check_primary_key as check_primary_key_tables,
)
from blotter.operators.constraints import (
    conform_to_schema as conform_to_schema_tables,
)
from blotter.operators.keys import extend_keys
from blotter.operators.merge import insert_missing, upsert
from blotter.operators.survivors import latest_line_per_report as survivors_of
from blotter.plans import load, repair
from blotter.schema import CODE_TABLES, FEED_COLUMNS, OFFENCE_SLOTS, TABLE_ORDER, CodeTable
from blotter.session import scratch_path, stored
from blotter.sources.feed import read_feed_parquet
from blotter.sources import warehouse
from blotter.sources.warehouse import StagingArea, read_tables, table_path, write_tables

log = logging.getLogger(__name__)

# The year that reports are forecast for, from all earlier ones.
FORECAST_FROM = dt.date(2024, 1, 1)

# Extracts 1..30 went into the earlier warehouse load; later ones are new.
SNAPSHOT_LAST_EXTRACT = 30


def feed_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/incident_feed.parquet"


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_parquet(spark, feed_path(folder))


def read_snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The earlier load's eight tables under their warehouse names."""
    return {n: spark.read.parquet(f"{folder.rstrip('/')}/dw_{n}.parquet") for n in TABLE_ORDER}


def loaded_reports(feed: DataFrame) -> DataFrame:
    """The reports a first load builds (one per report number, from its surviving line among
    quarantine-free lines), with address name and primary offence."""
    return normalize.report_rows(survivors_of(cleanse.kept_lines(feed)))


def loaded_bridge(feed: DataFrame) -> DataFrame:
    kept = cleanse.kept_lines(feed)
    return normalize.bridge_crime_report(survivors_of(kept), kept)


def new_lines(feed: DataFrame) -> DataFrame:
    """Lines of the extracts after the earlier load (the source of the single-table merges)."""
    return feed.where(F.col("extract_no") > SNAPSHOT_LAST_EXTRACT)


# Cleansing


def parse_military_time(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.with_military_time(read_feed(spark, folder).select("time_occ"))


def reported_date(spark: SparkSession, folder: str) -> DataFrame:
    exprs = cleanse.cleanse_columns()
    return read_feed(spark, folder).select("date_rptd", exprs["date_reported"].alias("date_reported"))


def occurrence_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    exprs = cleanse.cleanse_columns()
    return read_feed(spark, folder).select("date_occ", "time_occ", exprs["date_occured"].alias("date_occured"))


def normalize_address(spark: SparkSession, folder: str) -> DataFrame:
    return audit.normalize_addresses(read_feed(spark, folder))


def cleanse_feed(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.cleanse_feed(read_feed(spark, folder))


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.feed_validation(read_feed(spark, folder))


def latest_line_per_report(spark: SparkSession, folder: str) -> DataFrame:
    return survivors_of(read_feed(spark, folder))


# Keys and dimensions


def rank_location_key(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.location_keys(read_feed(spark, folder))


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.dim_location(normalize.location_keys(read_feed(spark, folder)))


def _code_pairs(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return normalize.code_pairs(read_feed(spark, folder), CODE_TABLES[table])


def dim_area(spark: SparkSession, folder: str) -> DataFrame:
    return _code_pairs(spark, folder, "area")


def dim_premises(spark: SparkSession, folder: str) -> DataFrame:
    return _code_pairs(spark, folder, "premisis")


def dim_weapon(spark: SparkSession, folder: str) -> DataFrame:
    return _code_pairs(spark, folder, "weapon")


def dim_status(spark: SparkSession, folder: str) -> DataFrame:
    return _code_pairs(spark, folder, "status")


def dim_crime(spark: SparkSession, folder: str) -> DataFrame:
    return _code_pairs(spark, folder, "crime")


def resolve_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.resolve_code_conflicts(read_feed(spark, folder))


def bridge_crime_report(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_feed(spark, folder)
    return normalize.bridge_crime_report(survivors_of(feed), feed)


# Loads


def first_load(spark: SparkSession, folder: str) -> DataFrame:
    return load.first_load(spark, feed_path(folder), scratch_path(spark, "first-load"))


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    return load.incremental_load(
        spark, read_feed(spark, folder), read_snapshot(spark, folder), scratch_path(spark, "incremental-load"), SNAPSHOT_LAST_EXTRACT
    )


def stage_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the eight first-load tables as ``<name>_tmp`` and report staged row counts."""
    tables, survivors = load.first_load_tables(cleanse.kept_lines(read_feed(spark, folder)))
    try:
        area = StagingArea(spark, scratch_path(spark, "staging"))
        return area.stage(tables)
    finally:
        survivors.unpersist()


# Merges of the newer extracts into the earlier load


def _merge_codes(spark: SparkSession, folder: str, table: str) -> DataFrame:
    t = CODE_TABLES[table]
    target = spark.read.parquet(f"{folder.rstrip('/')}/dw_{table}.parquet")
    source = normalize.resolved_codes(new_lines(read_feed(spark, folder)), t)
    return upsert(target, source, [t.key])


def merge_area(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_codes(spark, folder, "area")


def merge_premises(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_codes(spark, folder, "premisis")


def merge_weapon(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_codes(spark, folder, "weapon")


def merge_status(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_codes(spark, folder, "status")


def merge_crime(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_codes(spark, folder, "crime")


def district_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier load's reporting districts with the newer lines' merged in; a district's area is the greatest on its lines."""
    target = spark.read.parquet(f"{folder.rstrip('/')}/dw_district.parquet")
    return upsert(target, normalize.resolved_codes(new_lines(read_feed(spark, folder)), DISTRICT), [DISTRICT.key])


def _merged_location(spark: SparkSession, folder: str, lines: DataFrame) -> DataFrame:
    target = spark.read.parquet(f"{folder.rstrip('/')}/dw_location.parquet")
    names = lines.select(cleanse.cleanse_columns()["location_name"].alias("location_name"))
    fresh = extend_keys(target, names, "location_name", "location_id_pk")
    return target.unionByName(fresh.select(*target.columns))


def merge_location(spark: SparkSession, folder: str) -> DataFrame:
    return _merged_location(spark, folder, new_lines(read_feed(spark, folder)))


def merge_report(spark: SparkSession, folder: str) -> DataFrame:
    lines = new_lines(read_feed(spark, folder))
    location = _merged_location(spark, folder, lines)
    source = normalize.attach_location_key(normalize.report_rows(survivors_of(lines)), location)
    target = spark.read.parquet(f"{folder.rstrip('/')}/dw_report.parquet")
    return upsert(target, source, ["report_id_pk"])


def merge_bridge(spark: SparkSession, folder: str) -> DataFrame:
    lines = new_lines(read_feed(spark, folder))
    source = normalize.bridge_crime_report(survivors_of(lines), lines)
    target = spark.read.parquet(f"{folder.rstrip('/')}/dw_crime_report.parquet")
    return insert_missing(target, source, ["report_id_fk"])


# Integrity


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return check_primary_key_tables(read_snapshot(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return check_foreign_key_tables(read_snapshot(spark, folder))


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    return conform_to_schema_tables(read_snapshot(spark, folder))


def warehouse_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier load with all keys and references put right, written as a new warehouse; returns its reports."""
    return repair.repair_load(spark, read_snapshot(spark, folder), scratch_path(spark, "repaired"))


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the smallest weapon code with its reports and their bridge rows; write the
    three changed tables and report deleted and remaining rows of all eight."""
    before = read_snapshot(spark, folder)
    smallest = before["weapon"].agg(F.min("weapon_id_pk").alias("weapon_id_pk"))
    after = cascade_delete_tables(before, "weapon", smallest)
    out = scratch_path(spark, "cascade-delete")
    changed = {n: after[n] for n in ("weapon", "report", "crime_report")}
    write_tables(changed, out, mode="error")
    written = read_tables(spark, out, changed)
    rows = []
    for name in TABLE_ORDER:
        total = before[name].count()
        remaining = (written[name] if name in written else after[name]).count()
        rows.append((name, total - remaining, remaining))
    return spark.createDataFrame(rows, "table_name string, deleted_rows bigint, remaining_rows bigint")


def cascade_update(spark: SparkSession, folder: str) -> DataFrame:
    """Change area 1 to 99 in the area table and in every report; write both tables."""
    before = read_snapshot(spark, folder)
    mapping = spark.createDataFrame([(1, 99)], "old int, new int")
    after = cascade_update_tables(before, "area", "area_id_pk", mapping)
    out = scratch_path(spark, "cascade-update")
    write_tables({"area": after["area"], "report": after["report"]}, out, mode="error")
    return spark.read.parquet(table_path(out, "report"))


# Report analyses


def monthly_reports_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_reports_by_area(loaded_reports(read_feed(spark, folder)))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_profile(loaded_reports(read_feed(spark, folder)))


def offence_counts_by_area(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_feed(spark, folder)
    return analytics.offence_counts_by_area(loaded_reports(feed), loaded_bridge(feed))


def top_offences_per_area(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_offences_per_area(offence_counts_by_area(spark, folder))


def reporting_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.reporting_delay_quantiles(loaded_reports(read_feed(spark, folder)))


def victim_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.victim_profile(loaded_reports(read_feed(spark, folder)))


def weapon_share_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weapon_share_by_area(loaded_reports(read_feed(spark, folder)))


def clearance_by_area_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.clearance_by_area_month(loaded_reports(read_feed(spark, folder)))


def repeat_locations(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeat_locations(loaded_reports(read_feed(spark, folder)))


def geo_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.geo_grid_density(loaded_reports(read_feed(spark, folder)))


def distinct_locations_per_area_approx(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.distinct_locations_per_area_approx(loaded_reports(read_feed(spark, folder)))


def rolling_28day_area_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_28day_area_counts(loaded_reports(read_feed(spark, folder)))


def offence_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.offence_cooccurrence(loaded_bridge(read_feed(spark, folder)))


def near_repeat_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports that follow an earlier one of the same offence nearby within four weeks."""
    return near_repeats.near_repeats(loaded_reports(read_feed(spark, folder)))


def similar_solved_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The three solved reports whose method codes are most like those of each open report."""
    return similar_cases.similar_solved_cases(survivors_of(cleanse.kept_lines(read_feed(spark, folder))))


def area_month_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's monthly reports of a year, forecast from earlier years; logs how far off that was, and repeating the last year."""
    reports = stored(loaded_reports(read_feed(spark, folder)).select("area_id_fk", "date_reported"), "reported")
    ahead = stored(forecast.monthly_forecast(reports, FORECAST_FROM), "forecast")
    errors = forecast.forecast_errors(ahead, reports).first()
    log.info("reports missed by the forecast: %s; by repeating the last year: %s", errors["forecast_error"], errors["repeating_error"])
    return ahead


# Feed audits


def coordinate_quality(spark: SparkSession, folder: str) -> DataFrame:
    return audit.coordinate_quality(read_feed(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_arrivals(read_feed(spark, folder))


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audit.exact_duplicate_lines(read_feed(spark, folder))


def orphan_slot_codes(spark: SparkSession, folder: str) -> DataFrame:
    return audit.orphan_slot_codes(read_feed(spark, folder))


def offence_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return audit.offence_lookup(read_feed(spark, folder), read_snapshot(spark, folder)["crime"])


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audit.feed_column_profile(read_feed(spark, folder))


def address_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audit.address_variants(read_feed(spark, folder))


def description_drift(spark: SparkSession, folder: str) -> DataFrame:
    return audit.description_drift(read_feed(spark, folder))


def report_presence_diff(spark: SparkSession, folder: str) -> DataFrame:
    return audit.report_presence_diff(read_feed(spark, folder), read_snapshot(spark, folder)["report"], SNAPSHOT_LAST_EXTRACT)


def reports_without_offence(spark: SparkSession, folder: str) -> DataFrame:
    snap = read_snapshot(spark, folder)
    return audit.reports_without_offence(snap["report"], snap["crime_report"])


def report_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    return audit.report_wide_view(read_snapshot(spark, folder))


def snapshot_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    snap = read_snapshot(spark, folder)
    names = snap["location"].groupBy(F.col("location_id_pk").alias("_lid")).agg(F.max("location_name").alias("location_name"))
    snapshot_reports = snap["report"].join(names, F.col("location_id_fk") == F.col("_lid"), "left")
    feed = read_feed(spark, folder).where(F.col("extract_no") <= SNAPSHOT_LAST_EXTRACT)
    return audit.snapshot_reconciliation(snapshot_reports, loaded_reports(feed))


# History


def report_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return history.report_history_scd2(history.report_versions(read_feed(spark, folder)))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return history.status_transitions(history.report_versions(read_feed(spark, folder)))


# Address audits


def heavy_hitter_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return addresses.heavy_hitter_addresses(read_feed(spark, folder))


def near_duplicate_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return addresses.near_duplicate_addresses(read_feed(spark, folder))


def address_match_groups(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_feed(spark, folder)
    return addresses.address_match_groups(addresses.near_duplicate_addresses(feed), feed)


def hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Report coordinates clustered into hotspots, seeded from area centroids."""
    return clusters.hotspot_clusters(clusters.report_points(loaded_reports(read_feed(spark, folder))))


def repartition_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshot's report table as six equal files and read it back."""
    out = scratch_path(spark, "repartition-write")
    warehouse.repartition_write(read_snapshot(spark, folder)["report"], out, n=6)
    return spark.read.parquet(out)


def clearance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Open reports scored by a model of later arrest, trained on report histories."""
    return model.clearance_model(cleanse.kept_lines(read_feed(spark, folder)))


# Single operators of the load, each applied over the whole feed


def _feed_as_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """The feed under its CSV header names (names with spaces), as a delivered file reads."""
    return read_feed(spark, folder).select(*[F.col(n).alias(h) for n, h, _ in FEED_COLUMNS], "extract_no")


# Header names of the feed columns copied unchanged into the report table, and their names there.
REPORT_COPIED_COLUMNS = {
    "DR_NO": "report_id_pk",
    "Vict Age": "victim_age",
    "AREA": "area_id_fk",
    "Premis Cd": "premisis_id_fk",
    "Weapon Used Cd": "weapon_id_fk",
    "Status": "status_code",
    "LAT": "latitude",
    "LON": "longitude",
}


def select_rename(spark: SparkSession, folder: str) -> DataFrame:
    """The report columns copied from the feed, picked by header name and renamed."""
    return relational.select_rename(_feed_as_delivered(spark, folder), REPORT_COPIED_COLUMNS)


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line with the cleansing columns added in one projection."""
    exprs = cleanse.cleanse_columns()
    derived = {k: exprs[k] for k in ("date_reported", "date_occured", "location_name")}
    return relational.derive_columns(read_feed(spark, folder), derived)


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with derived columns, minus the raw date, time and address columns they replace."""
    return relational.drop_columns(derive_columns(spark, folder), "date_rptd", "date_occ", "time_occ", "location")


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that carry a report number (predicate given as SQL text)."""
    return relational.filter_not_null(read_feed(spark, folder), "dr_no IS NOT NULL")


def drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that carry an address."""
    return relational.drop_nulls(read_feed(spark, folder), "location")


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with X for a missing victim sex or descent."""
    return relational.fill_nulls(read_feed(spark, folder), {"vict_sex": cleanse.UNKNOWN_CODE, "vict_descent": cleanse.UNKNOWN_CODE})


def _slots(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_feed(spark, folder)

    return relational.unpivot_slots(feed, ["dr_no", "extract_no"], OFFENCE_SLOTS, "crime_id_fk").where(
        F.col("crime_id_fk").isNotNull()
    )


def left_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every filled offence slot with the offence code pairs of the feed; unknown codes keep nulls."""
    dim = dim_crime(spark, folder)
    return relational.left_lookup_join(_slots(spark, folder), dim, "crime_id_fk", "crime_id_pk")


def keep_known_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Filled offence slots whose code is some line's primary offence (a semi join)."""
    dim = dim_crime(spark, folder)
    return relational.keep_known_keys(_slots(spark, folder), dim, "crime_id_fk", "crime_id_pk")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return relational.distinct_rows(read_feed(spark, folder))


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return survivors_of(read_feed(spark, folder))


def rank_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its normalized address and that address's rank key over all lines."""
    lines = read_feed(spark, folder).select("dr_no", "extract_no", cleanse.cleanse_columns()["location_name"].alias("location_name"))
    return keys.rank_surrogate_key(lines, "location_name", "location_id_pk")


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension in key order."""
    return relational.sort_by_key(dim_location(spark, folder), "location_id_pk")


def substring_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The day part (first ten characters) of both date texts."""
    feed = read_feed(spark, folder)
    return feed.select("date_rptd", columns.substring_slice("date_rptd", 0, 10).alias("rptd_day"), "date_occ", columns.substring_slice("date_occ", 1, 10).alias("occ_day"))


def concat_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrence day and time joined as text; null when either part is null."""
    feed = read_feed(spark, folder)
    return feed.select("date_occ", "time_occ", columns.concat_parts(F.substring("date_occ", 1, 10), F.lit(" "), F.col("time_occ").cast("string")).alias("occurred_text"))


def collapse_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_feed(spark, folder).select("location").where(F.col("location").isNotNull()).distinct()
    return raw.select("location", columns.collapse_whitespace("location").alias("collapsed"))


def abbreviate(spark: SparkSession, folder: str) -> DataFrame:
    """Collapsed addresses with PLACE shortened everywhere, and only as a whole word."""
    raw = read_feed(spark, folder).select("location").where(F.col("location").isNotNull()).distinct()
    c = columns.collapse_whitespace("location")
    return raw.select("location", columns.abbreviate(c).alias("abbreviated"), columns.abbreviate(c, whole_words=True).alias("abbreviated_words"))


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """The day the report was made, strictly ``MM/dd/yyyy`` in the first ten characters."""
    return reported_date(spark, folder)


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """The full reported-date text parsed as a 12-hour ``MM/dd/yyyy hh:mm:ss a`` timestamp, without any time zone."""
    return read_feed(spark, folder).select("date_rptd", columns.full_timestamp("date_rptd").alias("reported_at"))


def cast_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """The occurrence timestamp rendered as ``yyyy-MM-dd HH:mm:ss`` text."""
    exprs = cleanse.cleanse_columns()
    return read_feed(spark, folder).select(exprs["date_occured"].cast("string").alias("date_occured_text"))


def pack_array(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's four offence slots as one array, nulls kept."""
    return read_feed(spark, folder).select("dr_no", "extract_no", columns.pack_array(*OFFENCE_SLOTS).alias("offence_slots"))


def explode_array(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line and offence slot, null slots included."""
    return relational.explode_array(pack_array(spark, folder), "offence_slots", "crime_id_fk", ["dr_no", "extract_no"])


# Reporting districts and the patrol area of each.
DISTRICT = CodeTable("district", "district_id_pk", "area_id_fk", "rpt_dist_no", "area", T.IntegerType())


def extract_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The generic code-pair extraction on reporting districts: (district, area) pairs."""
    return normalize.code_pairs(read_feed(spark, folder), DISTRICT)


def fact_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report fact of a first load, without the other tables."""
    kept = cleanse.kept_lines(read_feed(spark, folder))
    return normalize.attach_location_key(loaded_reports(read_feed(spark, folder)), normalize.dim_location(normalize.location_keys(kept)))


def merge_all(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of all eight tables after merging the newer extracts into the snapshot."""
    merged = load.merge_all(read_snapshot(spark, folder), read_feed(spark, folder), SNAPSHOT_LAST_EXTRACT)
    counts = [merged[n].select(F.lit(n).alias("table_name"), F.lit(1).alias("_one")) for n in TABLE_ORDER]
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


def load_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """A first load of the snapshot's extracts, then the newer extracts merged into it."""
    return load.load_pipeline(spark, read_feed(spark, folder), SNAPSHOT_LAST_EXTRACT, scratch_path(spark, "pipeline"))
