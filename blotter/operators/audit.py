"""Audits of the raw feed and of the warehouse snapshot against it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import normalize_address, parse_day
from blotter.functions.sketches import distinct_estimate
from blotter.schema import CODE_TABLES, FEED_NAMES, OFFENCE_SLOTS

# Extract 1 covers January of this year; extract n covers the n-th month from then.
FIRST_EXTRACT_YEAR = 2020


def coordinate_quality(feed: DataFrame) -> DataFrame:
    zero = F.when((F.col("lat") == 0) & (F.col("lon") == 0), 1).otherwise(0)
    return (
        feed.groupBy("area")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(zero).cast("long").alias("zero_lines"))
        .withColumn("zero_share", F.col("zero_lines") / F.col("lines"))
    )


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Lines per extract that arrived after the month they were reported in, and how late."""
    d = parse_day("date_rptd")
    month_index = (F.year(d) - FIRST_EXTRACT_YEAR) * 12 + F.month(d)
    late_by = F.when(d.isNotNull() & (month_index < F.col("extract_no")), F.col("extract_no") - month_index)
    return feed.groupBy("extract_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(late_by).alias("late_lines"),
        F.max(late_by).cast("int").alias("max_months_late"),
    )


def exact_duplicate_lines(feed: DataFrame) -> DataFrame:
    """Lines delivered more than once, identical in every column (null equals null)."""
    return (
        feed.groupBy(*FEED_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def slot_codes(feed: DataFrame) -> DataFrame:
    """(code, slot_uses) over the four offence slots, null codes left out."""
    return (
        feed.select(F.explode(F.array(*[F.col(s) for s in OFFENCE_SLOTS])).alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("slot_uses"))
    )


def orphan_slot_codes(feed: DataFrame) -> DataFrame:
    """Slot codes that are no line's primary offence; the bridge drops them."""
    primary = feed.select(F.col("crm_cd").alias("_p")).where(F.col("_p").isNotNull()).distinct()
    used = slot_codes(feed)
    return used.join(primary, used["code"] == primary["_p"], "left_anti")


def offence_lookup(feed: DataFrame, crime: DataFrame) -> DataFrame:
    """Each line's primary offence with the warehouse text; unknown codes keep a null text."""
    dim = crime.select(F.col("crime_id_pk"), F.col("crime_desc"))
    return feed.select("dr_no", "extract_no", "crm_cd").join(
        dim, F.col("crm_cd") == F.col("crime_id_pk"), "left"
    ).select("dr_no", "extract_no", "crm_cd", "crime_desc")


def feed_column_profile(feed: DataFrame) -> DataFrame:
    """Exact non-null count and an HLL-sketch distinct estimate of every column, in one pass."""
    aggs: list[Column] = []
    for c in FEED_NAMES:
        aggs.append(F.count(c).alias(f"nn_{c}"))
        aggs.append(distinct_estimate(c, feed.schema[c].dataType).alias(f"nd_{c}"))
    wide = feed.agg(*aggs)
    stacked = ", ".join(f"'{c}', `nn_{c}`, `nd_{c}`" for c in FEED_NAMES)
    return wide.selectExpr(f"stack({len(FEED_NAMES)}, {stacked}) as (column_name, non_null, distinct_estimate)").select(
        "column_name", F.col("non_null").cast("long"), F.col("distinct_estimate").cast("double")
    )


def normalize_addresses(feed: DataFrame) -> DataFrame:
    """Each distinct non-null raw address with its normalized name."""
    raw = feed.select("location").where(F.col("location").isNotNull()).distinct()
    return raw.select("location", normalize_address("location").alias("location_name"))


def address_variants(feed: DataFrame) -> DataFrame:
    """Raw spellings and lines per normalized address.

    Counted per raw value first, so the normalization runs once per distinct spelling.
    """
    per_raw = feed.where(F.col("location").isNotNull()).groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    return per_raw.groupBy(normalize_address("location").alias("location_name")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("long").alias("lines")
    )


def description_drift(feed: DataFrame) -> DataFrame:
    """Codes seen with two or more distinct non-null texts, with each text's extract range."""
    parts = [
        feed.select(
            F.lit(name).alias("table_name"),
            F.col(t.feed_code).cast("string").alias("code"),
            F.col(t.feed_value).alias("description"),
            "extract_no",
        )
        for name, t in CODE_TABLES.items()
    ]
    pairs = (
        reduce(DataFrame.unionByName, parts)
        .where(F.col("code").isNotNull() & F.col("description").isNotNull())
        .groupBy("table_name", "code", "description")
        .agg(
            F.min("extract_no").alias("first_extract"),
            F.max("extract_no").alias("last_extract"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    texts = Window.partitionBy("table_name", "code")
    return pairs.withColumn("_texts", F.count(F.lit(1)).over(texts)).where(F.col("_texts") >= 2).drop("_texts")


def report_presence_diff(feed: DataFrame, report: DataFrame, last_extract: int) -> DataFrame:
    """Report numbers held only by the snapshot or only by the feed up to ``last_extract``.

    Both sides are tagged and grouped once, instead of a full outer join of two distinct sets.
    """
    feed_ids = feed.where((F.col("extract_no") <= last_extract) & F.col("dr_no").isNotNull()).select(
        F.col("dr_no").alias("report_id"), F.lit(1).alias("side")
    )
    snap_ids = report.where(F.col("report_id_pk").isNotNull()).select(
        F.col("report_id_pk").alias("report_id"), F.lit(2).alias("side")
    )
    sides = feed_ids.unionByName(snap_ids).groupBy("report_id").agg(F.bit_or("side").alias("sides"))
    return sides.where(F.col("sides") != 3).select(
        "report_id", F.when(F.col("sides") == 1, "feed_only").otherwise("snapshot_only").alias("side")
    )


def reports_without_offence(report: DataFrame, bridge: DataFrame) -> DataFrame:
    ids = report.select("report_id_pk").distinct()
    return ids.join(bridge.select(F.col("report_id_fk")), F.col("report_id_pk") == F.col("report_id_fk"), "left_anti")


def report_wide_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each snapshot report with its code texts, address and sorted distinct offences.

    Code tables holding a key twice contribute their greatest non-null text. The
    offences are gathered per report before the join, so the join is one-to-one.
    """
    out = tables["report"]
    lookups = [
        ("area", "area_id_pk", "area_name", "area_id_fk"),
        ("premisis", "premisis_id_pk", "premisis_desc", "premisis_id_fk"),
        ("weapon", "weapon_id_pk", "weapon", "weapon_id_fk"),
        ("status", "status_code", "status_desc", "status_code"),
        ("location", "location_id_pk", "location_name", "location_id_fk"),
    ]
    for table, key, text, ref in lookups:
        dim = tables[table].groupBy(F.col(key).alias(f"_{table}_key")).agg(F.max(text).alias(text))
        out = out.join(dim, out[ref] == dim[f"_{table}_key"], "left").drop(f"_{table}_key")
    offences = tables["crime_report"].groupBy("report_id_fk").agg(
        F.array_sort(F.collect_set("crime_id_fk")).alias("offences")
    )
    out = out.join(offences, out["report_id_pk"] == offences["report_id_fk"], "left")
    return out.select(
        "report_id_pk",
        "date_reported",
        "area_name",
        "premisis_desc",
        "weapon",
        "status_desc",
        "location_name",
        F.coalesce(F.col("offences"), F.array().cast("array<int>")).alias("offences"),
    )


COMPARED_COLUMNS = [
    "date_reported", "date_occured", "victim_age", "victim_sex", "victim_decent", "area_id_fk",
    "premisis_id_fk", "weapon_id_fk", "location_name", "status_code", "latitude", "longitude",
]


def snapshot_reconciliation(snapshot_reports: DataFrame, feed_reports: DataFrame) -> DataFrame:
    """Pairs and differing pairs per compared column, snapshot row against feed report by id.

    Both frames carry ``report_id_pk`` and the compared columns (address as a name). One
    join and one aggregate; null equals null.
    """
    s = snapshot_reports.select("report_id_pk", *[F.col(c).alias(f"s_{c}") for c in COMPARED_COLUMNS])
    f = feed_reports.select(F.col("report_id_pk").alias("_id"), *[F.col(c).alias(f"f_{c}") for c in COMPARED_COLUMNS])
    pairs = s.join(f, s["report_id_pk"] == f["_id"])
    aggs = [F.count(F.lit(1)).alias("pairs")] + [
        F.sum(F.when(F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}")), 0).otherwise(1)).alias(f"d_{c}")
        for c in COMPARED_COLUMNS
    ]
    wide = pairs.agg(*aggs)
    stacked = ", ".join(f"'{c}', pairs, `d_{c}`" for c in COMPARED_COLUMNS)
    return wide.selectExpr(f"stack({len(COMPARED_COLUMNS)}, {stacked}) as (column_name, pairs, differing)").select(
        "column_name", F.col("pairs").cast("long"), F.coalesce(F.col("differing"), F.lit(0)).cast("long").alias("differing")
    )
