"""Cleansing of feed lines and the rules that quarantine bad ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import (
    as_text,
    military_hour_minute,
    military_time_valid,
    normalize_address,
    occurrence_timestamp,
    parse_day,
    text_length,
)
from blotter.schema import CODE_LENGTH, FEED_CODE_COLUMNS, FEED_TEXT_COLUMNS, TEXT_LENGTH

# Value used for a missing victim sex or descent.
UNKNOWN_CODE = "X"

CLEANSED_COLUMNS = [
    "dr_no", "date_reported", "date_occured", "victim_age", "victim_sex", "victim_decent",
    "area", "area_name", "crm_cd", "crm_cd_desc", "premis_cd", "premis_desc",
    "weapon_used_cd", "weapon_desc", "status", "status_desc",
    "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4", "location_name", "lat", "lon", "extract_no",
]


def with_military_time(feed: DataFrame, time_col: str = "time_occ") -> DataFrame:
    hour, minute = military_hour_minute(time_col)
    return feed.withColumns({"occ_hour": hour, "occ_minute": minute})


def cleanse_columns() -> dict[str, Column]:
    """The derived columns of a cleansed line, as expressions over the raw columns."""
    return {
        "date_reported": parse_day("date_rptd"),
        "date_occured": occurrence_timestamp(parse_day("date_occ"), "time_occ"),
        "location_name": normalize_address("location"),
        "victim_sex": F.coalesce(F.col("vict_sex"), F.lit(UNKNOWN_CODE)),
        "victim_decent": F.coalesce(F.col("vict_descent"), F.lit(UNKNOWN_CODE)),
        "victim_age": F.col("vict_age"),
    }


def cleanse_feed(feed: DataFrame) -> DataFrame:
    """Every line kept, with parsed dates, normalized address and X for missing sex and descent.

    One projection: Catalyst collapses it into the scan's code-generated stage.
    """
    exprs = cleanse_columns()
    return feed.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in CLEANSED_COLUMNS])


def _rule(cond: Column, rule: str, column_name: str, value: Column) -> Column:
    return F.when(
        F.coalesce(cond, F.lit(False)),
        F.struct(F.lit(rule).alias("rule"), F.lit(column_name).alias("column_name"), value.alias("value")),
    )


def too_long_rules() -> list[Column]:
    """One optional violation per length-limited column of a raw line."""
    rules = [
        _rule(text_length(c) > CODE_LENGTH, "too_long", c, F.col(c)) for c in FEED_CODE_COLUMNS
    ] + [_rule(text_length(c) > TEXT_LENGTH, "too_long", c, F.col(c)) for c in FEED_TEXT_COLUMNS]
    rules.append(_rule(text_length(normalize_address("location")) > TEXT_LENGTH, "too_long", "location", F.col("location")))
    return rules


def is_too_long() -> Column:
    """True for lines breaking a length rule; such lines are quarantined before loading.

    A text has no more characters than bytes, and normalizing an address never adds any. So only the few texts with more
    bytes than characters allowed are normalized and counted.
    """
    conds = [(F.octet_length(c) > CODE_LENGTH) & (text_length(c) > CODE_LENGTH) for c in FEED_CODE_COLUMNS]
    conds += [(F.octet_length(c) > TEXT_LENGTH) & (text_length(c) > TEXT_LENGTH) for c in FEED_TEXT_COLUMNS]
    conds.append((F.octet_length("location") > TEXT_LENGTH) & (text_length(normalize_address("location")) > TEXT_LENGTH))
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def all_rules() -> list[Column]:
    return [
        _rule(F.col("dr_no").isNull(), "missing_report_number", "dr_no", as_text("dr_no")),
        _rule(parse_day("date_rptd").isNull(), "bad_date", "date_rptd", F.col("date_rptd")),
        _rule(parse_day("date_occ").isNull(), "bad_date", "date_occ", F.col("date_occ")),
        _rule(~military_time_valid("time_occ"), "bad_time", "time_occ", as_text("time_occ")),
        *too_long_rules(),
    ]


def _violations(feed: DataFrame, rules: list[Column]) -> DataFrame:
    found = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return feed.select("dr_no", "extract_no", F.explode(found).alias("_v")).select(
        "dr_no", "extract_no", "_v.rule", "_v.column_name", F.col("_v.value").cast("string").alias("value")
    )


def feed_validation(feed: DataFrame) -> DataFrame:
    """One row per line and broken rule, computed in a single pass with no shuffle."""
    return _violations(feed, all_rules())


def quarantined_lines(feed: DataFrame) -> DataFrame:
    """Whole lines that a length rule keeps out of a load, with ``violations``: each broken rule, its column and value."""
    broken = F.filter(F.array(*too_long_rules()), lambda r: r.isNotNull())
    return feed.withColumn("violations", broken).where(F.size("violations") > 0)


def cut(column: str, limit: int) -> Column:
    """A text that is too long without the characters beyond ``limit``."""
    return F.when(text_length(column) > limit, F.substring(column, 1, limit)).otherwise(F.col(column))


def kept_lines(feed: DataFrame) -> DataFrame:
    """Lines that pass every length rule."""
    return feed.where(~is_too_long())
