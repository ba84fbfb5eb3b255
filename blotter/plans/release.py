"""Let quarantined feed lines into a loaded warehouse, with their over-long values cut.

A released line decides a report only if it is the report's newest line in the whole feed, judged by its values as
delivered. So a report that a newer clean line describes stays as it is, and releasing again changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleanse import cleanse_columns, cut, is_too_long
from blotter.operators.keys import extend_keys
from blotter.operators.merge import upsert
from blotter.operators.normalize import attach_location_key, bridge_crime_report, code_table, report_rows, resolve_code_conflicts
from blotter.operators.survivors import latest_line_per_report
from blotter.plans.load import loaded_tables, publish
from blotter.schema import CODE_LENGTH, CODE_TABLES, FEED_CODE_COLUMNS, FEED_NAMES, FEED_TEXT_COLUMNS, TABLE_ORDER, TEXT_LENGTH
from blotter.session import stored
from blotter.sources.warehouse import conform_columns


def with_cut_values(lines: DataFrame) -> DataFrame:
    """Lines with their codes and descriptions cut to what the warehouse holds; addresses are cut once they are normalized."""
    limits = {c: CODE_LENGTH for c in FEED_CODE_COLUMNS} | {c: TEXT_LENGTH for c in FEED_TEXT_COLUMNS}
    return lines.withColumns({c: cut(c, limit) for c, limit in limits.items()})


def released_tables(previous: Mapping[str, DataFrame], feed: DataFrame, quarantine: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The eight tables of ``previous`` with the lines of ``quarantine`` merged in, and a record of what was cut.

    ``feed`` holds all lines loaded so far, quarantined ones included; only those of quarantined reports are compared. Codes
    take the greatest of their texts, addresses keep their keys, new ones follow the largest. A report's offences are those
    of the line that decides it. The record has a row for each cut value, and says if its line decided its report.
    """
    reports = quarantine.select("dr_no").where("dr_no is not null").distinct()
    newest = latest_line_per_report(feed.join(reports, "dr_no", "left_semi"))
    deciding = stored(newest.where(is_too_long()), "released")
    lines = with_cut_values(quarantine)

    out = dict(previous)
    codes = stored(resolve_code_conflicts(lines), "codes")
    for name, t in CODE_TABLES.items():
        both = previous[name].select(t.key, t.value).union(code_table(codes, t))
        out[name] = both.groupBy(t.key).agg(F.max(t.value).alias(t.value))
    names = lines.select(cleanse_columns()["location_name"].alias("location_name")).select(cut("location_name", TEXT_LENGTH).alias("location_name"))
    fresh = extend_keys(previous["location"], names, "location_name", "location_id_pk")
    out["location"] = stored(previous["location"].unionByName(fresh.select(*previous["location"].columns)), "location")

    rows = report_rows(with_cut_values(deciding)).withColumn("location_name", cut("location_name", TEXT_LENGTH))
    out["report"] = upsert(previous["report"], attach_location_key(rows, out["location"]), ["report_id_pk"], check=False)
    others = previous["crime_report"].join(deciding.select(F.col("dr_no").alias("report_id_fk")), "report_id_fk", "left_anti")
    offences = bridge_crime_report(deciding, out["crime"].select(F.col("crime_id_pk").alias("crm_cd")))
    out["crime_report"] = others.select("report_id_fk", "crime_id_fk").union(offences)

    line = F.xxhash64(*FEED_NAMES)
    decided = deciding.select(line.alias("line"), F.lit(True).alias("decides"))
    cuts = quarantine.select("dr_no", "extract_no", line.alias("line"), F.explode("violations").alias("v")).join(decided, "line", "left")
    cuts = cuts.select("dr_no", "extract_no", "v.column_name", "v.value", F.coalesce("decides", F.lit(False)).alias("decides"))
    return {n: conform_columns(n, out[n]) for n in TABLE_ORDER}, cuts


def release_quarantine(spark: SparkSession, loaded: str, feed: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Merge the quarantine of the warehouse at ``loaded`` into its tables; writes them to ``warehouse``, a new location, and returns them.

    Nothing is published if the merge breaks a key. What was cut is recorded in the table ``released`` beside them.
    """
    previous = loaded_tables(spark, loaded)
    quarantine = loaded_tables(spark, loaded, ["quarantine"])["quarantine"]
    tables, cuts = released_tables(previous, feed, quarantine)
    publish(spark, tables, warehouse, baseline=previous, extra={"released": cuts, "quarantine": quarantine})
    return loaded_tables(spark, warehouse)
