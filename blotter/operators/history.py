"""Version history of reports across extracts.

A report's version in an extract is its surviving line there, built like a loaded
report but with the address name. Versions are produced by one aggregate per
(report, extract); the windows below then run per report over at most one row per
extract, so no report can grow a window partition beyond the number of extracts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.normalize import report_rows
from blotter.operators.survivors import latest_line_per_report_and_extract

VERSION_COLUMNS = [
    "date_reported", "date_occured", "victim_age", "victim_sex", "victim_decent", "area_id_fk",
    "premisis_id_fk", "weapon_id_fk", "location_name", "status_code", "latitude", "longitude",
]


def report_versions(lines: DataFrame) -> DataFrame:
    """(report_id_pk, extract_no, version columns...) for every report and extract holding it."""
    return report_rows(latest_line_per_report_and_extract(lines)).select(
        "report_id_pk", "extract_no", *VERSION_COLUMNS
    )


def report_history_scd2(versions: DataFrame) -> DataFrame:
    """Runs of equal consecutive versions, with the extract range each was current.

    ``valid_to_extract`` is the extract before the next differing version, null for the
    current one.
    """
    by_extract = Window.partitionBy("report_id_pk").orderBy("extract_no")
    same = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.lag(c).over(by_extract)) for c in VERSION_COLUMNS],
    )
    first_row = F.lag("extract_no").over(by_extract).isNull()
    starts = versions.withColumn("_start", first_row | ~same).where(F.col("_start"))
    return starts.select(
        "report_id_pk",
        F.col("extract_no").alias("valid_from_extract"),
        (F.lead("extract_no").over(by_extract) - 1).cast("int").alias("valid_to_extract"),
        *VERSION_COLUMNS,
    )


def status_transitions(versions: DataFrame) -> DataFrame:
    """Counts of status changes between successive versions of a report (null differs from any code)."""
    by_extract = Window.partitionBy("report_id_pk").orderBy("extract_no")
    steps = versions.select(
        F.lag("status_code").over(by_extract).alias("from_status"),
        F.col("status_code").alias("to_status"),
        F.lag("extract_no").over(by_extract).alias("_prev"),
    ).where(F.col("_prev").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return steps.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("changes"))
