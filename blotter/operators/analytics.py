"""Report analyses over the loaded fact and bridge.

``reports`` is the frame of :func:`blotter.operators.normalize.report_rows`: one row per
report from its surviving line, with its address name and primary offence. Every
analysis is a grouped aggregate (partial aggregation before the shuffle) or a window
over an already aggregated, small-per-key frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.sketches import distinct_estimate

# Status code meaning "closed by arrest".
ARREST_STATUS = "AR"


def monthly_reports_by_area(reports: DataFrame) -> DataFrame:
    return reports.groupBy(
        "area_id_fk", F.trunc(F.to_date("date_occured"), "month").alias("occ_month")
    ).agg(F.count(F.lit(1)).alias("reports"))


def hourly_profile(reports: DataFrame) -> DataFrame:
    return (
        reports.where(F.col("date_occured").isNotNull())
        .groupBy("area_id_fk", F.hour("date_occured").alias("occ_hour"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def offence_counts_by_area(reports: DataFrame, bridge: DataFrame) -> DataFrame:
    """Reports per (area, offence) through the bridge; bridge pairs are distinct."""
    areas = reports.select(F.col("report_id_pk").alias("report_id_fk"), "area_id_fk")
    return (
        bridge.join(areas, "report_id_fk")
        .groupBy("area_id_fk", "crime_id_fk")
        .agg(F.countDistinct("report_id_fk").alias("reports"))
    )


def top_offences_per_area(counts: DataFrame, top: int = 5) -> DataFrame:
    """Offences ranked per area by reports; ties share a rank and all tied rows are kept."""
    w = Window.partitionBy("area_id_fk").orderBy(F.col("reports").desc())
    return counts.withColumn("offence_rank", F.rank().over(w)).where(F.col("offence_rank") <= top)


def reporting_delay_quantiles(reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of reporting delay in days, per area.

    ``percentile_approx`` returns values that occur in the data, with rank error at most
    1/accuracy of the group size.
    """
    delay = F.datediff(F.col("date_reported"), F.to_date("date_occured"))
    q = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    return (
        reports.where(F.col("date_reported").isNotNull() & F.col("date_occured").isNotNull())
        .groupBy("area_id_fk")
        .agg(F.count(F.lit(1)).alias("reports"), q.alias("_q"))
        .select("area_id_fk", "reports", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days"))
    )


def age_band(age: str = "victim_age") -> F.Column:
    """Decade of a known age (1 and above); null for null, zero or negative (unknown) ages."""
    a = F.col(age)
    return F.when(a >= 1, (F.floor(a / 10) * 10).cast("int"))


def victim_profile(reports: DataFrame) -> DataFrame:
    return reports.groupBy(
        F.col("crm_cd").alias("crime_code"), "victim_sex", "victim_decent", age_band().alias("age_band")
    ).agg(F.count(F.lit(1)).alias("reports"))


def weapon_share_by_area(reports: DataFrame) -> DataFrame:
    return (
        reports.groupBy("area_id_fk")
        .agg(F.count(F.lit(1)).alias("reports"), F.count("weapon_id_fk").alias("with_weapon"))
        .withColumn("weapon_share", F.col("with_weapon") / F.col("reports"))
    )


def clearance_by_area_month(reports: DataFrame) -> DataFrame:
    arrested = F.when(F.col("status_code") == ARREST_STATUS, 1).otherwise(0)
    return (
        reports.groupBy("area_id_fk", F.trunc("date_reported", "month").alias("rpt_month"))
        .agg(F.count(F.lit(1)).alias("reports"), F.sum(arrested).cast("long").alias("arrests"))
        .withColumn("arrest_rate", F.col("arrests") / F.col("reports"))
    )


def repeat_locations(reports: DataFrame, threshold: int = 10) -> DataFrame:
    return (
        reports.where(F.col("location_name").isNotNull() & F.col("date_occured").isNotNull())
        .groupBy("location_name", F.year("date_occured").alias("occ_year"))
        .agg(F.count(F.lit(1)).alias("reports"))
        .where(F.col("reports") >= threshold)
    )


def grid_cell(c: str) -> F.Column:
    """Index of the 0.01-degree cell of a coordinate: floor(round(x * 10000) / 100)."""
    return F.floor(F.round(F.col(c) * 10000) / 100).cast("int")


def geo_grid_density(reports: DataFrame) -> DataFrame:
    placed = reports.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )
    return placed.groupBy(grid_cell("latitude").alias("lat_cell"), grid_cell("longitude").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("reports")
    )


def distinct_locations_per_area_approx(reports: DataFrame) -> DataFrame:
    """Exact report counts and an HLL-sketch estimate of distinct addresses per area."""
    return reports.groupBy("area_id_fk").agg(
        F.count(F.lit(1)).alias("reports"),
        distinct_estimate("location_name", T.StringType()).alias("distinct_locations"),
    )


def rolling_28day_area_counts(reports: DataFrame, days: int = 28) -> DataFrame:
    """Reports per area and day, with the trailing ``days``-day total ending that day.

    Lines are first counted per (area, day); the range window then runs over at most
    one row per day of each area.
    """
    daily = (
        reports.where(F.col("date_reported").isNotNull())
        .groupBy("area_id_fk", F.col("date_reported").alias("day"))
        .agg(F.count(F.lit(1)).alias("reports_day"))
    )
    w = Window.partitionBy("area_id_fk").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("reports_28d", F.sum("reports_day").over(w))


def offence_cooccurrence(bridge: DataFrame) -> DataFrame:
    """Reports per pair of distinct offence codes recorded together.

    A report's offences come from its four slots, so each report contributes at most
    six pairs; they are built from the report's sorted code set, without a self-join.
    """
    per_report = bridge.groupBy("report_id_fk").agg(F.array_sort(F.collect_set("crime_id_fk")).alias("codes"))
    pairs = per_report.select(
        F.explode(
            F.expr(
                "flatten(transform(sequence(1, size(codes)), i -> "
                "transform(slice(codes, i + 1, size(codes)), b -> named_struct('a', codes[i - 1], 'b', b))))"
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("code_a"), F.col("p.b").alias("code_b")).agg(
        F.count(F.lit(1)).alias("reports")
    )
