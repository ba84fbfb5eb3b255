"""Monthly reports of each area a year ahead.

An area's level is its monthly mean over the last years, each year counting half as much as the next one. The season is
the city's mean of each calendar month over the mean of all; few reports say little about it, so it is drawn towards 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Years before the first forecast month that are looked at.
YEARS = 4
# As many reports a month as it takes for a season to count half.
STEADY = 400


def monthly_forecast(reports: DataFrame, first: dt.date, months: int = 12) -> DataFrame:
    """``area_id_fk``, ``rpt_month``, ``reports`` and ``forecast`` for ``months`` months from ``first``, for each area with an earlier report.

    ``reports`` has area_id_fk and date_reported; rows without a day are left out, and so is a null area. Only days before ``first`` are
    forecast from. All steps after the first count work on one row for each area and month.
    """
    counts = reports.where("date_reported is not null").groupBy("area_id_fk", F.trunc("date_reported", "month").alias("rpt_month")).agg(F.count("*").alias("n"))
    start = F.lit(first).cast("date")
    earlier = counts.where(F.col("rpt_month") < start)
    areas = earlier.groupBy("area_id_fk").agg(F.greatest(F.min("rpt_month"), F.add_months(start, -12 * YEARS)).alias("since"))

    # Every month since an area's first report, those without reports included.
    calendar = areas.withColumn("rpt_month", F.explode(F.sequence("since", F.add_months(start, -1), F.expr("interval 1 month"))))
    filled = calendar.join(earlier, ["area_id_fk", "rpt_month"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    age = F.floor(F.months_between(start, "rpt_month") - 1) / 12
    weight = F.pow(F.lit(0.5), F.floor(age))
    level = filled.groupBy("area_id_fk").agg((F.sum(weight * F.col("n")) / F.sum(weight)).alias("level"))

    city = filled.groupBy("rpt_month").agg(F.sum("n").alias("n"))
    by_month = city.groupBy(F.month("rpt_month").alias("month")).agg(F.avg("n").alias("mean"))
    # Twelve rows at most.
    usual = F.avg("mean").over(Window.partitionBy(F.lit(0)))
    season = by_month.select("month", ((F.col("mean") + STEADY) / (usual + STEADY)).alias("season"))

    ahead = areas.select("area_id_fk", F.explode(F.sequence(start, F.add_months(start, months - 1), F.expr("interval 1 month"))).alias("rpt_month"))
    ahead = ahead.join(level, "area_id_fk").withColumn("month", F.month("rpt_month")).join(season, "month", "left")
    known = ahead.join(counts, ["area_id_fk", "rpt_month"], "left")
    expected = F.col("level") * F.coalesce("season", F.lit(1.0))
    return known.select("area_id_fk", "rpt_month", F.coalesce("n", F.lit(0)).alias("reports"), expected.alias("forecast"))


def forecast_errors(forecast: DataFrame, reports: DataFrame) -> DataFrame:
    """One row: the summed distance of ``forecast`` from what came, and that of repeating each area's month of the year before."""
    before = reports.groupBy("area_id_fk", F.add_months(F.trunc("date_reported", "month"), 12).alias("rpt_month")).agg(F.count("*").alias("repeated"))
    both = forecast.join(before, ["area_id_fk", "rpt_month"], "left")
    repeated = F.abs(F.coalesce("repeated", F.lit(0)) - F.col("reports"))
    return both.agg(F.sum(F.abs(F.col("forecast") - F.col("reports"))).alias("forecast_error"), F.sum(repeated).alias("repeating_error"))
