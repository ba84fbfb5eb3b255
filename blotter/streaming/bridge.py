"""The report-to-offence bridge maintained from the feed stream, insert-only.

For extract n the candidates are the bridge of that extract's quarantine-free lines
alone. A report's offences are those of the first extract whose candidates include
it and never change afterwards, as the warehouse merge does when it matches on the
report alone. Candidates are written per extract (``<state>/pairs/extract_no=N``), so a
replayed micro-batch rewrites only its own folder, and an extract costs in proportion to
its lines; the first extract of each report is picked when the bridge is read.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.cleanse import kept_lines
from blotter.operators.normalize import bridge_crime_report
from blotter.operators.survivors import latest_line_per_report
from blotter.schema import OFFENCE_SLOTS
from blotter.session import stored
from blotter.streaming.extracts import read_state, run_available


PAIRS = "report_id_fk bigint, crime_id_fk int"


def first_pairs(changes: DataFrame) -> DataFrame:
    """The offences that each report had in the first extract with any of them."""
    first = F.min("extract_no").over(Window.partitionBy("report_id_fk"))
    return changes.withColumn("_first", first).where(F.col("extract_no") == F.col("_first")).drop("_first", "extract_no")


def latest_slots(lines: DataFrame) -> DataFrame:
    """The report number and offence slots of each report's surviving line.

    Whole lines are compared only for reports whose lines differ in these slots. Most reports have one line in an extract.
    """
    alike = [F.min(s).eqNullSafe(F.max(s)) & F.count(s).isin(F.lit(0), F.count(F.lit(1))) for s in OFFENCE_SLOTS]
    reports = lines.where(F.col("dr_no").isNotNull()).groupBy("dr_no")
    slots = stored(reports.agg(*[F.max(s).alias(s) for s in OFFENCE_SLOTS], reduce(and_, alike).alias("alike")), "slots")
    # Stored, so that their number is known when Spark chooses how to join them.
    differing = stored(slots.where(~F.col("alike")).select("dr_no"), "differing")
    compared = latest_line_per_report(lines.join(differing, "dr_no", "left_semi"))
    return slots.where("alike").drop("alike").union(compared.select("dr_no", *OFFENCE_SLOTS))


class StreamedBridge:
    def __init__(self, spark: SparkSession, state: str):
        self.spark = spark
        self.state = state.rstrip("/")

    def apply(self, lines: DataFrame, extract_no: int) -> None:
        kept = kept_lines(lines)
        candidates = bridge_crime_report(latest_slots(kept), kept)
        candidates.write.mode("overwrite").parquet(f"{self.state}/pairs/extract_no={extract_no}")

    def result(self) -> DataFrame:
        pairs = read_state(self.spark, f"{self.state}/pairs", f"{PAIRS}, extract_no int")
        return self.spark.createDataFrame([], PAIRS) if pairs is None else first_pairs(pairs)


def streaming_bridge(spark: SparkSession, extracts_root: str, state: str) -> DataFrame:
    """Run the stream over every extract available under ``extracts_root``; return the bridge."""
    bridge = StreamedBridge(spark, state)
    run_available(spark, extracts_root, bridge.apply, state)
    return bridge.result()
