"""Feed lines per area and reported day, counted as extracts stream in, with late lines dropped.

Event time is the reported day. The watermark for extract n is the greatest reported
day accepted from earlier extracts minus ``delay_days``; a line before it is late: it
goes to a side output and is not counted. Every write is keyed by extract number
(``<state>/counts/extract_no=N``, ``<state>/late/extract_no=N``), so replaying an
uncommitted micro-batch after a failure overwrites its own output and a restarted run
ends with the counts of an uninterrupted one. The watermark is derived from the
committed counts, so it survives restarts too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import parse_day
from blotter.sources.warehouse import run_jobs
from blotter.streaming.extracts import read_state, run_available

# Days a line may lag the newest reported day of earlier extracts and still count.
WATERMARK_DELAY_DAYS = 35
COUNTS = "area int, rpt_day date, lines bigint"


class AreaDayCounts:
    """Durable state of the streamed per-area, per-day counts under ``state``."""

    def __init__(self, spark: SparkSession, state: str, delay_days: int = WATERMARK_DELAY_DAYS):
        self.spark = spark
        self.state = state.rstrip("/")
        self.delay_days = delay_days
        self._newest: dict[int, object] | None = None

    def _counts(self) -> DataFrame | None:
        return read_state(self.spark, f"{self.state}/counts", f"{COUNTS}, extract_no int")

    def newest_days(self) -> dict[int, object]:
        """Newest accepted day per applied extract; read from the counts once per run."""
        if self._newest is None:
            counts = self._counts()
            rows = [] if counts is None else counts.groupBy("extract_no").agg(F.max("rpt_day")).collect()
            self._newest = {r[0]: r[1] for r in rows}
        return self._newest

    def watermark(self, extract_no: int):
        """The watermark day for ``extract_no``, or None when no earlier extract was accepted."""
        days = [d for n, d in self.newest_days().items() if n < extract_no and d is not None]
        return max(days) - dt.timedelta(days=self.delay_days) if days else None

    def apply(self, lines: DataFrame, extract_no: int) -> None:
        day, mark = parse_day("date_rptd"), self.watermark(extract_no)
        late = lines.where(F.lit(False) if mark is None else day < F.lit(mark)).drop("extract_no")
        # Lines are counted by the text of their day first: parsing the few texts is much less work than parsing every line's.
        texts = lines.groupBy("area", "date_rptd").agg(F.count(F.lit(1)).alias("lines"))
        on_time = F.when(day.isNotNull() if mark is None else day >= F.lit(mark), F.col("lines"))
        # A filter on the sums, unlike one on the days, isn't moved ahead of the first count.
        accepted = texts.groupBy("area", day.alias("rpt_day")).agg(F.sum(on_time).alias("lines")).where(F.col("lines").isNotNull())
        counts = f"{self.state}/counts/extract_no={extract_no}"
        run_jobs(
            [
                lambda: late.write.mode("overwrite").parquet(f"{self.state}/late/extract_no={extract_no}"),
                lambda: accepted.write.mode("overwrite").parquet(counts),
            ]
        )
        self.newest_days()[extract_no] = self.spark.read.schema(COUNTS).parquet(counts).agg(F.max("rpt_day")).first()[0]

    def result(self) -> DataFrame:
        counts = self._counts()
        if counts is None:
            return self.spark.createDataFrame([], COUNTS)
        return counts.groupBy("area", "rpt_day").agg(F.sum("lines").cast("long").alias("lines"))

    def late_lines(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.state}/late")


def streaming_area_counts(spark: SparkSession, extracts_root: str, state: str) -> DataFrame:
    """Run the stream over every extract available under ``extracts_root``; return the counts."""
    counts = AreaDayCounts(spark, state)
    run_available(spark, extracts_root, counts.apply, state)
    return counts.result()
