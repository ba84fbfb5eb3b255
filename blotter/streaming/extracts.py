"""The feed as a stream of extracts.

Extracts arrive as folders ``extract_no=N`` under one root, each in any number of files, in any order. Each new file
starts a micro-batch, and each micro-batch applies one extract whole, from its folder: the first in order of number that
isn't applied as it is now. There are at least as many new files as such extracts, so the last file finds all applied.
Which files were applied is recorded under ``<state>/_applied``, so that an extract is applied once
however many files announce it. New files for an extract older than the newest applied one are an error: what
follows it would have to be built again.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schema import FEED_SCHEMA

# What Spark reports for a folder that is missing or has no finished file.
_NO_FILES = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def read_state(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet files under ``path``; None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in _NO_FILES:
            return None
        raise


def extract_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream of feed lines from ``root/extract_no=N/`` Parquet folders, one file at a time."""
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", "1").parquet(root)


def extract_files(feed: DataFrame) -> dict[int, set[str]]:
    """Names of the files of each extract."""
    files = defaultdict(set)
    for path in feed.inputFiles():
        found = re.search(r"extract_no=(\d+)/([^/]+)$", path)
        if found:
            files[int(found[1])].add(found[2])
    return files


class AppliedExtracts:
    """Applies ``handler(lines, extract_no)`` to each extract under ``root`` once, in the order of their numbers."""

    def __init__(self, spark: SparkSession, root: str, handler: Callable[[DataFrame, int], None], state: str):
        self.spark, self.root, self.handler = spark, root, handler
        self.marks = f"{state.rstrip('/')}/_applied"
        self.applied = defaultdict(set)
        marks = read_state(spark, self.marks, "file string, extract_no int")
        for row in [] if marks is None else marks.collect():
            self.applied[row["extract_no"]].add(row["file"])
        self.feed: DataFrame | None = None
        self.waiting: dict[int, set[str]] = {}

    def look(self) -> None:
        """List the extracts that aren't applied as they are now."""
        self.feed = self.spark.read.schema(FEED_SCHEMA).parquet(self.root)
        files = extract_files(self.feed)
        self.waiting = {n: files[n] for n in sorted(files) if files[n] != self.applied.get(n)}

    def run(self, batch: DataFrame, batch_id: int) -> None:
        """Apply the next extract; the folders are listed again only when all extracts seen so far are applied."""
        if not self.waiting:
            self.look()
        if not self.waiting:
            return
        n = next(iter(self.waiting))
        newest = max(self.applied, default=n)
        if newest > n:
            raise ValueError(f"extract {n} has new files, but extract {newest} is already applied")
        self.handler(self.feed.where(F.col("extract_no") == n), n)
        files = self.waiting.pop(n)
        mark = self.spark.range(1, numPartitions=1).select(F.explode(F.array(*[F.lit(f) for f in sorted(files)])).alias("file"))
        mark.write.mode("overwrite").parquet(f"{self.marks}/extract_no={n}")
        self.applied[n] = files


def run_available(spark: SparkSession, root: str, handler: Callable[[DataFrame, int], None], state: str) -> None:
    """Apply every extract available under ``root`` now, then stop.

    Progress is recorded under ``state``; a later run with the same state resumes at the first extract not yet applied.
    """
    extracts = AppliedExtracts(spark, root, handler, state)
    query = (
        extract_stream(spark, root).writeStream.foreachBatch(extracts.run)
        .option("checkpointLocation", f"{state.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
