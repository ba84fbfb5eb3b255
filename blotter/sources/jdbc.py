"""JDBC staging writes and parallel range reads.

A staging write replaces ``<table>`` (drop and recreate, never append) from several
write tasks. A range read splits a key's span into ``num_partitions`` ranges read in
parallel; Spark's generated ranges cover the whole span, the first and last open-ended,
so no row is lost or read twice at a range edge and null keys go to the first range.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stage_write(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    write_tasks: int = 6,
    batch_size: int = 10000,
) -> None:
    """Replace ``table`` with the rows of ``df`` written by ``write_tasks`` parallel tasks."""
    (
        df.repartition(write_tasks)
        .write.mode("overwrite")
        .option("truncate", "false")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=dict(properties or {}))
    )


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: Mapping[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest ``key``, computed by the database (one pushed-down aggregate)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return int(row["LO"] if "LO" in row else row["lo"]), int(row["HI"] if "HI" in row else row["hi"])


def range_read(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of integer column ``key``."""
    lo, hi = bounds or key_bounds(spark, url, table, key, properties)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_partitions),
        properties=dict(properties or {}),
    )


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """A whole table in one partition; only for small tables."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Column names as written: some databases return identifiers in upper case."""
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])
