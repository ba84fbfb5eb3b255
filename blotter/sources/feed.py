"""Reading and writing the incident feed.

The feed is read with a declared schema, never with type inference: inference costs an
extra pass over the files and turns an all-digit ``TIME OCC`` into a number whose
leading zeros are gone. CSV columns are matched to the schema by header position, and
a header that does not match the declared names fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schema import CSV_HEADER_SCHEMA, EXTRACT_COLUMN, FEED_COLUMNS, FEED_NAMES, FEED_SCHEMA

# CSV dialect of the delivered files: quoted where needed with doubled quotes, an empty
# unquoted field for null, and text kept exactly (no trimming of spaces or tabs).
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Written empty strings are quoted (""), so they read back as empty strings, not nulls.
CSV_WRITE_OPTIONS: dict[str, str] = {**CSV_OPTIONS, "emptyValue": '""'}
# On read, the parser hands an unquoted empty field over as ``nullValue`` and a quoted one
# as ``emptyValue``; a null marker that is not the empty string keeps the two apart.
CSV_READ_OPTIONS: dict[str, str] = {**CSV_OPTIONS, "nullValue": "\u0001", "emptyValue": ""}


class FeedSchemaError(ValueError):
    """The delivered feed does not have the declared columns."""


def check_feed_schema(schema: T.StructType, expected: T.StructType = FEED_SCHEMA) -> None:
    """Raise unless ``schema`` has the declared column names and types, in order."""
    got = [(f.name, f.dataType) for f in schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise FeedSchemaError(f"feed columns {got} do not match the declared {want}")


def read_feed_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The feed from Parquet; the files' schema must equal the declared one."""
    df = spark.read.parquet(path)
    check_feed_schema(df.schema)
    return df.select(*FEED_NAMES)


def read_feed_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The feed from CSV folders named ``extract_no=N`` holding files with a header row.

    ``enforceSchema=false`` makes Spark compare each file's header with the declared
    header names, so a reordered or renamed column fails instead of loading shifted
    values. Large files are split over tasks. That needs each line to be one record: a feed
    whose quoted values hold line breaks fails the read unless it is declared ``multi_line``,
    and its files are then read whole, one task each.
    """
    schema = T.StructType(CSV_HEADER_SCHEMA.fields + [T.StructField(EXTRACT_COLUMN, T.IntegerType(), True)])
    raw = (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", "true" if multi_line else "false")
        .csv(path)
    )
    return raw.select(
        *[F.col(f"`{header}`").alias(name) for name, header, _ in FEED_COLUMNS], F.col(EXTRACT_COLUMN)
    )


def write_feed_csv(feed: DataFrame, path: str, mode: str = "error") -> None:
    """Write feed lines as delivered: one ``extract_no=N`` folder per extract, CSV with a header."""
    out = feed.select(
        *[F.col(name).alias(header) for name, header, _ in FEED_COLUMNS], F.col(EXTRACT_COLUMN)
    )
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).partitionBy(EXTRACT_COLUMN).csv(path)


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """The feed at ``path`` as typed lines, from ``parquet`` or delivered ``csv`` folders (see :func:`read_feed_csv`)."""
    if fmt == "csv":
        return read_feed_csv(spark, path, multi_line)
    if fmt == "parquet":
        return read_feed_parquet(spark, path)
    raise ValueError(f"unknown feed format {fmt!r}")
