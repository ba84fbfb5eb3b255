"""Whole loads: the feed into an empty warehouse, and newer extracts into an earlier load.

Each load builds its eight tables lazily, writes them once to a new location, checks primary
and foreign keys there in one action, and only then marks the load as complete. Readers take
no load without that mark. Inputs are never overwritten, so a failed load leaves every earlier
one readable.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleanse import cleanse_columns, kept_lines, quarantined_lines
from blotter.operators.constraints import check_foreign_key, check_primary_key
from blotter.operators.keys import extend_keys
from blotter.operators.merge import insert_missing, upsert
from blotter.operators.normalize import (
    attach_location_key,
    bridge_crime_report,
    code_table,
    dim_location,
    location_keys,
    report_rows,
    resolve_code_conflicts,
)
from blotter.operators.survivors import latest_line_per_report
from blotter.schema import CODE_TABLES, TABLE_ORDER
from blotter.session import stored
from blotter.sources.feed import read_feed
from blotter.sources.warehouse import conform_columns, read_tables, table_path, write_tables


# The table that marks a load as complete, written last.
MARK, MARK_SCHEMA = "_complete", "table_name string"


class LoadError(RuntimeError):
    """A load broke keys, or was never completed."""


def first_load_tables(kept: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The eight tables of a first load from quarantine-free lines, and the survivors frame.

    The survivors feed both the fact and the bridge, so they are persisted; the caller
    unpersists them after the writes.
    """
    survivors = latest_line_per_report(kept).persist(StorageLevel.MEMORY_AND_DISK)
    location = dim_location(location_keys(kept))
    codes = stored(resolve_code_conflicts(kept), "codes")
    tables: dict[str, DataFrame] = {name: code_table(codes, t) for name, t in CODE_TABLES.items()}
    tables["location"] = location
    tables["report"] = attach_location_key(report_rows(survivors), location)
    tables["crime_report"] = bridge_crime_report(survivors, kept)
    return {n: conform_columns(n, tables[n]) for n in TABLE_ORDER}, survivors


def merged_tables(
    previous: Mapping[str, DataFrame], new_lines: DataFrame, check: bool = True
) -> tuple[dict[str, DataFrame], DataFrame]:
    """``previous`` with quarantine-free ``new_lines`` merged in, parents before children.

    Code tables are upserted with the greatest new description per code; new addresses get
    keys after the largest existing one; reports are upserted from their surviving lines;
    bridge rows are added only for reports that have none. ``check`` re-verifies that each
    merge source holds every key once (they do by construction: one row per code or report).
    """
    survivors = latest_line_per_report(new_lines).persist(StorageLevel.MEMORY_AND_DISK)
    codes = stored(resolve_code_conflicts(new_lines), "codes")
    out: dict[str, DataFrame] = {}
    for name, t in CODE_TABLES.items():
        out[name] = upsert(previous[name], code_table(codes, t), [t.key], check=check)
    names = new_lines.select(cleanse_columns()["location_name"].alias("location_name"))
    fresh = extend_keys(previous["location"], names, "location_name", "location_id_pk")
    out["location"] = previous["location"].unionByName(fresh.select(*previous["location"].columns))
    source = attach_location_key(report_rows(survivors), out["location"])
    out["report"] = upsert(previous["report"], source, ["report_id_pk"], check=check)
    out["crime_report"] = insert_missing(
        previous["crime_report"], bridge_crime_report(survivors, new_lines), ["report_id_fk"]
    )
    return {n: conform_columns(n, out[n]) for n in TABLE_ORDER}, survivors


def introduced_violations(tables: Mapping[str, DataFrame], baseline: Mapping[str, DataFrame] | None) -> DataFrame:
    """Key violations of ``tables`` that ``baseline`` does not already have.

    A merge cannot repair an earlier load's repeated or dangling keys it does not touch,
    so only violations the merge itself adds block publishing.
    """
    pk = check_primary_key(tables)
    fk = check_foreign_key(tables)
    if baseline is not None:
        old_pk = check_primary_key(baseline).select(F.col("table_name").alias("_t"), F.col("key_value").alias("_k"))
        pk = pk.join(old_pk, (pk["table_name"] == old_pk["_t"]) & pk["key_value"].eqNullSafe(old_pk["_k"]), "left_anti")
        old_fk = check_foreign_key(baseline).select(
            F.col("table_name").alias("_t"), F.col("column_name").alias("_c"), F.col("value").alias("_v")
        )
        fk = fk.join(
            old_fk,
            (fk["table_name"] == old_fk["_t"]) & (fk["column_name"] == old_fk["_c"]) & (fk["value"] == old_fk["_v"]),
            "left_anti",
        )
    return pk.select(
        "table_name", F.lit("primary_key").alias("rule"), F.col("key_value").alias("value"), "rows"
    ).unionByName(
        fk.select("table_name", F.concat(F.lit("foreign_key:"), F.col("column_name")).alias("rule"), "value", "rows")
    )


def publish(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    warehouse: str,
    baseline: Mapping[str, DataFrame] | None = None,
    extra: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write a table set to ``warehouse``, a new location, check it there and mark it as complete.

    Each table is written once, the eight at a time. Key violations beyond those of ``baseline`` are
    all kept in the table ``violations`` beside them; if there are any, the load gets no mark and
    :class:`LoadError` is raised. :func:`loaded_tables` reads marked loads only, so neither a refused
    load nor one that stopped half way is taken for a warehouse. ``extra`` tables (such as the
    quarantine) are written along with the eight.
    """
    # An existing table at the location is an error, never overwritten.
    write_tables({**{n: tables[n] for n in TABLE_ORDER}, **(extra or {})}, warehouse, mode="error")
    found = introduced_violations(read_tables(spark, warehouse), baseline)
    found.write.parquet(table_path(warehouse, "violations"))
    violations = spark.read.schema(found.schema).parquet(table_path(warehouse, "violations"))
    examples = violations.limit(20).collect()
    if examples:
        raise LoadError(f"key violations, load not completed; all are in {table_path(warehouse, 'violations')}: {[r.asDict() for r in examples]}")
    mark = spark.createDataFrame([(n,) for n in TABLE_ORDER], MARK_SCHEMA)
    mark.coalesce(1).write.parquet(table_path(warehouse, MARK))


def loaded_tables(spark: SparkSession, warehouse: str, names: Iterable[str] = TABLE_ORDER) -> dict[str, DataFrame]:
    """Tables of a load that was published whole; raises :class:`LoadError` if it wasn't."""
    try:
        complete = not spark.read.schema(MARK_SCHEMA).parquet(table_path(warehouse, MARK)).isEmpty()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        complete = False
    if not complete:
        raise LoadError(f"no completed load at {warehouse}")
    return read_tables(spark, warehouse, names)


def first_load(spark: SparkSession, feed_path: str, warehouse: str, fmt: str = "parquet") -> DataFrame:
    """Load the feed at ``feed_path`` into an empty warehouse at ``warehouse``.

    Lines breaking a length rule are quarantined (written to ``quarantine``) and take no
    further part. Returns the published report table.
    """
    return first_load_lines(spark, read_feed(spark, feed_path, fmt), warehouse)


def first_load_lines(spark: SparkSession, feed: DataFrame, warehouse: str) -> DataFrame:
    """:func:`first_load` of already read feed lines."""
    tables, survivors = first_load_tables(kept_lines(feed))
    try:
        publish(spark, tables, warehouse, extra={"quarantine": quarantined_lines(feed)})
    finally:
        survivors.unpersist()
    return loaded_tables(spark, warehouse)["report"]


def incremental_load(
    spark: SparkSession,
    feed: DataFrame,
    previous: Mapping[str, DataFrame],
    warehouse: str,
    after_extract: int,
) -> DataFrame:
    """Merge the feed's extracts newer than ``after_extract`` into ``previous``; write all
    eight merged tables to ``warehouse`` (a new location) and return the merged report table.

    Running it again on its own output with the same extracts changes nothing.
    """
    new = feed.where(F.col("extract_no") > after_extract)
    # A source repeating a key would leave that key twice in the merged table; the
    # validation rejects it, so the sources need no separate uniqueness pass here.
    tables, survivors = merged_tables(previous, kept_lines(new), check=False)
    try:
        publish(spark, tables, warehouse, baseline=previous, extra={"quarantine": quarantined_lines(new)})
    finally:
        survivors.unpersist()
    return loaded_tables(spark, warehouse)["report"]


def load_pipeline(
    spark: SparkSession, feed: DataFrame, first_extracts: int, warehouse_root: str
) -> DataFrame:
    """The whole job twice over: a first load of extracts up to ``first_extracts``, then the
    later extracts merged into it. Each load writes its own complete table set
    (``<root>/first`` and ``<root>/merged``); returns the merged report table.
    """
    root = warehouse_root.rstrip("/")
    first_load_lines(spark, feed.where(F.col("extract_no") <= first_extracts), f"{root}/first")
    previous = loaded_tables(spark, f"{root}/first")
    return incremental_load(spark, feed, previous, f"{root}/merged", first_extracts)


def merge_all(previous: Mapping[str, DataFrame], feed: DataFrame, after_extract: int) -> dict[str, DataFrame]:
    """All eight tables of ``previous`` with the quarantine-free lines of later extracts merged in."""
    tables, _ = merged_tables(previous, kept_lines(feed.where(F.col("extract_no") > after_extract)))
    return tables
