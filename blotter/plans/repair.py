"""Repair a warehouse whose keys were never checked.

Of rows with one key, one stays; references to nothing are cleared; offences of unknown reports, and unknown offences, go.
Every row dropped and every reference cleared is recorded in the table ``repairs`` beside the repaired ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.load import publish
from blotter.schema import REFERENCES
from blotter.session import stored
from blotter.sources.warehouse import conform_columns, table_path


def _repair(table: str, action: str, key: Column, column: Column | None, value: Column, rows: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(action).alias("action"),
        key.cast("string").alias("key_value"),
        (F.lit(None) if column is None else column).cast("string").alias("column_name"),
        value.cast("string").alias("value"),
        rows.cast("long").alias("rows"),
    ]


def one_row_each(table: str, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The greatest row of each key, compared column by column with nulls least, and a record of the others.

    Rows without key are dropped. Equal rows are first counted, so that a row repeated very often is one row here.
    """
    others = [c for c in df.columns if c != key]
    row = F.struct(*others)
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    best = counted.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(row).alias("_best"))
    kept = best.select(F.col("_key").alias(key), F.col("_best.*")).select(df.columns)
    judged = counted.join(best, F.col(key) == F.col("_key"), "left")
    extra = F.col("_copies") - F.when(F.col("_key").isNotNull() & row.eqNullSafe(F.col("_best")), 1).otherwise(0)
    dropped = judged.withColumn("_extra", extra).where("_extra > 0")
    return kept, dropped.select(_repair(table, "dropped", F.col(key), None, F.to_json(F.struct(*df.columns)), F.col("_extra")))


def clear_references(table: str, df: DataFrame, parents: Mapping[str, DataFrame], key: str) -> tuple[DataFrame, DataFrame]:
    """``df`` with every reference to no row of its parent table set to null, and a record of them."""
    columns, cleared = df.columns, []
    for ref in (r for r in REFERENCES if r.child == table):
        known = parents[ref.parent].select(F.col(ref.key).alias("_parent")).where("_parent is not null").distinct()
        df = df.join(known, F.col(ref.column) == F.col("_parent"), "left")
        gone = F.when(F.col(ref.column).isNotNull() & F.col("_parent").isNull(), F.struct(F.lit(ref.column).alias("column"), F.col(ref.column).cast("string").alias("value")))
        df = df.withColumns({f"_cleared_{ref.column}": gone, ref.column: F.when(F.col("_parent").isNotNull(), F.col(ref.column))}).drop("_parent")
        cleared.append(F.col(f"_cleared_{ref.column}"))
    df = stored(df, "references")
    log = df.select(key, F.explode(F.filter(F.array(*cleared), lambda c: c.isNotNull())).alias("gone"))
    return df.select(columns), log.select(_repair(table, "cleared", F.col(key), F.col("gone.column"), F.col("gone.value"), F.lit(1)))


def repaired_tables(tables: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The eight tables with keys and references put right, and a record of all repairs.

    A premises code keeps its greatest text, a report the row that was reported last. Repairing the result changes nothing.
    """
    out = dict(tables)
    out["premisis"], texts = one_row_each("premisis", tables["premisis"], "premisis_id_pk")
    reports, versions = one_row_each("report", conform_columns("report", tables["report"]), "report_id_pk")
    out["report"], references = clear_references("report", reports, out, "report_id_pk")

    pairs = tables["crime_report"].groupBy("report_id_fk", "crime_id_fk").agg(F.count("*").alias("copies"))
    reports, crimes = out["report"].select(F.col("report_id_pk").alias("_report")), out["crime"].select(F.col("crime_id_pk").alias("_crime")).distinct()
    pairs = pairs.join(reports, F.col("report_id_fk") == F.col("_report"), "left").join(crimes, F.col("crime_id_fk") == F.col("_crime"), "left")
    known = F.col("_report").isNotNull() & F.col("_crime").isNotNull()
    pairs = stored(pairs.select("report_id_fk", "crime_id_fk", known.alias("known"), (F.col("copies") - known.cast("int")).alias("extra")), "pairs")
    out["crime_report"] = pairs.where("known").select("report_id_fk", "crime_id_fk")
    offences = pairs.where("extra > 0").select(_repair("crime_report", "dropped", F.col("report_id_fk"), None, F.to_json(F.struct("report_id_fk", "crime_id_fk")), F.col("extra")))
    return {n: conform_columns(n, df) for n, df in out.items()}, texts.union(versions).union(references).union(offences)


def repair_load(spark: SparkSession, previous: Mapping[str, DataFrame], warehouse: str) -> DataFrame:
    """Write the repaired tables of ``previous`` to ``warehouse``, a new location, unless any key is still wrong; returns its reports."""
    tables, repairs = repaired_tables(previous)
    publish(spark, tables, warehouse, extra={"repairs": repairs})
    return spark.read.parquet(table_path(warehouse, "report"))
