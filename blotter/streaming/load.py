"""The warehouse maintained from the feed stream, one extract per micro-batch.

Each extract is merged exactly as an incremental load merges newer extracts (quarantine,
code upserts, new address keys after the largest one, report upserts, insert-only
bridge), but only what it changes is written: its rows of each table go to
``<warehouse>/<table>/extract_no=N``. Of a code or report the newest extract's row
counts; of a report's offences, those of the first extract that has any. So writing an
extract costs in proportion to the extract, however large the warehouse is; of earlier
rows only the locations are read, to tell new addresses from known ones.

An extract counts once it is marked under ``_applied``. A replayed micro-batch writes its
own folders again, so a restarted run ends with exactly the tables of an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.cleanse import cleanse_columns, kept_lines, quarantined_lines
from blotter.operators.keys import extend_keys, prefix_bucket
from blotter.operators.normalize import attach_location_key, bridge_crime_report, code_table, report_rows, resolve_code_conflicts
from blotter.operators.survivors import latest_line_per_report
from blotter.schema import CODE_TABLES, PRIMARY_KEYS, TABLE_ORDER, TABLE_SCHEMAS
from blotter.session import stored
from blotter.sources.warehouse import conform_columns, run_jobs, table_path
from blotter.streaming.bridge import first_pairs
from blotter.streaming.extracts import read_state, run_available


def newest_rows(changes: DataFrame, key: str) -> DataFrame:
    """Of each ``key`` the row of its newest extract; reduced per task before the shuffle."""
    columns = [c for c in changes.columns if c != "extract_no"]
    newest = changes.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*columns), "extract_no").alias("_row"))
    return newest.select("_row.*")


class StreamedWarehouse:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._done: set[int] | None = None

    def applied(self) -> list[int]:
        """Extracts applied so far, from their durable marks."""
        marks = read_state(self.spark, f"{self.location}/_applied", "extract_no int")
        return [] if marks is None else sorted(r[0] for r in marks.select("extract_no").distinct().collect())

    def changes(self, name: str, extracts: list[int]) -> DataFrame:
        """What ``extracts`` wrote to table ``name``, with ``extract_no``; other extracts' folders aren't read."""
        schema = T.StructType([*TABLE_SCHEMAS[name].fields, T.StructField("extract_no", T.IntegerType())])
        if not extracts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(table_path(self.location, name)).where(F.col("extract_no").isin(extracts))

    def tables(self) -> dict[str, DataFrame]:
        """The eight tables after the last applied extract."""
        done = self.applied()
        out = {n: newest_rows(self.changes(n, done), PRIMARY_KEYS[n][0]) for n in [*CODE_TABLES, "report"]}
        out["location"] = self.changes("location", done).drop("extract_no")
        out["crime_report"] = first_pairs(self.changes("crime_report", done))
        return {n: conform_columns(n, out[n]) for n in TABLE_ORDER}

    def write(self, tables: Mapping[str, DataFrame], extract_no: int) -> None:
        """Write rows of an extract, the tables at the same time."""
        paths = {n: f"{table_path(self.location, n)}/extract_no={extract_no}" for n in tables}
        run_jobs([lambda n=n: tables[n].write.mode("overwrite").parquet(paths[n]) for n in tables])

    def written(self, name: str, extract_no: int) -> DataFrame:
        """What one extract wrote to table ``name``, from its own folder."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{table_path(self.location, name)}/extract_no={extract_no}")

    def apply(self, lines: DataFrame, extract_no: int) -> None:
        """Write what the extract adds to each table or changes in it."""
        # The marks are read once; after that, an extract is only applied when the one before it is marked.
        self._done = set(self.applied()) if self._done is None else self._done
        earlier = self.changes("location", sorted(n for n in self._done if n < extract_no)).drop("extract_no")
        kept = kept_lines(lines)

        def add_locations() -> DataFrame:
            """Write the new addresses; returns the known ones that the extract names."""
            names = kept.select(cleanse_columns()["location_name"].alias("location_name"))
            # The extract's few names are what gets broadcast or shuffled, not all known ones.
            known = stored(earlier.join(names.distinct(), "location_name", "left_semi"), "known")
            # New keys follow the largest one given so far, whether or not this extract names its address.
            largest = earlier.agg(F.max("location_id_pk").alias("location_id_pk")).withColumn("location_name", F.lit(None).cast("string"))
            fresh = extend_keys(known.unionByName(largest), names, "location_name", "location_id_pk", bucket_by=prefix_bucket("location_name"))
            self.write({"location": conform_columns("location", fresh)}, extract_no)
            return known

        def add_codes(survivors: DataFrame) -> None:
            """Write the code tables, and the offences of the reports."""
            codes = stored(resolve_code_conflicts(kept), "codes")
            rows = {n: code_table(codes, t) for n, t in CODE_TABLES.items()}
            # The extract's offence codes are those of its lines.
            rows["crime_report"] = bridge_crime_report(survivors, rows["crime"].select(F.col("crime_id_pk").alias("crm_cd")))
            self.write({n: conform_columns(n, df) for n, df in rows.items()}, extract_no)

        survivors = stored(latest_line_per_report(kept), "survivors")
        known, *_ = run_jobs(
            [add_locations, lambda: add_codes(survivors), lambda: self.write({"quarantine": quarantined_lines(lines)}, extract_no)]
        )
        report = attach_location_key(report_rows(survivors), known.unionByName(self.written("location", extract_no)))
        self.write({"report": conform_columns("report", report)}, extract_no)
        self._done.add(extract_no)


def streaming_load(spark: SparkSession, extracts_root: str, warehouse: str) -> dict[str, DataFrame]:
    """Apply every extract available under ``extracts_root``; return the latest eight tables."""
    wh = StreamedWarehouse(spark, warehouse)
    run_available(spark, extracts_root, wh.apply, warehouse)
    return wh.tables()
