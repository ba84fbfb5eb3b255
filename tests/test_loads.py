"""Whole loads over the small test tables: validation, staging clean-up and reruns."""

from __future__ import annotations

import os
import tempfile

import pytest

from blotter import jobs
from blotter.operators.cleanse import kept_lines
from blotter.plans import load
from blotter.schema import TABLE_ORDER, TABLE_SCHEMAS
from tests.conftest import data_dir, rows_of_spark


def test_broken_keys_are_recorded_and_never_read_as_a_load(spark):
    tables = {n: spark.createDataFrame([], TABLE_SCHEMAS[n]) for n in TABLE_ORDER}
    tables["area"] = spark.createDataFrame([(i // 2, "a") for i in range(60)], TABLE_SCHEMAS["area"])
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "wh")
    with pytest.raises(load.LoadError):
        load.publish(spark, tables, root)
    assert spark.read.parquet(f"{root}/violations").count() == 30
    with pytest.raises(load.LoadError):
        load.loaded_tables(spark, root)


def test_merged_tables_follow_their_rules(spark):
    """Every table after a merge has the rows that the earlier load and the newer lines call for."""
    folder = data_dir("sf0.001")
    previous, feed = jobs.read_snapshot(spark, folder), jobs.read_feed(spark, folder)
    merged = load.merge_all(previous, feed, 30)
    new = kept_lines(feed.where("extract_no > 30")).where("dr_no is not null")
    reports = {r[0] for r in new.select("dr_no").distinct().collect()}
    before = [r[0] for r in previous["report"].select("report_id_pk").collect()]
    after = [r[0] for r in merged["report"].select("report_id_pk").collect()]
    assert sorted(after) == sorted([r for r in before if r not in reports] + list(reports))
    bridged = rows_of_spark(previous["crime_report"])
    assert not bridged - rows_of_spark(merged["crime_report"])
    had = {r[0] for r in bridged}
    assert {r[0] for r in (rows_of_spark(merged["crime_report"]) - bridged)} <= reports - had
    assert not rows_of_spark(previous["location"]) - rows_of_spark(merged["location"])
    counts = {r["table_name"]: r["rows"] for r in jobs.merge_all(spark, folder).collect()}
    assert counts == {n: merged[n].count() for n in TABLE_ORDER}
