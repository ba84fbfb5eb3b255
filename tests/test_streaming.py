"""Streamed jobs over a small made-up feed, stopped and restarted part way."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter.plans import load
from blotter.operators.survivors import latest_line_per_report
from blotter.schema import FEED_SCHEMA, OFFENCE_SLOTS, TABLE_ORDER
from blotter.streaming.area_counts import AreaDayCounts, streaming_area_counts
from blotter.streaming.bridge import latest_slots, streaming_bridge
from blotter.streaming.extracts import AppliedExtracts
from blotter.streaming.load import StreamedWarehouse, streaming_load
from tests.conftest import rows_of_spark

# Made-up lines: (extract, report, reported day, area, address, offence slots).
LINES = [
    (1, 1, "03/01/2020", 1, "1 A ST", 110), (1, 2, "03/10/2020", 2, "2 B ST", 120),
    (2, 3, "01/15/2020", 1, "3 C ST", 110), (2, 4, "02/04/2020", 2, "1 A ST", 130),
    (2, 1, "04/20/2020", 1, "0 NEW ST", 120), (2, None, "04/21/2020", 1, "9 Z ST", 998),
    (3, 5, "03/16/2020", 3, "5 E ST", 110), (3, 6, "03/15/2020", 3, "6 F ST", 110),
    (3, 7, None, 3, None, 140), (3, 2, "04/01/2020", 2, "2 B ST", 110),
    (4, 8, "05/01/2020", 4, "1 A ST", 150), (4, 4, "05/02/2020", 2, "1 A ST", 110),
]


def _feed(spark):
    rows = []
    for extract, report, day, area, address, code in LINES:
        row = {f.name: None for f in FEED_SCHEMA.fields}
        row.update(dr_no=report, date_rptd=None if day is None else day + " 12:00:00 AM", date_occ=day, area=area,
                   location=address, crm_cd=code, crm_cd_1=code, crm_cd_2=110, extract_no=extract, lat=1.0, lon=1.0,
                   area_name=f"Area {area}", status="OP")
        rows.append(tuple(row[f.name] for f in FEED_SCHEMA.fields))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def _write_extracts(feed, root, numbers):
    for n in numbers:
        feed.where(F.col("extract_no") == n).drop("extract_no").coalesce(1).write.parquet(f"{root}/extract_no={n}")


def test_area_counts_watermark_and_restart(spark):
    feed = _feed(spark)
    whole = tempfile.mkdtemp(prefix="run-")
    _write_extracts(feed, f"{whole}/in", [1, 2, 3, 4])
    uninterrupted = streaming_area_counts(spark, f"{whole}/in", f"{whole}/state")

    part = tempfile.mkdtemp(prefix="run-")
    _write_extracts(feed, f"{part}/in", [1, 2])
    streaming_area_counts(spark, f"{part}/in", f"{part}/state")
    _write_extracts(feed, f"{part}/in", [3, 4])
    restarted = streaming_area_counts(spark, f"{part}/in", f"{part}/state")
    assert rows_of_spark(restarted) == rows_of_spark(uninterrupted)

    got = {(r.area, r.rpt_day): r.lines for r in uninterrupted.collect()}
    d = dt.date
    # Extract 2's watermark is 03/10 - 35 days = 02/04; extract 3's is 04/21 - 35 = 03/17.
    assert got == {
        (1, d(2020, 3, 1)): 1, (2, d(2020, 3, 10)): 1, (2, d(2020, 2, 4)): 1, (1, d(2020, 4, 20)): 1,
        (1, d(2020, 4, 21)): 1, (2, d(2020, 4, 1)): 1, (4, d(2020, 5, 1)): 1, (2, d(2020, 5, 2)): 1,
    }
    late = {r.dr_no for r in AreaDayCounts(spark, f"{whole}/state").late_lines().collect()}
    assert late == {3, 5, 6}


def test_streamed_load_restart_equals_uninterrupted_and_batch_merges(spark):
    feed = _feed(spark)
    whole = tempfile.mkdtemp(prefix="run-")
    _write_extracts(feed, f"{whole}/in", [1, 2, 3, 4])
    full = streaming_load(spark, f"{whole}/in", f"{whole}/wh")

    part = tempfile.mkdtemp(prefix="run-")
    _write_extracts(feed, f"{part}/in", [1, 2])
    streaming_load(spark, f"{part}/in", f"{part}/wh")
    _write_extracts(feed, f"{part}/in", [3, 4])
    restarted = streaming_load(spark, f"{part}/in", f"{part}/wh")
    for name in TABLE_ORDER:
        assert rows_of_spark(restarted[name]) == rows_of_spark(full[name])

    tables = {n: spark.createDataFrame([], full[n].schema) for n in TABLE_ORDER}
    for n in [1, 2, 3, 4]:
        tables, _ = load.merged_tables(tables, feed.where(F.col("extract_no") == n))
    for name in TABLE_ORDER:
        assert rows_of_spark(tables[name]) == rows_of_spark(full[name])
    keys = {r.location_name: r.location_id_pk for r in full["location"].collect()}
    assert keys == {"1 A ST": 1, "2 B ST": 2, "0 NEW ST": 3, "3 C ST": 4, "9 Z ST": 5, "5 E ST": 6, "6 F ST": 7}

    bridge_dir = tempfile.mkdtemp(prefix="run-")
    bridge = streaming_bridge(spark, f"{whole}/in", bridge_dir)
    assert rows_of_spark(bridge) == rows_of_spark(full["crime_report"])


def test_streamed_load_writes_only_what_an_extract_changes(spark):
    feed, root = _feed(spark), tempfile.mkdtemp(prefix="run-")
    _write_extracts(feed, f"{root}/in", [1, 2, 3, 4])
    before = {n: rows_of_spark(df) for n, df in streaming_load(spark, f"{root}/in", f"{root}/wh").items()}
    warehouse = StreamedWarehouse(spark, f"{root}/wh")
    written = {n: warehouse.changes(n, [4]).drop("extract_no") for n in TABLE_ORDER}
    assert {r.report_id_pk for r in written["report"].collect()} == {4, 8}
    assert [r.area_id_pk for r in written["area"].orderBy("area_id_pk").collect()] == [2, 4]
    # Both lines of extract 4 name an address that was known.
    assert written["location"].isEmpty()
    # An extract that stopped before its mark was written is not part of the tables.
    warehouse.apply(feed.where("extract_no = 2").withColumn("extract_no", F.lit(5)).withColumn("area", F.lit(77)), 5)
    assert {n: rows_of_spark(df) for n, df in warehouse.tables().items()} == before


def test_extracts_in_several_files_and_any_order_of_arrival(spark):
    feed = _feed(spark)
    one, many = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    _write_extracts(feed, f"{one}/in", [1, 2, 3])
    for n in [2, 1, 3]:
        lines = feed.where(F.col("extract_no") == n).drop("extract_no")
        lines.repartition(3, "dr_no").write.parquet(f"{many}/in/extract_no={n}")
    for run in (streaming_area_counts, streaming_bridge, lambda *args: streaming_load(*args)["report"]):
        state = tempfile.mkdtemp(prefix="run-")
        expected = rows_of_spark(run(spark, f"{one}/in", f"{state}/one"))
        assert rows_of_spark(run(spark, f"{many}/in", f"{state}/many")) == expected


def test_each_micro_batch_applies_one_extract_in_order(spark):
    root, batches = tempfile.mkdtemp(prefix="run-"), []
    _write_extracts(_feed(spark), f"{root}/in", [3, 1, 2])
    extracts = AppliedExtracts(spark, f"{root}/in", lambda lines, n: batches[-1].append(n), f"{root}/state")
    for number in range(4):
        batches.append([])
        extracts.run(None, number)
    assert batches == [[1], [2], [3], []]


def test_new_files_for_an_earlier_extract_are_refused(spark):
    feed, root = _feed(spark), tempfile.mkdtemp(prefix="run-")
    _write_extracts(feed, f"{root}/in", [2])
    before = rows_of_spark(streaming_area_counts(spark, f"{root}/in", f"{root}/state"))
    _write_extracts(feed, f"{root}/in", [1])
    with pytest.raises(Exception, match="extract 1 has new files, but extract 2 is already applied"):
        streaming_area_counts(spark, f"{root}/in", f"{root}/state")
    assert rows_of_spark(AreaDayCounts(spark, f"{root}/state").result()) == before


def test_latest_slots_are_those_of_the_surviving_lines(spark):
    # Made-up lines: (report, primary offence, second slot, third slot).
    lines = [
        (1, 110, 120, None), (2, 110, 120, None), (2, 110, 120, None), (3, 110, 120, None), (3, 120, None, 130),
        (4, 110, None, None), (4, 110, 140, None), (5, 150, None, 110), (5, 140, 120, 110), (None, 110, 120, 130),
    ]
    known = {"dr_no": 0, "crm_cd": 1, "crm_cd_1": 1, "crm_cd_2": 2, "crm_cd_3": 3}
    rows = [tuple(line[known[f.name]] if f.name in known else None for f in FEED_SCHEMA.fields) for line in lines]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    slots = latest_slots(feed)
    assert rows_of_spark(slots) == rows_of_spark(latest_line_per_report(feed).select("dr_no", *OFFENCE_SLOTS))
    got = {r[0]: tuple(r)[1:] for r in slots.collect()}
    assert got == {1: (110, 120, None, None), 2: (110, 120, None, None), 3: (120, None, 130, None), 4: (110, 140, None, None), 5: (150, None, 110, None)}
