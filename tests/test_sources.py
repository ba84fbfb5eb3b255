"""CSV round trips, balanced writes, staging tables and truncation."""

from __future__ import annotations

import glob
import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.schema import FEED_SCHEMA
from blotter.sources.feed import read_feed_csv, write_feed_csv


def _line(**values):
    row = {f.name: None for f in FEED_SCHEMA.fields}
    row.update(values)
    return tuple(row[f.name] for f in FEED_SCHEMA.fields)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up lines with awkward text: padding, tabs, quotes, commas, a line break,
    # non-ASCII letters, an empty string next to a null, and long values.
    lines = [
        _line(dr_no=1, location="  100  OAK PLACE  ", area_name="Río, \"Norte\"", extract_no=1, lat=34.05, lon=-118.25),
        _line(dr_no=None, location="\tTAB\tST\t", mocodes="0416 1822", extract_no=1, lat=0.0, lon=0.0),
        _line(dr_no=2**40, location="a\nb", cross_street="", weapon_desc="x" * 300, time_occ=845, extract_no=2, lat=1e-7, lon=-0.0),
        _line(dr_no=3, location=None, premis_desc="ÉCOLE ", vict_age=-2, extract_no=2, lat=33.1, lon=-118.0),
    ]
    feed = spark.createDataFrame(lines, FEED_SCHEMA)
    root = os.path.join(_scratch(), "csv")
    write_feed_csv(feed, root)
    assert {"extract_no=1", "extract_no=2"} <= set(os.listdir(root))
    back = read_feed_csv(spark, root, multi_line=True)
    assert back.schema == FEED_SCHEMA
    assert feed.exceptAll(back).count() == 0 and back.exceptAll(feed).count() == 0


def test_csv_header_must_match(spark):
    root = os.path.join(_scratch(), "bad", "extract_no=1")
    os.makedirs(root)
    with open(os.path.join(root, "part.csv"), "w") as f:
        f.write("DATE OCC,DR_NO\n01/01/2020,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_feed_csv(spark, os.path.dirname(root)).collect()


def test_one_large_csv_file_is_split_over_tasks(spark):
    lines = [_line(dr_no=i, location=f"  {i} \"OAK\", ST ", extract_no=1, lat=0.0, lon=0.0) for i in range(3000)]
    feed = spark.createDataFrame(lines, FEED_SCHEMA).coalesce(1)
    root = os.path.join(_scratch(), "csv")
    write_feed_csv(feed, root)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        back = read_feed_csv(spark, root)
        assert back.select(F.spark_partition_id()).distinct().count() > 3
        assert back.count() == 3000 and feed.exceptAll(back).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_undeclared_line_breaks_fail_the_read(spark):
    feed = spark.createDataFrame([_line(dr_no=1, location="a\nb", extract_no=1, lat=0.0, lon=0.0)], FEED_SCHEMA)
    root = os.path.join(_scratch(), "csv")
    write_feed_csv(feed, root)
    with pytest.raises(Exception, match="(?i)malformed"):
        read_feed_csv(spark, root).collect()
