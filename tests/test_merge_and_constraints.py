"""Merges, key checks, type limits and cascades on small tables."""

from __future__ import annotations

import pytest
from blotter.operators.merge import MergeError, insert_missing, upsert
from blotter.schema import REPORT_SCHEMA


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_overwrites_with_nulls_and_keeps_target_only(spark):
    target = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y2"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "z")], "k int, v string")
    merged = upsert(target, source, ["k"])
    assert _rows(merged) == sorted([(1, "x"), (2, None), (3, "z"), (None, "n")], key=repr)
    assert _rows(upsert(merged, source, ["k"])) == _rows(merged)


def test_upsert_refuses_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "x")], "k int, v string")
    source = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(MergeError):
        upsert(target, source, ["k"])


def test_insert_missing_matches_on_report_alone(spark):
    target = spark.createDataFrame([(1, 110)], "r int, c int")
    source = spark.createDataFrame([(1, 120), (2, 110), (2, 120)], "r int, c int")
    assert _rows(insert_missing(target, source, ["r"])) == [(1, 110), (2, 110), (2, 120)]
    assert _rows(insert_missing(target, source, ["r", "c"])) == [(1, 110), (1, 120), (2, 110), (2, 120)]


def _tables(spark):
    area = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2")], "area_id_pk int, area_name string")
    weapon = spark.createDataFrame([(400, "w"), (401, "v")], "weapon_id_pk int, weapon string")
    report = spark.createDataFrame(
        [
            (10, None, None, 1, "M", "X", 1, None, 400, None, "AA", 0.0, 0.0),
            (11, None, None, 1, "F", "X", 9, None, None, None, "ABC", 0.0, 0.0),
            (12, None, None, 1, "F", "X", None, None, 401, None, "OP", 0.0, 0.0),
            (12, None, None, 1, "F", "X", 1, None, 400, None, "OP", 0.0, 0.0),
        ],
        REPORT_SCHEMA,
    )
    bridge = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (99, 1)], "report_id_fk long, crime_id_fk int")
    return {"area": area, "weapon": weapon, "report": report, "crime_report": bridge}
