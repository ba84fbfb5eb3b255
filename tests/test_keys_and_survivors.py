"""Rank keys, extended keys and the surviving line per report."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from blotter.operators.keys import extend_keys, prefix_bucket, rank_keys, rank_surrogate_key
from blotter.operators.relational import sort_by_key
from blotter.operators.survivors import latest_line_per_report
from blotter.schema import FEED_SCHEMA


def _brute_rank(values):
    present = sorted({v for v in values if v is not None})
    order = ([None] if None in values else []) + present
    out, before = {}, 0
    for v in order:
        out[v] = before + 1
        before += values.count(v)
    return out


@pytest.mark.parametrize("buckets", [1, 3, 17])
def test_rank_keys_equal_rank_over_rows(spark, buckets):
    rng = random.Random(buckets)
    # Made-up names: repeats, nulls, a hot value, spaces and non-ASCII letters.
    pool = ["A", "B", "b", " A", "A ", "É", "Z", "", None, "10 MAIN", "9 MAIN"]
    values = [rng.choice(pool) for _ in range(300)] + ["HOT"] * 200
    df = spark.createDataFrame([(v,) for v in values], "name string")
    got = {r.name: (r.key, r.lines) for r in rank_keys(df, "name", "key", buckets=buckets).collect()}
    want = _brute_rank(values)
    assert {k: v[0] for k, v in got.items()} == want
    assert {k: v[1] for k, v in got.items()} == {v: values.count(v) for v in set(values)}
    lazy = {r.name: r.key for r in rank_keys(df, "name", "key", bucket_by=prefix_bucket("name")).collect()}
    assert lazy == want
    window = df.select("name", F.rank().over(Window.orderBy(F.col("name").asc_nulls_first())).alias("r")).distinct()
    assert {r.name: r.r for r in window.collect()} == want


def test_rank_surrogate_key_example(spark):
    df = spark.createDataFrame([(None,), ("A",), ("A",), ("B",)], "name string")
    got = sorted((r.name or "", r.k) for r in rank_surrogate_key(df, "name", "k").collect())
    assert got == [("", 1), ("A", 2), ("A", 2), ("B", 4)]


def test_extend_keys_reuses_and_appends(spark):
    existing = spark.createDataFrame([(2, "A"), (4, "B")], "location_id_pk long, location_name string")
    rows = spark.createDataFrame([("0 ST",), ("B",), ("0 ST",), ("C",), (None,)], "location_name string")
    got = {r.location_name: r.location_id_pk for r in extend_keys(existing, rows, "location_name", "location_id_pk").collect()}
    assert got == {"0 ST": 5, "C": 7}


def _line(**values):
    row = {f.name: None for f in FEED_SCHEMA.fields}
    row.update(values)
    return tuple(row[f.name] for f in FEED_SCHEMA.fields)


def test_survivor_order(spark):
    lines = [
        _line(dr_no=7, date_rptd="01/01/2020 12:00:00 AM", crm_cd=110, extract_no=1, status="OP"),
        _line(dr_no=7, date_rptd="01/02/2020 12:00:00 AM", crm_cd=110, extract_no=1, status="AR"),
        _line(dr_no=8, date_rptd=None, crm_cd=900, extract_no=2, status="X1"),
        _line(dr_no=8, date_rptd="01/01/2020 12:00:00 AM", crm_cd=100, extract_no=2, status="X2"),
        _line(dr_no=8, date_rptd="05/05/2020 12:00:00 AM", crm_cd=100, extract_no=1, status="X3"),
        _line(dr_no=9, crm_cd=100, extract_no=1, area_name=None, status="N"),
        _line(dr_no=9, crm_cd=100, extract_no=1, area_name="a", status="N"),
        _line(dr_no=None, crm_cd=100, extract_no=9, status="gone"),
    ]
    lines += [_line(dr_no=10, crm_cd=5, extract_no=3, status="same")] * 50
    df = spark.createDataFrame(lines, FEED_SCHEMA)
    got = {r.dr_no: r for r in latest_line_per_report(df).collect()}
    assert set(got) == {7, 8, 9, 10}
    assert got[7].status == "AR"
    assert got[8].status == "X2"
    assert got[9].area_name == "a"
    assert got[10].status == "same"


def test_sorted_rows_stay_in_key_order(spark):
    table = spark.createDataFrame([(i * 37 % 101, str(i)) for i in range(101)], "k int, v string").repartition(5)
    assert [r["k"] for r in sort_by_key(table, "k").collect()] == list(range(101))
