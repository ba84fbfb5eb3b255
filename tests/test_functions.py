"""Edge cases of the cleansing expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blotter.functions.columns import (
    full_timestamp,
    military_hour_minute,
    normalize_address,
    occurrence_timestamp,
    parse_day,
    text_length,
)
from blotter.functions.sketches import distinct_estimate


def test_full_timestamp_ignores_the_time_zone(spark):
    texts = ["03/08/2020 02:30:00 AM", "03/08/2020 12:05:09 PM", "03/08/2020 12:00:00 AM", "02/30/2021 01:00:00 AM", "N/A", None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(full_timestamp("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2020-03-08 02:30:00", "2020-03-08 12:05:09", "2020-03-08 00:00:00", None, None, None]


def test_empty_strings_count_as_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "t string")
    assert df.agg(distinct_estimate("t", df.schema["t"].dataType)).first()[0] == 3.0


def test_military_time(spark):
    times = [2130, 845, 130, 5, 0, None, 2400, 1260, -1, 2359, 60, 99]
    df = spark.createDataFrame([(t,) for t in times], "t int")
    h, m = military_hour_minute("t")
    got = [(r[0], r[1], r[2]) for r in df.select("t", h, m).collect()]
    expected = {2130: (21, 30), 845: (8, 45), 130: (1, 30), 5: (0, 5), 0: (0, 0), None: (0, 0),
                2400: (0, 0), 1260: (0, 0), -1: (0, 0), 2359: (23, 59), 60: (0, 0), 99: (0, 0)}
    assert {t: (a, b) for t, a, b in got} == expected


def test_all_minutes_of_a_day(spark):
    df = spark.range(0, 2400).select(F.col("id").cast("int").alias("t"))
    h, m = military_hour_minute("t")
    rows = df.select("t", h.alias("h"), m.alias("m")).collect()
    for r in rows:
        hh, mm = divmod(r.t, 100)
        if mm < 60:
            assert (r.h, r.m) == (hh, mm)
        else:
            assert (r.h, r.m) == (0, 0)


def test_day_parsing_is_strict(spark):
    texts = ["02/29/2020 12:00:00 AM", "02/30/2020", "1/5/2020", None, "13/45/2020", "N/A", "2021-03-07", "12/31/1999X"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.d for r in df.select("s", parse_day("s").alias("d")).collect()}
    assert got == {
        "02/29/2020 12:00:00 AM": dt.date(2020, 2, 29),
        "02/30/2020": None,
        "1/5/2020": None,
        None: None,
        "13/45/2020": None,
        "N/A": None,
        "2021-03-07": None,
        "12/31/1999X": dt.date(1999, 12, 31),
    }


def test_address_rule(spark):
    # Made-up addresses for the test.
    raw = ["100   OAK PLACE", "MARKETPLACE DR", "Elm Place", "HILL AV  ", "\t1 MAIN\x0b\x0cST\r\n", None, "ÉCOLE  PLACE"]
    df = spark.createDataFrame([(x,) for x in raw], "s string")
    got = [r.n for r in df.select(normalize_address("s").alias("n")).collect()]
    assert got == ["100 OAK PL", "MARKETPL DR", "Elm Place", "HILL AV ", " 1 MAIN ST ", None, "ÉCOLE PL"]
    twice = df.select(normalize_address(normalize_address("s")).alias("n")).collect()
    assert [r.n for r in twice] == got


def test_text_length_ignores_trailing_spaces_only(spark):
    df = spark.createDataFrame([("ab  ",), ("  ab",), ("é" * 3,), (None,)], "s string")
    assert [r[0] for r in df.select(text_length("s")).collect()] == [2, 4, 3, None]


def test_occurrence_timestamp_has_no_zone_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("03/08/2020", 230), ("13/45/2020", 100), ("03/08/2020", 2460)], "d string, t int")
        got = [r[0] for r in df.select(occurrence_timestamp(parse_day("d"), "t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2020, 3, 8, 2, 30), None, dt.datetime(2020, 3, 8, 0, 0)]
