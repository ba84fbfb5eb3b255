"""Near repeats, similar cases and forecasts on rows built for the tests, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from blotter.operators import similar_cases
from blotter.operators.forecast import forecast_errors, monthly_forecast
from blotter.operators.near_repeats import near_repeats
from blotter.operators.similar_cases import similar_solved_cases

START = dt.datetime(2023, 1, 1)


def test_near_repeats_on_borders_ties_and_a_busy_address(spark):
    r = random.Random(5)
    rows = []
    for i in range(400):
        busy = i % 3 == 0
        y, x = (0, 0) if busy else (r.choice([-81, -41, -40, -1, 0, 1, 39, 40, 41, 80]), r.choice([-41, -40, 0, 40, 41]))
        hours = r.choice([0, 1, 24 * 28, 24 * 28 + 1, 24 * 28 - 1, 24 * 56, r.randrange(3000)])
        rows.append((i, r.choice([1, 1, 2]), START + dt.timedelta(hours=hours), (340000 + y) / 10000, (x - 1180000) / 10000))
    want = {}
    for i, crime, at, y, x in rows:
        near = [b[2] for b in rows if b[1] == crime and dt.timedelta(0) < at - b[2] <= dt.timedelta(days=28) and abs(round(b[3] * 10000) - round(y * 10000)) <= 40 and abs(round(b[4] * 10000) - round(x * 10000)) <= 40]
        if near:
            want[i] = (i, crime, len(near), max(near))
    left_out = [(900, 1, None, 34.0, -118.0), (901, 1, START, None, -118.0), (902, 1, START, 0.0, 0.0), (903, 1, START + dt.timedelta(1), 0.0, 0.0), (904, None, START, 34.0, -118.0)]
    reports = spark.createDataFrame(rows + left_out, "report_id_pk long, crm_cd int, date_occured timestamp_ntz, latitude double, longitude double")
    assert {x[0]: tuple(x) for x in near_repeats(reports).collect()} == want
    assert near_repeats(reports.where("false")).collect() == []


def test_pairs_of_near_reports_do_not_leave_their_task(spark):
    reports = spark.range(3000).selectExpr(
        "id as report_id_pk", "1 as crm_cd", "timestamp_ntz '2023-01-01 00:00:00' + make_dt_interval(0, 0, id) as date_occured", "34.0 + id % 50 / 10000 as latitude", "-118D as longitude"
    )
    found = near_repeats(reports)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("MapInArrow") and "Join" not in plan and "Window" not in plan
    assert found.count() == 2999


def test_similar_cases_equal_brute_force(spark, monkeypatch):
    r = random.Random(2)
    codes = [f"{i:04d}" for i in range(14)]
    rows = []
    for i in range(500):
        own = r.sample(codes[: r.choice([3, 14])], r.randrange(1, 4)) + (["0000"] if r.random() < 0.5 else [])
        text = r.choice([" ", "\t", "  "]).join(own) + r.choice(["", " ", " " + own[0]])
        rows.append((i, r.choice([1, 1, 1, 2]), r.choice([5, 6]), r.choice(["OP", "AR", "op", None]), text))
    rows += [(600, 1, 5, "OP", None), (601, 1, 5, "OP", " \t "), (602, 1, 5, "OP", "9999"), (603, None, 5, "OP", "0000"), (None, 1, 5, "AR", "0000")]
    want = set()
    for i, area, crime, status, text in rows:
        mine = set((text or "").split())
        found = []
        for j, a, c, s, other in rows:
            theirs = set((other or "").split())
            if status == "OP" and s == "AR" and j is not None and (a, c) == (area, crime) and mine & theirs:
                found.append((-len(mine & theirs) / len(mine | theirs), j, len(mine & theirs)))
        want |= {(i, n, j, shared, -s) for n, (s, j, shared) in enumerate(sorted(found)[:3], 1)}
    lines = spark.createDataFrame(rows, "dr_no long, area int, crm_cd int, status string, mocodes string")
    assert {tuple(x) for x in similar_solved_cases(lines).collect()} == want
    # The same if an area and offence has more reports than one task takes, or a task more pairs than it looks at together.
    monkeypatch.setattr(similar_cases, "BLOCK", 20)
    assert {tuple(x) for x in similar_solved_cases(lines).collect()} == want
    monkeypatch.setattr(similar_cases, "_PAIRS", 50)
    table = pa.table({"dr_no": range(300), "codes": [" ".join(sorted(r.sample(codes, 3))) for _ in range(300)]})
    small = similar_cases.likest(table, table, 3)
    monkeypatch.undo()
    assert small.num_rows == 900 and small.equals(similar_cases.likest(table, table, 3))


def test_pairs_of_similar_cases_do_not_leave_their_task(spark):
    lines = spark.range(3000).selectExpr("id as dr_no", "1 as area", "5 as crm_cd", "if(id % 2 = 0, 'OP', 'AR') as status", "concat('0001 ', id) as mocodes")
    plan = similar_solved_cases(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "Window" not in plan.split("FlatMapCoGroupsInArrow")[0]


def test_forecast_ignores_later_reports_and_beats_repeating_the_year(spark):
    r = random.Random(9)
    days = [(area, dt.date(2020, 1, 1) + dt.timedelta(days=r.randrange(5 * 366 - 3))) for area in (1, 2, 3) for _ in range(900 * area)]
    reports = spark.createDataFrame([*days, (4, dt.date(2024, 3, 1)), (5, dt.date(2023, 12, 31)), (1, None)], "area_id_fk int, date_reported date").cache()
    first = dt.date(2024, 1, 1)
    ahead = monthly_forecast(reports, first)
    rows = {(x["area_id_fk"], x["rpt_month"]): x for x in ahead.collect()}
    assert sorted(rows) == [(area, dt.date(2024, m, 1)) for area in (1, 2, 3, 5) for m in range(1, 13)]
    came = Counter((area, day.replace(day=1)) for area, day in days)
    assert all(x["reports"] == came[key] and x["forecast"] >= 0 for key, x in rows.items())
    errors = forecast_errors(ahead, reports).first()
    assert errors["forecast_error"] < errors["repeating_error"]
    earlier = monthly_forecast(reports.where(F.col("date_reported") < first), first).collect()
    assert {(x["area_id_fk"], x["rpt_month"]): x["forecast"] for x in earlier} == {key: x["forecast"] for key, x in rows.items()}
