"""The clearance model on planted data, and the shape of the main plans."""

from __future__ import annotations

import random

from blotter import jobs
from blotter.operators import cleanse, normalize
from blotter.operators.model import report_histories, score_open_reports, train_clearance_model
from blotter.operators.survivors import latest_line_per_report
from blotter.plans.load import first_load_tables
from blotter.schema import CODE_TABLES
from tests.conftest import data_dir


def test_model_learns_a_planted_signal(spark):
    rng = random.Random(5)
    rows = []
    # Made-up report histories: area 3 with a weapon is nearly always later arrested.
    for i in range(3000):
        area = str(rng.randint(1, 6))
        armed = rng.random() < 0.5
        label = 1.0 if (area == "3" and armed and rng.random() < 0.9) or rng.random() < 0.03 else 0.0
        rows.append((i, area, "110", "101", "M", "H", "OP", "12", "30", str(armed).lower(), 1.0, label, False, i % 4 == 0))
    schema = (
        "report_id_pk long, area string, crime string, premises string, sex string, descent string, status string, "
        "hour string, age_band string, armed string, delay_days double, label double, first_arrest boolean, open_now boolean"
    )
    histories = spark.createDataFrame(rows, schema)
    model = train_clearance_model(histories)
    assert model.holdout_auc > 0.85
    assert model.train_rows + model.holdout_rows == 2250  # open reports are in neither
    scored = score_open_reports(model, histories)
    assert scored.count() == 750
    assert scored.where("arrest_probability < 0 or arrest_probability > 1").count() == 0


def test_histories_label_later_arrests(spark):
    histories = report_histories(jobs.read_feed(spark, data_dir("sf0.001")))
    assert histories.groupBy("report_id_pk").count().where("count > 1").count() == 0
    assert histories.where("label not in (0, 1)").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_main_plans_stay_in_the_jvm_and_pre_aggregate(spark):
    feed = jobs.read_feed(spark, data_dir("sf0.001"))
    tables, survivors = first_load_tables(cleanse.kept_lines(feed))
    try:
        for name, df in tables.items():
            plan = _plan(df)
            assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    finally:
        survivors.unpersist()
    survivor_plan = latest_line_per_report(feed)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in survivor_plan


def test_feed_scan_is_pruned(spark):
    df = jobs.coordinate_quality(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<area:int,lat:double,lon:double>" in scan


def test_code_tables_sort_distinct_texts_only(spark):
    """A greatest text is found by sorting; lines are to be counted into distinct pairs before that."""
    rows = [(k % 3, f"text {k % 2}" if k % 3 else None) for k in range(60)] + [(None, "no code")]
    lines = spark.createDataFrame(rows, "area int, area_name string")
    codes = normalize.resolved_codes(lines, CODE_TABLES["area"])
    assert {tuple(r) for r in codes.collect()} == {(0, None), (1, "text 1"), (2, "text 1")}
    plan = codes._jdf.queryExecution().sparkPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert "HashAggregate" in aggregates[-1] and "SortAggregate" in aggregates[0]
