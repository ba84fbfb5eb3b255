"""Approximate queries stay within their stated error bounds against exact DuckDB answers."""

from __future__ import annotations

from blotter import jobs
from blotter.operators import sql_statements as op_sql
from blotter.schema import FEED_NAMES
from tests.conftest import data_dir, duck

SCALE = "sf0.01"


def test_feed_column_profile_within_five_percent(spark):
    got = {r.column_name: (r.non_null, r.distinct_estimate) for r in jobs.feed_column_profile(spark, data_dir(SCALE)).collect()}
    assert set(got) == set(FEED_NAMES)
    con = duck(SCALE)
    for c in FEED_NAMES:
        non_null, distinct = con.execute(f"SELECT count({c}), count(DISTINCT {c}) FROM incident_feed").fetchall()[0]
        assert got[c][0] == non_null, c
        assert abs(got[c][1] - distinct) <= 0.05 * distinct, c


def test_distinct_locations_within_five_percent(spark):
    got = {r.area_id_fk: (r.reports, r.distinct_locations) for r in jobs.distinct_locations_per_area_approx(spark, data_dir(SCALE)).collect()}
    exact = duck(SCALE).sql(
        f"SELECT area_id_fk, count(*), count(DISTINCT location_name) FROM {op_sql.REPORTS} r GROUP BY 1"
    ).fetchall()
    assert set(got) == {a for a, _, _ in exact}
    for area, reports, distinct in exact:
        assert got[area][0] == reports
        assert abs(got[area][1] - distinct) <= 0.05 * distinct


def test_delay_quantiles_within_one_percent_of_rank(spark):
    got = {r.area_id_fk: r for r in jobs.reporting_delay_quantiles(spark, data_dir(SCALE)).collect()}
    delays = duck(SCALE).sql(
        f"""SELECT area_id_fk, list(date_diff('day', CAST(date_occured AS DATE), date_reported) ORDER BY 1)
        FROM {op_sql.REPORTS} r WHERE date_reported IS NOT NULL AND date_occured IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert set(got) == {a for a, _ in delays}
    for area, values in delays:
        values = sorted(values)
        n = len(values)
        assert got[area].reports == n
        for q, v in ((0.5, got[area].p50_days), (0.9, got[area].p90_days)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (area, q)
