"""Reports that follow an earlier one of the same offence nearby.

The plane is cut into tiles and time into periods. A report goes to its own tile and period, and to those next to it only
if it may be near a report there. So each tile is complete, and no pair of reports leaves its task. In a tile, reports of one
place are a spot, kept in order of time: how many of them are recent is the distance between two positions. So a busy
address costs in proportion to its reports.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import ship_package, stored

# Coordinates are compared in whole units, so many to a degree.
UNITS = 10_000
DISTANCE = 40
DAYS = 28
# A tile is so many distances wide and high, a period so many times as long as an earlier report counts.
TILE, PERIOD = 64, 4
# About so many reports are looked at in one task, and so many pairs of report and spot together.
REPORTS_PER_TASK = 500_000
_PAIRS = 2_000_000
_FOUND = "report_id_pk long, crime_code int, earlier_reports long, last_before timestamp_ntz"


def near_repeats(reports: DataFrame, distance: int = DISTANCE, days: int = DAYS) -> DataFrame:
    """Reports with near earlier ones: ``report_id_pk``, ``crime_code``, ``earlier_reports`` and ``last_before``.

    ``reports`` has report_id_pk, crm_cd, date_occured (to the second), latitude and longitude. Near is within ``distance``
    units in latitude and in longitude; earlier is by more than nothing and at most ``days`` times 24 hours. Reports without
    offence, time or place, (0, 0) included, take no part.
    """
    ship_package(reports.sparkSession)
    placed = "date_occured is not null and latitude is not null and longitude is not null and crm_cd is not null and not (latitude = 0 and longitude = 0)"
    span = days * 86400
    day = F.datediff(F.to_date("date_occured"), F.lit("1970-01-01").cast("date")).cast("long")
    events = reports.where(placed).select(
        "report_id_pk",
        F.col("crm_cd").alias("crime_code"),
        (day * 86400 + F.hour("date_occured") * 3600 + F.minute("date_occured") * 60 + F.floor(F.second("date_occured"))).alias("second"),
        F.round(F.col("latitude") * UNITS).cast("long").alias("y"),
        F.round(F.col("longitude") * UNITS).cast("long").alias("x"),
    )
    events = stored(events, "events")

    def reached(column: str, size: int, before: int, after: int):
        return F.explode(F.sequence(F.floor((F.col(column) - before) / size), F.floor((F.col(column) + after) / size)))

    dealt = events.withColumn("row", reached("y", TILE * distance, distance, distance))
    dealt = dealt.withColumn("column", reached("x", TILE * distance, distance, distance)).withColumn("period", reached("second", PERIOD * span, 0, span))
    tasks = events.count() // REPORTS_PER_TASK + 1
    tasks = max(tasks, events.sparkSession.sparkContext.defaultParallelism)
    return dealt.repartition(tasks, "crime_code", "row", "column", "period").mapInArrow(_in_tiles(distance, span), _FOUND)


def _in_tiles(distance: int, span: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if filled:
            table = pa.Table.from_batches(filled)
            yield from earlier_reports({c: table[c].to_numpy() for c in table.column_names}, distance, span).to_batches()

    return find


def earlier_reports(e: dict[str, np.ndarray], distance: int, span: int) -> pa.Table:
    """Counts for the reports that lie in their own tile and period, from whole tiles with what is near them."""
    order = np.lexsort([e[c] for c in ("period", "column", "row", "crime_code")])
    e = {c: v[order] for c, v in e.items()}
    new = np.zeros(len(order), bool)
    for c in ("crime_code", "row", "column", "period"):
        new[1:] |= e[c][1:] != e[c][:-1]
    # Cells as wide as the distance and as long as an earlier report counts, numbered so that those of a row are neighbours.
    row, column, slot = e["y"] // distance - e["row"] * TILE, e["x"] // distance - e["column"] * TILE, e["second"] // span - e["period"] * PERIOD
    own = (row >= 0) & (row < TILE) & (column >= 0) & (column < TILE) & (slot >= 0)
    side = TILE + 4
    cell = ((np.cumsum(new) * (PERIOD + 2) + slot + 1) * side + row + 2) * side + column + 2

    order = np.lexsort([e["second"], e["x"], e["y"], cell])
    cell, own, x, y, second = cell[order], own[order], e["x"][order], e["y"][order], e["second"][order]
    begins = np.flatnonzero(np.diff(cell, prepend=-1) | np.diff(x, prepend=0) | np.diff(y, prepend=0))
    spot_cell, spot_x, spot_y = cell[begins], x[begins], y[begins]
    spot = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(cell)))
    start = second.min() - span
    length = second.max() - start + 1
    times = spot * length + second - start

    mine = np.flatnonzero(own)
    counts, latest = np.zeros(len(mine), np.int64), np.full(len(mine), start)
    for back in (0, side * side):
        for step in (-side, 0, side):
            middle = cell[mine] - back + step
            first, last = np.searchsorted(spot_cell, middle - 1), np.searchsorted(spot_cell, middle + 1, "right")
            before = np.concatenate([[0], np.cumsum(last - first)])
            at = 0
            while at < len(mine):
                end = max(at + 1, int(np.searchsorted(before, before[at] + _PAIRS, "right")) - 1)
                size = last[at:end] - first[at:end]
                report = np.repeat(np.arange(at, end), size)
                other = np.arange(len(report)) + np.repeat(first[at:end] - before[at:end] + before[at], size)
                near = (np.abs(spot_x[other] - x[mine[report]]) <= distance) & (np.abs(spot_y[other] - y[mine[report]]) <= distance)
                report, other = report[near], other[near]
                now = other * length + second[mine[report]] - start
                until = np.searchsorted(times, now)
                n = until - np.searchsorted(times, now - span)
                report, until, n = report[n > 0], until[n > 0], n[n > 0]
                np.add.at(counts, report, n)
                np.maximum.at(latest, report, second[until - 1])
                at = end
    found = counts > 0
    rows = order[mine[found]]
    seen = pa.array(latest[found] * 1_000_000).cast(pa.timestamp("us"))
    return pa.table([pa.array(e["report_id_pk"][rows]), pa.array(e["crime_code"][rows]), pa.array(counts[found]), seen], names=[c.split()[0] for c in _FOUND.split(", ")])
