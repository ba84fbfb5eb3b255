"""The surviving (newest) feed line per report.

A report is re-sent when amended, so every load keeps one line per report number: the
highest extract, then the latest reported day (null last), then the highest primary
offence, then the remaining columns in table order, each larger first and null last.
Lines still tied are identical.

The survivor is picked with ``max(struct(order..., line...))`` per key. That is an
aggregate, so each map task first reduces its own lines per key before the shuffle: a
report number repeated a million times moves as one row per task, where a
``row_number()`` window would sort all of its lines in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import parse_day
from blotter.schema import FEED_NAMES

_DAY = "_survivor_day"
_PICK = "_survivor"


def survivor_order(columns: Sequence[str]) -> list[str]:
    """Columns in the order that decides the survivor; ``columns`` are the line's columns."""
    leading = ["extract_no", _DAY, "crm_cd"]
    return leading + [c for c in columns if c not in ("extract_no", "crm_cd")]


def latest_lines(feed: DataFrame, keys: Sequence[str] = ("dr_no",)) -> DataFrame:
    """One line per distinct ``keys`` (null keys dropped), all feed columns unchanged."""
    keys = list(keys)
    columns = [c for c in feed.columns if c not in keys]
    lines = feed.where(F.col(keys[0]).isNotNull()) if keys else feed
    for k in keys[1:]:
        lines = lines.where(F.col(k).isNotNull())
    lines = lines.withColumn(_DAY, parse_day("date_rptd"))
    order = survivor_order(columns)
    picked = lines.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in order])).alias(_PICK))
    out = picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in columns])
    return out.select(*[c for c in feed.columns])


def latest_line_per_report(feed: DataFrame) -> DataFrame:
    """The surviving line of every non-null report number, with the raw feed columns."""
    return latest_lines(feed.select(*FEED_NAMES), ["dr_no"])


def latest_line_per_report_and_extract(feed: DataFrame) -> DataFrame:
    """The surviving line of every report number within each extract (its version there)."""
    return latest_lines(feed.select(*FEED_NAMES), ["dr_no", "extract_no"])
