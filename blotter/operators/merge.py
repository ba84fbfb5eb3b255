"""Set-based merges of a new extract into an earlier load.

Spark has no ``MERGE INTO`` for plain Parquet or JDBC tables, so each merge is an anti
join plus a union: target rows whose key the source holds are replaced by the source
row, source rows without a match are inserted and target-only rows stay. Merging the
result again with the same source changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MergeError(ValueError):
    """A merge source breaks the merge's key rule; nothing may be written."""


def require_unique(source: DataFrame, keys: Sequence[str], what: str = "merge source") -> None:
    """Raise when some key appears on two source rows. Runs one aggregation, collects at most one row."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        values = ", ".join(f"{k}={dup[0][k]!r}" for k in keys)
        raise MergeError(f"{what} holds key {values} {dup[0]['count']} times")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], check: bool = True) -> DataFrame:
    """Matched keys take every source value (nulls included), new keys are inserted, others stay.

    All target rows of a matched key are replaced by the one source row. A null target
    key never matches. ``check`` raises :class:`MergeError` on repeated source keys.
    """
    keys = list(keys)
    if check:
        require_unique(source, keys)
    source = source.select(*target.columns)
    matched = source.select(*keys).distinct()
    return target.join(matched, keys, "left_anti").unionByName(source)


def insert_missing(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Insert-only merge: source rows whose ``on`` columns match no target row are added.

    Matching a bridge on the report alone means a report that already has offences
    never gains or loses any; pass both key columns to add new pairs as well.
    """
    on = list(on)
    source = source.select(*target.columns)
    present = target.select(*on).distinct()
    return target.unionByName(source.join(present, on, "left_anti"))
