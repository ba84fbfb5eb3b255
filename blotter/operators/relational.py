"""Generic projection, filter, join, dedupe and sort operators.

Thin where Spark already has the operator: these exist so that the load jobs can be
written against column names held in the declared schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only the columns in ``mapping`` (names may contain spaces), renamed to its values."""
    return df.select([F.col(f"`{old}`").alias(new) for old, new in mapping.items()])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add computed columns, replacing columns of the same name, in one projection."""
    return df.withColumns(dict(exprs))


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    return df.drop(*cols)


def filter_not_null(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows passing ``predicate``: a Column, a SQL text, or a column name that must be non-null."""
    if isinstance(predicate, str) and predicate in df.columns:
        return df.where(F.col(predicate).isNotNull())
    return df.where(predicate)


def drop_nulls(df: DataFrame, subset: Sequence[str] | str) -> DataFrame:
    return df.dropna(subset=[subset] if isinstance(subset, str) else list(subset))


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls column by column with constants (strings, numbers or booleans)."""
    return df.fillna(dict(values))


def left_lookup_join(df: DataFrame, dim: DataFrame, key: str, dim_key: str) -> DataFrame:
    """Left outer equi-join of ``df.key`` to ``dim.dim_key``; rows without a match keep nulls.

    No strategy hint: adaptive execution broadcasts the dimension when its measured
    size is small and shuffles both sides otherwise.
    """
    return df.join(dim, df[key] == dim[dim_key], "left")


def keep_known_keys(df: DataFrame, dim: DataFrame, key: str, dim_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``dim.dim_key``, with only ``df``'s columns.

    A semi join: repeated dimension keys never multiply rows.
    """
    return df.join(dim, df[key] == dim[dim_key], "left_semi")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; nulls compare equal."""
    return df.distinct()


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Global ascending sort, nulls first. Keep it off write paths: a later shuffle undoes it."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def explode_array(df: DataFrame, array_col: Column | str, name: str, keep: Sequence[str]) -> DataFrame:
    """One row per array element, null elements included, with the ``keep`` columns."""
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    return df.select(*keep, F.explode(arr).alias(name))


def unpivot_slots(df: DataFrame, keep: Sequence[str], slots: Sequence[str], name: str) -> DataFrame:
    """One row per (row, slot), nulls included: the pack-then-explode of several columns."""
    return df.select(*keep, F.explode(F.array(*[F.col(s) for s in slots])).alias(name))
