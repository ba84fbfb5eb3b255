"""Surrogate keys equal to a rank over all rows, computed without a global window.

``rank() OVER (ORDER BY value)`` puts every row of the input into one task. Here the
rows are first counted per value (partial aggregation, so a hot value costs one row),
the distinct values are range-partitioned into ordered buckets, and each key is
1 + (rows in earlier buckets) + (rows of smaller values in the same bucket). Only the
per-bucket totals, one row per bucket, are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_key_bucket"
# Sorts before every real bucket (range buckets are partition ids, prefix buckets >= -1).
_FIRST_BUCKET = -(2**62)
# One more than the largest Unicode code point: the radix of prefix buckets.
_CODE_POINTS = 0x110000 + 1


def prefix_bucket(value: str, chars: int = 2) -> Column:
    """An order-preserving bucket from the code points of a string's first ``chars`` characters.

    Strings that sort earlier never get a larger bucket; null gets -1 and sorts first.
    Needs no sampling pass, so key assignment stays one lazy plan; buckets follow the
    data's prefixes, so use it where the distinct values are few (one extract's new
    names) and range buckets elsewhere.
    """
    v = F.col(value)
    out = F.lit(0).cast("long")
    for i in range(chars):
        digit = F.when(F.char_length(v) > i, F.ascii(F.substring(v, i + 1, 1)).cast("long") + 1).otherwise(0)
        out = out * _CODE_POINTS + digit
    return F.when(v.isNull(), F.lit(-1).cast("long")).otherwise(out)


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets is not None:
        return buckets
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def rank_keys(
    rows: DataFrame,
    value: str,
    key: str = "rank",
    count: str = "lines",
    buckets: int | None = None,
    bucket_by: Column | None = None,
    base: DataFrame | None = None,
) -> DataFrame:
    """One row per distinct ``value`` (null is one value) with ``key`` and ``count``.

    ``key`` = 1 + the number of input rows whose value sorts strictly before this one,
    nulls first and strings by code point: the same numbers as ``rank()`` over the
    rows, ties shared and gaps kept. Keys are 64-bit.

    Buckets are ``buckets`` sampled value ranges by default (balanced, one sampling job
    and a checkpoint), or the order-preserving expression ``bucket_by`` (lazy).
    ``base``, a one-row frame with column ``_base``, is added to every key: it enters the
    prefix sum as a bucket ahead of all others.
    """
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias(count))
    ordered = F.col(value).asc_nulls_first()
    if bucket_by is not None:
        ranged = counts.withColumn(_BUCKET, bucket_by)
    else:
        # Freeze the bucket assignment: it is read twice below and must not be re-sampled.
        ranged = (
            counts.repartitionByRange(_bucket_count(rows, buckets), ordered)
            .withColumn(_BUCKET, F.spark_partition_id())
            .checkpoint(eager=True)
        )
    totals = ranged.groupBy(_BUCKET).agg(F.sum(count).alias("_bucket_rows"))
    if base is not None:
        lead = base.select(F.lit(_FIRST_BUCKET).alias(_BUCKET), F.col("_base").cast("long").alias("_bucket_rows"))
        totals = totals.select(F.col(_BUCKET).cast("long").alias(_BUCKET), "_bucket_rows").unionByName(lead)
    offsets = totals.select(
        _BUCKET,
        (F.sum("_bucket_rows").over(Window.orderBy(_BUCKET)) - F.col("_bucket_rows")).alias("_offset"),
    )
    earlier = Window.partitionBy(_BUCKET).orderBy(ordered).rowsBetween(Window.unboundedPreceding, -1)
    keyed = ranged.withColumn("_before", F.coalesce(F.sum(count).over(earlier), F.lit(0)))
    # Range buckets number at most ``buckets``, so their offsets are broadcast; prefix
    # buckets are left to adaptive execution, which broadcasts them when measured small.
    offsets = F.broadcast(offsets) if bucket_by is None else offsets
    return keyed.join(offsets, _BUCKET).select(
        F.col(value),
        (F.lit(1) + F.col("_offset") + F.col("_before")).cast("long").alias(key),
        F.col(count).cast("long").alias(count),
    )


def rank_surrogate_key(df: DataFrame, value: str, key_name: str, buckets: int | None = None) -> DataFrame:
    """``df`` with ``key_name`` = rank of its ``value`` over all rows of ``df``.

    Rows with a null value get the null value's rank. The key table is joined back on
    the value; the join is null-safe so that the null value keeps its rank.
    """
    keys = rank_keys(df, value, key="_rank", buckets=buckets).select(
        F.col(value).alias("_rank_value"), "_rank"
    )
    joined = df.join(keys, df[value].eqNullSafe(keys["_rank_value"]), "left")
    return joined.drop("_rank_value").withColumnRenamed("_rank", key_name)


def extend_keys(
    existing: DataFrame,
    rows: DataFrame,
    value: str,
    key: str,
    buckets: int | None = None,
    bucket_by: Column | None = None,
) -> DataFrame:
    """Keys for the values of ``rows`` that ``existing`` lacks, numbered after its largest key.

    A new value gets M + 1 + the number of ``rows`` rows with a new value sorting
    strictly before it, M being the largest key of ``existing`` (0 when empty). Values
    already present keep their keys; null values get none. Returns (key, value) rows of
    the new values only.
    """
    known = existing.select(F.col(value).alias("_known")).where(F.col("_known").isNotNull()).distinct()
    fresh = rows.select(value).where(F.col(value).isNotNull()).join(
        known, F.col(value) == F.col("_known"), "left_anti"
    )
    # The largest existing key enters the prefix sum as the first bucket's rows, so every
    # new key lands after it without joining a scalar to each row.
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("_base"))
    ranked = rank_keys(fresh, value, key="_rank", buckets=buckets, bucket_by=bucket_by, base=top)
    return ranked.select(F.col("_rank").cast("long").alias(key), F.col(value))
