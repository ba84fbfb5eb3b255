"""Nearest vectors by inner product, found through cross-polytope hashing.

A table turns all vectors by a pseudo-rotation (three rounds of random signs and a fast Hadamard transform) and
files each under the signed axis it then lies nearest to. A query looks under the several axes that it lies
nearest to itself. What it meets in any table is ranked by the exact inner product.

The tables tell directions apart, not lengths. So the longest vectors, which can be near in any direction, are
compared with every query. A shorter one that is still among the nearest beats most of them by its direction, and
that is what the tables find. A query that meets too few vectors in the tables is compared with all of them.

How many axes a query has to look under depends on how the vectors lie. So some queries are first compared with all
vectors, and the fewest axes are taken under which enough of their true neighbours are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.vectors import matrix, usable
from blotter.session import ship_package, stored

NEIGHBOURS = "query_id long, rank int, vec_id long, score double"
NEAREST = 20
TABLES = 8
# So many queries are compared with all vectors first, and this share of their neighbours is to be found under the axes taken.
SAMPLE_QUERIES, RECALL = 100, 0.96

# At most this share of all vectors, and at most so many, are the longest ones that are compared with every query.
LONGEST_SHARE, LONGEST = 1 / 16, 4096
# In place of an axis: what is compared with every query.
_EVERY = -1
# Axes of one table are numbered from so many times its own number.
_TABLE = 100_000

# About so many vectors, and so many queries, of one axis are compared by one task at a time.
_SLICE = 2048


def turned(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Coordinates after a pseudo-rotation, padded with zeros to a power of two."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        x = x * sign
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            half *= 2
        x /= np.sqrt(size)
    return x


def nearest_axes(vectors: np.ndarray, seed: int, count: int | None = 1) -> np.ndarray:
    """For each vector the ``count`` nearest signed axes, or all of them, nearest first."""
    x = turned(vectors, seed)
    both = np.concatenate([x, -x], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def axes_needed(queries: np.ndarray, neighbours: list[np.ndarray], recall: float = RECALL) -> int:
    """The fewest axes in each table under which the share ``recall`` of all neighbours is found.

    ``neighbours`` holds, for each query, the axis of each of its neighbours in every table.
    """
    first = []
    for table in range(TABLES):
        order = nearest_axes(queries, table, None)
        place = np.empty_like(order)
        np.put_along_axis(place, order, np.arange(order.shape[1])[None, :], axis=1)
        first.append(np.concatenate([own[axes[:, table]] for own, axes in zip(place, neighbours)]))
    found_at = np.sort(np.min(first, axis=0))
    return int(found_at[int(np.ceil(recall * len(found_at))) - 1]) + 1 if len(found_at) else 1


def _best(scores: np.ndarray, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: int, row: int, count: int) -> list[dict]:
    """The best candidates of one query, ranked by sums made in one order, so that equal vectors tie exactly."""
    allowed = np.flatnonzero(ids != own)
    if len(allowed) > count:
        least = np.partition(scores[row, allowed], -count)[-count]
        allowed = allowed[scores[row, allowed] >= least - 1e-9 * (1 + abs(least))]
    exact = (vectors[allowed] * queries[row]).sum(axis=1)
    order = np.lexsort((ids[allowed], -exact))[:count]
    return [{"less": -float(exact[i]), "vec_id": int(ids[allowed[i]])} for i in order]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = NEAREST) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query, other than the row of the same id.

    Both tables have vec_id and embedding; other columns are not looked at. Rows without id, and vectors that are null,
    zero, not finite or of another length than most, take no part. Equal scores go to the smaller id.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    good = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    size = good.agg(F.mode(F.size("embedding"))).first()[0]
    if size is None:
        return spark.createDataFrame([], NEIGHBOURS)
    # Of equal vectors, no query can want more than the first few by id.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    index = good.where(F.size("embedding") == size).distinct().withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= count + 1)
    asked = queries.where(usable("embedding") & F.col("vec_id").isNotNull() & (F.size("embedding") == size)).select("vec_id", "embedding").distinct()

    def placed(count: int):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = matrix(batch.column("embedding"))
                    # Steps of about 4 in 100 of the length.
                    level = np.rint(8 * np.log2((x * x).sum(axis=1).clip(1e-300))).astype(np.int64)
                    axes = [nearest_axes(x, table, count) + table * _TABLE for table in range(TABLES)]
                    batch = batch.append_column("level", pa.array(level))
                    yield batch.append_column("axes", pa.array(list(np.concatenate(axes, axis=1)), pa.list_(pa.int64())))

        return place

    kinds = {t.schema["embedding"].dataType.simpleString() for t in (vectors, queries)}
    kind = "array<float>" if kinds == {"array<float>"} else "array<double>"
    schema = f"vec_id long, embedding {kind}, level long, axes array<long>"
    index = stored(index.select("vec_id", F.col("embedding").cast(kind)).mapInArrow(placed(1), schema), "index")
    levels = sorted(index.groupBy("level").count().collect(), reverse=True)
    longest, taken, most = float("inf"), 0, min(LONGEST, int(LONGEST_SHARE * sum(n for _, n in levels)))
    for level, n in levels:
        taken += n
        if taken > most:
            break
        longest = level

    asked = asked.select("vec_id", F.col("embedding").cast(kind))
    sample = asked.orderBy(F.xxhash64("vec_id", F.lit("sample")), "vec_id").limit(SAMPLE_QUERIES).toArrow()
    needed = 1
    if sample.num_rows:
        own, q = sample["vec_id"].to_numpy(), matrix(sample["embedding"])

        def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The best vectors of a batch for each sampled query, with their axes."""
            for batch in batches:
                if batch.num_rows:
                    scores = np.where(own[:, None] == batch.column("vec_id").to_numpy(), -np.inf, q @ matrix(batch.column("embedding")).T)
                    at = np.argsort(-scores, axis=1, kind="stable")[:, :count]
                    rows = batch.select(["vec_id", "axes"]).take(pa.array(at.ravel()))
                    columns = [pa.array(np.repeat(np.arange(len(q)), at.shape[1])), pa.array(np.take_along_axis(scores, at, 1).ravel())]
                    yield pa.RecordBatch.from_arrays([*columns, *rows.columns], ["query", "score", "vec_id", "axes"])

        met = index.where(F.col("level") < longest).select("vec_id", "embedding", "axes").mapInArrow(nearest, "query long, score double, vec_id long, axes array<long>")
        order = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
        true = met.where(F.col("score") > float("-inf")).withColumn("n", order).where(F.col("n") <= count).select("query", "axes").toPandas()
        axes = {k: np.stack(g.to_numpy()) % _TABLE for k, g in true.groupby("query")["axes"]}
        needed = axes_needed(q[sorted(axes)], [axes[k] for k in sorted(axes)]) if axes else 1
    asked = stored(asked.mapInArrow(placed(needed), schema), "queries")
    every = F.array(F.lit(_EVERY).cast("long"))

    def slices(table: DataFrame, name: str) -> DataFrame:
        """Number of parts for each axis; there are no more axes than twice the components of each table."""
        return table.select(F.explode("axes").alias("axis")).groupBy("axis").agg(F.ceil(F.count("*") / _SLICE).alias(name))

    def compare(key: tuple, there: pa.Table, here: pa.Table) -> pa.Table:
        ids, x = there["vec_id"].to_numpy(), matrix(there["embedding"]) if there.num_rows else np.zeros((0, size))
        q = matrix(here["embedding"]) if here.num_rows else np.zeros((0, size))
        scores = q @ x.T
        best = [_best(scores, q, x, ids, own, row, count) for row, own in enumerate(here["vec_id"].to_pylist())]
        kind = pa.list_(pa.struct([("less", pa.float64()), ("vec_id", pa.int64())]))
        met = [key[0].as_py() != _EVERY] * len(best)
        return pa.table({"query_id": here["vec_id"], "best": pa.array(best, kind), "met": pa.array(met, pa.bool_())})

    def compared(index: DataFrame, asked: DataFrame) -> DataFrame:
        """The best vectors for each query under each axis that both have; ``met`` if it is one of a table."""
        parts = F.broadcast(slices(index, "parts").join(slices(asked, "query_parts"), "axis"))

        def dealt(table: DataFrame, own: str, other: str):
            rows = table.select("vec_id", "embedding", F.explode("axes").alias("axis")).join(parts, "axis")
            rows = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)))
            return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).groupBy("axis", "parts", "query_parts")

        both = dealt(index, "parts", "query_parts").cogroup(dealt(asked, "query_parts", "parts"))
        return both.applyInArrow(compare, "query_id long, best array<struct<less:double,vec_id:long>>, met boolean")

    first = compared(index.withColumn("axes", F.when(F.col("level") >= longest, every).otherwise(F.col("axes"))), asked.withColumn("axes", F.concat("axes", every)))

    def pairs(found: DataFrame) -> DataFrame:
        """Each query and vector that met, once."""
        return found.select("query_id", "met", F.explode("best").alias("best")).groupBy("query_id", "best.vec_id").agg(F.min("best.less").alias("less"), F.max("met").alias("met"))

    found = stored(pairs(first), "found")
    enough = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count_if("met").alias("n")).where(F.col("n") >= count)
    rest = compared(index.where(F.col("level") < longest).withColumn("axes", every), asked.join(enough, "vec_id", "left_anti").withColumn("axes", every))
    found = pairs(found.select("query_id", "met", F.array(F.struct("less", "vec_id")).alias("best")).union(rest.select("query_id", "met", "best")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("less", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", (-F.col("less")).alias("score"))
