"""Near-duplicate vectors within a label, through filters of spherical caps.

A filter is a direction; a vector passes those it lies close enough to. Directions are put together from one
codeword for each of four parts of the components. That makes the best ones of a vector easy to list: its
inner products with the codewords of each part are sorted, and only sums near the best sum are followed. Each
vector is filed under its best direction and looks under all that are nearly as good. Vectors that meet are
confirmed by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.vectors import matrix, usable
from blotter.operators.components import connected_components
from blotter.session import ship_package, stored

LEAST_COSINE = 0.98
PARTS = 4
# A direction is nearly as good for a vector if it loses at most so many times the distance that linked vectors can have,
# over the root of the number of components.
MARGIN = 6.0


def codewords(size: int, count: int) -> list[np.ndarray]:
    """Random unit codewords for each part of the components."""
    r = np.random.default_rng(17)
    words = [r.normal(size=(count, len(part))) for part in np.array_split(np.arange(size), min(PARTS, size))]
    return [w / np.linalg.norm(w, axis=1, keepdims=True) for w in words]


def directions(unit: np.ndarray, words: list[np.ndarray], margin: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and number of every direction within ``margin`` of a row's best one, and whether it is the best."""
    rows, codes, lost = np.arange(len(unit)), np.zeros(len(unit), np.int64), np.zeros(len(unit))
    at = 0
    for part in words:
        inner = unit[:, at : at + part.shape[1]] @ part.T
        at += part.shape[1]
        loss = inner.max(axis=1, keepdims=True) - inner
        which, code = np.nonzero(lost[:, None] + loss[rows] <= margin)
        lost = lost[which] + loss[rows[which], code]
        rows, codes = rows[which], codes[which] * len(part) + code
    return rows, codes, lost == 0


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """For each row of ``vectors``: how many others of its label are that close, its group's smallest id, and whether it is that one.

    ``vectors`` has vec_id, embedding and label; other columns are not looked at. Without a label, or with a vector that is
    null, zero or not finite, a row is linked with nothing and is its own group. Equal vectors are compared once.
    """
    ship_package(vectors.sparkSession)
    fits = usable("embedding") & F.col("label").isNotNull()
    keyed = vectors.select("vec_id", F.when(fits, F.xxhash64("label", "embedding")).alias("node"), "label", "embedding")
    classes = keyed.where("node is not null").groupBy("node", "label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    classes = stored(classes.select("node", "label", F.col("embedding").cast("array<double>").alias("embedding"), "copies", "first_id"), "classes")
    count = max(4, int(np.ceil(classes.count() ** (1 / PARTS))))
    distance = float(np.sqrt(2 - 2 * least))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                for i in range(0, part.num_rows, 1000):
                    x = matrix(part.column("embedding").slice(i, 1000))
                    rows, codes, best = directions(x / np.linalg.norm(x, axis=1, keepdims=True), codewords(size, count), MARGIN * distance / size**0.5)
                    taken = part.slice(i, 1000).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([taken.column(c) for c in ("node", "label", "embedding")] + [pa.array(codes + (size << 48)), pa.array(best)], ["node", "label", "embedding", "direction", "best"])

    kind = classes.schema["label"].dataType.simpleString()
    filed = classes.select("node", "label", "embedding").mapInArrow(file, f"node long, label {kind}, embedding array<double>, direction long, best boolean")
    filed = stored(filed, "directions")
    a, b = filed.where("best").alias("a"), filed.alias("b")

    def inner(x: str, y: str):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    close = inner("a.embedding", "b.embedding") / F.sqrt(inner("a.embedding", "a.embedding") * inner("b.embedding", "b.embedding")) >= least
    same = (F.col("a.label") == F.col("b.label")) & (F.col("a.direction") == F.col("b.direction")) & (F.col("a.node") != F.col("b.node"))
    links = a.join(b, same & close).select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
    links = stored(links, "links")
    components = connected_components(links)
    copies = classes.select("node", "copies")
    each_way = links.union(links.select("b", "a"))
    others = each_way.join(copies, each_way["b"] == copies["node"]).groupBy("a").agg(F.sum("copies").alias("others")).withColumnRenamed("a", "node")
    found = classes.select("node", "copies", "first_id").join(others, "node", "left").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = found.join(firsts, "component").select("node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    rows = keyed.select("vec_id", "node").join(found, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
