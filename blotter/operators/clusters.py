"""Hotspots: iterated nearest-centre assignment of report coordinates (Lloyd's k-means).

Centres start at the mean point of each area. Each round assigns every point to its
nearest centre (squared degree distance, ties to the smaller cluster id) and moves each
centre to the mean of its points; a centre with none stays. The loop stops after the
first round that changes no assignment, or after ``max_rounds``. Such a round leaves every
centre where it was; and centres that stay get the same points again, so it is enough to
compare the centres.

Each round is one Spark job over the checkpointed points, which are packed into arrays
once: every partition returns its
per-centre partial sums (k rows, k = number of areas, bounded by the area code table)
and the driver adds them with ``math.fsum``, so means do not depend on the order in
which partitions finish. The per-partition step is vectorized numpy in ``mapInPandas``:
the centres change every round, and as expression literals they would force code
generation to recompile the whole stage each round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTIAL_SCHEMA = "c int, s_lat double, s_lon double, n long"


def nearest_centre(lat: np.ndarray, lon: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre per point; ``argmin`` keeps the first of equal distances."""
    d = (lat[:, None] - centres[None, :, 0]) ** 2 + (lon[:, None] - centres[None, :, 1]) ** 2
    return d.argmin(axis=1)


def _packing():
    """Turns each batch of points into one row with the bytes of its coordinates; self-contained like the rounds."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas

        for pdf in batches:
            yield pandas.DataFrame({c: [pdf[c].to_numpy(dtype=float).tobytes()] for c in ("lat", "lon")})

    return run


def _round_partials(ids: np.ndarray, current: np.ndarray, packed: bool = False):
    """The per-partition step of one round, over rows of one point each or of ``packed`` ones.

    Self-contained (only numpy and pandas inside), so Python workers need nothing of this
    package: the closure travels to them by value.
    """
    k = len(ids)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy
        import pandas

        s_lat = numpy.zeros(k)
        s_lon = numpy.zeros(k)
        n = numpy.zeros(k, dtype=numpy.int64)
        for pdf in batches:
            points = zip(map(numpy.frombuffer, pdf["lat"]), map(numpy.frombuffer, pdf["lon"])) if packed else [(pdf["lat"].to_numpy(), pdf["lon"].to_numpy())]
            for lat, lon in points:
                d = (lat[:, None] - current[None, :, 0]) ** 2 + (lon[:, None] - current[None, :, 1]) ** 2
                a = d.argmin(axis=1)
                s_lat += numpy.bincount(a, weights=lat, minlength=k)
                s_lon += numpy.bincount(a, weights=lon, minlength=k)
                n += numpy.bincount(a, minlength=k)
        yield pandas.DataFrame({"c": ids, "s_lat": s_lat, "s_lon": s_lon, "n": n})

    return run


def hotspot_clusters(points: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Cluster (cluster, lat, lon) points; returns (cluster_id, center_lat, center_lon, points).

    ``points`` carries the seeding cluster (the area) in ``cluster``.
    """
    spark = points.sparkSession
    pts = points.select(F.col("cluster").cast("int").alias("cluster"), "lat", "lon").checkpoint(eager=True)
    seed_partials = (
        pts.groupBy("cluster", F.spark_partition_id().alias("p"))
        .agg(F.sum("lat").alias("s_lat"), F.sum("lon").alias("s_lon"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    ids = sorted({r["cluster"] for r in seed_partials})
    centres = np.array([_mean(seed_partials, "cluster", cid) for cid in ids]).reshape(-1, 2)
    ids_arr = np.array(ids, dtype=np.int32)
    counts = np.zeros(len(ids), dtype=np.int64)
    packed = pts.select("lat", "lon").mapInPandas(_packing(), "lat binary, lon binary").checkpoint(eager=True)
    for _ in range(max_rounds):
        if not ids:
            break
        partials = packed.mapInPandas(_round_partials(ids_arr, centres, packed=True), _PARTIAL_SCHEMA).collect()
        moved = centres.copy()
        for i, cid in enumerate(ids):
            n = sum(r["n"] for r in partials if r["c"] == cid)
            counts[i] = n
            if n:
                moved[i] = _mean(partials, "c", cid)
        stayed = np.array_equal(moved, centres)
        centres = moved
        if stayed:
            break
    rows = [(int(cid), float(centres[i, 0]), float(centres[i, 1]), int(counts[i])) for i, cid in enumerate(ids)]
    return spark.createDataFrame(rows, "cluster_id int, center_lat double, center_lon double, points bigint")


def _mean(partials, key: str, cid: int) -> tuple[float, float]:
    mine = [r for r in partials if r[key] == cid]
    n = sum(r["n"] for r in mine)
    return math.fsum(r["s_lat"] for r in mine) / n, math.fsum(r["s_lon"] for r in mine) / n


def report_points(reports: DataFrame) -> DataFrame:
    """Report coordinates without nulls and without the (0, 0) placeholder, seeded by area."""
    return reports.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("area_id_fk").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    ).select(F.col("area_id_fk").alias("cluster"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
