"""Near-duplicate documents by SuperMinHash signatures, confirmed on their full shingle sets.

Documents with the same set of shingles are one class from the start. A signature gives each of its places the
smallest value that any shingle has for it, where a shingle's values for all places follow from one random
permutation: the first value lies below 1, the second between 1 and 2, and so on. Once every place is filled,
later values can't matter and are never made. Classes that agree in a band of their signatures meet in a
bucket and are compared by whole sets with its center, the member that meets most others. Two members near the
center hang together. Any other two can only be near if they differ from the center in the same way, so only
those that share such differences are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.workers import blocks, text_bounds
from blotter.operators.components import connected_components
from blotter.session import ship_package, stored

SHINGLE_WORDS = 5
# Links have at least this share of their joint shingles in common, in hundredths.
LEAST_SHARED = 75
# At that share, two signatures agree in no band once in 200,000 times.
BANDS, ROWS = 32, 4

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SMALL_LETTER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_EMPTY = np.uint32(0xFFFFFFFF)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts side by side, as 64-bit hashes in order, and the bounds of each text's."""
    texts = len(bounds) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(texts + 1, np.int64)
    word = ~_BLANK[data]
    first = np.zeros(len(data), bool)
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(word & (first | np.r_[True, ~word[:-1]]))
    ends = np.flatnonzero(word & np.r_[~word[1:] | first[1:], True]) + 1
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    sums = np.r_[np.uint64(0), np.cumsum(_SMALL_LETTER[data] * powers)]
    inverse = np.cumprod(np.full(len(data), _BASE_INVERSE, np.uint64))
    words = mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    text = np.searchsorted(bounds, starts, "right") - 1
    count = np.bincount(text, minlength=texts)
    at = np.cumsum(count) - count
    # A shingle starts at each word that has enough words after it; a shorter text is one shingle.
    place = np.arange(len(words)) - at[text]
    begins = np.flatnonzero((place == 0) | (place + SHINGLE_WORDS <= count[text]))
    shingles = np.zeros(len(begins), np.uint64)
    for i in range(SHINGLE_WORDS):
        there = begins + i
        inside = place[begins] + i < count[text[begins]]
        shingles[inside] += words[there[inside]] * np.uint64(2 * i + 3) ^ words[there[inside]] >> np.uint64(7 * i + 5)
        shingles = mixed(shingles + np.uint64(i + 1))
    order = np.lexsort((shingles, text[begins]))
    shingles, owner = shingles[order], text[begins][order]
    new = np.r_[True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])] if len(order) else np.zeros(0, bool)
    return shingles[new], np.r_[0, np.cumsum(np.bincount(owner[new], minlength=texts))]


def signatures(shingles: np.ndarray, bounds: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """SuperMinHash signature of each set; an empty set's stays unfilled. Values have the step in their top seven bits."""
    sets = len(bounds) - 1
    signature = np.full(sets * size, _EMPTY, np.uint32)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    order = None
    for step in range(size):
        drawn = mixed(shingles + np.uint64(_BASE * (step + 1) % (1 << 64)))
        value = np.uint32(step << 25) | (drawn >> np.uint64(39)).astype(np.uint32)
        other = step + (drawn & np.uint64(0xFFFFFFFF)).astype(np.int64) % (size - step)
        if order is None:
            place = other
        else:  # the next place of the shingle's permutation, by swapping
            rows = np.arange(len(order))
            place = order[rows, other].astype(np.int64)
            order[rows, other] = order[:, step]
        np.minimum.at(signature, owner * size + place, value)
        unfilled = (signature.reshape(sets, size) == _EMPTY).any(axis=1)[owner]
        if not unfilled.any():
            break
        if order is None:
            order = np.tile(np.arange(size, dtype=np.uint8), (unfilled.sum(), 1))
            order[np.arange(len(order)), place[unfilled]] = 0
        elif not unfilled.all():
            order = order[unfilled]
        if not unfilled.all():
            shingles, owner = shingles[unfilled], owner[unfilled]
    return signature.reshape(sets, size)


def bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    parts = signature.reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        keys = mixed(keys * np.uint64(31) + parts[:, :, i])
    return keys.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in blocks(batches):
        shingles, bounds = shingle_sets(*text_bounds(part.column("text")))
        sizes = np.diff(bounds)
        sums = np.r_[np.uint64(0), np.cumsum(mixed(shingles))]
        keys = mixed(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)).view(np.int64)
        found = bands(signatures(shingles, bounds))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * BANDS), pa.array(found.ravel()))
        columns = [part.column("doc_id"), part.column("row_key"), pa.array(sizes), pa.array(keys), lists]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "n_shingles", "node", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in blocks(batches):
        shingles, bounds = shingle_sets(*text_bounds(part.column("text")))
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
        yield pa.RecordBatch.from_arrays([part.column("node"), lists], ["node", "shingles"])


def _near(apart: str, x: str, y: str) -> Column:
    """Whether sets of sizes ``x`` and ``y`` have enough in common, if ``apart`` elements are in one of them only."""
    return (100 + LEAST_SHARED) * F.col(apart) <= (100 - LEAST_SHARED) * (F.col(x) + F.col(y))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of classes ``a`` and ``b`` with the sizes of their sets, what only one of them has, and whether they are near."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(right, "b").join(left, "a")
    difference = F.concat(F.array_except("x", "y"), F.array_except("y", "x"))
    sized = both.select("a", "b", F.size("x").alias("a_size"), F.size("y").alias("b_size"), difference.alias("difference"))
    sized = sized.withColumn("apart", F.size("difference"))
    return sized.withColumn("near", _near("apart", "a_size", "b_size"))


def _candidates(spokes: DataFrame) -> DataFrame:
    """Pairs of classes with a common center that may be near each other though one of them isn't near the center.

    Two sets differ by what their differences from the center don't share. If one is far from the center, the two
    differences must therefore have elements in common to be near, and the rarest of these has to come so early
    in both, from rare to frequent, that enough others can follow. Changes that a text shares with no other fill those
    places, so that thousands of variants of one text, or texts around one passage, give few pairs.
    """
    wider, slack = 100 + LEAST_SHARED, 100 - LEAST_SHARED
    spokes = spokes.join(spokes.where("not near").select("b").distinct(), "b", "left_semi")
    each = spokes.select("a", "b", F.explode("difference").alias("shingle"))
    common = each.groupBy("b", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = each.join(common, ["b", "shingle"]).groupBy("a", "b").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    placed = spokes.drop("difference").join(shared, ["a", "b"]).select("a", "b", "a_size", "b_size", "apart", "near", F.size("shared").alias("others"), F.posexplode("shared").alias("at", "found"))
    # What no other class of the center has comes first.
    placed = placed.withColumn("place", F.col("apart") - F.col("others") + F.col("at"))
    near_limit = 2 * wider * F.col("place") <= wider * F.col("apart") + slack * (F.col("a_size") - F.col("b_size"))
    far_limit = LEAST_SHARED * F.col("place") <= slack * F.col("a_size")
    placed = placed.where(F.when(F.col("near"), near_limit).otherwise(far_limit))
    placed = stored(placed.select("b", F.col("found.shingle").alias("shingle"), "a", "a_size", "apart", "near", "place"), "differences")
    # The one that is closer to the center has to show a common element twice as early.
    closer = placed.where(2 * LEAST_SHARED * F.col("place") <= slack * F.col("a_size")).alias("x")
    other = placed.alias("y")
    needed = wider * (F.col("x.apart") + F.col("y.apart")) - slack * (F.col("x.a_size") + F.col("y.a_size"))
    early = (needed <= 2 * wider * (F.col("x.apart") - F.col("x.place"))) & (needed <= 2 * wider * (F.col("y.apart") - F.col("y.place")))
    once = F.struct("x.apart", "x.a") < F.struct("y.apart", "y.a")
    same = (F.col("x.b") == F.col("y.b")) & (F.col("x.shingle") == F.col("y.shingle"))
    pairs = closer.join(other, same & once & early & ~(F.col("x.near") & F.col("y.near")))
    return pairs.select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).distinct()


def _linked(docs: DataFrame, classes: DataFrame) -> DataFrame | None:
    """``node`` and ``component`` of every class that is linked to another; None if no two classes meet."""
    rows = classes.select("node", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(rows.join(shared, "bucket"), "buckets")
    if met.isEmpty():
        return None
    nodes = stored(met.groupBy("node").agg(F.sum("n").alias("met")), "nodes")
    needed = classes.select("node", "row_key").join(nodes.select("node"), "node")
    texts = docs.select("text", F.xxhash64("doc_id", "text").alias("row_key")).join(needed, "row_key").dropDuplicates(["row_key"]).select("node", "text")
    sets = stored(texts.mapInArrow(_sets, "node long, shingles array<long>"), "shingles")

    # The member of a bucket that meets most others anywhere is the likeliest to be near all of them.
    centers = met.join(nodes, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("center"))
    spokes = met.join(centers, "bucket").where("node != center").select(F.col("node").alias("a"), F.col("center").alias("b")).distinct()
    spokes = stored(_compared(spokes, sets), "spokes")
    others = _compared(_candidates(spokes), sets)
    return connected_components(spokes.where("near").select("a", "b").union(others.where("near").select("a", "b")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Which documents say nearly the same: for each, its group's smallest id, and whether it is the one to keep.

    One row per row of ``docs``. Words are runs of characters other than blanks, with A to Z as small letters. A
    document without words is linked with nothing. A row without doc_id is compared like any other; it is kept only if
    no document of its group has an id. Columns other than doc_id and text are not looked at. The additional column
    ``row_key`` is a hash of doc_id and text.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    sketches = stored(keyed.mapInArrow(_sketches, "doc_id long, row_key long, n_shingles long, node long, bands array<long>"), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    classes = stored(classes, "classes")
    linked = _linked(docs, classes)
    found = classes.select("node", "first_id")
    if linked is not None:
        grouped = found.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
        firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
        found = grouped.join(firsts, "component").select("node", "component_id")
    else:
        found = found.withColumnRenamed("first_id", "component_id")
    rows = sketches.select("doc_id", "n_shingles", "row_key", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(found, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "row_key")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; repeated rows of it are kept once."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    kept = near_duplicates(docs).where("kept").select(F.col("row_key").alias(key)).distinct()
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
