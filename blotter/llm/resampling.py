"""Importance resampling: draw the documents that look most like a target collection.

Words, or runs of words, are features; each is filed in a bucket by the CRC-32 of its bytes. A bucket's gain is how
much more common it is in the target than in the documents, on a logarithmic scale. Documents are drawn without
replacement in proportion to the likelihood ratio that their mean gain stands for: the highest sums of weight and Gumbel
noise. The noise follows from the document's id, so runs agree.

Only each task's distinct features are hashed: equally long ones form a matrix whose checksums are updated column by
column. What reaches the driver are counts per bucket and per step of the score, both bounded whatever the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.checksums import crc32
from blotter.llm.words import LETTERS_AND_DIGITS, numbered, words
from blotter.llm.workers import blocks
from blotter.session import ship_package, stored

BUCKETS = 10_000
# Features are runs of 1 to so many words.
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
# Documents are ranked by one task for each step of so many points of the score; scores spread over thousands of points.
_STEP = 10


def feature_buckets(column: pa.Array, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every feature, repeats included, and the number of words of each text."""
    found = words(column, LETTERS_AND_DIGITS)
    texts = np.repeat(np.arange(len(column)), found.counts)
    codes, first = numbered(found.column())
    runs, all_buckets, all_texts = codes, [], []
    ends = found.starts + found.lengths
    for length in range(1, longest + 1):
        if length > 1:
            # A run is the one that is a word shorter, and its last word.
            within = texts[length - 1 :] == texts[: len(texts) - length + 1]
            at = np.flatnonzero(within)
            previous = np.full(len(codes), -1)
            previous[kept] = runs
            runs, first = numbered(pa.array(previous[at] * (int(codes.max(initial=0)) + 1) + codes[at + length - 1]))
            kept = at
        else:
            kept = np.arange(len(codes))
        starts = found.starts[kept[first]]
        sums = crc32(found.data, starts, ends[kept[first] + length - 1] - starts)
        all_buckets.append((sums % buckets).astype(np.int64)[runs])
        all_texts.append(texts[kept])
    return np.concatenate(all_buckets), np.concatenate(all_texts), found.counts


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """Number of features of all ``texts`` in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in blocks(batches):
            total += np.bincount(feature_buckets(batch.column("text"), buckets, longest)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, every bucket counted once more than found."""
    total, target_total = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * total / ((s + 1.0) * target_total) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of a document's features (0 without any)."""
    buckets = len(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found, texts, n_words = feature_buckets(batch.column("text"), buckets, longest)
            n = np.bincount(texts, minlength=batch.num_rows)
            total = np.zeros(batch.num_rows, np.int64)
            np.add.at(total, texts, gains[found])
            columns = [batch.column("doc_id"), *map(pa.array, (n_words, n, total // np.maximum(n, 1)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` with its weight and score, and its ``rank`` if it is drawn (else null).

    ``percent`` of 100 documents with at least ``least_words`` words are drawn, rounded down; equal scores go to the
    smaller doc_id. Both tables have a column text, ``docs`` also doc_id; other columns are not looked at. A null or
    empty text has no features and weight 0; it is never drawn unless ``least_words`` is 0. A row without id is scored
    as if its id were empty. Repeated rows are scored and drawn one by one. An empty target favours rare words.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = weigh(docs, gains, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = stored(scored.withColumn("step", F.when(F.col("n_words") >= least_words, F.floor(F.col("score") / _STEP))), "weights")

    counts = sorted(scored.where("step is not null").groupBy("step").count().collect(), reverse=True)
    wanted = percent * sum(n for _, n in counts) // 100
    before, steps = 0, []
    for step, n in counts:
        if before >= wanted:
            break
        steps.append((step, before))
        before += n
    offsets = F.broadcast(docs.sparkSession.createDataFrame(steps, "step long, before long"))
    order = Window.partitionBy("step").orderBy(F.desc("score"), "doc_id", "weight", "n_features")
    place = F.col("before") + F.row_number().over(order)
    columns = ["doc_id", "n_features", "weight", "score", "rank", "n_words"]
    high = scored.join(offsets, "step").withColumn("place", place).withColumn("rank", F.when(F.col("place") <= wanted, F.col("place")))
    least = steps[-1][0] if steps else None
    low = scored.where(F.lit(True) if least is None else F.col("step").isNull() | (F.col("step") < least)).withColumn("rank", F.lit(None).cast("long"))
    return high.select(columns).union(low.select(columns))
