"""Language of texts by a string kernel: how many short character sequences two texts both have.

The kernel of two texts is the number of n-grams of two to four bytes that occur in both, relative to the
numbers in each. A model needs it between a text and a fixed set of landmark texts only (Nyström's method).
Kernel ridge regression of each language against the rest then is one matrix product after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.workers import blocks, text_bounds
from blotter.session import ship_package

PREDICTED = "doc_id long, held_out boolean, lang_pred string, score double"
UNDETERMINED = "und"

# Training looks at a window of about so many documents of each language, and so many landmarks of each; with many
# languages fewer, so that all together stay within the second bounds, but never fewer than a few documents.
DOCUMENTS_PER_LANGUAGE, DOCUMENTS, LEAST_DOCUMENTS = 400, 40_000, 20
LANDMARKS_PER_LANGUAGE, LANDMARKS = 24, 2400
WINDOW_CHARACTERS = 1500
RIDGE = 1e-3

# N-grams are told apart by so many bits of a hash.
_GRAM_BITS = 14
_SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)
_ROWS = 512
# Bytes of text looked at together; their n-grams take some fifty times as much memory.
_BLOCK = 1 << 19

# Texts of fewer characters say too little to tell that they are in no learned language.
JUDGED_CHARACTERS = 300
# The more n-grams a text has, the more of them any other text has as well: in random letters about this power of their share of all.
_CHANCE = 0.6


def presence(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, which n-grams it has, as rows of zeros and ones."""
    n = len(bounds) - 1
    found = np.zeros((n, 1 << _GRAM_BITS), np.float32)
    text = np.repeat(np.arange(n), np.diff(bounds))
    codes = _SMALL[data]
    for width in (2, 3, 4):
        if len(codes) < width:
            break
        gram = codes[: len(codes) - width + 1].copy()
        for i in range(1, width):
            gram = gram * np.uint32(256) + codes[i : len(codes) - width + 1 + i]
        gram = (gram ^ gram >> np.uint32(15)) * np.uint32(2654435761 + 2 * width) >> np.uint32(32 - _GRAM_BITS)
        inside = text[: len(gram)] == text[width - 1 :]
        found[text[: len(gram)][inside], gram[inside]] = 1
    return found


class LanguageModel:
    """One-versus-rest kernel ridge regression over landmark texts."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        answers = np.array([self.languages.index(x) for x in languages])
        each = max(1, min(LANDMARKS_PER_LANGUAGE, LANDMARKS // len(self.languages)))
        landmarks = np.concatenate([np.flatnonzero(answers == k)[:each] for k in range(len(self.languages))])[:LANDMARKS]
        self.landmarks = self._grams([texts[i] for i in landmarks])
        self.landmarks /= np.sqrt(self.landmarks.sum(axis=1, keepdims=True)).clip(1)
        among = self.landmarks @ self.landmarks.T
        values, vectors = np.linalg.eigh(among.astype(float))
        kept = values > 1e-6 * values[-1]
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        features = np.concatenate([self._kernel(self._grams(texts[i : i + _ROWS])) for i in range(0, len(texts), _ROWS)]) @ whiten
        self.whiten = whiten.astype(np.float32)
        targets = np.where(answers[:, None] == np.arange(len(self.languages)), 1.0, -1.0)
        weight = (1 / np.bincount(answers))[answers][:, None]
        solved = np.linalg.solve(features.T @ (features * weight) + RIDGE * np.eye(kept.sum()), features.T @ (targets * weight))
        self.coefficients = (whiten @ solved).astype(np.float32)
        long = [t for t in texts if len(t) >= JUDGED_CHARACTERS]
        # Half of what the strangest of a hundred training texts reach.
        self.least_likeness = np.quantile(self.likeness(*text_bounds(pa.array(long, pa.string()))), 0.01) / 2 if long else 0.0

    @staticmethod
    def _grams(texts: list[str]) -> np.ndarray:
        return presence(*text_bounds(pa.array(texts, pa.string())))

    def _kernel(self, grams: np.ndarray) -> np.ndarray:
        return grams @ self.landmarks.T / np.sqrt(grams.sum(axis=1, keepdims=True)).clip(1)

    def _over_rows(self, data: np.ndarray, bounds: np.ndarray, judge: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        parts = (bounds[i : i + _ROWS + 1] for i in range(0, len(bounds) - 1, _ROWS))
        return np.concatenate([judge(presence(data[p[0] : p[-1]], p - p[0])) for p in parts])

    def likeness(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How much of each text's n-grams the landmark texts explain, by what they would of as many random ones."""

        def judge(grams: np.ndarray) -> np.ndarray:
            explained = ((self._kernel(grams) @ self.whiten) ** 2).sum(axis=1)
            return explained / grams.mean(axis=1).clip(1e-9) ** _CHANCE

        return self._over_rows(data, bounds, judge)

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text and its share among all, after a softmax."""
        margin = self._over_rows(data, bounds, lambda grams: self._kernel(grams) @ self.coefficients)
        return margin.argmax(axis=1), 1 / np.exp(4 * (margin - margin.max(axis=1, keepdims=True))).sum(axis=1)


def held_out(doc_id: str = "doc_id"):
    """Documents that no model learns from: CRC-32 of the id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame) -> LanguageModel | None:
    """A model learned from documents with a language and an id that aren't held out; None if there are none."""
    labelled = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out() & (F.length("text") > 0))
    # One row for each language.
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return None
    each = max(LEAST_DOCUMENTS, min(DOCUMENTS_PER_LANGUAGE, DOCUMENTS // len(counts)))
    share = F.broadcast(docs.sparkSession.createDataFrame([(r["lang"], each / r["count"]) for r in counts], "lang string, share double"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    sample = labelled.join(share, "lang").where(F.pmod(order, F.lit(1_000_000)) < F.col("share") * 1_000_000)
    start = F.greatest(F.lit(1), F.pmod(order, F.length("text").cast("long")).cast("int") + 1 - WINDOW_CHARACTERS // 2)
    # Sampling by share can give somewhat more than asked for; the limit is far above that.
    rows = sample.select("lang", F.col("text").substr(start, F.lit(WINDOW_CHARACTERS)).alias("text"), order.alias("at")).orderBy("at").limit(3 * each * len(counts)).collect()
    texts, languages = [r["text"] for r in rows], [r["lang"] for r in rows]
    for i, r in enumerate(rows):  # short texts are to be known as well
        at = i * 37 % max(1, len(r["text"]) - 20)
        texts.append(r["text"][at : at + 20 + i % 9 * 20])
        languages.append(r["lang"])
    return LanguageModel(texts, languages) if texts else None


def named(model: LanguageModel | None, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; without a letter or a model, ``und`` and 0."""
    letters = [model is not None and any(map(str.isalpha, t or "")) for t in texts.to_pylist()]
    if not any(letters):
        return [UNDETERMINED] * len(letters), np.zeros(len(letters))
    best, scores = model.predict(*text_bounds(texts))
    return [model.languages[k] if letter else UNDETERMINED for k, letter in zip(best, letters)], np.where(letters, scores, 0.0)


def predict_language(docs: DataFrame) -> DataFrame:
    """The likeliest learned language of each whole text, or ``und`` with score 0 if it has no letter.

    One row per row of ``docs``. Without any labelled document every text is ``und``. Columns other than doc_id,
    text and lang are not looked at, and lang only to learn from.
    """
    ship_package(docs.sparkSession)
    model = train(docs)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, _BLOCK):
            names, scores = named(model, part.column("text"))
            columns = [part.column("doc_id"), part.column("held_out"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(predict, PREDICTED)


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text can be placed in a language.

    Texts without a letter go, null and empty ones included, and so do texts of ``JUDGED_CHARACTERS`` or more that are like none
    of the languages learned from ``docs``. Where no document has a language, only texts without a letter go.
    """
    ship_package(docs.sparkSession)
    model = train(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, _BLOCK):
            texts = part.column("text").to_pylist()
            kept = np.array([any(map(str.isalpha, t or "")) for t in texts])
            if model is not None:
                short = np.array([len(t or "") < JUDGED_CHARACTERS for t in texts])
                kept &= short | (model.likeness(*text_bounds(part.column("text"))) >= model.least_likeness)
            yield part.filter(pa.array(kept))

    return docs.mapInArrow(keep, docs.schema)
