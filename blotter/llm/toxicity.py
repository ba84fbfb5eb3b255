"""Toxic texts, by a support vector machine over a kernel that sees through gaps and inserted characters.

Two words are alike by the three-letter subsequences they share, each weighing less the further its letters
lie apart; so "id.i-ot" is still close to "idiot". Words are described by their likeness to a few landmark
words (Nyström's method). Only documents are labelled, not words, so training goes back and forth: the word of
each toxic sentence that looks worst stands for it, and the machine is trained on these against the words of
clean documents. A text scores as its worst word does.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.workers import blocks
from blotter.session import ship_package

SCORED = "doc_id long, held_out boolean, score double, predicted int"

# At most so many documents of either label are learned from.
DOCUMENTS_PER_LABEL = 2000
LANDMARKS = 28
DECAY = 0.8
PENALTY = 1e-4
LEAST_SURPRISE, LEAST_PURITY = 20, 0.85
# With few labels no word is common enough to be beyond chance; then so many of the most telling ones are learned from.
LEAST_TELLING = 8
FEW_TOXIC = 60

# Longer words are read in overlapping parts.
_PART, _STEP = 24, 12
_KNOWN_WORDS = 800_000
# Single characters with a blank or mark between them, as in "w o r d".
_SPACED = re.compile(r"(?<!\S)(?:\w[ .*_-]){3,}\w(?!\S)")
_BETWEEN = str.maketrans("", "", " .*_-")
# Scripts without blanks between words: Chinese and Japanese, then Thai, Lao, Burmese and Khmer.
_DENSE = re.compile("[\u3005\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{2,}")
_JOINED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{4,}")
# Digits and signs that stand for letters.
_LETTERS = str.maketrans("013457@$", "oieastas")


class SubsequenceKernel:
    """Likeness of words to landmark words, between 0 and 1."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        self.starts = np.cumsum([0, *map(len, landmarks)])[:-1]
        size = sum(map(len, landmarks))
        # Characters of the landmarks are numbered from 1 on; 0 stands for all others, which match nothing.
        self.alphabet = np.array(sorted({ord(c) for word in landmarks for c in word}), np.uint32)
        self.equal = np.zeros((len(self.alphabet) + 1, size), np.float32)
        self.before, self.after = np.zeros_like(self.equal), np.zeros_like(self.equal)
        for start, word in zip(self.starts, landmarks):
            own, decay = slice(start, start + len(word)), _strict(len(word))
            self.equal[self._numbers(np.array([ord(c) for c in word], np.uint32)), range(start, start + len(word))] = 1
            self.before[:, own], self.after[:, own] = self.equal[:, own] @ decay.T, self.equal[:, own] @ decay
        self.own = np.ones(len(landmarks))  # square root of each landmark's kernel with itself
        self.own = np.diag(self._raw(landmarks))

    def _numbers(self, codes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.alphabet, codes).clip(max=len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, at + 1, 0)

    def _raw(self, words: list[str]) -> np.ndarray:
        """Kernel with each landmark, relative to the square roots of both words' kernels with themselves."""
        result = np.zeros((len(words), len(self.landmarks)))
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        for length, rows in by_length.items():
            for at in range(0, len(rows) if length > 2 else 0, 256):
                part = rows[at : at + 256]
                codes = np.frombuffer("".join(words[i] for i in part).encode("utf-32-le"), np.uint32).reshape(-1, length)
                result[part] = self._same_length(codes)
        return result / self.own

    def _same_length(self, codes: np.ndarray) -> np.ndarray:
        known = self._numbers(codes)
        lefts, left, right = [], np.float32(0), np.float32(0)
        for column in known.T:
            lefts.append(left)
            left = DECAY * (left + self.before[column])
        total = np.zeros((len(codes), self.equal.shape[1]), np.float32)
        for column, left in zip(known.T[::-1], lefts[::-1]):
            total += self.equal[column] * left * right
            right = DECAY * (right + self.after[column])
        same = (codes[:, :, None] == codes[:, None, :]).astype(np.float32)
        decay = _strict(codes.shape[1])
        own = (same * _both_sides(same, decay.T) * _both_sides(same, decay)).sum(axis=(1, 2))
        return np.add.reduceat(total, self.starts, axis=1) / np.sqrt(own)[:, None]

    def __call__(self, words: list[str]) -> np.ndarray:
        return self._raw(words)


def _strict(size: int) -> np.ndarray:
    """Decay from each earlier place (column) to each later one (row)."""
    apart = np.subtract.outer(np.arange(size), np.arange(size))
    return np.where(apart > 0, DECAY ** apart.clip(0), 0).astype(np.float32)


def _both_sides(same: np.ndarray, decay: np.ndarray) -> np.ndarray:
    """``decay.T @ x @ decay`` for each symmetric matrix x."""
    count, size, _ = same.shape
    once = (same.reshape(-1, size) @ decay).reshape(count, size, size)
    return (once.transpose(0, 2, 1).reshape(-1, size) @ decay).reshape(count, size, size)


def _central(words: list[str], weights: list[float], most: int) -> list[str]:
    """Up to ``most`` of the words, each chosen for how much nearer it brings all of them to a chosen word."""
    likeness = SubsequenceKernel(words)(words) if words else np.zeros((0, 0))
    nearest, kept = np.zeros(len(words)), []
    for _ in range(min(most, len(words))):
        gain = (likeness - nearest[:, None]).clip(0).T @ weights
        kept.append(int(gain.argmax()))
        nearest = np.maximum(nearest, likeness[:, kept[-1]])
    return [words[i] for i in dict.fromkeys(kept)]


def _varied(documents: list[set[str]]) -> list[set[str]]:
    """The documents without near copies of earlier ones, which share the long words with the smallest checksums."""
    seen: set[int] = set()
    kept = []
    for words in documents:
        keys = sorted(zlib.crc32(w.encode()) for w in words if len(w) > 8)[:5]
        if seen.isdisjoint(keys):
            kept.append(words)
        seen.update(keys)
    return kept


def words_of(text: str) -> set[str]:
    """Words between blanks, and words spelled with blanks inside.

    Where a script has no blanks, every four letters in a row are a word too, or every two Chinese or Japanese
    characters, each written twice: any three letters of such a word include both characters.
    """
    text = text.lower().replace("\n", " ")
    plain = text.replace(", ", " ").replace(". ", " ")
    words = {*plain.split(), *(m[0].translate(_BETWEEN) for m in _SPACED.finditer(text))}
    if not text.isascii():
        words.update(a + a + b + b for run in _DENSE.findall(text) for a, b in zip(run, run[1:]))
        words.update(run[i : i + 4] for run in _JOINED.findall(text) for i in range(len(run) - 3))
    return words


def _parts(word: str) -> list[str]:
    word = word.translate(_LETTERS)
    return [word] if len(word) <= _PART else [word[i : i + _PART] for i in range(0, len(word) - _STEP, _STEP)]


class ToxicityModel:
    def __init__(self, toxic: list[set[str]], clean: list[set[str]]):
        """Both are the words of each document with that label."""
        toxic, clean = _varied(toxic), _varied(clean)
        # Every fourth document is kept out to set the threshold on, unless there are too few toxic ones to do without.
        few = len(toxic) < FEW_TOXIC
        toxic_kept, clean_kept = (toxic, clean) if few else (toxic[::4], clean[::4])
        if not few:
            toxic, clean = ([d for i, d in enumerate(x) if i % 4] for x in (toxic, clean))
        bad, good = Counter(w for d in toxic for w in d), Counter(w for d in clean for w in d)
        scale = len(toxic) / max(1, len(clean))
        purity = {w: n / (n + good[w] * scale) for w, n in bad.items() if 2 < len(w) <= _PART}
        # Twice the log-likelihood ratio: words that are this much more common in toxic texts are hardly so by chance.
        share = scale / (1 + scale)
        surprise = {w: 2 * bad[w] * np.log(bad[w] / (bad[w] + good[w]) / share) for w, x in purity.items() if x > LEAST_PURITY}
        ranked = sorted(surprise, key=lambda w: (-surprise[w], w))
        telling = ranked[: max(LEAST_TELLING, sum(x > LEAST_SURPRISE for x in surprise.values()))]
        common = [w for w, _ in sorted(good.items(), key=lambda x: (-x[1], x[0])) if 4 <= len(w) <= _PART and w not in surprise]
        # Landmarks are the most telling words and some common ones.
        self.kernel = SubsequenceKernel(_central(telling[:500], [surprise[w] for w in telling[:500]], LANDMARKS) + common[: LANDMARKS // 4] or ["none"])
        values, vectors = np.linalg.eigh(self.kernel(self.kernel.landmarks))
        kept = values > 1e-4 * max(values[-1], 1e-9)
        self.whiten = vectors[:, kept] / np.sqrt(values[kept])
        self.weights, self.base = np.zeros(kept.sum()), -1.0
        self.slope, self.shift = 4.0, 0.0
        self.known: dict[str, float] = {}
        witnesses = telling
        others = [w for w in sorted(good, key=lambda w: (-good[w], w)) if purity.get(w, 0) < 0.5][:10_000]
        for _ in range(3 if witnesses else 0):
            self._fit(witnesses, others)
            self.known.clear()
            worst = Counter(max(d, key=lambda w: (self.known[w], w)) for d, s in zip(toxic, self.margins(toxic)) if s > 0)
            witnesses = sorted({*telling, *(w for w in worst if w in surprise and bad[w] > 1)})
            self.margins(clean)
            closest = sorted((w for w in good if purity.get(w, 0) < 0.5), key=lambda w: (-self.known[w], w))[:2000]
            others = sorted({*others, *closest})
        self._calibrate(np.array(self.margins(toxic_kept)), np.array(self.margins(clean_kept)))

    def _fit(self, bad: list[str], good: list[str]) -> None:
        """Support vector machine with squared hinge loss, solved by Newton's method; both sides weigh the same."""
        x = self.kernel([_parts(w)[0] for w in bad + good]) @ self.whiten
        x = np.column_stack([x, np.ones(len(x))])
        y = np.repeat([1.0, -1.0], [len(bad), len(good)])
        weight = np.repeat([0.5 / len(bad), 0.5 / len(good)], [len(bad), len(good)])
        w = np.zeros(x.shape[1])
        for _ in range(30):
            inside = y * (x @ w) < 1
            part = x[inside] * weight[inside, None]
            new = np.linalg.solve(part.T @ x[inside] + PENALTY * np.eye(len(w)), part.T @ y[inside])
            if np.allclose(new, w, atol=1e-6):
                break
            w = new
        self.weights, self.base = w[:-1], w[-1]

    def _calibrate(self, toxic: np.ndarray, clean: np.ndarray) -> None:
        """Set the threshold where the fewest documents are on the wrong side. Toxic texts without any telling word say nothing about it."""
        toxic = toxic[toxic > -0.5]
        if not len(toxic) or not len(clean):
            return
        cut = np.unique(np.concatenate([toxic, clean]))
        errors = np.searchsorted(np.sort(toxic), cut) + len(clean) - np.searchsorted(np.sort(clean), cut)
        best = cut[errors <= errors.min() + 1e-9]
        below = clean[clean < best[0]]
        self.shift = -(best[0] + (below.max() if len(below) else best[0])) / 2

    def margins(self, documents: list[set[str]]) -> list[float]:
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        new = list({w for d in documents for w in d if w not in self.known})
        parts = [_parts(w) for w in new]
        values = self.kernel([p for ps in parts for p in ps]) @ (self.whiten @ self.weights) + self.base if new else ()
        at = 0
        for word, ps in zip(new, parts):
            self.known[word] = float(max(values[at : at + len(ps)]))
            at += len(ps)
        return [max(map(self.known.__getitem__, d), default=self.base) for d in documents]

    def score(self, texts: list[str]) -> np.ndarray:
        margins = np.array(self.margins([words_of(t) for t in texts]))
        return 1 / (1 + np.exp(-self.slope * (margins + self.shift).clip(-8, 8)))


def held_out():
    """Documents that no model learns from: CRC-32 of the id as text is divisible by 5."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model learned from at most ``DOCUMENTS_PER_LABEL`` documents of either label, taken by a hash of their id."""
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(DOCUMENTS_PER_LABEL) for k in (0, 1)]
    # The limits bound what is broadcast and what is collected.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1]).distinct()), "doc_id").limit(3 * DOCUMENTS_PER_LABEL).toLocalIterator()
    words: dict[int, list[set[str]]] = {0: [], 1: []}
    for row in rows:
        words[row["toxic"]].append(words_of(row["text"] or ""))
    return ToxicityModel(words[1], words[0])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each whole text is toxic, learned from ``labels``; an empty or null text scores as its lack of words does.

    One row per row of ``docs``. Of ``docs`` only doc_id and text are looked at, of ``labels`` doc_id and toxic.
    """
    ship_package(docs.sparkSession)
    model = train(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            scores = model.score([t or "" for t in part.column("text").to_pylist()])
            columns = [part.column("doc_id"), part.column("held_out"), pa.array(scores, pa.float64()), pa.array(scores >= 0.5).cast(pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(score, SCORED)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text isn't predicted to be toxic."""
    ship_package(docs.sparkSession)
    model = train(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            yield part.filter(pa.array(model.score([t or "" for t in part.column("text").to_pylist()]) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
