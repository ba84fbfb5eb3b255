"""Secrets in texts: known formats, and whatever else a small convolutional network takes for a secret.

The known formats are found by pattern. What they find in all documents labels the network's examples: a
candidate inside a finding is a secret, any other is not. The network reads the characters of a candidate with
those around it. Secrets are also shown with the surroundings of other candidates, so that it learns to tell a
secret without the word "password" before it. All examples are dealt into blocks. In each round every block
trains the network on its own, and the mean of these networks begins the next one. The output is calibrated on
examples held back, and the threshold is the highest that still finds a set share of the secrets among them.
"""

from __future__ import annotations

import copy
import hashlib
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.workers import blocks
from blotter.session import ship_package, stored

FOUND = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
REDACTED = "[secret]"

KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A candidate is a long word with a digit in it.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=@.-]{16,}")
_DIGIT = re.compile(r"[0-9]")

_KEY_CHARACTERS = (string.ascii_letters + string.digits).encode()

# Characters read before, in and after a candidate; longer candidates are read in several windows.
BEFORE, INSIDE, AFTER = 16, 40, 12
# About so many examples make a block; each has at least so many secrets and others, if need be the same as other blocks.
BLOCK, FEW = 50_000, 400
# Rounds of training, and how many examples a block shows in each, if that takes no more than so many passes over it.
ROUNDS, SHOWN, PASSES = 3, 50_000, 4
# Outputs of the network are counted in steps of one part in so many, up to a limit where they are as good as certain.
STEPS, LARGEST = 100, 30
LEAST_RECALL, MOST_FALSE = 0.99, 0.002
# File names, paths and identifiers put together from a document's own words are harmless candidates as well.
_PLAIN_WORD = re.compile(r"[A-Za-z]{2,12}")
_JOINTS, _ENDINGS = ("_", "-", "/", ".", ""), (".pdf", ".txt", ".html", "", "/", ".csv", ".jpg", "")


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every finding of a known format, in order."""
    found = []
    small = text.lower()
    if any(map(small.__contains__, _ASSIGN_WORDS)):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0])]


def _codes(text: str) -> np.ndarray:
    """Characters as numbers below 128; 1 stands for everything beyond ASCII."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(codes < 128, codes, 1).astype(np.uint8)


def windows(text: str, start: int, end: int) -> np.ndarray:
    """The candidate's characters with those around it, a row for each ``INSIDE`` characters; 0 where there are none."""
    rows = []
    for at in range(start, end, INSIDE):
        row = np.zeros(BEFORE + INSIDE + AFTER, np.uint8)
        before, inside, after = _codes(text[max(0, start - BEFORE) : start]), _codes(text[at : min(end, at + INSIDE)]), _codes(text[end : end + AFTER])
        row[BEFORE - len(before) : BEFORE] = before
        row[BEFORE : BEFORE + len(inside)] = inside
        row[BEFORE + INSIDE : BEFORE + INSIDE + len(after)] = after
        rows.append(row)
    return np.array(rows)


class SecretNetwork:
    """Character embedding, one convolution, the strongest response before, in and after the candidate, a logistic output."""

    EMBEDDED, WIDTH, FILTERS = 8, 5, 24
    PARTS = (slice(0, BEFORE - 4), slice(BEFORE, BEFORE + INSIDE - 4), slice(BEFORE + INSIDE, None))

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        self.weights = [
            r.normal(0, 0.5, (128, self.EMBEDDED)),
            r.normal(0, (self.WIDTH * self.EMBEDDED) ** -0.5, (self.WIDTH * self.EMBEDDED, self.FILTERS)),
            np.zeros(self.FILTERS),
            r.normal(0, 0.1, 3 * self.FILTERS),
            np.zeros(1),
        ]
        self.weights = [w.astype(np.float32) for w in self.weights]
        self.slope, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _forward(self, x: np.ndarray):
        embedding, kernel, bias, out, base = self.weights
        read = embedding[x]
        width = x.shape[1] - self.WIDTH + 1
        spread = np.concatenate([read[:, i : i + width] for i in range(self.WIDTH)], axis=2)
        response = np.maximum(spread @ kernel + bias, 0)
        strongest = [response[:, p].argmax(axis=1) + (p.start or 0) for p in self.PARTS]
        pooled = np.concatenate([np.take_along_axis(response, i[:, None], 1)[:, 0] for i in strongest], axis=1)
        return spread, strongest, pooled, pooled @ out + base

    def fit(self, x: np.ndarray, y: np.ndarray, passes: int = 12, size: int = 128, rate: float = 4e-3) -> None:
        """Adam on the logistic loss, in which secrets and other candidates weigh the same."""
        r = np.random.default_rng(11)
        weight = np.where(y > 0, 0.5 / max(y.mean(), 1e-6), 0.5 / max(1 - y.mean(), 1e-6)).astype(np.float32)
        mean, square, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(passes):
            order = r.permutation(len(x))
            for i in range(0, len(x), size):
                rows = order[i : i + size]
                step += 1
                for k, g in enumerate(self._gradients(x[rows], y[rows], weight[rows])):
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        embedding, kernel, bias, out, base = self.weights
        spread, strongest, pooled, logit = self._forward(x)
        error = (weight * (_logistic(logit) - y) / len(x)).astype(np.float32)
        d_pooled = error[:, None] * out * (pooled > 0)
        d_kernel, d_embedding = np.zeros_like(kernel), np.zeros_like(embedding)
        rows = np.arange(len(x))[:, None]
        for k, at in enumerate(strongest):
            d = d_pooled[:, k * self.FILTERS : (k + 1) * self.FILTERS]
            d_kernel += np.einsum("nfe,nf->ef", spread[rows, at], d)
            d_read = (d[:, :, None] * kernel.T).reshape(*d.shape, self.WIDTH, self.EMBEDDED)
            read = x[rows[:, :, None], at[:, :, None] + np.arange(self.WIDTH)].ravel()
            d_read = d_read.reshape(len(read), self.EMBEDDED)
            for e in range(self.EMBEDDED):
                d_embedding[:, e] += np.bincount(read, d_read[:, e], len(embedding))
        d_bias = d_pooled.reshape(len(x), 3, -1).sum(axis=(0, 1))
        return [d_embedding, d_kernel, d_bias, pooled.T @ error, error.sum(keepdims=True)]

    def calibrate(self, steps: np.ndarray, secret: np.ndarray, n: np.ndarray) -> None:
        """Fit slope and shift of the output to held-out examples, ``n`` of them in each of ``steps``, then set the threshold.

        It is as low as the share ``MOST_FALSE`` of harmless candidates allows, but never so high that more secrets are missed than ``LEAST_RECALL`` allows.
        """
        logit, secrets = (steps + 0.5) / STEPS, n[secret].sum()
        target = np.where(secret, (secrets + 1) / (secrets + 2), 1 / (n.sum() - secrets + 2))
        for _ in range(500):
            error = (_logistic(self.slope * logit + self.shift) - target) * n / n.sum()
            self.slope -= 0.05 * float((error * logit).sum())
            self.shift -= 0.05 * float(error.sum())
        enough = _reached(steps[secret], n[secret], 1 - LEAST_RECALL) / STEPS
        clean = (_reached(steps[~secret], n[~secret], 1 - MOST_FALSE) + 1) / STEPS
        enough, clean = (float(_logistic(self.slope * x + self.shift)) for x in (enough, clean))
        self.threshold = min(enough, max(0.5, clean))

    def set_weights(self, flat: np.ndarray) -> None:
        ends = np.cumsum([w.size for w in self.weights])[:-1]
        self.weights = [part.reshape(w.shape) for part, w in zip(np.split(flat, ends), self.weights)]

    def steps(self, x: np.ndarray) -> np.ndarray:
        """The output before calibration, in whole steps."""
        return np.floor(np.clip(self._forward(x)[3], -LARGEST, LARGEST) * STEPS).astype(np.int32)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * self._forward(x)[3] + self.shift)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _reached(steps: np.ndarray, n: np.ndarray, share: float) -> int:
    """The smallest step that more than ``share`` of the examples do not exceed."""
    order = np.argsort(steps)
    return int(steps[order][np.searchsorted(np.cumsum(n[order]), share * n.sum(), "right").clip(max=len(steps) - 1)])


def harmless(text: str, seed: int) -> str:
    """A made-up file name, path or identifier with a number in it, out of two to five words of ``text``."""
    r = np.random.default_rng(seed)
    words = _PLAIN_WORD.findall(text) or ["file"]
    first, joint = int(r.integers(len(words))), _JOINTS[r.integers(len(_JOINTS))]
    chosen = [w.title() if not joint else w for w in words[first : first + int(r.integers(2, 6))]]
    chosen.insert(int(r.integers(len(chosen) + 1)), str(r.integers([10, 100, 3000, 100_000_000][r.integers(4)])))
    return joint.join(chosen) + _ENDINGS[r.integers(len(_ENDINGS))]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The secrets of all texts, without what names them, all other candidates, and two harmless names for each text."""
    for part in blocks(batches):
        rows = []
        for text in part.column("text").to_pylist():
            text = text or ""
            known = known_spans(text)
            for start, kind, end in known:
                start = max(start, end - len(_ASSIGN.match(text, start)[2])) if kind == 0 else start
                rows.append((windows(text, start, end)[0].tobytes(), 1))
            rows += [(windows(text, s, e)[0].tobytes(), 0) for s, e in candidates(text) if not any(a < e and s < b for a, _, b in known)]
            for seed in range(2):
                at = zlib.crc32(text.encode(), seed)
                name, place = harmless(text, at), at % (len(text) + 1)
                whole = f"{text[max(0, place - BEFORE) : place]} {name} {text[place : place + AFTER]}"
                start = min(place, BEFORE) + 1
                rows.append((windows(whole, start, start + len(name))[0].tobytes(), 0))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), pa.int32()))], ["window", "secret"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All examples of a task in one row."""
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
    if table:
        columns = [b"".join(table["window"].to_pylist()), bytes(table["secret"].to_pylist()), bytes(table["held"].to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], ["windows", "secret", "held"])


def _lessons(batches: Iterator[pa.RecordBatch], held: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows and labels of each block, those held back or the others, with keys of unknown formats added to the secrets."""
    for row in (r for b in batches for r in b.to_pylist()):
        secret, back = (np.frombuffer(row[c], np.uint8) for c in ("secret", "held"))
        x = np.frombuffer(row["windows"], np.uint8).reshape(len(secret), -1)
        known, others = (x[(secret == k) & ((back == held) | (back == 2))] for k in (1, 0))
        if len(known) and len(others):
            anew = unknown_formats(known, others)
            yield np.concatenate([known, anew, others]), np.repeat(np.array([1, 0], np.float32), [len(known) + len(anew), len(others)])


def unknown_formats(known: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Secrets written anew in letters and digits of both cases, in the surroundings of other candidates; few are shown more often."""
    again = np.resize(np.arange(len(known)), max(len(known), FEW, len(others) // 3))
    anew, around = known[again], others[np.arange(len(again)) % len(others)]
    anew[:, :BEFORE], anew[:, BEFORE + INSIDE :] = around[:, :BEFORE], around[:, BEFORE + INSIDE :]
    r = np.random.default_rng(5)
    characters = r.choice(np.frombuffer(_KEY_CHARACTERS, np.uint8), (len(anew), INSIDE))
    # Many services start their keys with a short name.
    characters[::2, :3], characters[::2, 3] = r.integers(ord("a"), ord("z") + 1, characters[::2, :3].shape), r.choice([ord("_"), ord("-")], len(characters[::2]))
    anew[:, BEFORE : BEFORE + INSIDE] = np.where(np.arange(INSIDE) < r.integers(18, INSIDE + 1, (len(anew), 1)), characters, 0)
    return anew


def example_blocks(docs: DataFrame) -> DataFrame | None:
    """All examples of ``docs``, a block in each row; None if there are no secrets or no others.

    Every fifth example is held back (1), unless there are too few to do without: these serve for both (2).
    """
    found = docs.select("text").mapInArrow(_examples, "window binary, secret int").distinct()
    found = stored(found.withColumn("held", (F.pmod(F.xxhash64("window", F.lit("held")), F.lit(5)) == 4).cast("int")), "examples")
    counts = {(r["secret"], r["held"]): r["count"] for r in found.groupBy("secret", "held").count().collect()}
    secrets, others = (sum(n for (k, _), n in counts.items() if k == kind) for kind in (1, 0))
    if not secrets or not others:
        return None
    if len(counts) < 4 or min(secrets, others) < 5:
        found = found.withColumn("held", F.lit(2))
    number = -(-(secrets + others) // BLOCK)
    shown = F.when(F.col("secret") == 1, min(number, -(-number * FEW // secrets))).otherwise(min(number, -(-number * FEW // others)))
    turn = F.explode(F.sequence(F.lit(1), shown))
    dealt = found.select("*", turn.alias("turn")).withColumn("block", F.pmod(F.xxhash64("window") + F.col("turn"), F.lit(number)).cast("int"))
    dealt = dealt.repartitionById(number, "block").sortWithinPartitions("window").select("window", "secret", "held")
    return stored(dealt.mapInArrow(_packed, "windows binary, secret binary, held binary"), "blocks")


def train(docs: DataFrame) -> SecretNetwork | None:
    """A network trained on the known findings and all other candidates of all documents.

    One secret is enough to learn from; without any there is nothing to learn, and None is returned.
    """
    examples = example_blocks(docs)
    if examples is None:
        return None
    network = SecretNetwork()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y in _lessons(batches, held=False):
            own = copy.deepcopy(network)
            own.fit(x, y, passes=min(PASSES, -(-SHOWN // len(x))))
            # Whole numbers add up to the same mean in any order.
            weights = np.round(np.concatenate([w.ravel() for w in own.weights]).astype(np.float64) * 1e9).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights), dtype=np.int32)), pa.array(weights)], ["place", "weight"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y in _lessons(batches, held=True):
            steps = np.concatenate([network.steps(x[i : i + 1000]) for i in range(0, len(x), 1000)])
            yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(y.astype(np.int32))], ["step", "secret"])

    for _ in range(ROUNDS):
        means = examples.mapInArrow(learn, "place int, weight long").groupBy("place").agg((F.sum("weight") / F.count("*") / 1e9).alias("mean"))
        network.set_weights(np.array([r["mean"] for r in means.orderBy("place").collect()], np.float32))
    judged = examples.mapInArrow(judge, "step int, secret int").groupBy("step", "secret").count().orderBy("step", "secret").collect()
    steps, secret, n = (np.array(c) for c in zip(*judged))
    network.calibrate(steps, secret == 1, n)
    return network


def all_spans(text: str, network: SecretNetwork | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Findings of the known formats, and these together with what the network adds outside them."""
    known = known_spans(text)
    added = []
    for start, end in candidates(text) if network else ():
        if not any(s < end and start < e for s, _, e in known) and network.predict(windows(text, start, end)).max() >= network.threshold:
            added.append((start, 3, end))
    return known, sorted(known + added)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Counts of the known formats in each text, and all spans as ``kind:start:end`` in code points, end exclusive.

    One row per row of ``docs``; a null text counts as empty. Columns other than doc_id and text are not looked at.
    """
    ship_package(docs.sparkSession)
    network = train(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in FOUND.split(", ")]
        types = [pa.int64()] * 4 + [pa.string()] * 2
        for part in blocks(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                known, spans = all_spans(text or "", network)
                counts = [sum(k == kind for _, k, _ in known) for kind in range(3)]
                rows.append((doc_id, *counts, hashlib.sha256(written(known).encode()).hexdigest(), written(spans)))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(find, FOUND)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``REDACTED``; all rows and columns stay, null texts stay null."""
    ship_package(docs.sparkSession)
    network = train(docs)

    def hide(text: str) -> str:
        parts, at = [], 0
        for start, _, end in all_spans(text, network)[1]:
            if end > at:
                parts += [text[at : max(at, start)], REDACTED if start >= at else ""]
                at = end
        return "".join(parts) + text[at:]

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            texts = [None if t is None else hide(t) for t in part.column("text").to_pylist()]
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(redact, docs.schema)
