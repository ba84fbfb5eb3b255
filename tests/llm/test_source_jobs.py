"""Resampling, mixing and comparing sources, against plain versions. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import divergence, mixing, resampling
from blotter.llm.checksums import crc32

SCHEMA = "doc_id long, text string, lang string, source string, size int, term string"
LOWER = {c: c + 32 for c in range(65, 91)}
VOCABULARY = "river Stone cloud lamp été 12 a-b Straße 日本 x_y garden paper's".split()


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return r.choice([" ", "\n", "  "]).join(r.choice(VOCABULARY[: 4 + seed % 9]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, 3 * i), ["en", "de", None][i % 3], ["web", "books", "İx", None, "a"][i % 5], 7, "x") for i in range(60)]
    rows += [(100, None, "en", "web", None, None), (101, "", "", "", 1, None), (102, " \t ", "fr", "only", 1, None), (103, "é" * 3000 + " " + "q" * 300, "en", "web", 1, None)]
    rows += [(104, prose(4, 40), "en", "books", 1, None)] * 2 + [(105, "word " * 20000, "en", "web", 1, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_checksums_of_any_length():
    r = random.Random(1)
    texts = [r.randbytes(n) for n in [*range(1, 70), 127, 128, 129, 129, 256, 257, 5000]]
    lengths = np.array([len(t) for t in texts])
    found = crc32(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths)
    assert found.tolist() == [zlib.crc32(t) for t in texts]


def features(text: str | None, longest: int) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_buckets_of_runs_of_words(docs, longest):
    texts = [r["text"] for r in docs.collect()]
    buckets, owner, _ = resampling.feature_buckets(pa.array(texts), 1000, longest)
    found = defaultdict(Counter)
    for b, o in zip(buckets.tolist(), owner.tolist()):
        found[o][b] += 1
    for i, text in enumerate(texts):
        assert found[i] == Counter(zlib.crc32(f.encode()) % 1000 for f in features(text, longest))


def test_draws_are_the_highest_scores(spark, docs):
    target = spark.createDataFrame([("river river stone",), (None,), ("garden",)], "text string")
    rows = docs.select("doc_id", "text").collect()
    count = [Counter(zlib.crc32(f.encode()) % 10000 for r in t for f in features(r["text"], 1)) for t in (rows, target.collect())]
    s, t = (sum(c.values()) for c in count)
    gain = [math.floor(1000 * math.log((count[1][b] + 1) * (s + 10000) / ((count[0][b] + 1) * (t + 10000)))) for b in range(10000)]
    want = []
    for r in rows:
        own = [gain[zlib.crc32(f.encode()) % 10000] for f in features(r["text"], 1)]
        weight = sum(own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{r['doc_id']}".encode()).hexdigest()[:8], 16)
        want.append([r["doc_id"], len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    long = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[3], w[0]))
    for rank, w in enumerate(long[: 30 * len(long) // 100], 1):
        w[4] = rank
    found = resampling.resample(docs, target, percent=30).select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, want))


def test_nothing_to_draw_from(spark, docs):
    empty = docs.where("false")
    assert resampling.resample(empty, empty).collect() == []
    assert resampling.resample(docs, empty).count() == docs.count()
    assert mixing.mix_sources(empty).collect() == []
    assert divergence.source_divergence(empty).collect() == []


@pytest.mark.parametrize("count", [1, 2, 3, 100, 1025])
def test_permutation_reaches_every_number_once(spark, count):
    found = spark.range(count).select(mixing.permuted(F.col("id"), F.lit(count).cast("long"), F.lit(5))).collect()
    assert sorted(r[0] for r in found) == list(range(count))


def test_sources_get_their_share(docs):
    rows = docs.select("doc_id", "source", "text").collect()
    sizes = Counter()
    for r in rows:
        sizes[r["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
    names = [*sorted(s for s in sizes if s is not None), None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    full, level = set(), 0
    while True:
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)) / sum(weight[s] for s in names if s not in full)
        above = {s for s in names if weight[s] * level > 2 * sizes[s]}
        if above <= full:
            break
        full |= above
    mix = mixing.mix_sources(docs, block=16).collect()
    taken = Counter()
    for r in mix:
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(2 * sizes[r["source"]] if r["source"] in full else weight[r["source"]] * level)
    assert Counter(r["doc_id"] for r in mix) == Counter(r["doc_id"] for r in rows)
    for r in mix:
        assert abs(taken[r["source"]] - r["target"]) <= 0.5
    again = mixing.mix_sources(docs.repartition(7), block=16).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, mix))


def test_divergence_of_sources_is_exact(docs, monkeypatch):
    monkeypatch.setattr(divergence, "_CELLS", 8)  # several tasks for each language
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for r in docs.collect():
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r["text"] or "")]
        counts[r["lang"] or "", r["source"] or ""].update(terms)
        held[r["lang"] or ""].update(set(terms))
    want = []
    for lang, documents in held.items():
        kept = [t for t, n in documents.items() if n >= 3]
        own = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        whole = shares(sum(own.values(), Counter()))
        share = {s: shares(c) for s, c in own.items()}
        for s, p in share.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode(), other) for other, q in share.items() if other != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in kept if own[s][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:5])):
                want += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    found = divergence.source_divergence(docs, top_terms=5).collect()
    assert Counter(map(tuple, found)) == Counter(want)
    assert any(r["part"] == "pair" and r["value"] for r in found)


def test_shares_of_huge_counts_do_not_overflow():
    total = 4 * 10**15
    found = divergence.billionths(np.array([0, 12345, total]), total, 1000)
    assert found.tolist() == [1 + 10**9 * (c + 1) // (total + 1000) for c in (0, 12345, total)]
