"""Token counts that follow edits without encoding a document again.

A document's count tree has one leaf for about each word, with its characters and its tokens, and above
the leaves the sums of each two neighbours. An edit finds its leaves by walking down the character sums.
Only these leaves, and their neighbours as far as a token could reach across, are encoded again; then the
sums above them are brought up to date.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.byte_pairs import BLANK, BytePairs, byte_pairs
from blotter.llm.workers import blocks, tokenizer_file
from blotter.session import ship_package

EDITS = "array<struct<at:long, removed:long, inserted:string>>"
COUNTED = "doc_id long, n_tokens long, leaves binary"
RECOUNTED = "doc_id long, n_tokens_before long, n_tokens long, n_edits long, n_chars long, chars_encoded long"


class CountTree:
    """Characters and tokens of a text by leaf, with sums over ever larger parts."""

    def __init__(self, leaves: np.ndarray):
        """``leaves``: one row of characters and tokens for each."""
        self.levels = [leaves if len(leaves) else np.zeros((1, 2), np.int64)]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            if len(below) % 2:
                below = self.levels[-1] = np.vstack([below, np.zeros((1, 2), below.dtype)])
            self.levels.append(below[::2] + below[1::2])

    @property
    def tokens(self) -> int:
        return int(self.levels[-1][0, 1])

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds this character, and where the leaf starts; past the end, the last leaf."""
        leaf = start = 0
        for level in reversed(self.levels[:-1]):
            leaf *= 2
            left = int(level[leaf, 0])
            if char - start >= left and level[leaf + 1, 0]:
                start += left
                leaf += 1
        return leaf, start

    def replace(self, first: int, last: int, chars: int, tokens: int) -> None:
        """Put new sums into leaf ``first``, empty those after it up to ``last``, and update the sums above."""
        self.levels[0][first : last + 1] = 0
        self.levels[0][first] = chars, tokens
        for below, level in zip(self.levels, self.levels[1:]):
            first, last = first // 2, last // 2
            level[first : last + 1] = below[2 * first : 2 * last + 2 : 2] + below[2 * first + 1 : 2 * last + 2 : 2]


def count_tree(pairs: BytePairs, text: str) -> CountTree:
    pieces = pairs.pieces(text)
    leaves = np.empty((len(pieces), 2), np.int64)
    leaves[:, 0] = list(map(len, pieces))
    leaves[:, 1] = [len(ids) // 4 for ids in map(pairs.ids.__getitem__, pieces)]
    return CountTree(leaves)


def _parts(text: str, at: int) -> bool:
    """Whether both sides of this place are encoded alike without the other: something else before a blank or the end."""
    return at == 0 or not BLANK.match(text, at - 1) and (at == len(text) or bool(BLANK.match(text, at)))


def edit(pairs: BytePairs, tree: CountTree, text: str, at: int, removed: int, inserted: str) -> tuple[str, int]:
    """Apply one edit to the tree; returns the new text and how many characters were encoded for it."""
    at = min(max(at, 0), len(text))
    removed = min(max(removed, 0), len(text) - at)
    new = text[:at] + inserted + text[at + removed :]
    more, leaves = len(inserted) - removed, tree.levels[0]
    first, start = tree.leaf_at(at)
    while not _parts(new, start):
        first -= 1
        start -= int(leaves[first, 0])
    last, end = tree.leaf_at(at + removed)
    end += int(leaves[last, 0])
    while end < at + removed or end + more < len(new) and not _parts(new, end + more):
        last += 1
        end += int(leaves[last, 0])
    region = new[start : end + more]
    tree.replace(first, last, len(region), len(pairs.encode(region)))
    return new, len(region)


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokens of each text and the leaves of its count tree, to be kept for later edits.

    One row per row of ``docs``; a null text counts as empty. Other columns are not looked at.
    """
    ship_package(docs.sparkSession)
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(path)
        for part in blocks(batches, using=byte_pairs):
            trees = [count_tree(pairs, t or "") for t in part.column("text").to_pylist()]
            leaves = [t.levels[0].astype(np.int32).tobytes() for t in trees]
            columns = [part.column("doc_id"), pa.array([t.tokens for t in trees], pa.int64()), pa.array(leaves, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "leaves"])

    return docs.select("doc_id", "text").mapInArrow(count, COUNTED)


def recount_tokens(edited: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokens before and after the edits of each document, applied in their order.

    ``edited`` has doc_id, text (before the edits), ``edits`` of type ``EDITS`` and, if it was kept, the column
    ``leaves`` of the document's count tree; without it the tree is built first. Positions are characters of the
    text as earlier edits leave it, and are held within it. Null edits and null fields change nothing.
    """
    ship_package(edited.sparkSession)
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    leaves = F.col("leaves") if "leaves" in edited.columns else F.lit(None).cast("binary").alias("leaves")

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(path)
        for part in blocks(batches, using=byte_pairs):
            rows = []
            for doc_id, text, edits, kept in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "edits", "leaves"))):
                text, encoded, applied = text or "", 0, 0
                tree = count_tree(pairs, text) if kept is None else CountTree(np.frombuffer(kept, np.int32).reshape(-1, 2).astype(np.int64))
                before = tree.tokens
                for e in edits or ():
                    if e and e["at"] is not None:
                        text, chars = edit(pairs, tree, text, e["at"], e["removed"] or 0, e["inserted"] or "")
                        encoded, applied = encoded + chars, applied + 1
                rows.append((doc_id, before, tree.tokens, applied, len(text), encoded))
            names = [x.split()[0] for x in RECOUNTED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names)

    return edited.select("doc_id", "text", F.col("edits").cast(EDITS).alias("edits"), leaves).mapInArrow(recount, RECOUNTED)
