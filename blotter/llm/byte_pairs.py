"""Byte-level BPE encoding and decoding of whole documents."""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from blotter.llm.bytes import BYTE_CHARACTERS, CHARACTER_BYTES
from blotter.llm.merges import Merges
from blotter.llm.workers import Memo, blocks, kept_between_tasks, tokenizer_file
from blotter.session import ship_package

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

# White space as Unicode defines it, which leaves out the separators U+001C to U+001F.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split that byte-level vocabularies of this family are trained with.
_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
BLANK = regex.compile(f"[{_WHITE}]")
# Places where a text can't be cut before each blank, line break, comma and full stop: two blanks or marks together.
_UNCLEAR = re.compile(r"[\s,.\0](?:(?<=\0)|(?<=\s)(?:(?=[\s,.])|\Z)|(?<=[^\w\s][,.])|(?<=_[,.]))")


class BytePairs:
    """Ids of texts, and texts of ids, for one vocabulary."""

    def __init__(self, path: str):
        self.merges = Merges(path)
        added = {t["content"]: t["id"] for t in self.merges.settings["added_tokens"]}
        self.added = added
        self.either = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        vocabulary = self.merges.settings["model"]["vocab"] | added
        spelled = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            spelled[i] = token.encode() if i in added.values() else bytes(map(CHARACTER_BYTES.__getitem__, map(ord, token)))
        self.lengths = np.array([len(x) for x in spelled])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.decimal = [str(i) for i in range(len(spelled))]
        self.ids = Memo(self._piece_ids)

    def _piece_ids(self, piece: str) -> bytes:
        if piece in self.added:
            return array("I", [self.added[piece]]).tobytes()
        ids = array("I")
        for word in _WORDS.findall(piece):
            ids.extend(self.merges.encode(word.encode().decode("latin-1").translate(BYTE_CHARACTERS)))
        return ids.tobytes()

    def pieces(self, text: str) -> list[str]:
        """The text cut where no token can span, about one word each."""
        if self.either and any(map(text.__contains__, self.added)):
            return [p for part in self.either.split(text) for p in ([part] if part in self.added else self._plain_pieces(part))]
        return self._plain_pieces(text)

    def _plain_pieces(self, text: str) -> list[str]:
        if not text:
            return []
        if _UNCLEAR.search(text):
            return _WORDS.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").replace(",", "\0,").replace(".", "\0.").removeprefix("\0").split("\0")

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.ids.__getitem__, self.pieces(text))), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The bytes of each token, found by its offset in one table, side by side; broken characters are replaced."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.offsets[ids] - ends + lengths, lengths)
        return self.spelled[at].tobytes().decode("utf-8", "replace")


@kept_between_tasks
def byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and the token ids of each text as ``ids``; a null text has none. One row per row of ``docs``."""
    ship_package(docs.sparkSession)
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(path)
        for part in blocks(batches, using=byte_pairs):
            ids = [pairs.encode(t or "").astype(np.int32) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and the ``text`` that the column ``ids`` spells; null ids give a null text."""
    ship_package(encoded.sparkSession)
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(path)
        for batch in batches:
            texts = [None if x is None else pairs.decode(np.array(x, np.int64)) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trips(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Fingerprints of every text's ids and of what those ids decode to, made in one pass.

    One row per row of ``docs``, repeated or not; a null text counts as empty, and columns other than doc_id
    and text are not looked at.
    """
    ship_package(docs.sparkSession)
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")

    def trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(path)
        for part in blocks(batches, using=byte_pairs):
            counts, encoded, decoded = [], [], []
            for text in part.column("text").to_pylist():
                ids = pairs.encode(text or "")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(",".join(map(pairs.decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                decoded.append(hashlib.sha256(pairs.decode(ids).encode()).hexdigest())
            columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(trip, ENCODED)
