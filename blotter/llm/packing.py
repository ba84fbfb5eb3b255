"""Packing of tokenized documents into training sequences with next to no padding.

Each task packs the documents of its own partition, so nothing is shuffled. A document is cut at
multiples of the sequence length; what is left of it, its tail, stays whole. Tails are combined by
minimum bin slack: a subset-sum table over the remaining tail lengths, held as bits of one integer,
finds the combination that comes closest to a full sequence, and walking the table backwards gives
how many tails of each length it takes. A few tails are set aside with their tokens. They are cut to
fill the sequences that no combination fills, and what then remains is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from blotter.llm.bytes import BYTE_CHARACTERS
from blotter.llm.workers import Memo, kept_between_tasks, tokenizer_file
from blotter.session import ship_package

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_COLUMNS = [x.split()[0] for x in PIECES.split(", ")]

# Sequences are numbered from this multiple of the partition's number.
_SEQUENCES_PER_PARTITION = 1 << 36
# A comma or full stop before a blank and after a character other than a letter or digit.
_MARKS_TOGETHER = re.compile(r"[,.](?<=[^\w ][,.]|_[,.])(?= )")


class RunIds:
    """Packed token ids (little-endian, 32 bits) of texts.

    The tokenizer drops white space and joins nothing across it, so the ids of a text are those of its runs
    of other characters, which are made once and remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.runs = Memo(self.encode)

    def encode(self, run: str) -> bytes:
        small = run.lower() if run.isascii() else "".join(map(str.lower, run))
        # One word: straight to the merges. A small letter may come with a mark, which is no letter.
        if run.isalpha() and small.isalpha() and is_normalized("NFC", run):
            ids = [t.id for t in self.tokenizer.model.tokenize(small.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
        else:
            ids = self.tokenizer.encode(run, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def of(self, text: str) -> bytes:
        text = text.replace("\n", " ")
        if not _MARKS_TOGETHER.search(text):  # a mark that ends a word alone is a token of its own
            text = text.replace(", ", " , ").replace(". ", " . ")
        return b"".join(map(self.runs.__getitem__, text.split(" ")))


@kept_between_tasks
def run_ids(path: str) -> RunIds:
    return RunIds(path)


def fullest(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many of each length to take, with at most ``counts`` of each, so that their sum comes closest to ``room``.

    ``lengths`` are the keys of ``counts``, ascending.
    """
    reached, steps, mask = 1, [], (2 << room) - 1
    for i in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[i]
        left, share = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            share = min(share, left)
            steps.append((length, share, reached))
            reached |= reached << length * share & mask
            left, share = left - share, share * 2
        if reached >> room & 1:
            break
    total, taken = reached.bit_length() - 1, defaultdict(int)
    for length, share, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += share
            total -= length * share
    return dict(taken)


def combinations(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Combinations of lengths that use up ``counts``, each with how many sequences repeat it."""
    counts = dict(counts)
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        taken = fullest(counts, lengths, capacity - longest)
        counts[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in taken.items())
        for k, n in taken.items():
            counts[k] -= n * times
            if not counts[k]:
                lengths.pop(bisect_left(lengths, k))
        yield taken, times


def pack_partition(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end: int, first: int) -> Iterator[pa.RecordBatch]:
    """Pieces of one partition's documents; ``first`` is the number of its first sequence."""
    ids_of, end_id = run_ids(tokenizer), array("I", [end]).tobytes()
    rows: list[tuple] = []
    tails: dict[int, list[tuple]] = defaultdict(list)
    aside: list[tuple] = []
    aside_tokens, sequence = 0, first

    def flush() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], _COLUMNS)
        rows.clear()
        return made

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = ids_of.of(text.as_py() or "") + end_id
            total = len(ids) // 4
            for start in range(0, total, capacity):
                part = ids[4 * start : 4 * (start + capacity)]
                length, crc = len(part) // 4, zlib.crc32(part)
                if length == capacity:
                    rows.append((doc_id, start, length, crc, total, sequence, 0))
                    sequence += 1
                elif aside_tokens < 2 * capacity:
                    aside.append((doc_id, start, part, total))
                    aside_tokens += length
                else:
                    tails[length].append((doc_id, start, length, crc, total))
            if len(rows) >= 10_000:
                yield flush()

    def cut(room: int, offset: int) -> None:
        """Fill ``room`` tokens of the current sequence from the tails set aside, as far as they go."""
        while room and aside:
            doc_id, start, part, total = aside.pop()
            taken, rest = part[: 4 * room], part[4 * room :]
            rows.append((doc_id, start, len(taken) // 4, zlib.crc32(taken), total, sequence, offset))
            room, offset = room - len(taken) // 4, offset + len(taken) // 4
            if rest:
                aside.append((doc_id, start + len(taken) // 4, rest, total))

    for taken, times in combinations({k: len(v) for k, v in tails.items()}, capacity):
        for _ in range(times):
            offset = 0
            for length, n in taken.items():
                for _ in range(n):
                    rows.append((*tails[length].pop(), sequence, offset))
                    offset += length
            cut(capacity - offset, offset)
            sequence += 1
            if len(rows) >= 10_000:
                yield flush()
    while aside:
        left = sum(len(x[2]) for x in aside) // 4
        cut(capacity if left >= capacity else 1 << left.bit_length() - 1, 0)
        sequence += 1
    if rows:
        yield flush()


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece of a document: where it starts in the document and where it lies in which sequence.

    Every row of ``docs`` is a document of its own, repeated or not. A null or empty text still has its
    end-of-document token; a null doc_id is passed on. Other columns are not looked at. An empty table gives none.
    """
    ship_package(docs.sparkSession)
    path = tokenizer or tokenizer_file("word_bpe_49k.json")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_partition(batches, path, capacity, end, TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
