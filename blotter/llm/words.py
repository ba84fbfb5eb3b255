"""Words of whole columns of texts, found on their UTF-8 bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from blotter.llm.workers import text_bounds

BLANK = 0x20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _alphabet(*ranges: tuple[int, int]) -> np.ndarray:
    inside = np.zeros(256, bool)
    for first, last in ranges:
        inside[first : last + 1] = True
    return inside


# Every byte of a character beyond ASCII is 0x80 or more, so whole characters are in or out.
LETTERS = _alphabet((ord("a"), ord("z")), (0x80, 0xFF))
LETTERS_AND_DIGITS = _alphabet((ord("0"), ord("9")), (ord("a"), ord("z")), (0x80, 0xFF))


class Words(NamedTuple):
    """The words of some texts: word i is ``data[starts[i]:starts[i] + lengths[i]]``, followed by one blank."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray  # of each text

    def column(self) -> pa.Array:
        """The words as UTF-8 bytes."""
        letters = np.ones(len(self.data), bool)
        letters[self.starts + self.lengths] = False
        bounds = np.concatenate([[0], np.cumsum(self.lengths)])
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.starts), [None, pa.py_buffer(bounds), pa.py_buffer(self.data[letters])])


def numbered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each value, the same for equal ones, and where each number occurs first."""
    encoded = column.dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.zeros(len(encoded.dictionary), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return codes, first


def words(column: pa.Array, alphabet: np.ndarray) -> Words:
    """Longest runs of characters in ``alphabet``, with A-Z lower-cased. A null text has no words."""
    data, bounds = text_bounds(column)
    data = _LOWER[data]
    inside = alphabet[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(bounds))
    for edge, at in ((opens, bounds[filled]), (closes, bounds[filled + 1] - 1)):
        edge[at] = inside[at]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    lengths = last - first + 1
    ends = np.cumsum(lengths + 1) - 1
    spaced = np.full(len(lengths) and int(ends[-1]) + 1, BLANK, np.uint8)
    letters = np.ones(len(spaced), bool)
    letters[ends] = False
    spaced[letters] = data[inside]
    return Words(spaced, ends - lengths, lengths, np.diff(np.searchsorted(first, bounds)))
