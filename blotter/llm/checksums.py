"""CRC-32 of many short byte strings at once, column by column of matrices of equally long ones."""

from __future__ import annotations

import numpy as np

# Longer strings are cut into blocks of so many bytes, whose checksums are then put together.
BLOCK = 64
_ALL = np.uint32(0xFFFFFFFF)


def _after_zeros(register: np.ndarray, count: int) -> np.ndarray:
    for _ in range(count):
        register = TABLE[register & 255] ^ (register >> 8)
    return register


def _byte_table() -> np.ndarray:
    """What each last byte does to the rest of the register, for the reflected polynomial 0xEDB88320."""
    register = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        register = np.where(register & 1, (register >> 1) ^ np.uint32(0xEDB88320), register >> 1)
    return register


TABLE = _byte_table()
# What a block of zeros does to each byte of a register, from the lowest byte up.
_BLOCK_SHIFT = _after_zeros(np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None], BLOCK)


def _shifted(shift: np.ndarray, register: np.ndarray) -> np.ndarray:
    return shift[0][register & 255] ^ shift[1][(register >> 8) & 255] ^ shift[2][(register >> 16) & 255] ^ shift[3][register >> 24]


def _by_columns(columns: np.ndarray, register: np.ndarray) -> np.ndarray:
    """Registers of all strings after their bytes; row j of ``columns`` holds byte j of each string."""
    for column in columns:
        register = TABLE[(register ^ column) & 255] ^ (register >> 8)
    return register


def _long(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Checksums of strings of up to ``width`` blocks, a power of two.

    Zeros ahead of a string leave an empty register as it is, which makes strings of different lengths equally long.
    The checksums of neighbouring blocks are put together until one is left of each string.
    """
    at = np.arange(width * BLOCK) - width * BLOCK + lengths[:, None]
    padded = np.where(at >= 0, data[starts[:, None] + np.maximum(at, 0)], 0).astype(np.uint8)
    padded[(at >= 0) & (at < 4)] ^= 255
    register = _by_columns(padded.reshape(-1, BLOCK).T, np.zeros(len(starts) * width, np.uint32)).reshape(len(starts), width)
    shift = _BLOCK_SHIFT
    while register.shape[1] > 1:
        register = _shifted(shift, register[:, 0::2]) ^ register[:, 1::2]
        shift = _shifted(shift, shift)
    return register[:, 0]


def crc32(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each string ``data[start:start + length]``."""
    blocks = -(-lengths // BLOCK)
    kinds = np.where(blocks <= 1, lengths, -(1 << np.ceil(np.log2(np.maximum(blocks, 1))).astype(np.int64)))
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(kinds, kind="stable")
    edges = np.flatnonzero(np.diff(kinds[order])) + 1
    for rows in np.split(order, edges) if len(order) else []:
        kind = int(kinds[rows[0]])
        if kind >= 0:
            columns = data[starts[rows] + np.arange(kind)[:, None]]
            found[rows] = _by_columns(columns, np.full(len(rows), _ALL))
        else:
            found[rows] = _long(data, starts[rows], lengths[rows], -kind)
    return found ^ _ALL
