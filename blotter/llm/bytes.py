"""Byte-level alphabet of public BPE vocabularies: each byte is written as one printable character."""

from __future__ import annotations


def _characters() -> dict[int, str]:
    """Printable Latin-1 bytes stand for themselves; the others take the characters from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) if b in printable else chr(0x100 + others.index(b)) for b in range(256)}


BYTE_CHARACTERS = _characters()
CHARACTER_BYTES = {ord(c): b for b, c in BYTE_CHARACTERS.items()}
