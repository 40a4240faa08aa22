"""Presence of hashed byte n-grams in a text."""

from __future__ import annotations

import numpy as np

#: Bytes of a text that are looked at together; only a few of its arrays are held at a time.
_BYTES = 1 << 20


def mark_ngrams(text: bytes, lengths: tuple[int, ...], marks: np.ndarray) -> None:
    """Set ``marks`` (booleans, a power of two many) where an n-gram of one of the lengths hashes to."""
    bits = len(marks).bit_length() - 1
    overlap = max(lengths) - 1
    for start in range(0, max(1, len(text) - overlap), _BYTES):
        part = np.frombuffer(text, "u1", min(len(text) - start, _BYTES + overlap), start).astype("u4")
        for n in lengths:
            size = len(part) - n + 1
            if size <= 0:
                continue
            code = part[:size] + np.uint32(n << 24)
            for i in range(1, n):
                code = code * np.uint32(257) + part[i : i + size]
            marks[(code * np.uint32(2654435769)) >> np.uint32(32 - bits)] = True
