"""Hashed character n-grams of a text as integer arrays."""

from __future__ import annotations

import numpy as np


def characters(text: str) -> np.ndarray:
    """The lower-cased text's code points, with a space added at both ends."""
    return np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)


def ngram_codes(chars: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The hash (``bits`` bits) of every run of ``size`` characters, in order."""
    count = max(0, len(chars) - size + 1)
    code = np.full(count, size, np.uint32)
    for k in range(size):
        code = code * np.uint32(1000003) + chars[k : k + count]
    code ^= code >> np.uint32(15)
    code *= np.uint32(2654435761)
    return code >> np.uint32(32 - bits)
