"""Suffix arrays by prefix doubling."""

from __future__ import annotations

import numpy as np


def suffixes_by_prefix(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of the suffixes of ``text``, ordered by their first ``depth`` letters (4 or
    more), and whether each differs there from the one before it.

    Suffixes ranked by their first n letters are ranked by up to 2n with one more sort, by
    their own rank and that of the suffix n letters on.
    """
    size = len(text)
    bits = np.uint64(size.bit_length())
    places = np.arange(size, dtype=np.uint64)
    letters = np.zeros(size + 3, np.uint64)  # 0 stands for the end
    letters[:size] = np.frombuffer(text, np.uint8)
    letters[:size] += np.uint64(1)
    key = np.zeros(size, np.uint64)
    for k in range(4):
        key *= np.uint64(257)
        key += letters[k:k + size]
    known, new = 4, np.ones(size, bool)
    while True:
        if 3 * bits <= 64:  # key and place fit one number, which sorts faster
            key = np.sort(key << bits | places)
            order = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            key >>= bits
        else:
            order = np.argsort(key, kind="stable")
            key = key[order]
        new[1:] = key[1:] != key[:-1]
        if known >= depth or new.all():
            return order, new
        step = min(known, depth - known)
        rank = np.zeros(size + step, np.uint64)
        rank[order] = np.cumsum(new)
        key = rank[:size] << bits | rank[step:]
        known += step


def suffix_array(text: bytes) -> list[int]:
    """Start positions of the suffixes of ``text`` in lexicographic order."""
    return suffixes_by_prefix(text, len(text))[0].tolist()
