"""Splitting of text columns into words, a whole Arrow batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A word as benchmark, licence and near-duplicate matching see it: ASCII letters and
#: digits and every non-ASCII character; all other ASCII characters separate words.
MATCH_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Byte table that lower-cases A-Z and turns every separator into a blank.  Bytes of
#: non-ASCII characters stay, so it works on UTF-8 directly.
FOLD = bytes(
    code + 32 if chr(code) in _UPPER else code if code >= 128 or chr(code) in "0123456789abcdefghijklmnopqrstuvwxyz" else 32
    for code in range(256)
)


def match_words(text: str | None) -> list[bytes]:
    """The folded words of a text in UTF-8; null has none."""
    return text.encode("utf-8", "replace").translate(FOLD).split() if text else []


def blank_separated(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words between ASCII blanks of each text: distinct words, codes, words per text.

    ``codes`` holds, text after text, the position of each word among the distinct
    ones.  A null or blank text has no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    distinct = encoded.dictionary
    # Blanks at the ends of a text leave empty pieces, which are not words.
    empty = pc.index(distinct, pa.scalar("", distinct.type)).as_py()
    if empty >= 0:
        owner = np.repeat(np.arange(len(lengths)), lengths)
        real = codes != empty
        lengths = np.bincount(owner[real], minlength=len(lengths))
        codes = codes[real]
    return distinct, codes, lengths


def sums_by_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over the words of each text."""
    ends = np.cumsum(lengths)
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[ends] - total[ends - lengths]
