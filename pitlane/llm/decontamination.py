"""Benchmark decontamination: find test questions and answers inside training texts.

Every run of ``window`` consecutive words of a benchmark item is a pattern (an item
with fewer words is one pattern).  One Aho-Corasick automaton holds all patterns, so
each text is normalised and scanned once, however many items there are.  Matches are
mapped back to character offsets of the original text.

Defined results: a null or wordless text has no words and no hits; a null or wordless
item has no patterns; items with the same id count once; an item without an id marks
words but is not listed.
"""

from __future__ import annotations

import functools

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.words import FOLD, match_words

WINDOW_WORDS = 13

#: Patterns of about this many bytes of benchmark text share an automaton, which then
#: takes up to about 150 MB in a worker.  A larger benchmark is scanned part by part.
PART_BYTES = 256 * 1024

#: Benchmarks are sent to every executor, so their total size is checked against this.
MAX_BENCHMARK_BYTES = 256 * 1024 * 1024

_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
    ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])
FOUND_TYPE = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>>"


def contamination(benchmark: DataFrame, text: str | Column = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW_WORDS) -> Column:
    """A column that tells what of ``benchmark`` occurs in the ``text`` column.

    ``n_words`` counts the text's words, ``n_hit`` those inside any occurrence of a
    pattern, ``items`` the ids of the items that occur, and ``spans`` gives the hit
    stretches as character offsets (end excluded) of the original text.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text, more than {MAX_BENCHMARK_BYTES}; scan it in several calls")
    context = benchmark.sparkSession.sparkContext
    parts, part, filled = [], [], 0
    for item in benchmark.select(F.col(item_id).cast("string"), F.col(item_text)).toLocalIterator():
        part.append(tuple(item))
        filled += len(item[1] or "")
        if filled >= PART_BYTES:
            parts.append(context.broadcast(part))
            part, filled = [], 0
    parts.append(context.broadcast(part))

    @F.arrow_udf(FOUND_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return _scan(texts, parts, window)

    return scan(F.col(text) if isinstance(text, str) else text)


class _Patterns:
    """The automaton over one part of the benchmark."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        owners: dict[str, tuple[int, set[str | None]]] = {}
        for item, text in items:
            words = match_words(text)
            for first in range(max(1, len(words) - window + 1) if words else 0):
                run = words[first:first + window]
                owners.setdefault(f" {b' '.join(run).decode('latin-1')} ", (len(run), set()))[1].add(item)
        self.automaton = ahocorasick.Automaton()
        for pattern, found in owners.items():
            self.automaton.add_word(pattern, found)
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners


@functools.lru_cache(maxsize=1)
def _patterns(part: Broadcast, window: int) -> _Patterns:
    return _Patterns(part.value, window)


def _scan(texts: pa.Array, parts: list[Broadcast], window: int) -> pa.Array:
    count = len(texts)
    n_words = [0] * count
    hits: dict[int, list[tuple[int, int]]] = {}
    items: dict[int, set[str]] = {}
    for number, part in enumerate(parts):
        patterns = _patterns(part, window)
        for row, text in enumerate(texts):
            words = match_words(text.as_py())
            if number == 0:
                n_words[row] = len(words)
            if not words or patterns.empty:
                continue
            # Each UTF-8 byte is one character here, so that positions count bytes.
            line = f" {b' '.join(words).decode('latin-1')} "
            blanks = None
            for end, (length, owners) in patterns.automaton.iter(line):
                if blanks is None:
                    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                last = int(np.searchsorted(blanks, end))
                hits.setdefault(row, []).append((last - length, last))
                items.setdefault(row, set()).update(owners - {None})
    out = []
    for row in range(count):
        runs = _merged(hits.get(row, []))
        out.append({
            "n_words": n_words[row],
            "n_hit": sum(end - start for start, end in runs),
            "items": sorted(items.get(row, ())),
            "spans": _original_offsets(texts[row].as_py(), runs) if runs else [],
        })
    return pa.array(out, _FOUND)


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching word runs joined, in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def _original_offsets(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word runs as character offsets of the text they were found in."""
    raw = text.encode("utf-8", "replace")
    in_word = np.frombuffer(raw.translate(FOLD), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], in_word, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    first_bytes = (np.frombuffer(raw, np.uint8) & 0xC0) != 0x80
    before = np.concatenate([[0], np.cumsum(first_bytes)])
    return [{"start": int(before[starts[a]]), "end": int(before[ends[b - 1]])} for a, b in runs]
