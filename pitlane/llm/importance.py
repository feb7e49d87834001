"""Importance resampling: documents drawn so that the sample resembles a target corpus.

Features are words and pairs of neighbouring words, hashed into buckets.  A document's
weight is the mean log ratio of its buckets' frequency in the target to that in the
corpus; Gumbel noise, fixed by the seed and the document's id, is added, and the highest
scores are drawn.

The distinct words of each piece of text form an Aho-Corasick automaton, each between two
blanks.  A scan emits a word's payload (its CRC-32 and what its length does to the CRC of a
text before it), and the payloads of neighbours compose to the CRC of the pair, so no pair
is ever built or hashed as a string.

Defined results: a null text has no words; a text without features has weight 0; texts
below the least number of words are never drawn; equal scores go to the smaller id.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.ranking import positions
from pitlane.llm.words import FOLD

BUCKETS = 10_000

#: Bytes of text scanned with one automaton.
PIECE_BYTES = 4 << 20


@functools.lru_cache(maxsize=1024)
def _extension(size: int) -> np.ndarray:
    """What ``size`` further bytes do to a CRC: a table for each of its four bytes.

    The CRC of two joined strings is the extended CRC of the first, XOR that of the second.
    """
    blank = bytes(size)
    tables = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        byte, within = divmod(bit, 8)
        moved = zlib.crc32(blank, 1 << bit) ^ zlib.crc32(blank)
        tables[byte, 1 << within:2 << within] = tables[byte, :1 << within] ^ np.uint32(moved)
    return tables


def _pieces(texts: pa.Array) -> Iterator[tuple[int, bytes, bool]]:
    """Folded texts with their row, long ones cut between words.

    A piece after the first begins with the last word of the one before, marked by True.
    """
    for row, text in enumerate(texts):
        folded = (text.as_py() or "").encode("utf-8", "replace").translate(FOLD)
        start, end, carried = 0, PIECE_BYTES, False
        while end < len(folded) and (end := folded.find(b" ", end)) >= 0:
            piece = folded[start:end].rstrip(b" ")
            if piece:
                yield row, piece, carried
                start, carried = start + piece.rfind(b" ") + 1, True
            end = max(end + 1, start + PIECE_BYTES)
        yield row, folded[start:], carried


def _blocks(texts: pa.Array) -> Iterator[list[tuple[int, bytes, bool]]]:
    """Pieces in groups of about PIECE_BYTES."""
    block, size = [], 0
    for piece in _pieces(texts):
        block.append(piece)
        size += len(piece[1]) + 1
        if size >= PIECE_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def features(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row and the bucket of every word and pair of neighbouring words, some texts at a time."""
    for block in _blocks(texts):
        joined = b" ".join(piece for _, piece, _ in block)
        distinct = list(set(joined.split()))
        if not distinct:
            continue
        automaton = ahocorasick.Automaton()
        for number, word in enumerate(distinct):
            automaton.add_word(f" {word.decode('latin-1')} ", number)
        automaton.make_automaton()
        found = np.fromiter(automaton.iter(f" {joined.decode('latin-1')} "), [("end", np.int64), ("word", np.int64)])

        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
        lengths, step = np.unique(sizes, return_inverse=True)
        extensions = np.stack([_extension(int(n) + 1) for n in lengths])
        alone = np.fromiter(map(zlib.crc32, distinct), np.uint32, len(distinct))
        after_blank = np.fromiter((zlib.crc32(word, zlib.crc32(b" ")) for word in distinct), np.uint32, len(distinct))

        ends = np.cumsum([len(piece) + 1 for _, piece, _ in block])
        piece = np.searchsorted(ends, found["end"] - 2, side="right")  # where the word's last byte stands
        rows = np.array([row for row, _, _ in block])[piece]
        word = found["word"]
        first = np.append(True, piece[1:] != piece[:-1])
        own = ~(first & np.array([carried for _, _, carried in block])[piece])
        yield rows[own], alone[word[own]] % buckets

        second = np.flatnonzero(~first)
        left, right = alone[word[second - 1]], word[second]
        pair = after_blank[right]
        for byte in range(4):
            pair = pair ^ extensions[step[right], byte, left >> np.uint32(8 * byte) & np.uint32(255)]
        yield rows[second], pair % buckets


def bucket_counts(documents: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in features(batch.column(0), buckets):
                total += np.bincount(found, minlength=buckets)
        yield pa.record_batch({"counts": [total.tobytes()]})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py(), np.int64)
        yield pa.record_batch({"counts": [total.tobytes()]})

    parts = documents.select(F.col(text).cast("string")).mapInArrow(count, "counts binary").repartition(16).mapInArrow(add, "counts binary")
    return sum((np.frombuffer(row.counts, np.int64) for row in parts.collect()), np.zeros(buckets, np.int64))


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandfold log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    buckets, of_corpus, of_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (of_corpus + buckets) / ((s + 1) * (of_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``n_features`` and ``weight`` (mean gain, rounded down) of each document."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    @F.arrow_udf("struct<n_features:bigint,weight:bigint>")
    def weight(texts: pa.Array) -> pa.Array:
        number, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for rows, found in features(texts, len(shared.value)):
            number += np.bincount(rows, minlength=len(texts))
            total += np.bincount(rows, shared.value[found], len(texts)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(number), pa.array(total // np.maximum(number, 1))], ["n_features", "weight"])

    return documents.select(F.col(key), weight(F.col(text).cast("string")).alias("w")).select(key, "w.*")


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, key: str = "doc_id", text: str = "text",
             seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Every document's ``n_features``, ``weight``, ``score`` and, if it is drawn, its ``rank`` from 1.

    Drawn are ``percent`` of the documents with at least ``least_words`` words.
    """
    gains = bucket_gains(bucket_counts(documents, text, buckets), bucket_counts(target, text, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weigh(documents, gains, key, text).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).checkpoint()
    enough = F.col("n_features") >= 2 * least_words - 1  # n words have n - 1 pairs
    ranked = positions(scored.where(enough).withColumn("bucket", -F.col("score")), "bucket", [key, "weight", "n_features"])
    drawn = F.when(F.col("position") < F.expr(f"total * {percent} div 100"), F.col("position") + 1)
    columns = [key, "n_features", "weight", "score"]
    return ranked.select(*columns, drawn.alias("rank")).unionByName(scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))
