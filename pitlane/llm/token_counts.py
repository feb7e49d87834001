"""Token counts under a unigram vocabulary, sharing work between words by a trie.

A text is cut into pre-tokens at blanks.  The best segmentation of a pre-token into
vocabulary pieces is found by the forward recursion of a unigram model, which gives
each prefix the best score over all pieces that end there.  That score depends on the
prefix alone, so pre-tokens are inserted in a trie and each node is scored once, for
all words that start with it.  The node of a whole pre-token holds its token count.

Defined results: null, empty and blank texts have no tokens.  Characters that no piece
covers fall back to one token per UTF-8 byte.  Of equally good segmentations, the one
with fewer tokens counts.
"""

from __future__ import annotations

import functools
import math
import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.words import blank_separated, sums_by_text

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"

#: A worker's trie starts anew beyond this many nodes (about 250 bytes each).
MAX_NODES = 600_000


def unigram_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of a vocabulary file's pieces.

    The file orders its pieces by frequency, so they get the weights of Zipf's law:
    the r-th piece has a probability proportional to 1 / r.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


def default_model_file() -> str:
    """The vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PrefixTrie:
    """Pre-tokens seen so far; each node holds the best score and token count of its prefix."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10.0
        self._clear()

    def _clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.best = [0.0]
        self.tokens = [0]

    def count(self, word: str) -> int:
        """Insert the word and return the token count stored at its last node."""
        if len(self.best) > MAX_NODES:
            self._clear()
        children, node, path = self.children, 0, [0]
        for end, char in enumerate(word, 1):
            below = children.get((node, char))
            if below is None:
                below = children[node, char] = len(self.best)
                score, tokens = self._forward(word, end, path)
                self.best.append(score)
                self.tokens.append(tokens)
            node = below
            path.append(node)
        return self.tokens[node]

    def _forward(self, word: str, end: int, path: list[int]) -> tuple[float, int]:
        """Best score of ``word[:end]`` from the scores of its shorter prefixes."""
        scores, best, tokens = self.scores, self.best, self.tokens
        n_bytes = len(word[end - 1].encode("utf-8", "replace"))
        before = path[end - 1]
        top, fewest = best[before] + n_bytes * self.byte_score, tokens[before] + n_bytes
        for start in range(max(0, end - self.longest), end):
            piece = scores.get(word[start:end])
            if piece is not None:
                before = path[start]
                score = best[before] + piece
                if score > top or (score == top and tokens[before] + 1 < fewest):
                    top, fewest = score, tokens[before] + 1
        return top, fewest


@functools.lru_cache(maxsize=1)
def _trie(vocabulary: Broadcast) -> PrefixTrie:
    """The trie of this worker process, kept from batch to batch."""
    return PrefixTrie(vocabulary.value)


def token_count(spark: SparkSession, text: str | Column = "text", model_file: str | None = None) -> Column:
    """A column with each text's pre-tokens and tokens: ``struct<n_words, n_tokens>``.

    The vocabulary (tens of thousands of pieces, whatever the data) is broadcast.
    """
    vocabulary = spark.sparkContext.broadcast(unigram_scores(model_file or default_model_file()))

    @F.arrow_udf("struct<n_words:bigint,n_tokens:bigint>")
    def count(texts: pa.Array) -> pa.Array:
        trie = _trie(vocabulary)
        words, codes, lengths = blank_separated(texts)
        by_word = np.fromiter((trie.count(WORD_START + w) if w else 0 for w in words.to_pylist()), np.int64, len(words))
        tokens = sums_by_text(by_word[codes], lengths)
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), pa.array(tokens, pa.int64())], ["n_words", "n_tokens"])

    return count(F.col(text) if isinstance(text, str) else text)
