"""Toxic spans and document scores from a linear-chain conditional random field.

Each word of a text is either clean or toxic.  Emission weights of words and word
beginnings and transition weights between neighbours are learned from labelled tokens;
forward-backward gives each word's marginal probability of being toxic.  A document's
score is a logistic function of the marginals taken together, and words with a marginal
of one half or more are the offending spans.

Labels exist per document only, so token labels are derived first: in a toxic document,
the words are toxic whose form or beginning occurs in toxic training documents far more
often than chance explains.

Defined results: null, empty and wordless texts have no spans and the score of a text
without any sign of toxicity.  Without both classes among the training rows, every score
is the share of toxic rows (0 without rows).
"""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.words import MATCH_WORD, blank_separated, sums_by_text

#: The classifier is fitted on at most so many labelled documents of each class, chosen
#: by a hash of their id, and on at most so many bytes of text in all.
MAX_TOXIC, MAX_CLEAN, MAX_TRAINING_BYTES = 1500, 2000, 16 << 20

#: Lengths of the word beginnings that are features beside the whole word.
STEMS = (4, 5, 6, 7, 8)

#: Bytes of text scored at once.
SLICE_BYTES = 4 << 20

#: Toxic documents that must hold a feature before it counts.
FEWEST = 3

#: Words of a piece into which long texts are cut for learning, so that all chains advance together.
PIECE = 256

_WORD = re.compile(MATCH_WORD)


@dataclass
class Tagger:
    """A fitted model; plain numbers, so that it can be broadcast."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -12.0
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    intercept: float = -30.0
    slope: float = 0.0


def features(word: str) -> list[str]:
    """The whole word and its beginnings, in lower case and without punctuation."""
    core = "".join(_WORD.findall(word)).lower()
    return [f"{core}$", *(core[:n] for n in STEMS if len(core) >= n)] if core else []


def marginals(emission: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all texts of a batch at once.

    Returns each word's probability of being toxic, and the forward and backward ratios
    (toxic to clean) from which pair probabilities follow.
    """
    gain = np.exp(np.clip(emission, -30, 30))
    step = np.exp(transitions)
    forward, backward = gain.copy(), np.ones_like(gain)
    order = np.argsort(-lengths, kind="stable")
    sizes = lengths[order]
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest + 1), side="left")  # texts with more than t words
    for t in range(1, longest):
        at = starts[:active[t]] + t
        before = forward[at - 1]
        forward[at] *= (step[0, 1] + step[1, 1] * before) / (step[0, 0] + step[1, 0] * before)
    ends = starts + sizes - 1
    for t in range(1, longest):
        at = ends[:active[t]] - t
        after = gain[at + 1] * backward[at + 1]
        backward[at] = (step[1, 0] + step[1, 1] * after) / (step[0, 0] + step[0, 1] * after)
    ratio = forward * backward
    return ratio / (1 + ratio), forward, backward


def evidence(toxic: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Marginals of each text taken together: log(1 - log of the chance that no word is toxic).

    They are squared first, so that the faint marginals of a long clean text don't add up.
    """
    return np.log1p(np.maximum(0, sums_by_text(-np.log1p(-np.minimum(toxic, 1 - 1e-9) ** 2), lengths)))


def fit(texts: list[str], labels: list[int], rounds: int = 40, totals: tuple[int, int] | None = None) -> Tagger:
    """Fit the tagger on labelled documents.

    Where these are a sample, ``totals`` has the number of clean and of toxic documents it
    stands for, and each class gets its weight among them.
    """
    share = sum(labels) / len(labels) if labels else 0.0
    if share in (0.0, 1.0):
        return Tagger(intercept=math.log((share + 1e-12) / (1 - share + 1e-12)))
    distinct, codes, lengths = blank_separated(pa.array(texts, pa.string()))
    codes = codes.astype(np.int32)  # small types, as the whole sample is held at once
    forms = _common_features(distinct, codes, lengths, labels)
    label = np.array(labels)
    sampled = np.bincount(label, minlength=2)
    of_class = np.array(totals or sampled) / sampled
    weight = (of_class * len(label) / (of_class * sampled).sum())[label]  # one on average
    by_token = np.repeat(weight.astype(np.float32), lengths)
    signs = _signs(forms, codes, lengths, label, weight)
    names = {name: k for k, name in enumerate(sorted({f for form in forms for f in form if f in signs}))}
    pairs = np.array([(w, names[f]) for w, form in enumerate(forms) for f in form if f in names], np.int64).reshape(-1, 2)
    marked = np.zeros(len(forms), bool)
    marked[pairs[:, 0]] = True
    truth = (marked[codes] & np.repeat(label == 1, lengths)).astype(np.float32)

    starts = np.cumsum(lengths) - lengths
    first = np.arange(len(codes), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    first = first % PIECE == 0
    pieces = np.diff(np.append(np.flatnonzero(first), len(codes)))
    inner = np.flatnonzero(~first).astype(np.int32)  # words with a word before them
    by_pair = by_token[inner]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[inner - 1].astype(int), truth[inner].astype(int)), by_pair)

    weights, bias, transitions = np.zeros(len(names)), -4.0, np.zeros((2, 2))
    pace = [np.full(len(names), 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    for _ in range(rounds):
        by_word = bias + np.bincount(pairs[:, 0], weights[pairs[:, 1]], len(forms))
        emission = by_word.astype(np.float32)[codes]
        toxic, forward, backward = marginals(emission, pieces, transitions)
        missing = np.bincount(codes, by_token * (truth - toxic), len(forms))
        after = np.exp(np.clip(emission[inner], -30, 30)) * backward[inner]
        before = forward[inner - 1]
        step = np.exp(transitions).astype(np.float32)
        clean = by_pair / (step[0, 0] + step[0, 1] * after + step[1, 0] * before + step[1, 1] * before * after)  # both words clean, before its step
        expected = step * [[clean.sum(), clean @ after], [clean @ before, (clean * before) @ after]]
        slopes = [
            np.bincount(pairs[:, 1], missing[pairs[:, 0]], len(names)) - 0.01 * weights,
            missing.sum() - 0.01 * bias,
            seen - expected - 0.01 * transitions,
        ]
        pace = [p + s * s for p, s in zip(pace, slopes, strict=True)]
        moves = [s / np.sqrt(p) for s, p in zip(slopes, pace, strict=True)]
        weights, bias, transitions = weights + moves[0], bias + moves[1], transitions + moves[2]
    by_word = bias + np.bincount(pairs[:, 0], weights[pairs[:, 1]], len(forms))
    intercept, slope = _calibrated(evidence(marginals(by_word.astype(np.float32)[codes], lengths, transitions)[0], lengths), label, weight)
    return Tagger({f: float(weights[k]) for f, k in names.items()}, float(bias), transitions, intercept, slope)


def _common_features(distinct: pa.Array, codes: np.ndarray, lengths: np.ndarray, labels: list[int]) -> list[tuple[str, ...]]:
    """The features of each word that at least FEWEST toxic documents hold; others can't become signs."""
    found, position = Counter(), 0
    for length, toxic in zip(lengths.tolist(), labels, strict=True):
        if toxic:
            found.update({f for w in np.unique(codes[position:position + length]) for f in features(distinct[w].as_py())})
        position += length
    common = {name: name for name, n in found.items() if n >= FEWEST}  # each string is held once
    del found
    return [tuple(common[f] for f in features(word.as_py()) if f in common) for word in distinct]


def _signs(forms: list[tuple[str, ...]], codes: np.ndarray, lengths: np.ndarray, label: np.ndarray, weight: np.ndarray) -> set[str]:
    """Features that mark toxic documents beyond chance, and by weight hardly any others.

    Copies of a document would lend their rare words false weight, so of documents that
    share one of a few sampled word runs only the first is counted.
    """
    in_toxic, in_all, runs_seen = Counter(), Counter(), set()
    kept_toxic = kept = 0
    position = 0
    for length, toxic in zip(lengths.tolist(), label.tolist(), strict=True):
        words = codes[position:position + length]
        position += length
        if length >= 5:
            mixed = sum((words[k:length - 4 + k] + 1) * factor for k, factor in enumerate((1000003, 7919, 104729, 1299709, 15485863)))
            runs = {(seed, int(((mixed * seed) % 2147483647).min())) for seed in (48271, 69621, 16807)}
            copy = not runs.isdisjoint(runs_seen)
            runs_seen |= runs
            if copy:
                continue
        found = {f for w in np.unique(words) for f in forms[w]}
        in_all.update(found)
        kept += 1
        if toxic:
            in_toxic.update(found)
            kept_toxic += 1
    if not 0 < kept_toxic < kept:
        return set()
    base = kept_toxic / kept
    needed = math.log(len(in_all) + 1) + math.log(4)  # at most one false feature in four fits
    clean = weight[label == 0][0] / weight[label == 1][0]  # toxic documents that one clean document weighs
    return {
        name for name, n in in_toxic.items()
        if n > 0.8 * (n + clean * (in_all[name] - n)) and n / in_all[name] > base and n * math.log(n / in_all[name] / base)
        + (in_all[name] - n) * math.log(max(1 - n / in_all[name], 1e-300) / (1 - base)) * (in_all[name] > n) > needed
    }


def _calibrated(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression of the label on the evidence, by Newton's method."""
    design = np.stack([np.ones_like(x), x], axis=1)
    beta = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (label - p)) - 1e-2 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(beta[0]), float(beta[1])


def score_batch(texts: pa.Array, model: Tagger, spans: bool = True) -> pa.Array:
    """Score and offending character spans of each text."""
    distinct, codes, lengths = blank_separated(texts)
    by_word = np.fromiter(
        (model.bias + sum(model.weights.get(f, 0.0) for f in features(word)) for word in distinct.to_pylist()), float, len(distinct))
    toxic, _, _ = marginals(by_word[codes], lengths, model.transitions)
    score = 1 / (1 + np.exp(-np.clip(model.intercept + model.slope * evidence(toxic, lengths), -30, 30)))
    found: list[list[dict[str, int]]] = [[] for _ in lengths]
    if spans:
        starts = np.cumsum(lengths) - lengths
        for word in np.flatnonzero(toxic >= 0.5):
            row = int(np.searchsorted(starts, word, side="right")) - 1
            found[row].append(int(word - starts[row]))
        for row, words in enumerate(found):
            if words:
                places = [m.span() for m in re.finditer(r"[^ \t-\r]+", texts[row].as_py())]
                found[row] = [{"start": places[w][0], "end": places[w][1]} for w in words]
    return pa.StructArray.from_arrays(
        [pa.array(score, pa.float64()), pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
        ["score", "spans"])


def score_texts(texts: pa.Array, model: Tagger) -> pa.Array:
    """As ``score_batch``, about SLICE_BYTES of text at a time.

    Texts of like length go together, so that few slices wait for a long chain.
    """
    if not len(texts):
        return score_batch(texts, model)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    order = np.argsort(sizes, kind="stable")
    slices = np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // SLICE_BYTES)) + 1)
    scored = pa.concat_arrays([score_batch(texts.take(pa.array(own)), model) for own in slices])
    return scored.take(pa.array(np.argsort(order, kind="stable")))


def train(documents: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id") -> Tagger:
    """Fit on a bounded sample of the documents that ``labels`` marks with 0 or 1.

    The sample has at most MAX_TOXIC and MAX_CLEAN documents, whole texts, in the order of a
    hash of the key; it ends early where the texts would exceed MAX_TRAINING_BYTES together.
    Both classes are weighted by their numbers among all labelled documents, so the sample's
    limits don't shift scores.  Only the texts of the sample leave the table.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label")).join(documents.select(key), key)
    totals = dict(known.groupBy("label").count().collect())
    place = F.xxhash64(key)
    chosen = []
    for value, most in ((1, MAX_TOXIC), (0, MAX_CLEAN)):
        share = math.ceil(2e6 * most / totals.get(value, 1))  # in millionths, twice as many as needed, so that few rows are sorted
        rows = known.where((F.col("label") == value) & (F.pmod(place, F.lit(1_000_000)) < share))
        chosen += rows.select(place.alias("place"), key, "label").distinct().orderBy("place", key).limit(most).collect()
    sample = F.broadcast(documents.sparkSession.createDataFrame(chosen, known.select(place.alias("place"), key, "label").schema))
    found = documents.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(sample, key)
    kept, size = [], 0
    for row in found.select(key, F.octet_length("text").alias("size"), "place").orderBy("place", "size").collect():
        size += row.size
        if size <= MAX_TRAINING_BYTES:
            kept.append(row[0])

    def fit_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row["place"], row["text"], row["label"]) for batch in batches for row in batch.to_pylist())
        model = fit([text for _, text, _ in rows], [label for *_, label in rows], totals=(totals.get(0, 0), totals.get(1, 0)))
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    # The sample is bounded, so one task can hold it; the driver gets the weights only.
    sampled = found.where(F.col(key).isin(kept)).select("text", "label", "place").repartition(1)
    fitted = sampled.mapInArrow(fit_sample, "model binary").first()
    return pickle.loads(fitted.model) if fitted else fit([], [], totals=(0, 0))  # no task runs without labelled documents


def toxicity(spark: SparkSession, model: Tagger, text: str | Column = "text") -> Column:
    """A column ``struct<score, spans>`` for each text under a fitted model."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score:double,spans:array<struct<start:bigint,end:bigint>>>")
    def tag(texts: pa.Array) -> pa.Array:
        return score_texts(texts, shared.value)

    return tag(F.col(text) if isinstance(text, str) else text)
