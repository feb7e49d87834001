"""Importance resampling against a plain computation over word strings."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from pitlane.llm import importance
from pitlane.llm.importance import features, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {k: k + 32 for k in range(65, 91)}


def plain_buckets(text, buckets=10_000):
    words = WORD.findall((text or "").translate(UPPER))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    return Counter(zlib.crc32(run.encode()) % buckets for run in runs)


@pytest.mark.parametrize("piece", [1, 7, 50, 4 << 20])
def test_composed_payloads_equal_hashes_of_the_strings(odd_texts, monkeypatch, piece):
    monkeypatch.setattr(importance, "PIECE_BYTES", piece)
    texts = ["a b a  c, Ärger\u0085x y zz", *(text[:3000] if text else text for text in odd_texts), "b"]
    found = [Counter() for _ in texts]
    for rows, buckets in features(pa.array(texts), 10_000):
        for row, bucket in zip(rows.tolist(), buckets.tolist(), strict=True):
            found[row][bucket] += 1
    assert found == [plain_buckets(text) for text in texts]


def expected(documents, target):
    corpus, wanted = Counter(), Counter()
    for _, text in documents:
        corpus += plain_buckets(text)
    for text in target:
        wanted += plain_buckets(text)
    s, t = sum(corpus.values()), sum(wanted.values())
    out, fit = {}, []
    for key, text in documents:
        own = plain_buckets(text)
        n = sum(own.values())
        gain = sum(c * math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b, c in own.items())
        weight = gain // n if n else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[key] = [n, weight, score, None]
        if len(WORD.findall(text or "")) >= 20:
            fit.append((-score, key))
    for rank, (_, key) in enumerate(sorted(fit)[:25 * len(fit) // 100]):
        out[key][3] = rank + 1
    return out


def test_equals_plain_computation(spark, odd_texts):
    texts = odd_texts + [" ".join(f"w{k * j % 37}" for j in range(k)) for k in range(60)]
    documents, target = list(enumerate(texts)), ["w1 w2 w3 w5", None, "", "w7 W9 w1"]
    found = resample(spark.createDataFrame(documents, "doc_id long, text string"),
                     spark.createDataFrame([(text, 1) for text in target], "text string, rank int")).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == expected(documents, target)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert resample(none, some).count() == 0
    assert resample(some, none).count() == 1
