"""Operators that compare documents with each other, against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pitlane.llm import ngram_join, substring_dedup
from pitlane.llm.ngram_join import banding, near_duplicates
from pitlane.llm.substring_dedup import remove_repeats
from pitlane.llm.suffix_array import suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_suffix_array_equals_sorting():
    rng = random.Random(5)
    for _ in range(2000):
        text = bytes(rng.choices(b"abcd"[:rng.randint(1, 4)], k=rng.randint(0, 40)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda k: text[k:])


def near_copies(rng):
    """Made-up texts: groups of near copies, exact copies and unrelated ones."""
    rows = []
    for _ in range(12):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(30, 120))]
        for _ in range(rng.randint(1, 9)):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 5000)}"
            rows.append(" ".join(copy))
    return rows


def expected_classes(texts):
    sets = {}
    for k, text in enumerate(texts):
        words = WORD.findall((text or "").lower())
        size = min(5, len(words))
        sets[k] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    root, links = {k: k for k in sets}, dict.fromkeys(sets, 0)

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (find(k), links[k]) for k in sets}


@pytest.mark.parametrize("block", [1024, 3])
def test_near_duplicates_equal_all_pairs(spark, odd_texts, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    texts = near_copies(random.Random(3)) + [t for t in odd_texts if t is None or t.isascii()]
    documents = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, content int").repartition(3)
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents).collect()}
    assert found == expected_classes(texts)


def test_near_duplicates_of_no_documents_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    twice = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None), (3, None)], schema)
    assert sorted(map(tuple, near_duplicates(twice).collect())) == [(1, 1, 1), (2, 1, 1), (3, 3, 0)]


def test_banding_reaches_the_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = banding(similarity, 0.999)
        assert 1 - (1 - similarity ** rows) ** bands >= 0.999


def expected_removal(rows, length):
    first = {}
    for own, text in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - length + 1):
            first[raw[k:k + length]] = min(own, first.get(raw[k:k + length], own))
    out = []
    for own, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - length + 1):
            if first[raw[k:k + length]] < own:
                gone[k:k + length] = [True] * length
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((own, len(raw), sum(gone), spans, kept))
    return sorted(out)


def crowded_rows():
    """Made-up texts that share one passage between words of their own."""
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefgh ", k=200))
    return [(k, "".join(rng.choices("klmnopq ", k=60)) + passage + "".join(rng.choices("rstuvwx ", k=60))) for k in range(600)]


def test_a_passage_of_many_documents_makes_no_large_group(monkeypatch):
    sizes = []
    compare = substring_dedup.earlier_windows
    monkeypatch.setattr(substring_dedup, "earlier_windows", lambda contents, ids, length: sizes.append(len(contents)) or compare(contents, ids, length))
    ids, texts = zip(*crowded_rows(), strict=True)
    chunk = substring_dedup.Chunk(pa.table({"id": ids, "bytes": [t.encode() for t in texts]}), 50, 1)
    at = chunk.names_by_task()[0][1]
    names = {"chunk": [0], "task": [0], "names": [(chunk.distinct[at] >> np.uint64(32)).astype(np.uint32).tobytes()]}
    counts = np.minimum(np.bincount(chunk.which), 255).astype(np.uint8)
    chunk.learn(substring_dedup._shared_names(pa.table(names | {"counts": [counts[at].tobytes()]})))
    substring_dedup._compared_windows(chunk.for_comparison(0), 50)
    assert len(chunk.prints) > 100
    assert max(sizes, default=0) <= substring_dedup.MOST_SEGMENTS


def test_short_passages_are_compared_together(monkeypatch):
    """A thousand made-up passages that two documents hold need few suffix arrays, not one for each name."""
    sizes = []
    compare = substring_dedup.earlier_windows
    monkeypatch.setattr(substring_dedup, "earlier_windows", lambda contents, ids, length: sizes.append(len(contents)) or compare(contents, ids, length))
    rng = random.Random(7)
    passages = [bytes(rng.choices(range(97, 123), k=70)) for _ in range(1000)]
    texts = [b"".join(passage + bytes([mark]) for passage in passages) for mark in (48, 49)]
    chunk = substring_dedup.Chunk(pa.table({"id": [1, 2], "bytes": texts}), 50, 1)
    chunk.learn(pa.table({"task": [0], "kind": ["windows"], "bits": [b""]}))
    answers = substring_dedup._compared_windows(chunk.for_comparison(0), 50)
    assert chunk.repeated(answers).tolist() == [False] * len(texts[0]) + ([True] * 70 + [False]) * 1000
    assert sum(sizes) > 1000
    assert len(sizes) == 1


def test_characters_are_cut_whole(spark):
    """Made-up texts that share the second half of a character, and one that holds a replacement character."""
    shared = "passage of more than fifty bytes that both texts hold, word for word"
    rows = [(1, "\u00e9" + shared), (2, "a\ufffd\u0129" + shared + "z")]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True)
    assert {r.doc_id: bytes(r.kept).decode() for r in out.collect()} == {1: rows[0][1], 2: "a\ufffdz"}


@pytest.mark.parametrize("chunk_bytes", [4 << 20, 20_000])
def test_a_passage_of_many_documents_is_removed_exactly(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(substring_dedup, "NAMES_BYTES", 4 * chunk_bytes)
    rows = crowded_rows()
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out.collect()) == expected_removal(rows, 50)


@pytest.mark.parametrize("chunk_bytes", [4 << 20, 900])
def test_removed_bytes_equal_brute_force(spark, odd_texts, monkeypatch, chunk_bytes):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(substring_dedup, "NAMES_BYTES", 4 * chunk_bytes)
    rng = random.Random(11)
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(40, 160))) for _ in range(6)]
    texts = ["".join(rng.choices([*passages, "".join(rng.choices("xyz ü", k=rng.randint(0, 60)))], k=rng.randint(0, 4))) for _ in range(60)]
    rows = [(k, t) for k, t in enumerate(texts + ["ab" * 200, "z" + "ab" * 100, "q" * 300, "q" * 120] + [t for t in odd_texts if len(t or "") < 1000])]
    rows += [(3, texts[3]), (5, "a" * 60), (5, "a" * 60)]
    documents = spark.createDataFrame([(k, t, "c") for k, t in rows], "doc_id long, text string, kept string").repartition(3)
    out = remove_repeats(documents)
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out.collect()) == expected_removal(rows, 50)


def test_no_documents_leave_none(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
