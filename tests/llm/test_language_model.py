"""The language model: counts against brute force, gradients, and held-out likelihood."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlane.llm import language_model as lm


def test_lanes_keep_every_sequence_whole():
    sequences = [np.full(n, n % lm.CLASSES, np.uint8) for n in (1, 5, 2, 9, 3, 3, 1, 1, 12)]
    classes, begins, starts = lm.in_lanes(sequences)
    flat = classes.T.ravel()
    assert all((flat[at:at + len(s)] == s).all() for s, at in zip(sequences, starts, strict=True))
    assert begins.sum() == len(sequences)


def test_training_learns_an_order_and_scores_are_probabilities():
    rng = np.random.default_rng(0)
    sequences = [np.array([2 + (k + s) % 5 for k in range(60)] + [1], np.uint8) for s in rng.integers(0, 5, 80)]
    network = lm.Network.new(np.bincount(np.concatenate(sequences), minlength=lm.CLASSES).astype(float))
    before = lm.class_scores(network, sequences[:8]).sum()
    for _ in range(20):
        lm.train(network, sequences)
    assert lm.class_scores(network, sequences[:8]).sum() > before / 3
    hidden = network.step(np.zeros((1, lm.HIDDEN), np.float32), np.array([3]))[0]
    assert np.exp(network.log_shares(hidden)).sum() == pytest.approx(1, abs=1e-4)


def test_gates_follow_their_formulas_and_steps_take_no_memory():
    rng = np.random.default_rng(2)
    lanes, hidden = 40, lm.HIDDEN
    network = lm.Network.new(np.ones(lm.CLASSES))
    read = rng.normal(size=(lm.WINDOW, lanes, 3 * hidden)).astype(np.float32)
    begins = rng.random((lm.WINDOW, lanes)) < 0.05
    gates = lm.Gates(network, lanes)
    gates.forward(read, begins)  # the second window goes on from the first
    state = gates.hidden.T.astype(float)
    tracemalloc.start()
    found = gates.forward(read, begins)
    taken = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert taken < 2 * found.nbytes
    for x, begin, after in zip(read, begins, found.reshape(lm.WINDOW, lanes, hidden), strict=True):
        state[begin] = 0
        carried = state @ network.state
        update, reset = (1 / (1 + np.exp(-(x + carried)[:, part])) for part in (slice(hidden), slice(hidden, 2 * hidden)))
        fresh = np.tanh(x[:, 2 * hidden:] + reset * carried[:, 2 * hidden:])
        state = update * state + (1 - update) * fresh
        assert after == pytest.approx(state, abs=1e-5)


@pytest.mark.parametrize("lengths", [[1], [1, 1, 1], [lm.WINDOW], [lm.WINDOW + 1] * 3, [lm.WINDOW + 1, 5, 2]])
def test_windows_may_be_one_step_or_one_lane(lengths):
    sequences = [np.arange(n) % 5 + 2 for n in lengths]
    network = lm.Network.new(np.ones(lm.CLASSES))
    before = lm.class_scores(network, sequences)
    lm.train(network, sequences)
    after = lm.class_scores(network, sequences)
    assert np.isfinite(after).all() and after.sum() > before.sum()


def test_values_are_added_to_repeated_rows():
    rng = np.random.default_rng(5)
    rows, values = rng.integers(0, 7, 500), rng.normal(size=(500, 6)).astype(np.float32)
    table = np.ones((9, 6), np.float32)
    lm._add_rows(table, rows, values)
    for row in range(9):
        assert table[row] == pytest.approx(1 + values[rows == row].sum(axis=0), abs=1e-4)


def test_words_of_a_class_share_its_probability_by_the_state():
    sizes = np.zeros(lm.CLASSES + 1, np.int64)
    sizes[5] = 2500
    network = lm.Network.new(np.ones(lm.CLASSES), sizes)
    network.children[:] *= 50
    words = 5 + lm.PLACE * np.arange(1, 2501)
    found = []
    for state in np.random.default_rng(1).uniform(-1, 1, (2, lm.HIDDEN)).astype(np.float32):
        share = np.ones(2500)
        for at, _, child, _, shares in network.choices(np.tile(state, (2500, 1)), words):
            share[at] *= shares[np.arange(len(at)), child]
        assert share.sum() == pytest.approx(1, abs=1e-4)
        found.append(share)
    assert (found[0] != found[1]).all()


def test_gradients_equal_differences():
    sizes = np.full(lm.CLASSES + 1, 40)
    rng = np.random.default_rng(4)
    sequence = rng.integers(2, 9, 12) + lm.PLACE * rng.integers(1, 41, 12)
    network = lm.Network.new(np.ones(lm.CLASSES), sizes)
    network.children[:] *= 30
    start = network.flat.copy()
    lm.train(network, [sequence], pace=1e-3)  # the first step follows the signs of the slopes
    moved = network.flat - start
    for name in ("words", "nodes", "children", "state"):
        where = np.zeros_like(start)
        getattr(lm.Network(where), name)[:] = 1
        changed = np.where(where == 1, moved, 0)
        for at in np.argsort(-abs(changed), kind="stable")[:8]:
            up, down = start.copy(), start.copy()
            up[at], down[at] = up[at] + 0.03, down[at] - 0.03
            slope = lm.class_scores(lm.Network(up, sizes), [sequence])[0] - lm.class_scores(lm.Network(down, sizes), [sequence])[0]
            assert abs(slope) < 1e-5 or np.sign(slope) == np.sign(moved[at]), name


def test_exchanged_words_of_one_frequency_change_the_score(spark):
    texts = ["red fish swims and blue bird flies"] * 40 + ["red bird swims and blue fish flies"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in lm.score_documents(documents, F.col("doc_id") < 39).collect()}
    assert out[39].base_score == pytest.approx(out[40].base_score)
    assert abs(out[39].score - out[40].score) > 1e-4


def test_counts_and_base_score_equal_brute_force(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(lm, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(lm, "COUNTS_BYTES", 50_000)
    rng = random.Random(2)
    texts = odd_texts + [" ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(0, 90))) for _ in range(300)]
    documents = spark.createDataFrame([(k, t, 0.0) for k, t in enumerate(texts)], "doc_id long, text string, score double").repartition(3)
    out = {r.doc_id: r for r in lm.score_documents(documents, F.col("doc_id") % 7 != 2).collect()}
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")), None] for k, t in enumerate(texts)}
    counts = Counter(w for k, words in tokens.items() if k % 7 != 2 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for k, words in tokens.items():
        assert (out[k].n_tokens, out[k].n_known, out[k].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert out[k].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert out[k].score < 0
    held_out = [r for k, r in out.items() if k % 7 == 2 and k > 20]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_without_documents_or_training(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm.score_documents(documents.where("false"), F.lit(True)).collect() == []
    row = lm.score_documents(documents, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and row.score <= 0
