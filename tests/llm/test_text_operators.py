"""Per-text operators against brute-force versions on rows built here."""

from __future__ import annotations

import itertools
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitlane.llm import toxicity as tagging
from pitlane.llm.decontamination import contamination
from pitlane.llm.licenses import MARKS, TEMPLATES, scan_licenses
from pitlane.llm.mixing import fit_budget, mix, targets
from pitlane.llm.token_counts import PrefixTrie, default_model_file, token_count, unigram_scores

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def frame(spark, texts, **more):
    """Documents with an extra column whose name the operators also use."""
    rows = [(k, text, f"x{k}") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


# --- benchmark decontamination

ITEMS = [("a", "The quick, brown fox jumps over the lazy dog and then it sleeps all day long"), ("b", "Short item"),
         ("b", "Short item"), ("c", None), ("d", "?!"), (None, "nameless item here"), ("e", "É à la carte")]


def expected_contamination(text):
    words, hit, items = folded_words(text), set(), set()
    for item, content in ITEMS:
        pattern = folded_words(content)
        size = min(13, len(pattern))
        for start in range(len(pattern) - size + 1 if pattern else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == pattern[start:start + size]:
                    hit.update(range(at, at + size))
                    items.add(item)
    return len(words), len(hit), sorted(items - {None})


def test_contamination_equals_brute_force(spark, odd_texts):
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    texts = [t for t in odd_texts if len(t or "") < 1000] + [
        "so THE QUICK brown-fox jumps over the lazy dog: and then it sleeps. Short; item!", "shortitem short items",
        "é à la carte É à la carte", "nameless item here", "quick brown fox jumps over the lazy dog and then it sleeps all day long x"]
    found = {r.doc_id: r.c for r in frame(spark, texts).select("doc_id", contamination(benchmark).alias("c")).collect()}
    for k, text in enumerate(texts):
        assert (found[k].n_words, found[k].n_hit, found[k].items) == expected_contamination(text), text
        inside = "".join(f" {text[s.start:s.end]} " for s in found[k].spans)
        assert len(folded_words(inside)) == found[k].n_hit


def test_benchmark_in_several_parts_gives_the_same(spark, monkeypatch):
    texts = ["short item and É à la carte", "nothing"]
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    whole = frame(spark, texts).select("doc_id", contamination(benchmark).alias("c")).collect()
    monkeypatch.setattr("pitlane.llm.decontamination.PART_BYTES", 5)
    assert sorted(frame(spark, texts).select("doc_id", contamination(benchmark).alias("c")).collect()) == sorted(whole)


def test_empty_benchmark_and_documents(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    assert [r.c.n_hit for r in frame(spark, ["a b"]).select(contamination(none).alias("c")).collect()] == [0]
    assert frame(spark, ["a"]).where("false").select(contamination(none).alias("c")).collect() == []


# --- token counts

def best_segmentation(word, scores, byte_score):
    """All segmentations tried one by one."""
    best = None
    for cuts in itertools.product([0, 1], repeat=max(0, len(word) - 1)):
        at, pieces = 0, []
        for end in [k + 1 for k, cut in enumerate(cuts) if cut] + [len(word)]:
            pieces.append(word[at:end])
            at = end
        score, tokens = 0.0, 0
        for piece in pieces:
            if piece in scores:
                score, tokens = score + scores[piece], tokens + 1
            elif len(piece) == 1:
                score, tokens = score + byte_score * len(piece.encode()), tokens + len(piece.encode())
            else:
                break
        else:
            if best is None or (round(score, 9), -tokens) > (round(best[0], 9), -best[1]):
                best = score, tokens
    return best[1]


def test_trie_counts_equal_all_segmentations():
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "abc": -3.5, "c": -4.0, "bc": -3.9, "ca": -4.1}
    trie = PrefixTrie(scores)
    for size in range(1, 7):
        for letters in itertools.product("abcé", repeat=size):
            word = "".join(letters)
            assert trie.count(word) == best_segmentation(word, scores, trie.byte_score), word
    assert trie.count("abc") == trie.count("abc")


def test_token_counts_of_odd_texts(spark, odd_texts, monkeypatch):
    trie = PrefixTrie(unigram_scores(default_model_file()))
    found = {r.doc_id: r.t for r in frame(spark, odd_texts).select("doc_id", token_count(spark).alias("t")).collect()}
    for k, text in enumerate(odd_texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert tuple(found[k]) == (len(words), sum(trie.count("▁" + w) for w in words))


# --- toxicity; the insults are made up for the test

def toxic_corpus():
    rows = []
    for k in range(600):
        plain = " ".join(f"w{(k * 7 + j * j) % 211}" for j in range(40))
        toxic = k % 5 == 0
        rows.append((plain + (f" you blorg{'xyzuv'[k % 3]}ish Snarf! ok" if toxic else " you are kind ok"), int(toxic)))
    return rows


def test_tagger_finds_held_out_toxic_texts_and_their_words(spark, odd_texts):
    rows = toxic_corpus()
    model = tagging.fit([t for t, _ in rows[:400]], [y for _, y in rows[:400]])
    texts = [t for t, _ in rows[400:]]
    out = {r.doc_id: r.t for r in frame(spark, texts + odd_texts).select("doc_id", tagging.toxicity(spark, model).alias("t")).collect()}
    for k, (text, toxic) in enumerate(rows[400:]):
        assert (out[k].score >= 0.5) == bool(toxic)
        assert bool(out[k].spans) == bool(toxic)
        assert all(re.match("blorg|Snarf", text[s.start:s.end]) for s in out[k].spans)
    assert all(0 <= out[len(texts) + k].score < 0.5 for k in range(len(odd_texts)))


def test_slices_give_the_same_scores(monkeypatch, odd_texts):
    rows = toxic_corpus()
    model = tagging.fit([t for t, _ in rows[:200]], [y for _, y in rows[:200]])
    texts = pa.array([t for t, _ in rows[200:230]] + odd_texts)
    whole = tagging.score_batch(texts, model).to_pylist()
    monkeypatch.setattr(tagging, "SLICE_BYTES", 300)
    for found, expected in zip(tagging.score_texts(texts, model).to_pylist(), whole, strict=True):
        assert found["score"] == pytest.approx(expected["score"]) and found["spans"] == expected["spans"]


def test_training_needs_both_classes(spark):
    documents = spark.createDataFrame([(1, "a b", 0)], "doc_id long, text string, toxic int")
    model = tagging.train(documents, documents)
    assert [r.t.score < 0.01 for r in frame(spark, ["a b"]).select(tagging.toxicity(spark, model).alias("t")).collect()] == [True]
    assert tagging.fit([], []).slope == 0


def test_limits_of_the_sample_do_not_make_clean_texts_toxic(spark, monkeypatch):
    monkeypatch.setattr(tagging, "MAX_CLEAN", 60)
    rows = []
    for k in range(1000):
        plain = " ".join(f"w{(k * 7 + j * j * (k % 13 + 1)) % 211}" for j in range(40))
        rows.append((k, plain + (" snarf" if k < 300 else " kind"), int(k < 100)))  # two of three texts with the word are clean
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = tagging.train(documents, documents)
    scores = [r.t.score for r in frame(spark, [t for _, t, _ in rows]).select(tagging.toxicity(spark, model).alias("t")).collect()]
    assert max(scores) < 0.5
    assert sum(scores) == pytest.approx(100, rel=0.2)


def test_marginals_equal_all_taggings():
    import numpy as np

    emission, transitions = np.array([0.3, -1.0, 2.0, 0.1, -0.2]), np.array([[0.5, -0.3], [0.2, 0.9]])
    lengths = np.array([3, 0, 2])
    got = tagging.marginals(emission, lengths, transitions)[0]
    at = 0
    for n in lengths:
        weight = {}
        for tags in itertools.product([0, 1], repeat=int(n)):
            total = sum(emission[at + k] * y for k, y in enumerate(tags)) + sum(transitions[a, b] for a, b in itertools.pairwise(tags))
            weight[tags] = np.exp(total)
        for k in range(n):
            assert got[at + k] == pytest.approx(sum(w for t, w in weight.items() if t[k]) / sum(weight.values()))
        at += n


# --- licence scan

def test_license_phrases_and_notices(spark, odd_texts):
    texts = odd_texts + ["Under the MIT License. mit-license mit licenses", "Apache\nLicense or General Public License",
                         "x. Licensed under CC BY-NC 4.0.\ny", "license", "licensed under by the nc mit 4", "Licensed under (the) BY NC 4 0"]
    out = {r.doc_id: r for r in scan_licenses(frame(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words, starts, base = folded_words(text), [], set()
        for label, phrase in {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}.items():
            at = [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
            starts += at
            base |= {label} if at else set()
        labels = set(base)
        for block in re.split(r"\n\s*\n|[.!?;]\s+", text or ""):
            for label, template in TEMPLATES:
                wanted = set(template.split())
                held = wanted & set(folded_words(block))
                if len(held) >= 0.8 * len(wanted) - 1e-9 and wanted & set(MARKS.get(label, "").split()) <= held:
                    labels.add(label)
        got = out[k].licenses
        assert (got.n_words, got.n_base, got.first_word, got.last_word) == (len(words), len(starts), min(starts, default=None), max(starts, default=None))
        assert (got.base_labels, got.labels) == (",".join(sorted(base)), ",".join(sorted(labels))), text
        assert 0 <= got.score <= 1 and out[k].score == f"x{k}"
    assert scan_licenses(frame(spark, ["a"]).where("false")).collect() == []


def test_notices_get_the_label_of_their_own_licence_only(spark):
    notices = {"Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC BY-SA 4.0.": "cc-by-sa", "Released under the Apache License": "apache",
               "Licensed under the GNU General Public License, version 2.0": "gpl", "Released under the MIT License.": "mit"}
    assert {r.text: r.licenses.labels for r in scan_licenses(frame(spark, list(notices))).collect()} == notices


def test_notices_may_wrap_over_lines_but_not_paragraphs(spark):
    first, second = "Redistribution and use in source and binary forms, with or without", "modification, are permitted provided that"
    texts = [f"{first}\n{second}", f" * {first}\r\n * {second}", f"{first}\n \n{second}"]
    assert {r.doc_id: r.licenses.labels for r in scan_licenses(frame(spark, texts)).collect()} == {0: "bsd", 1: "bsd", 2: ""}


# --- mixing

def test_targets_share_what_exceeds_the_cap():
    assert targets([10, 100, 100], [1, 2, 3]) == pytest.approx([30, 72, 108])
    assert targets([0, 5], [1, 1]) == pytest.approx([0, 5])
    assert targets([], []) == []


def test_budget_is_met_exactly_where_a_subset_fits():
    import numpy as np

    for budget in range(0, 60):
        lengths, counts = np.array([0, 3, 7, 11]), np.array([2, 4, 3, 2])
        taken = fit_budget(lengths, counts, budget)
        sums = {a * 3 + b * 7 + c * 11 for a in range(5) for b in range(4) for c in range(3)}
        assert (taken >= 0).all() and (taken <= counts).all()
        assert (taken * lengths).sum() == max(s for s in sums if s <= budget)
    many = fit_budget(np.arange(1, 500), np.full(499, 40), 2_345_678)
    assert (many * np.arange(1, 500)).sum() == 2_345_678


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(k, "w " * (k % 37), [None, "é", "b", "a"][k % 4 if k % 3 else 0]) for k in range(1500)] + [(7, None, "a"), (8, "dup dup", "b"), (8, "dup dup", "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash")).repartition(5)
    out = mix(documents).toPandas()
    assert len(out) == len(rows)
    for (target, _), part in out.groupby(["target", "source_size"]):
        assert abs(part["taken"].sum() - target) <= 1
        assert part["source_size"].iloc[0] == part["size"].sum()
    assert (out["taken"] <= 3 * out["size"]).all() and (out["taken"] == out["copies"] * out["size"]).all()
    again = mix(documents.repartition(2)).toPandas()
    key = ["doc_id", "size", "taken"]
    assert again[key].sort_values(key).values.tolist() == out[key].sort_values(key).values.tolist()
    assert mix(documents.where("false")).collect() == []
