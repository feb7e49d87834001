"""The corpus pipeline on made-up documents with one case planted for each stage."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def plain(seed, words=80):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bcdfgh')}{rng.randint(0, 99999)}" for _ in range(words))


def test_each_stage_acts_and_clean_documents_stay(spark):
    passage = plain("passage", 30)
    item = plain("item", 20)
    rows = [(k, plain(k), "en", f"s{k % 3}") for k in range(200)]
    rows += [(200 + k, plain(200 + k) + " you snarfish blorgs", "en", "s0") for k in range(40)]
    rows += [(300, plain(0), "en", "s1"), (301, plain(1) + " changed", "en", "s1")]
    rows += [(310, plain(310) + " " + passage, "en", "s2"), (311, passage + " " + plain(311), "en", "s2"), (320, f"{plain(320)} {item}", None, None)]
    rows += [(330, None, None, None), (331, "", "en", "s0"), (332, "é " * 40_000, "fr", "s1")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k >= 200)) for k in range(230) if k % 2], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {*range(200), 310, 311, 330, 331, 332}
    assert set(kept["toxicity"]) == clean | {300, 301, 320}
    assert set(kept["near_copies"]) == clean | {320}
    assert kept["repeated_text"][310] == kept["near_copies"][310]
    assert passage not in kept["repeated_text"][311] and plain(311) in kept["repeated_text"][311]
    assert set(kept["decontamination"]) == clean
    assert set(kept["mixing"]) <= clean and docs.count() > 50
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_nothing_is_lost_on_odd_rows(spark):
    """Made-up rows: no id, repeated ids and rows, replacement characters, columns named like results."""
    names = ["kept", "n_bytes", "n_removed", "n_spans", "copy", "document", "key", "found", "missing", "shard"]
    passage = plain("passage", 30)
    rows = [(k, plain(k) + "\ufffd") for k in range(30)]
    rows += [(None, plain("a")), (None, plain("b")), (7, plain("another text of 7")), (8, rows[8][1]), (40, passage), (41, f"\ufffd {passage}\ufffd é {plain(41)}"), (42, None), (43, "")]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{name} string" for name in names)
    docs = spark.createDataFrame([(*row, "s", *names) for row in rows], schema)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    expected = sorted({(row[0], f"\ufffd \ufffd é {plain(41)}" if row[0] == 41 else row[1]) for row in rows}, key=str)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        found = docs.collect()
        assert docs.columns == ["doc_id", "text", "source", *names]
        assert all(tuple(row)[3:] == tuple(names) for row in found)
    assert sorted(((row.doc_id, row.text) for row in found), key=str) == expected
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == [*docs.columns, "_copy"]
    assert {(row.doc_id, row.text) for row in mixed.collect()} == set(expected)
