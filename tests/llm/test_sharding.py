"""Proportional interleaving of sources over shards, against its rules and a plain computation."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from pitlane.llm import sharding
from pitlane.llm.queries import document_shards
from pitlane.llm.sharding import interleave, write_shards

SCHEMA = "doc_id long, source string, shard string"


def place(value: str) -> float:
    return int(hashlib.md5(f"0:{value}".encode()).hexdigest()[:12], 16) / 16**12


def expected(rows, shards):
    """Shard and slot of each id, by sorting all rows at once."""
    sources = defaultdict(list)
    for key, source, _ in rows:
        sources["" if source is None else f"={source}"].append((place(str(key)), key))
    order = sorted(((rank + place(source)) / len(keys), source, at, key)
                   for source, keys in sources.items() for rank, (at, key) in enumerate(sorted(keys)))
    out, slots = {}, Counter()
    for position, (*_, key) in enumerate(order):
        shard = position * shards // len(order)
        out[key] = shard, slots[shard]
        slots[shard] += 1
    return out


@pytest.mark.parametrize("rows_per_task", [40, 2_000])
def test_equals_sorting_all_rows(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(sharding, "ROWS_PER_TASK", rows_per_task)
    rows = [(k, "hot" if k % 3 == 0 else None if k % 50 == 1 else f"s{k % 7}" if k % 2 else f"single{k}", "x") for k in range(1000)]
    found = interleave(spark.createDataFrame(rows, SCHEMA), 7).select("document.doc_id", "shard", "slot").collect()
    assert {r.doc_id: (r.shard, r.slot) for r in found} == expected(rows, 7)


def test_every_shard_matches_the_mixture(spark):
    rows = [(k, f"s{min(k % 10, 4)}", None) for k in range(8000)]
    found = interleave(spark.createDataFrame(rows, SCHEMA), 16).select("document.source", "shard").collect()
    sizes, total = Counter((r.source, r.shard) for r in found), Counter(source for _, source, _ in rows)
    assert all(abs(sizes[source, shard] - n / 16) < 3 for source, n in total.items() for shard in range(16))


def test_odd_rows_keep_their_place_in_the_count(spark):
    """Rows without a key, repeated rows, and fewer rows than shards."""
    rows = [(None, None, "a"), (None, None, "a"), (5, "s", "b"), (5, "s", "c"), (5, None, None)]
    found = interleave(spark.createDataFrame(rows, SCHEMA), 16).collect()
    assert sorted((tuple(r.document) for r in found), key=str) == sorted(rows, key=str)
    assert len({r.shard for r in found}) == 5 and {r.slot for r in found} == {0}
    assert interleave(spark.createDataFrame([], SCHEMA)).count() == 0


def test_written_shards_hold_every_document_in_slot_order(spark, tmp_path):
    rows = [(k, f"s{k % 3}", f"old{k}") for k in range(100)]
    documents = spark.createDataFrame(rows, SCHEMA)
    write_shards(documents, f"{tmp_path}/shards", 4)
    stored = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert {(r.doc_id, r.source) for r in stored} == {row[:2] for row in rows}
    assert {r.doc_id: r.shard for r in stored} == {key: shard for key, (shard, _) in expected(rows, 4).items()}


def test_documents_of_a_folder(spark, small_tables):
    found = document_shards(spark, small_tables).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert len(slots) == 16 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
