"""Top-k search against brute force, and archives by an exact round trip."""

from __future__ import annotations

import hashlib
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from pitlane.llm import topk
from pitlane.llm.topk import quantised, top_k
from pitlane.llm.warc import parse_arc, read_arc, read_warc, to_warc, with_originals, write_warc


@pytest.mark.parametrize("blocks", [(1024, 8192), (3, 17)])
def test_top_k_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(topk, "VECTOR_BLOCK", blocks[1])
    rng = random.Random(4)
    rows = [(k, [rng.gauss(0, 0.3) for _ in range(7)]) for k in range(120)]
    rows += [(200 + k, [0.5] * 7) for k in range(30)] + [(300, None), (350, []), (301, [1.0, None]), (302, [math.nan] * 7), (400, [math.inf] * 7), (303, [0.9, 0.9])]
    frame = spark.createDataFrame([(k, v, 0) for k, v in rows], "vec_id long, embedding array<float>, rank int").withColumn("vector", quantised("embedding"))
    out = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in top_k(frame, F.col("vec_id") % 10 == 0).collect())
    whole = {r.vec_id: r.vector for r in frame.collect() if r.vector}
    expected = []
    for query in whole:
        if query % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=False)), k) for k, v in whole.items() if k != query)[:5]
            expected += [(query, place, k, -score) for place, (score, k) in enumerate(scores, 1)]
    assert out == sorted(expected)


def test_top_k_with_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_k(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
    assert top_k(frame.where("false"), F.lit(True)).collect() == []


def arc(version, records):
    """A small archive made up for the test."""
    names = {1: "URL IP-address Archive-date Content-type Archive-length",
             2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    between = "" if version == 1 else "200 - - 0 x.arc "
    described = f"{version} 0 test\n{names}\n".encode()
    out = f"filedesc://x.arc 0.0.0.0 20240101000000 text/plain {between}{len(described)}\n".encode() + described + b"\n"
    for url, mime, block in records:
        out += f"{url} 1.2.3.4 20240229010203 {mime} {between}{len(block)}\n".encode() + block + b"\n"
    return out


def test_archives_come_back_as_they_were(spark):
    head = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    long = "é\r\n\r\nWARC/1.1\r\n\n".encode() * 20
    bodies = [long, b"", b"short", b"short", long, bytes(range(256)) * 3, long]
    first = arc(1, [(f"http://a.test/{k}", "text/html", head + body) for k, body in enumerate(bodies)])
    second = arc(2, [("http://b.test/0", "text/html", head + long), ("dns:b.test", "text/dns", b"no headers")])
    files = spark.createDataFrame([("1.arc", first), ("2.arc", second), ("3.arc", None), ("4.arc", b"")], "path string, content binary")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warc"
    write_warc(to_warc(read_arc(files), order="url"), folder)
    back = {r.url: r for r in read_warc(spark, folder).collect()}
    assert len(back) == 9
    for k, body in enumerate(bodies):
        row = back[f"http://a.test/{k}"]
        again = body == long and k > 0
        assert row.record_type == ("revisit" if again else "response") and row.date == "2024-02-29T01:02:03Z"
        assert bytes(row.payload) == (b"" if again else body) and bytes(row.head) == head
        assert row.digest == hashlib.sha256(body).hexdigest()
        assert row.refers_to == (back["http://a.test/0"].record_id if again else None)
    assert back["http://b.test/0"].record_type == "revisit" and back["dns:b.test"].record_type == "resource"
    held = {r.url: r.original.url for r in with_originals(read_warc(spark, folder), "url").collect()}
    assert held == {url: "http://a.test/0" if r.record_type == "revisit" else url for url, r in back.items()}


def test_broken_archives_are_errors():
    whole = arc(1, [("http://a.test/", "text/html", b"x" * 50)])
    with pytest.raises(ValueError, match="ends before"):
        list(parse_arc(whole[:-20]))
    with pytest.raises(ValueError, match="version block"):
        list(parse_arc(whole.replace(b"1 0 test", b"7 0 test")))
