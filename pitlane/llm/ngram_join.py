"""N-gram Jaccard self-join: near-duplicate documents by MinHash banding.

Each text is the set of its word n-grams.  MinHash values are grouped into bands, and
texts that agree on a band are candidates; the numbers of bands and rows follow from the
recall wanted at the threshold.  Candidates are then compared on their full n-gram sets.

Copies with the same set are one text from the start.  Candidates hang together in
groups; a large group is cut into blocks, and every pair of blocks is compared in a task
of its own.  A task returns each text's number of links and a spanning forest of them,
so neither pairs nor whole groups ever gather anywhere.

Defined results: a text with fewer than n words is one n-gram of all its words; null and
wordless texts have no n-grams, no links, and a class each.  Rows that repeat an id are
one document, with the smallest of its n-gram sets.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.components import connected_components
from pitlane.llm.frequent_keys import join_per_key
from pitlane.llm.words import match_words

NGRAM_WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999

#: Texts of one block; a task compares two blocks at most.
BLOCK = 1024


def banding(similarity: float, recall: float, faint: float = 0.05) -> tuple[int, int]:
    """Bands and rows per band with the fewest hashes for the recall at this similarity.

    Pairs of half the similarity may become candidates with a chance of ``faint`` at most.
    """
    best = None
    for rows in range(1, 33):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))) if similarity < 1 else 1
        if 1 - (1 - (similarity / 2) ** rows) ** bands <= faint and (best is None or bands * rows < best[0] * best[1]):
            best = bands, rows
    return best or (1, 32)


def ngram_hashes(text: str | None, n: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's n-grams."""
    words = match_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    each = pd.util.hash_array(np.array(words, object), categorize=len(words) > 1000)
    size = min(n, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ each[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _factors(count: int) -> np.ndarray:
    """Odd multipliers of the hash family."""
    return np.random.default_rng(7).integers(1, 2 ** 63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def band_hashes(grams: np.ndarray, bands: int, factors: np.ndarray) -> np.ndarray:
    """One 64-bit value per band of the MinHash signature."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 512):  # small enough for the processor's cache
        part = grams[start:start + 512]
        least = np.minimum(least, (part * factors[:, None]).min(axis=1))
    least = least.reshape(bands, -1)
    mixed = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(least.shape[1]):
        mixed = (mixed ^ least[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def compare(table: pa.Table, similarity: float) -> pa.Table:
    """Links within one pair of blocks: counts per text, and edges of a spanning forest."""
    table = table.take(np.unique(table["node"].to_numpy(), return_index=True)[1])  # rows may repeat
    node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    within = table["low"][0] == table["high"][0]
    side = (table["block"].to_numpy() == table["high"][0].as_py()) if not within else np.zeros(len(node), bool)
    sets = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
    sizes = np.array([len(x) for x in sets], np.int64)
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    common = counts > 1
    place = np.cumsum(common) - 1
    keep = common[codes]
    codes, owners = place[codes[keep]], owners[keep]
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    step = 2048
    for start in range(0, int(common.sum()), step):
        a, b = np.searchsorted(codes, (start, start + step))
        holds = np.zeros((len(sets), step), np.float32)
        holds[owners[a:b], codes[a:b] - start] = 1
        shared += holds @ holds.T
    linked = shared * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-3
    np.fill_diagonal(linked, False)
    if not within:
        linked &= side[:, None] != side[None, :]
    links = linked @ copies
    root = np.arange(len(sets))

    edges = []
    unseen = np.ones(len(sets), bool)
    for start in root:  # breadth first: one edge for each text that is reached
        if not unseen[start]:
            continue
        unseen[start] = False
        front = [start]
        while front:
            at = front.pop()
            fresh = np.flatnonzero(linked[at] & unseen)
            unseen[fresh] = False
            front.extend(fresh.tolist())
            edges.extend((node[at], node[k]) for k in fresh)
    some = links > 0
    a = [*node[some].tolist(), *(int(x) for x, _ in edges)]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array([*[None] * int(some.sum()), *(int(y) for _, y in edges)], pa.int64()),
                     "links": pa.array([*links[some].tolist(), *[0] * len(edges)], pa.int64())})


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", n: int = NGRAM_WORDS,
                    similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: the key, ``class_id`` and ``n_links``.

    Documents are linked if their n-gram sets have at least this Jaccard similarity.
    ``class_id`` is the smallest key that a document is linked to, directly or through
    others; ``n_links`` counts the other documents it is linked to directly.
    """
    bands, rows = banding(similarity, recall)
    factors = _factors(bands * rows)

    @F.arrow_udf("struct<content:string,bands:array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            grams = ngram_hashes(value.as_py(), n)
            out.append({"content": hashlib.md5(grams.tobytes()).hexdigest(), "bands": band_hashes(grams, bands, factors)} if len(grams) else None)
        return pa.array(out, pa.struct([("content", pa.string()), ("bands", pa.list_(pa.int64()))]))

    @F.arrow_udf("binary")
    def grams(texts: pa.Array) -> pa.Array:
        return pa.array([ngram_hashes(value.as_py(), n).tobytes() for value in texts], pa.binary())

    documents = documents.select(F.col(key).alias("node"), F.col(text).alias("text"))
    sketches = documents.select("node", sketch("text").alias("s")).select("node", "s.*").checkpoint()
    one = sketches.groupBy("node").agg(F.min("content").alias("content"), F.min("bands").alias("bands"))
    texts = one.where("content is not null").groupBy("content").agg(
        F.min("node").alias("node"), F.count("*").alias("copies"), F.min("bands").alias("bands")).checkpoint()

    banded = texts.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(join_per_key(banded, hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))

    sizes = candidates.groupBy("component").agg(F.count("*").alias("n")).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (join_per_key(candidates, sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", other)
             .select("node", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    full = documents.join(candidates, "node", "left_semi").select("node", grams("text").alias("grams")).withColumn("content", F.md5("grams"))
    found = (cells.join(full.join(texts.select("node", "content", "copies"), ["node", "content"]), "node")
             .groupBy("component", "low", "high").applyInArrow(lambda t: compare(t, similarity), "a long, b long, links long").checkpoint())

    classes = connected_components(found.where("b is not null").select("a", "b"))
    links = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    by_text = (texts.join(classes, "node", "left").join(links.withColumnRenamed("a", "node"), "node", "left")
               .select("content", F.coalesce("component", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "copies"))
    return join_per_key(one.select("node", "content"), by_text, "content", count="copies", how="left").select(
        F.col("node").alias(key), F.coalesce("class_id", "node").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
