"""Exact top-k search by inner product with a three-phase uniform threshold.

Vectors are cut into slices of dimensions, and each node holds one slice of a block of
vectors, so it sees only a part of every score.

1. Each node names the vectors with its highest partial scores.  The exact scores of the
   vectors named give a safe cutoff: the k-th best of them can only be beaten.
2. A total that reaches the cutoff has at least one part that reaches the cutoff divided
   by the number of slices, so each node sends all entries with such a part.
3. The entries' full scores are resolved exactly and ranked.

Equal vectors are searched once; of each, the k + 1 smallest ids are kept, which is all
that any query can return of them.  Queries meet vectors in blocks of bounded size.

Defined results: vectors that are null, empty, or hold null or non-finite components
take no part.  Shorter vectors count as ending in zeros.  Rows with the query's own id
are never its neighbours.  Scores are exact for components below 2 ** 27.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block on either side: what one task compares at a time.
QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192

SLICES = 2


def quantised(vector: str, factor: int = 256) -> Column:
    """Whole-number components floor(factor * x); null for vectors that take no part."""
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(sound & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks])
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _partial_scores(queries: pa.Table, vectors: pa.Table) -> np.ndarray:
    a, b = _matrix(queries["part"]), _matrix(vectors["part"])
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)  # exact in this range
    return a @ b.T


def _entries(queries: pa.Table, vectors: pa.Table, hit: np.ndarray) -> pa.Table:
    q, v = np.nonzero(hit)
    return pa.table({"query_id": queries["query_id"].take(pa.array(q)), "rep": vectors["rep"].take(pa.array(v))})


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k rows with the highest integer inner product for every query row.

    ``vector`` holds arrays of whole numbers (see ``quantised``).  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by the smaller id.
    """
    rows = vectors.where(F.col(vector).isNotNull()).select(
        F.col(key).alias("vec_id"), F.col(vector).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    first, longest, asking = rows.agg(F.count("*"), F.max(F.size("v")), F.count_if("asks")).first()
    width = -(-(longest or 1) // SLICES)
    padded = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width * SLICES) - F.size("v")))
    rows = rows.withColumn("v", padded)

    by_id = Window.partitionBy("v").orderBy("vec_id")
    reps = (rows.select("vec_id", "v").withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
            .groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("rep", F.col("ids")[0]).checkpoint())
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), "v").distinct()

    query_blocks, vector_blocks = -(-asking // QUERY_BLOCK) or 1, -(-first // VECTOR_BLOCK) or 1

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, ident: str) -> DataFrame:
        """Each row's slices, once for every block of the other side."""
        parts = F.array(*(F.struct(F.lit(s).alias("slice"), F.slice("v", s * width + 1, width).alias("part")) for s in range(SLICES)))
        return (side.withColumn(own, F.pmod(F.xxhash64(ident), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
                .withColumn("node", F.explode(parts)).select("*", "node.*").drop("node", "v"))

    at = ["slice", "query_block", "vector_block"]
    nodes = dealt(reps.select("rep", "v"), "vector_block", vector_blocks, "query_block", query_blocks, "rep").groupBy(*at)

    def asked(side: DataFrame) -> object:
        return dealt(side, "query_block", query_blocks, "vector_block", vector_blocks, "query_id").groupBy(*at)

    def local_lists(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return pa.table({"query_id": pa.array([], pa.int64()), "rep": pa.array([], pa.int64())})
        scores = _partial_scores(queries, vectors)
        named = np.zeros(scores.shape, bool)
        best = np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[:, :k + 1]
        np.put_along_axis(named, best, True, axis=1)
        return _entries(queries, vectors, named)

    def sufficient(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return pa.table({"query_id": pa.array([], pa.int64()), "rep": pa.array([], pa.int64())})
        cutoff = queries["cutoff"].to_numpy()
        return _entries(queries, vectors, _partial_scores(queries, vectors) * SLICES >= cutoff[:, None])

    def ranked(entries: DataFrame) -> DataFrame:
        """Full scores of the entries, and the k best ids of each query."""
        score = F.aggregate(F.zip_with("v", "w", lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (entries.distinct().join(reps, "rep").join(queries.withColumnRenamed("v", "w"), "query_id")
                .select("query_id", score.alias("score"), F.explode("ids").alias("vec_id")).where("vec_id != query_id")
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))

    pair = "query_id long, rep long"
    named = asked(queries).cogroup(nodes).applyInArrow(local_lists, pair)
    cutoffs = ranked(named).where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    lowest = F.lit(-(2 ** 62))  # fewer than k rows named: every entry may be needed
    told = queries.join(cutoffs, "query_id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest))
    entries = asked(told).cogroup(nodes).applyInArrow(sufficient, pair)
    return ranked(entries).select("query_id", "rank", "vec_id", "score")
