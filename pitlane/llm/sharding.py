"""Shards that each hold the corpus's mixture of sources, by proportional interleaving.

Rows are shuffled by a seeded hash and ranked within their source.  A rank divided by the
source's size is the row's fractional rank, and in the order of fractional ranks every
source is spread evenly.  That order is cut into shards of equal numbers of rows, so each
holds every source in proportion.  Fractional ranks of a source start at an offset of its
own; otherwise the rows of many small sources would meet in one shard.

Defined results: rows without a source count as one source; rows without a key, and rows
that share one, are ordered by their other columns; of an empty table nothing is returned,
and with fewer rows than shards some shards are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.ranking import positions

SHARDS = 16

#: Rows that one task sorts, on average.
ROWS_PER_TASK = 2_000


def _place(seed: int, value: Column | str) -> Column:
    """A number from 0 up to 1 that follows from the seed and the value."""
    digits = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), value).cast("binary")), 1, 12)
    return F.conv(digits, 16, 10).cast("double") / float(16**12)


def interleave(rows: DataFrame, shards: int = SHARDS, source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Each row (``document``, a struct of its columns) with its ``shard`` and its ``slot`` there, both from 0.

    All columns of ``rows`` travel through two shuffles; select those that are needed.
    """
    buckets = max(1, -(-rows.count() // ROWS_PER_TASK))

    def bucket(fraction: str) -> Column:
        return F.least(F.floor(F.col(fraction) * buckets), F.lit(buckets - 1)).alias("bucket")

    shuffled = rows.select(
        F.struct("*").alias("document"),
        F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source).cast("string"))).alias("stratum"),
        _place(seed, F.coalesce(F.col(key).cast("string"), F.lit(""))).alias("place"))
    tie = F.xxhash64("document")
    ranked = positions(shuffled.select("*", bucket("place")), "bucket", ["place", tie], within=("stratum",))
    fraction = ((F.col("position") + _place(seed, F.col("stratum"))) / F.col("total")).alias("fraction")
    spread = ranked.select("document", "stratum", "place", fraction)
    ordered = positions(spread.select("*", bucket("fraction")), "bucket", ["fraction", "stratum", "place", tie])
    return ordered.withColumn("shard", F.expr(f"position * {shards} div total")).select(
        "document", F.col("shard").cast("int").alias("shard"),
        F.expr(f"position - (shard * total + {shards - 1}) div {shards}").alias("slot"))


def write_shards(documents: DataFrame, folder: str, shards: int = SHARDS, source: str = "source", key: str = "doc_id", seed: int = 0) -> None:
    """Write the documents below ``folder``, one subfolder for each shard, rows in the order of their slots.

    A column named ``shard`` is replaced by the new one.
    """
    placed = interleave(documents.drop("shard"), shards, source, key, seed)
    placed.sortWithinPartitions("shard", "slot").select("document.*", "shard").write.partitionBy("shard").parquet(folder)
