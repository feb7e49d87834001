"""Joins to a table with one row per key, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many of the most frequent keys are joined without a shuffle on the key.  Any other key
#: holds less than this fraction of the rows.
FREQUENT_KEYS = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count: str = "n", how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``per_key``, which has one row per ``key`` and counts its rows.

    The most frequent keys are sent to every task; their rows, and those without a key, are
    then dealt evenly instead of by key.  ``how`` is ``inner`` or ``left``.
    """
    names = [name for name in per_key.columns if name != key]
    values = F.struct(*names)
    frequent = per_key.orderBy(F.desc(count), key).limit(FREQUENT_KEYS).select(key, values.alias("_frequent"))
    by_key = F.col("_frequent").isNull() & F.col(key).isNotNull()
    dealt = rows.join(F.broadcast(frequent), key, "left").withColumn(
        "_dealt", F.when(by_key, F.lit(0)).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_000)) + 1))
    joined = dealt.join(per_key.select(key, F.lit(0).cast("long").alias("_dealt"), values.alias("_other")), [key, "_dealt"], "left")
    joined = joined.select(*rows.columns, F.coalesce("_frequent", "_other").alias("_found"))
    if how == "inner":
        joined = joined.where("_found is not null")
    return joined.select(*rows.columns, *(F.col(f"_found.{name}").alias(name) for name in names))
