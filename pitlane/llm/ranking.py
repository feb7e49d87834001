"""Places of rows in a global order, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(rows: DataFrame, bucket: str, order: list[Column | str], within: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with ``position`` (from 0) in their group, and ``total``, the rows of that group.

    Groups are the values of the columns ``within``; none means one group of all rows.
    ``bucket`` is a column that rises along the order.  Rows are sorted within their bucket
    only, and the rows of lower buckets are counted, so a large group is spread over as
    many tasks as it has buckets.  Neither ``bucket`` nor the columns ``within`` may be null.
    """
    keys = [*within, bucket]
    group = Window.partitionBy(*within)
    earlier = group.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows")).select(
        *keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(group).alias("total"))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    placed = rows.withColumn("_own", own).join(counts, keys)
    return placed.select(*rows.columns, (F.col("_before") + F.col("_own") - 1).alias("position"), "total")
