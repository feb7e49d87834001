"""Audit jobs over the raw results: stamp newly arrived rows, log deletions
between snapshots, and merge later deliveries into the typed results table.

These jobs take DataFrames (the stored rows, an incoming batch, two snapshots)
and return the resulting DataFrame; writing it is the caller's choice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql import Observation, SparkSession
from pyspark.sql.utils import AnalysisException

from pitlane.operators.silver import SILVER_RESULT_COLUMNS, latest_delivery, type_results
from pitlane.schemas import raw_schema
from pitlane.sources.tables import tables_of

DEFAULT_BATCH_TS = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


# --------------------------------------------------------------------------
def append_new_results(store: DataFrame, incoming: DataFrame, batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """The raw results store after appending an incoming batch.

    Stored rows stay unchanged.  Each distinct incoming row (compared on every
    column except ``ingested_at``) whose resultId is not stored yet is appended
    with ``ingested_at`` = ``batch_ts``; repeats in the batch are added once.
    The id check is an anti join, so the store is never collected.
    """
    cols = [c for c in incoming.columns if c != "ingested_at"]
    new_rows = unseen_result_rows(store, incoming, batch_ts)
    return store.select(*cols, "ingested_at").unionByName(new_rows.select(*cols, "ingested_at"))


def unseen_result_rows(store: DataFrame, incoming: DataFrame, batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """Distinct incoming rows (ignoring ``ingested_at``) whose resultId the store lacks,
    stamped with ``batch_ts``."""
    cols = [c for c in incoming.columns if c != "ingested_at"]
    known = store.select("resultId").distinct()
    return (
        incoming.select(*cols)
        .distinct()
        .join(known, "resultId", "left_anti")
        .withColumn("ingested_at", F.lit(batch_ts).cast("timestamp"))
    )


def append_results_batch(
    spark: SparkSession, store_path: str, incoming: DataFrame, batch_ts: dt.datetime = DEFAULT_BATCH_TS
) -> int:
    """Append a batch to the raw results store at ``store_path``; returns rows appended.

    Only rows whose resultId is not stored yet are written (append mode, so
    the stored files are never rewritten), each stamped with ``batch_ts``.
    """
    store = spark.read.schema(raw_schema("results")).parquet(store_path)
    new_rows = unseen_result_rows(store, incoming, batch_ts).select(*raw_schema("results").fieldNames())
    obs = Observation()
    new_rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(store_path)
    return int(obs.get["rows"])


# --------------------------------------------------------------------------
def with_sequence(df: DataFrame, order_cols: list[str], name: str, start: int = 0) -> DataFrame:
    """Append ``name`` = start+1, start+2, ... in the order of ``order_cols``.

    The rows are range-partitioned and sorted on ``order_cols`` and checkpointed
    (to ``spark.checkpoint.dir``), which fixes the layout: range bounds come from
    sampling, so an unpinned layout could differ between the counting pass and
    the numbering pass.  Only the per-partition row counts (one number per
    partition) reach the driver to compute each partition's offset; no task
    ever holds all the rows.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pinned = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols).checkpoint()
    tagged = pinned.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["_part"]: r["n"] for r in counts}
    if not sizes:
        return pinned.withColumn(name, F.lit(None).cast("bigint"))
    offsets, running = {}, start
    for p in sorted(sizes):
        offsets[p] = running
        running += sizes[p]
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    # monotonically_increasing_id = (partition index << 33) + position in the partition
    position = F.col("_row") - F.col("_part").cast("bigint") * F.lit(1 << 33)
    seq = (F.element_at(offset_map, F.col("_part")) + position + F.lit(1)).cast("bigint")
    return tagged.withColumn(name, seq).drop("_part", "_row")


def log_deleted_results(
    previous: DataFrame,
    current: DataFrame,
    deleted_at: dt.datetime = DEFAULT_BATCH_TS,
    deleted_by: str = "etl",
    existing_log: DataFrame | None = None,
) -> DataFrame:
    """Delete-log rows for results present in ``previous`` but gone from ``current``.

    One row per distinct (resultId, raceId, driverId) whose resultId is absent
    from the current snapshot; ``logId`` continues after the largest id of
    ``existing_log`` in (resultId, raceId, driverId) order.
    """
    gone = (
        previous.select("resultId", "raceId", "driverId")
        .distinct()
        .join(current.select("resultId").distinct(), "resultId", "left_anti")
    )
    start = 0
    if existing_log is not None:
        start = existing_log.agg(F.coalesce(F.max("logId"), F.lit(0)).alias("m")).first()["m"]
    numbered = with_sequence(gone, ["resultId", "raceId", "driverId"], "logId", int(start))
    return numbered.select(
        "logId",
        F.lit("results").alias("tableName"),
        "resultId",
        "raceId",
        "driverId",
        F.lit(deleted_at).cast("timestamp").alias("deletedAt"),
        F.lit(deleted_by).alias("deletedBy"),
    )


DELETE_LOG_SCHEMA = (
    "logId bigint, tableName string, resultId bigint, raceId bigint, driverId bigint, "
    "deletedAt timestamp, deletedBy string"
)


def append_delete_log(
    spark: SparkSession,
    log_path: str,
    previous: DataFrame,
    current: DataFrame,
    deleted_at: dt.datetime = DEFAULT_BATCH_TS,
    deleted_by: str = "etl",
) -> DataFrame:
    """Append the deletions between two snapshots to the delete log at ``log_path``.

    Log ids continue after the largest id already in the log.  Returns the
    appended rows, read back from the log.
    """
    try:
        existing = spark.read.schema(DELETE_LOG_SCHEMA).parquet(log_path)
        start = existing.agg(F.coalesce(F.max("logId"), F.lit(0)).alias("m")).first()["m"]
    except AnalysisException:
        start = 0
    rows = log_deleted_results(previous, current, deleted_at, deleted_by)
    shifted = rows.withColumn("logId", F.col("logId") + F.lit(int(start)))
    shifted.write.mode("append").parquet(log_path)
    return spark.read.schema(DELETE_LOG_SCHEMA).parquet(log_path).where(F.col("logId") > F.lit(int(start)))


# --------------------------------------------------------------------------
def newest_first(order_col: str = "ingested_at", source_rank: Column | None = None) -> list[Column]:
    cols = [F.col(order_col).desc_nulls_last()]
    if source_rank is not None:
        cols.append(source_rank.desc())
    return cols


def upsert_results(target: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge raw result deliveries into a typed results table, newest delivery winning.

    ``target`` holds the typed columns plus ``ingested_at`` (the delivery time
    of each kept row).  Per result id the latest delivery replaces the target
    row (null times are oldest; on equal times the delivery wins), new ids are
    inserted and nothing is deleted, so merging the same deliveries twice
    changes nothing.
    """
    incoming = type_results(latest_delivery(deliveries, "resultId")).select(
        *SILVER_RESULT_COLUMNS, "ingested_at"
    )
    both = target.select(*SILVER_RESULT_COLUMNS, "ingested_at").withColumn("_src", F.lit(0)).unionByName(
        incoming.withColumn("_src", F.lit(1))
    )
    w = Window.partitionBy("result_id").orderBy(*newest_first("ingested_at", F.col("_src")))
    return both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_src")


def typed_results_with_delivery(raw: DataFrame) -> DataFrame:
    """Typed current results plus their delivery time: the state an upsert merges into."""
    return type_results(latest_delivery(raw, "resultId")).select(*SILVER_RESULT_COLUMNS, "ingested_at")


def results_history(spark: SparkSession, source) -> DataFrame:
    """Every version of each result with the time span it was valid.

    A delivery starts a new version if any typed column differs from the delivery before
    it (an unknown delivery time counts as the oldest).  Of deliveries of one result with
    the same time, the one that the typed results table would keep counts, so the current
    versions are the rows of that table.
    """
    raw = latest_delivery(tables_of(spark, source).raw("results"), "resultId", "ingested_at")
    values = F.struct(*SILVER_RESULT_COLUMNS)
    in_order = Window.partitionBy("result_id").orderBy(F.col("ingested_at").asc_nulls_first())
    changed = ~values.eqNullSafe(F.lag(values).over(in_order))
    versions = type_results(raw).withColumn("_changed", changed).where("_changed")
    return versions.select(
        "result_id",
        F.row_number().over(in_order).alias("version"),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_order).alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
        *SILVER_RESULT_COLUMNS[1:],
    )
