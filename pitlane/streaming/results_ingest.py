"""Streaming ingest of raw result files into the typed results table.

Raw result files are read as a Structured Streaming file source.  Each micro-batch is
typed and appended to the sink as it is: a delta of about the batch's own size, kept by
range of result ids.  Readers choose the newest delivery of each result, so a row that
arrives late with an older ``ingested_at`` never replaces a newer one.

``compact`` merges the deltas of the ranges that have new ones, so that readers don't meet
ever more files.  It runs apart from the stream and may run beside it: what it merged stays
where it is, and readers skip it once the merged rows are complete.

Every write goes to partitions of its own epoch with dynamic overwrite.  Replaying an epoch
after a failure rewrites the same partitions with the same rows, and a half-finished write
is never visible.  Together with the stream checkpoint this gives a restart without lost or
doubled rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitlane.operators.audit import typed_results_with_delivery
from pitlane.operators.silver import SILVER_RESULT_COLUMNS
from pitlane.schemas import raw_schema
from pitlane.session import default_location
from pitlane.sources.raw import raw_table_path

_STATE_SCHEMA = (
    "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, "
    "grid_position int, finish_position int, position_order int, position_text string, "
    "points double, laps_completed int, race_time_ms bigint, fastest_lap_number int, "
    "fastest_lap_rank string, fastest_lap_time string, fastest_lap_speed double, "
    "is_dnf boolean, status_id bigint, ingested_at timestamp"
)


_PARTITIONS = "id_range bigint, epoch bigint, merged boolean"

#: Result ids of one range.
RANGE = 1_000_000


def _append(rows: DataFrame, sink: str, epoch: Column, merged: bool) -> None:
    """Write rows to the partitions of their id range and epoch."""
    placed = rows.withColumn("id_range", F.floor(F.col("result_id") / RANGE)).withColumn("epoch", epoch.cast("bigint")).withColumn("merged", F.lit(merged))
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_range", "epoch", "merged").parquet(sink)


def _unmerged(spark: SparkSession, sink: str) -> DataFrame | None:
    """Rows that count: per id range, the last merged ones and all deltas since (None: no sink yet)."""
    try:
        rows = spark.read.schema(f"{_STATE_SCHEMA}, {_PARTITIONS}").parquet(sink)
    except AnalysisException:
        return None
    last = rows.where("merged").groupBy("id_range").agg(F.max("epoch").alias("upto"))  # reads partition values only
    return rows.join(last, "id_range", "left").where(
        F.col("upto").isNull() | (F.col("epoch") > F.col("upto")) | (F.col("merged") & (F.col("epoch") == F.col("upto"))))


def _newest(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("result_id").orderBy(F.col("ingested_at").desc_nulls_last(), F.col("epoch").desc(), "merged")
    return rows.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")


def latest_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The newest delivery of each result, typed, with its delivery time."""
    rows = _unmerged(spark, sink)
    return spark.createDataFrame([], _STATE_SCHEMA) if rows is None else _newest(rows).drop("id_range", "epoch", "merged", "upto")


def compact(spark: SparkSession, sink: str) -> None:
    """Merge the deltas of every id range that has new ones."""
    rows = _unmerged(spark, sink)
    if rows is None:
        return
    epochs = rows.groupBy("id_range").agg(F.max("epoch").alias("newest"), F.bool_or(~F.col("merged")).alias("has_deltas")).where("has_deltas")
    # A delta that the stream adds meanwhile is newer than ``newest``, or as old and left out here.
    due = rows.join(epochs.checkpoint(), "id_range").where("epoch <= newest")
    _append(_newest(due).select(*SILVER_RESULT_COLUMNS, "ingested_at", "newest"), sink, F.col("newest"), merged=True)


def append_batch_to(sink: str):
    """``foreachBatch`` function appending one micro-batch of raw rows to ``sink``."""

    def append(batch: DataFrame, epoch_id: int) -> None:
        _append(typed_results_with_delivery(batch), sink, F.lit(epoch_id), merged=False)

    return append


def stream_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder: for a single-file table, watch its folder
    and pick the file by name; a folder of part files is watched as it is."""
    path = path.rstrip("/")
    files = spark.read.schema(raw_schema("results")).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.split("/")[-1]):
        parent, _, name = path.rpartition("/")
        return parent, name
    return path, None


def start_results_stream(
    spark: SparkSession,
    results_path: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from ``results_path`` (a folder or file of raw result
    Parquet) into ``sink``; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(raw_schema("results"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name_filter = stream_folder(spark, results_path)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    stream = reader.parquet(folder)
    writer = stream.writeStream.foreachBatch(append_batch_to(sink)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def results_stream_ingest(spark: SparkSession, source_dir: str, stream_dir: str | None = None) -> DataFrame:
    """Run the results stream over the source's results files until all are
    consumed; returns the typed results table held by the sink."""
    base = stream_dir or default_location(spark, "streams", source_dir) + "/results"
    sink, checkpoint = f"{base}/sink", f"{base}/checkpoint"
    query = start_results_stream(spark, raw_table_path(source_dir, "results"), sink, checkpoint)
    query.awaitTermination()
    return latest_snapshot(spark, sink).select(*SILVER_RESULT_COLUMNS)


__all__ = [
    "latest_snapshot", "append_batch_to", "compact", "start_results_stream", "results_stream_ingest",
    "typed_results_with_delivery",
]
