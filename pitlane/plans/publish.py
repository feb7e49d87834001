"""Publishing the serving tables: rows that break a declared rule are held back.

Every release is written to a folder of its own.  A release counts once its row in the
``releases`` table is there, and that row is written last, so readers see all tables of
the previous release or all of the new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitlane.plans.pipeline import build_gold, conform, for_each_table
from pitlane.schemas import GOLD_KEYS, GOLD_REQUIRED, GOLD_SCHEMAS
from pitlane.session import default_location

_RELEASE = "release string, published_at timestamp"


def broken_rules(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the column ``broken``: the declared rules that each row breaks."""
    key = GOLD_KEYS[name]
    null_key = F.lit(False)
    for column in key:
        null_key = null_key | F.col(column).isNull()
    repeated = df.where(~null_key).groupBy(*key).agg(F.count("*").alias("_n")).where("_n > 1")
    rules: list[Column] = [F.when(null_key, "null key"), F.when(F.col("_n").isNotNull(), "repeated key")]
    rules += [F.when(F.col(column).isNull(), f"{column} is null") for column in GOLD_REQUIRED[name]]
    if name == "gold_head_to_head_stats":
        rules.append(F.when(~F.coalesce(F.col("driverAId") < F.col("driverBId"), F.lit(False)), "driver order"))
    return df.join(repeated, key, "left").select(*df.columns, F.array_compact(F.array(*rules)).alias("broken"))


def _stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(f"{GOLD_SCHEMAS[name]}, broken array<string>, held boolean").parquet(f"{folder}/{name}")


def _latest(spark: SparkSession, publish_dir: str) -> str:
    releases = spark.read.schema(_RELEASE).parquet(f"{publish_dir}/releases")
    return f"{publish_dir}/{releases.agg(F.max_by('release', 'published_at')).first()[0]}"


def published(spark: SparkSession, publish_dir: str, name: str) -> DataFrame:
    """A serving table as the latest complete release has it."""
    return _stored(spark, _latest(spark, publish_dir), name).where("not held").drop("broken", "held")


def quarantine(spark: SparkSession, publish_dir: str, name: str) -> DataFrame:
    """Rows held back from the latest complete release, each with the rules it breaks (``broken``)."""
    return _stored(spark, _latest(spark, publish_dir), name).where("held").drop("held")


def publish_checked_gold(spark: SparkSession, raw_dir: str, publish_dir: str | None = None) -> DataFrame:
    """Build the serving tables, hold back rows that break declared rules, publish the rest.

    Returns (table_name, built_rows, published_rows, held_rows), one row per table.
    """
    publish_dir = publish_dir or default_location(spark, "published", raw_dir)
    built_dir = f"{default_location(spark, 'serving', raw_dir)}/{uuid.uuid4().hex}"
    build_gold(spark, raw_dir, gold_dir=built_dir)
    release = uuid.uuid4().hex

    def write(name: str) -> tuple[int, int]:
        declared = GOLD_SCHEMAS[name]
        built = spark.read.parquet(f"{built_dir}/{name}")
        built = conform(built.select(*spark.createDataFrame([], declared).columns), name, declared)
        counts = Observation()
        checked = broken_rules(built, name).withColumn("held", F.size("broken") > 0).observe(
            counts, F.count("*").alias("rows"), F.count_if("held").alias("held"))
        parts = ["held", "season"] if name == "gold_race_results_detail" else ["held"]
        checked.write.partitionBy(*parts).parquet(f"{publish_dir}/{release}/{name}")
        return counts.get["rows"], counts.get["held"]

    report = [(name, rows, rows - held, held) for name, (rows, held) in for_each_table(write, GOLD_SCHEMAS).items()]
    spark.range(1).select(F.lit(release).alias("release"), F.current_timestamp().alias("published_at")).coalesce(1).write.mode("append").parquet(f"{publish_dir}/releases")
    return spark.createDataFrame(report, "table_name string, built_rows long, published_rows long, held_rows long")
