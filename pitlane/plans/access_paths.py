"""Race results stored so that a race page and a driver's season page both read little.

Sorting by race serves one of the two and spreads a driver over all files.  So within a
season, races and drivers are each cut into eight ranges of about equal numbers of rows, and
rows are ordered by the interleaved bits of both ranges.  Neighbouring rows are then near
each other in both, files cover narrow ranges of both ids, and the minimum and maximum that
Parquet keeps of each column let a reader skip the others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.gold import gold_race_results_detail
from pitlane.plans.pipeline import conform
from pitlane.schemas import GOLD_SCHEMAS
from pitlane.session import default_location
from pitlane.sources.tables import tables_of

#: Bits of a range's number: eight ranges for each id.
BITS = 3


def interleaved(first: Column, second: Column) -> Column:
    """One number whose bits come in turn from two numbers of BITS bits."""
    bits = [F.shiftleft(F.shiftright(of, bit).bitwiseAND(1), 2 * bit + place) for bit in range(BITS) for place, of in enumerate((second, first))]
    return sum(bits[1:], bits[0])


def write_by_race_and_driver(results: DataFrame, folder: str, rows_per_file: int) -> None:
    """Write race results by season, clustered on race and driver at once."""
    cuts = [k / 2**BITS for k in range(1, 2**BITS)]
    limits = results.groupBy("season").agg(F.percentile_approx("raceId", cuts).alias("of_race"), F.percentile_approx("driverId", cuts).alias("of_driver"))

    def part(name: str, limit: str) -> Column:
        return F.size(F.filter(limit, lambda bound: bound < F.col(name)))

    placed = results.join(limits, "season").withColumn("cell", interleaved(part("raceId", "of_race"), part("driverId", "of_driver"))).select(*results.columns, "cell")
    # Four tasks per season, each with half of its races and half of its drivers.
    dealt = placed.repartition("season", F.shiftright("cell", 2 * BITS - 2)).sortWithinPartitions("season", "cell", "raceId", "driverId")
    dealt.drop("cell").write.option("maxRecordsPerFile", rows_per_file).partitionBy("season").parquet(folder)


def files_read(stored: DataFrame, column: str) -> DataFrame:
    """For each value of the column in each season: the season's files, and those that a reader can't skip."""
    files = stored.groupBy("season", F.col("_metadata.file_path").alias("file")).agg(F.min(column).alias("low"), F.max(column).alias("high"))
    pages = stored.select("season", F.col(column).alias("page")).distinct()
    return files.join(pages, "season").groupBy("season", "page").agg(
        F.count("*").alias("files"), F.count_if(F.col("page").between(F.col("low"), F.col("high"))).alias("read"))


def results_access_paths(spark: SparkSession, source, folder: str | None = None, rows_per_file: int = 100_000) -> DataFrame:
    """Store the race results for both pages, and report what share of a season's files each page reads."""
    t = tables_of(spark, source)
    folder = folder or f"{default_location(spark, 'access_paths', t.raw_dir)}/{uuid.uuid4().hex}"
    write_by_race_and_driver(conform(gold_race_results_detail(t), "gold_race_results_detail", GOLD_SCHEMAS["gold_race_results_detail"]), folder, rows_per_file)
    stored = spark.read.schema(GOLD_SCHEMAS["gold_race_results_detail"]).parquet(folder)
    reports = [files_read(stored, column).agg(
        F.lit(name).alias("access_path"), F.count("*").alias("pages"), F.avg("files").alias("files_per_season"), F.avg(F.col("read") / F.col("files")).alias("share_read"))
        for name, column in (("race", "raceId"), ("driver and season", "driverId"))]
    return reports[0].unionByName(reports[1])
