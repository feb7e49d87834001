"""Stored tables under fixed names, replaced whole or season by season.

A write only adds files.  It counts once the manifest names them, and all tables written
together are named in one step, so readers see all of a refresh or nothing of it, and a
refresh that stops halfway changes nothing.  Files that are no longer current stay; whoever
owns the folder may delete them when no reader needs them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitlane.schemas import GOLD_SCHEMAS, SILVER_SCHEMAS

_MANIFEST = "commit long, name string, season int, path string, loaded_before timestamp"

#: Files that a season's rows of one table are dealt to.
_FILES = 4


class Store:
    """The current files of each table; ``put`` adds new ones, ``commit`` makes them current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.paths: dict[tuple[str, int | None], str | None] = {}
        self.added: dict[tuple[str, int | None], str | None] = {}
        self.commits, self.loaded_before = 0, None
        try:
            manifest = spark.read.schema(_MANIFEST).parquet(f"{self.root}/manifest")
        except AnalysisException:  # nothing stored yet
            return
        # One row per table and season.
        for row in manifest.groupBy("name", "season").agg(F.max_by(F.struct("path", "commit", "loaded_before"), "commit").alias("last")).collect():
            self.paths[row["name"], row.season] = row["last"].path
            if row["last"].commit >= self.commits:
                self.commits, self.loaded_before = row["last"].commit, row["last"].loaded_before

    def put(self, name: str, rows: DataFrame, season: Column | None = None, only: set[int] | None = None) -> None:
        """Write the table.  With ``season`` it is kept by season; ``only`` these seasons are then replaced."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        if season is None:
            rows.write.parquet(folder)
            self.added[name, None] = folder
            return
        kept = rows.withColumn("kept_season", season)
        kept.repartition("kept_season", F.pmod(F.xxhash64(*rows.columns[:2]), F.lit(_FILES))).sortWithinPartitions(
            "kept_season", *rows.columns[:2]).write.partitionBy("kept_season").parquet(folder)
        replaced = {own for table, own in self.paths if table == name} if only is None else only
        self.added |= dict.fromkeys(((name, own) for own in replaced), None)
        try:
            found = self.spark.read.parquet(folder).select("kept_season").distinct().collect()
        except AnalysisException:  # no rows, so no files
            found = []
        self.added |= {(name, row.kept_season): f"{folder}/kept_season={row.kept_season}" for row in found}

    def table(self, name: str, seasons: set[int] | None = None, committed: bool = False) -> DataFrame:
        """The table's rows (of some seasons), with what this run has put unless only ``committed`` rows are wanted."""
        paths = self.paths if committed else self.paths | self.added
        own = [path for (table, season), path in paths.items() if table == name and path and (seasons is None or season is None or season in seasons)]
        schema = (SILVER_SCHEMAS | GOLD_SCHEMAS)[name]
        return self.spark.read.schema(schema).parquet(*own) if own else self.spark.createDataFrame([], schema)

    def commit(self, loaded_before: dt.datetime | None = None) -> None:
        """Make everything put so far current, in one step."""
        self.commits += 1
        self.loaded_before = loaded_before or self.loaded_before
        rows = [(self.commits, name, season, path, self.loaded_before) for (name, season), path in self.added.items()]
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        self.paths, self.added = self.paths | self.added, {}
