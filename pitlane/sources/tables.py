"""Typed view of the warehouse: the tables every query works on.

``Tables`` turns a raw source folder into typed DataFrames lazily; nothing is
computed until a query runs an action.  When a silver folder written by the
pipeline is given, the eight silver tables are read from it (cutting lineage
back to the raw text) and only the small label columns are typed from raw.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import silver as S
from pitlane.sources.raw import read_raw


class Tables:
    def __init__(self, spark: SparkSession, raw_dir: str, silver_dir: str | None = None):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self.silver_dir = silver_dir.rstrip("/") if silver_dir else None

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, table)

    def _silver(self, name: str, raw_table: str, build) -> DataFrame:
        """The written silver table when a silver folder is given, else typed from raw."""
        if self.silver_dir is not None:
            return self.spark.read.parquet(f"{self.silver_dir}/{name}")
        return build(self.raw(raw_table))

    # dimensions -------------------------------------------------------------
    @cached_property
    def drivers(self) -> DataFrame:
        return self._silver("silver_drivers", "drivers", S.silver_drivers)

    @cached_property
    def circuits_wide(self) -> DataFrame:
        return S.circuits_wide(self.raw("circuits"))

    @cached_property
    def circuits(self) -> DataFrame:
        return self._silver("silver_circuits", "circuits", S.silver_circuits)

    @cached_property
    def races_wide(self) -> DataFrame:
        return S.races_wide(self.raw("races"))

    @cached_property
    def races(self) -> DataFrame:
        return self._silver("silver_races", "races", S.silver_races)

    @cached_property
    def constructors_wide(self) -> DataFrame:
        return S.constructors_wide(self.raw("constructors"))

    @cached_property
    def constructors(self) -> DataFrame:
        return self._silver("silver_constructors", "constructors", S.silver_constructors)

    @cached_property
    def status_codes(self) -> DataFrame:
        return S.status_codes(self.raw("status_codes"))

    # facts ------------------------------------------------------------------
    @cached_property
    def results_wide(self) -> DataFrame:
        return S.results_wide(self.raw("results"))

    @cached_property
    def results(self) -> DataFrame:
        return self._silver("silver_race_results", "results", S.silver_race_results)

    @cached_property
    def qualifying_wide(self) -> DataFrame:
        return S.qualifying_wide(self.raw("qualifying"))

    @cached_property
    def qualifying(self) -> DataFrame:
        return self._silver("silver_qualifying", "qualifying", S.silver_qualifying)

    @cached_property
    def pit_stops(self) -> DataFrame:
        return self._silver("silver_pit_stops", "pit_stops", S.silver_pit_stops)

    @cached_property
    def lap_times(self) -> DataFrame:
        return self._silver("silver_lap_times", "lap_times", S.silver_lap_times)

    @cached_property
    def lap_rows(self) -> DataFrame:
        """Typed laps that may still hold repeated copies; for min/max-only queries.

        From a silver folder these are the de-duplicated laps (already written);
        from raw they skip the de-duplication shuffle.
        """
        if self.silver_dir is not None:
            return self.lap_times
        return S.typed_lap_rows(self.raw("lap_times"))

    @cached_property
    def driver_standings(self) -> DataFrame:
        return S.driver_standings(self.raw("driver_standings"))

    @cached_property
    def constructor_standings(self) -> DataFrame:
        return S.constructor_standings(self.raw("constructor_standings"))


def tables_of(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept either a raw source folder or an existing ``Tables``."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, source)
