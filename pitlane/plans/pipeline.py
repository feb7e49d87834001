"""The warehouse pipeline: raw load (bronze), typed layer (silver), serving
layer (gold), and the JSON export of the serving tables.

Every write is a full-refresh overwrite of a Parquet table, so a rerun (also
after an interrupted run) yields the same tables, never doubled rows.  Row
counts are taken with ``DataFrame.observe`` during the write itself, so no
table is read twice to report its size.  Destinations default to a fixed
folder per source below the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pitlane.operators import gold as G
from pitlane.operators import silver as S
from pitlane.operators.quality import strict_cast_failures
from pitlane.schemas import (
    GOLD_SCHEMAS,
    OPTIONAL_RAW_TABLES,
    RAW_TABLES,
    SILVER_KEYS,
    SILVER_SCHEMAS,
    raw_schema,
    schema_mismatch,
)
from pitlane.session import default_location
from pitlane.sources.raw import raw_table_path
from pitlane.sources.tables import Tables


class StrictCastError(ValueError):
    """A season, round, stop or lap number does not parse as an integer."""


#: Tables written side by side.
TABLES_AT_ONCE = 4


def for_each_table(write: Callable[[str], int | None], names: Iterable[str]) -> dict[str, int | None]:
    """What ``write`` returns for each table.  Several are written side by side, so that planning
    and the last tasks of one table don't leave the cluster idle."""
    names = list(names)
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return dict(zip(names, pool.map(write, names), strict=True))


def write_observed(df: DataFrame, path: str, writer=None) -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    w = observed.write.mode("overwrite")
    if writer is not None:
        w = writer(w)
    w.parquet(path)
    return int(obs.get["rows"])


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema=schema)


# --------------------------------------------------------------------------
# bronze
# --------------------------------------------------------------------------
def load_bronze(spark: SparkSession, source_dir: str, bronze_dir: str | None = None) -> DataFrame:
    """Full-refresh load of every raw source table into the bronze layer.

    Each table is read with its declared schema and written unchanged (the
    ``\\N`` tokens, blanks, repeats and junk included).  Returns
    (table_name, row_count, seconds, error); after the first failing table the
    remaining tables are not loaded.
    """
    bronze_dir = bronze_dir or default_location(spark, "warehouse", source_dir) + "/bronze"
    rows = []
    for name in RAW_TABLES + [t for t in OPTIONAL_RAW_TABLES if _present(spark, source_dir, t)]:
        started = time.monotonic()
        try:
            df = spark.read.schema(raw_schema(name)).parquet(raw_table_path(source_dir, name))
            n = write_observed(df, raw_table_path(bronze_dir, name))
            rows.append((name, n, time.monotonic() - started, None))
        except Exception as exc:
            # The failure is reported in the table's row and stops the remaining loads.
            rows.append((name, None, time.monotonic() - started, str(exc).splitlines()[0]))
            break
    return _report(spark, rows, "table_name string, row_count bigint, seconds double, error string")


def _present(spark: SparkSession, source_dir: str, table: str) -> bool:
    """Whether an optional source table exists (listing only, no data read)."""
    try:
        spark.read.schema(raw_schema(table)).parquet(raw_table_path(source_dir, table)).inputFiles()
        return True
    except AnalysisException:
        return False


class SchemaMismatchError(ValueError):
    """A typed table does not have its declared columns and types."""


def conform(df: DataFrame, name: str, declared_ddl: str) -> DataFrame:
    """Check ``df`` against its declared schema before it is written."""
    problems = schema_mismatch(df.schema, declared_ddl)
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))
    return df


# --------------------------------------------------------------------------
# silver
# --------------------------------------------------------------------------
def check_strict_columns(t: Tables) -> None:
    """Raise ``StrictCastError`` when a strict integer column has unparsable text."""
    bad = [r for r in strict_cast_failures(t).collect() if r["failures"]]
    if bad:
        detail = ", ".join(f"{r['table_name']}.{r['column_name']}: {r['failures']}" for r in bad)
        raise StrictCastError(f"unparsable values in strict integer columns ({detail})")


def build_silver(spark: SparkSession, raw_dir: str, silver_dir: str | None = None) -> DataFrame:
    """Write the eight typed tables from the raw layer; returns (table_name, row_count).

    The strict columns are validated first, so a failure leaves every existing
    table untouched instead of replacing some of them.  Each table is sorted by
    its key within every file (a local sort, no extra shuffle), which keeps
    row-group min/max statistics tight for key filters and compresses better.
    """
    silver_dir = silver_dir or default_location(spark, "warehouse", raw_dir) + "/silver"
    t = Tables(spark, raw_dir)
    check_strict_columns(t)

    def write(name: str) -> int:
        raw_table, build = S.SILVER_BUILDERS[name]
        typed = conform(build(t.raw(raw_table)), name, SILVER_SCHEMAS[name])
        return write_observed(typed.sortWithinPartitions(*SILVER_KEYS[name]), f"{silver_dir}/{name}")

    return _report(spark, list(for_each_table(write, S.SILVER_BUILDERS).items()), "table_name string, row_count bigint")


# --------------------------------------------------------------------------
# gold
# --------------------------------------------------------------------------
def detail_layout(df: DataFrame) -> DataFrame:
    """Race results detail: each season dealt to a few tasks by race, and sorted by race and
    driver within each file.  Hashing needs no look at the rows first, as ranges would."""
    return df.repartition("season", F.pmod(F.xxhash64("raceId"), F.lit(4))).sortWithinPartitions("season", "raceId", "driverId")


class DriverOrderError(ValueError):
    """A teammate pair of the head-to-head table does not name the smaller driver id first."""


def check_driver_order(written: DataFrame) -> None:
    """Raise ``DriverOrderError`` if the written head-to-head table breaks its driver order."""
    wrong = written.where("driverAId >= driverBId").count()
    if wrong:
        raise DriverOrderError(f"{wrong} rows of the head-to-head table do not have driverAId < driverBId")


def by_season(writer):
    return writer.partitionBy("season")


def build_gold(
    spark: SparkSession,
    raw_dir: str,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
    as_of: dt.date = G.DEFAULT_AS_OF,
) -> DataFrame:
    """Write the eleven serving tables; returns (table_name, row_count).

    They are built from the written typed layer; without ``silver_dir`` that layer is
    written first, to a folder of its own.  Each table must match its declared schema.
    The career table comes last and is built from the written season table.
    Race results detail is partitioned by season.
    """
    gold_dir = gold_dir or default_location(spark, "warehouse", raw_dir) + "/gold"
    if silver_dir is None:
        silver_dir = f"{default_location(spark, 'typed', raw_dir)}/{uuid.uuid4().hex}"
        build_silver(spark, raw_dir, silver_dir)
    t = Tables(spark, raw_dir, silver_dir)

    def write(name: str) -> int:
        build, path, writer = G.GOLD_BUILDERS[name], f"{gold_dir}/{name}", None
        if name == "gold_driver_career_stats":
            df = build(t, spark.read.parquet(f"{gold_dir}/gold_driver_season_stats"))
        elif name == "gold_season_schedule":
            df = build(t, as_of)
        elif name == "gold_race_results_detail":
            df = detail_layout(build(t))
            writer = by_season
        else:
            df = build(t)
        rows = write_observed(conform(df, name, GOLD_SCHEMAS[name]), path, writer)
        if name == "gold_head_to_head_stats":
            check_driver_order(spark.read.schema(GOLD_SCHEMAS[name]).parquet(path))
        return rows

    rows = for_each_table(write, (name for name in G.GOLD_BUILDERS if name != "gold_driver_career_stats"))
    rows["gold_driver_career_stats"] = write("gold_driver_career_stats")
    return _report(spark, [(name, rows[name]) for name in G.GOLD_BUILDERS], "table_name string, row_count bigint")


# --------------------------------------------------------------------------
# end to end
# --------------------------------------------------------------------------
@dataclass(frozen=True)
class WarehouseLayout:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"


def warehouse_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Raw load, typed layer and serving layer, in that order.

    Returns (layer, table_name, row_count).  Each layer overwrites its tables,
    so starting again after a stop at any point rebuilds the same tables.
    """
    layout = WarehouseLayout(warehouse_dir or default_location(spark, "warehouse", source_dir))
    bronze = load_bronze(spark, source_dir, layout.bronze).collect()
    failed = [r for r in bronze if r["error"]]
    if failed:
        raise RuntimeError(f"raw load failed at {failed[0]['table_name']}: {failed[0]['error']}")
    silver = build_silver(spark, layout.bronze, layout.silver).collect()
    gold = build_gold(spark, layout.bronze, layout.silver, layout.gold).collect()
    rows = (
        [("bronze", r["table_name"], r["row_count"]) for r in bronze]
        + [("silver", r["table_name"], r["row_count"]) for r in silver]
        + [("gold", r["table_name"], r["row_count"]) for r in gold]
    )
    return _report(spark, rows, "layer string, table_name string, row_count bigint")


# --------------------------------------------------------------------------
# JSON export
# --------------------------------------------------------------------------
def json_ready(df: DataFrame) -> DataFrame:
    """NaN doubles become null; everything else is written as is."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def export_gold_json(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Write every serving table as JSON records (one object per row, nulls kept,
    ISO dates); returns (table_name, records).

    Reads the written gold tables; without ``gold_dir`` they are written first, to a
    folder of their own.
    """
    out_dir = out_dir or default_location(spark, "export", source_dir) + "/json"
    if gold_dir is None:
        gold_dir = f"{default_location(spark, 'serving', source_dir)}/{uuid.uuid4().hex}"
        build_gold(spark, source_dir, gold_dir=gold_dir)

    def write(name: str) -> int:
        df = spark.read.schema(GOLD_SCHEMAS[name]).parquet(f"{gold_dir}/{name}")
        obs = Observation()
        (
            json_ready(df)
            .observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("ignoreNullFields", False)
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
            .json(f"{out_dir}/{name}")
        )
        return int(obs.get["rows"])

    return _report(spark, list(for_each_table(write, GOLD_SCHEMAS).items()), "table_name string, records bigint")
