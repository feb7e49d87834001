"""Data-quality jobs: row counts, key, not-null, value-check, referential and
cast findings, and one report that combines them.

Each job makes one pass per table: all counters of a table are computed in a
single aggregation (``count_if`` per column), then unpivoted into report rows.
Reports are tiny; the work scales with the tables, not with the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions import parse as P
from pitlane.operators.gold import head_to_head_frame
from pitlane.schemas import (
    QUALIFYING_SESSIONS,
    RAW_COLUMNS,
    RAW_FOREIGN_KEYS,
    RAW_KEYS,
    RAW_TABLES,
    SILVER_REQUIRED,
)
from pitlane.sources.tables import Tables, tables_of


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot_counts(agg_row: DataFrame, labels: list[tuple[str, ...]], value_name: str,
                    label_names: list[str]) -> DataFrame:
    """Turn one aggregated row with columns c0..cN into one row per label tuple."""
    structs = [
        F.struct(*[F.lit(v).alias(n) for v, n in zip(label, label_names)],
                 F.col(f"c{i}").cast("bigint").alias(value_name))
        for i, label in enumerate(labels)
    ]
    return agg_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


# --------------------------------------------------------------------------
def table_row_counts(spark: SparkSession, source) -> DataFrame:
    """Rows stored in every raw table (repeats included; empty tables report 0)."""
    t = tables_of(spark, source)
    return _union([
        t.raw(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in RAW_TABLES
    ])


def _key_text(c: str, is_id: bool) -> F.Column:
    value = F.col(c).cast("string") if is_id else F.col(c)
    return F.coalesce(value, F.lit("null"))


def pk_violations(spark: SparkSession, source) -> DataFrame:
    """Key values that occur in more than one row, or that have a null part, per raw table."""
    t = tables_of(spark, source)
    frames = []
    for name in RAW_TABLES:
        keys = RAW_KEYS[name]
        kinds = dict(RAW_COLUMNS[name])
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        counted = t.raw(name).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(
            counted.where((F.col("row_count") > 1) | any_null).select(
                F.lit(name).alias("table_name"),
                F.concat_ws("|", *[_key_text(k, kinds[k]) for k in keys]).alias("key_value"),
                "row_count",
            )
        )
    return _union(frames)


def _silver_tables(t: Tables) -> dict[str, DataFrame]:
    return {
        "silver_drivers": t.drivers,
        "silver_races": t.races,
        "silver_race_results": t.results,
        "silver_qualifying": t.qualifying,
    }


def notnull_violations(spark: SparkSession, source) -> DataFrame:
    """Null counts in the typed tables' required columns (zeros included)."""
    t = tables_of(spark, source)
    frames = []
    tables = _silver_tables(t)
    for name, df in tables.items():
        cols = [c for tbl, c in SILVER_REQUIRED if tbl == name]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        frames.append(
            _unpivot_counts(agg, [(name, c) for c in cols], "null_count", ["table_name", "column_name"])
        )
    return _union(frames)


def check_violations(spark: SparkSession, source) -> DataFrame:
    """Rows breaking the declared checks: head-to-head driver order, session domain."""
    t = tables_of(spark, source)
    h2h = head_to_head_frame(t).agg(
        F.count_if(F.col("driver_a_id") >= F.col("driver_b_id")).alias("c0")
    )
    sessions = t.qualifying.agg(
        F.count_if(
            F.col("best_session").isNull() | ~F.col("best_session").isin(QUALIFYING_SESSIONS)
        ).alias("c0")
    )
    return _union([
        _unpivot_counts(h2h, [("head_to_head_driver_order",)], "violations", ["check_name"]),
        _unpivot_counts(sessions, [("best_session_domain",)], "violations", ["check_name"]),
    ])


def ri_violations(spark: SparkSession, source) -> DataFrame:
    """Per foreign key: child rows (and distinct ids) whose non-null id has no parent.

    All foreign keys of one child table are checked in one pass: its rows are counted per
    combination of ids, these are left-joined to the distinct parent ids, and one
    aggregation adds up the orphans of every key.  So an id with very many rows is one row
    in the joins.
    """
    t = tables_of(spark, source)
    frames = []
    children = list(dict.fromkeys(fk[0] for fk in RAW_FOREIGN_KEYS))
    for child in children:
        fks = [fk for fk in RAW_FOREIGN_KEYS if fk[0] == child]
        df = t.raw(child).groupBy(*[c for _, c, _, _ in fks]).agg(F.count("*").alias("_rows"))
        for i, (_, col, parent, pcol) in enumerate(fks):
            ids = t.raw(parent).select(F.col(pcol).alias(f"_p{i}")).distinct()
            df = df.join(ids, F.col(col) == F.col(f"_p{i}"), "left")
        aggs = []
        for i, (_, col, _, _) in enumerate(fks):
            orphan = F.col(col).isNotNull() & F.col(f"_p{i}").isNull()
            aggs.append(F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).alias(f"r{i}"))
            aggs.append(F.count_distinct(F.when(orphan, F.col(col))).alias(f"d{i}"))
        agg = df.agg(*aggs)
        structs = [
            F.struct(
                F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                F.lit(parent).alias("parent_table"), F.col(f"r{i}").alias("orphan_rows"),
                F.col(f"d{i}").alias("orphan_ids"),
            )
            for i, (_, col, parent, _) in enumerate(fks)
        ]
        frames.append(agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*"))
    return _union(frames)


# Typed columns whose raw text can silently fail to parse, with their rule.
CAST_CHECKS: dict[str, list[tuple[str, str]]] = {
    "drivers": [("dob", "date")],
    "circuits": [("lat", "decimal"), ("lng", "decimal"), ("alt", "integer")],
    "races": [("date", "date")],
    "results": [
        ("grid", "integer"), ("position", "integer"), ("positionOrder", "integer"),
        ("laps", "integer"), ("fastestLap", "integer"), ("milliseconds", "long"),
        ("points", "decimal"), ("fastestLapSpeed", "decimal"),
    ],
    "pit_stops": [("lap", "integer"), ("milliseconds", "integer"), ("duration", "decimal")],
    "lap_times": [("position", "integer"), ("milliseconds", "integer")],
    "qualifying": [("position", "integer")],
}

_PARSERS = {
    "integer": lambda c: P.to_int(c, "int"),
    "long": lambda c: P.to_int(c, "bigint"),
    "decimal": P.to_double,
    "date": P.to_date,
}


def cast_failures(spark: SparkSession, source) -> DataFrame:
    """Raw values present (not null, blank or ``\\N``) that the typing step turns into null."""
    t = tables_of(spark, source)
    frames = []
    for table, checks in CAST_CHECKS.items():
        agg = t.raw(table).agg(*[
            F.count_if(P.is_present(c) & _PARSERS[rule](c).isNull()).alias(f"c{i}")
            for i, (c, rule) in enumerate(checks)
        ])
        frames.append(
            _unpivot_counts(agg, [(table, c) for c, _ in checks], "failures", ["table_name", "column_name"])
        )
    return _union(frames)


def data_quality_report(spark: SparkSession, source) -> DataFrame:
    """Key, not-null, check, referential and cast findings in one report."""
    t = tables_of(spark, source)
    pk = (
        pk_violations(spark, t)
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("pk").alias("check_kind"), "table_name", F.lit("key").alias("column_name"), "violations")
    )
    nn = notnull_violations(spark, t).select(
        F.lit("not_null").alias("check_kind"), "table_name", "column_name",
        F.col("null_count").alias("violations"),
    )
    ck = check_violations(spark, t).select(
        F.lit("check").alias("check_kind"), F.col("check_name").alias("table_name"),
        F.lit("check").alias("column_name"), "violations",
    )
    ri = ri_violations(spark, t).select(
        F.lit("ri").alias("check_kind"), F.col("child_table").alias("table_name"),
        F.col("child_column").alias("column_name"), F.col("orphan_rows").alias("violations"),
    )
    cast = cast_failures(spark, t).select(
        F.lit("cast").alias("check_kind"), "table_name", "column_name",
        F.col("failures").alias("violations"),
    )
    return _union([pk, nn, ck, ri, cast])


# Columns that must parse as integers; the typing step fails rather than writing null.
STRICT_COLUMNS: dict[str, list[str]] = {
    "races": ["year", "round"],
    "pit_stops": ["stop"],
    "lap_times": ["lap"],
}


def strict_cast_failures(t: Tables) -> DataFrame:
    """(table_name, column_name, failures) for the strict integer columns.

    Checked before the typed layer is written, reading only the strict columns,
    so a failure leaves every table untouched.
    """
    frames = []
    for table, cols in STRICT_COLUMNS.items():
        agg = t.raw(table).agg(
            *[F.count_if(P.strict_int_failure(c)).alias(f"c{i}") for i, c in enumerate(cols)]
        )
        frames.append(
            _unpivot_counts(agg, [(table, c) for c in cols], "failures", ["table_name", "column_name"])
        )
    return _union(frames)


__all__ = [
    "table_row_counts", "pk_violations", "notnull_violations", "check_violations",
    "ri_violations", "cast_failures", "data_quality_report", "strict_cast_failures",
]
