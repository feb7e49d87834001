"""The comma-separated export: reading it, and loading the raw layer from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.parse import NULL_TOKEN
from pitlane.schemas import RAW_TABLES
from pitlane.session import default_location
from pitlane.sources.raw import raw_table_path, read_csv_export, read_raw, write_csv_export

# Tables the CSV reader is exercised on.
CSV_TABLES = ["circuits", "drivers", "races", "results"]


def column_report(df: DataFrame, table: str) -> DataFrame:
    """What a table holds per column, in one pass: rows, values present, their characters.

    Nulls, the ``\\N`` token and blank text are not present.
    """
    def counts(name: str) -> list[Column]:
        text = F.col(name).cast("string")
        present = F.coalesce((text != NULL_TOKEN) & (F.trim(text) != ""), F.lit(False))
        return [F.count_if(present).alias(f"{name}_present"), F.coalesce(F.sum(F.when(present, F.char_length(text))), F.lit(0)).alias(f"{name}_characters")]

    names = df.columns
    one = df.agg(F.count("*").alias("row_count"), *(c for name in names for c in counts(name)))
    by_column = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col("row_count"), F.col(f"{name}_present").alias("present_count"),
                                   F.col(f"{name}_characters").alias("total_characters")) for name in names))
    return one.select(F.explode(by_column).alias("c")).select(F.lit(table).alias("table_name"), "c.*")


def csv_source_read(spark: SparkSession, source_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Read the export's CSV files for circuits, drivers, races and results.

    When ``csv_dir`` is not given, the raw tables of ``source_dir`` are first
    written in the export's CSV layout (header, quoted fields, ``\\N`` for
    missing values) below the shared folder, so the reader runs on real files.
    Returns ``column_report`` of each table, for which every field is parsed.
    """
    if csv_dir is None:
        csv_dir = default_location(spark, "csv", source_dir)
        for name in CSV_TABLES:
            write_csv_export(read_raw(spark, source_dir, name).drop("ingested_at"), f"{csv_dir}/{name}")
    return reduce(DataFrame.unionByName, (column_report(read_csv_export(spark, f"{csv_dir}/{name}", name), name) for name in CSV_TABLES))


def load_csv_export(spark: SparkSession, csv_dir: str, raw_dir: str) -> DataFrame:
    """Load every raw table from its CSV files, replacing what was there.

    ``csv_dir`` holds a file or folder per table.  Values arrive as they stand in the
    files, the ``\\N`` token included; only null and empty text may merge.  Returns
    ``column_report`` of the loaded tables.
    """
    reports = []
    for name in RAW_TABLES:
        table = read_csv_export(spark, f"{csv_dir}/{name}", name, null_token=False)
        table.write.mode("overwrite").parquet(raw_table_path(raw_dir, name))
        reports.append(column_report(read_raw(spark, raw_dir, name).select(*table.columns), name))
    return reduce(DataFrame.unionByName, reports)
