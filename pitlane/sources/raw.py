"""Readers of the raw source: Parquet tables and the original CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.parse import NULL_TOKEN
from pitlane.schemas import RAW_TABLES, raw_schema
from pitlane.sources.quoted_lines import line_breaks_in_quotes, quoted_records, split_lines


def raw_table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table read with its declared schema (no inference)."""
    return spark.read.schema(raw_schema(table)).parquet(raw_table_path(source_dir, table))


def read_csv_export(
    spark: SparkSession, path: str, table: str, null_token: bool = True
) -> DataFrame:
    """Read one table of the original comma-separated export.

    The export has a header row, fields quoted with ``"`` when they contain
    commas (URLs such as ``.../Long_Beach,_California``), UTF-8 text and the
    ``\\N`` token for missing values.  The declared schema is applied, so no
    inference pass is made.  With ``null_token`` the ``\\N`` token is read as a
    real null; without it the token is kept as text, as the raw layer stores it.
    The export carries no ``ingested_at`` column.  A header that doesn't match the
    declared columns, a wrong number of fields or an id that is no number is an error.
    Large files are read by several tasks, also where quoted fields hold line breaks.
    """
    schema = raw_schema(table, with_ingested_at=False)
    options = {
        "quote": '"',
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }
    if null_token:
        options["nullValue"] = NULL_TOKEN
    lines = split_lines(spark, path)
    inside = line_breaks_in_quotes(lines)
    if inside is None:
        return spark.read.schema(schema).options(**options, header=True, encoding="UTF-8", enforceSchema=False).csv(path)
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    fields = F.from_csv("record", columns, options | {"multiLine": "true"})
    return quoted_records(lines, inside, schema.names).select(fields.alias("fields")).select("fields.*")


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a table in the export's CSV layout (header, quoted when needed, ``\\N`` for null).

    Leading and trailing blanks are part of the raw text and are kept (Spark's
    CSV writer would trim them by default).
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_TOKEN)
        .option("encoding", "UTF-8")
        .csv(path)
    )


__all__ = ["RAW_TABLES", "raw_table_path", "read_raw", "read_csv_export", "write_csv_export"]
