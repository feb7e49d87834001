"""Repair of source URLs that carry a comma before an underscore.

The export writes some Wikipedia URLs as ``.../Long_Beach,_California``; a
loader that splits on commas without honouring quotes breaks on them.  The
repair replaces every ``,_`` with ``_`` (nothing else changes; null and the
``\\N`` token stay as they are) and reports how many rows were changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitlane.session import default_location
from pitlane.sources.raw import read_raw

COMMA_UNDERSCORE = ",_"

# Tables and columns that carry URLs with the comma problem.
URL_COLUMNS: list[tuple[str, str]] = [("circuits", "url"), ("drivers", "url")]


def repair_url(c: str) -> F.Column:
    return F.replace(F.col(c), F.lit(COMMA_UNDERSCORE), F.lit("_"))


def url_comma_repair(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write repaired circuits and drivers tables; returns
    (table_name, column_name, rows_total, rows_fixed).  The counts are observed
    while the repaired table is written, in the same pass."""
    out_dir = out_dir or default_location(spark, "cleaned", source_dir)
    rows = []
    for table, column in URL_COLUMNS:
        obs = Observation()
        df = read_raw(spark, source_dir, table)
        repaired = df.observe(
            obs,
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col(column).contains(COMMA_UNDERSCORE)).alias("fixed"),
        ).withColumn(column, repair_url(column))
        repaired.write.mode("overwrite").parquet(f"{out_dir}/{table}")
        rows.append((table, column, int(obs.get["total"]), int(obs.get["fixed"])))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, rows_total bigint, rows_fixed bigint"
    )
