"""Records of large comma-separated files whose quoted fields may hold line breaks.

A line break ends a record only outside quotes, and what is outside depends on all quotes
before it.  So the quotes of each file split are counted first, which tells whether a split
begins inside a quoted field; then every split can be read by a task of its own.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PIECE = pa.schema([("file", pa.string()), ("split", pa.int64()), ("begins", pa.bool_()), ("ends", pa.bool_()), ("record", pa.string())])


def split_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the files, with the file and the first byte of the split that each comes from."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")


def line_breaks_in_quotes(lines: DataFrame) -> dict[tuple[str, int], bool] | None:
    """Whether each file split begins inside a quoted field; none if every line is a record.

    Spark's own list of file splits is as long as this one.  A carriage return counts as a
    line break too, since readers of single lines would end a record there.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    splits = lines.groupBy("file", "split").agg(F.sum(quotes).alias("quotes"), F.max((quotes % 2 == 1) | F.contains("value", F.lit("\r"))).alias("broken"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    rows = splits.select("file", "split", "broken", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside")).collect()
    return {(r.file, r.split): r.inside for r in rows} if any(r.broken for r in rows) else None


def quoted_records(lines: DataFrame, inside: dict[tuple[str, int], bool], names: list[str]) -> DataFrame:
    """One row per record, in the column ``record``, without the header of each file.

    ``inside`` is what ``line_breaks_in_quotes`` found.  A header other than ``names`` is an
    error.  Only records that cross from one split into the next are shuffled, to be joined.
    """
    known = lines.sparkSession.sparkContext.broadcast(inside)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, begins, is_open, parts, header = None, True, False, [], False

        def piece(ends: bool) -> dict:
            return {"file": place[0], "split": place[1], "begins": begins, "ends": ends, "record": "\n".join(parts)}

        for batch in batches:
            out = []
            odd = pc.bit_wise_and(pc.count_substring(batch["value"], '"'), 1)
            for *here, line, turns in zip(*(batch[name].to_pylist() for name in ("file", "split", "value")), odd.to_pylist(), strict=True):
                if (here := tuple(here)) != place:
                    if parts:
                        out.append(piece(False))
                    if here not in known.value:
                        raise ValueError(f"the splits of {here[0]} changed since its quotes were counted; read it again")
                    place, parts, is_open, header = here, [], known.value[here], here[1] == 0
                    begins = not is_open
                parts.append(line)
                is_open ^= bool(turns)
                if is_open:
                    continue
                parts[-1] = line.removesuffix("\r")
                if header:
                    if (found := next(csv.reader(["\n".join(parts)]), [])) != names:
                        raise ValueError(f"{here[0]} has the columns {found}, not {names}")
                    header = False
                elif len(parts) > 1 or not begins or parts[0].strip():
                    out.append(piece(True))
                parts, begins = [], True
            yield pa.RecordBatch.from_pylist(out, _PIECE)
        if parts:
            yield pa.RecordBatch.from_pylist([piece(False)], _PIECE)

    pieces = lines.mapInArrow(assemble, "file string, split bigint, begins boolean, ends boolean, record string")
    whole = pieces.where("begins and ends").select("record")
    if not any(inside.values()):
        return whole
    order = Window.partitionBy("file").orderBy("split", "begins")
    crossing = pieces.where("not (begins and ends)").withColumn("number", F.count_if("begins").over(order))
    joined = crossing.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("split", "record"))).alias("parts"))
    return whole.unionByName(joined.select(F.array_join("parts.record", "\n").alias("record")))
