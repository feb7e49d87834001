"""Reading the comma-separated export and repairing URLs (rows made up for the test)."""

from __future__ import annotations

import tempfile

import pytest
from pathlib import Path

from pitlane.operators import cleaning
from pitlane.sources.raw import read_csv_export

from rawtables import write_raw

CIRCUITS_CSV = (
    'circuitId,circuitRef,name,location,country,lat,lng,alt,url\n'
    '1,albert_park,"Albert Park Grand Prix Circuit",Melbourne,Australia,-37.8497,144.968,10,'
    'http://en.wikipedia.org/wiki/Melbourne_Grand_Prix_Circuit\n'
    '2,long_beach,"Long Beach",California,USA,33.7651,-118.189,12,'
    '"http://en.wikipedia.org/wiki/Long_Beach,_California"\n'
    '3,interlagos,"Autódromo José Carlos Pace","São Paulo",Brazil,-23.7036,-46.6997,\\N,'
    'http://en.wikipedia.org/wiki/Aut%C3%B3dromo_Jos%C3%A9_Carlos_Pace\n'
)


def test_csv_export_reads_quotes_commas_null_token_and_unicode(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "circuits.csv").write_text(CIRCUITS_CSV, encoding="utf-8")
    rows = {r.circuitId: r for r in read_csv_export(spark, str(folder / "circuits.csv"), "circuits").collect()}
    assert len(rows) == 3
    assert rows[2].url.endswith("Long_Beach,_California")
    assert rows[3].location == "São Paulo" and rows[3].alt is None
    kept = read_csv_export(spark, str(folder / "circuits.csv"), "circuits", null_token=False)
    assert {r.circuitId: r.alt for r in kept.collect()}[3] == "\\N"


def test_url_repair_counts_and_replaces(spark):
    folder = write_raw(spark, {
        "circuits": [
            {"circuitId": 1, "circuitRef": "a", "name": "A", "url": "http://x.test/Long_Beach,_California"},
            {"circuitId": 2, "circuitRef": "b", "name": "B", "url": "\\N"},
            {"circuitId": 3, "circuitRef": "c", "name": "C", "url": None},
            {"circuitId": 4, "circuitRef": "d", "name": "D", "url": "http://x.test/a,_b,_c"},
        ],
        "drivers": [{"driverId": 1, "url": "http://x.test/plain"}],
    })
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {r.table_name: (r.rows_total, r.rows_fixed) for r in cleaning.url_comma_repair(spark, folder, out).collect()}
    assert report == {"circuits": (4, 2), "drivers": (1, 0)}
    urls = {r.circuitId: r.url for r in spark.read.parquet(f"{out}/circuits").collect()}
    assert urls == {1: "http://x.test/Long_Beach_California", 2: "\\N", 3: None, 4: "http://x.test/a_b_c"}


def test_csv_export_round_trip_keeps_every_row(spark, sf0001):
    from pitlane.sources.csv_export import CSV_TABLES, csv_source_read
    from pitlane.sources.raw import read_raw

    report = {(r.table_name, r.column_name): r.row_count for r in csv_source_read(spark, sf0001).collect()}
    for name in CSV_TABLES:
        raw = read_raw(spark, sf0001, name).drop("ingested_at")
        assert {report[name, column] for column in raw.columns} == {raw.count()}


@pytest.mark.parametrize("line", ["x1,a", "1", "1,a,b"])
def test_lines_that_do_not_fit_the_declared_columns_fail(spark, tmp_path, line):
    from pitlane.sources.csv_export import column_report
    from pitlane.sources.raw import read_csv_export

    (tmp_path / "status_codes.csv").write_text(f"statusId,status\n1,Finished\n{line}\n")
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        column_report(read_csv_export(spark, str(tmp_path / "status_codes.csv"), "status_codes"), "status_codes").collect()


def test_csv_round_trip_keeps_text_values(spark, sf0001):
    from pitlane.sources.raw import read_csv_export, read_raw, write_csv_export

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_raw(spark, sf0001, "circuits").drop("ingested_at")
    write_csv_export(raw, f"{folder}/circuits")
    back = read_csv_export(spark, f"{folder}/circuits", "circuits", null_token=False)
    # real nulls and the \N token both come back as the token; blanks stay blank
    def norm(row):
        return tuple("\\N" if v is None else v for v in row)
    assert sorted(map(norm, raw.collect())) == sorted(map(norm, back.collect()))


def quoted_file(path: Path, rows: list[tuple], line_end: str = "\n") -> None:
    """A file of status codes; texts stand in quotes."""
    lines = ["statusId,status", *('{},"{}"'.format(key, text.replace('"', '""')) for key, text in rows)]
    path.write_bytes(line_end.join([*lines, ""]).encode())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("breaks", [True, False])
def test_one_large_file_is_read_by_several_tasks(spark, tmp_path, breaks, line_end):
    from pyspark.sql import functions as F

    texts = ["Finished", 'a "b", c', "\\", "", " +1 Lap ", "São"]
    if breaks:  # some values reach over several splits
        texts += ["one\ntwo", "one\r\ntwo", "\r", "\n\n", '"\n"', "1,2\n3,4\n" * 40, '\n"x",y\n' * 300]
    rows = [(k, texts[k % len(texts)]) for k in range(400)]
    quoted_file(tmp_path / "status_codes.csv", rows, line_end)
    size, before = 1000, spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.openCostInBytes", size)
    try:
        read = read_csv_export(spark, str(tmp_path / "status_codes.csv"), "status_codes", null_token=False)
        found = [(r.statusId, r.status or "", r.task) for r in read.select("*", F.spark_partition_id().alias("task")).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(row[:2] for row in found) == rows
    assert len({task for *_, task in found}) > 4


def test_a_header_of_other_columns_fails(spark, tmp_path):
    for text in ("Finished", "Fini\nshed"):
        (tmp_path / "status_codes.csv").write_text(f'statusId,state\n1,"{text}"\n')
        with pytest.raises(Exception, match="(?i)header|columns"):
            read_csv_export(spark, str(tmp_path / "status_codes.csv"), "status_codes").collect()
