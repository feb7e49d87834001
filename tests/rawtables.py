"""Write small hand-made raw tables (declared raw schemas) to a fresh folder.

Rows are given as dicts of the source columns; missing columns are null and
tables not given are written empty, so every query can run on the folder.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pitlane.schemas import RAW_TABLES, raw_schema

BATCH = dt.datetime(2025, 1, 1, 2, 0, 0)


def write_raw(spark, tables: dict[str, list[dict]], folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW_TABLES:
        schema = raw_schema(name)
        rows = []
        for r in tables.get(name, []):
            row = dict(r)
            row.setdefault("ingested_at", BATCH)
            rows.append(tuple(row.get(f.name) for f in schema.fields))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def race(race_id, year, rnd, circuit=1, date="2024-03-01", **extra):
    return {"raceId": race_id, "year": str(year), "round": str(rnd), "circuitId": circuit,
            "name": f"Race {race_id}", "date": date, **extra}


def result(result_id, race_id, driver, team, position, grid="1", points="0", text=None, **extra):
    return {"resultId": result_id, "raceId": race_id, "driverId": driver, "constructorId": team,
            "grid": grid, "position": position, "positionText": text if text is not None else position,
            "positionOrder": extra.pop("order", position if position not in ("\\N", None) else "20"),
            "points": points, "statusId": 1, **extra}


def driver(driver_id, forename, surname, **extra):
    return {"driverId": driver_id, "driverRef": f"d{driver_id}", "forename": forename,
            "surname": surname, "nationality": "Testian", **extra}


def team(constructor_id, name):
    return {"constructorId": constructor_id, "constructorRef": name.lower(), "name": name,
            "nationality": "Testian", "url": f"http://example.test/{name}"}
