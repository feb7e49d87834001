"""Query semantics on small hand-made tables (all names and values made up for the test)."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from pitlane.operators import analytics, audit, gold, serving
from pitlane.plans import layers
from pitlane.sources.tables import Tables

from rawtables import driver, race, result, team, write_raw

OLD = dt.datetime(2025, 1, 1)
NEW = dt.datetime(2025, 6, 1)


@pytest.fixture(scope="module")
def small(spark):
    tables = {
        "circuits": [{"circuitId": 1, "circuitRef": "c1", "name": "Ring", "location": " Town ",
                      "country": "Land", "lat": "1.5", "lng": "-2.25", "alt": "\\N",
                      "url": "http://example.test/A,_B"}],
        "status_codes": [{"statusId": 1, "status": "Finished "}],
        "drivers": [driver(1, " Ana", "Lima "), driver(2, "Bo", "Kang"), driver(3, "Cy", "Ka%o"),
                    driver(4, "Di", "Nu", number="\\N")],
        "constructors": [team(1, "Alpha"), team(2, "Beta%")],
        "races": [race(10, 2024, 2, date="2024-03-01"), race(11, 2024, 10, date="2024-05-01"),
                  race(12, 2024, 9, date="2024-04-01"), race(13, 2023, 24, date="2023-11-01")],
        "results": [
            # race 10: shared win, a DNF, a driver entered twice for team 1
            result(1, 10, 1, 1, "1", points="25", milliseconds="5000000", time="1:23:20.000"),
            result(2, 10, 2, 1, "1", points="18", milliseconds="5000100"),
            result(3, 10, 3, 2, "\\N", text="R", points="0"),
            result(4, 10, 1, 1, "3", grid="0", points="12.5", milliseconds="5000400"),
            # race 11: later delivery of result 5 replaces the older one; exact repeat of 6
            {**result(5, 11, 1, 1, "2", points="18"), "ingested_at": OLD},
            {**result(5, 11, 1, 2, "1", points="25", milliseconds="4000000"), "ingested_at": NEW},
            result(6, 11, 2, 1, "\\N", text="N"),
            result(6, 11, 2, 1, "\\N", text="N"),
            result(7, 11, 4, 2, "3", points="abc"),
            # race 12: winner without a time
            result(8, 12, 2, 1, "1", points="25"),
            result(9, 12, 1, 1, "2", points="18", milliseconds="3000000"),
            result(10, 13, 1, 1, "1", points="25"),
        ],
        "qualifying": [
            {"qualifyId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "position": "2",
             "q1": "1:30.000", "q2": "1:29.500", "q3": "\\N"},
            {"qualifyId": 2, "raceId": 10, "driverId": 2, "constructorId": 1, "position": "1",
             "q1": "1:30.100", "q2": "1:29.000", "q3": "1:28.900"},
            {"qualifyId": 3, "raceId": 10, "driverId": 3, "constructorId": 2, "position": "\\N",
             "q1": "", "q2": None, "q3": "\\N"},
        ],
        "driver_standings": [
            {"driverStandingsId": 1, "raceId": 11, "driverId": 1, "points": "55.5", "position": "1",
             "positionText": "1", "wins": "2"},
            {"driverStandingsId": 2, "raceId": 11, "driverId": 2, "points": "43", "position": "2",
             "positionText": "2", "wins": "1"},
        ],
    }
    return write_raw(spark, tables)


def test_latest_delivery_and_repeats(spark, small):
    rows = {r.result_id: r for r in layers.silver_race_results(spark, small).collect()}
    assert len(rows) == 10
    assert rows[5].constructor_id == 2 and rows[5].points == 25.0 and rows[5].finish_position == 1
    assert rows[6].is_dnf and rows[3].is_dnf and not rows[1].is_dnf
    assert rows[7].points is None


def test_shared_wins_give_two_winner_rows(spark, small):
    winners = serving.race_winners(spark, small, season=2024).collect()
    assert [(r.race_id, r.winner_driver_id) for r in winners] == [(10, 1), (10, 2), (12, 2), (11, 1)]


def test_gap_to_leader_uses_fastest_winner_time(spark, small):
    rows = {r.resultId: r for r in layers.gold_race_results_detail(spark, small).collect()}
    assert rows[1].gapToLeaderMs is None and rows[2].gapToLeaderMs is None
    assert rows[4].gapToLeaderMs == 400
    assert rows[9].gapToLeaderMs is None  # race 12's winner has no time
    assert rows[1].statusDescription == "Finished "


def test_latest_race_orders_rounds_numerically(spark, small):
    last = serving.current_last_race(spark, small).collect()
    assert [(r.race_id, r.round) for r in last] == [(11, 10)]
    standings = serving.current_driver_standings(spark, small).collect()
    assert [(r.driver_id, r.constructor_id) for r in standings] == [(1, 2), (2, 1)]


def test_empty_calendar_gives_empty_current_tables(spark):
    empty = write_raw(spark, {"drivers": [driver(1, "A", "B")]})
    assert serving.current_last_race(spark, empty).count() == 0
    assert serving.current_driver_standings(spark, empty).count() == 0
    assert layers.gold_constructor_standings_current(spark, empty).count() == 0


def test_season_stats_last_team_and_rounding(spark, small):
    rows = {r.driver_id: r for r in serving.driver_season_stats(spark, small, season=2024).collect()}
    ana = rows[1]
    # races 10 (twice), 11, 12 -> 4 entries; latest race by date is 11 with team 2
    assert ana.races_entered == 4 and ana.last_constructor_id == 2 and ana.constructor_name == "Beta%"
    assert ana.wins == 2 and ana.podiums == 4 and ana.points_scored == 80.5
    assert ana.avg_finish_position == 1.8  # (1 + 3 + 1 + 2) / 4 = 1.75 -> half up
    assert ana.avg_grid_position == 0.8   # (1 + 0 + 1 + 1) / 4 = 0.75
    # the season's final race is the largest race id (12), which has no standings row
    assert ana.championship_position is None and ana.championship_points is None


def test_search_wildcards(spark, small):
    found = [r.driver_id for r in serving.drivers_search(spark, small, q="KA%O").collect()]
    assert found == [3]
    found = [r.driver_id for r in serving.drivers_search(spark, small, q="k_ng").collect()]
    assert found == [2]
    assert serving.drivers_search(spark, small, q="  ").count() == 4
    names = [r.name for r in serving.constructor_search(spark, small, q="A%").collect()]
    assert names == ["Beta%"]


def test_best_session_and_qualifying_gaps(spark, small):
    sessions = {r.qualify_id: r.best_session for r in layers.silver_qualifying(spark, small).collect()}
    assert sessions == {1: "Q2", 2: "Q3", 3: "Q1"}
    gaps = {r.qualify_id: r for r in analytics.qualifying_gaps(spark, small).collect()}
    assert gaps[2].best_time_ms == 88900 and gaps[2].gap_to_pole_ms == 0
    assert gaps[1].best_time_ms == 89500 and gaps[1].gap_to_pole_ms == 600
    assert gaps[3].best_time_ms is None and gaps[3].pole_time_ms is None


def _brute_force_head_to_head(results, quali):
    counts = {}
    for (ra, a), (rb, b) in itertools.product(enumerate(results), repeat=2):
        if a["race"] != b["race"] or a["team"] != b["team"] or not a["driver"] < b["driver"]:
            continue
        qa = [q for q in quali if q[0] == a["race"] and q[1] == a["driver"]] or [None]
        qb = [q for q in quali if q[0] == b["race"] and q[1] == b["driver"]] or [None]
        for x, y in itertools.product(qa, qb):
            key = (a["driver"], b["driver"], a["team"])
            c = counts.setdefault(key, [0, 0, 0, 0, 0, 0])
            valid = not a["dnf"] and not b["dnf"]
            c[0] += valid
            c[1] += valid and a["pos"] is not None and b["pos"] is not None and a["pos"] < b["pos"]
            c[2] += valid and a["pos"] is not None and b["pos"] is not None and b["pos"] < a["pos"]
            px, py = (x[2] if x else None), (y[2] if y else None)
            c[3] += px is not None and py is not None
            c[4] += px is not None and py is not None and px < py
            c[5] += px is not None and py is not None and py < px
    return counts


def test_head_to_head_equals_all_row_pairs(spark):
    rng = random.Random(7)
    results, raw_results, quali, raw_quali = [], [], [], []
    rid = 0
    for race_id in range(1, 6):
        for _ in range(rng.randint(3, 9)):
            rid += 1
            d, t = rng.randint(1, 4), rng.randint(1, 2)
            pos = rng.choice([None, 1, 2, 3, 4])
            dnf = pos is None and rng.random() < 0.7
            results.append({"race": race_id, "driver": d, "team": t, "pos": pos, "dnf": dnf})
            raw_results.append(result(rid, race_id, d, t, str(pos) if pos else "\\N",
                                      text="R" if dnf else (str(pos) if pos else "\\N")))
        for d in range(1, 5):
            for _ in range(rng.choice([0, 1, 1, 2])):
                p = rng.choice([None, 1, 2, 3])
                quali.append((race_id, d, p))
                raw_quali.append({"qualifyId": len(raw_quali) + 1, "raceId": race_id, "driverId": d,
                                  "constructorId": 1, "position": str(p) if p else "\\N"})
    folder = write_raw(spark, {
        "races": [race(i, 2024, i) for i in range(1, 6)],
        "drivers": [driver(i, "D", str(i)) for i in range(1, 5)],
        "constructors": [team(1, "T1"), team(2, "T2")],
        "results": raw_results,
        "qualifying": raw_quali,
    })
    got = {
        (r.driverAId, r.driverBId, r.constructorId): [
            r.racesCompared, r.driverAFinishedAheadCount, r.driverBFinishedAheadCount,
            r.qualiRacesCompared, r.driverAQualiAheadCount, r.driverBQualiAheadCount,
        ]
        for r in layers.gold_head_to_head_stats(spark, folder).collect()
    }
    expected = {k: [int(x) for x in v] for k, v in _brute_force_head_to_head(results, quali).items()}
    assert got == expected


def test_circuit_table_labels(spark, small):
    rows = gold.gold_circuit_race_stats(Tables(spark, small)).collect()
    assert len(rows) == 1
    assert rows[0].city == " Town " and rows[0].altitude is None and rows[0].total_races_held == 4


def test_history_keeps_changed_deliveries_only(spark):
    first = {**result(1, 10, 1, 1, "2", points="18"), "ingested_at": None}
    folder = write_raw(spark, {"results": [
        first, {**first, "ingested_at": OLD}, {**first, "ingested_at": OLD},
        {**result(1, 10, 1, 1, "1", points="25"), "ingested_at": NEW}, result(2, 10, 2, 1, "\\N")]})
    rows = sorted(audit.results_history(spark, folder).collect())
    assert [(r.result_id, r.version, r.valid_from, r.valid_to, r.is_current, r.points) for r in rows[:2]] == [
        (1, 1, None, NEW, False, 18.0), (1, 2, NEW, None, True, 25.0)]
    assert [(r.result_id, r.version, r.is_current) for r in rows[2:]] == [(2, 1, True)]


def test_current_versions_are_the_typed_results(spark, odd):
    current = audit.results_history(spark, odd).where("is_current").drop("version", "valid_from", "valid_to", "is_current")
    typed = layers.silver_race_results(spark, odd)
    assert current.exceptAll(typed).count() == 0 and typed.exceptAll(current).count() == 0


def test_stints_end_with_a_pit_lap(spark):
    laps = [{"raceId": 1, "driverId": 1, "lap": str(k), "position": "1", "milliseconds": ms}
            for k, ms in enumerate(["99000", "90000", "90100", "95000", "99000", "91000", "\\N"], 1)]
    folder = write_raw(spark, {"lap_times": [*laps, laps[0]], "pit_stops": [
        {"raceId": 1, "driverId": 1, "stop": "1", "lap": "4"}, {"raceId": 1, "driverId": 1, "stop": "2", "lap": "4"},
        {"raceId": 1, "driverId": 1, "stop": "3", "lap": "\\N"}]})
    rows = sorted(tuple(r) for r in analytics.race_stints(spark, folder).collect())
    assert rows == [(1, 1, 1, 1, 4, 4, 2, 90050.0, 100.0), (1, 1, 2, 5, 7, 3, 1, 91000.0, None)]
